"""Test approximate queries against exact SQL results."""

import math
from collections import defaultdict

import pytest

from platebook.queries import estimates
from platebook.queries.sql_parts import (
    CLEANED_SQL,
    DAILY_GRAIN_SQL,
    VOLUME_SQL,
    star_join_sql,
)
from tests.support import rows, fetch_sql_rows


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    exact = fetch_sql_rows(
        data_dir,
        f"""SELECT year(date_reg), count(*), count(DISTINCT maker), count(DISTINCT (maker, model)),
                   count(DISTINCT ({DAILY_GRAIN_SQL}))
            FROM {CLEANED_SQL} GROUP BY 1""",
    )
    estimated = rows(estimates.approx_distinct_members(spark, data_dir))
    assert [row[:2] for row in estimated] == [row[:2] for row in exact]
    for estimated_row, exact_row in zip(estimated, exact):
        assert estimated_row[2:] == pytest.approx(exact_row[2:], rel=0.03)


def test_frequent_combinations_match_exact_heavy_hitters(spark, data_dir):
    exact = fetch_sql_rows(
        data_dir,
        f"""SELECT maker, model, colour, count(*) AS cars, (sum(cars) OVER ())::BIGINT AS total
            FROM {CLEANED_SQL} GROUP BY maker, model, colour QUALIFY 200 * cars >= total""",
    )
    assert rows(estimates.approx_top_models(spark, data_dir)) == exact != []


def test_approx_quantiles_are_within_rank_error(spark, data_dir):
    volumes_by_group = defaultdict(list)
    for year, state, volume in fetch_sql_rows(
        data_dir,
        f"""SELECT year, state, {VOLUME_SQL} FROM {star_join_sql("date", "model", "state")}
            GROUP BY year, state, full_date, maker, model""",
    ):
        volumes_by_group[year, state].append(volume)
    estimated = rows(estimates.approx_daily_quantiles(spark, data_dir))
    assert [row[:3] for row in estimated] == [
        (*group, len(volumes)) for group, volumes in volumes_by_group.items()
    ]
    for year, state, group_size, *quantiles in estimated:
        for probability, quantile in zip((0.5, 0.9, 0.99), quantiles):
            n_below = volumes_by_group[year, state].index(quantile)
            assert n_below <= (probability + 0.005) * group_size
            assert (
                n_below + volumes_by_group[year, state].count(quantile)
                >= (probability - 0.005) * group_size
            )


def test_duplicate_rows_are_sampled_independently(spark, data_dir):
    sample = estimates.sampled_market_share(spark, data_dir).collect()
    sampled_counts = {(row.year, row.maker): row.sampled_rows for row in sample}
    exact = fetch_sql_rows(
        data_dir,
        f"SELECT year(date_reg), maker, count(*) FROM {CLEANED_SQL} GROUP BY ALL",
    )
    assert set(sampled_counts) <= {(year, maker) for year, maker, _ in exact}
    for year, maker, exact_count in exact:
        assert abs(
            sampled_counts.get((year, maker), 0) - exact_count / 10
        ) <= 3 + 1.1 * math.sqrt(exact_count)
    for row in sample:
        year_total = sum(
            count for (year, _), count in sampled_counts.items() if year == row.year
        )
        assert row[3:] == (10 * row.sampled_rows, row.sampled_rows / year_total)
