"""Tests for market-wide analyses and delivery comparisons against hand-calculated results."""

from datetime import date

import pandas as pd
import pytest

from platebook.analytics.market import (
    compute_channel_shares,
    compute_growth_by_maker,
    compute_rolling_shares,
)
from platebook.quality.deliveries import compare_formats, edition_history
from platebook.schema import EDITION_SCHEMA
from tests.support import make_registration, feed, make_df, rows


def test_channel_share_for_focus_maker(small_market):
    assert rows(
        compute_channel_shares(small_market.star)
        .where("maker = 'Tavrino'")
        .drop("maker")
    ) == [
        (2019, 3, 0, 0.0),
        (2020, 1, 1, 100.0),
        (2021, 5, 1, 20.0),
    ]


def test_maker_contributions_sum_to_market_growth(small_market):
    growth_df = compute_growth_by_maker(small_market.star).where("year = 2020")
    assert rows(growth_df, "maker", "contribution", "share_change") == [
        ("Hesko Varn", 0.0, pytest.approx(1 / 3 - 1 / 4)),
        ("Okkaro", 0.25, pytest.approx(1 / 3)),
        ("Tavrino", -0.5, pytest.approx(1 / 3 - 3 / 4)),
    ]


def test_rolling_shares_use_twelve_month_window(small_market):
    shares_df = compute_rolling_shares(small_market.star)
    assert rows(
        shares_df.where("month_year_sort <= 202001 OR month_year_sort = 202102")
    ) == [
        (201912, "Hesko Varn", 1, 25.0),
        (201912, "Tavrino", 3, 75.0),
        (202102, "Okkaro", 2, 28.57),
        (202102, "Tavrino", 5, 71.43),
    ]


def test_correction_counts_as_one_delete_and_one_insert(spark):
    unchanged = make_registration("2020-01-01")
    incorrect = make_registration("2020-01-02")
    corrected = make_registration("2020-01-03")
    editions = {
        3: [unchanged, unchanged, corrected],
        4: [make_registration("2020-01-01", maker=" TAVRINO"), corrected],
    }
    edition_rows = [
        (2020, date(2021, month, 1), *row[1:])
        for month, records in editions.items()
        for row in records
    ]
    initial_df = feed(spark, [unchanged, unchanged, incorrect])
    history_df = edition_history(
        initial_df, make_df(spark, edition_rows, EDITION_SCHEMA)
    )
    assert [row[1:] for row in rows(history_df)] == [
        (date(2021, 3, 1), 3, 3, 1, 1),
        (date(2021, 4, 1), 3, 2, 1, 0),
    ]


def test_formats_are_compared_after_cleaning_and_only_where_both_exist(spark, tmp_path):
    def make_pandas_df(*makers):
        return pd.DataFrame(
            {"date": "2020-01-01", "maker": makers, "model": "m", "state": "s"}
        )

    make_pandas_df("a", "a", "a", "b").to_parquet(tmp_path / "cars_2020.parquet")
    make_pandas_df("A", "b", "c").to_csv(tmp_path / "cars_2020.csv", index=False)
    make_pandas_df("a").to_parquet(tmp_path / "cars_2021.parquet")
    assert rows(compare_formats(spark, tmp_path)) == [(2020, 4, 3, 2, 1)]
