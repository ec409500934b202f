"""Tests for measures against hand-checked results and plain Python reference implementations."""

from calendar import monthrange
from collections import defaultdict
from datetime import date

import pytest

from platebook.analytics import reports, share_measures, time_measures
from platebook.analytics.views import run_view
from platebook.operators.filters import Between, Except
from platebook.queries.sql_parts import WHOLE_STAR_SQL
from platebook.schema import CALENDAR, FACT_TABLE, FACT_COLUMNS
from platebook.sources.tables import read_star
from tests.support import rows, run_sql


@pytest.fixture(scope="module")
def star(spark, awkward_dir):
    """Return the edge-case star without orphan fact rows, so every grouping sees the same rows."""
    stored_star = read_star(spark, awkward_dir)
    return stored_star.with_table(
        FACT_TABLE, stored_star.flattened().select(*FACT_COLUMNS).checkpoint()
    )


@pytest.fixture(scope="module")
def flat(awkward_dir):
    return run_sql(awkward_dir, f"FROM {WHOLE_STAR_SQL}").to_pylist()


@pytest.fixture(scope="module")
def calendar(awkward_dir):
    return run_sql(awkward_dir, "FROM wh_date").to_pylist()


def matches_filters(row, filters):
    def matches(value, selection):
        if isinstance(selection, Between):
            return (selection.low or value) <= value <= (selection.high or value)
        return (
            value not in selection.values
            if isinstance(selection, Except)
            else value in selection
        )

    return all(
        matches(row[name], selection)
        for name, selection in filters.items()
        if name in row
    )


def volume(records, filters):
    return (
        sum(
            row["registration_count"]
            for row in records
            if matches_filters(row, filters)
        )
        or None
    )


def groups(records, by):
    return {tuple(row[name] for name in by) for row in records}


def fixed(by, group):
    return {name: [value] for name, value in zip(by, group)}


def same_period_last_year(days):
    for day in days:
        days_in_month = monthrange(day.year - 1, day.month)[1]
        yield date(day.year - 1, day.month, min(day.day, days_in_month))
        if len(days) > 1 and day.day == monthrange(day.year, day.month)[1]:
            yield date(day.year - 1, day.month, days_in_month)


@pytest.mark.parametrize(
    ("by", "filters"),
    [
        ([], {}),
        (["fuel"], {"year": [2016]}),
        (["year", "quarter_name", "colour"], {"maker": Except(["Okkaro"])}),
        (
            ["month_year", "state"],
            {"full_date": Between(date(2016, 2, 29), date(2017, 2, 27))},
        ),
        (["month_name"], {"year": [2015, 2017], "fuel": ["Petrol", "Electric"]}),
        (["year", "day_name"], {"is_weekend": [False]}),
        (["full_date"], {"month_number": [2, 3], "day_of_month": [1, 28, 29]}),
        (["year"], {"full_date": Between(date(2016, 1, 2), date(2016, 1, 1))}),
    ],
)
def test_time_measures_match_reference_implementation(
    star, flat, calendar, by, filters
):
    date_columns = [name for name in by if name in CALENDAR.attributes]
    non_date_columns = by[len(date_columns) :]
    non_date_filters = {
        k: v for k, v in filters.items() if k not in CALENDAR.attributes
    }
    days_by_period = defaultdict(set)
    for day in calendar:
        if matches_filters(day, filters):
            days_by_period[tuple(day[name] for name in date_columns)].add(
                day["full_date"]
            )

    filtered_rows = [row for row in flat if matches_filters(row, non_date_filters)]
    expected = set()
    for period, days in days_by_period.items():
        year_to_date = Between(date(max(days).year, 1, 1), max(days))
        for group in groups(filtered_rows, non_date_columns):
            volumes = [
                volume(
                    filtered_rows,
                    fixed(non_date_columns, group) | {"full_date": date_filter},
                )
                for date_filter in (
                    days,
                    year_to_date,
                    set(same_period_last_year(days)),
                )
            ]
            if any(volumes):
                expected.add((*period, *group, *volumes))
    actual = rows(
        time_measures.compute_all_time_measures(star, by, filters).drop("yoy_growth")
    )
    assert (set(actual), len(actual)) == (expected, len(expected))


@pytest.mark.parametrize(
    ("by", "filters"),
    [
        ([], {"maker": ["Okkaro"]}),
        (["maker"], {"model": ["Quillo"], "year": [2016]}),
        (["model", "state"], {"maker": ["Okkaro", ""]}),
        (
            ["year", "maker", "model"],
            {"maker": Except(["Tavrino"]), "colour": ["White"]},
        ),
    ],
)
def test_share_measures_match_reference_implementation(star, flat, by, filters):
    expected = set()
    for group in groups([row for row in flat if matches_filters(row, filters)], by):
        context = filters | fixed(by, group)
        market_context = {
            k: v for k, v in context.items() if k not in ("maker", "model")
        }
        contexts = (context, context | {"maker": ["Tavrino"]}, market_context)
        expected.add((*group, *(volume(flat, ctx) for ctx in contexts)))

    model_shares = share_measures.model_share(star, by, filters).collect()
    focus_shares = {
        row[: len(by)]: row
        for row in share_measures.focus_share(star, by, filters).collect()
    }
    assert expected == {
        (
            *row[: len(by) + 1],
            focus_shares[row[: len(by)]].focus_registrations,
            row.market_registrations,
        )
        for row in model_shares
    }


def test_large_dimensions_produce_same_volumes(star, flat, as_if_large):
    by = ["year", "maker", "fuel"]
    filters = {"model": ["Quillo"], "colour": Except([""])}
    filtered_rows = [row for row in flat if matches_filters(row, filters)]
    expected = sorted(
        (*group, volume(filtered_rows, fixed(by, group)))
        for group in groups(filtered_rows, by)
    )
    assert rows(share_measures.total(star, by, filters)) == expected


def test_rejects_unknown_filter_attribute(star):
    with pytest.raises(ValueError, match="color"):
        share_measures.total(star, ["year"], {"color": "White"})


def test_selected_competitor_is_included_even_without_volume(small_market):
    filters = {"maker": ["Okkaro", "Nobody"]}
    assert rows(
        share_measures.compute_focus_volume(
            small_market.star, ["year", "maker"], filters
        )
    ) == [
        (2019, "Okkaro", None, 3),
        (2020, "Okkaro", 1, 1),
        (2021, "Okkaro", 1, 5),
    ]


@pytest.mark.parametrize("by", [["year", "maker"], ["maker", "model"]])
@pytest.mark.parametrize("makers", [["Okkaro", ""], Except(["Tavrino"]), None])
def test_focus_volume_includes_selected_makers_for_each_filter_type(
    star, flat, by, makers
):
    filters = {"colour": ["White"]} | ({"maker": makers} if makers else {})
    members = [
        row.asDict()
        for row in star["dim_model"].collect()
        if matches_filters(row.asDict(), filters)
    ]
    years = {row["year"] for row in flat}
    expected = set()
    for group in groups(
        [member | {"year": year} for member in members for year in years], by
    ):
        context = filters | fixed(by, group)
        volumes = (
            volume(flat, context),
            volume(flat, context | {"maker": ["Tavrino"]}),
        )
        if any(volumes):
            expected.add((*group, *volumes))
    actual = rows(
        share_measures.compute_focus_volume(
            star, by, filters | {"maker": makers, "fuel": None}
        )
    )
    assert (set(actual), len(actual)) == (expected, len(expected))


def test_partial_year_is_compared_with_same_period_last_year(small_market):
    assert rows(
        time_measures.compute_all_time_measures(small_market.star, ["year"])
    ) == [
        (2019, 4, 4, None, None),
        (2020, 3, 3, 4, -0.25),
        (2021, 6, 6, 2, 2.0),
    ]


def test_model_growth_skips_gap_years_and_ties_share_a_rank(small_market):
    assert rows(run_view(small_market.star, "vw_focus_model_yoy")) == [
        (2019, "Dovrin", 1, None, None, 2),
        (2019, "Quillo", 2, None, None, 1),
        (2020, "Quillo", 1, 2, -50.0, 1),
        (2021, "Dovrin", 2, 1, 100.0, 1),
        (2021, "Nemmet", 2, None, None, 1),
        (2021, "Quillo", 1, 1, 0.0, 3),
    ]


def test_kpi_cards_respect_date_filter(small_market):
    filters = {"full_date": Between(date(2020, 2, 29), date(2020, 3, 31))}
    cards_df = reports.build_kpi_cards(small_market.star, filters)
    assert rows(cards_df) == [(2020, date(2020, 3, 31), 1, 2, None, None)]


def test_sales_channel_is_included_in_totals_but_not_state_volumes(small_market):
    assert rows(share_measures.total(small_market.star)) == [(13,)]
    assert (
        sum(
            volume for _, volume in rows(reports.build_state_volumes(small_market.star))
        )
        == 11
    )
