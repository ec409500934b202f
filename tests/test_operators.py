"""Tests for schema conformance, row numbering, key lookups, dimensions and connected components."""

import random
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from platebook.errors import InvalidHeaderError
from platebook.operators import lookup
from platebook.operators.cleaning import clean, count_cleaned
from platebook.operators.components import find_connected_components
from platebook.operators.conform import conform_schema, normalise_date_formats
from platebook.operators.dimensions import (
    build_calendar,
    extend_calendar,
    extend_dimensions,
)
from platebook.operators.editions import overlay_latest_editions
from platebook.operators.frames import fits_broadcast
from platebook.operators.numbering import top_n_rows, add_row_numbers
from platebook.operators.skew import salted_join
from platebook.operators.spellings import Spellings
from platebook.operators.standings import with_percentage, with_rank
from platebook.operators.summaries import sum_by_grouping_sets
from platebook.runtime.scratch import drop_materialised, materialise
from platebook.schema import DAILY_GRAIN, EDITION_SCHEMA, STATE
from tests.small_market import SMALL_MARKET
from tests.support import make_registration, counted, feed, make_df, rows


def test_conform_schema_normalises_headers_and_adds_defaults(spark):
    raw_df = make_df(
        spark, [("x", "a", 7, "c", 1)], "d STRING, a STRING, b INT, c STRING, e INT"
    )
    conformed_df = conform_schema(
        raw_df.toDF(" Date", "MAKER", "Model\t", "State", "No. Of Doors")
    )
    assert conformed_df.first().asDict() == {
        "date_reg": "x",
        "maker": "a",
        "model": "7",
        "state": "c",
        "no. of doors": 1,
        "type": "Unknown",
        "colour": "Unknown",
        "fuel": "Unknown",
    }


def test_date_alias_is_ignored_when_date_reg_exists(spark):
    raw_df = feed(spark, [make_registration("2020-01-01")]).withColumn(
        "date", F.lit("1999-01-01")
    )
    assert rows(conform_schema(raw_df), "date_reg", "date") == [
        ("2020-01-01", "1999-01-01")
    ]


def test_header_errors_list_missing_present_and_duplicate_columns(spark):
    raw_df = feed(spark, [])
    with pytest.raises(
        InvalidHeaderError, match=r"lacks required columns \['state'\].*'maker'"
    ):
        conform_schema(raw_df.drop("state"))
    with pytest.raises(InvalidHeaderError, match=r"repeats columns \['maker'\]"):
        conform_schema(raw_df.withColumnRenamed("type", "Maker "))


def test_timestamps_are_cast_to_string_without_timezone_shift(spark, session_settings):
    session_settings({"spark.sql.session.timeZone": "Europe/Paris"})
    dst_gap_timestamp = datetime(2018, 3, 25, 2, 30, 0, 500)
    schema = "date TIMESTAMP_NTZ, maker STRING, model STRING, state STRING"
    conformed_df = conform_schema(
        make_df(spark, [(dst_gap_timestamp, "", "", "")], schema)
    )
    assert rows(conformed_df, "date_reg") == [("2018-03-25 02:30:00",)]


def test_extra_date_formats_are_opt_in(spark):
    date_strings = ("05/01/2024", "2024-03-04", "31/02/2024", None)
    raw_df = feed(
        spark, [make_registration(date_str, 2024) for date_str in date_strings]
    )
    assert rows(clean(raw_df), "date_reg") == [(date(2024, 3, 4),)]
    day_first_df = clean(normalise_date_formats(raw_df, ["dd/MM/yyyy"]))
    assert rows(day_first_df, "date_reg") == [(date(2024, 1, 5),), (date(2024, 3, 4),)]


def test_count_cleaned_matches_cleaning_then_counting(spark):
    raw_df = feed(spark, SMALL_MARKET)
    counts = {row[:-1]: row[-1] for row in rows(count_cleaned(raw_df, DAILY_GRAIN))}
    assert counts == counted(clean(raw_df), *DAILY_GRAIN)


def test_latest_edition_replaces_only_its_own_year(spark):
    edition_rows = [
        (2020, date(2021, month, 1), *make_registration(f"2020-0{month}-01")[1:])
        for month in (5, 3)
    ]
    base_df = feed(
        spark, [make_registration("2019-01-01"), make_registration("2020-01-01")]
    )
    current_df = overlay_latest_editions(
        base_df, make_df(spark, edition_rows, EDITION_SCHEMA)
    )
    assert rows(current_df, "date_reg") == [("2019-01-01",), ("2020-05-01",)]


def test_row_numbers_are_consecutive_on_skewed_data(spark, as_if_large):
    pairs = [(5 if item % 4 else item, item) for item in range(4_000)]
    shuffled_df = make_df(spark, pairs, "day INT, item INT").repartition(7)
    numbered_df = add_row_numbers(shuffled_df, ["day", "item"], "key", after=100)
    assert rows(numbered_df) == [
        (key, *pair) for key, pair in enumerate(sorted(pairs), 101)
    ]
    file_names_df = numbered_df.select(F.input_file_name())
    assert max(counted(file_names_df).values()) < len(pairs) / 2


@pytest.mark.parametrize("large", [False, True])
def test_row_numbers_use_code_point_order_and_handle_empty_input(spark, request, large):
    if large:
        request.getfixturevalue("as_if_large")
    labels = ["é", "Z", "", "𝒳", "Ｚ", " a", "a"]
    df = make_df(spark, [(label,) for label in labels], "label STRING")
    assert rows(add_row_numbers(df, ["label"], "key")) == list(
        enumerate(sorted(labels), 1)
    )
    assert rows(add_row_numbers(df.limit(0), ["label"], "key")) == []


def test_top_n_rows_breaks_ties_and_handles_fewer_than_n_rows(spark):
    volumes_df = make_df(
        spark, [("b", 2), ("c", 2), ("a", 1), ("d", 3)], "maker STRING, n INT"
    )
    order_by = [F.desc("n"), "maker"]
    assert rows(top_n_rows(volumes_df.repartition(3), order_by, 2)) == [
        (1, "d", 3),
        (2, "b", 2),
    ]
    assert rows(top_n_rows(volumes_df, order_by, 9), "position") == [
        (1,),
        (2,),
        (3,),
        (4,),
    ]


def test_large_dimension_lookup_does_not_drop_or_duplicate_rows(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(lookup, "BUSIEST_ENTRIES", 3)
    states = (
        ["hot"] * 300 + ["hot but absent"] * 200 + [f"rare {n}" for n in range(40)] * 2
    )
    state_keys = {"hot": 1} | {f"rare {n}": n + 2 for n in range(30)}
    dim_df = make_df(spark, state_keys.items(), "state STRING, state_key BIGINT")
    keyed_df = lookup.attach_dimension_keys(
        make_df(spark, zip(states), "state STRING"), {STATE: dim_df}
    )
    assert rows(keyed_df) == sorted((state, state_keys.get(state)) for state in states)


def test_long_compressible_labels_exceed_broadcast_threshold(spark, session_settings):
    session_settings({"spark.sql.autoBroadcastJoinThreshold": "1m"})
    for repeats, should_fit in ((1, True), (400, False)):
        labels_df = spark.range(5_000).selectExpr(
            "id", f"repeat('model', {repeats}) || id AS model"
        )
        materialised_df = materialise(labels_df, "labels")
        assert fits_broadcast(materialised_df) == should_fit
        drop_materialised(materialised_df)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_spreads_hot_key_and_matches_plain_join(spark, as_if_large, how):
    skewed_df = spark.range(20_000).selectExpr(
        "id", "IF(id % 4 > 0, 7, nullif(id, 8)) AS key"
    )
    lookup_df = spark.range(100).selectExpr("int(id) AS key", "-id AS value")
    joined_df = salted_join(skewed_df, lookup_df, ["key"], how)
    assert rows(joined_df) == rows(skewed_df.join(lookup_df, "key", how))
    assert len(counted(joined_df.filter("key = 7").select(F.spark_partition_id()))) > 1


def test_grouping_sets_distinguish_null_values_from_subtotals(spark):
    df = make_df(
        spark, [(1, None, 2), (1, 5, 3)], "a INT, b INT, registration_count BIGINT"
    )
    sums = sum_by_grouping_sets(df, [("a",), ("b",), ("a", "b")])
    assert rows(sums["a",]) == [(1, 5)]
    assert rows(sums["b",]) == [(None, 2), (5, 3)]
    assert rows(sums["a", "b"]) == rows(df)


@pytest.mark.parametrize("few", [True, False])
def test_rank_and_percentage_match_for_window_and_join_strategies(spark, few):
    volumes = [("a", 1, 3), ("b", 1, 3), ("c", 1, 1), ("a", None, 1)]
    totals_df = make_df(spark, volumes, "maker STRING, year INT, registrations BIGINT")
    ranked_df = with_percentage(
        with_rank(totals_df, "rank", ["year"], few), "pct", [], few
    )
    assert rows(ranked_df) == [
        ("a", None, 1, 1, 12.5),
        ("a", 1, 3, 1, 37.5),
        ("b", 1, 3, 1, 37.5),
        ("c", 1, 1, 3, 12.5),
    ]


def test_new_dimension_members_do_not_reuse_orphaned_fact_keys(spark):
    dim_df = make_df(spark, [(4, "Old"), (2, "Idle")], "state_key BIGINT, state STRING")
    fact_df = make_df(spark, [(9,)], "state_key BIGINT")
    spellings = Spellings(
        make_df(spark, zip(["OLD", "b", "a", " A"]), "state STRING"), [STATE]
    )
    extended_df = extend_dimensions(spellings, {STATE: dim_df}, fact_df)[STATE]
    assert rows(extended_df) == [(2, "Idle"), (4, "Old"), (10, "A"), (11, "B")]


def test_calendar_extends_in_both_directions_without_gaps(spark):
    calendar_df = build_calendar(
        make_df(spark, [(date(2020, 2, 28),)], "day DATE"), "day", "day"
    )
    days_df = make_df(
        spark, [(date(2020, 2, 27),), (date(2020, 3, 1),), (None,)], "day DATE"
    )
    date_keys = rows(extend_calendar(calendar_df, days_df, "day", "day"), "date_key")
    assert date_keys == [(20200227,), (20200228,), (20200229,), (20200301,)]


def test_connected_components_of_path_star_and_cycle_graphs(spark):
    path_nodes = random.Random(3).sample(range(100, 300), 200)
    edges = list(zip(path_nodes, path_nodes[1:]))
    edges += [(99, leaf) for leaf in range(50, 99)] + [
        (1, 2),
        (2, 3),
        (3, 1),
        (3, 1),
        (7, 7),
    ]
    components = [range(100, 300), range(50, 100), range(1, 4)]
    expected = sorted(
        (node, component[0]) for component in components for node in component[1:]
    )
    assert (
        rows(find_connected_components(make_df(spark, edges, "a BIGINT, b BIGINT")))
        == expected
    )
