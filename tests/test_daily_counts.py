"""Test shuffles, file layout and edge-case handling for the daily counts table."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from platebook.plans import daily_counts
from platebook.plans.daily_counts import DAILY_COUNTS, apply_editions, rebuild_counts
from platebook.schema import DAILY_GRAIN
from platebook.sources.releases import ReleaseStore
from tests.small_market import SMALL_MARKET
from tests.support import make_registration, feed, rows, capture_write_plans


@pytest.fixture
def store(spark, tmp_path):
    return ReleaseStore(spark, tmp_path)


def test_each_table_write_uses_one_shuffle(spark, store, monkeypatch):
    plans = capture_write_plans(monkeypatch)
    rebuild_counts(feed(spark, SMALL_MARKET), store)
    apply_editions(feed(spark, [make_registration("2020-01-01")]), store)
    assert [plan.count("ShuffleQueryStage") for plan in plans] == [1] * 4
    assert not any("Broadcast" in plan for plan in plans)


def test_skewed_day_is_split_into_balanced_files_sorted_by_label(
    spark, store, monkeypatch, tmp_path
):
    monkeypatch.setattr(daily_counts, "LABELLED_TASK_ROWS", 100, raising=False)
    skewed_day_rows = [
        make_registration("2020-06-01", colour=f"C{n}") for n in range(800)
    ]
    low_volume_rows = [
        make_registration(f"2019-{month:02}-01") for month in range(1, 13)
    ]
    rebuild_counts(feed(spark, skewed_day_rows + low_volume_rows), store)
    assert rows(store.read(DAILY_COUNTS), "registration_count") == [(1,)] * 812
    assert len(list(tmp_path.glob(f"{DAILY_COUNTS}/*/month=2019*/part-*"))) == 12
    files = list(tmp_path.glob(f"{DAILY_COUNTS}/*/month=202006/part-*"))
    assert len(files) == 9
    for file in files:
        colours = pq.read_table(file)["colour"].to_pylist()
        assert len(colours) <= 150 and colours == sorted(colours)


def test_label_variants_nulls_and_duplicates_aggregate_into_one_row(
    spark, store, monkeypatch
):
    monkeypatch.setattr(daily_counts, "LABELLED_TASK_ROWS", 2, raising=False)
    colours = [None, None, "unknown", " UNKNOWN", "", " ", "sky_blue", "Sky-Blue"]
    initial_rows = [
        make_registration("2020-01-01", colour=colour) for colour in colours
    ]
    late_rows = [
        make_registration("2020-01-01", 2021, colour=None),
        make_registration(None, 2021),
    ]
    rebuild_counts(feed(spark, initial_rows + late_rows), store)
    stored_counts = rows(store.read(DAILY_COUNTS), "colour", "registration_count")
    assert stored_counts == [("", 2), ("Sky Blue", 2), ("Unknown", 5)]

    revised_rows = [
        make_registration("2020-01-01", colour=colour)
        for colour in (None, "SKY BLUE", "SKY BLUE")
    ]
    changes_df = apply_editions(feed(spark, revised_rows), store)
    assert rows(changes_df, "colour", "old_count", "new_count") == [
        ("", 2, 0),
        ("Unknown", 5, 2),
    ]
    stored_counts = rows(store.read(DAILY_COUNTS), "colour", "registration_count")
    assert stored_counts == [("Sky Blue", 2), ("Unknown", 2)]


def test_empty_files_and_invalid_dates_produce_no_counts(spark, store):
    rebuild_counts(feed(spark, []), store)
    assert rows(apply_editions(feed(spark, []), store)) == []
    for registration, change_type in (
        (make_registration("2020-01-01"), "insert"),
        (make_registration("pending", 2020), "delete"),
    ):
        changes_df = apply_editions(feed(spark, [registration]), store)
        assert rows(changes_df, "date_reg", "change") == [
            (date(2020, 1, 1), change_type)
        ]
    assert rows(store.read(DAILY_COUNTS)) == []
    assert store.read(DAILY_COUNTS).columns == [
        *DAILY_GRAIN,
        "registration_count",
        "month",
    ]
