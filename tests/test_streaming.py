"""Tests for streaming jobs with late-arriving data, restarts and replayed micro-batches."""

import os
from datetime import date
from functools import partial
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from platebook.operators.cleaning import clean, count_cleaned
from platebook.plans.daily_counts import DAILY_COUNTS
from platebook.schema import DAILY_GRAIN, EDITION_SCHEMA, FEED_SCHEMA, SOURCE_COLUMNS
from platebook.sources.releases import DraftRelease, ReleaseStore
from platebook.streaming import batches
from platebook.streaming.batches import read_inbox_stream
from platebook.streaming.editions import EDITION_VOLUMES, start_edition_volumes_stream
from platebook.streaming.focus_share import FOCUS_SHARE, start_focus_share_stream
from platebook.streaming.transactions import (
    start_cleaned_stream,
    start_daily_counts_stream,
    read_cleaned,
)
from platebook.streaming.unknown_members import (
    UNKNOWN_MEMBERS,
    read_unknown_members,
    start_unknown_members_stream,
)
from tests.small_market import SMALL_MARKET
from tests.support import (
    make_arrow_table,
    make_registration,
    feed,
    rows,
    capture_write_plans,
)


class Inbox:
    """File source directory that writes each list of rows as one file, read as one micro-batch."""

    def __init__(self, spark, folder, schema=FEED_SCHEMA):
        self.spark = spark
        self.folder = folder
        self.schema = schema
        self._clock = count(1_700_000_000)
        folder.mkdir()

    def deliver(self, *row_batches):
        for batch, mtime in zip(row_batches, self._clock):
            file = self.folder / f"{mtime}.parquet"
            pq.write_table(make_arrow_table(batch, self.schema), file)
            os.utime(file, (mtime, mtime))

    def run(self, job):
        job(
            read_inbox_stream(self.spark, self.folder, self.schema, 1)
        ).awaitTermination()


@pytest.fixture
def inbox(spark, tmp_path):
    return Inbox(spark, tmp_path / "inbox")


@pytest.fixture
def store(spark, tmp_path):
    return ReleaseStore(spark, tmp_path / "store")


def run_with_injected_failure(monkeypatch, target_class, method_name, inbox, job):
    def raise_error(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(target_class, method_name, raise_error)
        inbox.run(job)


def test_cleaned_rows_are_appended_exactly_once_across_restarts(spark, inbox, tmp_path):
    job = partial(start_cleaned_stream, folder=tmp_path / "cleaned")
    inbox.deliver([make_registration("pending", 2020)])
    inbox.run(job)
    assert rows(read_cleaned(spark, tmp_path / "cleaned")) == []
    inbox.deliver(SMALL_MARKET[8:], SMALL_MARKET[:8])
    inbox.run(job)
    inbox.run(job)
    stored_df = read_cleaned(spark, tmp_path / "cleaned")
    assert rows(stored_df, *SOURCE_COLUMNS) == rows(
        clean(feed(spark, SMALL_MARKET)), *SOURCE_COLUMNS
    )
    assert len(list(tmp_path.glob("cleaned/year=*"))) == 3


@pytest.mark.parametrize(
    ("owner", "method"),
    [(DraftRelease, "write_partitions"), (ReleaseStore, "discard_own_unused")],
    ids=["before publishing", "after publishing"],
)
def test_daily_counts_recover_from_failure(
    spark, inbox, store, monkeypatch, owner, method
):
    job = partial(start_daily_counts_stream, store=store)
    inbox.deliver(SMALL_MARKET[8:])
    inbox.run(job)
    inbox.deliver(SMALL_MARKET[:8], [make_registration("pending", 2020)])
    run_with_injected_failure(monkeypatch, owner, method, inbox, job)
    inbox.run(job)
    expected_df = count_cleaned(feed(spark, SMALL_MARKET), DAILY_GRAIN)
    assert rows(store.read(DAILY_COUNTS).drop("month")) == rows(expected_df)


def test_batch_is_shuffled_once_to_aggregate_and_once_to_write(
    inbox, store, monkeypatch
):
    plans = capture_write_plans(monkeypatch)
    inbox.deliver(SMALL_MARKET, SMALL_MARKET)
    inbox.run(partial(start_daily_counts_stream, store=store))
    assert [plan.count("ShuffleQueryStage") for plan in plans] == [2, 2]
    assert not any("Broadcast" in plan for plan in plans)


def test_daily_counts_aggregate_label_variants_nulls_and_duplicates_in_every_batch(
    inbox, store
):
    job = partial(start_daily_counts_stream, store=store)
    colours = [None, None, "unknown", "", " ", "sky_blue", "Sky-Blue"]
    batch = [
        make_registration(None, 2020),
        *(make_registration("2020-01-01", colour=colour) for colour in colours),
    ]
    for run_count in (1, 2):
        inbox.deliver(batch, [])
        inbox.run(job)
        counts = rows(store.read(DAILY_COUNTS), "colour", "registration_count")
        assert counts == [
            ("", 2 * run_count),
            ("Sky Blue", 2 * run_count),
            ("Unknown", 3 * run_count),
        ]


def test_running_stream_deletes_only_superseded_folders(
    spark, inbox, store, monkeypatch
):
    monkeypatch.setattr(batches, "RELEASES_KEPT", 1)
    inbox.deliver(
        [make_registration("2019-01-01"), make_registration("2020-01-01")],
        *[[make_registration("2020-01-01")]] * 3,
    )
    stream_df = read_inbox_stream(spark, inbox.folder, files_per_batch=1)
    query = start_daily_counts_stream(stream_df, store, every="1 second")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    counts = rows(store.read(DAILY_COUNTS), "month", "registration_count")
    assert counts == [(201901, 1), (202001, 4)]
    assert store.current().number == 4
    assert len((store.root / DAILY_COUNTS).children()) == 2


def test_late_row_does_not_read_or_rewrite_other_month_partitions(
    inbox, store, tmp_path
):
    job = partial(start_daily_counts_stream, store=store)
    inbox.deliver([make_registration("2020-01-01"), make_registration("2020-02-01")])
    inbox.run(job)
    february_uri = store.current().partitions(DAILY_COUNTS)[202002].uri
    for file in tmp_path.glob("store/*/*/month=202002/part-*"):
        file.write_bytes(b"made unreadable for this test")
    inbox.deliver([make_registration("2020-01-01", 2026)])
    inbox.run(job)
    assert store.current().partitions(DAILY_COUNTS)[202002].uri == february_uri
    assert rows(store.current().read(DAILY_COUNTS, [202001]), "registration_count") == [
        (2,)
    ]


def test_late_row_updates_ytd_of_later_months(inbox, store, monkeypatch):
    job = partial(start_focus_share_stream, store=store)
    march_rows = [
        make_registration("2020-03-01"),
        make_registration("2020-03-09", maker="OKKARO"),
    ]
    inbox.deliver([*march_rows, make_registration("2026-01-01", maker="")])
    run_with_injected_failure(
        monkeypatch, ReleaseStore, "discard_own_unused", inbox, job
    )
    assert rows(store.read(FOCUS_SHARE))[0] == (202003, "Caldrith", 2, 1, 50.0, 1)
    inbox.deliver([make_registration("2020-01-31", 2026)])
    inbox.run(job)
    assert rows(store.read(FOCUS_SHARE)) == [
        (202001, "Caldrith", 1, 1, 100.0, 1),
        (202003, "Caldrith", 2, 1, 50.0, 2),
        (202601, "Caldrith", 1, 0, 0.0, 0),
    ]


def test_unknown_members_are_merged_across_label_variants_and_batches(
    small_market, inbox, store
):
    inbox.deliver(
        [
            make_registration("2022-05-05", maker="OKKARO", colour="teal"),
            make_registration("2022-06-06", colour=None),
        ],
        [
            make_registration("2020-01-01", 2022, colour=" TEAL"),
            make_registration("pending", 2022, colour="teal"),
        ],
    )
    inbox.run(
        partial(start_unknown_members_stream, star=small_market.star, store=store)
    )
    assert rows(read_unknown_members(store)) == [
        ("colour", "", "Teal", 2, date(2020, 1, 1), date(2022, 5, 5)),
        ("model", "Okkaro", "Quillo", 1, date(2022, 5, 5), date(2022, 5, 5)),
    ]


def test_unknown_members_batch_does_not_rewrite_older_tiers(small_market, inbox, store):
    job = partial(start_unknown_members_stream, star=small_market.star, store=store)
    teal_rows = [make_registration("2022-05-05", colour="teal")]
    inbox.deliver([make_registration("2022-05-05")], teal_rows, teal_rows)
    inbox.run(job)
    older_tier_uri = store.current().partitions(UNKNOWN_MEMBERS)[1].uri
    inbox.deliver(teal_rows)
    inbox.run(job)
    assert store.current().partitions(UNKNOWN_MEMBERS)[1].uri == older_tier_uri
    assert rows(read_unknown_members(store), "label", "registrations") == [("Teal", 3)]


def test_only_latest_edition_is_counted_regardless_of_arrival_order(
    spark, store, tmp_path
):
    def make_edition_row(month, date_str="2025-01-01", **labels):
        return (
            2025,
            date(2026, month, 1),
            *make_registration(date_str, 2025, **labels)[1:],
        )

    inbox = Inbox(spark, tmp_path / "editions", EDITION_SCHEMA)
    job = partial(start_edition_volumes_stream, store=store)
    inbox.deliver(
        [make_edition_row(2, maker="GONE")],
        [make_edition_row(3)],
        [make_edition_row(1), make_edition_row(3, maker="TAVRINO")],
    )
    inbox.run(job)
    assert rows(store.read(EDITION_VOLUMES)) == [(2025, "Tavrino", date(2026, 3, 1), 2)]
    inbox.deliver([make_edition_row(4, "pending")], [make_edition_row(3)])
    inbox.run(job)
    assert rows(store.read(EDITION_VOLUMES)) == []
