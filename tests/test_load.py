"""Tests for the star schema build, its quality gates, and full and incremental loads."""

from datetime import date

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from platebook.errors import QualityGateError, InvalidHeaderError
from platebook.operators import frames
from platebook.operators.cleaning import count_cleaned
from platebook.plans import build
from platebook.plans.daily_counts import DAILY_COUNTS, apply_editions, rebuild_counts
from platebook.plans.merge import upsert_members
from platebook.plans.restage import restage_editions
from platebook.quality.gates import require_valid_fact
from platebook.schema import DAILY_GRAIN, EDITION_SCHEMA, FACT_KEYS, MODEL, PRIMARY_KEYS
from platebook.settings import Grain
from platebook.sources.releases import ReleaseStore
from platebook.sources.staging import StagingArea
from platebook.sources.yearly import YearlyTables
from tests.small_market import SMALL_MARKET, SMALL_MARKET_YEARS
from tests.support import make_registration, counted, feed, make_df, rows


def collect_star_tables(star):
    return {table: rows(star[table]) for table in PRIMARY_KEYS}


def stop(*_):
    raise InterruptedError


def test_builds_expected_star_schema_for_small_market(small_market):
    star = small_market.star
    assert star.calendar.count() == 776
    assert rows(star["dim_model"]) == [
        (1, "Hesko Varn", "Nothun"),
        (2, "Okkaro", "410D"),
        (3, "Okkaro", "Ex"),
        (4, "Tavrino", "Dovrin"),
        (5, "Tavrino", "Nemmet"),
        (6, "Tavrino", "Quillo"),
    ]
    assert rows(star["dim_colour"]) == list(
        enumerate(["Black", "Red", "Unknown", "White"], 1)
    )
    fact_rows = rows(star.fact)
    assert (small_market.source.total, len(fact_rows)) == (13, 11)
    assert fact_rows[0] == (1, 20190115, 6, 2, 4, 3, 2, 2019)
    assert fact_rows[-1] == (11, 20210228, 3, 2, 4, 1, 1, 2021)


def test_large_input_build_is_independent_of_row_order(
    spark, small_market, as_if_large
):
    raw_df = feed(spark, SMALL_MARKET[::-1]).repartition(5)
    assert collect_star_tables(
        build.build_star(raw_df, SMALL_MARKET_YEARS).star
    ) == collect_star_tables(small_market.star)


def test_task_retries_do_not_drop_or_duplicate_rows(spark, small_market):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("made to fail by this test")

    raw_df = feed(spark, SMALL_MARKET)
    flaky_df = raw_df.mapInArrow(fail_on_first_attempt, raw_df.schema)
    assert collect_star_tables(
        build.build_star(flaky_df, SMALL_MARKET_YEARS).star
    ) == collect_star_tables(small_market.star)


def test_counts_match_across_grains(spark, small_market):
    result = build.build_star(
        feed(spark, SMALL_MARKET), SMALL_MARKET_YEARS, Grain.TRANSACTION
    )
    rolled_up = rows(small_market.star.fact, *FACT_KEYS, "registration_count")
    assert counted(result.star.fact, *FACT_KEYS) == {
        row[:-1]: row[-1] for row in rolled_up
    }
    assert rows(result.fact_preview(3)) == rows(result.star.fact.drop("year"))[:3]


@pytest.mark.parametrize("grain", Grain)
def test_source_is_read_once(spark, grain):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    raw_df = feed(spark, SMALL_MARKET)
    collect_star_tables(
        build.build_star(raw_df.mapInArrow(count_rows, raw_df.schema), grain=grain).star
    )
    assert rows_read.value == len(SMALL_MARKET)


def test_transactions_from_interleaved_years_are_numbered_in_source_order(spark):
    days = [
        f"{year}-01-{day:02}" for day in range(28, 0, -1) for year in (2021, 2019, 2020)
    ]
    result = build.build_star(
        feed(spark, map(make_registration, days)), grain=Grain.TRANSACTION
    )
    expected = (
        int(day.replace("-", "")) for day in sorted(days, key=lambda day: day[:4])
    )
    assert rows(result.star.fact, "registration_key", "date_key") == list(
        enumerate(expected, 1)
    )


@pytest.mark.parametrize(
    "keys", [(1, 2, 2, 4), (1, 1, 4, 4), (1, 2, 3, 5), (1, None, 3, 4)]
)
def test_duplicate_or_missing_fact_keys_fail_quality_gate(spark, keys):
    schema = "registration_key BIGINT, registration_count BIGINT"
    with pytest.raises(QualityGateError, match="registration_key"):
        require_valid_fact(make_df(spark, [(key, 1) for key in keys], schema), 4)


def test_upsert_members_is_idempotent_and_checks_key_uniqueness(
    spark, small_market, tmp_path
):
    store = ReleaseStore(spark, tmp_path)
    star = small_market.star
    incoming_df = feed(spark, [make_registration("2022-01-01", model="PELLIX")])
    with store.publish() as draft:
        draft.write(MODEL.table, star[MODEL.table])
    inserted = [
        rows(upsert_members(incoming_df, store, MODEL, star.fact).filter("is_new"))
        for _ in range(2)
    ]
    assert inserted == [[(7, "Tavrino", "Pellix", True)], []]

    with store.publish() as draft:
        draft.write(MODEL.table, star[MODEL.table].withColumn(MODEL.key, F.lit(1)))
    with pytest.raises(QualityGateError, match="model_key"):
        upsert_members(incoming_df, store, MODEL, star.fact)


def test_apply_editions_produces_inserts_updates_and_deletes(spark, tmp_path):
    unchanged_rows = [
        make_registration("2019-01-01"),
        make_registration("2020-01-01"),
        make_registration("2021-01-01", 2019),
    ]
    old_edition = [
        make_registration("2021-01-01"),
        make_registration("2021-01-02"),
        make_registration("2022-01-01", 2021),
        make_registration("2020-01-01", 2021),
    ]
    new_edition = [make_registration("2021-01-01")] * 2 + [
        make_registration("2021-01-03"),
        make_registration("2021-01-02", maker="TAVRINO"),
    ]
    store = ReleaseStore(spark, tmp_path)
    rebuild_counts(feed(spark, unchanged_rows + old_edition), store)
    unchanged_partition_uri = store.current().partitions(DAILY_COUNTS)[201901].uri

    changes_df = apply_editions(feed(spark, new_edition), store)
    assert rows(changes_df, "date_reg", "old_count", "new_count", "change") == [
        (date(2020, 1, 1), 2, 1, "update"),
        (date(2021, 1, 1), 2, 3, "update"),
        (date(2021, 1, 3), 0, 1, "insert"),
        (date(2022, 1, 1), 1, 0, "delete"),
    ]
    assert rows(apply_editions(feed(spark, new_edition), store)) == []
    expected_df = count_cleaned(feed(spark, unchanged_rows + new_edition), DAILY_GRAIN)
    assert rows(store.read(DAILY_COUNTS).drop("month")) == rows(expected_df)
    assert (
        store.current().partitions(DAILY_COUNTS)[201901].uri == unchanged_partition_uri
    )


def test_restaging_validates_columns_and_uses_only_latest_edition(spark, tmp_path):
    staging = StagingArea(spark, tmp_path)
    staging.stage(
        YearlyTables(
            feed(
                spark,
                [make_registration("2019-01-01"), make_registration("2020-01-01")],
            )
        ),
        [2019, 2020],
    )
    edition_rows = [
        (2020, date(2021, month, 1), *make_registration(f"2020-0{month}-01")[1:])
        for month in (3, 5, 5, 4)
    ]
    editions_df = make_df(spark, edition_rows, EDITION_SCHEMA)
    with pytest.raises(InvalidHeaderError):
        restage_editions(editions_df.drop("state"), staging, [2019, 2020])
    for _ in range(2):
        staged_df = restage_editions(editions_df, staging, [2019, 2020]).rows()
        assert rows(staged_df, "date_reg") == [
            ("2019-01-01",),
            ("2020-05-01",),
            ("2020-05-01",),
        ]


@pytest.mark.parametrize("numbered", [True, False])
def test_rollup_parallelism_scales_with_fact_size(
    spark, monkeypatch, tmp_path, numbered
):
    monkeypatch.setattr(frames, "TASK_ROWS", 50)
    monkeypatch.setattr(build, "SPLIT_BYTES", 500)
    records = [
        make_registration(f"2020-01-{day}", model=f"M{n}")
        for day in range(10, 30)
        for n in range(40)
    ]
    feed(spark, records * 2).write.parquet(str(tmp_path / "feed"))
    raw_df = spark.read.parquet(str(tmp_path / "feed"))
    original_shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    fact_df = build.build_star(raw_df, numbered=numbered).star.fact
    assert rows(fact_df.groupBy("registration_count").count()) == [(2, len(records))]
    assert max(rows(fact_df.groupBy(F.input_file_name()).count(), "count")) <= (100,)
    assert spark.conf.get("spark.sql.shuffle.partitions") == original_shuffle_partitions
    if numbered:
        sorted_rows = rows(fact_df, *FACT_KEYS, "registration_key")
        assert [row[-1] for row in sorted_rows] == list(range(1, len(records) + 1))
