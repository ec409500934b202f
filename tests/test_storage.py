"""Tests for the release store, scratch directory, warehouse views and JDBC export."""

import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql.readwriter import DataFrameWriter
from platebook.errors import NoDataError
from platebook.plans.build import build_star
from platebook.queries.views import publish_views
from platebook.runtime.scratch import new_scratch_path
from platebook.sources.database import Database, embedded_url
from platebook.sources.releases import ReleaseStore
from tests.support import rows


@pytest.fixture
def store(spark, tmp_path):
    return ReleaseStore(spark, tmp_path / "a store")


def publish(store, **tables):
    with store.publish() as draft:
        for table_name, row_count in tables.items():
            draft.write(table_name, store.spark.range(row_count))


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert new_scratch_path(spark, "test").startswith(checkpoint_dir)
    assert new_scratch_path(spark, "test") != new_scratch_path(spark, "test")


def test_read_before_first_release_raises(store):
    with pytest.raises(NoDataError):
        store.read("a")


def test_unchanged_tables_carry_over_to_next_release(store):
    publish(store, a=1, b=2)
    previous_df = store.read("a")
    publish(store, a=3)
    assert [df.count() for df in (previous_df, store.read("a"), store.read("b"))] == [
        1,
        3,
        2,
    ]


def test_failed_release_is_rolled_back(spark, store, tmp_path):
    publish(store, a=1)
    files_before = set(tmp_path.rglob("*"))
    with pytest.raises(ZeroDivisionError), store.publish() as draft:
        draft.write("a", spark.range(5))
        raise ZeroDivisionError
    assert store.read("a").count() == 1
    assert set(tmp_path.rglob("*")) == files_before


def test_second_commit_fails_on_concurrent_write(spark, store):
    with pytest.raises(FileExistsError), store.publish() as draft:
        draft.write("a", spark.range(1))
        publish(ReleaseStore(spark, store.root), a=2)
    assert store.read("a").count() == 2


def test_cleanup_deletes_only_own_unused_folders(spark, store):
    publish(ReleaseStore(spark, store.root), a=1)
    (other_run_folder,) = store.current().folders("a")
    for row_count in (2, 3):
        publish(store, a=row_count)
    assert len(store.unused_folders(keep_releases=1)) == 2
    store.discard_own_unused(keep_releases=1)
    assert store.unused_folders(keep_releases=1) == [other_run_folder.uri]
    assert store.read("a").count() == 3


def test_session_views_include_appended_files(spark, awkward_dir, tmp_path):
    folder = shutil.copytree(
        awkward_dir, tmp_path / "a", ignore=shutil.ignore_patterns("wh_fact*")
    )
    (folder / "wh_fact.parquet").mkdir()
    shutil.copy(
        f"{awkward_dir}/wh_fact.parquet", folder / "wh_fact.parquet/first.parquet"
    )
    publish_views(spark, str(folder))
    count_before = spark.table("vw_registrations").count()
    shutil.copy(
        f"{awkward_dir}/wh_fact.parquet", folder / "wh_fact.parquet/second.parquet"
    )
    assert spark.table("vw_registrations").count() == 2 * count_before > 0


def test_export_rewrites_table_when_task_retry_duplicates_rows(spark, monkeypatch):
    original_jdbc, attempts = DataFrameWriter.jdbc, []

    def duplicate_first_write(writer, url, table, mode, properties):
        attempts.append(table)
        original_jdbc(writer, url, table, mode, properties)
        if len(attempts) == 1:
            original_jdbc(writer, url, table, "append", properties)

    monkeypatch.setattr(DataFrameWriter, "jdbc", duplicate_first_write)
    database = Database(spark, embedded_url(spark, "retry_test"))
    database.replace_table("numbers", spark.range(3))
    assert rows(database.query("SELECT * FROM numbers")) == [(0,), (1,), (2,)]
