"""Scratch storage for intermediate tables in the cluster's shared checkpoint directory."""

import tempfile
from threading import Lock
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from platebook.errors import PlatebookError
from platebook.runtime.location import StoragePath, ManagedFolder
from platebook.runtime.session import is_local_mode

_application_folders: dict[tuple[str, str], str] = {}
_table_folders: WeakKeyDictionary[DataFrame, ManagedFolder] = WeakKeyDictionary()
_lock = Lock()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path that all executors can access and that is deleted on application exit."""
    return _new_folder(spark, prefix).uri


def materialise(df: DataFrame, prefix: str) -> DataFrame:
    """Write `df` to scratch storage as Parquet and return a DataFrame that reads it back.

    Unlike a cache, the result survives executor loss, needs no unpersist, supports column
    pruning, and gives the planner accurate size statistics for choosing join strategies.
    """
    spark = df.sparkSession
    folder = _new_folder(spark, prefix)
    df.write.parquet(folder.uri)
    materialised_df = spark.read.schema(df.schema).parquet(folder.uri)
    _table_folders[materialised_df] = folder
    return materialised_df


def drop_materialised(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames returned by `materialise`; do not read them afterwards."""
    for df in dfs:
        _table_folders.pop(df).remove()


def _new_folder(spark: SparkSession, prefix: str) -> ManagedFolder:
    with _lock:
        scratch_root = _get_scratch_root(spark)
        key = (spark.sparkContext.applicationId, scratch_root)
        if key not in _application_folders:
            folder = ManagedFolder(StoragePath(spark, scratch_root), "platebook-")
            folder.remove_at_exit()
            _application_folders[key] = folder.uri
        return ManagedFolder(
            StoragePath(spark, _application_folders[key]), f"{prefix}-"
        )


def _get_scratch_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local_mode(spark):
        raise PlatebookError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return f"file:{tempfile.gettempdir()}"
