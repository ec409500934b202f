"""DataFrame utilities shared by several operators."""

from collections.abc import Iterable
from functools import reduce
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructType

# Files this many times smaller than the broadcast threshold are assumed to fit without a scan.
_SURELY_SMALL = 128
_FIELD_BYTES = 8
# Target rows per task. Grouping and sorting this many narrow rows takes a few hundred megabytes.
TASK_ROWS = 1_000_000

_size_cache: WeakKeyDictionary[DataFrame, int] = WeakKeyDictionary()


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame. `limit(0)` lets the optimiser avoid starting a Python worker."""
    return spark.createDataFrame([], schema).limit(0)


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the frame's rows take no more than `spark.sql.autoBroadcastJoinThreshold`.

    The planner's figure comes from compressed files, in which long and repetitive labels take a
    small part of their size. So a frame that passes by that figure has its rows and text measured.
    """
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    estimated_bytes = int(
        str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    if estimated_bytes > threshold or estimated_bytes * _SURELY_SMALL <= threshold:
        return estimated_bytes <= threshold
    if df not in _size_cache:
        _size_cache[df] = _uncompressed_bytes(df)
    return _size_cache[df] <= threshold


def get_partition_count(spark: SparkSession, rows: int) -> int:
    """Return a partition count that uses all cores, with at most about `TASK_ROWS` rows each."""
    cores = spark.sparkContext.defaultParallelism
    return cores * max(-(-rows // (TASK_ROWS * cores)), 1)


def estimate_scan_bytes(df: DataFrame) -> int:
    """Estimate the total size of the tables that `df` scans, ignoring those without statistics."""
    default_size = (
        df.sparkSession._jsparkSession.sessionState().conf().defaultSizeInBytes()
    )
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = (
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )
    return sum(size for size in sizes if size < default_size)


def _uncompressed_bytes(small: DataFrame) -> int:
    fields = small.schema.fields
    non_numeric_cols = [
        small[i]
        for i, f in enumerate(fields)
        if not isinstance(f.dataType, NumericType)
    ]
    string_bytes = (
        F.zeroifnull(F.octet_length(column.cast("string")))
        for column in non_numeric_cols
    )
    row_bytes = sum(string_bytes, F.lit(_FIELD_BYTES * (len(fields) + 1)))
    return small.coalesce(1).agg(F.sum(row_bytes)).collect()[0][0] or 0
