"""Assign consecutive row numbers without sorting a large table in a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platebook.operators.frames import fits_broadcast, get_partition_count
from platebook.operators.summaries import sum_by
from platebook.runtime.scratch import materialise

Ordering = Sequence[Column | str]

# monotonically_increasing_id stores a row's index within its partition in the low 33 bits.
_PARTITION_ROW_INDEX_SQL = f"(monotonically_increasing_id() & {(1 << 33) - 1})"


def add_row_numbers(
    df: DataFrame, order_by: Ordering, output_col: str, after: int = 0
) -> DataFrame:
    """Prepend `output_col` with consecutive row numbers from `after` + 1, ordered by `order_by`.

    A DataFrame too large to broadcast is range-partitioned on all ordering columns, so a hot date
    or maker is spread over many partitions. A row's number is its index within its partition plus
    the row counts of the preceding partitions. Range boundaries are sampled, so the partitioned
    data is materialised once to keep the counts and indexes consistent if tasks are retried.
    """
    if fits_broadcast(df):
        return _number_in_single_partition(df, order_by, output_col, after)
    return _number_range_partitions(
        df.repartitionByRange(*order_by), order_by, output_col, after
    )


def aggregate_and_number(
    counts_df: DataFrame,
    keys: Sequence[str],
    output_col: str,
    after: int = 0,
    rows: int | None = None,
) -> DataFrame:
    """Sum `registration_count` by `keys` and add row numbers, using one shuffle for both.

    There is no map-side aggregation, so `counts_df` must not be skewed on `keys`. The partition
    count is derived from `rows`, which defaults to `counts_df.count()`.
    """
    num_partitions = get_partition_count(
        counts_df.sparkSession, counts_df.count() if rows is None else rows
    )
    partitioned_df = counts_df.repartitionByRange(num_partitions, *keys)
    return _number_range_partitions(
        sum_by(partitioned_df, keys), keys, output_col, after
    )


def _number_range_partitions(
    partitioned_df: DataFrame, order_by: Ordering, output_col: str, after: int
) -> DataFrame:
    sorted_df = partitioned_df.sortWithinPartitions(*order_by)
    indexed_df = sorted_df.selectExpr(
        "*", "spark_partition_id() AS _slice", f"{_PARTITION_ROW_INDEX_SQL} AS _place"
    )
    materialised_df = materialise(indexed_df, output_col)
    partition_sizes = dict(materialised_df.groupBy("_slice").count().collect())
    preceding_partitions = range(max(partition_sizes, default=0))
    offsets = accumulate(
        (partition_sizes.get(index, 0) for index in preceding_partitions),
        initial=after + 1,
    )
    offset_sql = f"array({', '.join(f'{offset}L' for offset in offsets)})[_slice]"
    return materialised_df.selectExpr(
        f"{offset_sql} + _place AS {output_col}", "* EXCEPT (_slice, _place)"
    )


def top_n_rows(df: DataFrame, order_by: Ordering, limit: int) -> DataFrame:
    """Return the top `limit` rows with their `position`. Each task emits only its local top N."""
    return with_position(df.orderBy(*order_by).limit(limit), order_by)


def with_position(small_df: DataFrame, order_by: Ordering) -> DataFrame:
    """Prepend a 1-based `position` column to a DataFrame that is known to be small."""
    numbered_df = _number_in_single_partition(small_df, order_by, "position")
    return numbered_df.withColumn("position", F.col("position").cast("int"))


def natural_sort_key(column: Column | str) -> Column:
    """Build a sort key that orders embedded numbers by value, so `part-2` precedes `part-10`."""
    padded = F.regexp_replace(column, r"\d+", f"{'0' * 20}$0")
    return F.regexp_replace(padded, r"0*(\d{20,})", "$1")


def with_read_order(scan_df: DataFrame, output_col: str) -> DataFrame:
    """Add `output_col`, which increases with each row's position within its input split."""
    return scan_df.withColumn(output_col, F.monotonically_increasing_id())


def number_in_read_order(
    df: DataFrame, split_cols: Sequence[str], read_order_col: str, output_col: str
) -> DataFrame:
    """Prepend `output_col` with row numbers from 1 in the order the rows were read.

    `split_cols` identify and order the input splits, using natural sort order for file names.
    `read_order_col` is the column added by `with_read_order`. Rows from different splits may be
    interleaved in `df`.
    """
    sort_key = natural_sort_key(F.struct(*split_cols).cast("string"))
    splits_df = materialise(
        df.select(*split_cols).distinct().withColumn("_name", sort_key), "splits"
    )
    ranked_splits_df = add_row_numbers(
        splits_df, ["_name", *split_cols], "_split"
    ).drop("_name")
    return add_row_numbers(
        df.join(ranked_splits_df, list(split_cols)),
        ["_split", read_order_col],
        output_col,
    ).drop("_split")


def _number_in_single_partition(
    small_df: DataFrame, order_by: Ordering, output_col: str, after: int = 0
) -> DataFrame:
    sorted_df = small_df.coalesce(1).sortWithinPartitions(*order_by)
    return sorted_df.selectExpr(
        f"{_PARTITION_ROW_INDEX_SQL} + {after + 1}L AS {output_col}", "*"
    )
