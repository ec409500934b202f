"""Look up surrogate keys by label."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platebook.operators.frames import fits_broadcast
from platebook.runtime.scratch import materialise
from platebook.schema import Dimension

# Number of hot keys to broadcast when the full lookup table is too large. Any other key then
# accounts for less than 1 / BUSIEST_ENTRIES of the rows.
BUSIEST_ENTRIES = 10_000


def attach_dimension_keys(
    cleaned_df: DataFrame, dimensions: Mapping[Dimension, DataFrame]
) -> DataFrame:
    """Add each dimension's surrogate key by exact label match; unmatched rows get null."""
    for dimension, dim_df in dimensions.items():
        cleaned_df = join_lookup(cleaned_df, dim_df, dimension.attributes)
    return cleaned_df


def join_lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    label_cols: Sequence[str],
    use: str | None = None,
) -> DataFrame:
    """Left-join `lookup_df` on `label_cols`, using a broadcast join if it is small enough.

    A lookup table too large to broadcast consists mostly of one-off spellings, while a few hot keys
    match most rows. The hot keys are resolved with a broadcast join of bounded size, and only the
    evenly distributed remainder is shuffled. `use` optionally names a column of `lookup_df` with
    the row count per key, which avoids materialising and counting `rows` to find the hot keys.
    """
    join_keys = list(label_cols)
    entries_df = lookup_df.drop(use) if use else lookup_df
    if fits_broadcast(lookup_df):
        return rows.join(F.broadcast(entries_df), join_keys, "left")
    if use:
        ranked_keys_df = lookup_df.orderBy(F.desc(use))
    else:
        rows = materialise(rows, "lookup")
        ranked_keys_df = rows.groupBy(*join_keys).count().orderBy(F.desc("count"))
    hot_keys_df = ranked_keys_df.limit(BUSIEST_ENTRIES).select(*join_keys).distinct()
    hot_lookup_df = materialise(
        hot_keys_df.join(entries_df.hint("merge"), join_keys, "left"), "busiest-entries"
    )
    hot_rows_df = rows.join(F.broadcast(hot_lookup_df), join_keys)
    cold_rows_df = rows.join(F.broadcast(hot_lookup_df), join_keys, "left_anti").join(
        entries_df.hint("merge"), join_keys, "left"
    )
    return hot_rows_df.unionByName(cold_rows_df)
