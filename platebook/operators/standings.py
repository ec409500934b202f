"""Add group totals, percentages of the total, and ranks within a group.

The input has one row per member and period, with `registrations`. Set `few` if members are known
to have low cardinality, in which case a window function is used. Otherwise a period's members
must not be shuffled into one task, so the metrics are aggregated separately and joined back.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from platebook.functions.ratios import percent
from platebook.runtime.scratch import materialise


def with_group_total(
    df: DataFrame,
    output_column: str,
    within: Sequence[str],
    few: bool,
    of: str = "registrations",
) -> DataFrame:
    """Set `output_column` to the sum of column `of` over each `within` group."""
    if few:
        return df.withColumn(output_column, F.sum(of).over(Window.partitionBy(*within)))
    materialised_df = materialise(df, "standings")
    totals_df = materialised_df.groupBy(*within).agg(F.sum(of))
    if not within:
        return materialised_df.withColumn(output_column, totals_df.scalar())
    return _join_null_safe(materialised_df, totals_df, within, output_column)


def with_percentage(
    df: DataFrame, output_column: str, within: Sequence[str], few: bool
) -> DataFrame:
    """Add each row's registrations as a percentage of its `within` group's total."""
    with_total_df = with_group_total(df, output_column, within, few)
    return with_total_df.withColumn(
        output_column, percent("registrations", output_column)
    )


def with_rank(
    df: DataFrame, output_column: str, within: Sequence[str], few: bool
) -> DataFrame:
    """Add each row's SQL `RANK` in its `within` group, by descending registrations.

    At high cardinality most members share the same small counts, so only distinct counts are
    sorted.
    """
    rank_window = Window.partitionBy(*within).orderBy(F.desc("registrations"))
    if few:
        return df.withColumn(output_column, F.rank().over(rank_window))
    materialised_df = materialise(df, "standings")
    join_keys = [*within, "registrations"]
    rank = F.sum("count").over(rank_window) - F.col("count") + 1
    ranks_df = (
        materialised_df.groupBy(join_keys).count().select(*join_keys, rank.cast("int"))
    )
    return _join_null_safe(materialised_df, ranks_df, join_keys, output_column)


def _join_null_safe(
    df: DataFrame, metrics_df: DataFrame, on: Sequence[str], output_column: str
) -> DataFrame:
    """Join on a struct key so that nulls compare equal, as they do in window partitions."""
    join_key = F.struct(*on).alias("_group")
    keyed_metrics_df = metrics_df.toDF(*on, "_figure").select(join_key, "_figure")
    joined_df = df.select("*", join_key).join(keyed_metrics_df, "_group")
    return joined_df.withColumn(output_column, F.col("_figure")).drop(
        "_group", "_figure"
    )
