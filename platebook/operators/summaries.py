"""Aggregate registration counts by a single grouping or by grouping sets."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platebook.operators.frames import fits_broadcast
from platebook.runtime.concurrency import map_concurrently
from platebook.runtime.location import StoragePath
from platebook.runtime.scratch import new_scratch_path

Grouping = tuple[str, ...]


def sum_by(df: DataFrame, columns: Sequence[Column | str]) -> DataFrame:
    """Sum `registration_count` grouped by `columns`."""
    return df.groupBy(*columns).agg(
        F.sum("registration_count").alias("registration_count")
    )


def sum_by_grouping_sets(
    df: DataFrame,
    groupings: Sequence[Grouping],
    derived_columns: Mapping[str, Column] | None = None,
) -> dict[Grouping, DataFrame]:
    """Compute `sum_by` for every grouping in one scan, evaluating `derived_columns` per group.

    Each summary is written to its own partition directory. A summary small enough to broadcast is
    coalesced to a single partition, so that downstream steps need no shuffle.
    """
    derived_columns = dict(derived_columns or {})
    columns = list(dict.fromkeys(name for grouping in groupings for name in grouping))
    aggregated_df = df.groupingSets(
        [list(grouping) for grouping in groupings], *columns
    ).agg(
        F.grouping_id().alias("summary"),
        F.sum("registration_count").alias("registration_count"),
    )
    output_df = aggregated_df.withColumns(derived_columns)
    spark = df.sparkSession
    output_path = StoragePath(spark, new_scratch_path(spark, "summaries"))
    output_df.write.parquet(output_path.uri, partitionBy="summary")

    def read_summary(grouping: Grouping) -> DataFrame:
        # A grouping ID has one bit per column, set if the column is not part of the grouping.
        grouping_id = int(
            "".join("0" if name in grouping else "1" for name in columns), 2
        )
        partition_path = output_path / f"summary={grouping_id}"
        partition_path.make_folder()
        schema = output_df.select(
            *grouping, *derived_columns, "registration_count"
        ).schema
        summary_df = spark.read.schema(schema).parquet(partition_path.uri)
        return summary_df.coalesce(1) if fits_broadcast(summary_df) else summary_df

    return map_concurrently(spark, read_summary, groupings)
