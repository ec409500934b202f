"""Post-load warehouse checks. They report violations without failing the job."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from platebook.operators.frames import union_by_name
from platebook.operators.star import StarSchema
from platebook.schema import (
    CALENDAR,
    DIMENSIONS,
    FACT_TABLE,
    FACT_KEYS,
    PRIMARY_KEYS,
    STATE,
    Dimension,
)


def primary_key_report(
    star: StarSchema, display_names: Mapping[str, str] | None = None
) -> DataFrame:
    """Return each table's row count and whether its primary key is unique and non-null.

    Parquet does not enforce key constraints, so they are checked here. `display_names` maps
    warehouse tables to the names shown in the report.
    """
    table_names = [(display_names or {}).get(table, table) for table in PRIMARY_KEYS]
    key_dfs = [
        star[table].selectExpr(
            f"{table_index} AS place", f"{key} AS key", "1 AS copies"
        )
        for table_index, (table, key) in enumerate(PRIMARY_KEYS.items())
    ]
    placeholder_df = star.fact.sparkSession.range(
        len(table_names), numPartitions=1
    ).selectExpr("CAST(id AS INT) AS place", "0 AS copies")
    occurrences = F.col("copies")
    has_key = F.isnotnull("key")
    return (
        union_by_name(
            [*key_dfs, placeholder_df]
        )  # Placeholders keep empty tables in the report.
        .groupBy("place", "key")
        .agg(F.sum(occurrences).alias("copies"))
        .groupBy("place")
        .agg(
            F.get(F.lit(table_names), "place").alias("table_name"),
            F.get(F.lit(list(PRIMARY_KEYS.values())), "place").alias("key_name"),
            F.sum(occurrences).alias("row_count"),
            F.sum(F.when(~has_key, occurrences)).alias("null_keys"),
            F.count("key").alias("distinct_keys"),
            F.count_if(has_key & (occurrences > 1)).alias("repeated_keys"),
        )
        .selectExpr("* EXCEPT (place)", "null_keys = 0 AND repeated_keys = 0 AS passed")
    )


def find_orphaned_keys(star: StarSchema) -> DataFrame:
    """Return foreign keys missing from their dimension, with fact row and registration counts."""
    fact_keys_df = (
        star.fact.unpivot(
            "registration_count", list(FACT_KEYS), "key_name", "key_value"
        )
        .groupBy("key_name", "key_value")
        .agg(
            F.count("*").alias("fact_rows"),
            F.sum("registration_count").alias("registrations"),
        )
    )
    dim_keys_df = union_by_name(
        star[dimension.table].select(
            F.lit(dimension.key).alias("key_name"),
            F.col(dimension.key).alias("key_value"),
        )
        for dimension in DIMENSIONS
    )
    # An anti join would be pushed below the aggregation and probe five times per fact row.
    joined_df = fact_keys_df.join(
        dim_keys_df.withColumn("known", F.lit(True)), ["key_name", "key_value"], "left"
    )
    return joined_df.filter(F.isnull("known")).drop("known")


def replacement_report(before: StarSchema, after: StarSchema) -> DataFrame:
    """Return each table's row counts before and after a load, and its current maximum key.

    The fact table also reports total `registrations` and `orphan_rows`, the number of rows with a
    foreign key missing from its dimension.
    """
    orphan_condition = " OR ".join(
        f"{dimension.attributes[0]} IS NULL" for dimension in DIMENSIONS
    )
    fact_metrics = [
        F.sum("registration_count").alias("registrations"),
        F.count_if(F.expr(orphan_condition)).alias("orphan_rows"),
    ]

    def summarise_table(table: str, key: str) -> DataFrame:
        table_df = after.flattened("left") if table == FACT_TABLE else after[table]
        return table_df.agg(
            F.lit(table).alias("table_name"),
            before[table].agg(F.count("*")).scalar().alias("rows_before"),
            F.count("*").alias("rows_after"),
            F.max(key).cast("bigint").alias("max_key"),
            *(fact_metrics if table == FACT_TABLE else []),
        )

    return union_by_name(
        summarise_table(table, key) for table, key in PRIMARY_KEYS.items()
    )


def find_coverage_gaps(
    star: StarSchema, dimension: Dimension = STATE, min_days: int = 3
) -> DataFrame:
    """Find gaps of at least `min_days` consecutive days where a dimension member has no fact rows.

    Gaps are derived from successive active dates, which avoids a cross join of members and days.
    Every member gets a sentinel active date one day after the calendar ends. It closes trailing
    gaps and gives a member with no fact rows a single gap spanning the whole calendar.
    """
    first_day, last_day = (F.lit(day).cast("date") for day in star.calendar_span())
    dim_df = star[dimension.table]
    active_dates_df = (
        star.fact.select(dimension.key, CALENDAR.key)
        .distinct()
        .join(star.calendar, CALENDAR.key)
        .select(dimension.key, "full_date")
        .union(dim_df.select(dimension.key, F.date_add(last_day, 1)))
    )
    prev_date = F.lag("full_date").over(
        Window.partitionBy(dimension.key).orderBy("full_date")
    )
    gaps_df = active_dates_df.select(
        dimension.key,
        F.coalesce(F.date_add(prev_date, 1), first_day).alias("first_day"),
        F.date_sub("full_date", 1).alias("last_day"),
    ).withColumn("days", F.datediff("last_day", "first_day") + 1)
    return (
        gaps_df.filter(F.col("days") >= max(min_days, 1))
        .join(dim_df, dimension.key)
        .select(*dimension.attributes, "first_day", "last_day", "days")
    )
