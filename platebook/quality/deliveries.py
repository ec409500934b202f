"""Compare two deliveries of the same year after cleaning.

Registrations have no ID, so deliveries are compared by their counts per day, maker, model, state,
colour and fuel. A corrected row appears as one removal and one addition. Spelling changes that
normalise to the same label are not reported.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from platebook.operators.cleaning import count_cleaned
from platebook.operators.frames import union_by_name
from platebook.runtime.concurrency import map_concurrently
from platebook.runtime.scratch import materialise
from platebook.schema import DAILY_GRAIN
from platebook.settings import DEFAULT_YEARS, YearRange
from platebook.sources.landing import LandingFolder
from platebook.sources.yearly import LoadResult


def compare_formats(
    spark: SparkSession, landing_dir: object, years: YearRange = DEFAULT_YEARS
) -> DataFrame:
    """Diff the Parquet files against their CSV fallbacks for years readable in both formats."""

    def read_format(file_format: str) -> LoadResult:
        return LandingFolder(
            spark, landing_dir, [file_format], skip_rejected=True
        ).read(years)

    loads = map_concurrently(spark, read_format, ["parquet", "csv"]).values()
    common_years = set.intersection(
        *({file.year for file in load.taken} for load in loads)
    )
    raw_df = union_by_name(load.rows() for load in loads).filter(
        F.col("file_year").isin(*common_years)
    )
    counts_df = count_cleaned(raw_df, ["file_year", "file_format", *DAILY_GRAIN], years)
    diff_df = _diff_counts(counts_df, ["file_year"], F.col("file_format") == "csv")
    return diff_df.toDF(
        "file_year", "parquet_rows", "csv_rows", "only_in_parquet", "only_in_csv"
    )


def edition_history(
    first_editions_df: DataFrame,
    reissues_df: DataFrame,
    years: YearRange = DEFAULT_YEARS,
) -> DataFrame:
    """Count the registrations each reissued edition removed and added versus the previous one.

    This shows how long a year's data keeps changing, and therefore which years a load must refresh.
    """
    edition_keys = ["file_year", "issued_on"]
    prev_issued_on = F.lag("issued_on").over(
        Window.partitionBy("file_year").orderBy("issued_on")
    )
    issue_dates_df = (
        reissues_df.select(*edition_keys)
        .distinct()
        .withColumn("before", prev_issued_on)
    )
    edition_pairs_df = materialise(
        issue_dates_df.select(
            *edition_keys, F.explode(F.array("before", "issued_on")).alias("side")
        ),
        "editions",
    )
    reissued_years = [
        year for (year,) in edition_pairs_df.select("file_year").distinct().collect()
    ]
    raw_df = union_by_name(
        [reissues_df, first_editions_df.filter(F.col("file_year").isin(reissued_years))]
    )
    counts_df = count_cleaned(raw_df, [*edition_keys, *DAILY_GRAIN], years)
    paired_counts_df = (
        counts_df.withColumnRenamed("issued_on", "counted")
        .join(edition_pairs_df, "file_year")
        .filter("counted <=> side")
    )
    return _diff_counts(paired_counts_df, edition_keys, F.expr("side <=> issued_on"))


def _diff_counts(
    counts_df: DataFrame, group_cols: list[str], is_new: Column
) -> DataFrame:
    count = F.col("registration_count")
    pivoted_df = counts_df.groupBy(*group_cols, *DAILY_GRAIN).agg(
        F.sum(F.when(is_new, 0).otherwise(count)).alias("old"),
        F.sum(F.when(is_new, count).otherwise(0)).alias("new"),
    )
    return pivoted_df.groupBy(*group_cols).agg(
        F.sum("old").alias("registrations_before"),
        F.sum("new").alias("registrations_after"),
        F.expr("sum(greatest(old - new, 0))").alias("withdrawn"),
        F.expr("sum(greatest(new - old, 0))").alias("added"),
    )
