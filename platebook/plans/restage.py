"""Replace stale years in the staging area with their latest editions."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platebook.functions.dates import to_month_key
from platebook.operators.cleaning import filter_valid_dates
from platebook.operators.editions import select_latest_editions
from platebook.settings import DEFAULT_YEARS, YearRange
from platebook.sources.staging import StagingArea
from platebook.sources.yearly import LoadResult, YearlyTables


def restage_editions(
    editions_df: DataFrame, staging: StagingArea, years: Collection[int]
) -> LoadResult:
    """Stage the latest edition of each reissued year, and return those years along with `years`.

    The editions' schema is validated first. Each year is replaced atomically, so an interrupted
    refresh leaves every year at either its old or its new edition and is safe to rerun.
    """
    latest_editions = YearlyTables(select_latest_editions(editions_df))
    reissued_years = latest_editions.years()
    return staging.stage(
        latest_editions, sorted({*years, *reissued_years}), refresh=reissued_years
    )


def monthly_revisions(
    before_df: DataFrame, after_df: DataFrame, years: YearRange = DEFAULT_YEARS
) -> DataFrame:
    """Compare monthly registration counts between two snapshots of the raw feed."""
    before_dates_df = before_df.select("date_reg", F.lit(False).alias("revised"))
    combined_df = filter_valid_dates(
        before_dates_df.union(after_df.select("date_reg", F.lit(True))), years
    )
    return combined_df.groupBy(to_month_key("date_reg").alias("month_year_sort")).agg(
        F.count_if(~F.col("revised")).alias("registrations_before"),
        F.count_if("revised").alias("registrations_after"),
    )
