"""Resolve reissued yearly files. An edition is a full snapshot per `file_year` and `issued_on`."""

from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def get_latest_issue_dates(editions_df: DataFrame) -> dict[int, date]:
    """Return the latest issue date for each reissued year."""
    return dict(editions_df.groupBy("file_year").agg(F.max("issued_on")).collect())


def is_in_editions(issue_dates: dict[int, date]) -> Column:
    """Build a predicate matching these editions. Unlike a join, it is pushed down to the scan."""
    year = F.col("file_year")
    issued_on = F.col("issued_on")
    conditions = (
        (year == file_year) & (issued_on == issue_date)
        for file_year, issue_date in issue_dates.items()
    )
    return reduce(or_, conditions, F.lit(False))


def select_latest_editions(editions_df: DataFrame) -> DataFrame:
    """Return the rows of each year's latest edition."""
    return editions_df.filter(is_in_editions(get_latest_issue_dates(editions_df))).drop(
        "issued_on"
    )


def overlay_latest_editions(
    first_editions_df: DataFrame, editions_df: DataFrame
) -> DataFrame:
    """Replace each reissued year with its latest edition, leaving other years unchanged."""
    issue_dates = get_latest_issue_dates(editions_df)
    unchanged_df = first_editions_df.filter(~F.col("file_year").isin(list(issue_dates)))
    return unchanged_df.unionByName(
        editions_df.filter(is_in_editions(issue_dates)).drop("issued_on")
    )
