"""Clean raw registrations by validating dates and normalising labels.

The feed has no primary key. Identical rows are separate registrations and are not deduplicated.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platebook.functions.dates import parse_iso_date
from platebook.functions.labels import normalise_label
from platebook.operators.summaries import sum_by
from platebook.schema import LABEL_COLUMNS
from platebook.settings import DEFAULT_YEARS, YearRange


def is_in_years(date_col: str, years: YearRange) -> Column:
    """Check whether `date_col` is in `years`. Unlike BETWEEN, this evaluates the column once."""
    return F.expr(f"year({date_col}) IN ({', '.join(map(str, years))})")


def filter_valid_dates(
    raw_df: DataFrame, years: YearRange = DEFAULT_YEARS
) -> DataFrame:
    """Parse `date_reg` and keep rows with a valid date in `years`, regardless of source file."""
    valid_df = (
        raw_df.withColumn("_day", parse_iso_date("date_reg"))
        .filter(is_in_years("_day", years))
        .drop("_day")
    )
    # A plain cast is enough here; reusing `_day` would repeat the validation in the projection.
    return valid_df.withColumn("date_reg", F.expr("try_cast(date_reg AS DATE)"))


def normalise_labels(df: DataFrame) -> DataFrame:
    """Normalise whichever of the six label columns are present in `df`."""
    existing_cols = df.columns
    return df.withColumns(
        {name: normalise_label(name) for name in LABEL_COLUMNS if name in existing_cols}
    )


def clean(raw_df: DataFrame, years: YearRange = DEFAULT_YEARS) -> DataFrame:
    """Return one cleaned row per valid registration. Needs no shuffle and supports streaming."""
    return normalise_labels(filter_valid_dates(raw_df, years))


def count_by_labels(
    valid_df: DataFrame, group_cols: Sequence[str], partial: bool = False
) -> DataFrame:
    """Return `registration_count` grouped by `group_cols`, with label columns normalised.

    This is equivalent to cleaning every row and then counting. Pre-aggregating on the raw values
    runs the string normalisation once per distinct spelling, and reduces hot keys map-side before
    the shuffle.

    With `partial`, a group keeps one row per raw spelling. That saves a shuffle when the counts
    are aggregated again downstream.
    """
    raw_counts_df = valid_df.groupBy(*group_cols).agg(
        F.count("*").alias("registration_count")
    )
    normalised_df = normalise_labels(raw_counts_df)
    return normalised_df if partial else sum_by(normalised_df, group_cols)


def count_cleaned(
    raw_df: DataFrame,
    group_cols: Sequence[str],
    years: YearRange = DEFAULT_YEARS,
    partial: bool = False,
) -> DataFrame:
    """Apply `count_by_labels` to the registrations with a valid date in `years`."""
    return count_by_labels(filter_valid_dates(raw_df, years), group_cols, partial)


def with_valid_date(raw_df: DataFrame, years: YearRange = DEFAULT_YEARS) -> DataFrame:
    """Parse `date_reg`, setting it to null in rows that `filter_valid_dates` would drop."""
    parsed_df = raw_df.withColumn("date_reg", parse_iso_date("date_reg"))
    return parsed_df.withColumn(
        "date_reg", F.when(is_in_years("date_reg", years), F.col("date_reg"))
    )


def summarise_files(counts_df: DataFrame) -> DataFrame:
    """Return `raw_rows`, `cleaned_rows` and the valid `first_day` and `last_day` per `file_year`.

    `counts_df` is the output of `with_valid_date` with a `registration_count` column.
    """
    return counts_df.groupBy("file_year").agg(
        F.sum("registration_count").alias("raw_rows"),
        F.expr("sum(IF(date_reg IS NULL, 0, registration_count))").alias(
            "cleaned_rows"
        ),
        F.min("date_reg").alias("first_day"),
        F.max("date_reg").alias("last_day"),
    )
