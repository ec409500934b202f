"""Profile how cleaning affects the raw data, and validate CSV headers and lines."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platebook.functions.csv_text import count_fields, has_malformed_quotes, is_blank
from platebook.functions.dates import parse_iso_date
from platebook.functions.labels import normalise_label, strip_whitespace
from platebook.schema import (
    DATE_ALIAS,
    LABEL_COLUMNS,
    OPTIONAL_COLUMNS,
    REQUIRED_COLUMNS,
)
from platebook.settings import DEFAULT_YEARS, YearRange

LINE_CLASSES = ("blank", "bad_quotes", "too_long", "too_short", "sound")


def profile_date_parsing(raw_df: DataFrame) -> DataFrame:
    """Return each distinct date string with its parsed date, which is null if it is invalid."""
    date_counts_df = raw_df.groupBy(F.col("date_reg").alias("raw_date")).agg(
        F.count("*").alias("row_count")
    )
    return date_counts_df.select(
        "raw_date", parse_iso_date("raw_date").alias("parsed_date"), "row_count"
    )


def label_spellings(raw_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Return each distinct raw value in the six label columns with its normalised label."""
    return (
        raw_df.unpivot(
            list(group_cols), list(LABEL_COLUMNS), "column_name", "raw_value"
        )
        .groupBy(*group_cols, "column_name", "raw_value")
        .agg(
            normalise_label("raw_value").alias("clean_value"),
            F.count("*").alias("row_count"),
        )
    )


def label_profile(raw_df: DataFrame) -> DataFrame:
    """Profile nulls, blanks, distinct values and maximum length per yearly file and label column.

    Each aggregation rolls up the previous one, so the exact distinct counts need no second scan
    of the registrations.
    """
    group_cols = ("file_year", "column_name")
    label_stats_df = (
        label_spellings(raw_df, ["file_year"])
        .groupBy(*group_cols, "clean_value")
        .agg(
            F.sum("row_count").alias("row_count"),
            _count_rows_if(F.isnull("raw_value")).alias("null_rows"),
            F.count("raw_value").alias("raw_values"),
            F.max(F.length("raw_value")).alias("max_length"),
        )
    )
    return label_stats_df.groupBy(*group_cols).agg(
        F.sum("row_count").alias("row_count"),
        F.sum("null_rows").alias("null_rows"),
        _count_rows_if(F.col("clean_value") == "").alias("blank_rows"),
        F.sum("raw_values").alias("raw_values"),
        F.count("*").alias("clean_values"),
        F.max("max_length").alias("max_length"),
    )


def classify_rows_by_year(
    raw_df: DataFrame, years: YearRange = DEFAULT_YEARS
) -> DataFrame:
    """Count rows per file and row year (0 if invalid), with filter outcome and late-arrival flag."""
    counts_df = raw_df.groupBy(
        "file_year", F.zeroifnull(F.year(parse_iso_date("date_reg"))).alias("row_year")
    ).agg(F.count("*").alias("row_count"))
    row_year = F.col("row_year")
    outcome = (
        F.when(row_year == 0, "bad_date")
        .when(row_year.between(years.first, years.last), "kept")
        .otherwise("out_of_window")
    )
    is_late = (row_year > 0) & (row_year < F.col("file_year"))
    return counts_df.select(
        "file_year",
        "row_year",
        outcome.alias("outcome"),
        is_late.alias("is_late"),
        "row_count",
    )


def validate_headers(files_df: DataFrame) -> DataFrame:
    """Return each CSV file's conformed column names and whether a load would accept them."""
    raw_names = F.when(_has_header(), F.split("header_line", ",")).otherwise(F.array())
    headers_df = _filter_csv_files(files_df).withColumn(
        "names", F.transform(raw_names, _normalise_column_name)
    )
    uses_date_alias = F.array_contains("names", DATE_ALIAS) & ~F.array_contains(
        "names", "date_reg"
    )
    conformed_names = F.transform(
        "names",
        lambda name: F.when(
            uses_date_alias & (name == DATE_ALIAS), "date_reg"
        ).otherwise(name),
    )
    missing_required = F.array_except(F.lit(list(REQUIRED_COLUMNS)), "names")
    missing_optional = F.array_except(F.lit(list(OPTIONAL_COLUMNS)), "names")
    is_valid = (F.size(missing_required) == 0) & (
        F.array_distinct("names") == F.col("names")
    )
    return headers_df.withColumns(
        {"names": conformed_names, "date_renamed": uses_date_alias}
    ).select(
        "file_year",
        F.array_join("names", ",").alias("column_names"),
        "date_renamed",
        F.array_join(missing_required, ",").alias("missing_required"),
        F.array_join(missing_optional, ",").alias("defaulted"),
        is_valid.alias("accepted"),
    )


def audit_csv_lines(files_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    """Count each CSV file's lines by the first matching class in `LINE_CLASSES`.

    Lines are pre-aggregated by defect and field count, so a very large file cannot skew the join.
    """
    line_text = F.col("line_text")
    line_counts_df = lines_df.groupBy(
        "file_id",
        F.when(is_blank(line_text), "blank")
        .when(has_malformed_quotes(line_text), "bad_quotes")
        .alias("defect"),
        count_fields(line_text).alias("fields"),
    ).agg(F.count("*").alias("row_count"))
    header_width = F.when(_has_header(), F.size(F.split("header_line", ","))).otherwise(
        0
    )
    width_error = F.when(F.col("fields") > header_width, "too_long").when(
        F.col("fields") < header_width, "too_short"
    )
    return (
        _filter_csv_files(files_df)
        .join(line_counts_df, "file_id", "left")
        .withColumn("line_class", F.coalesce("defect", width_error, F.lit("sound")))
        .fillna(0, ["row_count"])
        .groupBy("file_id", "file_year")
        .agg(
            F.sum("row_count").alias("line_count"),
            *(
                _count_rows_if(F.col("line_class") == name).alias(name)
                for name in LINE_CLASSES
            ),
        )
        .drop("file_id")
    )


def _filter_csv_files(files_df: DataFrame) -> DataFrame:
    return files_df.filter(F.col("file_format") == "csv")


def _has_header() -> Column:
    return F.col("header_line") != ""


def _normalise_column_name(name: Column) -> Column:
    unquoted = F.regexp_replace(strip_whitespace(name), r'(?s)\A"(.*)"\z', "$1")
    return F.lower(strip_whitespace(unquoted))


def _count_rows_if(condition: Column) -> Column:
    return F.sum(F.when(condition, F.col("row_count")).otherwise(0))
