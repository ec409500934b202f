"""Build the calendar and label dimensions, or extend them while preserving surrogate keys."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platebook.functions.dates import to_date_key, to_month_key
from platebook.operators.frames import union_by_name
from platebook.operators.numbering import add_row_numbers
from platebook.operators.spellings import Spellings
from platebook.schema import CALENDAR, Dimension


def build_calendar(dates_df: DataFrame, start_col: str, end_col: str) -> DataFrame:
    """Return one row per day from the minimum `start_col` to the maximum `end_col` in `dates_df`.

    Days without registrations are included, because year-to-date and prior-year measures are
    defined on them too. The range is not padded to whole months.
    """
    date_range_df = dates_df.agg(
        F.sequence(F.min(start_col), F.max(end_col)).alias("days")
    )
    date_col = "full_date"
    return date_range_df.select(F.explode("days").alias(date_col)).select(
        to_date_key(date_col).alias(CALENDAR.key),
        date_col,
        F.year(date_col).alias("year"),
        F.quarter(date_col).alias("quarter"),
        F.date_format(date_col, "QQQ").alias("quarter_name"),
        F.month(date_col).alias("month_number"),
        F.monthname(date_col).alias("month_name"),
        F.date_format(date_col, "MMM yyyy").alias("month_year"),
        to_month_key(date_col).alias("month_year_sort"),
        F.dayofmonth(date_col).alias("day_of_month"),
        F.dayname(date_col).alias("day_name"),
        (F.weekday(date_col) >= 5).alias("is_weekend"),
    )


def extend_calendar(
    existing_df: DataFrame, dates_df: DataFrame, start_col: str, end_col: str
) -> DataFrame:
    """Extend `existing_df`, without gaps, to cover `start_col` to `end_col` in `dates_df`.

    Existing dates keep their keys. New dates get `yyyyMMdd` keys if the existing ones use that
    format; otherwise that value is offset by the maximum existing key to avoid collisions.
    """
    key = F.col(CALENDAR.key)
    uses_date_keys, max_key = existing_df.agg(
        F.every(key == to_date_key("full_date")), F.max(key)
    ).first()
    offset = max(max_key, 0) if uses_date_keys is False else 0
    all_dates_df = dates_df.select(start_col, end_col).union(
        existing_df.select("full_date", "full_date")
    )
    new_dates_df = build_calendar(all_dates_df, start_col, end_col).join(
        existing_df, "full_date", "left_anti"
    )
    return existing_df.unionByName(new_dates_df.withColumn(CALENDAR.key, key + offset))


def build_dimensions(spellings: Spellings) -> dict[Dimension, DataFrame]:
    """Build each dimension from `spellings`, with keys 1, 2, ... in label code-point order."""
    return {
        dimension: add_row_numbers(
            _distinct_members(spellings, dimension), dimension.attributes, dimension.key
        )
        for dimension in spellings.dimensions
    }


def extend_dimensions(
    spellings: Spellings,
    existing_dims: Mapping[Dimension, DataFrame],
    fact_df: DataFrame,
) -> dict[Dimension, DataFrame]:
    """Append the new members in `spellings` to `existing_dims`.

    New members get consecutive surrogate keys in code-point order, starting after the maximum key
    in the dimension or in `fact_df`. Reusing the key of an orphaned fact row would attribute that
    row's volume to an unrelated member.
    """
    key_cols = [dimension.key for dimension in existing_dims]
    used_keys_df = union_by_name([fact_df.select(*key_cols), *existing_dims.values()])
    max_keys = used_keys_df.agg(*(F.max(key).alias(key) for key in key_cols)).first()
    extended_dims = {}
    for dimension, dim_df in existing_dims.items():
        label_cols = list(dimension.attributes)
        new_members_df = _distinct_members(spellings, dimension).join(
            dim_df, label_cols, "left_anti"
        )
        keyed_df = add_row_numbers(
            new_members_df,
            label_cols,
            dimension.key,
            after=max_keys[dimension.key] or 0,
        )
        extended_dims[dimension] = dim_df.unionByName(keyed_df)
    return extended_dims


def _distinct_members(spellings: Spellings, dimension: Dimension) -> DataFrame:
    return spellings.of(dimension).select(*dimension.attributes).distinct()
