"""Impute unknown fuel types from a vehicle's maker, model and body type."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platebook.operators.cleaning import count_by_labels, filter_valid_dates
from platebook.operators.standings import with_percentage
from platebook.runtime.scratch import materialise
from platebook.schema import UNKNOWN
from platebook.settings import DEFAULT_YEARS, YearRange

VEHICLE_COLUMNS = ("maker", "model", "type")

# (grouping columns, minimum training rows) for predicting the most common fuel, most specific
# first. If no level has enough rows, the prediction falls back to the whole market.
FALLBACK_LEVELS = ((VEHICLE_COLUMNS, 30), (("maker", "model"), 1), (("maker",), 5))

# Per-year decay of the training weights, since a model's engine options change over time.
YEARLY_DECAY = 0.7


def predict_fuels(raw_df: DataFrame, years: YearRange = DEFAULT_YEARS) -> DataFrame:
    """Return `predicted_fuel`, `unknown_rows` and holdout counts per maker, model and type.

    The last of `years` is the holdout set: `test_rows` counts its rows with a known fuel, and
    `test_hits` counts those that were predicted correctly.
    """
    counts_df = _yearly_counts(raw_df, years)
    is_test_row = _is_known_fuel() & (F.col("year") == years.last)
    return (
        _with_prediction(counts_df, last_training_year=years.last - 1)
        .groupBy(*VEHICLE_COLUMNS, "predicted_fuel")
        .agg(
            _sum_registrations_if(~_is_known_fuel()).alias("unknown_rows"),
            _sum_registrations_if(is_test_row).alias("test_rows"),
            _sum_registrations_if(
                is_test_row & (F.col("fuel") == F.col("predicted_fuel"))
            ).alias("test_hits"),
        )
        .select(
            *VEHICLE_COLUMNS, "unknown_rows", "test_rows", "predicted_fuel", "test_hits"
        )
    )


def impute_fuel_mix(raw_df: DataFrame, years: YearRange = DEFAULT_YEARS) -> DataFrame:
    """Return the yearly fuel mix, with unknown fuels imputed by a model trained on all years."""
    predicted_df = _with_prediction(
        _yearly_counts(raw_df, years), last_training_year=years.last
    )
    is_imputed = ~_is_known_fuel() & F.isnotnull("predicted_fuel")
    imputed_df = predicted_df.withColumns(
        {
            "inferred": is_imputed,
            "fuel": F.when(is_imputed, F.col("predicted_fuel")).otherwise(
                F.col("fuel")
            ),
        }
    )
    fuel_mix_df = imputed_df.groupBy("year", "fuel").agg(
        F.sum("registration_count").alias("registrations"),
        _sum_registrations_if(F.col("inferred")).alias("inferred_registrations"),
    )
    return with_percentage(fuel_mix_df, "pct_of_year", within=["year"], few=True)


def _yearly_counts(raw_df: DataFrame, years: YearRange) -> DataFrame:
    valid_df = filter_valid_dates(raw_df, years).withColumn("year", F.year("date_reg"))
    return materialise(
        count_by_labels(valid_df, [*VEHICLE_COLUMNS, "fuel", "year"]), "fuel-counts"
    )


def _with_prediction(counts_df: DataFrame, last_training_year: int) -> DataFrame:
    age = last_training_year - F.col("year")
    train_df = counts_df.filter(_is_known_fuel() & (age >= 0)).withColumn(
        "weight", F.col("registration_count") * _recency_weight(age)
    )
    prediction_cols = [f"guess_{level}" for level in range(len(FALLBACK_LEVELS))]
    for prediction_col, (group_cols, min_rows) in zip(prediction_cols, FALLBACK_LEVELS):
        predictions_df = _most_common_fuel(train_df, group_cols, min_rows).toDF(
            *group_cols, prediction_col
        )
        counts_df = counts_df.join(predictions_df.dropna(), list(group_cols), "left")
    default_fuel = _most_common_fuel(train_df, (), 1).scalar()
    return counts_df.withColumn(
        "predicted_fuel", F.coalesce(*prediction_cols, default_fuel)
    ).drop(*prediction_cols)


def _is_known_fuel() -> Column:
    return ~F.col("fuel").isin(UNKNOWN, "")


def _recency_weight(age: Column) -> Column:
    """Return an integer weight, so that sums and ties do not depend on summation order."""
    return F.ceil(1_000 * F.pow(YEARLY_DECAY, age))


def _sum_registrations_if(condition: Column) -> Column:
    return F.sum(F.when(condition, F.col("registration_count")).otherwise(0))


def _most_common_fuel(
    train_df: DataFrame, group_cols: Sequence[str], min_rows: int
) -> DataFrame:
    """Return each group's highest-weighted fuel, or null below `min_rows`. Ties break by name."""
    fuel_totals_df = train_df.groupBy(*group_cols, "fuel").agg(
        F.sum("weight").alias("weight"), F.sum("registration_count").alias("rows")
    )
    top_fuel = F.min(F.struct(-F.col("weight"), "fuel"))["fuel"]
    return fuel_totals_df.groupBy(*group_cols).agg(
        F.when(F.sum("rows") >= min_rows, top_fuel).alias("fuel")
    )
