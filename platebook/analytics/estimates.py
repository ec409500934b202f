"""Approximate queries on a raw feed or the warehouse that cost far less than the full job."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platebook.operators.cleaning import (
    clean,
    count_by_labels,
    count_cleaned,
    filter_valid_dates,
)
from platebook.operators.star import StarSchema
from platebook.operators.summaries import sum_by
from platebook.runtime.scratch import materialise
from platebook.schema import CALENDAR, DAILY_GRAIN, FACT_TABLE, MODEL, STATE
from platebook.settings import DEFAULT_YEARS, YearRange

# 2^14 registers give a relative standard error of about 0.8%.
HLL_PRECISION_BITS = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def estimate_load_size(
    raw_df: DataFrame, years: YearRange = DEFAULT_YEARS
) -> DataFrame:
    """Estimate the number of makers, models and fact rows that a load would produce per year.

    Only fixed-size HyperLogLog sketches are shuffled, whereas the load shuffles every fact row.
    """
    key_columns = {
        "makers": ("maker",),
        "models": MODEL.attributes,
        "fact_rows": DAILY_GRAIN,
    }
    hashed_df = clean(raw_df, years).select(
        F.year("date_reg").alias("year"),
        *(F.xxhash64(*columns).alias(name) for name, columns in key_columns.items()),
    )
    sketches = {
        name: F.hll_sketch_agg(name, HLL_PRECISION_BITS) for name in key_columns
    }
    return hashed_df.groupBy("year").agg(
        F.count("*").alias("registrations"),
        *(
            F.hll_sketch_estimate(sketch).alias(name)
            for name, sketch in sketches.items()
        ),
    )


def find_frequent_combinations(
    raw_df: DataFrame,
    labels: Sequence[str] = ("maker", "model", "colour"),
    min_share: float = 0.005,
    years: YearRange = DEFAULT_YEARS,
) -> DataFrame:
    """Return the combinations of `labels` that make up at least `min_share` of all registrations.

    A heavy-hitter sketch would need every row cleaned first. Pre-aggregating the raw values
    map-side is cheaper, and also makes the counts exact.
    """
    counts_df = materialise(count_cleaned(raw_df, labels, years), "combinations")
    total = counts_df.agg(F.sum("registration_count")).scalar()
    return counts_df.select(
        *labels,
        F.col("registration_count").alias("estimated_registrations"),
        total.alias("total_registrations"),
    ).filter(
        F.try_divide("estimated_registrations", "total_registrations") >= min_share
    )


def estimate_maker_shares(
    raw_df: DataFrame,
    fraction: float = 0.1,
    seed: int = 7,
    years: YearRange = DEFAULT_YEARS,
) -> DataFrame:
    """Estimate yearly maker volumes and shares from a random sample taken before cleaning."""
    sample_df = filter_valid_dates(
        raw_df.select("date_reg", "maker").sample(fraction, seed), years
    )
    counts_df = count_by_labels(
        sample_df.withColumn("year", F.year("date_reg")), ["year", "maker"]
    )
    sample_count = F.col("registration_count")
    yearly_totals_df = counts_df.groupBy("year").agg(
        F.sum(sample_count).alias("in_year")
    )
    return counts_df.join(F.broadcast(yearly_totals_df), "year").select(
        "year",
        "maker",
        sample_count.alias("sampled_rows"),
        F.round(sample_count / fraction)
        .cast("bigint")
        .alias("estimated_registrations"),
        (sample_count / F.col("in_year")).alias("estimated_share"),
    )


def estimate_daily_volume_quantiles(
    star: StarSchema, quantiles: Mapping[str, float] = QUANTILES
) -> DataFrame:
    """Estimate quantiles of daily model volume per year and state, ignoring days without volume."""
    daily_df = sum_by(star.fact, [CALENDAR.key, STATE.key, MODEL.key])
    model_days_df = star.with_table(FACT_TABLE, daily_df).labelled(
        ["year", "state", "model"]
    )
    percentiles = F.percentile_approx(
        "registration_count", list(quantiles.values()), QUANTILE_ACCURACY
    )
    quantiles_df = model_days_df.groupBy("year", "state").agg(
        F.count("*").alias("model_days"), percentiles.alias("at")
    )
    quantile_columns = (
        F.col("at")[index].alias(name) for index, name in enumerate(quantiles)
    )
    return quantiles_df.select("year", "state", "model_days", *quantile_columns)
