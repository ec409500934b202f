"""Anomaly detection on daily registration volumes per maker, per state and for the whole market.

A day's expected volume is a rolling level multiplied by seasonal factors for weekday, month and
month-end. Registrations arrive in batches, so each day is scored against a negative binomial
distribution whose dispersion is also estimated from the series. The model is refitted without the
flagged days, so that a faulty data delivery does not bias the baseline it is compared against.
"""

from datetime import date

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platebook.operators.frames import union_by_name
from platebook.operators.star import StarSchema
from platebook.operators.summaries import sum_by_grouping_sets
from platebook.schema import CALENDAR, FACT_TABLE, MODEL, STATE

# Scores are comparable to z-scores. A fleet order for a small maker can also exceed this threshold.
SCORE_THRESHOLD = 5.0

LEVEL_WINDOW_DAYS = 181
MONTH_END_DAYS = 3

# Minimum relative daily variation treated as normal noise, regardless of a series' volume.
BASELINE_VARIATION = 0.05

# Pseudo-count, in registrations, that shrinks each seasonal factor towards 1.
_FACTOR_PRIOR = 10.0
_MAX_FIT_ITERATIONS = 10

_ANOMALY_SCHEMA = (
    "subject STRING, member STRING, full_date DATE, registrations BIGINT, "
    "expected DOUBLE, score DOUBLE, finding STRING, settled BOOLEAN"
)


def detect_daily_anomalies(
    star: StarSchema, threshold: float = SCORE_THRESHOLD
) -> DataFrame:
    """Return one row per flagged series and day, with its volume, `expected` volume and `score`.

    `finding` is `spike` (such as a file delivered twice), `dip` (a partial delivery) or `silent`
    (a missing delivery). Consecutive zero-volume days are scored together, so that gaps are also
    detected in low-volume series. `settled` is false for a series whose flags had not converged by
    the last iteration, which happens when scores are very close to the threshold.
    """
    _, last_day = star.calendar_span()

    def flag_series(series_pdf: pd.DataFrame) -> pd.DataFrame:
        return _flag_anomalies(series_pdf, last_day, threshold)

    return (
        _build_daily_series(star)
        .groupBy("subject", "member")
        .applyInPandas(flag_series, _ANOMALY_SCHEMA)
    )


def _build_daily_series(star: StarSchema) -> DataFrame:
    """Aggregate daily volumes per maker, per state and for the market in one fact table scan.

    A fault that affects all makers and states equally may only be detectable in the market total.
    """
    grouping_sets = [(CALENDAR.key, MODEL.key), (CALENDAR.key, STATE.key)]
    by_model, by_state = (
        star.with_table(FACT_TABLE, totals_df)
        for totals_df in sum_by_grouping_sets(star.fact, grouping_sets).values()
    )
    volumes = {
        "maker": by_model.volume(["maker", "full_date"]),
        "state": by_state.volume(["state", "full_date"]),
        "market": by_state.volume(["full_date"]).withColumn("market", F.lit("All")),
    }
    series_df = union_by_name(
        daily_df.withColumnRenamed(subject, "member").withColumn(
            "subject", F.lit(subject)
        )
        for subject, daily_df in volumes.items()
    )
    # The series are small but CPU-intensive to fit, so repartition explicitly to use all cores.
    num_partitions = star.fact.sparkSession.sparkContext.defaultParallelism
    return series_df.repartition(num_partitions, "subject", "member")


def _flag_anomalies(
    series_pdf: pd.DataFrame, last_day: date, threshold: float
) -> pd.DataFrame:
    """Flag anomalies in one series, from its first registration to the end of the calendar."""
    observed_days = series_pdf["full_date"].to_numpy("datetime64[D]")
    days = np.arange(observed_days.min(), np.datetime64(last_day) + 1)
    volume = np.zeros(len(days))
    volume[(observed_days - days[0]).astype(int)] = series_pdf["registrations"]

    seasonal_indices = _seasonal_indices(days)
    inliers = np.ones(len(days), bool)
    for _ in range(_MAX_FIT_ITERATIONS):
        expected = _expected_volume(volume, seasonal_indices, inliers)
        score = _deviance_residuals(volume, expected, inliers)
        flagged = np.abs(score) >= threshold
        # Exclude spikes first: they inflate the baseline and make nearby days look like dips.
        spikes = inliers & (score >= threshold)
        next_inliers = inliers & ~spikes if spikes.any() else ~flagged
        converged = (next_inliers == inliers).all()
        if converged or not volume[next_inliers].any():
            break
        inliers = next_inliers

    finding = np.select([volume == 0, score > 0], ["silent", "spike"], "dip")
    return pd.DataFrame(
        {
            "subject": series_pdf["subject"].iat[0],
            "member": series_pdf["member"].iat[0],
            "full_date": days[flagged].astype(object),
            "registrations": volume[flagged].astype("int64"),
            "expected": expected[flagged],
            "score": score[flagged],
            "finding": finding[flagged],
            "settled": converged,
        }
    )


def _seasonal_indices(days: np.ndarray) -> list[np.ndarray]:
    """Return the weekday index, month index and month-end indicator of each day."""
    months = days.astype("datetime64[M]")
    is_month_end = (days + MONTH_END_DAYS).astype("datetime64[M]") != months
    return [days.astype(int) % 7, months.astype(int) % 12, is_month_end.astype(int)]


def _expected_volume(
    volume: np.ndarray, seasonal_indices: list[np.ndarray], inliers: np.ndarray
) -> np.ndarray:
    inlier_volume = volume * inliers
    seasonality = np.ones(len(volume))
    level = _rolling_level(inlier_volume, seasonality * inliers)
    for indices in seasonal_indices:
        actual = np.bincount(indices, inlier_volume) + _FACTOR_PRIOR
        fitted = np.bincount(indices, level * seasonality * inliers) + _FACTOR_PRIOR
        seasonality *= (actual / fitted)[indices]
    return seasonality * _rolling_level(inlier_volume, seasonality * inliers)


def _rolling_level(volume: np.ndarray, exposure: np.ndarray) -> np.ndarray:
    """Return centred rolling volume per unit of exposure; long gaps fall back to the series mean."""
    day = np.arange(len(volume))
    half_window = LEVEL_WINDOW_DAYS // 2
    start = (day - half_window).clip(0)
    stop = (day + half_window + 1).clip(None, len(day))

    def rolling_sum(values: np.ndarray) -> np.ndarray:
        prefix_sums = np.concatenate([[0], values.cumsum()])
        return prefix_sums[stop] - prefix_sums[start]

    return (rolling_sum(volume) + volume.sum() / exposure.sum()) / (
        rolling_sum(exposure) + 1
    )


def _deviance_residuals(
    volume: np.ndarray, expected: np.ndarray, inliers: np.ndarray
) -> np.ndarray:
    """Return the signed square root of each day's negative binomial deviance."""
    squared_errors = ((volume - expected) ** 2)[inliers]
    # Cap the largest errors so that one huge spike cannot mask itself by inflating the dispersion.
    cap = np.quantile(squared_errors[volume[inliers] > 0], 0.99, method="lower")
    overdispersion = max(
        np.minimum(squared_errors, cap).sum() / expected[inliers].sum() - 1, 1.0
    )
    shape = expected / (overdispersion + BASELINE_VARIATION**2 * expected)
    deviance = 2 * (
        volume * np.log(np.maximum(volume, 1) / expected)
        - (volume + shape) * np.log((volume + shape) / (expected + shape))
    )
    is_zero = volume == 0
    run_ids = np.cumsum(~is_zero)
    deviance = np.where(
        is_zero, np.bincount(run_ids, deviance * is_zero)[run_ids], deviance
    )
    return np.sign(volume - expected) * np.sqrt(deviance.clip(0))
