"""Logistic growth curves for the electric share of registrations, fitted per state."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platebook.operators.cleaning import count_by_labels, filter_valid_dates
from platebook.settings import DEFAULT_YEARS, SALES_CHANNELS, YearRange

ELECTRIC = "Electric"

_TOLERANCE = 1e-12
# Newton's method converges quadratically, so the error after a step this small is negligible.
_LAST_STEP = 1e-9
_MAX_STEPS = 200

_SCHEMA = (
    "state STRING, registrations BIGINT, electric_registrations BIGINT, "
    "start_share DOUBLE, yearly_odds_ratio DOUBLE"
)


def fit_adoption_curves(
    raw_df: DataFrame,
    years: YearRange = DEFAULT_YEARS,
    channels: Sequence[str] = SALES_CHANNELS,
) -> DataFrame:
    """Fit a maximum-likelihood logistic curve to each state's electric share over time.

    Sales `channels` listed as states are excluded. `start_share` is the fitted share in the first
    January of `years`, and `yearly_odds_ratio` is the factor by which the odds grow per year. Both
    are null unless electric and non-electric registrations overlap in time, since no finite fit
    exists otherwise. Monthly counts are sufficient statistics for the likelihood.
    """
    month_index = (F.year("date_reg") - years.first) * 12 + F.month("date_reg") - 1
    valid_df = filter_valid_dates(raw_df, years).withColumn("month", month_index)
    count = F.col("registration_count")
    monthly_df = (
        count_by_labels(valid_df, ["state", "month", "fuel"])
        .groupBy("state", "month")
        .agg(
            F.sum(count).alias("cars"),
            F.sum(F.when(F.col("fuel") == ELECTRIC, count).otherwise(0)).alias(
                "electric"
            ),
        )
    )
    # Filter after fitting: predicate pushdown would otherwise clean `state` for every scanned row.
    curves_df = monthly_df.groupBy("state").applyInPandas(_fit_state, _SCHEMA)
    return curves_df.where(~F.col("state").isin(list(channels)))


def _fit_state(months: pd.DataFrame) -> pd.DataFrame:
    time = months["month"].to_numpy() / 12
    cars = months["cars"].to_numpy()
    electric = months["electric"].to_numpy()
    start_share = odds_ratio = None
    if _ranges_overlap(time[electric > 0], time[electric < cars]):
        intercept, slope = _fit_logistic(time, cars, electric)
        start_share = _sigmoid(intercept)
        odds_ratio = np.exp(slope)
    state = months["state"].iat[0]
    return pd.DataFrame([(state, cars.sum(), electric.sum(), start_share, odds_ratio)])


def _ranges_overlap(one: np.ndarray, other: np.ndarray) -> bool:
    return bool(
        len(one) and len(other) and one.min() < other.max() and other.min() < one.max()
    )


def _sigmoid(logit: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logit))


def _fit_logistic(
    time: np.ndarray, trials: np.ndarray, successes: np.ndarray
) -> np.ndarray:
    """Fit intercept and slope by Newton's method, halving any step that lowers the likelihood."""
    design = np.column_stack([np.ones_like(time), time])

    def loss(weights: np.ndarray) -> float:
        logit = design @ weights
        return successes @ np.logaddexp(0, -logit) + (
            trials - successes
        ) @ np.logaddexp(0, logit)

    weights = np.array([np.log(successes.sum() / (trials - successes).sum()), 0.0])
    for _ in range(_MAX_STEPS):
        p_success = _sigmoid(design @ weights)
        p_failure = _sigmoid(-design @ weights)
        hessian = design.T @ (design * (trials * p_success * p_failure)[:, None])
        gradient = design.T @ (successes * p_failure - (trials - successes) * p_success)
        step = np.linalg.lstsq(hessian, gradient, rcond=None)[0]
        while loss(weights + step) > loss(weights) * (1 + _TOLERANCE):
            step /= 2
        weights += step
        if np.abs(step).max() <= _LAST_STEP * max(1.0, np.abs(weights).max()):
            return weights
    raise ArithmeticError(
        f"the adoption curve has not settled after {_MAX_STEPS} steps"
    )
