"""Adjust monthly volumes for the number of times each weekday occurs in the month."""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platebook.operators.star import StarSchema

_TOLERANCE = 1e-13
_MAX_STEPS = 10_000
# Looser final tolerance: when a factor tends to zero, convergence is too slow to reach _TOLERANCE.
_TOLERANCE_AT_LAST_STEP = 1e-6

_SCHEMA = "state STRING, month_year_sort INT, registrations BIGINT, adjusted_registrations DOUBLE"


def weekday_adjusted_volumes(star: StarSchema) -> DataFrame:
    """Return the actual and weekday-adjusted volume per state and month.

    Expected daily volume is modelled as a monthly level times a weekday factor, with the seven
    factors averaging 1. The adjusted volume is the level times the month's calendar days.
    """
    volumes_df = (
        star.labelled(["state", "month_year_sort", "full_date"])
        .groupBy("state", "month_year_sort")
        .agg(_sum_by_weekday(F.col("registration_count")).alias("volumes"))
    )
    calendar_by_month = star.calendar.coalesce(1).groupBy("month_year_sort")
    day_counts_df = calendar_by_month.agg(_sum_by_weekday(F.lit(1)).alias("days"))
    state_months_df = volumes_df.join(F.broadcast(day_counts_df), "month_year_sort")
    return state_months_df.groupBy("state").applyInPandas(_adjust_state, _SCHEMA)


def _sum_by_weekday(value: Column) -> Column:
    weekday = F.weekday("full_date")
    return F.array(
        *(F.sum(F.when(weekday == day, value).otherwise(0)) for day in range(7))
    )


def _adjust_state(months: pd.DataFrame) -> pd.DataFrame:
    volumes = np.stack(months["volumes"])
    day_counts = np.stack(months["days"])
    return months[["state", "month_year_sort"]].assign(
        registrations=volumes.sum(axis=1),
        adjusted_registrations=_fit_levels(volumes, day_counts)
        * day_counts.sum(axis=1),
    )


def _fit_levels(volumes: np.ndarray, day_counts: np.ndarray) -> np.ndarray:
    """Estimate monthly levels by iterative proportional fitting on month-by-weekday matrices."""
    month_totals = volumes.sum(axis=1)
    weekday_totals = volumes.sum(axis=0)
    factors = np.ones(7)
    for _ in range(_MAX_STEPS):
        exposure = month_totals / (day_counts @ factors) @ day_counts
        new_factors = np.divide(
            weekday_totals, exposure, out=np.zeros(7), where=exposure > 0
        )
        # A weekday missing from the calendar defaults to the average factor of 1.
        new_factors = np.where(
            exposure > 0, new_factors / new_factors[exposure > 0].mean(), 1.0
        )
        max_delta = np.abs(new_factors - factors).max()
        factors = new_factors
        if max_delta < _TOLERANCE:
            break
    if max_delta > _TOLERANCE_AT_LAST_STEP:
        raise ArithmeticError(
            f"weekday factors have not settled after {_MAX_STEPS} steps"
        )
    return month_totals / (day_counts @ factors)
