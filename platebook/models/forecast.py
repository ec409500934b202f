"""Forecast monthly registrations per maker from market seasonality and the maker's own trend.

Most makers have too little volume to estimate their own seasonality, so it is fitted once on the
whole market. A maker's level and slope come from a weighted least-squares fit of its
deseasonalised monthly volumes, with recent months weighted most. The fit is linear in the volumes,
so Spark can compute it as a weighted sum, and missing months do not need to be zero-filled.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platebook.functions.sql_text import double_array
from platebook.operators.frames import empty_dataframe
from platebook.operators.star import StarSchema
from platebook.runtime.scratch import materialise

HORIZON = 12

# Half-life of the recency weights, in months.
HALF_LIFE = 18

# Monthly volume at which a maker's own slope and the market growth rate are weighted equally.
# Smaller makers are shrunk further towards the market.
SHRINKAGE_VOLUME = 20

# Shrinks each month's seasonal effect towards zero, like this fraction of an extra year of data.
SEASONAL_RIDGE_PENALTY = 0.25

# Added to the variance of the month index to damp the slope when the history is too short.
SLOPE_DAMPING = 12

# Train on a month only if its market volume is within these multiples of the rolling median.
PLAUSIBLE_RATIO_RANGE = (0.5, 2.5)

_SCHEMA = "maker STRING, month_year_sort INT, actual BIGINT, forecast DOUBLE"


@dataclass(frozen=True)
class _MarketModel:
    """Parameters shared by all makers. The weights give a trend's level at `centre` and slope."""

    season: np.ndarray
    centre: float
    level_weights: np.ndarray
    slope_weights: np.ndarray
    growth: float


def backtest_forecasts(star: StarSchema, horizon: int = HORIZON) -> DataFrame:
    """Return `forecast` and `actual` for the `horizon` months before the calendar's last month.

    The model is trained on earlier months only. The last month is excluded as incomplete.
    """
    return _forecast(star, held_back=horizon + 1, horizon=horizon)


def forecast_ahead(star: StarSchema, horizon: int = HORIZON) -> DataFrame:
    """Forecast `horizon` months, starting after the calendar's last complete month."""
    _, last_day = star.calendar_span()
    is_month_complete = last_day is not None and pd.Timestamp(last_day).is_month_end
    return _forecast(
        star, held_back=0 if is_month_complete else 1, horizon=horizon
    ).drop("actual")


def _forecast(star: StarSchema, held_back: int, horizon: int) -> DataFrame:
    first_day, last_day = star.calendar_span()
    months = pd.period_range(first_day, last_day, freq="M") if first_day else []
    months = months[: max(len(months) - held_back, 0)]
    if len(months) == 0:
        return empty_dataframe(star.fact.sparkSession, _SCHEMA)

    month_index = (
        (F.col("year") - first_day.year) * 12 + F.col("month_number") - first_day.month
    )
    monthly_df = star.volume(["year", "month_number", "month_year_sort", "maker"])
    volumes_df = materialise(
        monthly_df.withColumn("month", month_index), "maker-months"
    )
    train_df = volumes_df.where(F.col("month") < len(months))
    totals = dict(train_df.groupBy("month").agg(F.sum("registrations")).collect())
    market = _fit_market(
        np.array([totals.get(month, 0) for month in range(len(months))], float)
    )

    trends_df = train_df.groupBy("maker").agg(
        _weighted_volume(market.level_weights).alias("level"),
        _weighted_volume(market.slope_weights).alias("slope"),
    )
    forecast_periods = pd.period_range(months[-1] + 1, periods=horizon)
    targets = [
        F.struct(
            F.lit(period.year * 100 + period.month).alias("month_year_sort"),
            F.lit(float(month - market.centre)).alias("distance"),
            F.lit(float(market.season[month % 12])).alias("season"),
        )
        for month, period in enumerate(forecast_periods, len(months))
    ]
    level = F.col("level")
    maker_weight = level / (level + SHRINKAGE_VOLUME)
    slope = maker_weight * F.col("slope") + (1 - maker_weight) * market.growth * level
    forecast = F.col("season") * F.greatest(
        level + slope * F.col("distance"), F.lit(0.0)
    )
    return (
        trends_df.select("*", F.inline(F.array(*targets)))
        .join(volumes_df, ["maker", "month_year_sort"], "left")
        .select(
            "maker",
            "month_year_sort",
            F.zeroifnull("registrations").alias("actual"),
            forecast.alias("forecast"),
        )
    )


def _weighted_volume(weights: np.ndarray) -> Column:
    return F.expr(f"sum(registrations * {double_array(weights)}[month])")


def _fit_market(totals: np.ndarray) -> _MarketModel:
    """Fit the market model to monthly totals, excluding outlier months caused by bad feed data."""
    month = np.arange(len(totals))
    nonzero_totals = pd.Series(totals).replace(0, np.nan)
    median = nonzero_totals.rolling(13, center=True, min_periods=1).median().to_numpy()
    is_valid = (totals > PLAUSIBLE_RATIO_RANGE[0] * median) & (
        totals < PLAUSIBLE_RATIO_RANGE[1] * median
    )
    if not is_valid.any():
        return _MarketModel(
            np.ones(12), 0.0, np.zeros(len(totals)), np.zeros(len(totals)), 0.0
        )

    seasonal_factors = _fit_seasonal_factors(month[is_valid], totals[is_valid])
    weights = is_valid * 0.5 ** ((month[is_valid].max() - month).clip(0) / HALF_LIFE)
    weights /= weights.sum()
    centre = weights @ month
    damped_variance = weights @ (month - centre) ** 2 + SLOPE_DAMPING
    level_weights = weights / seasonal_factors[month % 12]
    slope_weights = level_weights * (month - centre) / damped_variance
    growth = float(slope_weights @ totals / (level_weights @ totals))
    return _MarketModel(seasonal_factors, centre, level_weights, slope_weights, growth)


def _fit_seasonal_factors(month: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Fit 12 seasonal factors by ridge regression of log volume on trend and month of year."""
    design = np.column_stack(
        [np.eye(12)[month % 12], np.ones(len(month)), month - month.mean()]
    )
    penalty = np.diag([SEASONAL_RIDGE_PENALTY] * 12 + [0, 1])
    coefficients = np.linalg.solve(
        design.T @ design + penalty, design.T @ np.log(totals)
    )
    return np.exp(coefficients[:12])
