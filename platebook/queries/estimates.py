"""Estimates and fitted models. These have no SQL equivalent, so tests check their properties."""

from pyspark.sql import DataFrame, SparkSession

from platebook.analytics import estimates
from platebook.models.adoption import fit_adoption_curves
from platebook.models.anomalies import detect_daily_anomalies
from platebook.models.forecast import backtest_forecasts, forecast_ahead
from platebook.models.fuel import impute_fuel_mix, predict_fuels
from platebook.models.segments import regional_segments
from platebook.models.spelling import spelling_groups
from platebook.models.weekdays import weekday_adjusted_volumes
from platebook.sources.tables import read_feed, read_star


def approx_distinct_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of makers, models and fact rows a load would produce per year."""
    return estimates.estimate_load_size(read_feed(spark, data_dir))


def approx_top_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the model and colour combinations with at least 0.5% of all registrations."""
    return estimates.find_frequent_combinations(read_feed(spark, data_dir))


def approx_daily_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of daily model volume per state and year."""
    return estimates.estimate_daily_volume_quantiles(read_star(spark, data_dir))


def sampled_market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate yearly maker volumes and market shares from a 10% sample."""
    return estimates.estimate_maker_shares(read_feed(spark, data_dir))


def maker_spelling_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group maker names that differ by typos or missing accents and suggest a canonical name."""
    return spelling_groups(read_feed(spark, data_dir))


def weekday_adjusted_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's monthly volume, adjusted for day-of-week effects."""
    return weekday_adjusted_volumes(read_star(spark, data_dir))


def electric_adoption_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a growth curve to the electric vehicle share in each state."""
    return fit_adoption_curves(read_feed(spark, data_dir))


def forecast_maker_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a 12-month forecast of each maker's registrations against actuals."""
    return backtest_forecasts(read_star(spark, data_dir))


def forecast_next_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each maker's registrations for the final, partial month and the next 11 months."""
    return forecast_ahead(read_star(spark, data_dir))


def infer_unknown_fuel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the fuel for each maker, model and type, using the last year as the test set."""
    return predict_fuels(read_feed(spark, data_dir))


def filled_fuel_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's yearly fuel mix after imputing unknown fuels."""
    return impute_fuel_mix(read_feed(spark, data_dir))


def segment_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster vehicle models into five segments by the regional distribution of registrations."""
    return regional_segments(read_star(spark, data_dir))


def unusual_volume_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect daily volume anomalies against a fitted baseline per maker, per state and overall."""
    return detect_daily_anomalies(read_star(spark, data_dir))
