"""Queries that precompute the report's drill-throughs, slicers and findings for the whole market."""

from pyspark.sql import DataFrame, SparkSession

from platebook.analytics import market
from platebook.queries.measures import MEASURE_YOY_SQL
from platebook.queries.sql_parts import (
    FOCUS_VOLUME_SQL,
    VOLUME_SQL,
    WHOLE_STAR_SQL,
    percent_sql,
    star_join_sql,
)
from platebook.sources.tables import read_star


def all_model_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's monthly volume, market share and year-to-date volume."""
    return market.compute_model_trends(read_star(spark, data_dir))


ALL_MODEL_TRENDS_SQL = f"""
SELECT maker, model, month_year_sort, {VOLUME_SQL} AS registrations,
       registrations / sum(registrations) OVER (PARTITION BY month_year_sort) AS model_share,
       (sum(registrations) OVER (PARTITION BY maker, model, year ORDER BY month_year_sort))::BIGINT
         AS ytd_registrations
FROM {star_join_sql("date", "model")} GROUP BY maker, model, year, month_year_sort
"""


def all_model_top_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten states by volume per model and year, excluding the Dealer Portal channel."""
    return market.get_top_states_per_model(read_star(spark, data_dir))


ALL_MODEL_TOP_STATES_SQL = f"""
SELECT year, maker, model,
       row_number() OVER (PARTITION BY year, maker, model ORDER BY {VOLUME_SQL} DESC, state)::INT
         AS position,
       state, {VOLUME_SQL} AS registrations
FROM {star_join_sql("date", "model", "state")} WHERE state <> 'Dealer Portal'
GROUP BY year, maker, model, state QUALIFY position <= 10
"""


def all_maker_model_yoy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's yearly growth and its volume rank within its maker and the market."""
    return market.compute_model_growth(read_star(spark, data_dir))


ALL_MAKER_MODEL_YOY_SQL = f"""
SELECT *, {percent_sql("registrations - prior_year", "prior_year")} AS yoy_growth_pct,
       rank() OVER (PARTITION BY year, maker ORDER BY registrations DESC)::INT AS rank_in_maker,
       rank() OVER (PARTITION BY year ORDER BY registrations DESC)::INT AS rank_in_market
FROM (
  SELECT year, maker, model, {VOLUME_SQL} AS registrations,
         lag(registrations) OVER (PARTITION BY maker, model ORDER BY year) AS prior_year
  FROM {star_join_sql("date", "model")} GROUP BY year, maker, model
)
"""


def slicer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of volume and focus share over the year, state, colour and fuel slicers."""
    return market.build_slicer_cube(read_star(spark, data_dir))


SLICER_TOTALS_SQL = f"""
SELECT year, state, colour, fuel, {VOLUME_SQL} AS registrations,
       {FOCUS_VOLUME_SQL} AS focus_registrations,
       focus_registrations / registrations AS focus_share, count(DISTINCT maker) AS makers
FROM {WHOLE_STAR_SQL} GROUP BY CUBE (year, state, colour, fuel) HAVING count(*) > 0
"""


def share_shift_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare first- and last-year share and rank for makers, fuel families and focus models."""
    return market.compute_share_changes(read_star(spark, data_dir))


SHARE_SHIFT_FINDINGS_SQL = f"""
WITH labelled AS (
  SELECT year, registration_count, maker, if(fuel LIKE 'Hybrid%', 'Hybrid', fuel) AS fuel_family,
         if(maker = 'Tavrino', model, NULL) AS focus_model
  FROM {star_join_sql("date", "model", "fuel")}
), volumes AS (
  SELECT subject, year, member, {VOLUME_SQL} AS volume
  FROM labelled UNPIVOT (member FOR subject IN (maker, fuel_family, focus_model)) GROUP BY ALL
), standings AS (
  SELECT *, {percent_sql("volume", "sum(volume) OVER (PARTITION BY subject, year)")} AS pct,
         rank() OVER (PARTITION BY subject, year ORDER BY volume DESC)::INT AS place
  FROM volumes
)
SELECT subject, member, early.pct AS first_pct, late.pct AS last_pct,
       early.place AS first_rank, late.place AS last_rank
FROM (FROM standings WHERE year = (SELECT min(year) FROM wh_date)) AS early
FULL JOIN (FROM standings WHERE year = (SELECT max(year) FROM wh_date)) AS late
  USING (subject, member)
"""


def channel_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Dealer Portal share of each maker's yearly volume, which state figures exclude."""
    return market.compute_channel_shares(read_star(spark, data_dir))


CHANNEL_MIX_SQL = f"""
SELECT *, {percent_sql("channel_registrations", "registrations")} AS channel_pct
FROM (
  SELECT year, maker, {VOLUME_SQL} AS registrations,
         sum(if(state = 'Dealer Portal', registration_count, 0))::BIGINT AS channel_registrations
  FROM {star_join_sql("date", "model", "state")} GROUP BY ALL
)
"""


def growth_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each maker's contribution to the market's year-over-year growth."""
    return market.compute_growth_by_maker(read_star(spark, data_dir))


GROWTH_CONTRIBUTIONS_SQL = f"""
WITH makers AS ({MEASURE_YOY_SQL}), market AS (
  SELECT year, sum(registrations) AS now, sum(prior_registrations) AS was FROM makers GROUP BY year
)
SELECT year, maker, registrations, prior_registrations,
       (coalesce(registrations, 0) - coalesce(prior_registrations, 0)) / was AS contribution,
       coalesce(registrations, 0) / now - coalesce(prior_registrations, 0) / was AS share_change
FROM makers JOIN market USING (year) WHERE was > 0
"""


def rolling_year_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each maker's trailing 12-month market share for every month."""
    return market.compute_rolling_shares(read_star(spark, data_dir))


ROLLING_YEAR_SHARE_SQL = f"""
WITH ends AS (
  SELECT DISTINCT month_year_sort AS last_month FROM wh_date ORDER BY 1 OFFSET 11
), rolling AS (
  SELECT last_month AS month_year_sort, maker, {VOLUME_SQL} AS registrations
  FROM {star_join_sql("date", "model")}
  JOIN ends ON month_year_sort > last_month - 100 AND month_year_sort <= last_month
  GROUP BY last_month, maker
)
SELECT *,
       {percent_sql("registrations", "sum(registrations) OVER (PARTITION BY month_year_sort)")}
         AS market_share_pct
FROM rolling
"""
