"""Queries for the datasets of the three report pages, and a refresh of all of them."""

from pyspark.sql import DataFrame, SparkSession

from platebook.analytics import reports
from platebook.plans.report_refresh import refresh_datasets
from platebook.queries.sql_parts import (
    FOCUS_VOLUME_SQL,
    VOLUME_SQL,
    growth_sql,
    percent_sql,
    prior_period_sql,
    star_join_sql,
)
from platebook.runtime.scratch import new_scratch_path
from platebook.settings import FOCUS_MAKER, FOCUS_MODEL
from platebook.sources.releases import ReleaseStore
from platebook.sources.tables import read_star

_FOCUS_SHARE_SQL = f"""{VOLUME_SQL} AS registrations, {FOCUS_VOLUME_SQL} AS focus_registrations,
       focus_registrations / registrations AS focus_share"""


def report_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overview page's KPIs for the latest year: total, year to date and YoY growth."""
    return reports.build_kpi_cards(read_star(spark, data_dir))


REPORT_KPIS_SQL = f"""
WITH latest AS (
  SELECT year, min(full_date) AS first_day, max(full_date) AS as_of
  FROM wh_date GROUP BY year ORDER BY year DESC LIMIT 1
), dated AS (SELECT full_date, registration_count FROM {star_join_sql("date")}), cards AS (
  SELECT year, as_of,
         (SELECT {VOLUME_SQL} FROM dated WHERE full_date >= first_day) AS registrations,
         (SELECT {VOLUME_SQL} FROM dated WHERE year(full_date) = year) AS ytd_registrations,
         (SELECT {VOLUME_SQL} FROM dated
          WHERE full_date BETWEEN {prior_period_sql("first_day", "as_of")}) AS prior_registrations
  FROM latest
)
SELECT *, {growth_sql("registrations", "prior_registrations")} AS yoy_growth FROM cards
"""


def report_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total registrations per month."""
    return reports.build_monthly_trend(read_star(spark, data_dir))


REPORT_MONTHLY_TREND_SQL = f"""
SELECT month_year_sort, month_year, row_number() OVER (ORDER BY month_year_sort)::INT AS position,
       {VOLUME_SQL} AS registrations
FROM {star_join_sql("date")} GROUP BY month_year_sort, month_year
"""


def report_top_makers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten makers by registrations."""
    return reports.top_makers(read_star(spark, data_dir))


REPORT_TOP_MAKERS_SQL = f"""
SELECT row_number() OVER (ORDER BY {VOLUME_SQL} DESC, maker)::INT AS position, maker,
       {VOLUME_SQL} AS registrations
FROM {star_join_sql("model")} GROUP BY maker QUALIFY position <= 10
"""


def report_fuel_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fuel family's share of registrations per year."""
    return reports.build_fuel_trend(read_star(spark, data_dir))


REPORT_FUEL_TREND_SQL = f"""
SELECT *,
       {percent_sql("registrations", "sum(registrations) OVER (PARTITION BY year)")} AS pct_of_year
FROM (
  SELECT year, if(fuel LIKE 'Hybrid%', 'Hybrid', fuel) AS fuel_family, {VOLUME_SQL} AS registrations
  FROM {star_join_sql("date", "fuel")} GROUP BY ALL
)
"""


def report_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return registrations per state for the map, excluding sales channels."""
    return reports.build_state_volumes(read_star(spark, data_dir))


REPORT_STATES_SQL = f"""
SELECT state, {VOLUME_SQL} AS registrations FROM {star_join_sql("state")}
WHERE state <> 'Dealer Portal' GROUP BY state
"""


def report_focus_share_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the focus maker's market share per month."""
    return reports.build_focus_share_trend(read_star(spark, data_dir))


REPORT_FOCUS_SHARE_TREND_SQL = f"""
SELECT month_year_sort, month_year, {_FOCUS_SHARE_SQL}
FROM {star_join_sql("date", "model")} GROUP BY month_year_sort, month_year
"""


def report_model_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the yearly share and rank of each of the focus maker's models."""
    return reports.build_model_mix(read_star(spark, data_dir))


REPORT_MODEL_MIX_SQL = f"""
SELECT year, model, {VOLUME_SQL} AS registrations,
       registrations / sum(registrations) OVER (PARTITION BY year) AS share_of_maker,
       rank() OVER (PARTITION BY year ORDER BY registrations DESC)::INT AS rank_in_year
FROM {star_join_sql("date", "model")} WHERE maker = 'Tavrino' GROUP BY year, model
"""


def report_focus_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the focus maker's market share per state, excluding sales channels."""
    return reports.build_focus_share_by_state(read_star(spark, data_dir))


REPORT_FOCUS_STATES_SQL = f"""
SELECT state, {_FOCUS_SHARE_SQL} FROM {star_join_sql("model", "state")}
WHERE state <> 'Dealer Portal' GROUP BY state
"""


def report_colours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the focus maker's volume and share per colour."""
    return reports.build_colour_mix(read_star(spark, data_dir))


REPORT_COLOURS_SQL = f"""
SELECT colour, {VOLUME_SQL} AS registrations,
       registrations / sum(registrations) OVER () AS colour_share
FROM {star_join_sql("model", "colour")} WHERE maker = 'Tavrino' GROUP BY colour
"""


def report_model_trend(
    spark: SparkSession,
    data_dir: str,
    maker: str = FOCUS_MAKER,
    model: str = FOCUS_MODEL,
) -> DataFrame:
    """Return the given model's registrations per month."""
    return reports.build_model_trend(
        read_star(spark, data_dir), maker=maker, model=model
    )


REPORT_MODEL_TREND_SQL = f"""
SELECT month_year_sort, month_year, {VOLUME_SQL} AS registrations
FROM {star_join_sql("date", "model")} WHERE maker = 'Tavrino' AND model = 'Quillo' GROUP BY ALL
"""


def report_model_states(
    spark: SparkSession,
    data_dir: str,
    maker: str = FOCUS_MAKER,
    model: str = FOCUS_MODEL,
) -> DataFrame:
    """Return the given model's top ten states by registrations, excluding sales channels."""
    return reports.build_model_top_states(
        read_star(spark, data_dir), maker=maker, model=model
    )


REPORT_MODEL_STATES_SQL = f"""
SELECT row_number() OVER (ORDER BY {VOLUME_SQL} DESC, state)::INT AS position, state,
       {VOLUME_SQL} AS registrations
FROM {star_join_sql("model", "state")}
WHERE maker = 'Tavrino' AND model = 'Quillo' AND state <> 'Dealer Portal'
GROUP BY state QUALIFY position <= 10
"""


def refresh_report(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write all eleven datasets and return the page, row count and registration total of each."""
    store = ReleaseStore(spark, target or new_scratch_path(spark, "report"))
    return refresh_datasets(read_star(spark, data_dir), store)


REFRESH_REPORT_SQL = " UNION ALL ".join(
    f"""
    SELECT '{dataset}' AS dataset, '{page}' AS page, count(*) AS row_count,
           sum(registrations)::BIGINT AS registrations
    FROM ({statement})
    """
    for dataset, page, statement in (
        ("report_kpis", "overview", REPORT_KPIS_SQL),
        ("report_monthly_trend", "overview", REPORT_MONTHLY_TREND_SQL),
        ("report_top_makers", "overview", REPORT_TOP_MAKERS_SQL),
        ("report_fuel_trend", "overview", REPORT_FUEL_TREND_SQL),
        ("report_states", "overview", REPORT_STATES_SQL),
        ("report_focus_share_trend", "focus", REPORT_FOCUS_SHARE_TREND_SQL),
        ("report_model_mix", "focus", REPORT_MODEL_MIX_SQL),
        ("report_focus_states", "focus", REPORT_FOCUS_STATES_SQL),
        ("report_colours", "focus", REPORT_COLOURS_SQL),
        ("report_model_trend", "model", REPORT_MODEL_TREND_SQL),
        ("report_model_states", "model", REPORT_MODEL_STATES_SQL),
    )
)
