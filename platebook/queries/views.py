"""Queries that run the six standard warehouse views and register them as SQL views."""

from pyspark.sql import DataFrame, SparkSession

from platebook.analytics.views import create_session_views, run_view
from platebook.queries.sql_parts import (
    FOCUS_VOLUME_SQL,
    VOLUME_SQL,
    WHOLE_STAR_SQL,
    percent_sql,
    star_join_sql,
)
from platebook.sources.tables import STORED_NAMES, read_star


def registrations_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denormalise the star schema into a single wide table for reporting tools."""
    return run_view(read_star(spark, data_dir), "vw_registrations")


REGISTRATIONS_FLAT_SQL = f"""
SELECT registration_key, full_date, year, quarter_name, month_name, month_year, month_year_sort,
       maker, model, state, colour, fuel, registration_count
FROM {WHOLE_STAR_SQL}
"""


def maker_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each maker's monthly volume and market share."""
    return run_view(read_star(spark, data_dir), "vw_maker_monthly")


MAKER_MONTHLY_SQL = f"""
SELECT *,
       {percent_sql("registrations", "sum(registrations) OVER (PARTITION BY month_year_sort)")}
         AS market_share_pct
FROM (
  SELECT year, month_number, month_year, month_year_sort, maker, {VOLUME_SQL} AS registrations
  FROM {star_join_sql("date", "model")} GROUP BY ALL
)
"""


def model_yoy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the focus maker's yearly volume per model, with YoY growth and rank."""
    return run_view(read_star(spark, data_dir), "vw_focus_model_yoy")


MODEL_YOY_SQL = f"""
WITH volumes AS (
  SELECT year, model, {VOLUME_SQL} AS volume FROM {star_join_sql("date", "model")}
  WHERE maker = 'Tavrino' GROUP BY ALL
)
SELECT own.year, own.model, own.volume AS registrations, earlier.volume AS prior_year,
       {percent_sql("own.volume - earlier.volume", "earlier.volume")} AS yoy_growth_pct,
       (SELECT count(*) + 1 FROM volumes WHERE year = own.year AND volume > own.volume)::INT
         AS rank_in_year
FROM volumes AS own
ASOF LEFT JOIN volumes AS earlier ON own.model = earlier.model AND own.year > earlier.year
"""


def state_penetration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the focus maker's volume and market share per state and year."""
    return run_view(read_star(spark, data_dir), "vw_state_penetration")


STATE_PENETRATION_SQL = f"""
SELECT *, {percent_sql("focus_registrations", "total_registrations")} AS focus_share_pct
FROM (
  SELECT year, state, {VOLUME_SQL} AS total_registrations,
         coalesce({FOCUS_VOLUME_SQL}, 0) AS focus_registrations
  FROM {star_join_sql("date", "model", "state")} GROUP BY ALL
)
"""


def fuel_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fuel's volume and share per year."""
    return run_view(read_star(spark, data_dir), "vw_fuel_mix")


FUEL_MIX_SQL = f"""
SELECT *,
       {percent_sql("registrations", "sum(registrations) OVER (PARTITION BY year)")} AS pct_of_year
FROM (
  SELECT year, fuel, {VOLUME_SQL} AS registrations FROM {star_join_sql("date", "fuel")} GROUP BY ALL
)
"""


def dq_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the five data quality checks used for warehouse sign-off."""
    return run_view(read_star(spark, data_dir), "vw_dq_checks")


DQ_CHECKS_SQL = """
FROM (VALUES
  ('Fact row count', (SELECT count(*) FROM wh_fact)::VARCHAR),
  ('Total registrations', (SELECT sum(registration_count) FROM wh_fact)::VARCHAR),
  ('Orphaned model keys',
   (SELECT count(*) FROM wh_fact ANTI JOIN wh_model USING (model_key))::VARCHAR),
  ('Date range', (SELECT min(full_date) || ' to ' || max(full_date) FROM wh_date)),
  ('Distinct makers', (SELECT count(DISTINCT maker) FROM wh_model)::VARCHAR)
) AS checks (check_name, result)
"""

# The column or expression to sum for each view's registration volume.
_VOLUME_COLUMNS = {
    "vw_registrations": "registration_count",
    "vw_maker_monthly": "registrations",
    "vw_focus_model_yoy": "registrations",
    "vw_state_penetration": "total_registrations",
    "vw_fuel_mix": "registrations",
    "vw_dq_checks": "CAST(NULL AS BIGINT)",
}

_VIEW_SUMMARY_SQL = " UNION ALL ".join(
    f"SELECT '{view}' AS view_name, count(*) AS row_count,"
    f" CAST(sum({volume_expr}) AS BIGINT) AS registrations FROM {view}"
    for view, volume_expr in _VOLUME_COLUMNS.items()
)


def publish_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the six views in this session and query each by name for row count and volume."""
    paths = {
        table: f"{data_dir}/{name}.parquet" for table, name in STORED_NAMES.items()
    }
    create_session_views(spark, paths)
    return spark.sql(_VIEW_SUMMARY_SQL)


PUBLISH_VIEWS_SQL = f"""
WITH vw_registrations AS ({REGISTRATIONS_FLAT_SQL}), vw_maker_monthly AS ({MAKER_MONTHLY_SQL}),
     vw_focus_model_yoy AS ({MODEL_YOY_SQL}), vw_state_penetration AS ({STATE_PENETRATION_SQL}),
     vw_fuel_mix AS ({FUEL_MIX_SQL}), vw_dq_checks AS ({DQ_CHECKS_SQL})
{_VIEW_SUMMARY_SQL}
"""
