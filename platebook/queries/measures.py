"""Queries for the report's measures, with default groupings and filters that callers can override."""

from collections.abc import Sequence
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession

from platebook.analytics import share_measures, time_measures
from platebook.analytics.selections import (
    compute_share_measures_by_selection,
    compute_time_measures_by_selection,
)
from platebook.operators.filters import Filters
from platebook.queries.sql_parts import (
    VOLUME_SQL,
    WHOLE_STAR_SQL,
    growth_sql,
    prior_period_sql,
    star_join_sql,
)
from platebook.sources.tables import read_star, read_table

# Default slicer filters for the measures.
PALE_COMBUSTION_CARS = MappingProxyType(
    {"fuel": ("Petrol", "Diesel"), "colour": ("White", "Silver")}
)
PETROL_RIVALS = MappingProxyType({"maker": ("Okkaro", "Hesko Varn"), "fuel": "Petrol"})
LEADING_MODELS = MappingProxyType({"model": ("Quillo", "Dovrin")})


def measure_total(
    spark: SparkSession,
    data_dir: str,
    by: Sequence[str] = ("year", "quarter_name", "state"),
    filters: Filters | None = PALE_COMBUSTION_CARS,
) -> DataFrame:
    """Return total registrations per group."""
    return share_measures.total(read_star(spark, data_dir), by, filters)


MEASURE_TOTAL_SQL = f"""
SELECT year, quarter_name, state, {VOLUME_SQL} AS registrations
FROM {star_join_sql("date", "state", "colour", "fuel")}
WHERE fuel IN ('Petrol', 'Diesel') AND colour IN ('White', 'Silver') GROUP BY ALL
"""


def measure_focus(
    spark: SparkSession,
    data_dir: str,
    by: Sequence[str] = ("year", "maker"),
    filters: Filters | None = PETROL_RIVALS,
) -> DataFrame:
    """Return the focus maker's volume alongside that of the selected makers."""
    return share_measures.compute_focus_volume(read_star(spark, data_dir), by, filters)


MEASURE_FOCUS_SQL = f"""
WITH volumes AS (
  SELECT year, maker, {VOLUME_SQL} AS volume FROM {star_join_sql("date", "model", "fuel")}
  WHERE fuel = 'Petrol' GROUP BY ALL
), grid AS (
  SELECT DISTINCT year, maker FROM wh_date, wh_model WHERE maker IN ('Okkaro', 'Hesko Varn')
)
SELECT grid.*, own.volume AS registrations, focus.volume AS focus_registrations
FROM grid
LEFT JOIN volumes AS own USING (year, maker)
LEFT JOIN volumes AS focus ON focus.year = grid.year AND focus.maker = 'Tavrino'
WHERE coalesce(own.volume, focus.volume) IS NOT NULL
"""


def measure_focus_share(
    spark: SparkSession,
    data_dir: str,
    by: Sequence[str] = ("year", "state"),
    filters: Filters | None = LEADING_MODELS,
) -> DataFrame:
    """Return the focus maker's market share. A model filter applies only to the numerator."""
    return share_measures.focus_share(read_star(spark, data_dir), by, filters)


MEASURE_FOCUS_SHARE_SQL = f"""
SELECT year, state,
       (sum(registration_count)
          FILTER (maker = 'Tavrino' AND model IN ('Quillo', 'Dovrin')))::BIGINT
         AS focus_registrations,
       {VOLUME_SQL} AS market_registrations,
       focus_registrations / nullif(market_registrations, 0) AS focus_share
FROM {star_join_sql("date", "model", "state")} GROUP BY year, state
"""


def measure_model_share(
    spark: SparkSession,
    data_dir: str,
    by: Sequence[str] = ("year", "maker", "model"),
    filters: Filters | None = None,
) -> DataFrame:
    """Return each model's share of the total market."""
    return share_measures.model_share(read_star(spark, data_dir), by, filters)


MEASURE_MODEL_SHARE_SQL = f"""
SELECT year, maker, model, {VOLUME_SQL} AS registrations,
       (sum(registrations) OVER (PARTITION BY year))::BIGINT AS market_registrations,
       registrations / nullif(market_registrations, 0) AS model_share
FROM {star_join_sql("date", "model")} GROUP BY year, maker, model
"""


def _period_grid_sql(period_col: str, dimension: str, label_col: str) -> str:
    """Build SQL for the current, year-to-date and prior-year volume of every period and label."""

    def volume_sql(date_range: str) -> str:
        return f"(SELECT {VOLUME_SQL} FROM daily WHERE member = {label_col} AND day BETWEEN {date_range})"

    return f"""(
      WITH daily AS (
        SELECT full_date AS day, {label_col} AS member, {VOLUME_SQL} AS registration_count
        FROM {star_join_sql("date", dimension)} GROUP BY ALL
      ), periods AS (
        SELECT {period_col}, min(full_date) AS first_day, max(full_date) AS final_day
        FROM wh_date GROUP BY ALL
      )
      SELECT {period_col}, {label_col},
             {volume_sql("first_day AND final_day")} AS registrations,
             {volume_sql("date_trunc('year', final_day) AND final_day")} AS ytd_registrations,
             {volume_sql(prior_period_sql("first_day", "final_day"))} AS prior_registrations
      FROM periods, (SELECT DISTINCT {label_col} FROM wh_{dimension})
    )"""


_GROWTH_SQL = growth_sql("registrations", "prior_registrations")


def measure_ytd(
    spark: SparkSession,
    data_dir: str,
    by: Sequence[str] = ("month_year_sort", "maker"),
    filters: Filters | None = None,
) -> DataFrame:
    """Return year-to-date registrations, carried forward through periods with no registrations."""
    return time_measures.compute_year_to_date(read_star(spark, data_dir), by, filters)


MEASURE_YTD_SQL = f"""
SELECT * EXCLUDE (prior_registrations) FROM {_period_grid_sql("month_year_sort", "model", "maker")}
WHERE ytd_registrations IS NOT NULL
"""


def measure_prior_year(
    spark: SparkSession,
    data_dir: str,
    by: Sequence[str] = ("month_year_sort", "state"),
    filters: Filters | None = None,
) -> DataFrame:
    """Return registrations for the same period of the prior year."""
    return time_measures.prior_year(read_star(spark, data_dir), by, filters)


MEASURE_PRIOR_YEAR_SQL = f"""
SELECT * EXCLUDE (ytd_registrations) FROM {_period_grid_sql("month_year_sort", "state", "state")}
WHERE coalesce(registrations, prior_registrations) IS NOT NULL
"""


def measure_yoy(
    spark: SparkSession,
    data_dir: str,
    by: Sequence[str] = ("year", "maker"),
    filters: Filters | None = None,
) -> DataFrame:
    """Return year-over-year growth, comparing a partial year with the same prior-year period."""
    return time_measures.compute_year_over_year(read_star(spark, data_dir), by, filters)


MEASURE_YOY_SQL = f"""
SELECT * EXCLUDE (ytd_registrations), {_GROWTH_SQL} AS yoy_growth
FROM {_period_grid_sql("year", "model", "maker")}
WHERE coalesce(registrations, prior_registrations) IS NOT NULL
"""


def daily_time_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total, year-to-date, prior-year and growth measures per calendar day and fuel."""
    return time_measures.compute_all_time_measures(
        read_star(spark, data_dir), ["full_date", "fuel"]
    )


DAILY_TIME_MEASURES_SQL = f"""
SELECT *, {_GROWTH_SQL} AS yoy_growth FROM {_period_grid_sql("full_date", "fuel", "fuel")}
WHERE coalesce(ytd_registrations, prior_registrations) IS NOT NULL
"""


def _filtered_volume_sql(
    date_range: str, maker: str = "saved.maker", model: str = "saved.model"
) -> str:
    """Build a correlated subquery for the volume matching the `saved` filters in `date_range`."""
    return f"""(
      SELECT {VOLUME_SQL} FROM flat
      WHERE full_date BETWEEN {date_range}
        AND flat.maker = coalesce({maker}, flat.maker)
        AND flat.model = coalesce({model}, flat.model)
        AND flat.state = coalesce(saved.state, flat.state)
        AND flat.colour = coalesce(saved.colour, flat.colour)
        AND flat.fuel = coalesce(saved.fuel, flat.fuel)
    )"""


_SAVED_SQL = f"""
WITH flat AS (FROM {WHOLE_STAR_SQL}), saved AS (
  SELECT report_filters.*, min(full_date) AS first_day, max(full_date) AS final_day
  FROM report_filters LEFT JOIN wh_date
    ON full_date BETWEEN coalesce(date_from, '-infinity') AND coalesce(date_to, 'infinity')
  GROUP BY ALL
)"""


def filtered_share_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the volume and share measures for each saved report selection."""
    selections_df = read_table(spark, data_dir, "report_filters")
    return compute_share_measures_by_selection(
        read_star(spark, data_dir), selections_df
    )


FILTERED_SHARE_MEASURES_SQL = f"""{_SAVED_SQL}
SELECT *, focus_registrations / market_registrations AS focus_share,
       registrations / market_registrations AS selection_share
FROM (
  SELECT filter_id,
         {_filtered_volume_sql("first_day AND final_day")} AS registrations,
         {_filtered_volume_sql("first_day AND final_day", maker="'Tavrino'")} AS focus_registrations,
         {_filtered_volume_sql("first_day AND final_day", "NULL", "NULL")} AS market_registrations
  FROM saved
)
"""


def filtered_time_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the year-to-date, prior-year and growth measures for each saved report selection."""
    selections_df = read_table(spark, data_dir, "report_filters")
    return compute_time_measures_by_selection(read_star(spark, data_dir), selections_df)


FILTERED_TIME_MEASURES_SQL = f"""{_SAVED_SQL}
SELECT *, {_GROWTH_SQL} AS yoy_growth
FROM (
  SELECT filter_id,
         {_filtered_volume_sql("first_day AND final_day")} AS registrations,
         {_filtered_volume_sql("date_trunc('year', final_day) AND final_day")} AS ytd_registrations,
         {_filtered_volume_sql(prior_period_sql("first_day", "final_day"))} AS prior_registrations
  FROM saved
)
"""
