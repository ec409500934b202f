"""Reconcile the report's yearly KPIs against the same KPIs computed from the flat SQL view."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platebook.analytics.share_measures import focus_share
from platebook.analytics.time_measures import compute_year_over_year
from platebook.analytics.views import run_view
from platebook.operators.star import StarSchema
from platebook.settings import FOCUS_MAKER

KPIS = ("total", "focus", "focus_share", "prior_year", "yoy_growth")
TOLERANCE = 1e-12

# Deliberately shares no logic with the measures. The calendar has no gaps, so only its last year
# can be partial, and a single cutoff date determines which rows count towards the prior-year total.
_KPIS_FROM_VIEW = """
WITH cut_off AS (
  SELECT IF(latest = last_day(latest), last_day(earlier), earlier) AS day
  FROM (SELECT max(full_date) AS latest, add_months(latest, -12) AS earlier FROM {calendar})
), yearly AS (
  SELECT year,
         sum(registration_count) AS total,
         sum(registration_count) FILTER (WHERE maker = {focus_maker}) AS focus,
         sum(IF(full_date <= (SELECT day FROM cut_off), registration_count, NULL)) AS comparable
  FROM {flat}
  GROUP BY year
), with_prior AS (
  SELECT year, max(total) AS total, max(focus) AS focus, max(prior_year) AS prior_year
  FROM (
    SELECT stack(2, year, total, focus, NULL, year + 1, NULL, NULL, comparable)
             AS (year, total, focus, prior_year)
    FROM yearly
  )
  GROUP BY year
)
SELECT *,
       try_divide(focus, total) AS focus_share,
       try_divide(zeroifnull(total) - prior_year, prior_year) AS yoy_growth
FROM (SELECT DISTINCT year FROM {calendar}) LEFT JOIN with_prior USING (year)
"""


def reconcile_kpis(star: StarSchema, focus_maker: str = FOCUS_MAKER) -> DataFrame:
    """Return `report_value`, `view_value` and a `matches` flag per calendar year and KPI.

    The values differ when fact rows have orphaned foreign keys, because the flat view joins all
    five dimensions while a measure joins only those it needs.
    """
    calendar_df = star.calendar.coalesce(1)
    volumes_df = compute_year_over_year(star, ["year"]).withColumnsRenamed(
        {"registrations": "total", "prior_registrations": "prior_year"}
    )
    shares_df = focus_share(star, ["year"], focus_maker=focus_maker).withColumnRenamed(
        "focus_registrations", "focus"
    )
    view_kpis_df = calendar_df.sparkSession.sql(
        _KPIS_FROM_VIEW,
        calendar=calendar_df,
        flat=run_view(star, "vw_registrations"),
        focus_maker=focus_maker,
    ).select("year", F.struct(*KPIS).alias("view"))

    kpi_structs = (
        F.struct(
            F.lit(kpi).alias("kpi"),
            F.col(kpi).cast("double").alias("report_value"),
            F.col("view")[kpi].cast("double").alias("view_value"),
        )
        for kpi in KPIS
    )
    joined_df = view_kpis_df.join(volumes_df, "year", "left").join(
        shares_df, "year", "left"
    )
    report_value = F.col("report_value")
    view_value = F.col("view_value")
    is_match = F.coalesce(
        F.abs(report_value - view_value) <= TOLERANCE,
        report_value.eqNullSafe(view_value),
    )
    return joined_df.select("year", F.inline(F.array(*kpi_structs))).withColumn(
        "matches", is_match
    )
