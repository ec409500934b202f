"""Incremental updates of stored tables from new years and reissued files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platebook.operators.conform import conform_schema
from platebook.operators.editions import select_latest_editions
from platebook.plans.daily_counts import apply_editions, rebuild_counts
from platebook.plans.load import LoadOptions
from platebook.plans.merge import merge_years, upsert_members
from platebook.plans.restage import monthly_revisions, restage_editions
from platebook.quality.deliveries import edition_history
from platebook.queries.cleaning import UNION_YEARS_SQL
from platebook.queries.sql_parts import (
    CLEANED_SQL,
    CURRENT_FEED_SQL,
    DAILY_GRAIN_SQL,
    VOLUME_SQL,
    cleaned_sql,
    star_join_sql,
)
from platebook.runtime.scratch import new_scratch_path
from platebook.schema import CALENDAR, MODEL
from platebook.settings import YearRange
from platebook.sources.releases import ReleaseStore
from platebook.sources.staging import StagingArea
from platebook.sources.tables import read_editions, read_feed, read_layouts, read_star
from platebook.sources.warehouse import Warehouse
from platebook.sources.yearly import YearlyTables


def refresh_staged_years(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Stage the feed, replace the reissued years, and return monthly volumes before and after."""
    staging = StagingArea(spark, target or new_scratch_path(spark, "staging"))
    first_editions = YearlyTables(read_feed(spark, data_dir))
    years = first_editions.years()
    staged = staging.stage(first_editions, years)
    restaged = restage_editions(read_editions(spark, data_dir), staging, years)
    return monthly_revisions(staged.rows(), restaged.rows())


_BEFORE_AND_AFTER_SQL = f"""(
  SELECT *, false AS revised FROM {CLEANED_SQL}
  UNION ALL BY NAME SELECT *, true AS revised FROM {cleaned_sql(CURRENT_FEED_SQL)}
)"""

REFRESH_STAGED_YEARS_SQL = f"""
SELECT strftime(date_reg, '%Y%m')::INT AS month_year_sort,
       count(*) FILTER (NOT revised) AS registrations_before,
       count(*) FILTER (revised) AS registrations_after
FROM {_BEFORE_AND_AFTER_SQL} GROUP BY ALL
"""


def upsert_reissued_counts(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the feed's daily counts, apply the latest editions, and return the change set."""
    store = ReleaseStore(spark, target or new_scratch_path(spark, "counts"))
    rebuild_counts(read_feed(spark, data_dir), store)
    return apply_editions(
        select_latest_editions(conform_schema(read_editions(spark, data_dir))), store
    )


UPSERT_REISSUED_COUNTS_SQL = f"""
SELECT *,
       CASE 0 WHEN old_count THEN 'insert' WHEN new_count THEN 'delete' ELSE 'update' END AS change
FROM (
  SELECT {DAILY_GRAIN_SQL},
         count(*) FILTER (NOT revised) AS old_count, count(*) FILTER (revised) AS new_count
  FROM {_BEFORE_AND_AFTER_SQL} GROUP BY ALL
)
WHERE old_count <> new_count
"""


def edition_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the registrations each reissued edition removed and added versus the previous one."""
    return edition_history(
        read_feed(spark, data_dir), conform_schema(read_editions(spark, data_dir))
    )


EDITION_REVISIONS_SQL = f"""
WITH issues AS (
  SELECT file_year, issued_on AS edition,
         lag(issued_on) OVER (PARTITION BY file_year ORDER BY issued_on) AS earlier
  FROM reissued_registrations GROUP BY file_year, issued_on
), counts AS (
  SELECT file_year, edition, count(*) FILTER (issued_on IS NOT DISTINCT FROM earlier) AS was,
         count(*) FILTER (issued_on = edition) AS now
  FROM {cleaned_sql("(FROM registrations UNION ALL BY NAME FROM reissued_registrations)")}
  JOIN issues USING (file_year)
  GROUP BY file_year, edition, {DAILY_GRAIN_SQL}
)
SELECT file_year, edition AS issued_on,
       sum(was)::BIGINT AS registrations_before, sum(now)::BIGINT AS registrations_after,
       sum(was - least(was, now))::BIGINT AS withdrawn, sum(now - least(was, now))::BIGINT AS added
FROM counts WHERE was + now > 0 GROUP BY ALL
"""


def upsert_dim_model(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert the feed's makers and models into a copy of the stored model dimension."""
    star = read_star(spark, data_dir)
    store = ReleaseStore(spark, target or new_scratch_path(spark, "models"))
    if MODEL.table not in store.current():
        with store.publish() as draft:
            draft.write(MODEL.table, star[MODEL.table])
    return upsert_members(read_feed(spark, data_dir), store, MODEL, star.fact)


UPSERT_DIM_MODEL_SQL = f"""
WITH used AS (SELECT model_key FROM wh_model UNION ALL SELECT model_key FROM wh_fact)
SELECT *, false AS is_new FROM wh_model
UNION ALL
SELECT (SELECT coalesce(max(model_key), 0) FROM used) + row_number() OVER (ORDER BY maker, model),
       maker, model, true
FROM (SELECT maker, model FROM {CLEANED_SQL} EXCEPT SELECT maker, model FROM wh_model)
"""


def merge_years_into_warehouse(
    spark: SparkSession,
    data_dir: str,
    first_year: int = 2018,
    last_year: int = 2026,
    target: str | None = None,
) -> DataFrame:
    """Merge a year range into a copy of the warehouse and return totals by year and model."""
    stored_star = read_star(spark, data_dir)
    warehouse = Warehouse(spark, target or new_scratch_path(spark, "warehouse"))
    if not warehouse.exists():
        warehouse.replace(stored_star)
    options = LoadOptions(YearRange(first_year, last_year), allow_empty=True)
    merge_years(YearlyTables(*read_layouts(spark, data_dir)), warehouse, options)

    merged_star = warehouse.star()
    model_totals_df = (
        merged_star.fact.join(merged_star.calendar, [CALENDAR.key, "year"])
        .groupBy("year", MODEL.key)
        .agg(
            F.count("*").alias("fact_rows"),
            F.sum("registration_count").alias("registrations"),
        )
    )
    existing_df = stored_star[MODEL.table].select(
        *MODEL.attributes, F.lit(True).alias("was_stored")
    )
    existing_key_col = F.when(F.col("was_stored"), F.col(MODEL.key)).alias(
        "kept_model_key"
    )
    return (
        model_totals_df.join(merged_star[MODEL.table], MODEL.key)
        .join(existing_df, list(MODEL.attributes), "left")
        .select(
            "year", *MODEL.attributes, "fact_rows", "registrations", existing_key_col
        )
    )


_NEW_FILES_SQL = f"(FROM ({UNION_YEARS_SQL}) WHERE file_year BETWEEN 2018 AND 2026)"

MERGE_YEARS_INTO_WAREHOUSE_SQL = f"""
WITH merged AS (
  SELECT year, maker, model, registration_count FROM {star_join_sql("date", "model")}
  WHERE year NOT BETWEEN 2018 AND 2026
  UNION ALL
  SELECT year(date_reg)::INT, maker, model, count(*)
  FROM {cleaned_sql(_NEW_FILES_SQL, 2018, 2026)} GROUP BY {DAILY_GRAIN_SQL}
)
SELECT year, maker, model, count(*) AS fact_rows, {VOLUME_SQL} AS registrations,
       model_key AS kept_model_key
FROM merged LEFT JOIN wh_model USING (maker, model) GROUP BY ALL
"""
