"""Data quality checks to run on the stored warehouse before its figures are released."""

from pyspark.sql import DataFrame, SparkSession

from platebook.plans.repair import QUARANTINE_TABLE, repair_fact
from platebook.quality.kpi_check import reconcile_kpis
from platebook.quality.warehouse_checks import (
    find_orphaned_keys,
    primary_key_report,
    find_coverage_gaps,
)
from platebook.queries.sql_parts import (
    FACT_COLUMNS_SQL,
    FACT_KEYS_SQL,
    FOCUS_VOLUME_SQL,
    VOLUME_SQL,
    WHOLE_STAR_SQL,
    growth_sql,
    prior_period_sql,
    star_join_sql,
)
from platebook.runtime.scratch import new_scratch_path
from platebook.schema import DIMENSIONS, FACT_COLUMNS, PRIMARY_KEYS
from platebook.sources.tables import STORED_NAMES, read_star
from platebook.sources.warehouse import Warehouse


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table's foreign keys that have no dimension row, with the affected volume."""
    return find_orphaned_keys(read_star(spark, data_dir))


ORPHAN_KEYS_SQL = " UNION ALL ".join(f"""
    SELECT '{dimension.key}' AS key_name, {dimension.key} AS key_value, count(*) AS fact_rows,
           {VOLUME_SQL} AS registrations
    FROM wh_fact ANTI JOIN wh_{dimension.name} USING ({dimension.key}) GROUP BY ALL
    """ for dimension in DIMENSIONS)


def primary_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each of the six tables has a unique, non-null primary key."""
    return primary_key_report(read_star(spark, data_dir), STORED_NAMES)


PRIMARY_KEY_CHECK_SQL = " UNION ALL ".join(f"""
    SELECT '{STORED_NAMES[table]}' AS table_name, '{key}' AS key_name, count(*) AS row_count,
           count(*) - count({key}) AS null_keys, count(DISTINCT {key}) AS distinct_keys,
           count(DISTINCT {key}) FILTER (copies > 1) AS repeated_keys,
           row_count = distinct_keys AS passed
    FROM (SELECT {key}, count(*) OVER (PARTITION BY {key}) AS copies FROM {STORED_NAMES[table]})
    """ for table, key in PRIMARY_KEYS.items())


def kpi_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the report's yearly KPIs with the same metrics computed from the flat view."""
    return reconcile_kpis(read_star(spark, data_dir))


def _kpis_sql(date_join: str, date_model_join: str) -> str:
    return f"""(
      FROM (
        SELECT year,
               (SELECT {VOLUME_SQL} FROM {date_join} WHERE year = periods.year)::DOUBLE AS total,
               (SELECT {FOCUS_VOLUME_SQL} FROM {date_model_join} WHERE year = periods.year) AS focus,
               (SELECT {VOLUME_SQL} FROM {date_model_join} WHERE year = periods.year) AS market,
               (SELECT {VOLUME_SQL} FROM {date_join}
                WHERE full_date BETWEEN {prior_period_sql("first_day", "final_day")}) AS prior_year
        FROM periods
      )
      SELECT *, focus / market AS focus_share, {growth_sql("total", "prior_year")} AS yoy_growth
    ) UNPIVOT INCLUDE NULLS
      (figure FOR kpi IN (total, focus, focus_share, prior_year, yoy_growth))"""


KPI_RECONCILIATION_SQL = f"""
WITH periods AS (
  SELECT year, min(full_date) AS first_day, max(full_date) AS final_day FROM wh_date GROUP BY year
), report AS (FROM {_kpis_sql(star_join_sql("date"), star_join_sql("date", "model"))}),
flat AS (FROM {_kpis_sql(WHOLE_STAR_SQL, WHOLE_STAR_SQL)})
SELECT year, kpi, report.figure AS report_value, flat.figure AS view_value,
       coalesce(abs(report_value - view_value) <= 1e-12, coalesce(report_value, view_value) IS NULL)
         AS matches
FROM report JOIN flat USING (year, kpi)
"""


def coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of at least three consecutive days in which a state has no registrations."""
    return find_coverage_gaps(read_star(spark, data_dir))


COVERAGE_GAPS_SQL = """
WITH silent AS (
  SELECT state, full_date,
         full_date - row_number() OVER (PARTITION BY state ORDER BY full_date)::INT AS run
  FROM (FROM wh_state, wh_date) ANTI JOIN wh_fact USING (state_key, date_key)
)
SELECT state, min(full_date) AS first_day, max(full_date) AS last_day, count(*)::INT AS days
FROM silent GROUP BY state, run HAVING count(*) >= 3
"""


def repair_warehouse(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Repair a copy of the warehouse and return its valid and quarantined fact rows."""
    warehouse = Warehouse(spark, target or new_scratch_path(spark, "warehouse"))
    warehouse.replace(read_star(spark, data_dir))
    repair_fact(warehouse)
    valid_df = warehouse.star().fact.selectExpr("'kept' AS outcome", *FACT_COLUMNS)
    return valid_df.union(warehouse.releases.read(QUARANTINE_TABLE))


_MATCHED_SQL = " ".join(
    f"SEMI JOIN wh_{dim.name} USING ({dim.key})" for dim in DIMENSIONS
)

REPAIR_WAREHOUSE_SQL = f"""
WITH once AS (SELECT DISTINCT {FACT_COLUMNS_SQL} FROM wh_fact),
     matched AS (FROM once {_MATCHED_SQL})
SELECT 'kept' AS outcome, row_number() OVER (ORDER BY {FACT_KEYS_SQL}) AS registration_key,
       {FACT_KEYS_SQL}, {VOLUME_SQL} AS registration_count
FROM matched GROUP BY {FACT_KEYS_SQL}
UNION ALL SELECT 'repeated', * FROM (SELECT {FACT_COLUMNS_SQL} FROM wh_fact EXCEPT ALL FROM once)
UNION ALL SELECT 'orphan', * FROM (FROM once EXCEPT FROM matched)
"""
