"""The six standard analytics views, each defined once in Spark SQL.

The same SQL is run directly against a `StarSchema` and published as a view. Each view joins only
the dimensions it needs, so it drops only the fact rows with no match in those dimensions. When the
fact table is partitioned by year, the date join also includes the year so that date filters can
prune partitions.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from platebook.functions.ratios import percent_sql
from platebook.functions.sql_text import string_literal
from platebook.operators.skew import build_salt_count_sql
from platebook.operators.star import StarSchema, get_join_keys
from platebook.schema import CALENDAR, FACT_TABLE, MODEL, PRIMARY_KEYS
from platebook.settings import FOCUS_MAKER

_REGISTRATIONS_SQL = """
SELECT registration_key, full_date, year, quarter_name, month_name, month_year,
       month_year_sort, maker, model, state, colour, fuel, registration_count
FROM {fact_with_models}
JOIN {dim_date} USING ({day})
JOIN {dim_state} USING (state_key)
JOIN {dim_colour} USING (colour_key)
JOIN {dim_fuel} USING (fuel_key)
"""

# The model dimension grows with every misspelled name. Pre-aggregating by model key keeps a
# best-selling model from skewing the join once the dimension is too large to broadcast. Monthly
# totals are also joined back to avoid skew: a window would put a month's makers in one task.
_MAKER_MONTHLY_SQL = f"""
WITH by_model AS (
  SELECT year, month_number, month_year, month_year_sort, model_key,
         sum(registration_count) AS volume
  FROM {{fact_registration}} JOIN {{dim_date}} USING ({{day}})
  GROUP BY ALL
), by_maker AS (
  SELECT year, month_number, month_year, month_year_sort, maker, sum(volume) AS registrations
  FROM by_model JOIN {{dim_model}} USING (model_key)
  GROUP BY ALL
), by_month AS (
  SELECT year, month_year_sort, sum(registrations) AS market FROM by_maker GROUP BY ALL
)
SELECT /*+ BROADCAST(by_month) */
       year, month_number, month_year, month_year_sort, maker, registrations,
       {percent_sql("registrations", "market")} AS market_share_pct
FROM by_maker JOIN by_month USING (year, month_year_sort)
"""

# Most models tie on a few low volumes, so rank only the distinct volumes within each year.
_FOCUS_MODEL_YOY_SQL = f"""
WITH by_model AS (
  SELECT year, model, sum(registration_count) AS registrations
  FROM {{fact_with_models}} JOIN {{dim_date}} USING ({{day}})
  WHERE maker = {{focus_maker}}
  GROUP BY ALL
), with_prior AS (
  SELECT *, lag(registrations) OVER (PARTITION BY model ORDER BY year) AS prior_year FROM by_model
), ranks AS (
  SELECT year, registrations,
         int(sum(count(*)) OVER (PARTITION BY year ORDER BY registrations DESC) - count(*) + 1)
           AS rank_in_year
  FROM by_model
  GROUP BY year, registrations
)
SELECT year, model, registrations, prior_year,
       {percent_sql("registrations - prior_year", "prior_year")} AS yoy_growth_pct, rank_in_year
FROM with_prior JOIN ranks USING (year, registrations)
"""

_STATE_PENETRATION_SQL = f"""
WITH by_model AS (
  SELECT year, state_key, model_key, sum(registration_count) AS volume
  FROM {{fact_registration}} JOIN {{dim_date}} USING ({{day}})
  GROUP BY ALL
), by_state AS (
  SELECT year, state, sum(volume) AS total_registrations,
         zeroifnull(sum(volume) FILTER (WHERE maker = {{focus_maker}})) AS focus_registrations
  FROM by_model JOIN {{dim_state}} USING (state_key) JOIN {{dim_model}} USING (model_key)
  GROUP BY year, state
)
SELECT *, {percent_sql("focus_registrations", "total_registrations")} AS focus_share_pct
FROM by_state
"""

_FUEL_MIX_SQL = f"""
WITH by_fuel AS (
  SELECT year, fuel, sum(registration_count) AS registrations
  FROM {{fact_registration}}
  JOIN {{dim_date}} USING ({{day}})
  JOIN {{dim_fuel}} USING (fuel_key)
  GROUP BY ALL
), with_market AS (
  SELECT *, sum(registrations) OVER (PARTITION BY year) AS market FROM by_fuel
)
SELECT * EXCEPT (market), {percent_sql("registrations", "market")} AS pct_of_year
FROM with_market
"""

_DQ_CHECKS_SQL = """
WITH by_model AS (
  SELECT model_key, count(*) AS fact_rows, sum(registration_count) AS volume
  FROM {fact_registration}
  GROUP BY model_key
), totals AS (
  SELECT zeroifnull(sum(fact_rows)) AS fact_rows,
         sum(volume) AS volume,
         zeroifnull(sum(fact_rows) FILTER (WHERE models.model_key IS NULL)) AS orphans
  FROM by_model LEFT JOIN {dim_model} AS models ON by_model.model_key = models.model_key
)
SELECT stack(3,
             'Fact row count', string(fact_rows),
             'Total registrations', string(volume),
             'Orphaned model keys', string(orphans)) AS (check_name, result)
FROM totals
UNION ALL SELECT 'Date range', min(full_date) || ' to ' || max(full_date) FROM {dim_date}
UNION ALL SELECT 'Distinct makers', string(count(DISTINCT maker)) FROM {dim_model}
"""

VIEWS = {
    "vw_registrations": _REGISTRATIONS_SQL,
    "vw_maker_monthly": _MAKER_MONTHLY_SQL,
    "vw_focus_model_yoy": _FOCUS_MODEL_YOY_SQL,
    "vw_state_penetration": _STATE_PENETRATION_SQL,
    "vw_fuel_mix": _FUEL_MIX_SQL,
    "vw_dq_checks": _DQ_CHECKS_SQL,
}


def run_view(
    star: StarSchema, view_name: str, focus_maker: str = FOCUS_MAKER
) -> DataFrame:
    """Run one of the `VIEWS` queries against `star` without creating the view."""
    placeholders = {name: f"{{{name}}}" for name in (*PRIMARY_KEYS, "focus_maker")}
    (query,) = _render_view_sql(star, [view_name], placeholders)
    tables = {
        table: star[table] for table in PRIMARY_KEYS if placeholders[table] in query
    }
    return star.fact.sparkSession.sql(query, focus_maker=focus_maker, **tables)


def create_views(
    spark: SparkSession,
    tables: Mapping[str, str],
    focus_maker: str,
    database: str | None = None,
) -> None:
    """Create or replace `VIEWS` over the six `tables`, in `database` or as temporary views.

    The views are not materialised. Each one is replaced in a single statement.
    """
    star = StarSchema(lambda table: spark.table(tables[table]))
    queries = _render_view_sql(
        star, VIEWS, {**tables, "focus_maker": string_literal(focus_maker)}
    )
    for view_name, query in zip(VIEWS, queries):
        target = (
            f"VIEW {database}.{view_name}"
            if database
            else f"TEMPORARY VIEW {view_name}"
        )
        spark.sql(f"CREATE OR REPLACE {target} AS {query}")


def create_session_views(
    spark: SparkSession, paths: Mapping[str, str], focus_maker: str = FOCUS_MAKER
) -> None:
    """Register the six Parquet tables at `paths`, and `VIEWS` over them, as temporary views.

    Files are listed again on every query, so new and replaced files are visible immediately.
    """
    for table, path in paths.items():
        escaped_path = path.replace("`", "``")
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY VIEW {table} AS SELECT * FROM parquet.`{escaped_path}`"
        )
    create_views(spark, {table: table for table in paths}, focus_maker)


def _render_view_sql(
    star: StarSchema, view_names: Iterable[str], params: Mapping[str, str]
) -> list[str]:
    """Render each view's SQL with the tables and focus maker in `params` and joins for `star`."""
    templates = [VIEWS[view_name] for view_name in view_names]
    fragments = {"day": ", ".join(get_join_keys(star.fact, CALENDAR))}
    if any("{fact_with_models}" in template for template in templates):
        fragments["fact_with_models"] = _build_fact_model_join_sql(
            star, params[FACT_TABLE], params[MODEL.table]
        )
    return [template.format(**params, **fragments) for template in templates]


def _build_fact_model_join_sql(
    star: StarSchema, fact_table: str, model_table: str
) -> str:
    """Build the fact-to-model join, salting hot keys if the dimension is too large to broadcast."""
    salt_count_sql = (
        None if star.few_models else build_salt_count_sql(star.fact, [MODEL.key])
    )
    if salt_count_sql is None:
        return f"{fact_table} JOIN {model_table} USING (model_key)"
    salted_fact_sql = (
        f"SELECT *, pmod(hash(*), {salt_count_sql}) AS share FROM {fact_table}"
    )
    replicated_dim_sql = f"SELECT *, explode(sequence(0, {salt_count_sql} - 1)) AS share FROM {model_table}"
    return f"({salted_fact_sql}) JOIN ({replicated_dim_sql}) USING (model_key, share)"
