"""Queries that build and validate the star schema's dimension and fact tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platebook.operators.cleaning import clean, filter_valid_dates
from platebook.operators.dimensions import build_calendar, build_dimensions
from platebook.operators.fact import with_date_key
from platebook.operators.frames import union_by_name
from platebook.operators.lookup import attach_dimension_keys
from platebook.operators.spellings import Spellings
from platebook.plans.build import build_star
from platebook.quality.gates import reconcile_by_year, count_unresolved_keys
from platebook.queries.sql_parts import (
    CLEANED_SQL,
    DAILY_GRAIN_SQL,
    FACT_COLUMNS_SQL,
    rolled_up_sql,
)
from platebook.schema import (
    COLOUR,
    FACT_COLUMNS,
    FACT_KEYS,
    FACT_LABEL_COLUMNS,
    FUEL,
    MODEL,
    STATE,
)
from platebook.sources.tables import read_feed, read_star


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension with one row per day from the first to the last registration."""
    return build_calendar(
        filter_valid_dates(read_feed(spark, data_dir)), "date_reg", "date_reg"
    )


DIM_DATE_SQL = f"""
WITH days AS (
  SELECT unnest(generate_series(min(date_reg), max(date_reg), INTERVAL 1 DAY))::DATE AS full_date
  FROM {CLEANED_SQL}
)
SELECT strftime(full_date, '%Y%m%d')::INT AS date_key, full_date, year(full_date)::INT AS year,
       quarter(full_date)::INT AS quarter, 'Q' || quarter(full_date) AS quarter_name,
       month(full_date)::INT AS month_number, strftime(full_date, '%b') AS month_name,
       strftime(full_date, '%b %Y') AS month_year,
       strftime(full_date, '%Y%m')::INT AS month_year_sort, day(full_date)::INT AS day_of_month,
       strftime(full_date, '%a') AS day_name, isodow(full_date) > 5 AS is_weekend
FROM days
"""


def dim_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the maker and model dimension with dense surrogate keys."""
    spellings = Spellings(filter_valid_dates(read_feed(spark, data_dir)), [MODEL])
    return build_dimensions(spellings)[MODEL]


DIM_MODEL_SQL = f"""
SELECT row_number() OVER (ORDER BY maker, model) AS model_key, maker, model
FROM {CLEANED_SQL} GROUP BY maker, model
"""


def dim_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the state, colour and fuel dimensions with dense surrogate keys and union them."""
    spellings = Spellings(
        filter_valid_dates(read_feed(spark, data_dir)), [STATE, COLOUR, FUEL]
    )
    return union_by_name(
        dim_df.toDF("member_key", "label").select(
            F.lit(dimension.name).alias("dimension"), "*"
        )
        for dimension, dim_df in build_dimensions(spellings).items()
    )


DIM_LABELS_SQL = f"""
SELECT dimension, row_number() OVER (PARTITION BY dimension ORDER BY label) AS member_key, label
FROM {CLEANED_SQL} UNPIVOT (label FOR dimension IN (state, colour, fuel))
GROUP BY dimension, label
"""


def fact_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the aggregated fact table: a dense surrogate key, five foreign keys and a count."""
    return build_star(read_feed(spark, data_dir)).star.fact.select(*FACT_COLUMNS)


FACT_ROLLUP_SQL = f"SELECT {FACT_COLUMNS_SQL} FROM {rolled_up_sql(CLEANED_SQL)}"


def lookup_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each new registration's keys in the stored dimensions; unmatched keys are null."""
    dimensions = read_star(spark, data_dir).label_dimensions()
    keyed_df = attach_dimension_keys(clean(read_feed(spark, data_dir)), dimensions)
    return with_date_key(keyed_df).select(*FACT_LABEL_COLUMNS, *FACT_KEYS)


_LOOKED_UP_SQL = f"""{CLEANED_SQL}
LEFT JOIN wh_model USING (maker, model) LEFT JOIN wh_state USING (state)
LEFT JOIN wh_colour USING (colour) LEFT JOIN wh_fuel USING (fuel)"""

LOOKUP_KEYS_SQL = f"""
SELECT maker, model, state, colour, fuel, strftime(date_reg, '%Y%m%d')::INT AS date_key,
       model_key, state_key, colour_key, fuel_key
FROM {_LOOKED_UP_SQL}
"""


def null_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per foreign key, the new registrations with no match in the stored dimensions."""
    spellings = Spellings(filter_valid_dates(read_feed(spark, data_dir)))
    return count_unresolved_keys(
        spellings.keyed(read_star(spark, data_dir).label_dimensions())
    )


NULL_KEY_CHECK_SQL = f"""
WITH missing AS (SELECT count(*) - count(COLUMNS('_key$')) FROM ({LOOKUP_KEYS_SQL}))
SELECT key_name, unresolved_rows, unresolved_rows = 0 AS passed
FROM missing UNPIVOT (unresolved_rows FOR key_name IN (COLUMNS(*)))
"""


def reconcile_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile yearly source counts with fact totals, using both rebuilt and stored dimensions."""
    valid_df = filter_valid_dates(read_feed(spark, data_dir))
    spellings = Spellings(valid_df)
    dimensions_by_basis = {
        "fresh": build_dimensions(spellings),
        "stored": read_star(spark, data_dir).label_dimensions(),
    }
    facts_by_basis = {
        basis: with_date_key(spellings.keyed(dimensions).rolled_up())
        for basis, dimensions in dimensions_by_basis.items()
    }
    return reconcile_by_year(valid_df, facts_by_basis)


RECONCILE_COUNTS_SQL = f"""
WITH judged AS (
  SELECT *, true AS fresh, model_key + state_key + colour_key + fuel_key IS NOT NULL AS stored
  FROM {_LOOKED_UP_SQL}
)
SELECT year(date_reg)::INT AS year, basis, count(*) AS source_rows,
       count(DISTINCT ({DAILY_GRAIN_SQL})) FILTER (kept) AS fact_rows,
       count(*) FILTER (kept) AS fact_total, bool_and(kept) AS passed
FROM judged UNPIVOT (kept FOR basis IN (fresh, stored))
GROUP BY ALL
"""
