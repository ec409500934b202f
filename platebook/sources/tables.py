"""Read the feed and warehouse tables stored in a data folder as `<table>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from platebook.operators.star import StarSchema
from platebook.schema import (
    DIMENSIONS,
    EDITION_SCHEMA,
    FACT_TABLE,
    FACT_COLUMNS,
    FEED_SCHEMA,
)

# Explicit schemas avoid a schema inference job that reads file footers for every query.
SCHEMAS = {
    "registrations": FEED_SCHEMA,
    "reissued_registrations": EDITION_SCHEMA,
    "landing_files": (
        "file_id BIGINT, file_year INT, file_format STRING, intact BOOLEAN, header_line STRING"
    ),
    "csv_lines": "line_id BIGINT, file_id BIGINT, line_text STRING",
    "wh_fact": ", ".join(f"{name} BIGINT" for name in FACT_COLUMNS),
    "wh_date": (
        "date_key BIGINT, full_date DATE, year INT, quarter INT, quarter_name STRING, "
        "month_number INT, month_name STRING, month_year STRING, month_year_sort INT, "
        "day_of_month INT, day_name STRING, is_weekend BOOLEAN"
    ),
    "wh_model": "model_key BIGINT, maker STRING, model STRING",
    "wh_state": "state_key BIGINT, state STRING",
    "wh_colour": "colour_key BIGINT, colour STRING",
    "wh_fuel": "fuel_key BIGINT, fuel STRING",
    "report_filters": (
        "filter_id BIGINT, date_from DATE, date_to DATE, "
        "maker STRING, model STRING, state STRING, colour STRING, fuel STRING"
    ),
}

# Maps each of the six warehouse tables to its name in the data folder.
STORED_NAMES = {dimension.table: f"wh_{dimension.name}" for dimension in DIMENSIONS} | {
    FACT_TABLE: "wh_fact"
}


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(SCHEMAS[table]).parquet(f"{data_dir}/{table}.parquet")


def read_layouts(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read the legacy and current raw registrations, inferring each schema from its files."""
    tables = ("legacy_registrations", "registrations")
    return [spark.read.parquet(f"{data_dir}/{table}.parquet") for table in tables]


def read_editions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the reissued files with an inferred schema, so that missing columns can be detected."""
    return spark.read.parquet(f"{data_dir}/reissued_registrations.parquet")


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw registrations from all yearly files that use the current schema."""
    return read_table(spark, data_dir, "registrations")


def read_star(spark: SparkSession, data_dir: str) -> StarSchema:
    """Read the stored warehouse as a star schema."""
    return StarSchema(lambda table: read_table(spark, data_dir, STORED_NAMES[table]))
