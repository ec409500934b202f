"""Helpers for building small test inputs and comparing results."""

from collections import Counter
from collections.abc import Iterable
from datetime import date, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from platebook.operators.dimensions import build_calendar
from platebook.operators.star import StarSchema
from platebook.schema import CALENDAR, FACT_COLUMNS, FEED_SCHEMA, LABEL_DIMENSIONS
from platebook.sources.releases import DraftRelease

DEFAULT_CAR = {
    "type": "Saloon",
    "maker": "Tavrino",
    "model": "Quillo",
    "colour": "White",
    "fuel": "Petrol",
    "state": "Caldrith",
}


def make_arrow_table(rows: Iterable[tuple], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def make_registration(
    date_reg: str | None, file_year: int | None = None, **labels: str | None
) -> tuple:
    """Build a raw feed row, defaulting to the `DEFAULT_CAR` labels and the year of `date_reg`."""
    return (file_year or int(date_reg[:4]), date_reg, *(DEFAULT_CAR | labels).values())


def feed(spark: SparkSession, registrations: Iterable[tuple]) -> DataFrame:
    return make_df(spark, registrations, FEED_SCHEMA)


def date_range(start: date, end: date) -> list[date]:
    return [start + timedelta(offset) for offset in range((end - start).days + 1)]


def make_star(
    spark: SparkSession, volumes: Iterable[tuple[date, int, dict]]
) -> StarSchema:
    """Build a star schema from (day, volume, `DEFAULT_CAR` overrides) tuples.

    Each tuple with a non-zero volume becomes one fact row.
    """
    keys_by_dimension = {dimension: {} for dimension in LABEL_DIMENSIONS}
    fact_rows, days = [], []
    for day, volume, labels in volumes:
        days.append((day,))
        foreign_keys = [
            key_lookup.setdefault(
                tuple((DEFAULT_CAR | labels)[attr] for attr in dim.attributes),
                len(key_lookup),
            )
            for dim, key_lookup in keys_by_dimension.items()
        ]
        if volume:
            fact_rows.append(
                (len(fact_rows), int(f"{day:%Y%m%d}"), *foreign_keys, int(volume))
            )
    dimension_dfs = {
        dimension: make_df(
            spark,
            [(key, *labels) for labels, key in key_lookup.items()],
            ", ".join(
                [
                    f"{dimension.key} BIGINT",
                    *(f"{attr} STRING" for attr in dimension.attributes),
                ]
            ),
        )
        for dimension, key_lookup in keys_by_dimension.items()
    }
    date_bounds_df = make_df(spark, [min(days), max(days)], "day DATE")
    fact_df = make_df(
        spark, fact_rows, ", ".join(f"{name} BIGINT" for name in FACT_COLUMNS)
    )
    return StarSchema.of(
        fact_df,
        {CALENDAR: build_calendar(date_bounds_df, "day", "day")} | dimension_dfs,
    )


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as a sorted list of tuples, with nulls first."""
    selected_df = df.select(*columns) if columns else df
    return _sort_rows(tuple(row) for row in selected_df.collect())


def counted(df: DataFrame, *columns: str) -> Counter:
    return Counter(rows(df, *columns))


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def capture_write_plans(monkeypatch: pytest.MonkeyPatch) -> list[str]:
    """Return a list that collects the executed plan of each subsequent partitioned table write."""
    plans = []
    original_write = DraftRelease.write_partitions

    def capture_and_write(draft, table, df, *args):
        plans.append(get_executed_plan(df))
        original_write(draft, table, df, *args)

    monkeypatch.setattr(DraftRelease, "write_partitions", capture_and_write)
    return plans


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a DuckDB statement against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        for file in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {file.stem} AS FROM '{file}'")
        return connection.sql(statement).to_arrow_table()


def fetch_sql_rows(data_dir: str, statement: str) -> list[tuple]:
    return _to_sorted_tuples(run_sql(data_dir, statement))


def assert_matches_sql(df: DataFrame, data_dir: str, statement: str) -> None:
    """Assert that `df` matches the SQL result in columns, types and rows, including duplicates."""
    actual = df.toArrow()
    expected = run_sql(data_dir, statement)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        _to_sorted_tuples(actual), _to_sorted_tuples(expected)
    ):
        if actual_row != expected_row:
            assert actual_row == pytest.approx(expected_row, rel=1e-12), (
                actual_row,
                expected_row,
            )


def _to_sorted_tuples(table: pa.Table) -> list[tuple]:
    return _sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def _sort_rows(tuples: Iterable[tuple]) -> list[tuple]:
    return sorted(tuples, key=lambda row: [(value is not None, value) for value in row])
