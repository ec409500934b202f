"""Compare each built-in query with its reference DuckDB SQL statement."""

import inspect
import pkgutil
from importlib import import_module

import pytest

import platebook.queries
from platebook.operators import skew
from tests.awkward_data import write_empty_tables
from tests.support import assert_matches_sql

# Queries that switch execution strategy when a table is too large to broadcast.
SIZE_DEPENDENT_QUERIES = {
    "all_maker_model_yoy",
    "daily_time_measures",
    "filtered_share_measures",
    "growth_contributions",
    "lookup_keys",
    "measure_focus",
    "measure_model_share",
    "measure_yoy",
    "measure_ytd",
    "merge_years_into_warehouse",
    "model_yoy",
    "reconcile_counts",
    "refresh_report",
    "registrations_flat",
    "repair_warehouse",
    "report_model_mix",
    "rolling_year_share",
    "share_shift_findings",
    "upsert_dim_model",
}


def collect_documented_queries() -> list:
    cases = []
    for module_info in pkgutil.iter_modules(
        platebook.queries.__path__, "platebook.queries."
    ):
        module = import_module(module_info.name)
        for name, query in inspect.getmembers(module, inspect.isfunction):
            statement = getattr(module, f"{name.upper()}_SQL", None)
            if statement is not None:
                cases.append(pytest.param(query, statement, id=name))
    return cases


@pytest.mark.parametrize(("query", "statement"), collect_documented_queries())
def test_query_matches_reference_sql(spark, data_dir, query, statement):
    assert_matches_sql(query(spark, data_dir), data_dir, statement)


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        case
        for case in collect_documented_queries()
        if case.id in SIZE_DEPENDENT_QUERIES
    ],
)
def test_query_matches_reference_sql_without_broadcast(
    spark, awkward_dir, as_if_large, monkeypatch, query, statement
):
    monkeypatch.setattr(skew, "LEAST_HOT_ROWS", 4)
    monkeypatch.setattr(skew, "SAMPLED_ROWS_PER_TASK", 2)
    assert_matches_sql(query(spark, awkward_dir), awkward_dir, statement)


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    write_empty_tables(folder)
    return str(folder)


@pytest.mark.parametrize(("query", "statement"), collect_documented_queries())
def test_query_handles_empty_tables(spark, empty_dir, query, statement):
    assert_matches_sql(query(spark, empty_dir), empty_dir, statement)
