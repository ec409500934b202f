"""Tests for the physical plan properties that determine how jobs perform at scale."""

import re

import pytest

from platebook.queries import (
    cleaning,
    estimates,
    market,
    measures,
    modelling,
    sign_off,
    views,
)
from tests.support import get_executed_plan

SLOW_OPERATORS = ("CartesianProduct", "NestedLoopJoin", "EvalPython")


@pytest.fixture
def sample_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.mark.parametrize(
    "query",
    [cleaning.clean_transactions, modelling.lookup_keys, views.registrations_flat],
)
def test_row_level_queries_do_not_shuffle(spark, sample_dir, query):
    plan = get_executed_plan(query(spark, sample_dir))
    assert not any(name in plan for name in ("ShuffleQueryStage", *SLOW_OPERATORS))


@pytest.mark.parametrize(
    "query",
    [
        views.maker_monthly,
        views.dq_checks,
        measures.measure_focus,
        measures.daily_time_measures,
        market.slicer_totals,
        market.share_shift_findings,
        sign_off.orphan_keys,
        sign_off.coverage_gaps,
    ],
)
def test_fact_table_is_scanned_once_and_never_cross_joined(spark, sample_dir, query):
    plan = get_executed_plan(query(spark, sample_dir))
    assert plan.count("wh_fact.parquet") == 1
    assert "registration_key" not in plan
    assert not any(name in plan for name in SLOW_OPERATORS)


@pytest.mark.parametrize(
    "query", [measures.filtered_share_measures, measures.filtered_time_measures]
)
def test_filtered_measures_read_from_summary_tables(spark, sample_dir, query):
    plan = get_executed_plan(query(spark, sample_dir))
    assert not any(name in plan for name in ("wh_fact", "model_key", *SLOW_OPERATORS))


def test_model_yoy_filters_to_focus_maker_before_aggregating(spark, sample_dir):
    plan = get_executed_plan(views.model_yoy(spark, sample_dir))
    assert "EqualTo(maker,Tavrino)" in plan and "keys=[year" in plan
    assert not re.search(r"Aggregate\(keys=\[[^\]]*model_key", plan)


def test_flat_view_salts_skewed_model_key(
    spark, data_root, as_if_large, session_settings
):
    session_settings({"spark.sql.shuffle.partitions": "20"})
    plan = get_executed_plan(views.registrations_flat(spark, str(data_root / "sf0.01")))
    assert re.search(r"hashpartitioning\(model_key#\w+, share#", plan)


def test_sampled_market_share_scans_source_once(spark, sample_dir):
    plan = get_executed_plan(estimates.sampled_market_share(spark, sample_dir))
    assert plan.count("registrations.parquet") == 1


def test_dim_date_reads_only_date_column(spark, sample_dir):
    plan = get_executed_plan(modelling.dim_date(spark, sample_dir))
    assert "ReadSchema: struct<date_reg:string>" in plan
