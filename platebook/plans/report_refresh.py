"""Refresh the datasets of all three report pages from a single scan of the fact table."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platebook.analytics import reports
from platebook.operators.frames import union_by_name
from platebook.operators.star import StarSchema
from platebook.operators.summaries import Grouping, sum_by_grouping_sets
from platebook.runtime.concurrency import map_concurrently
from platebook.schema import FACT_TABLE
from platebook.settings import FOCUS_MAKER, FOCUS_MODEL
from platebook.sources.releases import ReleaseStore

# Grouping sets for pre-aggregating the fact table. No dimension is joined at this stage, so each
# dataset drops exactly the unmatched rows that it would drop when querying the fact directly.
_DATE_FUEL_KEYS = ("date_key", "fuel_key")
_DATE_MODEL_KEYS = ("date_key", "model_key")
_MODEL_STATE_COLOUR_KEYS = ("model_key", "state_key", "colour_key")

_PAGES = {
    "overview": [
        ("report_kpis", _DATE_FUEL_KEYS, reports.build_kpi_cards),
        ("report_monthly_trend", _DATE_FUEL_KEYS, reports.build_monthly_trend),
        ("report_top_makers", _MODEL_STATE_COLOUR_KEYS, reports.top_makers),
        ("report_fuel_trend", _DATE_FUEL_KEYS, reports.build_fuel_trend),
        ("report_states", _MODEL_STATE_COLOUR_KEYS, reports.build_state_volumes),
    ],
    "focus": [
        ("report_focus_share_trend", _DATE_MODEL_KEYS, reports.build_focus_share_trend),
        ("report_model_mix", _DATE_MODEL_KEYS, reports.build_model_mix),
        (
            "report_focus_states",
            _MODEL_STATE_COLOUR_KEYS,
            reports.build_focus_share_by_state,
        ),
        ("report_colours", _MODEL_STATE_COLOUR_KEYS, reports.build_colour_mix),
    ],
    "model": [
        ("report_model_trend", _DATE_MODEL_KEYS, reports.build_model_trend),
        (
            "report_model_states",
            _MODEL_STATE_COLOUR_KEYS,
            reports.build_model_top_states,
        ),
    ],
}


@dataclass(frozen=True)
class ReportDataset:
    """A chart's dataset: its page, the grouping set it reads, and the function that builds it."""

    name: str
    page: str
    summary: Grouping
    compute: Callable[[StarSchema], DataFrame]


def report_datasets(
    maker: str = FOCUS_MAKER, model: str = FOCUS_MODEL
) -> list[ReportDataset]:
    """Return the eleven dataset definitions for a report on `maker` with a `model` drill-through."""
    kwargs_by_page = {
        "overview": {},
        "focus": {"maker": maker},
        "model": {"maker": maker, "model": model},
    }
    return [
        ReportDataset(name, page, grouping, partial(compute, **kwargs_by_page[page]))
        for page, charts in _PAGES.items()
        for name, grouping, compute in charts
    ]


def refresh_datasets(
    star: StarSchema,
    store: ReleaseStore,
    maker: str = FOCUS_MAKER,
    model: str = FOCUS_MODEL,
) -> DataFrame:
    """Atomically replace all datasets in `store`, so readers never see a partial refresh.

    Returns one row per stored dataset with its page, row count and total registrations.
    """
    datasets = report_datasets(maker, model)
    summary_dfs = sum_by_grouping_sets(
        star.fact, sorted({dataset.summary for dataset in datasets})
    )
    with store.publish(maker=maker, model=model) as draft:

        def write_dataset(dataset: ReportDataset) -> None:
            aggregated_star = star.with_table(FACT_TABLE, summary_dfs[dataset.summary])
            draft.write(dataset.name, dataset.compute(aggregated_star))

        map_concurrently(store.spark, write_dataset, datasets)
    return union_by_name(
        draft.read(dataset.name).agg(
            F.lit(dataset.name).alias("dataset"),
            F.lit(dataset.page).alias("page"),
            F.count("*").alias("row_count"),
            F.sum("registrations").alias("registrations"),
        )
        for dataset in datasets
    )
