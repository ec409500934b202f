"""Full load: build and validate the six warehouse tables from yearly source files."""

import logging
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame

from platebook.errors import NoDataError
from platebook.operators.conform import conform_schema
from platebook.plans.build import ValidatedStar, build_star
from platebook.quality.warehouse_checks import primary_key_report
from platebook.runtime.concurrency import run_concurrently
from platebook.schema import FACT_TABLE
from platebook.settings import DEFAULT_YEARS, Grain, YearRange
from platebook.sources.staging import StagingArea
from platebook.sources.warehouse import Warehouse
from platebook.sources.yearly import YearlySource

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadOptions:
    """Configuration for a load.

    Attributes:
        years: The yearly files to read, and the valid range for a row's registration date.
        grain: Whether the fact table is rolled up or has one row per registration.
        dry_run: Build and validate the star schema without writing any warehouse table.
        staging: Where parsed years are cached for later loads; None reads the source each time.
        refresh_years: Staged years to reload from the source, such as the current year.
        allow_empty: Proceed even if that empties the warehouse or, in a merge, one of its years.
    """

    years: YearRange = DEFAULT_YEARS
    grain: Grain = Grain.ROLLED_UP
    dry_run: bool = False
    staging: StagingArea | None = None
    refresh_years: Collection[int] = ()
    allow_empty: bool = False


def run_load(
    source: YearlySource | DataFrame,
    warehouse: Warehouse | None,
    options: LoadOptions = LoadOptions(),
) -> ValidatedStar:
    """Overwrite the warehouse with a star schema built from `source`, and log row counts.

    `source` is either a set of yearly files or a DataFrame of raw rows with a `file_year` column,
    which is read in full. Nothing is written unless the quality gates pass, and an interrupted
    load is safe to rerun.
    """
    if warehouse is None and not options.dry_run:
        raise ValueError("only a dry run can do without a warehouse")
    raw_df = read_source(source, options)
    validated_star = build_star(
        raw_df, options.years, options.grain, numbered=not options.dry_run
    )
    for file_stats in sorted(validated_star.source.files.collect()):
        log.info(
            "%s: %s rows, %s after cleaning",
            file_stats.file_year,
            file_stats.raw_rows,
            file_stats.cleaned_rows,
        )
    if not validated_star.source.total and not options.allow_empty:
        raise NoDataError(f"no registration is dated in {options.years}")
    if not options.dry_run:
        warehouse.replace(validated_star.star)
        _log_stored_tables(warehouse)
    return validated_star


def read_source(source: YearlySource | DataFrame, options: LoadOptions) -> DataFrame:
    """Return the conformed input rows for a load, using the staging area if configured."""
    if isinstance(source, DataFrame):
        return conform_schema(source)
    if options.staging is None:
        return source.rows(options.years)
    staging_result = options.staging.stage(source, options.years, options.refresh_years)
    return staging_result.require_a_year().rows()


def _log_stored_tables(warehouse: Warehouse) -> None:
    """Log each table's row count and warn about primary key violations.

    The fact table's key has already been validated, so its rows are only counted.
    """
    star = warehouse.star()
    key_report_df = primary_key_report(star.with_table(FACT_TABLE, star.fact.limit(0)))
    table_reports, fact_row_count = run_concurrently(
        warehouse.spark, key_report_df.collect, star.fact.count
    )
    for report in table_reports:
        row_count = (
            fact_row_count if report.table_name == FACT_TABLE else report.row_count
        )
        log.info("%s: %s rows stored", report.table_name, row_count)
        if not report.passed:
            log.warning("primary key violated: %s", report.asDict())
