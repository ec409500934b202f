"""Incremental loads that preserve existing surrogate keys and history."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platebook.errors import NoDataError
from platebook.operators.cleaning import filter_valid_dates
from platebook.operators.dimensions import extend_calendar, extend_dimensions
from platebook.operators.fact import UNDATED_YEAR
from platebook.operators.numbering import aggregate_and_number
from platebook.operators.spellings import Spellings
from platebook.operators.star import StarSchema
from platebook.plans.build import scan_source
from platebook.plans.load import LoadOptions, read_source
from platebook.quality.gates import (
    require_resolved_keys,
    require_valid_fact,
    require_unique,
)
from platebook.runtime.concurrency import run_concurrently
from platebook.runtime.scratch import drop_materialised, materialise
from platebook.schema import CALENDAR, FACT_TABLE, FACT_KEYS, Dimension
from platebook.settings import DEFAULT_YEARS, Grain, YearRange
from platebook.sources.releases import ReleaseStore
from platebook.sources.warehouse import Warehouse
from platebook.sources.yearly import YearlySource

log = logging.getLogger(__name__)


def merge_years(
    source: YearlySource | DataFrame, warehouse: Warehouse, options: LoadOptions
) -> StarSchema:
    """Overwrite the warehouse's fact partitions for `options.years` with data from `source`.

    New members and dates are added to the dimensions. Other years' partitions are retained without
    being fully read or copied; rows with no matching calendar date are dropped. All tables are
    published atomically, so an interrupted merge is safe to rerun. The merge fails if a stored year
    being replaced has no usable file, unless `options.allow_empty` permits dropping it.

    Returns a star schema of the merged dimensions and the newly added fact rows.
    """
    if options.grain is not Grain.ROLLED_UP:
        raise ValueError("years are merged at the rolled-up grain")
    spark = warehouse.spark
    release = warehouse.releases.current()
    existing_star = StarSchema(release.read)
    retained_years = sorted(
        set(release.partitions(FACT_TABLE)) - {UNDATED_YEAR, *options.years}
    )
    retained_fact_df = existing_star.fact.filter(F.col("year").isin(retained_years))
    incoming, max_key = run_concurrently(
        spark,
        lambda: scan_source(read_source(source, options), options.years),
        lambda: retained_fact_df.agg(F.max("registration_key")).first()[0] or 0,
    )
    if not options.allow_empty:
        _require_replacements(
            incoming.files, set(release.partitions(FACT_TABLE)) & set(options.years)
        )

    extended_calendar_df = extend_calendar(
        existing_star.calendar, incoming.files, "first_day", "last_day"
    )
    calendar_df, dimension_dfs = run_concurrently(
        spark,
        lambda: materialise(extended_calendar_df, "calendar"),
        lambda: extend_dimensions(
            incoming.spellings, existing_star.label_dimensions(), retained_fact_df
        ),
    )
    keyed_spellings = incoming.spellings.keyed(dimension_dfs)
    require_resolved_keys(keyed_spellings)

    date_lookup_df = calendar_df.selectExpr(
        "full_date AS date_reg", CALENDAR.key, "year"
    )
    keyed_df = keyed_spellings.keyed_rows().join(
        F.broadcast(date_lookup_df), "date_reg"
    )
    group_keys = [*FACT_KEYS, "year"]
    fact_df = aggregate_and_number(
        keyed_df, group_keys, "registration_key", max_key, rows=incoming.counts.count()
    )
    drop_materialised(incoming.counts)
    require_valid_fact(fact_df, incoming.total)
    incremental_star = StarSchema.of(fact_df, {CALENDAR: calendar_df} | dimension_dfs)
    if not options.dry_run:
        warehouse.replace(incremental_star, based_on=release, keep_years=retained_years)
        log.info(
            "%s: %s registrations merged; kept %s",
            options.years,
            incoming.total,
            retained_years,
        )
    return incremental_star


def upsert_members(
    raw_df: DataFrame,
    store: ReleaseStore,
    dimension: Dimension,
    fact_df: DataFrame,
    years: YearRange = DEFAULT_YEARS,
) -> DataFrame:
    """Insert new members from `raw_df` into the dimension in `store`, preserving existing keys.

    New keys also avoid those used in `fact_df`. Returns the updated dimension with `is_new` added.
    """
    spellings = Spellings(filter_valid_dates(raw_df, years), [dimension])
    with store.publish() as draft:
        existing_df = draft.read(dimension.table)
        extended_dfs = extend_dimensions(spellings, {dimension: existing_df}, fact_df)
        draft.write(dimension.table, extended_dfs[dimension])
        updated_df = draft.read(dimension.table)
        run_concurrently(
            store.spark,
            lambda: require_unique(updated_df, [dimension.key]),
            lambda: require_unique(updated_df, dimension.attributes),
        )
    existing_keys_df = existing_df.select(dimension.key, F.lit(False).alias("is_new"))
    return updated_df.join(existing_keys_df, dimension.key, "left").fillna(
        True, ["is_new"]
    )


def _require_replacements(files_df: DataFrame, replaced_years: set[int]) -> None:
    source_years = {
        row.file_year for row in files_df.filter("cleaned_rows > 0").collect()
    }
    if missing_years := sorted(replaced_years - source_years):
        raise NoDataError(
            f"the stored years {missing_years} would be lost, since no file replaces them"
        )
