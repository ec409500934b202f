"""Track incoming models, states, colours and fuels that are missing from the dimension tables."""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from platebook.functions.labels import normalise_label
from platebook.operators.cleaning import filter_valid_dates
from platebook.operators.frames import union_by_name
from platebook.operators.star import StarSchema
from platebook.schema import (
    DAILY_GRAIN,
    FACT_LABEL_COLUMNS,
    LABEL_DIMENSIONS,
    MODEL,
    Dimension,
)
from platebook.settings import DEFAULT_YEARS, YearRange
from platebook.sources.releases import DraftRelease, ReleaseStore
from platebook.streaming.batches import publish_each_batch

UNKNOWN_MEMBERS = "unknown_members"

_MEMBER_KEYS = ["dimension", "maker", "label"]


def start_unknown_members_stream(
    arrivals: DataFrame,
    star: StarSchema,
    store: ReleaseStore,
    years: YearRange = DEFAULT_YEARS,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain the table in `store` that `read_unknown_members` reads.

    The table grows with the feed, so it uses tiered compaction to avoid a full rewrite on every
    micro-batch. Tier n holds the statistics of 2^n batches, and each batch compacts only the
    tiers below the first empty one.
    """
    known_df = union_by_name(
        star[dimension.table].select(*_member_key_columns(dimension))
        for dimension in LABEL_DIMENSIONS
    )
    normalised_columns = {
        "maker": normalise_label("maker"),
        "label": normalise_label("label"),
    }

    def process_batch(batch_df: DataFrame, draft: DraftRelease) -> None:
        unknown_df = (
            _aggregate_raw_labels(batch_df)
            .withColumns(normalised_columns)
            .join(known_df, _MEMBER_KEYS, "left_anti")
        )
        stored_tiers = set(draft.partitions(UNKNOWN_MEMBERS))
        target_tier = next(tier for tier in count() if tier not in stored_tiers)
        if target_tier:
            unknown_df = unknown_df.unionByName(
                draft.read(UNKNOWN_MEMBERS, range(target_tier)).drop("tier")
            )
        merged_df = _merge_member_stats(unknown_df).withColumn(
            "tier", F.lit(target_tier)
        )
        draft.write_partitions(
            UNKNOWN_MEMBERS, merged_df, "tier", stored_tiers - set(range(target_tier))
        )

    valid_df = filter_valid_dates(arrivals, years).select(*DAILY_GRAIN)
    return publish_each_batch(valid_df.writeStream, store, process_batch, every)


def read_unknown_members(store: ReleaseStore) -> DataFrame:
    """Return each unknown member in the latest release with its count and first and last dates."""
    return _merge_member_stats(store.read(UNKNOWN_MEMBERS))


def _member_key_columns(dimension: Dimension) -> list[Column]:
    """Return the three key columns that identify a dimension member; only models have a maker."""
    maker = F.col("maker") if dimension is MODEL else F.lit("")
    key_exprs = (F.lit(dimension.name), maker, F.col(dimension.attributes[-1]))
    return [expr.alias(name) for expr, name in zip(key_exprs, _MEMBER_KEYS)]


def _aggregate_raw_labels(batch_df: DataFrame) -> DataFrame:
    """Aggregate the batch to one row per dimension and raw label in a single pass."""
    grouping_sets = [list(dimension.attributes) for dimension in LABEL_DIMENSIONS]
    member_exprs = (
        F.when(
            F.grouping(dimension.attributes[-1]) == 0,
            F.struct(*_member_key_columns(dimension)),
        )
        for dimension in LABEL_DIMENSIONS
    )
    stats_df = batch_df.groupingSets(grouping_sets, *FACT_LABEL_COLUMNS).agg(
        F.coalesce(*member_exprs).alias("member"),
        F.count("*").alias("registrations"),
        F.min("date_reg").alias("first_day"),
        F.max("date_reg").alias("last_day"),
    )
    return stats_df.select("member.*", "registrations", "first_day", "last_day")


def _merge_member_stats(stats_df: DataFrame) -> DataFrame:
    return stats_df.groupBy(*_MEMBER_KEYS).agg(
        F.sum("registrations").alias("registrations"),
        F.min("first_day").alias("first_day"),
        F.max("last_day").alias("last_day"),
    )
