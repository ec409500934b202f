"""Restore the grain and primary key of a stored fact table that fails validation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platebook.errors import QualityGateError
from platebook.operators.frames import union_by_name
from platebook.operators.numbering import add_row_numbers
from platebook.operators.star import StarSchema
from platebook.operators.summaries import sum_by
from platebook.quality.gates import require_valid_fact
from platebook.quality.warehouse_checks import find_orphaned_keys
from platebook.runtime.scratch import drop_materialised, materialise
from platebook.schema import CALENDAR, DIMENSIONS, FACT_TABLE, FACT_COLUMNS, FACT_KEYS
from platebook.sources.warehouse import Warehouse

QUARANTINE_TABLE = "fact_quarantine"

# A row's duplicates are generated in batches of this size, so they can be spread across tasks.
_COPIES_PER_BATCH = 100_000


def repair_fact(warehouse: Warehouse) -> None:
    """Quarantine duplicate and orphaned fact rows, then roll up and renumber the rest.

    Rows are deduplicated on all seven columns, and the extra copies are marked `repeated`. A
    remaining row is an `orphan` if one of its keys is missing from a dimension. Both kinds are
    appended to `fact_quarantine` with that `reason`. The quarantine and the new fact table are
    published atomically, and only if their combined registrations match the original total, so an
    interrupted repair is safe to rerun.
    """
    release = warehouse.releases.current()
    with warehouse.releases.publish(release) as draft:
        star = StarSchema(release.read)
        flagged_df = materialise(
            _deduplicate_and_flag_orphans(star), "distinct-fact-rows"
        )
        quarantine_df = materialise(_build_quarantine_rows(flagged_df), "quarantine")
        valid_df = sum_by(flagged_df.filter("NOT orphan"), [*FACT_KEYS, "year"])
        fact_df = add_row_numbers(valid_df, FACT_KEYS, "registration_key")

        require_valid_fact(
            fact_df,
            _total_registrations(star.fact) - _total_registrations(quarantine_df),
        )
        if not find_orphaned_keys(star.with_table(FACT_TABLE, fact_df)).isEmpty():
            raise QualityGateError("the repaired fact still has unmatched keys")
        existing_quarantine_dfs = (
            [draft.read(QUARANTINE_TABLE)] if QUARANTINE_TABLE in draft else []
        )
        draft.write(
            QUARANTINE_TABLE, union_by_name([quarantine_df, *existing_quarantine_dfs])
        )
        warehouse.write_fact(
            draft, fact_df.select(*FACT_COLUMNS, "year"), keep_years=()
        )
    drop_materialised(flagged_df, quarantine_df)
    if warehouse.database is not None:
        warehouse.register()


def _deduplicate_and_flag_orphans(star: StarSchema) -> DataFrame:
    """Return the distinct fact rows with a `copies` count, `year` and an `orphan` flag."""
    deduplicated_df = star.fact.groupBy(*FACT_COLUMNS).agg(F.count("*").alias("copies"))
    dimension_key_dfs = {
        dimension: star[dimension.table].select(
            dimension.key,
            F.lit(True).alias(f"has_{dimension.name}"),
            *(["year"] if dimension is CALENDAR else []),
        )
        for dimension in DIMENSIONS
    }
    is_orphan_sql = " OR ".join(
        f"has_{dimension.name} IS NULL" for dimension in DIMENSIONS
    )
    joined_df = StarSchema.of(deduplicated_df, dimension_key_dfs).flattened("left")
    return joined_df.selectExpr(
        *FACT_COLUMNS, "copies", "year", f"{is_orphan_sql} AS orphan"
    )


def _build_quarantine_rows(flagged_df: DataFrame) -> DataFrame:
    batch_start = F.explode(F.sequence(F.lit(2), "copies", F.lit(_COPIES_PER_BATCH)))
    batches_df = flagged_df.filter("copies > 1").withColumn("lot", batch_start)
    num_partitions = flagged_df.sparkSession.sparkContext.defaultParallelism
    copy_number = F.explode(
        F.sequence("lot", F.least(F.col("lot") + _COPIES_PER_BATCH - 1, "copies"))
    )
    duplicates_df = batches_df.repartition(
        num_partitions, "lot", *FACT_COLUMNS
    ).withColumn("copy", copy_number)
    dfs_by_reason = {"repeated": duplicates_df, "orphan": flagged_df.filter("orphan")}
    quarantine_df = union_by_name(
        df.withColumn("reason", F.lit(reason)) for reason, df in dfs_by_reason.items()
    )
    return quarantine_df.select("reason", *FACT_COLUMNS)


def _total_registrations(df: DataFrame) -> int:
    return df.agg(F.sum("registration_count")).first()[0] or 0
