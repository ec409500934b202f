"""Data quality gates that every fact table write must pass, and their report equivalents."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platebook.errors import QualityGateError
from platebook.operators.frames import union_by_name
from platebook.operators.spellings import KeyedSpellings
from platebook.schema import FACT_KEYS


def require_resolved_keys(spellings: KeyedSpellings) -> None:
    """Raise `QualityGateError` with counts per key if any registration fails a dimension lookup."""
    failures = (
        count_unresolved_keys(spellings).filter("NOT passed").drop("passed").collect()
    )
    if failures:
        raise QualityGateError(
            f"registrations without a dimension member, by key: {dict(failures)}"
        )


def require_reconciled(counts_df: DataFrame, source_row_count: int) -> None:
    """Raise `QualityGateError` unless `registration_count` sums to `source_row_count`.

    `source_row_count` must be computed before any join so that lookup fan-out is detected.
    """
    _require_matching_total(
        counts_df.agg(_sum_registrations_if()).first()[0], source_row_count
    )


def require_valid_fact(fact_df: DataFrame, source_row_count: int) -> None:
    """Reconcile the fact total and require any `registration_key` to be unique and contiguous.

    The key check uses an XOR checksum to avoid shuffling the keys. Each key k contributes
    hash(k - 1) XOR hash(k), so a contiguous range cancels down to its two boundary hashes, while
    any duplicate or gap leaves extra hashes in the checksum.
    """
    if "registration_key" not in fact_df.columns:
        require_reconciled(fact_df, source_row_count)
        return
    key = F.col("registration_key")
    checksum = F.bit_xor(F.xxhash64(key - 1).bitwiseXOR(F.xxhash64(key)))
    expected_checksum = F.xxhash64(F.min(key) - 1).bitwiseXOR(F.xxhash64(F.max(key)))
    is_contiguous = (F.count("*") == F.max(key) - F.min(key) + 1) & (
        checksum == expected_checksum
    )
    total, keys_valid = fact_df.agg(
        _sum_registrations_if(), is_contiguous | (F.count("*") == 0)
    ).first()
    _require_matching_total(total, source_row_count)
    if not keys_valid:
        raise QualityGateError("registration_key is missing, repeated or has gaps")


def require_unique(df: DataFrame, columns: Sequence[str]) -> None:
    """Raise `QualityGateError` if `df` has duplicate rows on `columns`."""
    duplicate = df.groupBy(*columns).count().filter("count > 1").first()
    if duplicate is not None:
        raise QualityGateError(
            f"{list(columns)} is not unique, for example {duplicate.asDict()}"
        )


def count_unresolved_keys(spellings: KeyedSpellings) -> DataFrame:
    """Count unresolved registrations for each of the five foreign keys; a key passes at zero.

    Keys are checked independently, so the pre-aggregated spelling counts are enough and no
    row-level lookup is needed. The date key is derived and always resolves.
    """
    unresolved_df = union_by_name(
        lookup_df.filter(F.isnull(dimension.key)).withColumn(
            "key_name", F.lit(dimension.key)
        )
        for dimension, lookup_df in spellings.keys.items()
    )
    counts_df = unresolved_df.agg(
        *(_sum_registrations_if(f"key_name = '{key}'").alias(key) for key in FACT_KEYS)
    )
    return counts_df.unpivot(
        [], list(FACT_KEYS), "key_name", "unresolved_rows"
    ).withColumn("passed", F.col("unresolved_rows") == 0)


def reconcile_by_year(
    source_df: DataFrame, rollups_by_basis: Mapping[str, DataFrame]
) -> DataFrame:
    """Reconcile yearly source row counts against the totals of each keyed rollup.

    A rollup row is counted only if all of its foreign keys are resolved.
    """
    year = F.year("date_reg").alias("year")
    all_keys_resolved = " AND ".join(f"{key} IS NOT NULL" for key in FACT_KEYS)
    fact_totals_df = union_by_name(
        rollup_df.groupBy(year).agg(
            F.lit(basis).alias("basis"),
            F.count_if(F.expr(all_keys_resolved)).alias("fact_rows"),
            _sum_registrations_if(all_keys_resolved).alias("fact_total"),
        )
        for basis, rollup_df in rollups_by_basis.items()
    )
    source_counts_df = source_df.groupBy(year).agg(F.count("*").alias("source_rows"))
    return (
        source_counts_df.withColumn("basis", F.explode(F.lit(list(rollups_by_basis))))
        .join(fact_totals_df, ["year", "basis"], "left")
        .fillna(0, ["fact_rows", "fact_total"])
        .withColumn("passed", F.col("fact_total") == F.col("source_rows"))
    )


def _require_matching_total(total: int, source_row_count: int) -> None:
    if total != source_row_count:
        raise QualityGateError(
            f"the source has {source_row_count} cleaned registrations but the counts sum to {total}"
        )


def _sum_registrations_if(condition: str = "true") -> Column:
    return F.expr(f"coalesce(sum(IF({condition}, registration_count, 0)), 0)")
