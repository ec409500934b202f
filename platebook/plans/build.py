"""Build a star schema from raw registrations and validate it against the quality gates."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platebook.operators.cleaning import summarise_files, with_valid_date
from platebook.operators.dimensions import build_calendar, build_dimensions
from platebook.operators.fact import with_date_key
from platebook.operators.frames import (
    estimate_scan_bytes,
    union_by_name,
    get_partition_count,
)
from platebook.operators.numbering import (
    top_n_rows,
    number_in_read_order,
    aggregate_and_number,
    with_read_order,
)
from platebook.operators.spellings import Spellings
from platebook.operators.star import StarSchema
from platebook.operators.summaries import sum_by
from platebook.quality.gates import require_resolved_keys, require_valid_fact
from platebook.runtime.concurrency import run_concurrently
from platebook.runtime.scratch import drop_materialised, materialise
from platebook.runtime.session import override_sql_settings
from platebook.schema import (
    CALENDAR,
    DAILY_GRAIN,
    FACT_TABLE,
    FACT_COLUMNS,
    FACT_KEYS,
    MODEL,
    PRIMARY_KEYS,
)
from platebook.settings import DEFAULT_YEARS, Grain, YearRange

# Transactions are numbered by file year, then by position within the file.
_SOURCE_BLOCKS = ("file_year", "source_block")
# A registration takes about six bytes in Parquet, and thirty times that during aggregation.
SPLIT_BYTES = 8 << 20


@dataclass(frozen=True)
class ScannedSource:
    """The results of the initial source scan.

    `files` is the output of `summarise_files`, and `total` is its number of cleaned registrations.
    `counts` is the materialised table backing `spellings`; it can be dropped once the fact table
    is materialised.
    """

    counts: DataFrame
    spellings: Spellings
    files: DataFrame
    total: int


@dataclass(frozen=True)
class ValidatedStar:
    """A star schema that passed the quality gates, with the source it was built from."""

    source: ScannedSource
    star: StarSchema

    def fact_preview(self, rows: int = 10) -> DataFrame:
        """Return the first fact rows, with the surrogate keys that a load would assign."""
        fact_df = self.star.fact
        sort_columns = (
            ["registration_key"] if "registration_key" in fact_df.columns else FACT_KEYS
        )
        preview_df = top_n_rows(fact_df, sort_columns, rows)
        return preview_df.withColumn(
            "registration_key", F.col("position").cast("bigint")
        ).select(*FACT_COLUMNS)

    def top_makers(self, makers: int = 10) -> DataFrame:
        """Return the makers with the most cleaned registrations, breaking ties by name."""
        registrations = F.sum("registration_count").alias("registrations")
        maker_totals_df = (
            self.source.spellings.of(MODEL).groupBy("maker").agg(registrations)
        )
        return top_n_rows(maker_totals_df, [F.desc("registrations"), "maker"], makers)

    def audit(self) -> DataFrame:
        """Return row counts per source year, before and after cleaning, and per table.

        `pct_of_cleaned` is the fact row count as a percentage of cleaned rows, which shows the
        reduction from rolling up.
        """
        files_df = self.source.files
        source_counts_df = files_df.selectExpr(
            "'source' AS stage",
            "CAST(file_year AS STRING) AS item",
            "raw_rows AS row_count",
        )
        cleaning_counts_df = files_df.agg(
            F.lit("clean").alias("stage"),
            F.zeroifnull(F.sum("raw_rows")).alias("before"),
            F.zeroifnull(F.sum("cleaned_rows")).alias("after"),
        ).unpivot("stage", ["before", "after"], "item", "row_count")
        table_count_dfs = (
            self.star[table_name].selectExpr(
                "'table' AS stage", f"'{table_name}' AS item", "count(*) AS row_count"
            )
            for table_name in PRIMARY_KEYS
        )
        pct_of_cleaned = F.try_divide(
            100.0 * F.col("row_count"), F.lit(self.source.total)
        )
        return union_by_name(
            [source_counts_df, cleaning_counts_df, *table_count_dfs]
        ).withColumn(
            "pct_of_cleaned", F.when(F.col("item") == FACT_TABLE, pct_of_cleaned)
        )


def scan_source(
    raw_df: DataFrame, years: YearRange = DEFAULT_YEARS, grain: Grain = Grain.ROLLED_UP
) -> ScannedSource:
    """Scan `raw_df` once into a materialised table that feeds all downstream steps.

    The table holds a count per file, day and raw labels, or every row at transaction grain. It is
    built before any join, so its total is the baseline for reconciling the fact table.
    """
    parsed_df = with_valid_date(raw_df, years).withColumn(
        "registration_count", F.lit(1).cast("long")
    )
    if grain is Grain.TRANSACTION:
        counts_df = materialise(_with_source_position(parsed_df), "transactions")
        dated_df = counts_df.filter("date_reg IS NOT NULL")
        dated_df = number_in_read_order(
            dated_df, _SOURCE_BLOCKS, "place", "registration_key"
        )
    else:
        with override_sql_settings(raw_df.sparkSession, _bounded_task_settings(raw_df)):
            counts_df = materialise(
                sum_by(parsed_df, ["file_year", *DAILY_GRAIN]), "source-counts"
            )
        dated_df = counts_df.filter("date_reg IS NOT NULL")

    def compute_file_stats() -> tuple[DataFrame, int]:
        files_df = materialise(summarise_files(counts_df), "source-files").coalesce(1)
        return files_df, sum(row.cleaned_rows for row in files_df.collect())

    spellings, (files_df, total) = run_concurrently(
        raw_df.sparkSession, lambda: Spellings(dated_df), compute_file_stats
    )
    return ScannedSource(counts_df, spellings, files_df, total)


def build_star(
    raw_df: DataFrame,
    years: YearRange = DEFAULT_YEARS,
    grain: Grain = Grain.ROLLED_UP,
    numbered: bool = True,
) -> ValidatedStar:
    """Build the calendar, the four label dimensions and the fact table from conformed rows.

    Assigning `registration_key` to a rolled-up fact requires a global sort. Analyses and dry runs
    do not need that key and can skip it with `numbered=False`.

    Raises `QualityGateError` if a key is unresolved or duplicated, or the counts do not reconcile.
    """
    source = scan_source(raw_df, years, grain)
    dimension_dfs = build_dimensions(source.spellings)
    keyed_spellings = source.spellings.keyed(dimension_dfs)
    require_resolved_keys(keyed_spellings)

    keyed_df = with_date_key(keyed_spellings.keyed_rows())
    if grain is Grain.TRANSACTION:
        fact_df = keyed_df.select(*FACT_COLUMNS)
    elif numbered:
        fact_df = aggregate_and_number(
            keyed_df, FACT_KEYS, "registration_key", rows=source.counts.count()
        )
    else:
        repartitioned_df = keyed_df.repartition(
            get_partition_count(raw_df.sparkSession, source.counts.count()), *FACT_KEYS
        )
        fact_df = materialise(sum_by(repartitioned_df, FACT_KEYS), "fact")
    if grain is Grain.ROLLED_UP:
        drop_materialised(source.counts)
    require_valid_fact(fact_df, source.total)

    fact_with_year_df = fact_df.withColumn(
        "year", F.expr(f"int({CALENDAR.key} DIV 10000)")
    )
    calendar_df = build_calendar(source.files, "first_day", "last_day")
    return ValidatedStar(
        source,
        StarSchema.of(fact_with_year_df, {CALENDAR: calendar_df} | dimension_dfs),
    )


def _bounded_task_settings(raw_df: DataFrame) -> dict[str, str]:
    """Return Spark settings that cap task size, so that a larger source uses more tasks."""
    num_splits = estimate_scan_bytes(raw_df) // SPLIT_BYTES
    if num_splits <= raw_df.sparkSession.sparkContext.defaultParallelism:
        return {}
    shuffle_partitions = int(
        raw_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return {
        "spark.sql.files.maxPartitionBytes": str(SPLIT_BYTES),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(2 * SPLIT_BYTES),
        "spark.sql.shuffle.partitions": str(max(num_splits, shuffle_partitions)),
    }


def _with_source_position(df: DataFrame) -> DataFrame:
    if "source_block" not in df.columns:
        df = df.withColumn("source_block", F.spark_partition_id())
    projected_df = df.select(*_SOURCE_BLOCKS, *DAILY_GRAIN, "registration_count")
    return with_read_order(projected_df, "place")
