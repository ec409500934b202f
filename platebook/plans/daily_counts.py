"""A stored table of registrations per day, maker, model, state, colour and fuel."""

from collections import Counter
from collections.abc import Collection, Mapping
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platebook.functions.dates import to_month_key
from platebook.operators.cleaning import count_cleaned, with_valid_date
from platebook.operators.summaries import sum_by
from platebook.quality.gates import require_reconciled
from platebook.runtime.concurrency import run_concurrently
from platebook.runtime.scratch import materialise
from platebook.schema import DAILY_GRAIN, FACT_LABEL_COLUMNS
from platebook.settings import DEFAULT_YEARS, YearRange
from platebook.sources.releases import DraftRelease, ReleaseStore

DAILY_COUNTS = "daily_counts"

# Each yearly file's contribution to the counts. With late-arriving rows, several files can
# contribute to one day, so this is needed to replace a file without rereading the others. A key
# has one row per raw spelling in the file, so readers must aggregate.
FILE_COUNTS = "file_counts"

# Target rows per task. Aggregating and sorting this many rows with five labels takes about 100 MB.
LABELLED_TASK_ROWS = 100_000


def upsert_counts(
    draft: DraftRelease, deltas_df: DataFrame, affected_months: Mapping[int, int]
) -> None:
    """Apply signed `registration_count` deltas to the stored table, deleting rows that reach 0.

    The table is partitioned by `month`, and only `affected_months` are read and rewritten. Pass
    the `count_rows_by_month` of the deltas, or of the rows they were aggregated from.
    """
    counts_df = deltas_df.select(*DAILY_GRAIN, "registration_count")
    month_sizes = Counter(affected_months)
    if DAILY_COUNTS in draft:
        existing_df = draft.read(DAILY_COUNTS, affected_months).drop("month")
        counts_df = counts_df.unionByName(existing_df)
        month_sizes = month_sizes + count_rows_by_month(existing_df)
    _write_month_partitions(
        draft,
        counts_df,
        month_sizes,
        set(draft.partitions(DAILY_COUNTS)) - set(affected_months),
    )


def count_rows_by_month(df: DataFrame) -> Counter[int]:
    """Count rows per month of `date_reg`, keyed by the table's `month` partition value."""
    return Counter(dict(df.groupBy(to_month_key("date_reg")).count().collect()))


def rebuild_counts(
    raw_df: DataFrame, store: ReleaseStore, years: YearRange = DEFAULT_YEARS
) -> None:
    """Recompute the counts from all files in `raw_df`, overwriting the contents of `store`."""
    with store.publish(cleaned_rows={}) as draft:
        month_sizes = _replace_file_counts(draft, raw_df, years, keep_files=())
        _write_month_partitions(
            draft, draft.read(FILE_COUNTS), month_sizes, keep_months=()
        )
        _reconcile(draft)


def apply_editions(
    raw_df: DataFrame, store: ReleaseStore, years: YearRange = DEFAULT_YEARS
) -> DataFrame:
    """Replace the stored counts of each `file_year` in `raw_df` and return a change log.

    The cost scales with the size of the reissued files, not of the table. The log has one row per
    key whose count changed, with `old_count`, `new_count` and `change` (insert, update or delete).
    """
    file_years = {
        file_year for (file_year,) in raw_df.select("file_year").distinct().collect()
    }
    is_reissued = F.col("file_year").isin(*file_years)
    with store.publish() as draft:
        superseded_df = draft.read(FILE_COUNTS).filter(is_reissued)
        _replace_file_counts(
            draft,
            raw_df,
            years,
            keep_files=set(draft.partitions(FILE_COUNTS)) - file_years,
        )
        negated_df = superseded_df.withColumn(
            "registration_count", -F.col("registration_count")
        )
        net_counts_df = sum_by(
            negated_df.unionByName(draft.read(FILE_COUNTS).filter(is_reissued)),
            DAILY_GRAIN,
        )
        deltas_df = materialise(
            net_counts_df.filter("registration_count != 0"), "count-changes"
        )
        affected_months = count_rows_by_month(deltas_df)
        before_df = draft.read(DAILY_COUNTS, affected_months)
        upsert_counts(draft, deltas_df, affected_months)
        _reconcile(draft)
    return _build_change_log(deltas_df, before_df)


def _write_month_partitions(
    draft: DraftRelease,
    counts: DataFrame,
    month_sizes: Counter[int],
    keep_months: Collection[int],
) -> None:
    """Aggregate `counts` and write them partitioned by month, using a single shuffle.

    There is no partial aggregation before that shuffle, so `counts` must not contain hot keys.
    """
    repartitioned_df = _repartition_by_month(
        counts.withColumn("month", to_month_key("date_reg")), month_sizes
    )
    aggregated_df = sum_by(repartitioned_df, ["task", "month", *DAILY_GRAIN]).filter(
        "registration_count != 0"
    )
    output_df = aggregated_df.select(*DAILY_GRAIN, "registration_count", "month")
    _write_sorted(draft, DAILY_COUNTS, output_df, "month", keep_months)


def _repartition_by_month(counts: DataFrame, month_sizes: Counter[int]) -> DataFrame:
    """Repartition `counts` by a new `task` column, given each `month`'s maximum row count.

    Months get consecutive offset ranges, which are divided into equal-sized tasks. This keeps the
    file count per month low. A large month is split by label hash, which also spreads out a hot
    day or model.
    """

    def lookup_by_month(values: Mapping[int, int]) -> Column:
        map_entries = ", ".join(f"{month}, {value}L" for month, value in values.items())
        return F.expr(f"CAST(map({map_entries}) AS MAP<INT, BIGINT>)[month]")

    months = sorted(month_sizes)
    month_offsets = dict(
        zip(months, accumulate((month_sizes[month] for month in months), initial=0))
    )
    row_offset = lookup_by_month(month_offsets) + F.pmod(
        F.xxhash64(*FACT_LABEL_COLUMNS), lookup_by_month(month_sizes)
    )
    with_task_df = counts.withColumn(
        "task", (row_offset / LABELLED_TASK_ROWS).cast("int")
    )
    return with_task_df.repartitionById(
        month_sizes.total() // LABELLED_TASK_ROWS + 1, "task"
    )


def _write_sorted(
    draft: DraftRelease,
    table_name: str,
    counts: DataFrame,
    partition_column: str,
    keep: Collection[int],
) -> None:
    """Write `counts` sorted by label, which halves their size in files and later shuffles."""
    draft.write_partitions(
        table_name,
        counts.sortWithinPartitions(partition_column, *FACT_LABEL_COLUMNS),
        partition_column,
        keep,
    )


def _replace_file_counts(
    draft: DraftRelease,
    raw_df: DataFrame,
    years: YearRange,
    keep_files: Collection[int],
) -> Counter[int]:
    """Write per-file counts for `raw_df`, and record independent row counts for reconciliation.

    Returns the number of cleaned rows per month.
    """
    counts_df = count_cleaned(raw_df, (*DAILY_GRAIN, "file_year"), years, partial=True)
    by_file_and_month = with_valid_date(raw_df, years).groupBy(
        "file_year", to_month_key("date_reg")
    )
    _, cleaned_row_counts = run_concurrently(
        raw_df.sparkSession,
        lambda: _write_sorted(draft, FILE_COUNTS, counts_df, "file_year", keep_files),
        by_file_and_month.agg(F.count("date_reg")).collect,
    )
    rows_by_file, rows_by_month = Counter(), Counter()
    for file_year, month, row_count in cleaned_row_counts:
        rows_by_file[str(file_year)] += row_count
        if month is not None:
            rows_by_month[month] += row_count
    draft.notes["cleaned_rows"] |= dict(rows_by_file)
    return rows_by_month


def _reconcile(draft: DraftRelease) -> None:
    require_reconciled(
        draft.read(DAILY_COUNTS), sum(draft.notes["cleaned_rows"].values())
    )


def _build_change_log(deltas_df: DataFrame, before_df: DataFrame) -> DataFrame:
    old_counts_df = before_df.select(
        *DAILY_GRAIN, F.col("registration_count").alias("stored")
    )
    old_count = F.zeroifnull("stored")
    new_count = old_count + F.col("registration_count")
    change_type = (
        F.when(old_count == 0, "insert")
        .when(new_count == 0, "delete")
        .otherwise("update")
    )
    return deltas_df.join(old_counts_df, list(DAILY_GRAIN), "left").select(
        *DAILY_GRAIN,
        old_count.alias("old_count"),
        new_count.alias("new_count"),
        change_type.alias("change"),
    )
