"""Streaming jobs that maintain the cleaned registrations table and its daily counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from platebook.operators.cleaning import clean, count_by_labels, filter_valid_dates
from platebook.plans.daily_counts import upsert_counts, count_rows_by_month
from platebook.schema import DAILY_GRAIN, LABEL_COLUMNS, SOURCE_COLUMNS
from platebook.settings import DEFAULT_YEARS, YearRange
from platebook.sources.releases import DraftRelease, ReleaseStore
from platebook.streaming.batches import publish_each_batch, with_trigger


def start_cleaned_stream(
    arrivals: DataFrame,
    folder: object,
    years: YearRange = DEFAULT_YEARS,
    every: str | None = None,
) -> StreamingQuery:
    """Append each cleaned registration exactly once to a Parquet table partitioned by year."""
    cleaned_df = clean(arrivals, years).select(
        F.year("date_reg").alias("year"), *SOURCE_COLUMNS
    )
    writer = cleaned_df.writeStream.format("parquet").partitionBy("year")
    return with_trigger(writer, every).start(
        str(folder), checkpointLocation=f"{folder}/_progress"
    )


def read_cleaned(spark: SparkSession, folder: object) -> DataFrame:
    """Read the rows that `start_cleaned_stream` has committed to `folder` so far."""
    label_ddl = ", ".join(f"{name} STRING" for name in LABEL_COLUMNS)
    stored_df = spark.read.schema(f"date_reg DATE, {label_ddl}, year INT").parquet(
        str(folder)
    )
    return stored_df.select("year", *SOURCE_COLUMNS)


def start_daily_counts_stream(
    arrivals: DataFrame,
    store: ReleaseStore,
    years: YearRange = DEFAULT_YEARS,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert each micro-batch's counts into the `daily_counts` table in `store`.

    Without a watermark, a streaming aggregation would keep a second copy of the whole table in
    state indefinitely. The stored table serves as the state instead, and each micro-batch
    rewrites only the months it affects.
    """

    def process_batch(batch_df: DataFrame, draft: DraftRelease) -> None:
        valid_df = filter_valid_dates(batch_df, years)
        # Spelling variants are merged in the same shuffle that adds them to the stored counts.
        counts_df = count_by_labels(valid_df, DAILY_GRAIN, partial=True)
        upsert_counts(draft, counts_df, count_rows_by_month(valid_df))

    return publish_each_batch(
        arrivals.select(*DAILY_GRAIN).writeStream, store, process_batch, every
    )
