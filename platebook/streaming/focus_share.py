"""Incrementally maintain the focus maker's monthly market share per state."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from platebook.functions.dates import to_month_key
from platebook.functions.ratios import percent
from platebook.operators.cleaning import count_by_labels, filter_valid_dates
from platebook.settings import DEFAULT_YEARS, FOCUS_MAKER, YearRange
from platebook.sources.releases import DraftRelease, ReleaseStore
from platebook.streaming.batches import publish_each_batch

FOCUS_SHARE = "focus_share"

_GROUP_KEYS = ("month_year_sort", "state")
_COUNT_COLUMNS = ("total_registrations", "focus_registrations")


def start_focus_share_stream(
    arrivals: DataFrame,
    store: ReleaseStore,
    focus_maker: str = FOCUS_MAKER,
    years: YearRange = DEFAULT_YEARS,
    every: str | None = None,
) -> StreamingQuery:
    """Publish the `focus_share` table to `store` after every micro-batch.

    The year range bounds the table's size, and the published counts are the job's only state.
    A late row changes the year-to-date totals of later months, so the whole table is rewritten.
    """
    year = F.expr("month_year_sort DIV 100")
    ytd_window = Window.partitionBy("state", year).orderBy("month_year_sort")
    metrics = {
        "focus_share_pct": percent("focus_registrations", "total_registrations"),
        "focus_ytd": F.sum("focus_registrations").over(ytd_window),
    }
    count = F.col("registration_count")
    focus_count = F.when(F.col("maker") == focus_maker, count).otherwise(0)

    def update_focus_share(batch_df: DataFrame, draft: DraftRelease) -> None:
        valid_df = filter_valid_dates(batch_df, years).withColumn(
            "month_year_sort", to_month_key("date_reg")
        )
        by_maker_df = count_by_labels(valid_df, [*_GROUP_KEYS, "maker"])
        counts_df = by_maker_df.select(*_GROUP_KEYS, count, focus_count).toDF(
            *_GROUP_KEYS, *_COUNT_COLUMNS
        )
        if FOCUS_SHARE in draft:
            counts_df = counts_df.union(
                draft.read(FOCUS_SHARE).select(*counts_df.columns)
            )
        totals_df = (
            counts_df.groupBy(*_GROUP_KEYS)
            .sum(*_COUNT_COLUMNS)
            .toDF(*counts_df.columns)
        )
        draft.write(FOCUS_SHARE, totals_df.withColumns(metrics))

    projected_df = arrivals.select("date_reg", "maker", "state")
    return publish_each_batch(
        projected_df.writeStream, store, update_focus_share, every
    )
