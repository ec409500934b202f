"""Read incoming files in micro-batches and publish each batch's output exactly once."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from platebook.schema import FEED_SCHEMA
from platebook.sources.releases import DraftRelease, ReleaseStore

# A running stream deletes its own output once this many newer releases exist.
RELEASES_KEPT = 10


def read_inbox_stream(
    spark: SparkSession,
    inbox: object,
    schema: str = FEED_SCHEMA,
    files_per_batch: int = 1_000,
) -> DataFrame:
    """Read the Parquet files arriving in `inbox` as a stream."""
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(str(inbox))


def with_trigger(writer: DataStreamWriter, every: str | None) -> DataStreamWriter:
    """Set a processing-time trigger such as `5 minutes`, or `availableNow` if `every` is None."""
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )


def publish_each_batch(
    writer: DataStreamWriter,
    store: ReleaseStore,
    process_batch: Callable[[DataFrame, DraftRelease], None],
    every: str | None,
) -> StreamingQuery:
    """Start a stream in which `process_batch` writes one release to `store` per micro-batch.

    Spark replays a batch if the job stopped before checkpointing it. The batch ID is committed
    atomically with the tables, so replays are detected and skipped. The checkpoint is stored in
    the store's folder, because the two are only valid together.
    """

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        if store.current().notes.get("batch_id") == batch_id:
            # A stateful query cannot advance until the whole batch has been consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        with store.publish(batch_id=batch_id) as draft:
            process_batch(batch_df, draft)
        store.discard_own_unused(RELEASES_KEPT)

    checkpoint_path = store.root / "_progress"
    sink = writer.foreachBatch(publish_batch).option(
        "checkpointLocation", checkpoint_path.uri
    )
    return with_trigger(sink, every).start()
