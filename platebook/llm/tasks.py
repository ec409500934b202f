"""Helpers for running NumPy code in Spark tasks on batches of bounded size."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import pairwise
from pathlib import Path
from threading import Lock

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import platebook
from platebook.runtime.location import StoragePath
from platebook.runtime.scratch import materialise, new_scratch_path
from platebook.runtime.session import override_sql_settings

Columns = Mapping[str, Sequence | np.ndarray | pa.Array]

# Bytes of text that a task processes at once. This keeps its arrays to tens of megabytes.
SLICE_BYTES = 2 << 20
# Delete a query's shuffle files as soon as the query finishes.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_shipped_to: set[str] = set()
_lock = Lock()


def with_text_metrics(
    frame: DataFrame,
    metrics_fn: Callable[[list[bytes]], Columns],
    schema: str,
    text_col: Column | str = "text",
) -> DataFrame:
    """Add the columns in `schema`, computed by `metrics_fn` from batches of UTF-8 texts.

    Null text is passed as empty bytes. Only the text column leaves the JVM, and there is no shuffle.
    """
    ship_library(frame.sparkSession)
    arrow_schema = _ddl_to_arrow_schema(schema)

    @F.arrow_udf(schema)
    def compute_metrics(texts: pa.Array) -> pa.Array:
        batches = (
            _to_record_batch(metrics_fn(text_slice), arrow_schema)
            for _, text_slice in iter_text_slices(texts)
        )
        return pa.concat_arrays([batch.to_struct_array() for batch in batches])

    metrics = compute_metrics(text_col)
    return frame.withColumns({name: metrics[name] for name in arrow_schema.names})


def map_batches(
    frame: DataFrame,
    work: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply `work` to the Arrow record batches of each partition."""
    ship_library(frame.sparkSession)
    return frame.mapInArrow(_make_batch_function(work, schema), schema)


def map_groups(
    frame: DataFrame,
    key: str,
    work: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Group by `key` and apply `work` to each group, streaming its Arrow record batches."""
    ship_library(frame.sparkSession)
    return frame.groupBy(key).applyInArrow(_make_batch_function(work, schema), schema)


def iter_text_slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[tuple[slice, list[bytes]]]:
    """Yield `(row slice, texts)` for about `slice_bytes` of whole texts at a time, with nulls as empty."""
    encoded = texts.cast(pa.large_binary())
    end_offsets = np.cumsum(pc.binary_length(encoded).fill_null(0).to_numpy())
    split_points = np.flatnonzero(np.diff(end_offsets // slice_bytes)) + 1
    for start, end in pairwise([0, *split_points.tolist(), len(texts)]):
        yield slice(start, end), [
            text or b"" for text in encoded[start:end].to_pylist()
        ]


def store(frame: DataFrame, purpose: str) -> DataFrame:
    """Materialise `frame` and immediately delete the shuffle files used to compute it."""
    with override_sql_settings(frame.sparkSession, SHUFFLE_CLEANUP_CONF):
        return materialise(frame, purpose)


def force_repartition(frame: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition to an explicit count so that AQE does not coalesce small but expensive partitions."""
    num_partitions = int(frame.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return frame.repartition(num_partitions, *keys)


def ship_library(spark: SparkSession) -> None:
    """Make this library importable on all current and future executors of the application."""
    with _lock:
        app_id = spark.sparkContext.applicationId
        if app_id in _shipped_to:
            return
        package_dir = Path(platebook.__file__).parent
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for module_path in package_dir.rglob("*.py"):
                archive.writestr(
                    str(module_path.relative_to(package_dir.parent)),
                    module_path.read_bytes(),
                )
        zip_path = StoragePath(
            spark, f"{new_scratch_path(spark, 'library')}.zip"
        ).absolute()
        zip_path.create(zip_buffer.getvalue())
        spark.sparkContext.addPyFile(zip_path.uri)
        _shipped_to.add(app_id)


def _make_batch_function(work: Callable, schema: str) -> Callable:
    arrow_schema = _ddl_to_arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for result in work(batches):
            yield _to_record_batch(result, arrow_schema)
        # Workers are reused across tasks, and Arrow would otherwise retain its freed buffers.
        pa.default_memory_pool().release_unused()

    return process_batches


def _ddl_to_arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict(columns, schema)
