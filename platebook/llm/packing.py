"""Pack tokenized documents into training sequences, splitting only those that exceed the capacity."""

from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platebook.llm.arrays import concat_ranges
from platebook.llm.bin_packing import best_fit_decreasing, reduce_instance
from platebook.llm.tasks import Columns, map_batches, map_groups, iter_text_slices
from platebook.llm.token_ids import broadcast_tokenizer, get_worker_encoder

SEQUENCE_LENGTH = 1024
# Target number of short pieces that a task packs at once. The hard limit is twice this value.
PIECES_PER_INSTANCE = 12_000

_TEXT_BATCH_BYTES = 4 << 20
# Number of low bits in a sequence id reserved for the counter within its instance.
_ID_BITS = 36
_PIECES_SCHEMA = "doc_id BIGINT, piece INT, start BIGINT, length BIGINT, ids BINARY"
_PACKED_SCHEMA = f"{_PIECES_SCHEMA}, sequence_id BIGINT, offset BIGINT, fixed BOOLEAN"


def split_into_pieces(
    documents: DataFrame,
    tokenizer_file: str | Path,
    end_id: int,
    capacity: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Tokenize each document, append `end_id`, and split it into pieces of at most `capacity` ids.

    Only documents that exceed `capacity` are split, and only their first piece may be short. The
    output columns are `doc_id`, `piece` (zero-based), `start` (token offset in the document),
    `length` and `ids` (little-endian uint32). Null or empty text yields one piece containing only
    `end_id`. Rows are processed independently, including those with null or duplicate ids.
    """
    return _build_pieces(documents, F.lit(None), tokenizer_file, end_id, capacity).drop(
        "position"
    )


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str | Path,
    end_id: int,
    capacity: int = SEQUENCE_LENGTH,
    instance_pieces: int = PIECES_PER_INSTANCE,
    position: str | None = None,
) -> DataFrame:
    """Return the rows of `split_into_pieces` with their `sequence_id` and `offset` in the sequence.

    Pieces are hash-partitioned into bin-packing instances of bounded size, so each instance follows
    the length distribution of the corpus. Within an instance, dominant sequences are `fixed` first
    and the remaining pieces are packed by best-fit decreasing. Sequence ids are unique but not
    consecutive, and do not depend on the input partitioning.

    To preserve an ordering, set `position` to a column of zero-based document positions, such as
    the one in a mixing schedule. Each instance then covers a contiguous range of documents, and
    sequence ids increase with the position of a sequence's first piece. Documents with a null
    position fall back to hash partitioning.
    """
    position_col = F.col(position) if position else F.lit(None)
    pieces = _build_pieces(documents, position_col, tokenizer_file, end_id, capacity)
    num_docs = max(documents.count(), 1)
    num_instances = -(-num_docs // instance_pieces)
    range_bucket = F.expr(f"position DIV {-(-num_docs // num_instances)}")
    hash_bucket = F.pmod(F.xxhash64("doc_id", "piece", "ids"), num_instances)
    bucketed_df = pieces.withColumn("instance", F.coalesce(range_bucket, hash_bucket))
    sorted_df = bucketed_df.repartition("instance").sortWithinPartitions(
        "instance", *pieces.columns
    )
    return map_groups(
        sorted_df,
        "instance",
        partial(_pack_pieces, capacity, 2 * instance_pieces),
        _PACKED_SCHEMA,
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Concatenate the `ids` of each `sequence_id` and list the `doc_ids` and `offsets` of its pieces."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(parts)
        .selectExpr(
            "sequence_id",
            "aggregate(parts.ids, X'', (so_far, ids) -> concat(so_far, ids)) AS ids",
            "parts.doc_id AS doc_ids",
            "parts.offset AS offsets",
        )
    )


def _build_pieces(
    documents: DataFrame,
    position: Column,
    tokenizer_file: str | Path,
    end_id: int,
    capacity: int,
) -> DataFrame:
    split_fn = partial(
        _tokenize_and_split,
        broadcast_tokenizer(documents.sparkSession, tokenizer_file),
        end_id,
        capacity,
    )
    texts_df = documents.select(
        position.cast("long").alias("position"),
        F.col("doc_id").cast("long"),
        F.make_valid_utf8("text").alias("text"),
    )
    return map_batches(texts_df, split_fn, f"position BIGINT, {_PIECES_SCHEMA}")


def _tokenize_and_split(
    tokenizer: Broadcast, end_id: int, capacity: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch in batches:
        for row_slice, texts in iter_text_slices(batch["text"], _TEXT_BATCH_BYTES):
            ids, offsets = get_worker_encoder(tokenizer.value).encode(texts)
            ids = np.insert(ids, offsets[1:], end_id).astype("<u4", copy=False)
            doc_lengths = np.diff(offsets) + 1
            piece_counts = -(-doc_lengths // capacity)
            doc_indices = np.repeat(np.arange(len(texts)), piece_counts)
            piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
            piece_ends = (
                doc_lengths[doc_indices]
                - (piece_counts[doc_indices] - 1 - piece_indices) * capacity
            )
            piece_lengths = np.minimum(piece_ends, capacity)
            yield {
                "position": batch["position"][row_slice].take(doc_indices),
                "doc_id": batch["doc_id"][row_slice].take(doc_indices),
                "piece": piece_indices,
                "start": piece_ends - piece_lengths,
                "length": piece_lengths,
                "ids": [
                    ids[start:end].tobytes()
                    for start, end in pairwise([0, *np.cumsum(piece_lengths).tolist()])
                ],
            }


def _pack_pieces(
    capacity: int, most: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Emit full pieces immediately, and buffer short ones to pack up to `most` at a time."""
    buffered = None
    for batch in _assign_sequence_ids(batches):
        is_full = pc.equal(batch["length"], capacity)
        full_pieces = batch.filter(is_full)
        short_pieces = pa.table(batch.filter(pc.invert(is_full)))
        yield dict(zip(full_pieces.schema.names, full_pieces.columns)) | {
            "offset": np.zeros(len(full_pieces), np.int64),
            "fixed": np.ones(len(full_pieces), bool),
        }
        buffered = (
            pa.concat_tables([buffered, short_pieces]) if buffered else short_pieces
        )
        while len(buffered) >= most:
            yield _pack_instance(buffered[:most], capacity)
            buffered = buffered[most:]
    if buffered:
        yield _pack_instance(buffered, capacity)


def _assign_sequence_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Assign each piece a candidate `sequence_id`. A sequence takes the id of its first piece."""
    rows_seen = 0
    for batch in batches:
        first_id = (batch["instance"][0].as_py() << _ID_BITS) + rows_seen
        yield batch.append_column(
            "sequence_id", pa.array(first_id + np.arange(len(batch)))
        )
        rows_seen += len(batch)


def _pack_instance(pieces: pa.Table, capacity: int) -> Columns:
    lengths, sequence_ids = (
        pieces[name].to_pylist() for name in ("length", "sequence_id")
    )
    rows_by_length = defaultdict(list)
    for row, length in enumerate(lengths):
        rows_by_length[length].append(row)
    fixed_bins, remaining = reduce_instance(lengths, capacity)
    placements = []
    for bin_index, sizes in enumerate(
        fixed_bins + best_fit_decreasing(remaining, capacity)
    ):
        sequence_id = sequence_ids[rows_by_length[sizes[0]][-1]]
        offset = 0
        for size in sizes:
            placements.append(
                (
                    rows_by_length[size].pop(),
                    sequence_id,
                    offset,
                    bin_index < len(fixed_bins),
                )
            )
            offset += size
    rows, *placement_columns = zip(*placements)
    ordered_pieces = pieces.take(list(rows))
    columns = {
        name: ordered_pieces[name].combine_chunks()
        for name in ordered_pieces.column_names
    }
    return columns | dict(zip(("sequence_id", "offset", "fixed"), placement_columns))
