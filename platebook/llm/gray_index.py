"""An exact Hamming-distance self-join using a hierarchical index in Gray code order.

Fingerprints adjacent in Gray order share many bits. A node covering a run of them stores the shared
bits as a `mask` and a `pattern`. Where the masks of two nodes overlap, any bit that differs between
their patterns differs between all of their members. This lower bound on the distance grows during
the descent, and a node pair is pruned once it exceeds the threshold. See Tang et al., "Efficient
Processing of Hamming-Distance-Based Similarity-Search Queries Over MapReduce" (EDBT 2015).

Fingerprints within k bits match on at least one of k + 1 bands. Each band therefore has its own
sort order, with the bits rotated to put that band first, and only fingerprints in the same prefix
bucket are compared. Spark sorts each order and splits it into runs of bounded length. Tasks search
the levels within runs, and joins search the levels above them for buckets that span several runs.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from platebook.llm.arrays import union_sets
from platebook.llm.linking import expand_child_pairs
from platebook.llm.tasks import Columns, map_batches, force_repartition, store

RUN_LENGTH = 8192

_FINGERPRINT_BITS = 64
# Nodes above the runs have a fan-out of 2**_FANOUT_BITS; nodes within a run are binary.
_FANOUT_BITS = 4
_PAIR_BATCH_SIZE = 1 << 16
_RUNS_SCHEMA = (
    "turn INT, bucket BIGINT, rank BIGINT, mask BIGINT, pattern BIGINT, codes BINARY"
)


def find_hamming_links(
    fingerprints: DataFrame, max_distance: int, run_length: int = RUN_LENGTH
) -> DataFrame:
    """Return links with the same connected components as all `fingerprint` pairs within `max_distance`.

    Each task reduces its pairs to a spanning forest, so a dense cluster produces few links.
    """
    if not 0 <= max_distance < _FINGERPRINT_BITS:
        raise ValueError(f"max_distance must be from 0 to {_FINGERPRINT_BITS - 1}")
    band_bits = _FINGERPRINT_BITS // (max_distance + 1)
    sorted_codes = _sort_in_gray_order(
        fingerprints, [band * band_bits for band in range(max_distance + 1)]
    )
    runs = store(
        map_batches(
            sorted_codes, partial(_split_into_runs, band_bits, run_length), _RUNS_SCHEMA
        ),
        "gray-runs",
    )

    left_runs = runs.select("turn", "rank", "codes")
    right_runs = left_runs.toDF("turn", "other_rank", "other_codes")
    run_pairs = _find_candidate_run_pairs(runs, max_distance).join(
        left_runs, ["turn", "rank"]
    )
    run_pairs = run_pairs.join(right_runs, ["turn", "other_rank"])
    search_inputs = force_repartition(
        left_runs.unionByName(run_pairs, allowMissingColumns=True), "rank", "other_rank"
    )
    return map_batches(
        search_inputs,
        partial(_search, band_bits, max_distance),
        "one BIGINT, other BIGINT",
    )


def _sort_in_gray_order(fingerprints: DataFrame, rotations: list[int]) -> DataFrame:
    distinct = fingerprints.select("fingerprint").distinct()
    exploded = distinct.withColumn("turn", F.explode(F.lit(rotations)))
    rotate_sql = (
        "shiftleft(fingerprint, turn) | shiftrightunsigned(fingerprint, 64 - turn)"
    )
    ranked = exploded.selectExpr(
        "turn", f"{rotate_sql} AS code", f"{rotate_sql} AS rank"
    )
    for shift in (1, 2, 4, 8, 16, 32):
        ranked = ranked.withColumn(
            "rank", F.expr(f"rank ^ shiftrightunsigned(rank, {shift})")
        )
    return ranked.repartitionByRange("turn", "rank").sortWithinPartitions(
        "turn", "rank"
    )


def _split_into_runs(
    band_bits: int, run_length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Split sorted codes into runs. A bucket that may cross a chunk boundary gets its own run."""
    chunks = (
        b.slice(offset, run_length)
        for b in batches
        for offset in range(0, len(b), run_length)
    )
    for chunk in chunks:
        rotations, codes, ranks = (
            chunk[name].to_numpy() for name in ("turn", "code", "rank")
        )
        buckets = codes >> (_FINGERPRINT_BITS - band_bits)
        is_new_rotation = rotations[1:] != rotations[:-1]
        bucket_starts = (
            np.flatnonzero(is_new_rotation | (buckets[1:] != buckets[:-1])) + 1
        )
        bounds = sorted(
            {
                0,
                *bucket_starts[:1],
                *np.flatnonzero(is_new_rotation) + 1,
                *bucket_starts[-1:],
                len(chunk),
            }
        )
        run_starts = np.array(bounds[:-1])
        common_set_bits = np.bitwise_and.reduceat(codes, run_starts)
        yield {
            "turn": rotations[run_starts],
            "bucket": np.ma.masked_where(
                (run_starts > 0) & (run_starts < run_starts[-1]), buckets[run_starts]
            ),
            "rank": ranks[run_starts],
            "mask": ~(common_set_bits ^ np.bitwise_or.reduceat(codes, run_starts)),
            "pattern": common_set_bits,
            "codes": [codes[start:end].tobytes() for start, end in pairwise(bounds)],
        }


def _find_candidate_run_pairs(runs: DataFrame, max_distance: int) -> DataFrame:
    """Return pairs of distinct runs in the same bucket that cannot be pruned by their shared bits."""
    position = (
        F.row_number().over(Window.partitionBy("turn", "bucket").orderBy("rank")) - 1
    )
    numbered_runs = (
        runs.filter("bucket IS NOT NULL").drop("codes").withColumn("place", position)
    )
    max_position = numbered_runs.agg(F.max("place")).first()[0] or 1
    pairs = None
    for shift in reversed(range(0, max_position.bit_length(), _FANOUT_BITS)):
        lower_bound = F.expr(
            "bit_count((one.pattern ^ other.pattern) & one.mask & other.mask)"
        )
        pairs = expand_child_pairs(pairs, _build_level(numbered_runs, shift)).filter(
            lower_bound <= max_distance
        )
    cross_run_pairs = pairs.filter("one.rank != other.rank")
    return cross_run_pairs.selectExpr(
        "one.node.turn", "one.rank", "other.rank AS other_rank"
    )


def _build_level(numbered_runs: DataFrame, shift: int) -> DataFrame:
    """Build the index level whose nodes each cover 2**`shift` consecutive runs."""
    keyed_runs = numbered_runs.selectExpr(
        f"struct(turn, bucket, shiftright(place, {shift}) AS place) AS node",
        f"struct(turn, bucket, shiftright(place, {shift + _FANOUT_BITS}) AS place) AS parent",
        "mask",
        "pattern",
        "rank",
    )
    if shift == 0:
        return keyed_runs
    return keyed_runs.groupBy("node", "parent").agg(
        F.expr("bit_and(mask) & ~(bit_and(pattern) ^ bit_or(pattern)) AS mask"),
        F.bit_and("pattern").alias("pattern"),
    )


def _search(
    band_bits: int, max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for row in (row for batch in batches for row in batch.to_pylist()):
        codes = np.frombuffer(row["codes"] + (row["other_codes"] or b""), np.uint64)
        right_offset = len(row["codes"]) // codes.itemsize if row["other_codes"] else 0
        left_codes, right_codes = (
            (codes[:right_offset], codes[right_offset:])
            if right_offset
            else (codes, codes)
        )
        roots = np.arange(len(codes))
        for left_idx, right_idx in _find_close_code_pairs(
            left_codes, right_codes, band_bits, max_distance
        ):
            union_sets(roots, left_idx, right_idx + right_offset)
        rotation = row["turn"]
        fingerprints = (
            codes >> rotation | codes << (-rotation % _FINGERPRINT_BITS)
        ).view(np.int64)
        linked = np.flatnonzero(roots != np.arange(len(codes)))
        yield {"one": fingerprints[linked], "other": fingerprints[roots[linked]]}


def _find_close_code_pairs(
    left_codes: np.ndarray, right_codes: np.ndarray, band_bits: int, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index pairs of same-bucket codes within `max_distance`, in bounded batches."""
    height = (max(len(left_codes), len(right_codes)) - 1).bit_length()
    left_levels = _build_mask_hierarchy(left_codes, height)
    right_levels = _build_mask_hierarchy(right_codes, height)
    non_band_mask = (1 << _FINGERPRINT_BITS - band_bits) - 1
    stack = [(height, np.zeros(1, np.intp), np.zeros(1, np.intp))]
    while stack:
        level, left_idx, right_idx = stack.pop()
        (left_masks, left_patterns), (right_masks, right_patterns) = (
            left_levels[level],
            right_levels[level],
        )
        diff = (
            (left_patterns[left_idx] ^ right_patterns[right_idx])
            & left_masks[left_idx]
            & right_masks[right_idx]
        )
        is_candidate = (diff <= non_band_mask) & (
            np.bitwise_count(diff) <= max_distance
        )
        is_candidate &= (left_idx << level < len(left_codes)) & (
            right_idx << level < len(right_codes)
        )
        if left_codes is right_codes:
            is_candidate &= left_idx <= right_idx
        left_idx = left_idx[is_candidate]
        right_idx = right_idx[is_candidate]
        if level == 0:
            yield left_idx, right_idx
            continue
        left_idx = (2 * left_idx[:, None] + (0, 0, 1, 1)).ravel()
        right_idx = (2 * right_idx[:, None] + (0, 1, 0, 1)).ravel()
        for offset in range(0, len(left_idx), _PAIR_BATCH_SIZE):
            batch_slice = slice(offset, offset + _PAIR_BATCH_SIZE)
            stack.append((level - 1, left_idx[batch_slice], right_idx[batch_slice]))


def _build_mask_hierarchy(
    codes: np.ndarray, height: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the masks and patterns of each level, from the leaves (single codes) to the root."""
    patterns = np.pad(codes, (0, (1 << height) - len(codes)), "edge")
    levels = [(~np.zeros_like(patterns), patterns)]
    for _ in range(height):
        masks, patterns = levels[-1]
        masks = masks[::2] & masks[1::2] & ~(patterns[::2] ^ patterns[1::2])
        levels.append((masks, patterns[::2] & masks))
    return levels
