"""Vectorised building blocks that several operators use inside their tasks."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# 2^64 divided by the golden ratio, the usual multiplier for scattering bits.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def mix(values: np.ndarray) -> np.ndarray:
    """Scatter unsigned 64-bit values; different values stay different."""
    mixed = values * HASH_MULTIPLIER
    mixed ^= mixed >> np.uint64(29)
    mixed *= HASH_MULTIPLIER
    return mixed


def reduce_sliding_windows(
    combine: Callable, values: np.ndarray, width: int
) -> np.ndarray:
    """Fold every run of `width` values, by combining two halves that may overlap."""
    if width == 1:
        return values
    halves = reduce_sliding_windows(combine, values, (width + 1) // 2)
    shift = width // 2
    return combine(halves[:-shift], halves[shift:])


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of every run of `width` hashes."""
    return reduce_sliding_windows(
        lambda one, other: mix(one * HASH_MULTIPLIER + other),
        hashes.astype(np.uint64),
        width,
    )


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All indexes of the given ranges, one range after the other."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Where consecutive runs of these lengths start, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """The `borders` of the runs of rows that are equal in all columns."""
    is_border = np.ones(len(columns[0]) + 1, bool)
    is_border[1:-1] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return np.flatnonzero(is_border)


def slice_by_size(sizes: np.ndarray, total: int) -> Iterator[slice]:
    """Runs of rows whose sizes add up to about `total`."""
    return (
        slice(first, end)
        for first, end in pairwise(find_run_offsets(np.cumsum(sizes) // total))
    )


def pack_blocks(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The bytes of the values between each two bounds."""
    offsets = (bounds * values.itemsize).astype(np.int64)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values.tobytes())]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def unpack_blocks(blocks: pa.Array, kind: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """The values in all blocks of bytes, and how many each block has."""
    sizes = pc.binary_length(blocks).to_numpy().astype(np.int64)
    whole = pa.ListArray.from_arrays([0, len(blocks)], blocks)
    joined = pc.binary_join(whole, pa.scalar(b"", blocks.type))[0].as_buffer()
    return np.frombuffer(joined, kind), sizes // kind.itemsize


def encode_delta_blocks(rows: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The rows of integers between each two bounds, as steps from row to row in few bytes each.

    A step has its sign in the lowest bit. A byte holds seven bits, and tells whether more follow.
    """
    steps = np.diff(rows, axis=0, prepend=0)
    heads = bounds[bounds < len(rows)]
    steps[heads] = rows[heads]
    left = (steps << 1 ^ steps >> 63).ravel().view(np.uint64)
    most = int(left.max(initial=0))
    left, sizes = left.astype(np.min_scalar_type(most)), np.ones(len(left), np.uint8)
    for bits in range(7, most.bit_length(), 7):
        sizes += left >= 1 << bits
    offsets = lengths_to_offsets(sizes)
    packed = np.empty(offsets[-1], np.uint8)
    at = offsets[:-1]
    while len(left):
        packed[at] = left.astype(np.uint8) | 128
        longer = np.flatnonzero(left > 127)
        left, at = left[longer] >> 7, at[longer] + 1
    packed[offsets[1:] - 1] &= 127
    return pack_blocks(packed, offsets[bounds * rows.shape[1]])


def decode_delta_blocks(blocks: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The rows of `width` integers in all `step_blocks`, and how many each block has."""
    packed, sizes = unpack_blocks(blocks, np.dtype(np.uint8))
    lasts = np.flatnonzero(packed < 128)
    goes_on = packed > 127
    steps = packed[lasts].astype(np.int64)
    longer = np.flatnonzero(goes_on[lasts - 1])
    at = lasts[longer] - 1
    while len(longer):
        steps[longer] = steps[longer] << 7 | packed[at] & 127
        more = np.flatnonzero(goes_on[at - 1])
        longer, at = longer[more], at[more] - 1
    steps = (steps.view(np.uint64) >> 1).view(np.int64) ^ -(steps & 1)
    sums = np.append(np.zeros(width, np.int64), steps).reshape(-1, width).cumsum(axis=0)
    bounds = np.searchsorted(lasts, lengths_to_offsets(sizes)) // width
    return sums[1:] - np.repeat(sums[bounds[:-1]], np.diff(bounds), axis=0), np.diff(
        bounds
    )


def min_and_count_by_key(
    values: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For each row, the least value among the rows with its key, and their number."""
    groups = pa.array(keys).dictionary_encode().indices.to_numpy().astype(np.intp)
    counts = np.bincount(groups)
    least = np.full(len(counts), np.iinfo(values.dtype).max, values.dtype)
    np.minimum.at(least, groups, values)
    return least[groups], counts[groups]


def sum_range_weights(
    size: int, starts: np.ndarray, ends: np.ndarray, weights=1
) -> np.ndarray:
    """For each of `size` places, the summed weight of the half-open ranges that hold it."""
    steps = np.zeros(size + 1, np.int64)
    np.add.at(steps, starts, weights)
    np.subtract.at(steps, ends, weights)
    return np.cumsum(steps[:-1])


def lookup_indices(known: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Each value's index in `known`, or -1."""
    return pc.index_in(pa.array(values), pa.array(known)).fill_null(-1).to_numpy()


def union_sets(roots: np.ndarray, ones: np.ndarray, others: np.ndarray) -> None:
    """Merge the sets of each pair. `roots` names every element's set by its least member."""
    while (apart := roots[ones] != roots[others]).any():
        ones = roots[ones[apart]]
        others = roots[others[apart]]
        np.minimum.at(roots, np.maximum(ones, others), np.minimum(ones, others))
        while ((above := roots[roots]) != roots).any():
            roots[:] = above
