"""Find long substrings shared by multiple token streams using a suffix array."""

import numpy as np


def build_suffix_array(tokens: np.ndarray) -> np.ndarray:
    """Return the start indices of all suffixes in lexicographic order.

    Uses prefix doubling: each pass doubles the sorted prefix length and re-sorts only the suffixes
    that are still tied. See Larsson and Sadakane, "Faster Suffix Sorting" (2007).
    """
    size = len(tokens)
    suffix_array = np.argsort(tokens)
    tied = np.arange(size)
    ranks = np.zeros(size + 1, np.int64)
    keys, prefix_length = tokens[suffix_array], 1
    while len(tied):
        is_group_start = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        ranks[suffix_array[tied]] = (
            np.maximum.accumulate(tied * is_group_start[:-1]) + 1
        )
        tied = tied[~(is_group_start[:-1] & is_group_start[1:])]
        suffixes = suffix_array[tied]
        keys = (
            ranks[suffixes] * (size + 1)
            + ranks[np.minimum(suffixes + prefix_length, size)]
        )
        key_order = np.argsort(keys)
        suffix_array[tied], keys, prefix_length = (
            suffixes[key_order],
            keys[key_order],
            2 * prefix_length,
        )
    return suffix_array


def find_shared_runs(
    tokens: np.ndarray, stream_ids: np.ndarray, length: int, min_streams: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find the runs of `length` tokens that occur in at least `min_streams` streams.

    `tokens` is the concatenation of all streams. Returns one start index and the number of distinct
    streams for each run. A longer repeat is reported as overlapping runs.
    """
    size = len(tokens)
    suffixes = build_suffix_array(tokens)
    ends = suffixes + length - 1
    suffixes = suffixes[
        (ends < size) & (stream_ids[suffixes] == stream_ids[np.minimum(ends, size - 1)])
    ]
    # Suffixes that start with the same run are contiguous in the suffix array.
    matches_next = np.arange(len(suffixes) - 1)
    for offset in range(length):
        shifted = tokens[offset:]
        matches_next = matches_next[
            shifted[suffixes[matches_next]] == shifted[suffixes[matches_next + 1]]
        ]
    is_group_start = np.ones(len(suffixes) + 1, bool)
    is_group_start[matches_next + 1] = False
    is_candidate = ~(is_group_start[:-1] & is_group_start[1:]) | (min_streams < 2)
    starts = suffixes[is_candidate]
    is_group_start = is_group_start[:-1][is_candidate]

    num_streams = stream_ids.max(initial=0) + 1
    run_stream_keys = np.unique_counts(
        (np.cumsum(is_group_start) - 1) * num_streams + stream_ids[starts]
    ).values
    stream_counts = np.bincount(run_stream_keys // num_streams)
    return (
        starts[is_group_start][stream_counts >= min_streams],
        stream_counts[stream_counts >= min_streams],
    )
