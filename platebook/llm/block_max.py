"""Exact top-k dot product search using a block-max inverted index.

Examples are grouped into blocks by ID, and each term's posting list is split at block boundaries.
The maximum weight in each list bounds the term's contribution to any score in that block. A query
visits blocks in descending order of upper bound and stops when no block can reach its k-th best
score. See Ding and Suel, "Faster Top-k Document Retrieval Using Block-Max Indexes" (SIGIR 2011).
"""

from typing import NamedTuple

import numpy as np

from platebook.llm.arrays import concat_ranges

EXAMPLES_PER_BLOCK = 64

_QUERY_BATCH_SIZE = 512
# Round scores before comparing them so that floating-point summation order cannot affect ties.
_ROUND_DECIMALS = 12


class SparseRows(NamedTuple):
    """The positive entries of `count` sparse vectors in coordinate (COO) format, sorted by row."""

    count: int
    rows: np.ndarray
    terms: np.ndarray
    weights: np.ndarray


class BlockMaxIndex:
    """An inverted index of example vectors, with one posting list per term and block."""

    def __init__(
        self, examples: SparseRows, block_size: int = EXAMPLES_PER_BLOCK
    ) -> None:
        self._width = block_size
        self._blocks = max(-(-examples.count // block_size), 1)
        keys = examples.terms * self._blocks + examples.rows // block_size
        order = np.argsort(keys, kind="stable")
        self._places = examples.rows[order] % block_size
        self._weights = examples.weights[order]
        self._keys, starts = np.unique(keys[order], return_index=True)
        self._maxima = np.maximum.reduceat(self._weights, starts)
        self._starts = np.append(starts, len(order))

    def nearest(self, queries: SparseRows, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the IDs and scores of the top `k` examples with positive scores for each query.

        Ties are broken by lowest example ID. Unfilled slots are padded with ID -1 and score 0.
        """
        example_ids = np.full((queries.count, k), -1)
        scores = np.zeros((queries.count, k))
        query_ids, rows = np.unique_inverse(queries.rows)
        for start in range(0, len(query_ids), _QUERY_BATCH_SIZE):
            batch_ids = query_ids[start : start + _QUERY_BATCH_SIZE]
            batch_slice = slice(*np.searchsorted(rows, [start, start + len(batch_ids)]))
            entries = (
                rows[batch_slice] - start,
                queries.terms[batch_slice],
                queries.weights[batch_slice],
            )
            example_ids[batch_ids], scores[batch_ids] = self._search(
                SparseRows(len(batch_ids), *entries), k
            )
        return example_ids, scores

    def _search(self, queries: SparseRows, k: int) -> tuple[np.ndarray, np.ndarray]:
        best_ids = np.full((queries.count, k), -1)
        best_scores = np.zeros((queries.count, k))
        upper_bounds = self._bounds(queries)
        for block_ids in np.argsort(-upper_bounds, axis=1).T:
            upper_bound = upper_bounds[np.arange(queries.count), block_ids]
            active = (upper_bound > 0) & (
                upper_bound + 10.0**-_ROUND_DECIMALS >= best_scores[:, -1]
            )
            if not active.any():
                break
            block_example_ids = block_ids[active, None] * self._width + np.arange(
                self._width
            )
            candidate_ids = np.hstack([best_ids[active], block_example_ids])
            scores = np.hstack(
                [best_scores[active], self._scores(queries, block_ids, active)]
            )
            top_k = np.lexsort((candidate_ids, -scores))[:, :k]
            best_ids[active] = np.take_along_axis(candidate_ids, top_k, axis=1)
            best_scores[active] = np.take_along_axis(scores, top_k, axis=1)
        return best_ids, best_scores

    def _bounds(self, queries: SparseRows) -> np.ndarray:
        """Compute an upper bound on the score for each query and block."""
        starts = np.searchsorted(self._keys, queries.terms * self._blocks)
        counts = (
            np.searchsorted(self._keys, (queries.terms + 1) * self._blocks) - starts
        )
        list_ids = concat_ranges(starts, counts)
        flat_indices = (
            np.repeat(queries.rows, counts) * self._blocks
            + self._keys[list_ids] % self._blocks
        )
        contributions = np.repeat(queries.weights, counts) * self._maxima[list_ids]
        return np.bincount(
            flat_indices, contributions, queries.count * self._blocks
        ).reshape(queries.count, -1)

    def _scores(
        self, queries: SparseRows, block_ids: np.ndarray, active: np.ndarray
    ) -> np.ndarray:
        """Compute each active query's exact scores against the examples in its current block."""
        rows, terms, weights = (values[active[queries.rows]] for values in queries[1:])
        keys = terms * self._blocks + block_ids[rows]
        starts, ends = (
            self._starts[np.searchsorted(self._keys, keys + offset)]
            for offset in (0, 1)
        )
        postings = concat_ranges(starts, ends - starts)
        flat_indices = (
            np.repeat(rows, ends - starts) * self._width + self._places[postings]
        )
        contributions = np.repeat(weights, ends - starts) * self._weights[postings]
        scores = np.bincount(
            flat_indices, contributions, queries.count * self._width
        ).reshape(queries.count, -1)
        return scores[active].round(_ROUND_DECIMALS)
