"""A cover tree over one cell of vectors, and dual-tree traversal for similarity search.

See Beygelzimer et al., "Cover Trees for Nearest Neighbor" (ICML 2006). The metric is the Euclidean
distance between L2-normalised vectors, which decreases as cosine similarity increases and
satisfies the triangle inequality.
"""

from collections.abc import Iterator
from math import ceil, log2

import numpy as np

from platebook.llm.arrays import concat_ranges

# Exceeds any rounding error in a distance bound. Pairs within this tolerance of the threshold are
# compared individually.
DISTANCE_TOLERANCE = 1e-6


def cosine_to_distance(cosine: np.ndarray | float) -> np.ndarray:
    """Convert cosine similarity to the Euclidean distance between unit vectors."""
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


class CoverTree:
    """An array-backed cover tree whose covering radius at least halves from parent to child.

    Points are permuted by `order` so that node `n` holds the range [`first[n]`, `end[n]`). The
    first point in that range is the centre of both the node and its first child. Node 0 is the
    root, and a leaf (a single point) is its own child.
    """

    def __init__(self, vectors: np.ndarray) -> None:
        norms = np.linalg.norm(vectors, axis=1)
        unit_vectors = vectors / norms[:, None]
        self.order = np.arange(len(vectors))
        node_ranges = [(0, len(vectors))]
        node_metadata = []
        for node, (start, end) in enumerate(node_ranges):
            if end - start == 1:
                node_metadata.append((0.0, node, 1))
                continue
            members = self.order[start:end]
            radius = float(
                cosine_to_distance(
                    unit_vectors[members] @ unit_vectors[members[0]]
                ).max()
            )
            centres = _assign_net_centres(unit_vectors[members], radius)
            members[:] = members[np.argsort(centres, kind="stable")]
            child_ends = (start + np.cumsum(np.unique_counts(centres).counts)).tolist()
            node_metadata.append((radius, len(node_ranges), len(child_ends)))
            node_ranges.extend(zip([start, *child_ends], child_ends))
        self.first, self.end = np.array(node_ranges).T
        self.radius, self.first_child, self.child_count = map(
            np.array, zip(*node_metadata)
        )
        self.is_point = self.end - self.first == 1
        self.vectors, self.norms = vectors[self.order], norms[self.order]

    def __getstate__(self) -> dict:
        """Serialise vectors as float32 when that is lossless, as it is for most embeddings."""
        downcast = self.vectors.astype(np.float32)
        return vars(self) | (
            {"vectors": downcast} if (downcast == self.vectors).all() else {}
        )

    def __setstate__(self, state: dict) -> None:
        vars(self).update(state, vectors=state["vectors"].astype(float))

    def children(self, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the children of `nodes` and the index of each child's parent in `nodes`."""
        counts = self.child_count[nodes]
        return concat_ranges(self.first_child[nodes], counts), np.repeat(
            np.arange(len(nodes)), counts
        )


def linked_nodes(
    left: CoverTree, right: CoverTree, min_cosine: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield node pairs whose points are all linked, covering each linked point pair exactly once.

    A node pair is pruned if the distance between its centres exceeds the threshold plus both
    radii, and accepted in full if it is below the threshold minus both radii. A self-join yields
    each pair in both orders and also pairs each point with itself.
    """
    max_distance = cosine_to_distance(min_cosine)
    root = np.zeros(1, np.intp)
    stack = [(root, root, np.ones((1, 1), bool))]
    while stack:
        left_parents, right_parents, candidates = stack.pop()
        (left_nodes, rows), (right_nodes, columns) = left.children(
            left_parents
        ), right.children(right_parents)
        candidates = candidates[rows][:, columns]
        left_centres = left.first[left_nodes]
        right_centres = right.first[right_nodes]
        cosine = left.vectors[left_centres] @ right.vectors[right_centres].T
        cosine /= np.outer(left.norms[left_centres], right.norms[right_centres])
        is_leaf_pair = np.outer(left.is_point[left_nodes], right.is_point[right_nodes])
        linked = cosine >= min_cosine
        if left is right:
            linked |= left_nodes[:, None] == right_nodes
        linked &= candidates & is_leaf_pair

        candidates &= ~is_leaf_pair
        rows, columns = np.nonzero(candidates)
        distance = cosine_to_distance(cosine[rows, columns])
        radii = (
            left.radius[left_nodes[rows]]
            + right.radius[right_nodes[columns]]
            + DISTANCE_TOLERANCE
        )
        linked[rows, columns] = distance + radii <= max_distance
        candidates[rows, columns] = (distance + radii > max_distance) & (
            distance - radii <= max_distance
        )
        rows, columns = np.nonzero(linked)
        yield left_nodes[rows], right_nodes[columns]

        candidate_rows = np.flatnonzero(candidates.any(axis=1))
        is_leaf = left.is_point[left_nodes[candidate_rows]]
        for group in (candidate_rows[is_leaf], *candidate_rows[~is_leaf, None]):
            if (column_mask := candidates[group].any(axis=0)).any():
                stack.append(
                    (
                        left_nodes[group],
                        right_nodes[column_mask],
                        candidates[group][:, column_mask],
                    )
                )


def _assign_net_centres(unit_vectors: np.ndarray, radius: float) -> np.ndarray:
    """Assign each point to the first centre within the next power of two below `radius`."""
    if radius <= DISTANCE_TOLERANCE:
        return np.arange(len(unit_vectors))
    scale = 2.0 ** (ceil(log2(radius - DISTANCE_TOLERANCE / 2)) - 1)
    centres = np.full(len(unit_vectors), -1)
    for point in range(len(unit_vectors)):
        if centres[point] < 0:
            remaining = centres[point:]
            remaining[
                (remaining < 0)
                & (unit_vectors[point:] @ unit_vectors[point] >= 1 - scale**2 / 2)
            ] = point
            centres[point] = point
    return centres
