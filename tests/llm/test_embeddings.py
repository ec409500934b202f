"""Test cover trees and dual-tree traversal against brute-force pairwise cosine similarity."""

import pickle
from math import inf, nan

import numpy as np
import pytest

from platebook.llm.cover_tree import (
    DISTANCE_TOLERANCE,
    CoverTree,
    cosine_to_distance,
    linked_nodes,
)
from platebook.llm.embeddings import find_near_duplicate_vectors
from tests.llm.support import reference_connected_components, with_conflicting_columns
from tests.support import make_df, rows

SCHEMA = "vec_id BIGINT, label INT, embedding ARRAY<DOUBLE>"


def make_clustered_vectors(seed, dimensions):
    """Generate random vectors plus parallel, tight, near-threshold and loose clusters."""
    rng = np.random.default_rng(seed)
    clusters = [rng.normal(size=(80, dimensions))]
    for noise in (0, 0.005, 0.1, 0.15, 0.3):
        cluster = rng.normal(size=dimensions) + noise * rng.normal(
            size=(50, dimensions)
        )
        clusters.append(cluster * rng.integers(1, 40, (50, 1)))
    return rng.permutation(np.vstack(clusters))


def cosine_similarity_matrix(left, right):
    return (
        left
        @ right.T
        / np.outer(np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1))
    )


@pytest.mark.parametrize("dimensions", [2, 5, 64])
def test_traversal_yields_each_pair_above_threshold_once(dimensions):
    vectors = make_clustered_vectors(dimensions, dimensions)
    query_tree = CoverTree(vectors[:200])
    other_tree = CoverTree(vectors[200:])
    for reference_tree in (query_tree, other_tree):
        pair_counts = np.zeros((len(query_tree.order), len(reference_tree.order)), int)
        for nodes in linked_nodes(query_tree, reference_tree, 0.98):
            for a, b in zip(*nodes):
                pair_counts[
                    query_tree.first[a] : query_tree.end[a],
                    reference_tree.first[b] : reference_tree.end[b],
                ] += 1
        assert (
            pair_counts
            == (
                cosine_similarity_matrix(query_tree.vectors, reference_tree.vectors)
                >= 0.98
            )
        ).all()


def test_node_radii_cover_descendants_and_halve_per_level():
    tree = CoverTree(make_clustered_vectors(1, 4))
    distances = cosine_to_distance(cosine_similarity_matrix(tree.vectors, tree.vectors))
    for node in np.flatnonzero(tree.radius > DISTANCE_TOLERANCE):
        first, end = tree.first[node], tree.end[node]
        assert (
            distances[first, first:end].max() <= tree.radius[node] + DISTANCE_TOLERANCE
        )
        children, _ = tree.children(np.array([node]))
        assert (
            tree.radius[children].max() <= 2 ** np.ceil(np.log2(tree.radius[node])) / 2
        )


def test_tree_pickling_is_lossless_and_smaller_in_single_precision():
    vectors = make_clustered_vectors(2, 64)
    float64_tree = CoverTree(vectors)
    float32_tree = CoverTree(vectors.astype(np.float32).astype(float))
    for tree in (float64_tree, float32_tree):
        deserialised = pickle.loads(pickle.dumps(tree)).vectors
        assert deserialised.dtype == float and (deserialised == tree.vectors).all()
    assert len(pickle.dumps(float32_tree)) < 0.6 * len(pickle.dumps(float64_tree))


@pytest.mark.parametrize(
    ("dimensions", "bounds"),
    [
        (3, {"cell_points": 30}),
        (16, {}),
        (16, {"cell_points": 60, "tile_bytes": 25_000}),
    ],
)
def test_neighbour_counts_and_components_match_brute_force(spark, dimensions, bounds):
    vectors = make_clustered_vectors(7, dimensions)
    ids = np.arange(len(vectors))
    labels = (ids % 5 == 0).astype(int)
    adjacency = (cosine_similarity_matrix(vectors, vectors) >= 0.98) & (
        labels[:, None] == labels
    )
    components = reference_connected_components(ids, np.argwhere(adjacency))
    df = make_df(spark, zip(ids, labels, vectors), SCHEMA)
    assert rows(find_near_duplicate_vectors(df, **bounds)) == [
        (
            vec_id,
            adjacency[vec_id].sum() - 1,
            components[vec_id],
            components[vec_id] == vec_id,
        )
        for vec_id in ids
    ]


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [None, [], [0.0, -0.0], [1.0, None], [1.0, nan], [-inf, 1.0]] * 2
    input_rows = [
        (10 + index, 1, vector) for index, vector in enumerate(invalid_vectors)
    ]
    input_rows += [
        (30, None, [1.0, 1.0]),
        (31, None, [1.0, 1.0]),
        (32, 1, [1.0, 1.0, 0.0]),
    ]
    expected_singletons = [(vec_id, 0, vec_id, True) for vec_id, _, _ in input_rows]
    input_rows += [
        (None, 1, [1.0, 1.0]),
        (2, 1, [1e300, 1e300]),
        *[(1, 1, [1e-300, 1e-300])] * 2,
    ]
    result_df = find_near_duplicate_vectors(
        with_conflicting_columns(
            make_df(spark, input_rows, SCHEMA), "vector point kept"
        )
    )
    expected_duplicates = [
        (None, 3, 1, False),
        (1, 3, 1, True),
        (1, 3, 1, True),
        (2, 3, 1, False),
    ]
    assert rows(result_df) == expected_duplicates + expected_singletons


def test_empty_input_returns_no_rows(spark):
    assert rows(find_near_duplicate_vectors(make_df(spark, [], SCHEMA))) == []
