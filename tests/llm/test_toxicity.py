"""Test the block-max search against brute force, and toxicity scores on held-out documents."""

import numpy as np
import pytest

from platebook.llm.block_max import BlockMaxIndex, SparseRows
from platebook.llm.queries import read_corpus_table, query_toxicity_scores
from platebook.llm.toxicity import fit_toxicity_model, score_toxicity
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    prose,
    with_conflicting_columns,
)
from tests.support import make_df, rows

LABELS_SCHEMA = "doc_id BIGINT, toxic INT"


def to_sparse_rows(dense):
    return SparseRows(len(dense), *np.nonzero(dense), dense[dense > 0])


@pytest.mark.parametrize(("examples", "block"), [(0, 8), (3, 8), (500, 8), (500, 64)])
def test_search_matches_brute_force_with_ties(examples, block):
    rng = np.random.default_rng(examples)
    shape = (examples + 700, 25)
    dense = rng.integers(1, 4, shape) * (rng.random(shape) < 0.1)
    dense = dense / np.maximum(np.linalg.norm(dense, axis=1, keepdims=True), 1)
    indexed = dense[:examples]
    queries = dense[examples:]
    neighbours, scores = BlockMaxIndex(to_sparse_rows(indexed), block).nearest(
        to_sparse_rows(queries), 5
    )
    for query_index, similarities in enumerate((queries @ indexed.T).round(12)):
        top_k = [
            row
            for row in np.argsort(-similarities, kind="stable")[:5]
            if similarities[row] > 0
        ]
        assert neighbours[query_index].tolist() == top_k + [-1] * (5 - len(top_k))
        assert scores[query_index, : len(top_k)] == pytest.approx(similarities[top_k])


def test_held_out_recall_precision_and_calibration(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scored_df = query_toxicity_scores(spark, data_dir).where("held_out")
    held_out = scored_df.join(
        read_corpus_table(spark, data_dir, "labels"), "doc_id"
    ).toPandas()
    true_positives = (held_out.predicted & held_out.toxic).sum()
    assert true_positives / held_out.toxic.sum() > 0.9
    assert true_positives / held_out.predicted.sum() > 0.9
    assert held_out.score.mean() == pytest.approx(held_out.toxic.mean(), abs=0.015)


def test_scores_depend_only_on_full_text(spark):
    # The insult is made up for this test.
    texts = [prose(seed, 60) + " Grobnak!" * (seed < 12) for seed in range(60)]
    labels = [(seed, int(seed < 12)) for seed in range(60)] + [
        (0, 1),
        (None, 1),
        (20, None),
    ]
    model = fit_toxicity_model(
        make_corpus(spark, texts + EDGE_CASE_TEXTS),
        make_df(spark, labels, LABELS_SCHEMA),
    )

    toxic_text = f"{prose('long', 50_000)} grobnak"
    unseen_df = make_corpus(
        spark,
        [toxic_text, toxic_text, "you GROBNAKS", *EDGE_CASE_TEXTS],
        [None, *range(20)],
    )
    scored_rows = score_toxicity(
        with_conflicting_columns(unseen_df, "score evidence"), model
    ).collect()
    assert [row.score > 0.5 for row in scored_rows] == [True] * 3 + [False] * len(
        EDGE_CASE_TEXTS
    )
    assert scored_rows[0].score == scored_rows[1].score
    assert {neighbour.doc_id for neighbour in scored_rows[0].evidence} == set(range(12))
    assert all(0 < row.score < 0.1 and row.evidence == [] for row in scored_rows[3:])


def test_score_defaults_to_one_half_without_training_examples(spark):
    docs_df = make_corpus(spark, ["some text"])
    model = fit_toxicity_model(docs_df.limit(0), make_df(spark, [], LABELS_SCHEMA))
    assert rows(score_toxicity(docs_df, model), "score") == [(0.5,)]
    assert rows(score_toxicity(docs_df.limit(0), model)) == []
