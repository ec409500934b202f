"""Tests for the network's gradient and the trained language model's scores on held-out text."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from platebook.llm.language_model import (
    NUM_WORD_SHAPES,
    fit_language_model,
    score_documents,
)
from platebook.llm.window_network import WindowNetwork
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    prose,
    with_conflicting_columns,
    split_words,
)
from tests.support import rows

SMALL_NETWORK = WindowNetwork(inputs=9, classes=5, embedding=3, hidden=4)


@pytest.fixture(scope="module")
def training(spark):
    return make_corpus(
        spark, [*(prose(seed, 600) for seed in range(500)), *EDGE_CASE_TEXTS]
    )


@pytest.fixture(scope="module")
def model(training):
    return fit_language_model(
        training, vocabulary_size=2_000, rounds=2, shard_words=80_000
    )


def make_small_case():
    rng = np.random.default_rng(1)
    parameters = rng.normal(size=len(SMALL_NETWORK.initial(np.ones(5), 0)))
    return parameters, rng.integers(0, 9, 34), np.arange(2, 32), rng.integers(0, 5, 30)


def test_gradient_matches_finite_differences():
    parameters, *batch = make_small_case()
    steps = 1e-6 * np.eye(len(parameters))
    log_prob_plus, log_prob_minus = (
        np.array(
            [
                SMALL_NETWORK.log_probabilities(perturbed, *batch).mean()
                for perturbed in parameters + step
            ]
        )
        for step in (steps, -steps)
    )
    assert SMALL_NETWORK.gradient(parameters, *batch) == pytest.approx(
        (log_prob_minus - log_prob_plus) / 2e-6, abs=1e-6
    )


def test_prediction_uses_left_and_right_context_but_not_target_word():
    parameters, tokens, _, _ = make_small_case()

    def predict(perturbed_index):
        perturbed = (tokens + (np.arange(len(tokens)) == perturbed_index)) % 9
        return np.exp(
            SMALL_NETWORK.log_probabilities(
                parameters, perturbed, np.full(5, 10), np.arange(5)
            )
        )

    assert predict(None).sum() == pytest.approx(1)
    assert [
        index for index in range(34) if (predict(index) != predict(None)).any()
    ] == [8, 9, 11, 12]


def test_word_probabilities_within_a_class_sum_to_at_most_one(model):
    in_vocabulary = slice(NUM_WORD_SHAPES + 1, None)
    class_totals = np.bincount(
        model.classes[in_vocabulary], np.exp(model.log_share_of_class[in_vocabulary])
    )
    assert (class_totals[:NUM_WORD_SHAPES] < 1).all() and class_totals[
        NUM_WORD_SHAPES:
    ] == pytest.approx(1)


def test_held_out_scores_exceed_shuffled_text_and_unigram_baseline(
    spark, training, model
):
    texts = [prose(("held out", seed), 300) for seed in range(20)]
    shuffled = [" ".join(random.Random(1).sample(text.split(), 300)) for text in texts]

    def score_texts(input_texts, language_model):
        scored = rows(
            score_documents(make_corpus(spark, input_texts), language_model),
            "doc_id",
            "log_likelihood",
        )
        return np.array(scored)[:, 1]

    unigram_model = fit_language_model(training, vocabulary_size=2_000, rounds=0)
    assert (score_texts(texts, model) > score_texts(shuffled, model) + 50).all()
    assert (score_texts(texts, model) > score_texts(texts, unigram_model) + 50).all()


def test_scores_do_not_depend_on_neighbouring_rows(spark, model):
    texts = [*EDGE_CASE_TEXTS, prose("long", 400_000), *EDGE_CASE_TEXTS[::-1]]
    documents = with_conflicting_columns(
        make_corpus(spark, texts, [None] * len(texts)), "n_tokens"
    ).coalesce(1)
    indexed_df = with_conflicting_columns(documents, "row gain").withColumn(
        "id", F.monotonically_increasing_id()
    )
    scored = score_documents(indexed_df, model).orderBy("id").collect()
    assert [row.n_tokens for row in scored] == [
        len(split_words(text)) for text in texts
    ]
    scores = [row.log_likelihood for row in scored]
    assert scores == pytest.approx(scores[::-1], rel=1e-5)
    assert all(row.pseudo_perplexity > 1 for row in scored if row.n_tokens)
    assert (scored[0].log_likelihood, scored[0].pseudo_perplexity) == (0, None)


def test_out_of_vocabulary_words_keep_their_unigram_counts(spark, as_if_large):
    counts = {f"w{letter}": n for n, letter in enumerate("abcdefgh", start=1)}
    train_df = make_corpus(spark, [f"{word} " * n for word, n in counts.items()])
    unigram_model = fit_language_model(train_df, vocabulary_size=3, rounds=0)
    eval_df = make_corpus(spark, [*counts, "unseen", "wb wb wh we"])
    scored = rows(score_documents(eval_df, unigram_model), "doc_id", "log_likelihood")
    log_probs = np.log(
        np.array([*counts.values(), 1]) / (sum(counts.values()) + NUM_WORD_SHAPES)
    )
    expected = [*log_probs, log_probs[[1, 1, 7, 4]].sum()]
    assert [score for _, score in scored] == pytest.approx(expected, rel=1e-5)


def test_model_learns_cooccurrence_of_out_of_vocabulary_words(spark):
    pairs = [
        ("salt", "pepper"),
        ("bread", "butter"),
        ("thunder", "lightning"),
        ("cup", "saucer"),
    ]
    rng = random.Random(2)
    texts = [
        " and so ".join(map(" ".join, rng.choices(pairs, k=200))) for _ in range(300)
    ]
    fitted_model = fit_language_model(
        make_corpus(spark, texts), vocabulary_size=2, rounds=1
    )
    eval_texts = [
        f"and so {first} {second} and so" for first, _ in pairs for _, second in pairs
    ]
    scored = rows(
        score_documents(make_corpus(spark, eval_texts), fitted_model),
        "doc_id",
        "log_likelihood",
    )
    scores = np.array(scored)[:, 1].reshape(4, 4)
    assert scores.diagonal().min() > scores[~np.eye(4, dtype=bool)].max() + 1


def test_empty_corpus_produces_usable_model(spark):
    empty_model = fit_language_model(make_corpus(spark, []))
    assert rows(score_documents(make_corpus(spark, []), empty_model)) == []
    ((perplexity,),) = rows(
        score_documents(make_corpus(spark, ["a B"]), empty_model), "pseudo_perplexity"
    )
    assert perplexity == pytest.approx(NUM_WORD_SHAPES, rel=1e-5)
