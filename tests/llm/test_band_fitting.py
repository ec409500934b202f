"""Tests for fitting compression-ratio limits to a corpus. The noisy texts are synthetic."""

import random

import numpy as np
import pytest

from platebook.llm.band_fitting import fit_compression_bands
from platebook.llm.quality import QualityRules, evaluate_quality
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    prose,
    with_conflicting_columns,
)

CLEAN_TEXTS = [prose(seed, 300 + 2 * seed) for seed in range(400)]


def make_texts_with_symbols(num_symbols):
    """Yield twenty texts with `num_symbols` symbols appended to every word."""
    for index in range(20):
        rng, words = (
            random.Random(-index - 1),
            prose(-index - 1, 300 + 10 * index).split(),
        )
        yield " ".join(word + num_symbols * rng.choice("#*$%&") for word in words)


def get_rejected_ids(documents, rules):
    return {
        row.doc_id
        for row in evaluate_quality(documents, rules).filter("NOT kept").collect()
    }


def test_fitted_bands_reject_noisy_texts_that_default_bands_accept(spark):
    documents = make_corpus(spark, [*make_texts_with_symbols(4), *CLEAN_TEXTS])
    assert get_rejected_ids(documents, QualityRules()) == set()
    assert get_rejected_ids(documents, fit_compression_bands(documents)) == set(
        range(20)
    )


def test_fitted_bands_reject_most_borderline_noisy_texts(spark):
    documents = make_corpus(spark, [*make_texts_with_symbols(3), *CLEAN_TEXTS])
    rejected_ids = get_rejected_ids(documents, fit_compression_bands(documents))
    assert len(rejected_ids) >= 15 and rejected_ids <= set(range(20))


@pytest.mark.parametrize("numbers", [0, 150])
def test_large_near_duplicate_cluster_causes_no_false_positives(spark, numbers):
    rng = random.Random(3)
    hex_numbers = " ".join(f"{rng.getrandbits(24):x}" for _ in range(numbers))
    original = f"{prose('hot', 500)} {hex_numbers}"
    documents = make_corpus(
        spark, CLEAN_TEXTS + [f"{original} {prose(n, 3)}" for n in range(2_000)]
    )
    assert (
        get_rejected_ids(
            make_corpus(spark, CLEAN_TEXTS), fit_compression_bands(documents)
        )
        == set()
    )


def test_fitting_only_raises_lower_limits_and_ignores_partitioning_and_extra_columns(
    spark,
):
    documents = make_corpus(spark, CLEAN_TEXTS + EDGE_CASE_TEXTS * 2)
    default_rules = QualityRules()
    fitted_rules = fit_compression_bands(documents)
    sizes = np.geomspace(1, 1e8, 300)
    assert (
        fitted_rules.limits(sizes)[0] >= default_rules.limits(sizes)[0] - 1e-9
    ).all()
    assert fitted_rules.limits(sizes)[1] == pytest.approx(
        default_rules.limits(sizes)[1]
    )
    assert (
        fit_compression_bands(
            with_conflicting_columns(documents, "step ratio count").repartition(5)
        )
        == fitted_rules
    )


@pytest.mark.parametrize("texts", [[], [None, "", "again " * 300]])
def test_returns_default_rules_without_usable_texts(spark, texts):
    assert fit_compression_bands(make_corpus(spark, texts)) == QualityRules()
