"""Test quality metrics against a reference implementation, and quality bands on prose and junk."""

import base64
import random
from collections import Counter

from platebook.llm.quality import evaluate_quality, filter_by_quality
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    prose,
    with_conflicting_columns,
    split_words,
)
from tests.support import rows

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_quality_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeat_starts = (
        start for start, ngram in enumerate(ngrams) if ngram_counts[ngram] > 1
    )
    n_repeat_words = len(
        {start + offset for start in repeat_starts for offset in range(8)}
    )
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        n_repeat_words,
        len(words) < 20 or 100 * n_repeat_words > 30 * len(words),
    )


def test_counts_match_reference_implementation(spark):
    at_repeat_threshold = f"{prose(1, 15)} {prose(2, 70)} {prose(1, 15)}"
    long_words = " ".join(
        f"{'w' * length}{suffix}"
        for length in range(6, 40)
        for suffix in "abcdefghijkl"
    )
    texts = [
        *EDGE_CASE_TEXTS,
        prose(3, 19),
        prose(3, 20),
        prose(3, 20),
        at_repeat_threshold,
        long_words,
    ]
    texts += [
        f"{prose(1, 15)} {prose(2, 69)} {prose(1, 15)}",
        f"{prose(4, 5_000)}\n" * 80,
    ]
    quality_df = evaluate_quality(
        with_conflicting_columns(make_corpus(spark, texts), "n_words kept")
    )
    expected = [
        (doc_id, *reference_quality_counts(text)) for doc_id, text in enumerate(texts)
    ]
    assert rows(quality_df, "doc_id", *COUNT_COLUMNS) == expected


def test_bands_reject_junk_that_passes_base_rules(spark):
    rng = random.Random(1)

    def make_noise(n_words):
        return " ".join(
            base64.b64encode(rng.randbytes(30)).decode() for _ in range(n_words)
        )

    def make_log(n_lines):
        return "\n".join(f"request {i} was served in time" for i in range(n_lines))

    expected_bands = {
        prose(1, 25): "prose",
        prose(2, 400): "prose",
        prose(3, 30_000): "prose",
        f"{prose(4, 800)} {make_noise(2)}": "prose",
        make_log(200): "repetitive",
        make_noise(100): "incompressible",
        f"{prose(5, 1_500)} {make_noise(130)} {make_log(60)}": "incompressible",
        f"{prose(6, 1_500)} {make_noise(60)} {make_log(220)}": "repetitive",
    }
    quality_df = evaluate_quality(make_corpus(spark, expected_bands))
    assert rows(quality_df, "doc_id", "base_failed", "band", "kept") == [
        (doc_id, False, band, band == "prose")
        for doc_id, band in enumerate(expected_bands.values())
    ]


def test_passing_rows_are_unchanged_and_empty_texts_have_null_band(spark):
    texts = [prose(1, 50), prose(1, 50), prose(2, 50), None, ""]
    docs_df = with_conflicting_columns(
        make_corpus(spark, texts, [7, 7, None, 8, 9]), "row kept band"
    )
    assert rows(filter_by_quality(docs_df)) == rows(docs_df)[:3]
    empty_texts_df = evaluate_quality(docs_df.filter("doc_id > 7"))
    assert rows(empty_texts_df, "ratio", "band", "kept") == [(None, None, False)] * 2
    assert rows(filter_by_quality(docs_df.limit(0))) == []
