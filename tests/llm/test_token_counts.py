"""Test that the compiled token counter gives the same counts as the `tokenizers` library."""

import os
import random
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from platebook.llm import token_counts
from platebook.llm.queries import COUNTING_TOKENIZER, PACKING_TOKENIZER
from platebook.llm.token_counts import TokenCounter, count_tokens
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    prose,
    with_conflicting_columns,
)
from tests.support import rows

FRAGMENTS = [*"aaAeİΣé1²½.!'' \n\xa0\x1ć型", "'s", "'RE", "'ll", "the", "ing", "</w>"]
FRAGMENTS += ["<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>"]


@pytest.fixture(scope="module")
def definition():
    return Path(os.environ["TOKENIZER_DIR"], COUNTING_TOKENIZER).read_text("utf-8")


@pytest.fixture(scope="module")
def library_counts(definition):
    encode = Tokenizer.from_str(definition).encode_batch_fast
    return lambda texts: [
        len(encoding) for encoding in encode(texts, add_special_tokens=False)
    ]


@pytest.fixture(scope="module", params=[3, 64], ids="chunks of {}".format)
def own_counts(definition, request):
    counter = TokenCounter(definition, request.param)
    return lambda texts: counter.count([text.encode() for text in texts]).tolist()


@settings(max_examples=150, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS) | st.text()).map("".join), min_size=1)
)
def test_counts_match_library_for_arbitrary_text(own_counts, library_counts, texts):
    assert own_counts(texts) == library_counts(texts)


def test_counts_match_library_for_concatenated_tokens_and_repeated_patterns(
    definition, own_counts, library_counts, monkeypatch
):
    monkeypatch.setattr(token_counts, "MAX_STATES", 0)
    rng = random.Random(1)
    vocabulary = sorted(Tokenizer.from_str(definition).get_vocab())
    subwords = [token.removesuffix("</w>") for token in vocabulary if token.isascii()]
    texts = ["".join(rng.choices(subwords, k=3)) for _ in range(3_000)]
    for pattern in ("a", "o", "ha", "!", ".", "-", "abc", "🙂", "型"):
        texts += [
            prefix + pattern * repeats
            for prefix in ("", "n", "?")
            for repeats in (63, 64, 65, 701)
        ]
    assert own_counts(texts) == library_counts(texts)


def test_counts_match_library_for_every_fast_path_character(own_counts, library_counts):
    texts = [
        f"a{chr(code_point)}{chr(code_point)}'s {chr(code_point)}"
        for code_point in range(0x500)
    ]
    assert own_counts(texts) == library_counts(texts)


def test_handles_edge_case_long_and_duplicate_rows(spark, library_counts):
    line = f"{prose(1, 1_000)}\n"
    texts = [*EDGE_CASE_TEXTS, line, line]
    docs_df = make_corpus(spark, [*texts, line * 500], [None, *[1] * len(texts)])
    counts_df = count_tokens(
        with_conflicting_columns(docs_df, "n_tokens"), COUNTING_TOKENIZER
    )
    texts = [text or "" for text in texts]
    expected = list(zip((len(text.encode()) for text in texts), library_counts(texts)))
    expected.append(tuple(500 * count for count in expected[-1]))
    assert rows(counts_df, "n_bytes", "n_tokens") == sorted(expected)
    assert rows(count_tokens(docs_df.limit(0), COUNTING_TOKENIZER)) == []


def test_rejects_unsupported_tokenizer(spark):
    with pytest.raises(ValueError, match="word-end marks"):
        count_tokens(make_corpus(spark, []), PACKING_TOKENIZER)
