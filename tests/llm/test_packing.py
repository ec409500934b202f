"""Test bin-packing reduction against brute force, and packed sequences against the tokenizer."""

import os
from collections import defaultdict
from functools import cache

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from platebook.llm import token_ids
from platebook.llm.bin_packing import best_fit_decreasing, reduce_instance
from platebook.llm.packing import assemble_sequences, pack_documents
from platebook.llm.queries import PACKING_TOKENIZER
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    prose,
    with_conflicting_columns,
)
from tests.support import rows

SIZES = st.lists(st.integers(1, 30) | st.integers(7, 14), max_size=10)
FRAGMENTS = [
    *"aé1.' \n\t\xa0\x85　型",
    "'s",
    "'ll",
    "  ",
    "the",
    "<|endoftext|>",
    "<|end",
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], PACKING_TOKENIZER)
    )


@pytest.fixture(scope="module")
def encoder(tokenizer):
    return token_ids.WordEncoder(tokenizer.to_str())


@cache
def brute_force_min_bins(sizes, rooms=()):
    if not sizes:
        return len(rooms)
    candidates = [(*rooms, 30 - sizes[0])]
    candidates += [
        (*rooms[:i], free_space - sizes[0], *rooms[i + 1 :])
        for i, free_space in enumerate(rooms)
    ]
    return min(
        brute_force_min_bins(sizes[1:], tuple(sorted(residuals)))
        for residuals in candidates
        if min(residuals) >= 0
    )


@settings(max_examples=400, deadline=None)
@given(SIZES)
def test_fixed_bins_are_part_of_an_optimal_packing(sizes):
    fixed_bins, remaining_sizes = reduce_instance(sizes, 30)
    bins = fixed_bins + best_fit_decreasing(remaining_sizes, 30)
    assert sorted(size for bin_items in bins for size in bin_items) == sorted(sizes)
    assert all(sum(bin_items) <= 30 for bin_items in bins)
    assert len(fixed_bins) + brute_force_min_bins(
        tuple(remaining_sizes[::-1])
    ) == brute_force_min_bins(tuple(sorted(sizes)[::-1]))


def test_reduction_fixes_triples_and_best_fit_selects_fullest_bin():
    assert reduce_instance([16, 8, 6, 29], 30) == ([[29], [16, 8, 6]], [])
    assert best_fit_decreasing([20, 14, 13, 3], 30) == [[20], [14, 13, 3]]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS) | st.text()).map("".join), min_size=1)
)
def test_per_word_encoding_matches_full_text_tokenization(tokenizer, encoder, texts):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(token_ids, "_REMEMBERED_WORDS", 40)
        ids, offsets = encoder.encode([text.encode() for text in texts])
    actual = [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])]
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_sequences_preserve_all_tokens_with_little_padding(spark, tokenizer):
    texts = [*EDGE_CASE_TEXTS, "a" + " a" * 62, "a" + " a" * 63, prose("long", 9_000)]
    texts += [prose(seed, seed % 37) for seed in range(600)]
    documents = with_conflicting_columns(
        make_corpus(spark, texts), "piece length instance"
    )
    packed_df = pack_documents(
        documents, PACKING_TOKENIZER, 2, capacity=64, instance_pieces=250
    )
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }

    ids_by_doc = defaultdict(list)
    pieces = sorted(packed_df.collect())
    for piece in pieces:
        assert piece.start == len(ids_by_doc[piece.doc_id])
        assert piece.length == 64 or piece.piece == 0
        ids = np.frombuffer(sequences[piece.sequence_id].ids, "<u4").tolist()
        assert len(ids) <= 64
        ids_by_doc[piece.doc_id] += ids[piece.offset : piece.offset + piece.length]
    expected = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for text in texts
    ]
    assert list(ids_by_doc.values()) == expected
    assert len(sequences) <= 1.02 * sum(map(len, expected)) / 64
    repacked_df = pack_documents(
        documents.repartition(3), PACKING_TOKENIZER, 2, 64, 250
    )
    assert sorted(repacked_df.collect()) == pieces


def test_handles_duplicate_rows_exceeding_instance_size_and_empty_input(spark):
    documents = make_corpus(spark, ["a a a"] * 50, [None] * 50)
    placements = rows(
        pack_documents(documents, PACKING_TOKENIZER, 2, 8, 4), "sequence_id", "offset"
    )
    assert len(set(placements)) == 50 and len(dict(placements)) == 25
    assert rows(pack_documents(documents.limit(0), PACKING_TOKENIZER, 2)) == []


def test_sequences_are_ordered_by_position_column(spark):
    documents = make_corpus(spark, [prose(seed, seed % 53) for seed in range(600)])
    positioned_df = documents.selectExpr(
        "*", "IF(doc_id = 0, NULL, doc_id * 7 % 600) AS turn"
    )
    packed_df = pack_documents(
        positioned_df, PACKING_TOKENIZER, 2, 64, instance_pieces=200, position="turn"
    )
    pieces = rows(packed_df, "sequence_id", "offset", "doc_id", "piece", "length")
    assert {doc_id for _, _, doc_id, _, _ in pieces} == set(range(600))
    assert (
        len({piece[0] for piece in pieces})
        <= 1.02 * sum(piece[-1] for piece in pieces) / 64
    )

    placements = [
        (offset, doc_id * 7 % 600, piece)
        for _, offset, doc_id, piece, _ in pieces
        if doc_id
    ]
    leading_pieces = [piece for piece in placements if piece[0] == 0]
    position_buckets = [position // 200 for _, position, _ in placements]
    assert leading_pieces == sorted(leading_pieces) and position_buckets == sorted(
        position_buckets
    )
