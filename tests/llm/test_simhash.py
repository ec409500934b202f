"""Test SimHash fingerprints and the Gray-code Hamming search against brute force."""

import random
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from platebook.llm.gray_index import find_hamming_links
from platebook.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    reference_connected_components,
    prose,
    with_conflicting_columns,
    split_words,
)
from tests.support import make_df, rows


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def fingerprint(text):
    words = [word.encode().lower() for word in split_words(text)]
    shingle_starts = range(max(len(words) - 3, 1) if words else 0)
    hashes = [
        xxh64_intdigest(b" ".join(words[start : start + 4]), 42)
        for start in shingle_starts
    ]
    bit_counts = (sum(value >> bit & 1 for value in hashes) for bit in range(64))
    return to_signed_int64(
        sum((2 * count > len(hashes)) << bit for bit, count in enumerate(bit_counts))
    )


def distance(left, right):
    return ((left ^ right) % (1 << 64)).bit_count()


def test_near_duplicate_groups_match_brute_force(spark):
    original_words = prose(1, 600).split()
    edited_texts = [
        " ".join(original_words[:i] + original_words[i + 2 :])
        for i in range(0, 600, 40)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *edited_texts,
        "two words",
        "a b c d e",
        prose(2, 60_000),
        prose(3, 90),
    ]
    fingerprints = list(map(fingerprint, texts))
    doc_ids = range(len(texts))
    links = [
        (a, b)
        for a, b in combinations(doc_ids, 2)
        if distance(fingerprints[a], fingerprints[b]) <= 4
    ]
    expected_groups = reference_connected_components(doc_ids, links)
    assert any(fingerprints[a] != fingerprints[b] for a, b in links)
    groups_df = find_near_duplicate_groups(
        with_conflicting_columns(make_corpus(spark, texts), "fingerprint id root")
    )
    assert rows(groups_df) == [
        (doc_id, fingerprints[doc_id], expected_groups[doc_id]) for doc_id in doc_ids
    ]


@pytest.mark.parametrize(
    ("max_distance", "run_length"), [(4, 8_192), (4, 5), (1, 16), (9, 40)]
)
def test_hamming_links_match_brute_force_connected_components(
    spark, max_distance, run_length
):
    rng, fingerprints = random.Random(max_distance), {0, (1 << 64) - 1, 1 << 63}
    large_cluster_centre = rng.getrandbits(64)
    for centre, cluster_size in [
        (large_cluster_centre, 400),
        *((rng.getrandbits(64), 3) for _ in range(100)),
    ]:
        for _ in range(cluster_size):
            flipped_bits = rng.sample(range(64), rng.randint(0, max_distance + 1))
            fingerprints.add(centre ^ sum(1 << bit for bit in flipped_bits))
    fingerprints = list(map(to_signed_int64, fingerprints))
    close_pairs = [
        pair
        for pair in combinations(fingerprints, 2)
        if distance(*pair) <= max_distance
    ]
    fingerprints_df = make_df(spark, zip(fingerprints * 2), "fingerprint BIGINT")
    links = rows(find_hamming_links(fingerprints_df, max_distance, run_length))
    assert reference_connected_components(
        fingerprints, links
    ) == reference_connected_components(fingerprints, close_pairs)


def test_deduplication_keeps_one_row_per_group(spark):
    text_a, text_b, text_c, text_d = (prose(seed, 80) for seed in range(4))
    texts = [text_a, text_a, f"  {text_a}\n", text_b, text_b, text_c, None, ""]
    docs_df = make_corpus(spark, [*texts, text_d], [5, 5, None, 9, 2, 2, 4, 3, None])
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(docs_df, "id row repeat")
    )
    assert deduplicated_df.columns == ["doc_id", "text", "id", "row", "repeat"]
    expected = [
        (None, text_d),
        *sorted([(2, text_b), (2, text_c)]),
        (3, ""),
        (5, text_a),
    ]
    assert rows(deduplicated_df, "doc_id", "text") == expected


def test_empty_corpus_has_no_groups(spark):
    assert rows(find_near_duplicate_groups(make_corpus(spark, []))) == []
