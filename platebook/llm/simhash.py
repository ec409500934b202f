"""Near-duplicate document detection using SimHash fingerprints."""

from functools import partial
from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from platebook.llm.gray_index import RUN_LENGTH, find_hamming_links
from platebook.llm.linking import with_component_ids, with_component_roots
from platebook.llm.tasks import Columns, with_text_metrics, store
from platebook.runtime.scratch import drop_materialised

SHINGLE_WORDS = 4
MAX_HAMMING_DISTANCE = 4
HASH_SEED = 42

# Small enough that the per-bit counts of a batch fit in a uint16.
_SHINGLE_BATCH_SIZE = 50_000


def with_fingerprints(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Add a 64-bit SimHash `fingerprint` to each document.

    ASCII letters are lowercased, and each shingle of `shingle_words` consecutive words is joined
    with spaces and hashed with XXH64. A shorter text forms a single shingle. A fingerprint bit is
    set if it is set in more than half of the hashes, so ties give 0. Null text or text without
    words has the fingerprint 0.
    """
    return with_text_metrics(
        documents, partial(_compute_fingerprints, shingle_words), "fingerprint BIGINT"
    )


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
    run_length: int = RUN_LENGTH,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and the `component_id` of its near-duplicate group.

    Documents are linked if the Hamming distance between their fingerprints is at most
    `max_distance`. A group is a connected component, identified by its smallest `doc_id`. Each
    distinct fingerprint is searched only once, and duplicate rows are all returned. Rows with a
    null id are linked as usual but never supply the `component_id`. `run_length` bounds the work
    per task and does not affect the result.
    """
    roots_df = _assign_component_roots(
        documents, F.col("doc_id"), shingle_words, max_distance, run_length
    )
    components_df = with_component_ids(roots_df, "id")
    return components_df.select(
        F.col("id").alias("doc_id"), "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Keep exactly one unchanged row per group: the one with the smallest `doc_id`, nulls last.

    Ties between rows with the same id are broken deterministically by content hashes.
    """
    row_key = F.struct(
        F.isnull("doc_id").alias("unnamed"),
        "doc_id",
        F.xxhash64("text").alias("content"),
    )
    roots_df = _assign_component_roots(
        documents, row_key, shingle_words, max_distance, RUN_LENGTH
    )
    # Cast the join key to string on both sides so that the window and the join share a shuffle.
    canonical_ids_df = roots_df.groupBy("root").agg(
        F.min("id").cast("string").alias("id")
    )
    keyed_df = documents.select(
        row_key.cast("string").alias("id"), F.struct("*").alias("row")
    )
    dedup_window = Window.partitionBy("id").orderBy(
        F.xxhash64(F.col("row").cast("string"))
    )
    deduped_df = keyed_df.withColumn(
        "repeat", F.row_number().over(dedup_window)
    ).filter("repeat = 1")
    return deduped_df.join(canonical_ids_df, "id", "left_semi").select("row.*")


def _assign_component_roots(
    documents: DataFrame,
    row_id: Column,
    shingle_words: int,
    max_distance: int,
    run_length: int,
) -> DataFrame:
    texts_df = documents.select(row_id.alias("id"), "text")
    fingerprints_df = store(
        with_fingerprints(texts_df, shingle_words).drop("text"), "fingerprints"
    )
    roots_df = with_component_roots(
        fingerprints_df,
        "fingerprint",
        find_hamming_links(fingerprints_df, max_distance, run_length),
    )
    drop_materialised(fingerprints_df)
    return roots_df


def _compute_fingerprints(shingle_words: int, texts: list[bytes]) -> Columns:
    majority_bits = np.zeros((len(texts), 64), bool)
    for row, text in enumerate(texts):
        if words := text.lower().split():
            majority_bits[row] = _compute_majority_bits(
                words, min(shingle_words, len(words))
            )
    return {"fingerprint": np.packbits(majority_bits).view("<i8")}


def _compute_majority_bits(words: list[bytes], shingle_size: int) -> np.ndarray:
    num_shingles = len(words) - shingle_size + 1
    bit_counts = np.zeros(64, np.int64)
    for start, end in pairwise(
        [*range(0, num_shingles, _SHINGLE_BATCH_SIZE), num_shingles]
    ):
        shingles = map(
            b" ".join, zip(*(words[start + i : end + i] for i in range(shingle_size)))
        )
        hashes = np.array(
            [xxh64_intdigest(shingle, HASH_SEED) for shingle in shingles], "<u8"
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(0, np.uint16)
        )
    return 2 * bit_counts > num_shingles
