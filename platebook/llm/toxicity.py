"""Toxicity scoring with k-nearest neighbours; the labelled neighbours are returned as evidence.

Toxicity usually comes from a few words, while the rest of a text resembles non-toxic texts. Texts
are therefore compared only on terms selected using the labels: words, and their four- and six-byte
stems, which generalise to unseen word forms. Document frequencies come from the whole corpus.
Neighbours are found by exact cosine similarity search over TF-IDF vectors, and their votes are
weighted by inverse distance. Logistic calibration, fitted on leave-one-out votes, gives the scores.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from string import punctuation

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platebook.llm.arrays import lengths_to_offsets, lookup_indices
from platebook.llm.block_max import BlockMaxIndex, SparseRows
from platebook.llm.tasks import (
    Columns,
    with_text_metrics,
    map_batches,
    store,
    iter_text_slices,
)
from platebook.llm.words import Words
from platebook.runtime.scratch import drop_materialised

_STEM_BYTES = (4, 6)
_PUNCTUATION_TO_SPACE = bytes.maketrans(punctuation.encode(), b" " * len(punctuation))
# A term is a candidate if the Wilson lower bound (z = 2) of its toxic rate is at least 0.5.
_WILSON_LOWER_BOUND_SQL = (
    "(toxic + 2 - 2 * sqrt(toxic * (1 - toxic / examples) + 1)) / (examples + 4)"
)
_CANDIDATES_PER_TERM = 32
# Each toxic example contributes only its top-ranked candidates. This excludes the ordinary words of
# a toxic text that has many near-duplicates.
_TOP_TERMS_PER_EXAMPLE = 3
# A neighbour's weight is 1 / (cosine distance + this), shifted so that zero similarity weighs zero.
_NEAREST_DISTANCE = 0.25
_PRIOR_WEIGHT = 0.1
_SCORES_SCHEMA = "score DOUBLE, evidence ARRAY<STRUCT<doc_id: BIGINT, cosine: DOUBLE, toxic: DOUBLE>>"


@dataclass(frozen=True)
class ToxicityModel:
    """The selected terms, an index of the examples containing them, and calibration parameters."""

    terms: np.ndarray
    idf: np.ndarray
    index: BlockMaxIndex
    example_ids: np.ndarray
    example_labels: np.ndarray
    neighbours: int
    # The toxic rate among examples that contain none of the terms.
    prior: float
    slope: float = 1.0
    intercept: float = 0.0

    def vote_logits(
        self, neighbour_indices: np.ndarray, cosines: np.ndarray
    ) -> np.ndarray:
        """Return the log-odds of the weighted vote for each row of neighbours."""
        weights = 1 / (1 - cosines + _NEAREST_DISTANCE) - 1 / (1 + _NEAREST_DISTANCE)
        toxic_weight = (
            weights * np.append(self.example_labels, 0)[neighbour_indices]
        ).sum(axis=1)
        toxic_rate = (toxic_weight + _PRIOR_WEIGHT * self.prior) / (
            weights.sum(axis=1) + _PRIOR_WEIGHT
        )
        return np.log(toxic_rate / (1 - toxic_rate))


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    neighbours: int = 15,
    max_examples: int = 30_000,
    max_terms: int = 1024,
) -> ToxicityModel:
    """Fit a model from `labels`, which has the columns `doc_id` and `toxic` (0 or 1).

    At most `max_examples` labelled documents are sampled by hash as examples, and at most
    `max_terms` terms are selected. These limits bound the model size regardless of corpus size.

    Label rows containing a null are ignored. Examples are deduplicated by text, and conflicting
    labels are averaged. If there are no examples, every score is 0.5.
    """
    examples_df = _sample_examples(documents, labels, max_examples)
    terms = _select_informative_terms(examples_df, max_terms)
    idf = _compute_idf(documents, terms)
    term_counts_df = with_text_metrics(
        examples_df, partial(_pack_term_counts, terms), "counts BINARY"
    )
    table = term_counts_df.select("doc_id", "toxic", "counts", "content").toArrow()
    drop_materialised(examples_df)

    table = table.sort_by([("counts", "ascending"), ("content", "ascending")])
    packed = [counts for counts in table["counts"].to_pylist() if counts]
    unindexed = table[: len(table) - len(packed)]
    indexed = table[len(table) - len(packed) :]
    entries = np.frombuffer(b"".join(packed), ">i4").reshape(-1, 2).astype(np.int64)
    rows = np.repeat(
        np.arange(len(packed)), np.array([len(counts) // 8 for counts in packed], int)
    )
    vectors = _to_unit_tfidf_vectors(SparseRows(len(packed), rows, *entries.T), idf)
    unindexed_labels = unindexed["toxic"].to_numpy()
    model = ToxicityModel(
        terms,
        idf,
        BlockMaxIndex(vectors),
        indexed["doc_id"].to_numpy(),
        indexed["toxic"].to_numpy(),
        neighbours,
        prior=(unindexed_labels.sum() + 0.5) / (len(unindexed_labels) + 1),
    )
    return _calibrate_model(model, vectors, unindexed_labels)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a `score` from 0 to 1 and an `evidence` array of the voting neighbours, nearest first.

    The score depends only on the full text, so duplicate rows get the same score. A text with none
    of the model's terms, such as a null or empty one, has no evidence and gets the same score as
    the examples that contain no terms.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)
    return with_text_metrics(
        documents, partial(_score_texts, broadcast_model), _SCORES_SCHEMA
    )


def _sample_examples(
    documents: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    valid_labels_df = labels.select("doc_id", F.col("toxic").cast("double")).dropna()
    # Downsample first so that each partition does not send `max_examples` rows to a single task.
    sample_key = F.pmod(F.xxhash64("doc_id"), 1 << 48) / (1 << 48)
    downsampled_df = valid_labels_df.filter(
        sample_key * valid_labels_df.count() < 2 * max_examples
    )
    averaged_df = downsampled_df.groupBy("doc_id").agg(F.avg("toxic").alias("toxic"))
    sampled_df = averaged_df.orderBy(sample_key, "doc_id").limit(max_examples)
    texts_df = documents.select("doc_id", "text").join(
        F.broadcast(sampled_df), "doc_id"
    )
    unique_texts_df = texts_df.groupBy("text").agg(
        F.min("doc_id").cast("long").alias("doc_id"), F.avg("toxic").alias("toxic")
    )
    # Keep one text per id so that duplicate ids cannot push the sample past `max_examples`.
    example = F.struct(F.xxhash64("text").alias("content"), "toxic", "text")
    deduplicated_df = unique_texts_df.groupBy("doc_id").agg(
        F.min(example).alias("example")
    )
    return store(deduplicated_df.select("doc_id", "example.*"), "examples")


def _select_informative_terms(examples_df: DataFrame, max_terms: int) -> np.ndarray:
    counts_df = map_batches(
        examples_df,
        _aggregate_term_labels,
        "term BIGINT, examples BIGINT, toxic DOUBLE",
    )
    totals_df = (
        counts_df.groupBy("term").sum("examples", "toxic").toDF(*counts_df.columns)
    )
    scored_df = totals_df.withColumn("share", F.expr(_WILSON_LOWER_BOUND_SQL)).filter(
        "share >= 0.5"
    )
    candidates = _get_top_terms(scored_df, "share", _CANDIDATES_PER_TERM * max_terms)
    toxic_df = examples_df.filter("toxic >= 0.5")
    top_terms_df = with_text_metrics(
        toxic_df,
        partial(_select_top_terms_per_example, candidates),
        "terms ARRAY<BIGINT>",
    )
    term_counts_df = (
        top_terms_df.select(F.explode("terms").alias("term")).groupBy("term").count()
    )
    return _get_top_terms(term_counts_df, "count", max_terms)


def _get_top_terms(terms_df: DataFrame, score_column: str, limit: int) -> np.ndarray:
    top_rows = terms_df.orderBy(F.desc(score_column), "term").select("term").take(limit)
    return np.array([row.term for row in top_rows], np.int64)


def _compute_idf(documents: DataFrame, terms: np.ndarray) -> np.ndarray:
    texts_df = documents.select("text")
    counts_df = map_batches(
        texts_df, partial(_count_document_frequencies, terms), "term INT, n BIGINT"
    )
    frequencies = np.zeros(len(terms))
    for term, frequency in counts_df.groupBy("term").sum("n").collect():
        frequencies[term] = frequency
    return 1 + np.log((1 + documents.count()) / (1 + frequencies))


def _calibrate_model(
    model: ToxicityModel, vectors: SparseRows, unindexed_labels: np.ndarray
) -> ToxicityModel:
    """Fit slope and intercept by damped Newton steps, weakly regularised towards the raw vote."""
    neighbour_indices, cosines = model.index.nearest(vectors, model.neighbours + 1)
    left_out = neighbour_indices == np.arange(vectors.count)[:, None]
    left_out[:, -1] |= ~left_out.any(axis=1)
    prior_logits = np.full(
        len(unindexed_labels), np.log(model.prior / (1 - model.prior))
    )
    logits = np.append(
        model.vote_logits(neighbour_indices, cosines * ~left_out), prior_logits
    )
    features = np.column_stack([logits, np.ones_like(logits)])
    labels = np.append(model.example_labels, unindexed_labels)

    identity = np.array([1.0, 0.0])

    def loss(coefs: np.ndarray) -> float:
        log_odds = features @ coefs
        return (np.logaddexp(0, log_odds) - labels * log_odds).sum() + (
            (coefs - identity) ** 2
        ).sum() / 2

    coefs = identity
    while True:
        scores = _sigmoid(features @ coefs)
        hessian = features.T @ (features * (scores * (1 - scores))[:, None]) + np.eye(2)
        step = np.linalg.solve(
            hessian, features.T @ (scores - labels) + coefs - identity
        )
        best_coefs = min(
            (coefs - step / 2**halvings for halvings in range(12)), key=loss
        )
        if loss(best_coefs) > loss(coefs) - 1e-9:
            return replace(model, slope=coefs[0], intercept=coefs[1])
        coefs = best_coefs


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _extract_terms(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and term id of every word and stem occurrence."""
    lowercased = (text.decode(errors="replace").lower().encode() for text in texts)
    words = Words([text.translate(_PUNCTUATION_TO_SPACE) for text in lowercased])
    rows, terms = [words.text_of], [words.hashes()]
    for size in _STEM_BYTES:
        long_enough = words.ends - words.starts >= size
        rows.append(words.text_of[long_enough])
        terms.append(words.prefixes(size)[long_enough])
    return np.concatenate(rows), np.concatenate(terms).view(np.int64)


def _count_terms(known: np.ndarray, texts: list[bytes]) -> SparseRows:
    """Return sparse term counts per text, with each term identified by its index in `known`."""
    rows, terms = _extract_terms(texts)
    term_indices = lookup_indices(known, terms)
    flat_indices, counts = np.unique_counts(
        rows[term_indices >= 0] * len(known) + term_indices[term_indices >= 0]
    )
    return SparseRows(len(texts), *np.divmod(flat_indices, max(len(known), 1)), counts)


def _to_unit_tfidf_vectors(counts: SparseRows, idf: np.ndarray) -> SparseRows:
    weights = (1 + np.log(counts.weights)) * idf[counts.terms]
    norms = np.sqrt(np.bincount(counts.rows, weights**2))
    return counts._replace(weights=weights / norms[counts.rows])


def _aggregate_term_labels(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        for row_slice, texts in iter_text_slices(batch["text"]):
            rows, terms = _extract_terms(texts)
            encoded = pa.array(terms).dictionary_encode()
            flat_indices = encoded.indices.to_numpy().astype(int) * len(texts) + rows
            codes, rows = np.divmod(np.unique_counts(flat_indices).values, len(texts))
            toxic_sums = np.bincount(codes, batch["toxic"][row_slice].to_numpy()[rows])
            yield {
                "term": encoded.dictionary,
                "examples": np.bincount(codes),
                "toxic": toxic_sums,
            }


def _select_top_terms_per_example(
    candidates: np.ndarray, texts: list[bytes]
) -> Columns:
    counts = _count_terms(candidates, texts)
    ranked_terms = _split_by_row(counts, candidates[counts.terms])
    return {"terms": [terms[:_TOP_TERMS_PER_EXAMPLE] for terms in ranked_terms]}


def _count_document_frequencies(
    known: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    frequencies = np.zeros(len(known), np.int64)
    for batch in batches:
        for _, texts in iter_text_slices(batch["text"]):
            frequencies += np.bincount(
                _count_terms(known, texts).terms, minlength=len(known)
            )
    yield {"term": np.flatnonzero(frequencies), "n": frequencies[frequencies > 0]}


def _pack_term_counts(known: np.ndarray, texts: list[bytes]) -> Columns:
    """Serialise (term, count) pairs to bytes. Sorting by them puts similar examples in one block."""
    counts = _count_terms(known, texts)
    entries = np.column_stack([counts.terms, counts.weights]).astype(">i4")
    return {
        "counts": [
            row_entries.tobytes() for row_entries in _split_by_row(counts, entries)
        ]
    }


def _split_by_row(sparse: SparseRows, values: np.ndarray) -> list[np.ndarray]:
    return np.split(values, np.searchsorted(sparse.rows, np.arange(1, sparse.count)))


def _score_texts(shared: Broadcast, texts: list[bytes]) -> Columns:
    model = shared.value
    queries = _to_unit_tfidf_vectors(_count_terms(model.terms, texts), model.idf)
    neighbour_indices, cosines = model.index.nearest(queries, model.neighbours)
    found = neighbour_indices >= 0
    evidence = pa.StructArray.from_arrays(
        [
            model.example_ids[neighbour_indices[found]],
            cosines[found],
            model.example_labels[neighbour_indices[found]],
        ],
        ["doc_id", "cosine", "toxic"],
    )
    return {
        "score": _sigmoid(
            model.slope * model.vote_logits(neighbour_indices, cosines)
            + model.intercept
        ),
        "evidence": pa.ListArray.from_arrays(
            lengths_to_offsets(found.sum(axis=1)), evidence
        ),
    }
