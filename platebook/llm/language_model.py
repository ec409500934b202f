"""Score documents by masked pseudo-likelihood under a model trained on the corpus.

Each word in turn is masked and predicted from its left and right context, and a document's score is
the sum of those log-probabilities. See Salazar et al., "Masked Language Model Scoring" (ACL 2020).

A factored softmax keeps a full pass over the corpus affordable: the network predicts a word's class
and then its group within that class, and corpus counts give the word's probability within its
group. The most frequent words each have their own class; all others are assigned a class by word
shape and a group by hash. Each context word adds two embeddings selected by its hash, so
out-of-vocabulary words can still be distinguished. See Svenstrup et al., "Hash Embeddings for
Efficient Word Representations" (NIPS 2017).

Training makes one pass over the distinct texts. In each round, tasks train replicas of the network
on their own shards, and Spark averages the replicas' parameters.

Every word in the corpus has its own count. Counts for the vocabulary of frequent words are
broadcast with the network, and the rest stay in a table that is joined during scoring. That join
has no hot key, since a word outside a vocabulary of n words accounts for less than one in n tokens.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platebook.llm.arrays import lookup_indices
from platebook.llm.tasks import (
    Columns,
    with_text_metrics,
    map_batches,
    map_groups,
    store,
    iter_text_slices,
)
from platebook.llm.window_network import WindowNetwork
from platebook.llm.words import Words
from platebook.runtime.scratch import drop_materialised

# A word shape has four bits: one for a leading capital, one for non-ASCII bytes, and two for the
# type of the last byte (letter, sentence-ending punctuation, clause-ending punctuation or other).
NUM_WORD_SHAPES = 16
SENTENCE_ENDS = b".!?"
CLAUSE_ENDS = b",;:"

# Word ID layout: one ID per shape for out-of-vocabulary words, the padding ID, then the vocabulary.
_PADDING_ID = NUM_WORD_SHAPES
_FIRST_WORD_ID = NUM_WORD_SHAPES + 1
_WORD_ID_DTYPE = np.dtype("<u2")
# Word key layout, from the lowest bits up: shape, group, then two hash embedding buckets.
_NUM_GROUPS = 16
_NUM_HASH_BUCKETS = 1024
_TOKEN_DTYPE = np.dtype([("number", _WORD_ID_DTYPE), ("code", "<u4")])
_NUM_PARAMETER_SLICES = 16
# Logs are summed as integer multiples of this value, so summation order cannot change a score.
_LOG_PROB_RESOLUTION = 2.0**-24
_SCORES_SCHEMA = "n_tokens BIGINT, as_if_new DOUBLE, rare_words ARRAY<BIGINT>"


@dataclass(frozen=True)
class LanguageModel:
    """The vocabulary, the network, and the materialised `counts` of all words (not broadcast).

    `input_rows`, `classes` and `log_share_of_class` are indexed by word ID.
    """

    words: np.ndarray
    input_rows: np.ndarray
    classes: np.ndarray
    log_share_of_class: np.ndarray
    network: WindowNetwork
    parameters: np.ndarray
    counts: DataFrame | None

    def shared(self) -> Broadcast:
        """Broadcast the model without `counts`. The vocabulary and network determine its size."""
        return self.counts.sparkSession.sparkContext.broadcast(
            replace(self, counts=None)
        )

    def tokens(self, keys: np.ndarray) -> np.ndarray:
        """Map word keys to tokens, each with a word ID (`number`) and a hash-derived `code`."""
        vocab_indices = lookup_indices(self.words, keys)
        tokens = np.empty(len(keys), _TOKEN_DTYPE)
        tokens["number"] = np.where(
            vocab_indices < 0,
            keys & NUM_WORD_SHAPES - 1,
            vocab_indices + _FIRST_WORD_ID,
        )
        tokens["code"] = (
            keys // NUM_WORD_SHAPES & _NUM_GROUPS * _NUM_HASH_BUCKETS**2 - 1
        )
        return tokens

    def cases(
        self, tokens: np.ndarray, text_indices: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Build the network's input rows, positions and targets for tokens of consecutive texts."""
        network, word_ids = self.network, tokens["number"]
        positions = np.arange(len(tokens)) + (text_indices + 1) * network.radius
        rows = np.full(
            (positions.max(initial=0) + network.radius + 1, 3), _PADDING_ID, np.uint32
        )
        hash_codes, groups = np.divmod(tokens["code"], _NUM_GROUPS)
        rows[positions, 0] = self.input_rows[word_ids]
        rows[positions, 1] = (
            network.inputs - 2 * _NUM_HASH_BUCKETS + hash_codes // _NUM_HASH_BUCKETS
        )
        rows[positions, 2] = (
            network.inputs - _NUM_HASH_BUCKETS + hash_codes % _NUM_HASH_BUCKETS
        )
        return rows, positions, self.classes[word_ids] + groups * network.classes


def fit_language_model(
    documents: DataFrame,
    network: WindowNetwork = WindowNetwork(),
    vocabulary_size: int = 32_000,
    rounds: int = 4,
    shard_words: int = 1_000_000,
    rate: float = 0.01,
    seed: int = 0,
) -> LanguageModel:
    """Count the words in all documents, then train the network on `rounds` equal splits of them.

    Each task trains on about `shard_words` words. `vocabulary_size` bounds the broadcast size; at
    or above the network's `inputs`, it does not affect a word's probability within its class.
    Shards are assigned by hash, so the result is independent of the input partitioning. Null and
    empty texts contribute nothing, and an empty corpus gives a model with only the word shapes.
    """
    if vocabulary_size + _FIRST_WORD_ID > np.iinfo(_WORD_ID_DTYPE).max:
        raise ValueError("word numbers must fit into 16 bits")
    model, n_words = _build_unigram_model(documents, network, vocabulary_size, seed)
    text_hash = F.xxhash64(F.lit(seed), "text")
    for round_index in range(rounds if n_words else 0):
        texts = documents.select("text").filter(
            F.pmod(text_hash, rounds) == round_index
        )
        n_shards = -(-n_words // (rounds * shard_words))
        model = _train_round(texts, model, n_shards, rate * (1 - round_index / rounds))
    return model


def score_documents(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Replace `text` with `n_tokens`, the total `log_likelihood` and the `pseudo_perplexity`.

    Every word in the text is a token, and unseen words are given a count of 1. A null or empty text
    has no tokens, a log-likelihood of 0 and a null perplexity. Duplicate rows are preserved and get
    the same score. Texts are read once and never shuffled.
    """
    rows = documents.select("text", F.struct("*").alias("row"))
    predictions = with_text_metrics(
        rows, partial(_score_texts, model.shared()), _SCORES_SCHEMA
    ).drop("text")
    row_without_text = F.col("row").withField("text", F.lit(""))
    with_ids = predictions.withColumns(
        {"row": row_without_text, "id": F.monotonically_increasing_id()}
    )
    scores = store(with_ids, "word-scores")

    log_count = F.round(F.log("n") / _LOG_PROB_RESOLUTION).cast("long")
    repeated_words = model.counts.filter("n > 1")
    occurrences = scores.select("id", F.explode("rare_words").alias("word")).join(
        repeated_words, "word"
    )
    adjustments = occurrences.groupBy("id").agg(
        (F.sum(log_count) * _LOG_PROB_RESOLUTION).alias("gain")
    )
    log_likelihood = F.col("as_if_new") + F.zeroifnull("gain")
    row = (
        F.col("row")
        .withField("n_tokens", F.col("n_tokens"))
        .withField("log_likelihood", log_likelihood)
        .withField(
            "pseudo_perplexity", F.exp(-F.try_divide(log_likelihood, "n_tokens"))
        )
    )
    return (
        scores.join(adjustments, "id", "left")
        .select(row.alias("row"))
        .select("row.*")
        .drop("text")
    )


def _build_unigram_model(
    documents: DataFrame, network: WindowNetwork, vocabulary_size: int, seed: int
) -> tuple[LanguageModel, int]:
    """Return a model initialised from word counts alone, and the corpus's total word count."""
    partial_counts = map_batches(
        documents.select("text"), _count_words, "word BIGINT, n BIGINT"
    )
    counts = store(
        partial_counts.groupBy("word").agg(F.sum("n").alias("n")), "word-counts"
    )
    vocabulary = _get_most_frequent_words(counts, vocabulary_size)
    group_totals = (
        counts.groupBy(F.pmod("word", _NUM_GROUPS * NUM_WORD_SHAPES))
        .agg(F.sum("n"))
        .collect()
    )

    words = vocabulary["word"].to_numpy()
    word_counts = vocabulary["n"].to_numpy()
    group_shape_counts = np.zeros((_NUM_GROUPS, NUM_WORD_SHAPES))
    for low_bits, total in group_totals:
        group_shape_counts.flat[low_bits] = total
    shape_counts = group_shape_counts.sum(axis=0)
    # Out-of-vocabulary tokens per shape, plus one for unseen words. A shape's word ID represents a
    # single such token; scoring multiplies that probability by the word's count.
    oov_counts = (
        shape_counts
        - np.bincount(words % NUM_WORD_SHAPES, word_counts, NUM_WORD_SHAPES)
        + 1
    )
    word_ids = np.arange(_FIRST_WORD_ID + len(words))
    shapes = np.concatenate([np.arange(NUM_WORD_SHAPES), [0], words % NUM_WORD_SHAPES])
    classes = np.where(
        (word_ids > _PADDING_ID) & (word_ids <= network.classes), word_ids - 1, shapes
    )
    totals_by_id = np.concatenate([oov_counts, [0], word_counts])
    class_sizes = np.bincount(classes, totals_by_id, network.classes)
    per_word_counts = np.concatenate([np.ones(_FIRST_WORD_ID), word_counts])
    group_shares = _compute_group_shares(
        group_shape_counts, words, word_counts, network.classes
    )
    extended_network = replace(
        network,
        inputs=network.inputs + 2 * _NUM_HASH_BUCKETS,
        group_shares=group_shares,
    )
    model = LanguageModel(
        words,
        np.where(word_ids < network.inputs, word_ids, shapes).astype(_WORD_ID_DTYPE),
        classes.astype(_WORD_ID_DTYPE),
        np.log(per_word_counts / class_sizes[classes]),
        extended_network,
        extended_network.initial(
            np.maximum(class_sizes / class_sizes.sum(), 1e-12),
            seed,
            2 * _NUM_HASH_BUCKETS,
        ),
        counts,
    )
    return model, int(shape_counts.sum())


def _compute_group_shares(
    group_shape_counts: np.ndarray,
    words: np.ndarray,
    word_counts: np.ndarray,
    n_classes: int,
) -> np.ndarray:
    """Compute each group's share of each class from the token counts by group and shape."""
    sizes = np.zeros((_NUM_GROUPS, n_classes))
    sizes[:, :NUM_WORD_SHAPES] = group_shape_counts + 1 / _NUM_GROUPS
    for class_id, word, count in zip(
        range(NUM_WORD_SHAPES, n_classes), words, word_counts
    ):
        group, shape = divmod(word % (_NUM_GROUPS * NUM_WORD_SHAPES), NUM_WORD_SHAPES)
        sizes[group, shape] -= count
        sizes[group, class_id] = count
    return (sizes / np.maximum(sizes.sum(axis=0), 1)).astype(np.float32)


def _get_most_frequent_words(counts: DataFrame, limit: int) -> pa.Table:
    """Return the `limit` most frequent words with their counts.

    Filtering by the cutoff count first stops every partition from sending `limit` rows to one task.
    """
    histogram = counts.groupBy("n").count().orderBy(F.desc("n")).take(limit)
    cumulative_words = accumulate(n_words for _, n_words in histogram)
    min_count = next(
        (
            row.n
            for row, n_words in zip(histogram, cumulative_words)
            if n_words >= limit
        ),
        0,
    )
    return (
        counts.filter(F.col("n") >= min_count)
        .orderBy(F.desc("n"), "word")
        .limit(limit)
        .toArrow()
    )


def _train_round(
    texts: DataFrame, model: LanguageModel, n_shards: int, rate: float
) -> LanguageModel:
    shared = model.shared()
    encoded = with_text_metrics(
        texts, partial(_encode_texts, shared), "tokens BINARY"
    ).select("tokens")
    sharded = encoded.distinct().withColumn(
        "shard", F.pmod(F.xxhash64("tokens"), n_shards)
    )
    partitioned = sharded.repartition(n_shards, "shard")
    schema = "slice INT, words BIGINT, sums BINARY"
    shard_parameters = map_groups(
        partitioned, "shard", partial(_train_shard, shared, rate), schema
    )
    totals = sorted(
        map_groups(shard_parameters, "slice", _sum_parameter_slices, schema).collect()
    )
    if not totals:
        return model
    weighted_sums = np.frombuffer(b"".join(row.sums for row in totals))
    return replace(
        model, parameters=(weighted_sums / totals[0].words).astype(np.float32)
    )


def _keys(words: Words) -> np.ndarray:
    """Return each word's key: its hash, with its shape in the lowest bits."""
    ending_types = np.array(
        [0 if chr(byte).isalpha() or byte >= 0x80 else 3 for byte in range(256)]
    )
    ending_types[list(SENTENCE_ENDS)], ending_types[list(CLAUSE_ENDS)] = 1, 2
    first_bytes = words.data[words.starts]
    shapes = ending_types[words.data[words.ends - 1]] + 4 * (
        (first_bytes >= ord("A")) & (first_bytes <= ord("Z"))
    )
    shapes[
        np.searchsorted(words.ends, np.flatnonzero(words.data >= 0xC0), "right")
    ] |= 8
    return words.hashes().view(np.int64) & -NUM_WORD_SHAPES | shapes


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        slice_counts = (
            np.unique_counts(_keys(Words(texts)))
            for _, texts in iter_text_slices(batch["text"])
        )
        keys, counts = map(np.concatenate, zip(*slice_counts))
        encoded = pa.array(keys).dictionary_encode()
        yield {
            "word": encoded.dictionary,
            "n": np.bincount(encoded.indices, counts).astype(np.int64),
        }


def _encode_texts(shared: Broadcast, texts: list[bytes]) -> Columns:
    words = Words(texts)
    tokens = shared.value.tokens(_keys(words))
    return {
        "tokens": [tokens[start:end].tobytes() for start, end in pairwise(words.bounds)]
    }


def _train_shard(
    shared: Broadcast, rate: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Train on one shard and yield the parameters in slices, weighted by the shard's word count."""
    model = shared.value
    shard = pa.Table.from_batches(batches)
    texts = sorted(shard["tokens"].to_pylist())
    tokens = np.frombuffer(b"".join(texts), _TOKEN_DTYPE)
    if len(tokens):
        lengths = [len(text) // _TOKEN_DTYPE.itemsize for text in texts]
        examples = model.cases(tokens, np.repeat(np.arange(len(texts)), lengths))
        parameters = model.network.trained(
            model.parameters, *examples, rate, shard["shard"][0].as_py()
        )
        weighted_parameters = parameters.astype(float) * len(tokens)
        yield {
            "slice": np.arange(_NUM_PARAMETER_SLICES),
            "words": np.full(_NUM_PARAMETER_SLICES, len(tokens)),
            "sums": [
                chunk.tobytes()
                for chunk in np.array_split(weighted_parameters, _NUM_PARAMETER_SLICES)
            ],
        }


def _sum_parameter_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    n_words = sums = 0
    for row in (row for batch in batches for row in batch.to_pylist()):
        n_words = n_words + row["words"]
        sums = sums + np.frombuffer(row["sums"])
    yield {"slice": [row["slice"]], "words": [n_words], "sums": [sums.tobytes()]}


def _score_texts(shared: Broadcast, texts: list[bytes]) -> Columns:
    """Score each text with its out-of-vocabulary words treated as unseen, and list those words."""
    model, words = shared.value, Words(texts)
    keys = _keys(words)
    tokens = model.tokens(keys)
    word_ids = tokens["number"]
    examples = model.cases(tokens, words.text_of)
    class_log_probs = model.network.log_probabilities(model.parameters, *examples)
    oov_indices = np.flatnonzero(word_ids < NUM_WORD_SHAPES)
    return {
        "n_tokens": words.counts,
        "as_if_new": words.sum_by_text(
            class_log_probs + model.log_share_of_class[word_ids]
        ),
        "rare_words": pa.ListArray.from_arrays(
            np.searchsorted(oov_indices, words.bounds), keys[oov_indices]
        ),
    }
