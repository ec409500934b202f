"""Document quality filters based on repetition counts and compression ratio bands.

The compression ratio of prose depends mostly on its length. Text far below the expected ratio is
repetitive, and text far above it is noise such as encoded data. The ratio is checked for the whole
text, to detect long-range repetition, and for each chunk, to detect low-quality sections that the
average would hide.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from zstandard import ZstdCompressor

from platebook.llm.arrays import (
    HASH_MULTIPLIER,
    lookup_indices,
    sum_range_weights,
    hash_windows,
)
from platebook.llm.tasks import Columns, with_text_metrics
from platebook.llm.words import WHITESPACE_BYTES, Words

SYMBOLS = b"#*$%&|<>"

# (text size in bytes, min ratio, max ratio), where the ratio is compressed / uncompressed size.
# The bounds allow about 25% either side of Latin-script prose at compression level 3.
PROSE_COMPRESSION_BANDS = (
    (16, 0.90, 2.00),
    (64, 0.58, 1.25),
    (128, 0.48, 1.10),
    (256, 0.44, 0.92),
    (512, 0.41, 0.80),
    (1_024, 0.38, 0.73),
    (4_096, 0.32, 0.65),
    (16_384, 0.28, 0.60),
    (1_048_576, 0.22, 0.56),
)

_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
_METRICS_SCHEMA = (
    "n_words BIGINT, word_chars BIGINT, n_symbols BIGINT, n_dup_lines BIGINT, "
    "n_repeat_words BIGINT, base_failed BOOLEAN, kept BOOLEAN, band STRING, ratio DOUBLE, "
    "n_chunks BIGINT, n_repetitive_chunks BIGINT, n_incompressible_chunks BIGINT"
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a document must meet to pass the quality filter."""

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    bands: tuple[tuple[int, float, float], ...] = PROSE_COMPRESSION_BANDS
    compression_level: int = 3
    chunk_bytes: int = 1024
    max_bad_chunk_share: float = 0.3

    def compressor(self) -> ZstdCompressor:
        """Create the compressor that the bands are calibrated for."""
        return ZstdCompressor(self.compression_level, write_content_size=False)

    def limits(self, size: np.ndarray | int) -> tuple[np.ndarray, np.ndarray]:
        """Return the min and max ratio for texts of `size` bytes, interpolated on a log scale."""
        band_sizes, min_ratios, max_ratios = zip(*self.bands)
        log_size = np.log(np.maximum(size, 1))
        log_band_sizes = np.log(band_sizes)
        return np.interp(log_size, log_band_sizes, min_ratios), np.interp(
            log_size, log_band_sizes, max_ratios
        )


def evaluate_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add quality metrics and a `kept` flag to each document.

    - `n_words`, `word_chars` (code points in words) and `n_symbols` (characters in `SYMBOLS`).
    - `n_dup_lines`: non-blank lines that duplicate an earlier line.
    - `n_repeat_words`: words covered by an n-gram of `repeat_window` words that occurs repeatedly.
    - `base_failed`: the text has too few words or too many repeated words.
    - `ratio`, `n_chunks`, `n_repetitive_chunks` and `n_incompressible_chunks`. The last chunk
      overlaps the previous one so that equal-sized chunks cover the whole text.
    - `band`: `prose`, `repetitive` or `incompressible`.
    - `kept`: the base rules pass and the band is `prose`.

    Each row is evaluated independently on its full text, so duplicate rows get identical results.
    Null or empty text has zero counts, a null `ratio` and `band`, and is not kept.
    """
    return with_text_metrics(
        documents, partial(_compute_quality_metrics, rules), _METRICS_SCHEMA
    )


def filter_by_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, with their original columns unchanged."""
    wrapped_df = documents.select("text", F.struct("*").alias("row"))
    return evaluate_quality(wrapped_df, rules).filter("kept").select("row.*")


def compute_compression_ratios(
    rules: QualityRules, texts: list[bytes]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's size in bytes and its ratio of compressed to uncompressed size."""
    compress = rules.compressor().compress
    sizes = np.array([len(text) for text in texts])
    return sizes, np.array([len(compress(text)) for text in texts]) / np.maximum(
        sizes, 1
    )


def _compute_quality_metrics(rules: QualityRules, texts: list[bytes]) -> Columns:
    words = Words(texts)
    repeat_counts = _count_repeated_words(words, rules.repeat_window)
    too_repetitive = 100 * repeat_counts > rules.max_repeat_percent * words.counts
    base_failed = (words.counts < rules.min_words) | too_repetitive
    compression_metrics = _compute_compression_metrics(rules, texts)
    ignored_bytes = WHITESPACE_BYTES + _CONTINUATION_BYTES
    return compression_metrics | {
        "n_words": words.counts,
        "word_chars": [len(text.translate(None, ignored_bytes)) for text in texts],
        "n_symbols": [len(text) - len(text.translate(None, SYMBOLS)) for text in texts],
        "n_dup_lines": [_count_duplicate_lines(text) for text in texts],
        "n_repeat_words": repeat_counts,
        "base_failed": base_failed,
        "kept": ~base_failed & (compression_metrics["band"] == "prose"),
    }


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip(WHITESPACE_BYTES)]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: Words, window_size: int) -> np.ndarray:
    starts = np.flatnonzero(words.whole_windows(window_size))
    window_hashes = hash_windows(words.hashes(), window_size)[starts]
    window_hashes += words.text_of[starts].astype(np.uint64) * HASH_MULTIPLIER
    sorted_hashes = np.sort(window_hashes)
    starts = starts[
        lookup_indices(
            sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]], window_hashes
        )
        >= 0
    ]
    return words.sum_by_text(
        sum_range_weights(len(words), starts, starts + window_size) > 0
    ).astype(np.int64)


def _compute_compression_metrics(
    rules: QualityRules, texts: list[bytes]
) -> dict[str, np.ndarray]:
    sizes, ratios = compute_compression_ratios(rules, texts)
    min_ratios, max_ratios = rules.limits(sizes)

    compress = rules.compressor().compress
    chunk_size = rules.chunk_bytes
    min_bytes, max_bytes = (
        float(limit) * chunk_size for limit in rules.limits(chunk_size)
    )
    n_chunks, n_below, n_above = np.zeros((3, len(texts)), np.int64)
    for row in np.flatnonzero(sizes >= chunk_size):
        text, last_start = texts[row], len(texts[row]) - chunk_size
        compressed_sizes = [
            len(compress(text[i : i + chunk_size]))
            for i in (*range(0, last_start, chunk_size), last_start)
        ]
        n_chunks[row] = len(compressed_sizes)
        n_below[row] = sum(length < min_bytes for length in compressed_sizes)
        n_above[row] = sum(length > max_bytes for length in compressed_sizes)

    chunks_failed = n_below + n_above > rules.max_bad_chunk_share * n_chunks
    band = np.select(
        [
            sizes == 0,
            ratios < min_ratios,
            ratios > max_ratios,
            chunks_failed & (n_below >= n_above),
            chunks_failed,
        ],
        [None, "repetitive", "incompressible", "repetitive", "incompressible"],
        "prose",
    )
    return {
        "band": band,
        "ratio": np.ma.masked_where(sizes == 0, ratios),
        "n_chunks": n_chunks,
        "n_repetitive_chunks": n_below,
        "n_incompressible_chunks": n_above,
    }
