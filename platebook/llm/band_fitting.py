"""Unsupervised fitting of compression ratio bands to a corpus.

Bands that cover all prose are wide. Within one corpus, texts of similar length have much closer
compression ratios, and menus or symbol-heavy text fall well below the rest. Each size class
therefore gets a lower limit based on the quartiles of its own ratios. Upper limits are unchanged:
text that compresses worse than similar-length text is usually just rich in names and numbers.

Duplicates and near-duplicates have almost the same length. Each size class is therefore split into
narrow, equally weighted length bins (steps), so a duplicate cluster of any size can only dominate
its own bin.
"""

from dataclasses import replace
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from platebook.llm.quality import QualityRules, compute_compression_ratios
from platebook.llm.tasks import Columns, with_text_metrics

SIZE_CLASSES_PER_DOUBLING = 2
STEPS_PER_CLASS = 8
# Rounding the ratios and binning the lengths bounds the histogram collected to the driver.
_ROUND_DECIMALS = 3
# A size class with only this many distinct ratios gets twice the margin.
_SMALL_SAMPLE_SIZE = 8


def fit_compression_bands(
    documents: DataFrame,
    rules: QualityRules = QualityRules(),
    iqr_multiplier: float = 2.5,
    min_margin: float = 0.07,
) -> QualityRules:
    """Return `rules` with the lower limits raised to fit the documents' compression ratios.

    Each limit is the size class's median minus a margin: `iqr_multiplier` times the interquartile
    range or `min_margin` times the median, whichever is larger. The margin widens for classes with
    few distinct ratios, and the limit never falls below the one in `rules`.

    Null and empty texts, and texts outside the existing bands, are ignored. Duplicate rows only
    affect their own length bin. If no usable texts remain, `rules` is returned unchanged.
    """
    metrics_df = with_text_metrics(
        documents.select("text"), partial(_cells, rules), "step INT, ratio DOUBLE"
    )
    histogram = metrics_df.groupBy("step", "ratio").count().toArrow().drop_null()
    length_bins, ratios, doc_counts = (
        column.to_numpy() for column in histogram.sort_by("ratio").columns
    )
    if not len(length_bins):
        return rules
    weights = doc_counts / np.bincount(length_bins, doc_counts)[length_bins]
    size_classes = length_bins // STEPS_PER_CLASS

    midpoints = 2 ** (
        (np.arange(size_classes.max() + 2) + 0.5) / SIZE_CLASSES_PER_DOUBLING
    )
    fitted_limits, _ = rules.limits(midpoints)
    for size_class in np.unique(size_classes):
        in_class = size_classes == size_class
        limit = _compute_lower_limit(
            ratios[in_class], weights[in_class], iqr_multiplier, min_margin
        )
        fitted_limits[size_class] = max(fitted_limits[size_class], limit)

    sizes = np.union1d(midpoints.round(), [size for size, _, _ in rules.bands]).astype(
        int
    )
    lower, upper = rules.limits(sizes)
    lower = np.maximum(
        lower, np.interp(np.log(sizes), np.log(midpoints), fitted_limits, right=0)
    )
    return replace(
        rules, bands=tuple(zip(sizes.tolist(), lower.tolist(), upper.tolist()))
    )


def _cells(rules: QualityRules, texts: list[bytes]) -> Columns:
    """Return each text's length bin and rounded ratio, masking empty and out-of-band texts."""
    sizes, ratios = compute_compression_ratios(rules, texts)
    lower, upper = rules.limits(sizes)
    is_excluded = (sizes == 0) | (ratios < lower) | (ratios > upper)
    length_bins = (
        np.log2(np.maximum(sizes, 1)) * SIZE_CLASSES_PER_DOUBLING * STEPS_PER_CLASS
    )
    masked_ratios = np.ma.masked_where(is_excluded, ratios.round(_ROUND_DECIMALS))
    return {"step": length_bins.astype(int), "ratio": masked_ratios}


def _compute_lower_limit(
    ratios: np.ndarray, weights: np.ndarray, iqr_multiplier: float, min_margin: float
) -> float:
    cdf = np.cumsum(weights) / weights.sum()
    q1, median, q3 = ratios[np.searchsorted(cdf.round(9), (0.25, 0.5, 0.75))]
    small_sample_factor = 1 + _SMALL_SAMPLE_SIZE / len(ratios)
    return median - small_sample_factor * max(
        iqr_multiplier * (q3 - q1), min_margin * median
    )
