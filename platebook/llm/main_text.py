"""Extract the main text of web pages by removing content repeated across a host's pages.

The token streams of a host's pages are concatenated, and a suffix array finds the long token runs
shared by distinct pages. A block covered by such runs is boilerplate. The container with the most
unique text is treated as the article. Within it, a repeated block is kept unless it appears on
nearly every page, since articles also quote and reprint each other.

A large host needs many suffix arrays. A run that is frequent on the host is frequent in at least
one of them, so the runs they find are candidates that are then counted across all of the host's
pages. The result is the same as with a single array. See Savasere et al., "An Efficient Algorithm
for Mining Association Rules in Large Databases" (VLDB 1995).

On a very large host, a frequent run may appear on only one page per array, as nearly all unique
text does. These singleton runs are only counted per hash bucket (a "cell"), and the runs in cells
that reach the threshold are counted along with the other candidates.

A final markup check covers what repetition cannot detect: reader comments are unique, adverts
rotate, and a host may have a single page.
"""

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from platebook.llm.arrays import (
    lookup_indices,
    reduce_sliding_windows,
    find_run_offsets,
    hash_windows,
)
from platebook.llm.html_blocks import Block, parse_html_blocks
from platebook.llm.suffix_array import find_shared_runs
from platebook.llm.tasks import (
    Columns,
    with_text_metrics,
    map_batches,
    force_repartition,
)
from platebook.llm.words import Words

_HOST = r"^\s*(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?(?:www\.)?([^/?#:]*)"
# At most this many of the largest hosts are split across tasks. Any other host has less than
# 1 / _SPLIT_HOSTS of the pages, and its batches are processed sequentially in a single task.
_SPLIT_HOSTS = 10_000
# Block separator in a token stream. This byte never occurs in valid UTF-8.
_BORDER = b" \xff "
_MARKS = len(Block._fields) - 1
_ABOUT_HOST = ("host", "host_pages", "parts")
_RUN_COUNTS = "host BIGINT, host_pages BIGINT, parts BIGINT, run BIGINT, pages BIGINT"
# `run` may hold a cell ID in place of that cell's runs. When `cells` is not null, it encodes a list
# of cell IDs as offsets from `run`.
_FOUND = f"{_RUN_COUNTS}, cells BINARY"
_CELLS_AT_ONCE = 1 << 18
# Over half of a frequent run's pages are reported, so the run or its cell must reach this share.
_CANDIDATE_SHARE = 0.25
_EXTRACTED = (
    "page_id BIGINT, url STRING, text STRING, "
    "n_blocks INT, n_repeated_blocks INT, n_marked_blocks INT, copies INT"
)


@dataclass(frozen=True)
class BoilerplateRules:
    """Boilerplate detection thresholds and size limits for each suffix array.

    A block is boilerplate if runs of `run_tokens` tokens cover `covered_share` of its words, and
    those runs appear on `page_share` of the host's pages or on `enough_pages` pages, with a minimum
    of two. Within the article, they must appear on `article_page_share` of the pages and on at
    least `article_pages` pages.

    `batch_pages` and `batch_bytes` bound a task's memory use and do not affect the result.
    """

    run_tokens: int = 6
    covered_share: float = 0.67
    page_share: float = 0.01
    article_page_share: float = 0.9
    article_pages: int = 5
    batch_pages: int = 400
    batch_bytes: int = 4 << 20
    enough_pages: int = 100

    def least_pages(self, host_pages: int) -> float:
        """Return the minimum page count at which a run outside the article is boilerplate."""
        return min(self.page_share * host_pages, self.enough_pages)

    def candidate_pages(self, host_pages: int) -> float:
        """Return the minimum reported page count for a run or cell to be counted on all pages."""
        return max(_CANDIDATE_SHARE * self.least_pages(host_pages), 2)


def extract_main_text(
    pages: DataFrame, rules: BoilerplateRules = BoilerplateRules()
) -> DataFrame:
    """Return `page_id`, `url` and the main `text` for each row of `page_id`, `url` and `html`.

    The text consists of the retained blocks in page order, separated by blank lines. Of the
    `n_blocks` blocks, `n_repeated_blocks` were removed as boilerplate and another `n_marked_blocks`
    because of their markup. `n_chars` is the length of the text in code points.

    Null or empty HTML gives an empty text. Pages whose URL has no host are grouped as one host.
    Duplicate rows are preserved but do not count as repetition. A block that is no more frequent
    than its page's rarest block is never boilerplate, so copies of a page keep their article.
    """
    partitioned = _partition_by_host(pages, rules)
    local_runs = force_repartition(
        map_batches(partitioned, partial(_find_runs, rules), _FOUND), "host", "run"
    )
    sorted_runs = local_runs.sortWithinPartitions("host", "run")
    candidate_counts = map_batches(
        sorted_runs, partial(_aggregate_cells, rules), _RUN_COUNTS
    )
    with_candidates = _attach_frequent_runs(
        partitioned, candidate_counts, rules, _CANDIDATE_SHARE
    )
    exact_counts = map_batches(
        with_candidates, partial(_count_runs, rules), _RUN_COUNTS
    )
    with_boilerplate = _attach_frequent_runs(partitioned, exact_counts, rules, 1)
    texts = map_batches(
        with_boilerplate, partial(_extract_page_texts, rules), _EXTRACTED
    )
    n_chars = F.length("text").cast("long").alias("n_chars")
    with_duplicates = texts.withColumn(
        "copies", F.explode(F.array_repeat("copies", "copies"))
    )
    return with_duplicates.select(*texts.columns[:3], n_chars, *texts.columns[3:-1])


def _partition_by_host(pages: DataFrame, rules: BoilerplateRules) -> DataFrame:
    """Parse pages and assign each a partition of its host (`part`) and a row number (`place`).

    All passes reuse this shuffle.
    """
    host = F.xxhash64(F.regexp_extract(F.lower(F.coalesce("url", F.lit(""))), _HOST, 1))
    with_host = pages.select(
        F.col("page_id").cast("long"), "url", "html", host.alias("host")
    )
    aggregates = F.count("*").alias("count"), F.sum(F.octet_length("html")).alias(
        "host_bytes"
    )
    host_sizes = (
        with_host.groupBy("host")
        .agg(*aggregates)
        .filter(F.col("count") >= 2 * rules.batch_pages)
    )
    largest_hosts = host_sizes.orderBy(F.desc("count"), "host").limit(_SPLIT_HOSTS)
    shuffle_partitions = pages.sparkSession.conf.get("spark.sql.shuffle.partitions")
    n_parts = F.expr(
        f"least(coalesce(count DIV {rules.batch_pages}, 1), {shuffle_partitions})"
    )

    schema = "blocks BINARY, marks BINARY, size BIGINT"
    part_window = Window.partitionBy("host", "part").orderBy("lot")
    unbounded_window = part_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        with_text_metrics(with_host, _parse_pages, schema, F.make_valid_utf8("html"))
        .join(F.broadcast(largest_hosts), "host", "left")
        .withColumns({"lot": F.xxhash64("page_id", "url", "blocks"), "parts": n_parts})
        .withColumn("part", F.coalesce(F.pmod("lot", "parts"), F.lit(0)))
        .withColumn("place", F.row_number().over(part_window))
        .withColumn(
            "host_pages", F.coalesce("count", F.count("*").over(unbounded_window))
        )
        .withColumn(
            "host_bytes", F.coalesce("host_bytes", F.sum("size").over(unbounded_window))
        )
        .drop("html", "count")
    )


def _attach_frequent_runs(
    partitioned: DataFrame, counts: DataFrame, rules: BoilerplateRules, min_share: float
) -> DataFrame:
    """Attach the `runs` reaching `min_share` of a host's `least_pages` to each part's first row."""
    min_pages = F.least(
        rules.page_share * F.col("host_pages"), F.lit(rules.enough_pages)
    )
    totals = counts.groupBy(*_ABOUT_HOST, "run").agg(F.sum("pages").alias("pages"))
    frequent_runs = totals.filter(
        F.col("pages") >= F.greatest(min_share * min_pages, F.lit(2))
    )
    runs_by_host = frequent_runs.groupBy("host", "parts").agg(
        F.collect_list(F.array("run", "pages"))
    )
    runs_by_part = runs_by_host.toDF("of_host", "parts", "runs").selectExpr(
        "of_host", "explode(sequence(0, parts - 1)) AS of_part", "flatten(runs) AS runs"
    )
    joined = partitioned.join(
        runs_by_part, F.expr("host = of_host AND part = of_part AND place = 1"), "left"
    )
    return joined.drop("of_host", "of_part").sortWithinPartitions(
        "host", "part", "place"
    )


def _parse_pages(pages: list[bytes]) -> Columns:
    """Parse HTML into compressed text, one line per block, and per-block markup features.

    This limits the shuffle to the visible text and those features.
    """
    parsed = [parse_html_blocks(html.decode()) for html in pages]
    texts = ["".join(f"{block.text}\n" for block in page).encode() for page in parsed]
    return {
        "blocks": list(map(zstandard.ZstdCompressor(1).compress, texts)),
        "marks": [
            np.array([block[1:] for block in page], np.int32).tobytes()
            for page in parsed
        ],
        "size": list(map(len, texts)),
    }


class _HostBatch:
    """A batch of rows from one host, with the token streams of its distinct pages."""

    def __init__(
        self, rows: list[dict], runs: np.ndarray, rules: BoilerplateRules
    ) -> None:
        self.rows, self.rules = rows, rules
        self.runs, self.run_pages = runs[::2], runs[1::2]
        decompress = zstandard.ZstdDecompressor().decompress
        self.texts = {row["lot"]: decompress(row["blocks"]) for row in rows}
        self.words = Words(
            [_BORDER + text.replace(b"\n", _BORDER) for text in self.texts.values()]
        )
        self.tokens = self.words.hashes()
        self.windows = hash_windows(self.tokens, rules.run_tokens).view(np.int64)

    def run_counts(self, runs: np.ndarray, pages: np.ndarray) -> Columns:
        """Build the columns of the `_RUN_COUNTS` schema."""
        host_columns = {
            name: np.full(len(runs), self.rows[0][name]) for name in _ABOUT_HOST
        }
        return host_columns | {"run": runs, "pages": pages}

    def cells(self, runs: np.ndarray) -> np.ndarray:
        """Return each run's cell (hash bucket).

        A host has enough cells that unique text alone rarely brings one to the candidate threshold.
        """
        first_row = self.rows[0]
        threshold = self.rules.candidate_pages(first_row["host_pages"])
        return runs % int(
            first_row["host_bytes"] * max(1 / threshold, 64 / threshold**3) + 1
        )

    def occurrences(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the token offset and run index of each occurrence of the host's runs."""
        run_indices = lookup_indices(self.runs, self.windows)
        starts = np.flatnonzero(
            (run_indices >= 0) & self.words.whole_windows(self.rules.run_tokens)
        )
        return starts, run_indices[starts]

    def block_frequencies(self) -> dict[int, list[int]]:
        """Return, per page and block, how many of the host's pages contain its covering runs."""
        words, run_length, (starts, run_indices) = (
            self.words,
            self.rules.run_tokens,
            self.occurrences(),
        )
        run_end_freqs = np.ones(len(words) + run_length - 1, np.int64)
        run_end_freqs[starts + run_length - 1] = self.run_pages[run_indices]
        token_freqs = reduce_sliding_windows(np.maximum, run_end_freqs, run_length)

        is_word = words.data[words.starts] != _BORDER[1]
        block_ids = np.cumsum(~is_word)[is_word]
        scale = token_freqs.max() + 1
        sorted_freqs = np.sort(block_ids * scale + token_freqs[is_word]) % scale
        _, block_starts, sizes = np.unique(
            block_ids, return_index=True, return_counts=True
        )
        block_freqs = sorted_freqs[
            block_starts + sizes - np.ceil(sizes * self.rules.covered_share).astype(int)
        ]
        page_bounds = np.searchsorted(
            words.text_of[is_word][block_starts], np.arange(1, len(self.texts))
        )
        return {
            page_hash: freqs.tolist()
            for page_hash, freqs in zip(self.texts, np.split(block_freqs, page_bounds))
        }


def _iter_host_batches(
    rules: BoilerplateRules, records: Iterator[pa.RecordBatch]
) -> Iterator[_HostBatch]:
    rows = (row for record_batch in records for row in record_batch.to_pylist())
    for _, part_rows in groupby(rows, itemgetter("host", "part")):
        first_row = next(part_rows)
        runs = np.array(first_row.get("runs") or [], np.int64)
        for batch_rows in _batch_distinct_rows(chain([first_row], part_rows), rules):
            yield _HostBatch(batch_rows, runs, rules)


def _batch_distinct_rows(
    rows: Iterable[dict], rules: BoilerplateRules
) -> Iterator[list[dict]]:
    """Deduplicate and batch rows, counting `copies`. The last batch also includes the remainder."""
    full_batch, current_batch, batch_bytes = [], [], 0
    for _, duplicates in groupby(rows, itemgetter("lot")):
        current_batch.append(
            next(duplicates) | {"copies": 1 + sum(1 for _ in duplicates)}
        )
        batch_bytes += current_batch[-1]["size"]
        if len(current_batch) >= rules.batch_pages or batch_bytes >= rules.batch_bytes:
            if full_batch:
                yield full_batch
            full_batch = current_batch
            current_batch = []
            batch_bytes = 0
    yield full_batch + current_batch


def _find_runs(
    rules: BoilerplateRules, records: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Yield each suffix array's runs. A run's unreported pages total under half `least_pages`."""
    for batch in _iter_host_batches(rules, records):
        host_pages = batch.rows[0]["host_pages"]
        is_whole_host = sum(row["copies"] for row in batch.rows) == host_pages
        min_share = rules.least_pages(host_pages) / host_pages
        min_pages = 2 if is_whole_host or len(batch.rows) * min_share > 2 else 1
        starts, page_counts = find_shared_runs(
            batch.tokens, batch.words.text_of, rules.run_tokens, min_pages
        )
        runs = batch.windows[starts]
        is_singleton = page_counts == 1
        yield batch.run_counts(runs[~is_singleton], page_counts[~is_singleton]) | {
            "cells": [None] * (~is_singleton).sum()
        }
        if is_singleton.any():
            range_starts, blocks = _compress_cells(batch.cells(runs[is_singleton]))
            yield batch.run_counts(range_starts, np.zeros_like(range_starts)) | {
                "cells": blocks
            }


def _compress_cells(cells: np.ndarray) -> tuple[np.ndarray, list[bytes]]:
    """Split cell IDs into ranges; return each range's start and compressed, delta-encoded IDs."""
    range_ids, offsets = np.divmod(np.sort(cells), _CELLS_AT_ONCE)
    bounds = find_run_offsets(range_ids)
    compress = zstandard.ZstdCompressor(1).compress
    range_deltas = (
        np.diff(offsets[start:end], prepend=0).astype("<u4")
        for start, end in pairwise(bounds)
    )
    blocks = [
        compress(deltas.view(np.uint8).reshape(-1, 4).T.tobytes())
        for deltas in range_deltas
    ]
    return range_ids[bounds[:-1]] * _CELLS_AT_ONCE, blocks


def _aggregate_cells(
    rules: BoilerplateRules, records: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Pass run rows through, and reduce each cell range to the cells that reach the threshold."""

    def select_frequent_cells(range_key: dict, cell_counts: np.ndarray) -> Columns:
        offsets = np.flatnonzero(
            cell_counts >= rules.candidate_pages(range_key["host_pages"])
        )
        host_columns = {
            name: np.full(len(offsets), range_key[name]) for name in _ABOUT_HOST
        }
        return host_columns | {
            "run": range_key["run"] + offsets,
            "pages": cell_counts[offsets],
        }

    range_key = cell_counts = None
    for record_batch in records:
        yield dict(
            zip(
                record_batch.schema.names,
                record_batch.filter(record_batch["cells"].is_null()).columns,
            )
        )
        for row in record_batch.filter(record_batch["cells"].is_valid()).to_pylist():
            byte_planes = np.frombuffer(
                zstandard.decompress(row.pop("cells")), np.uint8
            ).reshape(4, -1)
            if row != range_key:
                if range_key:
                    yield select_frequent_cells(range_key, cell_counts)
                range_key, cell_counts = row, np.zeros(_CELLS_AT_ONCE, np.int64)
            np.add.at(
                cell_counts, byte_planes.T.copy().view("<u4").cumsum(dtype=np.int64), 1
            )
    if range_key:
        yield select_frequent_cells(range_key, cell_counts)


def _count_runs(
    rules: BoilerplateRules, records: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch in _iter_host_batches(rules, records):
        in_frequent_cell = lookup_indices(batch.runs, batch.cells(batch.windows)) >= 0
        batch.runs = np.union1d(batch.runs, batch.windows[in_frequent_cell])
        starts, run_indices = batch.occurrences()
        run_page_keys = (
            run_indices.astype(int) * len(batch.rows) + batch.words.text_of[starts]
        )
        run_indices, page_counts = np.unique_counts(
            np.unique_counts(run_page_keys).values // len(batch.rows)
        )
        yield batch.run_counts(batch.runs[run_indices], page_counts)


def _extract_page_texts(
    rules: BoilerplateRules, records: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    column_names = (
        "page_id",
        "url",
        "copies",
        "text",
        "n_blocks",
        "n_repeated_blocks",
        "n_marked_blocks",
    )
    for batch in _iter_host_batches(rules, records):
        frequencies = batch.block_frequencies()
        results = []
        for row in batch.rows:
            lines = batch.texts[row["lot"]].decode().split("\n")
            markup_features = (
                np.frombuffer(row["marks"], np.int32).reshape(-1, _MARKS).tolist()
            )
            blocks = [
                Block(line, *features) for line, features in zip(lines, markup_features)
            ]
            extracted = _select_main_text(
                blocks, frequencies[row["lot"]], row["host_pages"], rules
            )
            results.append((row["page_id"], row["url"], row["copies"], *extracted))
        yield dict(zip(column_names, zip(*results)))


def _select_main_text(
    blocks: list[Block], frequencies: list[int], pages: int, rules: BoilerplateRules
) -> tuple[str, int, int, int]:
    has_article = any(block.in_article and not block.is_furniture for block in blocks)
    excluded_by_markup = [
        block.is_furniture or has_article and not block.in_article for block in blocks
    ]
    container_scores, min_frequency = Counter(), pages
    for block, frequency, is_excluded in zip(blocks, frequencies, excluded_by_markup):
        if not is_excluded and not block.is_links:
            container_scores[block.box] += len(block.text) / frequency**2
            min_frequency = min(min_frequency, frequency)
    # Container (`box`) 0 is the whole page, so it does not identify an article.
    article_container = (
        max(container_scores, key=container_scores.get, default=0) or None
    )

    retained_texts, n_repeated = [], 0
    for block, frequency, is_excluded in zip(blocks, frequencies, excluded_by_markup):
        in_article = not is_excluded and (
            block.box == article_container or block.is_title
        )
        if in_article:
            threshold = max(rules.article_pages, rules.article_page_share * pages)
        else:
            threshold = rules.least_pages(pages)
        if frequency >= threshold and frequency > min_frequency:
            n_repeated += 1
        elif in_article or not (is_excluded or block.is_links):
            retained_texts.append(block.text)
    return (
        "\n\n".join(retained_texts),
        len(blocks),
        n_repeated,
        len(blocks) - n_repeated - len(retained_texts),
    )
