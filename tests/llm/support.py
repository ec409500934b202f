"""Helpers for building small test corpora. All texts, including corrupted ones, are synthetic."""

import random
import re
from collections.abc import Hashable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

SYLLABLES = "the an er on re in at en ed es or ti st nd ou ha ly ble tion é ü".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "Two  WORDS",
    "no\N{NO-BREAK SPACE}break \N{EM SPACE}wide\x1cfile\x85next",
    "ÉCOLE İstanbul ΟΔΟΣ e\N{COMBINING ACUTE ACCENT} 型番 𝒳 🙂🙂",
    "nul\0inside # * $ % & | < >",
    "line\nline\n\n \n \nline \nline\r\nline",
    "again " * 300,
    "x" * 5_000,
]


def prose(seed: Hashable, num_words: int) -> str:
    """Generate synthetic sentences with a compression ratio similar to that of real text."""
    rng, words = random.Random(str(seed)), []
    while len(words) < num_words:
        sentence = [
            "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4)))
            for _ in range(rng.randint(4, 14))
        ]
        words += (" ".join(sentence).capitalize() + ".").split()
    return " ".join(words[:num_words])


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_corpus(
    spark: SparkSession, texts: Iterable[str | None], ids: Iterable | None = None
):
    """Create a documents DataFrame with the given `ids`, or sequential IDs starting at 0."""
    rows = enumerate(texts) if ids is None else zip(ids, texts)
    return make_df(spark, rows, "doc_id BIGINT, text STRING")


def with_conflicting_columns(df: DataFrame, names: str) -> DataFrame:
    """Add columns whose names collide with those an operator uses internally."""
    return df.withColumns({name: F.lit("extra") for name in names.split()})


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
