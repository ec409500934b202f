"""Interleave sources to match target weights using proportionate-fair (Pfair) scheduling.

Each source is shuffled and split into blocks, and the mix takes one block per slot. For a source
with share w, block j is released at slot floor(j / w) and is due before slot ceil((j + 1) / w).
Each slot is assigned to the released block with the earliest deadline. This meets every deadline,
so after any t slots each source is less than one block away from t * w. See Baruah et al.,
"Proportionate Progress: A Notion of Fairness in Resource Allocation" (1996).

With integer weights, the schedule repeats with a period equal to their sum. Only one period is
computed, and a block's slot is derived from its index. Tasks run built-in expressions only.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from math import gcd

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platebook.llm.deadline_slots import assign_period_slots
from platebook.llm.tasks import SHUFFLE_CLEANUP_CONF, store
from platebook.operators.numbering import add_row_numbers
from platebook.runtime.session import override_sql_settings

DOCUMENTS_PER_BLOCK = 4
# Maximum sum of `SourceWeights`, which are broadcast. A weights DataFrame has no such limit.
MAX_PERIOD = 10_000


@dataclass(frozen=True)
class SourceWeights:
    """Integer target weights: one per named source, and one for all `others` combined."""

    sources: Mapping[str | None, int]
    others: int = 0

    def __post_init__(self) -> None:
        weights = [*self.sources.values(), self.others]
        if not all(isinstance(weight, int) and weight >= 0 for weight in weights):
            raise ValueError("weights must be whole numbers from 0 up")
        if max(sum(weights), len(self.sources)) > MAX_PERIOD:
            raise ValueError(f"weights may add up to {MAX_PERIOD} at most")


def compute_capped_weights(
    documents: DataFrame, block_documents: int = DOCUMENTS_PER_BLOCK
) -> DataFrame:
    """Return a `weight` per `source`: its block count, capped at that of an average-sized source.

    The cap stops a large source from dominating. One period of the schedule holds exactly these
    blocks, so every source up to the average size is included in full, however small it is.
    """
    source_sizes = store(
        documents.groupBy(F.col("source").cast("string")).count(), "source-sizes"
    )
    n_documents, n_sources = source_sizes.agg(F.sum("count"), F.count("*")).first()
    average_size = -(-n_documents // n_sources) if n_sources else 0
    weight_expr = f"(least(count, {average_size}) - 1) DIV {block_documents} + 1"
    return source_sizes.selectExpr("source", f"{weight_expr} AS weight")


def schedule_sources(
    documents: DataFrame,
    weights: SourceWeights | DataFrame,
    block_documents: int = DOCUMENTS_PER_BLOCK,
    seed: int = 0,
) -> DataFrame:
    """Add columns describing where each document is scheduled in the mix.

    - `target_share` of its source, and its zero-based `block` index within that source. A block
      has `block_documents` documents, though a source's last block may have fewer.
    - That block's `release`, `deadline` and `slot`, where release <= slot < deadline.
    - `position`: the sort key for documents in the mix.
    - `selected`: whether the slot is before the earliest deadline of any source's last block. The
      mix ends there, since the weights can no longer be met without repeating documents.

    Null is treated as a regular source, and duplicate rows are separate documents. Weights of
    sources with no documents are ignored. Documents with weight 0 have no slot and are not
    selected. The order within a source depends only on row contents and `seed`.

    A weights DataFrame has one row per `source`, with an integer `weight`. Unlisted sources have
    weight 0.
    """
    spark = documents.sparkSession
    rows, stream_weights = _assign_streams(documents, weights)
    with_sort_key = rows.withColumn(
        "lot", F.xxhash64(F.lit(seed), F.col("row").cast("string"))
    )
    with override_sql_settings(spark, SHUFFLE_CLEANUP_CONF):
        numbered = add_row_numbers(with_sort_key, ["stream", "lot"], "number")
    streams, slots, period, end_slot = _build_schedule(
        numbered, stream_weights, block_documents
    )

    with_streams = numbered.join(streams, "stream", "left")
    with_blocks = with_streams.withColumn(
        "block", F.expr(f"(number - first) DIV {block_documents}")
    )
    with_turns = with_blocks.withColumn(
        "turn", F.expr("block % weight * members + member")
    )
    slot = F.expr(f"block DIV weight * {period} + offset")
    with_slots = with_turns.join(slots, ["tier", "turn"], "left").withColumn(
        "slot", slot
    )
    output_exprs = {
        "target_share": f"coalesce(weight / {period}, 0)",
        "block": "block",
        "release": f"block * {period} DIV weight",
        "deadline": f"((block + 1) * {period} - 1) DIV weight + 1",
        "slot": "slot",
        "position": f"slot * {block_documents} + (number - first) % {block_documents}",
        "selected": f"coalesce(slot < {end_slot}, false)",
    }
    row = F.col("row")
    for name, expression in output_exprs.items():
        row = row.withField(name, F.expr(expression))
    return with_slots.select(row.alias("row")).select("row.*")


def mix_sources(
    documents: DataFrame,
    weights: SourceWeights | DataFrame,
    block_documents: int = DOCUMENTS_PER_BLOCK,
    seed: int = 0,
) -> DataFrame:
    """Return the rows selected by `schedule_sources`, unchanged and in scheduled order."""
    wrapped = documents.select("source", F.struct("*").alias("document"))
    scheduled = schedule_sources(wrapped, weights, block_documents, seed)
    return scheduled.filter("selected").orderBy("position").select("document.*")


def _assign_streams(
    documents: DataFrame, weights: SourceWeights | DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return two DataFrames: each `row` with its `stream`, and each `stream` with its `weight`."""
    spark = documents.sparkSession
    rows = documents.select(F.struct("*").alias("row"))
    if isinstance(weights, DataFrame):
        stream_weights = weights.select(
            _to_stream_key("source"), F.col("weight").cast("long")
        )
        return rows.select("row", _to_stream_key("row.source")), stream_weights

    def build_stream_lookup(values: list, data_type: str, value_col: str) -> DataFrame:
        entries = F.posexplode(F.lit(values).cast(f"array<{data_type}>")).alias(
            "stream", value_col
        )
        return spark.range(0, 1, numPartitions=1).select(entries)

    source_lookup = F.broadcast(
        build_stream_lookup(list(weights.sources), "string", "name")
    )
    join_condition = F.col("name").eqNullSafe(F.col("row.source").cast("string"))
    stream = F.coalesce("stream", F.lit(len(weights.sources))).alias("stream")
    stream_weights = build_stream_lookup(
        [*weights.sources.values(), weights.others], "bigint", "weight"
    )
    return (
        rows.join(source_lookup, join_condition, "left").select("row", stream),
        stream_weights,
    )


def _to_stream_key(source_col: str) -> Column:
    """Build a non-null join key that distinguishes a null source from an empty string."""
    return F.expr(f"coalesce('=' || string({source_col}), '')").alias("stream")


def _build_schedule(
    numbered: DataFrame, weights: DataFrame, block_documents: int
) -> tuple[DataFrame, DataFrame, int, int]:
    """Return the active streams, one period's slots, the period length and the mix's end slot."""
    stream_extents = numbered.groupBy("stream").agg(F.min("number"), F.count("*"))
    active_streams = stream_extents.toDF("stream", "first", "size").join(
        weights.filter("weight > 0"), "stream"
    )
    ranked = add_row_numbers(
        store(active_streams, "extents"), ["weight", "first"], "rank"
    )
    aggregates = F.min("first"), F.min("rank"), F.min("size"), F.count("*")
    tier_stats = sorted(
        ranked.groupBy("weight").agg(*aggregates).collect(), key=lambda tier: tier[1]
    )
    # With no active streams, fall back to a single empty tier so that the mix ends at slot 0.
    tier_weights, _, first_ranks, min_sizes, stream_counts = map(
        list, zip(*tier_stats or [(1, 0, 0, 0, 1)])
    )

    weight_gcd = gcd(*tier_weights)
    reduced_weights = [weight // weight_gcd for weight in tier_weights]
    period = sum(
        weight * n_streams for weight, n_streams in zip(reduced_weights, stream_counts)
    )
    blocks_and_weights = zip(
        (-(-size // block_documents) for size in min_sizes), reduced_weights
    )
    end_slot = min(
        -(-n_blocks * period // weight) for n_blocks, weight in blocks_and_weights
    )

    spark = numbered.sparkSession
    tiers = {
        "tier": range(len(tier_weights)),
        "weight": tier_weights,
        "members": stream_counts,
        "first_rank": first_ranks,
    }
    streams = ranked.join(
        F.broadcast(spark.createDataFrame(pa.table(tiers))), "weight"
    ).selectExpr(
        "stream",
        "first",
        "tier",
        "members",
        "rank - first_rank AS member",
        f"weight DIV {weight_gcd} AS weight",
    )
    slots = assign_period_slots(spark, reduced_weights, stream_counts)
    return store(streams, "streams"), store(slots, "slots"), period, end_slot
