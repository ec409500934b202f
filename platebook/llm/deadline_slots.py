"""Compute one period of an earliest-deadline-first (EDF) schedule in parallel spans.

Streams of equal weight share release times and deadlines, so they are grouped into a tier and
served round-robin. A period of p slots has fewer than sqrt(2p) tiers, regardless of stream count.

Each span is first scheduled assuming no backlog at its start. Any block left unscheduled even then
belongs to a later span; the span serves the remaining blocks in deadline order. This determines
each span's initial state, so the result is identical to that of a sequential slot-by-slot loop.
See Dekel and Sahni, "Binary Trees and Parallel Scheduling Algorithms" (1983).
"""

from math import isqrt

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platebook.llm.tasks import force_repartition

# Schedules the slots in [`start`, `stop`). `served` is the running count of blocks per tier, and
# ties are broken by the lowest tier index.
_SPAN_SLOTS_SQL = """
aggregate(
    sequence(start, stop - 1),
    named_struct('served', served, 'slots', CAST(array() AS ARRAY<BIGINT>)),
    (state, slot) -> transform(
        array(array_min(transform(weights, (weight, tier) -> IF(
            state.served[tier] DIV members[tier] * period DIV weight <= slot,
            struct(
                ((state.served[tier] DIV members[tier] + 1) * period - 1) DIV weight AS due, tier
            ),
            NULL
        ))).tier),
        chosen -> named_struct(
            'served', transform(state.served, (blocks, tier) -> blocks + INT(tier <=> chosen)),
            'slots', array_append(state.slots, chosen * period + state.served[chosen])
        )
    )[0]
)
"""


def assign_period_slots(
    spark: SparkSession, weights: list[int], stream_counts: list[int]
) -> DataFrame:
    """Return the slot `offset` for each `tier` and `turn` within one period.

    Tier t has `stream_counts[t]` streams, each with the positive weight `weights[t]`. Block j of
    its stream m is assigned turn j * `stream_counts[t]` + m.
    """
    period = sum(weight * streams for weight, streams in zip(weights, stream_counts))
    span_length = max(isqrt(period), 4 * len(weights))
    span_columns = {
        "weights": F.expr(_to_sql_array(weights)),
        "members": F.expr(_to_sql_array(stream_counts)),
        "period": F.expr(f"{period}L"),
        "stop": F.expr(f"least(start + {span_length}, {period})"),
    }
    released_sql = (
        "zip_with(weights, members, (w, m) -> (start * w + period - 1) DIV period * m)"
    )
    isolated_spans = (
        spark.range(0, max(period - span_length, 0), span_length)
        .toDF("start")
        .withColumns(span_columns)
    )
    bounds = isolated_spans.withColumn("served", F.expr(released_sql)).select(
        "stop", F.expr(_SPAN_SLOTS_SQL)["served"]
    )

    states = [[0] * len(weights)]
    for stop, max_served in sorted(bounds.collect()):
        due_counts = [stop * weight // period for weight in weights]
        served = [
            max(previous, n * streams)
            for previous, n, streams in zip(states[-1], due_counts, stream_counts)
        ]
        deadlines = [
            ((n + 1) * period - 1) // weight for n, weight in zip(due_counts, weights)
        ]
        free_slots = stop - sum(served)
        for tier in sorted(range(len(weights)), key=deadlines.__getitem__):
            early_blocks = min(free_slots, max_served[tier] - served[tier])
            served[tier] += early_blocks
            free_slots -= early_blocks
        states.append(served)

    initial_states = spark.createDataFrame(
        pa.table({"start": range(0, period, span_length), "served": states})
    )
    spans = force_repartition(initial_states, "start").withColumns(span_columns)
    slots = spans.select(
        "start", F.posexplode(F.expr(_SPAN_SLOTS_SQL)["slots"]).alias("step", "code")
    )
    return slots.selectExpr(
        f"code DIV {period} AS tier",
        f"code % {period} AS turn",
        "start + step AS offset",
    )


def _to_sql_array(numbers: list[int]) -> str:
    return f"array({', '.join(f'{number}L' for number in numbers)})"
