"""Test the Pfair schedule against a sequential, slot-by-slot reference implementation."""

from collections import Counter
from fractions import Fraction
from itertools import count, islice
from math import ceil, floor

import pytest

from platebook.llm.deadline_slots import assign_period_slots
from platebook.llm.mixing import (
    SourceWeights,
    compute_capped_weights,
    mix_sources,
    schedule_sources,
)
from tests.llm.support import with_conflicting_columns
from tests.support import counted, get_executed_plan, make_df, rows


def sources(spark, sizes):
    names = [name for name, size in sizes.items() for _ in range(size)]
    return make_df(spark, enumerate(names), "doc_id BIGINT, source STRING")


def earliest_deadline_first(shares):
    block_counts = Counter()
    for slot in count():
        released = [
            name
            for name, share in shares.items()
            if floor(block_counts[name] / share) <= slot
        ]
        selected = min(
            released, key=lambda name: ceil((block_counts[name] + 1) / shares[name])
        )
        yield slot, selected, block_counts[selected]
        block_counts[selected] += 1


@pytest.mark.parametrize(
    "weights", [(1, 1, 1, 1, 1), (24, 2, 2, 2, 2), (7, 11, 2, 5, 13)]
)
def test_schedule_meets_deadlines_with_lag_under_one_block(spark, as_if_large, weights):
    sizes = {"hot": 900, "a": 200, "b": 61, None: 90, "": 300}
    shares = {
        name: Fraction(weight, sum(weights)) for name, weight in zip(sizes, weights)
    }
    scheduled_df = schedule_sources(
        sources(spark, sizes), SourceWeights(dict(zip(sizes, weights))), 3
    )
    result = scheduled_df.collect()
    assert len({row.position for row in result}) == len(result) == sum(sizes.values())
    assert all(row.release <= row.slot < row.deadline for row in result)

    block_sizes = Counter(
        (row.slot, row.source, row.block) for row in result if row.selected
    )
    expected, block_counts = {}, Counter()
    for slot, name, block in earliest_deadline_first(shares):
        if any(slot * shares[source] >= ceil(sizes[source] / 3) for source in shares):
            break
        expected[slot, name, block] = min(3, sizes[name] - 3 * block)
        block_counts[name] += 1
        assert all(
            abs(block_counts[source] - (slot + 1) * shares[source]) < 1
            for source in shares
        )
    assert block_sizes == expected


def test_mix_is_ordered_uses_native_operators_and_ignores_partitioning(spark):
    documents = sources(spark, {"a": 20, "b": 3, "x": 2, "y": 9, "unwanted": 5})
    documents = with_conflicting_columns(
        documents, "row stream slot position selected document number"
    )
    weights = SourceWeights({"a": 2, "b": 1, "absent": 50, "unwanted": 0}, others=1)
    mixed_df = mix_sources(documents, weights, block_documents=1)
    source_order = [row.source.replace("y", "x") for row in mixed_df.collect()]
    assert "".join(source_order) == "abax" * 3
    assert mixed_df.columns == documents.columns
    assert not any(
        name in get_executed_plan(mixed_df)
        for name in ("Python", "Arrow", "RDD", "Cartesian")
    )
    assert (
        mix_sources(documents.repartition(5), weights, 1).collect()
        == mixed_df.collect()
    )


@pytest.mark.parametrize(
    "tiers",
    [{301: 1, 97: 2, 13: 5, 2: 3, 1: 9}, {1: 20, 3: 1, 7: 7, 50: 2, 51: 1, 149: 3}],
)
def test_period_slots_match_sequential_reference_schedule(spark, tiers):
    weights = list(tiers)
    tier_sizes = list(tiers.values())
    period = sum(weight * num_streams for weight, num_streams in tiers.items())
    streams = [
        (tier, member) for tier, size in enumerate(tier_sizes) for member in range(size)
    ]
    reference_schedule = earliest_deadline_first(
        {stream: Fraction(weights[stream[0]], period) for stream in streams}
    )
    expected = [
        (slot, tier, block * tier_sizes[tier] + member)
        for slot, (tier, member), block in islice(reference_schedule, period)
    ]
    assert (
        rows(assign_period_slots(spark, weights, tier_sizes), "offset", "tier", "turn")
        == expected
    )


def test_capped_weights_downsample_only_the_dominant_source(spark):
    sizes = {"hot": 30_000, "a": 5_000, "b": 4_940, "small": 57, "": 1, None: 2}
    documents = sources(spark, sizes)
    mixed_df = mix_sources(documents, compute_capped_weights(documents))
    # The average source has 6,667 documents, which fill 1,667 blocks.
    assert dict(mixed_df.groupBy("source").count().collect()) == sizes | {"hot": 6_668}


def test_each_long_tail_source_has_its_own_share_and_deadlines(spark, as_if_large):
    sizes = {"hot": 4_000} | {f"tiny {n}": 8 for n in range(1_000)}
    documents = sources(spark, sizes)
    selected_rows = (
        schedule_sources(documents, compute_capped_weights(documents))
        .filter("selected")
        .collect()
    )
    assert Counter(row.source for row in selected_rows) == sizes | {"hot": 12}
    assert sorted(row.position for row in selected_rows) == list(range(8_012))
    for row in selected_rows:
        share = Fraction(3 if row.source == "hot" else 2, 2_003)
        assert row.target_share == float(share)
        assert floor(row.block / share) == row.release <= row.slot
        assert row.slot < row.deadline == ceil((row.block + 1) / share)


def test_handles_duplicate_rows_zero_weights_and_empty_input(spark):
    documents = make_df(
        spark, [(None, "a")] * 3 + [(1, "b")], "doc_id BIGINT, source STRING"
    )
    scheduled_df = schedule_sources(documents, SourceWeights({"a": 1}), 2)
    assert counted(scheduled_df, "slot", "selected") == {
        (0, True): 2,
        (1, True): 1,
        (None, False): 1,
    }
    assert (
        rows(
            mix_sources(documents.limit(0), compute_capped_weights(documents.limit(0)))
        )
        == []
    )
    with pytest.raises(ValueError, match="whole numbers"):
        SourceWeights({"a": 0.5})
