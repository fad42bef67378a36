"""Tests that source mixing matches a sequential scheduler and keeps each source within one block of its target share."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Mapping
from fractions import Fraction
from itertools import count

import pytest

from fleetwake.llm.common import deadlines
from fleetwake.llm.mixing import mix_sources, compute_temperature_weights
from tests.compare import assert_rows_equal, configured, executed_plan
from tests.llm.made_up import EDGE_CASE_ROWS, table, with_conflicting_columns

SCHEMA = "doc_id long, source string"


def sources(spark, sizes: Mapping[str | None, int]):
    return table(spark, SCHEMA, enumerate(Counter(sizes).elements()))


def reference_schedule(
    weights: Mapping[str, int], block_counts: Mapping[str, int]
) -> Iterator[str]:
    shares = {
        source: Fraction(weight, sum(weights.values()))
        for source, weight in weights.items()
    }
    scheduled = Counter()
    for slot in count():
        released = [
            source
            for source in shares
            if math.floor(scheduled[source] / shares[source]) <= slot
        ]
        source = min(
            released,
            key=lambda source: (
                math.ceil((scheduled[source] + 1) / shares[source]),
                source,
            ),
        )
        if scheduled[source] == block_counts[source]:
            return
        scheduled[source] += 1
        yield source


@pytest.mark.parametrize(
    ("weights", "block_docs"),
    # Without release times, the highest-weight source in the second case would run several blocks ahead of its share.
    [
        ({"a": 5, "b": 3, "c": 2}, 4),
        ({"a": 14, **dict.fromkeys("bcdefgh", 2)}, 1),
        ({"a": 97, "b": 13, "c": 1}, 3),
    ],
)
def test_schedules_earliest_deadline_first_within_one_block_of_target(
    spark, weights, block_docs
):
    sizes = {source: 90 + 7 * i for i, source in enumerate(weights)} | {"a": 700}
    mixed = mix_sources(sources(spark, sizes), weights, block_docs)
    rows = mixed.toPandas().sort_values(["slot", "slot_offset"])
    blocks = rows[rows.selected & (rows.slot_offset == 0)]

    block_counts = {
        source: math.ceil(size / block_docs) for source, size in sizes.items()
    }
    assert blocks.source.tolist() == list(reference_schedule(weights, block_counts))
    assert ((rows.release <= rows.slot) & (rows.slot < rows.deadline)).all()
    assert blocks.slot.tolist() == list(range(len(blocks)))
    for source, weight in weights.items():
        assert (
            (blocks.source == source).cumsum()
            - (blocks.slot + 1) * weight / sum(weights.values())
        ).abs().max() < 1
    assert sorted(rows.doc_id) == list(range(sum(sizes.values())))
    assert (
        not rows.duplicated(["slot", "slot_offset"]).any()
        and rows.groupby("slot").source.nunique().max() == 1
    )
    assert not any(
        node in executed_plan(mixed)
        for node in ("Python", "InArrow", "SinglePartition", "NestedLoop")
    )


def test_mixture_is_independent_of_partitioning(spark):
    docs = sources(spark, {"a": 200, "b": 50})
    weights = {"a": 2, "b": 1}
    expected = mix_sources(docs, weights).toArrow()
    with configured(spark, {"spark.sql.shuffle.partitions": "17"}):
        assert_rows_equal(mix_sources(docs.repartition(5), weights), expected)


def test_temperature_weights_downsample_dominant_source_and_retain_small_sources(spark):
    small_sizes = {"a": 380, "b": 10, "c": 6, None: 4}
    docs = sources(spark, {"hot": 1_600, **small_sizes})
    weights = compute_temperature_weights(docs, temperature=2)
    assert dict(weights.collect()) == {"hot": 800, **small_sizes}

    selected_counts = Counter(
        row.source for row in mix_sources(docs, weights).where("selected").collect()
    )
    assert (
        selected_counts.pop("hot") == pytest.approx(800, abs=3)
        and selected_counts == small_sizes
    )


@pytest.mark.parametrize("rare", [{None: 9}, {"rare": 19, "single": 1}])
def test_rare_sources_retain_all_documents(spark, rare):
    sizes = {f"s{i}": 500 for i in range(20)} | rare
    docs = sources(spark, sizes)
    selected = mix_sources(docs, compute_temperature_weights(docs), 4).where("selected")
    assert Counter(row.source for row in selected.collect()) == sizes


def test_many_small_sources_each_stay_within_one_block_of_target(spark):
    small_sizes = {f"s{i}": 5 + i % 4 for i in range(1_200)}
    docs = sources(spark, {"hot": 2_400, **small_sizes})
    rows = (
        mix_sources(docs, compute_temperature_weights(docs), 4)
        .where("selected")
        .toPandas()
    )
    assert Counter(rows.source[rows.source != "hot"]) == small_sizes

    blocks = rows[rows.slot_offset == 0].sort_values("slot")
    by_source = blocks.groupby("source")
    assert (
        blocks.slot.tolist() == list(range(len(blocks)))
        and rows.groupby("slot").source.nunique().max() == 1
    )
    assert by_source.target_share.first().sum() == pytest.approx(1)
    # A source deviates most from its target share just before and just after each of its blocks.
    for offset in (0, 1):
        assert (
            by_source.cumcount() + offset - (blocks.slot + offset) * blocks.target_share
        ).abs().max() < 1


def test_fine_grained_weights_match_reference_when_slots_are_split_across_tasks(
    spark, monkeypatch
):
    monkeypatch.setattr(deadlines, "SECTION_BITS", 6)
    weights = {"a": 100_003, "b": 31_013, "c": 7_001, "d": 997, "e": 1}
    sizes = {"a": 300, "b": 120, "c": 40, "d": 9, "e": 3}
    rows = mix_sources(sources(spark, sizes), weights).toPandas().sort_values("slot")
    assert rows[rows.selected].source.tolist() == list(
        reference_schedule(weights, sizes)
    )
    assert (
        (rows.release <= rows.slot) & (rows.slot < rows.deadline)
    ).all() and rows.slot.is_unique


def test_returns_all_edge_case_rows_and_skips_scheduling_zero_weight_or_absent_sources(
    spark,
):
    rows = [
        (doc_id, text, (None, "a", "muted")[i % 3])
        for i, (doc_id, text) in enumerate(EDGE_CASE_ROWS)
    ]
    docs = with_conflicting_columns(
        table(spark, "doc_id long, text string, source string", rows), "slot", "weight"
    )
    mixed = mix_sources(docs, {"a": 1, None: 1, "muted": 0, "absent": 5}).toArrow()

    assert_rows_equal(mixed.select(docs.drop("slot").columns), docs.drop("slot"))
    schedule = mixed.to_pandas()
    assert (
        schedule[schedule.selected].sort_values("slot").source.tolist()
        == ["a", None] * 4
    )
    assert schedule[schedule.source == "muted"].slot.isna().all() and set(
        schedule.target_share
    ) == {0, 0.5}


def test_empty_input_returns_no_weights_or_rows(spark):
    docs = sources(spark, {})
    assert compute_temperature_weights(docs).isEmpty()
    assert mix_sources(docs, {"a": 1}).isEmpty() and mix_sources(docs, {}).isEmpty()


@pytest.mark.parametrize("weights", [{"a": -1}, {"a": 0.5}])
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError):
        mix_sources(sources(spark, {}), weights)


def test_rejects_weights_that_cause_slot_overflow(spark):
    with pytest.raises(ValueError):
        mix_sources(sources(spark, {"a": 1, "b": 3}), {"a": 2**62, "b": 1})
