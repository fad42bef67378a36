"""Tests for row distribution and rebalancing across shards in the weighted hash tree."""

from __future__ import annotations

from dataclasses import replace
from pathlib import Path

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fleetwake.llm.common import ranking
from fleetwake.llm.common.execution import store
from fleetwake.llm.sharding import (
    Shard,
    assign_shards,
    build_uniform_layout,
    select_shard,
    with_new_region,
    write_shards,
)
from tests.compare import assert_rows_equal, configured, executed_plan

LAYOUT = build_uniform_layout(12)


def compute_placements(spark, layout: list[Shard]) -> pd.DataFrame:
    return (
        spark.range(20_000)
        .select(F.inline(F.array(select_shard(F.col("id"), layout))))
        .toArrow()
        .to_pandas()
    )


@pytest.fixture(scope="module")
def before(spark) -> pd.DataFrame:
    return compute_placements(spark, LAYOUT)


def test_distribution_is_proportional_to_weights_and_independent_of_layout_order(spark):
    layout = [replace(shard, weight=shard.number % 5) for shard in LAYOUT]
    placements = compute_placements(spark, layout)

    total_weight = sum(shard.weight for shard in layout)
    expected = {
        (shard.region, shard.rack, shard.number): shard.weight / total_weight
        for shard in layout
        if shard.weight
    }
    assert placements.value_counts(normalize=True).to_dict() == pytest.approx(
        expected, abs=0.01
    )
    assert placements.equals(compute_placements(spark, layout[::-1]))


def test_adding_region_moves_proportional_share_only_to_new_shard(spark, before):
    after = compute_placements(spark, with_new_region(LAYOUT, "new"))
    moved = after[after.shard != before.shard]
    assert set(moved.shard) == {12} and len(moved) / len(after) == pytest.approx(
        1 / 13, abs=0.01
    )


def test_rows_move_only_to_subtrees_with_increased_weight(spark, before):
    after = compute_placements(
        spark,
        [replace(shard, weight=3) if shard.number == 5 else shard for shard in LAYOUT],
    )
    same_region = after.region == before.region
    same_rack = after.rack == before.rack

    assert set(after.region[~same_region]) == {LAYOUT[5].region}
    assert set(after.rack[same_region & ~same_rack]) == {LAYOUT[5].rack}
    assert set(after.shard[same_rack & (after.shard != before.shard)]) == {5}


def test_slots_are_contiguous_deterministic_and_match_file_order(spark, tmp_path):
    docs = spark.range(600).toDF("doc_id")
    assigned = assign_shards(docs, build_uniform_layout(3))
    rows = assigned.toArrow()
    assert not any(
        node in executed_plan(assigned)
        for node in ("Python", "InArrow", "SinglePartition")
    )
    with configured(spark, {"spark.sql.shuffle.partitions": "17"}):
        write_shards(
            assign_shards(docs.repartition(4), build_uniform_layout(3)),
            str(tmp_path / "out"),
            docs_per_file=90,
        )

    for shard, shard_rows in rows.to_pandas().sort_values("slot").groupby("shard"):
        part_files = sorted(Path(tmp_path, "out", f"shard={shard}").rglob("*.parquet"))
        assert (
            shard_rows.slot.tolist() == list(range(len(shard_rows)))
            and len(part_files) == 3
        )
        assert [
            doc_id
            for path in part_files
            for doc_id in pq.read_table(path)["doc_id"].to_pylist()
        ] == shard_rows.doc_id.tolist()


def test_keep_order_preserves_stored_order_across_files_and_sections(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(ranking, "_SECTION_BITS", 4)
    # Later files are larger, and Spark reads the largest first.
    docs = spark.range(600, numPartitions=5).selectExpr(
        "id AS turn", "hash(id) AS doc_id", "repeat('x', id) AS text"
    )
    docs.write.parquet(str(tmp_path / "docs"))
    assigned = assign_shards(
        spark.read.parquet(str(tmp_path / "docs")),
        build_uniform_layout(3),
        keep_order=True,
    )

    for _, shard_rows in (
        assigned.toArrow().to_pandas().sort_values("turn").groupby("shard")
    ):
        assert shard_rows.slot.tolist() == list(range(len(shard_rows)))
    assert not any(
        node in executed_plan(assigned)
        for node in ("Python", "InArrow", "SinglePartition")
    )
    assert_rows_equal(
        assigned.drop("slot"), assign_shards(docs, build_uniform_layout(3)).drop("slot")
    )


def test_keep_order_handles_edge_case_rows_and_shuffles_without_stored_order(
    odd_docs, no_docs
):
    stored = store(
        odd_docs.withColumns({"_metadata": F.lit(1), "section": F.lit(2)}).coalesce(1),
        "odd",
    )
    assigned = assign_shards(stored, build_uniform_layout(1), keep_order=True).orderBy(
        "slot"
    )

    assert (
        assigned.drop("region", "rack", "shard", "slot").collect() == stored.collect()
    )
    assert_rows_equal(
        assign_shards(odd_docs, LAYOUT, keep_order=True),
        assign_shards(odd_docs, LAYOUT),
    )
    assert (
        assign_shards(stored.union(stored), LAYOUT, keep_order=True).count()
        == 2 * stored.count()
    )
    assert assign_shards(store(no_docs, "none"), LAYOUT, keep_order=True).isEmpty()


def test_preserves_edge_case_rows_and_assigns_equal_ids_to_same_shard(
    odd_docs, no_docs
):
    assigned = assign_shards(
        odd_docs.withColumn("shard", F.lit("old")), LAYOUT
    ).toArrow()
    rows = assigned.to_pandas()

    assert_rows_equal(assigned.select(odd_docs.columns), odd_docs)
    assert rows.groupby("doc_id", dropna=False).shard.nunique().max() == 1
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in rows.groupby("shard").slot
    )
    assert assign_shards(no_docs, LAYOUT).isEmpty()


@pytest.mark.parametrize(
    "layout", [[], LAYOUT * 2, [Shard(0, "a", "b", -1)], [Shard(0, "a", "b", 0)]]
)
def test_rejects_invalid_layout(no_docs, layout):
    with pytest.raises(ValueError):
        assign_shards(no_docs, layout)
