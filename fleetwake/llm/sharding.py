"""Sharding by weighted rendezvous hashing over a tree of regions, racks and shards.

Each document is routed from the root to a leaf. At each level, every child scores ``ln(u) / weight``, where ``u`` is a
hash of the child's name and the document id, and the highest score is selected. This picks children in proportion to
their weights, where a subtree's weight is the sum of its shard weights (Weil, Brandt, Miller and Maltzahn, 2006;
Schindelhauer and Schomaker, 2005).

A child's score is independent of its siblings. When the tree changes, a document therefore moves only into a subtree
that gained weight or out of one that lost weight, and never between two subtrees whose weights are unchanged.
"""

from __future__ import annotations

import json
import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwake.llm.common.columns import bind_once, uniform
from fleetwake.llm.common.ranking import (
    file_row_position,
    with_rank,
    with_shuffled_rank,
)

_SHARDS_SCHEMA = "array<struct<name: string, weight: double>>"
_RACKS_SCHEMA = (
    f"array<struct<name: string, weight: double, children: {_SHARDS_SCHEMA}>>"
)
_REGIONS_SCHEMA = (
    f"array<struct<name: string, weight: double, children: {_RACKS_SCHEMA}>>"
)


@dataclass(frozen=True)
class Shard:
    """A leaf of the layout tree. Rack names need only be unique within a region. A weight of 0 drains the shard."""

    number: int
    region: str
    rack: str
    weight: float = 1.0


def build_uniform_layout(
    n_shards: int, shards_per_rack: int = 2, racks_per_region: int = 2
) -> list[Shard]:
    """Build a layout of equally weighted shards numbered from 0, filling racks and regions in order."""
    return [
        Shard(
            number,
            f"region-{number // (shards_per_rack * racks_per_region)}",
            f"rack-{number // shards_per_rack}",
        )
        for number in range(n_shards)
    ]


def with_new_region(
    layout: Sequence[Shard], region: str, weight: float = 1.0
) -> list[Shard]:
    """Return the layout with one extra shard in a new region, so that documents move only to that shard.

    Adding a shard to an existing rack would increase its region's weight and also move documents to other shards there.
    """
    if any(shard.region == region for shard in layout):
        raise ValueError(f"The region {region} exists already")
    return [
        *layout,
        Shard(max(shard.number for shard in layout) + 1, region, "rack-0", weight),
    ]


def _layout_to_literal(layout: Sequence[Shard]) -> Column:
    """Validate the layout and convert it to a nested literal column of regions, racks and shards."""
    if len({shard.number for shard in layout}) < len(layout):
        raise ValueError("Shard numbers must be unique")
    if not all(0 <= shard.weight < math.inf for shard in layout) or not any(
        shard.weight for shard in layout
    ):
        raise ValueError(
            "Shard weights must be finite and not negative, and at least one must be positive"
        )

    def build_node(name: str, children: list[dict]) -> dict:
        return {
            "name": name,
            "weight": math.fsum(child["weight"] for child in children),
            "children": children,
        }

    regions = defaultdict(lambda: defaultdict(list))
    for shard in layout:
        if shard.weight:
            regions[shard.region][shard.rack].append(
                {"name": str(shard.number), "weight": shard.weight}
            )
    tree = [
        build_node(region, [build_node(*rack) for rack in racks.items()])
        for region, racks in regions.items()
    ]
    return F.from_json(F.lit(json.dumps(tree)), _REGIONS_SCHEMA)


def select_shard(key: Column, layout: Sequence[Shard], seed: int = 0) -> Column:
    """Return a struct of the key's ``region``, ``rack`` and ``shard``. Only children along its path are scored."""

    def select_child(children: Column, *path: Column) -> Column:
        def score_child(child: Column, position: Column) -> Column:
            score = (
                F.log(uniform(F.lit(seed), *path, child["name"], key)) / child["weight"]
            )
            return F.struct(
                score.alias("draw"), child["name"], position.alias("position")
            )

        return children[F.array_max(F.transform(children, score_child))["position"]]

    def select_in_region(region: Column) -> Column:
        def select_in_rack(rack: Column) -> Column:
            shard = select_child(rack["children"], region["name"], rack["name"])[
                "name"
            ].cast("int")
            return F.struct(
                region["name"].alias("region"),
                rack["name"].alias("rack"),
                shard.alias("shard"),
            )

        return bind_once(
            select_child(region["children"], region["name"]), select_in_rack
        )

    return bind_once(select_child(_layout_to_literal(layout)), select_in_region)


def assign_shards(
    docs: DataFrame, layout: Sequence[Shard], seed: int = 0, keep_order: bool = False
) -> DataFrame:
    """Add each document's ``region``, ``rack`` and ``shard``, and its ``slot`` (position within the shard).

    The shard depends only on ``doc_id``, the layout and the seed, so texts, sources and duplicate content cannot cause
    skew. Slots are contiguous from 0 in pseudorandom order. Rows with the same id, including null, share a shard and
    get adjacent slots. Existing columns with these four names are replaced. Empty input returns an empty DataFrame.

    With ``keep_order``, documents read from Parquet get slots in their stored order, for example that of a mixture.
    Other inputs have no defined order and fall back to pseudorandom order.
    """
    position = file_row_position(docs) if keep_order else None
    unassigned = docs.drop("region", "rack", "shard", "slot")
    rows = unassigned.select(
        F.struct("*").alias("row"), F.lit(position).alias("position")
    )
    assigned = rows.select(
        "*",
        F.inline(F.array(select_shard(F.col("row.doc_id").cast("long"), layout, seed))),
    )
    if position is None:
        ranked = with_shuffled_rank(assigned, "shard", "row.doc_id", seed)
    else:
        ranked = with_rank(
            assigned, "shard", F.col("position.section"), "position.index"
        )
    return ranked.select(
        "row.*", "region", "rack", "shard", F.col("rank").alias("slot")
    )


def write_shards(assigned: DataFrame, path: str, docs_per_file: int = 100_000) -> None:
    """Write the output of ``assign_shards`` to a new folder, with one Parquet file per ``shard=S/part=P/`` partition.

    Reading a shard's parts in ascending order yields its documents in slot order. Each shard is written by multiple
    tasks. An existing ``part`` column is replaced.
    """
    parts = assigned.withColumn("part", F.floor(F.col("slot") / docs_per_file))
    ordered = parts.repartition("shard", "part").sortWithinPartitions(
        "shard", "part", "slot"
    )
    ordered.write.partitionBy("shard", "part").parquet(path)
