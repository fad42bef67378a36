"""Partition buckets into bounded-size tiles for pairwise comparison.

An oversized bucket is split into blocks. Each pair of blocks forms a *tile*, which is processed by a single task.
Every pair of rows in a bucket is compared in exactly one tile. A bucket that fits in one block has a single tile.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwake.llm.common.execution import Batches, store
from fleetwake.llm.kernels.batches import run_bounds, rebatch_by_group
from fleetwake.operators.joins import repartition_by_keys

_TILE_KEY = ("bucket", "low_block", "high_block")


def partition_into_tiles(df: DataFrame, id_col: str, block_rows: int) -> DataFrame:
    """Split each ``bucket`` into blocks of about ``block_rows`` rows, then repartition and sort by tile.

    ``id_col`` must be unique within a bucket. ``df`` is scanned twice.
    """
    if block_rows < 1:
        raise ValueError("A block needs room for at least one row")
    block_counts = df.groupBy("bucket").agg(
        F.ceil(F.count("*") / block_rows).cast("int").alias("blocks")
    )
    # Materialize the few oversized buckets so the planner has size statistics and can avoid shuffling the input.
    oversized_buckets = store(block_counts.filter(F.col("blocks") > 1), "crowded")

    num_blocks = F.coalesce("blocks", F.lit(1))
    paired = df.join(oversized_buckets, "bucket", "left").select(
        *df.columns,
        F.pmod(F.xxhash64(id_col), num_blocks).cast("int").alias("block"),
        F.explode(F.sequence(F.lit(0), num_blocks - 1)).alias("partner"),
    )
    tiled = paired.withColumns(
        {
            "low_block": F.least("block", "partner"),
            "high_block": F.greatest("block", "partner"),
        }
    )
    return repartition_by_keys(tiled.drop("partner"), *_TILE_KEY).sortWithinPartitions(
        *_TILE_KEY, "block"
    )


@dataclass(frozen=True)
class TileBatch:
    """A batch of complete tiles, where tile ``t`` spans rows ``[bounds[t], bounds[t + 1])``.

    Row ``i`` must be compared with rows ``[first_partner[i], end_partner[i])``.
    """

    rows: pa.RecordBatch
    bounds: np.ndarray
    first_partner: np.ndarray
    end_partner: np.ndarray


def iter_tile_batches(batches: Batches) -> Iterator[TileBatch]:
    """Rebatch one partition of ``partition_into_tiles`` output so that no tile is split across batches."""
    for batch in rebatch_by_group(batches, _TILE_KEY):
        bucket, low_block, high_block, block = (
            batch[name].to_numpy() for name in (*_TILE_KEY, "block")
        )
        bounds = run_bounds(bucket, low_block, high_block)
        block_bounds = run_bounds(bucket, low_block, high_block, block)
        block_end = np.repeat(block_bounds[1:], np.diff(block_bounds))
        first_partner = np.where(
            low_block == high_block, np.arange(len(batch)) + 1, block_end
        )
        yield TileBatch(
            batch, bounds, first_partner, np.repeat(bounds[1:], np.diff(bounds))
        )
