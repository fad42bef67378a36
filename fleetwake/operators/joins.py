"""Join helpers for nullable or skewed join keys."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwake.session import get_shuffle_partition_count

# Broadcast threshold for tables with narrow, fixed-width rows: about 100 MB at most.
BROADCAST_ROWS = 500_000


def join_null_safe(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``keys`` using null-safe equality. The key columns of ``other`` are dropped from the result."""
    key_aliases = {key: f"other_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return rows.join(other.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def semi_join(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows with a matching key in ``other``, using null-safe equality."""
    return join_null_safe(rows, other.select(*keys), keys, "left_semi")


def anti_join(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows with no matching key in ``other``, using null-safe equality."""
    return join_null_safe(rows, other.select(*keys), keys, "left_anti")


def join_aggregate(
    rows: DataFrame, aggregated: DataFrame, *keys: str, how: str = "inner"
) -> DataFrame:
    """Join a potentially skewed DataFrame to an aggregate with one row per key.

    AQE broadcasts the aggregate if it is small at runtime, and otherwise splits skewed partitions. Skew join
    handling does not apply to a join that reuses the aggregate's shuffle, so the aggregate is rebalanced first.
    """
    return rows.join(aggregated.hint("rebalance"), list(keys), how)


def can_broadcast(row_count: int) -> bool:
    """Return whether a narrow table with ``row_count`` rows is small enough to broadcast."""
    return row_count <= BROADCAST_ROWS


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    lookup_row_count: int,
    how: str = "inner",
    hashed: bool = False,
) -> DataFrame:
    """Join a large, potentially skewed DataFrame to a narrow lookup table with ``lookup_row_count`` rows.

    A small lookup is broadcast to avoid shuffling ``rows``. For a large lookup, skewed partitions are split,
    and ``hashed`` requests a shuffle hash join instead of a sort-merge join.
    """
    if can_broadcast(lookup_row_count):
        return rows.join(F.broadcast(lookup), list(keys), how)
    return join_aggregate(
        rows, lookup.hint("shuffle_hash") if hashed else lookup, *keys, how=how
    )


def repartition_by_keys(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition by key to preserve parallelism for work that is expensive relative to its input size.

    AQE coalesces partitions by input size and would otherwise process a small input in a single task.
    """
    return rows.repartition(get_shuffle_partition_count(rows.sparkSession), *keys)


def estimate_num_partitions(rows: DataFrame, rows_per_partition: int) -> int:
    """Count the rows and return the partitions needed for ``rows_per_partition``, at least the shuffle partition count."""
    return max(
        get_shuffle_partition_count(rows.sparkSession),
        math.ceil(rows.count() / rows_per_partition),
    )


def join_many_to_many(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner-join two DataFrames when the output may be much larger than the inputs."""
    return (
        repartition_by_keys(left, *keys)
        .hint("merge")
        .join(repartition_by_keys(right, *keys), list(keys))
    )
