"""Aggregate expressions for distinct counts and quantiles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PERCENTILES = (50, 90, 99)

# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000

# 4,096 registers: a sketch takes at most about 2 KB and has a relative error of about 1.6%.
_SKETCH_LOG_REGISTERS = 12


def distinct_count(
    column: Column | str, exact: bool = False, rsd: float = 0.05
) -> Column:
    """Count distinct non-null values. Unless ``exact``, the count is approximate with standard error ``rsd``."""
    return F.count_distinct(column) if exact else F.approx_count_distinct(column, rsd)


def distinct_count_sketch(column: Column) -> Column:
    """Build a mergeable HyperLogLog sketch of the distinct non-null values.

    Values are hashed first because Spark's sketch would skip an empty string.
    """
    return F.hll_sketch_agg(
        F.when(column.isNotNull(), F.xxhash64(column)), _SKETCH_LOG_REGISTERS
    )


def approx_quantiles(column: Column | str) -> Column:
    """Return an array of approximate ``PERCENTILES``, computed with map-side partial aggregation."""
    return F.percentile_approx(
        column, [percentile / 100 for percentile in PERCENTILES], _QUANTILE_ACCURACY
    )


def quantile_columns(array_col: str, unit: str) -> list[Column]:
    """Unpack an ``approx_quantiles`` array into columns ``p50_<unit>``, ``p90_<unit>`` and ``p99_<unit>``."""
    return [
        F.col(array_col)[i].alias(f"p{percentile}_{unit}")
        for i, percentile in enumerate(PERCENTILES)
    ]


def bit_mask(position: Column) -> Column:
    """Return a long with one bit set. Aggregating with ``bit_or`` gives an exact bitset of up to 64 members."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), position.cast("int"))
