"""Exact medians of groups that are too large to sort or count in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_BIN_BITS = 16


def exact_median(histogram: DataFrame, key: str, value: str, count: str) -> DataFrame:
    """Compute the ``median`` per non-null key from a histogram with one row per key and integer value.

    Spark's built-in exact median collects a group's distinct values in one task. Here that task only receives the
    totals of bins of 65,536 values. These identify the bins holding the middle ranks, and only those are sorted.
    """
    binned = histogram.select(
        key, value, count, F.shiftright(value, _BIN_BITS).alias("bin")
    )
    key_window = Window.partitionBy(key)
    bin_size = F.col("size")
    rank_offset = F.col("before")
    total = F.sum("size").over(key_window)
    low_rank = F.col("low_rank")
    high_rank = F.col("high_rank")
    median_bins = (
        binned.groupBy(key, "bin")
        .agg(F.sum(count).alias("size"))
        .withColumns(
            {
                "before": F.sum(bin_size).over(key_window.orderBy("bin")) - bin_size,
                "low_rank": F.shiftright(total + 1, 1),
                "high_rank": F.shiftright(total, 1) + 1,
            }
        )
        .filter((rank_offset < high_rank) & (rank_offset + bin_size >= low_rank))
    )
    cumulative_count = rank_offset + F.sum(count).over(
        Window.partitionBy(key, "bin").orderBy(value)
    )
    lower, upper = (
        F.min(F.when(F.col("reached") >= rank, F.col(value)))
        for rank in (low_rank, high_rank)
    )
    return (
        binned.join(median_bins, [key, "bin"])
        .withColumn("reached", cumulative_count)
        .groupBy(key)
        .agg((lower / 2 + upper / 2).alias("median"))
    )
