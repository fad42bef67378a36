"""The live heatmap, updated incrementally by merging each micro-batch of pings into its stored table.

The table stores a HyperLogLog (HLL) sketch of each cell-hour's lines alongside its counts. Nothing else is needed from
earlier pings, so there is no streaming state that grows with cells and dates, and arbitrarily late pings still count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwake.functions.counting import distinct_count_sketch
from fleetwake.operators.aggregate import HEATMAP_KEY, with_grid_cell, with_time_buckets

CELL_HOUR_KEY = (*HEATMAP_KEY, "date")


def sketched_heatmap(pings: DataFrame) -> DataFrame:
    """Return the exact ping count, approximate distinct line count and HLL ``line_sketch`` per date, grid cell and hour."""
    return (
        with_grid_cell(with_time_buckets(pings))
        .groupBy(*CELL_HOUR_KEY)
        .agg(
            F.count("*").alias("traffic_density"),
            distinct_count_sketch(F.col("line_number")).alias("line_sketch"),
        )
        .withColumn("distinct_lines_count", F.hll_sketch_estimate("line_sketch"))
    )


def add_heatmaps(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Merge two ``sketched_heatmap`` results. Sketches are deserialized only for cell-hours present in both."""
    merged_sketch = F.hll_union("stored.line_sketch", "new.line_sketch")
    merge_exprs = {
        "traffic_density": F.col("stored.traffic_density")
        + F.col("new.traffic_density"),
        "distinct_lines_count": F.hll_sketch_estimate(merged_sketch),
        "line_sketch": merged_sketch,
    }
    measures = (
        F.coalesce(expr, f"stored.{name}", f"new.{name}").alias(name)
        for name, expr in merge_exprs.items()
    )
    return (
        stored.alias("stored")
        .join(new.alias("new"), list(CELL_HOUR_KEY), "full")
        .select(*CELL_HOUR_KEY, *measures)
    )
