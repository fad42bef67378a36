"""Density heatmap views: time-lapse frames, zoom levels, hotspots, smoothing and density quantiles."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetwake.functions.counting import quantile_columns, approx_quantiles
from fleetwake.functions.geo import grid_degrees, snap_to_grid
from fleetwake.operators.aggregate import (
    CELL,
    HEATMAP_KEY,
    HOUR_KEY,
    density_measures,
    grid_hour_density,
    filter_plausible_pings,
    with_cell_index,
    with_time_buckets,
)

# A cell with at least this many pings in one hour indicates parked vehicles rather than traffic.
DEPOT_DENSITY = 50


def density_frames(pings: DataFrame, hours: Collection[int] = range(24)) -> DataFrame:
    """Compute the exact heatmap of one day's plausible pings for the given time-lapse hours."""
    heatmap = grid_hour_density(filter_plausible_pings(pings), exact=True)
    return heatmap.filter(F.col("hour_of_day").isin(*hours))


def zoom_levels(pings: DataFrame, levels: Sequence[int] = (1, 2, 3, 4)) -> DataFrame:
    """Compute the exact heatmap of plausible pings at several grid precisions (``decimals``) in a single scan.

    Each level rounds the original coordinates, because double rounding would put some pings in the wrong cell.
    """
    cells = (
        F.struct(
            F.lit(decimals).alias("decimals"),
            snap_to_grid("latitude", decimals).alias("grid_lat"),
            snap_to_grid("longitude", decimals).alias("grid_lon"),
        )
        for decimals in sorted(set(levels))
    )
    return (
        with_time_buckets(filter_plausible_pings(pings))
        .select("hour_of_day", "line_number", F.inline(F.array(*cells)))
        .groupBy("decimals", *HEATMAP_KEY)
        .agg(*density_measures(exact=True))
    )


def hourly_hotspots(dated_heatmap: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` cells by line count per date and hour, breaking ties by ping count, then coordinates.

    Spark applies the rank limit before the shuffle, so each map task emits only its top ``k`` cells per hour.
    """
    rank_window = Window.partitionBy(*HOUR_KEY).orderBy(
        F.desc("distinct_lines_count"), F.desc("traffic_density"), *CELL
    )
    return (
        dated_heatmap.withColumn("cell_rank", F.row_number().over(rank_window))
        .filter(F.col("cell_rank") <= k)
        .select(
            *HOUR_KEY, "cell_rank", *CELL, "distinct_lines_count", "traffic_density"
        )
    )


def smoothed_density(pings: DataFrame, radius: int = 1) -> DataFrame:
    """Compute each cell's hourly ping count and the mean over the square neighbourhood within ``radius`` cells.

    Each count is exploded across its neighbourhood, so nearby empty cells appear in the output without a join.
    """
    counts = (
        with_time_buckets(with_cell_index(pings))
        .groupBy("row", "column", "hour_of_day")
        .count()
    )
    offsets = F.explode(F.lit(list(range(-radius, radius + 1))))
    row_offset = F.col("north")
    column_offset = F.col("east")
    return (
        counts.withColumn("north", offsets)
        .withColumn("east", offsets)
        .groupBy(
            grid_degrees(F.col("row") + row_offset).alias("grid_lat"),
            grid_degrees(F.col("column") + column_offset).alias("grid_lon"),
            "hour_of_day",
        )
        .agg(
            F.sum(
                F.when(
                    (row_offset == 0) & (column_offset == 0), F.col("count")
                ).otherwise(0)
            ).alias("traffic_density"),
            (F.sum("count") / (2 * radius + 1) ** 2).alias("smoothed_density"),
        )
    )


def density_quantiles(
    cell_hours: DataFrame, density_threshold: int = DEPOT_DENSITY
) -> DataFrame:
    """Compute ``traffic_density`` quantiles per hour of day, and count cell-hours at or above the depot threshold."""
    density = F.col("traffic_density")
    density_stats = cell_hours.groupBy("hour_of_day").agg(
        F.count("*").alias("cell_hours"),
        F.count_if(density >= density_threshold).alias("crowded_cell_hours"),
        F.max(density).alias("max_density"),
        approx_quantiles(density).alias("quantiles"),
    )
    return density_stats.select("*", *quantile_columns("quantiles", "density")).drop(
        "quantiles"
    )
