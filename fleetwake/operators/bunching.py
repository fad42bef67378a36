"""Vehicle bunching metrics per line, using a tile-based neighbour search."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetwake.functions.geo import chord_distance, arc_to_chord, to_cartesian
from fleetwake.functions.times import (
    MINUTE,
    period_index,
    period_start,
    seconds_between,
)
from fleetwake.operators.aggregate import (
    STATS_KEY,
    filter_plausible_pings,
    with_time_buckets,
)
from fleetwake.operators.cubes import MIN_SIDE_M, cube_of, with_cubes_near

# Positions are partitioned by line and a time span of this many minutes, which also caps each vehicle's rows per span.
_SPAN_MINUTES = 5
_LINE_MINUTE = ("line_number", "span", "minute")

# A tile is a cube _TILE_DISTANCES search radii wide, so most positions are too far from a border to need replicating.
_TILE = (*_LINE_MINUTE, "cube")
_TILE_DISTANCES = 16


def _latest_positions_per_minute(pings: DataFrame) -> DataFrame:
    """Return the line and position of each vehicle's latest ping per ``minute`` (minutes since the epoch)."""
    # A minute index and a seconds offset compress much better in a shuffle than two timestamps.
    minute = period_index("signal_timestamp", MINUTE).alias("minute")
    second = seconds_between(
        period_start("signal_timestamp", MINUTE), "signal_timestamp"
    ).alias("second")
    latest_first = map(F.desc, ("second", "line_number", "latitude", "longitude"))
    return (
        filter_plausible_pings(pings)
        .dropna(subset=["vehicle_id", "line_number"])
        .select("line_number", "vehicle_id", minute, second, "latitude", "longitude")
        .withColumn(
            "recency",
            F.row_number().over(
                Window.partitionBy("vehicle_id", "minute").orderBy(*latest_first)
            ),
        )
        .filter(F.col("recency") == 1)
        .select("line_number", "minute", "latitude", "longitude")
    )


def vehicle_bunching(pings: DataFrame, within_m: float = 200.0) -> DataFrame:
    """Compute the share of positions within ``within_m`` of another vehicle on the line, per date, hour and line.

    To avoid pairwise comparisons in dense clusters, vehicles that share a cube whose diagonal is the search radius
    count as bunched immediately. Only a vehicle alone in its cube searches its tile, which includes positions just
    beyond the border. The number of such vehicles per tile is bounded, so comparisons scale linearly with the input.

    Each position is shuffled to its line's partition once, and only then replicated to the tiles that need it.
    """
    if within_m < 2 * MIN_SIDE_M:
        raise ValueError(
            f"within_m must be at least {math.ceil(2 * MIN_SIDE_M)} metres"
        )
    max_chord = arc_to_chord(F.lit(float(within_m)))
    cube_side = max_chord * 0.999 / math.sqrt(3)
    tile_side = _TILE_DISTANCES * within_m
    minute = F.col("minute")
    point = F.col("point")
    is_in_tile = F.col("is_own")
    is_singleton = F.col("is_alone")

    def has_neighbour(origin: Column) -> Column:
        return F.exists(
            "points",
            lambda other: (chord_distance(origin, other) <= max_chord)
            & (other != origin),
        )

    # Replication makes tasks costlier than their input size suggests, so AQE must not coalesce these partitions.
    num_partitions = int(pings.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    span = F.floor(minute / _SPAN_MINUTES)
    positions = (
        _latest_positions_per_minute(pings)
        .repartition(num_partitions, "line_number", span)
        .withColumns({"span": span, "point": to_cartesian()})
        .withColumn(
            "is_alone",
            F.count("*").over(
                Window.partitionBy(*_LINE_MINUTE, cube_of(point, cube_side))
            )
            == 1,
        )
    )
    tiles = (
        with_cubes_near(positions, point, within_m, tile_side)
        .withColumn("is_own", F.col("cube") == cube_of(point, tile_side))
        .groupBy(*_TILE)
        .agg(
            F.count_if(is_in_tile).alias("sightings"),
            F.collect_list(F.when(is_in_tile & is_singleton, point)).alias("alone"),
            F.collect_set(point).alias("points"),
        )
        .filter(F.col("sightings") > 0)
    )
    isolated_count = F.size(F.filter("alone", lambda origin: ~has_neighbour(origin)))
    tile_counts = tiles.withColumn("bunched", F.col("sightings") - isolated_count)
    return (
        with_time_buckets(
            tile_counts.withColumn(
                "signal_timestamp", F.timestamp_seconds(minute * MINUTE)
            )
        )
        .groupBy(*STATS_KEY)
        .agg(
            F.sum("sightings").alias("sightings"),
            F.sum("bunched").alias("bunched_sightings"),
            (F.sum("bunched") / F.sum("sightings")).alias("bunched_share"),
        )
    )
