"""Derive observed stop arrival times, departure times and stop-to-stop travel times from pings.

Pings are too sparse to capture a vehicle at every stop. Each ping is therefore map-matched to a distance along its
line's route, and the time at which the vehicle passed a point is interpolated from the surrounding pings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetwake.functions.counting import bit_mask, quantile_columns, approx_quantiles
from fleetwake.functions.geo import (
    MPS_TO_KMH,
    encode_cell_id,
    chord_distance,
    grid_index,
    to_cartesian,
)
from fleetwake.functions.times import (
    MICROS_PER_SECOND,
    MINUTE,
    local_hour,
    seconds_between,
)
from fleetwake.operators.aggregate import (
    STATS_KEY,
    filter_plausible_pings,
    with_time_buckets,
)
from fleetwake.operators.joins import (
    join_lookup,
    join_aggregate,
    estimate_num_partitions,
)
from fleetwake.operators.movement import MAX_KMH, MAX_LEG_SECONDS, POSITION, driven_legs
from fleetwake.operators.timeline import slice_window, with_next, with_previous
from fleetwake.schemas import PING_KEY
from fleetwake.sources.scratch import materialize

_BRANCH = ("line_number", "branch")
_PATCH = ("row", "column")

# A square is a block of 8 x 8 patches (grid cells), so its bitmask fits in one long.
_SQUARE = ("square", "line_number")
_SQUARE_SIDE = 8

# Maximum distance from a waypoint, in patches (about 45 m in total), for a ping to count as on route.
REACH_PATCHES = 2

# Each waypoint is exploded to all surrounding patches, so keep the input per task small.
_WAYPOINTS_PER_TASK = 20_000

# Routes are binned into segments of this length, which serve as the join key between legs and the stops they pass.
_SEGMENT_LENGTH_M = 500


def _patch_of_position() -> dict[str, Column]:
    return {
        name: F.shiftright(grid_index(degrees, decimals=4), 1)
        for name, degrees in zip(_PATCH, POSITION)
    }


def _with_patch(positions: DataFrame) -> DataFrame:
    """Filter to plausible positions and add the ``row`` and ``column`` of their patch, a grid cell about 22 m tall."""
    return filter_plausible_pings(positions).withColumns(_patch_of_position())


def _route_patches(routes: DataFrame, radius_patches: int) -> DataFrame:
    """Return each line's patches within ``radius_patches`` of a waypoint, with the ``nearest`` waypoint for each."""
    position = F.col("place")
    row_offset = F.col("north")
    col_offset = F.col("east")
    branch_window = Window.partitionBy(*_BRANCH).orderBy("point_order")
    prev_point, next_point = (
        F.coalesce(name, position) for name in ("behind", "ahead")
    )
    chord_m = chord_distance(prev_point, next_point)
    heading = F.struct(
        *(
            F.try_divide(next_point[axis] - prev_point[axis], chord_m).alias(axis)
            for axis in "xyz"
        )
    )
    offsets = F.explode(F.lit(list(range(-radius_patches, radius_patches + 1))))
    candidate = F.struct(
        row_offset * row_offset + col_offset * col_offset,
        "branch",
        "distance_m",
        "loop_m",
        position,
        "heading",
    )
    return (
        _with_patch(
            routes.repartition(
                estimate_num_partitions(routes, _WAYPOINTS_PER_TASK), "line_number"
            )
        )
        .withColumn("place", to_cartesian())
        .withColumns(
            {
                "behind": F.lag(position).over(branch_window),
                "ahead": F.lead(position).over(branch_window),
            }
        )
        .withColumn("heading", heading)
        .withColumn("north", offsets)
        .withColumn("east", offsets)
        .groupBy(
            "line_number",
            (F.col("row") + row_offset).alias("row"),
            (F.col("column") + col_offset).alias("column"),
        )
        .agg(F.min(candidate).alias("nearest"))
    )


def match_to_routes(
    pings: DataFrame, routes: DataFrame, radius_patches: int = REACH_PATCHES
) -> DataFrame:
    """Return the pings within ``radius_patches`` of a waypoint on their line, with ``branch`` and ``along_m``.

    ``routes`` is the output of ``route_shapes``. The nearest waypoint is precomputed for each patch near a route, so
    matching a ping takes one lookup instead of a spatial search. On a circular branch, ``loop_m`` is the loop length.
    Unmatched pings are dropped; ``route_adherence`` counts them.
    """
    nearest = F.col("nearest")
    offset_m = sum(
        (F.col("point")[axis] - nearest["place"][axis]) * nearest["heading"][axis]
        for axis in "xyz"
    )
    # Force a sort-merge join: the planner estimates the size from the routes and would broadcast a far larger table.
    patches = (
        _route_patches(routes, radius_patches)
        .withColumnRenamed("line_number", "line")
        .hint("rebalance")
        .hint("merge")
    )
    # Compute each ping's patch in the join condition to avoid shuffling it alongside the position.
    patch_conditions = [
        index == F.col(name) for name, index in _patch_of_position().items()
    ]
    return (
        filter_plausible_pings(pings)
        .join(patches, [*patch_conditions, F.col("line_number") == F.col("line")])
        .withColumn("point", to_cartesian())
        .withColumn("along_m", nearest["distance_m"] + offset_m)
        .select(*PING_KEY, "line_number", "nearest.branch", "along_m", "nearest.loop_m")
    )


def _with_square(patches: DataFrame) -> DataFrame:
    """Add the ``square`` containing each patch and the patch's bit index within it as ``spot``."""
    row, column = (F.floor(F.col(name) / _SQUARE_SIDE) for name in _PATCH)
    row_offset, col_offset = (F.pmod(name, F.lit(_SQUARE_SIDE)) for name in _PATCH)
    return patches.withColumns(
        {
            "square": encode_cell_id(row, column),
            "spot": row_offset * _SQUARE_SIDE + col_offset,
        }
    )


def _route_squares(routes: DataFrame, radius_patches: int) -> DataFrame:
    """Build a ``spots`` bitmask per line and square, marking the patches within ``radius_patches`` of a waypoint."""
    patches = _with_patch(routes)
    offsets = F.explode(F.lit(list(range(-radius_patches, radius_patches + 1))))
    for name in _PATCH:
        patches = patches.withColumn("step", offsets).withColumn(
            name, F.col(name) + F.col("step")
        )
    return (
        _with_square(patches)
        .groupBy(*_SQUARE)
        .agg(F.bit_or(bit_mask(F.col("spot"))).alias("spots"))
    )


def route_adherence(
    pings: DataFrame, routes: DataFrame, radius_patches: int = REACH_PATCHES
) -> DataFrame:
    """Aggregate plausible pings and driven distance, total and off-route, per date, hour and line.

    ``off_route_pings`` counts the pings that ``match_to_routes`` drops, including those of parked vehicles. Only
    driving contributes to ``off_route_km`` and ``off_route_share`` (its fraction of ``driven_km``), so these reflect
    diversions rather than depots. Each leg is attributed to its end point. A line with no route is entirely off-route,
    and the share is null when no distance was driven.
    """
    columns = ("signal_timestamp", "line_number", *POSITION)
    ping_count = F.col("ping")
    km = F.col("km")
    ping_rows = pings.select(*columns, F.lit(1).alias("ping"), F.lit(0.0).alias("km"))
    leg_rows = driven_legs(pings).select(
        *columns, F.lit(0).alias("ping"), (F.col("metres") / 1_000).alias("km")
    )
    squares = materialize(_route_squares(routes, radius_patches), "route-squares")
    indexed = _with_square(_with_patch(ping_rows.unionByName(leg_rows)))
    joined = join_lookup(
        indexed, squares, _SQUARE, squares.count(), how="left", hashed=True
    )
    off_route = (F.zeroifnull("spots").bitwiseAND(bit_mask(F.col("spot"))) == 0).cast(
        "int"
    )
    return (
        with_time_buckets(joined)
        .groupBy(*STATS_KEY)
        .agg(
            F.sum(ping_count).alias("pings"),
            F.sum(ping_count * off_route).alias("off_route_pings"),
            F.sum(km).alias("driven_km"),
            F.sum(km * off_route).alias("off_route_km"),
        )
        .withColumn("off_route_share", F.try_divide("off_route_km", "driven_km"))
    )


def _stop_edges(routes: DataFrame, radius_m: float) -> DataFrame:
    """Collect the stop boundaries (``edges``) in each segment (``stretch``) of a branch.

    ``side`` is -1 before a stop and 1 after it. ``next_stop`` is the adjacent stop on that side, and ``open_m`` is the
    distance to its boundary. On a loop, stops are repeated for the previous and next lap to cover legs that cross the
    start of the loop.
    """
    branch_window = Window.partitionBy(*_BRANCH).orderBy("distance_m")
    side = F.col("side")
    stop_m = F.col("distance_m")
    stop = F.struct("stop_number", stop_m)
    adjacent_stop = F.when(side > 0, F.col("higher")).otherwise(F.col("lower"))
    lap_offsets = F.when(F.col("loop_m").isNull(), F.lit([0])).otherwise(
        F.lit([-1, 0, 1])
    )
    edge = F.struct(
        "stop_number",
        side,
        "edge_m",
        adjacent_stop["stop_number"].alias("next_stop"),
        (F.abs(adjacent_stop["distance_m"] - stop_m) - 2 * radius_m).alias("open_m"),
    )
    return (
        routes.filter("is_stop")
        .withColumn("stop_number", F.row_number().over(branch_window))
        .withColumn("lap", F.explode(lap_offsets))
        .withColumn("distance_m", stop_m + F.col("lap") * F.zeroifnull("loop_m"))
        .withColumns(
            {
                "lower": F.lag(stop).over(branch_window),
                "higher": F.lead(stop).over(branch_window),
            }
        )
        .withColumn("side", F.explode(F.lit([-1, 1])))
        .withColumn("edge_m", stop_m + side * radius_m)
        .groupBy(
            *_BRANCH, F.floor(F.col("edge_m") / _SEGMENT_LENGTH_M).alias("stretch")
        )
        .agg(F.collect_list(edge).alias("edges"))
    )


def _is_same_branch(other: Column) -> Column:
    same_line, same_branch = (F.col(name) == other[name] for name in _BRANCH)
    return same_line & same_branch


def _branch_legs(matched_pings: DataFrame) -> DataFrame:
    """Return the plausible legs along a branch, with their mean ``speed`` and an estimated ``cruise`` speed.

    The cruise speed is the highest mean speed among the leg and its two adjacent legs.
    """
    speed = F.col("speed")
    start_m = F.col("previous.along_m")
    end_m = F.col("along_m")
    loop_m = F.col("loop_m")
    # On a loop, assume the vehicle took the shorter direction, which may have started in a different lap.
    lap_offset_m = F.zeroifnull(F.round((end_m - start_m) / loop_m) * loop_m)
    return (
        with_previous(matched_pings, [*_BRANCH, "along_m"], MAX_LEG_SECONDS)
        .filter(_is_same_branch(F.col("previous")))
        .withColumns({"start_m": start_m + lap_offset_m, "end_m": end_m})
        .withColumn(
            "speed", F.try_divide(F.abs(F.col("end_m") - F.col("start_m")), "seconds")
        )
        .filter((speed > 0) & (speed * MPS_TO_KMH <= MAX_KMH))
        .withColumn(
            "cruise",
            F.greatest(
                speed,
                F.lag(speed).over(slice_window()),
                F.lead(speed).over(slice_window()),
            ),
        )
    )


def _seconds_since_edge() -> Column:
    """Estimate the seconds between a vehicle crossing a stop boundary and the end of its leg.

    A slow leg is attributed to dwell time at the stop, so travel between stops is assumed to be at cruise speed.
    If that part of the leg includes another stop, fall back to the mean speed.
    """
    before_m, after_m = (
        F.abs(F.col(endpoint) - F.col("edge_m")) for endpoint in ("start_m", "end_m")
    )
    is_departure = F.col("departs")
    open_m = F.col("open_m")
    cruise_speed = F.col("cruise")
    return (
        F.when(is_departure & (after_m < open_m), after_m / cruise_speed)
        .when(
            ~is_departure & (before_m < open_m),
            F.col("seconds") - before_m / cruise_speed,
        )
        .otherwise(after_m / F.col("speed"))
    )


def stop_events(
    pings: DataFrame, routes: DataFrame, radius_m: float = 30.0
) -> DataFrame:
    """Return each stop ``arrival`` and ``departure`` with its estimated ``event_time``.

    Stops are numbered from 1 within a branch, and ``outbound`` means travelling towards higher numbers. A vehicle is
    at a stop while within ``radius_m`` of it, so GPS jitter while it waits produces no events. Departures include the
    ``next_stop`` in the direction of travel, if any.
    """
    start_m = F.col("start_m")
    end_m = F.col("end_m")
    edge_m = F.col("edge_m")
    segments = F.sequence(
        F.floor(start_m / _SEGMENT_LENGTH_M), F.floor(end_m / _SEGMENT_LENGTH_M)
    )
    legs = _branch_legs(match_to_routes(pings, routes)).withColumn(
        "stretch", F.explode(segments)
    )
    micros_since_edge = F.floor(_seconds_since_edge() * MICROS_PER_SECOND)
    return (
        join_aggregate(legs, _stop_edges(routes, radius_m), *_BRANCH, "stretch")
        .select("*", F.inline("edges"))
        .filter((start_m < edge_m) != (end_m < edge_m))
        .withColumn("departs", (end_m > start_m) == (F.col("side") > 0))
        .select(
            "vehicle_id",
            F.timestamp_micros(
                F.unix_micros("signal_timestamp") - micros_since_edge
            ).alias("event_time"),
            *_BRANCH,
            "stop_number",
            F.when(F.col("departs"), "departure").otherwise("arrival").alias("event"),
            (end_m > start_m).alias("outbound"),
            F.when(F.col("departs"), F.col("next_stop")).alias("next_stop"),
        )
    )


def travel_times(events: DataFrame, max_seconds: int = 30 * MINUTE) -> DataFrame:
    """Aggregate travel times between consecutive stops by departure hour of day.

    The median is the time a timetable should allow; the higher percentiles and the ``max_seconds`` column indicate how
    unreliable the section is. Rides that turn back or have no observed arrival within the ``max_seconds`` limit have no
    travel time and are counted in ``unfinished_rides``.
    """
    timeline = events.withColumns(
        {
            "signal_timestamp": F.col("event_time"),
            "is_arrival": F.col("event") == "arrival",
        }
    )
    next_event = F.col("next")
    to_stop = F.col("next_stop")
    seconds = seconds_between("signal_timestamp", next_event["signal_timestamp"])
    reaches_next_stop = (
        next_event["is_arrival"]
        & (next_event["stop_number"] == to_stop)
        & (seconds <= max_seconds)
    )
    ride_seconds = F.when(reaches_next_stop & _is_same_branch(next_event), seconds)
    return (
        with_next(timeline, [*_BRANCH, "stop_number", "is_arrival"], max_seconds)
        .filter(to_stop.isNotNull())
        .withColumns({"from_stop": F.col("stop_number"), "to_stop": to_stop})
        .groupBy(
            *_BRANCH,
            "from_stop",
            "to_stop",
            local_hour("signal_timestamp").alias("hour_of_day"),
        )
        .agg(
            F.count(ride_seconds).alias("rides"),
            F.count_if(ride_seconds.isNull()).alias("unfinished_rides"),
            F.max(ride_seconds).alias("max_seconds"),
            approx_quantiles(ride_seconds).alias("quantiles"),
        )
        .select("*", *quantile_columns("quantiles", "seconds"))
        .drop("quantiles")
    )
