"""Vehicle movement metrics: runs, parking, speeds, flows and positions over time."""

from __future__ import annotations

import math
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetwake.functions.geo import MPS_TO_KMH, distance_m
from fleetwake.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    local_date,
    period_index,
    seconds_between,
    hour_start_timestamp,
)
from fleetwake.operators.aggregate import (
    CELL,
    HEATMAP_KEY,
    HOUR_KEY,
    STATS_KEY,
    filter_by_date_range,
    filter_by_day,
    filter_plausible_pings,
    with_grid_cell,
    with_time_buckets,
)
from fleetwake.operators.timeline import (
    slice_window,
    slice_with_previous,
    sessionize,
    with_previous,
)

# The path between two pings cannot be inferred across a longer gap.
MAX_LEG_SECONDS = 300

# A longer gap between pings means the vehicle has left service or lost its connection.
MAX_SILENCE_SECONDS = 600

MAX_KMH = 120.0
STANDING_METRES_PER_SECOND = 0.5

# A shorter step between two pings may be GPS jitter from a parked vehicle.
MIN_DRIVEN_M = 30.0

# A vehicle that stays this long within a bounding box of this diagonal is parked rather than delayed in traffic.
PARKED_SECONDS = 600
PARKED_DIAGONAL_M = 75.0

POSITION = ("latitude", "longitude")


def metres_from_previous() -> Column:
    """Return the distance in metres between a ping's ``previous`` and current positions."""
    return distance_m("previous.latitude", "previous.longitude", *POSITION)


def _is_drivable(max_kmh: float) -> Column:
    return F.col("metres") * MPS_TO_KMH <= max_kmh * F.col("seconds")


def _filter_day_with_lookback(
    pings: DataFrame, day: date, lookback_seconds: int
) -> DataFrame:
    """Filter pings to one UTC day plus the preceding ``lookback_seconds``."""
    earliest = F.timestamp_seconds(
        F.unix_seconds(hour_start_timestamp(F.lit(day))) - lookback_seconds
    )
    pings_in_range = filter_by_date_range(
        pings, day - timedelta(days=math.ceil(lookback_seconds / DAY)), day
    )
    return pings_in_range.filter(F.col("signal_timestamp") >= earliest)


def vehicle_runs(pings: DataFrame, max_gap: int = MAX_SILENCE_SECONDS) -> DataFrame:
    """Sessionize each vehicle's pings into runs on one non-null line, with ping and distinct brigade counts."""
    pings_with_line = pings.filter(F.col("line_number").isNotNull())
    runs = sessionize(pings_with_line, ["line_number"], max_gap, distinct="brigade")
    return runs.withColumnsRenamed(
        {"started": "run_start", "ended": "run_end", "distinct_values": "brigades"}
    )


def parked_episodes(
    pings: DataFrame,
    min_seconds: int = PARKED_SECONDS,
    max_gap: int = MAX_SILENCE_SECONDS,
) -> DataFrame:
    """Return the sessions of at least ``min_seconds`` in which a vehicle kept reporting from one grid cell."""
    episodes = sessionize(
        with_grid_cell(filter_plausible_pings(pings)), CELL, max_gap, min_seconds
    )
    return episodes.withColumnsRenamed(
        {"started": "parked_from", "ended": "parked_until"}
    )


def _same_line_legs(steps: DataFrame, max_kmh: float) -> DataFrame:
    same_line_steps = steps.filter(
        F.col("line_number") == F.col("previous.line_number")
    )
    return same_line_steps.withColumn("metres", metres_from_previous()).filter(
        _is_drivable(max_kmh)
    )


def line_legs(
    pings: DataFrame, max_gap: int = MAX_LEG_SECONDS, max_kmh: float = MAX_KMH
) -> DataFrame:
    """Return the pings that are reachable from the vehicle's previous ping and share its non-null line.

    Each row has that ping's position as ``previous``, and the ``seconds`` and ``metres`` between the two.
    """
    return _same_line_legs(
        with_previous(
            filter_plausible_pings(pings), ["line_number", *POSITION], max_gap
        ),
        max_kmh,
    )


def driven_legs(pings: DataFrame) -> DataFrame:
    """Return the ``line_legs`` that are long enough to rule out GPS jitter."""
    return line_legs(pings).filter(F.col("metres") >= MIN_DRIVEN_M)


def service_legs(pings: DataFrame) -> DataFrame:
    """Return the ``line_legs`` that do not end in a parked episode. Slow traffic and short stops are kept.

    An episode is any window of ``PARKED_SECONDS`` whose pings span at least 80% of it and fit a small bounding box.
    Unlike a grid cell, the box has no fixed boundary across which GPS jitter could look like movement.
    """
    epoch_seconds = F.unix_seconds("signal_timestamp")
    time_window = slice_window().orderBy(epoch_seconds)
    lookback = time_window.rangeBetween(-PARKED_SECONDS, 0)
    lookahead = time_window.rangeBetween(0, PARKED_SECONDS)
    bbox = (
        agg_fn(name).over(lookback) for agg_fn in (F.min, F.max) for name in POSITION
    )
    span_seconds = epoch_seconds - F.min(epoch_seconds).over(lookback)
    is_stationary = (span_seconds >= 0.8 * PARKED_SECONDS) & (
        distance_m(*bbox) <= PARKED_DIAGONAL_M
    )
    steps = slice_with_previous(
        filter_plausible_pings(pings),
        ["line_number", *POSITION],
        MAX_LEG_SECONDS,
        margin=PARKED_SECONDS,
    )
    flagged = steps.withColumn("has_stood", is_stationary).withColumn(
        "parked", F.bool_or("has_stood").over(lookahead)
    )
    return _same_line_legs(
        flagged.filter(~F.col("borrowed") & ~F.col("parked")), MAX_KMH
    )


def line_hour_speed(
    pings: DataFrame, max_gap: int = MAX_LEG_SECONDS, max_kmh: float = MAX_KMH
) -> DataFrame:
    """Aggregate distance, duration and mean speed per date, hour and line. Legs are attributed to their end hour."""
    kilometres = F.sum("metres") / 1000
    seconds = F.sum("seconds")
    return (
        with_time_buckets(line_legs(pings, max_gap, max_kmh))
        .groupBy(*STATS_KEY)
        .agg(
            F.count("*").alias("legs"),
            kilometres.alias("distance_km"),
            seconds.alias("duration_seconds"),
            F.try_divide(kilometres, seconds / HOUR).alias("speed_kmh"),
        )
    )


def daily_usage(
    pings: DataFrame,
    min_moving_mps: float = STANDING_METRES_PER_SECOND,
    max_gap: int = MAX_LEG_SECONDS,
    max_kmh: float = MAX_KMH,
) -> DataFrame:
    """Summarise each vehicle's day: first and last signal, line count, distance, and moving and standing time.

    Legs are attributed to their end date, regardless of line. Standing legs add no distance, so GPS jitter does not
    inflate a parked vehicle's mileage. Reporting gaps and legs over ``max_kmh`` count as neither moving nor standing.
    """
    metres = F.col("metres")
    seconds = F.col("seconds")
    is_moving = F.col("moving")
    return (
        with_time_buckets(
            with_previous(filter_plausible_pings(pings), POSITION, max_gap)
        )
        .withColumn("metres", metres_from_previous())
        .withColumn(
            "moving", F.when(_is_drivable(max_kmh), metres >= min_moving_mps * seconds)
        )
        .groupBy("date", "vehicle_id")
        .agg(
            F.min("signal_timestamp").alias("first_signal"),
            F.max("signal_timestamp").alias("last_signal"),
            F.count("*").alias("pings"),
            F.count_distinct("line_number").alias("lines"),
            F.zeroifnull(F.sum(F.when(is_moving, metres)) / 1000).alias("distance_km"),
            F.zeroifnull(F.sum(F.when(is_moving, seconds))).alias("moving_seconds"),
            F.zeroifnull(F.sum(F.when(~is_moving, seconds))).alias("standing_seconds"),
        )
    )


def congestion(pings: DataFrame, decimals: int = 2, min_legs: int = 10) -> DataFrame:
    """Compare the speed per coarse cell and hour of day with the cell's free-flow speed, that of its fastest hour.

    All time in service counts, including slow and stopped traffic; only parked vehicles are excluded. ``delay_share``
    is the fraction of that time that free-flow speed would have saved. Only hours with at least ``min_legs`` legs can
    set ``free_flow_kmh``, which is null for cells without one. Legs are attributed to their end cell.
    """
    speed = F.col("speed_kmh")
    free_flow = F.col("free_flow_kmh")
    return (
        with_grid_cell(with_time_buckets(service_legs(pings)), decimals)
        .groupBy(*HEATMAP_KEY)
        .agg(
            F.count("*").alias("legs"),
            (F.sum("metres") / F.sum("seconds") * MPS_TO_KMH).alias("speed_kmh"),
        )
        .withColumn(
            "free_flow_kmh",
            F.max(F.when(F.col("legs") >= min_legs, speed)).over(
                Window.partitionBy(*CELL)
            ),
        )
        .withColumn(
            "delay_share", 1 - F.try_divide(F.least(speed, free_flow), free_flow)
        )
    )


def moving_density(
    pings: DataFrame,
    day: date,
    min_moving_mps: float = STANDING_METRES_PER_SECOND,
    max_gap: int = MAX_LEG_SECONDS,
) -> DataFrame:
    """Count one day's pings per cell and hour, classified by the speed since the vehicle's previous ping.

    A ping with no recent predecessor counts as unknown. The day's first pings look back across midnight.
    """
    steps = with_previous(
        filter_plausible_pings(_filter_day_with_lookback(pings, day, max_gap)),
        POSITION,
        max_gap,
    )
    is_standing = F.col("standing")
    return (
        with_grid_cell(with_time_buckets(filter_by_day(steps, day)))
        .withColumn(
            "standing", metres_from_previous() < min_moving_mps * F.col("seconds")
        )
        .groupBy(*HEATMAP_KEY)
        .agg(
            F.count_if(~is_standing).alias("moving_pings"),
            F.count_if(is_standing).alias("standing_pings"),
            F.count_if(is_standing.isNull()).alias("unknown_pings"),
            F.count("*").alias("traffic_density"),
        )
    )


def cell_flows(
    pings: DataFrame, decimals: int = 2, max_gap: int = MAX_LEG_SECONDS
) -> DataFrame:
    """Count transitions between coarse grid cells, and the distinct vehicles making them, per date and hour."""
    steps = with_previous(
        with_grid_cell(filter_plausible_pings(pings), decimals), CELL, max_gap
    )
    from_lat = F.col("previous.grid_lat")
    from_lon = F.col("previous.grid_lon")
    to_lat = F.col("grid_lat")
    to_lon = F.col("grid_lon")
    transitions = steps.filter(
        F.col("seconds").isNotNull() & ((from_lat != to_lat) | (from_lon != to_lon))
    )
    return (
        with_time_buckets(transitions)
        .groupBy(
            *HOUR_KEY,
            from_lat.alias("from_lat"),
            from_lon.alias("from_lon"),
            to_lat.alias("to_lat"),
            to_lon.alias("to_lon"),
        )
        .agg(
            F.count("*").alias("moves"),
            F.count_distinct("vehicle_id").alias("vehicles"),
        )
    )


def timelapse_positions(
    pings: DataFrame, day: date, frame_seconds: int = MINUTE, max_age: int = 120
) -> DataFrame:
    """Return each vehicle's latest position at every frame of a day, if it is at most ``max_age`` seconds old.

    Each ping is exploded to the few frames it is valid for, and the latest ping per frame and vehicle is kept. This
    as-of lookup avoids a join with a table of frames.
    """
    valid_pings = filter_plausible_pings(
        _filter_day_with_lookback(pings, day, max_age)
    ).filter(F.col("vehicle_id").isNotNull())
    frame_offsets = F.lit(list(range(math.ceil(max_age / frame_seconds) + 1)))
    frame_epoch_seconds = (
        period_index("signal_timestamp", frame_seconds) + F.col("ahead")
    ) * frame_seconds
    age = seconds_between("signal_timestamp", "frame_time")
    return (
        valid_pings.withColumn("ahead", F.explode(frame_offsets))
        .withColumn("frame_time", F.timestamp_seconds(frame_epoch_seconds))
        .filter(age.between(0, max_age) & (local_date("frame_time") == day))
        .groupBy("frame_time", "vehicle_id")
        .agg(
            F.max(F.struct("signal_timestamp", "line_number", *POSITION)).alias(
                "newest"
            )
        )
        .select("frame_time", "vehicle_id", "newest.*")
        .select(
            "frame_time",
            "vehicle_id",
            "line_number",
            *POSITION,
            F.floor(age).alias("age_seconds"),
        )
    )
