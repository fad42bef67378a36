"""Running aggregates over a stream of silver pings.

An exact distinct vehicle count must track every vehicle seen. Because arbitrarily late pings still count, streaming
state could never be evicted. The vehicles are tracked in a *presence* table instead, with one row per hour, line and
vehicle, and each micro-batch reads only the hours it affects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwake.functions.times import (
    HOUR,
    local_date,
    local_hour,
    period_index,
    hour_start_timestamp,
)
from fleetwake.operators.aggregate import (
    STATS_KEY,
    filter_plausible_pings,
    with_time_buckets,
)

PRESENCE_KEY = (*STATS_KEY, "vehicle_id")


def _step_indices(step: int) -> range:
    if step < 1 or HOUR % step:
        raise ValueError("An hour must be a whole number of steps")
    return range(HOUR // step)


def presence(pings: DataFrame, step: int) -> DataFrame:
    """Count pings per date, hour, line and vehicle into ``step_pings``, an array with one count per ``step`` seconds."""
    steps = _step_indices(step)
    bucketed_df = with_time_buckets(pings).withColumn(
        "step", F.pmod(period_index("signal_timestamp", step), F.lit(len(steps)))
    )
    counts = F.array(*(F.count_if(F.col("step") == index) for index in steps))
    return bucketed_df.groupBy(*PRESENCE_KEY).agg(counts.alias("step_pings"))


def add_presence(stored: DataFrame, new: DataFrame, step: int) -> DataFrame:
    """Merge two ``presence`` results by summing ``step_pings`` element-wise for each key."""
    sums = F.array(
        *(F.sum(F.col("step_pings")[index]) for index in _step_indices(step))
    )
    return (
        stored.unionByName(new.select(stored.columns))
        .groupBy(*PRESENCE_KEY)
        .agg(sums.alias("step_pings"))
    )


def line_window_stats(presence_df: DataFrame, length: int, step: int) -> DataFrame:
    """Count pings and distinct vehicles per line from ``presence``, in ``length``-second windows sliding by ``step``."""
    if length % step:
        raise ValueError("A window's length must be a multiple of its step")
    start = (
        F.unix_seconds(hour_start_timestamp("date", F.col("hour_of_day")))
        + (F.col("step") - F.col("steps_back")) * step
    )
    return (
        presence_df.select(
            *PRESENCE_KEY, F.posexplode("step_pings").alias("step", "pings")
        )
        .filter(F.col("pings") > 0)
        .withColumn("steps_back", F.explode(F.lit(list(range(length // step)))))
        .groupBy(F.timestamp_seconds(start).alias("window_start"), "line_number")
        .agg(
            F.sum("pings").alias("total_signals_count"),
            F.count_distinct("vehicle_id").alias("active_vehicles_count"),
        )
        .withColumn(
            "window_end", F.timestamp_seconds(F.unix_seconds("window_start") + length)
        )
        .withColumns(
            {
                "date": local_date("window_start"),
                "hour_of_day": local_hour("window_start"),
            }
        )
    )


def latest_positions(pings: DataFrame, num_buckets: int = 16) -> DataFrame:
    """Return the latest plausible ping per vehicle. State is one row per vehicle; late pings never replace newer ones.

    Each vehicle hashes to a stable ``vehicle_bucket`` out of ``num_buckets``, which partitions the stored table.
    """
    ping = F.struct(
        "signal_timestamp", "line_number", "brigade", "latitude", "longitude"
    )
    return (
        filter_plausible_pings(pings)
        .filter(F.col("vehicle_id").isNotNull())
        .groupBy("vehicle_id")
        .agg(F.max(ping).alias("newest"))
        .select(
            "vehicle_id",
            "newest.*",
            F.pmod(F.hash("vehicle_id"), F.lit(num_buckets)).alias("vehicle_bucket"),
        )
    )
