"""Headway regularity metrics per line, computed without a timetable.

A *timing point* is a stop in one direction, from which every trip departs once. A *headway* is the time between two
consecutive departures from a timing point.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetwake.functions.times import HOUR, MINUTE, period_start
from fleetwake.operators.aggregate import STATS_KEY, with_time_buckets
from fleetwake.operators.timeline import slice_window, slice_with_previous

_TIMING_POINT = ("line_number", "branch", "stop_number", "outbound")

# A vehicle's consecutive departures from the same stop within this interval are treated as a single visit.
_MAX_DWELL_SECONDS = 30 * MINUTE


def _final_departures(events: DataFrame) -> DataFrame:
    """Return the last departure of each stop visit. A vehicle waiting at the stop's boundary can trigger several."""
    departures = events.filter(F.col("event") == "departure").withColumnRenamed(
        "event_time", "signal_timestamp"
    )
    stop = F.struct(*_TIMING_POINT[:-1])
    epoch_seconds = F.unix_seconds("signal_timestamp")
    next_stop, next_epoch_seconds = (
        F.lead(value).over(slice_window()) for value in (stop, epoch_seconds)
    )
    is_dwelling = F.coalesce(
        (next_stop == stop)
        & (next_epoch_seconds - epoch_seconds <= _MAX_DWELL_SECONDS),
        F.lit(False),
    )
    sliced = slice_with_previous(
        departures, [], within=0, margin=_MAX_DWELL_SECONDS
    ).withColumn("lingers", is_dwelling)
    return sliced.filter(~F.col("borrowed") & ~F.col("lingers"))


def _departure_intervals(departures: DataFrame) -> DataFrame:
    """Compute the ``seconds`` between consecutive departures per timing point, bucketed by the later one's hour.

    Departures in the same second are deduplicated, so each timing point has one row of bounded size per hour.
    """
    hourly_departures = departures.groupBy(
        *_TIMING_POINT, period_start("signal_timestamp", HOUR).alias("hour")
    ).agg(
        F.sort_array(F.collect_set(F.unix_seconds("signal_timestamp"))).alias("times")
    )
    prev_departure = F.lag(F.array_max("times")).over(
        Window.partitionBy(*_TIMING_POINT).orderBy("hour")
    )
    intervals = F.zip_with(
        "times",
        F.concat(F.array("last_before"), "times"),
        lambda time, prev_time: time - prev_time,
    )
    return hourly_departures.withColumn("last_before", prev_departure).select(
        "line_number",
        F.col("hour").alias("signal_timestamp"),
        F.explode(F.array_compact(intervals)).alias("seconds"),
    )


def line_headways(events: DataFrame, max_headway: int = HOUR) -> DataFrame:
    """Aggregate headways from ``stop_events`` output by line and by the date and hour in which they end.

    ``expected_wait_seconds`` is the mean wait for a passenger arriving at a random time. It is half the mean headway
    when vehicles are evenly spaced, and ``excess_wait_seconds`` is the extra wait caused by uneven spacing.
    Passengers are assumed not to wait through intervals longer than ``max_headway``, so those are counted separately
    as ``service_gaps``, along with the longest gap.
    """
    seconds = F.col("seconds").cast("double")
    headway = F.when(seconds <= max_headway, seconds)
    gap = F.when(seconds > max_headway, seconds)
    expected_wait = F.sum(headway * headway) / (2 * F.sum(headway))
    return (
        with_time_buckets(_departure_intervals(_final_departures(events)))
        .groupBy(*STATS_KEY)
        .agg(
            F.count(headway).alias("headways"),
            F.avg(headway).alias("mean_headway_seconds"),
            F.max(headway).alias("max_headway_seconds"),
            expected_wait.alias("expected_wait_seconds"),
            (expected_wait - F.avg(headway) / 2).alias("excess_wait_seconds"),
            F.count(gap).alias("service_gaps"),
            F.max(gap).alias("longest_gap_seconds"),
        )
    )
