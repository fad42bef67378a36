"""Incremental detection of vehicle signal gaps, where a late ping may fill any earlier gap.

The stored table has one row per session: its start, its last ping before the gap, and when the signal resumed.
Nothing else is needed from earlier pings, so the stream itself is stateless.
Sessions are partitioned by the date their gap ended, so a micro-batch reads only those whose gap is still open or
ended on or after the date of its earliest ping.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetwake.functions.times import (
    Clock,
    local_date,
    clock_to_timestamp,
    period_index,
    seconds_between,
)
from fleetwake.operators.movement import MAX_SILENCE_SECONDS
from fleetwake.streaming.upsert import WITHDRAWN_COLUMN

SESSION_KEY = ("vehicle_id", "silent_from")
OPEN_GAP_DATE = date(9999, 12, 31)

_INTERVAL_COLUMNS = ("vehicle_id", "heard_from", "silent_from")


def _build_contact_intervals(pings: DataFrame, max_gap: int) -> DataFrame:
    """Return each vehicle's first and last ping time per ``max_gap``-second bucket, which is too short to contain a gap.

    This bounds the number of rows per vehicle and day, regardless of ping volume.
    """
    return (
        pings.filter(F.col("vehicle_id").isNotNull())
        .groupBy("vehicle_id", period_index("signal_timestamp", max_gap))
        .agg(
            F.min("signal_timestamp").alias("heard_from"),
            F.max("signal_timestamp").alias("silent_from"),
        )
        .select(*_INTERVAL_COLUMNS)
    )


def _merge_intervals(intervals: DataFrame, max_gap: int) -> DataFrame:
    """Merge each vehicle's intervals into sessions where they overlap or are at most ``max_gap`` seconds apart."""
    vehicle_window = Window.partitionBy("vehicle_id")
    ordered_window = vehicle_window.orderBy("heard_from", "silent_from")
    max_previous_end = F.max("silent_from").over(
        ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumns(
            {
                "heard_before": max_previous_end,
                "heard_last": F.max("silent_from").over(vehicle_window),
            }
        )
        .filter(
            F.col("heard_before").isNull()
            | (seconds_between("heard_before", "heard_from") > max_gap)
        )
        .select(
            "vehicle_id",
            "heard_from",
            F.coalesce(F.lead("heard_before").over(ordered_window), "heard_last").alias(
                "silent_from"
            ),
            F.lead("heard_from").over(ordered_window).alias("resumed_at"),
        )
        .withColumn(
            "resumed_on", F.coalesce(local_date("resumed_at"), F.lit(OPEN_GAP_DATE))
        )
    )


def compute_session_changes(
    stored_sessions: DataFrame, pings: DataFrame, max_gap: int = MAX_SILENCE_SECONDS
) -> DataFrame:
    """Return the stored sessions that new pings may affect, flagged ``withdrawn``, along with their replacements."""
    new_intervals = _build_contact_intervals(pings, max_gap)
    earliest_df = new_intervals.groupBy("vehicle_id").agg(
        F.min("heard_from").alias("earliest")
    )
    min_date = (
        pings.filter(F.col("vehicle_id").isNotNull())
        .agg(local_date(F.min("signal_timestamp")))
        .first()[0]
    )
    stale_df = (
        stored_sessions.filter(F.col("resumed_on") >= (min_date or OPEN_GAP_DATE))
        .join(earliest_df, "vehicle_id")
        .filter(
            F.col("resumed_at").isNull() | (F.col("resumed_at") >= F.col("earliest"))
        )
        .drop("earliest")
    )
    merged_df = _merge_intervals(
        new_intervals.unionByName(stale_df.select(*_INTERVAL_COLUMNS)), max_gap
    )
    return merged_df.withColumn(WITHDRAWN_COLUMN, F.lit(False)).unionByName(
        stale_df.withColumn(WITHDRAWN_COLUMN, F.lit(True))
    )


def find_signal_gaps(
    sessions: DataFrame, as_of: Clock = None, max_gap: int = MAX_SILENCE_SECONDS
) -> DataFrame:
    """Return signal gaps longer than ``max_gap`` seconds. Open gaps are measured up to ``as_of``."""
    gap_seconds = seconds_between(
        "silent_from", F.coalesce("resumed_at", clock_to_timestamp(as_of))
    )
    return sessions.filter(gap_seconds > max_gap).select(
        *SESSION_KEY, "resumed_at", F.floor(gap_seconds).alias("silent_seconds")
    )
