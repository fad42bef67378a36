"""Time-ordered window operations that avoid sorting a vehicle's entire history in one task.

Each vehicle's history is partitioned into one-hour slices. Every operation has a short lookback, so a slice only
needs a copy of the end of the previous slice. This mitigates skew: even a vehicle with a third of all pings is
spread over one window partition per hour. Pings must be unique by vehicle and timestamp, as they are in silver.

Pass a different ``key`` to process other time series in the same way.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from fleetwake.functions.times import HOUR, period_index, seconds_between

VEHICLE = ("vehicle_id",)
SLICE_SECONDS = HOUR
SLICE_KEY = (*VEHICLE, "slice")


def slice_window(key: Sequence[str] = VEHICLE) -> WindowSpec:
    """Return a time-ordered window over each slice. It needs no additional shuffle after ``slice_with_previous``."""
    return Window.partitionBy(*key, "slice").orderBy("signal_timestamp")


def _assign_slices(
    pings: DataFrame, key: Sequence[str], seconds_before: int, seconds_after: int
) -> DataFrame:
    """Explode each ping into every ``slice`` from ``seconds_before`` to ``seconds_after`` its timestamp.

    Pings with a null key are dropped.
    """
    epoch_seconds = F.unix_seconds("signal_timestamp")
    first, last = (
        F.floor((epoch_seconds + offset) / SLICE_SECONDS)
        for offset in (-seconds_before, seconds_after)
    )
    for name in key:
        pings = pings.filter(F.col(name).isNotNull())
    return pings.withColumn("slice", F.explode(F.sequence(first, last)))


def _is_overlap_row() -> Column:
    return F.col("slice") != period_index("signal_timestamp", SLICE_SECONDS)


def _ping_at_offset(columns: Sequence[str], key: Sequence[str], offset: int) -> Column:
    """Return the timestamp and ``columns`` of the ping ``offset`` rows ahead in the slice, or null if there is none.

    Each field is lagged separately. Lagging a struct would build it before the shuffle and shuffle the data twice.
    """
    fields = [
        F.lag(name, -offset).over(slice_window(key)).alias(name)
        for name in ("signal_timestamp", *columns)
    ]
    return F.when(fields[0].isNotNull(), F.struct(*fields))


def slice_with_previous(
    pings: DataFrame,
    columns: Sequence[str],
    within: int,
    key: Sequence[str] = VEHICLE,
    margin: int = 0,
) -> DataFrame:
    """Assign a ``slice`` to each ping with a non-null key and attach the previous ping.

    ``previous`` is a struct of that ping's ``columns``, and ``seconds`` is the time elapsed since it. If there is no
    ping in the preceding ``within`` seconds, ``seconds`` is null and ``previous`` must be ignored. Pings up to
    ``within`` seconds before a later slice are copied into it as overlap rows, with ``borrowed`` set to true. For
    operations that also look ahead, ``margin`` gives each slice that many seconds of overlap on both sides.
    """
    gap_seconds = seconds_between("previous.signal_timestamp", "signal_timestamp")
    return (
        _assign_slices(pings, key, margin, max(within, margin))
        .withColumn("previous", _ping_at_offset(columns, key, -1))
        .withColumns(
            {
                "seconds": F.when(gap_seconds <= within, gap_seconds),
                "borrowed": _is_overlap_row(),
            }
        )
    )


def with_previous(
    pings: DataFrame, columns: Sequence[str], within: int, key: Sequence[str] = VEHICLE
) -> DataFrame:
    """Add ``previous`` and ``seconds`` as in ``slice_with_previous``, returning each ping with a non-null key once."""
    return (
        slice_with_previous(pings, columns, within, key)
        .filter(~F.col("borrowed"))
        .drop("borrowed")
    )


def with_next(
    pings: DataFrame, columns: Sequence[str], within: int, key: Sequence[str] = VEHICLE
) -> DataFrame:
    """Return each ping with a non-null key once, with the next ping's timestamp and ``columns`` as the struct ``next``.

    ``next`` may be null if the next ping is more than ``within`` seconds later.
    """
    return (
        _assign_slices(pings, key, within, 0)
        .withColumn("next", _ping_at_offset(columns, key, 1))
        .filter(~_is_overlap_row())
    )


def sessionize(
    pings: DataFrame,
    session_columns: Sequence[str],
    max_gap: int,
    min_seconds: int = 0,
    distinct: str | None = None,
) -> DataFrame:
    """Split each vehicle's pings into sessions wherever ``session_columns`` change or a gap exceeds ``max_gap``.

    Returns sessions lasting at least ``min_seconds``, with ``vehicle_id``, the ``session_columns``, ``started``,
    ``ended`` and ``pings``. If ``distinct`` names a column, ``distinct_values`` counts its distinct non-null values.

    Each slice is first aggregated into partial sessions. Only the first and last can cross a slice boundary, so
    only those two are combined with the vehicle's other slices to resolve their session start.
    """
    timestamp = F.col("signal_timestamp")
    started = F.col("started")
    is_session_start = F.col("seconds").isNull()
    for name in session_columns:
        is_session_start |= ~F.col(name).eqNullSafe(F.col("previous")[name])
    latest_start = F.max(F.when(is_session_start, timestamp))
    window = slice_window()
    at_boundary = started.isNull() | (started == F.col("last_started"))
    partial_sessions = (
        with_previous(pings, session_columns, max_gap)
        .withColumns(
            {
                "started": latest_start.over(
                    window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
                ),
                "last_started": latest_start.over(
                    window.rowsBetween(
                        Window.unboundedPreceding, Window.unboundedFollowing
                    )
                ),
            }
        )
        .groupBy(
            *SLICE_KEY,
            started,
            at_boundary.alias("at_edge"),
            *session_columns,
            *([distinct] if distinct else []),
        )
        .agg(F.max(timestamp).alias("ended"), F.count("*").alias("pings"))
    )

    meets_min_duration = seconds_between(started, "ended") >= min_seconds
    aggregations = [F.max("ended").alias("ended"), F.sum("pings").alias("pings")]
    if distinct:
        aggregations.append(F.count_distinct(distinct).alias("distinct_values"))
    else:
        # Without ``distinct``, each non-boundary row is a complete session, so drop short ones before the shuffle.
        partial_sessions = partial_sessions.filter(
            F.col("at_edge") | meets_min_duration
        )
    return (
        partial_sessions.withColumn("lane", F.when(~F.col("at_edge"), F.col("slice")))
        .withColumn(
            "started",
            F.max(started).over(Window.partitionBy(*VEHICLE, "lane").orderBy("ended")),
        )
        .groupBy(*VEHICLE, "lane", *session_columns, started)
        .agg(*aggregations)
        .filter(meets_min_duration)
        .drop("lane")
    )
