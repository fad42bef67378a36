"""Queries that replay the ping history into the live tables in batches, stopping the stream after each."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fleetwake.plans import live
from fleetwake.queries import sql
from fleetwake.queries.dataset import CLOCK, load, scratch_lake
from fleetwake.sources.scratch import create_scratch_folder
from fleetwake.sources.tables import Table, read_table_or_empty, read_table_stream
from fleetwake.streaming.gaps import find_signal_gaps
from fleetwake.streaming.replay import Replay

LiveJob = Callable[[DataFrame, Table, str], StreamingQuery]


def _load_ping_history(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Load only the given columns plus signal and ingestion times, since a replay copies all of its input."""
    return load(spark, data_dir, "ping_history").select(
        *columns, "signal_timestamp", "ingestion_time"
    )


def _replay_and_read(pings: DataFrame, job: LiveJob, table: Table) -> DataFrame:
    spark = pings.sparkSession
    replay = Replay.in_equal_parts(pings, "ingestion_time")
    checkpoint = create_scratch_folder(spark, "checkpoint")
    for _ in replay:
        job(read_table_stream(spark, replay.inbox), table, checkpoint)
    return read_table_or_empty(spark, table)


def stream_line_hour_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return live statistics per date, hour and line, with earlier hours updated by late-arriving pings."""
    pings = _load_ping_history(spark, data_dir, "line_number", "vehicle_id")
    return _replay_and_read(
        pings, live.maintain_line_stats, scratch_lake(spark).live_stats
    )


LIVE_LINE_STATS_SQL = f"SELECT * FROM {sql.LINE_STATS}"


def stream_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live heatmap per date and hour, with approximate distinct line counts."""
    pings = _load_ping_history(spark, data_dir, "line_number", "latitude", "longitude")
    return _replay_and_read(
        pings, live.maintain_heatmap, scratch_lake(spark).live_heatmap
    ).drop("line_sketch")


def stream_latest_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest position of each vehicle for the live map."""
    pings = load(spark, data_dir, "ping_history")
    positions = _replay_and_read(
        pings, live.maintain_latest_positions, scratch_lake(spark).latest_positions
    )
    return positions.drop("vehicle_bucket")


LATEST_POSITIONS_SQL = f"""
SELECT vehicle_id, signal_timestamp, line_number, brigade, latitude, longitude FROM ping_history
WHERE vehicle_id IS NOT NULL AND {sql.PLAUSIBLE}
QUALIFY signal_timestamp = max(signal_timestamp) OVER (PARTITION BY vehicle_id)"""


def stream_active_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active vehicles per line in 15-minute windows that slide every 5 minutes."""
    pings = _load_ping_history(spark, data_dir, "line_number", "vehicle_id")
    windows = _replay_and_read(
        pings, live.maintain_active_vehicles, scratch_lake(spark).live_windows
    )
    return windows.drop("date", "hour_of_day")


ACTIVE_VEHICLES_SQL = """
SELECT to_timestamp(opens) AS window_start, to_timestamp(opens + 900) AS window_end, line_number,
    count(*) AS total_signals_count, count(DISTINCT vehicle_id) AS active_vehicles_count
FROM (SELECT *, (floor(epoch(signal_timestamp) / 300) - unnest([0, 1, 2])) * 300 AS opens FROM ping_history)
GROUP BY ALL"""


def stream_signal_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle's signal gaps, excluding those filled by late-arriving pings."""
    pings = _load_ping_history(spark, data_dir, "vehicle_id")
    sessions = _replay_and_read(
        pings, live.maintain_contact_spells, scratch_lake(spark).contact_spells
    )
    return find_signal_gaps(sessions, CLOCK)


_GAP_SECONDS = sql.seconds_between("silent_from", f"coalesce(resumed_at, {sql.NOW})")
SIGNAL_GAPS_SQL = f"""
SELECT *, CAST(floor({_GAP_SECONDS}) AS BIGINT) AS silent_seconds
FROM (
    SELECT vehicle_id, signal_timestamp AS silent_from,
        lead(signal_timestamp) OVER (PARTITION BY vehicle_id ORDER BY signal_timestamp) AS resumed_at
    FROM ping_history WHERE vehicle_id IS NOT NULL)
WHERE {_GAP_SECONDS} > 600"""
