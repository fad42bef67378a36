"""Queries for each cleansing step and for the jobs that build and maintain the silver table."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwake.operators import cleanse
from fleetwake.plans.compaction import TARGET_FILE_BYTES, compact_pings, files_per_day
from fleetwake.plans.silver import (
    merge_backfill,
    quarantine_bronze,
    rebuild_silver,
    store_pings,
    stream_silver,
)
from fleetwake.queries import sql
from fleetwake.queries.dataset import (
    CLOCK,
    FRESH_AT_CLOCK,
    load,
    scratch_lake,
    get_streaming_table,
)
from fleetwake.schemas import BACKFILLED, PING_COLUMNS, PING_KEY
from fleetwake.sources.tables import read_table, read_table_stream
from fleetwake.streaming.replay import Replay
from fleetwake.streaming.runner import drain_and_stop

RESTART_CLOCKS = (
    datetime(2025, 11, 19, 0, 0, tzinfo=timezone.utc),
    datetime(2025, 11, 20, 12, 0, tzinfo=timezone.utc),
    CLOCK,
    CLOCK,
)


def payload_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the six payload fields of each bronze row, keeping the feed's field names. Bad input yields nulls."""
    return cleanse.parse_payload(load(spark, data_dir, "bronze_pings")).select(
        "ingestion_time", "data.*"
    )


PAYLOAD_PARSE_SQL = f"""
SELECT ingestion_time, line_number AS "Lines", longitude AS "Lon", vehicle_id AS "VehicleNumber",
    time_text AS "Time", latitude AS "Lat", brigade AS "Brigade"
FROM {sql.BRONZE}"""


def ping_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each bronze row to the typed ping schema without validating it."""
    return cleanse.to_pings(
        cleanse.parse_payload(load(spark, data_dir, "bronze_pings"))
    )


PING_NORMALIZE_SQL = f"SELECT {sql.PING} FROM {sql.BRONZE}"


def coordinate_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bronze pings with non-null latitude and longitude."""
    return cleanse.drop_null_coordinates(ping_normalize(spark, data_dir))


COORDINATE_FILTER_SQL = f"{PING_NORMALIZE_SQL} WHERE {sql.HAS_COORDINATES}"


def freshness_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bronze pings whose signal timestamp is neither stale nor in the future."""
    return cleanse.filter_fresh_pings(ping_normalize(spark, data_dir), FRESH_AT_CLOCK)


FRESHNESS_FILTER_SQL = f"{PING_NORMALIZE_SQL} WHERE signal_timestamp BETWEEN {sql.freshness_cutoff(sql.NOW)} AND {sql.NOW}"


def ping_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the unvalidated backfill batch, keeping the first ingested record for each ping."""
    return cleanse.dedupe_pings(load(spark, data_dir, "ping_backfill"))


PING_DEDUPE_SQL = f"SELECT {sql.PING} FROM ping_backfill QUALIFY {sql.DEDUPE_CONDITION}"


def clean_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid, deduplicated bronze pings without writing them."""
    return cleanse.clean_pings(load(spark, data_dir, "bronze_pings"), FRESH_AT_CLOCK)


def silver_batch_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild silver from all of bronze in one batch and return the table."""
    silver = scratch_lake(spark).silver
    rebuild_silver(load(spark, data_dir, "bronze_pings"), silver, FRESH_AT_CLOCK)
    return read_table(spark, silver).select(*PING_COLUMNS)


CLEAN_PINGS_SQL = (
    f"{PING_NORMALIZE_SQL} WHERE {sql.is_valid_ping()} QUALIFY {sql.DEDUPE_CONDITION}"
)


def bronze_history_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and return silver from historical bronze rows, checking freshness as of each row's ingestion time."""
    silver = scratch_lake(spark).silver
    rebuild_silver(
        load(spark, data_dir, "bronze_pings"), silver, cleanse.Freshness.at_landing()
    )
    return read_table(spark, silver).select(*PING_COLUMNS)


REPLAYED_PINGS_SQL = f"{PING_NORMALIZE_SQL} WHERE {sql.is_valid_ping('ingestion_time')} QUALIFY {sql.DEDUPE_CONDITION}"


def silver_clean_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return silver after one incremental run over bronze. When duplicates conflict, keep the first to arrive."""
    lake = scratch_lake(spark)
    bronze = read_table_stream(spark, get_streaming_table(data_dir, "bronze_pings"))
    stream_silver(bronze, lake.silver, lake.checkpoint("silver"), FRESH_AT_CLOCK)
    return read_table(spark, lake.silver).select(*PING_COLUMNS)


def silver_scheduled_restarts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each silver key and the run that appended it, after four scheduled runs sharing one checkpoint."""
    lake = scratch_lake(spark)
    silver = lake.silver.with_columns("run_number int")
    replay = Replay(
        load(spark, data_dir, "bronze_pings"), "ingestion_time", RESTART_CLOCKS
    )
    for run_number, as_of in zip(replay, RESTART_CLOCKS):
        bronze = read_table_stream(spark, replay.inbox)
        freshness = cleanse.Freshness(as_of)
        stream_silver(
            bronze,
            silver,
            lake.checkpoint("silver"),
            freshness,
            tags={"run_number": run_number},
        )
    return read_table(spark, silver).select(*PING_KEY, "run_number")


_RUNS = ", ".join(
    f"({run_number}, TIMESTAMPTZ '{as_of}')"
    for run_number, as_of in enumerate(RESTART_CLOCKS, start=1)
)
APPENDING_RUNS_SQL = f"""
WITH runs AS (SELECT min(number) AS run_number, clock FROM (VALUES {_RUNS}) AS schedule(number, clock) GROUP BY clock)
SELECT vehicle_id, signal_timestamp, min(run_number) AS run_number
FROM {sql.BRONZE} AS bronze ASOF JOIN runs ON bronze.ingestion_time <= runs.clock
WHERE {sql.is_valid_ping("clock")} GROUP BY ALL"""


def stream_continuous_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return silver after streaming bronze without restarts, checking freshness as of each row's ingestion time."""
    lake = scratch_lake(spark)
    replay = Replay.in_equal_parts(
        load(spark, data_dir, "bronze_pings"), "ingestion_time"
    )
    bronze = read_table_stream(spark, replay.inbox)
    query = stream_silver(
        bronze,
        lake.silver,
        lake.checkpoint("silver"),
        cleanse.Freshness.at_landing(),
        interval="100 milliseconds",
    )
    try:
        for _ in replay:
            query.processAllAvailable()
    finally:
        drain_and_stop(query)
    return read_table(spark, lake.silver).select(*PING_COLUMNS)


def ping_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid bronze rows and return them, each with its first matching rejection reason."""
    lake = scratch_lake(spark)
    quarantine_bronze(
        load(spark, data_dir, "bronze_pings"),
        lake.accepted,
        lake.quarantine,
        FRESH_AT_CLOCK,
    )
    return read_table(spark, lake.quarantine)


PING_QUARANTINE_SQL = f"""
SELECT json_body, event_timestamp, ingestion_time,
    CASE WHEN doc IS NULL THEN 'malformed'
         WHEN NOT ({sql.HAS_COORDINATES}) THEN 'null_coordinate'
         WHEN signal_timestamp IS NULL THEN 'bad_time'
         WHEN signal_timestamp > {sql.NOW} THEN 'future'
         ELSE 'stale' END AS reason
FROM {sql.BRONZE} WHERE NOT {sql.is_valid_ping()}"""


def silver_backfill_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the backfill into the stored history and return the table with inserted rows flagged."""
    silver = scratch_lake(spark).silver_archive
    store_pings(load(spark, data_dir, "ping_history"), silver, gather=False)
    merge_backfill(load(spark, data_dir, "ping_backfill"), silver, FRESH_AT_CLOCK)
    return (
        read_table(spark, silver.with_columns(BACKFILLED))
        .fillna({"backfilled": False})
        .drop("date")
    )


BACKFILLED_PINGS_SQL = f"""
SELECT {sql.PING}, false AS backfilled FROM ping_history
UNION ALL
SELECT {sql.PING}, true FROM ping_backfill AS late
WHERE {sql.is_valid_ping()} AND NOT EXISTS (
    SELECT 1 FROM ping_history AS known
    WHERE known.vehicle_id IS NOT DISTINCT FROM late.vehicle_id AND known.signal_timestamp = late.signal_timestamp)
QUALIFY {sql.DEDUPE_CONDITION}"""


def silver_compaction(
    spark: SparkSession,
    data_dir: str,
    num_appends: int = 8,
    target_file_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Compact a copy of the history and return statistics per signal date, with file counts before and after."""
    replay = Replay.in_equal_parts(
        load(spark, data_dir, "ping_history"), "ingestion_time", num_appends
    )
    replay.deliver_all()
    archive = scratch_lake(spark).silver_archive
    compact_pings(spark, replay.inbox, archive, target_file_bytes)

    compacted = read_table(spark, archive)
    daily_stats = compacted.groupBy("date").agg(
        F.count("*").alias("pings"),
        F.count_distinct("vehicle_id").alias("vehicles"),
        F.count_distinct("line_number").alias("lines"),
        F.min("signal_timestamp").alias("first_signal"),
        F.max("signal_timestamp").alias("last_signal"),
    )
    files_before = files_per_day(read_table(spark, replay.inbox)).select(
        "date", F.col("files").alias("files_before")
    )
    files_after = files_per_day(compacted).select(
        "date", F.col("files").alias("files_after")
    )
    return daily_stats.join(files_before, "date").join(files_after, "date")
