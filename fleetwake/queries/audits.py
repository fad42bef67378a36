"""Data quality reports for the feed and its downstream layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetwake.operators import audit
from fleetwake.queries import sql
from fleetwake.queries.dataset import FRESH_AT_CLOCK, REPORTING_DAY, load


def snapshot_poll_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status of every poll, including failed and empty polls."""
    return audit.poll_audit(load(spark, data_dir, "feed_snapshots"))


SNAPSHOT_POLL_AUDIT_SQL = f"""
SELECT poll_id, polled_at,
    CASE WHEN doc IS NULL THEN 'unreadable'
         WHEN json_type(doc, '$.result') IS DISTINCT FROM 'ARRAY' THEN 'no_result'
         WHEN len(members) = 0 THEN 'empty'
         ELSE 'ok' END AS status,
    len(members) AS elements,
    len([m FOR m IN members IF m IS NULL OR json_type(m) = 'NULL']) AS null_elements,
    len(list_distinct([m ->> '$.VehicleNumber' FOR m IN members])) AS vehicles
FROM (
    SELECT *, {sql.json_object("body")} AS doc, coalesce(json_extract(doc, '$.result[*]'), []) AS members
    FROM feed_snapshots)"""


def message_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offset ranges missing from each partition of the broker log."""
    return audit.offset_gaps(load(spark, data_dir, "feed_messages"))


MESSAGE_OFFSET_GAPS_SQL = """
SELECT msg_partition, lag(msg_offset) OVER log + 1 AS first_missing, msg_offset - 1 AS last_missing,
    msg_offset - lag(msg_offset) OVER log - 1 AS lost_messages,
    lag(msg_timestamp) OVER log AS before_time, msg_timestamp AS after_time
FROM feed_messages WINDOW log AS (PARTITION BY msg_partition ORDER BY msg_offset) QUALIFY lost_messages > 0"""


def feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gaps longer than 15 minutes in broker timestamps and in bronze ingestion times."""
    return audit.detect_outages(load(spark, data_dir, "bronze_pings"))


FEED_OUTAGES_SQL = f"""
WITH moments AS (
    SELECT 'broker' AS stage, event_timestamp AS resumed_at FROM bronze_pings
    UNION
    SELECT 'landing', ingestion_time FROM bronze_pings
), pauses AS (
    SELECT stage, lag(resumed_at) OVER (PARTITION BY stage ORDER BY resumed_at) AS silent_from, resumed_at FROM moments
)
SELECT *, CAST(floor({sql.seconds_between("silent_from", "resumed_at")}) AS BIGINT) AS silent_seconds
FROM pauses WHERE {sql.seconds_between("silent_from", "resumed_at")} > 900"""


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the observed payload fields and types with the expected schema."""
    return audit.schema_drift(load(spark, data_dir, "bronze_pings"))


PAYLOAD_SCHEMA_DRIFT_SQL = f"""
WITH documents AS (
    SELECT row_number() OVER () AS document, event_timestamp, {sql.json_object("json_body")} AS doc FROM bronze_pings
), fields AS (
    SELECT event_timestamp, field.key AS field_name,
        CASE WHEN field.type = 'VARCHAR' THEN 'string'
             WHEN field.type IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN 'number'
             ELSE lower(field.type) END AS json_type
    FROM documents, json_each(doc) AS field
    QUALIFY row_number() OVER (PARTITION BY document, field.key ORDER BY field.id DESC) = 1
)
SELECT field_name, json_type, count(*) AS occurrences,
    min(event_timestamp) AS first_seen, max(event_timestamp) AS last_seen,
    field_name IN ('Lines', 'VehicleNumber', 'Time', 'Brigade') AND json_type IN ('string', 'null')
        OR field_name IN ('Lat', 'Lon') AND json_type IN ('number', 'null') AS expected
FROM fields GROUP BY field_name, json_type"""


def duplicate_ping_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the pings that were delivered more than once."""
    return audit.duplicate_report(load(spark, data_dir, "bronze_pings"), FRESH_AT_CLOCK)


DUPLICATE_PING_REPORT_SQL = f"""
SELECT vehicle_id, signal_timestamp, count(*) AS copies,
    count(DISTINCT (line_number, brigade, latitude, longitude)) AS variants,
    min(event_timestamp) AS first_sent, max(event_timestamp) AS last_sent
FROM {sql.BRONZE} WHERE {sql.is_valid_ping()} GROUP BY ALL HAVING copies > 1"""


def vehicle_clock_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the clock skew between each vehicle and the broker."""
    return audit.clock_faults(load(spark, data_dir, "bronze_pings"))


VEHICLE_CLOCK_FAULTS_SQL = f"""
SELECT vehicle_id, count(*) AS messages, count(*) FILTER (delay < 0) AS future_messages,
    count(*) FILTER (signal_timestamp < {sql.freshness_cutoff("event_timestamp")}) AS stale_messages,
    median(delay) AS median_lag_seconds
FROM (SELECT *, floor({sql.seconds_between("signal_timestamp", "event_timestamp")}) AS delay FROM {sql.BRONZE})
WHERE vehicle_id IS NOT NULL AND delay IS NOT NULL GROUP BY vehicle_id"""


def feed_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly percentiles of vehicle-to-broker and broker-to-bronze latency."""
    return audit.latency_quantiles(load(spark, data_dir, "bronze_pings"))


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts per ingestion batch across bronze, silver and the reporting day's gold data."""
    return audit.reconcile_layers(
        load(spark, data_dir, "bronze_pings"), REPORTING_DAY, FRESH_AT_CLOCK
    )


LAYER_RECONCILIATION_SQL = f"""
WITH judged AS (
    SELECT *, {sql.is_valid_ping()} AS accepted,
        row_number() OVER (PARTITION BY accepted, vehicle_id, signal_timestamp ORDER BY ingestion_time) = 1 AS earliest
    FROM {sql.BRONZE}
)
SELECT ingestion_time, count(*) AS bronze_rows, count(*) FILTER (NOT accepted) AS rejected_rows,
    count(*) FILTER (accepted AND NOT earliest) AS duplicate_rows,
    count(*) FILTER (accepted AND earliest) AS silver_rows,
    count(*) FILTER (accepted AND earliest AND {sql.DATE} = {sql.DAY}) AS gold_pings
FROM judged GROUP BY ingestion_time"""
