"""Queries that publish polled responses to the message log and ingest the log into bronze."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwake.operators.cleanse import parse_payload, with_ping_fields
from fleetwake.operators.ingest import to_bronze, split_snapshots
from fleetwake.plans.bronze import ingest_bronze, publish_snapshots
from fleetwake.queries import sql
from fleetwake.queries.dataset import (
    CLOCK,
    load,
    as_message_log,
    scratch_lake,
    get_streaming_table,
)
from fleetwake.sources.feed import land_snapshots, read_messages, read_snapshots
from fleetwake.sources.tables import read_table, read_table_stream
from fleetwake.streaming.replay import Replay


def snapshot_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write responses to the landing directory as text and read them back. Null bodies become empty strings."""
    landing_path = scratch_lake(spark).path("landing")
    land_snapshots(load(spark, data_dir, "feed_snapshots"), landing_path)
    return read_snapshots(spark, landing_path).select("body")


SNAPSHOT_SCAN_SQL = "SELECT coalesce(body, '') AS body FROM feed_snapshots"


def _with_payload_fields(messages: DataFrame, lineage_column: str) -> DataFrame:
    """Parse ``json_body`` into columns so that results do not depend on JSON whitespace or field order."""
    return with_ping_fields(parse_payload(messages)).select(
        lineage_column,
        (F.col("json_body") == "").alias("is_empty"),
        "line_number",
        "vehicle_id",
        "brigade",
        F.col("data.Time").alias("time_text"),
        "latitude",
        "longitude",
    )


_FIELDS = "json_body = '' AS is_empty, line_number, vehicle_id, brigade, time_text, latitude, longitude"
_ELEMENTS = sql.parsed(
    f"""(
    SELECT poll_id, polled_at, coalesce(nullif(CAST(element AS VARCHAR), 'null'), '') AS json_body
    FROM (SELECT *, unnest(json_extract({sql.json_object("body")}, '$.result[*]')) AS element FROM feed_snapshots))"""
)


def snapshot_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each response into one row per element, with its poll ID and raw payload fields."""
    return _with_payload_fields(
        split_snapshots(load(spark, data_dir, "feed_snapshots")), "poll_id"
    )


SNAPSHOT_SPLIT_SQL = f"SELECT poll_id, {_FIELDS} FROM {_ELEMENTS}"


def snapshot_publish_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the responses into a message log and return the parsed fields of every published message."""
    lake = scratch_lake(spark)
    responses = read_table_stream(
        spark, get_streaming_table(data_dir, "feed_snapshots")
    )
    publish_snapshots(responses, lake.message_log, lake.checkpoint("messages"))
    published = to_bronze(read_messages(spark, lake.message_log, streaming=False))
    return _with_payload_fields(
        published.withColumnRenamed("event_timestamp", "polled_at"), "polled_at"
    )


PUBLISHED_MESSAGES_SQL = f"SELECT polled_at, {_FIELDS} FROM {_ELEMENTS}"


def raw_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the full message log in batch mode and convert it to bronze rows."""
    return to_bronze(
        read_messages(
            spark,
            as_message_log(get_streaming_table(data_dir, "feed_messages")),
            streaming=False,
        ),
        CLOCK,
    )


def bronze_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the log in two incremental runs, rerun with no new input, and return the bronze table."""
    lake = scratch_lake(spark)
    replay = Replay.in_equal_parts(
        load(spark, data_dir, "feed_messages"), "msg_timestamp", deliveries=2
    )
    log = as_message_log(replay.inbox)
    for _ in replay:
        ingest_bronze(spark, log, lake.bronze, lake.checkpoint("bronze"), CLOCK)
    ingest_bronze(spark, log, lake.bronze, lake.checkpoint("bronze"), CLOCK)
    return read_table(spark, lake.bronze).drop("landing_date")


LANDED_MESSAGES_SQL = f"""
SELECT decode(msg_value) AS json_body, msg_timestamp AS event_timestamp, {sql.NOW} AS ingestion_time
FROM feed_messages"""
