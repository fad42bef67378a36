"""Jobs that ingest the feed into the data lake."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fleetwake.functions.times import Clock, local_date
from fleetwake.operators.ingest import to_bronze, split_snapshots, to_messages
from fleetwake.sources import files
from fleetwake.sources.feed import MessageLog, publish_messages, read_messages
from fleetwake.sources.tables import Table
from fleetwake.streaming.append import TARGET_FILE_ROWS, AppendSink
from fleetwake.streaming.runner import run_incremental


def publish_snapshots(
    snapshots: DataFrame, log: MessageLog, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Split a stream of fleet snapshots into one message per ping and publish them to the message log."""
    writer = publish_messages(to_messages(split_snapshots(snapshots)), log)
    sink = (
        f"kafka:{log.location}"
        if log.format == "kafka"
        else files.qualify_path(snapshots.sparkSession, log.location)
    )
    return run_incremental(snapshots, writer, sink, checkpoint, interval)


def ingest_bronze(
    spark: SparkSession,
    log: MessageLog,
    bronze: Table,
    checkpoint: str,
    clock: Clock = None,
    interval: str | None = None,
    file_rows: int = TARGET_FILE_ROWS,
) -> StreamingQuery:
    """Append new messages from the log to bronze, unparsed, so that all downstream tables can be rebuilt."""
    records = to_bronze(read_messages(spark, log), clock).withColumn(
        "landing_date", local_date("ingestion_time")
    )
    return AppendSink(bronze, checkpoint, file_rows).run(records, interval)
