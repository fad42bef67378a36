"""Readers and writers for the live feed: landed position service responses and the message log."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from fleetwake.sources.tables import FILE_FORMATS, with_batch_limit

# Record separator for JSON text sequences (RFC 7464). Neither it nor the substitute can appear in valid JSON.
RECORD_SEPARATOR = "\x1e"
_SUBSTITUTE = "\x1a"

# Start new consumers at the earliest offset, and don't fail if the broker has expired unread messages.
_BROKER_READ_DEFAULTS = {"startingOffsets": "earliest", "failOnDataLoss": "false"}

_BATCH_MESSAGES_PER_CORE = 10_000_000


def read_snapshots(
    spark: SparkSession,
    path: str,
    streaming: bool = False,
    whole_file: bool = False,
    separator: str = RECORD_SEPARATOR,
    **options: str,
) -> DataFrame:
    """Read fleet snapshots from landed text files as ``polled_at`` and ``body`` columns.

    A file contains one or more responses delimited by ``separator``. The default separator keeps multiline
    responses intact while leaving large files splittable. With ``whole_file``, each file is read as one record.
    ``polled_at`` is the file's modification time. Streaming reads process a backlog in bounded micro-batches.
    ``options`` are passed to the Spark reader.
    """
    reader = spark.readStream if streaming else spark.read
    reader = reader.options(
        **(with_batch_limit(spark, options) if streaming else options)
    )
    raw_df = reader.text(
        path, wholetext=whole_file, lineSep=None if whole_file else separator
    )
    return raw_df.select(
        F.col("_metadata.file_modification_time").alias("polled_at"),
        F.col("value").alias("body"),
    )


def land_snapshots(snapshots: DataFrame, path: str) -> None:
    """Append responses as text files in the default format of ``read_snapshots``."""
    bodies = snapshots.select(
        F.replace("body", F.lit(RECORD_SEPARATOR), F.lit(_SUBSTITUTE))
    )
    bodies.write.mode("append").text(path, lineSep=RECORD_SEPARATOR)


@dataclass(frozen=True)
class MessageLog:
    """A replayable message log, backed by a folder of files or by a topic if ``format`` is ``kafka``.

    ``options`` are passed through to the Spark connector. They may contain credentials, so ``repr`` omits them.
    """

    location: str
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    value_column: str = "value"
    time_column: str = "timestamp"

    def read_options(self) -> dict[str, str]:
        """Return the connector options for consuming the log from the beginning."""
        if self.format == "kafka":
            return {"subscribe": self.location, **_BROKER_READ_DEFAULTS, **self.options}
        return {"path": self.location, **self.options}

    def write_options(self) -> dict[str, str]:
        """Return the connector options for publishing to the log."""
        return {
            "topic" if self.format == "kafka" else "path": self.location,
            **self.options,
        }


def _stream_options(spark: SparkSession, log: MessageLog) -> dict[str, str]:
    if log.format != "kafka":
        return with_batch_limit(spark, log.read_options())
    max_offsets = _BATCH_MESSAGES_PER_CORE * spark.sparkContext.defaultParallelism
    return {"maxOffsetsPerTrigger": str(max_offsets), **log.read_options()}


def read_messages(
    spark: SparkSession, log: MessageLog, streaming: bool = True
) -> DataFrame:
    """Read messages as binary ``value`` and broker ``timestamp``, in bounded micro-batches when streaming."""
    if streaming:
        reader = spark.readStream.format(log.format).options(
            **_stream_options(spark, log)
        )
    else:
        reader = spark.read.format(log.format).options(**log.read_options())
    if log.format in FILE_FORMATS:
        reader = reader.schema(
            f"{log.value_column} binary, {log.time_column} timestamp"
        )
    return reader.load().select(
        F.col(log.value_column).alias("value"),
        F.col(log.time_column).alias("timestamp"),
    )


def publish_messages(messages: DataFrame, log: MessageLog) -> DataStreamWriter:
    """Return a stream writer that publishes ``value`` and ``timestamp`` to the log.

    Messages have no key, so a high-volume vehicle cannot create a hot partition on the broker.
    """
    output_df = messages.select(
        F.col("value").alias(log.value_column),
        F.col("timestamp").alias(log.time_column),
    )
    return output_df.writeStream.format(log.format).options(**log.write_options())
