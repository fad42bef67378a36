"""An exactly-once streaming append sink that avoids small files.

Spark's built-in file sink writes one file per task and partition in every micro-batch. Its metadata log also hides all
other files from readers, so its tables cannot be compacted or backfilled. This sink produces a plain table: each batch
is written to a hidden staging directory, marked complete, and then moved into the table file by file.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Collection
from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetwake.session import UNSORTED_WRITE_DEFAULTS, session_defaults
from fleetwake.sources import files
from fleetwake.sources.layout import repartition_into_files
from fleetwake.sources.tables import (
    APPENDER_MARKER,
    FILE_FORMATS,
    Table,
    require_batch_table,
)
from fleetwake.streaming.checkpoints import bind_checkpoint
from fleetwake.streaming.runner import run_incremental

# About 100 MB of pings or messages in Parquet.
TARGET_FILE_ROWS = 5_000_000

# Leave headroom in each file so that uneven hash partitioning does not overflow into an extra small file.
_TARGET_FILL_RATIO = 0.9

# Readers split files only at row group boundaries, and by default a single row group would span the whole file.
_ROW_GROUP_ROWS = 100_000


def _staging_path(table: Table) -> str:
    return f"{table.path}/_staged"


def _move_staged_files(
    spark: SparkSession, source: str, target: str, depth: int
) -> None:
    for name in files.list_folder(spark, source):
        if name.startswith(("_", ".")):
            continue
        if depth:
            files.make_folder(spark, f"{target}/{name}")
            _move_staged_files(spark, f"{source}/{name}", f"{target}/{name}", depth - 1)
        else:
            files.move(spark, f"{source}/{name}", f"{target}/{name}")


def commit_staged_appends(spark: SparkSession, table: Table) -> None:
    """Move any remaining files of a fully staged batch into the table. Jobs that need every row call this first."""
    if any(
        name.startswith("_complete_")
        for name in files.list_folder(spark, _staging_path(table))
    ):
        _move_staged_files(
            spark, _staging_path(table), table.path, len(table.partition_columns)
        )


@dataclass(frozen=True)
class AppendSink:
    """Appends each micro-batch to ``table``, which must have at most one partition column and a single writing stream.

    Each batch adds one file per partition, or more if needed to stay within ``file_rows``. Each file gets its own task,
    regardless of the stream's parallelism. ``prepare`` receives the batch and its partition values, and may filter rows
    before the write. File counts are based on the unfiltered batch, so filtering produces smaller files.
    """

    table: Table
    checkpoint: str
    file_rows: int = TARGET_FILE_ROWS
    prepare: Callable[[DataFrame, Collection], DataFrame] | None = None

    def run(self, rows: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Run a streaming query that writes to this sink. See ``run_incremental`` for ``interval``."""
        spark = rows.sparkSession
        if self.file_rows < 1:
            raise ValueError("The target file size must be positive")
        sink_path = files.qualify_path(spark, self.table.path)
        require_batch_table(spark, self.table)
        bind_checkpoint(rows, sink_path, self.checkpoint)
        stream_id = self._stream_id(spark)
        if (
            files.get_or_create_marker(
                spark, f"{self.table.path}/{APPENDER_MARKER}", stream_id
            )
            != stream_id
        ):
            raise ValueError(
                f"{self.table.path} holds rows that the new checkpoint knows nothing of"
            )
        writer = rows.writeStream.outputMode("append").foreachBatch(self.write_batch)
        return run_incremental(rows, writer, sink_path, self.checkpoint, interval)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append one micro-batch idempotently."""
        spark = batch_df.sparkSession
        # Staging the next batch overwrites this completion marker along with the staging directory.
        marker = f"{_staging_path(self.table)}/_complete_{batch_id}"
        if files.exists(spark, marker):
            # Stateful operators commit their state only once their output has been consumed.
            batch_df.write.format("noop").mode("append").save()
        else:
            with ExitStack() as stack:
                stack.callback(batch_df.persist().unpersist)
                self._write(batch_df, batch_id)
            files.make_folder(spark, marker)
        commit_staged_appends(spark, self.table)

    def _stream_id(self, spark: SparkSession) -> str:
        return files.get_or_create_marker(
            spark, f"{self.checkpoint}/stream_id", uuid.uuid4().hex
        )

    def _write(self, batch_df: DataFrame, batch_id: int) -> None:
        table = self.table
        partition_col = (
            F.col(table.partition_by) if table.partition_by else F.lit("whole table")
        )
        row_counts = batch_df.groupBy(partition_col).count().collect()
        file_counts = {
            value: math.ceil(count / (_TARGET_FILL_RATIO * self.file_rows))
            for value, count in row_counts
        }
        df = self.prepare(batch_df, file_counts.keys()) if self.prepare else batch_df
        repartitioned_df = (
            repartition_into_files(df, partition_col, file_counts, df.columns)
            if file_counts
            else df.limit(0)
        )
        writer = repartitioned_df.write.format(table.format).option(
            "maxRecordsPerFile", self.file_rows
        )
        if table.format == "parquet":
            writer = writer.option("parquet.block.row.count.limit", _ROW_GROUP_ROWS)
        if table.format in FILE_FORMATS:
            with session_defaults(df.sparkSession, UNSORTED_WRITE_DEFAULTS):
                writer.save(
                    _staging_path(table),
                    None,
                    "overwrite",
                    table.partition_by,
                    partitionOverwriteMode="static",
                )
        else:
            # Delta skips a write whose txnAppId and txnVersion are already committed, making retries idempotent.
            txn_options = {
                "txnAppId": self._stream_id(df.sparkSession),
                "txnVersion": batch_id,
            }
            writer.save(table.path, None, "append", table.partition_by, **txn_options)
