"""Start, drain and stop streaming queries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from fleetwake.session import (
    WRITE_DEFAULTS,
    session_defaults,
    get_shuffle_partition_count,
)
from fleetwake.sources import files
from fleetwake.streaming.checkpoints import bind_checkpoint

_STATE_STORE = "spark.sql.streaming.stateStore"

_STREAM_DEFAULTS = {
    **WRITE_DEFAULTS,
    # Several days of state keys do not fit in the executor heap, so use RocksDB to keep them on disk.
    f"{_STATE_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # No output here waits for the watermark, so state eviction can be deferred to the next non-empty micro-batch.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}

# A long-running stream commits only a changelog and writes full state snapshots in the background. An availableNow
# run would stop before writing a snapshot, and would have to replay the entire changelog on every start.
_CONTINUOUS_DEFAULTS = {
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true"
}

# On a local file system, Spark's default checkpoint file manager spawns several shell processes per file commit.
_LOCAL_DISK_DEFAULTS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    )
}


def run_incremental(
    df: DataFrame,
    writer: DataStreamWriter,
    sink: str,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Run the stream ``df`` through its ``writer``, which writes to ``sink``, resuming from the checkpoint.

    Without ``interval``, process all available data and block until the query terminates. With a trigger interval
    such as ``"30 seconds"``, return immediately and leave the query running. A checkpoint bound to a different
    source or sink is rejected before anything is written.

    A checkpoint permanently fixes the number of state partitions, and adaptive query execution cannot change it.
    Unless the session sets ``spark.sql.shuffle.partitions``, a new stream therefore gets one per cluster core.
    """
    spark = df.sparkSession
    bind_checkpoint(df, sink, checkpoint)
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    defaults = _STREAM_DEFAULTS | {
        "spark.sql.shuffle.partitions": str(get_shuffle_partition_count(spark))
    }
    if interval:
        defaults |= _CONTINUOUS_DEFAULTS
    if files.qualify_path(spark, checkpoint).startswith("file:"):
        defaults |= _LOCAL_DISK_DEFAULTS
    with session_defaults(spark, defaults):
        query = (
            writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
        )
    if not interval:
        query.awaitTermination()
    return query


def drain_and_stop(query: StreamingQuery) -> None:
    """Process all available data, then stop the query between micro-batches."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()
