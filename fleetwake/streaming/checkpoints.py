"""Bind checkpoints to their source and sink, and inspect stream progress.

Spark accepts a checkpoint with any source and sink. Changing the source silently double-counts rows, and changing the
sink silently omits rows. Each checkpoint therefore records its source and sink, and any mismatch is rejected.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwake.sources import files

_FILE_SOURCE_PREFIX = "FileSource["


def _describe_source(spark: SparkSession, relation) -> str:
    name = relation.sourceName()
    if name.startswith(_FILE_SOURCE_PREFIX):
        return files.qualify_path(
            spark, name.removeprefix(_FILE_SOURCE_PREFIX).removesuffix("]")
        )
    return (
        f"{name}:{relation.extraOptions().get('subscribe')}"
        if name == "kafka"
        else name
    )


def describe_stream_sources(df: DataFrame) -> str:
    """Return a stream's source paths or topics as a sorted, comma-separated string."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    relations = (leaves.apply(index) for index in range(leaves.size()))
    return ", ".join(
        sorted(
            {
                _describe_source(df.sparkSession, relation)
                for relation in relations
                if relation.isStreaming()
            }
        )
    )


def bind_checkpoint(df: DataFrame, sink: str, checkpoint: str) -> None:
    """Tie a new checkpoint to this stream's source and to ``sink``, or refuse one that is tied to others."""
    if not checkpoint:
        raise ValueError("Missing setting: the stream's checkpoint folder")
    for endpoint, requested in (
        ("source", describe_stream_sources(df)),
        ("sink", sink),
    ):
        recorded = files.get_or_create_marker(
            df.sparkSession, f"{checkpoint}/bound_{endpoint}", requested
        )
        if recorded != requested:
            raise ValueError(
                f"The checkpoint {checkpoint} belongs to the {endpoint} {recorded}, not to {requested}"
            )


def find_consumer_checkpoints(
    spark: SparkSession, path: str, checkpoint_root: str
) -> list[str]:
    """Return the checkpoints under ``checkpoint_root`` whose stream reads the table at ``path``."""
    candidates = (
        f"{checkpoint_root}/{name}"
        for name in files.list_folder(spark, checkpoint_root)
    )
    source = files.qualify_path(spark, path)
    return [
        checkpoint
        for checkpoint in candidates
        if files.read_marker(spark, f"{checkpoint}/bound_source") == source
    ]


def filter_unprocessed_files(files_df: DataFrame, checkpoint: str) -> DataFrame:
    """Return the rows whose ``file_name`` is not in any batch committed by this checkpoint's file stream."""
    spark = files_df.sparkSession
    committed_ids = [
        int(name)
        for name in files.list_folder(spark, f"{checkpoint}/commits")
        if name.isdigit()
    ]
    if not committed_ids:
        return files_df
    offset = json.loads(
        files.read_marker(
            spark, f"{checkpoint}/offsets/{max(committed_ids)}"
        ).splitlines()[-1]
    )
    source_log_df = spark.read.schema("path string, batchId bigint").json(
        f"{checkpoint}/sources/0"
    )
    processed_df = source_log_df.filter(F.col("batchId") <= offset["logOffset"])
    return files_df.join(
        processed_df,
        F.col("file_name") == F.substring_index("path", "/", -1),
        "left_anti",
    )
