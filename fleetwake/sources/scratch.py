"""Scratch storage for intermediate results, kept in the shared checkpoint folder to survive executor loss."""

from __future__ import annotations

import re
import tempfile
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from fleetwake.session import WRITE_DEFAULTS, session_defaults
from fleetwake.sources import files

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_folder_by_df: WeakKeyDictionary[DataFrame, files.TemporaryFolder] = WeakKeyDictionary()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without the setting."""
    folder = (
        spark.conf.get(_CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise ValueError(
            f"Set {_CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="fleetwake-"))
    return spark.sparkContext.getCheckpointDir()


def _create_temp_folder(spark: SparkSession, label: str) -> files.TemporaryFolder:
    return files.TemporaryFolder(spark, get_shared_folder(spark), f"fleetwake-{label}")


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty folder in shared storage and return its path. It is deleted on application exit."""
    return _create_temp_folder(spark, label).path


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back.

    This truncates its lineage, avoids recomputing it for multiple consumers, and gives the planner accurate
    size statistics for choosing a join strategy.
    """
    spark = df.sparkSession
    folder = _create_temp_folder(spark, label)
    path = f"{folder.path}/rows"
    with session_defaults(spark, WRITE_DEFAULTS):
        df.write.parquet(path)
    materialized_df = spark.read.schema(df.schema).parquet(path)
    _folder_by_df[materialized_df] = folder
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Delete the scratch files backing DataFrames returned by ``materialize``. They must not be read afterwards.

    Other DataFrames are ignored, including those derived from a materialized one.
    """
    for df in dfs:
        if folder := _folder_by_df.pop(df, None):
            folder.remove()
