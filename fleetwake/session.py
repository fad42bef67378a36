"""Spark session creation and default job configuration.

Results never depend on session configuration, including the time zone. These defaults only reduce storage and
state costs, and values set by the cluster or the caller always take precedence.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Spark's default timestamp encoding has no min/max statistics, which prevents row group skipping on time filters.
WRITE_DEFAULTS = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}

# Each table partition gets its own file anyway, so coalescing small ones into one task only reduces parallelism.
COALESCE_DEFAULTS = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1"}

# Without concurrent file writers, a task sorts its rows by partition even if they all belong to the same one.
UNSORTED_WRITE_DEFAULTS = {"spark.sql.maxConcurrentOutputFileWriters": "2"}

_SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Capturing the Python call site of every column operation makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "fleetwake",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a Spark session, with the session time zone defaulting to UTC."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**_SESSION_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shuffle_partition_count(spark: SparkSession) -> int:
    """Return the partition count for shuffles that AQE does not size: the configured value, or one per core."""
    return int(
        spark.conf.get("spark.sql.shuffle.partitions", None)
        or spark.sparkContext.defaultParallelism
    )


@contextmanager
def session_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``defaults`` for any config keys that are not already set on the session."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
