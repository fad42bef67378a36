"""Compact the small files left by frequent appends to a ping table into a few files per day."""

from __future__ import annotations

import logging
import math
import time
from collections.abc import Sequence
from datetime import date
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetwake.functions.times import local_date
from fleetwake.operators.aggregate import filter_by_day
from fleetwake.operators.cleanse import with_signal_date
from fleetwake.schemas import BACKFILLED, PING_KEY
from fleetwake.session import UNSORTED_WRITE_DEFAULTS, WRITE_DEFAULTS, session_defaults
from fleetwake.sources.layout import repartition_into_files
from fleetwake.sources.scratch import materialize
from fleetwake.sources.tables import (
    FILE_FORMATS,
    Table,
    overwrite_partitions,
    read_table,
)
from fleetwake.streaming.append import commit_staged_appends
from fleetwake.streaming.checkpoints import filter_unprocessed_files

TARGET_FILE_BYTES = 256 * 1024 * 1024

_SORT_COLUMNS = ("signal_timestamp", "vehicle_id")
_SAMPLE_ROWS = 1_000_000

# Sorting this many pings uses about 100 MB of memory per task.
_SORT_ROWS = 500_000

_log = logging.getLogger(__name__)


class _DayPlan(NamedTuple):
    pings: int
    present: int
    needed: int


def files_per_day(stored: DataFrame) -> DataFrame:
    """Return the number of ``files``, ``pings`` and ``bytes`` for each signal date of a stored table.

    If a file spans several dates, its size is allocated to them in proportion to their row counts.
    """
    row_counts = stored.groupBy(
        local_date("signal_timestamp").alias("date"),
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_size").alias("size"),
    ).count()
    row_fraction = F.col("count") / F.sum("count").over(Window.partitionBy("file"))
    return (
        row_counts.withColumn("bytes", F.col("size") * row_fraction)
        .groupBy("date")
        .agg(
            F.count("*").alias("files"),
            F.sum("count").alias("pings"),
            F.ceil(F.sum("bytes")).alias("bytes"),
        )
    )


def _plan_files(pings: DataFrame, target_file_bytes: int) -> dict[date, _DayPlan]:
    """Return the ping count, current file count and target file count for each day.

    Small files are mostly overhead, so their size is a poor predictor of the compacted size. If any day exceeds the
    target size, a sample file is written to estimate the bytes per row.
    """
    if target_file_bytes <= 0:
        raise ValueError("The target file size must be positive")
    daily_stats = files_per_day(pings).collect()
    bytes_per_row = 0.0
    if any(day.bytes > target_file_bytes for day in daily_stats):
        largest = max(daily_stats, key=lambda day: day.pings)
        sample = (
            filter_by_day(pings, largest.date)
            .sample(min(1.0, _SAMPLE_ROWS / largest.pings), seed=0)
            .drop("date")
        )
        stats = files_per_day(
            materialize(
                sample.repartition(1).sortWithinPartitions(*_SORT_COLUMNS), "trial"
            )
        ).first()
        bytes_per_row = stats.bytes / stats.pings
    target_files = {
        day.date: max(1, math.ceil(day.pings * bytes_per_row / target_file_bytes))
        for day in daily_stats
    }
    return {
        day.date: _DayPlan(day.pings, day.files, min(day.files, target_files[day.date]))
        for day in daily_stats
    }


def _repartition_and_sort(pings: DataFrame, plans: dict[date, _DayPlan]) -> DataFrame:
    """Repartition pings into one partition per output file, sorted by time.

    If a file would hold more rows than one task should sort, time ranges are sorted in parallel and the write tasks do
    not sort again. Each range stays contiguous, which preserves the benefits for compression and time filters, but the
    ranges within a file may appear in any order.
    """
    sort_columns = ("date", *_SORT_COLUMNS)
    file_counts = {day: plan.needed for day, plan in plans.items()}
    if not file_counts:
        return pings
    if all(plan.pings <= plan.needed * _SORT_ROWS for plan in plans.values()):
        return repartition_into_files(
            pings, F.col("date"), file_counts, PING_KEY
        ).sortWithinPartitions(*sort_columns)
    num_ranges = math.ceil(sum(plan.pings for plan in plans.values()) / _SORT_ROWS)
    presorted = pings.repartitionByRange(
        num_ranges, *sort_columns
    ).sortWithinPartitions(*sort_columns)
    # The optimiser eliminates a sort that only feeds a shuffle; observe() prevents that.
    return repartition_into_files(
        presorted.observe("sorted_pings", F.count("*")),
        F.col("date"),
        file_counts,
        PING_KEY,
    )


def compact_pings(
    spark: SparkSession,
    source: Table,
    target: Table,
    target_file_bytes: int = TARGET_FILE_BYTES,
) -> None:
    """Copy a table to a new directory with as few files per signal date as the target size allows.

    The source is not modified and remains available throughout. The target must not exist, and streams that read it
    need new checkpoints. Each output file is written by its own task, and large days are split evenly across files.
    """
    pings = read_table(spark, source)
    plans = _plan_files(pings, target_file_bytes)
    with session_defaults(spark, WRITE_DEFAULTS | UNSORTED_WRITE_DEFAULTS):
        _repartition_and_sort(with_signal_date(pings), plans).write.format(
            target.format
        ).partitionBy("date").save(target.path)


def _list_files(spark: SparkSession, silver: Table) -> DataFrame:
    """Return one row per data file, with its ``date`` and ``_metadata``, without opening any file."""
    file_listing = spark.read.format("binaryFile").load(silver.path)
    # The partition column is missing when the table has no files.
    day = F.col("date") if "date" in file_listing.columns else F.lit(None)
    return file_listing.select(day.cast("date").alias("date"))


def find_unread_days(
    stored: DataFrame, consumer_checkpoints: Sequence[str]
) -> set[date]:
    """Return the days with files not yet processed by at least one of the streams in ``consumer_checkpoints``.

    ``stored`` can be either the rows of a stored table or a listing of its files.
    """
    if not consumer_checkpoints:
        return set()
    stored_files = stored.select("date", "_metadata.file_name").distinct()
    unread = reduce(
        DataFrame.union,
        (filter_unprocessed_files(stored_files, path) for path in consumer_checkpoints),
    )
    days = {day for (day,) in unread.select("date").distinct().collect()}
    if days:
        _log.warning(
            "Leaving alone the days that a stream has yet to read: %s",
            ", ".join(map(str, sorted(days))),
        )
    return days


def compact_in_place(
    spark: SparkSession,
    silver: Table,
    consumer_checkpoints: Sequence[str] = (),
    target_file_bytes: int = TARGET_FILE_BYTES,
    before: date = date.max,
) -> list[date]:
    """Compact the date partitions earlier than ``before`` that have more files than needed, and return their dates.

    ``consumer_checkpoints`` belong to the streams that read silver through ``read_silver_stream``. Those streams can
    continue after compaction, and days they have not fully read are skipped until a later run. Old files are kept until
    all new files are complete. Concurrent appends to these partitions are not allowed, so run this either between runs
    of the stream that writes silver, or only on days too old for that stream to write.
    """
    if silver.format not in FILE_FORMATS:
        raise ValueError(
            f"Compact a {silver.format} table with the commands of that format"
        )
    commit_staged_appends(spark, silver)
    file_listing = _list_files(spark, silver).filter(F.col("date") < before)
    # Single-file partitions cannot be compacted further, so skip counting their rows.
    multi_file_days = {
        day
        for day, num_files in file_listing.groupBy("date").count().collect()
        if num_files > 1
    }
    days = sorted(
        multi_file_days - find_unread_days(file_listing, consumer_checkpoints)
    )
    pings = read_table(spark, silver.with_columns(BACKFILLED)).filter(
        F.col("date").isin(days)
    )
    plans = {
        day: plan
        for day, plan in _plan_files(pings, target_file_bytes).items()
        if plan.needed < plan.present
    }
    if plans:
        to_compact = pings.filter(F.col("date").isin(*plans)).withColumn(
            "compaction", F.lit(time.time_ns())
        )
        with session_defaults(spark, UNSORTED_WRITE_DEFAULTS):
            overwrite_partitions(
                _repartition_and_sort(to_compact, plans), silver, gather=False
            )
    return sorted(plans)
