"""Expire old date partitions from silver once they are fully aggregated in gold."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwake.functions.times import Clock, local_date, clock_to_timestamp
from fleetwake.operators.aggregate import filter_by_days
from fleetwake.operators.cleanse import Freshness
from fleetwake.plans.compaction import find_unread_days
from fleetwake.plans.gold import DailySummary
from fleetwake.sources import files
from fleetwake.sources.tables import (
    FILE_FORMATS,
    Table,
    overwrite_partitions,
    read_table,
    read_table_or_empty,
)
from fleetwake.streaming.append import commit_staged_appends


@dataclass(frozen=True)
class HistoryTable:
    """A gold table partitioned by ``date``, with its ``summary`` function and ping count column name (``pings``)."""

    table: Table
    summary: DailySummary
    pings: str


def _refresh_and_verify_history(
    history: HistoryTable, pings: DataFrame, expected_counts: dict[date, int]
) -> None:
    """Recompute the history partitions in ``expected_counts`` and verify that the stored ping counts match."""
    overwrite_partitions(
        history.summary(filter_by_days(pings, expected_counts)), history.table
    )
    stored = read_table(pings.sparkSession, history.table).filter(
        F.col("date").isin(*expected_counts)
    )
    if (
        dict(stored.groupBy("date").agg(F.sum(history.pings)).collect())
        != expected_counts
    ):
        raise RuntimeError(
            f"{history.table.path} does not count all pings of the expiring days, so they stay"
        )


def expire_days(
    spark: SparkSession,
    silver: Table,
    archive: Table,
    history_tables: Sequence[HistoryTable],
    clock: Clock = None,
    retention_days: int = Freshness.days,
    consumer_checkpoints: Sequence[str] = (),
) -> list[date]:
    """Move partitions dated more than ``retention_days`` before the clock's date to ``archive``; return their dates.

    The history tables are first refreshed and verified for those dates. Each silver partition is then moved with a
    single rename, so an interrupted run is safe to retry. No job reads ``archive``, and deleting its files is left to
    the lake's owner. Other partitions are not modified, and days that a stream in ``consumer_checkpoints`` has not
    fully read are skipped.

    ``retention_days`` must cover at least the freshness window used by cleansing. The job fails if pings arrive for a
    day that has already expired.
    """
    if retention_days < 0 or not history_tables or silver.format not in FILE_FORMATS:
        raise ValueError(
            "Retention needs a table of plain files, a history to keep, and a number of days from 0"
        )
    commit_staged_appends(spark, silver)
    expiring = read_table_or_empty(spark, silver).filter(
        F.col("date")
        < F.date_sub(local_date(clock_to_timestamp(clock)), retention_days)
    )
    ping_counts = dict(expiring.groupBy("date").count().collect())
    days = (
        sorted(ping_counts.keys() - find_unread_days(expiring, consumer_checkpoints))
        if ping_counts
        else []
    )
    if not days:
        return days
    if already_expired := [
        str(day) for day in days if files.exists(spark, archive.partition_folder(day))
    ]:
        raise RuntimeError(
            f"Pings have reached silver after their day expired: {', '.join(already_expired)}"
        )

    for history in history_tables:
        _refresh_and_verify_history(
            history, expiring, {day: ping_counts[day] for day in days}
        )
    files.make_folder(spark, archive.path)
    for day in days:
        files.move(spark, silver.partition_folder(day), archive.partition_folder(day))
    return days
