"""Jobs that aggregate silver into the gold tables used by the dashboard."""

from __future__ import annotations

from collections.abc import Callable, Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fleetwake.functions.times import UTC, local_date
from fleetwake.operators.aggregate import (
    filter_by_day,
    filter_by_days,
    grid_hour_density,
    line_hour_stats,
    order_stats,
)
from fleetwake.operators.heatmap import density_frames
from fleetwake.sources.catalog import publish_table, register_table
from fleetwake.sources.tables import (
    Table,
    Validator,
    truncate_partition,
    overwrite_partitions,
    overwrite_table,
)

# Catalog names that dashboards use to query the gold tables.
STATS_NAME = "gold_operational_stats"
HEATMAP_NAME = "gold_spatial_heatmap"
HEATMAP_HISTORY_NAME = "gold_heatmap_history"

# Aggregates pings into rows with the UTC signal ``date``. Each row must depend only on that date's pings.
DailySummary = Callable[[DataFrame], DataFrame]


def build_operational_stats(
    pings: DataFrame,
    target: Table,
    day: date,
    exact: bool = False,
    zone: str = UTC,
    verify: Validator | None = None,
) -> None:
    """Overwrite ``target`` with one day's ping and vehicle counts per line and hour, in the published sort order."""
    overwrite_table(
        order_stats(line_hour_stats(filter_by_day(pings, day, zone), exact, zone)),
        target,
        verify=verify,
    )


def build_spatial_heatmap(
    pings: DataFrame,
    target: Table,
    day: date,
    exact: bool = False,
    zone: str = UTC,
    verify: Validator | None = None,
) -> None:
    """Overwrite ``target`` with one day's ping and line counts per grid cell and hour.

    Line counts are approximate unless ``exact`` is set. Sketch aggregation scales with more tasks, not larger ones.
    """
    overwrite_table(
        grid_hour_density(filter_by_day(pings, day, zone), exact=exact, zone=zone),
        target,
        verify=verify,
    )


def export_frames(
    pings: DataFrame, target: Table, day: date, hours: Collection[int] = range(24)
) -> None:
    """Overwrite ``target`` with one day's time-lapse frames. Partition it by ``hour_of_day`` for one directory each."""
    overwrite_table(density_frames(filter_by_day(pings, day), hours), target)


def qualify_table_name(name: str, database: str | None) -> str:
    """Qualify ``name`` with ``database`` if given; otherwise it resolves in the current database."""
    return f"{database}.{name}" if database else name


def register_gold(
    spark: SparkSession, stats: Table, heatmap: Table, database: str | None = None
) -> None:
    """Register the gold statistics and heatmap tables in the catalog."""
    register_table(spark, qualify_table_name(STATS_NAME, database), stats)
    register_table(spark, qualify_table_name(HEATMAP_NAME, database), heatmap)


def replace_gold(
    pings: DataFrame,
    name: str,
    target: Table,
    day: date,
    zone: str = UTC,
    database: str | None = None,
    verify: Validator | None = None,
) -> None:
    """Build and publish a new version of the gold table ``name`` from one day's pings.

    The catalog entry is updated only after the new version is fully written and has passed ``verify``. Until then, or
    if the job fails, dashboards see the previous version. Retries need no cleanup.
    """
    build = {STATS_NAME: build_operational_stats, HEATMAP_NAME: build_spatial_heatmap}[
        name
    ]
    build(pings, target, day, zone=zone, verify=verify)
    publish_table(pings.sparkSession, qualify_table_name(name, database), target)


def exact_line_stats(pings: DataFrame) -> DataFrame:
    """Compute the exact statistics per date, hour and line for the line statistics history table."""
    return line_hour_stats(pings, exact=True)


def exact_dated_heatmap(pings: DataFrame) -> DataFrame:
    """Compute the exact density per date, grid cell and hour for the heatmap history table."""
    return grid_hour_density(pings, exact=True, by_date=True)


def build_history(pings: DataFrame, history: Table, summary_fn: DailySummary) -> None:
    """Overwrite a history table partitioned by ``date`` with the summary of all days."""
    overwrite_table(summary_fn(pings), history)


def rerun_day(
    pings: DataFrame, history: Table, summary_fn: DailySummary, day: date
) -> None:
    """Overwrite a single date partition of a history table, truncating it if the day has no pings."""
    day_pings = filter_by_day(pings, day)
    if day_pings.isEmpty():
        truncate_partition(pings.sparkSession, history, day)
    else:
        overwrite_partitions(summary_fn(day_pings), history)


def refresh_affected_days(
    pings: DataFrame, new_pings: DataFrame, history: Table, summary_fn: DailySummary
) -> list[date]:
    """Recompute the history partitions for the signal dates in ``new_pings``, and return those dates.

    ``pings`` must include ``new_pings``. Partitions are fully recomputed rather than incremented, so vehicles are never
    double-counted and an interrupted refresh is safe to retry.
    """
    days = sorted(
        day
        for (day,) in new_pings.select(local_date("signal_timestamp"))
        .distinct()
        .collect()
    )
    overwrite_partitions(summary_fn(filter_by_days(pings, days)), history)
    return days
