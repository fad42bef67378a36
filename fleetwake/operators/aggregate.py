"""Hourly aggregations per line and per grid cell, and the time and spatial buckets they group by."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetwake.functions.counting import distinct_count
from fleetwake.functions.geo import (
    GRID_DECIMALS,
    encode_cell_id,
    grid_index,
    is_plausible_position,
    snap_to_grid,
)
from fleetwake.functions.times import UTC, local_date, local_hour, hour_start_timestamp
from fleetwake.operators.joins import estimate_num_partitions

HOUR_KEY = ("date", "hour_of_day")
STATS_KEY = (*HOUR_KEY, "line_number")
CELL = ("grid_lat", "grid_lon")
HEATMAP_KEY = (*CELL, "hour_of_day")

# A sketch takes over 400 bytes regardless of cardinality, and in the worst case every ping is in a distinct cell-hour.
_SKETCH_TASK_PINGS = 250_000


def filter_by_date_range(
    pings: DataFrame, start_date: date, end_date: date, zone: str = UTC
) -> DataFrame:
    """Keep pings with a signal date from ``start_date`` to ``end_date`` inclusive, in time zone ``zone``.

    The timestamp predicate is pushed down to the scan. Stored silver tables also get partition pruning on ``date``.
    """
    start = hour_start_timestamp(F.lit(start_date), zone=zone)
    end = hour_start_timestamp(F.lit(end_date + timedelta(days=1)), zone=zone)
    if "date" in pings.columns:
        end_inclusive = F.timestamp_micros(F.unix_micros(end) - 1)
        pings = pings.filter(
            F.col("date").between(local_date(start), local_date(end_inclusive))
        )
    return pings.filter(
        (F.col("signal_timestamp") >= start) & (F.col("signal_timestamp") < end)
    )


def filter_by_day(pings: DataFrame, day: date, zone: str = UTC) -> DataFrame:
    """Keep pings whose signal date is ``day`` in time zone ``zone``."""
    return filter_by_date_range(pings, day, day, zone)


def filter_by_days(pings: DataFrame, days: Collection[date]) -> DataFrame:
    """Keep pings whose UTC signal date is in ``days``, which need not be consecutive."""
    if not days:
        return pings.limit(0)
    signal_date = (
        F.col("date") if "date" in pings.columns else local_date("signal_timestamp")
    )
    return filter_by_date_range(pings, min(days), max(days)).filter(
        signal_date.isin(*days)
    )


def filter_plausible_pings(pings: DataFrame) -> DataFrame:
    """Keep pings with plausible coordinates: not (0, 0), not NaN and not out of range."""
    return pings.filter(is_plausible_position())


def with_time_buckets(pings: DataFrame, zone: str = UTC) -> DataFrame:
    """Add the signal's ``date`` and ``hour_of_day`` in time zone ``zone``."""
    return pings.withColumns(
        {
            "date": local_date("signal_timestamp", zone),
            "hour_of_day": local_hour("signal_timestamp", zone),
        }
    )


def with_grid_cell(pings: DataFrame, decimals: int = GRID_DECIMALS) -> DataFrame:
    """Add ``grid_lat`` and ``grid_lon``, the centre of the nearest grid cell."""
    return pings.withColumns(
        {
            "grid_lat": snap_to_grid("latitude", decimals),
            "grid_lon": snap_to_grid("longitude", decimals),
        }
    )


def with_cell_index(pings: DataFrame, decimals: int = GRID_DECIMALS) -> DataFrame:
    """Keep plausible pings and add the integer indices ``row``, ``column`` and ``cell`` for neighbour lookups."""
    row = grid_index("latitude", decimals)
    column = grid_index("longitude", decimals)
    return filter_plausible_pings(pings).withColumns(
        {"row": row, "column": column, "cell": encode_cell_id(row, column)}
    )


def line_hour_stats(
    pings: DataFrame, exact: bool = False, zone: str = UTC
) -> DataFrame:
    """Count pings and distinct vehicles per date, hour and line. Null lines form their own group."""
    return (
        with_time_buckets(pings, zone)
        .groupBy(*STATS_KEY)
        .agg(
            F.count("*").alias("total_signals_count"),
            distinct_count("vehicle_id", exact).alias("active_vehicles_count"),
        )
    )


def grid_hour_density(
    pings: DataFrame,
    decimals: int = GRID_DECIMALS,
    exact: bool = False,
    by_date: bool = False,
    zone: str = UTC,
) -> DataFrame:
    """Count pings and distinct lines per grid cell and hour, and also per date if ``by_date``.

    For approximate line counts on batch input, pings are counted eagerly and cell-hours are repartitioned to limit
    the sketches per task. Pings are pre-aggregated per line before that shuffle, so a hot cell does not cause skew.
    """
    group_keys = ("date", *HEATMAP_KEY) if by_date else HEATMAP_KEY
    cells = with_grid_cell(with_time_buckets(pings, zone), decimals)
    if exact or pings.isStreaming:
        return cells.groupBy(*group_keys).agg(*density_measures(exact))
    line_counts = (
        cells.groupBy(*group_keys, "line_number")
        .count()
        .repartition(estimate_num_partitions(pings, _SKETCH_TASK_PINGS), *group_keys)
    )
    return line_counts.groupBy(*group_keys).agg(
        F.zeroifnull(F.sum("count")).alias("traffic_density"),
        distinct_count("line_number").alias("distinct_lines_count"),
    )


def density_measures(exact: bool) -> tuple[Column, Column]:
    """Return the two aggregate expressions for a heatmap cell. Density counts pings, not vehicles."""
    return (
        F.count("*").alias("traffic_density"),
        distinct_count("line_number", exact).alias("distinct_lines_count"),
    )


def cell_hour_counts(pings: DataFrame, decimals: int = GRID_DECIMALS) -> DataFrame:
    """Count pings per UTC date, grid cell and hour, for callers that do not need line counts."""
    cells = with_grid_cell(with_time_buckets(pings), decimals)
    return cells.groupBy("date", *HEATMAP_KEY).agg(
        F.count("*").alias("traffic_density")
    )


def order_stats(stats: DataFrame) -> DataFrame:
    """Sort line statistics into their published order. Lines sort lexicographically, nulls first."""
    return stats.orderBy(*STATS_KEY)


def preview(
    rows: DataFrame,
    n: int = 10,
    columns: Sequence[str] | None = None,
    order_by: Sequence[Column | str] | None = None,
) -> DataFrame:
    """Return the first ``n`` rows by ``order_by``, or any ``n`` if it is omitted. No task keeps more than ``n``."""
    top_rows = (rows.orderBy(*order_by) if order_by else rows).limit(n)
    return top_rows.select(*columns) if columns else top_rows


def get_top_ranked(
    rows: DataFrame, n: int, order_by: Sequence[Column | str], rank: str
) -> DataFrame:
    """Return the top ``n`` rows by ``order_by`` with a leading 1-based rank column, computed after the limit."""
    row_number = F.row_number().over(Window.orderBy(*order_by))
    return preview(rows, n, order_by=order_by).select(row_number.alias(rank), "*")
