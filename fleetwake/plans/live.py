"""Streaming jobs that incrementally update tables from the silver pings returned by ``read_silver_stream``.

Each job processes the available data and stops, or keeps running if given a trigger ``interval``. Late pings are
never dropped, and state does not grow over time.
"""

from __future__ import annotations

import math
from collections.abc import Collection
from dataclasses import replace
from datetime import date, datetime, time, timedelta
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from fleetwake import schemas
from fleetwake.functions.times import HOUR, MINUTE
from fleetwake.ml.forecast import score_pings
from fleetwake.sources.tables import (
    Table,
    in_partitions,
    overwrite_partitions,
    read_partitions,
    read_table_or_empty,
)
from fleetwake.streaming.aggregates import (
    PRESENCE_KEY,
    add_presence,
    latest_positions,
    line_window_stats,
    presence,
)
from fleetwake.streaming.append import AppendSink
from fleetwake.streaming.gaps import SESSION_KEY, compute_session_changes
from fleetwake.streaming.heatmap import CELL_HOUR_KEY, add_heatmaps, sketched_heatmap
from fleetwake.streaming.upsert import UpsertSink


def _expand_hours(
    hours: Collection[tuple[date, int]], offsets: range
) -> set[tuple[date, int]]:
    starts = (
        datetime.combine(day, time(hour)) + timedelta(hours=offset)
        for day, hour in hours
        for offset in offsets
    )
    return {(start.date(), start.hour) for start in starts}


def _maintain_line_windows(
    pings: DataFrame,
    table: Table,
    checkpoint: str,
    interval: str | None,
    length: int,
    step: int,
) -> StreamingQuery:
    """Upsert vehicle presence into an auxiliary table, then recompute the affected hourly partitions of ``table``."""
    presence_table = replace(
        table, path=f"{table.path}_presence", schema=schemas.PRESENCE
    )
    overlap_hours = math.ceil((length - step) / HOUR)

    def recompute_windows(
        spark: SparkSession, updated_hours: Collection[tuple]
    ) -> None:
        presence_df = read_partitions(
            spark,
            presence_table,
            _expand_hours(updated_hours, range(-overlap_hours, overlap_hours + 1)),
        )
        is_affected = in_partitions(
            table, _expand_hours(updated_hours, range(-overlap_hours, 1))
        )
        window_stats = line_window_stats(presence_df, length, step).filter(is_affected)
        overwrite_partitions(
            window_stats.select(StructType.fromDDL(table.schema).names), table
        )

    derive = partial(presence, step=step)
    combine = partial(add_presence, step=step)
    sink = UpsertSink(
        presence_table, PRESENCE_KEY, checkpoint, derive, combine, recompute_windows
    )
    return sink.run(
        pings.select("signal_timestamp", "line_number", "vehicle_id"), interval
    )


def maintain_line_stats(
    pings: DataFrame, table: Table, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain exact ping and vehicle counts per date, hour and line."""
    return _maintain_line_windows(pings, table, checkpoint, interval, HOUR, HOUR)


def maintain_heatmap(
    pings: DataFrame, table: Table, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain ping counts and approximate distinct line counts per date, grid cell and hour."""
    sink = UpsertSink(
        table, CELL_HOUR_KEY, checkpoint, derive=sketched_heatmap, combine=add_heatmaps
    )
    return sink.run(
        pings.select("signal_timestamp", "latitude", "longitude", "line_number"),
        interval,
    )


def maintain_active_vehicles(
    pings: DataFrame, table: Table, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain ping and vehicle counts per line in 15-minute windows that slide every 5 minutes."""
    return _maintain_line_windows(
        pings, table, checkpoint, interval, 15 * MINUTE, 5 * MINUTE
    )


def maintain_latest_positions(
    pings: DataFrame, table: Table, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain the latest plausible position of each vehicle."""
    return UpsertSink(table, ("vehicle_id",), checkpoint).run(
        latest_positions(pings), interval
    )


def maintain_contact_spells(
    pings: DataFrame, table: Table, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain each vehicle's contact sessions and the signal gaps after them. Query them with ``find_signal_gaps``."""

    def derive_changes(batch: DataFrame) -> DataFrame:
        return compute_session_changes(
            read_table_or_empty(batch.sparkSession, table), batch
        )

    sink = UpsertSink(table, SESSION_KEY, checkpoint, derive=derive_changes)
    return sink.run(pings.select("vehicle_id", "signal_timestamp"), interval)


def score_stream(
    pings: DataFrame,
    model: PipelineModel | None,
    table: Table,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Score each ping with a pretrained model and append the predicted density to ``table``."""
    return AppendSink(table, checkpoint).run(score_pings(model, pings), interval)
