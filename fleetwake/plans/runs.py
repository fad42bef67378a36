"""Entry points that run multiple pipeline stages in sequence.

Stages communicate only through persisted tables, and each stream has its own checkpoint. Runs are therefore
idempotent: an interrupted run can be restarted safely, and a run with no new input changes no rows.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import SparkSession

from fleetwake.functions.times import UTC, Clock
from fleetwake.ml.tracking import ModelRegistry
from fleetwake.operators.cleanse import Freshness
from fleetwake.plans.bronze import ingest_bronze, publish_snapshots
from fleetwake.plans.gold import (
    HEATMAP_NAME,
    STATS_NAME,
    build_spatial_heatmap,
    replace_gold,
)
from fleetwake.plans.silver import stream_silver
from fleetwake.plans.training import TrainingRun, train_tuned_model
from fleetwake.sources.feed import MessageLog, read_snapshots
from fleetwake.sources.lake import Lake
from fleetwake.sources.tables import read_table, read_table_stream


def _require_settings(**settings: object) -> None:
    missing = [name for name, value in settings.items() if not value]
    if missing:
        raise ValueError(f"Missing setting: {', '.join(missing)}")


def messages_to_silver(
    spark: SparkSession,
    log: MessageLog,
    lake: Lake,
    clock: Clock = None,
    zone: str = UTC,
) -> None:
    """Ingest new messages from the log into bronze, then clean them and append to silver."""
    _require_settings(log=log, lake=lake)
    ingest_bronze(spark, log, lake.bronze, lake.checkpoint("bronze"), clock)
    bronze = read_table_stream(spark, lake.bronze)
    stream_silver(
        bronze, lake.silver, lake.checkpoint("silver"), Freshness(clock, zone=zone)
    )


def silver_to_gold(
    spark: SparkSession,
    lake: Lake,
    day: date,
    zone: str = UTC,
    database: str | None = None,
) -> None:
    """Overwrite both gold tables with the aggregates for ``day`` and register them in the catalog."""
    _require_settings(lake=lake, day=day)
    pings = read_table(spark, lake.silver)
    replace_gold(pings, STATS_NAME, lake.operational_stats, day, zone, database)
    replace_gold(pings, HEATMAP_NAME, lake.spatial_heatmap, day, zone, database)


def snapshots_to_gold(
    spark: SparkSession,
    landing_path: str,
    lake: Lake,
    day: date,
    clock: Clock = None,
    zone: str = UTC,
    database: str | None = None,
) -> None:
    """Process landed snapshot text files through the message log, bronze and silver into registered gold tables."""
    _require_settings(landing=landing_path, lake=lake, day=day)
    publish_snapshots(
        read_snapshots(spark, landing_path, streaming=True),
        lake.message_log,
        lake.checkpoint("messages"),
    )
    messages_to_silver(spark, lake.message_log, lake, clock, zone)
    silver_to_gold(spark, lake, day, zone, database)


def messages_to_model(
    spark: SparkSession,
    log: MessageLog,
    lake: Lake,
    day: date,
    clock: Clock = None,
    zone: str = UTC,
) -> TrainingRun:
    """Build bronze, silver and the heatmap for ``day`` from the message log, then tune, log and save a model."""
    _require_settings(log=log, lake=lake, day=day)
    messages_to_silver(spark, log, lake, clock, zone)
    build_spatial_heatmap(
        read_table(spark, lake.silver), lake.spatial_heatmap, day, zone=zone
    )
    registry = ModelRegistry(spark, lake.density_models)
    return train_tuned_model(
        read_table(spark, lake.spatial_heatmap), registry, lake.run_log
    )
