"""Command-line interface with one subcommand per job, all operating on a single data lake."""

from __future__ import annotations

import argparse
import logging
import os
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetwake import schemas
from fleetwake.functions.times import UTC, clock_to_timestamp
from fleetwake.ml.tracking import ModelRegistry
from fleetwake.operators.cleanse import Freshness
from fleetwake.plans import (
    bronze,
    compaction,
    gold,
    live,
    reports,
    retention,
    runs,
    silver,
    training,
)
from fleetwake.session import build_session
from fleetwake.sources.catalog import register_table
from fleetwake.sources.feed import MessageLog, read_snapshots
from fleetwake.sources.lake import Lake
from fleetwake.sources.tables import (
    Table,
    overwrite_table,
    read_table,
    read_table_stream,
)
from fleetwake.streaming.append import TARGET_FILE_ROWS
from fleetwake.streaming.checkpoints import find_consumer_checkpoints

Command = Callable[[SparkSession, Lake, argparse.Namespace], StreamingQuery | None]

# Maps each live table to the streaming job that maintains it.
_LIVE_JOBS = {
    "live_stats": live.maintain_line_stats,
    "live_windows": live.maintain_active_vehicles,
    "live_heatmap": live.maintain_heatmap,
    "latest_positions": live.maintain_latest_positions,
    "contact_spells": live.maintain_contact_spells,
}


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError("expected KEY=VALUE")
    return key, value


def _parse_secret_option(text: str) -> tuple[str, str]:
    key, env_var = _parse_key_value(text)
    if not os.environ.get(env_var):
        raise argparse.ArgumentTypeError(
            f"the environment variable named for {key} is not set"
        )
    return key, os.environ[env_var]


_OPTIONS = {
    "landing": {"required": True, "help": "folder of landed responses"},
    "day": {
        "required": True,
        "type": date.fromisoformat,
        "help": "reporting day, such as 2025-11-20",
    },
    "clock": {
        "type": datetime.fromisoformat,
        "help": "run as of this time (UTC if it has no offset), not now",
    },
    "zone": {"default": UTC, "help": "time zone in which the feed writes its times"},
    "interval": {
        "help": "keep running with batches this far apart, such as '30 seconds'"
    },
    "database": {"help": "database for the gold tables' names"},
    "topic": {"help": "Kafka topic to use instead of the lake's own message log"},
    "log-option": {
        "action": "append",
        "type": _parse_key_value,
        "metavar": "KEY=VALUE",
        "help": "connector option",
    },
    "log-secret": {
        "action": "append",
        "type": _parse_secret_option,
        "dest": "log_option",
        "metavar": "KEY=VARIABLE",
        "help": "connector option whose value is in an environment variable",
    },
    "since": {
        "required": True,
        "type": datetime.fromisoformat,
        "help": "first landing time that is new",
    },
    "delivery": {"required": True, "help": "Parquet folder of typed pings"},
    "target": {"help": "folder of a table of pings to write instead of silver"},
    "before": {
        "type": date.fromisoformat,
        "default": date.max,
        "help": "leave this day and later ones alone",
    },
    "keep-days": {
        "required": True,
        "type": int,
        "help": "days before the clock's own that stay in silver",
    },
    "file-rows": {
        "type": int,
        "default": TARGET_FILE_ROWS,
        "help": "most rows in an appended file",
    },
    "name": {
        "required": True,
        "choices": sorted(reports.REPORTS),
        "metavar": "NAME",
        "help": "one of %(choices)s",
    },
    "days": {
        "type": int,
        "default": 1,
        "help": "number of days to cover, ending with the reporting day",
    },
    "line": {
        "action": "append",
        "dest": "lines",
        "help": "report on this line only; may be repeated",
    },
    "city-zones": {"help": "Parquet folder of city zones"},
    "output": {
        "help": "folder whose table the report replaces; without it the first rows are shown"
    },
    "file-bytes": {
        "type": int,
        "default": compaction.TARGET_FILE_BYTES,
        "help": "target size of a file",
    },
    "table": {
        "required": True,
        "choices": sorted(_LIVE_JOBS),
        "help": "live table to keep current",
    },
}


def _get_message_log(lake: Lake, args: argparse.Namespace) -> MessageLog:
    options = dict(args.log_option or [])
    if args.topic:
        return MessageLog(args.topic, "kafka", options)
    return MessageLog(lake.message_log.location, lake.format, options)


def _get_target_table(lake: Lake, args: argparse.Namespace) -> Table:
    if not args.target:
        raise SystemExit("Missing setting: --target")
    return Table(args.target, schemas.SILVER, "date", lake.format)


def _get_silver_consumers(spark: SparkSession, lake: Lake) -> list[str]:
    return find_consumer_checkpoints(spark, lake.silver.path, lake.checkpoints)


def _publish(
    spark: SparkSession, lake: Lake, args: argparse.Namespace
) -> StreamingQuery:
    """Split landed responses into messages and publish them."""
    responses = read_snapshots(spark, args.landing, streaming=True)
    return bronze.publish_snapshots(
        responses,
        _get_message_log(lake, args),
        lake.checkpoint("messages"),
        args.interval,
    )


def _ingest_bronze(
    spark: SparkSession, lake: Lake, args: argparse.Namespace
) -> StreamingQuery:
    """Ingest new messages into bronze."""
    message_log = _get_message_log(lake, args)
    checkpoint = lake.checkpoint("bronze")
    return bronze.ingest_bronze(
        spark,
        message_log,
        lake.bronze,
        checkpoint,
        args.clock,
        args.interval,
        args.file_rows,
    )


def _build_silver(
    spark: SparkSession, lake: Lake, args: argparse.Namespace
) -> StreamingQuery:
    """Cleanse new bronze rows into silver."""
    bronze_df = read_table_stream(spark, lake.bronze)
    freshness = Freshness(args.clock, zone=args.zone)
    checkpoint = lake.checkpoint("silver")
    return silver.stream_silver(
        bronze_df,
        lake.silver,
        checkpoint,
        freshness,
        args.interval,
        file_rows=args.file_rows,
    )


def _build_gold(spark: SparkSession, lake: Lake, args: argparse.Namespace) -> None:
    """Build and register both gold tables for one day."""
    runs.silver_to_gold(spark, lake, args.day, args.zone, args.database)


def _export_frames(spark: SparkSession, lake: Lake, args: argparse.Namespace) -> None:
    """Export one day's time-lapse frames, partitioned by hour."""
    gold.export_frames(read_table(spark, lake.silver), lake.density_frames, args.day)


def _render_report(spark: SparkSession, lake: Lake, args: argparse.Namespace) -> None:
    """Generate a report from the lake."""
    zones = Table(args.city_zones, schemas.CITY_ZONES) if args.city_zones else None
    report_df = reports.REPORTS[args.name](
        reports.ReportContext(
            spark, lake, args.day, args.days, zones, args.zone, args.lines
        )
    )
    if args.output:
        overwrite_table(report_df, Table(args.output, format=lake.format))
    else:
        report_df.show(truncate=False)


def _retrain(spark: SparkSession, lake: Lake, args: argparse.Namespace) -> None:
    """Retrain on heatmap history before the given day, and promote the new model if it predicts that day better."""
    registry = ModelRegistry(spark, lake.density_models)
    training.retrain(
        read_table(spark, lake.heatmap_history), args.day, registry, lake.run_log
    ).show()


def _train(spark: SparkSession, lake: Lake, args: argparse.Namespace) -> None:
    """Tune the density model on the gold heatmap, then log and save it."""
    registry = ModelRegistry(spark, lake.density_models)
    training.train_tuned_model(
        read_table(spark, lake.spatial_heatmap), registry, lake.run_log
    )


def _evaluate_baselines(
    spark: SparkSession, lake: Lake, args: argparse.Namespace
) -> None:
    """Log error metrics for the baseline predictors on the gold heatmap."""
    training.log_baselines(read_table(spark, lake.spatial_heatmap), lake.run_log)


def _backtest(spark: SparkSession, lake: Lake, args: argparse.Namespace) -> None:
    """Backtest one day using earlier heatmap data, with and without per-cell history, and log the error metrics."""
    history_df = read_table(spark, lake.heatmap_history)
    training.run_backtest(history_df, args.day, lake.run_log)
    training.run_history_forecast(history_df, args.day, lake.run_log)


def _snapshots_to_gold(
    spark: SparkSession, lake: Lake, args: argparse.Namespace
) -> None:
    """Run every stage from landed responses to registered gold tables."""
    runs.snapshots_to_gold(
        spark, args.landing, lake, args.day, args.clock, args.zone, args.database
    )


def _messages_to_model(
    spark: SparkSession, lake: Lake, args: argparse.Namespace
) -> None:
    """Run every stage from the message log to a saved model."""
    runs.messages_to_model(
        spark, _get_message_log(lake, args), lake, args.day, args.clock, args.zone
    )


def _refresh(spark: SparkSession, lake: Lake, args: argparse.Namespace) -> None:
    """Refresh both gold history tables for the days affected by newly ingested pings."""
    pings = read_table(spark, lake.silver)
    new_pings = pings.filter(F.col("ingestion_time") >= clock_to_timestamp(args.since))
    gold.refresh_affected_days(
        pings, new_pings, lake.stats_history, gold.exact_line_stats
    )
    gold.refresh_affected_days(
        pings, new_pings, lake.heatmap_history, gold.exact_dated_heatmap
    )
    register_table(
        spark,
        gold.qualify_table_name(gold.HEATMAP_HISTORY_NAME, args.database),
        lake.heatmap_history,
    )


def _replay(spark: SparkSession, lake: Lake, args: argparse.Namespace) -> None:
    """Rebuild the clean pings from all of bronze, checking each row's freshness against its ingestion time."""
    freshness = Freshness.at_landing(zone=args.zone)
    silver.rebuild_silver(
        read_table(spark, lake.bronze), _get_target_table(lake, args), freshness
    )


def _quarantine(spark: SparkSession, lake: Lake, args: argparse.Namespace) -> None:
    """Split bronze into accepted rows and quarantined rows with rejection reasons."""
    freshness = Freshness(args.clock, zone=args.zone)
    silver.quarantine_bronze(
        read_table(spark, lake.bronze), lake.accepted, lake.quarantine, freshness
    )


def _clean_tracks(spark: SparkSession, lake: Lake, args: argparse.Namespace) -> None:
    """Write a copy of silver with invalid positions and GPS jumps removed."""
    silver.clean_tracks(read_table(spark, lake.silver), lake.clean_tracks)


def _repair_lines(spark: SparkSession, lake: Lake, args: argparse.Namespace) -> None:
    """Write a copy of silver with missing or corrupt line labels imputed from each vehicle's neighbouring pings."""
    silver.repair_lines(read_table(spark, lake.silver), lake.repaired_lines)


def _compact(spark: SparkSession, lake: Lake, args: argparse.Namespace) -> None:
    """Compact the files in silver's daily partitions, in place or into a new table."""
    if args.target:
        compaction.compact_pings(
            spark, lake.silver, _get_target_table(lake, args), args.file_bytes
        )
    else:
        compaction.compact_in_place(
            spark,
            lake.silver,
            _get_silver_consumers(spark, lake),
            args.file_bytes,
            args.before,
        )


def _backfill(spark: SparkSession, lake: Lake, args: argparse.Namespace) -> None:
    """Merge a batch of late-arriving pings into silver."""
    late_pings = read_table(spark, Table(args.delivery, schemas.PING))
    table = _get_target_table(lake, args) if args.target else lake.silver
    silver.merge_backfill(late_pings, table, Freshness(args.clock, zone=args.zone))


def _expire(spark: SparkSession, lake: Lake, args: argparse.Namespace) -> None:
    """Archive expired silver partitions once both gold history tables account for all their pings."""
    history_tables = [
        retention.HistoryTable(
            lake.stats_history, gold.exact_line_stats, "total_signals_count"
        ),
        retention.HistoryTable(
            lake.heatmap_history, gold.exact_dated_heatmap, "traffic_density"
        ),
    ]
    consumers = _get_silver_consumers(spark, lake)
    retention.expire_days(
        spark,
        lake.silver,
        lake.expired_silver,
        history_tables,
        args.clock,
        args.keep_days,
        consumers,
    )


def _forecast_arrivals(
    spark: SparkSession, lake: Lake, args: argparse.Namespace
) -> None:
    """Train on earlier days to predict travel time to the next city zone, and write one day's forecast."""
    if not args.city_zones:
        raise SystemExit("Missing setting: --city-zones")
    pings = read_table(spark, lake.silver)
    zones = read_table(spark, Table(args.city_zones, schemas.CITY_ZONES))
    registry = ModelRegistry(spark, lake.arrival_models)
    forecast = training.run_arrival_forecast(
        pings, zones, args.day, registry, lake.run_log
    )
    overwrite_table(forecast, lake.arrival_forecast)


def _start_live_job(
    spark: SparkSession, lake: Lake, args: argparse.Namespace
) -> StreamingQuery:
    """Incrementally update one live table from new silver pings."""
    checkpoint = lake.checkpoint(args.table)
    pings = silver.read_silver_stream(spark, lake.silver, checkpoint)
    return _LIVE_JOBS[args.table](
        pings, getattr(lake, args.table), checkpoint, args.interval
    )


def _score(spark: SparkSession, lake: Lake, args: argparse.Namespace) -> StreamingQuery:
    """Score new silver pings with the current production model."""
    model = ModelRegistry(spark, lake.density_models).load_current()
    if model is None:
        raise SystemExit("No model is in service yet; run the train command first")
    checkpoint = lake.checkpoint("scoring")
    pings = silver.read_silver_stream(spark, lake.silver, checkpoint)
    return live.score_stream(pings, model, lake.scored_pings, checkpoint, args.interval)


_LOG_OPTIONS = ("topic", "log-option", "log-secret")
_COMMANDS: dict[str, tuple[Command, Sequence[str]]] = {
    "publish": (_publish, ("landing", *_LOG_OPTIONS, "interval")),
    "bronze": (_ingest_bronze, (*_LOG_OPTIONS, "clock", "interval", "file-rows")),
    "silver": (_build_silver, ("clock", "zone", "interval", "file-rows")),
    "gold": (_build_gold, ("day", "zone", "database")),
    "frames": (_export_frames, ("day",)),
    "report": (
        _render_report,
        ("name", "day", "days", "line", "zone", "city-zones", "output"),
    ),
    "train": (_train, ()),
    "retrain": (_retrain, ("day",)),
    "baselines": (_evaluate_baselines, ()),
    "backtest": (_backtest, ("day",)),
    "arrivals": (_forecast_arrivals, ("day", "city-zones")),
    "snapshots-to-gold": (
        _snapshots_to_gold,
        ("landing", "day", "clock", "zone", "database"),
    ),
    "messages-to-model": (_messages_to_model, (*_LOG_OPTIONS, "day", "clock", "zone")),
    "refresh": (_refresh, ("since", "database")),
    "replay": (_replay, ("target", "zone")),
    "quarantine": (_quarantine, ("clock", "zone")),
    "clean-tracks": (_clean_tracks, ()),
    "repair-lines": (_repair_lines, ()),
    "compact": (_compact, ("target", "file-bytes", "before")),
    "expire": (_expire, ("keep-days", "clock")),
    "backfill": (_backfill, ("delivery", "target", "clock", "zone")),
    "live": (_start_live_job, ("table", "interval")),
    "score": (_score, ("interval",)),
}


def parse_arguments(argv: Sequence[str] | None = None) -> argparse.Namespace:
    """Parse command-line arguments, exiting before Spark starts if any are missing or malformed."""
    parser = argparse.ArgumentParser(
        prog="fleetwake", description="Spark jobs for a fleet's GPS pings."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (command, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        subparser.add_argument("--root", required=True, help="root folder of the lake")
        subparser.add_argument(
            "--format", default="parquet", help="storage format of the lake's tables"
        )
        subparser.add_argument(
            "--silver", help="table of pings to use instead of the lake's own"
        )
        for option in options:
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
    return parser.parse_args(argv)


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a parsed command to completion. A stream with a trigger interval runs until it fails or is stopped."""
    query = args.command(spark, Lake(args.root, args.format, args.silver), args)
    if query is not None:
        query.awaitTermination()


def main(argv: Sequence[str] | None = None) -> None:
    """Entry point for ``python -m fleetwake``."""
    args = parse_arguments(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("fleetwake").setLevel(logging.INFO)
    run(build_session(), args)
