"""Lake maintenance jobs: file sizing, compaction alongside streams, and retention."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwake.functions.times import local_date
from fleetwake.operators.aggregate import STATS_KEY, with_time_buckets
from fleetwake.operators.joins import join_null_safe
from fleetwake.plans import gold
from fleetwake.plans.bronze import ingest_bronze
from fleetwake.plans.compaction import compact_in_place
from fleetwake.plans.live import maintain_line_stats
from fleetwake.plans.retention import HistoryTable, expire_days
from fleetwake.plans.silver import (
    read_silver_stream,
    merge_backfill,
    store_pings,
    stream_pings,
    stream_silver,
)
from fleetwake.queries import sql
from fleetwake.queries.dataset import (
    CLOCK,
    FRESH_AT_CLOCK,
    load,
    as_message_log,
    scratch_lake,
)
from fleetwake.schemas import BACKFILLED
from fleetwake.sources.scratch import materialize
from fleetwake.sources.tables import (
    Table,
    read_table,
    read_table_or_empty,
    read_table_stream,
)
from fleetwake.streaming.checkpoints import find_consumer_checkpoints
from fleetwake.streaming.replay import Replay

DAY_START = datetime(2025, 11, 20, tzinfo=timezone.utc)
NOON = DAY_START + timedelta(hours=12)
GOLD_LAST_BUILT = datetime(2025, 11, 18, tzinfo=timezone.utc)

# Delivery cutoffs are inclusive, so subtract one tick to get an exclusive upper bound.
_TICK = timedelta(microseconds=1)
_MAX_TIMESTAMP = datetime(9999, 12, 31, tzinfo=timezone.utc)


def _appended_files(
    spark: SparkSession, table: Table, seen_files: DataFrame | None, time_column: str
) -> DataFrame:
    """Count a table's rows per data file and date of ``time_column``, excluding ``seen_files``."""
    df = read_table(spark, table).select(
        F.col("_metadata.file_path").alias("file"),
        local_date(time_column).alias("date"),
    )
    row_counts = df.groupBy("file", "date").agg(F.count("*").alias("rows"))
    return (
        row_counts
        if seen_files is None
        else row_counts.join(seen_files.select("file"), "file", "left_anti")
    )


def _describe_append(new_files: DataFrame) -> DataFrame:
    # Spark puts the same UUID in every file name of a write, so it identifies the micro-batch.
    write_id = F.regexp_extract("file", r"part-\d+-([0-9a-f-]{36})", 1)
    file_stats = new_files.groupBy("file").agg(
        F.sum("rows").alias("rows"), F.collect_set("date").alias("dates")
    )
    return file_stats.agg(
        F.zeroifnull(F.sum("rows")).alias("stored_rows"),
        F.size(F.array_distinct(F.flatten(F.collect_set("dates"))))
        .cast("long")
        .alias("dates"),
        F.count_distinct(write_id).alias("batches"),
        F.count("*").alias("files"),
        F.zeroifnull(F.max("rows")).alias("largest_file_rows"),
    )


def stream_append_file_sizing(
    spark: SparkSession, data_dir: str, file_rows: int = 100_000
) -> DataFrame:
    """Report the row and file counts appended to bronze and silver by each of three scheduled runs."""
    lake = scratch_lake(spark)
    seen_files = None
    run_stats = []
    cutoffs = [DAY_START - _TICK, NOON - _TICK, _MAX_TIMESTAMP]
    replay = Replay(load(spark, data_dir, "feed_messages"), "msg_timestamp", cutoffs)
    layers = {
        "bronze": (lake.bronze, "event_timestamp"),
        "silver": (lake.silver, "signal_timestamp"),
    }
    for delivery in replay:
        log = as_message_log(replay.inbox)
        ingest_bronze(
            spark,
            log,
            lake.bronze,
            lake.checkpoint("bronze"),
            CLOCK,
            file_rows=file_rows,
        )
        bronze = read_table_stream(spark, lake.bronze)
        stream_silver(
            bronze,
            lake.silver,
            lake.checkpoint("silver"),
            FRESH_AT_CLOCK,
            file_rows=file_rows,
        )
        for layer, (table, time_column) in layers.items():
            new_files = materialize(
                _appended_files(spark, table, seen_files, time_column), "appended-files"
            )
            seen_files = (
                new_files if seen_files is None else seen_files.union(new_files)
            )
            label_columns = F.lit(layer).alias("layer"), F.lit(delivery).alias(
                "delivery"
            )
            run_stats.append(_describe_append(new_files).select(*label_columns, "*"))
    return reduce(DataFrame.union, run_stats)


# Covers only the columns that do not depend on how rows are split into batches and files.
APPENDED_ROWS_SQL = f"""
WITH messages AS (
    SELECT *, 1 + CAST(msg_timestamp >= TIMESTAMPTZ '{DAY_START}' AS INTEGER)
        + CAST(msg_timestamp >= TIMESTAMPTZ '{NOON}' AS INTEGER) AS delivery
    FROM {sql.parsed("(SELECT msg_timestamp, decode(msg_value) AS json_body FROM feed_messages)")}
), appended AS (
    SELECT 'bronze' AS layer, delivery, msg_timestamp AS signal_timestamp FROM messages
    UNION ALL
    SELECT 'silver', min(delivery), signal_timestamp FROM messages WHERE {sql.is_valid_ping()}
    GROUP BY vehicle_id, signal_timestamp
)
SELECT layer, delivery, count(signal_timestamp) AS stored_rows, count(DISTINCT {sql.DATE}) AS dates
FROM (SELECT layer, unnest([1, 2, 3]) AS delivery FROM (VALUES ('bronze'), ('silver')) AS layers(layer))
LEFT JOIN appended USING (layer, delivery) GROUP BY ALL"""


def silver_maintenance_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact and backfill silver between runs of the silver and live stats streams, then compare their counts."""
    lake = scratch_lake(spark)
    silver = lake.silver
    stats_checkpoint = lake.checkpoint("live_stats")
    replay = Replay(
        load(spark, data_dir, "ping_history"),
        "ingestion_time",
        [DAY_START, NOON - _TICK, _MAX_TIMESTAMP],
    )
    deliveries = iter(replay)

    def run_streams(num_deliveries: int) -> None:
        for _ in range(num_deliveries):
            next(deliveries, None)
            stream_pings(
                read_table_stream(spark, replay.inbox),
                silver,
                lake.checkpoint("silver"),
            )
        maintain_line_stats(
            read_silver_stream(spark, silver, stats_checkpoint),
            lake.live_stats,
            stats_checkpoint,
        )

    run_streams(2)
    compact_in_place(
        spark, silver, find_consumer_checkpoints(spark, silver.path, lake.checkpoints)
    )
    merge_backfill(load(spark, data_dir, "ping_backfill"), silver, FRESH_AT_CLOCK)
    run_streams(1)
    # The replay is exhausted, so this run must be a no-op.
    run_streams(1)

    silver_pings = with_time_buckets(
        read_table(spark, silver.with_columns(BACKFILLED))
    ).select(
        *STATS_KEY,
        F.lit(1).alias("silver_pings"),
        F.col("backfilled").cast("int").alias("backfilled_pings"),
    )
    combined = silver_pings.unionByName(
        read_table_or_empty(spark, lake.live_stats), allowMissingColumns=True
    )
    sum_exprs = (
        F.zeroifnull(F.sum(name)).alias(name)
        for name in combined.columns
        if name not in STATS_KEY
    )
    return combined.groupBy(*STATS_KEY).agg(*sum_exprs)


MAINTAINED_SILVER_SQL = f"""
WITH offered AS (
    SELECT {sql.PING}, CASE WHEN ingestion_time < TIMESTAMPTZ '{NOON}' THEN 1 ELSE 3 END AS turn FROM ping_history
    UNION ALL
    SELECT {sql.PING}, 2 FROM ping_backfill WHERE {sql.is_valid_ping()} QUALIFY {sql.DEDUPE_CONDITION}
)
SELECT {sql.DATE} AS date, {sql.HOUR} AS hour_of_day, line_number, count(*) AS silver_pings,
    count(*) FILTER (turn = 2) AS backfilled_pings, count(*) AS total_signals_count,
    count(DISTINCT vehicle_id) AS active_vehicles_count
FROM (SELECT * FROM offered QUALIFY turn = min(turn) OVER (PARTITION BY vehicle_id, signal_timestamp))
GROUP BY ALL"""


def silver_retention_job(
    spark: SparkSession, data_dir: str, keep_days: int = 3
) -> DataFrame:
    """Expire old silver partitions, refresh gold, and return gold's line stats with the retained ping counts."""
    lake = scratch_lake(spark)
    pings = load(spark, data_dir, "ping_history")
    history = HistoryTable(
        lake.stats_history, gold.exact_line_stats, "total_signals_count"
    )
    store_pings(pings, lake.silver)
    gold.build_history(
        pings.filter(F.col("ingestion_time") < GOLD_LAST_BUILT),
        history.table,
        history.summary,
    )

    expire_days(spark, lake.silver, lake.expired_silver, [history], CLOCK, keep_days)
    retained = read_table(spark, lake.silver)
    gold.refresh_affected_days(retained, retained, history.table, history.summary)

    silver_counts = (
        with_time_buckets(retained)
        .groupBy(*STATS_KEY)
        .agg(F.count("*").alias("silver_pings"))
    )
    return join_null_safe(
        read_table(spark, history.table), silver_counts, STATS_KEY, "left"
    ).fillna({"silver_pings": 0})


RETAINED_STATS_SQL = f"""
SELECT *, CASE WHEN date >= CAST({sql.freshness_cutoff(sql.NOW)} AT TIME ZONE 'UTC' AS DATE) THEN total_signals_count ELSE 0 END
    AS silver_pings
FROM {sql.LINE_STATS}"""
