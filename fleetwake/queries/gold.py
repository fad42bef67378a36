"""Queries for the hourly aggregates, the gold write and registration jobs, and end-to-end pipeline runs."""

from __future__ import annotations

from contextlib import suppress
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwake.functions.counting import distinct_count
from fleetwake.operators import aggregate
from fleetwake.operators.cleanse import clean_pings
from fleetwake.operators.joins import join_null_safe
from fleetwake.plans import gold
from fleetwake.plans.runs import snapshots_to_gold
from fleetwake.queries import sql
from fleetwake.queries.dataset import (
    CLOCK,
    DAY_BEFORE,
    FRESH_AT_CLOCK,
    REPORTING_DAY,
    load,
    scratch_database,
    scratch_lake,
)
from fleetwake.queries.silver import CLEAN_PINGS_SQL
from fleetwake.schemas import PING_KEY
from fleetwake.sources.catalog import register_table
from fleetwake.sources.feed import land_snapshots
from fleetwake.sources.scratch import materialize
from fleetwake.sources.tables import Validator, read_table

FIRST_DELIVERY_CUTOFF = datetime(2025, 11, 20, 12, 0, tzinfo=timezone.utc)


def day_filter(
    spark: SparkSession, data_dir: str, day: date = REPORTING_DAY
) -> DataFrame:
    """Return the pings whose signal timestamp falls on the given day."""
    return aggregate.filter_by_day(load(spark, data_dir, "ping_history"), day)


DAY_FILTER_SQL = f"SELECT {sql.PING} FROM ping_history WHERE {sql.DATE} = {sql.DAY}"


def time_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each ping to a date and hour bucket."""
    return aggregate.with_time_buckets(
        load(spark, data_dir, "ping_history").select(*PING_KEY)
    )


TIME_BUCKETS_SQL = (
    f"SELECT vehicle_id, signal_timestamp, date, hour_of_day FROM {sql.PINGS}"
)


def grid_snap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each ping to a grid cell."""
    return aggregate.with_grid_cell(load(spark, data_dir, "ping_history")).select(
        *PING_KEY, *aggregate.CELL
    )


GRID_SNAP_SQL = (
    f"SELECT vehicle_id, signal_timestamp, grid_lat, grid_lon FROM {sql.PINGS}"
)


def line_hour_stats(
    spark: SparkSession, data_dir: str, day: date = REPORTING_DAY
) -> DataFrame:
    """Clean raw bronze rows and count pings and active vehicles per line and hour for one day."""
    pings = clean_pings(load(spark, data_dir, "bronze_pings"), FRESH_AT_CLOCK)
    return aggregate.line_hour_stats(aggregate.filter_by_day(pings, day), exact=True)


LINE_HOUR_STATS_SQL = f"""
SELECT {sql.DATE} AS date, {sql.HOUR} AS hour_of_day, line_number,
    count(*) AS total_signals_count, count(DISTINCT vehicle_id) AS active_vehicles_count
FROM ({CLEAN_PINGS_SQL}) WHERE {sql.DATE} = {sql.DAY} GROUP BY ALL"""


def grid_hour_density(
    spark: SparkSession, data_dir: str, day: date = REPORTING_DAY
) -> DataFrame:
    """Compute one day's heatmap with exact counts, including pings with implausible coordinates."""
    return aggregate.grid_hour_density(day_filter(spark, data_dir, day), exact=True)


GRID_HOUR_DENSITY_SQL = (
    f"SELECT * EXCLUDE (date) FROM {sql.DATED_HEATMAP} WHERE date = {sql.DAY}"
)


def approx_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare approximate and exact distinct vehicle counts per hour to show the approximation error."""
    return (
        aggregate.with_time_buckets(load(spark, data_dir, "ping_history"))
        .groupBy(*aggregate.HOUR_KEY)
        .agg(
            distinct_count("vehicle_id").alias("estimated_vehicles"),
            distinct_count("vehicle_id", exact=True).alias("exact_vehicles"),
        )
    )


def stats_ordered(
    spark: SparkSession, data_dir: str, day: date = REPORTING_DAY
) -> DataFrame:
    """Return one day's exact line statistics in their published sort order."""
    return aggregate.order_stats(
        gold.exact_line_stats(day_filter(spark, data_dir, day))
    )


STATS_ORDERED_SQL = f"""
SELECT * FROM {sql.LINE_STATS} WHERE date = {sql.DAY} ORDER BY hour_of_day, line_number NULLS FIRST"""


def gold_operational_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily line statistics job for the previous day, then the reporting day, and return the table."""
    pings = load(spark, data_dir, "ping_history")
    target = scratch_lake(spark).operational_stats
    for day in (DAY_BEFORE, REPORTING_DAY):
        gold.build_operational_stats(pings, target, day)
    return read_table(spark, target)


def gold_spatial_heatmap_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily heatmap job for the previous day, then the reporting day, and return the table."""
    pings = load(spark, data_dir, "ping_history")
    target = scratch_lake(spark).spatial_heatmap
    for day in (DAY_BEFORE, REPORTING_DAY):
        gold.build_spatial_heatmap(pings, target, day)
    return read_table(spark, target)


def _hourly_totals(
    spark: SparkSession, database: str, table_name: str, count_column: str
) -> DataFrame:
    """Query a gold table by its catalog name and return row and ping counts per hour."""
    return spark.sql(
        """SELECT :name AS table_name, hour_of_day, count(*) AS row_count, sum(IDENTIFIER(:pings)) AS ping_count
           FROM IDENTIFIER(:source) GROUP BY hour_of_day""",
        args={
            "name": table_name,
            "pings": count_column,
            "source": f"{database}.{table_name}",
        },
    )


def _gold_totals(spark: SparkSession, database: str) -> tuple[DataFrame, DataFrame]:
    return (
        _hourly_totals(spark, database, gold.STATS_NAME, "total_signals_count"),
        _hourly_totals(spark, database, gold.HEATMAP_NAME, "traffic_density"),
    )


def gold_catalog_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repoint both gold catalog tables from one day's locations to the next day's and return hourly totals."""
    pings = load(spark, data_dir, "ping_history")
    database = scratch_database(spark)
    for day in (DAY_BEFORE, REPORTING_DAY):
        lake = scratch_lake(spark)
        gold.build_operational_stats(pings, lake.operational_stats, day)
        gold.build_spatial_heatmap(pings, lake.spatial_heatmap, day)
        gold.register_gold(
            spark, lake.operational_stats, lake.spatial_heatmap, database
        )
    stats, heatmap = _gold_totals(spark, database)
    return stats.unionByName(heatmap)


GOLD_HOURLY_TOTALS_SQL = f"""
SELECT '{gold.STATS_NAME}' AS table_name, hour_of_day, count(*) AS row_count,
    CAST(sum(total_signals_count) AS BIGINT) AS ping_count
FROM {sql.LINE_STATS} WHERE date = {sql.DAY} GROUP BY hour_of_day
UNION ALL
SELECT '{gold.HEATMAP_NAME}', hour_of_day, count(*), CAST(sum(traffic_density) AS BIGINT)
FROM {sql.DATED_HEATMAP} WHERE date = {sql.DAY} GROUP BY hour_of_day"""


def gold_failure_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly gold totals before a table replacement, after it fails at the last step, and after a retry."""
    pings = load(spark, data_dir, "ping_history")
    lake = scratch_lake(spark)
    database = scratch_database(spark)
    tables = {
        gold.STATS_NAME: lake.operational_stats,
        gold.HEATMAP_NAME: lake.spatial_heatmap,
    }

    def inject_failure(df: DataFrame) -> None:
        raise InterruptedError

    def run_phase(
        phase: str, day: date, validator: Validator | None = None
    ) -> DataFrame:
        for table_name, table in tables.items():
            with suppress(InterruptedError):
                gold.replace_gold(
                    pings, table_name, table, day, database=database, verify=validator
                )
        totals = DataFrame.unionByName(*_gold_totals(spark, database))
        return materialize(totals.select(F.lit(phase).alias("phase"), "*"), phase)

    before = run_phase("before", DAY_BEFORE)
    failed = run_phase("failed", REPORTING_DAY, inject_failure)
    return before.union(failed).union(run_phase("retried", REPORTING_DAY))


GOLD_PHASE_TOTALS_SQL = f"""
SELECT phase, table_name, hour_of_day, count(*) AS row_count, CAST(sum(pings) AS BIGINT) AS ping_count
FROM (
    SELECT '{gold.STATS_NAME}' AS table_name, date, hour_of_day, total_signals_count AS pings FROM {sql.LINE_STATS}
    UNION ALL
    SELECT '{gold.HEATMAP_NAME}', date, hour_of_day, traffic_density FROM {sql.DATED_HEATMAP})
JOIN (VALUES ('before', {sql.DAY} - 1), ('failed', {sql.DAY} - 1), ('retried', {sql.DAY})) AS phases(phase, date)
    USING (date)
GROUP BY ALL"""


def line_hour_stats_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the line statistics for all days, reprocess the reporting day, and return the table."""
    pings = load(spark, data_dir, "ping_history")
    history = scratch_lake(spark).stats_history
    gold.build_history(pings, history, gold.exact_line_stats)
    gold.rerun_day(pings, history, gold.exact_line_stats, REPORTING_DAY)
    return read_table(spark, history)


LINE_STATS_HISTORY_SQL = f"SELECT * FROM {sql.LINE_STATS}"


def grid_hour_density_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the heatmap for all days, reprocess the reporting day, and read the table through the catalog."""
    pings = load(spark, data_dir, "ping_history")
    history = scratch_lake(spark).heatmap_history
    gold.build_history(pings, history, gold.exact_dated_heatmap)
    gold.rerun_day(pings, history, gold.exact_dated_heatmap, REPORTING_DAY)
    table_name = f"{scratch_database(spark)}.{gold.HEATMAP_HISTORY_NAME}"
    register_table(spark, table_name, history)
    return spark.table(table_name).select(
        "date", *aggregate.HEATMAP_KEY, "traffic_density", "distinct_lines_count"
    )


HEATMAP_HISTORY_SQL = f"SELECT * FROM {sql.DATED_HEATMAP}"


def gold_late_data_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the days affected by a late-arriving batch and return the stored line statistics.

    Each row also includes its previous ping count and whether its day was refreshed.
    """
    pings = load(spark, data_dir, "ping_history")
    history = scratch_lake(spark).stats_history
    in_first_batch = F.col("ingestion_time") < FIRST_DELIVERY_CUTOFF
    gold.build_history(pings.filter(in_first_batch), history, gold.exact_line_stats)
    prev_count = F.col("total_signals_count").alias("previous_signals_count")
    prev_stats = materialize(
        read_table(spark, history).select(*aggregate.STATS_KEY, prev_count),
        "earlier-stats",
    )

    refreshed_days = gold.refresh_affected_days(
        pings, pings.filter(~in_first_batch), history, gold.exact_line_stats
    )
    return (
        join_null_safe(
            read_table(spark, history), prev_stats, aggregate.STATS_KEY, "left"
        )
        .fillna({"previous_signals_count": 0})
        .withColumn("day_refreshed", F.col("date").isin(refreshed_days))
    )


REFRESHED_STATS_SQL = f"""
SELECT *, bool_or(previous_signals_count < total_signals_count) OVER (PARTITION BY date) AS day_refreshed
FROM (
    SELECT date, hour_of_day, line_number, count(*) AS total_signals_count,
        count(DISTINCT vehicle_id) AS active_vehicles_count,
        count(*) FILTER (ingestion_time < TIMESTAMPTZ '{FIRST_DELIVERY_CUTOFF}') AS previous_signals_count
    FROM {sql.PINGS} GROUP BY ALL)"""


def snapshots_to_gold_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run feed snapshots through every layer and reconcile silver against both gold tables by hour."""
    lake = scratch_lake(spark)
    database = scratch_database(spark)
    landing_path = lake.path("landing")
    land_snapshots(load(spark, data_dir, "feed_snapshots"), landing_path)
    snapshots_to_gold(
        spark, landing_path, lake, REPORTING_DAY, CLOCK, database=database
    )

    silver = (
        aggregate.with_time_buckets(
            aggregate.filter_by_day(read_table(spark, lake.silver), REPORTING_DAY)
        )
        .groupBy("hour_of_day")
        .agg(
            F.count("*").alias("silver_pings"),
            F.count_distinct("vehicle_id").alias("vehicles"),
        )
    )
    stats, heatmap = (
        totals.drop("table_name") for totals in _gold_totals(spark, database)
    )
    return (
        silver.join(
            stats.toDF("hour_of_day", "stats_rows", "stats_pings"),
            "hour_of_day",
            "full",
        )
        .join(
            heatmap.toDF("hour_of_day", "heatmap_rows", "heatmap_pings"),
            "hour_of_day",
            "full",
        )
        .select(
            *silver.columns,
            "stats_pings",
            "heatmap_pings",
            "stats_rows",
            "heatmap_rows",
        )
    )
