"""Dashboard reports on transit lines and their vehicles."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fleetwake.operators import fleet
from fleetwake.operators.aggregate import STATS_KEY, filter_by_day, get_top_ranked
from fleetwake.operators.cleanse import Freshness, clean_pings
from fleetwake.plans.gold import build_history, exact_line_stats
from fleetwake.queries import sql
from fleetwake.queries.dataset import CLOCK, REPORTING_DAY, load, scratch_lake
from fleetwake.sources.tables import read_table

CHOSEN_LINES = ("700", "N08", "9", "10", "X99")
FEED_ZONE = "Europe/Paris"


def _day_stats(spark: SparkSession, data_dir: str, day: date) -> DataFrame:
    return exact_line_stats(filter_by_day(load(spark, data_dir, "ping_history"), day))


def stats_preview(
    spark: SparkSession, data_dir: str, day: date = REPORTING_DAY
) -> DataFrame:
    """Return the first ten rows of the line statistics for ``day``, in the published sort order."""
    return get_top_ranked(
        _day_stats(spark, data_dir, day), 10, STATS_KEY, rank="position"
    )


STATS_PREVIEW_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY hour_of_day, line_number NULLS FIRST) AS INTEGER) AS position, *
FROM {sql.LINE_STATS} WHERE date = {sql.DAY} QUALIFY position <= 10"""


def peak_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak hourly vehicle count per line and date, with the earliest hour it occurs."""
    return fleet.peak_vehicles(exact_line_stats(load(spark, data_dir, "ping_history")))


PEAK_VEHICLES_SQL = f"""
SELECT date, line_number, active_vehicles_count AS peak_vehicles, hour_of_day AS peak_hour FROM {sql.LINE_STATS}
QUALIFY row_number() OVER (PARTITION BY date, line_number ORDER BY active_vehicles_count DESC, hour_of_day) = 1"""


def busiest_lines(
    spark: SparkSession, data_dir: str, day: date = REPORTING_DAY
) -> DataFrame:
    """Return the top ten lines by peak hourly vehicle count on ``day``."""
    return fleet.busiest_lines(_day_stats(spark, data_dir, day))


BUSIEST_LINES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY peak_vehicles DESC, line_number) AS INTEGER) AS line_rank, *
FROM (
    SELECT line_number, max(active_vehicles_count) AS peak_vehicles,
        CAST(sum(total_signals_count) AS BIGINT) AS total_signals_count
    FROM {sql.LINE_STATS} WHERE date = {sql.DAY} AND line_number IS NOT NULL GROUP BY line_number)
QUALIFY line_rank <= 10"""


def fleet_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count vehicles, lines and pings by date and hour."""
    return fleet.fleet_by_hour(load(spark, data_dir, "ping_history"))


FLEET_BY_HOUR_SQL = f"""
SELECT date, hour_of_day,
    count(DISTINCT (line_number, vehicle_id)) FILTER (vehicle_id IS NOT NULL) AS active_vehicles,
    count(DISTINCT vehicle_id) AS distinct_vehicles, count(DISTINCT line_number) AS active_lines,
    count(*) AS total_signals_count
FROM {sql.PINGS} GROUP BY ALL"""


def line_slice(
    spark: SparkSession,
    data_dir: str,
    lines: Collection[str] = CHOSEN_LINES,
    day: date = REPORTING_DAY,
) -> DataFrame:
    """Return hourly statistics for the selected lines on ``day``. The line filter is pushed down to the scan."""
    return fleet.filter_by_lines(_day_stats(spark, data_dir, day), lines)


LINE_SLICE_SQL = f"SELECT * FROM {sql.LINE_STATS} WHERE date = {sql.DAY} AND line_number IN {CHOSEN_LINES}"


def feed_local_time_stats(
    spark: SparkSession, data_dir: str, zone: str = FEED_ZONE
) -> DataFrame:
    """Count pings and vehicles per local hour for a feed whose timestamps are in the time zone ``zone``."""
    pings = clean_pings(
        load(spark, data_dir, "bronze_pings"), Freshness(CLOCK, zone=zone)
    )
    return fleet.local_hour_stats(pings, zone)


LOCAL_HOUR_STATS_SQL = f"""
SELECT CAST(wall_time AS DATE) AS local_date, CAST(hour(wall_time) AS INTEGER) AS local_hour,
    timezone('{FEED_ZONE}', date_trunc('hour', wall_time)) AS hour_start,
    count(*) AS pings, count(DISTINCT vehicle_id) AS vehicles
FROM (
    SELECT DISTINCT vehicle_id, timezone('{FEED_ZONE}', signal_timestamp) AS wall_time
    FROM {sql.parsed("bronze_pings", FEED_ZONE)} WHERE {sql.is_valid_ping(zone=FEED_ZONE)})
GROUP BY ALL"""


def fleet_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact totals by date and line, by date, by line and overall."""
    return fleet.fleet_rollup(load(spark, data_dir, "ping_history"))


FLEET_ROLLUP_SQL = f"""
SELECT ['date_line', 'date', 'line', 'total'][grouping(date, line_number) + 1] AS level, date, line_number,
    count(*) AS total_signals_count, count(DISTINCT vehicle_id) AS active_vehicles_count,
    count(DISTINCT (vehicle_id, {sql.DATE}, hour_of_day)) FILTER (vehicle_id IS NOT NULL) AS vehicle_hours
FROM {sql.PINGS} GROUP BY CUBE (date, line_number) HAVING count(*) > 0"""


def peak_concurrent_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum number of vehicles active in a single minute, per line, date and hour."""
    return fleet.peak_concurrent_vehicles(load(spark, data_dir, "ping_history"))


PEAK_CONCURRENT_VEHICLES_SQL = f"""
SELECT date, hour_of_day, line_number, max(active) AS max_active_vehicles,
    first(minute ORDER BY active DESC, minute) AS peak_minute, len(list_distinct(flatten(list(seen)))) AS vehicles_seen
FROM (
    SELECT date, hour_of_day, line_number, date_trunc('minute', signal_timestamp) AS minute,
        count(DISTINCT vehicle_id) AS active, list(vehicle_id) AS seen
    FROM {sql.PINGS} WHERE vehicle_id IS NOT NULL GROUP BY ALL)
GROUP BY ALL"""


def line_service_change(
    spark: SparkSession, data_dir: str, day: date = REPORTING_DAY
) -> DataFrame:
    """Compare each line's hourly vehicle count on ``day`` with its average over the previous three days."""
    return fleet.line_service_change(load(spark, data_dir, "ping_history"), day)


LINE_SERVICE_CHANGE_SQL = f"""
WITH stats AS (
    SELECT * FROM {sql.LINE_STATS} WHERE line_number IS NOT NULL AND date BETWEEN {sql.DAY} - 3 AND {sql.DAY}
), hours AS (
    SELECT line_number, CAST(unnest(range(24)) AS INTEGER) AS hour_of_day FROM (SELECT DISTINCT line_number FROM stats)
)
SELECT line_number, hour_of_day,
    CAST(coalesce(sum(active_vehicles_count) FILTER (date = {sql.DAY}), 0) AS BIGINT) AS vehicles,
    coalesce(sum(active_vehicles_count) FILTER (date < {sql.DAY}), 0) / 3 AS usual_vehicles,
    vehicles / nullif(usual_vehicles, 0) AS service_ratio
FROM hours LEFT JOIN stats USING (line_number, hour_of_day) GROUP BY line_number, hour_of_day"""


def vehicle_count_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and trailing three-day distinct vehicle counts per line using only stored hourly sketches."""
    sketch_table = scratch_lake(spark).vehicle_sketches
    build_history(
        load(spark, data_dir, "ping_history"), sketch_table, fleet.vehicle_sketches
    )
    estimates = fleet.fleet_from_sketches(read_table(spark, sketch_table), days=3)
    return estimates.withColumnRenamed("trailing_vehicles", "three_day_vehicles")
