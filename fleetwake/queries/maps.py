"""Queries for the density heatmap and derived outputs: frames, hotspots, zones, depots and line networks."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fleetwake.ml.profiles import build_cell_profiles, cluster_profiles
from fleetwake.operators import heatmap, network
from fleetwake.operators.aggregate import (
    CELL,
    cell_hour_counts,
    filter_by_day,
    filter_plausible_pings,
)
from fleetwake.operators.zones import zone_density
from fleetwake.plans.gold import exact_dated_heatmap, export_frames
from fleetwake.queries import sql
from fleetwake.queries.dataset import REPORTING_DAY, load, scratch_lake
from fleetwake.sources.tables import read_table

_DAY_PINGS = f"(SELECT * FROM {sql.PLAUSIBLE_PINGS} WHERE date = {sql.DAY})"


def density_frames(
    spark: SparkSession,
    data_dir: str,
    day: date = REPORTING_DAY,
    hours: Collection[int] = range(24),
) -> DataFrame:
    """Export one day's time-lapse frames, partitioned by hour, and read them back."""
    frames_table = scratch_lake(spark).density_frames
    export_frames(load(spark, data_dir, "ping_history"), frames_table, day, hours)
    return read_table(spark, frames_table).select(
        "hour_of_day", *CELL, "traffic_density", "distinct_lines_count"
    )


DENSITY_FRAMES_SQL = f"SELECT hour_of_day, grid_lat, grid_lon, {sql.DENSITY_MEASURES} FROM {_DAY_PINGS} GROUP BY ALL"


def heatmap_zoom_levels(
    spark: SparkSession, data_dir: str, day: date = REPORTING_DAY
) -> DataFrame:
    """Compute one day's heatmap at four grid resolutions, from region to street level."""
    return heatmap.zoom_levels(
        filter_by_day(load(spark, data_dir, "ping_history"), day)
    )


HEATMAP_ZOOM_LEVELS_SQL = " UNION ALL ".join(f"""
    SELECT {decimals} AS decimals, {sql.snap_to_grid("latitude", decimals)} AS grid_lat,
        {sql.snap_to_grid("longitude", decimals)} AS grid_lon, hour_of_day, {sql.DENSITY_MEASURES}
    FROM {_DAY_PINGS} GROUP BY 2, 3, 4""" for decimals in (1, 2, 3, 4))


def hourly_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten cells by distinct line count for each date and hour."""
    return heatmap.hourly_hotspots(
        exact_dated_heatmap(
            filter_plausible_pings(load(spark, data_dir, "ping_history"))
        )
    )


HOURLY_HOTSPOTS_SQL = f"""
SELECT date, hour_of_day,
    CAST(row_number() OVER (PARTITION BY date, hour_of_day
        ORDER BY distinct_lines_count DESC, traffic_density DESC, grid_lat, grid_lon) AS INTEGER) AS cell_rank,
    grid_lat, grid_lon, distinct_lines_count, traffic_density
FROM (SELECT date, hour_of_day, grid_lat, grid_lon, {sql.DENSITY_MEASURES} FROM {sql.PLAUSIBLE_PINGS} GROUP BY ALL)
QUALIFY cell_rank <= 10"""


def heatmap_smoothing(
    spark: SparkSession, data_dir: str, day: date = REPORTING_DAY
) -> DataFrame:
    """Smooth one day's hourly densities by averaging over each cell's 3x3 neighbourhood."""
    return heatmap.smoothed_density(
        filter_by_day(load(spark, data_dir, "ping_history"), day)
    )


HEATMAP_SMOOTHING_SQL = f"""
WITH pings AS (
    SELECT CAST(round(grid_lat * 1000) AS BIGINT) AS y, CAST(round(grid_lon * 1000) AS BIGINT) AS x, hour_of_day,
        unnest(range(9)) AS step
    FROM {_DAY_PINGS}
)
SELECT (y + step // 3 - 1) / 1000 AS grid_lat, (x + step % 3 - 1) / 1000 AS grid_lon, hour_of_day,
    count(*) FILTER (step = 4) AS traffic_density, count(*) / 9 AS smoothed_density
FROM pings GROUP BY 1, 2, 3"""


def density_cutoff_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cell density quantiles per hour of day, for tuning the depot threshold and the colour scale."""
    return heatmap.density_quantiles(
        cell_hour_counts(load(spark, data_dir, "ping_history"))
    )


def zone_observed_density(
    spark: SparkSession, data_dir: str, day: date = REPORTING_DAY
) -> DataFrame:
    """Count pings, vehicles and lines per city zone and hour for one day."""
    return zone_density(
        filter_by_day(load(spark, data_dir, "ping_history"), day),
        load(spark, data_dir, "city_zones"),
    )


ZONE_OBSERVED_DENSITY_SQL = f"""
WITH zones AS MATERIALIZED (
    SELECT *, CAST(unnest(range(24)) AS INTEGER) AS hour_of_day FROM city_zones WHERE {sql.PLAUSIBLE} AND radius_m >= 0
), pings AS MATERIALIZED {_DAY_PINGS}, inside AS (
    SELECT zone_id, hour_of_day, signal_timestamp, vehicle_id, line_number FROM zones JOIN pings USING (hour_of_day)
    WHERE {sql.distance_metres("zones.latitude", "zones.longitude", "pings.latitude", "pings.longitude")} <= radius_m
)
SELECT zone_id, hour_of_day, count(signal_timestamp) AS pings,
    count(DISTINCT vehicle_id) AS vehicles, count(DISTINCT line_number) AS lines
FROM zones LEFT JOIN inside USING (zone_id, hour_of_day) GROUP BY ALL"""


def cell_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster grid cells into four groups by their daily traffic profile."""
    return cluster_profiles(build_cell_profiles(load(spark, data_dir, "ping_history")))


def depot_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group high-density cells into contiguous areas."""
    return network.depot_areas(load(spark, data_dir, "ping_history"))


DEPOT_AREAS_SQL = f"""
WITH RECURSIVE crowded AS (
    SELECT grid_lat, grid_lon, count(*) AS crowded_hours
    FROM (SELECT grid_lat, grid_lon FROM {sql.PLAUSIBLE_PINGS} GROUP BY 1, 2, date, hour_of_day HAVING count(*) >= 50)
    GROUP BY ALL
), reach AS (
    SELECT *, grid_lat AS lat, grid_lon AS lon FROM crowded
    UNION
    SELECT reach.grid_lat, reach.grid_lon, reach.crowded_hours, crowded.grid_lat, crowded.grid_lon
    FROM reach JOIN crowded ON abs(crowded.grid_lat - lat) < 0.0015 AND abs(crowded.grid_lon - lon) < 0.0015
)
SELECT grid_lat, grid_lon, crowded_hours, min(lat) AS area_lat, first(lon ORDER BY lat, lon) AS area_lon,
    count(*) AS area_cells
FROM reach GROUP BY ALL"""


def line_corridor_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs of lines that share grid cells, with their overlap as a Jaccard similarity."""
    return network.corridor_overlap(load(spark, data_dir, "ping_history"))


_SERVED = f"""served AS (
    SELECT line_number, grid_lat, grid_lon, count(*) OVER (PARTITION BY line_number) AS cells
    FROM {sql.PLAUSIBLE_PINGS} WHERE line_number IS NOT NULL GROUP BY 1, 2, 3 HAVING count(*) >= 3
)"""

LINE_CORRIDOR_OVERLAP_SQL = f"""
WITH {_SERVED}
SELECT a.line_number AS line_a, b.line_number AS line_b, count(*) AS shared_cells, a.cells AS cells_a,
    b.cells AS cells_b, count(*) / (a.cells + b.cells - count(*)) AS overlap
FROM served AS a JOIN served AS b USING (grid_lat, grid_lon)
WHERE a.line_number < b.line_number GROUP BY 1, 2, 4, 5"""


def line_network_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group lines into connected components, linking lines that share a grid cell."""
    return network.line_networks(load(spark, data_dir, "ping_history"))


LINE_NETWORK_GROUPS_SQL = f"""
WITH RECURSIVE {_SERVED}, meetings AS (
    SELECT DISTINCT a.line_number, b.line_number AS other FROM served AS a JOIN served AS b USING (grid_lat, grid_lon)
), reach AS (
    SELECT * FROM meetings
    UNION
    SELECT reach.line_number, meetings.other FROM reach JOIN meetings ON reach.other = meetings.line_number
)
SELECT * FROM (SELECT line_number, min(other) AS network, count(*) AS network_lines FROM reach GROUP BY 1)
JOIN (SELECT line_number, count(*) - 1 AS lines_met FROM meetings GROUP BY 1) USING (line_number)"""
