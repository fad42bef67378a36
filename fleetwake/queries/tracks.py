"""Queries over per-vehicle GPS tracks."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fleetwake.ml.tracking import ModelRegistry
from fleetwake.operators import bunching, headways, movement, routes, stops
from fleetwake.plans.silver import clean_tracks, repair_lines
from fleetwake.plans.training import run_arrival_forecast
from fleetwake.queries import sql
from fleetwake.queries.dataset import REPORTING_DAY, load, scratch_lake
from fleetwake.sources.scratch import materialize

_TRACKED_PINGS = f"(SELECT * FROM {sql.PLAUSIBLE_PINGS} WHERE vehicle_id IS NOT NULL)"
_TRACK_WINDOW = "WINDOW track AS (PARTITION BY vehicle_id ORDER BY signal_timestamp)"
_GAP = sql.seconds_between("lag(signal_timestamp) OVER track", "signal_timestamp")
_STEPS = f"""(
    SELECT *, {sql.distance_metres("last_lat", "last_lon", "latitude", "longitude")} AS metres
    FROM (
        SELECT *, {_GAP} AS gap, lag(line_number) OVER track AS last_line,
            lag(latitude) OVER track AS last_lat, lag(longitude) OVER track AS last_lon
        FROM {_TRACKED_PINGS} {_TRACK_WINDOW})
    WHERE gap <= 300)"""


def _sessionize_sql(source: str, key_expr: str) -> str:
    return f"""(
        SELECT *, count(*) FILTER (continues IS NOT TRUE) OVER track AS spell
        FROM (SELECT *, {_GAP} <= 600 AND {key_expr} = lag({key_expr}) OVER track AS continues FROM {source} {_TRACK_WINDOW})
        {_TRACK_WINDOW})"""


def vehicle_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each vehicle's pings into continuous runs on a single line."""
    return movement.vehicle_runs(load(spark, data_dir, "ping_history"))


VEHICLE_RUNS_SQL = f"""
WITH on_line AS (SELECT * FROM ping_history WHERE vehicle_id IS NOT NULL AND line_number IS NOT NULL)
SELECT vehicle_id, line_number, min(signal_timestamp) AS run_start, max(signal_timestamp) AS run_end,
    count(*) AS pings, count(DISTINCT brigade) AS brigades
FROM {_sessionize_sql("on_line", "line_number")} GROUP BY vehicle_id, line_number, spell"""


def parked_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intervals and grid cells in which vehicles were stationary for at least ten minutes."""
    return movement.parked_episodes(load(spark, data_dir, "ping_history"))


PARKED_EPISODES_SQL = f"""
SELECT vehicle_id, grid_lat, grid_lon, min(signal_timestamp) AS parked_from, max(signal_timestamp) AS parked_until,
    count(*) AS pings
FROM {_sessionize_sql(_TRACKED_PINGS, "[grid_lat, grid_lon]")} GROUP BY vehicle_id, grid_lat, grid_lon, spell
HAVING {sql.seconds_between("parked_from", "parked_until")} >= 600"""


def moving_density(
    spark: SparkSession, data_dir: str, day: date = REPORTING_DAY
) -> DataFrame:
    """Compute traffic density for ``day``, split into moving and stationary pings."""
    return movement.moving_density(load(spark, data_dir, "ping_history"), day)


MOVING_DENSITY_SQL = f"""
SELECT grid_lat, grid_lon, hour_of_day, count(*) FILTER (speed >= 0.5) AS moving_pings,
    count(*) FILTER (speed < 0.5) AS standing_pings, count(*) FILTER (speed IS NULL) AS unknown_pings,
    count(*) AS traffic_density
FROM {_TRACKED_PINGS} LEFT JOIN (SELECT vehicle_id, signal_timestamp, metres / gap AS speed FROM {_STEPS})
    USING (vehicle_id, signal_timestamp)
WHERE date = {sql.DAY} GROUP BY ALL"""


def line_hour_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute distance driven and average speed per line, date and hour."""
    return movement.line_hour_speed(load(spark, data_dir, "ping_history"))


LINE_HOUR_SPEED_SQL = f"""
SELECT date, hour_of_day, line_number, count(*) AS legs, sum(metres) / 1000 AS distance_km,
    sum(gap) AS duration_seconds, 3.6 * sum(metres) / sum(gap) AS speed_kmh
FROM {_STEPS} WHERE line_number = last_line AND 3.6 * metres / gap <= 120 GROUP BY ALL"""


def vehicle_daily_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily distance, moving time and stationary time per vehicle, for maintenance planning."""
    return movement.daily_usage(load(spark, data_dir, "ping_history"))


VEHICLE_DAILY_USAGE_SQL = f"""
WITH legs AS (SELECT vehicle_id, signal_timestamp, metres, gap FROM {_STEPS} WHERE 3.6 * metres / gap <= 120)
SELECT date, vehicle_id, min(signal_timestamp) AS first_signal, max(signal_timestamp) AS last_signal,
    count(*) AS pings, count(DISTINCT line_number) AS lines,
    coalesce(sum(metres) FILTER (metres / gap >= 0.5), 0) / 1000 AS distance_km,
    coalesce(sum(gap) FILTER (metres / gap >= 0.5), 0) AS moving_seconds,
    coalesce(sum(gap) FILTER (metres / gap < 0.5), 0) AS standing_seconds
FROM {_TRACKED_PINGS} LEFT JOIN legs USING (vehicle_id, signal_timestamp) GROUP BY ALL"""


def congestion_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute delay per grid cell and hour of day, relative to the cell's free-flow speed (its fastest hour)."""
    return movement.congestion(load(spark, data_dir, "ping_history"))


CONGESTION_MAP_SQL = f"""
WITH boxes AS (
    SELECT vehicle_id, signal_timestamp, second, second - min(second) OVER behind AS spanned,
        min(latitude) OVER behind AS south, min(longitude) OVER behind AS west,
        max(latitude) OVER behind AS north, max(longitude) OVER behind AS east
    FROM (SELECT *, floor(epoch(signal_timestamp)) AS second FROM {_TRACKED_PINGS})
    WINDOW behind AS (PARTITION BY vehicle_id ORDER BY second RANGE 600 PRECEDING)
), in_service AS (
    SELECT vehicle_id, signal_timestamp FROM boxes
    QUALIFY NOT bool_or(spanned >= 480 AND {sql.distance_metres("south", "west", "north", "east")} <= 75)
        OVER (PARTITION BY vehicle_id ORDER BY second RANGE BETWEEN CURRENT ROW AND 600 FOLLOWING)
), speeds AS (
    SELECT {sql.snap_to_grid("latitude", 2)} AS grid_lat, {sql.snap_to_grid("longitude", 2)} AS grid_lon, hour_of_day,
        count(*) AS legs, 3.6 * sum(metres) / sum(gap) AS speed_kmh
    FROM {_STEPS} JOIN in_service USING (vehicle_id, signal_timestamp)
    WHERE line_number = last_line AND 3.6 * metres / gap <= 120 GROUP BY 1, 2, 3
), fastest AS (
    SELECT grid_lat, grid_lon, max(speed_kmh) AS free_flow_kmh FROM speeds WHERE legs >= 10 GROUP BY ALL
)
SELECT *, 1 - least(speed_kmh, free_flow_kmh) / nullif(free_flow_kmh, 0) AS delay_share
FROM speeds LEFT JOIN fastest USING (grid_lat, grid_lon)"""


def cell_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count movements between coarse grid cells per date and hour."""
    return movement.cell_flows(load(spark, data_dir, "ping_history"))


CELL_FLOWS_SQL = f"""
SELECT date, hour_of_day, {sql.snap_to_grid("last_lat", 2)} AS from_lat, {sql.snap_to_grid("last_lon", 2)} AS from_lon,
    {sql.snap_to_grid("latitude", 2)} AS to_lat, {sql.snap_to_grid("longitude", 2)} AS to_lon,
    count(*) AS moves, count(DISTINCT vehicle_id) AS vehicles
FROM {_STEPS} WHERE from_lat <> to_lat OR from_lon <> to_lon GROUP BY ALL"""


def timelapse_positions(
    spark: SparkSession, data_dir: str, day: date = REPORTING_DAY
) -> DataFrame:
    """Return each vehicle's last known position as of every minute of ``day``."""
    return movement.timelapse_positions(load(spark, data_dir, "ping_history"), day)


TIMELAPSE_POSITIONS_SQL = f"""
WITH frames AS (
    SELECT vehicle_id, timezone('UTC', {sql.DAY} + to_minutes(unnest(range(1440)))) AS frame_time
    FROM (SELECT DISTINCT vehicle_id FROM {_TRACKED_PINGS})
)
SELECT frame_time, frames.vehicle_id, line_number, latitude, longitude,
    CAST(floor({sql.seconds_between("signal_timestamp", "frame_time")}) AS BIGINT) AS age_seconds
FROM frames ASOF JOIN {_TRACKED_PINGS} AS pings ON frames.vehicle_id = pings.vehicle_id AND frame_time >= signal_timestamp
WHERE {sql.seconds_between("signal_timestamp", "frame_time")} <= 120"""


def vehicle_bunching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often vehicles on the same line were within 200 m of each other, per date and hour."""
    return bunching.vehicle_bunching(load(spark, data_dir, "ping_history"))


VEHICLE_BUNCHING_SQL = f"""
WITH seen AS MATERIALIZED (
    SELECT *, date_trunc('minute', signal_timestamp) AS minute FROM {_TRACKED_PINGS} WHERE line_number IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY vehicle_id, minute ORDER BY signal_timestamp DESC) = 1
), near AS (
    SELECT DISTINCT a.vehicle_id, minute, true AS bunched FROM seen AS a JOIN seen AS b USING (line_number, minute)
    WHERE a.vehicle_id <> b.vehicle_id AND {sql.distance_metres("a.latitude", "a.longitude", "b.latitude", "b.longitude")} <= 200
)
SELECT date, hour_of_day, line_number, count(*) AS sightings, count(bunched) AS bunched_sightings,
    count(bunched) / count(*) AS bunched_share
FROM seen LEFT JOIN near USING (vehicle_id, minute) GROUP BY ALL"""


def line_route_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each line's typical route as ordered waypoints, with stops flagged."""
    return routes.route_shapes(load(spark, data_dir, "ping_history"))


def route_adherence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure off-route pings and driving against each line's inferred route, per date and hour."""
    shapes = materialize(line_route_shapes(spark, data_dir), "routes")
    return stops.route_adherence(load(spark, data_dir, "ping_history"), shapes)


def stop_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle's arrival and departure times at the stops on its line's inferred route."""
    shapes = materialize(line_route_shapes(spark, data_dir), "routes")
    return stops.stop_events(load(spark, data_dir, "ping_history"), shapes)


def stop_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute typical and worst-case travel times between consecutive stops, per hour of day."""
    return stops.travel_times(stop_events(spark, data_dir))


def line_headways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute passenger wait time and the excess caused by irregular headways, per line, date and hour."""
    return headways.line_headways(stop_events(spark, data_dir))


def gps_track_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned tracks and return the pings rejected as invalid positions or GPS jumps."""
    return clean_tracks(
        load(spark, data_dir, "ping_history"), scratch_lake(spark).clean_tracks
    )


_AGE = sql.seconds_between("walk.anchor.at", "ping.signal_timestamp")
_KMH = f"3.6 * {sql.distance_metres('walk.anchor.lat', 'walk.anchor.lon', 'ping.latitude', 'ping.longitude')} / {_AGE}"
POSITION_ERRORS_SQL = f"""
WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT *, row_number() OVER track AS step, {{'at': signal_timestamp, 'lat': latitude, 'lon': longitude}} AS place
    FROM {_TRACKED_PINGS} {_TRACK_WINDOW}
), walk AS (
    SELECT vehicle_id, step, place AS anchor, CAST(NULL AS DOUBLE) AS kmh FROM numbered WHERE step = 1
    UNION ALL
    SELECT ping.vehicle_id, ping.step,
        CASE WHEN {_AGE} <= 600 AND {_KMH} > 120 THEN walk.anchor ELSE ping.place END, {_KMH}
    FROM walk JOIN numbered AS ping ON ping.vehicle_id = walk.vehicle_id AND ping.step = walk.step + 1
)
SELECT vehicle_id, signal_timestamp, latitude, longitude, 'jump' AS reason, kmh AS implied_kmh
FROM walk JOIN numbered USING (vehicle_id, step) WHERE anchor <> place
UNION ALL
SELECT vehicle_id, signal_timestamp, latitude, longitude, 'impossible', NULL
FROM ping_history WHERE NOT {sql.PLAUSIBLE}"""


def line_label_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the repaired table and return the pings with unreliable line labels, along with their repaired labels."""
    return repair_lines(
        load(spark, data_dir, "ping_history"), scratch_lake(spark).repaired_lines
    )


REPAIRED_LINES_SQL = f"""
WITH judged AS MATERIALIZED (
    SELECT vehicle_id, signal_timestamp, line_number, coalesce(line_number <> '' AND (
        line_number = lag(line_number) OVER track AND {_GAP} <= 300
        OR line_number = lead(line_number) OVER track
            AND {sql.seconds_between("signal_timestamp", "lead(signal_timestamp) OVER track")} <= 300), false) AS trusted
    FROM ping_history WHERE vehicle_id IS NOT NULL {_TRACK_WINDOW}
), witnessed AS (
    SELECT ping.vehicle_id, ping.signal_timestamp, ping.line_number,
        CASE WHEN {sql.seconds_between("a.signal_timestamp", "ping.signal_timestamp")} <= 300 THEN a.line_number END AS earlier,
        CASE WHEN {sql.seconds_between("ping.signal_timestamp", "b.signal_timestamp")} <= 300 THEN b.line_number END AS later
    FROM (SELECT * FROM judged WHERE NOT trusted) AS ping
    ASOF LEFT JOIN (SELECT * FROM judged WHERE trusted) AS a
        ON a.vehicle_id = ping.vehicle_id AND ping.signal_timestamp > a.signal_timestamp
    ASOF LEFT JOIN (SELECT * FROM judged WHERE trusted) AS b
        ON b.vehicle_id = ping.vehicle_id AND ping.signal_timestamp < b.signal_timestamp
)
SELECT * EXCLUDE (earlier, later),
    CASE WHEN (earlier <> later) IS NOT TRUE THEN coalesce(earlier, later) END AS repaired_line
FROM witnessed"""


def zone_arrival_forecast(
    spark: SparkSession, data_dir: str, day: date = REPORTING_DAY
) -> DataFrame:
    """Return the actual and predicted time to the vehicle's next city zone for the pings on ``day``."""
    lake = scratch_lake(spark)
    pings = load(spark, data_dir, "ping_history")
    zones = load(spark, data_dir, "city_zones")
    return run_arrival_forecast(
        pings, zones, day, ModelRegistry(spark, lake.arrival_models), lake.run_log
    )


# Covers every forecast column except the prediction.
ACTUAL_ARRIVALS_SQL = f"""
WITH on_line AS (SELECT * FROM {_TRACKED_PINGS} WHERE line_number IS NOT NULL
), runs AS MATERIALIZED (SELECT * FROM {_sessionize_sql("on_line", "(line_number, date)")}
), reached AS (
    SELECT vehicle_id, spell, arrival, min(zone_id) AS zone_id
    FROM (
        SELECT vehicle_id, spell, zone_id, min(signal_timestamp) AS arrival
        FROM runs, (SELECT * FROM city_zones WHERE {sql.PLAUSIBLE}) AS zones
        WHERE {sql.distance_metres("runs.latitude", "runs.longitude", "zones.latitude", "zones.longitude")} <= radius_m
        GROUP BY ALL)
    GROUP BY ALL
)
SELECT runs.vehicle_id, signal_timestamp, zone_id, {sql.seconds_between("signal_timestamp", "arrival")} AS actual_seconds,
    avg(actual_seconds) FILTER (date < {sql.DAY}) OVER () AS baseline_seconds
FROM runs ASOF JOIN reached
    ON runs.vehicle_id = reached.vehicle_id AND runs.spell = reached.spell AND signal_timestamp < arrival
QUALIFY date = {sql.DAY}"""
