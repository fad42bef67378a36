"""DuckDB SQL fragments shared by the queries."""

from __future__ import annotations

from fleetwake.queries.dataset import CLOCK, REPORTING_DAY
from fleetwake.schemas import PING_COLUMNS

DAY = f"DATE '{REPORTING_DAY}'"
NOW = f"TIMESTAMPTZ '{CLOCK}'"
PING = ", ".join(PING_COLUMNS)

DATE = "CAST(timezone('UTC', signal_timestamp) AS DATE)"
HOUR = "CAST(hour(timezone('UTC', signal_timestamp)) AS INTEGER)"
HAS_COORDINATES = "latitude IS NOT NULL AND longitude IS NOT NULL"
PLAUSIBLE = "(abs(latitude) <= 90 AND abs(longitude) <= 180 AND NOT (latitude = 0 AND longitude = 0))"
DEDUPE_CONDITION = """row_number() OVER (PARTITION BY vehicle_id, signal_timestamp
    ORDER BY ingestion_time, latitude, longitude, line_number NULLS LAST, brigade NULLS LAST) = 1"""


def snap_to_grid(degrees: str, decimals: int = 3) -> str:
    """Build an expression that rounds a coordinate using decimal arithmetic."""
    as_decimal = f"TRY_CAST(CAST({degrees} AS VARCHAR) AS DECIMAL(38, 24))"
    return f"coalesce(CAST(round({as_decimal}, {decimals}) AS DOUBLE), {degrees})"


def distance_metres(lat_a: str, lon_a: str, lat_b: str, lon_b: str) -> str:
    """Build an expression for the haversine distance between two points, in metres."""
    return f"""(2 * 6371000 * asin(least(1, sqrt(pow(sin(radians({lat_b} - {lat_a}) / 2), 2)
        + cos(radians({lat_a})) * cos(radians({lat_b})) * pow(sin(radians({lon_b} - {lon_a}) / 2), 2)))))"""


def seconds_between(start: str, end: str) -> str:
    """Build an expression for the seconds elapsed between two timestamps."""
    return f"((epoch_us({end}) - epoch_us({start})) / 1e6)"


def freshness_cutoff(as_of: str, zone: str = "UTC") -> str:
    """Build an expression for midnight three days before the date of ``as_of`` in the given time zone."""
    return f"timezone('{zone}', CAST(CAST(timezone('{zone}', {as_of}) AS DATE) - 3 AS TIMESTAMP))"


def is_valid_ping(as_of: str = NOW, zone: str = "UTC") -> str:
    """Build the cleansing predicate: a ping must have both coordinates and a fresh signal timestamp."""
    return f"coalesce({HAS_COORDINATES} AND signal_timestamp BETWEEN {freshness_cutoff(as_of, zone)} AND {as_of}, false)"


def json_object(text: str) -> str:
    """Build an expression that yields ``text`` if it is a valid JSON object, and null otherwise."""
    return f"(CASE WHEN json_valid({text}) THEN CASE WHEN json_type({text}) = 'OBJECT' THEN {text} END END)"


def parsed(source: str, zone: str = "UTC") -> str:
    """Build a subquery that parses ``json_body`` in ``source``, adding the payload as ``doc`` plus its fields."""

    def extract_coordinate(field: str) -> str:
        return f"""CASE WHEN json_type(doc, '$.{field}') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            OR (doc ->> '$.{field}') = 'NaN' THEN CAST(doc ->> '$.{field}' AS DOUBLE) END"""

    return rf"""(
        SELECT *, doc ->> '$.Lines' AS line_number, doc ->> '$.VehicleNumber' AS vehicle_id,
            doc ->> '$.Brigade' AS brigade, doc ->> '$.Time' AS time_text,
            {extract_coordinate("Lat")} AS latitude, {extract_coordinate("Lon")} AS longitude,
            CASE WHEN regexp_full_match(doc ->> '$.Time', '\d{{4}}-\d\d-\d\d \d\d:\d\d:\d\d')
                THEN timezone('{zone}', try_strptime(doc ->> '$.Time', '%Y-%m-%d %H:%M:%S')) END AS signal_timestamp
        FROM (SELECT *, {json_object("json_body")} AS doc FROM {source}))"""


BRONZE = parsed("bronze_pings")

PINGS = f"""(
    SELECT *, {DATE} AS date, {HOUR} AS hour_of_day, {snap_to_grid("latitude")} AS grid_lat, {snap_to_grid("longitude")} AS grid_lon
    FROM ping_history)"""

PLAUSIBLE_PINGS = f"(SELECT * FROM {PINGS} WHERE {PLAUSIBLE})"

LINE_STATS = f"""(
    SELECT date, hour_of_day, line_number,
        count(*) AS total_signals_count, count(DISTINCT vehicle_id) AS active_vehicles_count
    FROM {PINGS} GROUP BY ALL)"""

DENSITY_MEASURES = (
    "count(*) AS traffic_density, count(DISTINCT line_number) AS distinct_lines_count"
)

DATED_HEATMAP = f"(SELECT date, grid_lat, grid_lon, hour_of_day, {DENSITY_MEASURES} FROM {PINGS} GROUP BY ALL)"
