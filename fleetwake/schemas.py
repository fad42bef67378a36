"""Declared schemas of the feed and of every stored table, as DDL strings."""

# Fields and timestamp format of a ping payload from the position service.
PAYLOAD_FIELDS = {
    "Lines": "string",
    "Lon": "double",
    "VehicleNumber": "string",
    "Time": "string",
    "Lat": "double",
    "Brigade": "string",
}
PAYLOAD_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
PAYLOAD = ", ".join(f"{name} {data_type}" for name, data_type in PAYLOAD_FIELDS.items())

BRONZE = "json_body string, event_timestamp timestamp, ingestion_time timestamp"
QUARANTINE = f"{BRONZE}, reason string"

# Stored messages are partitioned by UTC landing date.
DATED_BRONZE = f"{BRONZE}, landing_date date"

PING = (
    "line_number string, vehicle_id string, brigade string, latitude double, longitude double, "
    "signal_timestamp timestamp, ingestion_time timestamp"
)
PING_COLUMNS = tuple(field.split()[0] for field in PING.split(","))
PING_KEY = ("vehicle_id", "signal_timestamp")

# Stored pings are partitioned by UTC signal date.
SILVER = f"{PING}, date date"
REPAIRED_PINGS = f"{PING}, original_line string, date date"

# Silver metadata columns. Both are null for pings that were appended by a stream and never rewritten.
BACKFILLED = "backfilled boolean"
COMPACTION = "compaction bigint"

CITY_ZONES = (
    "zone_id bigint, zone_name string, latitude double, longitude double, radius_m int"
)

LINE_STATS = "date date, hour_of_day int, line_number string, total_signals_count bigint, active_vehicles_count bigint"
HEATMAP = "grid_lat double, grid_lon double, hour_of_day int, traffic_density bigint, distinct_lines_count bigint"
DATED_HEATMAP = f"date date, {HEATMAP}"
SKETCHED_HEATMAP = f"{DATED_HEATMAP}, line_sketch binary"
VEHICLE_SKETCHES = "date date, hour_of_day int, line_number string, total_signals_count bigint, vehicle_sketch binary"

LATEST_POSITIONS = (
    "vehicle_id string, signal_timestamp timestamp, line_number string, brigade string, "
    "latitude double, longitude double, vehicle_bucket int"
)
PRESENCE = "date date, hour_of_day int, line_number string, vehicle_id string, step_pings array<bigint>"
LINE_WINDOWS = (
    "window_start timestamp, window_end timestamp, line_number string, "
    "total_signals_count bigint, active_vehicles_count bigint, date date, hour_of_day int"
)
CONTACT_SESSIONS = "vehicle_id string, heard_from timestamp, silent_from timestamp, resumed_at timestamp, resumed_on date"
SCORED_PINGS = (
    "vehicle_id string, signal_timestamp timestamp, grid_lat double, grid_lon double, "
    "hour_of_day int, prediction double"
)

RUN_LOG = (
    "experiment string, run_name string, kind string, entry string, value double, "
    "run_id string, logged_at timestamp"
)
PROMOTIONS = "sequence bigint, version string, promoted_at timestamp"
