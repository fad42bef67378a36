"""Tests that every query with an exact result matches its reference SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from fleetwake.queries import (
    audits,
    density,
    feed,
    fleet,
    gold,
    live,
    maps,
    silver,
    tracks,
    upkeep,
)
from tests.compare import assert_matches_sql, executed_plan

STATEMENTS = {
    feed.snapshot_scan: feed.SNAPSHOT_SCAN_SQL,
    feed.snapshot_split: feed.SNAPSHOT_SPLIT_SQL,
    feed.snapshot_publish_job: feed.PUBLISHED_MESSAGES_SQL,
    feed.raw_landing: feed.LANDED_MESSAGES_SQL,
    feed.bronze_ingest_job: feed.LANDED_MESSAGES_SQL,
    silver.payload_parse: silver.PAYLOAD_PARSE_SQL,
    silver.ping_normalize: silver.PING_NORMALIZE_SQL,
    silver.coordinate_filter: silver.COORDINATE_FILTER_SQL,
    silver.freshness_filter: silver.FRESHNESS_FILTER_SQL,
    silver.ping_dedupe: silver.PING_DEDUPE_SQL,
    silver.clean_pings: silver.CLEAN_PINGS_SQL,
    silver.silver_batch_rebuild: silver.CLEAN_PINGS_SQL,
    silver.bronze_history_replay: silver.REPLAYED_PINGS_SQL,
    silver.silver_scheduled_restarts: silver.APPENDING_RUNS_SQL,
    silver.ping_quarantine: silver.PING_QUARANTINE_SQL,
    silver.silver_backfill_merge: silver.BACKFILLED_PINGS_SQL,
    upkeep.silver_maintenance_run: upkeep.MAINTAINED_SILVER_SQL,
    upkeep.silver_retention_job: upkeep.RETAINED_STATS_SQL,
    gold.day_filter: gold.DAY_FILTER_SQL,
    gold.time_buckets: gold.TIME_BUCKETS_SQL,
    gold.grid_snap: gold.GRID_SNAP_SQL,
    gold.line_hour_stats: gold.LINE_HOUR_STATS_SQL,
    gold.grid_hour_density: gold.GRID_HOUR_DENSITY_SQL,
    gold.stats_ordered: gold.STATS_ORDERED_SQL,
    gold.gold_catalog_job: gold.GOLD_HOURLY_TOTALS_SQL,
    gold.gold_failure_recovery: gold.GOLD_PHASE_TOTALS_SQL,
    gold.line_hour_stats_history: gold.LINE_STATS_HISTORY_SQL,
    gold.grid_hour_density_history: gold.HEATMAP_HISTORY_SQL,
    gold.gold_late_data_refresh: gold.REFRESHED_STATS_SQL,
    fleet.stats_preview: fleet.STATS_PREVIEW_SQL,
    fleet.peak_vehicles: fleet.PEAK_VEHICLES_SQL,
    fleet.busiest_lines: fleet.BUSIEST_LINES_SQL,
    fleet.fleet_by_hour: fleet.FLEET_BY_HOUR_SQL,
    fleet.line_slice: fleet.LINE_SLICE_SQL,
    fleet.feed_local_time_stats: fleet.LOCAL_HOUR_STATS_SQL,
    fleet.fleet_rollup: fleet.FLEET_ROLLUP_SQL,
    fleet.peak_concurrent_vehicles: fleet.PEAK_CONCURRENT_VEHICLES_SQL,
    fleet.line_service_change: fleet.LINE_SERVICE_CHANGE_SQL,
    maps.density_frames: maps.DENSITY_FRAMES_SQL,
    maps.heatmap_zoom_levels: maps.HEATMAP_ZOOM_LEVELS_SQL,
    maps.hourly_hotspots: maps.HOURLY_HOTSPOTS_SQL,
    maps.heatmap_smoothing: maps.HEATMAP_SMOOTHING_SQL,
    maps.zone_observed_density: maps.ZONE_OBSERVED_DENSITY_SQL,
    maps.depot_areas: maps.DEPOT_AREAS_SQL,
    maps.line_corridor_overlap: maps.LINE_CORRIDOR_OVERLAP_SQL,
    maps.line_network_groups: maps.LINE_NETWORK_GROUPS_SQL,
    audits.snapshot_poll_audit: audits.SNAPSHOT_POLL_AUDIT_SQL,
    audits.message_offset_gaps: audits.MESSAGE_OFFSET_GAPS_SQL,
    audits.feed_outages: audits.FEED_OUTAGES_SQL,
    audits.payload_schema_drift: audits.PAYLOAD_SCHEMA_DRIFT_SQL,
    audits.duplicate_ping_report: audits.DUPLICATE_PING_REPORT_SQL,
    audits.vehicle_clock_faults: audits.VEHICLE_CLOCK_FAULTS_SQL,
    audits.layer_reconciliation: audits.LAYER_RECONCILIATION_SQL,
    tracks.vehicle_runs: tracks.VEHICLE_RUNS_SQL,
    tracks.parked_episodes: tracks.PARKED_EPISODES_SQL,
    tracks.moving_density: tracks.MOVING_DENSITY_SQL,
    tracks.line_hour_speed: tracks.LINE_HOUR_SPEED_SQL,
    tracks.vehicle_daily_usage: tracks.VEHICLE_DAILY_USAGE_SQL,
    tracks.congestion_map: tracks.CONGESTION_MAP_SQL,
    tracks.cell_flows: tracks.CELL_FLOWS_SQL,
    tracks.timelapse_positions: tracks.TIMELAPSE_POSITIONS_SQL,
    tracks.vehicle_bunching: tracks.VEHICLE_BUNCHING_SQL,
    tracks.gps_track_cleaning: tracks.POSITION_ERRORS_SQL,
    tracks.line_label_repair: tracks.REPAIRED_LINES_SQL,
    live.stream_line_hour_stats: live.LIVE_LINE_STATS_SQL,
    live.stream_latest_positions: live.LATEST_POSITIONS_SQL,
    live.stream_active_vehicles: live.ACTIVE_VEHICLES_SQL,
    live.stream_signal_gaps: live.SIGNAL_GAPS_SQL,
    density.depot_filter: density.DEPOT_FILTER_SQL,
    density.training_rows: density.TRAINING_ROWS_SQL,
    density.feature_vectors: density.FEATURE_VECTORS_SQL,
    density.training_set_split: density.TRAINING_SET_SPLIT_SQL,
    density.split_counts: density.SPLIT_COUNTS_SQL,
    density.density_baseline_run_log: density.BASELINE_RUN_LOG_SQL,
    density.density_drift: density.DENSITY_DRIFT_SQL,
}

# Physical operators that compare all pairs of rows or run row-at-a-time Python UDFs.
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


@pytest.fixture
def written_plans(spark, monkeypatch) -> list[str]:
    """Capture the physical plan of every DataFrame written in a test, as a materialised result's plan is only a scan."""
    plans, df_class = [], type(spark.range(0))
    original_getter = df_class.write.fget

    def capture_plan(df: DataFrame) -> DataFrameWriter:
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_getter(df)

    monkeypatch.setattr(df_class, "write", property(capture_plan))
    return plans


@pytest.mark.parametrize("data_set", ["recorded_data", "awkward_data"])
@pytest.mark.parametrize("query", STATEMENTS, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, request, written_plans, query, data_set):
    data_dir = request.getfixturevalue(data_set)
    result_df = query(spark, data_dir)
    assert_matches_sql(result_df, data_dir, STATEMENTS[query])
    plans = "".join([*written_plans, executed_plan(result_df)])
    assert not [node for node in UNSCALABLE_OPERATORS if node in plans]
