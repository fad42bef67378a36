"""Tests for approximate and nondeterministic queries, checked against brute-force reference results."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import DataFrame

from fleetwake.queries import audits, fleet, gold, live, maps, silver, sql
from fleetwake.queries.feed import PUBLISHED_MESSAGES_SQL
from fleetwake.schemas import PING_KEY
from tests.compare import (
    assert_matches_sql,
    assert_rows_equal,
    collect_sorted_rows,
    run_sql,
)


def assert_estimates(
    actual_df: DataFrame, data_dir: str, reference_sql: str, estimated: int = 1
) -> None:
    """Assert that the last ``estimated`` columns are within tolerance of the reference and the rest match exactly."""
    actual = actual_df.toArrow()
    expected = run_sql(data_dir, reference_sql)
    assert_rows_equal(
        actual.select(actual.column_names[:-estimated]),
        expected.select(expected.column_names[:-estimated]),
    )
    for actual_row, expected_row in zip(
        collect_sorted_rows(actual), collect_sorted_rows(expected)
    ):
        for estimate, count in zip(actual_row[-estimated:], expected_row[-estimated:]):
            assert abs(estimate - count) <= (max(2, 0.15 * count) if count else 0), (
                actual_row,
                expected_row,
            )


def assert_quantiles(actual_df: DataFrame, data_dir: str, reference_sql: str) -> None:
    """Assert that the last three columns approximate p50, p90 and p99 of the sorted list ending each reference row."""
    actual_rows = collect_sorted_rows(actual_df)
    expected_rows = collect_sorted_rows(run_sql(data_dir, reference_sql))
    assert [row[:-3] for row in actual_rows] == [row[:-1] for row in expected_rows]
    for row, (*_, values) in zip(actual_rows, expected_rows):
        for probability, quantile in zip((0.5, 0.9, 0.99), row[-3:]):
            min_rank = math.floor((probability - 0.005) * len(values))
            max_rank = math.ceil((probability + 0.005) * len(values))
            assert quantile in values[max(min_rank, 1) - 1 : max_rank]


def test_operational_stats_job_estimates_vehicle_counts_for_last_written_day(
    spark, awkward_data
):
    assert_estimates(
        gold.gold_operational_stats_job(spark, awkward_data),
        awkward_data,
        gold.STATS_ORDERED_SQL,
    )


def test_heatmap_job_estimates_line_counts_for_last_written_day(spark, awkward_data):
    assert_estimates(
        gold.gold_spatial_heatmap_job(spark, awkward_data),
        awkward_data,
        gold.GRID_HOUR_DENSITY_SQL,
    )


def test_streaming_heatmap_estimates_line_counts_across_batches(spark, awkward_data):
    assert_estimates(
        live.stream_heatmap(spark, awkward_data), awkward_data, gold.HEATMAP_HISTORY_SQL
    )


def test_approx_distinct_vehicle_counts_are_within_tolerance(spark, awkward_data):
    actual_df = gold.approx_distinct(spark, awkward_data)
    reference_sql = f"""
        SELECT date, hour_of_day, count(DISTINCT vehicle_id) AS vehicles, vehicles AS again
        FROM {sql.PINGS} GROUP BY date, hour_of_day"""
    assert_estimates(
        actual_df.select("date", "hour_of_day", "exact_vehicles", "estimated_vehicles"),
        awkward_data,
        reference_sql,
    )


def test_sketches_estimate_daily_and_three_day_vehicle_counts(spark, awkward_data):
    reference_sql = f"""
        SELECT day, line, count(*) FILTER (date = day) AS pings,
            count(DISTINCT vehicle_id) FILTER (date = day) AS one_day, count(DISTINCT vehicle_id) AS three_days
        FROM (SELECT DISTINCT date AS day, line_number AS line FROM {sql.PINGS})
        JOIN {sql.PINGS} ON line IS NOT DISTINCT FROM line_number AND date BETWEEN day - 2 AND day GROUP BY ALL"""
    assert_estimates(
        fleet.vehicle_count_summaries(spark, awkward_data),
        awkward_data,
        reference_sql,
        estimated=2,
    )


def test_latency_quantiles_are_within_rank_tolerance(spark, awkward_data):
    reference_sql = f"""
        SELECT stage, broker_hour, count(*), max(delay), list(delay ORDER BY delay)
        FROM (
            SELECT date_trunc('hour', event_timestamp) AS broker_hour, unnest(['landing', 'transmission']) AS stage,
                unnest([floor(epoch(ingestion_time)) - floor(epoch(event_timestamp)),
                        floor(epoch(event_timestamp)) - epoch(signal_timestamp)]) AS delay
            FROM {sql.BRONZE})
        WHERE delay IS NOT NULL GROUP BY ALL"""
    assert_quantiles(
        audits.feed_latency_quantiles(spark, awkward_data), awkward_data, reference_sql
    )


def test_density_quantiles_are_within_rank_tolerance(spark, awkward_data):
    reference_sql = f"""
        SELECT hour_of_day, count(*), count(*) FILTER (traffic_density >= 50), max(traffic_density),
            list(traffic_density ORDER BY traffic_density)
        FROM {sql.DATED_HEATMAP} GROUP BY ALL"""
    assert_quantiles(
        maps.density_cutoff_quantiles(spark, awkward_data), awkward_data, reference_sql
    )


@pytest.mark.parametrize(
    ("query", "clock"),
    [
        (silver.silver_clean_job, sql.NOW),
        (silver.stream_continuous_silver, "ingestion_time"),
    ],
)
def test_streaming_silver_deduplicates_to_one_valid_source_row_per_key(
    spark, awkward_data, query, clock
):
    actual = query(spark, awkward_data).toArrow()
    valid_pings_sql = f"{silver.PING_NORMALIZE_SQL} WHERE {sql.is_valid_ping(clock)}"
    keys_sql = f"SELECT DISTINCT vehicle_id, signal_timestamp FROM ({valid_pings_sql})"
    assert_matches_sql(actual.select(PING_KEY), awkward_data, keys_sql)
    valid_pings = run_sql(awkward_data, valid_pings_sql).cast(actual.schema)
    assert set(map(repr, collect_sorted_rows(actual))) <= set(
        map(repr, collect_sorted_rows(valid_pings))
    )


def test_compaction_writes_one_file_per_day_and_preserves_data(spark, awkward_data):
    report = silver.silver_compaction(spark, awkward_data).toArrow()
    daily_summary_sql = f"""
        SELECT date, count(*) AS pings, count(DISTINCT vehicle_id) AS vehicles, count(DISTINCT line_number) AS lines,
            min(signal_timestamp) AS first_signal, max(signal_timestamp) AS last_signal
        FROM {sql.PINGS} GROUP BY ALL"""
    assert_matches_sql(
        report.drop_columns(["files_before", "files_after"]),
        awkward_data,
        daily_summary_sql,
    )
    assert set(report["files_after"].to_pylist()) == {1}
    assert max(report["files_before"].to_pylist()) > 1


def test_snapshots_to_gold_counts_every_valid_ping_in_both_gold_tables(
    spark, awkward_data
):
    report = gold.snapshots_to_gold_run(spark, awkward_data).toArrow()
    reconciliation_sql = rf"""
        SELECT CAST(time_text[12:13] AS INTEGER) AS hour_of_day, count(*) AS silver_pings,
            count(DISTINCT vehicle_id) AS vehicles, count(*) AS stats_pings, count(*) AS heatmap_pings
        FROM (
            SELECT DISTINCT vehicle_id, time_text FROM ({PUBLISHED_MESSAGES_SQL})
            WHERE {sql.HAS_COORDINATES} AND regexp_full_match(time_text, '2025-11-20 \d\d:\d\d:\d\d'))
        GROUP BY ALL"""
    assert_matches_sql(
        report.drop_columns(["stats_rows", "heatmap_rows"]),
        awkward_data,
        reconciliation_sql,
    )
    for row in report.to_pylist():
        assert (
            1 <= row["stats_rows"] <= row["silver_pings"]
            and 1 <= row["heatmap_rows"] <= row["silver_pings"]
        )


def test_cells_are_assigned_to_nearest_centroid(spark, awkward_data):
    actual = np.array(
        collect_sorted_rows(maps.cell_profile_clusters(spark, awkward_data))
    )
    cells_sql = f"SELECT grid_lat, grid_lon, list(hour_of_day) FROM {sql.PLAUSIBLE_PINGS} GROUP BY ALL HAVING count(*) >= 20"
    counts = np.array(
        [
            np.bincount(hours, minlength=24)
            for *_, hours in collect_sorted_rows(run_sql(awkward_data, cells_sql))
        ]
    )
    profiles = counts / counts.sum(axis=1, keepdims=True)
    cluster_ids = actual[:, 4].astype(int)

    assert actual[:, 2].tolist() == counts.sum(axis=1).tolist()
    assert actual[:, 3].tolist() == counts.argmax(axis=1).tolist()
    assert set(cluster_ids) == {0, 1, 2, 3}
    centroids = np.array(
        [profiles[cluster_ids == cluster_id].mean(axis=0) for cluster_id in range(4)]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert actual[:, 5] == pytest.approx(
        distances[np.arange(len(actual)), cluster_ids], abs=1e-9
    )
    assert np.mean(actual[:, 5] <= distances.min(axis=1) + 1e-9) >= 0.95
