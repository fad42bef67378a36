"""Tests that queries which write tables, iterate or fit models handle empty input."""

from __future__ import annotations

import pytest

from fleetwake.queries import density, feed, gold, live, maps, silver, tracks, upkeep
from tests.compare import assert_rows_equal

QUERIES = [
    feed.bronze_ingest_job,
    silver.silver_clean_job,
    silver.silver_backfill_merge,
    silver.silver_compaction,
    upkeep.silver_maintenance_run,
    upkeep.silver_retention_job,
    gold.gold_failure_recovery,
    gold.gold_late_data_refresh,
    gold.snapshots_to_gold_run,
    live.stream_signal_gaps,
    maps.cell_profile_clusters,
    maps.line_network_groups,
    maps.zone_observed_density,
    tracks.gps_track_cleaning,
    tracks.stop_travel_times,
    tracks.zone_arrival_forecast,
    density.density_training_job,
    density.density_history_forecast,
]


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_empty_input_returns_no_rows(spark, empty_data, query):
    assert query(spark, empty_data).isEmpty()


def test_retraining_keeps_incumbent_when_no_model_is_trained(spark, empty_data):
    comparison_df = density.density_model_retraining(spark, empty_data)
    assert_rows_equal(
        comparison_df,
        [
            ("incumbent", 0, 0, None, None, True),
            ("challenger", 0, 0, None, None, False),
        ],
    )
