"""Tests for persisted job output, including after reruns."""

from __future__ import annotations

import math
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from fleetwake import schemas
from fleetwake.ml.drift import compute_density_drift
from fleetwake.ml.training_set import eligible_rows, is_training_row, train_test_split
from fleetwake.plans import gold
from fleetwake.plans.compaction import compact_pings, files_per_day
from fleetwake.plans.runs import snapshots_to_gold
from fleetwake.plans.silver import merge_backfill, quarantine_bronze, store_pings
from fleetwake.queries.dataset import DAY_BEFORE, FRESH_AT_CLOCK, REPORTING_DAY, load
from fleetwake.schemas import PING_COLUMNS
from fleetwake.sources.tables import Table, append_table, read_table
from tests.compare import assert_rows_equal
from tests.made_up import Ping, utc_time, make_bronze_df, make_ping_df


def test_operational_stats_are_written_sorted_by_hour_and_line(spark, lake):
    pings = [
        Ping(line=line, time=utc_time(plus=3_600 * hour))
        for hour in (1, 0)
        for line in ("N08", "9", None, "10")
    ]
    gold.build_operational_stats(
        make_ping_df(spark, pings), lake.operational_stats, REPORTING_DAY
    )
    stored_keys = [
        (row.hour_of_day, row.line_number)
        for row in read_table(spark, lake.operational_stats).collect()
    ]
    assert stored_keys == [
        (hour, line) for hour in (8, 9) for line in (None, "10", "9", "N08")
    ]


def test_rerun_day_overwrites_target_partition_even_when_result_is_empty(spark, lake):
    history_table = lake.stats_history
    previous_day_ping = Ping(time=utc_time(day=19))
    gold.build_history(
        make_ping_df(spark, [previous_day_ping, Ping()]),
        history_table,
        gold.exact_line_stats,
    )

    gold.rerun_day(
        make_ping_df(spark, [Ping(line="10")]),
        history_table,
        gold.exact_line_stats,
        REPORTING_DAY,
    )
    assert_rows_equal(
        read_table(spark, history_table),
        [(DAY_BEFORE, 8, "9", 1, 1), (REPORTING_DAY, 8, "10", 1, 1)],
    )
    gold.rerun_day(
        make_ping_df(spark, [previous_day_ping]),
        history_table,
        gold.exact_line_stats,
        REPORTING_DAY,
    )
    assert_rows_equal(read_table(spark, history_table), [(DAY_BEFORE, 8, "9", 1, 1)])


def test_refresh_rewrites_only_affected_partitions_and_is_idempotent(spark, lake):
    existing_pings = [Ping(time=utc_time(day=day)) for day in (18, 19, 20)]
    late_pings = [Ping(time=utc_time(day=day, plus=1)) for day in (18, 20)]
    history_table = lake.stats_history
    pings_df = make_ping_df(spark, existing_pings + late_pings)
    gold.build_history(
        make_ping_df(spark, existing_pings), history_table, gold.exact_line_stats
    )
    unaffected_partition = Path(history_table.path, f"date={DAY_BEFORE}")
    files_before = set(unaffected_partition.iterdir())

    for batch in (late_pings, late_pings, []):
        gold.refresh_affected_days(
            pings_df, make_ping_df(spark, batch), history_table, gold.exact_line_stats
        )
        assert_rows_equal(
            read_table(spark, history_table), gold.exact_line_stats(pings_df)
        )
    assert set(unaffected_partition.iterdir()) == files_before


def test_export_frames_removes_stale_partitions(spark, lake):
    pings_df = make_ping_df(
        spark, [Ping(time=utc_time(f"0{hour}:00:00")) for hour in (1, 2, 3)]
    )
    for hours in ([1, 2], [2, 3, 4]):
        gold.export_frames(pings_df, lake.density_frames, REPORTING_DAY, hours)
    partitions = {
        path.name for path in Path(lake.density_frames.path).iterdir() if path.is_dir()
    }
    assert partitions == {"hour_of_day=2", "hour_of_day=3"}


def test_every_bronze_row_is_either_accepted_or_quarantined(spark, lake):
    valid_records = [Ping(), Ping()]
    invalid_records = [None, "junk", "junk", Ping(lat=None)]
    quarantine_bronze(
        make_bronze_df(spark, valid_records + invalid_records),
        lake.accepted,
        lake.quarantine,
        FRESH_AT_CLOCK,
    )
    assert_rows_equal(
        read_table(spark, lake.accepted), make_bronze_df(spark, valid_records)
    )
    assert_rows_equal(
        read_table(spark, lake.quarantine).drop("reason"),
        make_bronze_df(spark, invalid_records),
    )


def test_merge_backfill_is_idempotent_and_preserves_existing_pings(spark, lake):
    existing_pings = [Ping(), Ping(vehicle=None)]
    missing_pings = [Ping(vehicle=None, time=utc_time(day=19)), Ping(vehicle="2")]
    store_pings(make_ping_df(spark, existing_pings), lake.silver_archive)
    backfill_df = make_ping_df(
        spark,
        [ping._replace(line="other") for ping in existing_pings]
        + missing_pings * 2
        + [Ping(time=None)],
    )
    for _ in range(2):
        merge_backfill(backfill_df, lake.silver_archive, FRESH_AT_CLOCK)
        assert_rows_equal(
            read_table(spark, lake.silver_archive).select(*PING_COLUMNS),
            existing_pings + missing_pings,
        )


def test_compaction_splits_large_partition_into_multiple_files_and_preserves_rows(
    spark, lake
):
    source = Table(lake.path("appended"), schemas.PING)
    pings = [Ping(vehicle=str(n), time=utc_time(plus=n)) for n in range(3_000)] + [
        Ping(None, lat=math.nan, time=utc_time(day=19))
    ]
    append_table(make_ping_df(spark, pings).repartition(12), source)
    source_bytes = sum(
        file.stat().st_size for file in Path(source.path).glob("*.parquet")
    )

    # The day's data exceeds this target size only because of small-file overhead.
    compact_pings(spark, source, lake.silver, target_file_bytes=source_bytes * 9 // 10)
    (compacted_file,) = Path(lake.silver.partition_folder(REPORTING_DAY)).glob(
        "*.parquet"
    )

    compact_pings(
        spark,
        source,
        lake.silver_archive,
        target_file_bytes=compacted_file.stat().st_size * 2 // 5,
    )
    compacted_df = read_table(spark, lake.silver_archive)
    assert_rows_equal(
        files_per_day(compacted_df).select("date", "files"),
        [(DAY_BEFORE, 1), (REPORTING_DAY, 3)],
    )
    assert_rows_equal(compacted_df.select(*PING_COLUMNS), pings)
    assert_rows_equal(read_table(spark, source), pings)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        compact_pings(spark, source, lake.silver_archive)


def test_pipeline_fails_fast_on_missing_settings(spark, lake):
    with pytest.raises(ValueError, match="Missing setting: landing, day"):
        snapshots_to_gold(spark, "", lake, None)
    assert not Path(lake.root).exists()


@pytest.fixture
def labels(spark, awkward_data):
    return load(spark, awkward_data, "density_labels")
