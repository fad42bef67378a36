"""Tests for streaming guarantees across micro-batches, restarts and failures."""

from __future__ import annotations

import math
import random
from collections.abc import Sequence
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwake import schemas
from fleetwake.operators.cleanse import Freshness
from fleetwake.plans import live
from fleetwake.plans.gold import exact_dated_heatmap, exact_line_stats
from fleetwake.plans.silver import stream_silver
from fleetwake.schemas import PING_COLUMNS
from fleetwake.sources.tables import (
    Table,
    append_table,
    truncate_partition,
    read_table,
    read_table_stream,
    with_batch_limit,
)
from fleetwake.streaming import upsert
from fleetwake.streaming.distinct import deduplicate_within_batches
from fleetwake.streaming.gaps import find_signal_gaps
from fleetwake.streaming.replay import Replay
from tests.compare import assert_rows_equal
from tests.made_up import Ping, utc_time, make_bronze_df, make_ping_df


@pytest.fixture
def arrive(spark, tmp_path):
    """Provide a function that appends rows to a source table and returns a stream over it."""

    def append_and_stream(rows: DataFrame | Sequence[Ping]) -> DataFrame:
        rows = rows if isinstance(rows, DataFrame) else make_ping_df(spark, rows)
        source_table = Table(str(tmp_path / "inbox"), rows.schema.toDDL())
        append_table(rows.coalesce(1), source_table)
        return read_table_stream(spark, source_table, maxFilesPerTrigger="1")

    return append_and_stream


def test_cleansing_evicts_old_state_without_losing_or_duplicating_valid_pings(
    spark, lake, arrive
):
    first = Ping(time=utc_time("00:00:00", 10), landed=utc_time("00:01:00", 10))
    newer = Ping(time=utc_time("23:59:00", 13), landed=utc_time("23:59:00", 13))
    cutoff_time = utc_time("23:59:59", 13)
    late = first._replace(vehicle="overdue", landed=cutoff_time)
    recent = [
        Ping(time=utc_time(day=day), landed=utc_time(day=day)) for day in (20, 21)
    ]
    future_dated = Ping(time=utc_time(day=30), landed=first.landed)

    for batch in (
        [first, future_dated],
        [newer],
        [first._replace(landed=cutoff_time), late],
        recent[:1],
        recent,
    ):
        bronze_stream = arrive(make_bronze_df(spark, batch))
    query = stream_silver(
        bronze_stream, lake.silver, lake.checkpoint("silver"), Freshness.at_landing()
    )

    assert_rows_equal(
        read_table(spark, lake.silver).select(*PING_COLUMNS),
        [first, newer, late, *recent],
    )
    assert query.lastProgress.stateOperators[0].numRowsTotal == len(recent)


def test_duplicates_are_removed_before_shuffle(spark):
    pings = [Ping()] * 5_000 + [Ping(vehicle=None)] * 2 + [Ping(time=None)]
    assert_rows_equal(
        deduplicate_within_batches(
            make_ping_df(spark, pings).coalesce(1), schemas.PING_KEY
        ),
        list(set(pings)),
    )


@pytest.mark.parametrize(
    ("job", "table_name", "in_one_batch"),
    [
        (live.maintain_line_stats, "live_stats", exact_line_stats),
        (live.maintain_heatmap, "live_heatmap", exact_dated_heatmap),
    ],
    ids=["stats", "heatmap"],
)
def test_crash_during_publish_causes_no_data_loss_or_duplicates(
    spark, lake, arrive, job, table_name, in_one_batch
):
    table = getattr(lake, table_name)
    checkpoint = lake.checkpoint(table_name)
    first_batch = [
        Ping(),
        Ping("untouched", lat=44.0),
        Ping(None, "2", lat=math.nan),
        Ping(time=utc_time(day=19)),
    ]
    failed_batch = [Ping(time=utc_time(plus=5)), Ping(None, "3", lat=math.nan)]
    last_batch = [Ping(time=utc_time(plus=9)), Ping("", "4")]

    def truncate_partition_and_fail(df: DataFrame, target: Table, gather: bool) -> None:
        truncate_partition(spark, target, utc_time().date(), utc_time().hour)
        raise OSError("made-up crash")

    job(arrive(first_batch), table, checkpoint)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up crash"
    ):
        patch.setattr(upsert, "overwrite_partitions", truncate_partition_and_fail)
        job(arrive(failed_batch), table, checkpoint)
    job(arrive(last_batch), table, checkpoint)

    assert_rows_equal(
        read_table(spark, table).drop("line_sketch"),
        in_one_batch(make_ping_df(spark, first_batch + failed_batch + last_batch)),
    )


def test_new_checkpoint_is_rejected_for_populated_table(lake, arrive):
    ping_stream = arrive([Ping()])
    live.maintain_heatmap(ping_stream, lake.live_heatmap, lake.checkpoint("first"))
    with pytest.raises(StreamingQueryException, match="new checkpoint"):
        live.maintain_heatmap(ping_stream, lake.live_heatmap, lake.checkpoint("second"))


def test_late_ping_rewrites_only_its_hourly_partition(spark, lake, arrive):
    def list_heatmap_files() -> set[Path]:
        return {
            file.relative_to(lake.live_heatmap.path)
            for file in Path(lake.live_heatmap.path).rglob("*.parquet")
        }

    initial_pings = [
        Ping(time=utc_time(day=19)),
        Ping(),
        Ping(time=utc_time("09:00:00")),
    ]
    live.maintain_heatmap(
        arrive(initial_pings), lake.live_heatmap, lake.checkpoint("map")
    )
    files_before = list_heatmap_files()
    live.maintain_heatmap(
        arrive([Ping(line="10", vehicle="2")]),
        lake.live_heatmap,
        lake.checkpoint("map"),
    )

    assert [str(file.parent) for file in files_before ^ list_heatmap_files()] == [
        "date=2025-11-20/hour_of_day=8"
    ] * 2
    heatmap_df = read_table(spark, lake.live_heatmap)
    assert_rows_equal(
        heatmap_df.select("traffic_density", "distinct_lines_count"),
        [(1, 1), (1, 1), (2, 2)],
    )


def test_live_heatmap_counts_ping_arriving_days_late_without_streaming_state(
    spark, lake, arrive
):
    for day, second in [(10, 0), (20, 0), (10, 1)]:
        ping_stream = arrive([Ping(time=utc_time(day=day, plus=second))])
    query = live.maintain_heatmap(
        ping_stream, lake.live_heatmap, lake.checkpoint("map")
    )

    heatmap_df = read_table(spark, lake.live_heatmap).select(
        "date", "traffic_density", "distinct_lines_count"
    )
    assert_rows_equal(
        heatmap_df, [(utc_time(day=10).date(), 2, 1), (utc_time().date(), 1, 1)]
    )
    assert not query.lastProgress.stateOperators


def test_late_ping_updates_windows_across_midnight_without_streaming_state(
    spark, lake, arrive
):
    pings = [
        Ping(time=utc_time("23:58:00", 9)),
        Ping(time=utc_time("23:58:00")),
        Ping(time=utc_time("00:01:00", 10)),
    ]
    for ping in pings:
        ping_stream = arrive([ping])
    query = live.maintain_active_vehicles(
        ping_stream, lake.live_windows, lake.checkpoint("windows")
    )

    windows_df = read_table(spark, lake.live_windows).filter(
        F.col("window_start") < utc_time(day=11)
    )
    expected = [
        (utc_time("23:45:00", 9, plus=300 * n), count, 1)
        for n, count in enumerate([1, 2, 2, 1])
    ]
    assert_rows_equal(
        windows_df.select(
            "window_start", "total_signals_count", "active_vehicles_count"
        ),
        expected,
    )
    assert not query.lastProgress.stateOperators


def test_late_pings_shorten_split_and_remove_signal_gaps(spark, lake, arrive):
    def at_minute(minute: int):
        return utc_time("23:50:00", 19, plus=60 * minute)

    def ingest_and_find_gaps(*minutes: int) -> DataFrame:
        ping_stream = arrive([Ping(time=at_minute(minute)) for minute in minutes])
        live.maintain_contact_spells(
            ping_stream, lake.contact_spells, lake.checkpoint("gaps")
        )
        return find_signal_gaps(
            read_table(spark, lake.contact_spells), at_minute(50)
        ).drop("vehicle_id")

    assert_rows_equal(ingest_and_find_gaps(0), [(at_minute(0), None, 3_000)])
    assert_rows_equal(
        ingest_and_find_gaps(5, 40), [(at_minute(5), at_minute(40), 2_100)]
    )
    assert_rows_equal(
        ingest_and_find_gaps(20),
        [(at_minute(5), at_minute(20), 900), (at_minute(20), at_minute(40), 1_200)],
    )
    assert_rows_equal(ingest_and_find_gaps(10, 30), [])


def test_older_ping_does_not_overwrite_newer_position(spark, lake, arrive):
    latest_valid_ping = Ping(line=None, time=utc_time(plus=100))
    other_pings = [Ping(time=utc_time(plus=second)) for second in range(5)] + [
        Ping(lat=0.0, lon=0.0, time=utc_time(plus=200))
    ]
    for batch in (other_pings[:2], [latest_valid_ping], other_pings[2:]):
        ping_stream = arrive(batch)
    live.maintain_latest_positions(
        ping_stream, lake.latest_positions, lake.checkpoint("latest")
    )
    positions_df = read_table(spark, lake.latest_positions).drop("vehicle_bucket")
    assert_rows_equal(
        positions_df, [("1001", latest_valid_ping.time, None, "03", 43.07, 61.3)]
    )


def test_replay_delivers_each_row_once_in_ingestion_order(spark):
    pings = [
        Ping(vehicle=str(second), landed=utc_time(plus=second))
        for second in [*range(9), 10**7]
    ]
    replay = Replay.in_equal_parts(
        make_ping_df(spark, random.Random(1).sample(pings, 10)), "ingestion_time"
    )
    for delivery in replay:
        assert_rows_equal(read_table(spark, replay.inbox), pings[: 3 * delivery + 1])


def test_default_batch_limit_applies_unless_caller_sets_one(spark):
    assert set(with_batch_limit(spark, {"latestFirst": "true"})) == {
        "latestFirst",
        "maxBytesPerTrigger",
    }
    assert with_batch_limit(spark, {"maxFilesPerTrigger": "1"}) == {
        "maxFilesPerTrigger": "1"
    }
