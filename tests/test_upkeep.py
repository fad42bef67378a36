"""Tests for appends, compaction, backfills, retention and gold overwrites, alongside streams and after failures."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from fleetwake import cli
from fleetwake.operators.cleanse import with_signal_date
from fleetwake.plans import gold, retention
from fleetwake.plans.bronze import publish_snapshots
from fleetwake.plans.compaction import files_per_day
from fleetwake.plans.silver import store_pings
from fleetwake.queries import upkeep
from fleetwake.queries.dataset import CLOCK, DAY_BEFORE, REPORTING_DAY, scratch_database
from fleetwake.schemas import PING_COLUMNS
from fleetwake.sources import files
from fleetwake.sources.catalog import publish_table
from fleetwake.sources.feed import land_snapshots, read_messages, read_snapshots
from fleetwake.sources.lake import Lake
from fleetwake.sources.tables import Table, append_table, overwrite_table, read_table
from tests.compare import assert_matches_sql, assert_rows_equal, configured
from tests.made_up import Ping, utc_time, make_bronze_df, make_df, make_ping_df

CLOCK_ARGS = ("--clock", CLOCK.isoformat())


def run(spark, lake: Lake, command: str, *options: str) -> None:
    cli.run(spark, cli.parse_arguments([command, "--root", lake.root, *options]))


def ingest_to_silver(spark, lake: Lake, pings: Sequence[Ping], *options: str) -> None:
    """Append the pings to bronze and run the bronze-to-silver stream."""
    append_table(
        make_bronze_df(spark, pings).withColumn("landing_date", F.lit(REPORTING_DAY)),
        lake.bronze,
    )
    run(spark, lake, "silver", *CLOCK_ARGS, *options)


def list_data_files(folder: str) -> set[Path]:
    return set(Path(folder).rglob("*.parquet"))


def crash_after_moving(suffix: str) -> Callable:
    original_move = files.move

    def move_and_fail(spark, source: str, target: str) -> None:
        original_move(spark, source, target)
        if target.endswith(suffix):
            raise OSError("made-up crash")

    return move_and_fail


def test_streams_resume_after_compaction_and_backfill_and_count_each_ping_once(
    spark, lake
):
    pings = [Ping(vehicle=str(n)) for n in range(6)]
    make_ping_df(spark, pings[1:4]).write.parquet(lake.path("delivery"))

    def count_partition_files() -> int:
        return files_per_day(read_table(spark, lake.silver)).first().files

    ingest_to_silver(spark, lake, pings[:1])
    run(spark, lake, "live", "--table", "live_heatmap")
    ingest_to_silver(spark, lake, pings[:2])
    run(spark, lake, "compact")
    assert (
        count_partition_files() == 2
    ), "a file that a follower has yet to read must stay"

    run(spark, lake, "live", "--table", "live_heatmap")
    run(spark, lake, "compact")
    assert count_partition_files() == 1
    run(spark, lake, "backfill", "--delivery", lake.path("delivery"), *CLOCK_ARGS)
    ingest_to_silver(spark, lake, [pings[0], *pings[3:]])
    # The heatmap stream resumes from its checkpoint; the stats stream runs for the first time.
    for table in ("live_heatmap", "live_stats"):
        run(spark, lake, "live", "--table", table)

    assert_rows_equal(read_table(spark, lake.silver).select(*PING_COLUMNS), pings)
    assert_rows_equal(
        read_table(spark, lake.live_heatmap).select("traffic_density"), [(6,)]
    )
    assert_rows_equal(
        read_table(spark, lake.live_stats), [(REPORTING_DAY, 8, "9", 6, 6)]
    )

    run(spark, lake, "expire", "--keep-days", "0", *CLOCK_ARGS)
    assert read_table(spark, lake.silver).isEmpty()
    assert_rows_equal(
        read_table(spark, lake.stats_history), read_table(spark, lake.live_stats)
    )


def test_checkpoint_with_mismatched_source_or_sink_is_rejected_before_writing(
    spark, lake
):
    copy_path = lake.path("copy")
    ingest_to_silver(spark, lake, [Ping()])
    run(spark, lake, "live", "--table", "live_heatmap")
    run(spark, lake, "compact", "--target", copy_path)
    paths_before = set(Path(lake.root).rglob("*"))

    with pytest.raises(ValueError, match="belongs to the source"):
        run(spark, lake, "live", "--table", "live_heatmap", "--silver", copy_path)
    with pytest.raises(ValueError, match="belongs to the sink"):
        run(spark, lake, "silver", *CLOCK_ARGS, "--silver", copy_path)
    with pytest.raises(ValueError, match="written by a stream"):
        run(spark, lake, "replay", "--target", lake.silver.path)
    assert set(Path(lake.root).rglob("*")) == paths_before

    with pytest.raises(ValueError, match="new checkpoint"):
        ingest_to_silver(
            spark, Lake(lake.path("other")), [Ping()], "--silver", lake.silver.path
        )


def test_append_limits_file_count_regardless_of_parallelism_and_recovers_from_partial_write(
    spark, lake, monkeypatch
):
    pings = [Ping(vehicle=str(n)) for n in range(1_500)] + [
        Ping(vehicle=str(n), time=utc_time(day=19)) for n in range(50)
    ]

    with configured(spark, {"spark.sql.shuffle.partitions": "12"}):
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="made-up crash"
        ):
            patch.setattr(files, "move", crash_after_moving(".parquet"))
            ingest_to_silver(spark, lake, pings, "--file-rows", "1000")
        run(spark, lake, "silver", *CLOCK_ARGS, "--file-rows", "1000")

    silver_df = read_table(spark, lake.silver)
    assert_rows_equal(silver_df.select(*PING_COLUMNS), pings)
    assert_rows_equal(
        files_per_day(silver_df).select("date", "files"),
        [(DAY_BEFORE, 1), (REPORTING_DAY, 2)],
    )


def test_scheduled_runs_report_row_counts_and_respect_file_limits(spark, awkward_data):
    report = upkeep.stream_append_file_sizing(
        spark, awkward_data, file_rows=400
    ).toArrow()
    exact_counts = report.select(["layer", "delivery", "stored_rows", "dates"])
    assert_matches_sql(exact_counts, awkward_data, upkeep.APPENDED_ROWS_SQL)
    for stats in report.to_pandas().itertuples():
        assert stats.largest_file_rows <= 400 and stats.batches == min(
            1, stats.stored_rows
        )
        assert stats.files <= stats.batches * stats.dates + stats.stored_rows / 200


def test_response_backlog_is_processed_in_multiple_batches(spark, lake, monkeypatch):
    for number in range(3):
        land_snapshots(
            make_df(spark, "body string", [(f'{{"result":[{number}]}}',)]),
            lake.path("landing"),
        )
    monkeypatch.setattr("fleetwake.sources.tables._BATCH_BYTES_PER_CORE", 1)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 1)
    response_stream = read_snapshots(spark, lake.path("landing"), streaming=True)
    query = publish_snapshots(
        response_stream, lake.message_log, lake.checkpoint("messages")
    )

    assert len(query.recentProgress) == 3
    assert_rows_equal(
        read_messages(spark, lake.message_log, streaming=False).select("value"),
        [(b"0",), (b"1",), (b"2",)],
    )


def test_failed_gold_overwrite_preserves_previous_version_and_retry_can_change_schema(
    spark, lake
):
    table = Table(lake.path("gold"), versioned=True)
    table_name = f"{scratch_database(spark)}.replaced"
    overwrite_table(spark.range(2), table)
    publish_table(spark, table_name, table)

    failing_df = spark.range(10, 20, numPartitions=2).where(
        F.assert_true(F.col("id") < 19, "made-up crash").isNull()
    )
    with pytest.raises(Exception, match="made-up crash"):
        overwrite_table(failing_df, table)
    for gold_df in (spark.table(table_name), read_table(spark, table)):
        assert_rows_equal(gold_df, [(0,), (1,)])

    overwrite_table(make_df(spark, "word string", [("new",)]), table)
    publish_table(spark, table_name, table)
    assert [row.asDict() for row in spark.table(table_name).collect()] == [
        {"word": "new"}
    ]


def test_retention_recovers_from_crash_and_expires_only_pings_counted_in_gold(
    spark, lake, monkeypatch
):
    old_pings = [Ping(vehicle=str(n), time=utc_time(day=16 + n % 2)) for n in range(4)]
    recent_pings = [Ping(time=utc_time(day=18))]
    pings_df = make_ping_df(spark, old_pings + recent_pings)
    stats_table = lake.stats_history
    store_pings(pings_df.repartition(3), lake.silver, gather=False)
    files_before = list_data_files(lake.silver.path)
    retained_files = list_data_files(
        lake.silver.partition_folder(recent_pings[0].time.date())
    )

    def run_retention(summary_fn: gold.DailySummary = gold.exact_line_stats) -> None:
        history = retention.HistoryTable(stats_table, summary_fn, "total_signals_count")
        retention.expire_days(spark, lake.silver, lake.expired_silver, [history], CLOCK)

    with pytest.raises(RuntimeError, match="does not count all pings"):
        run_retention(
            lambda df: gold.exact_line_stats(df.where(F.col("vehicle_id") != "0"))
        )
    assert list_data_files(lake.silver.path) == files_before

    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up crash"):
        patch.setattr(files, "move", crash_after_moving("date=2025-11-16"))
        run_retention()
    run_retention()

    assert_rows_equal(
        read_table(spark, stats_table),
        gold.exact_line_stats(make_ping_df(spark, old_pings)),
    )
    assert_rows_equal(
        read_table(spark, lake.silver).select(*PING_COLUMNS), recent_pings
    )
    assert list_data_files(lake.silver.path) == retained_files

    append_table(
        with_signal_date(make_ping_df(spark, [Ping(time=utc_time(day=16))])),
        lake.silver,
    )
    with pytest.raises(RuntimeError, match="after their day expired"):
        run_retention()


def test_repaired_table_contains_each_ping_once_with_original_line(spark, lake):
    original_lines = ["9", "9", None, " 9", "9", "9", "?", "10", "10"]
    pings = [
        Ping(line=line, time=utc_time("23:58:00", 19, plus=30 * n))
        for n, line in enumerate(original_lines)
    ]
    store_pings(
        make_ping_df(spark, [*pings, Ping(line="x", vehicle=None), Ping(line="")]),
        lake.silver,
    )
    run(spark, lake, "repair-lines")

    expected_lines = ["9"] * 6 + ["?", "10", "10", "x", ""]
    repaired_df = read_table(spark, lake.repaired_lines).select(
        "original_line", "line_number"
    )
    assert_rows_equal(
        repaired_df, list(zip([*original_lines, "x", ""], expected_lines))
    )
