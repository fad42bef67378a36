"""Tests that silver appends, compaction and consumers prune their reads without missing any rows."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from fleetwake.operators.cleanse import dedupe_pings, with_signal_date
from fleetwake.plans import compaction, silver
from fleetwake.queries.dataset import DAY_BEFORE, REPORTING_DAY
from fleetwake.schemas import PING, PING_COLUMNS
from fleetwake.sources import files
from fleetwake.sources.lake import Lake
from fleetwake.sources.tables import Table, append_table, read_table, read_table_stream
from fleetwake.streaming.append import AppendSink
from fleetwake.streaming.runner import run_incremental
from tests.compare import assert_rows_equal
from tests.made_up import Ping, utc_time, make_ping_df


def append(spark, lake: Lake, pings: Sequence[Ping], **tags: object) -> None:
    tagged_df = make_ping_df(spark, pings).withColumns(
        {name: F.lit(value) for name, value in tags.items()}
    )
    append_table(with_signal_date(tagged_df), lake.silver)


def run_silver_consumer(spark, lake: Lake, name: str = "follower") -> tuple[int, int]:
    """Run a streaming consumer of silver and return the counts of rows scanned and pings received."""
    checkpoint = lake.checkpoint(name)
    batch_counts = []
    ping_stream = silver.read_silver_stream(spark, lake.silver, checkpoint)
    writer = ping_stream.writeStream.foreachBatch(
        lambda batch_df, _: batch_counts.append(batch_df.count())
    )
    query = run_incremental(ping_stream, writer, name, checkpoint)
    return sum(progress.numInputRows for progress in query.recentProgress), sum(
        batch_counts
    )


def test_resumed_consumer_skips_compacted_pings_and_new_consumer_reads_them(
    spark, lake
):
    for vehicle in ("1", None):
        append(spark, lake, [Ping(vehicle=vehicle, line=None)] * 2)
    assert run_silver_consumer(spark, lake) == (4, 4)
    assert compaction.compact_in_place(
        spark, lake.silver, [lake.checkpoint("follower")]
    ) == [REPORTING_DAY]
    append(spark, lake, [Ping()])

    assert run_silver_consumer(spark, lake) == (1, 1)
    assert run_silver_consumer(spark, lake, "newcomer") == (5, 5)


def test_consumer_starts_on_uncompacted_silver_without_upfront_scan(
    spark, lake, monkeypatch
):
    append(spark, lake, [Ping()])
    monkeypatch.setattr(
        silver,
        "read_table",
        lambda *_: pytest.fail("silver was read ahead of the stream"),
    )
    assert run_silver_consumer(spark, lake) == (1, 1)


@pytest.mark.parametrize("file_format", ["parquet", "orc"])
def test_silver_reads_handle_empty_table_and_conflicting_tag_column_types(
    spark, lake, file_format
):
    lake = replace(lake, format=file_format)
    files.make_folder(spark, lake.silver.path)
    assert run_silver_consumer(spark, lake, "first") == (0, 0)
    assert (
        compaction.compact_in_place(spark, lake.silver, [lake.checkpoint("first")])
        == []
    )

    for run_id in (1, "second"):
        append(spark, lake, [Ping(), Ping(time=utc_time(day=19))], run=run_id)
    assert compaction.compact_in_place(spark, lake.silver, before=REPORTING_DAY) == [
        DAY_BEFORE
    ]
    assert run_silver_consumer(spark, lake) == (4, 4)


def test_compaction_counts_pings_only_in_eligible_partitions(spark, lake, monkeypatch):
    appended_twice = [Ping(time=utc_time(day=19), vehicle=None), Ping(time=None)]
    appended_once = [Ping(time=utc_time(day=18)), Ping()]
    unconsumed = [Ping(vehicle="late")]
    append(spark, lake, appended_twice + appended_once)
    append(spark, lake, appended_twice)
    run_silver_consumer(spark, lake)
    append(spark, lake, unconsumed)
    scanned_dates = []
    original_files_per_day = compaction.files_per_day

    def record_scanned_dates(silver_df):
        scanned_dates.extend(
            row.date for row in original_files_per_day(silver_df).collect()
        )
        return original_files_per_day(silver_df)

    monkeypatch.setattr(compaction, "files_per_day", record_scanned_dates)
    assert compaction.compact_in_place(
        spark, lake.silver, [lake.checkpoint("follower")]
    ) == [DAY_BEFORE]
    assert scanned_dates == [DAY_BEFORE]
    assert_rows_equal(
        read_table(spark, lake.silver).select(*PING_COLUMNS),
        appended_twice * 2 + appended_once + unconsumed,
    )


def test_batch_is_cached_and_counted_once_and_writes_no_file_if_all_keys_exist(
    spark, lake, monkeypatch
):
    source_table = Table(lake.path("inbox"), PING)
    pings = [Ping(), Ping(vehicle=None, time=utc_time(day=19))]
    df_class, calls = type(spark.range(0)), []

    def record_calls(method_name: str) -> None:
        original_method = getattr(df_class, method_name)
        monkeypatch.setattr(
            df_class,
            method_name,
            lambda df: calls.append(method_name) or original_method(df),
        )

    record_calls("persist")
    record_calls("collect")
    for batch in ([*pings, *pings, Ping(time=None)], pings):
        append_table(make_ping_df(spark, batch), source_table)
        silver.stream_pings(
            read_table_stream(spark, source_table),
            lake.silver,
            lake.checkpoint("silver"),
        )

    assert calls == ["persist", "collect"] * 2
    silver_df = read_table(spark, lake.silver)
    assert_rows_equal(silver_df.select(*PING_COLUMNS), [*pings, Ping(time=None)])
    assert len(silver_df.inputFiles()) == 3


def test_deduplicated_large_batch_is_fully_written_within_file_limits(spark, lake):
    pings = [Ping(vehicle=str(n)) for n in range(150)]
    sink = AppendSink(
        lake.silver,
        lake.checkpoint("silver"),
        100,
        lambda batch_df, *_: dedupe_pings(batch_df),
    )
    sink.write_batch(with_signal_date(make_ping_df(spark, pings + pings[:1] * 50)), 0)

    silver_df = read_table(spark, lake.silver)
    assert_rows_equal(silver_df.select(*PING_COLUMNS), pings)
    rows_per_file = [
        row_count
        for _, row_count in silver_df.groupBy("_metadata.file_name").count().collect()
    ]
    assert len(rows_per_file) <= 3 and max(rows_per_file) <= 100
