"""Tests for writing files that are too large to sort in a single task."""

from __future__ import annotations

import random
import uuid
from itertools import pairwise
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from fleetwake import schemas
from fleetwake.plans import compaction
from fleetwake.plans.runs import snapshots_to_gold
from fleetwake.plans.silver import stream_pings
from fleetwake.queries.dataset import CLOCK, REPORTING_DAY, scratch_database
from fleetwake.sources.feed import land_snapshots
from fleetwake.sources.tables import Table, append_table, read_table, read_table_stream
from tests.compare import assert_rows_equal
from tests.made_up import Ping, utc_time, make_df, make_ping_df

PINGS = [
    Ping(vehicle=str(n), time=utc_time(plus=n))
    for n in random.Random(3).sample(range(2_000), 2_000)
]


@pytest.fixture
def writing_steps(spark, monkeypatch, tmp_path) -> list[str]:
    """Capture the physical plan of the final (file-writing) stage of each partitioned write."""
    write_plans = []
    original_save = DataFrameWriter.save
    database = scratch_database(spark)

    def explain_and_save(
        writer: DataFrameWriter, *args: object, **options: object
    ) -> None:
        df = writer._df
        table_name = f"{database}.written_{uuid.uuid4().hex}"
        for partition_column in (
            {"date", "landing_date"} & set(df.columns)
            if "ingestion_time" in df.columns
            else ()
        ):
            storage_ddl = f"USING parquet PARTITIONED BY ({partition_column}) LOCATION '{tmp_path / table_name}'"
            df.sparkSession.sql(
                f"CREATE TABLE {table_name} ({df.schema.toNullable().toDDL()}) {storage_ddl}"
            )
            plan_df = df.sparkSession.sql(
                f"EXPLAIN INSERT INTO {table_name} BY NAME SELECT * FROM {{rows}}",
                rows=df,
            )
            write_plans.append(plan_df.first()[0].split("Exchange")[0])
            df.sparkSession.sql(f"DROP TABLE {table_name}")
        original_save(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "save", explain_and_save)
    monkeypatch.setattr(compaction, "_SORT_ROWS", len(PINGS) // 4, raising=False)
    return write_plans


def assert_written_without_sorting(
    write_plans: list[str], expected_writes: int
) -> None:
    assert [("WriteFiles" in plan, "Sort" in plan) for plan in write_plans] == [
        (True, False)
    ] * expected_writes


def assert_single_file_with_sorted_runs(spark, table: Table) -> None:
    (file,) = Path(table.partition_folder(REPORTING_DAY)).glob("*.parquet")
    timestamps = pq.read_table(file, columns=["signal_timestamp"])[0].to_pylist()
    assert (
        sum(
            (current - previous).total_seconds() != 1
            for previous, current in pairwise(timestamps)
        )
        <= 3
    )
    assert_rows_equal(read_table(spark, table).select(*schemas.PING_COLUMNS), PINGS)


def test_silver_append_and_in_place_compaction_avoid_single_task_sort(
    spark, lake, writing_steps
):
    source = Table(lake.path("inbox"), schemas.PING)
    for batch in (PINGS[::2], PINGS[1::2]):
        append_table(make_ping_df(spark, batch), source)
        stream_pings(
            read_table_stream(spark, source), lake.silver, lake.checkpoint("silver")
        )
    assert compaction.compact_in_place(spark, lake.silver) == [REPORTING_DAY]

    assert_written_without_sorting(writing_steps, 3)
    assert_single_file_with_sorted_runs(spark, lake.silver)


def test_compact_pings_avoids_single_task_sort(spark, lake, writing_steps):
    source = Table(lake.path("appended"), schemas.PING)
    append_table(make_ping_df(spark, PINGS).repartition(6), source)
    compaction.compact_pings(spark, source, lake.silver)

    assert_written_without_sorting(writing_steps, 1)
    assert_single_file_with_sorted_runs(spark, lake.silver)


def test_pipeline_bronze_and_silver_writes_avoid_single_task_sort(
    spark, lake, writing_steps
):
    body = f'{{"result": [{", ".join(ping.payload() for ping in PINGS[:50])}]}}'
    land_snapshots(make_df(spark, "body string", [(body,)]), lake.path("landing"))
    snapshots_to_gold(
        spark,
        lake.path("landing"),
        lake,
        REPORTING_DAY,
        CLOCK,
        database=scratch_database(spark),
    )

    assert_written_without_sorting(writing_steps, 2)
    assert (
        read_table(spark, lake.bronze).count()
        == read_table(spark, lake.silver).count()
        == 50
    )
