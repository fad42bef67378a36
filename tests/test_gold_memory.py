"""Tests for building a daily heatmap with more cell-hour sketches than one task should hold in memory."""

from __future__ import annotations

import math
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fleetwake.operators import aggregate
from fleetwake.plans.runs import snapshots_to_gold
from fleetwake.plans.silver import store_pings
from fleetwake.queries.dataset import CLOCK, REPORTING_DAY, scratch_database
from fleetwake.sources.feed import land_snapshots
from fleetwake.sources.tables import current_version, read_table, read_table_stream
from fleetwake.streaming import append
from tests.compare import assert_rows_equal, executed_plan
from tests.made_up import Ping, utc_time, make_df, make_ping_df

TASK_ROWS = 100
SCATTERED_PINGS = [
    Ping(vehicle=str(n), lat=round(43 + n / 1_000, 3)) for n in range(20 * TASK_ROWS)
]


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch) -> None:
    monkeypatch.setattr(aggregate, "_SKETCH_TASK_PINGS", TASK_ROWS, raising=False)
    monkeypatch.setattr(append, "_ROW_GROUP_ROWS", TASK_ROWS, raising=False)


def read_parquet_footers(folder: str) -> list[pq.FileMetaData]:
    return [pq.read_metadata(file) for file in Path(folder).rglob("*.parquet")]


def run_to_gold(spark, lake) -> None:
    body = f'{{"result": [{", ".join(ping.payload() for ping in SCATTERED_PINGS)}]}}'
    land_snapshots(make_df(spark, "body string", [(body,)]), lake.path("landing"))
    snapshots_to_gold(
        spark,
        lake.path("landing"),
        lake,
        REPORTING_DAY,
        CLOCK,
        database=scratch_database(spark),
    )


def test_heatmap_rows_per_task_stay_bounded_for_large_input(spark, lake):
    run_to_gold(spark, lake)

    rows_per_file = [
        footer.num_rows
        for footer in read_parquet_footers(
            current_version(spark, lake.spatial_heatmap).path
        )
    ]
    assert sum(rows_per_file) == len(SCATTERED_PINGS)
    assert max(rows_per_file) <= 1.5 * TASK_ROWS


def test_single_daily_file_is_splittable_by_row_group(spark, lake):
    run_to_gold(spark, lake)

    for table in (lake.bronze, lake.silver):
        (footer,) = read_parquet_footers(table.path)
        assert [footer.row_group(n).num_rows for n in range(footer.num_row_groups)] == [
            TASK_ROWS
        ] * 20


@pytest.mark.parametrize("by_date", [False, True])
def test_heatmap_matches_approx_count_distinct_without_shuffling_sketches(
    spark, by_date
):
    hot_cell_pings = [Ping(line=str(n % 700), vehicle=str(n)) for n in range(1_500)]
    edge_cases = [
        Ping(line=line, lat=lat)
        for line in (None, "", "9")
        for lat in (math.nan, None, 0.0, -0.0, -0.0001)
    ]
    pings_df = make_ping_df(
        spark,
        [
            *SCATTERED_PINGS,
            *hot_cell_pings,
            *edge_cases,
            *edge_cases,
            Ping(line=None, lon=1.0),
            Ping(time=utc_time(day=19)),
        ],
    )
    heatmap_df = aggregate.grid_hour_density(pings_df, by_date=by_date)

    operators = [section.split() for section in executed_plan(heatmap_df).split("\n\n")]
    shuffles = [" ".join(tokens) for tokens in operators if tokens[1:2] == ["Exchange"]]
    assert shuffles and not any("MS[" in shuffle for shuffle in shuffles)

    cells_df = aggregate.with_grid_cell(aggregate.with_time_buckets(pings_df))
    assert_rows_equal(
        heatmap_df,
        cells_df.groupBy(heatmap_df.columns[:-2]).agg(
            F.count("*"), F.approx_count_distinct("line_number")
        ),
    )


def test_approximate_heatmap_supports_streaming_input(spark, lake):
    store_pings(make_ping_df(spark, [Ping()]), lake.silver)
    assert aggregate.grid_hour_density(
        read_table_stream(spark, lake.silver)
    ).isStreaming
