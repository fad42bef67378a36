"""End-to-end CLI tests against a lake built from feed responses in the landing directory."""

from __future__ import annotations

import pytest

from fleetwake import cli
from fleetwake.plans.gold import (
    HEATMAP_HISTORY_NAME,
    HEATMAP_NAME,
    STATS_NAME,
    exact_line_stats,
)
from fleetwake.plans.reports import REPORTS
from fleetwake.queries.dataset import CLOCK, REPORTING_DAY, load, scratch_database
from fleetwake.schemas import PING_KEY
from fleetwake.sources.feed import land_snapshots
from fleetwake.sources.lake import Lake
from fleetwake.sources.tables import read_table
from tests.compare import assert_rows_equal

DAY = ("--day", str(REPORTING_DAY))
NOW = ("--clock", CLOCK.isoformat())

# These reports filter by ingestion date, which here is the day after the reporting day.
BRONZE_REPORTS = {"outages", "schema_drift", "duplicates", "clock_faults", "latency"}

# The synthetic feed is ingested in one batch, and its vehicles are too few and erratic to infer depots or routes.
EMPTY_REPORTS = {
    "outages",
    "depot_areas",
    "route_shapes",
    "stop_events",
    "travel_times",
    "headways",
}


@pytest.fixture(scope="module")
def lake(tmp_path_factory) -> Lake:
    return Lake(str(tmp_path_factory.mktemp("lake")))


@pytest.fixture(scope="module")
def run(spark, lake, awkward_data):
    """Return a CLI runner for a lake populated with every layer, a trained model and the ``contact_spells`` table."""

    def run_command(name: str, *options: str) -> None:
        cli.run(spark, cli.parse_arguments([name, "--root", lake.root, *options]))

    land_snapshots(load(spark, awkward_data, "feed_snapshots"), lake.path("landing"))
    database_args = ("--database", scratch_database(spark))
    run_command("publish", "--landing", lake.path("landing"))
    run_command("bronze", *NOW)
    run_command("silver", *NOW)
    run_command("gold", *DAY, *database_args)
    run_command("refresh", "--since", "2025-11-01", *database_args)
    run_command("retrain", *DAY)
    run_command("live", "--table", "contact_spells")
    return run_command


def test_rerun_without_new_responses_is_idempotent(spark, lake, run):
    database = scratch_database(spark)

    def collect_tables() -> list:
        dfs = [read_table(spark, table) for table in (lake.bronze, lake.silver)]
        dfs += [
            spark.table(f"{database}.{name}") for name in (STATS_NAME, HEATMAP_NAME)
        ]
        return [df.toArrow() for df in dfs]

    tables_before = collect_tables()
    run(
        "snapshots-to-gold",
        "--landing",
        lake.path("landing"),
        *DAY,
        *NOW,
        "--database",
        database,
    )
    for before, after in zip(tables_before, collect_tables()):
        assert before.num_rows
        assert_rows_equal(after, before)


def test_refreshed_history_tables_cover_all_silver_rows(spark, lake, run):
    silver_df = read_table(spark, lake.silver)
    heatmap_df = spark.table(f"{scratch_database(spark)}.{HEATMAP_HISTORY_NAME}")
    assert_rows_equal(
        read_table(spark, lake.stats_history), exact_line_stats(silver_df)
    )
    assert_rows_equal(
        heatmap_df.groupBy().sum("traffic_density"), [(silver_df.count(),)]
    )


def test_compacted_table_supports_backfill_and_downstream_jobs(
    spark, lake, run, awkward_data, tmp_path
):
    target = str(tmp_path / "compacted")
    run("compact", "--target", target)
    run(
        "backfill",
        "--target",
        target,
        "--delivery",
        f"{awkward_data}/ping_backfill.parquet",
        *NOW,
    )
    run(
        "report",
        "--silver",
        target,
        "--name",
        "line_stats",
        *DAY,
        "--line",
        "700",
        "--output",
        str(tmp_path / "out"),
    )

    merged_df = spark.read.parquet(target)
    assert (
        merged_df.select(*PING_KEY).distinct().count()
        == merged_df.count()
        > read_table(spark, lake.silver).count()
    )
    expected_df = exact_line_stats(
        merged_df.filter(
            (merged_df.date == REPORTING_DAY) & (merged_df.line_number == "700")
        )
    )
    assert_rows_equal(spark.read.parquet(str(tmp_path / "out")), expected_df)


def test_bronze_replay_reproduces_silver_ping_keys(spark, lake, run, tmp_path):
    run("replay", "--target", str(tmp_path / "replayed"))
    replayed_df = spark.read.parquet(str(tmp_path / "replayed"))
    assert_rows_equal(
        replayed_df.select(*PING_KEY), read_table(spark, lake.silver).select(*PING_KEY)
    )


@pytest.mark.parametrize(
    ("command", "table"),
    [
        (("quarantine", *NOW), "quarantine"),
        (("clean-tracks",), "clean_tracks"),
        (("frames", *DAY), "density_frames"),
        (("score",), "scored_pings"),
        (("live", "--table", "live_windows"), "live_windows"),
    ],
    ids=lambda value: value if isinstance(value, str) else value[0],
)
def test_command_populates_output_table(spark, lake, run, command, table):
    run(*command)
    assert not read_table(spark, getattr(lake, table)).isEmpty()


def test_evaluations_are_appended_to_run_log(spark, lake, run):
    run("baselines")
    run("backtest", *DAY)
    run_names = {
        row.run_name
        for row in read_table(spark, lake.run_log).filter("entry = 'rmse'").collect()
    }
    assert run_names >= {
        "challenger",
        "hourly_mean",
        "cell_mean",
        f"backtest_{REPORTING_DAY}",
    }


@pytest.mark.parametrize("name", REPORTS)
def test_report_runs_and_writes_output(spark, run, awkward_data, tmp_path, name):
    day = CLOCK.date() if name in BRONZE_REPORTS else REPORTING_DAY
    zones_path = f"{awkward_data}/city_zones.parquet"
    output_path = str(tmp_path / name)
    run(
        "report",
        "--name",
        name,
        "--day",
        str(day),
        "--days",
        "3",
        "--city-zones",
        zones_path,
        "--output",
        output_path,
    )
    assert name in EMPTY_REPORTS or not spark.read.parquet(output_path).isEmpty()


@pytest.mark.parametrize(
    "argv",
    [
        ["gold", "--root", "lake"],
        ["gold", "--root", "lake", "--day", "yesterday"],
        [
            "bronze",
            "--root",
            "lake",
            "--log-secret",
            "password=FLEETWAKE_UNSET_VARIABLE",
        ],
    ],
)
def test_missing_or_malformed_argument_fails_fast(argv):
    with pytest.raises(SystemExit):
        cli.parse_arguments(argv)
