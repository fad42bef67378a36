"""Tests for the shuffle behaviour of track operators and their correctness across partition boundaries."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from fleetwake.operators import joins
from fleetwake.operators.bunching import vehicle_bunching
from fleetwake.operators.movement import line_legs
from fleetwake.operators.stops import match_to_routes, route_adherence, travel_times
from fleetwake.queries import tracks
from tests.compare import assert_matches_sql, assert_rows_equal, executed_plan
from tests.made_up import Ping, utc_time, make_df, make_ping_df, write_data_set


def shuffled_columns(df: DataFrame) -> list[list[str]]:
    """Return the input columns of each shuffle in the executed plan."""
    exchange_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: \[(.*)\]", executed_plan(df)
    )
    return [re.findall(r"(\w+)#", columns) for columns in exchange_inputs]


def make_equator_crossing_route(spark) -> DataFrame:
    schema = "line_number string, branch int, point_order int, latitude double, longitude double, distance_m double"
    waypoints = [
        ("9", 0, n, (n - 5) * 0.0007, (n - 4.5) * 0.0005, n * 95.0, None)
        for n in range(10)
    ]
    return make_df(spark, f"{schema}, loop_m double", waypoints)


@pytest.mark.parametrize("broadcast_rows", [1_000, 0])
def test_route_lookup_is_broadcast_only_within_row_threshold(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    routes_df = make_equator_crossing_route(spark)
    rng = random.Random(4)
    positions = [
        (rng.uniform(-0.004, 0.004), rng.uniform(-0.003, 0.003)) for _ in range(3_000)
    ]
    pings_df = make_ping_df(
        spark,
        [
            Ping(vehicle=str(n), lat=lat, lon=lon)
            for n, (lat, lon) in enumerate(positions)
        ],
    )
    adherence_df = route_adherence(pings_df, routes_df)
    on_route_count = match_to_routes(pings_df, routes_df).count()

    assert ("Broadcast" in executed_plan(adherence_df)) == bool(broadcast_rows)
    assert 300 < on_route_count < 1_000
    assert_rows_equal(
        adherence_df.select("pings", "off_route_pings"),
        [(len(positions), len(positions) - on_route_count)],
    )


def test_bunching_finds_neighbours_across_tiles_without_self_join(spark, tmp_path):
    rng = random.Random(5)
    pings = [
        Ping(
            vehicle=str(n),
            lat=43 + rng.uniform(0, 0.1),
            lon=61.3 + rng.uniform(0, 0.1),
            time=utc_time(plus=60 * (n % 3)),
        )
        for n in range(1_800)
    ]
    dataset = write_data_set(
        tmp_path, {"ping_history": pings + [pings[0]._replace(vehicle="beside")]}
    )
    bunching_df = tracks.vehicle_bunching(spark, dataset)

    assert (
        "Join" not in executed_plan(bunching_df)
        and len(shuffled_columns(bunching_df)) == 3
    )
    assert_matches_sql(bunching_df, dataset, tracks.VEHICLE_BUNCHING_SQL)


def test_bunching_deduplicates_before_first_shuffle_and_replicates_to_tiles_after_second(
    spark,
):
    bunching_df = vehicle_bunching(
        make_ping_df(spark, [Ping(), Ping(time=utc_time(plus=10))])
    )
    _, line_shuffle_columns, _ = shuffled_columns(bunching_df)
    assert sorted(line_shuffle_columns) == [
        "latitude",
        "line_number",
        "longitude",
        "minute",
    ]
    assert "row_number(), 1, Partial" in executed_plan(bunching_df)


def test_bunching_keeps_one_ping_per_vehicle_minute_despite_duplicates_ties_and_line_changes(
    spark,
):
    day = utc_time().date()
    pre_epoch_time = utc_time("23:59:00").replace(year=1969)
    line_changes = [
        Ping("z", "1", time=utc_time(plus=59.999998)),
        Ping("a", "1", time=utc_time(plus=59.999999)),
        Ping("a", "2"),
    ]
    ties = [Ping("b", "3"), Ping("c", "3"), Ping("c", "3", lat=44.0), Ping("c", "4")]
    duplicates = [Ping("z", "5")] * 3 + [Ping("z", "6", time=utc_time(plus=60))]
    invalid = [
        Ping(None, "5", time=utc_time(plus=9)),
        Ping("z", None),
        Ping("a", "2", lat=0.0, lon=0.0, time=utc_time(plus=9)),
    ]
    undated = [Ping("d", vehicle, time=None) for vehicle in "778"]
    pre_epoch = [
        Ping("f", "9", time=pre_epoch_time),
        Ping("e", "9", time=pre_epoch_time.replace(second=59, microsecond=1)),
    ]

    expected = [
        (day, 8, "a", 2, 2, 1.0),
        (day, 8, "c", 2, 0, 0.0),
        (day, 8, "z", 2, 0, 0.0),
    ]
    expected += [
        (None, None, "d", 2, 2, 1.0),
        (pre_epoch_time.date(), 23, "e", 1, 0, 0.0),
    ]
    assert_rows_equal(
        vehicle_bunching(
            make_ping_df(
                spark, line_changes + ties + duplicates + invalid + undated + pre_epoch
            )
        ),
        expected,
    )


def test_slice_shuffle_has_no_redundant_columns(spark):
    (columns,) = shuffled_columns(
        line_legs(make_ping_df(spark, [Ping()])).select("metres", "seconds")
    )
    assert sorted(columns) == [
        "latitude",
        "line_number",
        "longitude",
        "signal_timestamp",
        "slice",
        "vehicle_id",
    ]


def test_route_matching_shuffles_pings_once_with_pruned_columns_and_no_broadcast(spark):
    matched_df = match_to_routes(
        make_ping_df(spark, [Ping()]), make_equator_crossing_route(spark)
    )
    (columns,) = (
        columns for columns in shuffled_columns(matched_df) if "vehicle_id" in columns
    )
    assert sorted(columns) == [
        "latitude",
        "line_number",
        "longitude",
        "signal_timestamp",
        "vehicle_id",
    ]
    assert "Broadcast" not in executed_plan(matched_df)


def test_ride_crossing_hour_boundary_is_timed_up_to_max_duration(spark):
    ride_durations = {"quick": 40.0, "at the limit": 1_800.0, "too slow": 1_800.25}
    events = [
        (vehicle, utc_time("08:59:59", plus=0.5), 1, "departure", 2)
        for vehicle in ride_durations
    ]
    events += [
        (vehicle, utc_time("08:59:59", plus=0.5 + duration), 2, "arrival", None)
        for vehicle, duration in ride_durations.items()
    ]
    events_df = make_df(
        spark,
        "vehicle_id string, event_time timestamp, stop_number int, event string, next_stop int",
        events,
    )
    travel_times_df = travel_times(
        events_df.withColumns({"line_number": F.lit("9"), "branch": F.lit(0)})
    )
    assert_rows_equal(
        travel_times_df.select(
            "hour_of_day", "rides", "unfinished_rides", "max_seconds"
        ),
        [(8, 2, 1, 1_800.0)],
    )
