"""Tests for vehicle track operators against reference implementations and a known route."""

from __future__ import annotations

import random
from collections.abc import Iterator, Sequence

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetwake.operators.headways import line_headways
from fleetwake.operators.jumps import find_jumps
from fleetwake.operators.movement import (
    congestion,
    daily_usage,
    parked_episodes,
    vehicle_runs,
)
from fleetwake.operators.routes import route_shapes
from fleetwake.operators.stops import (
    match_to_routes,
    route_adherence,
    stop_events,
    travel_times,
)
from fleetwake.operators.timeline import SLICE_KEY, slice_with_previous
from fleetwake.plans.silver import clean_tracks
from fleetwake.schemas import PING_COLUMNS, PING_KEY
from fleetwake.sources.scratch import materialize
from fleetwake.sources.tables import read_table
from tests.compare import assert_rows_equal
from tests.made_up import (
    METRES_PER_DEGREE,
    ROUTE_METRES_PER_SECOND,
    ROUTE_STOPS,
    Ping,
    utc_time,
    generate_journey_pings,
    to_route_metres,
    make_ping_at,
    make_ping_df,
    generate_route_pings,
)

SECTION_METRES = np.linalg.norm(np.diff(ROUTE_STOPS, axis=0), axis=1)


def reference_jumps(track: Sequence[Ping]) -> Iterator[tuple]:
    """Yield the expected GPS jumps for a single vehicle, assuming constant longitude."""
    last_valid = track[0]
    for ping in track[1:]:
        seconds = (ping.time - last_valid.time).total_seconds()
        kmh = 3.6 * abs(ping.lat - last_valid.lat) * METRES_PER_DEGREE / seconds
        if seconds <= 600 and kmh > 120:
            yield ping.vehicle, ping.time, kmh
        else:
            last_valid = ping


def test_jumps_match_reference_when_detection_depends_on_hours_of_history(spark):
    rng = random.Random(3)
    # Three devices share one vehicle ID, so which pings are accepted depends on the vehicle's full history.
    tracks = [
        [
            Ping(vehicle="shared", lat=40.0 + n % 3, time=utc_time(plus=290 * n))
            for n in range(150)
        ]
    ]
    tracks.append(
        [
            Ping(vehicle="twins", lat=40.0 + n % 2, time=utc_time(plus=47 * n))
            for n in range(700)
        ]
    )
    for vehicle in "abcdef":
        seconds = sorted(rng.sample(range(30_000), 300))
        tracks.append(
            [
                Ping(
                    vehicle=vehicle,
                    lat=43 + rng.randrange(4) / 15,
                    time=utc_time(plus=s),
                )
                for s in seconds
            ]
        )

    jumps_df = find_jumps(
        make_ping_df(spark, [ping for track in tracks for ping in track])
    )
    assert_rows_equal(
        jumps_df.select(*PING_KEY, "implied_kmh"),
        [jump for track in tracks for jump in reference_jumps(track)],
    )


def test_clean_tracks_writes_accepted_pings_unchanged(spark, lake):
    accepted = [
        Ping(),
        Ping(time=utc_time(plus=60)),
        Ping(vehicle=None),
        Ping(vehicle=None, lat=10.0, time=utc_time(plus=1)),
    ]
    rejected = [
        Ping(lat=44.0, time=utc_time(plus=30)),
        Ping(vehicle=None, lat=0.0, lon=0.0, time=utc_time(plus=2)),
    ]
    errors_df = clean_tracks(
        make_ping_df(spark, accepted + rejected), lake.clean_tracks
    )

    assert_rows_equal(
        errors_df.select("vehicle_id", "reason"),
        [("1001", "jump"), (None, "impossible")],
    )
    assert_rows_equal(
        read_table(spark, lake.clean_tracks).select(*PING_COLUMNS), accepted
    )


def test_multi_day_session_is_merged_across_time_slices(spark):
    pings = [
        Ping(brigade=str(n // 500), time=utc_time(day=10, plus=300 * n))
        for n in range(2_000)
    ]
    pings_df = make_ping_df(spark, pings)
    expected_span = (pings[0].time, pings[-1].time, len(pings))

    assert_rows_equal(vehicle_runs(pings_df), [("1001", "9", *expected_span, 4)])
    assert_rows_equal(
        parked_episodes(pings_df), [("1001", 43.07, 61.3, *expected_span)]
    )
    assert (
        slice_with_previous(pings_df, [], 600)
        .groupBy(*SLICE_KEY)
        .count()
        .agg(F.max("count"))
        .first()[0]
        == 14
    )


def metres_off_route(points: np.ndarray) -> np.ndarray:
    route_points = np.concatenate(
        [
            np.linspace(start, end, 500)
            for start, end in zip(ROUTE_STOPS, ROUTE_STOPS[1:])
        ]
    )
    return np.linalg.norm(points[:, None] - route_points, axis=2).min(axis=1)


@pytest.fixture(scope="module")
def routes(spark):
    return materialize(
        route_shapes(make_ping_df(spark, generate_route_pings())), "routes"
    )


@pytest.fixture(scope="module")
def stop_numbers(routes) -> list[int]:
    """Return the number assigned to each ground-truth stop, since a route may be inferred in either direction."""
    first_point = routes.where("point_order = 1").toPandas()
    numbers = list(range(1, len(ROUTE_STOPS) + 1))
    return (
        numbers
        if np.linalg.norm(to_route_metres(first_point.latitude, first_point.longitude))
        < 100
        else numbers[::-1]
    )


def test_known_route_and_stops_are_inferred_from_noisy_tracks(routes):
    shape = routes.toPandas().sort_values("point_order")
    points = to_route_metres(shape.latitude, shape.longitude)
    stops = points[shape.is_stop]

    assert set(zip(shape.line_number, shape.branch)) == {("9", 0)}
    assert metres_off_route(points).max() < 20
    assert shape.distance_m.max() == pytest.approx(SECTION_METRES.sum(), rel=0.03)
    assert len(stops) == len(ROUTE_STOPS)
    assert (
        min(
            np.linalg.norm(ordered_stops - ROUTE_STOPS, axis=1).max()
            for ordered_stops in (stops, stops[::-1])
        )
        < 20
    )


def test_long_and_loop_routes_retain_all_stops_and_sections(spark):
    long_stops = np.array([(1_500 * n, 700 * (n % 2)) for n in range(45)], dtype=float)
    loop_stops = np.array(
        [(0, 0), (600, 0), (1_200, 100), (1_200, 700), (600, 800), (0, 700), (0, 0)],
        dtype=float,
    )
    long_pings = generate_route_pings(stops=long_stops)
    loop_pings = [
        ping._replace(line="O", vehicle=f"O{ping.vehicle}")
        for ping in generate_route_pings(stops=loop_stops)
    ]
    assert (
        len({(round(ping.lat, 4), round(ping.lon, 4)) for ping in long_pings}) > 10_000
    )

    pings_df = make_ping_df(spark, long_pings + loop_pings)
    routes_df = materialize(route_shapes(pings_df), "routes")
    shapes = routes_df.toPandas()
    ride_stats = (
        travel_times(stop_events(pings_df, routes_df)).where("rides > 0").toPandas()
    )
    for line, stops, stop_count in (("9", long_stops, 45), ("O", loop_stops, 6)):
        shape = shapes[shapes.line_number == line]
        sections = ride_stats[ride_stats.line_number == line]
        inferred_stops = to_route_metres(shape.latitude, shape.longitude)[shape.is_stop]
        route_metres = np.linalg.norm(np.diff(stops, axis=0), axis=1).sum()

        assert set(shape.branch) == {0} and shape.loop_m.notna().all() == (line == "O")
        assert shape.distance_m.max() == pytest.approx(route_metres, rel=0.03)
        assert (
            len(inferred_stops) == stop_count
            and np.linalg.norm(inferred_stops[:, None] - stops, axis=2)
            .min(axis=0)
            .max()
            < 20
        )
        section_seconds = sections.groupby(
            ["from_stop", "to_stop"]
        ).p50_seconds.median()
        assert len(section_seconds) == 2 * (len(stops) - 1)
        assert section_seconds.sum() == pytest.approx(
            (2 * route_metres - 60 * len(section_seconds)) / ROUTE_METRES_PER_SECOND,
            rel=0.03,
        )


def test_diversion_adds_off_route_distance_but_depot_adds_only_off_route_pings(
    spark, routes
):
    street = np.linspace(ROUTE_STOPS[0], ROUTE_STOPS[1], 5)
    depot = (-5_000, 0)
    positions_by_hour = {6: street, 7: street + depot, 8: [depot] * 5}
    pings = [
        make_ping_at(position, time=utc_time(f"{hour:02}:00:00", plus=30 * n))
        for hour, positions in positions_by_hour.items()
        for n, position in enumerate(positions)
    ]
    pings += [ping._replace(line="untraced", vehicle="2") for ping in pings[:5]]
    pings_df = make_ping_df(spark, pings)
    expected_km = pytest.approx(SECTION_METRES[0] / 1_000, rel=0.01)

    actual = {
        (row.line_number, row.hour_of_day): row[3:]
        for row in route_adherence(pings_df, routes).collect()
    }
    assert actual == {
        ("9", 6): (5, 0, expected_km, 0, 0),
        ("9", 7): (5, 5, expected_km, expected_km, 1),
        ("9", 8): (5, 5, 0, 0, None),
        ("untraced", 6): (5, 5, expected_km, expected_km, 1),
    }
    assert match_to_routes(pings_df, routes).count() == 5


def test_stop_event_times_are_interpolated_between_adjacent_pings(
    spark, routes, stop_numbers
):
    previous_stop, stop, next_stop = ROUTE_STOPS[:3]
    positions = [
        stop + 230 * (neighbour - stop) / np.linalg.norm(neighbour - stop)
        for neighbour in (previous_stop, next_stop)
    ]
    passing_pings = [
        make_ping_at(positions[0]),
        make_ping_at((4_000, 0), time=utc_time(plus=20)),
        make_ping_at(positions[1], time=utc_time(plus=46)),
    ]
    sparse_pings = [
        make_ping_at(position, vehicle="2", time=utc_time(plus=301 * n))
        for n, position in enumerate(positions)
    ]
    other_line_pings = [ping._replace(line="10", vehicle="3") for ping in passing_pings]

    events = (
        stop_events(
            make_ping_df(spark, passing_pings + sparse_pings + other_line_pings), routes
        )
        .toArrow()
        .to_pandas()
    )
    events = events.sort_values("event_time")
    assert events.event.tolist() == ["arrival", "departure"]
    assert set(zip(events.stop_number, events.outbound)) == {
        (stop_numbers[1], stop_numbers[0] == 1)
    }
    assert (
        events.event_time - utc_time()
    ).dt.total_seconds().tolist() == pytest.approx([20, 26], abs=1)


def test_travel_times_match_ground_truth_for_held_out_journeys(
    spark, routes, stop_numbers
):
    pings = generate_route_pings(journeys=40, seed=6)
    ride_stats = (
        travel_times(stop_events(make_ping_df(spark, pings), routes))
        .toPandas()
        .set_index(["from_stop", "to_stop"])
    )

    # Twenty journeys pass each stop in each direction, but a journey ending on a GPS outlier has no final arrival.
    last_positions = {
        ping.vehicle: (ping.lat, ping.lon)
        for ping in pings
        if str(ping.vehicle).startswith("bus")
    }
    end_points = to_route_metres(*zip(*last_positions.values()))
    arrival_counts = {
        stop_numbers[end]: (
            np.linalg.norm(end_points - ROUTE_STOPS[end], axis=1) < 30
        ).sum()
        for end in (0, -1)
    }

    assert len(ride_stats) == 2 * len(SECTION_METRES)
    for stop, next_stop, metres in zip(stop_numbers, stop_numbers[1:], SECTION_METRES):
        for from_stop, to_stop in ((stop, next_stop), (next_stop, stop)):
            section = ride_stats.loc[from_stop, to_stop]
            assert section.rides == arrival_counts.get(to_stop, 20)
            assert section.p50_seconds == pytest.approx(
                (metres - 60) / ROUTE_METRES_PER_SECOND, rel=0.03
            )


def test_ride_exceeding_max_duration_is_counted_as_unfinished(spark, routes):
    pings_df = make_ping_df(
        spark,
        list(generate_journey_pings(ROUTE_STOPS, "1", 0, np.random.default_rng(1))),
    )
    travel_times_df = travel_times(stop_events(pings_df, routes), max_seconds=30)
    assert_rows_equal(
        travel_times_df.select("rides", "unfinished_rides", "max_seconds"),
        [(0, 1, None)] * len(SECTION_METRES),
    )


def test_evenly_spaced_buses_have_no_excess_wait_and_isolated_bus_has_no_headway(
    spark, routes
):
    rng = np.random.default_rng(2)
    isolated_start = -3 * 3_600
    starts = (isolated_start, 0, 600, 1_200, 1_800)
    pings = [
        ping
        for start in starts
        for ping in generate_journey_pings(ROUTE_STOPS, str(start), start, rng)
    ]
    # Before departing, the isolated bus waits on the first stop's boundary, so GPS noise keeps moving it in and out.
    waiting_samples = [
        (rng.normal((30, 2), 5), utc_time(plus=isolated_start - 20 * n))
        for n in range(1, 30)
    ]
    pings += [
        make_ping_at(position, vehicle=str(isolated_start), time=time)
        for position, time in waiting_samples
    ]

    (stats,) = line_headways(stop_events(make_ping_df(spark, pings), routes)).collect()
    assert (stats.hour_of_day, stats.headways, stats.service_gaps) == (
        8,
        3 * len(SECTION_METRES),
        len(SECTION_METRES),
    )
    assert (
        stats.mean_headway_seconds == pytest.approx(600, abs=3)
        and stats.excess_wait_seconds < 1
    )
    assert stats.longest_gap_seconds == pytest.approx(-isolated_start, abs=10)


def test_congestion_includes_slow_and_stop_and_go_traffic_but_excludes_parking(spark):
    rng = np.random.default_rng(3)
    seconds = np.arange(0, 3_600, 15)
    metres_by_hour = {
        6: seconds * 40 / 3.6,
        8: seconds * 5 / 3.6,
        10: seconds // 195 * 15 * 40 / 3.6,
        # This vehicle is parked exactly on the boundary between two small grid cells.
        12: np.full(len(seconds), 0.0005 * METRES_PER_DEGREE + 500),
    }
    pings = []
    for hour, metres in metres_by_hour.items():
        for second, northing in zip(
            seconds.tolist(), abs(metres % 2_000 - 1_000) - 500
        ):
            time = utc_time(f"{hour:02}:00:00", plus=second)
            pings.append(
                make_ping_at(rng.normal((northing, 0), 2), vehicle=str(hour), time=time)
            )
    delay_shares = dict(
        congestion(make_ping_df(spark, pings))
        .select("hour_of_day", "delay_share")
        .collect()
    )
    assert (
        set(delay_shares) == {6, 8, 10}
        and delay_shares[6] == 0
        and min(delay_shares[8], delay_shares[10]) > 0.8
    )


def test_daily_usage_distinguishes_moving_time_stationary_time_and_signal_gaps(spark):
    metres_by_second = {0: 0, 60: 600, 120: 1_200, 180: 1_205, 240: 1_200, 2_000: 5_000}
    pings = [
        make_ping_at((metres, 0), time=utc_time(plus=second))
        for second, metres in metres_by_second.items()
    ]
    (usage,) = daily_usage(make_ping_df(spark, pings)).collect()
    assert (usage.pings, usage.moving_seconds, usage.standing_seconds) == (6, 120, 120)
    assert usage.distance_km == pytest.approx(1.2, abs=0.001)
