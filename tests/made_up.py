"""Test data generators. All vehicles, locations, payloads and faults are synthetic."""

from __future__ import annotations

import json
import math
import random
from collections.abc import Iterable, Iterator, Iterator, Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from fleetwake import schemas
from fleetwake.queries.dataset import TABLES

METRES_PER_DEGREE = math.pi * 6_371_000 / 180

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "double": pa.float64(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def utc_time(time: str = "08:00:00", day: int = 20, plus: float = 0) -> datetime:
    """Return a UTC timestamp in November 2025 (the reporting day by default), offset by ``plus`` seconds."""
    return datetime.fromisoformat(f"2025-11-{day:02} {time}+00:00") + timedelta(
        seconds=plus
    )


class Ping(NamedTuple):
    line: str | None = "9"
    vehicle: str | None = "1001"
    brigade: str | None = "03"
    lat: float | None = 43.07
    lon: float | None = 61.3
    time: datetime | None = utc_time()
    landed: datetime = utc_time("08:10:00")

    def payload(self, **overrides: object) -> str:
        fields = {
            "Lines": self.line,
            "Lon": "NaN" if self.lon != self.lon else self.lon,
            "VehicleNumber": self.vehicle,
            "Time": self.time and f"{self.time:%Y-%m-%d %H:%M:%S}",
            "Lat": "NaN" if self.lat != self.lat else self.lat,
            "Brigade": self.brigade,
        }
        return json.dumps(fields | overrides, ensure_ascii=False)


def make_arrow_table(schema: str, rows: Iterable[Sequence]) -> pa.Table:
    fields = {
        name: _ARROW_TYPES[dtype] for name, dtype in map(str.split, schema.split(","))
    }
    return pa.Table.from_pylist(
        [dict(zip(fields, row)) for row in rows], pa.schema(fields)
    )


def make_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def make_ping_df(spark: SparkSession, pings: Iterable[Ping]) -> DataFrame:
    return make_df(spark, schemas.PING, pings)


def make_bronze_df(
    spark: SparkSession, messages: Iterable[Ping | str | None]
) -> DataFrame:
    """Build a bronze DataFrame from pings or raw message bodies."""
    records = [
        (m.payload(), m.landed) if isinstance(m, Ping) else (m, Ping().landed)
        for m in messages
    ]
    return make_df(
        spark,
        schemas.BRONZE,
        [(body, ingested_at, ingested_at) for body, ingested_at in records],
    )


def write_data_set(folder: Path, tables: Mapping[str, Iterable[Sequence]]) -> str:
    """Write a dataset as Parquet and return its path. Tables missing from ``tables`` are written empty."""
    for name, schema in TABLES.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


# Names that differ only in case, padding or Unicode normalisation, plus two that sort differently in UTF-8 and UTF-16.
_LINES = [
    None,
    "",
    "9",
    "09",
    " 9",
    "10",
    "N08",
    "n08",
    "700",
    "700",
    "\u00e9",
    "e\u0301",
    "\uff21",
    "\U0001f68c",
]

# A typical town, points near the antimeridian, the North Pole and (0, 0), and one with negative latitude and longitude.
_COORDINATES = [
    (43.07, 61.3),
    (43.07, 61.3),
    (10.0, 179.999),
    (89.998, 20.0),
    (-0.0004, 0.0004),
    (-33.4505, -70.6605),
]
_INVALID_COORDINATES = [
    (0.0, 0.0),
    (-0.0, 0.0),
    (math.nan, 61.3),
    (43.07, math.nan),
    (123.0, 61.3),
    (43.07, -180.000001),
]

# Intervals on both sides of every threshold used by the reports.
_PING_INTERVALS_SECONDS = [
    0.25,
    1,
    10,
    15,
    20,
    20,
    30,
    30,
    30,
    45,
    60,
    60,
    120,
    121,
    300,
    300.5,
    600,
    600.000001,
    3600,
]

_MALFORMED_BODIES = [
    None,
    "",
    "null",
    "junk",
    "{}",
    "17",
    '"text"',
    Ping().payload()[:40],
    f"[{Ping().payload()}]",
]
_INVALID_PAYLOAD_FIELDS = [
    {"Lat": None},
    {"Lon": "61.3"},
    {"Lat": True},
    {"Lines": 175},
    {"VehicleNumber": 7},
    {"Time": "2025-11-20T08:00:00"},
    {"Time": "2025-11-31 08:00:00"},
    {"Time": "2025-11-20 8:00:00"},
    {"Time": "2025-11-18 00:00:00"},
    {"Time": "2025-11-17 23:59:59"},
    {"Time": "2025-11-21 00:30:00"},
    {"Time": "2025-11-21 00:30:01"},
    {"Time": "2125-11-20 08:00:00"},
    {"Time": "1969-12-31 23:59:59"},
    {
        "Extra": {"Lat": 1, "VehicleNumber": "inner"},
        "Doors": [1, 2],
        "Note": 'say "}" \\',
    },
]


def _generate_journey(
    rng: random.Random, vehicle: str | None, start: datetime, num_pings: int
) -> Iterator[Ping]:
    (lat, lon), line, event_time = rng.choice(_COORDINATES), rng.choice(_LINES), start
    for _ in range(num_pings):
        event_time += timedelta(seconds=rng.choice(_PING_INTERVALS_SECONDS))
        if rng.random() < 0.05:
            line = rng.choice(_LINES)
        if rng.random() < 0.6:
            lat = min(90.0, round(lat + rng.randint(-2, 2) * 0.0005, 6))
            lon = round((lon + rng.randint(-2, 2) * 0.0005 + 180) % 360 - 180, 6)
        fault_sample = rng.random()
        position = (
            rng.choice(_INVALID_COORDINATES)
            if fault_sample < 0.02
            else (lat - 0.08, lon) if fault_sample < 0.06 else (lat, lon)
        )
        delay = timedelta(seconds=rng.choice([5, 60, 600, 600, 7_200, 200_000]))
        yield Ping(
            line,
            vehicle,
            rng.choice([None, "", "03", "3"]),
            *position,
            event_time,
            event_time + delay,
        )


def _generate_ping_history(rng: random.Random) -> list[Ping]:
    start_times = [
        utc_time("07:30:00"),
        utc_time("07:30:00"),
        utc_time("23:20:00", 19),
        utc_time("23:00:00"),
        utc_time(day=18),
        utc_time(day=17),
        utc_time(day=19),
    ]
    pings = list(_generate_journey(rng, "talkative", utc_time(day=17), 1_200))
    for vehicle in [None, "", "7", "007", *map(str, range(100, 140))]:
        pings += _generate_journey(rng, vehicle, rng.choice(start_times), 40)
    depot_cells = [
        (43.1 + step / 1000, 61.4 + step % 2 / 1000) for step in range(6)
    ] + [(5.0, 180.0), (5.0, -180.0)]
    for index, (lat, lon) in enumerate(depot_cells):
        line = rng.choice(_LINES)
        pings += [
            Ping(
                line, f"parked{index}", "1", lat, lon, utc_time("02:40:00", plus=20 * n)
            )
            for n in range(115)
        ]
    return list({(ping.vehicle, ping.time): ping for ping in pings}.values())


def _generate_messages(
    rng: random.Random, pings: Sequence[Ping]
) -> list[tuple[str | None, datetime]]:
    messages = [
        (body, utc_time(plus=index)) for index, body in enumerate(_MALFORMED_BODIES)
    ]
    messages += [
        (Ping(vehicle="stuck").payload(), utc_time(plus=15 * index))
        for index in range(1_500)
    ]
    for ping in pings:
        overrides = rng.choice(_INVALID_PAYLOAD_FIELDS) if rng.random() < 0.1 else {}
        messages.append(
            (
                ping.payload(**overrides),
                ping.time + timedelta(seconds=rng.choice([-90, 0, 2.5, 4, 9])),
            )
        )
        if rng.random() < 0.2:
            duplicate = ping._replace(
                line=rng.choice([ping.line, None, "9"]),
                lat=rng.choice([ping.lat, 43.0]),
            )
            messages.append((duplicate.payload(), ping.landed))
    return sorted(messages, key=lambda message: message[1])


def _generate_snapshots(payloads: Sequence[str]) -> list[tuple]:
    bodies = [
        None,
        "",
        "{}",
        "<html>",
        "[]",
        '{"result":[]}',
        '{"result":"error"}',
        '{"Result":[{}]}',
        '{"result":[{',
    ]
    bodies += [
        '{"result":[null,' + ",\n".join(payloads[n : n + 25]) + "]}"
        for n in range(0, len(payloads), 20)
    ]
    return [
        (snapshot_id, utc_time(plus=15 * (snapshot_id // 2)), body)
        for snapshot_id, body in enumerate(bodies)
    ]


def _generate_labels(rng: random.Random) -> list[tuple]:
    labels = [(math.nan, 61.3, 1, 4), (43.07, math.inf, 1, 4)]
    labels += [(0.0, 0.0, 2, 49), (99.0, 1.0, 3, 50), (-1.5, -2.5, 4, 3)]
    for row, column, hour in (
        (r, c, h) for r in range(0, 40, 5) for c in range(0, 35, 5) for h in range(24)
    ):
        density = (
            1 + row // 4 + (12 if hour in (7, 8, 16, 17) else 0) + rng.randrange(3)
        )
        is_outlier = rng.random() < 0.04
        labels.append(
            (
                (43_050 + row) / 1000,
                (61_280 + column) / 1000,
                hour,
                400 if is_outlier else density,
            )
        )
    return labels


def _generate_zones() -> list[tuple]:
    circles = [(*centre, radius) for centre in _COORDINATES for radius in (0, 130, 900)]
    circles += [
        (90.0, 0.0, 700),
        (10.0, -179.999, 500),
        (40.0, 60.0, 1_000_000),
        (-43.07, -118.7, 2_000_000_000),
    ]
    circles += [(*centre, 500) for centre in _INVALID_COORDINATES] + [
        (None, 61.3, 500),
        (43.07, 61.3, None),
        (43.07, 61.3, -1),
    ]
    return [
        (zone_id, None if zone_id % 5 == 0 else "Square", *circle)
        for zone_id, circle in enumerate(circles)
    ]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list]:
    """Generate a small dataset with ties, boundary values, nulls, hot keys and malformed text."""
    rng = random.Random(seed)
    history = _generate_ping_history(rng)
    messages = _generate_messages(rng, history[::2])

    def get_next_load_time(sent_at: datetime) -> datetime:
        return utc_time(
            plus=math.ceil((sent_at - utc_time()).total_seconds() / 600) * 600
        )

    offsets = [0, 4_000, 2**32 - 50]
    message_log = []
    for body, sent_at in messages:
        partition = rng.randrange(3)
        offsets[partition] += (
            1 if rng.random() < 0.98 else rng.choice([2, 4_096, 10_000, 2**33])
        )
        message_log.append(
            (
                offsets[partition],
                partition,
                None if body is None else body.encode(),
                sent_at,
            )
        )

    backfill = [
        ping._replace(time=ping.time + timedelta(seconds=rng.randrange(2)))
        for ping in rng.sample(history, 300)
    ]
    backfill += (
        [ping._replace(line=None) for ping in backfill[:40]]
        + backfill[40:60]
        + [Ping(lat=None), Ping(time=None)]
    )
    return {
        "ping_history": history,
        "ping_backfill": backfill,
        "bronze_pings": [
            (body, sent_at, get_next_load_time(sent_at)) for body, sent_at in messages
        ],
        "feed_messages": message_log,
        "feed_snapshots": _generate_snapshots(
            [body for body, _ in messages if body not in _MALFORMED_BODIES]
        ),
        "density_labels": _generate_labels(rng),
        "city_zones": _generate_zones(),
    }


# The stops of one line, in metres north and east of the first stop. The route has two sharp turns.
ROUTE_STOPS = np.array(
    [(0, 0), (500, 30), (950, 0), (960, 480), (1_000, 1_000), (500, 1_050)], dtype=float
)
ROUTE_METRES_PER_SECOND = 8.0
ROUTE_DWELL_SECONDS = 30.0

_ROUTE_ORIGIN = np.array([43.07, 61.3])
_ROUTE_SCALE = METRES_PER_DEGREE * np.array(
    [1, math.cos(math.radians(_ROUTE_ORIGIN[0]))]
)


def to_route_metres(
    latitudes: Sequence[float], longitudes: Sequence[float]
) -> np.ndarray:
    """Project latitudes and longitudes into the local coordinate system of ``ROUTE_STOPS``."""
    return (np.column_stack([latitudes, longitudes]) - _ROUTE_ORIGIN) * _ROUTE_SCALE


def make_ping_at(position_m: Sequence[float], **fields: object) -> Ping:
    """Build a ping at a position given in the local coordinate system of ``ROUTE_STOPS``."""
    lat, lon = (_ROUTE_ORIGIN + np.asarray(position_m) / _ROUTE_SCALE).round(6).tolist()
    return Ping(lat=lat, lon=lon, **fields)


def generate_journey_pings(
    stops: np.ndarray,
    vehicle: str,
    start_offset: float,
    rng: np.random.Generator,
    wild_share: float = 0.0,
) -> Iterator[Ping]:
    """Yield noisy GPS pings for a journey that starts ``start_offset`` seconds after 08:00 and dwells at every stop."""
    waypoints = np.repeat(stops, 2, axis=0)
    distances_m = np.linalg.norm(np.diff(waypoints, axis=0), axis=1)
    times = np.r_[
        0,
        np.where(
            distances_m > 0, distances_m / ROUTE_METRES_PER_SECOND, ROUTE_DWELL_SECONDS
        ).cumsum(),
    ]
    for second in range(rng.integers(20), int(times[-1]), 20):
        position = [np.interp(second, times, waypoints[:, axis]) for axis in (0, 1)]
        noise = rng.normal(0, 5_000 if rng.random() < wild_share else 4, 2)
        yield make_ping_at(
            position + noise, vehicle=vehicle, time=utc_time(plus=start_offset + second)
        )


def generate_route_pings(
    journeys: int = 80, seed: int = 5, stops: np.ndarray = ROUTE_STOPS
) -> list[Ping]:
    """Generate pings for journeys in both directions along ``stops``, with GPS noise, outliers and a depot."""
    rng, pings = np.random.default_rng(seed), []
    for journey in range(journeys):
        pings += generate_journey_pings(
            stops[:: -1 if journey % 2 else 1],
            f"bus{journey}",
            30 * journey,
            rng,
            wild_share=0.01,
        )
    pings += [
        make_ping_at(
            rng.normal(-700, 4, 2), vehicle="parked", time=utc_time(plus=20 * n)
        )
        for n in range(500)
    ]
    pings += [
        Ping(vehicle="lost", lat=lat, lon=lon, time=utc_time(plus=n))
        for n, (lat, lon) in enumerate(_INVALID_COORDINATES)
    ]
    return pings + [
        Ping(line=None),
        Ping(line="stray", vehicle="stray"),
        Ping(vehicle=None),
    ]
