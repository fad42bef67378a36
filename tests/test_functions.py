"""Tests for geospatial, time, JSON and distinct-count column expressions."""

from __future__ import annotations

import math
import random
from datetime import date, datetime, timezone
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetwake.functions import geo, times
from fleetwake.functions.counting import distinct_count, distinct_count_sketch
from fleetwake.functions.json_text import parse_json_object
from fleetwake.schemas import PAYLOAD_TIME_FORMAT
from tests.made_up import METRES_PER_DEGREE, utc_time, make_df


def evaluate(spark, schema: str, rows: list[tuple], expression: Column) -> list:
    return make_df(spark, schema, rows).select(expression).toArrow()[0].to_pylist()


@pytest.mark.parametrize("decimals", [1, 2, 3, 4])
def test_snap_to_grid_matches_decimal_half_up_at_and_near_ties(spark, decimals):
    rng = random.Random(decimals)
    step = Decimal(10) ** -decimals
    max_steps = 180 * 10**decimals
    ties = [
        float((rng.randint(-max_steps, max_steps) + Decimal("0.5")) * step)
        for _ in range(3_000)
    ]
    values = [
        *ties,
        *(
            math.nextafter(tie, direction)
            for tie in ties
            for direction in (-math.inf, math.inf)
        ),
        12345.6785,
    ]
    expected = [
        float(Decimal(repr(value)).quantize(step, ROUND_HALF_UP)) for value in values
    ]
    assert (
        evaluate(
            spark,
            "x double",
            [(value,) for value in values],
            geo.snap_to_grid("x", decimals),
        )
        == expected
    )


def test_snap_to_grid_preserves_special_values_and_normalises_negative_zero(spark):
    values = [math.nan, math.inf, -1e300, -0.0004, -0.0, None]
    snapped = evaluate(
        spark, "x double", [(value,) for value in values], geo.snap_to_grid("x")
    )
    assert list(map(str, snapped)) == ["nan", "inf", "-1e+300", "0.0", "0.0", "None"]


def test_cell_ids_round_trip_to_centres_in_every_hemisphere(spark):
    coordinates = [
        (lat, lon)
        for lat in (-90.0, -0.001, 0.0, 43.073, 90.0)
        for lon in (-180.0, -0.001, 0.0, 180.0)
    ]
    cell_id = geo.encode_cell_id(geo.grid_index("lat"), geo.grid_index("lon"))
    centres = evaluate(
        spark, "lat double, lon double", coordinates, F.array(*geo.cell_centre(cell_id))
    )
    assert list(map(tuple, centres)) == coordinates


def test_distance_handles_antimeridian_pole_and_antipodes(spark):
    point_pairs = [
        (0.0, 179.5, 0.0, -179.5),
        (89.5, 0.0, 89.5, 180.0),
        (12.0, 30.0, -12.0, -150.0),
        (1.0, 1.0, 1.0, 1.0),
    ]
    schema = "a double, b double, c double, d double"
    *distances_m, null_distance = evaluate(
        spark, schema, [*point_pairs, (None, 1.0, 1.0, 1.0)], geo.distance_m(*"abcd")
    )
    assert distances_m == pytest.approx(
        [METRES_PER_DEGREE * degrees for degrees in (1, 1, 180, 0)]
    )
    assert null_distance is None


def test_parse_time_accepts_only_valid_timestamps_in_exact_format(spark):
    invalid_times = [
        "2025-11-20T08:00:00",
        "2025-11-20 08:00:00.5",
        "2025-11-20 08:00:00Z",
        "2025-11-20 8:00:00",
        " 2025-11-20 08:00:00",
        "2025-11-20 08:00:00\n",
        "2025-11-20 24:00:00",
        "2025-11-20 08:00:60",
        "2025-02-29 08:00:00",
        "+12025-11-20 08:00:00",
        "",
        None,
    ]
    rows = [(text,) for text in ["2025-11-20 08:00:00", *invalid_times]]
    parsed = evaluate(
        spark, "text string", rows, times.parse_time(F.col("text"), PAYLOAD_TIME_FORMAT)
    )
    assert parsed == [utc_time(), *[None] * len(invalid_times)]


def test_parse_time_handles_dst_transitions(spark):
    rows = [
        ("2025-11-20 09:00:00",),
        ("2025-03-30 02:30:00",),
        ("2025-10-26 02:30:00",),
    ]
    parsed = evaluate(
        spark,
        "text string",
        rows,
        times.parse_time(F.col("text"), PAYLOAD_TIME_FORMAT, "Europe/Paris"),
    )
    utc = [f"{time.astimezone(timezone.utc):%m-%d %H:%M}" for time in parsed]
    assert utc == ["11-20 08:00", "03-30 01:30", "10-26 00:30"]


def test_local_date_and_hour_ignore_session_time_zone_and_handle_pre_epoch_times(spark):
    rows = [
        (utc_time("23:59:59.999999"),),
        (datetime(1969, 12, 31, 23, 59, 59, 500_000, timezone.utc),),
    ]
    assert evaluate(spark, "t timestamp", rows, times.local_date("t")) == [
        date(2025, 11, 20),
        date(1969, 12, 31),
    ]
    assert evaluate(spark, "t timestamp", rows, times.local_hour("t")) == [23, 23]
    assert evaluate(
        spark, "t timestamp", rows, times.local_hour("t", "Europe/Paris")
    ) == [0, 0]


def test_parse_json_object_requires_single_complete_object(spark):
    valid = ['{"a":1}', ' {\n"a": 1}\n', "{}", '{"a":"text"}']
    invalid = [
        '{"a":1} junk',
        '{"a":1}{"a":2}',
        '{"a":1}}',
        '{"a":1',
        "{'a':1}",
        '[{"a":1}]',
        "null",
        '""',
        "",
        None,
    ]
    is_object = parse_json_object(F.col("text"), "struct<a: int>").isNotNull()
    actual = evaluate(
        spark, "text string", [(text,) for text in valid + invalid], is_object
    )
    assert actual == [True] * len(valid) + [False] * len(invalid)


def test_high_cardinality_estimates_are_within_tolerance(spark):
    ids_df = spark.range(60_000).select(
        (F.col("id") % 20_000).cast("string").alias("id")
    )
    estimates = ids_df.agg(
        distinct_count("id"), F.hll_sketch_estimate(distinct_count_sketch(F.col("id")))
    ).first()
    assert list(estimates) == pytest.approx([20_000, 20_000], rel=0.15)


def test_sketch_counts_empty_string_but_not_null(spark):
    estimate = F.hll_sketch_estimate(distinct_count_sketch(F.col("id")))
    assert evaluate(spark, "id string", [("",), (None,), ("7",), ("7",)], estimate) == [
        2
    ]
