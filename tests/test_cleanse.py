"""Tests for the bronze-to-silver cleansing rules. The corrupt payloads are synthetic."""

from __future__ import annotations

import math
from datetime import datetime, timedelta, timezone

from fleetwake.operators.cleanse import (
    Freshness,
    clean_pings,
    dedupe_pings,
    with_rejection_reason,
)
from fleetwake.queries.dataset import FRESH_AT_CLOCK
from tests.compare import assert_rows_equal, collect_sorted_rows
from tests.made_up import Ping, utc_time, make_bronze_df, make_ping_df

payload = Ping().payload

EXPECTED_REJECTION_REASONS = {
    payload(): None,
    payload(Lat="NaN"): None,
    payload(Lat=0, Lon=0): None,
    payload(Lat=123.0): None,
    payload(Lines=175): None,
    payload(Lines=None, VehicleNumber=None, Brigade=None): None,
    payload(Speed={"Lat": "nested"}): None,
    payload(Time="2025-11-18 00:00:00"): None,
    payload(Time="2025-11-21 00:30:00"): None,
    payload(Lat=None): "null_coordinate",
    payload(Lon="61.3"): "null_coordinate",
    payload(Lon="Infinity"): "null_coordinate",
    payload(Lon=""): "null_coordinate",
    payload(Lon=[61.3]): "null_coordinate",
    payload(Lon={"Lon": 61.3}, Time="junk"): "null_coordinate",
    payload().lower(): "null_coordinate",
    "{}": "null_coordinate",
    payload(Time=None): "bad_time",
    payload(Time=1763625600): "bad_time",
    payload(Time="2025-11-20T08:00:00"): "bad_time",
    payload(Time="2025-11-17 23:59:59"): "stale",
    payload(Time="0001-01-01 00:00:00"): "stale",
    payload(Time="2025-11-21 00:30:01"): "future",
    payload(Time="9999-12-31 23:59:59"): "future",
    payload()[:-1]: "malformed",
    payload(Lon="61.3")[:-1]: "malformed",
    payload() + " junk": "malformed",
    payload() + ',"x":1': "malformed",
    payload() + ',"x":{}': "malformed",
    payload() + ',"complete":true} junk': "malformed",
    payload() + ',"complete":true}': "malformed",
    payload(Lat=math.nan): "malformed",
    payload(Lat=math.inf): "malformed",
    payload(Speed=-math.inf): "malformed",
    f" {payload()}\n": None,
    f"[{payload()}]": "malformed",
    "null": "malformed",
    "": "malformed",
    None: "malformed",
}


def test_rejection_reason_is_first_failed_rule(spark):
    validated_df = with_rejection_reason(
        make_bronze_df(spark, EXPECTED_REJECTION_REASONS), FRESH_AT_CLOCK
    )
    assert (
        dict(collect_sorted_rows(validated_df.select("json_body", "reason")))
        == EXPECTED_REJECTION_REASONS
    )


def test_preserves_strings_and_casts_numbers_to_strings(spark):
    pings_df = clean_pings(
        make_bronze_df(spark, [payload(Lines=175, VehicleNumber=" 007")]),
        FRESH_AT_CLOCK,
    )
    assert_rows_equal(pings_df, [Ping(line="175", vehicle=" 007")])


def test_invalid_duplicate_does_not_replace_valid_ping(spark):
    valid = Ping(landed=utc_time("09:00:00"))
    assert_rows_equal(
        clean_pings(make_bronze_df(spark, [Ping(lat=None), valid]), FRESH_AT_CLOCK),
        [valid],
    )


def test_batch_dedupe_keeps_first_with_nulls_and_nan_last_for_any_partitioning(spark):
    cases = [
        (Ping(vehicle="1", lat=50.0), {"lat": 40.0, "landed": utc_time("09:00:00")}),
        (Ping(vehicle="2"), {"lat": math.nan}),
        (Ping(vehicle="3", line="z"), {"line": None}),
        (Ping(vehicle="4", line="10"), {"line": "9"}),
        (Ping(vehicle=None, brigade=""), {"brigade": None}),
    ]
    duplicates = [
        ping
        for expected, overrides in cases
        for ping in (expected._replace(**overrides), expected, expected)
    ]
    for input_df in (
        make_ping_df(spark, duplicates).coalesce(1),
        make_ping_df(spark, duplicates[::-1]).repartition(5),
    ):
        assert_rows_equal(dedupe_pings(input_df), [expected for expected, _ in cases])


def test_freshness_defaults_to_current_time(spark):
    now = datetime.now(timezone.utc).replace(microsecond=0)
    stale, fresh, future = (
        Ping(time=now + timedelta(hours=hours)) for hours in (-100, -1, 2)
    )
    assert_rows_equal(
        clean_pings(make_bronze_df(spark, [stale, fresh, future])), [fresh]
    )


def test_feed_time_zone_prevents_rejecting_local_times_as_future(spark):
    bronze_df = make_bronze_df(spark, [payload(Time="2025-11-20 09:00:00")])
    assert clean_pings(bronze_df, Freshness(utc_time("08:00:05"))).isEmpty()
    assert_rows_equal(
        clean_pings(bronze_df, Freshness(utc_time("08:00:05"), zone="Europe/Paris")),
        [Ping()],
    )


def test_freshness_window_is_configurable(spark):
    yesterday = Ping(time=utc_time("23:59:59", 19))
    today = Ping(time=utc_time("00:00:00"))
    assert_rows_equal(
        clean_pings(
            make_bronze_df(spark, [yesterday, today]), Freshness(utc_time(), days=0)
        ),
        [today],
    )
