"""Detect GPS jumps: positions that a vehicle could not have reached.

A ping is a jump if the vehicle's last accepted ping is recent and the implied speed from it is too high. Whether a
ping is accepted therefore depends on earlier results, possibly across the vehicle's entire history. The rule is
still applied exactly, one hourly slice at a time:

1. A slice with no step over the speed limit accepts all its pings regardless of history, and is skipped.
2. Any other slice depends only on its *carry-in* (the ``debt`` column): the number of consecutive rejected pings
   immediately before it. It builds a lookup table (``debts``) of its carry-out for every possible carry-in.
3. Usually the table is constant. Otherwise, such as when two vehicles share an ID, the tables of neighbouring
   slices are composed in a prefix scan with a doubling stride until it is.
4. Each slice is then evaluated with its resolved carry-in.
"""

from __future__ import annotations

from functools import partial

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetwake.functions.geo import MPS_TO_KMH, distance_m, is_plausible_position
from fleetwake.functions.times import MICROS_PER_SECOND
from fleetwake.operators import jump_scan
from fleetwake.operators.aggregate import filter_plausible_pings
from fleetwake.operators.movement import (
    MAX_KMH,
    MAX_SILENCE_SECONDS,
    POSITION,
    metres_from_previous,
)
from fleetwake.operators.timeline import SLICE_KEY, SLICE_SECONDS, slice_with_previous
from fleetwake.schemas import PING_KEY
from fleetwake.sources.scratch import materialize, release

# Pickle the scan module by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(jump_scan)


def _candidate_slices(pings: DataFrame, max_kmh: float, lookback: int) -> DataFrame:
    """Return one row per slice with a step over ``max_kmh``, with its pings in time order as ``track``."""
    steps = slice_with_previous(pings.select(*PING_KEY, *POSITION), POSITION, lookback)
    too_fast = metres_from_previous() * MPS_TO_KMH > max_kmh * F.col("seconds")
    point = F.struct(
        F.unix_micros("signal_timestamp").alias("micros"), *POSITION, "borrowed"
    )
    return (
        steps.withColumn(
            "doubtful", F.bool_or(too_fast).over(Window.partitionBy(*SLICE_KEY))
        )
        .filter("doubtful")
        .groupBy(*SLICE_KEY)
        .agg(F.sort_array(F.collect_list(point)).alias("track"))
        .filter(~F.element_at("track", -1)["borrowed"])
    )


def _lookup_carry_out(debts: Column, carry_in: Column) -> Column:
    """Look up a slice's carry-out. A carry-in beyond its lookback pings means there is no recent accepted ping."""
    return debts[F.least(carry_in, F.array_size(debts) - 1)]


def _resolve_carries(carry_tables: DataFrame) -> DataFrame:
    """Compose each slice's carry table with those of earlier slices until it no longer depends on the carry-in."""
    debts = F.col("debts")
    is_unresolved = F.array_min(debts) != F.array_max(debts)
    stride = 1
    while not carry_tables.filter(is_unresolved).isEmpty():
        earlier = carry_tables.select(
            "vehicle_id",
            (F.col("slice") + stride).alias("slice"),
            debts.alias("earlier"),
        )
        composed = F.transform(
            F.coalesce("earlier", F.lit([0])), partial(_lookup_carry_out, debts)
        )
        joined = carry_tables.join(earlier, list(SLICE_KEY), "left")
        next_tables = materialize(
            joined.select(*SLICE_KEY, composed.alias("debts")), "debts"
        )
        release(carry_tables)
        carry_tables, stride = next_tables, 2 * stride
    return carry_tables


def find_jumps(
    pings: DataFrame, max_kmh: float = MAX_KMH, lookback: int = MAX_SILENCE_SECONDS
) -> DataFrame:
    """Return the plausible pings that are jumps, with the ``implied_kmh`` from the last accepted ping.

    The last accepted ping expires after ``lookback`` seconds. The next ping is then accepted regardless of distance.
    """
    if lookback > SLICE_SECONDS:
        raise ValueError(f"memory must be at most {SLICE_SECONDS} seconds")
    rule = jump_scan.JumpRule(max_kmh, lookback)
    carry_table_udf = F.arrow_udf(
        lambda tracks: rule.debts_passed_on(tracks), "array<int>"
    )
    anchors_udf = F.arrow_udf(
        lambda tracks, debts: rule.anchors(tracks, debts), "array<int>"
    )

    candidates = _candidate_slices(filter_plausible_pings(pings), max_kmh, lookback)
    slices = materialize(
        candidates.withColumn("debts", carry_table_udf("track")), "doubtful-slices"
    )
    carry_in = _resolve_carries(slices.drop("track")).select(
        "vehicle_id",
        (F.col("slice") + 1).alias("slice"),
        F.col("debts")[0].alias("debt"),
    )

    track = F.col("track")
    ping = F.col("ping")
    anchor = F.col("anchor")
    jumps = F.zip_with(
        track,
        "anchors",
        lambda point, i: F.when(
            i >= 0, F.struct(point.alias("ping"), track[i].alias("anchor"))
        ),
    )
    metres = distance_m(
        anchor["latitude"], anchor["longitude"], ping["latitude"], ping["longitude"]
    )
    seconds = (ping["micros"] - anchor["micros"]) / MICROS_PER_SECOND
    return (
        slices.join(carry_in, list(SLICE_KEY), "left")
        .withColumn("anchors", anchors_udf(track, F.zeroifnull("debt")))
        .select("vehicle_id", F.inline(F.array_compact(jumps)))
        .select(
            "vehicle_id",
            F.timestamp_micros(ping["micros"]).alias("signal_timestamp"),
            "ping.latitude",
            "ping.longitude",
            (F.try_divide(metres, seconds) * MPS_TO_KMH).alias("implied_kmh"),
        )
    )


def find_position_errors(
    pings: DataFrame, max_kmh: float = MAX_KMH, lookback: int = MAX_SILENCE_SECONDS
) -> DataFrame:
    """Return the pings with an invalid position, with ``reason`` set to ``impossible`` or ``jump``."""
    impossible = pings.filter(~is_plausible_position()).select(
        *PING_KEY, *POSITION, F.lit("impossible").alias("reason")
    )
    jumps = find_jumps(pings, max_kmh, lookback).withColumn("reason", F.lit("jump"))
    return impossible.unionByName(jumps, allowMissingColumns=True)
