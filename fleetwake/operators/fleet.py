"""Dashboard reports on how many vehicles serve each line."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwake.functions.counting import bit_mask, distinct_count_sketch
from fleetwake.functions.times import (
    MINUTE,
    hours_of_day,
    period_index,
    hour_start_timestamp,
)
from fleetwake.operators.aggregate import (
    HOUR_KEY,
    STATS_KEY,
    filter_by_date_range,
    line_hour_stats,
    get_top_ranked,
    with_time_buckets,
)

_LINE_DAY = ("date", "line_number")


def filter_by_lines(df: DataFrame, lines: Collection[str]) -> DataFrame:
    """Filter pings or statistics to the given line numbers, using exact matching."""
    return df.filter(F.col("line_number").isin(*lines))


def peak_vehicles(stats: DataFrame) -> DataFrame:
    """Return the peak hourly vehicle count per date and line, and the earliest hour in which it occurs."""
    peak = F.max(
        F.struct(
            F.col("active_vehicles_count").alias("vehicles"),
            (-F.col("hour_of_day")).alias("early"),
        )
    )
    return (
        stats.groupBy(*_LINE_DAY)
        .agg(peak.alias("best"))
        .select(
            *_LINE_DAY,
            F.col("best.vehicles").alias("peak_vehicles"),
            (-F.col("best.early")).alias("peak_hour"),
        )
    )


def busiest_lines(stats: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` non-null lines by peak hourly vehicle count, breaking ties by ascending ``line_number``."""
    line_stats = (
        stats.filter(F.col("line_number").isNotNull())
        .groupBy("line_number")
        .agg(
            F.max("active_vehicles_count").alias("peak_vehicles"),
            F.sum("total_signals_count").alias("total_signals_count"),
        )
    )
    return get_top_ranked(
        line_stats, k, [F.desc("peak_vehicles"), "line_number"], rank="line_rank"
    )


def fleet_by_hour(pings: DataFrame) -> DataFrame:
    """Count vehicles per hour: ``active_vehicles`` sums over lines, while ``distinct_vehicles`` counts each once."""
    vehicle_activity = (
        with_time_buckets(pings)
        .groupBy(*STATS_KEY, "vehicle_id")
        .agg(F.count("*").alias("pings"))
    )
    return vehicle_activity.groupBy(*HOUR_KEY).agg(
        F.count("vehicle_id").alias("active_vehicles"),
        F.count_distinct("vehicle_id").alias("distinct_vehicles"),
        F.count_distinct("line_number").alias("active_lines"),
        F.sum("pings").alias("total_signals_count"),
    )


def local_hour_stats(pings: DataFrame, zone: str) -> DataFrame:
    """Count pings and distinct vehicles per local date and hour in ``zone``, with each hour's start timestamp."""
    return (
        with_time_buckets(pings, zone)
        .groupBy(
            F.col("date").alias("local_date"), F.col("hour_of_day").alias("local_hour")
        )
        .agg(
            F.count("*").alias("pings"),
            F.count_distinct("vehicle_id").alias("vehicles"),
        )
        .withColumn(
            "hour_start", hour_start_timestamp("local_date", F.col("local_hour"), zone)
        )
        .select("local_date", "local_hour", "hour_start", "pings", "vehicles")
    )


def fleet_rollup(pings: DataFrame) -> DataFrame:
    """Compute exact ping, vehicle and vehicle-hour counts by date and line, by date, by line and overall.

    Distinct counts are not additive, so each level is computed from vehicle-level rows. Pings are pre-aggregated
    to one row per date, line and vehicle, with the active hours as a bitmask. Only those rows are replicated
    across the four levels.
    """
    vehicle_activity = (
        with_time_buckets(pings)
        .groupBy(*_LINE_DAY, "vehicle_id")
        .agg(
            F.count("*").alias("pings"),
            F.bit_or(bit_mask(F.col("hour_of_day"))).alias("hours"),
        )
    )
    by_line = F.col("by_line")
    by_date = F.col("by_date")
    grouping_flags = F.explode(F.lit([True, False]))
    vehicle_days = (
        vehicle_activity.withColumn("by_line", grouping_flags)
        .groupBy(
            "by_line",
            "date",
            F.when(by_line, F.col("line_number")).alias("line_number"),
            "vehicle_id",
        )
        .agg(
            F.sum("pings").alias("pings"), F.bit_count(F.bit_or("hours")).alias("hours")
        )
    )
    level = (
        F.when(by_date & by_line, "date_line")
        .when(by_date, "date")
        .when(by_line, "line")
        .otherwise("total")
    )
    return (
        vehicle_days.withColumn("by_date", grouping_flags)
        .groupBy(
            level.alias("level"),
            F.when(by_date, F.col("date")).alias("date"),
            "line_number",
        )
        .agg(
            F.sum("pings").alias("total_signals_count"),
            F.count_distinct("vehicle_id").alias("active_vehicles_count"),
            F.sum(
                F.when(F.col("vehicle_id").isNull(), 0).otherwise(F.col("hours"))
            ).alias("vehicle_hours"),
        )
    )


def peak_concurrent_vehicles(pings: DataFrame) -> DataFrame:
    """Return the peak per-minute vehicle count for each line and hour, and the earliest minute in which it occurs.

    A vehicle's active minutes are encoded as one bitmask per hour and line to avoid shuffling a row per minute.
    """
    minute = F.pmod(period_index("signal_timestamp", MINUTE), F.lit(60))
    vehicle_activity = (
        with_time_buckets(pings.filter(F.col("vehicle_id").isNotNull()))
        .groupBy(*STATS_KEY, "vehicle_id")
        .agg(F.bit_or(bit_mask(minute)).alias("minutes"))
    )
    minute_counts = F.array(*(F.sum(F.getbit("minutes", F.lit(m))) for m in range(60)))
    hourly_stats = vehicle_activity.groupBy(*STATS_KEY).agg(
        minute_counts.alias("active"), F.count("*").alias("vehicles_seen")
    )
    peak = F.array_max("active")
    seconds_into_hour = (F.array_position("active", peak) - 1) * MINUTE
    peak_minute = F.timestamp_seconds(
        F.unix_seconds(hour_start_timestamp("date", F.col("hour_of_day")))
        + seconds_into_hour
    )
    return hourly_stats.select(
        *STATS_KEY,
        peak.alias("max_active_vehicles"),
        peak_minute.alias("peak_minute"),
        "vehicles_seen",
    )


def line_service_change(
    pings: DataFrame, day: date, baseline_days: int = 3
) -> DataFrame:
    """Compare each non-null line's vehicle count in all 24 hours of ``day`` with its mean over the preceding days.

    An hour without pings counts as zero vehicles. ``service_ratio`` is null where the baseline is zero.
    """
    pings_with_line = pings.filter(F.col("line_number").isNotNull())
    stats = line_hour_stats(
        filter_by_date_range(pings_with_line, day - timedelta(days=baseline_days), day),
        exact=True,
    )
    count = F.col("active_vehicles_count")
    is_target_day = F.col("date") == day
    sums = F.struct(
        F.sum(F.when(is_target_day, count)).alias("now"),
        F.sum(F.when(~is_target_day, count)).alias("before"),
    )
    line_stats = (
        stats.groupBy("line_number", "hour_of_day")
        .agg(sums.alias("sums"))
        .groupBy("line_number")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("hour_of_day", "sums"))).alias(
                "by_hour"
            )
        )
    )
    hour_sums = F.col("by_hour")[F.col("hour_of_day")]
    vehicles = F.zeroifnull(hour_sums["now"])
    baseline = F.zeroifnull(hour_sums["before"]) / baseline_days
    return line_stats.withColumn("hour_of_day", F.explode(hours_of_day())).select(
        "line_number",
        "hour_of_day",
        vehicles.alias("vehicles"),
        baseline.alias("usual_vehicles"),
        F.try_divide(vehicles, baseline).alias("service_ratio"),
    )


def vehicle_sketches(pings: DataFrame) -> DataFrame:
    """Compute the ping count and a compact, mergeable HLL sketch of vehicle IDs per date, hour and line."""
    return (
        with_time_buckets(pings)
        .groupBy(*STATS_KEY)
        .agg(
            F.count("*").alias("total_signals_count"),
            distinct_count_sketch(F.col("vehicle_id")).alias("vehicle_sketch"),
        )
    )


def fleet_from_sketches(sketches: DataFrame, days: int = 3) -> DataFrame:
    """Estimate distinct vehicles per date and line: ``day_vehicles``, and ``trailing_vehicles`` over ``days`` days."""
    daily_sketches = sketches.groupBy(*_LINE_DAY).agg(
        F.sum("total_signals_count").alias("pings"),
        F.hll_union_agg("vehicle_sketch").alias("sketch"),
    )
    is_same_day = F.col("age") == 0
    return (
        daily_sketches.withColumn("age", F.explode(F.lit(list(range(days)))))
        .groupBy(F.date_add("date", F.col("age")).alias("date"), "line_number")
        .agg(
            F.sum(F.when(is_same_day, F.col("pings"))).alias("total_signals_count"),
            F.sum(F.when(is_same_day, F.hll_sketch_estimate("sketch"))).alias(
                "day_vehicles"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("trailing_vehicles"),
        )
        .filter(F.col("total_signals_count").isNotNull())
    )
