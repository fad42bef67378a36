"""Data quality reports on issues that ingestion and cleansing would otherwise silently ignore."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetwake.functions.counting import quantile_columns, approx_quantiles
from fleetwake.functions.json_text import (
    json_type,
    prefix_json_strings,
    parse_json_object,
    strip_string_prefix,
    with_parsed_json,
)
from fleetwake.functions.times import (
    HOUR,
    MINUTE,
    UTC,
    local_date,
    period_index,
    period_start,
    seconds_between,
)
from fleetwake.operators.cleanse import (
    Freshness,
    parse_payload,
    with_rejection_reason,
    with_ping_fields,
)
from fleetwake.operators.ingest import with_elements
from fleetwake.operators.median import exact_median
from fleetwake.schemas import PAYLOAD_FIELDS, PING_KEY
from fleetwake.sources.scratch import materialize

# Offsets are compared within blocks of 2^12, then blocks of 2^32, and finally across the whole partition.
_OFFSET_BLOCK_BITS = (12, 32)

_JSON_TYPE_OF = {"string": "string", "double": "number"}


def poll_audit(snapshots: DataFrame, field: str = "result") -> DataFrame:
    """Replace each response's ``body`` with its ``status`` and its element and vehicle counts.

    The status is ``ok``, ``empty``, ``no_result`` (a JSON object without the array) or ``unreadable``.
    """
    elements = F.col("elements")
    is_object = parse_json_object(F.col("body"), "struct<>").isNotNull()
    status = (
        F.when(F.array_size(elements) > 0, "ok")
        .when(elements.isNotNull(), "empty")
        .when(is_object, "no_result")
        .otherwise("unreadable")
    )
    vehicle_ids = F.transform(
        elements,
        lambda element: F.from_json(element, "VehicleNumber string")["VehicleNumber"],
    )
    arrays_to_count = {
        "elements": elements,
        "null_elements": F.filter(elements, F.isnull),
        "vehicles": F.array_compact(F.array_distinct(vehicle_ids)),
    }
    return with_elements(snapshots, field).select(
        *(name for name in snapshots.columns if name != "body"),
        status.alias("status"),
        *(
            F.zeroifnull(F.array_size(array)).cast("long").alias(name)
            for name, array in arrays_to_count.items()
        ),
    )


def offset_gaps(messages: DataFrame) -> DataFrame:
    """Find missing offset ranges in a log of ``msg_partition``, ``msg_offset`` and ``msg_timestamp``.

    A broker has few partitions, so this avoids sorting an entire partition in one task. Each message is compared
    with its predecessor within a small block of offsets, and only each block's first and last messages move on to
    the next block size. Gaps already found are carried forward under their own window partition keys.
    """
    offset = F.col("msg_offset")
    predecessor = F.col("before")
    is_boundary = F.col("is_edge")
    current_message = F.struct("msg_offset", "msg_timestamp")
    follows_gap = predecessor["msg_offset"] + 1 < offset

    candidates = messages.select(
        "msg_partition",
        offset,
        "msg_timestamp",
        F.lit(None).alias("before"),
        F.lit(True).alias("is_edge"),
    )
    for block_id in (
        *(F.shiftright(offset, bits) for bits in _OFFSET_BLOCK_BITS),
        F.lit(0),
    ):
        block_window = Window.partitionBy(
            "msg_partition",
            is_boundary,
            F.when(is_boundary, block_id).otherwise(offset),
        )
        ordered_window = block_window.orderBy(offset)
        prev_message = F.lag(current_message).over(ordered_window)
        next_offset = F.lead(offset).over(ordered_window)
        candidates = candidates.withColumns(
            {
                "before": F.coalesce(predecessor, prev_message),
                "is_edge": is_boundary & (prev_message.isNull() | next_offset.isNull()),
            }
        ).filter(is_boundary | follows_gap)

    return candidates.filter(follows_gap).select(
        "msg_partition",
        (predecessor["msg_offset"] + 1).alias("first_missing"),
        (offset - 1).alias("last_missing"),
        (offset - predecessor["msg_offset"] - 1).alias("lost_messages"),
        predecessor["msg_timestamp"].alias("before_time"),
        F.col("msg_timestamp").alias("after_time"),
    )


def detect_outages(
    bronze: DataFrame, threshold_seconds: int = 15 * MINUTE
) -> DataFrame:
    """Detect feed-wide outages, during which no message reached the ``broker`` or no ``landing`` job ran.

    An outage lasts longer than ``threshold_seconds``, so it cannot fit inside a time bucket of that size and only
    each bucket's first and last messages matter. This bounds the rows to sort per day regardless of feed volume.
    """
    bucket_bounds = (
        bronze.select(
            F.col("event_timestamp").alias("broker"),
            F.col("ingestion_time").alias("landing"),
        )
        .unpivot([], ["broker", "landing"], "stage", "time")
        .groupBy("stage", period_index("time", threshold_seconds))
        .agg(F.min("time").alias("resumed_at"), F.max("time").alias("last"))
    )
    gap_seconds = seconds_between("silent_from", "resumed_at")
    return (
        bucket_bounds.withColumn(
            "silent_from",
            F.lag("last").over(Window.partitionBy("stage").orderBy("resumed_at")),
        )
        .filter(gap_seconds > threshold_seconds)
        .select(
            "stage",
            "silent_from",
            "resumed_at",
            F.floor(gap_seconds).alias("silent_seconds"),
        )
    )


def schema_drift(
    bronze: DataFrame, expected_fields: Mapping[str, str] = PAYLOAD_FIELDS
) -> DataFrame:
    """Report each top-level field name and JSON type in the feed, and whether the schema expects it.

    A feed has few distinct payload schemas, so payloads are aggregated by field names and types before exploding.
    A duplicate key within an object is counted once, using its last value.
    """
    schema_counts = (
        with_parsed_json(
            bronze,
            "fields",
            prefix_json_strings(F.col("json_body")),
            "map<string, string>",
        )
        .groupBy(
            F.map_keys("fields").alias("names"),
            F.transform(F.map_values("fields"), json_type).alias("types"),
        )
        .agg(
            F.count("*").alias("payloads"),
            F.min("event_timestamp").alias("first_seen"),
            F.max("event_timestamp").alias("last_seen"),
        )
    )
    position_from_end = F.array_position(F.reverse("names"), F.col("name")).cast("int")
    is_expected = F.struct("field_name", "json_type").isin(
        [
            F.struct(
                F.lit(name).alias("field_name"), F.lit(allowed_type).alias("json_type")
            )
            for name, declared_type in expected_fields.items()
            for allowed_type in (_JSON_TYPE_OF[declared_type], "null")
        ]
    )
    return (
        schema_counts.withColumn("name", F.explode(F.array_distinct("names")))
        .groupBy(
            strip_string_prefix(F.col("name")).alias("field_name"),
            F.element_at("types", -position_from_end).alias("json_type"),
        )
        .agg(
            F.sum("payloads").alias("occurrences"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
        .withColumn("expected", is_expected)
    )


def duplicate_report(
    bronze: DataFrame, freshness: Freshness = Freshness()
) -> DataFrame:
    """Report valid pings delivered more than once, with the number of distinct variants of each."""
    variants = (
        with_rejection_reason(bronze, freshness)
        .filter(F.col("reason").isNull())
        .groupBy(*PING_KEY, "line_number", "brigade", "latitude", "longitude")
        .agg(
            F.count("*").alias("copies"),
            F.min("event_timestamp").alias("first_sent"),
            F.max("event_timestamp").alias("last_sent"),
        )
    )
    return (
        variants.groupBy(*PING_KEY)
        .agg(
            F.sum("copies").alias("copies"),
            F.count("*").alias("variants"),
            F.min("first_sent").alias("first_sent"),
            F.max("last_sent").alias("last_sent"),
        )
        .filter(F.col("copies") > 1)
    )


def _with_lag(bronze: DataFrame, zone: str) -> DataFrame:
    """Add the ping fields and ``lag``, the delay from signal time to broker time in whole seconds."""
    pings = with_ping_fields(parse_payload(bronze), zone=zone)
    return pings.withColumn(
        "lag", F.unix_seconds("event_timestamp") - F.unix_seconds("signal_timestamp")
    )


def clock_faults(
    bronze: DataFrame, max_age_days: int = 3, zone: str = UTC
) -> DataFrame:
    """Report each vehicle's median lag and how many of its messages reached the broker future-dated or stale."""
    broker_freshness = Freshness(F.col("event_timestamp"), max_age_days, zone)
    lag_counts = materialize(
        _with_lag(bronze, zone)
        .filter(F.col("vehicle_id").isNotNull() & F.col("lag").isNotNull())
        .groupBy("vehicle_id", "lag")
        .agg(
            F.count("*").alias("messages"),
            F.count_if(F.col("signal_timestamp") < broker_freshness.earliest()).alias(
                "stale"
            ),
        ),
        "lags",
    )
    totals = lag_counts.groupBy("vehicle_id").agg(
        F.sum("messages").alias("messages"),
        F.sum(F.when(F.col("lag") < 0, F.col("messages")).otherwise(0)).alias(
            "future_messages"
        ),
        F.sum("stale").alias("stale_messages"),
    )
    medians = exact_median(lag_counts, key="vehicle_id", value="lag", count="messages")
    return totals.join(
        medians.withColumnRenamed("median", "median_lag_seconds"), "vehicle_id"
    )


def latency_quantiles(bronze: DataFrame, zone: str = UTC) -> DataFrame:
    """Compute hourly latency percentiles: ``transmission`` (vehicle to broker) and ``landing`` (broker to bronze)."""
    latencies = _with_lag(bronze, zone).select(
        period_start("event_timestamp", HOUR).alias("broker_hour"),
        F.col("lag").alias("transmission"),
        (F.unix_seconds("ingestion_time") - F.unix_seconds("event_timestamp")).alias(
            "landing"
        ),
    )
    latency_stats = (
        latencies.unpivot("broker_hour", ["transmission", "landing"], "stage", "delay")
        .filter(F.col("delay").isNotNull())
        .groupBy("stage", "broker_hour")
        .agg(
            F.count("*").alias("messages"),
            F.max("delay").alias("max_seconds"),
            approx_quantiles("delay").alias("quantiles"),
        )
    )
    return latency_stats.select("*", *quantile_columns("quantiles", "seconds")).drop(
        "quantiles"
    )


def reconcile_layers(
    bronze: DataFrame, day: date, freshness: Freshness = Freshness()
) -> DataFrame:
    """Reconcile row counts per load: bronze, rejected, duplicate, silver, and gold for ``day``.

    Two groupings share one scan: every row is counted under its load, and each valid row is also grouped by ping
    key to attribute the ping to its earliest load. This parses the JSON only once and avoids a join.
    """
    is_valid = F.col("reason").isNull()
    is_ping_candidate = F.col("is_bid")
    grouping_flags = F.when(is_valid, F.lit([False, True])).otherwise(F.lit([False]))
    grouped = (
        with_rejection_reason(bronze, freshness)
        .withColumn("is_bid", F.explode(grouping_flags))
        .groupBy(
            is_ping_candidate,
            F.when(is_ping_candidate, F.col("vehicle_id")).alias("vehicle_id"),
            F.when(is_ping_candidate, F.col("signal_timestamp"))
            .otherwise(F.col("ingestion_time"))
            .alias("time"),
        )
        .agg(
            F.min("ingestion_time").alias("ingestion_time"),
            F.count_if(~is_ping_candidate).alias("landed"),
            F.count_if(~is_valid).alias("rejected"),
        )
    )
    bronze_count = F.sum("landed")
    rejected_count = F.sum("rejected")
    silver_count = F.count_if(is_ping_candidate)
    return grouped.groupBy("ingestion_time").agg(
        bronze_count.alias("bronze_rows"),
        rejected_count.alias("rejected_rows"),
        (bronze_count - rejected_count - silver_count).alias("duplicate_rows"),
        silver_count.alias("silver_rows"),
        F.count_if(
            is_ping_candidate & (local_date("time", freshness.zone) == day)
        ).alias("gold_pings"),
    )
