"""Parse bronze rows into typed, validated, deduplicated pings. Every step supports batch and streaming input."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwake.functions.evaluation import evaluate_once
from fleetwake.functions.json_text import with_parsed_json
from fleetwake.functions.times import (
    UTC,
    Clock,
    local_date,
    clock_to_timestamp,
    parse_time,
    hour_start_timestamp,
)
from fleetwake.schemas import PAYLOAD, PAYLOAD_TIME_FORMAT, PING_COLUMNS, PING_KEY
from fleetwake.streaming.distinct import deduplicate_within_batches

# When duplicates of a ping conflict, batch deduplication keeps the first row in this sort order.
_COPY_ORDER = ("ingestion_time", "latitude", "longitude", "line_number", "brigade")


@dataclass(frozen=True, eq=False)
class Freshness:
    """The accepted range of signal timestamps: from midnight ``days`` days before ``as_of`` up to ``as_of``.

    ``as_of`` is a fixed timestamp, a column such as each row's ingestion time, or ``None`` for the current time.
    ``zone`` is the time zone used to parse the feed's timestamps and to determine midnight.
    """

    as_of: Clock = None
    days: int = 3
    zone: str = UTC

    @classmethod
    def at_landing(cls, days: int = 3, zone: str = UTC) -> Freshness:
        """Check each row against its own ``ingestion_time``, so the result does not depend on the run date."""
        return cls(F.col("ingestion_time"), days, zone)

    def earliest(self) -> Column:
        """Return the earliest accepted timestamp."""
        return hour_start_timestamp(
            F.date_sub(local_date(self.latest(), self.zone), self.days), zone=self.zone
        )

    def latest(self) -> Column:
        """Return the latest accepted timestamp."""
        return clock_to_timestamp(self.as_of)

    def watermark(self) -> str:
        """Return the watermark delay: how long a duplicate can remain valid, plus a margin for DST transitions."""
        return f"{(self.days + 1) * 24 + 2} hours"


def parse_payload(bronze: DataFrame, schema: str = PAYLOAD) -> DataFrame:
    """Add the struct ``data``, which is null where ``json_body`` is not a complete JSON object."""
    return with_parsed_json(bronze, "data", F.col("json_body"), f"struct<{schema}>")


def _coordinate(field: str) -> Column:
    # Spark parses the strings "Infinity" and "+INF" as numbers, but "NaN" is the feed's only valid numeric string.
    value = F.col("data")[field]
    is_infinity_string = (F.abs(value) == float("inf")) & F.col("json_body").rlike(
        rf'"{field}"\s*:\s*"'
    )
    return F.when(~is_infinity_string, value)


def with_ping_fields(
    parsed: DataFrame, time_format: str = PAYLOAD_TIME_FORMAT, zone: str = UTC
) -> DataFrame:
    """Add the payload fields under their silver column names. Unparseable timestamps become null."""
    payload = F.col("data")
    flattened = parsed.withColumns(
        {
            "line_number": payload["Lines"],
            "vehicle_id": payload["VehicleNumber"],
            "brigade": payload["Brigade"],
            "latitude": _coordinate("Lat"),
            "longitude": _coordinate("Lon"),
        }
    )
    return flattened.withColumn(
        "signal_timestamp",
        evaluate_once(parse_time(payload["Time"], time_format, zone)),
    )


def to_pings(
    parsed: DataFrame, time_format: str = PAYLOAD_TIME_FORMAT, zone: str = UTC
) -> DataFrame:
    """Project parsed bronze rows onto the seven silver columns, without validation."""
    return with_ping_fields(parsed, time_format, zone).select(*PING_COLUMNS)


def _has_coordinates() -> Column:
    return F.col("latitude").isNotNull() & F.col("longitude").isNotNull()


def drop_null_coordinates(pings: DataFrame) -> DataFrame:
    """Keep pings that have both coordinates. Ranges are not checked, and NaN is allowed."""
    return pings.filter(_has_coordinates())


def filter_fresh_pings(
    pings: DataFrame, freshness: Freshness = Freshness()
) -> DataFrame:
    """Drop pings whose timestamp is stale, in the future or null."""
    return pings.filter(
        F.col("signal_timestamp").between(freshness.earliest(), freshness.latest())
    )


def dedupe_pings(pings: DataFrame, watermark: str | None = None) -> DataFrame:
    """Deduplicate pings by vehicle and signal timestamp. Null vehicle IDs are treated as equal.

    Streaming keeps the first row to arrive, across micro-batches and restarts, and evicts state older than
    ``watermark``. Batch keeps the first row by ingestion time, position, line and brigade, with nulls last.
    Both reduce duplicates before the shuffle, so a stuck transmitter does not cause data skew.
    """
    if pings.isStreaming:
        partially_deduped = deduplicate_within_batches(pings, PING_KEY)
        if watermark:
            partially_deduped = partially_deduped.withWatermark(
                "signal_timestamp", watermark
            )
        return partially_deduped.dropDuplicates(list(PING_KEY))

    sort_keys = [
        key
        for name in _COPY_ORDER
        for key in (F.isnull(name).alias(f"no_{name}"), name)
    ]
    passthrough_columns = [
        name for name in pings.columns if name not in (*PING_KEY, *_COPY_ORDER)
    ]
    deduped = pings.groupBy(*PING_KEY).agg(
        F.min(F.struct(*sort_keys, *passthrough_columns)).alias("copy")
    )
    return deduped.select(*PING_KEY, "copy.*").select(pings.columns)


def validate_pings(pings: DataFrame, freshness: Freshness = Freshness()) -> DataFrame:
    """Drop invalid rows from typed pings, then deduplicate.

    Validation runs first, so an invalid duplicate never replaces a valid row and a future-dated ping
    never advances the watermark.
    """
    return dedupe_pings(
        filter_fresh_pings(drop_null_coordinates(pings), freshness),
        freshness.watermark(),
    )


def clean_pings(bronze: DataFrame, freshness: Freshness = Freshness()) -> DataFrame:
    """Run the full bronze-to-silver transformation: parse, cast, validate and deduplicate."""
    return validate_pings(
        to_pings(parse_payload(bronze), zone=freshness.zone), freshness
    )


def with_rejection_reason(
    bronze: DataFrame, freshness: Freshness = Freshness()
) -> DataFrame:
    """Add the ping fields and a rejection ``reason`` to every bronze row. The reason is null for valid rows."""
    signal_timestamp = F.col("signal_timestamp")
    reason = (
        F.when(F.col("data").isNull(), "malformed")
        .when(~_has_coordinates(), "null_coordinate")
        .when(signal_timestamp.isNull(), "bad_time")
        .when(signal_timestamp < freshness.earliest(), "stale")
        .when(signal_timestamp > freshness.latest(), "future")
    )
    pings = with_ping_fields(parse_payload(bronze), zone=freshness.zone)
    return pings.withColumn("reason", reason).drop("data")


def with_signal_date(pings: DataFrame) -> DataFrame:
    """Add ``date``, the UTC signal date used as the partition column for stored pings."""
    return pings.withColumn("date", local_date("signal_timestamp"))
