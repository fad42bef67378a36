"""Split fleet snapshot responses into messages and convert messages to bronze rows. No cleansing is applied."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwake.functions.evaluation import evaluate_once
from fleetwake.functions.json_text import (
    json_type,
    prefix_json_strings,
    prefixed_field_name,
    parse_json_object,
    quote_json_string,
    with_parsed_json,
)
from fleetwake.functions.times import Clock, clock_to_timestamp


def _wrapper_schema(field: str) -> str:
    return f"struct<`{field}`: array<string>>"


def with_elements(snapshots: DataFrame, field: str = "result") -> DataFrame:
    """Add ``elements``: the JSON text of each element of the array under ``field`` in ``body``.

    The column is null unless the body is a JSON object containing that array. JSON nulls become null elements.
    """
    body, elements = F.col("body"), F.col("elements")

    # Spark strips the quotes from string elements. Only the few bodies that may contain one are
    # parsed a second time to restore the quotes.
    may_contain_strings = (
        F.exists(elements, lambda element: ~element.startswith("{"))
        | body.contains('"{')
        | body.contains('"\\u007')
    )
    requoted = F.zip_with(
        elements,
        parse_json_object(
            prefix_json_strings(body), _wrapper_schema(prefixed_field_name(field))
        )[prefixed_field_name(field)],
        lambda element, prefixed: F.when(
            json_type(prefixed) == "string", quote_json_string(element)
        ).otherwise(element),
    )
    parsed = with_parsed_json(
        snapshots, "elements", body, _wrapper_schema(field)
    ).withColumn("elements", elements[field])
    return parsed.withColumn(
        "elements",
        evaluate_once(F.when(may_contain_strings, requoted).otherwise(elements)),
    )


def split_snapshots(snapshots: DataFrame, field: str = "result") -> DataFrame:
    """Explode each response into one row per array element, replacing ``body`` with ``json_body``.

    Null elements become empty strings. Responses that cannot be split produce no rows.
    """
    pings = (
        with_elements(snapshots, field)
        .drop("body")
        .withColumn("json_body", F.explode("elements"))
    )
    return pings.drop("elements").fillna({"json_body": ""})


def to_messages(pings: DataFrame) -> DataFrame:
    """Convert split responses to messages with a UTF-8 ``value`` and the poll time as ``timestamp``."""
    return pings.select(
        F.col("json_body").cast("binary").alias("value"),
        F.col("polled_at").alias("timestamp"),
    )


def to_bronze(messages: DataFrame, ingested_at: Clock = None) -> DataFrame:
    """Convert messages to bronze rows. Invalid UTF-8 bytes become U+FFFD, so any tool can read the table."""
    return messages.select(
        F.make_valid_utf8(F.col("value").cast("string")).alias("json_body"),
        F.col("timestamp").alias("event_timestamp"),
        clock_to_timestamp(ingested_at).alias("ingestion_time"),
    )
