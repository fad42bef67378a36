"""Strict JSON parsing using Spark's built-in parser."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwake.functions.evaluation import evaluate_once

_OPTIONS = {"allowSingleQuotes": "false"}
_STRING_TOKEN = r'"((?:[^"\\]++|\\.)*+)"'
_STRING_PREFIX = "s"


def _is_single_strict_value(text: Column) -> Column:
    """Check that text injects no envelope fields and has no bare NaN or Infinity, assuming it parses in the envelope.

    A typical flat object can do neither, so only other inputs are parsed again, wrapped in an array.
    """
    is_flat = F.instr(text, "}") == F.length(text)
    may_contain_non_finite = (
        text.contains("NaN") | text.contains("Infinity") | text.contains("INF")
    )
    return (is_flat & ~may_contain_non_finite) | (
        F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    )


def _parse_with_envelope(text: Column, data_type: str) -> Column:
    envelope = F.when(
        _is_single_strict_value(text),
        F.concat(F.lit('{"document":'), text, F.lit(',"complete":true}')),
    )
    return F.from_json(envelope, f"document {data_type}, complete boolean", _OPTIONS)


def _unwrap_envelope(envelope: Column) -> Column:
    return F.when(envelope["complete"], envelope["document"])


def parse_json_object(text: Column, data_type: str) -> Column:
    """Parse text as a struct or map type, returning null unless the whole text is a single JSON object.

    ``from_json`` alone ignores trailing content, and returns the same all-null struct for malformed JSON as
    for an object with none of the requested fields. The text is therefore parsed inside an envelope whose
    last field is only reached after a complete value. A type mismatch nulls only the affected field.

    This expression parses the text twice, so reserve it for rare branches. To parse every row, use ``with_parsed_json``.
    """
    return _unwrap_envelope(_parse_with_envelope(text, data_type))


def with_parsed_json(
    df: DataFrame, name: str, text: Column, data_type: str
) -> DataFrame:
    """Add the result of ``parse_json_object`` as a column, parsing each text only once."""
    return df.withColumn(
        name, evaluate_once(_parse_with_envelope(text, data_type))
    ).withColumn(name, _unwrap_envelope(F.col(name)))


def prefix_json_strings(text: Column) -> Column:
    """Prefix every JSON string, including keys, so that a value's type can still be inferred when read as text."""
    return F.regexp_replace(text, _STRING_TOKEN, f'"{_STRING_PREFIX}$1"')


def prefixed_field_name(name: str) -> str:
    """Return a field name as it appears after ``prefix_json_strings``."""
    return f"{_STRING_PREFIX}{name}"


def strip_string_prefix(text: Column) -> Column:
    """Remove the prefix that ``prefix_json_strings`` added to a string."""
    return F.substr(text, F.lit(len(_STRING_PREFIX) + 1))


def json_type(value: Column) -> Column:
    """Return the JSON type of a value read as text from the output of ``prefix_json_strings``."""
    return (
        F.when(value.isNull(), "null")
        .when(value.startswith(_STRING_PREFIX), "string")
        .when(value.startswith("{"), "object")
        .when(value.startswith("["), "array")
        .when(value.isin("true", "false"), "boolean")
        .otherwise("number")
    )


def quote_json_string(text: Column) -> Column:
    """Quote and escape text as a JSON string literal."""
    json_array = F.to_json(F.array(text))
    return F.substr(json_array, F.lit(2), F.length(json_array) - 2)
