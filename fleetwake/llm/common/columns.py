"""Column expressions for documents."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def text_bytes() -> Column:
    """Return the raw bytes of ``text``, treating null as empty."""
    return F.coalesce("text", F.lit("")).cast("binary").alias("text")


def valid_text() -> Column:
    """Return ``text`` as valid UTF-8. Null becomes an empty string, and invalid bytes become U+FFFD."""
    return F.make_valid_utf8(F.coalesce("text", F.lit(""))).alias("text")


def document_key(id_col: str = "doc_id", text_col: str = "text") -> Column:
    """Build a composite key that distinguishes documents even with null or duplicate ids. It sorts by id, nulls last.

    Rows share a key only if they have the same id and the same text.
    """
    doc_id = F.col(id_col).cast("long")
    return F.struct(
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("doc_id"),
        F.xxhash64(text_col).alias("text_hash"),
    )


def uniform(*cols: Column | str) -> Column:
    """Hash ``cols`` to a deterministic pseudo-random number strictly between 0 and 1."""
    return (F.shiftrightunsigned(F.xxhash64(*cols), 12) + 0.5) / float(2**52)


def bind_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(expr)``, evaluating ``expr`` once. Inside a lambda, Spark would re-evaluate it per reference."""
    return F.transform(F.array(expr), func)[0]
