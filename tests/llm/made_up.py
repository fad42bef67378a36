"""Synthetic texts, vectors and labels for these tests. The insults and junk text are synthetic too."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_SYLLABLES = "ka lo mi ren tas ul ver né shi or ba qui ße da".split()
_COMMON = "the of and to a in is".split()
INSULTS = ("zorblat", "zorblats", "zorblatish", "gnarf", "plonkwit")

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "row key owner rank lane draw range node bucket label anchor hash position computed document count".split()


def table(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    ).coalesce(2)


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return table(spark, "doc_id long, text string", rows)


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    return df.withColumns(
        {name: F.lit("extra") for name in (*CONFLICTING_COLUMNS, *extra_columns)}
    )


def sentence(rng: random.Random) -> str:
    words = [
        (
            rng.choice(_COMMON)
            if rng.random() < 0.3
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))
        )
        for _ in range(rng.randint(4, 16))
    ]
    return " ".join(words).capitalize() + "."


def generate_prose(rng: random.Random, num_sentences: int = 12) -> str:
    return "".join(
        sentence(rng) + rng.choice("   \n") for _ in range(num_sentences)
    ).strip()


def generate_junk_text(rng: random.Random) -> str:
    words = generate_prose(rng).split()
    corruptions = (
        lambda: " ".join(word + rng.choice(["###", "$$$", "***"]) for word in words),
        lambda: " ".join([word.upper() + "!!" for word in words[:20]] * 5),
        lambda: " ".join(word for word in words[:4] for _ in range(30)),
    )
    return rng.choice(corruptions)()


def apply_random_edits(rng: random.Random, text: str, num_edits: int = 1) -> str:
    words = text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


_RNG = random.Random(0)
_DUPLICATE_TEXT = generate_prose(_RNG)
LONG_TEXT = generate_prose(_RNG, 5_000)

# Null, duplicate and extreme ids, a duplicate row, and texts that are null, blank, unusual or very long.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (None, generate_prose(_RNG)),
    (None, None),
    (4, _DUPLICATE_TEXT),
    (4, _DUPLICATE_TEXT),
    (4, generate_prose(_RNG)),
    (-(2**63), "one"),
    (2**63 - 1, "Two  WORDS"),
    (
        5,
        "İstanbul ΟΔΟΣ é \xa0 x  y\x85 z\x1c 日本語。 😀 it's 1,5. \x00 <|endoftext|>a  <|startoftext|> ",
    ),
    (6, LONG_TEXT),
    (7, "ab" * 3_000),
]
