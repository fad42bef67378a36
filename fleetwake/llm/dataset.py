"""Loaders and preprocessing settings for a corpus stored as one Parquet file or directory per table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwake.llm.sharding import build_uniform_layout

MIN_QUALITY = 0.5
MIN_TOXICITY = 0.7
MIN_COSINE = 0.95
SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 3
MIN_REPEAT_BYTES = 400
MIN_PASSAGE_WORDS = 51
MIXING_TEMPERATURE = 2.0
BLOCK_DOCS = 4
SHARD_LAYOUT = build_uniform_layout(8)
TOKEN_LIMIT = 512
END_OF_DOCUMENT = 1


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def held_out() -> Column:
    """Return a predicate for the third of document ids held out of classifier training for evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def load_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the labels, excluding the holdout set."""
    return load(spark, data_dir, "labels").filter(~held_out())


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return a tokenizer's path in ``folder``, falling back to the ``TOKENIZER_DIR`` environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"Name the folder that holds {name}, or set TOKENIZER_DIR")
    return os.path.join(folder, name)
