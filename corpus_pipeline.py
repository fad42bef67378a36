"""Pipeline that turns raw documents into a sharded training corpus.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory with the corpus's labels and
benchmark. Each stage processes the full output of the previous one, and all but the last preserve the input columns,
regardless of their names. Any value, including the id, may be null, texts may be empty or very long, and empty input
produces empty output. Duplicate rows are removed by the second stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwake.llm import dataset
from fleetwake.llm.common.execution import store
from fleetwake.llm.decontamination import drop_contaminated
from fleetwake.llm.mixing import mix_sources, compute_temperature_weights
from fleetwake.llm.quality import fit_quality_model, filter_by_quality
from fleetwake.llm.sharding import assign_shards
from fleetwake.llm.simhash import drop_near_duplicates
from fleetwake.sources.scratch import release


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter with a quality classifier fitted on the labelled documents. Keep all documents if there are no labels."""
    model = fit_quality_model(docs, dataset.load_training_labels(spark, sf_dir))
    return filter_by_quality(docs, model, dataset.MIN_QUALITY)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster. Texts without words form one cluster."""
    return drop_near_duplicates(
        docs, dataset.SHINGLE_WORDS, dataset.MAX_HAMMING_DISTANCE
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item, either verbatim or with its values changed."""
    return drop_contaminated(docs, dataset.load(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the longest temperature-weighted mixture in schedule order, downsampling large sources."""
    packed_df = docs.select(F.struct("*").alias("document"), "doc_id", "source")
    mixed_df = mix_sources(
        packed_df,
        compute_temperature_weights(docs, dataset.MIXING_TEMPERATURE),
        dataset.BLOCK_DOCS,
    )
    return (
        mixed_df.filter("selected").orderBy("slot", "slot_offset").select("document.*")
    )


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document a region, rack, shard and slot, replacing any columns with those names.

    Slots follow the order of the materialized mixture, so each shard is read in schedule order.
    """
    return assign_shards(docs, dataset.SHARD_LAYOUT, keep_order=True)


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus's documents.

    Each stage's output is materialized to shared storage and released once the next output is written, so scratch
    space holds at most two copies of the corpus.
    """
    docs = dataset.load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        output_df = store(stage(spark, docs, sf_dir), name)
        release(docs)
        docs = output_df
    return docs
