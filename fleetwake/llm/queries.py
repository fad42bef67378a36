"""Queries that run each corpus operator over a full stored corpus, as functions of ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwake.llm import dataset
from fleetwake.llm.common.columns import text_bytes
from fleetwake.llm.dataset import load
from fleetwake.llm.decontamination import flag_contamination
from fleetwake.llm.embedding_dedup import find_near_duplicate_vectors
from fleetwake.llm.mixing import mix_sources, compute_temperature_weights
from fleetwake.llm.quality import fit_quality_model, score_quality
from fleetwake.llm.sharding import assign_shards, select_shard, with_new_region
from fleetwake.llm.simhash import find_near_duplicate_groups
from fleetwake.llm.substring_dedup import remove_repeated_substrings
from fleetwake.llm.token_counts import count_tokens
from fleetwake.llm.token_files import read_token_files, write_token_files
from fleetwake.llm.toxicity import fit_toxicity_model, score_toxicity
from fleetwake.sources.scratch import create_scratch_folder


def _prediction_columns(threshold: float) -> list[Column | str]:
    predicted = (F.col("score") >= threshold).cast("int")
    return [
        "doc_id",
        dataset.held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    ]


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position in a mixture that downweights large sources, and whether it is included."""
    docs = load(spark, data_dir, "documents").select("doc_id", "source")
    return mix_sources(
        docs,
        compute_temperature_weights(docs, dataset.MIXING_TEMPERATURE),
        dataset.BLOCK_DOCS,
    )


def token_store(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents to token files, then read back each document's offset, token count and checksum."""
    path = create_scratch_folder(spark, "tokens")
    tokenizer_path = dataset.resolve_tokenizer_path("word_bpe_49k.json", tokenizer_dir)
    write_token_files(
        load(spark, data_dir, "documents"),
        path,
        tokenizer_path,
        dataset.END_OF_DOCUMENT,
        by_word=True,
    )
    return read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count, its duplicate group, and whether deduplication retains it."""
    return find_near_duplicate_vectors(
        load(spark, data_dir, "embeddings"), dataset.MIN_COSINE
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot, and its shard after the layout is expanded by one shard."""
    size = F.length(text_bytes()).cast("long") + 1
    docs = load(spark, data_dir, "documents")
    digests = docs.select(
        "doc_id", size.alias("size"), F.crc32(text_bytes()).alias("text_crc32")
    )
    new_shard = select_shard(
        F.col("doc_id").cast("long"), with_new_region(dataset.SHARD_LAYOUT, "region-2")
    )["shard"]
    return assign_shards(digests, dataset.SHARD_LAYOUT).select(
        *digests.columns,
        F.lit("key").alias("law"),
        "shard",
        "slot",
        new_shard.alias("grown_shard"),
        "region",
        "rack",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality using a model trained without the held-out labels."""
    docs = load(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_quality_model(docs, dataset.load_training_labels(spark, data_dir))
    return score_quality(docs, model).select(
        *_prediction_columns(dataset.MIN_QUALITY), "weakness"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity and most toxic sentence, using a model trained without the held-out labels."""
    docs = load(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_toxicity_model(docs, dataset.load_training_labels(spark, data_dir))
    most_toxic = F.array_max(
        F.transform(
            "offences", lambda offence: F.struct(offence["score"], offence["sentence"])
        )
    )
    return score_toxicity(docs, model).select(
        *_prediction_columns(dataset.MIN_TOXICITY),
        F.size("offences").alias("n_offences"),
        most_toxic["sentence"].alias("worst_sentence"),
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents with long repeated substrings, and report the bytes removed and a digest of the remaining text.

    ``shares_passage`` is true if over 50 consecutive words also occur in another document, regardless of byte length.
    """
    docs = load(spark, data_dir, "documents")
    cleaned = remove_repeated_substrings(
        docs, dataset.MIN_REPEAT_BYTES, passage_words=dataset.MIN_PASSAGE_WORDS
    )
    return cleaned.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        (F.size("spans") > 0).alias("has_repeats"),
        "shares_passage",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its connected component of near-duplicates."""
    docs = load(spark, data_dir, "documents")
    groups = find_near_duplicate_groups(
        docs, dataset.SHINGLE_WORDS, dataset.MAX_HAMMING_DISTANCE
    )
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the training sequence length."""
    tokenizer_path = dataset.resolve_tokenizer_path("byte_bpe_50k.json", tokenizer_dir)
    counts = count_tokens(load(spark, data_dir, "documents"), tokenizer_path)
    return counts.withColumn("over_limit", F.col("n_tokens") > dataset.TOKEN_LIMIT)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination in each document, and report the item with the most matched tokens."""
    docs = load(spark, data_dir, "documents").select("doc_id", "text")
    top_match = F.array_max(
        F.transform("leaks", lambda leak: F.struct(leak["tokens"], leak["item_id"]))
    )
    return flag_contamination(docs, load(spark, data_dir, "benchmark")).select(
        "doc_id",
        "contaminated",
        F.size("leaks").alias("n_items"),
        top_match["item_id"].alias("item_id"),
        F.coalesce(top_match["tokens"], F.lit(0)).alias("matched_tokens"),
        F.array_contains("leaks.altered", True).alias("altered"),
    )
