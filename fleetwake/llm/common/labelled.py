"""Bounded sampling of labelled documents for classifier training."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwake.llm.common.columns import uniform
from fleetwake.llm.common.execution import store
from fleetwake.operators.joins import join_lookup


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int, seed: int
) -> DataFrame:
    """Return the distinct ``text`` and ``label`` pairs for at most ``max_rows`` ids, sampled by a hash of the id.

    ``labels`` must contain ``doc_id`` and ``label_col``. Null ids, labels other than 0 and 1, ids with conflicting
    labels and ids with no matching document are dropped. Pairs are deduplicated to avoid overweighting repeated texts.
    """
    if max_rows < 1:
        raise ValueError("A training sample needs room for at least one row")
    binary_labels = labels.filter(F.col(label_col).isin(0, 1)).select(
        "doc_id", F.col(label_col).cast("int").alias("label")
    )
    consistent_labels = binary_labels.groupBy("doc_id").agg(
        F.min("label").alias("label"), F.max("label").alias("highest")
    )
    consistent_labels = consistent_labels.filter(
        F.col("label") == F.col("highest")
    ).drop("highest")
    valid_labels = store(
        consistent_labels.join(docs.select("doc_id").distinct(), "doc_id", "left_semi"),
        "labels",
    )

    label_count = valid_labels.count()
    if label_count > max_rows:
        # Downsample first so the input to the final top-k stays close to the sample size.
        sample_key = uniform(F.lit(seed), "doc_id")
        valid_labels = (
            valid_labels.filter(sample_key < (2 * max_rows + 100) / label_count)
            .orderBy(sample_key, "doc_id")
            .limit(max_rows)
        )
    sample = join_lookup(
        docs.select("doc_id", "text"),
        valid_labels,
        ["doc_id"],
        min(label_count, max_rows),
    )
    return sample.select("text", "label").distinct()
