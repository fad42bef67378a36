"""A toxicity classifier that is trained on document-level labels and locates the toxic sentences.

Training makes two passes over a bounded sample of labelled documents. The first computes the per-label document
frequency of every word and stem, and selects the vocabulary. The second reduces each document to the few sentences
with those features, and only these are collected to fit the noisy-OR model. Scoring is one pass with no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwake.llm.common.columns import valid_text
from fleetwake.llm.common.execution import (
    Batches,
    map_batches,
    store,
    with_arrow_columns,
)
from fleetwake.llm.common.labelled import labelled_sample
from fleetwake.llm.kernels.additive_model import sigmoid
from fleetwake.llm.kernels.batches import (
    flatten_strings,
    run_bounds,
    rebatch_by_text_bytes,
)
from fleetwake.llm.kernels.noisy_or import Bags, NoisyOrModel, fit_noisy_or, make_bags
from fleetwake.llm.kernels.sentences import sentence_bounds, extract_word_features

_MAX_BATCH_BYTES = 1024**2
_SCORES_SCHEMA = "score double, offences array<struct<start: int, end: int, score: double, sentence: string>>"


def _count_features(batches: Batches) -> Iterator[Sequence]:
    for batch in rebatch_by_text_bytes(batches, _MAX_BATCH_BYTES):
        word_features = extract_word_features(batch["text"])
        features, feature_indices = np.unique(
            word_features.feature, return_inverse=True
        )
        pair_keys = np.sort(
            feature_indices << 32 | word_features.text[word_features.sentence]
        )
        pair_keys = pair_keys[run_bounds(pair_keys)[:-1]]
        is_toxic = batch["label"].to_numpy()[pair_keys & 0xFFFFFFFF] == 1
        yield features, *(
            np.bincount(pair_keys[mask] >> 32, minlength=len(features))
            for mask in (is_toxic, ~is_toxic)
        )


def _choose_vocabulary(sample: DataFrame, size: int) -> np.ndarray:
    """Return the features most strongly associated with toxic documents, sorted by feature id."""
    label_counts = dict(sample.groupBy("label").count().collect())
    n_toxic = max(1, label_counts.get(1, 0))
    n_clean = max(1, label_counts.get(0, 0))
    counts = map_batches(
        sample, _count_features, "feature long, toxic long, clean long"
    )
    counts = counts.groupBy("feature").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
    toxic, clean = F.col("toxic"), F.col("clean")
    candidates = counts.filter((toxic >= 2) & (toxic / n_toxic >= 2 * clean / n_clean))
    association_score = (toxic / n_toxic - clean / n_clean) / F.sqrt(toxic + clean)
    top_features = (
        candidates.orderBy(association_score.desc(), "feature")
        .limit(size)
        .select("feature")
    )
    return np.sort(top_features.toArrow()["feature"].to_numpy())


def _extract_bag_entries(
    batches: Batches, vocabulary: np.ndarray
) -> Iterator[Sequence]:
    for batch in rebatch_by_text_bytes(batches, _MAX_BATCH_BYTES):
        bags = make_bags(len(batch), extract_word_features(batch["text"]), vocabulary)
        bounds = np.searchsorted(
            bags.bag[bags.instance], np.arange(len(batch) + 1)
        ).astype(np.int32)
        entries = (
            pa.ListArray.from_arrays(bounds, values)
            for values in (bags.instance, bags.term)
        )
        yield batch["draw"], batch["label"], *entries


def _collect_bags(sample: DataFrame, vocabulary: np.ndarray) -> tuple[Bags, np.ndarray]:
    extract_entries = partial(_extract_bag_entries, vocabulary=vocabulary)
    schema = "draw long, label int, instances array<int>, terms array<int>"
    # Sort by a content hash so that floating-point sums during fitting do not depend on partitioning.
    hashed_sample = sample.withColumn("draw", F.xxhash64("text", "label"))
    table = (
        map_batches(hashed_sample, extract_entries, schema).toArrow().sort_by("draw")
    )
    instances, terms = (table[name].combine_chunks() for name in ("instances", "terms"))
    bag_indices = instances.value_parent_indices().to_numpy()
    keys, instance_indices = np.unique(
        bag_indices << 32 | instances.flatten().to_numpy(), return_inverse=True
    )
    bags = Bags(
        len(table),
        keys >> 32,
        np.arange(len(keys)),
        instance_indices,
        terms.flatten().to_numpy(),
    )
    return bags, table["label"].to_numpy()


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    max_rows: int = 30_000,
    vocabulary_size: int = 4_096,
    penalty: float = 0.3,
    steps: int = 300,
    seed: int = 0,
) -> NoisyOrModel:
    """Fit a model to ``label_col`` of ``labels`` (1 is toxic), using the texts of at most ``max_rows`` labelled ids.

    No sentence-level labels are used, and text is the only input. A higher ``penalty`` gives a smaller vocabulary.
    Null and conflicting labels are ignored. Without toxic examples, every text scores near 0.
    """
    sample = store(
        labelled_sample(docs, labels, label_col, max_rows, seed).select(
            "label", valid_text()
        ),
        "sample",
    )
    vocabulary = _choose_vocabulary(sample, vocabulary_size)
    return fit_noisy_or(*_collect_bags(sample, vocabulary), vocabulary, penalty, steps)


def _score_texts(
    texts: pa.Array, model: NoisyOrModel, min_sentence_score: float
) -> Sequence:
    scores, offences = [], []
    for batch in rebatch_by_text_bytes(
        [pa.record_batch({"text": texts})], _MAX_BATCH_BYTES
    ):
        bags = make_bags(
            len(batch), extract_word_features(batch["text"]), model.vocabulary
        )
        log_odds = model.instance_log_odds(bags)
        scores += (-np.expm1(-model.bag_hazards(bags, log_odds))).tolist()

        data, offsets = flatten_strings(batch["text"])
        bounds = sentence_bounds(data, offsets)
        probabilities = sigmoid(log_odds)
        batch_offences = [[] for _ in range(len(batch))]
        for instance in np.flatnonzero(probabilities >= min_sentence_score):
            row, (start, end) = (
                bags.bag[instance],
                bounds[bags.sentence[instance] :][:2],
            )
            sentence = data[start:end].tobytes().decode()
            batch_offences[row].append(
                (
                    start - offsets[row],
                    end - offsets[row],
                    probabilities[instance],
                    sentence,
                )
            )
        offences += batch_offences
    return scores, offences


def score_toxicity(
    docs: DataFrame, model: NoisyOrModel, min_sentence_score: float = 0.5
) -> DataFrame:
    """Add ``score``, the probability that any sentence in the full text is toxic, and ``offences``.

    ``offences`` lists the sentences scoring at least ``min_sentence_score``, in order. Each entry has the UTF-8 byte
    offsets ``start`` and ``end`` (exclusive), its ``score`` and the ``sentence`` itself.

    Scores depend only on the text, so ids and other columns may be null, and duplicate rows get equal scores. A null
    or empty text gets the model's minimum score and no offences. Existing ``score`` and ``offences`` columns are
    overwritten. Empty input produces no rows.
    """
    score_batch = partial(
        _score_texts, model=model, min_sentence_score=min_sentence_score
    )
    return with_arrow_columns(docs, valid_text(), score_batch, _SCORES_SCHEMA)
