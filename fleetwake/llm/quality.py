"""An interpretable text quality classifier based on small lookup tables.

Tasks extract surface features from each full text. A generalised additive model is fitted on the features of a bounded
sample of labelled documents. Scoring is a single pass with no shuffle: bin each feature and sum the term contributions.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwake.llm.common.columns import text_bytes
from fleetwake.llm.common.execution import Batches, map_batches, with_arrow_columns
from fleetwake.llm.common.labelled import labelled_sample
from fleetwake.llm.kernels.additive_model import (
    AdditiveModel,
    BoostingConfig,
    fit_additive_model,
)
from fleetwake.llm.kernels.batches import rebatch_by_text_bytes
from fleetwake.llm.kernels.text_features import FEATURES, extract_text_features

_MAX_BATCH_BYTES = 4 * 1024**2


def _build_feature_matrix(texts: pa.Array) -> np.ndarray:
    return np.array([extract_text_features(text.as_py()) for text in texts]).reshape(
        -1, len(FEATURES)
    )


def _featurize_batches(batches: Batches) -> Iterator[Sequence]:
    for batch in rebatch_by_text_bytes(batches, _MAX_BATCH_BYTES):
        yield batch["label"], *_build_feature_matrix(batch["text"]).T


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_rows: int = 30_000,
    boosting: BoostingConfig = BoostingConfig(),
    seed: int = 0,
) -> AdditiveModel:
    """Fit a model to predict ``label_col`` of ``labels`` (1 is good) from at most ``max_rows`` labelled ids.

    Features are derived from the text only, and only the sample's features are collected to the driver. Null and
    conflicting labels are ignored. If either class is missing, the model predicts the smoothed base rate for every
    text, which is 0.5 for an empty training set.
    """
    sample = labelled_sample(docs, labels, label_col, max_rows, seed).select(
        "label", text_bytes()
    )
    schema = ", ".join(f"{name} double" for name in ("label", *FEATURES))
    table = np.column_stack(
        [
            column.to_numpy()
            for column in map_batches(sample, _featurize_batches, schema).toArrow()
        ]
    )
    # Sort the rows so that floating-point sums in the fit do not depend on partitioning.
    table = table[np.lexsort(table.T)]
    return fit_additive_model(table[:, 1:], table[:, 0].copy(), boosting)


def _score_texts(texts: pa.Array, model: AdditiveModel) -> Sequence:
    features = _build_feature_matrix(texts)
    term_names = [
        None,
        *(
            " and ".join(FEATURES[feature] for feature in term.features)
            for term in model.terms
        ),
    ]
    worst_term_idx = np.vstack(
        [np.zeros(len(texts)), model.contributions(features)]
    ).argmin(axis=0)
    return model.probabilities(features), pa.array(term_names, pa.string()).take(
        worst_term_idx
    )


def score_quality(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """Add ``score``, the probability that the full text is good, and ``weakness``, the term that lowers it most.

    ``weakness`` is null if no term lowers the score. Scores depend only on the text, so ids and other columns may be
    null, and duplicate rows get equal scores. Null text is treated as empty. Existing ``score`` and ``weakness``
    columns are replaced. Empty input returns an empty DataFrame.
    """
    return with_arrow_columns(
        docs,
        text_bytes(),
        partial(_score_texts, model=model),
        "score double, weakness string",
    )


def filter_by_quality(
    docs: DataFrame, model: AdditiveModel, min_score: float = 0.5
) -> DataFrame:
    """Return the rows whose ``score_quality`` score is at least ``min_score``, with the input columns unchanged."""
    scored = score_quality(docs.select(F.struct("*").alias("row"), "text"), model)
    return scored.filter(F.col("score") >= min_score).select("row.*")
