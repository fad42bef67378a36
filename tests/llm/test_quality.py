"""Tests for the additive model and the quality classifier, evaluated on held-out rows."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetwake.llm.common.labelled import labelled_sample
from fleetwake.llm.kernels.additive_model import BoostingConfig, fit_additive_model
from fleetwake.llm.quality import fit_quality_model, filter_by_quality, score_quality
from tests.compare import assert_rows_equal, executed_plan
from tests.llm.made_up import (
    LONG_TEXT,
    make_documents_df,
    generate_junk_text,
    generate_prose,
    table,
    with_conflicting_columns,
)

LABEL_SCHEMA = "doc_id long, quality int"


def make_corpus(seed: int) -> list[tuple[int, str]]:
    """Generate a corpus in which every fourth document is junk."""
    rng = random.Random(seed)
    return [
        (
            n,
            (
                generate_prose(rng, rng.randint(1, 40))
                if n % 4
                else generate_junk_text(rng)
            ),
        )
        for n in range(240)
    ]


@pytest.fixture(scope="module")
def model(spark):
    labels = table(spark, LABEL_SCHEMA, [(n, int(n % 4 > 0)) for n in range(240)])
    return fit_quality_model(
        with_conflicting_columns(make_documents_df(spark, make_corpus(1))),
        with_conflicting_columns(labels, "text"),
    )


def test_learning_interaction_requires_pairwise_term():
    features = np.random.default_rng(1).uniform(-1, 1, (3_000, 4))
    labels = ((features[:, 1] > 0) != (features[:, 3] > 0)).astype(float)
    main_effects_model, pairwise_model = (
        fit_additive_model(
            features[:2_000], labels[:2_000], BoostingConfig(rounds=10, pairs=n)
        )
        for n in (0, 1)
    )
    main_effects_correct, pairwise_correct = (
        (fitted.probabilities(features[2_000:]) > 0.5) == labels[2_000:]
        for fitted in (main_effects_model, pairwise_model)
    )

    assert pairwise_model.terms[-1].features == (1, 3)
    assert main_effects_correct.mean() < 0.6 and pairwise_correct.mean() > 0.9


def test_filter_drops_unseen_junk_at_any_position_and_keeps_prose(spark, model):
    rng = random.Random(3)
    text_with_trailing_junk = generate_prose(rng, 300) + " ".join(
        generate_junk_text(rng) for _ in range(400)
    )
    rows = make_corpus(2) + [(1_000, text_with_trailing_junk), (1_001, LONG_TEXT)]
    docs = with_conflicting_columns(make_documents_df(spark, rows), "score")
    filtered = filter_by_quality(docs, model)

    assert_rows_equal(filtered, docs.where(F.col("doc_id") % 4 > 0))
    assert (
        "Exchange" not in executed_plan(filtered)
        and executed_plan(filtered).count(") ArrowEvalPython") == 1
    )


def test_edge_case_scores_depend_only_on_text(model, odd_docs, no_docs):
    scored = score_quality(odd_docs.withColumn("score", F.lit("old")), model).toArrow()
    rows = scored.to_pandas().fillna({"text": ""})

    assert_rows_equal(scored.select(odd_docs.columns), odd_docs)
    assert (
        rows.score.between(0, 1).all()
        and rows.groupby("text").score.nunique().max() == 1
    )
    assert score_quality(no_docs, model).isEmpty()


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.5), ([(6, 1), (7, 1), (5, None)], 0.75)]
)
def test_falls_back_to_base_rate_when_a_class_is_missing(
    spark, odd_docs, labels, score
):
    model = fit_quality_model(odd_docs, table(spark, LABEL_SCHEMA, labels))
    assert_rows_equal(
        score_quality(odd_docs, model).select("score", "weakness").distinct(),
        [(score, None)],
    )


def test_labelled_sample_is_bounded_deterministic_and_excludes_invalid_labels(spark):
    docs = make_documents_df(
        spark, [(n, str(n)) for n in range(100)] + [(None, "none"), (50, "50")]
    )
    invalid_labels = [
        (0, None),
        (1, 2),
        (2, 0),
        (2, 1),
        (None, 1),
        *((n, 1) for n in range(100, 900)),
    ]
    labels = table(
        spark, LABEL_SCHEMA, [(n, n % 2) for n in range(3, 100)] * 2 + invalid_labels
    )

    assert_rows_equal(
        labelled_sample(docs, labels, "quality", 97, 0),
        [(str(n), n % 2) for n in range(3, 100)],
    )
    sample = labelled_sample(docs, labels, "quality", 20, 0).toArrow()
    assert sample.num_rows == 20
    assert_rows_equal(
        labelled_sample(docs.repartition(3), labels.repartition(5), "quality", 20, 0),
        sample,
    )
