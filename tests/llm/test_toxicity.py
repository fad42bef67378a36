"""Tests that a toxicity model trained on document labels generalises to held-out documents and unlabelled sentences."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from fleetwake.llm.toxicity import fit_toxicity_model, score_toxicity
from tests.compare import assert_rows_equal
from tests.llm.made_up import (
    INSULTS,
    LONG_TEXT,
    make_documents_df,
    sentence,
    table,
    with_conflicting_columns,
)

LABEL_SCHEMA = "doc_id long, toxic int"


def make_corpus(seed: int) -> list[tuple[str, list[str]]]:
    """Return (text, toxic sentences) pairs. Every fourth text has one or two toxic sentences."""
    rng, corpus = random.Random(seed), []
    for doc_id in range(400):
        sentences = [sentence(rng) for _ in range(rng.randint(2, 25))]
        toxic_indices = (
            []
            if doc_id % 4
            else sorted(rng.sample(range(len(sentences)), rng.randint(1, 2)))
        )
        for index in toxic_indices:
            sentences[index] = sentences[index].replace(
                " ", f" {rng.choice(INSULTS)} ", 1
            )
        corpus.append(
            (" ".join(sentences), [sentences[index] for index in toxic_indices])
        )
    return corpus


@pytest.fixture(scope="module")
def model(spark):
    docs_df = make_documents_df(
        spark,
        [(doc_id, text) for doc_id, (text, _) in enumerate(make_corpus(1))]
        + [(400, None), (401, "")],
    )
    labels_df = table(
        spark,
        LABEL_SCHEMA,
        [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(402)]
        + [(None, 1), (7, None)],
    )
    return fit_toxicity_model(with_conflicting_columns(docs_df), labels_df)


def test_classifies_held_out_documents_and_locates_toxic_sentences(spark, model):
    held_out = make_corpus(2)
    for row in score_toxicity(
        make_documents_df(spark, enumerate(text for text, _ in held_out)), model
    ).collect():
        text, toxic_sentences = held_out[row.doc_id]
        assert (row.score >= 0.7) == bool(toxic_sentences)
        assert [span.sentence.strip() for span in row.offences] == toxic_sentences
        assert all(
            text.encode()[span.start : span.end].decode() == span.sentence
            for span in row.offences
        )


def test_document_score_is_noisy_or_of_sentence_scores_at_any_length(spark, model):
    texts = [
        "",
        LONG_TEXT,
        f"İİİ {LONG_TEXT} You “ZORBLAT”!",
        "A zorblatory lo.\nA zorblatty mi.",
    ]
    scored_df = score_toxicity(
        make_documents_df(spark, enumerate(texts)), model, min_sentence_score=0.0
    )
    empty, clean, toxic_ending, two_toxic = scored_df.orderBy("doc_id").collect()

    assert (
        clean.score < 0.1
        and toxic_ending.score > 0.7
        and toxic_ending.offences[-1].sentence == "You “ZORBLAT”!"
    )
    assert len(two_toxic.offences) == 2
    assert 1 - two_toxic.score == pytest.approx(
        (1 - empty.score) * math.prod(1 - span.score for span in two_toxic.offences)
    )


def test_scores_edge_case_rows_using_only_text(model, odd_docs, no_docs):
    scored = score_toxicity(
        odd_docs.withColumn("offences", F.lit("old")), model
    ).toArrow()

    assert_rows_equal(scored.select(odd_docs.columns), odd_docs)
    assert all(
        0 < row["score"] < 0.1 and row["offences"] == [] for row in scored.to_pylist()
    )
    assert score_toxicity(no_docs, model).isEmpty()


def test_model_trained_without_labels_scores_near_zero(spark, odd_docs, no_docs):
    model = fit_toxicity_model(no_docs, table(spark, LABEL_SCHEMA, []))
    assert score_toxicity(odd_docs, model).agg(F.max("score")).first()[0] < 0.01
