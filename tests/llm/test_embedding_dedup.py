"""Tests for the pivot index, compared with brute-force pairwise cosine similarity."""

from __future__ import annotations

import math

import numpy as np
import pytest

from fleetwake.llm.embedding_dedup import PivotIndexConfig, find_near_duplicate_vectors
from tests.compare import assert_rows_equal
from tests.llm import brute_force
from tests.llm.made_up import table, with_conflicting_columns

SCHEMA = "vec_id long, embedding array<double>"


def normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def make_vectors_at_cosine(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    noise = rng.normal(size=vectors.shape)
    orthogonal = normalize(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def get_actual_and_expected_links(
    spark, vectors: np.ndarray, index: PivotIndexConfig = PivotIndexConfig()
):
    scaled = vectors * np.linspace(0.1, 30, len(vectors))[:, None]
    actual = find_near_duplicate_vectors(
        table(spark, SCHEMA, enumerate(scaled.tolist())), index=index
    )
    expected_links = (normalize(vectors) @ normalize(vectors).T >= 0.95) & ~np.eye(
        len(vectors), dtype=bool
    )
    return actual.toArrow().to_pandas().sort_values("vec_id"), expected_links


def test_high_recall_and_no_false_positives_near_threshold(spark):
    rng = np.random.default_rng(1)
    base_vectors = normalize(rng.normal(size=(1_500, 64)))
    vectors = np.vstack(
        [
            base_vectors,
            make_vectors_at_cosine(base_vectors[:700], 0.950001, rng),
            make_vectors_at_cosine(base_vectors[700:900], 0.949999, rng),
        ]
    )
    actual, expected_links = get_actual_and_expected_links(spark, vectors)

    assert (actual.n_links <= expected_links.sum(axis=1)).all()
    assert actual.n_links.sum() >= 0.98 * expected_links.sum() > 0


def test_dense_cluster_and_chain_match_brute_force_when_inverted_lists_are_split(spark):
    rng = np.random.default_rng(2)
    base_vectors = normalize(rng.normal(size=(400, 32)))
    dense_cluster = make_vectors_at_cosine(
        np.repeat(base_vectors[:1], 200, axis=0), 0.976, rng
    )
    chain = [base_vectors[1:2]]
    while len(chain) < 12:
        chain.append(make_vectors_at_cosine(chain[-1], 0.97, rng))
    actual, expected_links = get_actual_and_expected_links(
        spark,
        np.vstack([base_vectors, dense_cluster, *chain]),
        PivotIndexConfig(block_rows=40),
    )

    assert actual.n_links.tolist() == expected_links.sum(axis=1).tolist()
    assert (
        actual.component_id.tolist()
        == brute_force.connected_components(expected_links).tolist()
    )
    assert (actual.kept == (actual.vec_id == actual.component_id)).all()


def test_results_are_independent_of_pass_count_and_signed_zeros(spark):
    rng = np.random.default_rng(3)
    base_vectors = normalize(rng.normal(size=(150, 16)))
    duplicates = [[1.0, *[zero] * 15] for zero in (0.0, -0.0, 0.0)]
    vectors = [
        *duplicates,
        *np.vstack(
            [base_vectors, make_vectors_at_cosine(base_vectors, 0.951, rng)]
        ).tolist(),
    ]
    embeddings = table(spark, "vec_id long, embedding array<float>", enumerate(vectors))

    single_pass = find_near_duplicate_vectors(
        embeddings, index=PivotIndexConfig(passes=1)
    )
    assert_rows_equal(
        find_near_duplicate_vectors(embeddings, index=PivotIndexConfig(passes=2)),
        single_pass,
    )
    assert_rows_equal(
        single_pass.where("vec_id < 3"),
        [(vec_id, 2, 0, vec_id == 0) for vec_id in range(3)],
    )


def test_handles_edge_case_vectors_and_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    same_direction = [
        (20, [1.0, 2.0]),
        (20, [1.0, 2.0]),
        (None, [1e300, 2e300]),
        (21, [1e-310, 2e-310]),
    ]
    rows = [
        *enumerate(invalid_vectors),
        *same_direction,
        (22, [1.0, 2.0, 0.0]),
        (None, [-1.0, -2.0]),
    ]
    actual = find_near_duplicate_vectors(
        with_conflicting_columns(table(spark, SCHEMA, rows), "vector", "kept")
    )

    expected_duplicates = [
        (vec_id, 3, 20, vec_id == 20) for vec_id, _ in same_direction
    ]
    assert_rows_equal(
        actual,
        expected_duplicates
        + [
            (vec_id, 0, vec_id, True)
            for vec_id in (*range(len(invalid_vectors)), 22, None)
        ],
    )


def test_handles_empty_input_and_rejects_invalid_threshold(spark):
    assert find_near_duplicate_vectors(table(spark, SCHEMA, [])).isEmpty()
    with pytest.raises(ValueError):
        find_near_duplicate_vectors(table(spark, SCHEMA, []), threshold=1.5)
