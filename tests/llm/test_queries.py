"""Tests for the queries on a recorded corpus, compared with brute-force results and held-out labels."""

from __future__ import annotations

import hashlib
import re
import zlib

import numpy as np
import pandas as pd
import pytest
from tokenizers import Tokenizer

from fleetwake.llm import queries
from fleetwake.llm.dataset import resolve_tokenizer_path
from tests.llm import brute_force


@pytest.fixture(scope="module")
def texts(recorded_data) -> pd.Series:
    return (
        pd.read_parquet(f"{recorded_data}/documents.parquet")
        .set_index("doc_id")
        .sort_index()
        .text.fillna("")
    )


@pytest.fixture
def result(spark, recorded_data, texts):
    """Return a function that runs a query, checks it has one row per document and indexes the rows by ``doc_id``."""

    def run_query(query) -> pd.DataFrame:
        rows = (
            query(spark, recorded_data)
            .toArrow()
            .to_pandas()
            .set_index("doc_id")
            .sort_index()
        )
        assert rows.index.equals(texts.index)
        return rows

    return run_query


def token_ids(tokenizer_name: str, texts: pd.Series) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch_fast(
            texts.tolist(), add_special_tokens=False
        )
    ]


def test_token_store_contains_token_ids_for_every_document(result, texts):
    rows = result(queries.token_store)
    expected_ids = [[*ids, 1] for ids in token_ids("word_bpe_49k.json", texts)]
    assert rows.ids_crc32.tolist() == [
        zlib.crc32(np.array(ids, "<u4")) for ids in expected_ids
    ]
    assert rows.n_tokens.tolist() == list(map(len, expected_ids))
    assert (rows.start == rows.n_tokens.cumsum() - rows.n_tokens).all()


def test_token_counts_match_tokenizers_library(result, texts):
    rows = result(queries.token_counts)
    assert rows.n_tokens.tolist() == list(
        map(len, token_ids("byte_bpe_50k.json", texts))
    )
    assert (rows.over_limit == (rows.n_tokens > 512)).all()


def test_adding_shard_moves_documents_only_to_new_shard(result, texts):
    rows = result(queries.document_shards)
    encoded = texts.str.encode("utf-8")
    assert (rows["size"] == encoded.map(len) + 1).all() and (
        rows.text_crc32 == encoded.map(zlib.crc32)
    ).all()
    assert set(rows.shard) == set(range(8)) and set(
        rows.grown_shard[rows.grown_shard != rows.shard]
    ) == {8}


def test_source_mixture_matches_target_shares(result):
    rows = result(queries.source_mixture).query("selected and slot_offset == 0")
    by_source = rows.groupby("source").target_share
    assert (
        len(rows)
        and ((by_source.size() - by_source.first() * len(rows)).abs() < 1).all()
    )


@pytest.mark.parametrize(
    ("query", "label", "least"),
    [
        (queries.quality_scores, "quality", 0.97),
        (queries.toxicity_scores, "toxic", 0.8),
    ],
)
def test_classifier_meets_minimum_balanced_accuracy_on_held_out_rows(
    result, recorded_data, query, label, least
):
    rows = result(query).join(
        pd.read_parquet(f"{recorded_data}/labels.parquet").set_index("doc_id")
    )
    assert rows.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in rows.index
    ]
    held_out = rows[rows.held_out]
    assert (held_out.predicted == held_out[label]).groupby(
        held_out[label]
    ).mean().mean() >= least


def test_repeated_substrings_match_brute_force(result, texts):
    rows = result(queries.repeated_substrings)[["n_removed", "n_spans", "kept_sha256"]]
    assert rows.values.tolist() == [
        [
            len(text.encode()) - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        ]
        for text, (spans, retained_bytes) in zip(
            texts, brute_force.remove_repeated_spans(texts, 400)
        )
    ]


def test_simhash_groups_match_brute_force(result, texts):
    rows = result(queries.simhash_groups)
    fingerprints = list(map(brute_force.simhash, texts))
    assert rows.fingerprint.tolist() == [f"{value:016x}" for value in fingerprints]
    assert (
        rows.component_id
        == texts.index[
            brute_force.connected_components(
                brute_force.hamming_adjacency(fingerprints, 3)
            )
        ]
    ).all()


def test_contamination_flags_match_13_gram_overlap(result, recorded_data, texts):
    def extract_ngrams(text: str) -> set[tuple[str, ...]]:
        words = re.findall(r"\w+", text.casefold())
        return set(zip(*(words[offset:] for offset in range(13))))

    benchmark_ngrams = set().union(
        *map(extract_ngrams, pd.read_parquet(f"{recorded_data}/benchmark.parquet").text)
    )
    expected = [not benchmark_ngrams.isdisjoint(extract_ngrams(text)) for text in texts]
    assert (
        any(expected)
        and result(queries.benchmark_leaks).contaminated.tolist() == expected
    )


def test_embedding_links_match_brute_force(spark, recorded_data):
    embeddings = pd.read_parquet(f"{recorded_data}/embeddings.parquet").sort_values(
        "vec_id"
    )
    vectors = np.stack(embeddings.embedding).astype(float)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    rows = (
        queries.embedding_duplicates(spark, recorded_data)
        .toPandas()
        .sort_values("vec_id")
    )
    assert (
        rows.n_links.tolist()
        == ((vectors @ vectors.T >= 0.95).sum(axis=1) - 1).tolist()
    )
