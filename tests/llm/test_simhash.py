"""Tests for SimHash fingerprints and the bit-sliced search, checked against brute-force all-pairs comparison."""

from __future__ import annotations

import random

import numpy as np
import pytest

from fleetwake.llm.kernels.bit_slices import find_hamming_pairs
from fleetwake.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    group_fingerprints,
    find_near_duplicate_groups,
)
from fleetwake.operators import joins
from tests.compare import assert_rows_equal
from tests.llm import brute_force
from tests.llm.made_up import EDGE_CASE_ROWS, table


def signed(value: int) -> int:
    return value - 2**64 * (value >> 63)


def make_clustered_fingerprints(count: int) -> list[int]:
    """Generate fingerprints that mostly differ from an earlier one by a few bits, half of those from the first one."""
    rng = random.Random(1)
    fingerprints = [2**64 - 1, 0]
    while len(fingerprints) < count:
        base = rng.choice(
            [
                fingerprints[0],
                fingerprints[0],
                fingerprints[-1],
                rng.choice(fingerprints),
                rng.getrandbits(64),
            ]
        )
        fingerprints.append(
            base ^ sum(2**bit for bit in rng.sample(range(64), rng.randrange(7)))
        )
    return fingerprints


@pytest.mark.parametrize("shingle_words", [1, 3, 5])
def test_fingerprints_match_brute_force(shingle_words):
    for text in [text or "" for _, text in EDGE_CASE_ROWS] + [
        "a b c d",
        "É\x0bÉ\x0cb\rA",
    ]:
        assert fingerprint(text.encode(), shingle_words) == brute_force.simhash(
            text, shingle_words
        )


@pytest.mark.parametrize("radius", [0, 1, 3, 4, 9, 40])
def test_hamming_pairs_match_brute_force_within_each_range(radius):
    fingerprints = make_clustered_fingerprints(300)
    rng = np.random.default_rng(radius)
    starts, ends = rng.integers(0, 301, (2, 300))
    pair_counts = np.zeros((300, 300), int)
    for pairs in find_hamming_pairs(
        np.array(fingerprints, np.uint64), starts, ends, radius
    ):
        np.add.at(pair_counts, pairs, 1)

    in_range = (np.arange(300) >= starts[:, None]) & (np.arange(300) < ends[:, None])
    assert (
        pair_counts == brute_force.hamming_adjacency(fingerprints, radius) & in_range
    ).all()


@pytest.mark.parametrize(
    ("radius", "key_blocks", "block_rows"), [(3, 2, 8_192), (3, 1, 25), (5, 2, 60)]
)
def test_groups_match_brute_force_even_when_skewed_buckets_are_split(
    spark, radius, key_blocks, block_rows
):
    fingerprints = make_clustered_fingerprints(600)
    fingerprints_df = table(
        spark, "key long, fingerprint long", enumerate(map(signed, fingerprints))
    )
    groups = group_fingerprints(fingerprints_df, radius, key_blocks, block_rows)
    expected = brute_force.connected_components(
        brute_force.hamming_adjacency(fingerprints, radius)
    )
    assert_rows_equal(
        groups.select("key", "component"), list(enumerate(expected.tolist()))
    )


def test_returns_one_row_per_edge_case_row_and_groups_blank_texts(odd_docs, no_docs):
    fingerprints = [
        (doc_id, signed(brute_force.simhash(text))) for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_rows_equal(
        find_near_duplicate_groups(odd_docs),
        [(doc_id, value, doc_id if value else 1) for doc_id, value in fingerprints],
    )
    assert find_near_duplicate_groups(no_docs).isEmpty()


def test_deduplication_keeps_one_full_row_per_group(odd_docs):
    deduplicated = drop_near_duplicates(odd_docs)
    assert deduplicated.columns == odd_docs.columns
    assert_rows_equal(
        deduplicated.select("doc_id", "text"),
        list(set(EDGE_CASE_ROWS) - {(2, ""), (3, " \t\n"), (None, None)}),
    )


@pytest.mark.parametrize("broadcast_rows", [0, joins.BROADCAST_ROWS])
def test_deduplication_keeps_same_rows_with_broadcast_or_shuffle_join(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    duplicate_rows = [(1, "a b c"), (2, "A B C"), (None, "a b c"), (None, "d e f")] * 3
    docs = table(
        spark,
        "doc_id long, text string",
        [*duplicate_rows, (1, "g h i"), (3, "g  h  i")],
    )
    assert_rows_equal(
        drop_near_duplicates(docs), [(1, "a b c"), (None, "d e f"), (1, "g h i")]
    )
