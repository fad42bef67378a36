"""Tests that column-wise BWT construction matches a naive suffix sort and substring removal matches window counting."""

from __future__ import annotations

import os.path
import random
from itertools import accumulate

import numpy as np
import pytest
from pyarrow.fs import LocalFileSystem

from fleetwake.llm.kernels.collection_bwt import (
    NOWHERE,
    TERMINATOR,
    iter_sorted_suffixes,
)
from fleetwake.llm.queries import repeated_substrings
from fleetwake.llm.substring_dedup import remove_repeated_substrings
from tests.llm import brute_force
from tests.llm.made_up import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents_df,
    apply_random_edits,
    generate_prose,
    with_conflicting_columns,
)


def assert_matches_brute_force(
    spark, rows: list[tuple], window: int, **options: int
) -> None:
    actual = remove_repeated_substrings(
        with_conflicting_columns(make_documents_df(spark, rows)), window, **options
    ).collect()
    reference_results = brute_force.remove_repeated_spans(
        [text for _, text in rows], window
    )
    expected = [
        (doc_id, len((text or "").encode()), *result)
        for (doc_id, text), result in zip(rows, reference_results)
    ]
    actual = [
        (row.doc_id, row.n_bytes, list(map(tuple, row.spans)), bytes(row.kept))
        for row in actual
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


@pytest.mark.parametrize(("alphabet", "chunk_rows"), [(1, 1), (2, 7), (3, 64), (50, 5)])
def test_bwt_lcp_and_suffix_array_match_naive_sort(tmp_path, alphabet, chunk_rows):
    rng = random.Random(alphabet)
    strings = [
        [rng.randint(1, alphabet) for _ in range(rng.randrange(16))] for _ in range(12)
    ]
    strings += [[], strings[0], strings[1][2:], []]
    suffixes = sorted(
        (
            string[offset:],
            string_id,
            string[offset - 1] if offset else TERMINATOR,
            base + offset if offset < len(string) else NOWHERE,
        )
        for string_id, (string, base) in enumerate(
            zip(strings, accumulate(map(len, strings), initial=0))
        )
        for offset in range(len(string) + 1)
    )
    expected = [
        (bwt_symbol, len(os.path.commonprefix([previous[0], suffix])), start)
        for previous, (suffix, _, bwt_symbol, start) in zip(
            [([],), *suffixes], suffixes
        )
    ]

    symbols = np.array(sum(strings, []))
    lengths = np.array(list(map(len, strings)))
    chunks = iter_sorted_suffixes(
        symbols, lengths, LocalFileSystem(), str(tmp_path), chunk_rows
    )
    assert np.concatenate(list(chunks)).tolist() == expected
    assert not list(tmp_path.iterdir())


def test_handles_duplicates_edits_boundaries_periodic_text_and_edge_case_rows(spark):
    rng = random.Random(1)
    original = generate_prose(rng, 40)
    passage = "".join(rng.choices("abcdefgh ", k=2_000))
    texts = [
        original,
        apply_random_edits(rng, original, 3),
        f"1{passage[:400]}2{passage[500:899]}3",
        f"4{passage[500:899]}5{passage[:400]}",
        # These two halves are adjacent documents, but a match must not cross a document boundary.
        passage[1_000:1_300],
        passage[1_300:1_600],
        passage[1_000:1_600],
        f"é{passage[1_600:]}é|{passage[1_600:]}è",
        "x" * 400,
        "y" * 401,
        generate_prose(rng, 2) * 9,
        LONG_TEXT[30_000:70_000],
    ]
    assert_matches_brute_force(
        spark, EDGE_CASE_ROWS + list(enumerate(texts, start=100)), 400
    )


def test_splits_oversized_anchor_group_without_missing_repeats(spark):
    rng = random.Random(2)
    shared = generate_prose(rng, 2)
    texts = [
        "".join(rng.choices("ab", k=9)) + shared[:36] + "".join(rng.choices("ab", k=9))
        for _ in range(150)
    ]
    assert_matches_brute_force(spark, list(enumerate(texts)), 48, max_group=8)


def test_handles_prime_window_length_with_binary_alphabet(spark):
    rng = random.Random(3)
    assert_matches_brute_force(
        spark,
        [(n, "".join(rng.choices("ab", k=rng.randrange(90)))) for n in range(40)],
        17,
    )


def test_empty_input_returns_no_rows(no_docs):
    assert remove_repeated_substrings(no_docs).isEmpty()


def test_report_flags_documents_with_removed_bytes_regardless_of_size(spark, tmp_path):
    # Synthetic test data: random letters.
    letters = "".join(random.Random(4).choices("abcdefgh ", k=5_000))
    shared = letters[:400]
    too_short = letters[400:799]
    repeated_in_doc = letters[800:1_200]
    unique = letters[1_200:]
    texts = [
        shared,
        f"1{shared}2",
        f"3{too_short}4",
        f"5{too_short}6",
        f"{repeated_in_doc}|{repeated_in_doc}",
        unique,
        "",
        None,
    ]
    make_documents_df(spark, list(enumerate(texts))).write.parquet(
        str(tmp_path / "documents.parquet")
    )

    report = repeated_substrings(spark, str(tmp_path))
    assert (
        report.columns
        == "doc_id n_bytes n_removed n_spans kept_sha256 has_repeats shares_passage".split()
    )
    assert [
        (row.n_bytes, row.n_removed, row.has_repeats)
        for row in sorted(report.collect())
    ] == [
        (400, 400, True),
        (402, 400, True),
        (401, 0, False),
        (401, 0, False),
        (801, 800, True),
        (3_800, 0, False),
        (0, 0, False),
        (0, 0, False),
    ]


def test_report_flags_shared_passages_over_fifty_words_below_removal_threshold(
    spark, tmp_path
):
    # Synthetic test data: numbered words.
    shared, too_short, repeated_in_doc = (
        [f"{letter}{n}" for n in range(count)]
        for letter, count in zip("abc", (51, 50, 51))
    )
    words = [
        shared,
        ["before", *shared, "after"],
        ["1", *too_short, "2"],
        ["3", *too_short, "4"],
        repeated_in_doc * 2,
    ]
    make_documents_df(spark, list(enumerate(map(" ".join, words)))).write.parquet(
        str(tmp_path / "documents.parquet")
    )

    report = sorted(repeated_substrings(spark, str(tmp_path)).collect())
    assert [row.n_removed for row in report] == [0] * 5
    assert [row.shares_passage for row in report] == [True, True, False, False, False]


@pytest.mark.parametrize("length", [1, 8, 51])
def test_shared_passages_match_brute_force(spark, length):
    rng = random.Random(length)

    # Synthetic test data: numbered words of up to 30 bytes.
    def generate_words(count: int) -> list[str]:
        return [
            "é" * rng.randrange(11) + str(rng.randrange(10**10)) for _ in range(count)
        ]

    texts = []
    for shared in map(generate_words, [length - 1, length, length + 1] * 15):
        texts += [
            separator.join(
                generate_words(rng.randrange(60))
                + shared
                + generate_words(rng.randrange(60))
            )
            for separator in (" ", "\t\r\n")
        ]
    # These two parts are adjacent documents, but words and passages must not cross a document boundary.
    passage = " ".join(generate_words(length))
    texts += [passage[:-4], passage[-4:], passage, " ".join(generate_words(3) * 100)]
    rows = EDGE_CASE_ROWS + list(enumerate(texts, start=100))

    deduplicated = remove_repeated_substrings(
        with_conflicting_columns(make_documents_df(spark, rows)), passage_words=length
    )
    actual = map(
        tuple, deduplicated.select("doc_id", "n_bytes", "shares_passage").collect()
    )
    flags = brute_force.flag_shared_passages([text for _, text in rows], length)
    expected = [
        (doc_id, len((text or "").encode()), flag)
        for (doc_id, text), flag in zip(rows, flags)
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_empty_input_returns_no_rows_with_passage_detection(no_docs):
    assert remove_repeated_substrings(no_docs, passage_words=51).isEmpty()
