"""Tests that merge-based token counts match the ``tokenizers`` library."""

from __future__ import annotations

from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from fleetwake.llm.dataset import resolve_tokenizer_path
from fleetwake.llm.kernels.words import WordCache, split_words
from fleetwake.llm.token_counts import TokenCounter, count_merges, count_tokens
from tests.compare import assert_rows_equal, executed_plan
from tests.llm.made_up import EDGE_CASE_ROWS

EDGE_CASE_FRAGMENTS = [
    " ",
    "\n",
    "\t",
    " ",
    " ",
    "\u0085",
    "　",
    "'s",
    "'",
    ".",
    ",",
    "a",
    "é",
    "1",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3), max_size=12
).map("".join)


@pytest.fixture(scope="module")
def path() -> str:
    return resolve_tokenizer_path("byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library(path) -> Tokenizer:
    return Tokenizer.from_file(path)


@pytest.fixture(scope="module")
def counter(path) -> TokenCounter:
    return TokenCounter(Path(path).read_text(encoding="utf-8"))


def test_merges_lowest_rank_first_and_breaks_ties_leftmost():
    assert count_merges("abc", {("b", "c"): 0, ("a", "b"): 1, ("ab", "c"): 2}) == 1
    assert count_merges("aaab", {("a", "a"): 0, ("a", "b"): 1}) == 2
    assert count_merges("", {}) == count_merges("a", {("a", "a"): 0}) == 0


@settings(max_examples=400, deadline=None, derandomize=True)
@given(TEXTS)
def test_per_word_counts_sum_to_reference_token_count(library, counter, text):
    words = split_words(pa.array([text]))
    pieces = [words.distinct[index] for index in words.indices]
    assert "".join(pieces) == text
    assert sum(map(counter.count, pieces)) == len(
        library.encode(text, add_special_tokens=False)
    )


def test_counts_tokens_per_edge_case_row_without_shuffle(
    library, path, odd_docs, no_docs
):
    counts_df = count_tokens(odd_docs, path)
    texts = [(doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS]
    assert_rows_equal(
        counts_df,
        [
            (doc_id, len(text.encode()), len(library.encode(text)))
            for doc_id, text in texts
        ],
    )
    assert "Exchange" not in executed_plan(counts_df)
    assert count_tokens(no_docs, path).isEmpty()


def test_word_cache_resets_when_full_and_returns_correct_values():
    cache_misses = []
    cache = WordCache(
        lambda words: cache_misses.extend(words) or map(len, words), max_bytes=300
    )
    assert [cache.lookup(words) for words in (["a", "bb"], ["bb", "ccc"], ["a"])] == [
        [1, 2],
        [2, 3],
        [1],
    ]
    assert cache_misses == ["a", "bb", "ccc", "a"]


def test_rejects_non_byte_level_tokenizer(no_docs):
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(no_docs, resolve_tokenizer_path("word_bpe_49k.json"))
