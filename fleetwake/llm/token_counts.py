"""Count byte-level BPE tokens without materialising them.

Each pre-token starts as one symbol per byte. Every merge combines two symbols, so the token count is the byte count
minus the number of merges. Symbols are stored in a linked list, and a heap yields the lowest-ranked adjacent pair, so
even a pre-token of ``n`` bytes with no whitespace takes ``O(n log n)`` time.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator, Mapping, Sequence
from functools import lru_cache, partial
from heapq import heapify, heappop, heappush
from itertools import pairwise
from pathlib import Path

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from fleetwake.llm.common.columns import valid_text
from fleetwake.llm.common.execution import Batches, map_batches
from fleetwake.llm.kernels.batches import (
    flatten_strings,
    lengths_to_offsets,
    rebatch_by_text_bytes,
)
from fleetwake.llm.kernels.words import WordCache, split_words

_MAX_BATCH_BYTES = 2 * 1024**2


def count_merges(pre_token: str, ranks: Mapping[tuple[str, str], int]) -> int:
    """Count the BPE merges for a pre-token, starting from one symbol per character. Rank ties merge leftmost first."""
    get_rank = ranks.get
    # The trailing empty symbol is a sentinel for both ends of the list, since index -1 also points to it.
    symbols = [*pre_token, ""]
    next_idx = list(range(1, len(symbols)))
    prev_idx = list(range(-1, len(pre_token)))
    pair_ranks = [*map(get_rank, pairwise(pre_token)), None, None]
    heap = [(rank, left) for left, rank in enumerate(pair_ranks) if rank is not None]
    heapify(heap)
    n_merges = 0
    while heap:
        rank, left = heappop(heap)
        if pair_ranks[left] != rank:
            continue
        before, right = prev_idx[left], next_idx[left]
        after = next_idx[left] = next_idx[right]
        prev_idx[after], pair_ranks[right] = left, None
        merged = symbols[left] = symbols[left] + symbols[right]
        n_merges += 1
        rank = pair_ranks[before] = get_rank((symbols[before], merged))
        if rank is not None:
            heappush(heap, (rank, before))
        rank = pair_ranks[left] = get_rank((merged, symbols[after]))
        if rank is not None:
            heappush(heap, (rank, left))
    return n_merges


def _require_plain_byte_bpe(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        (model["type"], pre_tokenizer.get("type"), config["normalizer"])
        != ("BPE", "ByteLevel", None)
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in unsupported_options)
        or not model["vocab"].keys() >= set(ByteLevel.alphabet())
        or any(
            token[option]
            for token in config["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        )
        or any(
            re.search(r"[\s.,]", token["content"]) for token in config["added_tokens"]
        )
    ):
        raise ValueError(
            "Only plain byte-level BPE can be counted: no normalizer, prefix, suffix or dropout"
        )


class TokenCounter:
    """Token counter for a byte-level BPE tokenizer, given its ``definition`` in the ``tokenizers`` JSON format."""

    def __init__(self, definition: str) -> None:
        config = json.loads(definition)
        _require_plain_byte_bpe(config)
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        )
        self._ranks = {tuple(pair): rank for rank, pair in enumerate(pairs)}
        added_tokens = sorted(
            (token["content"] for token in config["added_tokens"]),
            key=len,
            reverse=True,
        )
        self._between_added = re.compile(
            "|".join(map(re.escape, added_tokens)) or "(?!)"
        ).split
        self._pieces = ByteLevel(add_prefix_space=False).pre_tokenize_str

    def count(self, text: str) -> int:
        """Return the number of tokens in ``text``. An added token, such as ``<|endoftext|>``, counts as one."""
        segments = self._between_added(text)
        n_tokens = len(segments) - 1
        for segment in segments:
            for pre_token, _ in self._pieces(segment):
                n_tokens += len(pre_token) - count_merges(pre_token, self._ranks)
        return n_tokens


@lru_cache(maxsize=1)
def _load_counter(definition: str) -> WordCache[int]:
    """Return a token counter with a per-word cache, shared by all tasks in a Python worker."""
    return WordCache(partial(map, TokenCounter(definition).count))


def _count_batches(batches: Batches, definition: str) -> Iterator[Sequence]:
    cache = _load_counter(definition)
    for batch in rebatch_by_text_bytes(batches, _MAX_BATCH_BYTES):
        words = split_words(batch["text"])
        counts = np.array(cache.lookup(words.distinct), np.int64)[words.indices]
        yield batch["doc_id"], np.diff(flatten_strings(batch["text"])[1]), np.diff(
            lengths_to_offsets(counts)[words.bounds]
        )


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for each full text, without a shuffle.

    ``tokenizer_path`` must point to a byte-level BPE tokenizer in the ``tokenizers`` JSON format. Counts match that
    library's encoding without added special tokens, truncation or padding. Other tokenizer types raise ``ValueError``.

    Returns one row per input row, including duplicates and rows with null ids. Null or empty text has 0 bytes and
    0 tokens. Other columns are ignored. Empty input returns an empty DataFrame.
    """
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    _require_plain_byte_bpe(json.loads(definition))
    texts = docs.select(F.col("doc_id").cast("long"), valid_text())
    count_fn = partial(_count_batches, definition=definition)
    return map_batches(texts, count_fn, "doc_id long, n_bytes long, n_tokens long")
