"""Pre-tokenization of texts into words, so that a tokenizer processes each distinct word only once."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from itertools import filterfalse

import numpy as np
import pyarrow as pa

from fleetwake.llm.kernels.batches import flatten_strings


@dataclass(frozen=True)
class Words:
    """The dictionary-encoded words of a batch of texts.

    Text ``t`` is the concatenation of ``distinct[i]`` for each ``i`` in ``indices[bounds[t]:bounds[t + 1]]``.
    """

    distinct: list[str]
    indices: np.ndarray
    bounds: np.ndarray


def split_words(texts: pa.Array) -> Words:
    """Split texts before each space or newline that follows a character known not to be whitespace.

    Each word keeps its leading whitespace, so the split is lossless. A period or comma after a lowercase ASCII letter
    is also split off, which greatly reduces the number of distinct words.
    """
    data, offsets = flatten_strings(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ((data[1:] == 0x20) | (data[1:] == 0x0A)) & (data[:-1] > 0x20)
    # In UTF-8, non-ASCII whitespace starts with C2 (two bytes) or with E1 to E3 (three bytes).
    is_boundary[2:] &= data[:-1] != 0xC2
    is_boundary[3:] &= (data[:-2] < 0xE1) | (data[:-2] > 0xE3)
    is_boundary[1:-1] |= (
        ((data[1:] == ord(".")) | (data[1:] == ord(",")))
        & (data[:-1] >= ord("a"))
        & (data[:-1] <= ord("z"))
    )
    is_boundary[offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    words = pa.LargeStringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
    ).dictionary_encode()
    return Words(
        words.dictionary.to_numpy(False).tolist(),
        words.indices.to_numpy(),
        np.searchsorted(word_offsets, offsets),
    )


class WordCache[T]:
    """A per-word cache of ``compute`` results that is cleared once its estimated size exceeds ``max_bytes``."""

    _ENTRY_BYTES = 120

    def __init__(
        self,
        compute: Callable[[list[str]], Iterable[T]],
        max_bytes: int = 128 * 1024**2,
    ) -> None:
        self._compute = compute
        self._max_bytes = max_bytes
        self._known: dict[str, T] = {}
        self._bytes = 0

    def lookup(self, words: list[str]) -> list[T]:
        """Return the value for each word, computing any cache misses. ``words`` must be distinct."""
        if self._bytes > self._max_bytes:
            self._known, self._bytes = {}, 0
        missing = list(filterfalse(self._known.__contains__, words))
        self._known.update(zip(missing, self._compute(missing), strict=True))
        self._bytes += sum(map(len, missing)) + self._ENTRY_BYTES * len(missing)
        return list(map(self._known.__getitem__, words))
