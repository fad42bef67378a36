"""Surface-level features that distinguish prose from low-quality text in any language with space-delimited words."""

from __future__ import annotations

import math
import string
from collections import Counter
from itertools import pairwise
from operator import eq

import numpy as np

from fleetwake.llm.kernels.batches import chunk_text

# Each byte class yields one feature: the fraction of the text's bytes in that class.
_BYTE_CLASSES = {
    "capital_share": string.ascii_uppercase.encode(),
    "digit_share": string.digits.encode(),
    "punctuation_share": b".,;:'\"-()",
    "exclamation_share": b"!?",
    "symbol_share": b"#$%&*+/<=>@[\\]^_`{|}~",
    "line_break_share": b"\n",
    "non_ascii_share": bytes(range(0x80, 0x100)),
}
_BYTE_CLASS_MATRIX = np.array(
    [[byte in members for byte in range(256)] for members in _BYTE_CLASSES.values()],
    float,
)

_WORD_SHARES = (
    "repeated_word_share",
    "repeated_pair_share",
    "stutter_share",
    "top_word_share",
    "short_word_share",
)

FEATURES = (
    *_BYTE_CLASSES,
    *_WORD_SHARES,
    "repeated_line_share",
    "bytes_per_word",
    "byte_entropy",
    "log_words",
)

# Repetition is counted per passage of this size and then summed, so that the ratios do not grow with text length.
_PASSAGE_BYTES = 16 * 1024


def _passage_counts(passage: bytes) -> tuple[int, ...]:
    """Return the word count, the numerators of ``_WORD_SHARES``, and the number of bytes in duplicate lines."""
    words = passage.split()
    lines = passage.split(b"\n")
    word_counts = Counter(words)
    return (
        len(words),
        len(words) - len(word_counts),
        max(0, len(words) - 1) - len(set(pairwise(words))),
        sum(map(eq, words, words[1:])),
        max(word_counts.values(), default=1) - 1,
        sum(count for word, count in word_counts.items() if len(word) <= 3),
        sum(map(len, lines)) - sum(map(len, set(lines))),
    )


def extract_text_features(text: bytes) -> np.ndarray:
    """Return the ``FEATURES`` vector of a whole UTF-8 text. Empty text yields all zeros."""
    num_words, *counts, repeated_line_bytes = map(
        sum, zip(*map(_passage_counts, chunk_text(text, _PASSAGE_BYTES)))
    )
    num_bytes = max(1, len(text))
    inv_num_words = 1 / max(1, num_words)
    byte_freqs = np.bincount(np.frombuffer(text, np.uint8), minlength=256) / num_bytes
    nonzero_freqs = byte_freqs[byte_freqs > 0]
    other_features = (
        repeated_line_bytes / num_bytes,
        len(text) * inv_num_words,
        -(nonzero_freqs @ np.log2(nonzero_freqs)),
        math.log1p(num_words),
    )
    return np.concatenate(
        [
            _BYTE_CLASS_MATRIX @ byte_freqs,
            [count * inv_num_words for count in counts],
            other_features,
        ]
    )
