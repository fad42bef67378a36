"""Sentence segmentation and word-level feature extraction."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fleetwake.llm.kernels.batches import sliding_uint64, flatten_strings, mix64

# Byte lengths of the prefixes emitted alongside each full word, so that inflected forms share features.
STEM_BYTES = (4, 5, 6)

_IS_WORD_BYTE = np.array([byte >= 0x80 or chr(byte).isalnum() for byte in range(256)])
_IS_SENTENCE_TERMINATOR = np.array([byte in b".!?" for byte in range(256)])
_PREFIX_MASKS = np.array([256**num_bytes - 1 for num_bytes in range(9)], np.uint64)


class FeatureOccurrences(NamedTuple):
    """Each ``feature`` occurrence with its ``sentence`` index. ``text`` maps each sentence to the index of its text."""

    feature: np.ndarray
    sentence: np.ndarray
    text: np.ndarray


def sentence_bounds(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the start offset of each sentence, followed by the end offset of the last one.

    A sentence ends at the end of a text, at a newline, or at one of ``.!?`` followed by whitespace.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:] = data == 0x0A
    is_boundary[2:] |= _IS_SENTENCE_TERMINATOR.take(data[:-1]) & (data[1:] <= 0x20)
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


def _word_bounds(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    in_word = _IS_WORD_BYTE.take(data)
    # In UTF-8, Latin-1 symbols start with C2, general punctuation with E2 80 and CJK punctuation with E3 80.
    in_word[np.flatnonzero(data == 0xC2)[:, None] + np.arange(2)] = False
    in_word[
        np.flatnonzero((data[:-1] | 1 == 0xE3) & (data[1:] == 0x80))[:, None]
        + np.arange(3)
    ] = False
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    return (
        np.flatnonzero(in_word & ~continues_word[:-1]),
        np.flatnonzero(in_word & ~continues_word[1:]) + 1,
    )


def extract_word_features(texts: pa.Array) -> FeatureOccurrences:
    """Extract int64 word and stem features from the lowercased texts.

    A stem is encoded as its raw bytes, and a word as a hash of its length and its first and last eight bytes.
    """
    data, offsets = flatten_strings(pc.utf8_lower(texts))
    starts, ends = _word_bounds(data, offsets)
    lengths = ends - starts
    byte_windows = sliding_uint64(data)
    word_masks = _PREFIX_MASKS[np.minimum(lengths, 8)]
    prefix = byte_windows[starts] & word_masks
    suffix = byte_windows[np.maximum(starts, ends - 8)] & word_masks

    bounds = sentence_bounds(data, offsets)
    sentence_idx = np.repeat(
        np.arange(len(bounds) - 1), np.diff(np.searchsorted(starts, bounds))
    )
    features = [mix64(mix64(mix64(prefix) ^ suffix) + lengths.view(np.uint64))]
    sentences = [sentence_idx]
    for stem_length in STEM_BYTES:
        eligible_idx = np.flatnonzero(lengths >= stem_length)
        features.append(prefix[eligible_idx] & _PREFIX_MASKS[stem_length])
        sentences.append(sentence_idx[eligible_idx])
    text_idx = np.searchsorted(offsets, bounds[:-1], "right") - 1
    return FeatureOccurrences(
        np.concatenate(features).view(np.int64), np.concatenate(sentences), text_idx
    )
