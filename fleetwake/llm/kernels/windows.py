"""Content-based grouping and duplicate detection for fixed-size sliding windows of bytes or words."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from pyarrow import fs

from fleetwake.llm.kernels.batches import (
    sliding_uint64,
    ragged_indices,
    run_bounds,
    mix64,
)
from fleetwake.llm.kernels.collection_bwt import NOWHERE, iter_sorted_suffixes

# Number of windows hashed per chunk, sized so that the arrays fit in the CPU cache.
PIECE_WINDOWS = 2**15

_POSITION_MASK = np.uint64(2**24 - 1)
MAX_WINDOW = 2**23

_MAX_SYMBOL_BYTES = 16


class Segments(NamedTuple):
    """Runs of ``windows`` consecutive windows beginning at ``start``, each within one text and with one ``anchor``.

    A segment can contain duplicate windows only if it is ``periodic``, meaning that its anchor occurs more than once.
    """

    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    periodic: np.ndarray


class Passages(NamedTuple):
    """Word windows in input order, each with the ``row`` of its text, its ``anchor`` and its content hash."""

    row: np.ndarray
    anchor: np.ndarray
    digest: np.ndarray


def _doubling_shifts(current_length: int, target_length: int) -> Iterator[int]:
    """Yield the shifts that grow a range to ``target_length`` by repeatedly combining it with a shifted copy."""
    while current_length < target_length:
        yield min(current_length, target_length - current_length)
        current_length *= 2


def _hash_ngrams(data: np.ndarray, length: int) -> np.ndarray:
    """Hash every complete n-gram of ``length`` bytes."""
    width = min(8, length)
    hashes = mix64(
        sliding_uint64(data)[: len(data) - width + 1] & np.uint64(256**width - 1)
    )
    for level, shift in enumerate(_doubling_shifts(width, length)):
        hashes = (
            hashes[:-shift] * np.uint64(pow(0xD6E8FEB86659FD93, 2**level, 2**64))
            + hashes[shift:]
        )
    return hashes


def segment_windows(
    data: np.ndarray, offsets: np.ndarray, window: int, anchor_bytes: int
) -> Iterator[Segments]:
    """Partition all windows of the texts into segments by anchor.

    A window's anchor is the minimum hash over its n-grams of ``anchor_bytes`` bytes. It depends only on content, so
    identical windows have the same anchor at any position (winnowing; Schleimer, Wilkerson and Aiken, 2003).
    """
    num_ngrams = window - anchor_bytes + 1
    for base in range(0, len(data) - window + 1, PIECE_WINDOWS):
        hashes = _hash_ngrams(
            data[base : base + PIECE_WINDOWS + window - 1], anchor_bytes
        )
        min_keys = (hashes & ~_POSITION_MASK) | np.arange(len(hashes), dtype=np.uint64)
        for shift in _doubling_shifts(1, num_ngrams):
            min_keys = np.minimum(min_keys[:-shift], min_keys[shift:])
        anchor_pos = (min_keys & _POSITION_MASK).view(np.int64)
        anchors = hashes[anchor_pos]

        # Also split runs at the start of each text, and where windows begin to cross into the next text.
        text_bounds = np.clip(
            np.concatenate([offsets, offsets - window + 1]) - base, 0, len(anchors)
        )
        runs = np.union1d(run_bounds(anchors), text_bounds)
        within_text = (
            base + runs[:-1] + window
            <= offsets[np.searchsorted(offsets, base + runs[:-1], "right")]
        )
        # Only periodic text produces long runs of one anchor. Split them to cap segments at ``num_ngrams`` windows.
        run_idx, segment_idx = ragged_indices(
            np.where(within_text, -(-np.diff(runs) // num_ngrams), 0)
        )
        first = runs[run_idx] + segment_idx * num_ngrams
        last = np.minimum(first + num_ngrams, runs[run_idx + 1]) - 1
        yield Segments(
            base + first,
            last - first + 1,
            anchors[first],
            anchor_pos[first] != anchor_pos[last],
        )


def _hash_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split each text on ASCII whitespace and return the row index and hash of every word."""
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = in_word[1:] != in_word[:-1]
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary[:-1] & in_word)
    ends = np.flatnonzero(is_boundary[1:] & in_word) + 1

    word_idx, chunk_idx = ragged_indices((ends - starts + 7) // 8)
    chunk_starts = starts[word_idx] + 8 * chunk_idx
    bytes_left = (ends[word_idx] - chunk_starts).view(np.uint64)
    # The shift discards bytes past the end of the word. Adding the remaining length makes the hash position-dependent.
    chunk_hashes = mix64(
        mix64(sliding_uint64(data)[chunk_starts] << 64 - 8 * np.minimum(bytes_left, 8))
        + bytes_left
    )
    rows = ragged_indices(np.diff(np.searchsorted(starts, offsets)))[0]
    return rows, np.add.reduceat(chunk_hashes, np.flatnonzero(chunk_idx == 0))


def extract_word_passages(
    data: np.ndarray, offsets: np.ndarray, length: int, anchor_words: int
) -> Passages:
    """Return every ``length``-word window of each text, anchored by the minimum hash of its ``anchor_words``-grams."""
    rows, hashes = _hash_words(data, offsets)
    for shift in _doubling_shifts(1, anchor_words):
        hashes = mix64(hashes[:-shift]) + hashes[shift:]
    anchors = hashes
    for shift in _doubling_shifts(1, length - anchor_words + 1):
        anchors = np.minimum(anchors[:-shift], anchors[shift:])
    for shift in _doubling_shifts(anchor_words, length):
        hashes = mix64(hashes[:-shift]) + hashes[shift:]
    valid_idx = np.flatnonzero(rows[: len(hashes)] == rows[length - 1 :])
    return Passages(
        rows[valid_idx],
        anchors[valid_idx].view(np.int64),
        hashes[valid_idx].view(np.int64),
    )


def _assign_ngram_ids(data: np.ndarray, length: int) -> np.ndarray:
    """Assign a dense ID to every n-gram of ``length`` bytes. IDs are equal if and only if the n-grams are."""
    width = min(8, length)
    ngrams = sliding_uint64(data)[: len(data) - width + 1] & np.uint64(256**width - 1)
    ids = np.unique(ngrams, return_inverse=True)[1]
    for shift in _doubling_shifts(width, length):
        ids = np.unique(ids[:-shift] << 32 | ids[shift:], return_inverse=True)[1]
    return ids


def find_repeated_windows(
    data: np.ndarray,
    offsets: np.ndarray,
    window: int,
    filesystem: fs.FileSystem,
    folder: str,
) -> np.ndarray:
    """Return a boolean mask of the offsets whose window also occurs at another offset in the texts.

    A window is repeated if its suffix shares a prefix of at least one window with an adjacent suffix in sorted order.
    To reduce the number of BWT iterations, each symbol spans several bytes, and each text is added to the collection
    once per symbol alignment.
    """
    width = max(size for size in range(1, _MAX_SYMBOL_BYTES + 1) if window % size == 0)
    starts = (offsets[:-1, None] + np.arange(width)).ravel()
    lengths = (np.repeat(offsets[1:], width) - starts) // width
    has_full_window = lengths * width >= window
    starts = starts[has_full_window]
    lengths = lengths[has_full_window]
    string_idx, symbol_idx = ragged_indices(lengths)
    byte_offsets = starts[string_idx] + symbol_idx * width
    symbols = _assign_ngram_ids(data, width)[byte_offsets] + 1

    is_repeated = np.zeros(len(data), bool)
    prev_suffix = NOWHERE
    for chunk in iter_sorted_suffixes(symbols, lengths, filesystem, folder):
        rows = np.flatnonzero(chunk["lcp"] >= window // width)
        suffixes = np.concatenate([[prev_suffix], chunk["start"]])
        is_repeated[byte_offsets[suffixes[rows]]] = is_repeated[
            byte_offsets[suffixes[rows + 1]]
        ] = True
        prev_suffix = suffixes[-1]
    return is_repeated
