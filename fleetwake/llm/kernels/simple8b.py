"""Simple-8b encoding of unsigned integers (Anh and Moffat, 2010), with escapes and block offsets.

The top four bits of each 64-bit word select how many equal-width values are packed into its 60-bit payload. A value
that does not fit is replaced by an all-ones marker and stored in an escape list. Words never span blocks, and each
block's word and escape offsets are recorded, so encoding is vectorised across blocks and any range can be decoded
independently.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import BinaryIO

import numpy as np

from fleetwake.llm.kernels.batches import lengths_to_offsets

# Values per word and bits per value, indexed by selector.
COUNTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60], np.uint64)

BLOCK_VALUES = 960

_PAYLOAD_BITS = np.uint64(60)
_MAX_VALUES = (np.uint64(1) << WIDTHS) - np.uint64(1)
_ESCAPE = _MAX_VALUES[-1]


@dataclass(frozen=True)
class PackedArray:
    """An array of ``length`` encoded values. ``offsets[b]`` holds the word and escape offsets of block ``b``."""

    length: int
    offsets: np.ndarray
    words: np.ndarray
    escapes: np.ndarray

    def write(self, stream: BinaryIO) -> None:
        """Serialise the length, offsets (including the end offsets), words and escapes in little-endian order."""
        for values, dtype in (
            ([self.length], "<u8"),
            (self.offsets, "<u4"),
            (self.words, "<u8"),
            (self.escapes, "<u8"),
        ):
            stream.write(np.asarray(values, dtype).tobytes())

    @classmethod
    def read(cls, stream: BinaryIO) -> PackedArray:
        """Deserialise an array written by ``write``. Raise ValueError if the stream is truncated."""

        def read_array(count: int, dtype: str) -> np.ndarray:
            return np.frombuffer(
                stream.read(int(count) * np.dtype(dtype).itemsize), dtype, int(count)
            )

        length = int(read_array(1, "<u8")[0])
        offsets = read_array(2 * (_block_count(length) + 1), "<u4").reshape(-1, 2)
        return cls(
            length,
            offsets,
            read_array(offsets[-1, 0], "<u8"),
            read_array(offsets[-1, 1], "<u8"),
        )


def _block_count(length: int) -> int:
    return -(-length // BLOCK_VALUES)


def _shifts(selector: int) -> np.ndarray:
    return np.arange(COUNTS[selector], dtype=np.uint64)[:, None] * WIDTHS[selector]


def _densest_selectors(values: np.ndarray) -> np.ndarray:
    """Return, for each start position, the selector that packs the most values without crossing a block boundary."""
    capacity = np.zeros((_block_count(len(values)), BLOCK_VALUES), np.uint8)
    capacity.reshape(-1)[: len(values)] = COUNTS[np.searchsorted(_MAX_VALUES, values)]
    selectors = np.full(capacity.shape, len(COUNTS) - 1, np.uint8)
    for prev_count, count in zip(COUNTS[:0:-1], COUNTS[-2::-1]):
        # Compute the sliding minimum over ``count`` values from two overlapping windows of the previous size.
        capacity = np.minimum(
            capacity[:, : prev_count - count], capacity[:, count - prev_count :]
        )
        selectors[:, : capacity.shape[1]] -= capacity >= int(count)
    return selectors.reshape(-1)[: len(values)]


def _word_starts(selectors: np.ndarray) -> np.ndarray:
    """Return the index of the first value in each word, scanning all blocks in lockstep."""
    is_start = np.zeros(len(selectors), bool)
    positions = np.arange(0, len(selectors), BLOCK_VALUES)
    while len(positions):
        is_start[positions] = True
        positions = positions + COUNTS[selectors[positions]]
        positions = positions[
            (positions % BLOCK_VALUES > 0) & (positions < len(selectors))
        ]
    return np.flatnonzero(is_start)


def encode(values: np.ndarray) -> PackedArray:
    """Encode unsigned integers of up to 64 bits, greedily packing as many as fit into each word."""
    values = np.asarray(values, np.uint64)
    escape_idx = np.flatnonzero(values >= _ESCAPE)
    clipped = np.minimum(values, _ESCAPE)
    best_selectors = _densest_selectors(clipped)
    starts = _word_starts(best_selectors)
    selectors = best_selectors[starts]

    words = selectors.astype(np.uint64) << _PAYLOAD_BITS
    for selector in np.flatnonzero(np.bincount(selectors)):
        word_idx = np.flatnonzero(selectors == selector)
        word_values = clipped[starts[word_idx] + np.arange(COUNTS[selector])[:, None]]
        words[word_idx] |= np.bitwise_or.reduce(word_values << _shifts(selector))

    block_bounds = np.arange(_block_count(len(values)) + 1) * BLOCK_VALUES
    offsets = np.column_stack(
        [
            np.searchsorted(starts, block_bounds),
            np.searchsorted(escape_idx, block_bounds),
        ]
    )
    return PackedArray(len(values), offsets, words, values[escape_idx])


def decode(packed: PackedArray, start: int = 0, stop: int | None = None) -> np.ndarray:
    """Decode the values in ``[start, stop)``, unpacking only the blocks that contain them."""
    stop = packed.length if stop is None else stop
    if not 0 <= start <= stop <= packed.length:
        raise IndexError(f"{start} to {stop} is not a range of {packed.length} values")
    first_block = start // BLOCK_VALUES
    (first_word, first_escape), (end_word, end_escape) = packed.offsets[
        [first_block, _block_count(stop)]
    ]
    words = packed.words[first_word:end_word]
    selectors = (words >> _PAYLOAD_BITS).astype(np.uint8)
    starts = lengths_to_offsets(COUNTS[selectors])

    values = np.empty(starts[-1], np.uint64)
    for selector in np.flatnonzero(np.bincount(selectors)):
        word_idx = np.flatnonzero(selectors == selector)
        value_idx = starts[word_idx] + np.arange(COUNTS[selector])[:, None]
        values[value_idx] = (words[word_idx] >> _shifts(selector)) & _MAX_VALUES[
            selector
        ]
    values[values == _ESCAPE] = packed.escapes[first_escape:end_escape]
    return values[
        start - first_block * BLOCK_VALUES : stop - first_block * BLOCK_VALUES
    ]
