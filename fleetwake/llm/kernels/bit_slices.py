"""Find pairs of 64-bit fingerprints within a Hamming radius using bit-sliced comparison.

Fingerprints are transposed into bit planes: word ``b`` of plane ``p`` holds bit ``p`` of the 64 fingerprints in block
``b``, one per *lane*. A single XOR compares one query bit against a whole block, and the 64 distances accumulate in
bit-sliced counters with one word per counter bit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from fleetwake.llm.kernels.batches import (
    chunk_ranges,
    lengths_to_offsets,
    ragged_indices,
)

BITS = LANES = 64

_ALL_LANES = np.uint64(2**LANES - 1)
_LANES_BELOW = np.array([2**lane - 1 for lane in range(LANES + 1)], np.uint64)
_PLANES_PER_CHECK = 8
_COMPARISONS_PER_BATCH = 2**14


def unpack_bits(words: np.ndarray) -> np.ndarray:
    """Unpack each word into a row of 64 bits, least significant first."""
    return np.unpackbits(
        words.astype("<u8", copy=False).view(np.uint8), bitorder="little"
    ).reshape(-1, BITS)


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose fingerprints into 64 bit planes with one word per block. Unused lanes are zero-padded."""
    padded = np.pad(fingerprints, (0, -len(fingerprints) % LANES))
    return np.packbits(
        np.ascontiguousarray(unpack_bits(padded).T), axis=1, bitorder="little"
    ).view("<u8")


def _find_lanes_within_radius(
    planes: np.ndarray,
    queries: np.ndarray,
    blocks: np.ndarray,
    masks: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each query with the masked lanes of its block. Return matching query indices and their lane masks."""
    # Bias the counters to overflow when the distance exceeds the radius, which permanently masks out the lane.
    counter_bits = max(1, radius.bit_length())
    bias = 2**counter_bits - 1 - radius
    counters = np.zeros((counter_bits, len(queries)), np.uint64)
    counters[[bit for bit in range(counter_bits) if bias >> bit & 1]] = _ALL_LANES
    query_idx = np.arange(len(queries))

    for plane in range(0, BITS, 2):
        diff_a, diff_b = (
            planes[p][blocks] ^ ((queries >> p) & 1) * _ALL_LANES
            for p in (plane, plane + 1)
        )
        # A carry-save adder adds two planes to the lowest counter bit, so only its carry propagates to higher bits.
        partial_sum = diff_a ^ diff_b
        carry = (diff_a & diff_b) | (partial_sum & counters[0])
        counters[0] ^= partial_sum
        for bit in counters[1:]:
            bit ^= carry
            carry &= ~bit
        masks = masks & ~carry

        if (plane + 2) % _PLANES_PER_CHECK == 0:
            active_idx = np.flatnonzero(masks)
            query_idx, queries, blocks, masks = (
                array[active_idx] for array in (query_idx, queries, blocks, masks)
            )
            counters = counters[:, active_idx]
            if not len(query_idx):
                break
    return query_idx, masks


def find_hamming_pairs(
    fingerprints: np.ndarray, first: np.ndarray, end: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded chunks of pairs ``(i, j)`` with ``first[i] <= j < end[i]`` within Hamming distance ``radius``."""
    planes = to_bit_planes(fingerprints)
    block_counts = np.where(first < end, (end - 1) // LANES - first // LANES + 1, 0)
    for start, stop in chunk_ranges(
        lengths_to_offsets(block_counts), _COMPARISONS_PER_BATCH
    ):
        rows, block_offsets = ragged_indices(block_counts[start:stop])
        rows += start
        blocks = first[rows] // LANES + block_offsets
        low_mask, high_mask = (
            _LANES_BELOW[np.clip(bound[rows] - blocks * LANES, 0, LANES)]
            for bound in (first, end)
        )
        query_idx, masks = _find_lanes_within_radius(
            planes, fingerprints[rows], blocks, high_mask & ~low_mask, radius
        )
        match_idx, lane = np.nonzero(unpack_bits(masks))
        yield rows[query_idx][match_idx], blocks[query_idx][match_idx] * LANES + lane
