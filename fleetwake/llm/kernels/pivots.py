"""Nearest-pivot signatures for vectors, and an inverted index for counting the overlap between signatures."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_MAX_CHUNK_ELEMENTS = 2**20


def chunk_matrix_rows(num_rows: int, num_columns: int) -> Iterator[tuple[int, int]]:
    """Return ``(start, stop)`` row ranges that split a matrix of the given shape into chunks of bounded size."""
    chunk_rows = max(1, _MAX_CHUNK_ELEMENTS // max(1, num_columns))
    return (
        (start, min(start + chunk_rows, num_rows))
        for start in range(0, num_rows, chunk_rows)
    )


def normalize_vectors(vectors: pa.ListArray, dim: int) -> np.ndarray:
    """Return the vectors as L2-normalised float64 rows, zero-padded to ``dim``. Each must be finite and non-zero."""
    matrix = np.zeros((len(vectors), dim))
    matrix[np.arange(dim) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten().to_numpy()
    )
    # Scaling by a power of two is exact, and avoids overflow and underflow when squaring extreme values.
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def select_diverse_pivots(candidates: np.ndarray, max_cosine: float) -> np.ndarray:
    """Return, as float32, the unit vectors whose cosine similarity to every earlier one is at most ``max_cosine``."""
    candidates = candidates.astype(np.float32)
    is_redundant = np.zeros(len(candidates), bool)
    for start, stop in chunk_matrix_rows(len(candidates), len(candidates)):
        is_similar = candidates[start:stop] @ candidates[:stop].T > max_cosine
        is_redundant[start:stop] = np.tril(is_similar, start - 1).any(axis=1)
    return candidates[~is_redundant]


def nearest_pivots(vectors: np.ndarray, pivots: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of each unit vector's ``k`` nearest pivots (all, if there are fewer), nearest first."""
    distances = -(vectors.astype(np.float32) @ pivots.T)
    k = min(k, len(pivots))
    nearest = np.argpartition(distances, k - 1, axis=1)[:, :k]
    order = np.lexsort((nearest, np.take_along_axis(distances, nearest, axis=1)))
    return np.take_along_axis(nearest, order, axis=1).astype(np.int32)


class InvertedLists:
    """An inverted index from each pivot ID less than ``below`` to a bitmap of the ``signatures`` rows containing it."""

    def __init__(self, signatures: np.ndarray, below: int = 2**31 - 1) -> None:
        self._size = len(signatures)
        rows, columns = np.nonzero(signatures < below)
        pivots, list_ids = np.unique(signatures[rows, columns], return_inverse=True)
        # Pivots that are not in the index map to an extra, empty posting list.
        self._list_of = np.full(pivots.max(initial=0) + 2, len(pivots))
        self._list_of[pivots] = np.arange(len(pivots))
        self._bitmaps = np.zeros((len(pivots) + 1, -(-self._size // 8)), np.uint8)
        np.add.at(
            self._bitmaps, (list_ids, rows // 8), (128 >> rows % 8).astype(np.uint8)
        )

    def shared(self, queries: np.ndarray) -> np.ndarray:
        """Count the pivots that each query signature shares with each indexed row by summing their posting lists."""
        counts = np.zeros((len(queries), self._size), np.uint8)
        for list_ids in self._list_of.take(queries.T, mode="clip"):
            counts += np.unpackbits(self._bitmaps[list_ids], axis=1, count=self._size)
        return counts
