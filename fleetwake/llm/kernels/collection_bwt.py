"""Column-wise construction of the Burrows-Wheeler transform (BWT), LCP array and suffix array of a string collection.

Implements the algorithm of Bauer, Cox, Rosone and Sciortino (2012). The strings are right-aligned, and iteration
``j`` inserts the length-``j`` suffix of every string among the shorter suffixes, which are already sorted. The sorted
suffixes are stored in a file: each iteration scans it once and writes the next version sequentially.

Insert positions follow from the previous iteration (LF mapping). If suffix ``s`` is preceded by symbol ``c``, then
``cs`` sorts after all suffixes that start with a smaller symbol, plus one more for each ``c`` before ``s`` in the BWT.
Its longest common prefix (LCP) with its new neighbour is one more than the LCP of ``s`` and the suffix at the nearest
other ``c``.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from typing import BinaryIO, NamedTuple

import numpy as np
from pyarrow import fs

from fleetwake.llm.kernels.batches import lengths_to_offsets

# One record per sorted suffix: its preceding symbol, its LCP with the previous suffix, and its start offset.
RECORD_DTYPE = np.dtype([("bwt", "<i4"), ("lcp", "<i4"), ("start", "<i4")])

# Sentinels for the symbol preceding a whole string and for the start offset of an empty suffix.
TERMINATOR, NOWHERE = 0, -1

_RAW_RECORD_DTYPE = np.dtype((np.void, RECORD_DTYPE.itemsize))


class _Insertions(NamedTuple):
    """Records to insert, sorted by target row, each with its LCP with the next suffix."""

    rows: np.ndarray
    records: np.ndarray
    lcp_below: np.ndarray


class _MarkedRows(NamedTuple):
    """Marked BWT rows, their symbols, and the minimum LCP since the previous marked row."""

    rows: np.ndarray
    symbols: np.ndarray
    least_lcp: np.ndarray


def _merge_insertions(
    reader: BinaryIO,
    writer: BinaryIO,
    num_rows: int,
    insertions: _Insertions,
    symbol_mask: np.ndarray,
    chunk_rows: int,
) -> _MarkedRows:
    """Merge insertions into the record stream, writing ``num_rows`` rows and marking those matching ``symbol_mask``."""
    marked_chunks = []
    for start in range(0, num_rows, chunk_rows):
        chunk = np.empty(min(chunk_rows, num_rows - start), RECORD_DTYPE)
        in_chunk = slice(*np.searchsorted(insertions.rows, [start, start + len(chunk)]))
        is_existing = np.ones(len(chunk), bool)
        is_existing[insertions.rows[in_chunk] - start] = False
        num_existing = len(chunk) - (in_chunk.stop - in_chunk.start)
        chunk.view(_RAW_RECORD_DTYPE)[is_existing] = np.frombuffer(
            reader.read(num_existing * RECORD_DTYPE.itemsize),
            _RAW_RECORD_DTYPE,
            num_existing,
        )
        chunk.view(_RAW_RECORD_DTYPE)[insertions.rows[in_chunk] - start] = (
            insertions.records[in_chunk].view(_RAW_RECORD_DTYPE)
        )
        predecessors = slice(
            *np.searchsorted(insertions.rows, [start - 1, start + len(chunk) - 1])
        )
        chunk["lcp"][insertions.rows[predecessors] + 1 - start] = insertions.lcp_below[
            predecessors
        ]
        writer.write(chunk.view(np.uint8))

        is_marked = symbol_mask.take(chunk["bwt"])
        # Always mark the last row so that the minimum LCP carries over to the next chunk.
        is_marked[-1] = True
        rows = np.flatnonzero(is_marked)
        min_lcp = np.minimum.reduceat(
            chunk["lcp"], np.concatenate([[0], rows[:-1] + 1])
        )
        marked_chunks.append((rows + start, chunk["bwt"][rows], min_lcp))
    return _MarkedRows(*map(np.concatenate, zip(*marked_chunks)))


def _range_minima(
    values: np.ndarray, first: np.ndarray, last: np.ndarray
) -> np.ndarray:
    """Return the minimum of ``values`` over each inclusive range ``[first, last]``, using a sparse table."""
    level = np.frexp(last - first + 1)[1] - 1
    table = np.empty((level.max(initial=0) + 1, len(values)), values.dtype)
    table[0] = values
    for power, (prev_level, next_level) in enumerate(zip(table, table[1:])):
        np.minimum(
            prev_level[: -(2**power)],
            prev_level[2**power :],
            out=next_level[: -(2**power)],
        )
    return np.minimum(table[level, first], table[level, last + 1 - (1 << level)])


def _extend_suffixes(marked: _MarkedRows, rows: np.ndarray) -> tuple[np.ndarray, ...]:
    """Extend the suffix at each of ``rows`` by its preceding symbol. The rows must be marked and ascending.

    Return the sort order of the extended suffixes and, in that order, their ranks among suffixes with the same first
    symbol and their LCPs with the previous and next suffixes.
    """
    keys = np.sort(marked.symbols.astype(np.int64) << 32 | np.arange(len(marked.rows)))
    symbols = keys >> 32
    symbol_order = keys & 0xFFFFFFFF
    query_idx = np.full(len(keys), -1)
    query_idx[np.searchsorted(marked.rows, rows)] = np.arange(len(rows))
    positions = np.flatnonzero(query_idx[symbol_order] >= 0)

    needs_lcp = np.zeros(len(keys) + 1, bool)
    needs_lcp[positions] = needs_lcp[positions + 1] = True
    pairs = np.flatnonzero(needs_lcp[1:-1] & (symbols[1:] == symbols[:-1])) + 1
    lcp = np.zeros(len(keys) + 1, np.int32)
    lcp[pairs] = 1 + _range_minima(
        marked.least_lcp, symbol_order[pairs - 1] + 1, symbol_order[pairs]
    )
    ranks = positions - np.searchsorted(symbols, symbols[positions])
    return query_idx[symbol_order[positions]], ranks, lcp[positions], lcp[positions + 1]


class _ScratchFile:
    """A temporary file for repeated sequential rewrites. It starts empty and is deleted on close."""

    def __init__(self, filesystem: fs.FileSystem, folder: str) -> None:
        self._system, self._folder = filesystem, folder
        self._create().close()

    def _create(self) -> BinaryIO:
        # Use a new file: truncating an existing one makes some file systems flush to disk on every iteration.
        path = f"{self._folder}/{uuid.uuid4().hex}.bwt"
        stream, self._path = self._system.open_output_stream(path), path
        return stream

    def read(self) -> BinaryIO:
        return self._system.open_input_stream(self._path)

    @contextmanager
    def rewrite(self) -> Iterator[tuple[BinaryIO, BinaryIO]]:
        old_path = self._path
        with self.read() as reader, self._create() as writer:
            yield reader, writer
        self._system.delete_file(old_path)

    def close(self) -> None:
        self._system.delete_file(self._path)


def iter_sorted_suffixes(
    symbols: np.ndarray,
    lengths: np.ndarray,
    filesystem: fs.FileSystem,
    folder: str,
    chunk_rows: int = 2**16,
) -> Iterator[np.ndarray]:
    """Yield chunks of ``RECORD_DTYPE`` records for every suffix of every string, in sorted order.

    ``symbols`` holds the concatenated strings, encoded as small integers starting at 1. Each string has its own empty
    suffix, ties are broken by string order, and an LCP never extends past the end of a string. Scratch files are
    created in ``folder``.
    """
    if not len(lengths):
        return
    offsets = lengths_to_offsets(lengths)
    prev_symbols = np.concatenate([[TERMINATOR], symbols]).astype(np.int32)
    records = np.zeros(len(lengths), RECORD_DTYPE)
    records["bwt"], records["start"] = (
        np.where(lengths > 0, prev_symbols[offsets[1:]], TERMINATOR),
        NOWHERE,
    )
    prev_symbols[offsets[:-1]] = TERMINATOR
    insertions = _Insertions(
        np.arange(len(lengths)), records, np.zeros(len(lengths), np.int32)
    )
    starts = offsets[1:]

    bucket_sizes = np.zeros(symbols.max(initial=0) + 1, np.int32)
    bucket_sizes[TERMINATOR] = num_rows = len(lengths)
    with closing(_ScratchFile(filesystem, folder)) as suffix_file:
        while len(insertions.rows):
            active_idx = np.flatnonzero(insertions.records["bwt"] != TERMINATOR)
            column = insertions.records["bwt"][active_idx]
            symbol_mask = np.zeros(len(bucket_sizes), bool)
            symbol_mask[column] = True
            with suffix_file.rewrite() as (reader, writer):
                marked = _merge_insertions(
                    reader, writer, num_rows, insertions, symbol_mask, chunk_rows
                )

            order, ranks, lcp_above, lcp_below = _extend_suffixes(
                marked, insertions.rows[active_idx]
            )
            np.add.at(bucket_sizes, column, np.int32(1))
            starts = starts[active_idx[order]] - 1
            records = np.empty(len(starts), RECORD_DTYPE)
            records["bwt"], records["lcp"], records["start"] = (
                prev_symbols[starts],
                lcp_above,
                starts,
            )
            rows = np.cumsum(bucket_sizes, dtype=np.int32)[column[order] - 1] + ranks
            insertions, num_rows = _Insertions(
                rows, records, lcp_below
            ), num_rows + len(rows)

        with suffix_file.read() as result_reader:
            while chunk := result_reader.read(chunk_rows * RECORD_DTYPE.itemsize):
                yield np.frombuffer(chunk, RECORD_DTYPE)
