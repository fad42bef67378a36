"""Read and write token ids as compact binary files, in document order.

A token store is a directory with token files under ``data/`` and a Parquet ``manifest`` that lists them in order. Each
file is ``MAGIC`` followed by frames. A frame holds whole documents as three Simple-8b streams: the delta-encoded
non-null document ids (starting from 0, modulo 2 ** 64), each document's token count, and the token ids. Documents with
a null id come first, and their count is the length of the second stream minus the length of the first.

Each task attempt writes uniquely named files, and only the attempt that Spark commits is recorded in the manifest.
A lost executor can therefore leave an orphaned file behind, but cannot corrupt the store.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import lru_cache, partial
from itertools import batched, chain, pairwise
from pathlib import Path
from typing import BinaryIO, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fleetwake.llm.common.columns import text_bytes, valid_text
from fleetwake.llm.common.execution import Batches, map_batches, resolve_filesystem
from fleetwake.llm.kernels import simple8b
from fleetwake.llm.kernels.batches import (
    flatten_strings,
    lengths_to_offsets,
    rebatch_by_text_bytes,
)
from fleetwake.llm.kernels.words import WordCache, split_words
from fleetwake.session import get_shuffle_partition_count
from fleetwake.sources import files

MAGIC = b"S8BTOK01"

_SORT_COLUMNS = ("doc_id", "checksum")
_WRITE_RESULT_SCHEMA = (
    "part int, sequence int, file string, frames int, n_docs long, n_tokens long"
)
_MANIFEST_SCHEMA = (
    "position long, file string, frames int, n_docs long, n_tokens long, start long"
)
_FRAME_TEXT_BYTES = 2 * 1024**2
_WORDS_PER_CALL = 128
_TOKEN_ID_DTYPE = np.dtype("<u4")


class _Frame(NamedTuple):
    doc_ids: pa.Array
    lengths: np.ndarray
    ids: np.ndarray

    def write(self, stream: BinaryIO) -> None:
        deltas = np.diff(self.doc_ids.drop_null().to_numpy(), prepend=0).view(np.uint64)
        for values in (deltas, self.lengths, self.ids):
            simple8b.encode(values).write(stream)

    @classmethod
    def read(cls, stream: BinaryIO) -> _Frame:
        deltas, lengths, ids = (
            simple8b.decode(simple8b.PackedArray.read(stream)) for _ in range(3)
        )
        non_null_ids = pa.array(np.cumsum(deltas).view(np.int64))
        doc_ids = pa.concat_arrays(
            [pa.nulls(len(lengths) - len(non_null_ids), pa.int64()), non_null_ids]
        )
        return cls(doc_ids, lengths.astype(np.int64), ids.astype(_TOKEN_ID_DTYPE))


def _encode_texts(tokenizer: Tokenizer, texts: Sequence[str]) -> Iterator[bytes]:
    """Yield the token ids of each text, encoded independently. Calls are batched, then split on ``word_ids``."""
    for chunk in batched(texts, _WORDS_PER_CALL):
        encoding = tokenizer.encode(
            chunk, is_pretokenized=True, add_special_tokens=False
        )
        ids = np.array(encoding.ids, _TOKEN_ID_DTYPE).tobytes()
        bounds = (
            np.searchsorted(encoding.word_ids, np.arange(len(chunk) + 1))
            * _TOKEN_ID_DTYPE.itemsize
        )
        yield from (ids[start:stop] for start, stop in pairwise(bounds.tolist()))


@lru_cache(maxsize=1)
def _load_encoder(
    definition: str,
) -> tuple[Callable[[Sequence[str]], Iterator[bytes]], WordCache[bytes]]:
    """Load an encoder and its word cache, shared by all tasks on the same Python worker."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    encode = partial(_encode_texts, tokenizer)
    return encode, WordCache(encode)


def _tokenize(
    batches: Batches, definition: str, end_id: int, by_word: bool
) -> Iterator[_Frame]:
    encode, cache = _load_encoder(definition)
    for batch in rebatch_by_text_bytes(batches, _FRAME_TEXT_BYTES):
        if by_word:
            words = split_words(batch["text"])
            data, offsets = flatten_strings(
                pa.array(cache.lookup(words.distinct), pa.large_binary()).take(
                    words.indices
                )
            )
            offsets = offsets[words.bounds]
        else:
            data, offsets = flatten_strings(
                pa.array(encode(batch["text"].to_pylist()), pa.large_binary())
            )
        bounds = offsets // _TOKEN_ID_DTYPE.itemsize
        yield _Frame(
            batch["doc_id"],
            np.diff(bounds) + 1,
            np.insert(data.view(_TOKEN_ID_DTYPE), bounds[1:], end_id),
        )


def _write_files(
    frames: Iterable[_Frame], folder: str, file_bytes: int
) -> Iterator[Sequence]:
    filesystem, path = resolve_filesystem(folder)
    frames = iter(frames)
    for file_index, first_frame in enumerate(frames):
        partition_id = TaskContext.get().partitionId()
        file_name = f"{partition_id:06d}-{file_index:04d}-{uuid.uuid4().hex}.s8b"
        totals = np.zeros(3, np.int64)
        with filesystem.open_output_stream(f"{path}/{file_name}") as stream:
            stream.write(MAGIC)
            for frame in chain([first_frame], frames):
                frame.write(stream)
                totals += (1, len(frame.lengths), len(frame.ids))
                if stream.tell() >= file_bytes:
                    break
        yield [
            [value] for value in (partition_id, file_index, file_name, *totals.tolist())
        ]


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    by_word: bool = False,
    file_bytes: int = 256 * 1024**2,
) -> None:
    """Tokenize each text in full, append ``end_id``, and write a new token store sorted by ascending ``doc_id``.

    ``tokenizer_path`` points to a ``tokenizers`` JSON file; the tokenizer adds no special tokens here. Set ``by_word``
    if it always splits before whitespace and between a letter and punctuation, and adds no prefix. Each distinct word
    is then encoded only once, which is several times faster. Files roll over at about ``file_bytes``.

    A null or empty text is encoded as just ``end_id``. Null ids sort first, rows with the same id are ordered by the
    CRC-32 of their text, and duplicate rows are kept. Other columns are ignored. Empty input produces an empty store.
    Raises ``FileExistsError`` if ``path`` already holds a completed store.
    """
    spark = docs.sparkSession
    if not 0 <= end_id < 2**32:
        raise ValueError("The end id must be an unsigned 32-bit integer")
    if files.exists(spark, f"{path}/manifest"):
        raise FileExistsError(f"{path} holds a token store already")
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    folder = files.qualify_path(spark, f"{path}/data")
    files.make_folder(spark, folder)

    def write_partition(batches: Batches) -> Iterator[Sequence]:
        return _write_files(
            _tokenize(batches, definition, end_id, by_word), folder, file_bytes
        )

    # Range partitioning collects sampled keys on the driver, so break ties on a checksum rather than the full text.
    texts = docs.select(
        F.col("doc_id").cast("long"), "text", F.crc32(text_bytes()).alias("checksum")
    )
    sorted_docs = texts.repartitionByRange(
        get_shuffle_partition_count(spark), *_SORT_COLUMNS
    ).sortWithinPartitions(*_SORT_COLUMNS)
    file_stats = map_batches(
        sorted_docs.select("doc_id", valid_text()),
        write_partition,
        _WRITE_RESULT_SCHEMA,
    )

    file_window = Window.orderBy("part", "sequence")
    position = F.row_number().over(file_window).cast("long") - 1
    start = F.sum("n_tokens").over(file_window) - F.col("n_tokens")
    manifest = file_stats.select(
        position.alias("position"),
        "file",
        "frames",
        "n_docs",
        "n_tokens",
        start.alias("start"),
    )
    manifest.write.parquet(f"{path}/manifest")


def _read_files(batches: Batches, folder: str) -> Iterator[Sequence]:
    filesystem, path = resolve_filesystem(folder)
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        with filesystem.open_input_stream(f"{path}/{entry['file']}") as stream:
            if stream.read(len(MAGIC)) != MAGIC:
                raise ValueError(f"{entry['file']} is not a token file")
            start = entry["start"]
            for _ in range(entry["frames"]):
                frame = _Frame.read(stream)
                bounds = lengths_to_offsets(frame.lengths)
                buffers = [
                    None,
                    pa.py_buffer(bounds * _TOKEN_ID_DTYPE.itemsize),
                    pa.py_buffer(frame.ids),
                ]
                ids = pa.Array.from_buffers(
                    pa.large_binary(), len(frame.lengths), buffers
                )
                yield frame.doc_ids, start + bounds[:-1], frame.lengths, ids
                start += len(frame.ids)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Decode a token store into one row per document.

    The columns are ``doc_id``, ``start`` (the document's global token offset), ``n_tokens`` (including the end id) and
    ``ids``, the token ids as little-endian unsigned 32-bit integers.
    """
    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{path}/manifest")
    read_partition = partial(
        _read_files, folder=files.qualify_path(spark, f"{path}/data")
    )
    partitioned_manifest = manifest.repartitionByRange(
        get_shuffle_partition_count(spark), "position"
    )
    return map_batches(
        partitioned_manifest,
        read_partition,
        "doc_id long, start long, n_tokens long, ids binary",
    )
