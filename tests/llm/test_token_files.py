"""Tests for Simple-8b against a reference encoder, and round-trip tests for token stores."""

from __future__ import annotations

import io
import random
import zlib
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from fleetwake.llm.dataset import resolve_tokenizer_path
from fleetwake.llm.kernels import simple8b
from fleetwake.llm.token_files import read_token_files, write_token_files
from tests.llm.made_up import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_prose,
    with_conflicting_columns,
)

BIT_BOUNDARY_VALUES = st.integers(0, 64).flatmap(
    lambda bits: st.sampled_from([2**bits - 1, 2**bits // 2])
)
RUNS = st.lists(
    st.tuples(BIT_BOUNDARY_VALUES, st.sampled_from([1, 2, 7, 61, 250, 960])),
    max_size=12,
)


def reference_simple8b_words(values: list[int]) -> Iterator[int]:
    layouts = list(enumerate(zip(simple8b.COUNTS.tolist(), simple8b.WIDTHS.tolist())))
    for start in range(0, len(values), simple8b.BLOCK_VALUES):
        pending = [
            min(value, 2**60 - 1)
            for value in values[start : start + simple8b.BLOCK_VALUES]
        ]
        while pending:
            candidates = (
                (s, n, bits)
                for s, (n, bits) in layouts
                if n <= len(pending) and max(pending[:n]) < 2**bits
            )
            selector, count, bits = next(candidates)
            yield selector << 60 | sum(
                value << bits * slot for slot, value in enumerate(pending[:count])
            )
            pending = pending[count:]


@settings(max_examples=60, deadline=None, derandomize=True)
@given(RUNS, st.data())
def test_simple8b_packs_greedily_and_decodes_any_range(runs, data):
    values = [value for value, length in runs for _ in range(length)]
    stream = io.BytesIO()
    simple8b.encode(np.array(values, np.uint64)).write(stream)
    packed = simple8b.PackedArray.read(io.BytesIO(stream.getvalue()))
    start, stop = sorted(data.draw(st.integers(0, len(values))) for _ in range(2))

    assert packed.words.tolist() == list(reference_simple8b_words(values))
    assert simple8b.decode(packed).tolist() == values
    assert simple8b.decode(packed, start, stop).tolist() == values[start:stop]
    with pytest.raises(ValueError):
        simple8b.PackedArray.read(io.BytesIO(stream.getvalue()[:-1]))


@pytest.mark.parametrize(
    ("name", "by_word"),
    [
        ("word_bpe_49k.json", True),
        ("byte_bpe_50k.json", True),
        ("word_bpe_49k.json", False),
    ],
)
def test_token_store_round_trips_reference_ids_in_document_order(
    spark, tmp_path, name, by_word
):
    rng = random.Random(1)
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    rows = EDGE_CASE_ROWS + [
        (doc_id, generate_prose(rng, 2)) for doc_id in rng.sample(range(10, 10**6), 400)
    ]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows))
    write_token_files(
        docs_df,
        str(tmp_path),
        resolve_tokenizer_path(name),
        end_id=1,
        by_word=by_word,
        file_bytes=1_000,
    )

    rows.sort(
        key=lambda row: (
            row[0] is not None,
            row[0] or 0,
            zlib.crc32((row[1] or "").encode()),
        )
    )
    expected, start = [], 0
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected.append(
            (doc_id, start, len(token_ids), np.array(token_ids, "<u4").tobytes())
        )
        start += len(token_ids)

    # Simulate a truncated orphan file left by a task attempt on a lost executor.
    Path(tmp_path, "data", "000000-0000-abandoned.s8b").write_bytes(b"cut short")
    assert (
        sorted(
            read_token_files(spark, str(tmp_path)).collect(), key=lambda row: row.start
        )
        == expected
    )
    assert len(list(Path(tmp_path, "data").iterdir())) > 4


def test_empty_input_writes_empty_store_that_rejects_overwrite(
    spark, no_docs, tmp_path
):
    path = str(tmp_path / "with space")
    tokenizer_path = resolve_tokenizer_path("word_bpe_49k.json")
    write_token_files(no_docs, path, tokenizer_path, end_id=1)
    assert read_token_files(spark, path).isEmpty()
    with pytest.raises(FileExistsError):
        write_token_files(no_docs, path, tokenizer_path, end_id=1)
