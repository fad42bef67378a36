"""Remove long repeated substrings from a corpus using suffix arrays (Lee et al., 2022).

A suffix array of the whole corpus does not fit on one machine, so the corpus is partitioned into collections that
share no *window* (a substring of the minimum length):

1. Each text is split into overlapping *segments*, runs of windows with the same content-defined anchor. Identical
   windows have identical anchors, so a window can only repeat among the segments of its anchor. Most anchors occur
   once and are pruned before any text is shuffled.
2. Segments are deduplicated and counted, so duplicates cannot make an anchor a hot key. Every window of a duplicated
   segment is a repeat, so an anchor whose segments are all duplicated needs no further search.
3. The distinct segments of the remaining anchors are shuffled by anchor. Tasks build each collection's Burrows-Wheeler
   transform and longest common prefixes column by column, in files, and use them to find the repeated windows.
4. An anchor with too many distinct segments for one task is split by repeating these steps with longer anchors. An
   anchor as long as the window has one distinct segment, so the recursion terminates without missing any repeats.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from fleetwake.llm.common.columns import bind_once, document_key, text_bytes
from fleetwake.llm.common.execution import (
    Batches,
    map_batches,
    resolve_filesystem,
    store,
)
from fleetwake.llm.kernels.batches import (
    chunk_ranges,
    flatten_strings,
    run_bounds,
    rebatch_by_text_bytes,
    rebatch_by_group,
)
from fleetwake.llm.kernels.windows import (
    MAX_WINDOW,
    PIECE_WINDOWS,
    segment_windows,
    find_repeated_windows,
)
from fleetwake.llm.shared_passages import find_keys_sharing_passages
from fleetwake.operators.joins import join_aggregate, repartition_by_keys
from fleetwake.sources import files
from fleetwake.sources.scratch import create_scratch_folder

_SPANS_SCHEMA = "array<struct<start: int, end: int>>"


def _segment_batches(
    batches: Batches, window: int, anchor_bytes: int
) -> Iterator[Sequence]:
    for batch in batches:
        chunks, digests, row_offset = [], [], 0
        for rows in rebatch_by_text_bytes([batch], PIECE_WINDOWS):
            data, offsets = flatten_strings(rows["text"])
            for segments in segment_windows(data, offsets, window, anchor_bytes):
                row = np.searchsorted(offsets, segments.start, "right") - 1
                base, end = offsets[row], segments.start + segments.windows + window - 1
                digests += [
                    xxh3_128_digest(data[a:b])
                    for a, b in zip(segments.start.tolist(), end.tolist())
                ]
                chunks.append(
                    (
                        row_offset + row,
                        segments.start - base,
                        end - base,
                        segments.anchor,
                        segments.periodic,
                    )
                )
            row_offset += len(rows)
        if chunks:
            row, start, end, anchor, periodic = map(np.concatenate, zip(*chunks))
            yield batch["key"].take(row), start, end, anchor.view(
                np.int64
            ), periodic, digests


def _find_candidate_segments(
    texts: DataFrame, window: int, anchor_bytes: int
) -> DataFrame:
    """Return the segments whose anchor occurs more than once, with a ``digest`` in place of their content."""
    key_type = texts.schema["key"].dataType.simpleString()
    schema = f"key {key_type}, start int, end int, anchor long, periodic boolean, digest binary"
    segments = store(
        map_batches(
            texts,
            partial(_segment_batches, window=window, anchor_bytes=anchor_bytes),
            schema,
        ),
        "segments",
    )
    anchors = segments.groupBy("anchor").agg(
        ((F.count("*") > 1) | F.bool_or("periodic")).alias("recurs")
    )
    return store(
        join_aggregate(segments, anchors.filter("recurs").select("anchor"), "anchor"),
        "candidates",
    )


def _with_segment_text(segments: DataFrame, texts: DataFrame) -> DataFrame:
    """Extract each segment's text, with its digest as ``key``. Segments are grouped so each document is joined once."""

    def slice_text(text: Column) -> Column:
        def extract_segment(span: Column) -> Column:
            content = F.substring(text, span["start"] + 1, span["end"] - span["start"])
            return F.struct(
                span["anchor"],
                span["size"],
                span["digest"].alias("key"),
                content.alias("text"),
            )

        return F.transform("cuts", extract_segment)

    spans = F.collect_list(F.struct("anchor", "size", "digest", "start", "end")).alias(
        "cuts"
    )
    return texts.join(segments.groupBy("key").agg(spans), "key").select(
        F.inline(bind_once(F.col("text"), slice_text))
    )


def _search_anchor_groups(
    batches: Batches, window: int, collection_bytes: int, folder: str
) -> Iterator[Sequence]:
    filesystem, path = resolve_filesystem(folder)
    for batch in rebatch_by_group(batches, ["anchor"]):
        group_bounds = run_bounds(batch["anchor"].to_numpy())
        for first, end in chunk_ranges(
            flatten_strings(batch["text"])[1][group_bounds], collection_bytes
        ):
            collection = batch.slice(
                group_bounds[first], group_bounds[end] - group_bounds[first]
            )
            data, offsets = flatten_strings(collection["text"])
            starts = np.flatnonzero(
                find_repeated_windows(data, offsets, window, filesystem, path)
            )
            rows = np.searchsorted(offsets, starts, "right") - 1
            runs = run_bounds(rows, starts - np.arange(len(starts)))
            starts -= offsets[rows]
            yield collection["key"].take(rows[runs[:-1]]), starts[runs[:-1]], starts[
                runs[1:] - 1
            ] + window


def _find_repeated_spans(
    texts: DataFrame, window: int, anchor_bytes: int, max_group: int, search: Callable
) -> DataFrame:
    """Return ``start`` and ``end`` byte offsets of each run of repeated windows, given ``key`` and binary ``text``."""
    segments = _find_candidate_segments(texts, window, anchor_bytes)
    distinct = segments.groupBy("anchor", "digest").agg(
        F.count("*").alias("copies"),
        F.min(F.struct("key", "start", "end")).alias("example"),
    )
    distinct = store(
        distinct.select("anchor", "digest", "copies", "example.*"), "distinct-segments"
    )
    duplicates = segments.join(
        distinct.filter(F.col("copies") > 1).select("digest"), "digest", "left_semi"
    )

    anchor_stats = distinct.groupBy("anchor").agg(
        F.count("*").alias("size"), F.min("copies").alias("fewest")
    )
    unresolved = join_aggregate(
        distinct, anchor_stats.filter(F.col("fewest") == 1), "anchor"
    )
    segment_texts = store(_with_segment_text(unresolved, texts), "collections")

    is_oversized = (F.col("size") > max_group) & F.lit(anchor_bytes < window)
    collections = repartition_by_keys(
        segment_texts.filter(~is_oversized).drop("size"), "anchor"
    ).sortWithinPartitions("anchor")
    matches = map_batches(collections, search, "key binary, start int, end int")
    oversized = segment_texts.filter(is_oversized).select("key", "text")
    if not oversized.isEmpty():
        matches = matches.union(
            _find_repeated_spans(
                oversized,
                window,
                window - (window - anchor_bytes) // 4,
                max_group,
                search,
            )
        )

    relative_spans = matches.toDF("digest", "first", "last").join(
        distinct.filter(F.col("copies") == 1), "digest"
    )
    absolute_spans = relative_spans.select(
        "key", F.col("start") + F.col("first"), F.col("start") + F.col("last")
    )
    return duplicates.select("key", "start", "end").union(absolute_spans)


def _merge_spans(spans: Column) -> Column:
    """Merge adjacent or overlapping spans. The input must be sorted, with both starts and ends ascending."""
    opening = F.filter(
        spans,
        lambda span, i: F.coalesce(
            span["start"] > F.get(spans, i - 1)["end"], F.lit(True)
        ),
    )
    closing = F.filter(
        spans,
        lambda span, i: F.coalesce(
            span["end"] < F.get(spans, i + 1)["start"], F.lit(True)
        ),
    )
    return F.zip_with(
        opening, closing, lambda first, last: F.struct(first["start"], last["end"])
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    """Return the bytes outside all spans. Concatenating as strings copies each byte once and skips encoding checks."""
    starts = F.array_prepend(spans["end"], 0)
    ends = F.array_append(spans["start"], F.length(text))
    fragments = F.zip_with(
        starts,
        ends,
        lambda start, end: F.substring(text, start + 1, end - start).cast("string"),
    )
    return F.array_join(fragments, "").cast("binary")


def remove_repeated_substrings(
    docs: DataFrame,
    min_bytes: int = 400,
    max_group: int = 1_024,
    collection_bytes: int = 2**18,
    work_dir: str | None = None,
    passage_words: int | None = None,
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` bytes that occurs more than once in the corpus.

    All occurrences are removed, including overlapping ones within a document. Matches never cross document boundaries
    and are evaluated on the original input. Each input row produces ``doc_id``, ``n_bytes``, ``spans`` (the maximal
    removed ranges as UTF-8 byte offsets ``[start, end)``) and ``kept``, the remaining text. ``kept`` is binary because
    a span can end inside a multi-byte character.

    If ``passage_words`` is set, a ``shares_passage`` column indicates whether the row shares that many consecutive
    words with another row, ignoring whitespace differences. Such a passage may have too few bytes to be removed.

    The other parameters do not affect the result. Anchors with over ``max_group`` distinct segments are split, and
    small groups are packed into collections of about ``collection_bytes``. Each collection writes a few dozen temporary
    files to ``work_dir``, which must exist, or to shared scratch space by default. Use larger collections where file
    creation is slow, but note that a task needs about 100 times the collection size in memory.

    Null text is treated as empty, and texts shorter than ``min_bytes`` are unchanged. Ids may be null or duplicated,
    and duplicate rows count as repeats of each other. Other columns are ignored. Empty input returns an empty
    DataFrame.
    """
    if not 1 <= min_bytes <= MAX_WINDOW or max_group < 1:
        raise ValueError(
            f"The minimum length must be from 1 to {MAX_WINDOW} bytes, and a group needs a segment"
        )
    if passage_words is not None and passage_words < 1:
        raise ValueError("A passage needs a word")
    spark = docs.sparkSession
    folder = files.qualify_path(
        spark, work_dir or create_scratch_folder(spark, "transforms")
    )
    texts = docs.select(document_key().alias("key"), text_bytes())
    search = partial(
        _search_anchor_groups,
        window=min_bytes,
        collection_bytes=collection_bytes,
        folder=folder,
    )
    repeats = _find_repeated_spans(
        texts, min_bytes, max(1, min(128, min_bytes // 3)), max_group, search
    )

    runs = repeats.groupBy("key").agg(
        F.sort_array(F.collect_set(F.struct("start", "end"))).alias("runs")
    )
    merged_spans = runs.select("key", _merge_spans(F.col("runs")).alias("spans"))
    text, spans = F.col("text"), F.col("spans")
    rows = texts.join(merged_spans, "key", "left")
    flag_cols = []
    if passage_words:
        matched_keys = find_keys_sharing_passages(texts, passage_words).withColumn(
            "shared", F.lit(True)
        )
        rows = rows.join(matched_keys, "key", "left")
        flag_cols = [F.col("shared").isNotNull().alias("shares_passage")]
    return rows.select(
        "key.doc_id",
        F.length(text).cast("long").alias("n_bytes"),
        F.coalesce(spans, F.array().cast(_SPANS_SCHEMA)).alias("spans"),
        F.when(spans.isNull(), text)
        .otherwise(bind_once(text, lambda value: _remove_spans(value, spans)))
        .alias("kept"),
        *flag_cols,
    )
