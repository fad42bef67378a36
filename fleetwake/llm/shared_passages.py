"""Find documents that share a passage (a word n-gram of a given length) with another document.

Nearly every word starts a passage, so shuffling every passage hash would move several times the corpus size. Instead:

1. Identical passages have the same content-defined *anchor*, and adjacent passages usually do. Only the first passage
   of each run with the same anchor is shuffled. Most anchors occur once, so all of their passages can be pruned.
2. A document is a confirmed match if another document emits one of the same run-start passages. This covers duplicates
   and long quotations.
3. For the anchors remaining in unresolved documents, all passages in all documents are compared, so no match is missed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwake.llm.common.execution import Batches, map_batches, store
from fleetwake.llm.kernels.batches import (
    flatten_strings,
    run_bounds,
    rebatch_by_text_bytes,
)
from fleetwake.llm.kernels.windows import Passages, extract_word_passages
from fleetwake.operators.joins import join_aggregate
from fleetwake.sources.scratch import release

_MAX_BATCH_BYTES = 2**17


def _select_run_starts(rows: pa.RecordBatch, passages: Passages) -> np.ndarray:
    return run_bounds(passages.row, passages.anchor)[:-1]


def _select_by_anchors(rows: pa.RecordBatch, passages: Passages) -> np.ndarray:
    return np.flatnonzero(
        np.isin(passages.anchor, rows["anchors"].flatten().to_numpy())
    )


def _hash_passages(
    batches: Batches, length: int, choose: Callable
) -> Iterator[Sequence]:
    for rows in rebatch_by_text_bytes(batches, _MAX_BATCH_BYTES):
        passages = extract_word_passages(
            *flatten_strings(rows["text"]), length, max(1, length // 4)
        )
        indices = choose(rows, passages)
        indices = indices[np.argsort(passages.digest[indices], kind="stable")]
        indices = indices[
            run_bounds(passages.digest[indices], passages.row[indices])[:-1]
        ]
        yield rows["key"].take(passages.row[indices]), passages.anchor[
            indices
        ], passages.digest[indices]


def _extract_passages(texts: DataFrame, length: int, choose: Callable) -> DataFrame:
    """Return the ``key``, ``anchor`` and ``digest`` of the selected passages, deduplicated per row of ``texts``."""
    schema = (
        f"key {texts.schema['key'].dataType.simpleString()}, anchor long, digest long"
    )
    return store(
        map_batches(
            texts, partial(_hash_passages, length=length, choose=choose), schema
        ),
        "passages",
    )


def _keep_duplicate_rows(rows: DataFrame, *columns: str) -> DataFrame:
    """Return the rows whose combination of values in ``columns`` occurs more than once."""
    return join_aggregate(
        rows,
        rows.groupBy(*columns).count().filter(F.col("count") > 1).drop("count"),
        *columns,
    )


def find_keys_sharing_passages(texts: DataFrame, length: int) -> DataFrame:
    """Return the distinct keys of rows that share ``length`` consecutive words with another row.

    ``texts`` must have a ``key`` column and a binary ``text`` column. Words are split on any ASCII whitespace and
    compared verbatim, using a 64-bit hash of the passage.
    """
    run_starts = _extract_passages(texts, length, _select_run_starts)
    candidates = store(_keep_duplicate_rows(run_starts, "anchor"), "candidates")
    confirmed = store(
        _keep_duplicate_rows(candidates, "anchor", "digest").select("key").distinct(),
        "settled",
    )

    unresolved = (
        candidates.join(confirmed, "key", "left_anti").select("anchor").distinct()
    )
    anchor_lists = (
        join_aggregate(candidates, unresolved, "anchor")
        .groupBy("key")
        .agg(F.collect_set("anchor").alias("anchors"))
    )
    anchor_lists = store(anchor_lists, "undecided")
    # The anchor lists grow with the corpus, so they are not broadcast. A shuffle hash join avoids sorting the texts.
    rescanned = _extract_passages(
        texts.join(anchor_lists.hint("shuffle_hash"), "key"), length, _select_by_anchors
    )

    matched_keys = store(
        confirmed.union(
            _keep_duplicate_rows(rescanned, "anchor", "digest").select("key")
        ).distinct(),
        "sharing",
    )
    release(run_starts, candidates, confirmed, anchor_lists, rescanned)
    return matched_keys
