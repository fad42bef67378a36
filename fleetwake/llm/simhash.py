"""Near-duplicate document detection with SimHash fingerprints (Charikar, 2002).

Fingerprints are deduplicated before the search. The 64 bits are then split into ``max_distance + key_blocks`` blocks.
Two fingerprints within the Hamming distance must match in at least ``key_blocks`` blocks, so each combination of that
many blocks is a bucket key (Manku, Jain and Das Sarma, 2007). Within a bucket, fingerprints are compared in bit-sliced
form. The search is exact, and each task emits only a spanning forest of the edges it finds.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import combinations, pairwise, repeat

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from fleetwake.llm.common.columns import document_key, text_bytes
from fleetwake.llm.common.execution import Batches, map_batches, store
from fleetwake.llm.common.tiles import partition_into_tiles, iter_tile_batches
from fleetwake.llm.kernels import forest
from fleetwake.llm.kernels.batches import chunk_text, rebatch_by_text_bytes
from fleetwake.llm.kernels.bit_slices import BITS, unpack_bits, find_hamming_pairs
from fleetwake.operators.components import connected_components
from fleetwake.operators.joins import join_lookup, join_aggregate

HASH_SEED = 42

_CHUNK_BYTES = 256 * 1024


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """Compute the SimHash of UTF-8 text. A bit is set if it is set in over half of the shingles' XXH64 hashes.

    ASCII letters are lowercased, words are split on ASCII whitespace, and a shingle is ``shingle_words`` words joined
    by spaces. Every occurrence of a shingle counts. A shorter text is a single shingle, and one with no words gives 0.
    """
    bit_counts, n_shingles, words = np.zeros(BITS, np.int64), 0, []
    for chunk in chunk_text(text, _CHUNK_BYTES):
        words = words[max(0, len(words) - shingle_words + 1) :] + chunk.lower().split()
        shingles = map(
            b" ".join, zip(*(words[shift:] for shift in range(shingle_words)))
        )
        hashes = np.fromiter(
            map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
        )
        bit_counts += unpack_bits(hashes).sum(axis=0, dtype=np.int32)
        n_shingles += len(hashes)
    if words and not n_shingles:
        return xxh64_intdigest(b" ".join(words), HASH_SEED)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles, bitorder="little").tobytes(), "little"
    )


def _fingerprint_batches(batches: Batches, shingle_words: int) -> Iterator[Sequence]:
    for batch in rebatch_by_text_bytes(batches, _CHUNK_BYTES):
        fingerprints = [
            fingerprint(text, shingle_words) for text in batch["text"].to_pylist()
        ]
        yield batch["key"], np.array(fingerprints, np.uint64).view(np.int64)


def _key_masks(max_distance: int, key_blocks: int) -> list[int]:
    """Return signed bit masks such that any two fingerprints within ``max_distance`` match under at least one."""
    n_blocks = max_distance + key_blocks
    blocks = [
        2**high - 2**low
        for low, high in pairwise(
            BITS * block // n_blocks for block in range(n_blocks + 1)
        )
    ]
    return (
        np.array(
            [sum(subset) for subset in combinations(blocks, key_blocks)], np.uint64
        )
        .view(np.int64)
        .tolist()
    )


def _link_tiles(batches: Batches, max_distance: int) -> Iterator[Sequence]:
    for tiles in iter_tile_batches(batches):
        nodes = tiles.rows["node"].to_numpy()
        root = np.arange(len(nodes))
        for left, right in find_hamming_pairs(
            nodes.view(np.uint64), tiles.first_partner, tiles.end_partner, max_distance
        ):
            forest.union_components(root, left, right)
        non_roots = np.flatnonzero(root != np.arange(len(nodes)))
        yield nodes[non_roots], nodes[root[non_roots]]


def group_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = 3,
    key_blocks: int = 2,
    block_rows: int = 8_192,
) -> DataFrame:
    """Add ``component``, the smallest key in the connected component, to rows of ``key`` and long ``fingerprint``.

    Two fingerprints are connected if their Hamming distance is at most ``max_distance``. The other two parameters only
    affect performance: increasing ``key_blocks`` produces more, smaller buckets, and buckets larger than
    ``block_rows`` are split across tasks.
    """
    if max_distance < 0 or key_blocks < 1 or max_distance + key_blocks > BITS:
        raise ValueError(
            f"The distance and the key blocks must be at least 0 and 1, and add up to at most {BITS}"
        )
    distinct = fingerprints.groupBy(F.col("fingerprint").alias("node")).agg(
        F.min("key").alias("first")
    )
    nodes = store(distinct, "distinct-fingerprints")
    keys = (
        F.xxhash64(F.lit(mask), F.col("node").bitwiseAND(mask))
        for mask in _key_masks(max_distance, key_blocks)
    )
    tiles = partition_into_tiles(
        nodes.select("node", F.explode(F.array(*keys)).alias("bucket")),
        "node",
        block_rows,
    )
    edges = map_batches(
        tiles, partial(_link_tiles, max_distance=max_distance), "a long, b long"
    )
    components = connected_components(nodes, edges, named_by="first")
    return join_aggregate(
        fingerprints,
        components.select(F.col("node").alias("fingerprint"), "component"),
        "fingerprint",
    )


def _group_documents(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word")
    texts = docs.select(document_key().alias("key"), text_bytes())
    schema = f"key {texts.schema['key'].dataType.simpleString()}, fingerprint long"
    fingerprints = map_batches(
        texts, partial(_fingerprint_batches, shingle_words=shingle_words), schema
    )
    return group_fingerprints(store(fingerprints, "fingerprints"), max_distance)


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return ``doc_id``, the full text's long ``fingerprint``, and ``component_id``, the smallest id in its component.

    Returns one row per input row, including duplicates. Null, empty and blank texts have fingerprint 0 and are matched
    like any other text. Rows with null ids still connect other rows, and a component with only null ids has a null
    ``component_id``. Other columns are ignored. Empty input returns an empty DataFrame.
    """
    groups = _group_documents(docs, shingle_words, max_distance)
    return groups.select(
        "key.doc_id", "fingerprint", F.col("component.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row, with all of its columns, from each group found by ``find_near_duplicate_groups``.

    The row with the smallest id is kept. Null ids sort last, and ties are broken by a hash of the text. The texts are
    not shuffled if the duplicate keys are few enough to broadcast, and are shuffled once otherwise.
    """
    groups = _group_documents(docs, shingle_words, max_distance)
    key_counts = groups.groupBy(
        "key", (F.col("key") == F.col("component")).alias("stays")
    ).count()
    duplicate_keys = store(
        key_counts.filter(~F.col("stays") | (F.col("count") > 1)).drop("count"),
        "near-copies",
    )
    n_duplicate_keys, n_to_restore = duplicate_keys.agg(
        F.count("*"), F.count_if("stays")
    ).first()

    rows = docs.select(document_key().alias("key"), F.struct("*").alias("row"))
    deduplicated = join_lookup(
        rows, duplicate_keys.select("key"), ["key"], n_duplicate_keys, "left_anti"
    )
    if n_to_restore:
        # Exact duplicates share a key, so the anti join dropped them all. Restore one row for each retained key.
        to_restore = join_lookup(
            rows,
            duplicate_keys.filter("stays").select("key"),
            ["key"],
            n_to_restore,
            "left_semi",
        )
        deduplicated = deduplicated.unionByName(to_restore.dropDuplicates(["key"]))
    return deduplicated.select("row.*")
