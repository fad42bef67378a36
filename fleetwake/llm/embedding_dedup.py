"""Find near-duplicate vectors with a pivot-permutation index (Amato and Savino, 2008; Tellez, Chávez and Navarro, 2011).

Similar vectors rank a set of reference points, the *pivots*, in nearly the same order by distance. A vector's
*signature* is its nearest pivots, nearest first, and the vector is added to the inverted lists of the first few. Two
vectors in a list are candidates if their signatures share enough pivots. Candidates are verified by double-precision
cosine similarity, so there are rare false negatives but no false positives.

Identical vectors are indexed once. Tasks emit per-vector link counts and a spanning forest instead of all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwake.llm.common.columns import uniform
from fleetwake.llm.common.execution import Batches, map_batches, store
from fleetwake.llm.common.tiles import (
    TileBatch,
    partition_into_tiles,
    iter_tile_batches,
)
from fleetwake.llm.kernels import forest
from fleetwake.llm.kernels.pivots import (
    InvertedLists,
    nearest_pivots,
    select_diverse_pivots,
    chunk_matrix_rows,
    normalize_vectors,
)
from fleetwake.operators.components import connected_components
from fleetwake.operators.joins import join_aggregate
from fleetwake.sources.scratch import release

# An inverted list's key packs the vector dimension into the high bits and the pivot id into this many low bits.
_PIVOT_BITS = 32


@dataclass(frozen=True)
class PivotIndexConfig:
    """Pivot index settings. The defaults give about 99% recall at cosine similarity 0.95, and higher recall above it.

    Pivots are selected from a sample of ``pivots_per_root`` times the square root of the distinct vector count, capped
    at ``max_sample_values`` vector elements in total. The cap bounds the data collected and broadcast; every vector is
    still indexed.

    ``block_rows`` and ``passes`` do not affect results. Lists with more than ``block_rows`` vectors are split across
    tasks. The search runs in ``passes`` passes, limiting executor disk usage to about ``posted / passes`` copies of
    the vectors.
    """

    signature_length: int = 16
    posted: int = 6
    min_shared: int = 4
    pivots_per_root: float = 8.0
    max_sample_values: int = 2**22
    block_rows: int = 8_192
    passes: int = 3
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            1 <= self.posted <= self.signature_length <= 255
            and 1 <= self.min_shared <= self.signature_length
        ):
            raise ValueError(
                "A signature holds 1 to 255 pivots, among them the posted and the shared ones"
            )
        if self.passes < 1:
            raise ValueError("The search needs at least one pass")


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = F.forall(vector, lambda value: F.abs(value) < math.inf)
    return F.coalesce(
        is_finite & F.exists(vector, lambda value: value != 0), F.lit(False)
    )


def _hash_vector(vector: Column) -> Column:
    """Return a 128-bit hash of the vector for use as a join key."""
    return F.struct(
        F.xxhash64(F.lit(0), vector).alias("high"),
        F.xxhash64(F.lit(1), vector).alias("low"),
    )


def _choose_pivots(
    valid_vectors: DataFrame, threshold: float, index: PivotIndexConfig
) -> np.ndarray:
    num_distinct, dim = valid_vectors.agg(
        F.count_distinct(F.xxhash64("vector")), F.max(F.size("vector"))
    ).first()
    if not num_distinct:
        return np.empty((0, 0))
    sample_size = max(
        1,
        min(
            math.ceil(index.pivots_per_root * math.sqrt(num_distinct)),
            index.max_sample_values // dim,
        ),
    )
    sample_key = uniform(F.lit(index.seed), "vector")
    candidates = (
        valid_vectors.select("vector")
        .filter(sample_key < (2 * sample_size + 100) / num_distinct)
        .distinct()
    )
    sample = candidates.orderBy(sample_key).limit(sample_size).toArrow()
    # Many pivots within one cluster of near-duplicates would give its members unrelated signatures.
    double_angle_cosine = math.cos(min(math.pi, 2 * math.acos(min(threshold, 0.95))))
    return select_diverse_pivots(
        normalize_vectors(sample["vector"].combine_chunks(), dim), double_angle_cosine
    )


def _compute_signatures(
    batches: Batches, pivots: Broadcast, length: int
) -> Iterator[Sequence]:
    for batch in batches:
        for start, stop in chunk_matrix_rows(len(batch), max(pivots.value.shape)):
            rows = batch.slice(start, stop - start)
            signatures = nearest_pivots(
                normalize_vectors(rows["vector"], pivots.value.shape[1]),
                pivots.value,
                length,
            )
            yield *rows.columns, pa.FixedSizeListArray.from_arrays(
                signatures.ravel(), signatures.shape[1]
            )


def _find_verified_pairs(
    tiles: TileBatch, start: int, stop: int, threshold: float, index: PivotIndexConfig
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded chunks of a tile's row pairs that meet the threshold and are assigned to this inverted list."""
    rows = tiles.rows.slice(start, stop - start)
    first_partner = tiles.first_partner[start:stop] - start
    dim, pivot = divmod(rows["bucket"][0].as_py(), 2**_PIVOT_BITS)
    vectors = normalize_vectors(rows["vector"], dim)
    signatures = rows["signature"].flatten().to_numpy().reshape(len(rows), -1)
    prefixes = signatures[:, : index.posted]
    partners = np.arange(first_partner[0], len(rows))
    signature_lists = InvertedLists(signatures[partners])
    lower_pivot_lists = InvertedLists(prefixes[partners], below=pivot)

    for low, high in chunk_matrix_rows(
        np.count_nonzero(first_partner < len(rows)), len(partners)
    ):
        is_candidate = signature_lists.shared(signatures[low:high]) >= min(
            index.min_shared, signatures.shape[1]
        )
        # Deduplicate pairs that appear in several lists by assigning them to the list with the lowest pivot.
        is_candidate &= (lower_pivot_lists.shared(prefixes[low:high]) == 0) & (
            partners >= first_partner[low:high, None]
        )
        left = np.flatnonzero(is_candidate.any(axis=1))
        right = np.flatnonzero(is_candidate.any(axis=0))
        is_similar = vectors[low + left] @ vectors[partners[right]].T >= threshold
        matched_left, matched_right = np.nonzero(
            is_similar & is_candidate[left][:, right]
        )
        yield start + low + left[matched_left], start + partners[right[matched_right]]


def _link_tiles(
    batches: Batches, threshold: float, index: PivotIndexConfig
) -> Iterator[Sequence]:
    for tiles in iter_tile_batches(batches):
        nodes = tiles.rows["node"].to_numpy()
        copies = tiles.rows["copies"].to_numpy()
        roots = np.arange(len(nodes))
        link_counts = np.zeros(len(nodes), np.int64)
        for start, stop in pairwise(tiles.bounds):
            if tiles.first_partner[start] < stop:
                for left, right in _find_verified_pairs(
                    tiles, start, stop, threshold, index
                ):
                    np.add.at(link_counts, left, copies[right])
                    np.add.at(link_counts, right, copies[left])
                    forest.union_components(roots, left, right)
        linked = np.flatnonzero(link_counts)
        yield nodes[linked], nodes[roots[linked]], link_counts[linked]


def _build_signatures(
    valid_vectors: DataFrame, threshold: float, index: PivotIndexConfig
) -> DataFrame:
    """Return one ``node`` per distinct ``vector``, with its ``first`` id, ``copies``, ``digest`` and ``signature``."""
    pivots = valid_vectors.sparkSession.sparkContext.broadcast(
        _choose_pivots(valid_vectors, threshold, index)
    )
    deduped = valid_vectors.groupBy("vector").agg(
        F.min("vec_id").alias("first"), F.count("*").alias("copies")
    )
    schema = f"vector {valid_vectors.schema['vector'].dataType.simpleString()}, first long, copies long, signature array<int>"
    signatures = map_batches(
        deduped,
        partial(_compute_signatures, pivots=pivots, length=index.signature_length),
        schema,
    )
    nodes = signatures.withColumns(
        {
            "node": F.monotonically_increasing_id(),
            "digest": _hash_vector(F.col("vector")),
        }
    )
    return store(nodes, "signatures")


def _find_links(
    signatures: DataFrame, threshold: float, index: PivotIndexConfig, pass_id: int
) -> DataFrame:
    """Run one search pass, returning each linked node ``a`` with its root ``b`` and ``links`` count per tile."""
    pivot = F.explode(F.slice("signature", 1, index.posted)).alias("pivot")
    postings = signatures.select("node", "copies", "vector", "signature", pivot)
    postings = postings.filter(F.col("pivot") % index.passes == pass_id)
    bucket = F.shiftleft(F.size("vector").cast("long"), _PIVOT_BITS) + F.col("pivot")
    tiles = partition_into_tiles(
        postings.withColumn("bucket", bucket).drop("pivot"), "node", index.block_rows
    )
    link_fn = partial(_link_tiles, threshold=threshold, index=index)
    return store(
        map_batches(tiles, link_fn, "a long, b long, links long"), "vector-links"
    )


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.95,
    index: PivotIndexConfig = PivotIndexConfig(),
) -> DataFrame:
    """Link rows with a cosine similarity of at least ``threshold`` and group them into connected components.

    Expects ``vec_id`` and ``embedding``, an array of floats or doubles. Returns one row per input row: ``vec_id``,
    ``n_links`` (the number of other rows directly linked), ``component_id`` (the smallest id in the component) and
    ``kept`` (whether the row has that id).

    Vectors that are null, empty or zero, or contain a null or non-finite element, are never linked. Neither are vectors
    of different dimensions. Identical valid vectors are always linked, including those of duplicate rows. A row with a
    null id still links to others, and is kept only if all ids in its component are null. Other columns are ignored,
    and empty input returns no rows.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    vectors = embeddings.select(
        F.col("vec_id").cast("long"), F.col("embedding").alias("vector")
    )
    vector = F.col("vector")
    signatures = _build_signatures(
        vectors.filter(_is_finite_nonzero(vector)), threshold, index
    )
    links_by_pass = [
        _find_links(signatures, threshold, index, pass_id)
        for pass_id in range(index.passes)
    ]
    links = reduce(DataFrame.union, links_by_pass)

    nodes = signatures.select("node", "first", "copies", "digest")
    components = connected_components(nodes, links.select("a", "b"), named_by="first")
    link_counts = links.groupBy(F.col("a").alias("node")).agg(
        F.sum("links").alias("links")
    )
    n_links = (F.zeroifnull("links") + F.col("copies") - 1).alias("n_links")
    vector_groups = store(
        components.join(link_counts, "node", "left").select(
            "digest", n_links, "component"
        ),
        "vector-groups",
    )
    release(signatures, *links_by_pass)

    digests = vectors.select(
        "vec_id",
        F.when(_is_finite_nonzero(vector), _hash_vector(vector)).alias("digest"),
    )
    component_id = F.coalesce("component", "vec_id")
    return join_aggregate(digests, vector_groups, "digest", how="left").select(
        "vec_id",
        F.zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
        F.col("vec_id").eqNullSafe(component_id).alias("kept"),
    )
