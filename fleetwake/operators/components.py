"""Connected components of a graph given as a DataFrame of edges.

Implements randomised contraction (Bögeholz, Brand and Todor, 2020). Each iteration merges nodes into a connected
node with a lower hash. This shrinks the graph by a constant factor regardless of topology, so even a long chain
converges in a logarithmic number of iterations. Each task also runs union-find on its local edges, which avoids
a long tail of iterations once the graph is small.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwake.operators.joins import join_aggregate
from fleetwake.sources.scratch import materialize, release

# Number of Arrow batches a task holds in memory at once: one million edges at Spark's default batch size.
_BATCHES_PER_CHUNK = 100


def _normalize_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and drop self-loops."""
    canonical_edges = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return canonical_edges.filter(F.col("a") != F.col("b")).distinct()


def _find_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to its representative (``leader``): the lowest-hash connected node found by any task."""

    def find_roots(endpoints: np.ndarray) -> np.ndarray:
        """Run union-find: link each edge's higher root to its lower root and compress paths until convergence."""
        parent = np.arange(endpoints.max() + 1)
        while (parent[endpoints[0]] != parent[endpoints[1]]).any():
            np.minimum.at(
                parent, parent[endpoints].max(axis=0), parent[endpoints].min(axis=0)
            )
            while (parent[parent] != parent).any():
                parent = parent[parent]
        return parent

    def find_local_representatives(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in batched(batches, _BATCHES_PER_CHUNK):
            a, b, hash_a, hash_b = (
                column.to_numpy() for column in pa.Table.from_batches(chunk).columns
            )
            # Index the nodes in hash order.
            _, first_indices, node_indices = np.unique(
                np.concatenate([hash_a, hash_b]), return_index=True, return_inverse=True
            )
            nodes = np.concatenate([a, b])[first_indices]
            yield pa.record_batch(
                {
                    "node": nodes,
                    "leader": nodes[find_roots(node_indices.reshape(2, -1))],
                }
            )

    hashed_edges = edges.select(
        "a", "b", *(F.xxhash64(end, F.lit(seed)).alias(f"hash_{end}") for end in "ab")
    )
    candidates = hashed_edges.mapInArrow(
        find_local_representatives, "node bigint, leader bigint"
    )
    return candidates.groupBy("node").agg(
        F.min_by("leader", F.xxhash64("leader", F.lit(seed))).alias("leader")
    )


def _relabel_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its representative, leaving unmapped nodes unchanged."""
    joined = df.join(mapping.toDF(column, "next"), column, "left")
    return joined.withColumn(column, F.coalesce("next", column)).select(df.columns)


def connected_components(
    nodes: DataFrame, edges: DataFrame, named_by: str = "node"
) -> DataFrame:
    """Add ``component`` (the minimum ``named_by`` value in the component) and ``component_size`` to ``nodes``.

    ``nodes`` has one row per ``node`` (a long), and ``edges`` has endpoint columns ``a`` and ``b``. Each iteration
    is materialized, so losing an executor costs at most one iteration. An iteration's edges are released once the
    next iteration's edges are materialized.
    """
    mappings = []
    edges = materialize(_normalize_edges(edges), "edges")
    while not edges.isEmpty():
        mapping = materialize(
            _find_representatives(edges, seed=len(mappings)), "leaders"
        )
        contracted = materialize(
            _normalize_edges(
                _relabel_nodes(_relabel_nodes(edges, "a", mapping), "b", mapping)
            ),
            "edges",
        )
        release(edges)
        edges = contracted
        mappings.append(mapping)

    # Later iterations produce smaller mappings, so compose them in reverse order.
    labelled = nodes.withColumn("label", F.col("node"))
    if mappings:
        final_mapping = reduce(
            lambda acc, prev_mapping: _relabel_nodes(prev_mapping, "leader", acc),
            reversed(mappings),
        )
        labelled = materialize(
            _relabel_nodes(labelled, "label", final_mapping), "labels"
        )
    release(edges, *mappings)

    components = labelled.groupBy("label").agg(
        F.min(named_by).alias("component"), F.count("*").alias("component_size")
    )
    return join_aggregate(labelled, components, "label").drop("label")
