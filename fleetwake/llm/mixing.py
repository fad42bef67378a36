"""Mix sources to target weights using proportionate-fair (Pfair) scheduling.

A training run reads the mixture block by block, so the target weights should hold for every prefix, not only overall.
Block ``j`` (zero-based) of a source with share ``w`` is *released* at slot ``floor(j / w)`` and has its *deadline*
at ``ceil((j + 1) / w)``. Each slot is assigned to the released block with the earliest deadline. After any ``t`` slots,
each source's block count then differs from ``w * t`` by less than one (Baruah, Cohen, Plaxton and Varvel, 1996).

Sources, weights and blocks are all DataFrames, so a mixture supports any number of sources and very small shares.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwake.llm.common.deadlines import earliest_deadline_first
from fleetwake.llm.common.execution import store
from fleetwake.llm.common.ranking import with_shuffled_rank
from fleetwake.session import get_shuffle_partition_count
from fleetwake.sources.scratch import release

# Either a mapping from source to integer weight, where the None key groups all unlisted sources (including null), or a
# DataFrame with one row per ``source`` (which may be null) and its target document count in ``documents``.
Weights = Mapping[str | None, int] | DataFrame

# Blocks are generated in chunks of this size to distribute a large source across tasks.
_BLOCKS_PER_CHUNK = 2**14

# Output columns added by mixing, with their data types and their defaults for documents without a weight.
_ADDED_COLUMNS = {
    "target_share": ("double", 0),
    "release": ("long", None),
    "deadline": ("long", None),
    "slot": ("long", None),
    "slot_offset": ("int", None),
    "selected": ("boolean", False),
}


def compute_temperature_weights(
    docs_df: DataFrame, temperature: float = 2.0
) -> DataFrame:
    """Compute temperature-scaled weights that downsample large sources without oversampling any source.

    Return one row per ``source``, including null, with its target document count in ``documents``. Sources of at most
    average size are kept in full. A source that is ``r`` times the average size is reduced to
    ``r ** (1 / temperature)`` times the average. Empty input yields an empty result.
    """
    if temperature < 1:
        raise ValueError("The temperature must be at least 1")
    counts_df = docs_df.select("source").groupBy("source").count()
    doc_count = F.col("count")
    ratio = doc_count / counts_df.agg(F.avg("count")).scalar()
    return counts_df.select(
        "source",
        F.least(doc_count, doc_count * F.pow(ratio, 1 / temperature - 1)).alias(
            "documents"
        ),
    )


def _integer_divide(dividend: Column, divisor: Column | int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))


def _lane_key(source: Column) -> Column:
    """Build ``lane``, a source's non-null join and scheduling key. It sorts by name, with the null source last."""
    name = source.cast("string")
    return F.struct(
        name.isNull().alias("unnamed"), F.coalesce(name, F.lit("")).alias("name")
    ).alias("lane")


def _with_lanes(df: DataFrame, weights: Weights) -> DataFrame:
    """Add the ``lane`` key that joins each row to its weight."""
    source = F.col("row.source")
    if isinstance(weights, Mapping):
        source = F.when(
            source.isin([name for name in weights if name is not None]), source
        )
    return df.select("row", _lane_key(source))


def _resolve_lane_weights(
    spark: SparkSession, weights: Weights, block_docs: int
) -> DataFrame:
    """Return a DataFrame with the integer ``weight`` of each ``lane``."""
    if not isinstance(weights, Mapping):
        # Round up, since a partial block takes a full slot. Otherwise its deadline would fall after the mixture ends.
        return weights.select(
            _lane_key(F.col("source")),
            F.ceil(F.col("documents") / block_docs).alias("weight"),
        )
    if any(weight < 0 or weight != int(weight) for weight in weights.values()):
        raise ValueError("Weights must be whole numbers from 0")
    divisor = math.gcd(*map(int, weights.values())) or 1
    reduced_weights = F.lit(
        [int(weight) // divisor for weight in weights.values()]
    ).cast("array<long>")
    pairs = F.arrays_zip(F.lit(list(weights)).cast("array<string>"), reduced_weights)
    weights_df = spark.range(1, numPartitions=1).select(
        F.inline(pairs).alias("source", "weight")
    )
    return weights_df.select(_lane_key(F.col("source")), "weight")


def _build_blocks(lanes_df: DataFrame, total_weight: int) -> DataFrame:
    """Generate one row per block with its release slot and deadline.

    Each lane gets its ``stock`` available blocks, plus a sentinel block flagged ``missing`` where it is exhausted.
    """
    chunk_start, block, num_blocks, weight = map(
        F.col, ("first", "block", "stock", "weight")
    )
    chunks_df = lanes_df.withColumn(
        "first", F.explode(F.sequence(F.lit(0), num_blocks, F.lit(_BLOCKS_PER_CHUNK)))
    )
    repartitioned_df = chunks_df.repartition(
        get_shuffle_partition_count(lanes_df.sparkSession), "lane", "first"
    )
    blocks_df = repartitioned_df.withColumn(
        "block",
        F.explode(
            F.sequence(
                chunk_start, F.least(chunk_start + _BLOCKS_PER_CHUNK - 1, num_blocks)
            )
        ),
    )
    # Cast to decimal because the product can overflow a long even when the quotients fit.
    scaled_block = block.cast("decimal(19, 0)") * total_weight
    return blocks_df.select(
        "lane",
        "block",
        (block == num_blocks).alias("missing"),
        (weight / total_weight).alias("target_share"),
        _integer_divide(scaled_block, weight).alias("release"),
        _integer_divide(scaled_block + total_weight + weight - 1, weight).alias(
            "deadline"
        ),
    )


def _unpack_rows(df: DataFrame, column_exprs: Mapping[str, Column]) -> DataFrame:
    added_columns = (
        F.coalesce(column_exprs.get(name, F.lit(None)), F.lit(default))
        .cast(data_type)
        .alias(name)
        for name, (data_type, default) in _ADDED_COLUMNS.items()
    )
    return df.select("row.*", *added_columns)


def mix_sources(
    docs_df: DataFrame, weights: Weights, block_docs: int = 1, seed: int = 0
) -> DataFrame:
    """Assign each document a position in a mixture that interleaves the sources according to ``weights``.

    Each source's documents are shuffled by a hash of ``doc_id`` and split into blocks of ``block_docs``, the last of
    which may be partial. The result keeps every row and column of ``docs_df``, and adds:

    - ``target_share``: the source's fraction of the total weight of all non-empty sources;
    - ``release`` and ``deadline``: the inclusive start and exclusive end of the block's allowed slot range;
    - ``slot`` and ``slot_offset``: the block's position in the mixture, and the document's position in the block;
    - ``selected``: false from the first slot whose source is exhausted, since the weights cannot be met beyond it.
      Selected slots are contiguous from 0.

    If ``weights`` is a DataFrame, a source's weight is the number of blocks needed to hold its ``documents``. All those
    blocks are selected unless a target exceeds its source's size. Deadline ties are broken by ascending source name.

    Documents without a positive weight have a null slot and are not selected. Rows with null or duplicate IDs are
    treated as separate documents and placed consecutively. Document text is not read. Input columns with the names
    above are overwritten, and empty input yields an empty result.
    """
    if block_docs < 1:
        raise ValueError("Blocks need at least one document")
    weights_df = _resolve_lane_weights(
        docs_df.sparkSession, weights, block_docs
    ).filter(F.col("weight") > 0)
    keyed_df = _with_lanes(
        docs_df.drop(*_ADDED_COLUMNS).select(F.struct("*").alias("row")), weights
    )
    block_counts_df = keyed_df.groupBy("lane").agg(
        F.ceil(F.count("*") / block_docs).alias("stock")
    )
    lanes_df = store(block_counts_df.join(weights_df, "lane"), "lanes")
    total_weight, max_cycles = lanes_df.agg(
        F.sum("weight"), F.max((F.col("stock") + 1) / F.col("weight"))
    ).first()
    if not total_weight:
        release(lanes_df)
        return _unpack_rows(keyed_df, {})
    if total_weight * max_cycles >= 2**63:
        raise ValueError(
            "The weights are so uneven that the slots cannot be numbered in 64 bits"
        )

    schedule_df = earliest_deadline_first(_build_blocks(lanes_df, total_weight), "lane")
    release(lanes_df)
    (cutoff_slot,) = schedule_df.filter("missing").agg(F.min("slot")).first()

    ranked_df = with_shuffled_rank(keyed_df, "lane", "row.doc_id", seed)
    doc_blocks_df = ranked_df.withColumn(
        "block", _integer_divide(F.col("rank"), block_docs)
    )
    slot = F.col("slot")
    column_exprs = {
        **{
            name: F.col(name)
            for name in ("target_share", "release", "deadline", "slot")
        },
        "slot_offset": F.when(slot.isNotNull(), F.col("rank") % block_docs),
        "selected": slot < cutoff_slot,
    }
    return _unpack_rows(
        doc_blocks_df.join(schedule_df, ["lane", "block"], "left"), column_exprs
    )
