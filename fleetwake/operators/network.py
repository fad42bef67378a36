"""Connectivity of grid cells and lines: depot areas, shared corridors and line networks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwake.functions.counting import bit_mask
from fleetwake.functions.geo import ROW_STRIDE, cell_centre, encode_cell_id
from fleetwake.functions.times import HOUR, period_index
from fleetwake.operators.aggregate import with_cell_index
from fleetwake.operators.components import connected_components
from fleetwake.operators.heatmap import DEPOT_DENSITY
from fleetwake.operators.joins import join_many_to_many, join_aggregate
from fleetwake.sources.scratch import materialize

# A line serves a cell if it has at least this many pings there; fewer may be GPS jitter.
MIN_SERVICE_PINGS = 3

# The lines in a cell or tile are compared in blocks of about this size.
_BLOCK_LINES = 256


def _centre_columns(cell_id_col: str, prefix: str) -> tuple[Column, Column]:
    latitude, longitude = cell_centre(F.col(cell_id_col))
    return latitude.alias(f"{prefix}_lat"), longitude.alias(f"{prefix}_lon")


def depot_areas(pings: DataFrame, min_density: int = DEPOT_DENSITY) -> DataFrame:
    """Group cells with at least ``min_density`` pings in any hour into areas of adjacent cells, including diagonals.

    An area is identified by its first cell, ordered by latitude and longitude.
    """
    dense_cells = materialize(
        with_cell_index(pings)
        .groupBy(F.col("cell").alias("node"), period_index("signal_timestamp", HOUR))
        .count()
        .filter(F.col("count") >= min_density)
        .groupBy("node")
        .agg(F.count("*").alias("crowded_hours")),
        "crowded-cells",
    )
    neighbour_offsets = F.lit([1, ROW_STRIDE - 1, ROW_STRIDE, ROW_STRIDE + 1])
    edges = (
        dense_cells.select(
            F.col("node").alias("a"), F.explode(neighbour_offsets).alias("step")
        )
        .select("a", (F.col("a") + F.col("step")).alias("b"))
        .join(dense_cells.select(F.col("node").alias("b")), "b", "left_semi")
    )
    return connected_components(dense_cells, edges).select(
        *_centre_columns("node", "grid"),
        "crowded_hours",
        *_centre_columns("component", "area"),
        F.col("component_size").alias("area_cells"),
    )


def served_cells(pings: DataFrame, min_pings: int = MIN_SERVICE_PINGS) -> DataFrame:
    """Return the ``row`` and ``column`` of every cell served by each non-null line."""
    return (
        with_cell_index(pings.filter(F.col("line_number").isNotNull()))
        .groupBy("line_number", "row", "column")
        .count()
        .filter(F.col("count") >= min_pings)
        .drop("count")
    )


def _assign_blocks(df: DataFrame, location_col: str, block_lines: int) -> DataFrame:
    """Keep the locations shared by several lines and hash their lines into blocks.

    Expects one row per line and location. Adds the line's ``block`` and the location's number of ``blocks``. Busy
    locations get more blocks, which spreads a skewed key, such as a hub on every line, across tasks.
    """
    shared_locations = df.groupBy(location_col).count().filter(F.col("count") > 1)
    num_blocks = F.ceil(F.col("count") / block_lines)
    return join_aggregate(df, shared_locations, location_col).select(
        *df.columns,
        F.pmod(F.xxhash64("line_number"), num_blocks).alias("block"),
        num_blocks.alias("blocks"),
    )


def _explode_blocks() -> Column:
    return F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))


def corridor_overlap(
    pings: DataFrame,
    min_pings: int = MIN_SERVICE_PINGS,
    block_lines: int = _BLOCK_LINES,
) -> DataFrame:
    """Return the pairs of lines that serve a common cell, with the Jaccard ``overlap`` of their cells.

    The output requires enumerating these pairs, but they are generated per tile rather than per cell. A line's cells
    in an 8x8 tile form one bitset, so an intersection is a single AND. Each pair of blocks in a tile is a separate
    join key.
    """
    row, column = F.col("row"), F.col("column")
    tile_bitsets = materialize(
        served_cells(pings, min_pings)
        .groupBy(
            "line_number",
            encode_cell_id(F.shiftright(row, 3), F.shiftright(column, 3)).alias("tile"),
        )
        .agg(
            F.bit_or(bit_mask(row.bitwiseAND(7) * 8 + column.bitwiseAND(7))).alias(
                "bits"
            )
        ),
        "footprints",
    )
    replicated = _assign_blocks(tile_bitsets, "tile", block_lines).select(
        "tile", "line_number", "bits", "block", _explode_blocks()
    )
    shared_bits = F.col("bits_a").bitwiseAND(F.col("bits_b"))
    pairs = (
        join_many_to_many(
            replicated.toDF("tile", "line_a", "bits_a", "block_a", "block_b"),
            replicated.toDF("tile", "line_b", "bits_b", "block_b", "block_a"),
            ["tile", "block_a", "block_b"],
        )
        .filter((F.col("line_a") < F.col("line_b")) & (shared_bits != 0))
        .groupBy("line_a", "line_b")
        .agg(F.sum(F.bit_count(shared_bits)).alias("shared_cells"))
    )

    cell_counts = tile_bitsets.groupBy("line_number").agg(F.sum(F.bit_count("bits")))
    shared_cells = F.col("shared_cells")
    return (
        pairs.join(cell_counts.toDF("line_a", "cells_a"), "line_a")
        .join(cell_counts.toDF("line_b", "cells_b"), "line_b")
        .select("line_a", "line_b", shared_cells, "cells_a", "cells_b")
        .withColumn(
            "overlap",
            shared_cells / (F.col("cells_a") + F.col("cells_b") - shared_cells),
        )
    )


def _count_overlapping_lines(line_cells: DataFrame, block_lines: int) -> DataFrame:
    """Count the other lines that share a ``cell`` with each line ``node``, omitting lines that share none.

    Pairs are never enumerated. Each cell's lines are encoded as a bitset of 64-bit words, and a line's count comes
    from the union of its cells' bitsets.
    """
    node = F.col("node")
    salted = _assign_blocks(line_cells, "cell", block_lines)
    bitset_words = (
        salted.groupBy("cell", "blocks", F.shiftright(node, 6).alias("word"))
        .agg(F.bit_or(bit_mask(node.bitwiseAND(63))).alias("lines"))
        .withColumn("block", _explode_blocks())
    )
    return (
        join_many_to_many(salted, bitset_words, ["cell", "block"])
        .groupBy(node, "word")
        .agg(F.bit_count(F.bit_or("lines")).alias("met"))
        .groupBy(node)
        .agg((F.sum("met") - 1).alias("lines_met"))
    )


def line_networks(
    pings: DataFrame,
    min_pings: int = MIN_SERVICE_PINGS,
    block_lines: int = _BLOCK_LINES,
) -> DataFrame:
    """Label each line with its ``network``: the first line of its connected component, linked by shared cells.

    All lines in a cell get an edge to one representative, which gives the same connectivity as linking every pair.
    """
    cell = encode_cell_id(F.col("row"), F.col("column")).alias("cell")
    served = materialize(
        served_cells(pings, min_pings).select("line_number", cell), "served"
    )
    # The generated IDs are non-deterministic, so materialize them to keep them stable for every consumer.
    lines = materialize(
        served.select("line_number")
        .distinct()
        .withColumn("node", F.monotonically_increasing_id()),
        "lines",
    )
    line_cells = served.join(lines, "line_number")
    representatives = line_cells.groupBy("cell").agg(F.min("node").alias("b"))
    edges = join_aggregate(line_cells, representatives, "cell").select(
        F.col("node").alias("a"), "b"
    )
    return (
        connected_components(lines, edges, named_by="line_number")
        .join(_count_overlapping_lines(line_cells, block_lines), "node", "left")
        .select(
            "line_number",
            F.col("component").alias("network"),
            F.col("component_size").alias("network_lines"),
            F.zeroifnull("lines_met").alias("lines_met"),
        )
    )
