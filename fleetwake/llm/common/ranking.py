"""Distributed row ranking for groups that are too large for a single task."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetwake.session import get_shuffle_partition_count

# Rows in a file are ranked in sections of 2**_SECTION_BITS rows.
_SECTION_BITS = 16


def with_rank(
    rows: DataFrame, group_col: str, section: Column, *order_by: Column | str
) -> DataFrame:
    """Add a zero-based ``rank`` within each non-null group, ordered by non-null ``section`` and then ``order_by``.

    Each section is ranked independently and offset by the row count of earlier sections, so no task processes an
    entire group.
    """
    sectioned_df = rows.withColumn("section", section)
    section_offset = F.sum("count").over(
        Window.partitionBy(group_col).orderBy("section")
    ) - F.col("count")
    offsets = (
        sectioned_df.groupBy(group_col, "section")
        .count()
        .select(group_col, "section", section_offset.alias("earlier"))
    )

    local_rank = (
        F.row_number().over(Window.partitionBy(group_col, "section").orderBy(*order_by))
        - 1
    )
    return sectioned_df.join(offsets, [group_col, "section"]).select(
        *rows.columns, (F.col("earlier") + local_rank).alias("rank")
    )


def with_shuffled_rank(
    rows: DataFrame, group_col: str, key: str, seed: int
) -> DataFrame:
    """Apply ``with_rank`` ordered by a hash of ``key``, so rows with the same key get consecutive ranks.

    Sections are hash ranges, several per task. The result does not depend on the number of sections.
    """
    range_bits = get_shuffle_partition_count(rows.sparkSession).bit_length() + 2
    key_hash = F.xxhash64(F.lit(seed), key)
    return with_rank(
        rows, group_col, F.shiftright(key_hash, 64 - range_bits), key_hash, key
    )


def file_row_position(rows: DataFrame) -> Column | None:
    """Return a struct of ``section`` and ``index`` that sorts in Parquet file order, or None if not file-backed.

    Spark numbers the output files of a sorted result in order, but does not read them back in that order.
    """
    try:
        metadata = rows.metadataColumn("_metadata")
        file_path = metadata["file_path"]
        row_index = metadata["row_index"]
        rows.select(file_path, row_index)
    except AnalysisException:
        return None
    # Sort by path length first, because part numbers above 99,999 have more digits.
    section = F.struct(
        F.length(file_path), file_path, F.shiftright(row_index, _SECTION_BITS)
    )
    return F.struct(section.alias("section"), row_index.alias("index"))
