"""Repartitioning to control the number of output files."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def repartition_into_files(
    df: DataFrame,
    partition_column: Column,
    file_counts: Mapping[object, int],
    hash_columns: Sequence[str],
) -> DataFrame:
    """Repartition to one task per file, with ``file_counts[value]`` files per non-null ``partition_column`` value.

    Within a partition, rows are distributed across files by a hash of ``hash_columns``.
    """
    counts = list(file_counts.values())
    partition_index = (
        F.array_position(F.lit(list(file_counts)), partition_column).cast("int") - 1
    )
    file_offset, num_files = (
        F.get(F.lit(values), partition_index)
        for values in ([0, *accumulate(counts)], counts)
    )
    return df.repartitionById(
        sum(counts),
        (file_offset + F.pmod(F.xxhash64(*hash_columns), num_files)).cast("int"),
    )
