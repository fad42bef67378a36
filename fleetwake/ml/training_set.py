"""Build labelled rows from a heatmap, and assign train/test splits and cross-validation folds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwake.functions.evaluation import evaluate_once
from fleetwake.functions.geo import GRID_DECIMALS, is_finite
from fleetwake.operators.aggregate import CELL
from fleetwake.operators.heatmap import DEPOT_DENSITY
from fleetwake.operators.joins import repartition_by_keys
from fleetwake.sources.scratch import materialize

FEATURES = ("grid_lat", "grid_lon", "hour_of_day")
SEED = 42
FOLDS = 3


def drop_depot_cells(
    heatmap: DataFrame, depot_threshold: int = DEPOT_DENSITY
) -> DataFrame:
    """Keep cell-hours with fewer than ``depot_threshold`` pings. Parked vehicles would dominate the model's error."""
    return heatmap.filter(F.col("traffic_density") < depot_threshold)


def training_rows(heatmap: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Select the features, any ``carry`` columns and the density as ``label``, for cells with finite coordinates."""
    label = F.col("traffic_density").cast("double").alias("label")
    return heatmap.filter(is_finite(*CELL)).select(*FEATURES, *carry, label)


def eligible_rows(
    heatmap: DataFrame, depot_threshold: int = DEPOT_DENSITY, carry: Sequence[str] = ()
) -> DataFrame:
    """Return the labelled rows used for training and evaluation, excluding depot cell-hours."""
    return training_rows(drop_depot_cells(heatmap, depot_threshold), carry)


def feature_assembler(features: Sequence[str] = FEATURES) -> VectorAssembler:
    """Build the pipeline stage that assembles the unscaled features into the ``features`` vector."""
    return VectorAssembler(inputCols=list(features), outputCol="features")


def assemble_features(df: DataFrame) -> DataFrame:
    """Add the ``features`` vector column."""
    return feature_assembler().transform(df)


def _grid_index_columns() -> list[Column]:
    return [F.round(F.col(name) * 10**GRID_DECIMALS).try_cast("long") for name in CELL]


def train_test_split(
    df: DataFrame,
    train_fraction: float = 0.8,
    seed: int = SEED,
    num_folds: int = FOLDS,
    keys: Sequence[Column | str] | None = None,
) -> DataFrame:
    """Add ``split``, which is ``train`` or ``test``, and the ``fold`` of each training row.

    Rows are assigned by a seeded hash of ``keys``, by default the cell and hour. Unlike ``randomSplit``, this does not
    depend on partitioning, so a task retry cannot leak a test row into the training set.
    """
    key = F.concat_ws(
        "|", *(keys or [*_grid_index_columns(), "hour_of_day"]), F.lit(seed)
    )
    key_hash = F.col("draw")
    is_train = key_hash % 100 < round(train_fraction * 100)
    return (
        df.withColumn(
            "draw",
            evaluate_once(F.conv(F.substring(F.md5(key), 1, 8), 16, 10).cast("long")),
        )
        .withColumn("split", F.when(is_train, "train").otherwise("test"))
        .withColumn(
            "fold", F.when(is_train, F.floor(key_hash / 100) % num_folds).cast("int")
        )
        .drop("draw")
    )


def materialize_split(heatmap: DataFrame, seed: int = SEED) -> DataFrame:
    """Split a heatmap's eligible rows and materialize the result for reuse across a job's passes.

    Rows are repartitioned because a heatmap compresses to a few bytes per row, so a scan yields far too few tasks.
    """
    return materialize(
        train_test_split(
            repartition_by_keys(eligible_rows(heatmap), *FEATURES), seed=seed
        ),
        "split",
    )


def is_training_row() -> Column:
    """Return a predicate matching the rows that ``train_test_split`` assigned to the training set."""
    return F.col("split") == "train"


def split_counts(split_df: DataFrame) -> DataFrame:
    """Return a single row with ``total_rows``, ``train_rows`` and ``test_rows``."""
    return split_df.agg(
        F.count("*").alias("total_rows"),
        F.count_if(is_training_row()).alias("train_rows"),
        F.count_if(~is_training_row()).alias("test_rows"),
    )


def with_area_fold(
    df: DataFrame, block_size: int = 10, num_folds: int = FOLDS
) -> DataFrame:
    """Add a spatial ``fold`` per square block of cells. Blocks that share an edge get different folds."""
    block_row, block_col = (
        F.floor(F.zeroifnull(index) / block_size) for index in _grid_index_columns()
    )
    return df.withColumn(
        "fold", F.pmod(block_row + block_col, F.lit(num_folds)).cast("int")
    )
