"""Cluster grid cells by their hourly traffic profile with k-means."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwake.functions.times import local_hour, hours_of_day
from fleetwake.ml.forest import concurrently
from fleetwake.ml.training_set import SEED
from fleetwake.operators.aggregate import CELL, filter_plausible_pings, with_grid_cell
from fleetwake.sources.scratch import materialize

Centre = Sequence[float]


def build_cell_profiles(pings: DataFrame, min_pings: int = 20) -> DataFrame:
    """Compute the ``peak_hour`` and a ``profile`` of 24 hourly shares for each cell with at least ``min_pings``."""
    cells = (
        with_grid_cell(filter_plausible_pings(pings))
        .groupBy(*CELL, local_hour("signal_timestamp").alias("hour"))
        .count()
        .groupBy(*CELL)
        .agg(
            F.sum("count").alias("pings"),
            F.map_from_entries(F.collect_list(F.struct("hour", "count"))).alias(
                "by_hour"
            ),
        )
        .filter(F.col("pings") >= min_pings)
    )
    profile = F.transform(
        hours_of_day(),
        lambda hour: F.zeroifnull(F.col("by_hour")[hour]) / F.col("pings"),
    )
    peak_hour = (F.array_position("profile", F.array_max("profile")) - 1).cast("int")
    return cells.withColumn("profile", profile).select(
        *CELL, "pings", peak_hour.alias("peak_hour"), "profile"
    )


def _distance_to(centre: Column) -> Column:
    squared_diffs = F.zip_with(
        "profile", centre, lambda share, mean: (share - mean) * (share - mean)
    )
    return F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))


def _centres_to_column(centres: Sequence[Centre]) -> Column:
    return F.array(*(F.lit(list(centre)) for centre in centres)).cast(
        "array<array<double>>"
    )


def _assign_clusters(profiles: DataFrame, centres: Sequence[Centre]) -> DataFrame:
    """Add the index of the nearest centre as ``cluster``, and the Euclidean ``distance`` to it."""
    candidates = F.transform(
        _centres_to_column(centres),
        lambda centre, cluster_id: F.struct(
            _distance_to(centre).alias("distance"), cluster_id.alias("cluster")
        ),
    )
    return profiles.withColumn("nearest", F.array_min(candidates)).select(
        *profiles.columns, "nearest.*"
    )


def _cluster_means(assignments: DataFrame) -> dict[int, Centre]:
    mean_profile = F.array(*(F.avg(F.col("profile")[hour]) for hour in range(24)))
    return dict(assignments.groupBy("cluster").agg(mean_profile).collect())


def _fit_best_centres(
    profiles: DataFrame, k: int, restarts: int, seed: int
) -> list[Centre]:
    vectors = profiles.select(array_to_vector(F.col("profile")).alias("features"))

    def fit_kmeans(run_index: int) -> tuple[float, list[Centre]]:
        model = KMeans(k=k, seed=seed + run_index, maxIter=50, tol=1e-3).fit(vectors)
        return model.summary.trainingCost, [
            centre.tolist() for centre in model.clusterCenters()
        ]

    _, centres = min(
        concurrently(profiles.sparkSession, fit_kmeans, range(restarts), restarts)
    )
    return centres


def cluster_profiles(
    profiles: DataFrame, k: int = 4, restarts: int = 4, seed: int = SEED
) -> DataFrame:
    """Replace each cell's profile with its ``cluster`` and its ``distance`` from the cluster mean.

    The lowest-cost of several k-means runs is kept. An empty cluster is reseeded with the profile farthest from its
    centre, so there are fewer than ``k`` clusters only if there are fewer than ``k`` distinct profiles.
    """
    profiles = materialize(profiles, "profiles")
    centres, means = (
        [] if profiles.isEmpty() else _fit_best_centres(profiles, k, restarts, seed)
    ), {}
    while (
        centres
        and len(means := _cluster_means(_assign_clusters(profiles, centres))) < k
    ):
        centres = [centres[cluster_id] for cluster_id in sorted(means)]
        distance, farthest = (
            _assign_clusters(profiles, centres)
            .agg(F.max(F.struct("distance", "profile")))
            .first()[0]
        )
        if distance == 0:
            break
        centres.append(farthest)

    cluster_mean = _centres_to_column(
        [means[cluster_id] for cluster_id in sorted(means)]
    )[F.col("cluster")]
    output_cols = [name for name in profiles.columns if name != "profile"]
    return _assign_clusters(profiles, centres).select(
        *output_cols, "cluster", _distance_to(cluster_mean).alias("distance")
    )
