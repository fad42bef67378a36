"""Detect drift between observed densities and the model's training distribution."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwake.ml.training_set import eligible_rows

# Lower bounds of the bins used to compare density distributions.
_BIN_LOWER_BOUNDS = (1, 2, 4, 8, 16, 32)

# Additive smoothing for each bin count, so that the logarithm stays finite for empty bins.
_SMOOTHING = 0.5

# Conventional population stability index (PSI) threshold: higher values indicate significant drift.
PSI_THRESHOLD = 0.25


def label_histogram(df: DataFrame) -> DataFrame:
    """Count labelled rows by hour of day and label. Drift detection needs only these counts."""
    return df.groupBy("hour_of_day", "label").agg(F.count("*").alias("rows"))


def compute_density_drift(
    training_histogram: DataFrame, heatmap: DataFrame, threshold: float = PSI_THRESHOLD
) -> DataFrame:
    """Measure the drift of a heatmap's eligible densities from a model's ``label_histogram``, per hour of day.

    ``stability_index`` is the population stability index: 0 for identical distributions, growing as they diverge.
    Both it and ``drifted`` are null for an hour that appears in only one input.
    """
    label, is_new = F.col("label"), F.col("is_new")
    counts = training_histogram.withColumn("is_new", F.lit(False))
    counts = counts.unionByName(
        label_histogram(eligible_rows(heatmap)).withColumn("is_new", F.lit(True))
    )
    density_bin = sum(
        (label >= lower_bound).cast("int") for lower_bound in _BIN_LOWER_BOUNDS[1:]
    )

    def weighted_sum(condition: Column, value: Column | int = 1) -> Column:
        return F.sum(F.when(condition, F.col("rows") * value).otherwise(0))

    psi = F.lit(0.0)
    for bin_index in range(len(_BIN_LOWER_BOUNDS)):
        expected, actual = (
            (weighted_sum(mask & (F.col("class") == bin_index)) + _SMOOTHING)
            / (weighted_sum(mask) + _SMOOTHING * len(_BIN_LOWER_BOUNDS))
            for mask in (~is_new, is_new)
        )
        psi += (actual - expected) * F.log(actual / expected)
    return (
        counts.withColumn("class", density_bin)
        .groupBy("hour_of_day")
        .agg(
            weighted_sum(~is_new).alias("training_rows"),
            weighted_sum(is_new).alias("observed_rows"),
            F.try_divide(weighted_sum(~is_new, label), weighted_sum(~is_new)).alias(
                "training_mean"
            ),
            F.try_divide(weighted_sum(is_new, label), weighted_sum(is_new)).alias(
                "observed_mean"
            ),
            F.when(F.bool_or(is_new) & F.bool_or(~is_new), psi).alias(
                "stability_index"
            ),
        )
        .withColumn("drifted", F.col("stability_index") > threshold)
    )
