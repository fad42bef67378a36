"""Tune random forest hyperparameters by cross-validation, and compute out-of-fold predictions."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import product
from statistics import fmean

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwake.ml.examples import Examples, held_examples
from fleetwake.ml.forest import (
    PARALLELISM,
    ForestSettings,
    concurrently,
    fit_forest,
    predict_density,
)
from fleetwake.ml.metrics import rmse
from fleetwake.ml.training_set import FOLDS, SEED


def parameter_grid(
    tree_counts: Sequence[int] = (20, 50), depths: Sequence[int] = (5, 10)
) -> list[ForestSettings]:
    """Return every combination of the given tree counts and depths."""
    return [ForestSettings(*params) for params in product(tree_counts, depths)]


@dataclass(frozen=True)
class FoldStats:
    """A fold's row count and mean label, its baseline (the other folds' mean label), and the baseline's RMSE."""

    number: int
    rows: int
    mean_label: float | None
    baseline: float | None = None
    baseline_rmse: float | None = None

    @property
    def is_testable(self) -> bool:
        """Whether this fold and at least one other fold are non-empty."""
        return self.baseline_rmse is not None


def _pooled_mean(folds: Sequence[FoldStats]) -> float | None:
    total_rows = sum(fold.rows for fold in folds)
    return (
        sum(fold.rows * fold.mean_label for fold in folds if fold.rows) / total_rows
        if total_rows
        else None
    )


@dataclass(frozen=True)
class CrossValidationScores:
    """The RMSE of every candidate on every testable fold."""

    grid: Sequence[ForestSettings]
    folds: Sequence[FoldStats]
    rmse: dict[tuple[ForestSettings, int], float]

    def mean_rmse(self, candidate: ForestSettings) -> float | None:
        """Return a candidate's mean RMSE across the testable folds."""
        errors = [
            self.rmse[candidate, fold.number] for fold in self.folds if fold.is_testable
        ]
        return fmean(errors) if errors else None

    @property
    def mean_label(self) -> float | None:
        """The mean label of all training rows."""
        return _pooled_mean(self.folds)


def select_best_parameters(scores: CrossValidationScores) -> ForestSettings:
    """Return the candidate with the lowest mean RMSE, breaking ties by fewer trees, then by lower depth."""
    return min(
        scores.grid,
        key=lambda candidate: (scores.mean_rmse(candidate) or 0.0, candidate),
    )


def _describe_folds(examples: Examples, num_folds: int) -> list[FoldStats]:
    moments = F.count("*"), F.avg("label"), F.var_pop("label")
    summary = sorted(examples.rows.groupBy("fold").agg(*moments).collect())
    non_empty_folds = [
        FoldStats(fold_id, count, mean) for fold_id, count, mean, _ in summary
    ]
    stats_by_fold = {
        fold_id: FoldStats(fold_id, 0, None) for fold_id in range(num_folds)
    }
    for fold_id, count, mean, variance in summary:
        baseline = _pooled_mean(
            [fold for fold in non_empty_folds if fold.number != fold_id]
        )
        baseline_rmse = (
            None if baseline is None else math.sqrt(variance + (mean - baseline) ** 2)
        )
        stats_by_fold[fold_id] = FoldStats(
            fold_id, count, mean, baseline, baseline_rmse
        )
    return list(stats_by_fold.values())


def _evaluate_grid(
    examples: Examples,
    grid: Sequence[ForestSettings],
    num_folds: int,
    seed: int,
    parallelism: int,
) -> CrossValidationScores:
    fold_stats = _describe_folds(examples, num_folds)
    grid_by_cost_desc = sorted(
        grid, key=lambda candidate: candidate.trees * 2**candidate.depth, reverse=True
    )
    trials = [
        (candidate, fold.number)
        for candidate in grid_by_cost_desc
        for fold in fold_stats
        if fold.is_testable
    ]

    def evaluate_trial(trial: tuple[ForestSettings, int]) -> float:
        candidate, fold_id = trial
        in_fold = F.col("fold") == fold_id
        forest = fit_forest(examples.filter(~in_fold), candidate, seed).stages[-1]
        predictions = forest.transform(examples.rows.filter(in_fold))
        return predictions.agg(rmse(F.col("prediction"))).first()[0]

    errors = concurrently(
        examples.rows.sparkSession, evaluate_trial, trials, parallelism
    )
    return CrossValidationScores(grid, fold_stats, dict(zip(trials, errors)))


def cross_validate(
    train_df: DataFrame,
    grid: Sequence[ForestSettings] | None = None,
    num_folds: int = FOLDS,
    seed: int = SEED,
    parallelism: int = PARALLELISM,
) -> CrossValidationScores:
    """Evaluate every candidate on every ``fold`` of the training rows.

    Unlike ``CrossValidator``, this keeps per-fold errors, runs folds concurrently and skips empty folds.
    """
    with held_examples(train_df, carry=["fold"]) as examples:
        return _evaluate_grid(
            examples, grid or parameter_grid(), num_folds, seed, parallelism
        )


def tune_density_model(
    train_df: DataFrame,
    grid: Sequence[ForestSettings] | None = None,
    num_folds: int = FOLDS,
    seed: int = SEED,
    parallelism: int = PARALLELISM,
) -> tuple[PipelineModel | None, CrossValidationScores]:
    """Cross-validate the candidates, then fit the best on all training rows."""
    with held_examples(train_df, carry=["fold"]) as examples:
        scores = _evaluate_grid(
            examples, grid or parameter_grid(), num_folds, seed, parallelism
        )
        has_rows = any(fold.rows for fold in scores.folds)
        return (
            fit_forest(examples, select_best_parameters(scores), seed)
            if has_rows
            else None
        ), scores


def out_of_fold_predictions(
    df: DataFrame,
    settings: ForestSettings = ForestSettings(),
    num_folds: int = FOLDS,
    seed: int = SEED,
) -> DataFrame:
    """Add a ``prediction`` from a forest fitted on the other folds, and their mean label as ``baseline``."""
    with held_examples(df, carry=["fold"]) as examples:

        def predict_fold(fold: FoldStats) -> DataFrame:
            in_fold = F.col("fold") == fold.number
            model = (
                fit_forest(examples.filter(~in_fold), settings, seed)
                if fold.is_testable
                else None
            )
            predictions = predict_density(model, df.filter(in_fold))
            return predictions.withColumn(
                "baseline", F.lit(fold.baseline).cast("double")
            )

        fold_predictions = concurrently(
            df.sparkSession, predict_fold, _describe_folds(examples, num_folds)
        )
    return reduce(DataFrame.unionByName, fold_predictions)
