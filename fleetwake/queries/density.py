"""Training, evaluation, feature importance and scoring queries for the traffic density model."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwake.ml import drift, training_set
from fleetwake.ml.forecast import forecast_zones
from fleetwake.ml.forest import feature_importances, fit_density_model, predict_density
from fleetwake.ml.tracking import ModelRegistry, load_model, save_model, summary_frame
from fleetwake.ml.training_set import FEATURES
from fleetwake.ml.tuning import (
    select_best_parameters,
    cross_validate,
    out_of_fold_predictions,
)
from fleetwake.operators.aggregate import cell_hour_counts, filter_by_day
from fleetwake.operators.heatmap import DEPOT_DENSITY
from fleetwake.plans import training
from fleetwake.plans.live import score_stream
from fleetwake.plans.runs import messages_to_model
from fleetwake.queries import sql
from fleetwake.queries.dataset import (
    CLOCK,
    REPORTING_DAY,
    load,
    as_message_log,
    scratch_lake,
    get_streaming_table,
)
from fleetwake.sources.scratch import materialize
from fleetwake.sources.tables import read_table, read_table_stream


def depot_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the observed cell-hours below the depot density threshold, which indicates parked vehicles."""
    return training_set.drop_depot_cells(load(spark, data_dir, "density_labels"))


DEPOT_FILTER_SQL = "SELECT * FROM density_labels WHERE traffic_density < 50"


def training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labelled rows eligible for model training."""
    return training_set.eligible_rows(load(spark, data_dir, "density_labels"))


TRAINING_ROWS_SQL = f"""
SELECT grid_lat, grid_lon, hour_of_day, CAST(traffic_density AS DOUBLE) AS label
FROM ({DEPOT_FILTER_SQL}) WHERE isfinite(grid_lat) AND isfinite(grid_lon)"""


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each training row's assembled feature vector, expanded to one column per feature."""
    assembled = training_set.assemble_features(training_rows(spark, data_dir))
    feature_array = vector_to_array(F.col("features"))
    return assembled.select(
        *(feature_array[i].alias(f"feature_{i}") for i in range(len(FEATURES))), "label"
    )


FEATURE_VECTORS_SQL = f"""
SELECT grid_lat AS feature_0, grid_lon AS feature_1, CAST(hour_of_day AS DOUBLE) AS feature_2, label
FROM ({TRAINING_ROWS_SQL})"""


def training_set_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the training set. The train/test split and folds are deterministic across clusters."""
    lake = scratch_lake(spark)
    training.prepare_training_set(
        load(spark, data_dir, "density_labels"), lake.training_set, lake.run_log
    )
    return read_table(spark, lake.training_set).drop("features")


TRAINING_SET_SPLIT_SQL = f"""
SELECT * EXCLUDE (draw), CASE WHEN draw % 100 < 80 THEN 'train' ELSE 'test' END AS split,
    CASE WHEN draw % 100 < 80 THEN CAST(draw // 100 % 3 AS INTEGER) END AS fold
FROM (
    SELECT *, CAST('0x' || md5(concat_ws('|', CAST(round(grid_lat * 1000) AS BIGINT),
        CAST(round(grid_lon * 1000) AS BIGINT), hour_of_day, 42))[:8] AS BIGINT) AS draw
    FROM ({TRAINING_ROWS_SQL}))"""


def split_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total, train and test row counts."""
    return training_set.split_counts(
        training_set.train_test_split(training_rows(spark, data_dir))
    )


SPLIT_COUNTS_SQL = f"""
SELECT count(*) AS total_rows, count(*) FILTER (split = 'train') AS train_rows,
    count(*) FILTER (split = 'test') AS test_rows
FROM ({TRAINING_SET_SPLIT_SQL})"""


def density_baseline_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the hourly-mean and cell-mean baselines on the test set and return the run log."""
    run_log = scratch_lake(spark).run_log
    training.log_baselines(load(spark, data_dir, "density_labels"), run_log)
    return read_table(spark, run_log).drop("run_id", "logged_at")


BASELINE_RUN_LOG_SQL = f"""
WITH labelled AS ({TRAINING_SET_SPLIT_SQL}), predicted AS (
    SELECT split, label, avg(label) FILTER (split = 'train') OVER () AS overall,
        avg(label) FILTER (split = 'train') OVER (PARTITION BY hour_of_day) AS by_hour,
        avg(label) FILTER (split = 'train') OVER (PARTITION BY grid_lat, grid_lon) AS by_cell
    FROM labelled
), totals AS (
    SELECT count(*) AS total, count(*) FILTER (split = 'test') AS tested,
        var_pop(label) FILTER (split = 'test') AS spread,
        [avg(pow(coalesce(by_hour, overall) - label, 2)) FILTER (split = 'test'),
         avg(pow(coalesce(by_cell, overall) - label, 2)) FILTER (split = 'test')] AS errors
    FROM predicted
), runs AS (
    SELECT *, unnest(['hourly_mean', 'cell_mean']) AS run_name, unnest(errors) AS mse FROM totals
)
SELECT 'traffic_density' AS experiment, run_name,
    unnest(['param', 'param', 'param', 'metric', 'metric']) AS kind,
    unnest(['total_rows', 'train_rows', 'test_rows', 'rmse', 'r2']) AS entry,
    unnest([total, total - tested, tested, sqrt(mse), 1 - mse / nullif(spread, 0)]) AS value
FROM runs"""


def density_training_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune, evaluate, log and save the model. Return predictions with the best hyperparameters and test metrics."""
    lake = scratch_lake(spark)
    registry = ModelRegistry(spark, lake.density_models)
    run = training.train_tuned_model(
        load(spark, data_dir, "density_labels"), registry, lake.run_log
    )
    param_columns = {
        name: F.lit(run.params[name]) for name in ("best_num_trees", "best_max_depth")
    }
    metric_columns = {
        name: F.lit(value).cast("double") for name, value in run.metrics.items()
    }
    return run.predictions.withColumns(param_columns | metric_columns)


def density_tuning_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cross-validation RMSE per hyperparameter combination and fold, flagging the best combination."""
    split = training_set.materialize_split(load(spark, data_dir, "density_labels"))
    scores = cross_validate(split.filter(training_set.is_training_row()))
    rows = [
        (
            candidate.trees,
            candidate.depth,
            fold.number,
            fold.rows,
            scores.rmse.get((candidate, fold.number)),
            fold.baseline_rmse,
            scores.mean_rmse(candidate),
            candidate == select_best_parameters(scores),
        )
        for candidate in scores.grid
        for fold in scores.folds
    ]
    return summary_frame(
        spark,
        rows,
        "num_trees int, max_depth int, fold int, validation_rows bigint, "
        "rmse double, baseline_rmse double, mean_rmse double, is_best boolean",
    )


def _save_and_reload(
    spark: SparkSession, model: PipelineModel | None
) -> PipelineModel | None:
    """Save the model and reload it from storage, as a downstream job would."""
    if model is None:
        return None
    path = scratch_lake(spark).density_models
    save_model(model, path)
    return load_model(path)


def saved_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every cell-hour with finite coordinates using both the reloaded and the in-memory default model."""
    model = fit_density_model(training_rows(spark, data_dir))
    labelled = training_set.training_rows(load(spark, data_dir, "density_labels"))
    flagged = labelled.withColumn("trained_on", F.col("label") < DEPOT_DENSITY)
    return predict_density(
        model,
        predict_density(_save_and_reload(spark, model), flagged),
        "original_prediction",
    )


def stream_density_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score a stream of pings with the saved density model and return the output table."""
    lake = scratch_lake(spark)
    model = _save_and_reload(spark, fit_density_model(training_rows(spark, data_dir)))
    pings = read_table_stream(spark, get_streaming_table(data_dir, "ping_history"))
    score_stream(pings, model, lake.scored_pings, lake.checkpoint("scoring"))
    return read_table(spark, lake.scored_pings)


def zone_density_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the density for each city zone and hour of day."""
    return forecast_zones(
        fit_density_model(training_rows(spark, data_dir)),
        load(spark, data_dir, "city_zones"),
    )


def density_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank latitude, longitude and hour by feature importance in the default random forest."""
    training_data = training_rows(spark, data_dir)
    importances = feature_importances(fit_density_model(training_data))
    row_count = training_data.count()
    ranked = sorted(importances, key=lambda feature: (-importances[feature], feature))
    return summary_frame(
        spark,
        [
            (feature, row_count, importances[feature], rank)
            for rank, feature in enumerate(ranked, start=1)
        ],
        "feature string, training_rows bigint, importance double, importance_rank int",
    )


def density_unseen_area_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-fold predictions for each cell-hour using spatial block cross-validation."""
    predictions = out_of_fold_predictions(
        training_set.with_area_fold(training_rows(spark, data_dir))
    )
    return predictions.select(*FEATURES, "fold", "label", "prediction", "baseline")


def density_drift(
    spark: SparkSession, data_dir: str, day: date = REPORTING_DAY
) -> DataFrame:
    """Flag the hours of ``day`` whose densities have drifted from the training labels enough to need retraining."""
    observed = cell_hour_counts(
        filter_by_day(load(spark, data_dir, "ping_history"), day)
    )
    return drift.compute_density_drift(
        drift.label_histogram(training_rows(spark, data_dir)), observed
    )


DENSITY_DRIFT_SQL = f"""
WITH densities AS (
    SELECT hour_of_day, label, false AS is_new FROM ({TRAINING_ROWS_SQL})
    UNION ALL
    SELECT hour_of_day, traffic_density, true FROM {sql.DATED_HEATMAP}
    WHERE date = {sql.DAY} AND traffic_density < 50 AND isfinite(grid_lat) AND isfinite(grid_lon)
), shares AS (
    SELECT hour_of_day,
        (count(*) FILTER (NOT is_new AND own_class = class) + 0.5) / (count(*) FILTER (NOT is_new) + 3) AS earlier,
        (count(*) FILTER (is_new AND own_class = class) + 0.5) / (count(*) FILTER (is_new) + 3) AS later
    FROM (SELECT *, floor(log2(greatest(label, 1))) AS own_class, unnest(range(6)) AS class FROM densities)
    GROUP BY hour_of_day, class HAVING count(DISTINCT is_new) = 2
), hours AS (
    SELECT hour_of_day, count(*) FILTER (NOT is_new) AS training_rows, count(*) FILTER (is_new) AS observed_rows,
        avg(label) FILTER (NOT is_new) AS training_mean, avg(label) FILTER (is_new) AS observed_mean
    FROM densities GROUP BY ALL
), indexes AS (
    SELECT hour_of_day, sum((later - earlier) * ln(later / earlier)) AS stability_index FROM shares GROUP BY ALL
)
SELECT *, stability_index > 0.25 AS drifted FROM hours LEFT JOIN indexes USING (hour_of_day)"""


def _dated_densities(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        cell_hour_counts(load(spark, data_dir, "ping_history")), "cell-hours"
    )


def density_next_day_backtest(
    spark: SparkSession, data_dir: str, day: date = REPORTING_DAY
) -> DataFrame:
    """Backtest a density forecast for ``day``, trained on earlier days, against two naive baselines."""
    return training.run_backtest(
        _dated_densities(spark, data_dir), day, scratch_lake(spark).run_log
    )


def density_history_forecast(
    spark: SparkSession, data_dir: str, day: date = REPORTING_DAY
) -> DataFrame:
    """Forecast densities for ``day`` from each cell's recent history, alongside the location-and-hour forecast."""
    cell_hours = cell_hour_counts(load(spark, data_dir, "ping_history"))
    return training.run_history_forecast(cell_hours, day, scratch_lake(spark).run_log)


def density_model_retraining(
    spark: SparkSession, data_dir: str, day: date = REPORTING_DAY
) -> DataFrame:
    """Evaluate on ``day`` a champion model from two days earlier against a challenger trained on all prior days."""
    lake = scratch_lake(spark)
    cell_hours = _dated_densities(spark, data_dir)
    registry = ModelRegistry(spark, lake.density_models)
    champion_data = cell_hours.filter(F.col("date") == day - timedelta(days=2))
    if champion := training.train_version(champion_data, registry, lake.run_log):
        registry.promote(champion)
    return training.retrain(cell_hours, day, registry, lake.run_log)


def messages_to_model_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline end to end from the broker log to a saved model and return a one-row summary."""
    lake = scratch_lake(spark)
    run = messages_to_model(
        spark,
        as_message_log(get_streaming_table(data_dir, "feed_messages")),
        lake,
        REPORTING_DAY,
        CLOCK,
    )
    day_ping_count = (
        read_table(spark, lake.spatial_heatmap)
        .agg(F.zeroifnull(F.sum("traffic_density")))
        .first()[0]
    )
    summary = (
        read_table(spark, lake.bronze).count(),
        read_table(spark, lake.silver).count(),
        day_ping_count,
        *(
            run.params[name]
            for name in ("train_rows", "test_rows", "best_num_trees", "best_max_depth")
        ),
        *(run.metrics[name] for name in ("rmse", "r2")),
    )
    return summary_frame(
        spark,
        [summary],
        "bronze_rows bigint, silver_rows bigint, day_pings bigint, train_rows bigint, test_rows bigint, "
        "best_num_trees int, best_max_depth int, rmse double, r2 double",
    )
