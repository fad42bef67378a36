"""Tests for the ML queries, using holdout accuracy and metrics recomputed from the query output."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrame

from fleetwake.queries import density, sql, tracks
from tests.compare import assert_matches_sql, run_sql

CELL_HOUR = ["grid_lat", "grid_lon", "hour_of_day"]
DATED_ROWS_SQL = f"""(
    SELECT date, grid_lat, grid_lon, hour_of_day, CAST(traffic_density AS DOUBLE) AS label FROM {sql.DATED_HEATMAP}
    WHERE traffic_density < 50 AND isfinite(grid_lat) AND isfinite(grid_lon))"""


def rmse(labels: pd.Series, predictions: pd.Series | float) -> float:
    return float(np.sqrt(((labels - predictions) ** 2).mean()))


def collect_and_check_exact_columns(
    actual_df: DataFrame, data_dir: str, reference_sql: str
) -> pd.DataFrame:
    """Assert that the columns in the reference query match, then return the full result as a pandas DataFrame."""
    actual = actual_df.toArrow()
    assert_matches_sql(
        actual.select(run_sql(data_dir, reference_sql).column_names),
        data_dir,
        reference_sql,
    )
    return actual.to_pandas()


def test_tuned_forest_beats_mean_baseline_on_holdout_and_reports_correct_metrics(
    spark, awkward_data
):
    split_sql = f"SELECT * EXCLUDE (fold) FROM ({density.TRAINING_SET_SPLIT_SQL})"
    result = collect_and_check_exact_columns(
        density.density_training_job(spark, awkward_data), awkward_data, split_sql
    )
    train = result[result.split == "train"]
    test = result[result.split == "test"]
    test_rmse = rmse(test.label, test.prediction)

    assert 0.15 <= len(test) / len(result) <= 0.25
    assert test_rmse < 0.7 * rmse(test.label, train.label.mean())
    assert result.rmse.unique() == pytest.approx([test_rmse])
    assert result.r2.unique() == pytest.approx(
        [1 - test_rmse**2 / test.label.var(ddof=0)]
    )
    assert result.prediction.between(train.label.min(), train.label.max()).all()
    assert set(result.best_num_trees) < {20, 50} and set(result.best_max_depth) < {
        5,
        10,
    }


def test_tuning_scores_beat_baseline_and_flag_lowest_mean_rmse(spark, awkward_data):
    folds_sql = f"""
        WITH train AS (SELECT fold, label FROM ({density.TRAINING_SET_SPLIT_SQL}) WHERE split = 'train')
        SELECT unnest([20, 20, 50, 50]) AS num_trees, unnest([5, 10, 5, 10]) AS max_depth, fold,
            count(*) AS validation_rows, sqrt(avg(pow(label - baseline, 2))) AS baseline_rmse
        FROM (SELECT *, (SELECT avg(label) FROM train WHERE fold <> own.fold) AS baseline FROM train AS own)
        GROUP BY fold"""
    scores = collect_and_check_exact_columns(
        density.density_tuning_scores(spark, awkward_data), awkward_data, folds_sql
    )

    assert (scores.rmse < scores.baseline_rmse).all()
    assert np.allclose(
        scores.mean_rmse,
        scores.groupby(["num_trees", "max_depth"]).rmse.transform("mean"),
    )
    assert scores[scores.is_best].mean_rmse.tolist() == [scores.mean_rmse.min()] * 3


def test_loaded_model_matches_original_predictions(spark, awkward_data):
    finite_labels_sql = """
        SELECT grid_lat, grid_lon, hour_of_day, CAST(traffic_density AS DOUBLE) AS label, label < 50 AS trained_on
        FROM density_labels WHERE isfinite(grid_lat) AND isfinite(grid_lon)"""
    result = collect_and_check_exact_columns(
        density.saved_model_scoring(spark, awkward_data),
        awkward_data,
        finite_labels_sql,
    )
    train = result[result.trained_on]

    assert np.allclose(result.prediction, result.original_prediction)
    assert rmse(train.label, train.prediction) < rmse(train.label, train.label.mean())


def test_zone_forecast_captures_rush_hours_and_skips_invalid_coordinates(
    spark, awkward_data
):
    cells_sql = f"""
        SELECT zone_id, zone_name, CAST(unnest(range(24)) AS INTEGER) AS hour_of_day,
            CASE WHEN placed THEN {sql.snap_to_grid("latitude")} END AS grid_lat,
            CASE WHEN placed THEN {sql.snap_to_grid("longitude")} END AS grid_lon
        FROM (SELECT *, abs(latitude) <= 90 AND abs(longitude) <= 180 AS placed FROM city_zones)"""
    result = collect_and_check_exact_columns(
        density.zone_density_forecast(spark, awkward_data), awkward_data, cells_sql
    )
    # Only in-town zones have rush hours. The rest are closer to outlier labels, e.g. high night density at (0, 0).
    hourly_mean = (
        result[result.grid_lat == 43.07].groupby("hour_of_day").prediction.mean()
    )

    assert (result.prediction.isna() == result.grid_lat.isna()).all()
    assert hourly_mean[[7, 8, 16, 17]].min() > hourly_mean[[1, 2, 22, 23]].max()
    assert result.groupby(CELL_HOUR).prediction.nunique().max() == 1


def test_zone_forecast_captures_daily_seasonality_on_recorded_data(
    spark, recorded_data
):
    predicted = (
        density.zone_density_forecast(spark, recorded_data)
        .toPandas()
        .groupby("hour_of_day")
        .prediction.mean()
    )
    observed = (
        density.training_rows(spark, recorded_data)
        .toPandas()
        .groupby("hour_of_day")
        .label.mean()
    )

    assert predicted.corr(observed) > 0.8
    assert (
        predicted[observed.nlargest(4).index].min()
        > predicted[observed.nsmallest(4).index].max()
    )


def test_stream_scores_pings_with_finite_coordinates_by_cell_and_hour(
    spark, awkward_data
):
    pings_sql = f"""
        SELECT vehicle_id, signal_timestamp, grid_lat, grid_lon, hour_of_day FROM {sql.PINGS}
        WHERE isfinite(latitude) AND isfinite(longitude)"""
    result = collect_and_check_exact_columns(
        density.stream_density_scoring(spark, awkward_data), awkward_data, pings_sql
    )
    hourly_mean = (
        result[result.grid_lat.between(43, 43.1)]
        .groupby("hour_of_day")
        .prediction.mean()
    )
    is_rush_hour = hourly_mean.index.isin([7, 8, 16, 17])

    assert result.prediction.between(1, 49).all()
    assert hourly_mean[is_rush_hour].mean() > hourly_mean[~is_rush_hour].mean() + 1
    assert result.groupby(CELL_HOUR).prediction.nunique().max() == 1


def test_uninformative_feature_has_lowest_importance(spark, awkward_data):
    result = (
        density.density_feature_importance(spark, awkward_data)
        .toPandas()
        .sort_values("importance_rank")
    )

    assert result.importance.sum() == pytest.approx(1)
    assert result.importance.is_monotonic_decreasing
    assert result.feature.iloc[-1] == "grid_lon"
    assert set(result.training_rows) == {
        run_sql(awkward_data, density.TRAINING_ROWS_SQL).num_rows
    }


def test_spatial_cross_validation_beats_mean_baseline(spark, awkward_data):
    folds_sql = f"""
        WITH blocks AS (
            SELECT *, CAST(floor(round(grid_lat * 1000) / 10) + floor(round(grid_lon * 1000) / 10) AS INTEGER) AS block,
                (block % 3 + 3) % 3 AS fold
            FROM ({density.TRAINING_ROWS_SQL}))
        SELECT * EXCLUDE (block), (SELECT avg(label) FROM blocks WHERE fold <> own.fold) AS baseline
        FROM blocks AS own"""
    result = collect_and_check_exact_columns(
        density.density_unseen_area_validation(spark, awkward_data),
        awkward_data,
        folds_sql,
    )

    assert rmse(result.label, result.prediction) < rmse(result.label, result.baseline)


def test_backtest_includes_previous_day_and_training_mean_baselines(
    spark, awkward_data
):
    baselines_sql = f"""
        SELECT grid_lat, grid_lon, hour_of_day, label, coalesce(traffic_density, 0) AS previous_day_density,
            (SELECT avg(label) FROM {DATED_ROWS_SQL} WHERE date < {sql.DAY}) AS training_mean
        FROM (SELECT * FROM {DATED_ROWS_SQL} WHERE date = {sql.DAY})
        LEFT JOIN (SELECT * FROM {sql.DATED_HEATMAP} WHERE date = {sql.DAY} - 1)
            USING (grid_lat, grid_lon, hour_of_day)"""
    result = collect_and_check_exact_columns(
        density.density_next_day_backtest(spark, awkward_data),
        awkward_data,
        baselines_sql,
    )
    train_labels = (
        run_sql(
            awkward_data, f"SELECT label FROM {DATED_ROWS_SQL} WHERE date < {sql.DAY}"
        )
        .to_pandas()
        .label
    )

    assert result.prediction.between(train_labels.min(), train_labels.max()).all()


def test_backtest_tracks_observed_density_on_recorded_data(spark, recorded_data):
    result = density.density_next_day_backtest(spark, recorded_data).toPandas()

    assert rmse(result.label, result.prediction) < rmse(
        result.label, result.training_mean
    )
    assert result.prediction.corr(result.label) > 0.1


@pytest.mark.parametrize("data_set", ["recorded_data", "awkward_data"])
def test_arrival_times_match_reference_and_forecast_beats_mean_baseline(
    spark, request, data_set
):
    data_dir = request.getfixturevalue(data_set)
    result = collect_and_check_exact_columns(
        tracks.zone_arrival_forecast(spark, data_dir),
        data_dir,
        tracks.ACTUAL_ARRIVALS_SQL,
    )

    assert (result.predicted_seconds >= 0).all()
    # Synthetic vehicles move randomly, so only the recorded data has a learnable signal.
    if data_set == "recorded_data":
        model_rmse, baseline_rmse = (
            rmse(result.actual_seconds, result[column])
            for column in ("predicted_seconds", "baseline_seconds")
        )
        assert model_rmse < 0.9 * baseline_rmse


def test_history_features_use_only_prior_days(spark, awkward_data):
    history_sql = f"""
        SELECT grid_lat, grid_lon, today.hour_of_day, count(traffic_density) AS recent_hours,
            coalesce(avg(traffic_density), 0) AS recent_density,
            coalesce(avg(traffic_density) FILTER (past.hour_of_day = today.hour_of_day), 0) AS recent_hour_density,
            label
        FROM (SELECT * FROM {DATED_ROWS_SQL} WHERE date = {sql.DAY}) AS today
        LEFT JOIN (SELECT * FROM {sql.DATED_HEATMAP} WHERE date BETWEEN {sql.DAY} - 7 AND {sql.DAY} - 1) AS past
            USING (grid_lat, grid_lon)
        GROUP BY ALL"""
    result = collect_and_check_exact_columns(
        density.density_history_forecast(spark, awkward_data), awkward_data, history_sql
    )

    assert result.prediction.between(1, 49).all()


def test_history_features_improve_forecast_on_holdout_day(spark, recorded_data):
    result = density.density_history_forecast(spark, recorded_data).toPandas()

    assert rmse(result.label, result.prediction) < rmse(
        result.label, result.place_prediction
    )


def test_retraining_selects_model_with_lower_rmse(spark, awkward_data):
    comparison_sql = f"""
        WITH models AS (
            SELECT 'incumbent' AS model, count(*) AS train_rows, avg(label) AS mean
            FROM {DATED_ROWS_SQL} WHERE date = {sql.DAY} - 2
            UNION ALL
            SELECT 'challenger', count(*), avg(label) FROM {DATED_ROWS_SQL} WHERE date < {sql.DAY})
        SELECT model, train_rows, count(*) AS test_rows, sqrt(avg(pow(label - mean, 2))) AS baseline_rmse
        FROM models, {DATED_ROWS_SQL} WHERE date = {sql.DAY} GROUP BY ALL"""
    result = collect_and_check_exact_columns(
        density.density_model_retraining(spark, awkward_data),
        awkward_data,
        comparison_sql,
    )

    assert result[result.is_current].rmse.tolist() == [result.rmse.min()]


def test_messages_to_model_run_reconciles_row_counts_across_layers(spark, awkward_data):
    layer_counts_sql = f"""
        SELECT (SELECT count(*) FROM feed_messages) AS bronze_rows, count(*) AS silver_rows,
            count(*) FILTER ({sql.DATE} = {sql.DAY}) AS day_pings
        FROM (
            SELECT DISTINCT vehicle_id, signal_timestamp
            FROM {sql.parsed("(SELECT decode(msg_value) AS json_body FROM feed_messages)")} WHERE {sql.is_valid_ping()})"""
    (run,) = collect_and_check_exact_columns(
        density.messages_to_model_run(spark, awkward_data),
        awkward_data,
        layer_counts_sql,
    ).itertuples()

    assert (
        0 < run.test_rows < run.train_rows
        and run.test_rows + run.train_rows <= run.day_pings
    )
    assert 0 <= run.rmse <= 48 and run.r2 <= 1
