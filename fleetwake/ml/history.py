"""Forecast a day's densities using rolling-window features from each cell's preceding days.

A random forest discretizes each coordinate into a few dozen bins, far too coarse to distinguish adjacent streets.
A cell's own recent densities provide that resolution regardless of map size.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetwake.functions.geo import is_finite
from fleetwake.ml.forest import concurrently, fit_density_model, predict_density
from fleetwake.ml.training_set import FEATURES, eligible_rows
from fleetwake.operators.aggregate import CELL
from fleetwake.sources.scratch import materialize

HISTORY_FEATURES = ("recent_hours", "recent_density", "recent_hour_density")

# Maps each prediction column to the features of the model that produces it.
_FEATURES_BY_FORECAST = {
    "prediction": (*FEATURES, *HISTORY_FEATURES),
    "place_prediction": FEATURES,
}


def with_history_features(cell_hours: DataFrame, lookback_days: int = 7) -> DataFrame:
    """Add per-cell features over the preceding ``lookback_days`` to the dated cell-hours with finite coordinates.

    ``recent_hours`` counts the cell's hours with pings and ``recent_density`` is their mean density.
    ``recent_hour_density`` is the mean for the same hour of day. Both means are 0 when there is no history.
    A cell has at most 24 rows per day.
    """
    cell_window = (
        Window.partitionBy(*CELL)
        .orderBy(F.unix_date("date"))
        .rangeBetween(-lookback_days, -1)
    )
    cell_hour_window = cell_window.partitionBy(*CELL, "hour_of_day")
    return cell_hours.filter(is_finite(*CELL)).withColumns(
        {
            "recent_hours": F.count("*").over(cell_window),
            "recent_density": F.zeroifnull(F.avg("traffic_density").over(cell_window)),
            "recent_hour_density": F.zeroifnull(
                F.avg("traffic_density").over(cell_hour_window)
            ),
        }
    )


def forecast_with_history(
    cell_hours: DataFrame, day: date, lookback_days: int = 7
) -> DataFrame:
    """Add history features to the eligible cell-hours of ``day`` and score them with two forests fit on earlier dates.

    ``prediction`` uses the history features. ``place_prediction`` uses only location and hour, as a baseline.
    """
    date_col = F.col("date")
    history_df = materialize(
        with_history_features(cell_hours.filter(date_col <= day), lookback_days),
        "cell-history",
    )
    train_df, forecast = (
        eligible_rows(history_df.filter(condition), carry=HISTORY_FEATURES)
        for condition in (date_col < day, date_col == day)
    )
    models = concurrently(
        history_df.sparkSession,
        lambda features: fit_density_model(train_df, features=features),
        list(_FEATURES_BY_FORECAST.values()),
    )
    for prediction_col, model in zip(_FEATURES_BY_FORECAST, models):
        forecast = predict_density(model, forecast, prediction_col)
    return forecast
