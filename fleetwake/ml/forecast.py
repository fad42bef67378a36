"""Score zones and pings with the density model, and backtest it on a held-out day."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date, timedelta

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwake.functions.geo import is_finite, is_valid_coordinate, snap_to_grid
from fleetwake.ml.forest import ForestSettings, fit_density_model, predict_density
from fleetwake.ml.training_set import FEATURES, eligible_rows
from fleetwake.operators.aggregate import CELL, with_grid_cell, with_time_buckets
from fleetwake.operators.joins import repartition_by_keys
from fleetwake.schemas import PING_KEY


def forecast_zones(
    model: PipelineModel | None, zones: DataFrame, hours: Collection[int] = range(24)
) -> DataFrame:
    """Predict the density at each zone's centre for each of ``hours``.

    Zones with invalid coordinates keep their rows, with a null cell and prediction.
    """
    has_valid_coords = F.col("placed")
    cells = (
        repartition_by_keys(zones, "zone_id")
        .withColumn("placed", is_valid_coordinate())
        .select(
            "zone_id",
            "zone_name",
            has_valid_coords,
            F.when(has_valid_coords, snap_to_grid("latitude"))
            .otherwise(0.0)
            .alias("grid_lat"),
            F.when(has_valid_coords, snap_to_grid("longitude"))
            .otherwise(0.0)
            .alias("grid_lon"),
            F.explode(F.lit(sorted(set(hours))).cast("array<int>")).alias(
                "hour_of_day"
            ),
        )
    )
    return predict_density(model, cells).select(
        "zone_id",
        "zone_name",
        "hour_of_day",
        *(
            F.when(has_valid_coords, F.col(name)).alias(name)
            for name in (*CELL, "prediction")
        ),
    )


def score_pings(model: PipelineModel | None, pings: DataFrame) -> DataFrame:
    """Predict the density for each ping's cell and hour. Pings without finite coordinates are dropped."""
    cells = with_grid_cell(with_time_buckets(pings.filter(is_finite())))
    return predict_density(model, cells.select(*PING_KEY, *FEATURES))


def backtest(
    cell_hours: DataFrame, day: date, settings: ForestSettings = ForestSettings()
) -> DataFrame:
    """Predict the eligible cell-hours of ``day`` with a random forest fitted on earlier dates only.

    The output includes two naive baselines: the previous day's density and the mean training label.
    ``cell_hours`` is scanned several times, so pass a materialized table.
    """
    date_col = F.col("date")
    train_df = eligible_rows(cell_hours.filter(date_col < day))
    previous_day_df = cell_hours.filter(date_col == day - timedelta(days=1)).select(
        *FEATURES, "traffic_density"
    )
    forecast = predict_density(
        fit_density_model(train_df, settings),
        eligible_rows(cell_hours.filter(date_col == day)),
    )
    return forecast.join(previous_day_df, list(FEATURES), "left").select(
        *forecast.columns,
        F.zeroifnull("traffic_density").alias("previous_day_density"),
        train_df.agg(F.avg("label")).scalar().alias("training_mean"),
    )
