"""Infer each line's usual route and stops from its vehicles' noisy GPS tracks.

A single journey is sampled too sparsely to show the route, but many journeys together cover it. Spark aggregates a
line's pings into small weighted cells, then clusters them per tile into a waypoint every few dozen metres. Only a
line's waypoints are collected in one task, where they are connected into paths. Stops appear as peaks in ping density
along a path, because vehicles report at a steady rate and dwell there longer.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetwake.functions.geo import to_cartesian
from fleetwake.operators import route_trace
from fleetwake.operators.aggregate import with_cell_index
from fleetwake.operators.cubes import cube_of, with_cubes_near
from fleetwake.operators.joins import join_aggregate, repartition_by_keys
from fleetwake.operators.movement import POSITION, driven_legs
from fleetwake.sources.scratch import materialize

# Pickle the tracing module by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(route_trace)

# Cells span about 11 m from north to south.
_CELL_DECIMALS = 4

# Each tile includes the cells within a margin of this many waypoint radii, so adjacent tiles agree at the boundary.
_TILE = ("line_number", "cube")
_TILE_SIDE_M = 2_000.0
_TILE_MARGIN_RADII = 4

# A cell with less than this fraction of a typical cell's pings is a diversion or an error, not the usual route.
_MIN_CELL_PING_RATIO = 0.05

_WAYPOINTS_SCHEMA = "line_number string, x double, y double, z double, pings long"
_PATHS_SCHEMA = f"{_WAYPOINTS_SCHEMA}, branch int, point_order int, distance_m double, loop_m double"


def _driven_cells(pings: DataFrame) -> DataFrame:
    """Aggregate the endpoints of driven legs per line and cell into a ``pings`` count and a Cartesian centroid."""
    legs = with_cell_index(driven_legs(pings), _CELL_DECIMALS)
    key = ("line_number", "row", "column")
    point = to_cartesian()
    cells = legs.groupBy(*key).agg(
        F.count("*").alias("pings"), *(F.avg(name).alias(name) for name in POSITION)
    )
    return cells.select(*key, "pings", *(point[axis].alias(axis) for axis in "xyz"))


def _drop_rare_cells(cells: DataFrame) -> DataFrame:
    """Drop cells far below the line's ping-weighted geometric mean count, which is robust to stops and outliers."""
    pings = F.col("pings")
    baselines = cells.groupBy("line_number").agg(
        F.exp(F.sum(pings * F.log(pings)) / F.sum(pings)).alias("typical")
    )
    return (
        join_aggregate(cells, baselines, "line_number")
        .where(pings >= _MIN_CELL_PING_RATIO * F.col("typical"))
        .drop("typical")
    )


def _build_waypoints(cells: DataFrame, radius_m: float) -> DataFrame:
    """Cluster each line's cells into waypoints, counting the ``pings`` within ``radius_m`` of each."""

    def cluster_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([("row", "ascending"), ("column", "ascending")])
        points = np.column_stack([tile[axis] for axis in "xyz"])
        seeds, centroids, ping_counts = zip(
            *route_trace.cluster_waypoints(points, tile["pings"].to_numpy(), radius_m)
        )
        line, in_tile = tile.select(["line_number", "is_own"]).take(list(seeds)).columns
        coordinates = dict(zip("xyz", np.transpose(centroids)))
        return pa.table(
            {
                "line_number": line,
                **coordinates,
                "pings": ping_counts,
                "is_own": in_tile,
            }
        )

    point = F.struct(*"xyz")
    tiled = with_cubes_near(cells, point, _TILE_MARGIN_RADII * radius_m, _TILE_SIDE_M)
    tiled = repartition_by_keys(
        tiled.withColumn("is_own", F.col("cube") == cube_of(point, _TILE_SIDE_M)),
        *_TILE,
    )
    return (
        tiled.groupBy(*_TILE)
        .applyInArrow(cluster_tile, f"{_WAYPOINTS_SCHEMA}, is_own boolean")
        .where("is_own")
        .drop("is_own")
    )


def _is_stop() -> Column:
    """Flag the ends of the main branch, and statistically significant ping peaks of at least twice the rolling median.

    The last waypoint of a loop is excluded because it duplicates the first.
    """
    branch_window = Window.partitionBy("line_number", "branch").orderBy("point_order")
    pings = F.col("pings")
    previous_pings = F.lag(pings).over(branch_window)
    next_pings = F.lead(pings).over(branch_window)
    rolling_median = F.percentile(pings, 0.5).over(branch_window.rowsBetween(-15, 15))
    is_terminus = (F.col("branch") == 0) & (
        previous_pings.isNull() | next_pings.isNull()
    )
    is_peak = (pings > F.zeroifnull(previous_pings)) & (
        pings >= F.zeroifnull(next_pings)
    )
    is_significant = pings >= F.greatest(
        2 * rolling_median, rolling_median + 4 * F.sqrt(rolling_median)
    )
    return (is_terminus | (is_peak & is_significant)) & (
        F.col("loop_m").isNull() | next_pings.isNotNull()
    )


def route_shapes(
    pings: DataFrame,
    radius_m: float = 25.0,
    max_link_m: float = 300.0,
    min_branch_m: float = 400.0,
    min_pings: int = 2,
) -> DataFrame:
    """Return each line's route as waypoints ordered by ``point_order``, with ``is_stop`` set where vehicles dwell.

    ``branch`` 0 is the most used path; the others are side branches or disconnected segments. ``distance_m`` is the
    cumulative distance along the branch, and ``pings`` counts the pings within ``radius_m`` of the waypoint. Depots are
    excluded because only driven legs count. A line with too few pings to trace has no rows. A circular branch ends at
    its starting point and has its length in ``loop_m``, which is null for other branches.
    """

    def trace_line(waypoints: pd.DataFrame) -> pd.DataFrame:
        waypoints = waypoints.sort_values(list("xyz"))
        line = waypoints["line_number"].iloc[0]
        points = waypoints[list("xyz")].to_numpy()
        weights = waypoints["pings"].to_numpy()
        paths = route_trace.trace_paths(points, weights, max_link_m, min_branch_m)

        rows = []
        for branch, path in enumerate(
            sorted(paths, key=lambda path: -weights[path].sum())
        ):
            cumulative_m = np.r_[
                0, np.linalg.norm(np.diff(points[path], axis=0), axis=1).cumsum()
            ]
            loop_m = cumulative_m[-1] if path[0] == path[-1] else None
            rows += [
                (line, *points[i], weights[i], branch, n + 1, cumulative_m[n], loop_m)
                for n, i in enumerate(path)
            ]
        return pd.DataFrame(rows)

    cells = _drop_rare_cells(materialize(_driven_cells(pings), "driven-cells"))
    return (
        repartition_by_keys(
            _build_waypoints(cells, radius_m).where(F.col("pings") >= min_pings),
            "line_number",
        )
        .groupBy("line_number")
        .applyInPandas(trace_line, _PATHS_SCHEMA)
        .select(
            "line_number",
            "branch",
            "point_order",
            F.degrees(F.atan2("z", F.hypot("x", "y"))).alias("latitude"),
            F.degrees(F.atan2("y", "x")).alias("longitude"),
            "distance_m",
            "pings",
            _is_stop().alias("is_stop"),
            "loop_m",
        )
    )
