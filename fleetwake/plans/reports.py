"""Registry of named reports that can be run against a data lake."""

from __future__ import annotations

from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwake.functions.times import UTC, local_date, hour_start_timestamp
from fleetwake.ml.drift import compute_density_drift
from fleetwake.ml.forecast import forecast_zones
from fleetwake.ml.profiles import build_cell_profiles, cluster_profiles
from fleetwake.ml.tracking import ModelRegistry
from fleetwake.operators import (
    audit,
    bunching,
    fleet,
    headways,
    heatmap,
    movement,
    network,
    routes,
    stops,
)
from fleetwake.operators.aggregate import (
    filter_by_date_range,
    cell_hour_counts,
    order_stats,
    filter_plausible_pings,
)
from fleetwake.operators.cleanse import Freshness
from fleetwake.operators.jumps import find_position_errors
from fleetwake.operators.zones import zone_density
from fleetwake.plans.gold import exact_dated_heatmap, exact_line_stats
from fleetwake.sources.lake import Lake
from fleetwake.sources.scratch import materialize
from fleetwake.sources.tables import Table, read_table
from fleetwake.streaming.gaps import find_signal_gaps


@dataclass(frozen=True)
class ReportContext:
    """Inputs for a report: a data lake and a reporting period of ``days`` UTC days ending on ``day``.

    ``zones`` is a table of city zones, and ``feed_zone`` is the time zone of the feed's timestamps. If ``lines`` is
    set, ping-based reports are filtered to those lines.
    """

    spark: SparkSession
    lake: Lake
    day: date
    days: int = 1
    zones: Table | None = None
    feed_zone: str = UTC
    lines: Collection[str] | None = None

    @property
    def first_day(self) -> date:
        return self.day - timedelta(days=self.days - 1)

    def history(self) -> DataFrame:
        """Read silver without a date filter, for reports on ``day`` alone that apply their own lookback."""
        pings = read_table(self.spark, self.lake.silver)
        return fleet.filter_by_lines(pings, self.lines) if self.lines else pings

    def pings(self) -> DataFrame:
        """Read the silver pings with a signal date in the reporting period."""
        return filter_by_date_range(self.history(), self.first_day, self.day)

    def bronze(self) -> DataFrame:
        """Read the bronze rows ingested during the reporting period."""
        return read_table(self.spark, self.lake.bronze).filter(
            F.col("landing_date").between(self.first_day, self.day)
        )

    def city_zones(self) -> DataFrame:
        """Read the city zones to compute densities for."""
        if self.zones is None:
            raise ValueError("Missing setting: the table of city zones")
        return read_table(self.spark, self.zones)


def _zone_forecast(ctx: ReportContext) -> DataFrame:
    model = ModelRegistry(ctx.spark, ctx.lake.density_models).load_current()
    return forecast_zones(model, ctx.city_zones())


def _drift_from_training(ctx: ReportContext) -> DataFrame:
    registry = ModelRegistry(ctx.spark, ctx.lake.density_models)
    if (version := registry.current_version()) is None:
        raise ValueError(
            "No model is in service, so nothing can have drifted from its training labels"
        )
    return compute_density_drift(
        registry.labels(version), cell_hour_counts(ctx.pings())
    )


def _reconciliation(ctx: ReportContext) -> DataFrame:
    # Duplicate detection depends on earlier loads, so reconcile the full bronze table.
    bronze = read_table(ctx.spark, ctx.lake.bronze)
    return audit.reconcile_layers(
        bronze, ctx.day, Freshness.at_landing(zone=ctx.feed_zone)
    )


def _routes(ctx: ReportContext) -> DataFrame:
    return materialize(routes.route_shapes(ctx.pings()), "routes")


def _stop_events(ctx: ReportContext) -> DataFrame:
    return stops.stop_events(ctx.pings(), _routes(ctx))


def _signal_gaps(ctx: ReportContext) -> DataFrame:
    sessions = read_table(ctx.spark, ctx.lake.contact_spells).filter(
        F.col("resumed_on") >= ctx.first_day
    )
    period_end = F.least(
        hour_start_timestamp(F.lit(ctx.day + timedelta(days=1))), F.current_timestamp()
    )
    return find_signal_gaps(
        sessions.filter(local_date("silent_from").between(ctx.first_day, ctx.day)),
        period_end,
    )


REPORTS: dict[str, Callable[[ReportContext], DataFrame]] = {
    "line_stats": lambda ctx: order_stats(exact_line_stats(ctx.pings())),
    "peak_vehicles": lambda ctx: fleet.peak_vehicles(exact_line_stats(ctx.pings())),
    "busiest_lines": lambda ctx: fleet.busiest_lines(exact_line_stats(ctx.pings())),
    "fleet_by_hour": lambda ctx: fleet.fleet_by_hour(ctx.pings()),
    "fleet_rollup": lambda ctx: fleet.fleet_rollup(ctx.pings()),
    "concurrent_vehicles": lambda ctx: fleet.peak_concurrent_vehicles(ctx.pings()),
    "service_change": lambda ctx: fleet.line_service_change(ctx.history(), ctx.day),
    "line_speed": lambda ctx: movement.line_hour_speed(ctx.pings()),
    "headways": lambda ctx: headways.line_headways(_stop_events(ctx)),
    "bunching": lambda ctx: bunching.vehicle_bunching(ctx.pings()),
    "vehicle_runs": lambda ctx: movement.vehicle_runs(ctx.pings()),
    "vehicle_usage": lambda ctx: movement.daily_usage(ctx.pings()),
    "parked_episodes": lambda ctx: movement.parked_episodes(ctx.pings()),
    "position_errors": lambda ctx: find_position_errors(ctx.pings()),
    "timelapse": lambda ctx: movement.timelapse_positions(ctx.history(), ctx.day),
    "zoom_levels": lambda ctx: heatmap.zoom_levels(ctx.pings()),
    "hotspots": lambda ctx: heatmap.hourly_hotspots(
        exact_dated_heatmap(filter_plausible_pings(ctx.pings()))
    ),
    "smoothed_density": lambda ctx: heatmap.smoothed_density(ctx.pings()),
    "moving_density": lambda ctx: movement.moving_density(ctx.history(), ctx.day),
    "density_quantiles": lambda ctx: heatmap.density_quantiles(
        cell_hour_counts(ctx.pings())
    ),
    "cell_flows": lambda ctx: movement.cell_flows(ctx.pings()),
    "congestion": lambda ctx: movement.congestion(ctx.pings()),
    "cell_clusters": lambda ctx: cluster_profiles(build_cell_profiles(ctx.pings())),
    "depot_areas": lambda ctx: network.depot_areas(ctx.pings()),
    "corridor_overlap": lambda ctx: network.corridor_overlap(ctx.pings()),
    "line_networks": lambda ctx: network.line_networks(ctx.pings()),
    "route_shapes": lambda ctx: routes.route_shapes(ctx.pings()),
    "route_adherence": lambda ctx: stops.route_adherence(ctx.pings(), _routes(ctx)),
    "stop_events": _stop_events,
    "travel_times": lambda ctx: stops.travel_times(_stop_events(ctx)),
    "zone_density": lambda ctx: zone_density(ctx.pings(), ctx.city_zones()),
    "zone_forecast": _zone_forecast,
    "density_drift": _drift_from_training,
    "outages": lambda ctx: audit.detect_outages(ctx.bronze()),
    "schema_drift": lambda ctx: audit.schema_drift(ctx.bronze()),
    "duplicates": lambda ctx: audit.duplicate_report(
        ctx.bronze(), Freshness.at_landing(zone=ctx.feed_zone)
    ),
    "clock_faults": lambda ctx: audit.clock_faults(ctx.bronze(), zone=ctx.feed_zone),
    "latency": lambda ctx: audit.latency_quantiles(ctx.bronze(), ctx.feed_zone),
    "signal_gaps": _signal_gaps,
    "reconciliation": _reconciliation,
}
