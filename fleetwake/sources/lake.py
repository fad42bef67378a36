"""Data lake layout: table, checkpoint and model locations under a single root folder."""

from __future__ import annotations

from dataclasses import dataclass

from fleetwake import schemas
from fleetwake.sources.feed import MessageLog
from fleetwake.sources.tables import Table

_HOURLY_PARTITION_COLUMNS = ("date", "hour_of_day")


def _table_property(
    folder: str,
    schema: str | None = None,
    partition_by: str | tuple[str, ...] | None = None,
    versioned: bool = False,
) -> property:
    return property(
        lambda lake: Table(
            lake.path(folder), schema, partition_by, lake.format, versioned
        )
    )


@dataclass(frozen=True)
class Lake:
    """The data lake for one fleet. Each table property returns a ``Table`` in the lake's ``format``.

    ``silver_path`` overrides the silver table location for all jobs, for example to use a compacted copy.
    """

    root: str
    format: str = "parquet"
    silver_path: str | None = None

    bronze = _table_property("bronze", schemas.DATED_BRONZE, "landing_date")
    accepted = _table_property("screened/accepted", schemas.BRONZE)
    quarantine = _table_property("screened/quarantine", schemas.QUARANTINE)

    silver_archive = _table_property("silver_archive", schemas.SILVER, "date")
    expired_silver = _table_property("silver_expired", schemas.SILVER, "date")
    clean_tracks = _table_property("clean_tracks", schemas.SILVER, "date")
    repaired_lines = _table_property("repaired_lines", schemas.REPAIRED_PINGS, "date")

    operational_stats = _table_property(
        "gold/operational_stats", schemas.LINE_STATS, versioned=True
    )
    spatial_heatmap = _table_property(
        "gold/spatial_heatmap", schemas.HEATMAP, versioned=True
    )
    stats_history = _table_property("gold/stats_history", schemas.LINE_STATS, "date")
    heatmap_history = _table_property(
        "gold/heatmap_history", schemas.DATED_HEATMAP, "date"
    )
    density_frames = _table_property(
        "gold/density_frames", schemas.HEATMAP, "hour_of_day"
    )
    vehicle_sketches = _table_property(
        "gold/vehicle_sketches", schemas.VEHICLE_SKETCHES, "date"
    )

    live_stats = _table_property(
        "live/line_stats", schemas.LINE_STATS, _HOURLY_PARTITION_COLUMNS
    )
    live_heatmap = _table_property(
        "live/heatmap", schemas.SKETCHED_HEATMAP, _HOURLY_PARTITION_COLUMNS
    )
    live_windows = _table_property(
        "live/line_windows", schemas.LINE_WINDOWS, _HOURLY_PARTITION_COLUMNS
    )
    latest_positions = _table_property(
        "live/latest_positions", schemas.LATEST_POSITIONS, "vehicle_bucket"
    )
    contact_spells = _table_property(
        "live/contact_spells", schemas.CONTACT_SESSIONS, "resumed_on"
    )
    scored_pings = _table_property("live/scored_pings", schemas.SCORED_PINGS)

    arrival_forecast = _table_property("models/arrival_forecast", versioned=True)
    training_set = _table_property("models/training_set")
    run_log = _table_property("models/run_log", schemas.RUN_LOG)

    def __post_init__(self) -> None:
        if not self.root or not self.root.strip():
            raise ValueError("Missing setting: the lake's root folder")

    def path(self, folder: str) -> str:
        """Return the path of ``folder`` under the lake root."""
        return f"{self.root.rstrip('/')}/{folder}"

    def checkpoint(self, stream_name: str) -> str:
        """Return the checkpoint location for a stream."""
        return f"{self.checkpoints}/{stream_name}"

    @property
    def checkpoints(self) -> str:
        """The root folder for all stream checkpoints."""
        return self.path("checkpoints")

    @property
    def silver(self) -> Table:
        """The table of cleaned pings, partitioned by UTC signal date."""
        return Table(
            self.silver_path or self.path("silver"), schemas.SILVER, "date", self.format
        )

    @property
    def message_log(self) -> MessageLog:
        """The file-based message log used between landed responses and bronze when there is no broker."""
        return MessageLog(self.path("messages"), self.format)

    @property
    def density_models(self) -> str:
        """The folder that stores the traffic density model versions."""
        return self.path("models/traffic_density")

    @property
    def arrival_models(self) -> str:
        """The folder that stores the arrival time model versions."""
        return self.path("models/zone_arrival")
