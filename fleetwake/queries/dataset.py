"""Access to a recorded dataset, stored as one Parquet file or directory per table named ``<table>.parquet``."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession

from fleetwake import schemas
from fleetwake.operators.cleanse import Freshness
from fleetwake.sources.feed import MessageLog
from fleetwake.sources.lake import Lake
from fleetwake.sources.scratch import create_scratch_folder
from fleetwake.sources.tables import Table, read_table

# Default reporting date and the fixed processing time used by jobs.
REPORTING_DAY = date(2025, 11, 20)
DAY_BEFORE = REPORTING_DAY - timedelta(days=1)
CLOCK = datetime(2025, 11, 21, 0, 30, tzinfo=timezone.utc)
FRESH_AT_CLOCK = Freshness(CLOCK)

TABLES = {
    "feed_snapshots": "poll_id bigint, polled_at timestamp, body string",
    "feed_messages": "msg_offset bigint, msg_partition bigint, msg_value binary, msg_timestamp timestamp",
    "bronze_pings": schemas.BRONZE,
    "ping_history": schemas.PING,
    "ping_backfill": schemas.PING,
    "density_labels": "grid_lat double, grid_lon double, hour_of_day int, traffic_density bigint",
    "city_zones": schemas.CITY_ZONES,
}

_SCRATCH_DATABASE = "fleetwake_scratch"


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table from the dataset."""
    return read_table(
        spark, Table(f"{data_dir}/{table_name}.parquet", TABLES[table_name])
    )


def get_streaming_table(data_dir: str, table_name: str) -> Table:
    """Return a dataset table with a glob path, which a streaming source needs in order to read a single file."""
    return Table(f"{data_dir}/{{{table_name}.parquet}}", TABLES[table_name])


def as_message_log(table: Table) -> MessageLog:
    """Wrap a table that has the ``feed_messages`` schema as a message log."""
    return MessageLog(table.path, value_column="msg_value", time_column="msg_timestamp")


def scratch_lake(spark: SparkSession) -> Lake:
    """Create an empty lake in shared scratch space."""
    return Lake(create_scratch_folder(spark, "lake"))


def scratch_database(spark: SparkSession) -> str:
    """Create the scratch database if needed and return its name. It prevents name collisions with real tables."""
    if not spark.catalog.databaseExists(_SCRATCH_DATABASE):
        folder = create_scratch_folder(spark, "database")
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {_SCRATCH_DATABASE} LOCATION :folder",
            args={"folder": folder},
        )
    return _SCRATCH_DATABASE
