"""Read and write path-based tables."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass, replace

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetwake.session import COALESCE_DEFAULTS, WRITE_DEFAULTS, session_defaults
from fleetwake.sources import files

# Plain file formats accept an explicit schema. Table formats such as Delta store their own and reject one.
FILE_FORMATS = frozenset({"parquet", "orc", "json", "avro"})

# Marker file in a table's directory that identifies the stream appending to it.
APPENDER_MARKER = "_appended_by"

_BATCH_BYTES_PER_CORE = 1024**3
_VERSION_PREFIX = "version-"

# Validates written rows and raises if they must not be published.
Validator = Callable[[DataFrame], None]


@dataclass(frozen=True)
class Table:
    """A path-based table. Declaring a schema skips schema inference and allows reading an empty table.

    A ``versioned`` table in a plain file format is always overwritten in full. Each overwrite creates a new directory,
    which becomes visible to readers once complete. Older versions are not cleaned up automatically.
    """

    path: str
    schema: str | None = None
    partition_by: str | tuple[str, ...] | None = None
    format: str = "parquet"
    versioned: bool = False

    @property
    def partition_columns(self) -> tuple[str, ...]:
        """The names of the partition columns, outermost first."""
        return (
            (self.partition_by,)
            if isinstance(self.partition_by, str)
            else self.partition_by or ()
        )

    def partition_folder(self, *values: object) -> str:
        """Return the directory for the given partition values, which must be dates or numbers."""
        segments = (
            f"{name}={value}"
            for name, value in zip(self.partition_columns, values, strict=True)
        )
        return "/".join([self.path, *segments])

    def with_columns(self, *columns: str) -> Table:
        """Return a copy with ``columns`` added to the schema. They read as null from files written without them."""
        return replace(
            self,
            schema=self.schema
            and ", ".join(dict.fromkeys([*self.schema.split(", "), *columns])),
        )


def _has_version_folders(table: Table) -> bool:
    return table.versioned and table.format in FILE_FORMATS


def _resolve_version(spark: SparkSession, table: Table, ahead: int = 0) -> Table:
    names = files.list_folder(spark, table.path)
    latest = max(
        (
            int(name.removeprefix(_VERSION_PREFIX))
            for name in names
            if name.startswith(_VERSION_PREFIX)
        ),
        default=0,
    )
    return replace(
        table,
        path=f"{table.path}/{_VERSION_PREFIX}{latest + ahead:06d}",
        versioned=False,
    )


def current_version(spark: SparkSession, table: Table) -> Table:
    """Resolve a versioned table to its latest version directory. Other tables are returned unchanged."""
    return _resolve_version(spark, table) if _has_version_folders(table) else table


def _load(reader, table: Table, paths: list[str] | None = None) -> DataFrame:
    reader = reader.format(table.format)
    if table.schema is None or table.format not in FILE_FORMATS:
        return reader.load(paths or table.path)
    df = reader.schema(table.schema).load(paths or table.path)
    return (
        df.select(StructType.fromDDL(table.schema).names) if table.partition_by else df
    )


def _create_empty_df(spark: SparkSession, table: Table) -> DataFrame:
    return spark.createDataFrame([], table.schema).limit(0)


def read_table(spark: SparkSession, table: Table) -> DataFrame:
    """Read a table, with its columns in declared schema order."""
    return _load(spark.read, current_version(spark, table))


def read_table_or_empty(spark: SparkSession, table: Table) -> DataFrame:
    """Read a table, or return an empty DataFrame if it does not exist. Requires a declared schema."""
    table = current_version(spark, table)
    return (
        read_table(spark, table)
        if files.exists(spark, table.path)
        else _create_empty_df(spark, table)
    )


def lacks_column(spark: SparkSession, table: Table, column: str) -> bool:
    """Return True if a Parquet table's footers show that none of its files contains ``column``."""
    if table.format != "parquet":
        return False
    try:
        return (
            column
            not in spark.read.parquet(
                current_version(spark, table).path, mergeSchema=True
            ).columns
        )
    except (PySparkException, Py4JJavaError):
        # The check is inconclusive if there are no footers, or if another column has conflicting types.
        return False


def in_partitions(table: Table, partitions: Collection[tuple]) -> Column:
    """Return a predicate matching rows in the given partitions, whose values must be dates or numbers."""
    return F.concat_ws("/", *table.partition_columns).isin(
        ["/".join(map(str, values)) for values in partitions]
    )


def read_partitions(
    spark: SparkSession, table: Table, partitions: Collection[tuple]
) -> DataFrame:
    """Read the given partitions without listing other partition directories. Missing partitions are skipped."""
    if table.format not in FILE_FORMATS:
        return read_table_or_empty(spark, table).filter(
            in_partitions(table, partitions)
        )
    paths = [table.partition_folder(*values) for values in partitions]
    paths = [path for path in paths if files.exists(spark, path)]
    # Up to this threshold, listing directories sequentially is faster than launching a parallel listing job.
    with session_defaults(
        spark, {"spark.sql.sources.parallelPartitionDiscovery.threshold": "256"}
    ):
        return (
            _load(spark.read.option("basePath", table.path), table, paths)
            if paths
            else _create_empty_df(spark, table)
        )


def with_batch_limit(spark: SparkSession, options: Mapping[str, str]) -> dict[str, str]:
    """Return file stream options with a per-trigger limit scaled to the cluster, unless one is already set.

    Without a limit, the entire backlog would run as one micro-batch, and a late failure would reprocess all of it.
    """
    if any(name.lower().endswith("pertrigger") for name in options):
        return dict(options)
    return {
        "maxBytesPerTrigger": str(
            _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
        ),
        **options,
    }


def read_table_stream(spark: SparkSession, table: Table, **options: str) -> DataFrame:
    """Stream rows appended to a table in bounded micro-batches. ``options`` are passed to Spark's reader."""
    return _load(spark.readStream.options(**with_batch_limit(spark, options)), table)


def require_batch_table(spark: SparkSession, table: Table) -> None:
    """Raise if Spark's file sink writes the table, since readers would only see the files in its metadata log."""
    if files.exists(spark, f"{table.path}/_spark_metadata"):
        raise ValueError(
            f"{table.path} is written by a stream; compact it into a new table and change that"
        )


def _write(
    rows: DataFrame, table: Table, mode: str, gather: bool = True, **options: str
) -> None:
    require_batch_table(rows.sparkSession, table)
    defaults = WRITE_DEFAULTS
    if table.partition_by and gather:
        # Rebalancing avoids small files while still splitting large partitions across tasks.
        rows = rows.hint("rebalance", *table.partition_columns)
        defaults = defaults | COALESCE_DEFAULTS
    with session_defaults(rows.sparkSession, defaults):
        rows.write.save(
            table.path, table.format, mode, table.partition_columns or None, **options
        )


def overwrite_table(
    rows: DataFrame, table: Table, gather: bool = True, verify: Validator | None = None
) -> None:
    """Overwrite a table's data and schema. A versioned table keeps its previous version on failure.

    Rows are first shuffled by partition column. Disable ``gather`` if each task already holds only a few partitions.
    ``verify`` validates the new rows before they are published; for a versioned table, it runs on the staged files.
    """
    spark = rows.sparkSession
    if _has_version_folders(table):
        staging_table = replace(
            table,
            path=f"{table.path}/draft-{uuid.uuid4().hex}",
            schema=None,
            versioned=False,
        )
        _write(rows, staging_table, "error", gather)
        if verify:
            verify(read_table(spark, staging_table))
        files.move(
            spark, staging_table.path, _resolve_version(spark, table, ahead=1).path
        )
        return
    if files.exists(spark, f"{table.path}/{APPENDER_MARKER}"):
        raise ValueError(
            f"{table.path} is written by a stream, and its followers would take all rows for new ones"
        )
    if verify:
        verify(rows)
    _write(
        rows,
        table,
        "overwrite",
        gather,
        partitionOverwriteMode="static",
        overwriteSchema="true",
    )


def append_table(rows: DataFrame, table: Table) -> None:
    """Append rows to a table, creating it if it does not exist."""
    _write(rows, table, "append")


def overwrite_partitions(rows: DataFrame, table: Table, gather: bool = True) -> None:
    """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite)."""
    if not table.partition_by:
        raise ValueError(f"{table.path} is not partitioned")
    _write(rows, table, "overwrite", gather, partitionOverwriteMode="dynamic")


def truncate_partition(spark: SparkSession, table: Table, *values: object) -> None:
    """Delete all rows from one date or numeric partition, which ``overwrite_partitions`` cannot do."""
    require_batch_table(spark, table)
    empty_df = (
        _create_empty_df(spark, table)
        if table.schema
        else read_table(spark, table).limit(0)
    )
    if table.format not in FILE_FORMATS:
        condition = " AND ".join(
            f"{name} = '{value}'"
            for name, value in zip(table.partition_columns, values)
        )
        _write(empty_df, table, "overwrite", replaceWhere=condition)
        return
    partition_path = table.partition_folder(*values)
    if files.exists(spark, partition_path):
        overwrite_table(
            empty_df.drop(*table.partition_columns),
            Table(partition_path, format=table.format),
        )
