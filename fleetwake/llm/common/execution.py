"""Helpers for running vectorized Arrow functions on executors and materializing the results."""

from __future__ import annotations

import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import fleetwake
from fleetwake.session import session_defaults
from fleetwake.sources import files
from fleetwake.sources.scratch import materialize, create_scratch_folder

Batches = Iterator[pa.RecordBatch]

# Once a result is materialized, its upstream shuffle files are no longer needed.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_shipped_app_ids: set[str] = set()


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style URI to a PyArrow filesystem and path, for tasks that access files directly."""
    return fs.FileSystem.from_uri(quote(uri, safe=":/@"))


def _ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors once per application, so it does not need to be installed there."""
    sc = spark.sparkContext
    package_dir = Path(fleetwake.__file__).parent
    if sc.applicationId in _shipped_app_ids or not package_dir.is_dir():
        return
    uri = files.qualify_path(
        spark,
        f"{create_scratch_folder(spark, 'code')}/fleetwake-{sc.applicationId}.zip",
    )
    filesystem, path = resolve_filesystem(uri)
    with filesystem.open_output_stream(
        path, compression=None
    ) as stream, zipfile.ZipFile(stream, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    sc.addPyFile(quote(uri, safe=":/@"))
    _shipped_app_ids.add(sc.applicationId)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[Sequence]], schema: str
) -> DataFrame:
    """Apply ``func`` to the Arrow batches of each partition. It must yield columns in ``schema`` order."""
    _ship_package(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(batches: Batches) -> Batches:
        return (
            pa.record_batch(list(columns), schema=arrow_schema)
            for columns in func(batches)
        )

    return df.mapInArrow(process_partition, schema)


def with_arrow_columns(
    df: DataFrame, input_col: Column, func: Callable[[pa.Array], Sequence], schema: str
) -> DataFrame:
    """Add or replace the ``schema`` columns by applying ``func`` to ``input_col``. Only that column leaves the JVM."""
    _ship_package(df.sparkSession)
    output_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(output_schema)

    def process_batch(values: pa.Array) -> pa.Array:
        return pa.record_batch(
            list(func(values)), schema=arrow_schema
        ).to_struct_array()

    # Mark the UDF nondeterministic so the optimizer does not inline it into every filter on its result.
    udf_result = F.arrow_udf(process_batch, output_schema).asNondeterministic()(
        input_col
    )
    packed_df = df.drop(*output_schema.names).select(
        F.struct("*").alias("row"), udf_result.alias("computed")
    )
    return packed_df.select("row.*", "computed.*")


def store(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize a DataFrame to shared scratch storage, where it survives executor loss, and read it back."""
    with session_defaults(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(df, purpose)
