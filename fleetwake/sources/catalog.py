"""Spark SQL catalog registration for stored tables."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from fleetwake.sources import files
from fleetwake.sources.tables import FILE_FORMATS, Table, current_version


def drop_table(spark: SparkSession, name: str) -> None:
    """Drop a table from the catalog if it exists, keeping its data files.

    Raises ``ValueError`` for a managed table, because dropping it would delete its files.
    """
    if (
        spark.catalog.tableExists(name)
        and spark.catalog.getTable(name).tableType == "MANAGED"
    ):
        raise ValueError(
            f"{name} is a managed table, and dropping it would delete its files"
        )
    spark.sql("DROP TABLE IF EXISTS IDENTIFIER(:name)", args={"name": name})


def register_table(spark: SparkSession, name: str, table: Table) -> None:
    """Register ``table`` as an external table, replacing any existing registration of ``name``.

    The catalog infers the schema from the files. A partitioned table may have no files yet, so its declared
    schema is used instead. Its partitions are then recovered, since the catalog does not discover them itself.
    """
    table = current_version(spark, table)
    is_partitioned = table.partition_by is not None and table.format in FILE_FORMATS
    path = files.qualify_path(spark, table.path)
    drop_table(spark, name)
    if is_partitioned and table.schema:
        columns_ddl = StructType.fromDDL(table.schema).toDDL()
        spark.sql(
            f"CREATE TABLE IDENTIFIER(:name) ({columns_ddl}) USING {table.format} "
            f"PARTITIONED BY ({', '.join(table.partition_columns)}) LOCATION :path",
            args={"name": name, "path": path},
        )
    else:
        spark.catalog.createTable(name, path=path, source=table.format)
    if is_partitioned:
        spark.catalog.recoverPartitions(name)


def publish_table(spark: SparkSession, name: str, table: Table) -> None:
    """Point a catalog entry at the current version of an unpartitioned table.

    The location is updated atomically, so readers never find the table missing. The table is only registered
    from scratch if the name is new or the schema has changed.
    """
    table = current_version(spark, table)
    is_external = (
        spark.catalog.tableExists(name)
        and spark.catalog.getTable(name).tableType == "EXTERNAL"
    )
    if (
        is_external
        and spark.table(name).schema == spark.read.load(table.path, table.format).schema
    ):
        sql_args = {"name": name, "path": files.qualify_path(spark, table.path)}
        spark.sql("ALTER TABLE IDENTIFIER(:name) SET LOCATION :path", args=sql_args)
    else:
        register_table(spark, name, table)
