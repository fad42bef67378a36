"""Tests for table storage, catalog registration and scratch space."""

from __future__ import annotations

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest

from fleetwake.queries.dataset import scratch_database
from fleetwake.session import session_defaults
from fleetwake.sources import tables
from fleetwake.sources.catalog import drop_table, register_table
from fleetwake.sources.lake import Lake
from fleetwake.sources.scratch import materialize, release, get_shared_folder
from fleetwake.sources.tables import Table, overwrite_table, read_table
from tests.compare import assert_rows_equal, configured
from tests.made_up import make_df

DATED_SCHEMA = "n int, date date"
FIRST = date(2025, 11, 19)
SECOND = date(2025, 11, 20)


@pytest.mark.parametrize("storage_format", ["parquet", "orc"])
def test_overwrite_table_replaces_rows_and_schema(spark, tmp_path, storage_format):
    table = Table(str(tmp_path / "table"), format=storage_format)
    overwrite_table(make_df(spark, "a int", [(1,)]), table)
    overwrite_table(make_df(spark, "b string", [("x",)]), table)
    assert [row.asDict() for row in read_table(spark, table).collect()] == [{"b": "x"}]


def test_partitions_are_overwritten_and_truncated_independently(spark, tmp_path):
    table = Table(str(tmp_path / "table"), DATED_SCHEMA, "date")
    assert tables.read_table_or_empty(spark, table).isEmpty()
    overwrite_table(make_df(spark, DATED_SCHEMA, [(1, FIRST), (2, SECOND)]), table)
    tables.overwrite_partitions(make_df(spark, DATED_SCHEMA, [(3, SECOND)]), table)
    assert_rows_equal(read_table(spark, table), [(1, FIRST), (3, SECOND)])
    tables.truncate_partition(spark, table, FIRST)
    assert_rows_equal(read_table(spark, table), [(3, SECOND)])


def test_overwrite_table_ignores_dynamic_partition_overwrite_mode(spark, tmp_path):
    table = Table(str(tmp_path / "table"), DATED_SCHEMA, "date")
    with configured(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        for row in [(1, FIRST), (2, SECOND)]:
            overwrite_table(make_df(spark, DATED_SCHEMA, [row]), table)
    assert_rows_equal(read_table(spark, table), [(2, SECOND)])


@pytest.mark.parametrize(
    "write", [tables.append_table, tables.overwrite_partitions, tables.overwrite_table]
)
def test_batch_write_rejects_streaming_sink_directory(spark, tmp_path, write):
    (tmp_path / "_spark_metadata").mkdir()
    with pytest.raises(ValueError, match="written by a stream"):
        write(
            make_df(spark, DATED_SCHEMA, [(1, FIRST)]),
            Table(str(tmp_path), DATED_SCHEMA, "date"),
        )


def test_reregistering_and_dropping_external_table_preserves_data_files(
    spark, tmp_path
):
    table_name = f"{scratch_database(spark)}.moved"
    unpartitioned = Table(str(tmp_path / "plain"))
    partitioned = Table(str(tmp_path / "it's dated"), DATED_SCHEMA, "date")
    overwrite_table(make_df(spark, "a string", [("old",)]), unpartitioned)
    overwrite_table(
        make_df(spark, DATED_SCHEMA, [(1, FIRST), (2, SECOND)]), partitioned
    )

    for table in (unpartitioned, partitioned, partitioned):
        register_table(spark, table_name, table)
        assert_rows_equal(spark.table(table_name), read_table(spark, table))
    for _ in range(2):
        drop_table(spark, table_name)
    assert not spark.catalog.tableExists(table_name)
    assert (
        read_table(spark, unpartitioned).count(),
        read_table(spark, partitioned).count(),
    ) == (1, 2)


def test_drop_table_rejects_managed_table(spark):
    table_name = f"{scratch_database(spark)}.managed"
    spark.range(1).write.saveAsTable(table_name)
    with pytest.raises(ValueError, match="managed"):
        drop_table(spark, table_name)
    assert spark.table(table_name).count() == 1


def test_materialize_writes_to_shared_folder(spark):
    materialized_df = materialize(spark.range(3), "numbers")
    assert_rows_equal(materialized_df, [(0,), (1,), (2,)])
    assert all(
        Path(get_shared_folder(spark)).name in file
        for file in materialized_df.inputFiles()
    )


def test_release_deletes_only_materialized_scratch_data(spark, tmp_path):
    obsolete_df = materialize(spark.range(3), "spent")
    retained_df = materialize(spark.range(2), "needed")
    spark.range(1).write.parquet(str(tmp_path / "table"))
    table_df = spark.read.parquet(str(tmp_path / "table"))
    scratch_dir = Path(get_shared_folder(spark).removeprefix("file:"))
    assert list(scratch_dir.glob("*-spent-*"))

    release(obsolete_df, obsolete_df, retained_df.select("id"), table_df)
    assert not list(scratch_dir.glob("*-spent-*"))
    assert (retained_df.count(), table_df.count()) == (2, 1)


def test_get_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
    assert (
        get_shared_folder(
            SimpleNamespace(
                conf={"spark.checkpoint.dir": "/shared"}, sparkContext=spark_context
            )
        )
        == "/shared"
    )


def test_session_config_takes_precedence_over_defaults(spark):
    with configured(spark, {"fleetwake.chosen": "mine"}):
        with session_defaults(
            spark, {"fleetwake.chosen": "default", "fleetwake.unset": "default"}
        ):
            assert (
                spark.conf.get("fleetwake.chosen"),
                spark.conf.get("fleetwake.unset"),
            ) == ("mine", "default")
        assert (
            spark.conf.get("fleetwake.chosen"),
            spark.conf.get("fleetwake.unset", None),
        ) == ("mine", None)


def test_lake_requires_root_path():
    with pytest.raises(ValueError, match="Missing setting"):
        Lake(" ")
