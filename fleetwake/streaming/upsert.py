"""A streaming sink that upserts rows by key."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetwake.operators.joins import anti_join
from fleetwake.session import COALESCE_DEFAULTS, session_defaults
from fleetwake.sources import files
from fleetwake.sources.tables import (
    Table,
    truncate_partition,
    overwrite_partitions,
    overwrite_table,
    read_partitions,
    read_table,
)
from fleetwake.streaming.runner import run_incremental

WITHDRAWN_COLUMN = "withdrawn"


@dataclass(frozen=True)
class UpsertSink:
    """Upserts each micro-batch into a partitioned ``table`` by ``keys``, rewriting only the affected partitions.

    The change set is the batch itself, or the result of applying ``derive`` to it. Each change replaces the existing row
    with the same key, or deletes it if ``withdrawn`` is true (a tombstone). Pass ``combine`` to use custom logic for
    merging existing rows and changes. A row that moves to another partition needs a tombstone in its old one.
    ``on_publish`` is called with the partitions a batch changed, and is called again if the batch is replayed.

    Overwriting files is not atomic, so a crash mid-write could lose even rows that the batch did not change. The
    merged rows are therefore staged under the checkpoint first, then published. A replayed batch only republishes
    its staged rows. A new checkpoint would reprocess every row, so it requires an empty table.
    """

    table: Table
    keys: Sequence[str]
    checkpoint: str
    derive: Callable[[DataFrame], DataFrame] | None = None
    combine: Callable[[DataFrame, DataFrame], DataFrame] | None = None
    on_publish: Callable[[SparkSession, Collection[tuple]], None] | None = None

    def run(self, rows: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Run an update-mode streaming query that writes to this sink. See ``run_incremental`` for ``interval``."""
        writer = rows.writeStream.outputMode("update").foreachBatch(self.write_batch)
        sink_path = files.qualify_path(rows.sparkSession, self.table.path)
        return run_incremental(rows, writer, sink_path, self.checkpoint, interval)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert one micro-batch idempotently."""
        spark = batch_df.sparkSession
        # Staging the next batch overwrites this completion marker along with the staged rows.
        marker = f"{self._changes.path}/_staged_{batch_id}"
        if files.exists(spark, marker):
            # Stateful operators commit their state only once their output has been consumed.
            batch_df.write.format("noop").mode("append").save()
            self._publish(spark, self._touched(spark))
            return

        if (
            batch_id == 0
            and files.exists(spark, self.table.path)
            and not read_table(spark, self.table).isEmpty()
        ):
            raise ValueError(
                f"{self.table.path} holds rows that the new checkpoint knows nothing of"
            )
        overwrite_table(
            self.derive(batch_df) if self.derive else batch_df, self._changes
        )
        if affected_partitions := self._touched(spark):
            existing_df = read_partitions(spark, self.table, affected_partitions)
            merged_df = (self.combine or self._replace)(
                existing_df, self._read_changes(spark)
            )
            # Rebalance by partition column when staging so that publishing needs no further shuffle.
            with session_defaults(spark, COALESCE_DEFAULTS):
                overwrite_table(
                    merged_df.hint("rebalance", *self.table.partition_columns),
                    self._merged,
                )
            files.make_folder(spark, marker)
            self._publish(spark, affected_partitions)

    def _read_changes(self, spark: SparkSession) -> DataFrame:
        return read_table(spark, self._changes).fillna({WITHDRAWN_COLUMN: False})

    def _touched(self, spark: SparkSession) -> dict[tuple, bool]:
        """Map each partition with staged changes to whether all of those changes are deletes."""
        partitions = (
            self._read_changes(spark)
            .groupBy(*self.table.partition_columns)
            .agg(F.bool_and(WITHDRAWN_COLUMN))
        )
        return {row[:-1]: row[-1] for row in partitions.collect()}

    def _replace(self, existing_df: DataFrame, changes: DataFrame) -> DataFrame:
        return anti_join(existing_df, changes, self.keys).unionByName(
            changes.filter(~F.col(WITHDRAWN_COLUMN)).drop(WITHDRAWN_COLUMN)
        )

    def _publish(
        self, spark: SparkSession, affected_partitions: dict[tuple, bool]
    ) -> None:
        merged_df = read_table(spark, self._merged)
        overwrite_partitions(merged_df, self.table, gather=False)
        if any(affected_partitions.values()):
            non_empty_partitions = map(
                tuple,
                merged_df.select(*self.table.partition_columns).distinct().collect(),
            )
            for values in affected_partitions.keys() - non_empty_partitions:
                truncate_partition(spark, self.table, *values)
        if self.on_publish:
            self.on_publish(spark, affected_partitions)

    @property
    def _changes(self) -> Table:
        return Table(
            f"{self.checkpoint}/staged/changes",
            f"{self.table.schema}, {WITHDRAWN_COLUMN} boolean",
        )

    @property
    def _merged(self) -> Table:
        return Table(f"{self.checkpoint}/staged/merged", self.table.schema)
