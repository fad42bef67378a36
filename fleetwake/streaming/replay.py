"""Replay recorded rows into a stream, one batch at a time in arrival order."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwake.functions.times import clock_to_timestamp
from fleetwake.session import WRITE_DEFAULTS, session_defaults
from fleetwake.sources import files
from fleetwake.sources.scratch import create_scratch_folder
from fleetwake.sources.tables import Table


class Replay:
    """Replays recorded rows, unchanged, into the ``inbox`` table in batches.

    Each iteration delivers the next batch and yields its 1-based number. Batch ``n`` contains the rows whose
    ``arrival_col`` is after cutoff ``n - 1`` and at or before cutoff ``n``, and may be empty. Rows after
    the last cutoff are not delivered.
    """

    def __init__(
        self, rows: DataFrame, arrival_col: str, cutoffs: Sequence[datetime | Column]
    ) -> None:
        self._spark = rows.sparkSession
        self._folder = create_scratch_folder(self._spark, "replay")
        self._deliveries = len(cutoffs)
        self.inbox = Table(f"{self._folder}/inbox/*", rows.schema.toDDL())

        cases = (
            F.when(F.col(arrival_col) <= clock_to_timestamp(cutoff), n)
            for n, cutoff in enumerate(cutoffs, start=1)
        )
        batched_df = rows.withColumn("delivery", F.coalesce(*cases)).filter(
            F.col("delivery").isNotNull()
        )
        with session_defaults(self._spark, WRITE_DEFAULTS):
            batched_df.write.partitionBy("delivery").parquet(f"{self._folder}/waiting")
        # An empty directory makes the inbox readable before the first batch is delivered.
        files.make_folder(self._spark, f"{self._folder}/inbox/0")

    @classmethod
    def in_equal_parts(
        cls, rows: DataFrame, arrival_col: str, deliveries: int = 3
    ) -> Replay:
        """Create a replay that splits all rows into ``deliveries`` batches of roughly equal size."""
        arrival_micros = F.unix_micros(arrival_col)
        probabilities = [n / deliveries for n in range(1, deliveries + 1)]
        quantiles, max_micros = rows.agg(
            F.percentile_approx(arrival_micros, probabilities), F.max(arrival_micros)
        ).first()
        cutoffs = [*quantiles[:-1], max_micros] if quantiles else [0] * deliveries
        return cls(
            rows, arrival_col, [F.timestamp_micros(F.lit(cutoff)) for cutoff in cutoffs]
        )

    def __iter__(self) -> Iterator[int]:
        for batch_number in range(1, self._deliveries + 1):
            pending_path = f"{self._folder}/waiting/delivery={batch_number}"
            if files.exists(self._spark, pending_path):
                files.move(
                    self._spark, pending_path, f"{self._folder}/inbox/{batch_number}"
                )
            yield batch_number

    def deliver_all(self) -> None:
        """Deliver all batches in order."""
        for _ in self:
            pass
