"""Jobs that build and repair the silver table of cleaned pings."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetwake.operators.aggregate import filter_plausible_pings
from fleetwake.operators.cleanse import (
    Freshness,
    clean_pings,
    dedupe_pings,
    with_rejection_reason,
    validate_pings,
    with_signal_date,
)
from fleetwake.operators.joins import semi_join, anti_join
from fleetwake.operators.jumps import find_position_errors
from fleetwake.operators.labels import repair_line_labels
from fleetwake.operators.movement import MAX_KMH
from fleetwake.schemas import BACKFILLED, COMPACTION, PING_COLUMNS, PING_KEY
from fleetwake.sources import files
from fleetwake.sources.scratch import materialize, create_scratch_folder
from fleetwake.sources.tables import (
    Table,
    append_table,
    lacks_column,
    overwrite_table,
    read_partitions,
    read_table,
    read_table_stream,
)
from fleetwake.streaming.append import (
    TARGET_FILE_ROWS,
    AppendSink,
    commit_staged_appends,
)


def _backfill_marker_path(silver: Table) -> str:
    return f"{silver.path}/_backfilled"


def _filter_new_pings(
    incoming: DataFrame,
    days: Collection[date],
    silver: Table,
    only_backfilled: bool = False,
) -> DataFrame:
    """Return the incoming pings whose key is not already in silver.

    ``incoming`` is evaluated twice, and ``days`` must cover all of its dates. Only keys in those date partitions are
    read, and they are semi-joined to the incoming keys first so that a small batch does not shuffle silver.
    """
    existing = read_partitions(
        incoming.sparkSession, silver.with_columns(BACKFILLED), [(day,) for day in days]
    )
    matched = semi_join(
        existing.filter("backfilled") if only_backfilled else existing,
        incoming,
        PING_KEY,
    )
    return anti_join(incoming, matched, PING_KEY)


def stream_silver(
    bronze: DataFrame,
    silver: Table,
    checkpoint: str,
    freshness: Freshness = Freshness(),
    interval: str | None = None,
    tags: Mapping[str, object] | None = None,
    file_rows: int = TARGET_FILE_ROWS,
) -> StreamingQuery:
    """Validate and deduplicate a bronze stream and append the new pings to silver.

    The checkpoint retains deduplication state for each ping as long as a duplicate could still be valid. This
    assumes the clock never moves backwards between runs; use ``rebuild_silver`` to reprocess historical data.
    ``tags`` are literal columns, such as a run number, added to every row written by this run.
    """

    def exclude_backfilled(batch: DataFrame, days: Collection[date]) -> DataFrame:
        """Drop pings already inserted by a backfill, which the checkpoint state does not track."""
        was_backfilled = files.exists(batch.sparkSession, _backfill_marker_path(silver))
        return (
            _filter_new_pings(batch, days, silver, only_backfilled=True)
            if was_backfilled
            else batch
        )

    pings = with_signal_date(clean_pings(bronze, freshness))
    tagged = pings.withColumns(
        {name: F.lit(value) for name, value in (tags or {}).items()}
    )
    return AppendSink(silver, checkpoint, file_rows, exclude_backfilled).run(
        tagged, interval
    )


def stream_pings(
    pings: DataFrame, silver: Table, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Append a stream of typed, validated pings to silver regardless of age, skipping existing keys."""

    def dedupe_batch(batch: DataFrame, days: Collection[date]) -> DataFrame:
        return dedupe_pings(_filter_new_pings(batch, days, silver))

    return AppendSink(silver, checkpoint, prepare=dedupe_batch).run(
        with_signal_date(pings.select(*PING_COLUMNS)), interval
    )


def _last_compaction(spark: SparkSession, table: Table) -> int:
    """Return the ID of the latest silver compaction, or 0 if the table has never been compacted."""
    if lacks_column(spark, table, "compaction"):
        return 0
    return read_table(spark, table).agg(F.max("compaction")).first()[0] or 0


def read_silver_stream(
    spark: SparkSession, silver: Table, checkpoint: str, **options: str
) -> DataFrame:
    """Stream each silver ping exactly once per checkpoint, even if silver is compacted between runs.

    A file stream treats compacted files as new input. Compaction only rewrites rows that every consumer has already
    read, so a consumer skips rows from any compaction that ran after it first started.
    """
    table = silver.with_columns(COMPACTION)
    compaction = F.col("compaction")
    pings = read_table_stream(spark, table, **options)
    if "compaction" not in pings.columns:
        return pings
    marker_path = f"{checkpoint}/compaction_at_start"
    if (compaction_at_start := files.read_marker(spark, marker_path)) is None:
        compaction_at_start = files.get_or_create_marker(
            spark, marker_path, str(_last_compaction(spark, table))
        )
    # Filter directly on the column so predicate pushdown can skip compacted files using their statistics.
    return pings.filter(
        compaction.isNull() | (compaction <= int(compaction_at_start))
    ).drop("compaction")


def store_pings(pings: DataFrame, silver: Table, gather: bool = True) -> None:
    """Overwrite a ping table. See ``overwrite_table`` for ``gather``."""
    overwrite_table(with_signal_date(pings), silver, gather)


def rebuild_silver(
    bronze: DataFrame, silver: Table, freshness: Freshness = Freshness()
) -> None:
    """Overwrite silver with the cleaned pings from all of bronze. The output is deterministic."""
    # A single as-of time allows only a few dates, not worth a second shuffle. A per-row as-of time may span years.
    store_pings(
        clean_pings(bronze, freshness),
        silver,
        gather=isinstance(freshness.as_of, Column),
    )


def quarantine_bronze(
    bronze: DataFrame,
    accepted: Table,
    quarantine: Table,
    freshness: Freshness = Freshness(),
) -> None:
    """Route each bronze row, unchanged, to the accepted or quarantine table. Rejected rows include a ``reason``.

    Rows are validated once and staged in a scratch table partitioned by the result. This parses the JSON only once
    and keeps both tables consistent even if the clock advances or bronze grows during the writes.
    """
    spark = bronze.sparkSession
    is_rejected = F.col("rejected")
    flagged = with_rejection_reason(bronze, freshness).select(
        *bronze.columns, "reason", F.isnotnull("reason").alias("rejected")
    )
    staging_table = Table(
        f"{create_scratch_folder(spark, 'verdicts')}/rows",
        flagged.schema.toNullable().toDDL(),
        "rejected",
    )
    flagged.write.partitionBy("rejected").parquet(staging_table.path)

    staged = read_table(spark, staging_table)
    overwrite_table(staged.filter(is_rejected).drop("rejected"), quarantine)
    overwrite_table(staged.filter(~is_rejected).select(bronze.columns), accepted)


def merge_backfill(
    delivery: DataFrame, silver: Table, freshness: Freshness = Freshness()
) -> None:
    """Insert valid late-arriving pings that are missing from silver. Existing rows are never modified.

    Inserted rows are flagged ``backfilled`` and reach downstream streams like any other row. The merge is
    idempotent. Run it between runs of the stream that writes silver, which then skips the inserted keys.
    """
    spark = delivery.sparkSession
    incoming = materialize(
        with_signal_date(validate_pings(delivery.select(*PING_COLUMNS), freshness)),
        "delivery",
    )
    commit_staged_appends(spark, silver)
    new_pings = _filter_new_pings(
        incoming,
        [day for (day,) in incoming.select("date").distinct().collect()],
        silver,
    )
    files.make_folder(spark, _backfill_marker_path(silver))
    append_table(new_pings.withColumn("backfilled", F.lit(True)), silver)


def clean_tracks(
    pings: DataFrame, target: Table, max_kmh: float = MAX_KMH
) -> DataFrame:
    """Write the pings that have no position errors to ``target``, unchanged, and return the errors."""
    errors = materialize(find_position_errors(pings, max_kmh), "position-errors")
    store_pings(
        anti_join(
            filter_plausible_pings(pings),
            errors.filter(F.col("reason") == "jump"),
            PING_KEY,
        ),
        target,
    )
    return errors


def repair_lines(pings: DataFrame, target: Table) -> DataFrame:
    """Write all pings with line numbers repaired where possible, keeping the input value in ``original_line``.

    Return the pings flagged ``doubtful`` with their key, original ``line_number`` and nullable ``repaired_line``.
    """
    with_repairs = repair_line_labels(pings.select(*PING_COLUMNS))
    line_columns = {
        "original_line": F.col("line_number"),
        "line_number": F.coalesce("repaired_line", "line_number"),
    }
    store_pings(with_repairs.withColumns(line_columns), target)
    stored = read_table(
        pings.sparkSession,
        target.with_columns("doubtful boolean", "repaired_line string"),
    )
    return stored.filter("doubtful").select(
        *PING_KEY, F.col("original_line").alias("line_number"), "repaired_line"
    )
