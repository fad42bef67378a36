"""Distributed earliest-deadline-first scheduling of single-slot jobs, without iterating over the slots.

Higher-priority jobs never wait for lower-priority ones, and the set of slots they fill does not depend on their
relative order: they take every slot in which one of them is pending. Running totals over releases and slots can
therefore split the slots between the higher- and lower-priority halves of the jobs. Each half is a *node* that is split
recursively until it holds one job and its slot. The result is identical to that of a sequential scheduler.
"""

from __future__ import annotations

from collections.abc import Callable
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetwake.llm.common.execution import store
from fleetwake.llm.common.ranking import with_rank
from fleetwake.session import get_shuffle_partition_count
from fleetwake.sources.scratch import release

# Nodes with more than 2**SECTION_BITS jobs are distributed across tasks, in sections of 2**SECTION_BITS slots.
SECTION_BITS = 14

_PRECEDING_ROWS = (Window.unboundedPreceding, -1)

# An aggregate function paired with a function that merges two partial results.
_RunningAggregate = tuple[
    Callable[[Column], Column], Callable[[Column, Column], Column]
]
_SUM, _MAX = (F.sum, add), (F.max, F.greatest)


def _with_running_aggregate(
    events: DataFrame,
    name: str,
    agg_funcs: _RunningAggregate,
    value: Column,
    spans_sections: bool,
) -> DataFrame:
    """Add a running aggregate of ``value`` over each node's preceding events, with an initial value of 0.

    Set ``spans_sections`` if a node can have multiple sections.
    """
    aggregate, merge = agg_funcs
    section_window = (
        Window.partitionBy("section", "node")
        .orderBy("time", F.asc_nulls_last("priority"))
        .rowsBetween(*_PRECEDING_ROWS)
    )
    running_agg = merge(
        F.coalesce(aggregate(value).over(section_window), F.lit(0)), F.lit(0)
    )
    if not spans_sections:
        return events.withColumn(name, running_agg)
    node_window = (
        Window.partitionBy("node").orderBy("section").rowsBetween(*_PRECEDING_ROWS)
    )
    section_aggs = events.groupBy("section", "node").agg(
        aggregate(value).alias("carried")
    )
    prefix_aggs = section_aggs.withColumn(
        "carried", F.coalesce(aggregate(F.col("carried")).over(node_window), F.lit(0))
    )
    return (
        events.join(prefix_aggs, ["section", "node"])
        .withColumn(name, merge(running_agg, F.col("carried")))
        .drop("carried")
    )


def _with_time_section(events: DataFrame) -> DataFrame:
    return events.withColumn("section", F.shiftright("time", SECTION_BITS))


def _build_events(jobs: DataFrame) -> DataFrame:
    """Build an event with ``time`` and ``priority`` per job release, plus a null-priority event per occupied slot."""
    releases = _with_time_section(
        jobs.select("node", F.col("release").alias("time"), "priority")
    )
    gap = F.col("time") - F.col("queued")
    queue = _with_running_aggregate(
        _with_running_aggregate(releases, "queued", _SUM, F.lit(1), True),
        "idle",
        _MAX,
        gap,
        True,
    )
    slots = queue.select(
        "node", (F.col("queued") + F.greatest(gap, "idle")).alias("time")
    )
    return releases.drop("section").unionByName(slots, allowMissingColumns=True)


def _split_by_priority_bit(
    events: DataFrame, bit: int, spans_sections: bool
) -> DataFrame:
    """Split each node on the given priority bit. The lower-priority half gets the slots the other leaves unused."""
    priority_bit = F.shiftright("priority", bit).bitwiseAND(1)
    running_sum_df = _with_running_aggregate(
        events, "spare", _SUM, F.coalesce(priority_bit - 1, F.lit(1)), spans_sections
    )
    running_max_df = _with_running_aggregate(
        running_sum_df, "peak", _MAX, F.col("spare"), spans_sections
    )
    is_unused_slot = (F.col("spare") >= F.col("peak")).cast("long")
    return running_max_df.select(
        "section",
        (2 * F.col("node") + F.coalesce(priority_bit, is_unused_slot)).alias("node"),
        "time",
        "priority",
    )


def earliest_deadline_first(jobs: DataFrame, *tie_breakers: str) -> DataFrame:
    """Assign each job a ``slot`` and materialize the result.

    Starting from 0, each slot goes to the job with the earliest ``deadline`` among those whose ``release`` time has
    been reached. The ``tie_breakers`` columns must uniquely order jobs with equal deadlines.
    """
    root_df = jobs.withColumn("node", F.lit(0).cast("long"))
    ranked_df = with_rank(
        root_df,
        "node",
        F.shiftright("deadline", SECTION_BITS),
        "deadline",
        *tie_breakers,
    )
    ranked_df = store(ranked_df.withColumnRenamed("rank", "priority"), "jobs")
    num_bits = max(ranked_df.count() - 1, 0).bit_length()

    stored_events = store(_build_events(ranked_df), "events")
    for bit in reversed(range(SECTION_BITS, num_bits)):
        previous_events = stored_events
        stored_events = store(
            _split_by_priority_bit(_with_time_section(stored_events), bit, True),
            "events",
        )
        release(previous_events)

    # Each node now stays within one partition, so the remaining splits need no shuffle.
    events = stored_events.withColumn("section", F.xxhash64("node")).repartition(
        get_shuffle_partition_count(jobs.sparkSession), "section"
    )
    for bit in reversed(range(min(num_bits, SECTION_BITS))):
        events = _split_by_priority_bit(events, bit, False)
    slots = (
        events.filter(F.col("priority").isNull())
        .select("node", "time")
        .toDF("priority", "slot")
    )
    scheduled_df = store(
        ranked_df.join(slots, "priority").select(*jobs.columns, "slot"), "schedule"
    )
    release(stored_events)
    release(ranked_df)
    return scheduled_df
