"""Impute missing and corrupt line labels from neighbouring pings, so that reports show no spurious lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetwake.functions.times import seconds_between
from fleetwake.operators.movement import MAX_LEG_SECONDS
from fleetwake.operators.timeline import slice_window, slice_with_previous


def repair_line_labels(pings: DataFrame, max_gap: int = MAX_LEG_SECONDS) -> DataFrame:
    """Flag pings with a ``doubtful`` line label and add their ``repaired_line``, or null if there is no repair.

    A label is trusted if it is non-empty and matches the vehicle's previous or next ping. All others are doubtful, and
    are imputed from the nearest trusted ping on each side unless the two disagree or neither exists.
    Only pings at most ``max_gap`` seconds apart are compared. Pings without a vehicle ID pass through unchecked.
    """
    line = F.col("line_number")
    label = F.struct("signal_timestamp", "line_number")
    asc_window = slice_window()
    desc_window = asc_window.orderBy(F.desc("signal_timestamp"))

    def get_line_within_gap(neighbour_col: str) -> Column:
        is_within_gap = (
            F.abs(
                seconds_between(f"{neighbour_col}.signal_timestamp", "signal_timestamp")
            )
            <= max_gap
        )
        return F.when(is_within_gap, F.col(f"{neighbour_col}.line_number"))

    is_trusted = (line != "") & (
        (line == get_line_within_gap("previous"))
        | (line == get_line_within_gap("next"))
    )
    nearest_trusted = F.last(F.when(~F.col("doubtful"), label), ignorenulls=True)
    trusted_neighbours = {
        name: nearest_trusted.over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        for name, window in (("before", asc_window), ("after", desc_window))
    }
    line_before, line_after = map(get_line_within_gap, trusted_neighbours)
    imputed_line = F.when(
        F.coalesce(line_before == line_after, F.lit(True)),
        F.coalesce(line_before, line_after),
    )

    # The margin covers two gaps: one to the trusted neighbour, and one to the ping that confirms its label.
    checked = (
        slice_with_previous(pings, ["line_number"], max_gap, margin=2 * max_gap)
        .withColumn("next", F.lead(label).over(asc_window))
        .withColumn("doubtful", ~F.coalesce(is_trusted, F.lit(False)))
        .withColumns(trusted_neighbours)
        .filter(~F.col("borrowed"))
        .select(
            *pings.columns,
            "doubtful",
            F.when(F.col("doubtful"), imputed_line).alias("repaired_line"),
        )
    )
    unchecked = pings.filter(F.col("vehicle_id").isNull()).withColumn(
        "doubtful", F.lit(False)
    )
    return checked.unionByName(unchecked, allowMissingColumns=True)
