"""Helpers to avoid repeated evaluation of expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression so that it is evaluated once per row when selected.

    Catalyst inlines an expression into every downstream filter on it, but does not push filters through a
    generator.
    """
    return F.explode(F.array(expr))
