"""Helpers for building column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(col: Column | str) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(col) if isinstance(col, str) else col


def evaluate_once(expr: Column) -> Column:
    """Wrap ``expr`` so that downstream filters do not recompute it. Use only as a top-level column.

    Predicate pushdown inlines a projected expression into every filter pushed below the
    projection. Generator output is never inlined, and this generator yields one row per input row.
    """
    return F.explode(F.array(expr))
