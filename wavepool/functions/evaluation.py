"""Helpers for controlling when Spark evaluates an expression."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def prevent_filter_pushdown(expensive_expr: Column) -> Column:
    """Wrap an expression so that downstream filters reuse its result instead of recomputing it.

    Spark pushes a filter below a projection by inlining the projected expression. It cannot push a
    filter on a generator's output below the generator, and exploding a one-element array is otherwise a no-op.
    """
    return F.explode(F.array(expensive_expr))
