"""Control flow within column expressions."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, lit, transform, when


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate an expensive ``value`` once, regardless of how often ``body`` references it."""
    return transform(array(value), body)[0]


def pushdown_barrier(value: Column) -> Column:
    """Block predicate pushdown so downstream filters do not recompute ``value``. Use as a top-level column.

    Spark pushes a filter below a projection by inlining the expression, but never below a generator.
    """
    return explode(array(value))


def switch(selector: Column, branches: Mapping[str, Column]) -> Column:
    """Return the branch whose key equals ``selector``, or null if none matches."""
    case_expr = when(lit(False), None)
    for key, value in branches.items():
        case_expr = case_expr.when(selector == str(key), value)
    return case_expr
