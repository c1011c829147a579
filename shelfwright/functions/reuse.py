"""Helpers for reusing an expensive expression while evaluating it only once per row."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, transform


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `func`, even inside conditionals and array lambdas."""
    return transform(array(value), lambda x: func(x))[0]


def pushdown_barrier(value: Column) -> Column:
    """Wrap a `select` or `withColumn` expression so that downstream filters don't recompute it.

    Catalyst pushes a filter below a projection by inlining the projected expression, but it does
    not push down predicates on generator output.
    """
    return explode(array(value))
