"""General helpers for array expressions."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, array, explode, lit, transform


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and pass it to ``body``.

    Spark re-evaluates an expression inside a lambda for every element, which makes operations
    such as comparing each element with the array's maximum quadratic.
    """
    return transform(array(value), body)[0]


def explode_literals(values: Iterable) -> Column:
    """Produce one row per literal value, such as each setting in a parameter sweep."""
    return explode(lit(list(values)))


def array_sum(values: Column) -> Column:
    """Return the sum of an array of doubles."""
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)
