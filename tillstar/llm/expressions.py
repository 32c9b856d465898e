"""Column expression helpers shared by operators that run without Python UDFs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, lit, sequence, transform, when


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once per row.

    Spark would otherwise re-evaluate it for every element in a higher-order function.
    """
    return transform(array(value), lambda bound: func(bound))[0]


def indices(count: Column) -> Column:
    """Return an array of the integers from 0 (inclusive) to ``count`` (exclusive)."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(array())
