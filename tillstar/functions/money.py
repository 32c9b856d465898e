"""Exact decimal arithmetic for amounts, totals and percentages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, try_divide, when

AMOUNT_TYPE = "decimal(10,2)"
TOTAL_TYPE = "decimal(20,2)"


def line_total(quantity: Column, price: Column) -> Column:
    """Return quantity times price, or null if either is null or ``AMOUNT_TYPE`` overflows."""
    return (quantity * price).try_cast(AMOUNT_TYPE)


def total(amount: Column | str) -> Column:
    """Sum the amounts, returning null if there are no non-null values."""
    return F.sum(amount).cast(TOTAL_TYPE)


def zero_if_null(amount: Column | str) -> Column:
    """Replace null with 0 and cast to ``TOTAL_TYPE``."""
    return coalesce(amount, lit(0)).cast(TOTAL_TYPE)


def sum_or_zero(amount: Column | str) -> Column:
    """Sum the amounts, returning 0 if there are no non-null values."""
    return zero_if_null(F.sum(amount))


def percent(numerator: Column, denominator: Column) -> Column:
    """Return the ratio of two counts as a two-decimal percentage, or null on division by zero."""
    return try_divide((numerator * 100).cast("decimal(19,0)"), denominator).cast(
        "decimal(5,2)"
    )


def share(numerator: Column, denominator: Column) -> Column:
    """Return the ratio as a double, or null unless the denominator is positive."""
    return when(denominator > 0, numerator.cast("double") / denominator.cast("double"))
