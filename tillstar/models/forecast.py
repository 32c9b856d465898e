"""Forecast daily revenue per region from chain-wide seasonality and the region's recent level."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    date_sub,
    datediff,
    explode,
    greatest,
    isnotnull,
    lit,
    month,
    percentile,
    sequence,
    try_divide,
    weekday,
    when,
)

from tillstar.functions.money import zero_if_null
from tillstar.functions.periods import date_literal
from tillstar.operators.staging import stage
from tillstar.plans.mart import is_sale, open_mart, stage_with_latest_date

# Half-life of the exponential decay weights used to estimate a region's level.
HALF_LIFE_DAYS = 91
_MAX_DECAY_WEIGHT = 2**40


def regional_revenue_forecast(
    spark: SparkSession, source: str, *, days: int = 28
) -> DataFrame:
    """Forecast the last ``days`` days for each region from the sales before them.

    Month and weekday factors come from chain-wide order counts, which are unaffected by price
    errors. A region's level is the weighted median of its deseasonalised daily revenue, with
    weights that decay exponentially with age. ``actual`` is the observed revenue, for evaluating
    the ``forecast``.
    """
    daily_sales, latest_date = stage_with_latest_date(
        open_mart(spark, source)
        .orders("region")
        .where(isnotnull("order_date"))
        .groupBy(when(is_sale(), col("region")).alias("region"), "order_date")
        .agg(F.sum("revenue").alias("revenue"), count("*").alias("orders")),
        "region-days",
    )
    end_date = date_literal(latest_date)
    days_before_test = datediff(end_date, "order_date") - (days - 1)
    calendar = stage(
        daily_sales.where(isnotnull("region") & (days_before_test > 0))
        .groupBy("region")
        .agg(F.max(datediff(end_date, "order_date")).alias("age"))
        .select("region", explode(sequence(lit(0), "age")).alias("age"))
        .select("region", date_sub(end_date, "age").alias("order_date"))
        .join(daily_sales, ["region", "order_date"], "left")
        .withColumns(
            {"revenue": zero_if_null("revenue"), "orders": coalesce("orders", lit(0))}
        ),
        "region-calendar",
    )
    history = calendar.where(days_before_test > 0)
    seasonality = _seasonal_factor(history, month("order_date")) * _seasonal_factor(
        history, weekday("order_date")
    )
    weight = ceil(_MAX_DECAY_WEIGHT * F.pow(0.5, days_before_test / HALF_LIFE_DAYS))
    level = percentile(try_divide("revenue", seasonality), 0.5, weight)
    region_levels = history.groupBy("region").agg(level.alias("level"))
    return (
        calendar.where(days_before_test <= 0)
        .join(region_levels, "region")
        .select(
            "region",
            col("order_date").alias("full_date"),
            col("revenue").alias("actual"),
            greatest(col("level") * seasonality, lit(0.0)).alias("forecast"),
        )
    )


def _seasonal_factor(history: DataFrame, period: Column) -> Column:
    """Return the period's mean daily orders relative to the overall mean, or 1 if unseen."""
    period_totals = (
        history.groupBy(period)
        .agg(F.sum("orders"), count_distinct("order_date"))
        .collect()
    )
    total_orders, total_days = (
        sum(row[column] for row in period_totals) for column in (1, 2)
    )
    factors = (
        when(period == value, orders * total_days / (days * total_orders))
        for value, orders, days in period_totals
    )
    return coalesce(*factors, lit(1.0))
