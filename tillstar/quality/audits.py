"""Revenue audits: excluded lines, default values, late-arriving data and price outliers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    greatest,
    isnotnull,
    isnull,
    last_day,
    when,
)

from tillstar.functions.money import AMOUNT_TYPE, zero_if_null, sum_or_zero
from tillstar.functions.periods import month_start, to_utc_date
from tillstar.operators.frames import create_small_dataframe
from tillstar.operators.joins import join_lookup, join_spread
from tillstar.operators.ranking import lower_median
from tillstar.operators.staging import stage
from tillstar.plans.mart import sales
from tillstar.plans.silver import CleanedTables
from tillstar.plans.star_schema import CANCELLED, fact_lines
from tillstar.sources.layouts import ORDER_ITEMS, ORDERS, STORES

# Reasons a line is excluded from a report, in order of precedence.
_BUCKETS = {
    "no_order": "has_order IS NULL",
    "no_status": "status IS NULL",
    "cancelled": f"status = '{CANCELLED}'",
    "no_date": "order_date IS NULL",
    "no_store": "has_store IS NULL",
    "no_product": "product_id IS NULL",
    "no_customer": "customer_id IS NULL",
    "complete": "true",
}


def revenue_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Group all facts by the first reason that excludes them from a report.

    All eight buckets are returned. The last four sum to the revenue-over-time total.
    """
    cleaned = CleanedTables.open(spark, source)
    stores = cleaned.table(STORES).selectExpr("store_id", "true AS has_store")
    orders = join_lookup(cleaned.table(ORDERS), stores, "store_id").selectExpr(
        "order_id",
        "true AS has_order",
        "status",
        "order_date",
        "has_store",
        "customer_id",
    )
    bucket = coalesce(
        *(when(expr(condition), name) for name, condition in _BUCKETS.items())
    )
    totals = (
        join_lookup(fact_lines(cleaned.table(ORDER_ITEMS)), orders, "order_id")
        .groupBy(bucket.alias("bucket"))
        .agg(
            count("*").alias("line_count"),
            count_if(isnull("line_total")).alias("unpriced_lines"),
            F.sum("line_total").alias("amount"),
        )
    )
    return (
        create_small_dataframe(spark, zip(_BUCKETS), "bucket string")
        .join(totals, "bucket", "left")
        .fillna(0, ["line_count", "unpriced_lines"])
        .withColumn("amount", zero_if_null("amount"))
    )


def default_value_impact(spark: SparkSession, source: str) -> DataFrame:
    """Report monthly sales lines and revenue that rely on a default quantity or store region."""
    cleaned = CleanedTables.open(spark, source)
    stores = cleaned.table(STORES).select("store_id", "region_is_default")
    orders = join_lookup(_dated_sale_orders(cleaned), stores, "store_id")
    is_default_qty = col("quantity_is_default")
    is_default_region = col("region_is_default")
    order_totals = (
        fact_lines(cleaned.table(ORDER_ITEMS, look_up=False))
        .groupBy("order_id")
        .agg(
            count("*").alias("lines"),
            F.sum("line_total").alias("amount"),
            count_if(is_default_qty).alias("default_lines"),
            _total_where(is_default_qty, "line_total").alias("default_amount"),
        )
    )
    return (
        order_totals.join(orders, "order_id")
        .groupBy("month_start")
        .agg(
            F.sum("lines").alias("line_count"),
            sum_or_zero("amount").alias("revenue"),
            F.sum("default_lines").alias("default_qty_lines"),
            sum_or_zero("default_amount").alias("default_qty_revenue"),
            F.sum(expr("if(region_is_default, lines, 0)")).alias(
                "default_region_lines"
            ),
            _total_where(is_default_region, "amount").alias("default_region_revenue"),
        )
    )


def monthly_revenue_restatement(spark: SparkSession, source: str) -> DataFrame:
    """Split monthly revenue into the amount known at month end (UTC) and late arrivals.

    A sale is late if its line or its order header was received after the month had ended.
    """
    cleaned = CleanedTables.open(spark, source)
    lines = fact_lines(cleaned.table(ORDER_ITEMS, look_up=False))
    is_late = to_utc_date(greatest("received_at", "header_at")) > last_day(
        "month_start"
    )
    return (
        join_lookup(lines, _dated_sale_orders(cleaned), "order_id", "inner")
        .groupBy("month_start")
        .agg(
            _total_where(~is_late, "line_total").alias("revenue_at_close"),
            _total_where(is_late, "line_total").alias("late_revenue"),
            sum_or_zero("line_total").alias("final_revenue"),
            count_if(is_late).alias("late_lines"),
        )
    )


def price_outlier_lines(
    spark: SparkSession, source: str, *, factor: int = 10, min_lines: int = 5
) -> DataFrame:
    """Return lines priced at least ``factor`` times above or below their product's exact median.

    Only positive prices are considered, and only for products with at least ``min_lines`` of them.
    """
    cleaned = CleanedTables.open(spark, source)
    lines = cleaned.reusable(ORDER_ITEMS, "item_id", "product_id", "price")
    priced_lines = lines.where("product_id IS NOT NULL AND price > 0")
    price = col("price")
    median = col("median_price")
    prices_in_cents = priced_lines.select(
        "product_id", (price * 100).cast("bigint").alias("cents")
    )
    medians = stage(
        lower_median(prices_in_cents, "product_id", "cents")
        .where(col("value_count") >= min_lines)
        .select(
            "product_id", expr("median * 0.01").cast(AMOUNT_TYPE).alias("median_price")
        ),
        "medians",
    )
    direction = when(price >= median * factor, "high").when(
        price * factor <= median, "low"
    )
    return (
        join_spread(priced_lines, medians, "product_id", "item_id", "inner")
        .select(*priced_lines.columns, median, direction.alias("direction"))
        .where(isnotnull("direction"))
    )


def _dated_sale_orders(cleaned: CleanedTables) -> DataFrame:
    orders = cleaned.table(ORDERS, look_up=False).withColumnRenamed(
        "status", "order_status"
    )
    return sales(orders, "order_date").select(
        "order_id",
        "store_id",
        month_start("order_date").alias("month_start"),
        col("received_at").alias("header_at"),
    )


def _total_where(condition: Column, amount_column: str) -> Column:
    return sum_or_zero(when(condition, col(amount_column)))
