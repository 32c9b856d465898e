"""Lower-cost approximate reports with stated error bounds, built on mergeable sketches."""

from __future__ import annotations

from fractions import Fraction
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    when,
    year,
)

from tillstar.functions.periods import quarter_start
from tillstar.operators.staging import stage
from tillstar.plans.mart import open_mart, sales
from tillstar.reports.baskets import sales_baskets
from tillstar.reports.customers import SEGMENTS, recent_revenue

# 2**14 HyperLogLog registers give a 0.8% standard error and are near-exact at low cardinality.
SKETCH_REGISTER_BITS = 14
# Limits the quantile rank error to 1/10,000 of the row count.
QUANTILE_ACCURACY = 10_000
ORDER_VALUE_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def approx_active_customers(spark: SparkSession, source: str) -> DataFrame:
    """Estimate distinct active customers per region and quarter, with subtotals and a grand total.

    HyperLogLog sketches are built once at the finest grain. Subtotals are unions of those
    sketches, so a customer is counted once in each.
    """
    amounts = open_mart(spark, source).amounts("region", "customer_key")
    sketches = (
        sales(amounts, "order_date", "region", "customer_key")
        .groupBy("region", quarter_start("order_date").alias("quarter_start"))
        .agg(
            F.sum("line_count").alias("line_count"),
            hll_sketch_agg("customer_key", SKETCH_REGISTER_BITS).alias("buyers"),
        )
    )
    return sketches.cube("region", "quarter_start").agg(
        F.sum("line_count").alias("line_count"),
        hll_sketch_estimate(hll_union_agg("buyers")).alias("active_customers"),
    )


def approx_customer_value_segments(
    spark: SparkSession, source: str, *, months: int = 12
) -> DataFrame:
    """Assign value segments from two approximate revenue cutoffs instead of ranking all customers.

    Customers with equal revenue share a segment, and null revenue is treated as the highest.
    """
    mart = open_mart(spark, source)
    revenue = stage(mart.identify(recent_revenue(mart, months)), "customer-revenue")
    sort_key = coalesce(-col("total_revenue").cast("double"), lit(float("-inf")))
    quantiles = [(index + 1) / len(SEGMENTS) for index in range(len(SEGMENTS) - 1)]
    (cutoffs,) = revenue.agg(
        percentile_approx(sort_key, quantiles, QUANTILE_ACCURACY)
    ).first()
    cases = (
        when(sort_key <= cutoff, label)
        for label, cutoff in zip(SEGMENTS, cutoffs or ())
    )
    return revenue.withColumn("segment", coalesce(*cases, lit(SEGMENTS[-1])))


def approx_order_value_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of order value per region and year."""
    orders = sales(
        open_mart(spark, source).orders("region"), "order_date", "region", "revenue"
    )
    values = percentile_approx(
        "revenue", list(ORDER_VALUE_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return orders.groupBy("region", year("order_date").alias("year")).agg(
        count("*").alias("order_count"),
        *(
            values[index].alias(name)
            for index, name in enumerate(ORDER_VALUE_QUANTILES)
        ),
    )


def approx_frequent_pairs(
    spark: SparkSession, source: str, *, min_share: Fraction = Fraction(1, 500)
) -> DataFrame:
    """Find product pairs in at least ``min_share`` of baskets, without counting every pair.

    Only products that individually meet the minimum support are paired. Few enough qualify that
    no sketching or sampling is needed, so the counts are exact.
    """
    baskets = sales_baskets(open_mart(spark, source))
    pairs = baskets.pairs(max(ceil(baskets.count * min_share), 1))
    return pairs.toDF("product_id_a", "product_id_b", "estimated_count")
