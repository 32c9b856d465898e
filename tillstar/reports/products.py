"""Product reports: best sellers, category growth, margins and ABC classification.

Facts are aggregated by product id before joining titles and costs. Downstream window functions
process at most one row per catalogue entry and group, regardless of sales volume.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    desc_nulls_first,
    first,
    isnotnull,
    isnull,
    lit,
    when,
)

from tillstar.functions.money import zero_if_null, share, total, sum_or_zero
from tillstar.functions.periods import quarter_index, quarter_start
from tillstar.operators.joins import join_lookup
from tillstar.operators.ranking import rank_within, running_total
from tillstar.plans.mart import (
    Mart,
    is_sale,
    last_complete_quarter,
    open_mart,
    sales,
    stage_with_latest_date,
)


def top_products_by_region(
    spark: SparkSession, source: str | Mart, *, top: int = 5
) -> DataFrame:
    """Return each region's top product titles by revenue in the last complete quarter.

    That is the quarter before the one containing the latest fact. Tied titles share a rank, so a
    region can have more than ``top`` rows. A title with only unpriced sales ranks first.
    """
    revenue, latest_date = _quarterly_title_revenue(
        open_mart(spark, source).recent(months=5)
    )
    return (
        revenue.where(col("quarter_start") == last_complete_quarter(latest_date))
        .withColumn("revenue_rank", rank_within(["region"], "revenue"))
        .where(col("revenue_rank") <= top)
        .select("region", "product_title", "revenue")
        .orderBy("region", desc_nulls_first("revenue"), "product_title")
    )


def top_products_every_quarter(
    spark: SparkSession, source: str, *, top: int = 5
) -> DataFrame:
    """Return the top titles per region and complete quarter, with their prior-quarter rank."""
    revenue, latest_date = _quarterly_title_revenue(open_mart(spark, source))
    return (
        revenue.where(col("quarter_start") <= last_complete_quarter(latest_date))
        .withColumn("revenue_rank", rank_within(["quarter_start", "region"], "revenue"))
        .withColumn(
            "prior_rank", _lag_quarters(1, "revenue_rank", "region", "product_title")
        )
        .where(col("revenue_rank") <= top)
    )


def _quarterly_title_revenue(mart: Mart) -> tuple[DataFrame, date | None]:
    """Return revenue per quarter, region and title, and the latest date, in one fact scan."""
    summary, latest_date = stage_with_latest_date(
        mart.amounts("region", "product_id")
        .where(isnotnull("order_date"))
        .groupBy(
            quarter_start("order_date").alias("quarter_start"),
            "region",
            when(is_sale(), col("product_id")).alias("product_id"),
        )
        .agg(
            F.sum("revenue").alias("revenue"), F.max("order_date").alias("order_date")
        ),
        "product-revenue",
    )
    titles = mart.dimension("dim_product").select("product_id", "product_title")
    revenue = (
        join_lookup(summary.where(isnotnull("region")), titles, "product_id", "inner")
        .groupBy("quarter_start", "region", "product_title")
        .agg(total("revenue").alias("revenue"))
    )
    return revenue, latest_date


def _lag_quarters(offset: int, value_column: str, *partition_columns: str) -> Column:
    """Return the value exactly ``offset`` quarters earlier in the partition, or null if absent."""
    window = Window.partitionBy(*partition_columns).orderBy(
        quarter_index("quarter_start")
    )
    return first(value_column).over(window.rangeBetween(-offset, -offset))


def category_quarterly_growth(spark: SparkSession, source: str) -> DataFrame:
    """Return quarterly category revenue with quarter-over-quarter and year-over-year growth."""
    amounts = open_mart(spark, source).amounts("product_id", "category")

    def compute_growth(prior_column: str) -> Column:
        return share(col("revenue") - col(prior_column), col(prior_column))

    return (
        sales(amounts, "order_date", "product_id")
        .groupBy("category", quarter_start("order_date").alias("quarter_start"))
        .agg(sum_or_zero("revenue").alias("revenue"))
        .withColumn("prior_quarter_revenue", _lag_quarters(1, "revenue", "category"))
        .withColumn("prior_year_revenue", _lag_quarters(4, "revenue", "category"))
        .withColumn("quarter_growth", compute_growth("prior_quarter_revenue"))
        .withColumn("year_growth", compute_growth("prior_year_revenue"))
    )


def product_margin(spark: SparkSession, source: str) -> DataFrame:
    """Return each product's gross margin at catalogue cost and its count of uncosted sales lines.

    A line is uncosted if it has no price or its product has no unit cost.
    """
    mart = open_mart(spark, source)
    product_sales = (
        sales(mart.lines("product_id"), "product_id")
        .groupBy("product_id")
        .agg(
            count("*").alias("lines"),
            count_if(isnull("line_total")).alias("unpriced_lines"),
            F.sum("quantity").alias("units"),
            F.sum(when(isnotnull("line_total"), col("quantity"))).alias("priced_units"),
            F.sum("line_total").alias("revenue"),
        )
    )
    margin = (col("revenue") - col("priced_units") * col("unit_cost")).cast(
        "decimal(38,2)"
    )
    uncosted = when(isnull("unit_cost"), col("lines")).otherwise(col("unpriced_lines"))
    return (
        mart.dimension("dim_product")
        .join(product_sales, "product_id", "left")
        .select(
            "product_id",
            "category",
            coalesce("units", lit(0)).alias("units"),
            zero_if_null("revenue").alias("revenue"),
            coalesce(uncosted, lit(0)).alias("uncosted_lines"),
            margin.alias("margin"),
            share(margin, col("revenue")).alias("margin_share"),
        )
    )


def product_abc_classes(
    spark: SparkSession, source: str, *, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Classify products with positive revenue by the revenue share of all higher-ranked products.

    A product is ``A`` if that share is below ``a_percent``, ``B`` if it is below
    ``b_percent``, and ``C`` otherwise.
    """
    revenue = (
        sales(open_mart(spark, source).amounts("product_id"), "product_id")
        .groupBy("product_id")
        .agg(total("revenue").alias("revenue"))
        .where("revenue > 0")
    )
    ranked, total_revenue = running_total(
        revenue, [desc("revenue"), "product_id"], "revenue", "cumulative", place="place"
    )
    scaled_preceding_revenue = (col("cumulative") - col("revenue")) * 100
    abc_class = (
        when(scaled_preceding_revenue < total_revenue * a_percent, "A")
        .when(scaled_preceding_revenue < total_revenue * b_percent, "B")
        .otherwise("C")
    )
    return ranked.select(
        "product_id",
        "revenue",
        "place",
        share(col("cumulative"), lit(total_revenue)).alias("cumulative_share"),
        abc_class.alias("abc_class"),
    )
