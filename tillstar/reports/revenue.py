"""Revenue and order reports over time, by store and by region."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    dayofmonth,
    explode,
    first,
    grouping_id,
    isnotnull,
    isnull,
    last_day,
    lit,
    sequence,
    size,
    when,
    year,
)

from tillstar.functions.money import (
    TOTAL_TYPE,
    zero_if_null,
    percent,
    share,
    total,
    sum_or_zero,
)
from tillstar.functions.periods import (
    date_literal,
    day_name,
    month_index,
    month_start,
    quarter_start,
)
from tillstar.operators.frames import create_small_dataframe
from tillstar.operators.joins import join_lookup
from tillstar.plans.mart import (
    CleanedMart,
    Mart,
    is_sale,
    open_mart,
    sales,
    stage_with_latest_date,
)
from tillstar.plans.silver import CleanedTables
from tillstar.plans.star_schema import CANCELLED, REVENUE_VIEW, REVENUE_VIEW_QUERY
from tillstar.sources.layouts import ORDERS, STORES

# Maps each rollup grouping id to its aggregation level.
_SUBTOTAL_LEVELS = {0b000: "store", 0b001: "region", 0b011: "year", 0b111: "total"}


def revenue_over_time(spark: SparkSession, source: str) -> DataFrame:
    """Return revenue for each month with a dated sale and register it as a temporary view.

    Sales are assigned to months by order date. Revenue is null for a month with no priced sales.
    """
    monthly_revenue = spark.sql(
        REVENUE_VIEW_QUERY, facts=open_mart(spark, source).amounts()
    )
    monthly_revenue.createOrReplaceTempView(REVENUE_VIEW)
    return monthly_revenue


def revenue_subtotals_by_store(spark: SparkSession, source: str) -> DataFrame:
    """Roll up revenue, order count and distinct customer count by year, region and store."""
    orders = sales(
        open_mart(spark, source).orders("store_id", "region", "customer_key"),
        "order_date",
        "store_id",
    ).withColumn("year", year("order_date"))
    # A rollup of empty input has no grand total. A null row forces one without affecting it.
    null_row = create_small_dataframe(spark, [(None,)], "order_id bigint")
    levels = (
        when(grouping_id() == gid, name) for gid, name in _SUBTOTAL_LEVELS.items()
    )
    return (
        orders.unionByName(null_row, allowMissingColumns=True)
        .rollup("year", "region", "store_id")
        .agg(
            coalesce(*levels).alias("level"),
            total("revenue").alias("revenue"),
            count("order_id").alias("order_count"),
            count_distinct("customer_key").alias("customer_count"),
        )
        .where("order_count > 0 OR level = 'total'")
        .select(
            "level",
            "year",
            "region",
            "store_id",
            "revenue",
            "order_count",
            "customer_count",
        )
    )


def daily_revenue_calendar(spark: SparkSession, source: str) -> DataFrame:
    """Return revenue per region and calendar day, with rolling 7-day and year-to-date totals."""
    mart = open_mart(spark, source)
    daily_revenue = (
        sales(mart.amounts("region"), "order_date", "region")
        .groupBy("region", col("order_date").alias("full_date"))
        .agg(F.sum("revenue").alias("revenue"))
    )
    rolling_7d_window = (
        Window.partitionBy("region").orderBy("full_date").rowsBetween(-6, 0)
    )
    ytd_window = Window.partitionBy("region", year("full_date")).orderBy("full_date")
    return (
        _build_region_date_spine(mart)
        .join(daily_revenue, ["region", "full_date"], "left")
        .select(
            "region",
            "full_date",
            zero_if_null("revenue").alias("revenue"),
            zero_if_null(F.sum("revenue").over(rolling_7d_window)).alias("revenue_7d"),
            zero_if_null(F.sum("revenue").over(ytd_window)).alias("revenue_ytd"),
        )
    )


def _build_region_date_spine(mart: Mart) -> DataFrame:
    start_date, end_date = mart.calendar_span()
    return (
        mart.dimension("dim_store")
        .select("region")
        .distinct()
        .withColumn("day", explode(sequence(lit(0), lit((end_date - start_date).days))))
        .select("region", date_add(date_literal(start_date), "day").alias("full_date"))
    )


def like_for_like_growth(spark: SparkSession, source: str) -> DataFrame:
    """Return monthly year-over-year growth per region, excluding store openings and closures.

    Only the ``store_count`` stores with sales in both months are compared. Months in which a
    region has no such stores are omitted. The month of the latest fact is flagged ``is_partial``
    unless that fact falls on its last day. A partial month is compared with the same days of the
    prior year.
    """
    daily_revenue, latest_date = stage_with_latest_date(
        open_mart(spark, source)
        .amounts("store_id", "region")
        .where(isnotnull("order_date"))
        .groupBy(
            "region", when(is_sale(), col("store_id")).alias("store_id"), "order_date"
        )
        .agg(sum_or_zero("revenue").alias("revenue")),
        "store-days",
    )
    as_of = date_literal(latest_date)
    revenue = col("revenue")
    prior = col("prior_year_revenue")
    mtd_revenue = when(dayofmonth("order_date") <= dayofmonth(as_of), revenue)
    is_partial = last_day("month_start") > as_of
    window = Window.partitionBy("store_id").orderBy(month_index("month_start"))
    prior_mtd, prior_full = (
        first(c).over(window.rangeBetween(-12, -12)) for c in ("so_far", "revenue")
    )
    return (
        daily_revenue.where(isnotnull("store_id"))
        .groupBy("region", "store_id", month_start("order_date").alias("month_start"))
        .agg(total(revenue).alias("revenue"), total(mtd_revenue).alias("so_far"))
        .withColumn(
            "prior_year_revenue", when(is_partial, prior_mtd).otherwise(prior_full)
        )
        .where(isnotnull(prior))
        .groupBy("region", "month_start")
        .agg(
            count("*").alias("store_count"),
            total(revenue).alias("revenue"),
            total(prior).alias("prior_year_revenue"),
        )
        .withColumns(
            {"growth": share(revenue - prior, prior), "is_partial": is_partial}
        )
    )


def weekday_sales_by_customer_type(spark: SparkSession, source: str) -> DataFrame:
    """Return order count, units, revenue and average order value per customer type and weekday."""
    mart = open_mart(spark, source)
    weekday_sales = (
        sales(mart.orders("customer_key"), "order_date", "customer_key")
        .groupBy("customer_key", day_name("order_date").alias("day_of_week"))
        .agg(
            count("*").alias("orders"),
            *(F.sum(c).alias(c) for c in ("units", "revenue")),
        )
    )
    return (
        weekday_sales.join(mart.dimension("dim_customer"), "customer_key")
        .groupBy("customer_type", "day_of_week")
        .agg(
            F.sum("orders").alias("order_count"),
            F.sum("units").alias("units"),
            sum_or_zero("revenue").alias("revenue"),
        )
        .withColumn(
            "avg_order_value", (col("revenue") / col("order_count")).cast(TOTAL_TYPE)
        )
    )


def order_totals(spark: SparkSession, source: str) -> DataFrame:
    """Return line, product and unit counts and total value per order.

    Orders of any status are included, as are orders with no lines.
    """
    cleaned = CleanedTables.open(spark, source)
    totals = CleanedMart(cleaned).order_sums("basket")
    totals = totals.withColumn("product_count", size("basket").cast("bigint"))
    count_columns = ("line_count", "product_count", "unpriced_lines", "units")
    return (
        cleaned.table(ORDERS, look_up=False)
        .join(totals, "order_id", "left")
        .select(
            "order_id",
            "order_date",
            "status",
            *(coalesce(name, lit(0)).alias(name) for name in count_columns),
            col("revenue").alias("order_total"),
        )
    )


def store_cancellation_rates(spark: SparkSession, source: str) -> DataFrame:
    """Return order counts and the cancellation rate per store and quarter.

    Orders with a null status are excluded from the rate.
    """
    cleaned = CleanedTables.open(spark, source)
    counts = (
        cleaned.table(ORDERS, look_up=False)
        .where(isnotnull("order_date"))
        .groupBy("store_id", quarter_start("order_date").alias("quarter_start"))
        .agg(
            count("*").alias("order_count"),
            count_if(col("status") == CANCELLED).alias("cancelled_count"),
            count_if(isnull("status")).alias("no_status_count"),
        )
    )
    known_status_count = col("order_count") - col("no_status_count")
    return join_lookup(counts, cleaned.table(STORES), "store_id", "inner").select(
        "store_id",
        "quarter_start",
        "region",
        "order_count",
        "cancelled_count",
        "no_status_count",
        percent(col("cancelled_count"), known_status_count).alias("cancelled_pct"),
    )
