"""Customer reports: value segments, loyalty, cohort retention and RFM scores."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    datediff,
    desc_nulls_first,
    explode,
    greatest,
    isnotnull,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    when,
)

from tillstar.functions.money import zero_if_null, percent, total, sum_or_zero
from tillstar.functions.periods import (
    date_literal,
    months_before,
    quarter_index,
    quarter_start,
)
from tillstar.operators.concurrency import run_concurrently
from tillstar.operators.ranking import number_in_order, running_total, ntile_label
from tillstar.plans.mart import Mart, is_sale, open_mart, sales, stage_with_latest_date

# Value segment labels, in descending order of revenue.
SEGMENTS = ("High Value", "Mid Value", "Low Value")
INACTIVE = "Inactive"
RFM_LEVELS = 5


def customer_value_segments(
    spark: SparkSession,
    source: str | Mart,
    *,
    months: int = 12,
    labels: Sequence[str] = SEGMENTS,
) -> DataFrame:
    """Split recently active customers into equal-sized revenue segments: High, Mid and Low Value.

    The period starts ``months`` before the latest fact. Customers with no priced sales rank
    first, and ties are broken by ascending customer id.
    """
    mart = open_mart(spark, source)
    customers = mart.dimension("dim_customer").select(
        "customer_key", "customer_id", "full_name"
    )
    return (
        _assign_segments(
            recent_revenue(mart, months).join(customers, "customer_key"), labels
        )
        .orderBy("place")
        .select("customer_id", "full_name", "total_revenue", "segment")
    )


def customer_segment_migration(
    spark: SparkSession, source: str, *, months: int = 12
) -> DataFrame:
    """Count customer transitions between value segments across two consecutive periods.

    A customer with no sales in one of the two periods is ``Inactive`` for that period.
    """
    mart = open_mart(spark, source)
    daily_revenue, latest_date = customer_days(mart.recent(2 * months))
    cutoff = months_before(latest_date or date.max, months)
    periods = {
        "previous": (months_before(cutoff, months), cutoff),
        "current": (cutoff, None),
    }

    def compute_period_segments(period: str) -> DataFrame:
        revenue = mart.identify(_revenue_between(daily_revenue, *periods[period]))
        return _assign_segments(revenue, SEGMENTS).selectExpr(
            "customer_id",
            f"segment AS {period}_segment",
            f"total_revenue AS {period}_revenue",
        )

    previous, current = run_concurrently(
        spark, periods, compute_period_segments
    ).values()
    return (
        previous.join(current, "customer_id", "full")
        .fillna(INACTIVE, ["previous_segment", "current_segment"])
        .groupBy("previous_segment", "current_segment")
        .agg(
            count("*").alias("customer_count"),
            *(
                sum_or_zero(f"{period}_revenue").alias(f"{period}_revenue")
                for period in periods
            ),
        )
    )


def recent_revenue(mart: Mart, months: int) -> DataFrame:
    """Return ``total_revenue`` per ``customer_key`` for the ``months`` up to the latest fact."""
    if latest_date := mart.known_latest_date():
        amounts = sales(mart.recent(months).amounts("customer_key"))
    else:
        amounts, latest_date = customer_days(mart)
    return _revenue_between(
        amounts, months_before(latest_date or date.max, months), None
    )


def _sale_customer_key() -> Column:
    """Return the customer key for sales and null for other facts, which only contribute dates."""
    return when(is_sale(), col("customer_key")).alias("customer_key")


def customer_days(mart: Mart) -> tuple[DataFrame, date | None]:
    """Return staged ``revenue`` per customer and ``order_date``, and the latest fact date."""
    daily_revenue = (
        mart.amounts("customer_key")
        .where(isnotnull("order_date"))
        .groupBy(_sale_customer_key(), "order_date")
        .agg(F.sum("revenue").alias("revenue"))
    )
    return stage_with_latest_date(daily_revenue, "customer-days")


def _revenue_between(amounts: DataFrame, start: date, end: date | None) -> DataFrame:
    in_period = col("order_date") >= date_literal(start)
    if end is not None:
        in_period &= col("order_date") < date_literal(end)
    return (
        amounts.where(in_period & isnotnull("customer_key"))
        .groupBy("customer_key")
        .agg(total("revenue").alias("total_revenue"))
    )


def _assign_segments(revenue: DataFrame, labels: Sequence[str]) -> DataFrame:
    sort_keys = [desc_nulls_first("total_revenue"), "customer_id"]
    ranked, customer_count = number_in_order(revenue, sort_keys, "place")
    return ranked.withColumn(
        "segment", ntile_label(col("place"), customer_count, labels)
    )


def multi_quarter_customer_share(spark: SparkSession, source: str | Mart) -> DataFrame:
    """Return the percentage of buyers with sales in multiple quarters; null with no buyers."""
    quarter = quarter_index("order_date")
    customers = (
        sales(
            open_mart(spark, source).amounts("customer_key"),
            "order_date",
            "customer_key",
        )
        .groupBy("customer_key")
        .agg((F.min(quarter) < F.max(quarter)).alias("came_back"))
    )
    return customers.agg(
        count_if("came_back").alias("multi_quarter"), count("*").alias("total")
    ).withColumn("pct_multi_quarter", percent(col("multi_quarter"), col("total")))


def customer_lifetime_summary(spark: SparkSession, source: str) -> DataFrame:
    """Summarize dated sales as one row per customer, including customers with no sales."""
    mart = open_mart(spark, source)
    quarters = sort_array(collect_set(quarter_index("order_date")))
    history = (
        sales(mart.orders("customer_key"), "order_date", "customer_key")
        .groupBy("customer_key")
        .agg(
            count("*").alias("order_count"),
            F.sum("revenue").alias("revenue"),
            size(quarters).alias("active_quarters"),
            _longest_run(quarters).alias("longest_streak"),
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
        )
    )
    return (
        mart.dimension("dim_customer")
        .join(history, "customer_key", "left")
        .select(
            "customer_id",
            coalesce("order_count", lit(0)).alias("order_count"),
            zero_if_null("revenue").alias("revenue"),
            coalesce("active_quarters", lit(0)).alias("active_quarters"),
            coalesce("longest_streak", lit(0)).alias("longest_streak"),
            "first_order_date",
            "last_order_date",
            datediff("first_order_date", "registration_date").alias(
                "days_to_first_order"
            ),
        )
    )


def _longest_run(sorted_values: Column) -> Column:
    """Return the length of the longest consecutive run in a sorted array of positive integers."""

    def build_state(last: Column, run_length: Column, longest: Column) -> Column:
        return struct(
            last.alias("last"), run_length.alias("run"), longest.alias("longest")
        )

    def merge(acc: Column, value: Column) -> Column:
        run_length = when(value == acc["last"] + 1, acc["run"] + 1).otherwise(1)
        return build_state(value, run_length, greatest(acc["longest"], run_length))

    return aggregate(sorted_values, build_state(lit(0), lit(0), lit(0)), merge)[
        "longest"
    ]


def customer_cohort_retention(spark: SparkSession, source: str) -> DataFrame:
    """Return quarterly retention for customer cohorts defined by the quarter of first sale."""
    customers = (
        sales(
            open_mart(spark, source).amounts("customer_key"),
            "order_date",
            "customer_key",
        )
        .groupBy("customer_key")
        .agg(
            quarter_start(F.min("order_date")).alias("cohort_start"),
            collect_set(quarter_index("order_date")).alias("quarters"),
        )
    )
    quarters_since = col("quarter") - quarter_index("cohort_start")
    # Every member is active in the cohort's first quarter, so the maximum count is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_start"))
    return (
        customers.select("cohort_start", explode("quarters").alias("quarter"))
        .groupBy("cohort_start", quarters_since.alias("quarters_since"))
        .agg(count("*").alias("active_customers"))
        .withColumn("cohort_size", cohort_size)
        .withColumn(
            "retention_pct", percent(col("active_customers"), col("cohort_size"))
        )
    )


def rfm_measures(mart: Mart) -> DataFrame:
    """Return staged recency, order count and revenue for each customer with a dated sale."""
    totals = (
        mart.orders("customer_key")
        .where(isnotnull("order_date"))
        .groupBy(_sale_customer_key())
        .agg(
            F.max("order_date").alias("order_date"),
            count("*").alias("order_count"),
            sum_or_zero("revenue").alias("revenue"),
        )
    )
    customers, latest_date = stage_with_latest_date(mart.identify(totals), "rfm")
    recency = datediff(date_literal(latest_date), "order_date")
    return customers.where(isnotnull("customer_id")).select(
        "customer_id", recency.alias("recency_days"), "order_count", "revenue"
    )


def customer_rfm_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score each customer with a dated sale from 1 to 5 on recency, frequency and revenue.

    A score is 1 plus the number of full quintiles of customers who rank strictly lower. This needs
    only four exact quintile boundaries per measure, which avoids ranking or joining customers.
    """
    customers = rfm_measures(open_mart(spark, source))
    measures = {
        "recency_score": -col("recency_days"),
        "frequency_score": col("order_count"),
        "revenue_score": col("revenue"),
    }
    boundaries = _quintile_boundaries(customers, list(measures.values()))
    scores = {
        name: sum(((measure > lit(cutoff)).cast("int") for cutoff in cutoffs), lit(1))
        for (name, measure), cutoffs in zip(measures.items(), boundaries)
    }
    return customers.withColumns(scores)


def _quintile_boundaries(
    customers: DataFrame, measures: Sequence[Column]
) -> list[list[Decimal]]:
    """Return the exact discrete 20th, 40th, 60th and 80th percentiles of each measure."""
    values = customers.select(posexplode(array(*measures)).alias("measure", "merit"))
    histogram = values.groupBy("measure", "merit").count()
    cumulative_df, value_count = running_total(
        histogram, ["measure", "merit"], "count", "so_far"
    )
    customer_count = value_count // len(measures)
    running_count = col("so_far") - col("measure").cast("bigint") * customer_count
    conditions = (
        running_count * RFM_LEVELS >= i * customer_count for i in range(1, RFM_LEVELS)
    )
    boundary_exprs = (F.min(when(condition, col("merit"))) for condition in conditions)
    boundaries = dict(
        cumulative_df.groupBy("measure").agg(array(*boundary_exprs)).collect()
    )
    return [boundaries.get(index, []) for index in range(len(measures))]
