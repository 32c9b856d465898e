"""Star schema definition: four dimensions and a fact table at order line grain."""

from __future__ import annotations

from collections.abc import Callable
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, isnotnull, isnull, month, quarter, year

from tillstar.functions.money import TOTAL_TYPE
from tillstar.functions.periods import date_literal, day_name, month_name, month_start
from tillstar.operators.constraints import Constraints
from tillstar.operators.joins import join_spread
from tillstar.operators.ranking import Ordered, number_in_order, number_by_file_position
from tillstar.plans.silver import CleanedTables
from tillstar.sources.layouts import CUSTOMERS, ORDERS, PRODUCTS, STORES

ReadTable = Callable[[str], DataFrame]

# Orders with this status or a null status do not count as sales.
CANCELLED = "cancelled"

FACTS = "fact_sales"
REVENUE_VIEW = "v_revenue_over_time"
# Partition column of the fact table. Null for facts without an order date.
MONTH = "order_month"
# Metadata keys published with the fact table.
LATEST_DATE = "latest_date"
LAST_SALES_KEY = "last_sales_key"

# Each dimension's surrogate key and natural key.
DIMENSIONS = {
    "dim_customer": ("customer_key", "customer_id"),
    "dim_product": ("product_key", "product_id"),
    "dim_store": ("store_key", "store_id"),
    "dim_date": ("date_key", "full_date"),
}
FACT_COLUMNS = (
    *("sales_key", "order_id", "item_id"),
    *(key for key, _ in DIMENSIONS.values()),
    *("order_status", "quantity", "unit_price", "line_total"),
)
CONSTRAINTS = {
    **{dimension: Constraints(keys) for dimension, keys in DIMENSIONS.items()},
    FACTS: Constraints(
        keys=("sales_key", "item_id"),
        foreign_keys={key: dimension for dimension, (key, _) in DIMENSIONS.items()},
    ),
}
# Cleaned source table and attribute expressions for each master data dimension.
_MASTERS = {
    "dim_customer": (
        CUSTOMERS,
        (
            "customer_id",
            "name AS full_name",
            "city",
            "customer_type",
            "registration_date",
        ),
    ),
    "dim_product": (
        PRODUCTS,
        ("product_id", "title AS product_title", "category", "cost AS unit_cost"),
    ),
    "dim_store": (STORES, ("store_id", "title AS store_title", "city", "region")),
}

# SQL expressions for the reject columns of a cleaned order line whose total overflows.
OVERFLOW_REJECT_EXPRS = {
    "reason": "'total_overflow'",
    "column_name": "'qty'",
    "raw_value": "oversized_qty",
}

# {facts} is any relation with order_date, order_status and revenue.
REVENUE_VIEW_QUERY = f"""
WITH months AS (
    SELECT trunc(order_date, 'month') AS month_start, CAST(sum(revenue) AS {TOTAL_TYPE}) AS revenue
    FROM {{facts}}
    WHERE order_date IS NOT NULL AND order_status <> '{CANCELLED}'
    GROUP BY ALL
)
SELECT year(month_start) AS year, quarter(month_start) AS quarter, month(month_start) AS month, *
FROM months
ORDER BY month_start
"""


def master_attributes(cleaned: CleanedTables, dimension: str) -> DataFrame:
    """Return the customer, product or store dimension rows, without surrogate keys."""
    layout, attributes = _MASTERS[dimension]
    return cleaned.table(layout).selectExpr(*attributes)


def order_date_span(cleaned: CleanedTables) -> tuple[date, date]:
    """Return the min and max order dates, defaulting to today (UTC) if no order has a date."""
    orders = cleaned.table(ORDERS, look_up=False)
    min_date, max_date = orders.agg(F.min("order_date"), F.max("order_date")).first()
    today = datetime.now(UTC).date()
    return min_date or today, max_date or today


def build_dimension(cleaned: CleanedTables, dimension: str) -> DataFrame:
    """Build a dimension with deterministic surrogate keys, 1 to N in natural key order."""
    if dimension == "dim_date":
        return build_date_dimension(cleaned.spark, *order_date_span(cleaned))
    surrogate_key, natural_key = DIMENSIONS[dimension]
    attributes = master_attributes(cleaned, dimension)
    return number_in_order(attributes, [natural_key], surrogate_key).rows.select(
        surrogate_key, *attributes.columns
    )


def build_date_dimension(
    spark: SparkSession, start_date: date, end_date: date
) -> DataFrame:
    """Build one row per day in the inclusive date range, with keys starting at 1."""
    day = date_add(date_literal(start_date), col("id").cast("int"))
    return spark.range(0, (end_date - start_date).days + 1, numPartitions=1).select(
        (col("id") + 1).alias("date_key"),
        day.alias("full_date"),
        year(day).alias("year"),
        quarter(day).alias("quarter"),
        month(day).alias("month"),
        month_name(day).alias("month_name"),
        day_name(day).alias("day_of_week"),
    )


def fact_lines(order_items: DataFrame) -> DataFrame:
    """Return the cleaned lines to load as facts, with ``unit_price`` and ``line_total``."""
    return order_items.where("oversized_qty IS NULL").withColumnRenamed(
        "price", "unit_price"
    )


def numbered_fact_lines(stored_items: DataFrame) -> Ordered:
    """Return :func:`fact_lines` for a complete stored table, with ``sales_key`` starting at 1."""
    numbered_df, row_count = number_by_file_position(
        stored_items, isnull("oversized_qty"), "sales_key"
    )
    return Ordered(fact_lines(numbered_df), row_count)


def overflow_rejects(order_items: DataFrame) -> DataFrame:
    """Return reject rows for cleaned lines whose total overflows the fact table column."""
    reject_exprs = (f"{expr} AS {name}" for name, expr in OVERFLOW_REJECT_EXPRS.items())
    return order_items.where(isnotnull("oversized_qty")).selectExpr(
        "line_no", *reject_exprs
    )


def with_product_keys(lines: DataFrame, read_dimension: ReadTable) -> DataFrame:
    """Add ``product_key`` to stored order lines. The key is null for unknown products."""
    return _join_surrogate_key(
        lines, lines, "item_id", read_dimension("dim_product"), "dim_product"
    )


def with_order_keys(
    lines: DataFrame, orders: DataFrame, read_dimension: ReadTable, probe: DataFrame
) -> DataFrame:
    """Join lines to orders to build facts. An unknown order, customer, store or date gives nulls.

    The stored ``orders`` are joined to their three dimensions before fanning out to lines, so the
    lines are shuffled only once. ``probe`` is a stored table with the lines' ``order_id`` values.
    """
    headers = keyed_orders = orders.selectExpr(
        "order_id",
        "customer_id",
        "store_id",
        "order_date AS full_date",
        "status AS order_status",
    )
    for dimension in ("dim_store", "dim_date", "dim_customer"):
        keyed_orders = _join_surrogate_key(
            keyed_orders, headers, "order_id", read_dimension(dimension), dimension
        )
    facts = join_spread(lines, keyed_orders, "order_id", "item_id", probe=probe)
    order_date = col("full_date")
    return facts.select(
        *FACT_COLUMNS,
        order_date.alias("order_date"),
        month_start(order_date).alias(MONTH),
    )


def _join_surrogate_key(
    df: DataFrame,
    probe: DataFrame,
    row_id_column: str,
    dimension: DataFrame,
    dimension_name: str,
) -> DataFrame:
    surrogate_key, natural_key = DIMENSIONS[dimension_name]
    return join_spread(
        df,
        dimension.select(surrogate_key, natural_key),
        natural_key,
        row_id_column,
        probe=probe,
    )
