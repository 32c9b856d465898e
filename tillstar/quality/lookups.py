"""Reports on unmatched and ambiguous customer name and product title lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, isnull, lit

from tillstar.functions.text import title_key
from tillstar.operators.joins import join_lookup, last_row_lookup
from tillstar.plans.cleaning import customer_lookup, product_lookup
from tillstar.plans.silver import CleanedTables, unmatched_orders
from tillstar.sources.layouts import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS


def unmatched_order_customers(spark: SparkSession, source: str) -> DataFrame:
    """Return cleaned orders, of any status, whose customer name is not in the customer master."""
    return unmatched_orders(CleanedTables.open(spark, source).table(ORDERS))


def unmatched_product_titles(spark: SparkSession, source: str) -> DataFrame:
    """Return order line titles missing from the product master, with order volumes for each.

    ``suggested_product_id`` is the product whose title differs only in case or whitespace.
    """
    cleaned = CleanedTables.open(spark, source)
    unmatched_titles = (
        cleaned.table(ORDER_ITEMS)
        .where(isnull("product_id"))
        .groupBy(col("unmatched_title").alias("product_text"))
        .agg(
            count("*").alias("line_count"),
            count_distinct("order_id").alias("order_count"),
            F.sum("quantity").alias("units"),
        )
    )
    normalized_lookup = last_row_lookup(
        cleaned.table(PRODUCTS), title_key(col("title")), "product_id"
    )
    normalized_titles = unmatched_titles.withColumn(
        "match_text", title_key(col("product_text"))
    )
    return join_lookup(
        normalized_titles, normalized_lookup.where("match_text != ''"), "match_text"
    ).select(*unmatched_titles.columns, col("product_id").alias("suggested_product_id"))


def ambiguous_lookups(spark: SparkSession, source: str) -> DataFrame:
    """Find names and titles matching several master rows, and count rows assigned to the last."""
    cleaned = CleanedTables.open(spark, source)
    name_lookup = customer_lookup(cleaned.table(CUSTOMERS))
    title_lookup = product_lookup(cleaned.table(PRODUCTS))
    return _find_ambiguous_matches(
        "customer", name_lookup, cleaned.table(ORDERS)
    ).unionByName(
        _find_ambiguous_matches("product", title_lookup, cleaned.table(ORDER_ITEMS))
    )


def _find_ambiguous_matches(
    entity: str, lookup: DataFrame, resolved_df: DataFrame
) -> DataFrame:
    id_column = f"{entity}_id"
    return (
        lookup.where("candidates > 1")
        .join(resolved_df.groupBy(id_column).count(), id_column, "left")
        .select(
            lit(entity).alias("lookup"),
            "match_text",
            "candidates",
            col(id_column).alias("winner_id"),
            coalesce("count", lit(0)).alias("rows_assigned"),
        )
    )
