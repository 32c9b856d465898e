"""Fuzzy-match orders to customers by name, ignoring accents and allowing one typo."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, struct

from tillstar.functions.accents import without_accents
from tillstar.functions.text import name_key
from tillstar.operators.concurrency import run_concurrently
from tillstar.operators.joins import join_spread
from tillstar.operators.similarity import within_one_edit
from tillstar.operators.staging import stage
from tillstar.plans.silver import CleanedTables, unmatched_orders
from tillstar.sources.layouts import CUSTOMERS, ORDERS


def unaccented_name_key(name: Column) -> Column:
    """Return the name key, stripping accents first because they affect the token sort order."""
    return name_key(without_accents(name))


def fuzzy_customer_match(spark: SparkSession, source: str) -> DataFrame:
    """Suggest a customer for each unmatched order, among names within edit distance 1.

    ``candidates`` counts all matching customers. The closest one is suggested, with ties broken by
    the last row in the customer master. The suggestion and ``distance`` are null if none match.
    """
    cleaned = CleanedTables.open(spark, source)
    inputs = {
        "unmatched": unmatched_orders(cleaned.table(ORDERS)).select(
            "order_id", unaccented_name_key(col("customer_name")).alias("text")
        ),
        "namesakes": cleaned.table(CUSTOMERS)
        .withColumn("text", unaccented_name_key(col("name")))
        .groupBy("text")
        .agg(
            max_by("customer_id", "line_no").alias("id"),
            F.max("line_no").alias("line_no"),
            count("*").alias("accounts"),
        ),
    }
    orders, customer_names = run_concurrently(
        spark, inputs, lambda name: stage(inputs[name], name)
    ).values()
    order_names = (
        orders.where("text != ''").groupBy("text").agg(F.min("order_id").alias("id"))
    )
    suggestions = (
        within_one_edit(order_names, customer_names.where("text != ''"))
        .groupBy(col("probe_text").alias("text"))
        .agg(
            F.sum("accounts").alias("candidates"),
            max_by("id", struct(-col("distance"), "line_no")).alias(
                "suggested_customer_id"
            ),
            F.min("distance").alias("distance"),
        )
    )
    orders_with_suggestions = join_spread(orders, suggestions, "text", "order_id")
    return orders_with_suggestions.drop("text").fillna(0, ["candidates"])
