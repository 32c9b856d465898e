"""Predict the cancellation probability of recent orders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    lit,
    log1p,
    when,
)

from tillstar.models.logistic import fit_binary, logit
from tillstar.operators.concurrency import run_concurrently
from tillstar.operators.joins import join_spread
from tillstar.operators.staging import stage, stage_with_metrics
from tillstar.plans.mart import CleanedMart, last_complete_quarter
from tillstar.plans.silver import CleanedTables
from tillstar.plans.star_schema import CANCELLED
from tillstar.sources.layouts import ORDERS

# Prior weights, in orders, for smoothing store and customer rates toward the overall rate.
_PRIOR_ORDERS = {"store_id": 50, "customer_id": 8}
_FEATURES = ("log_lines", "log_value", *(f"risk_of_{key}" for key in _PRIOR_ORDERS))


def order_cancellation_risk(spark: SparkSession, source: str) -> DataFrame:
    """Score every order dated in or after the last complete quarter, with or without a status.

    The model is trained on earlier orders that have a status. Its features are order size, order
    value, and the cancellation rates of other orders from the same store and the same customer.
    ``was_cancelled`` is the actual outcome, null where the status is missing.
    """
    cleaned = CleanedTables.open(spark, source)
    orders, [latest_date] = stage_with_metrics(
        cleaned.table(ORDERS)
        .where(isnotnull("order_date"))
        .join(CleanedMart(cleaned).order_sums(), "order_id", "left")
        .select(
            "order_id",
            "order_date",
            *_PRIOR_ORDERS,
            (col("status") == CANCELLED).alias("was_cancelled"),
            "line_count",
            "revenue",
        ),
        "orders",
        F.max(when(col("line_count") > 0, col("order_date"))),
    )
    is_recent = col("order_date") >= last_complete_quarter(latest_date)
    train_df = orders.where(~is_recent & isnotnull("was_cancelled"))
    cancelled_count, order_count = train_df.agg(
        count_if("was_cancelled"), count("*")
    ).first()
    overall_rate = (cancelled_count + 1) / (order_count + 2)

    def count_cancellations(key: str) -> DataFrame:
        aggregates = count_if("was_cancelled").alias("cancelled"), count("*").alias(
            "seen"
        )
        return stage(train_df.groupBy(key).agg(*aggregates), "cancellations")

    counts_by_key = run_concurrently(spark, _PRIOR_ORDERS, count_cancellations)

    def with_features(df: DataFrame, label: Column | None) -> DataFrame:
        """Add the features. Given a ``label``, use leave-one-out rates to avoid target leakage."""
        for key, prior_weight in _PRIOR_ORDERS.items():
            group_cancelled = col("cancelled")
            group_total = col("seen")
            if label is not None:
                group_cancelled = group_cancelled - label.cast("int")
                group_total = group_total - 1
            smoothed_rate = (group_cancelled + prior_weight * overall_rate) / (
                group_total + prior_weight
            )
            risk = logit(coalesce(smoothed_rate, lit(overall_rate))).alias(
                f"risk_of_{key}"
            )
            with_counts = join_spread(
                df, counts_by_key[key], key, "order_id", probe=orders
            )
            df = with_counts.select(*df.columns, risk)
        return df.withColumns(
            {
                "log_lines": log1p(coalesce("line_count", lit(0))),
                "log_value": log1p(greatest("revenue", lit(0))),
            }
        )

    model = fit_binary(
        with_features(train_df, col("was_cancelled")), _FEATURES, "was_cancelled"
    )
    return with_features(orders.where(is_recent), None).select(
        "order_id", model.probability().alias("probability"), "was_cancelled"
    )
