"""Predict which existing customers will purchase again in the next quarter."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bool_or,
    col,
    count,
    count_if,
    datediff,
    isnotnull,
    log,
    log1p,
    when,
)

from tillstar.models.logistic import fit_binary
from tillstar.plans.mart import last_complete_quarter, open_mart
from tillstar.reports.customers import customer_days


def repeat_purchase_prediction(spark: SparkSession, source: str) -> DataFrame:
    """Return repeat purchase probabilities and actual outcomes for the last complete quarter.

    The model is trained on the preceding quarter, with customer features as of its start and
    labels from the purchases made during it. The test quarter is held out to avoid leakage.
    """
    mart = open_mart(spark, source)
    purchase_days, latest_date = customer_days(mart)
    test_quarter = last_complete_quarter(latest_date)
    train_df = _build_quarter_examples(purchase_days, add_months(test_quarter, -3))
    feature_columns = train_df.drop("customer_key", "bought_again").columns
    model = fit_binary(train_df, feature_columns, "bought_again")
    predictions = _build_quarter_examples(purchase_days, test_quarter).select(
        "customer_key", model.probability().alias("probability"), "bought_again"
    )
    return mart.identify(predictions)


def _build_quarter_examples(
    purchase_days: DataFrame, quarter_start: Column
) -> DataFrame:
    """Build features as of ``quarter_start`` and a purchase label for each existing customer."""
    order_date = col("order_date")
    days_ago = col("days_ago")
    in_quarter = (order_date >= quarter_start) & (
        order_date < add_months(quarter_start, 3)
    )
    return (
        purchase_days.where(isnotnull("customer_key"))
        .withColumn(
            "days_ago",
            when(order_date < quarter_start, datediff(quarter_start, order_date)),
        )
        .groupBy("customer_key")
        .agg(
            log(F.min(days_ago)).alias("log_days_idle"),
            log1p(F.min(days_ago) / 365).alias("log_years_idle"),
            log(F.max(days_ago) + 30).alias("log_days_known"),
            log1p(count(days_ago)).alias("log_visits"),
            *(
                log1p(count_if(days_ago <= n)).alias(f"log_visits_{n}")
                for n in (91, 182, 365)
            ),
            bool_or(in_quarter).alias("bought_again"),
        )
        .where("log_visits > 0")
    )
