"""Streaming jobs that combine order headers and order lines, regardless of arrival order."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    isnotnull,
    lit,
    timestamp_micros,
    unix_micros,
)

from tillstar.functions.money import total
from tillstar.functions.parsing import parse_id
from tillstar.functions.periods import month_start
from tillstar.incremental.feeds import ChangeSet, build_facts_from_logs, log_sales_batch
from tillstar.incremental.keyed import KeyedTable
from tillstar.operators.staging import stage
from tillstar.plans import cleaning
from tillstar.plans.mart import sales
from tillstar.sources.layouts import ORDER_ITEMS, ORDERS, Layout
from tillstar.sources.published import Draft, Snapshot
from tillstar.sources.warehouse import get_or_create_table_group
from tillstar.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    update_running_totals,
    read_export_stream,
    run,
)

MONTHLY_REVENUE = "monthly_revenue"
HEADER_ALERTS = KeyedTable("header_alerts", "order_id")


def monthly_revenue(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally update and return the sales line count and revenue per order month.

    A line is included once its order has arrived. Each batch retracts the old values of the
    affected facts and adds the new ones, so the totals never need a full recomputation.
    """

    def read_feed(layout: Layout) -> DataFrame:
        return read_export_stream(spark, source, layout, pace).withColumn(
            "feed", lit(layout.table)
        )

    feeds = read_feed(ORDERS).unionByName(
        read_feed(ORDER_ITEMS), allowMissingColumns=True
    )
    snapshot = run(
        feeds,
        get_or_create_table_group(spark, target, "monthly-revenue"),
        _update_monthly_revenue,
        pace,
    )
    return (
        snapshot.read(MONTHLY_REVENUE)
        .where("line_count > 0")
        .selectExpr(
            "month_start",
            "line_count",
            "if(priced_lines > 0, revenue, NULL) AS revenue",
        )
    )


def _update_monthly_revenue(draft: Draft, batch: DataFrame) -> None:
    def select_feed(layout: Layout) -> DataFrame:
        return batch.where(col("feed") == layout.table).select(*layout.raw_schema.names)

    orders, lines = log_sales_batch(
        draft,
        cleaning.type_orders(select_feed(ORDERS)),
        cleaning.type_order_items(select_feed(ORDER_ITEMS)),
    )
    facts = ChangeSet(
        build_facts_from_logs(orders.before, lines.before),
        build_facts_from_logs(orders.after, lines.after),
    )
    deltas = (
        sales(facts.signed(), "order_date")
        .groupBy(month_start("order_date").alias("month_start"))
        .agg(
            F.sum("sign").alias("line_count"),
            F.sum(expr("if(line_total IS NULL, 0, sign)")).alias("priced_lines"),
            total(expr("sign * line_total")).alias("revenue"),
        )
    )
    update_running_totals(draft, MONTHLY_REVENUE, "month_start", deltas)


def overdue_order_headers(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    *,
    grace_hours: int = 24,
) -> DataFrame:
    """Track and return orders whose header arrived over ``grace_hours`` after their first line.

    Spark's state store holds two timestamps per order. Orders still without a header when the
    stream stops are returned as overdue. While it runs, use :func:`get_due_alerts` to exclude
    orders that are still within the grace period.
    """

    def read_arrivals(layout: Layout, timestamp_col: str) -> DataFrame:
        return read_export_stream(spark, source, layout, pace).select(
            parse_id(col("order_nr")).alias("order_id"),
            col("received_at").alias(timestamp_col),
        )

    def apply_batch(draft: Draft, updated_orders: DataFrame) -> None:
        updates = stage(updated_orders, "order-arrivals")
        alerts = updates.where(
            "due_at IS NOT NULL AND (header_at IS NULL OR header_at > due_at)"
        )
        HEADER_ALERTS.upsert(
            draft, alerts, replacing=HEADER_ALERTS.keys_among(draft, updates)
        )

    first_arrivals = (
        read_arrivals(ORDER_ITEMS, "first_line_at")
        .unionByName(read_arrivals(ORDERS, "header_at"), allowMissingColumns=True)
        .where(isnotnull("order_id"))
        .groupBy("order_id")
        .agg(
            F.min("first_line_at").alias("first_line_at"),
            F.min("header_at").alias("header_at"),
        )
    )
    # Use microseconds because the length of a day interval varies across DST transitions.
    grace_micros = timedelta(hours=grace_hours) // timedelta(microseconds=1)
    due_at = timestamp_micros(unix_micros("first_line_at") + grace_micros)
    tables = get_or_create_table_group(spark, target, "header-alerts")
    deadlines = first_arrivals.withColumn("due_at", due_at)
    return HEADER_ALERTS.read(run(deadlines, tables, apply_batch, pace, "update")).drop(
        "due_at"
    )


def get_due_alerts(snapshot: Snapshot, now: datetime) -> DataFrame:
    """Return a running stream's stored alerts whose grace period expired before ``now``."""
    return HEADER_ALERTS.read(snapshot).where(col("due_at") < now)
