"""Streaming jobs on the order feed: cleaned orders, daily intake metrics and repeat customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    datediff,
    get,
    isnotnull,
    isnull,
    size,
    sort_array,
)

from tillstar.functions.parsing import parse_date
from tillstar.functions.periods import quarter_index, to_utc_date
from tillstar.incremental.feeds import append_batch_to_log
from tillstar.incremental.keyed import KeyedTable, range_partition_by_id, filter_by_ids
from tillstar.operators.staging import stage
from tillstar.plans import cleaning, survivors
from tillstar.plans.mart import sales
from tillstar.plans.silver import COLUMNS, CleanedTables
from tillstar.sources.layouts import CUSTOMERS, ORDERS
from tillstar.sources.published import Draft
from tillstar.sources.warehouse import get_or_create_table_group
from tillstar.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    update_running_totals,
    read_export_stream,
    run,
)

CLEAN_ORDERS = KeyedTable("orders", "order_id")
REJECTED_ORDERS = KeyedTable("orders_rejects", "line_no")
REPEAT_CUSTOMERS = KeyedTable("repeat_customers", "customer_id")
ORDER_DAYS = "order_days"
DAILY_INTAKE = "daily_intake"


def clean_orders(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally update the cleaned and rejected orders, and return the cleaned orders.

    The result matches a batch run over all rows so far. A row with a lower ``line_no`` supersedes
    the stored row however late it arrives, even if that removes the order from the table.
    """
    customer_ids = _stage_customer_ids(spark, source)

    def apply_batch(draft: Draft, batch: DataFrame) -> None:
        before, after = append_batch_to_log(
            draft, ORDERS, cleaning.type_orders(batch, customer_ids)
        )
        validated_df = stage(
            survivors.validate_and_deduplicate(after, ORDERS), "judged-orders"
        )
        accepted_df = validated_df.where("accepted").select(
            *COLUMNS["orders"], "line_no"
        )
        rejected_df = validated_df.where("NOT accepted").select(
            *survivors.REJECT_COLUMNS
        )
        CLEAN_ORDERS.upsert(
            draft, accepted_df, replacing=before.where(isnotnull("order_id"))
        )
        REJECTED_ORDERS.upsert(draft, rejected_df, replacing=before)

    tables = get_or_create_table_group(spark, target, "clean-orders")
    return CLEAN_ORDERS.read(
        run(read_export_stream(spark, source, ORDERS, pace), tables, apply_batch, pace)
    )


def daily_intake_monitor(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    *,
    late_after_days: int = 7,
) -> DataFrame:
    """Count order rows that are resent, late, or missing a key or date, per UTC arrival day.

    Every row with a key is initially counted as a resend, then the first row per key subtracts
    one from its day. If an earlier row arrives out of order, that adjustment moves to its day.
    """
    arrival_day = to_utc_date("received_at").alias("arrival_day")
    has_key = cleaning.has_key(ORDERS)
    order_date = parse_date(col("order_date"))
    is_late = datediff("arrival_day", "order_date") > late_after_days

    def apply_batch(draft: Draft, batch: DataFrame) -> None:
        df = batch.select("order_nr", arrival_day, order_date.alias("order_date"))
        daily_counts = df.groupBy("arrival_day").agg(
            count("*").alias("row_count"),
            count_if(~has_key).alias("keyless_rows"),
            count_if(has_key).alias("resent_rows"),
            count_if(isnull("order_date")).alias("undated_rows"),
            count_if(is_late).alias("late_rows"),
        )
        keys = cleaning.type_orders(batch).select(
            "line_no", "order_id", "spelling", arrival_day
        )
        log_changes = append_batch_to_log(draft, ORDERS, keys)
        deduped = log_changes.map(
            lambda log_df: survivors.deduplicate_resends(log_df, ORDERS)
        )
        adjustments = (
            deduped.signed()
            .groupBy("arrival_day")
            .agg((-F.sum("sign")).alias("resent_rows"))
        )
        deltas = daily_counts.unionByName(adjustments, allowMissingColumns=True)
        update_running_totals(draft, DAILY_INTAKE, "arrival_day", deltas)

    tables = get_or_create_table_group(spark, target, "daily-intake")
    return run(
        read_export_stream(spark, source, ORDERS, pace), tables, apply_batch, pace
    ).read(DAILY_INTAKE)


def repeat_customers(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Update and return customers with sales in two or more quarters, and the date they qualified.

    An order can be superseded later, so order counts are stored per customer and day, and the
    customers affected by each batch are recomputed from those counts.
    """
    customer_ids = _stage_customer_ids(spark, source)

    def select_sales(log_df: DataFrame) -> DataFrame:
        orders = survivors.accepted(log_df, ORDERS).withColumnRenamed(
            "status", "order_status"
        )
        return sales(orders, "customer_id", "order_date").select(
            "customer_id", "order_date"
        )

    def apply_batch(draft: Draft, batch: DataFrame) -> None:
        changes = append_batch_to_log(
            draft, ORDERS, cleaning.type_orders(batch, customer_ids)
        ).map(select_sales)
        deltas = changes.signed().withColumnRenamed("sign", "orders")
        net_deltas = draft.append(
            ORDER_DAYS, _net_order_days(deltas), _compact_order_days
        )
        daily_counts = _net_order_days(
            filter_by_ids(draft.read(ORDER_DAYS), net_deltas, "customer_id")
        )
        delete_candidates = (
            net_deltas.where("orders < 0").select("customer_id").distinct()
        )
        REPEAT_CUSTOMERS.upsert(
            draft, _find_repeat_customers(daily_counts), replacing=delete_candidates
        )

    tables = get_or_create_table_group(spark, target, "repeat-customers")
    snapshot = run(
        read_export_stream(spark, source, ORDERS, pace), tables, apply_batch, pace
    )
    return REPEAT_CUSTOMERS.read(snapshot)


def _stage_customer_ids(spark: SparkSession, source: str) -> DataFrame:
    customers = CleanedTables.open(spark, source).table(CUSTOMERS)
    return stage(cleaning.customer_lookup(customers), "customer-ids")


def _net_order_days(signed: DataFrame) -> DataFrame:
    daily_counts = signed.groupBy("customer_id", "order_date").agg(
        F.sum("orders").alias("orders")
    )
    return daily_counts.where("orders != 0")


def _compact_order_days(signed: DataFrame) -> DataFrame:
    return range_partition_by_id(_net_order_days(signed), "customer_id")


def _find_repeat_customers(daily_counts: DataFrame) -> DataFrame:
    return (
        daily_counts.groupBy("customer_id", quarter_index("order_date"))
        .agg(F.min("order_date").alias("first_day"))
        .groupBy("customer_id")
        .agg(sort_array(collect_list("first_day")).alias("first_days"))
        .select(
            "customer_id",
            size("first_days").alias("active_quarters"),
            get("first_days", 0).alias("first_order_date"),
            get("first_days", 1).alias("repeat_since"),
        )
        .where("active_quarters > 1")
    )
