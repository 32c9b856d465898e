"""Incrementally load a batch into a published warehouse, preserving existing surrogate keys.

New rows are staged after all earlier ones, so existing orders and order items are never replaced.
Each layer tracks a ``line_no`` watermark against its upstream layer and processes only the rows
above it. A rerun after an interruption therefore resumes at the layer that is behind.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, struct

from tillstar.functions.periods import date_literal
from tillstar.incremental import upsert
from tillstar.incremental.feeds import filter_by_keys
from tillstar.incremental.keyed import filter_by_ids
from tillstar.operators.concurrency import run_concurrently
from tillstar.operators.constraints import enforce_constraints
from tillstar.operators.frames import union_all
from tillstar.operators.ranking import number_in_order, number_in_partition_order
from tillstar.operators.staging import scratch_scope, stage, stage_with_metrics
from tillstar.plans import bronze, cleaning, gold, silver, star_schema, survivors
from tillstar.plans.refresh import register_warehouse
from tillstar.plans.rejects import Violations, rejects_table, report_rejects
from tillstar.plans.star_schema import FACTS, LAST_SALES_KEY, MONTH
from tillstar.sources.layouts import (
    CUSTOMER_UPDATES,
    CUSTOMERS,
    EXPORTS,
    FEEDS,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    Layout,
)
from tillstar.sources.published import Draft, Snapshot
from tillstar.sources.raw import export_exists, read_raw, read_staged
from tillstar.sources.warehouse import Warehouse, follows, get_line_no_watermarks

logger = logging.getLogger(__name__)

INCREMENTAL_LAYOUTS = {layout.table: layout for layout in (CUSTOMER_UPDATES, *FEEDS)}

_LINE_COLUMNS = (
    *("sales_key", "order_id", "item_id", "product_key"),
    *("quantity", "unit_price", "line_total"),
)


class RefreshRequiredError(RuntimeError):
    """Raised when a layer was not built from its upstream layer and needs a full refresh."""


def read_batch(spark: SparkSession, batch_dir: str) -> dict[str, DataFrame]:
    """Read whichever raw orders, order items and customer updates exist in a directory."""
    tables = [
        name
        for name, layout in INCREMENTAL_LAYOUTS.items()
        if export_exists(spark, batch_dir, layout)
    ]
    if not tables:
        raise FileNotFoundError(
            f"{batch_dir} holds no orders, order lines or customer updates"
        )
    return run_concurrently(
        spark,
        tables,
        lambda table: read_raw(spark, batch_dir, INCREMENTAL_LAYOUTS[table]),
    )


def apply_batch(
    warehouse: Warehouse, batch_id: str, raw_dfs: Mapping[str, DataFrame]
) -> None:
    """Merge raw rows into all three layers, skipping the batch if it was already applied.

    Customers are merged first, so names on incoming orders resolve against the updated customers.
    Existing orders keep their customer and existing rows keep their keys. Resent duplicates are
    discarded, and a late-arriving order header backfills its previously loaded items.
    """
    merge_pending_rows(warehouse)
    if batch_id in warehouse.stg.current().notes.get("deliveries", []):
        logger.info("Delivery %s was already applied", batch_id)
        # An earlier run may have stopped between publishing a layer and registering its tables.
        register_warehouse(warehouse)
        return

    def append_to_staging(table: str) -> None:
        df = raw_dfs[table]
        (min_line_no,) = df.agg(F.min("line_no")).first()
        line_no = (
            col("line_no")
            - (min_line_no or 0)
            + _last_line_no(draft, INCREMENTAL_LAYOUTS[table])
            + 1
        )
        df = df.withColumn("line_no", line_no)
        bronze.stage_rows(draft, INCREMENTAL_LAYOUTS[table], df, append=True)

    with warehouse.stg.publish() as draft:
        run_concurrently(warehouse.spark, raw_dfs, append_to_staging)
        draft.notes.setdefault("deliveries", []).append(batch_id)
    bronze.register_staging(warehouse)
    merge_pending_rows(warehouse)


def merge_pending_rows(warehouse: Warehouse) -> None:
    """Merge unprocessed staged orders, order items and updates into ``slv`` and ``gold``.

    This includes uploads staged by a stream. Master data uploads wait for the next full refresh.
    """
    stg_snapshot, slv_snapshot, gold_snapshot = (
        layer.current() for layer in warehouse.layers
    )
    if not (
        follows(slv_snapshot, stg_snapshot) and follows(gold_snapshot, slv_snapshot)
    ):
        raise RefreshRequiredError(
            f"The layers of {warehouse.root} are not of one refresh; refresh it"
        )
    if _is_behind(slv_snapshot, stg_snapshot):
        with scratch_scope(), warehouse.slv.publish() as draft:
            report_rejects(
                warehouse.slv.name, _merge_cleaned(draft, stg_snapshot), strict=False
            )
            _advance_watermarks(draft, stg_snapshot)
        silver.register_cleaned(warehouse)
        slv_snapshot = warehouse.slv.current()
    if _is_behind(gold_snapshot, slv_snapshot):
        with gold.publishing(warehouse) as draft:
            report_rejects(
                warehouse.gold.name,
                _merge_star_schema(draft, slv_snapshot),
                strict=False,
            )
            _advance_watermarks(draft, slv_snapshot)


def _last_line_no(snapshot: Snapshot, layout: Layout) -> int:
    """Return the watermark. Updates replace customer master rows, so they share one sequence."""
    tables = (
        (layout.table, CUSTOMERS.table)
        if layout == CUSTOMER_UPDATES
        else (layout.table,)
    )
    return max(get_line_no_watermarks(snapshot).get(table, 0) for table in tables)


def _is_behind(snapshot: Snapshot, upstream: Snapshot, *layouts: Layout) -> bool:
    watermarks = get_line_no_watermarks(snapshot)
    upstream_watermarks = get_line_no_watermarks(upstream)
    tables = [layout.table for layout in layouts] or INCREMENTAL_LAYOUTS
    return any(
        watermarks.get(table, 0) < upstream_watermarks.get(table, 0) for table in tables
    )


def _advance_watermarks(draft: Draft, upstream: Snapshot) -> None:
    watermarks = get_line_no_watermarks(upstream)
    get_line_no_watermarks(draft).update(
        {table: watermarks.get(table, 0) for table in INCREMENTAL_LAYOUTS}
    )


def _merge_cleaned(draft: Draft, stg_snapshot: Snapshot) -> dict[str, Violations]:
    def read_pending(layout: Layout) -> DataFrame:
        return read_staged(stg_snapshot, layout, _last_line_no(draft, layout))

    if _is_behind(draft, stg_snapshot, CUSTOMER_UPDATES):
        updates = cleaning.type_customers(
            read_pending(CUSTOMER_UPDATES), CUSTOMER_UPDATES
        )
        _merge_customers(draft, updates)
    masters = {
        layout.table: draft.read(layout.table) for layout in (CUSTOMERS, PRODUCTS)
    }
    incoming_tables = silver.CleanedTables(draft.spark, read_pending, masters)
    affected_dfs = {CUSTOMERS.table: masters[CUSTOMERS.table]}

    def merge_feed(table: str) -> Violations:
        layout = EXPORTS[table]
        typed_df = stage(incoming_tables.typed(layout), "delivered")
        validated_df = survivors.validate_and_deduplicate(
            _union_with_existing_keys(draft, layout, typed_df), layout
        )
        validated_df = validated_df.where(col("line_no") > _last_line_no(draft, layout))
        violations = silver.write_validated(draft, layout, validated_df, append=True)
        affected_dfs[table] = filter_by_ids(
            draft.read(table), typed_df, layout.id_column
        )
        return violations

    violations = run_concurrently(
        draft.spark, [layout.table for layout in FEEDS], merge_feed
    )
    enforce_constraints(
        affected_dfs.get, {table: silver.CONSTRAINTS[table] for table in affected_dfs}
    )
    return violations


def _merge_customers(draft: Draft, updates: DataFrame) -> None:
    """Upsert the latest update for each customer. Master rows have a null ``updated_at``."""
    existing_df = draft.read(CUSTOMERS.table).withColumnRenamed(
        "updated_at", "received_at"
    )
    valid_df = stage(updates.where(isnull("fault")).drop("fault"), "customer-updates")
    matched_df = filter_by_ids(existing_df, valid_df, "customer_id")
    candidates = matched_df.unionByName(valid_df, allowMissingColumns=True)
    unchanged_df = existing_df.join(valid_df, "customer_id", "left_anti")
    merged_df = upsert.get_latest_per_customer(candidates).unionByName(
        unchanged_df, allowMissingColumns=True
    )
    draft.replace(
        CUSTOMERS.table, merged_df.withColumnRenamed("received_at", "updated_at")
    )
    draft.append(upsert.REJECTED_UPDATES_TABLE, upsert.get_rejected_updates(updates))


def _union_with_existing_keys(
    draft: Draft, layout: Layout, typed_df: DataFrame
) -> DataFrame:
    """Union the typed rows with matching existing keys, for deduplication across batches."""
    key_columns = ("line_no", layout.id_column, "spelling")
    error = struct("reason", "column_name", "raw_value").alias("fault")
    rejected_df = draft.read(rejects_table(layout.table)).select(*key_columns, error)
    existing_df = rejected_df.unionByName(
        draft.read(layout.table).select(*key_columns), allowMissingColumns=True
    )
    return typed_df.unionByName(
        filter_by_keys(existing_df, typed_df, layout), allowMissingColumns=True
    )


def _merge_star_schema(draft: Draft, slv_snapshot: Snapshot) -> dict[str, Violations]:
    def read_pending(table: str, layout: Layout) -> DataFrame:
        return slv_snapshot.read(table).where(
            col("line_no") > _last_line_no(draft, layout)
        )

    if _is_behind(draft, slv_snapshot, CUSTOMER_UPDATES):
        updated_customers = read_pending(CUSTOMERS.table, CUSTOMER_UPDATES)
        column_mapping = {"name": "full_name", "updated_at": "received_at"}
        upsert.upsert_customers(
            draft, updated_customers.withColumnsRenamed(column_mapping)
        )
    all_orders = slv_snapshot.read(ORDERS.table)
    orders, order_items = (
        read_pending(layout.table, layout) for layout in (ORDERS, ORDER_ITEMS)
    )
    _extend_calendar(draft, orders, all_orders)

    source_columns = (column for column in _LINE_COLUMNS if not column.endswith("_key"))
    items = star_schema.fact_lines(order_items).select(*source_columns, "product_id")
    items, item_count = number_in_partition_order(items, "sales_key")
    items = items.withColumn(
        "sales_key", col("sales_key") + draft.notes[LAST_SALES_KEY]
    )
    draft.notes[LAST_SALES_KEY] += item_count
    keyed_items = star_schema.with_product_keys(items, draft.read).select(
        *_LINE_COLUMNS
    )

    # Orphan items have no order date yet, so only the null partition is ever rewritten.
    undated_facts = draft.read(FACTS).where(isnull(MONTH))
    backfill_items = undated_facts.join(orders, "order_id", "left_semi").select(
        *_LINE_COLUMNS
    )
    backfill_items, (backfill_count,) = stage_with_metrics(
        backfill_items, "waiting-lines", count("*")
    )
    affected_ids = union_all(
        df.select("order_id", "item_id") for df in (items, backfill_items)
    )
    parent_orders = stage(filter_by_ids(all_orders, affected_ids, "order_id"), "orders")
    facts = star_schema.with_order_keys(
        keyed_items.unionByName(backfill_items), parent_orders, draft.read, affected_ids
    )
    if backfill_count:
        draft.keep_partitions(FACTS, f"{MONTH} IS NOT NULL")
        unmatched_facts = undated_facts.join(orders, "order_id", "left_anti")
        facts = facts.unionByName(unmatched_facts, allowMissingColumns=True)
    gold.write_facts(draft, facts, append=True)

    affected_dfs = {
        dimension: draft.read(dimension) for dimension in star_schema.DIMENSIONS
    }
    affected_dfs[FACTS] = filter_by_ids(draft.read(FACTS), affected_ids, "item_id")
    enforce_constraints(affected_dfs.get, star_schema.CONSTRAINTS)
    return {FACTS: gold.write_rejects(draft, order_items, append=True)}


def _extend_calendar(
    draft: Draft, new_orders: DataFrame, all_orders: DataFrame
) -> None:
    """Extend the date dimension to cover all orders, giving new dates the next surrogate keys."""
    existing_df = draft.read("dim_date")
    day_count, max_key = existing_df.agg(count("*"), F.max("date_key")).first()
    # A single row may be the placeholder for a warehouse with no dated orders.
    existing_dates = (
        existing_df.select("full_date")
        if day_count > 1
        else all_orders.select("order_date")
    )
    dates = new_orders.select("order_date").union(existing_dates)
    start, end = dates.agg(F.min("order_date"), F.max("order_date")).first()
    if start is None:
        return
    missing_df = star_schema.build_date_dimension(draft.spark, start, end).join(
        existing_df, "full_date", "left_anti"
    )
    numbered_df = number_in_order(missing_df, ["full_date"], "date_key").rows
    in_range_df = existing_df.where(
        col("full_date").between(date_literal(start), date_literal(end))
    )
    inserts = numbered_df.withColumn("date_key", col("date_key") + max_key)
    draft.replace("dim_date", in_range_df.unionByName(inserts))
