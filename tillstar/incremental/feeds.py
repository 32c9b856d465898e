"""Incrementally merge batches of orders and order items, which may arrive out of order.

Each feed has a log of the first typed row per key from every batch. The lowest ``line_no`` takes
precedence regardless of arrival order, so a merge looks up the logged rows for the affected ids.
It returns their before and after images; callers clean both with the full-refresh rules and apply
the delta to their own tables. Merges are idempotent.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnull, lit

from tillstar.incremental.keyed import range_partition_by_id, filter_by_ids
from tillstar.operators.concurrency import run_concurrently
from tillstar.operators.joins import join_lookup
from tillstar.operators.staging import stage
from tillstar.plans.star_schema import fact_lines
from tillstar.plans.survivors import accepted, deduplicate_resends
from tillstar.sources.layouts import EXPORTS, ORDER_ITEMS, ORDERS, Layout
from tillstar.sources.published import Draft


class ChangeSet(NamedTuple):
    """Before and after images of the rows that a batch can affect."""

    before: DataFrame
    after: DataFrame

    @classmethod
    def adding(cls, new_df: DataFrame, to: DataFrame | None = None) -> ChangeSet:
        """Build a change set that appends ``new_df`` to the existing rows in ``to``, if any."""
        return (
            cls(new_df.limit(0), new_df)
            if to is None
            else cls(to, to.unionByName(new_df))
        )

    def map(self, transform: Callable[[DataFrame], DataFrame]) -> ChangeSet:
        """Apply the same transformation to both images."""
        return ChangeSet(transform(self.before), transform(self.after))

    def signed(self) -> DataFrame:
        """Union both images with ``sign`` -1 (before) or 1 (after), so signed sums give deltas."""
        retractions = self.before.withColumn("sign", lit(-1))
        return retractions.unionByName(self.after.withColumn("sign", lit(1)))


def append_batch_to_log(draft: Draft, layout: Layout, typed_df: DataFrame) -> ChangeSet:
    """Log a batch of one feed and return the logged rows for its keys, in all raw key variants."""
    new_df = _log(draft, layout, typed_df)
    if _log_table_name(layout) not in draft.previous:
        return ChangeSet.adding(new_df)
    existing_df = filter_by_keys(
        draft.previous.read(_log_table_name(layout)), new_df, layout
    )
    return ChangeSet.adding(new_df, to=stage(existing_df, "known-rows"))


def filter_by_keys(
    existing_df: DataFrame, new_df: DataFrame, layout: Layout
) -> DataFrame:
    """Return existing rows that match a new row by id, or by raw key if the id is unparseable."""
    id_is_null = isnull(layout.id_column)
    raw_key_matches = existing_df.where(id_is_null).join(
        new_df.where(id_is_null), "spelling", "left_semi"
    )
    return filter_by_ids(existing_df, new_df, layout.id_column).unionByName(
        raw_key_matches
    )


def log_sales_batch(
    draft: Draft, orders: DataFrame, order_items: DataFrame
) -> tuple[ChangeSet, ChangeSet]:
    """Log a batch of both feeds and return the order and item change sets for the affected facts.

    A fact is affected if its order item or its parent order is in the batch.
    """
    feeds = {ORDERS.table: orders, ORDER_ITEMS.table: order_items}
    logged_dfs = run_concurrently(
        draft.spark, feeds, lambda table: _log(draft, EXPORTS[table], feeds[table])
    )
    new_orders, new_items = logged_dfs.values()
    if _log_table_name(ORDERS) not in draft.previous:
        return ChangeSet.adding(new_orders), ChangeSet.adding(new_items)

    existing_orders = draft.previous.read(_log_table_name(ORDERS))
    existing_items = draft.previous.read(_log_table_name(ORDER_ITEMS))
    backfill_ids = filter_by_ids(existing_items, new_orders, "order_id").select(
        "item_id"
    )
    affected_items = filter_by_ids(
        existing_items, backfill_ids.union(new_items.select("item_id")), "item_id"
    )
    item_changes = ChangeSet.adding(new_items, to=stage(affected_items, "known-lines"))
    return (
        ChangeSet.adding(
            new_orders,
            to=filter_by_ids(existing_orders, item_changes.after, "order_id"),
        ),
        item_changes,
    )


def build_facts_from_logs(
    logged_orders: DataFrame, logged_items: DataFrame
) -> DataFrame:
    """Left join cleaned items to their order headers. Orphan items get null order columns."""
    headers = accepted(logged_orders, ORDERS).drop("line_no", "spelling", "received_at")
    items = fact_lines(accepted(logged_items, ORDER_ITEMS))
    return join_lookup(
        items, headers.withColumnRenamed("status", "order_status"), "order_id"
    )


def _log_table_name(layout: Layout) -> str:
    return f"{layout.table}_log"


def _log(draft: Draft, layout: Layout, typed_df: DataFrame) -> DataFrame:
    def compact(df: DataFrame) -> DataFrame:
        return range_partition_by_id(
            deduplicate_resends(df, layout), layout.id_column, "spelling"
        )

    # Each batch's files are sorted by id. Compacted history files also have no ids in common.
    return draft.append(
        _log_table_name(layout), deduplicate_resends(typed_df, layout), compact
    )
