"""Maintain a fact table incrementally from batches of orders and order items."""

from __future__ import annotations

import logging
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tillstar.incremental.feeds import build_facts_from_logs, log_sales_batch
from tillstar.incremental.keyed import KeyedTable
from tillstar.operators.concurrency import run_concurrently
from tillstar.operators.joins import join_lookup
from tillstar.operators.staging import scratch_scope, stage
from tillstar.plans import cleaning
from tillstar.plans.silver import CleanedTables
from tillstar.sources.filesystem import Location
from tillstar.sources.layouts import (
    CUSTOMERS,
    FEEDS,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    STORES,
    Layout,
)
from tillstar.sources.published import Draft, TableGroup
from tillstar.sources.raw import is_csv, read_raw
from tillstar.sources.warehouse import get_line_no_watermarks, get_or_create_table_group

logger = logging.getLogger(__name__)

FACTS = KeyedTable("facts", "item_id")
FACT_COLUMNS = (
    *("item_id", "order_id", "customer_id", "product_id", "store_id"),
    *("order_date", "order_status", "quantity", "unit_price", "line_total"),
)


def merge_delivery(
    spark: SparkSession, source: str, target: str | None = None, *, masters: str = ""
) -> DataFrame:
    """Merge the orders and items in ``source`` into the fact table in ``target`` and return it.

    Each batch needs its own directory, because a directory is merged only once. Customers,
    products and stores come from the ``masters`` directory or warehouse, defaulting to ``source``.
    For CSV input, ``line_no`` restarts in each directory, so it is offset past all earlier rows.
    """
    tables = get_or_create_table_group(spark, target, FACTS.name)
    with scratch_scope():
        facts = IncrementalFacts(tables, CleanedTables.open(spark, masters or source))
        raw_dfs = (read_raw(spark, source, feed) for feed in FEEDS)
        csv_feeds = [feed for feed in FEEDS if is_csv(spark, source, feed)]
        facts.merge(Location(spark, source).qualified(), *raw_dfs, restarting=csv_feeds)
    return facts.read()


class IncrementalFacts:
    """Incrementally maintained sales facts that use natural keys instead of surrogate keys.

    After each batch the table matches a full rebuild: a late-arriving order header backfills its
    items, and a row with a lower ``line_no`` replaces one loaded earlier. Customer, product and
    store master data is snapshotted at construction time.
    """

    def __init__(self, tables: TableGroup, masters: CleanedTables):
        self._tables = tables
        lookups = {
            "customers": cleaning.customer_lookup(masters.table(CUSTOMERS)),
            "products": cleaning.product_lookup(masters.table(PRODUCTS)),
            "stores": masters.table(STORES).selectExpr(
                "store_id", "true AS store_is_known"
            ),
        }
        self._lookups = run_concurrently(
            tables.spark, lookups, lambda name: stage(lookups[name], name)
        )

    def applied_deliveries(self) -> list[str]:
        """Return the ids of all applied batches, in merge order."""
        return self._tables.current().notes.get("deliveries", [])

    def merge(
        self,
        batch_id: str,
        raw_orders: DataFrame,
        raw_order_items: DataFrame,
        *,
        restarting: Collection[Layout] = (),
    ) -> bool:
        """Atomically merge and publish a batch. Return False if it was already applied.

        The batch id is committed with its rows, so all batches can safely be replayed after an
        interruption. Feeds in ``restarting`` number their ``line_no`` from 1 and are offset by
        the current watermark.
        """
        if batch_id in self.applied_deliveries():
            logger.info("Delivery %s was already applied", batch_id)
            return False
        with scratch_scope(), self._tables.publish() as draft:
            raw_orders = _assign_ingest_order(draft, ORDERS, raw_orders, restarting)
            raw_order_items = _assign_ingest_order(
                draft, ORDER_ITEMS, raw_order_items, restarting
            )
            order_changes, item_changes = log_sales_batch(
                draft,
                cleaning.type_orders(raw_orders, self._lookups["customers"]),
                cleaning.type_order_items(raw_order_items, self._lookups["products"]),
            )
            facts = join_lookup(
                build_facts_from_logs(order_changes.after, item_changes.after),
                self._lookups["stores"],
                "store_id",
            ).withColumn("store_id", when(col("store_is_known"), col("store_id")))
            FACTS.upsert(
                draft, facts.select(*FACT_COLUMNS), replacing=item_changes.before
            )
            draft.notes.setdefault("deliveries", []).append(batch_id)
        logger.info("Delivery %s is merged", batch_id)
        return True

    def read(self) -> DataFrame:
        """Read the latest published version of the fact table."""
        return FACTS.read(self._tables.current())


def _assign_ingest_order(
    draft: Draft, feed: Layout, df: DataFrame, restarting: Collection[Layout]
) -> DataFrame:
    """Offset ``line_no`` if the feed restarts it per batch, and advance the draft's watermark."""
    watermarks = get_line_no_watermarks(draft)
    previous_watermark = watermarks.get(feed.table, 0)
    if feed in restarting:
        df = df.withColumn("line_no", col("line_no") + previous_watermark)
    watermarks[feed.table] = max(
        previous_watermark, df.agg(F.max("line_no")).first()[0] or 0
    )
    return df
