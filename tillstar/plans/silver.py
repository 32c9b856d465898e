"""Silver layer (``slv``): five cleaned, typed tables, each with a table of rejected rows."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from functools import cache, partial
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit, when

from tillstar.operators.concurrency import run_concurrently
from tillstar.operators.constraints import Constraints, enforce_constraints
from tillstar.operators.dedupe import pre_dedupe_hot_keys
from tillstar.operators.frames import group_by_all_labels, union_all
from tillstar.operators.staging import stage, write_with_metrics
from tillstar.plans import cleaning, survivors
from tillstar.plans.rejects import Violations, rejects_table, report_rejects
from tillstar.plans.survivors import REJECT_COLUMNS
from tillstar.sources.layouts import (
    CUSTOMER_UPDATES,
    CUSTOMERS,
    EXPORTS,
    FEEDS,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    STORES,
    Layout,
)
from tillstar.sources.published import Draft, Snapshot
from tillstar.sources.raw import read_raw
from tillstar.sources.warehouse import Warehouse, record_rebuild

logger = logging.getLogger(__name__)

UNMATCHED_ORDERS = "unmatched_orders"

# Columns exposed to SQL users. The stored tables also include lineage columns.
COLUMNS = {
    "stores": ("store_id", "title", "city", "region"),
    "products": ("product_id", "title", "category", "cost"),
    "customers": ("customer_id", "name", "city", "registration_date", "customer_type"),
    "orders": ("order_id", "customer_id", "store_id", "order_date", "status"),
    "order_items": ("item_id", "order_id", "product_id", "quantity", "price"),
}
CONSTRAINTS = {
    "stores": Constraints(keys=("store_id",)),
    "products": Constraints(keys=("product_id",), required=("title",)),
    "customers": Constraints(keys=("customer_id",), required=("name",)),
    "orders": Constraints(keys=("order_id",)),
    "order_items": Constraints(keys=("item_id",), required=("order_id",)),
}
_CATALOG_COLUMNS = {
    **COLUMNS,
    **{
        rejects_table(table): REJECT_COLUMNS
        for table in (*COLUMNS, CUSTOMER_UPDATES.table)
    },
    UNMATCHED_ORDERS: ("order_id", "order_nr", "customer_name"),
}


@dataclass(frozen=True)
class CleanedTables:
    """Cleaned tables, read from ``stored`` when available and otherwise derived from ``raw``."""

    spark: SparkSession
    raw: Callable[[Layout], DataFrame]
    stored: Mapping[str, DataFrame] = field(default_factory=dict)

    @classmethod
    def of(cls, spark: SparkSession, exports: Mapping[str, DataFrame]) -> CleanedTables:
        """Build cleaned tables from raw DataFrames keyed by table name."""
        return cls(spark, lambda layout: exports[layout.table])

    @classmethod
    def from_raw(cls, spark: SparkSession, source: str) -> CleanedTables:
        """Build cleaned tables from the raw data in ``source``, ignoring any published ones."""
        return cls(spark, cache(partial(read_raw, spark, source)))

    @classmethod
    def open(cls, spark: SparkSession, source: str) -> CleanedTables:
        """Use the published tables if ``source`` is a warehouse, else clean its raw data."""
        published = Warehouse(spark, source).slv.current()
        stored = {
            table: published.read(table) for table in EXPORTS if table in published
        }
        return cls(spark, cache(partial(read_raw, spark, source)), stored)

    def typed(self, layout: Layout, *, look_up: bool = True) -> DataFrame:
        """Return an export's typed rows. Feeds may already be partially deduplicated.

        ``look_up`` resolves the customer id for orders and the product id for order lines.
        """
        raw_df = self.raw(layout)
        if layout in FEEDS:
            raw_df = pre_dedupe_hot_keys(raw_df, layout.key, "line_no")
        if layout == ORDERS:
            lookup = (
                cleaning.customer_lookup(self.table(CUSTOMERS)) if look_up else None
            )
            return cleaning.type_orders(raw_df, lookup)
        if layout == ORDER_ITEMS:
            lookup = cleaning.product_lookup(self.table(PRODUCTS)) if look_up else None
            return cleaning.type_order_items(raw_df, lookup)
        if layout == PRODUCTS:
            return cleaning.type_products(raw_df)
        if layout == STORES:
            return cleaning.type_stores(raw_df)
        return cleaning.type_customers(raw_df, layout)

    def table(self, layout: Layout, *, look_up: bool = True) -> DataFrame:
        """Return a cleaned table, including its lineage columns."""
        if layout.table in self.stored:
            return self.stored[layout.table]
        return survivors.accepted(self.typed(layout, look_up=look_up), layout)

    def reusable(self, layout: Layout, *columns: str) -> DataFrame:
        """Select columns of a cleaned table, materializing them unless it is already stored."""
        df = self.table(layout).select(*columns)
        return df if layout.table in self.stored else stage(df, layout.table)

    def materialized(self, *layouts: Layout) -> CleanedTables:
        """Return a copy with the given tables materialized for reuse."""
        pending = (
            layout.table for layout in layouts if layout.table not in self.stored
        )
        staged = run_concurrently(
            self.spark, pending, lambda name: stage(self.table(EXPORTS[name]), name)
        )
        return CleanedTables(self.spark, self.raw, {**self.stored, **staged})


def refresh_silver(
    warehouse: Warehouse,
    cleaned: CleanedTables,
    tables: Iterable[str] = tuple(EXPORTS),
    *,
    strict: bool = False,
    staged: Snapshot | None = None,
) -> None:
    """Rebuild cleaned tables and publish them together.

    Rejected rows go to ``<table>_rejects``. With ``strict``, any rejected row raises
    :class:`~tillstar.plans.rejects.RejectedRowsError` instead and nothing is published.
    ``staged`` is the staging layer snapshot that ``cleaned`` reads from, if any.
    """

    def rebuild_table(table: str) -> Violations:
        layout = EXPORTS[table]
        return write_validated(
            draft,
            layout,
            survivors.validate_and_deduplicate(cleaned.typed(layout), layout),
        )

    with warehouse.slv.publish() as draft:
        record_rebuild(draft, staged)
        violations = run_concurrently(warehouse.spark, tables, rebuild_table)
        report_rejects(warehouse.slv.name, violations, strict=strict)
        enforce_constraints(
            draft.read, {table: CONSTRAINTS[table] for table in violations}
        )
    register_cleaned(warehouse)


def register_cleaned(warehouse: Warehouse) -> None:
    """Register the published cleaned tables and their reject tables in the catalog."""
    warehouse.slv.register(_CATALOG_COLUMNS)


def write_validated(
    draft: Draft, layout: Layout, validated_df: DataFrame, *, append: bool = False
) -> Violations:
    """Write accepted and rejected rows in one pass. Rejects keep their key to filter resends."""
    table = layout.table
    destination = when(col("accepted"), table).otherwise(rejects_table(table))
    columns_by_table = {
        table: ["line_no", *validated_df.drop("accepted", *REJECT_COLUMNS).columns],
        rejects_table(table): (*REJECT_COLUMNS, layout.id_column, "spelling"),
    }
    rejected_line_no = when(~col("accepted"), col("line_no"))
    _, reject_metrics = write_with_metrics(
        lambda df: draft.distribute(df, destination, columns_by_table, append=append),
        validated_df,
        count(rejected_line_no),
        F.min(rejected_line_no),
    )
    if layout == ORDERS:
        write = partial(draft.append if append else draft.replace, UNMATCHED_ORDERS)
        unmatched_df = unmatched_orders(draft.read(table, slice(-1, None)))
        _, [unmatched_count] = write_with_metrics(write, unmatched_df, count("*"))
        if unmatched_count:
            logger.warning(
                "%d orders name no known customer; see slv.%s",
                unmatched_count,
                UNMATCHED_ORDERS,
            )
    logger.info("slv.%s is written", table)
    return Violations(*reject_metrics)


def unmatched_orders(orders: DataFrame) -> DataFrame:
    """Return cleaned orders that match no customer, with the raw order number and name."""
    return orders.where(isnull("customer_id")).select(
        "order_id",
        cleaning.key_text(ORDERS).alias("order_nr"),
        col("unmatched_name").alias("customer_name"),
    )


def refresh_cleaned_layer(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish all five cleaned tables and return a row count reconciliation for each."""
    warehouse = Warehouse.at(spark, target)
    cleaned = CleanedTables.from_raw(spark, source)
    refresh_silver(warehouse, cleaned)
    published = warehouse.slv.current()

    def label_row_outcomes(layout: Layout) -> Iterator[DataFrame]:
        table = layout.table
        raw_outcome = when(cleaning.has_key(layout), "keyed").otherwise("skipped")
        for df, outcome in (
            (cleaned.raw(layout), raw_outcome),
            (published.read(rejects_table(table)), lit("rejected")),
            (published.read(table), lit("written")),
        ):
            yield df.select(lit(table).alias("table_name"), outcome.alias("fate"))

    keyed, skipped, rejected, written = (
        count_if(col("fate") == outcome)
        for outcome in ("keyed", "skipped", "rejected", "written")
    )
    outcomes = union_all(chain.from_iterable(map(label_row_outcomes, EXPORTS.values())))
    return group_by_all_labels(outcomes, "table_name", EXPORTS).agg(
        (keyed + skipped).alias("rows_read"),
        skipped.alias("rows_skipped"),
        (keyed - rejected - written).alias("rows_repeated"),
        rejected.alias("rows_rejected"),
        written.alias("rows_written"),
    )


def clean_stores(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish and return stores with typed ids, title-cased text and a default region."""
    return _refresh_table(spark, source, target, STORES)


def clean_products(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish and return products with typed ids and costs. A title is required."""
    return _refresh_table(spark, source, target, PRODUCTS)


def clean_customers(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish and return customers with typed ids, trimmed text and parsed dates."""
    return _refresh_table(spark, source, target, CUSTOMERS)


def clean_orders(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish and return the first row of each order, with its customer matched by name."""
    return _refresh_table(spark, source, target, ORDERS)


def clean_order_items(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish and return the first row of each order line, with its product matched by title."""
    return _refresh_table(spark, source, target, ORDER_ITEMS)


def _refresh_table(
    spark: SparkSession, source: str, target: str | None, layout: Layout
) -> DataFrame:
    warehouse = Warehouse.at(spark, target)
    refresh_silver(warehouse, CleanedTables.from_raw(spark, source), [layout.table])
    return warehouse.slv.current().read(layout.table).select(*COLUMNS[layout.table])
