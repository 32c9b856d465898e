"""The ``gold`` layer: the star schema, published atomically, and its views."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, lit, when

from tillstar.operators.concurrency import run_concurrently
from tillstar.operators.constraints import enforce_constraints
from tillstar.operators.frames import group_by_all_labels, union_all
from tillstar.operators.ranking import Ordered
from tillstar.operators.staging import scratch_scope, write_with_metrics
from tillstar.plans import star_schema
from tillstar.plans.mart import StarMart
from tillstar.plans.rejects import Violations, rejects_table, report_rejects
from tillstar.plans.silver import CleanedTables
from tillstar.plans.star_schema import (
    CONSTRAINTS,
    DIMENSIONS,
    FACTS,
    MONTH,
    REVENUE_VIEW,
)
from tillstar.reports.baskets import top_product_pairs
from tillstar.reports.customers import (
    customer_value_segments,
    multi_quarter_customer_share,
)
from tillstar.reports.products import top_products_by_region
from tillstar.sources.layouts import ORDER_ITEMS, ORDERS
from tillstar.sources.published import Draft
from tillstar.sources.warehouse import Warehouse, record_rebuild

logger = logging.getLogger(__name__)

# The built-in analyses, keyed by view name.
ANALYSES = {
    f"v_{job.__name__}": job
    for job in (
        top_products_by_region,
        customer_value_segments,
        top_product_pairs,
        multi_quarter_customer_share,
    )
}
# Stored columns that are hidden from SQL users.
_INTERNAL_COLUMNS = (MONTH, "as_of", "original")


@contextmanager
def publishing(warehouse: Warehouse, *, analyses: bool = False) -> Iterator[Draft]:
    """Yield a draft of the gold layer, then publish it and register it in the catalog.

    Once ``analyses`` has been enabled, every version materializes the built-in analyses from its
    own facts. Their views therefore stay in sync with the tables and need no recomputation on read.
    """

    def materialize_analysis(view: str) -> None:
        draft.replace(view, ANALYSES[view](warehouse.spark, StarMart(draft)))

    with scratch_scope(), warehouse.gold.publish() as draft:
        yield draft
        run_concurrently(
            warehouse.spark,
            [view for view in ANALYSES if analyses or view in draft],
            materialize_analysis,
        )
    register_star_schema(warehouse)


def refresh_gold(
    warehouse: Warehouse,
    cleaned: CleanedTables | None = None,
    *,
    strict: bool = False,
    analyses: bool = False,
    on_step: Callable[[str], None] | None = None,
) -> None:
    """Rebuild the star schema, validate its keys, publish it atomically and register its views.

    ``cleaned`` defaults to the warehouse's own silver layer. ``on_step`` is called with
    ``gold.dimensions`` and ``gold.facts`` after each is written.
    """
    notify = on_step or (lambda step: None)
    silver_snapshot = None if cleaned else warehouse.slv.current()
    with publishing(warehouse, analyses=analyses) as draft:
        record_rebuild(draft, silver_snapshot)
        cleaned = cleaned or CleanedTables.open(warehouse.spark, warehouse.root)
        master_dimensions = (name for name in DIMENSIONS if name != "dim_date")
        steps = {
            "lines": _number_lines,
            "orders": _date_orders,
            **{
                name: partial(_write_dimension, dimension=name)
                for name in master_dimensions
            },
        }
        results = run_concurrently(
            warehouse.spark, steps, lambda step: steps[step](draft, cleaned)
        )
        notify("gold.dimensions")
        numbered_lines, overflow_violations = results["lines"]
        report_rejects(warehouse.gold.name, {FACTS: overflow_violations}, strict=strict)

        lines, draft.notes[star_schema.LAST_SALES_KEY] = numbered_lines
        keyed_lines = star_schema.with_product_keys(lines, draft.read)
        write_facts(
            draft,
            star_schema.with_order_keys(
                keyed_lines, results["orders"], draft.read, lines
            ),
        )
        notify("gold.facts")
        enforce_constraints(draft.read, CONSTRAINTS)


def _number_lines(draft: Draft, cleaned: CleanedTables) -> tuple[Ordered, Violations]:
    """Assign a ``sales_key`` to each valid order line and write the rest as rejects."""
    order_items = cleaned.materialized(ORDER_ITEMS).table(ORDER_ITEMS)
    return star_schema.numbered_fact_lines(order_items), write_rejects(
        draft, order_items
    )


def _date_orders(draft: Draft, cleaned: CleanedTables) -> DataFrame:
    """Write the date dimension for the order date range and return the materialized orders."""
    materialized_tables = cleaned.materialized(ORDERS)
    _write_dimension(draft, materialized_tables, "dim_date")
    return materialized_tables.table(ORDERS)


def _write_dimension(draft: Draft, cleaned: CleanedTables, dimension: str) -> None:
    draft.replace(dimension, star_schema.build_dimension(cleaned, dimension))
    logger.info("gold.%s is built", dimension)


def write_rejects(
    draft: Draft, order_items: DataFrame, *, append: bool = False
) -> Violations:
    """Write rejects for cleaned order lines whose total overflows the fact table's column."""
    write = partial(draft.append if append else draft.replace, rejects_table(FACTS))
    overflow_df = star_schema.overflow_rejects(order_items)
    return Violations(
        *write_with_metrics(write, overflow_df, count("*"), F.min("line_no"))[1]
    )


def write_facts(draft: Draft, facts: DataFrame, *, append: bool = False) -> None:
    """Write facts partitioned by month and record the table's latest order date."""
    write = draft.append if append else partial(draft.replace, partition_by=[MONTH])
    latest_date = F.max("order_date").cast("string")
    _, dates = write_with_metrics(
        lambda df: write(FACTS, df.drop("order_date")), facts, latest_date
    )
    if append:
        dates += (draft.notes[star_schema.LATEST_DATE],)
    draft.notes[star_schema.LATEST_DATE] = max(filter(None, dates), default=None)


def register_star_schema(warehouse: Warehouse) -> None:
    """Register the published tables in the catalog and define the revenue view over them."""
    gold = warehouse.gold
    snapshot = gold.current()
    columns_by_table = {table: snapshot.schema(table).names for table in snapshot}
    gold.register(
        {
            table: [c for c in columns if c not in _INTERNAL_COLUMNS]
            for table, columns in columns_by_table.items()
        }
    )
    if FACTS in snapshot:
        facts_subquery = (
            "(SELECT full_date AS order_date, order_status, line_total AS revenue"
            f" FROM {gold.namespace}.{FACTS} JOIN {gold.namespace}.dim_date USING (date_key))"
        )
        view = f"{gold.namespace}.{REVENUE_VIEW}"
        # Replacing a view drops it first, so use ALTER to keep it available to concurrent readers.
        ddl_command = "ALTER" if gold.spark.catalog.tableExists(view) else "CREATE"
        query = star_schema.REVENUE_VIEW_QUERY.format(facts=facts_subquery)
        gold.spark.sql(f"{ddl_command} VIEW {view} AS {query}")


def sql_analyses(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish the star schema with the four built-in analysis views and return their union."""
    warehouse = _refreshed(spark, source, target, analyses=True)
    views = (
        spark.sql(
            f"SELECT '{job.__name__}' AS analysis, * FROM {warehouse.gold.namespace}.{view}"
        )
        for view, job in ANALYSES.items()
    )
    return union_all(views, fill_missing=True)


def refresh_star_schema(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish the star schema; return each table's row count, key range and foreign key usage."""
    snapshot = _refreshed(spark, source, target).gold.current()
    primary_keys = union_all(
        snapshot.read(table).selectExpr(
            f"'{table}' AS table_name", f"{constraints.keys[0]} AS own"
        )
        for table, constraints in CONSTRAINTS.items()
    )
    foreign_key_counts = (
        snapshot.read(FACTS)
        .withColumnsRenamed(dict(CONSTRAINTS[FACTS].foreign_keys))
        .unpivot([], list(DIMENSIONS), "table_name", "used")
        .groupBy("table_name", "used")
        .count()
    )
    is_dimension = col("table_name") != FACTS
    null_key_count = coalesce(F.sum(when(isnull("used"), col("count"))), lit(0))
    keys = primary_keys.unionByName(foreign_key_counts, allowMissingColumns=True)
    return group_by_all_labels(keys, "table_name", CONSTRAINTS).agg(
        count("own").alias("row_count"),
        F.min("own").alias("min_key"),
        F.max("own").alias("max_key"),
        when(is_dimension, count("used")).alias("keys_used"),
        when(is_dimension, null_key_count).alias("facts_without"),
    )


def fact_sales(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish the fact table and the dimensions it references, and return the fact table."""
    return _refreshed(spark, source, target).gold.current().read(FACTS).drop(MONTH)


def _refreshed(
    spark: SparkSession, source: str, target: str | None, *, analyses: bool = False
) -> Warehouse:
    warehouse = Warehouse.at(spark, target)
    cleaned = None if source == target else CleanedTables.open(spark, source)
    refresh_gold(warehouse, cleaned, analyses=analyses)
    return warehouse


def dim_customer(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish and return the customer dimension: every cleaned customer, with or without orders."""
    return _refresh_dimension(spark, source, target, "dim_customer")


def dim_product(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish and return the product dimension: every cleaned product, with or without sales."""
    return _refresh_dimension(spark, source, target, "dim_product")


def dim_store(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Publish and return the store dimension: every cleaned store, with or without orders."""
    return _refresh_dimension(spark, source, target, "dim_store")


def dim_date(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Publish and return the date dimension: every day from the first to the last order date."""
    return _refresh_dimension(spark, source, target, "dim_date")


def _refresh_dimension(
    spark: SparkSession, source: str, target: str | None, dimension: str
) -> DataFrame:
    """Rebuild one dimension, or the whole schema if new keys could orphan published facts."""
    warehouse = Warehouse.at(spark, target)
    if FACTS in warehouse.gold.current():
        return _refreshed(spark, source, target).gold.current().read(dimension)
    with publishing(warehouse) as draft:
        _write_dimension(draft, CleanedTables.open(spark, source), dimension)
        enforce_constraints(draft.read, {dimension: CONSTRAINTS[dimension]})
    return warehouse.gold.current().read(dimension)
