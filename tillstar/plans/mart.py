"""The sales data mart used by reports, backed by a published star schema or by raw data.

A report specifies the grain and attributes it needs, and only the required joins are planned.
All facts have ``order_id``, ``order_status`` and ``order_date``. An attribute is null when
the fact has no matching dimension row.

Only the customer dimension is too large to broadcast, so reports aggregate by ``customer_key``
before joining to it. When every fact needs customer attributes, rows with a skewed key, such as
the walk-in account, are distributed across many tasks.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    collect_set,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    sort_array,
)

from tillstar.functions.periods import date_literal, months_before, quarter_start
from tillstar.operators.joins import join_lookup, join_spread
from tillstar.operators.staging import stage, stage_with_metrics
from tillstar.plans import star_schema
from tillstar.plans.silver import CleanedTables
from tillstar.sources.layouts import ORDER_ITEMS, ORDERS
from tillstar.sources.published import Snapshot
from tillstar.sources.warehouse import Warehouse

_ATTRIBUTES = {
    "dim_product": ("product_id", "product_title", "category", "unit_cost"),
    "dim_store": ("store_id", "store_title", "region"),
    "dim_customer": ("customer_key", "customer_id", "full_name", "customer_type"),
}
_ORDER_COLUMNS = ("order_id", "order_status", "order_date")
_LINE_COLUMNS = ("item_id", *_ORDER_COLUMNS, "quantity", "unit_price", "line_total")
_MEASURES = ("line_count", "unpriced_lines", "units", "revenue")


def is_sale(status_column: str = "order_status") -> Column:
    """Return a predicate for sales: facts whose order status is neither null nor cancelled."""
    return isnotnull(status_column) & (col(status_column) != star_schema.CANCELLED)


def sales(facts: DataFrame, *required_columns: str) -> DataFrame:
    """Filter facts to sales with no nulls in ``required_columns``."""
    condition = is_sale()
    for column in required_columns:
        condition &= isnotnull(column)
    return facts.where(condition)


def stage_with_latest_date(
    summary_df: DataFrame, label: str
) -> tuple[DataFrame, date | None]:
    """Stage a summary of facts of any status and return it with its latest order date.

    Reports use that date as the reference date for their lookback windows.
    """
    staged_df, [latest_date] = stage_with_metrics(
        summary_df, label, F.max("order_date")
    )
    return staged_df, latest_date


def last_complete_quarter(latest_date: date | None) -> Column:
    """Return the first day of the quarter before the one containing ``latest_date``."""
    return add_months(quarter_start(date_literal(latest_date)), -3)


class Mart(ABC):
    """Sales facts at line or order grain, and the dimensions that describe them."""

    @abstractmethod
    def dimension(self, name: str) -> DataFrame:
        """Return all rows of ``dim_customer``, ``dim_product`` or ``dim_store``."""

    @abstractmethod
    def calendar_span(self) -> tuple[date, date]:
        """Return the first and last day of the date dimension."""

    @abstractmethod
    def identify(self, df: DataFrame) -> DataFrame:
        """Replace ``customer_key`` with ``customer_id``, placed as the first column."""

    @abstractmethod
    def lines(self, *attributes: str) -> DataFrame:
        """Return a row per fact, with ``item_id``, ``quantity``, ``unit_price`` and ``line_total``."""

    @abstractmethod
    def orders(self, *attributes: str) -> DataFrame:
        """Return a row per order that has facts, with the requested customer and store attributes.

        The measures are ``line_count``, ``unpriced_lines``, ``units`` and ``revenue``, which is
        null if no line has a price. The ``basket`` attribute is a sorted array of the order's
        distinct non-null product ids, so its size is bounded by the product catalogue.
        """

    def amounts(self, *attributes: str) -> DataFrame:
        """Return the measures of :meth:`orders` at whichever grain is cheapest to aggregate."""
        return self.lines(*attributes).select(
            *_ORDER_COLUMNS,
            *attributes,
            lit(1).cast("bigint").alias("line_count"),
            isnull("line_total").cast("bigint").alias("unpriced_lines"),
            col("quantity").cast("bigint").alias("units"),
            col("line_total").alias("revenue"),
        )

    def recent(self, months: int) -> Mart:
        """Return a mart that may prune facts more than ``months`` before the latest one."""
        return self

    def known_latest_date(self) -> date | None:
        """Return the latest order date if it is available without scanning the facts."""
        return None

    def _describe(
        self, df: DataFrame, attributes: Sequence[str], probe: DataFrame | None = None
    ) -> DataFrame:
        """Join the requested attributes from each dimension whose key is present in ``df``.

        ``probe`` is a materialized table used to detect skewed join keys for these lines or orders.
        """
        row_id = "item_id" if "item_id" in df.columns else "order_id"
        join = (
            join_lookup
            if probe is None
            else partial(join_spread, spread_by=row_id, probe=probe)
        )
        for name, dimension_attributes in _ATTRIBUTES.items():
            key, _ = star_schema.DIMENSIONS[name]
            missing_attributes = [
                a
                for a in dimension_attributes
                if a in attributes and a not in df.columns
            ]
            if missing_attributes and key in df.columns:
                df = join(
                    df, self.dimension(name).select(key, *missing_attributes), key
                )
        return df


class StarMart(Mart):
    """A mart backed by one published snapshot of the star schema."""

    def __init__(self, snapshot: Snapshot, facts: DataFrame | None = None):
        self._published = snapshot
        self._facts = snapshot.read(star_schema.FACTS) if facts is None else facts

    def dimension(self, name: str) -> DataFrame:
        return self._published.read(name)

    def calendar_span(self) -> tuple[date, date]:
        return tuple(
            self.dimension("dim_date")
            .agg(F.min("full_date"), F.max("full_date"))
            .first()
        )

    def identify(self, df: DataFrame) -> DataFrame:
        other_columns = df.drop("customer_key").columns
        return self._describe(df, ["customer_id"]).select("customer_id", *other_columns)

    def lines(self, *attributes: str) -> DataFrame:
        enriched_df = self._describe(self._dated(self._facts), attributes, self._facts)
        return enriched_df.select(*_LINE_COLUMNS, *attributes)

    def orders(self, *attributes: str) -> DataFrame:
        line_attributes = ["product_id"] if "basket" in attributes else []
        lines = self._describe(self._facts, line_attributes, self._facts)
        header_columns = (
            "order_id",
            "order_status",
            "date_key",
            "store_key",
            "customer_key",
        )
        order_totals = lines.groupBy(*header_columns).agg(*_order_measures(attributes))
        enriched_df = self._describe(self._dated(order_totals), attributes, self._facts)
        return enriched_df.select(*_ORDER_COLUMNS, *attributes, *_MEASURES)

    def recent(self, months: int) -> Mart:
        start_date = months_before(
            self.known_latest_date() or date.max, months
        ).replace(day=1)
        partition_filter = col(star_schema.MONTH) >= date_literal(start_date)
        return StarMart(self._published, self._facts.where(partition_filter))

    def known_latest_date(self) -> date | None:
        latest_date = self._published.notes[star_schema.LATEST_DATE]
        return date.fromisoformat(latest_date) if latest_date else None

    def _dated(self, df: DataFrame) -> DataFrame:
        date_lookup = self.dimension("dim_date").selectExpr(
            "date_key", "full_date AS order_date"
        )
        return join_lookup(df, date_lookup, "date_key")


class CleanedMart(Mart):
    """A mart derived from the cleaned tables, using natural keys in place of surrogate keys."""

    def __init__(self, cleaned: CleanedTables):
        self._cleaned = cleaned

    def dimension(self, name: str) -> DataFrame:
        key, natural_key = star_schema.DIMENSIONS[name]
        attributes = star_schema.master_attributes(self._cleaned, name)
        return attributes.withColumn(key, col(natural_key))

    def calendar_span(self) -> tuple[date, date]:
        return star_schema.order_date_span(self._cleaned)

    def identify(self, df: DataFrame) -> DataFrame:
        return df.selectExpr("customer_key AS customer_id", "* EXCEPT (customer_key)")

    def lines(self, *attributes: str) -> DataFrame:
        lines = self._lines(look_up=_needs_dimension(attributes, "dim_product"))
        facts = join_lookup(lines, self._headers(attributes), "order_id")
        return self._describe(facts, attributes).select(*_LINE_COLUMNS, *attributes)

    def orders(self, *attributes: str) -> DataFrame:
        # Aggregate to one row per order first, so large orders cannot skew the join.
        joined_df = self.order_sums(*attributes).join(
            self._headers(attributes), "order_id", "left"
        )
        return joined_df.select(*_ORDER_COLUMNS, *attributes, *_MEASURES)

    def amounts(self, *attributes: str) -> DataFrame:
        if _needs_dimension(attributes, "dim_product"):
            return super().amounts(*attributes)
        return self.orders(*attributes)

    def order_sums(self, *attributes: str) -> DataFrame:
        """Aggregate lines by ``order_id`` into the order measures, plus ``basket`` if requested."""
        lines = self._lines(look_up="basket" in attributes)
        return lines.groupBy("order_id").agg(*_order_measures(attributes))

    def _lines(self, *, look_up: bool) -> DataFrame:
        lines = star_schema.fact_lines(
            self._cleaned.table(ORDER_ITEMS, look_up=look_up)
        )
        return lines.withColumn("product_key", col("product_id")) if look_up else lines

    def _headers(self, attributes: Sequence[str]) -> DataFrame:
        needs_customer = _needs_dimension(attributes, "dim_customer")
        headers = self._cleaned.table(ORDERS, look_up=needs_customer).selectExpr(
            "order_id",
            "status AS order_status",
            "order_date",
            "store_id AS store_key",
            *(["customer_id", "customer_id AS customer_key"] if needs_customer else []),
        )
        if not _needs_dimension(
            [a for a in attributes if a not in headers.columns], "dim_customer"
        ):
            return self._describe(headers, attributes)
        staged_headers = (
            headers
            if ORDERS.table in self._cleaned.stored
            else stage(headers, "headers")
        )
        return self._describe(staged_headers, attributes, staged_headers)


def open_mart(spark: SparkSession, source: str | Mart) -> Mart:
    """Open a mart over the star schema published in ``source``, falling back to its raw data."""
    if isinstance(source, Mart):
        return source
    snapshot = Warehouse(spark, source).gold.current()
    if star_schema.FACTS in snapshot:
        return StarMart(snapshot)
    return CleanedMart(CleanedTables.open(spark, source))


def _needs_dimension(attributes: Sequence[str], dimension: str) -> bool:
    return not set(attributes).isdisjoint(_ATTRIBUTES[dimension])


def _order_measures(attributes: Sequence[str]) -> list[Column]:
    measures = [
        count("*").alias("line_count"),
        count_if(isnull("line_total")).alias("unpriced_lines"),
        F.sum("quantity").alias("units"),
        F.sum("line_total").alias("revenue"),
    ]
    if "basket" in attributes:
        measures.append(sort_array(collect_set("product_id")).alias("basket"))
    return measures
