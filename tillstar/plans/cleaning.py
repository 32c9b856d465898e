"""Cleaning rules that parse raw text rows into typed rows for batch, incremental and streaming jobs.

Every raw row has exactly one outcome:

* *skipped*: it has no key;
* *repeated*: it duplicates an earlier row, or it is a resent order or order line;
* *rejected*: a value is missing or unparseable, or an earlier valid row has the same id;
* *accepted*.

This module applies row-level rules; :mod:`tillstar.plans.survivors` then deduplicates the rows.
Each typed row also has ``fault``, its first validation error or null, and ``spelling``, its raw
key if that differs from the parsed id. Parsing runs before any shuffle to keep shuffled rows
small. Raw text is retained only for invalid rows and failed lookups.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnotnull,
    isnull,
    lit,
    nullif,
    struct,
    when,
)

from tillstar.functions.money import line_total
from tillstar.functions.parsing import (
    parse_amount,
    parse_date,
    parse_id,
    parse_whole_number,
)
from tillstar.functions.text import (
    is_blank,
    lower_case,
    name_key,
    strip,
    strip_to_null,
    title_case,
)
from tillstar.operators.joins import join_spread, last_row_lookup
from tillstar.sources.layouts import (
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    STORES,
    Layout,
)

# Defaults for a missing store region and a missing order line quantity.
DEFAULT_REGION = "West"
DEFAULT_QUANTITY = 1

# Building an export's expressions takes longer than planning them, so the rules are cached.
CleaningRules = Callable[[DataFrame], DataFrame]


def type_stores(raw_df: DataFrame, default_region: str = DEFAULT_REGION) -> DataFrame:
    """Parse stores, converting titles to title case and defaulting missing regions."""
    return _store_rules(default_region)(raw_df)


@cache
def _store_rules(default_region: str) -> CleaningRules:
    is_region_missing = coalesce("region", lit("")) == ""
    return _build_rules(
        STORES,
        values={
            "title": title_case(col("title")),
            "city": col("city"),
            "region": when(is_region_missing, default_region).otherwise(col("region")),
            "region_is_default": is_region_missing,
        },
    )


def type_products(raw_df: DataFrame) -> DataFrame:
    """Parse products, leaving text columns unchanged. Title is required and cost is optional."""
    return _product_rules()(raw_df)


@cache
def _product_rules() -> CleaningRules:
    return _build_rules(
        PRODUCTS,
        parsed={"amount": parse_amount(col("cost"))},
        values={
            "title": col("title"),
            "category": col("category"),
            "cost": col("amount"),
        },
        faults=[
            fault(isnull("title"), "missing", "title"),
            fault(isnull("amount") & (col("cost") != ""), "unreadable", "cost"),
        ],
    )


def type_customers(raw_df: DataFrame, layout: Layout = CUSTOMERS) -> DataFrame:
    """Parse customers or customer updates. Name is required; invalid dates just become null."""
    return _customer_rules(layout)(raw_df)


@cache
def _customer_rules(layout: Layout) -> CleaningRules:
    return _build_rules(
        layout,
        values={
            "name": strip(col("name")),
            "city": strip_to_null(col("city")),
            "registration_date": parse_date(col("registration_date")),
            "customer_type": strip_to_null(col("type")),
        },
        faults=[fault(isnull("name"), "missing", "name")],
    )


def type_orders(raw_df: DataFrame, customer_ids: DataFrame | None = None) -> DataFrame:
    """Parse orders, lowercasing the status. Customer name is required; invalid dates become null.

    Given a :func:`customer_lookup`, also add ``customer_id`` and, where that is null,
    ``unmatched_name``.
    """
    return _resolve_foreign_key(
        _order_rules()(raw_df), customer_ids, "customer_id", "unmatched_name"
    )


@cache
def _order_rules() -> CleaningRules:
    name = col("customer_name")
    store = col("store")
    return _build_rules(
        ORDERS,
        parsed={"store_id": parse_whole_number(store, "bigint")},
        values={
            "match_text": name_key(name),
            "unmatched_name": name,
            "store_id": col("store_id"),
            "order_date": parse_date(col("order_date")),
            "status": lower_case(strip_to_null(col("status"))),
        },
        faults=[
            fault(isnull(name), "missing", "customer_name"),
            fault(isnull("store_id") & ~is_blank(store), "unreadable", "store"),
        ],
    )


def type_order_items(
    raw_df: DataFrame, product_ids: DataFrame | None = None
) -> DataFrame:
    """Parse order lines, requiring an order id, defaulting the quantity and adding ``line_total``.

    ``oversized_qty`` holds the raw quantity when the total overflows the fact table's column.
    Given a :func:`product_lookup`, also add ``product_id`` and, where that is null,
    ``unmatched_title``. Blank titles never match.
    """
    lookup_df = None if product_ids is None else product_ids.where("match_text != ''")
    return _resolve_foreign_key(
        _order_item_rules()(raw_df), lookup_df, "product_id", "unmatched_title"
    )


@cache
def _order_item_rules() -> CleaningRules:
    order_nr = col("order_nr")
    qty = col("qty")
    price = col("price")
    quantity = when(is_blank(qty), DEFAULT_QUANTITY).otherwise(
        parse_whole_number(qty, "int")
    )
    total = line_total(col("quantity"), col("amount"))
    order_reject_reason = when(is_blank(order_nr), "missing").otherwise("unreadable")
    return _build_rules(
        ORDER_ITEMS,
        parsed={
            "order_id": parse_id(order_nr),
            "title": strip(col("product")),
            "quantity": quantity,
            "amount": parse_amount(price),
        },
        values={
            "order_id": col("order_id"),
            "match_text": col("title"),
            "unmatched_title": coalesce("title", lit("")),
            "quantity": col("quantity"),
            "price": col("amount"),
            "line_total": total,
            "quantity_is_default": is_blank(qty),
            "oversized_qty": when(isnull(total) & isnotnull("amount"), qty),
        },
        faults=[
            fault(isnull("order_id"), order_reject_reason, "order_nr"),
            fault(isnull("quantity"), "unreadable", "qty"),
            fault(isnull("amount") & ~is_blank(price), "unreadable", "price"),
        ],
    )


def customer_lookup(customers: DataFrame) -> DataFrame:
    """Build a lookup from normalized name to ``customer_id``, keeping the last row per name."""
    return last_row_lookup(customers, name_key(col("name")), "customer_id")


def product_lookup(products: DataFrame) -> DataFrame:
    """Build a lookup from trimmed title to ``product_id``, keeping the last row per title."""
    return last_row_lookup(products, strip(col("title")), "product_id")


def has_key(layout: Layout) -> Column:
    """Return a predicate for raw rows that have a key. All other rows are skipped.

    A whitespace-only key counts as invalid in the product and store exports, and as missing in
    the others.
    """
    key = col(layout.key)
    return (
        isnotnull(key) & (key != "") if layout in (PRODUCTS, STORES) else ~is_blank(key)
    )


def key_text(layout: Layout) -> Column:
    """Return a typed row's key exactly as it appeared in the source."""
    return coalesce("spelling", col(layout.id_column).cast("string"))


def fault(
    condition: Column,
    reason: Column | str,
    column: str,
    raw_value: Column | None = None,
) -> Column:
    """Return an error struct (reason, column, raw value) where ``condition`` holds, else null."""
    details = struct(
        lit(reason).alias("reason"),
        lit(column).alias("column_name"),
        (col(column) if raw_value is None else raw_value).alias("raw_value"),
    )
    return when(condition, details)


def _build_rules(
    layout: Layout,
    *,
    values: Mapping[str, Column],
    parsed: Mapping[str, Column] | None = None,
    faults: Sequence[Column] = (),
) -> CleaningRules:
    """Build rules with shared key parsing. ``values`` and ``faults`` may reference ``parsed``."""
    key_filter = has_key(layout)
    key = col(layout.key)
    parsed_columns = {
        "key_text": key,
        layout.id_column: parse_id(key),
        **(parsed or {}),
    }
    raw_key = col("key_text")
    id_value = col(layout.id_column)
    key_fault = fault(isnull(id_value), "unreadable", layout.key, raw_key)
    output_columns = [
        col("line_no"),
        id_value,
        nullif(raw_key, id_value.cast("string")).alias("spelling"),
        *(value.alias(name) for name, value in values.items()),
        *([col("received_at")] if layout.timed else []),
        coalesce(key_fault, *faults).alias("fault"),
    ]
    return (
        lambda raw_df: raw_df.where(key_filter)
        .withColumns(parsed_columns)
        .select(*output_columns)
    )


def _resolve_foreign_key(
    df: DataFrame, lookup_df: DataFrame | None, id_column: str, unmatched_column: str
) -> DataFrame:
    if lookup_df is None:
        return df.drop("match_text", unmatched_column)
    return (
        join_spread(df, lookup_df, "match_text", "line_no")
        .withColumn(
            unmatched_column, expr(f"if({id_column} IS NULL, {unmatched_column}, NULL)")
        )
        .drop("match_text", "candidates")
    )
