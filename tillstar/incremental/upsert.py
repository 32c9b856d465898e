"""Upsert customer updates into the dimension (SCD Type 1), keeping surrogate keys stable.

Updates are cleaned like the customer master, except that duplicate ids are allowed. Each update
contains the customer's full new state.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from tillstar.operators.dedupe import first_per_key
from tillstar.operators.ranking import number_in_order
from tillstar.operators.staging import scratch_scope, stage
from tillstar.plans import gold, star_schema
from tillstar.plans.cleaning import type_customers
from tillstar.plans.rejects import rejects_table
from tillstar.plans.silver import CleanedTables
from tillstar.sources.layouts import CUSTOMER_UPDATES
from tillstar.sources.published import Draft
from tillstar.sources.warehouse import Warehouse

ATTRIBUTES = ("full_name", "city", "customer_type", "registration_date")
DIMENSION_TABLE = "dim_customer"
REJECTED_UPDATES_TABLE = rejects_table(CUSTOMER_UPDATES.table)


def dim_customer_upsert(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Merge the updates in ``source`` into ``gold.dim_customer`` of a warehouse, and return that.

    A target without the dimension starts from the customer master. ``change`` compares each row
    with the dimension as it was last built: ``inserted``, ``updated`` or ``unchanged``.
    """
    warehouse = Warehouse.at(spark, target)
    cleaned_tables = CleanedTables.open(spark, source)
    if DIMENSION_TABLE not in warehouse.gold.current():
        with scratch_scope(), warehouse.gold.publish() as draft:
            draft.replace(
                DIMENSION_TABLE,
                star_schema.build_dimension(cleaned_tables, DIMENSION_TABLE),
            )
    merge_updates(warehouse, cleaned_tables.raw(CUSTOMER_UPDATES))
    change_type = (
        when(isnull("as_of") | (col("original") == customer_state()), "unchanged")
        .when(isnull("original"), "inserted")
        .otherwise("updated")
    )
    merged_df = warehouse.gold.current().read(DIMENSION_TABLE)
    return merged_df.select(
        "customer_key", "customer_id", *ATTRIBUTES, change_type.alias("change")
    )


def merge_updates(warehouse: Warehouse, raw_updates: DataFrame) -> None:
    """Merge valid updates into the dimension, append invalid ones to the rejects, and publish."""
    updates = type_customers(raw_updates, CUSTOMER_UPDATES)
    with gold.publishing(warehouse) as draft:
        upsert_customers(draft, get_latest_per_customer(get_valid_updates(updates)))
        rejected_df = get_rejected_updates(updates)
        if REJECTED_UPDATES_TABLE in draft:
            rejected_df = rejected_df.subtract(draft.read(REJECTED_UPDATES_TABLE))
        draft.append(REJECTED_UPDATES_TABLE, rejected_df)


def upsert_customers(draft: Draft, latest_updates: DataFrame) -> None:
    """Upsert one update per customer into the dimension, ignoring stale updates.

    Existing customers keep their surrogate key; new ones get the next keys in id order. On updated
    rows, ``as_of`` identifies the applied update and ``original`` holds the state before any update.
    """
    as_of = struct("received_at", "line_no").alias("as_of")
    latest_updates = latest_updates.select("customer_id", *ATTRIBUTES, as_of)
    existing_df = draft.read(DIMENSION_TABLE)
    if "as_of" not in existing_df.columns:
        null_as_of = lit(None).cast(latest_updates.schema["as_of"].dataType)
        null_state = when(lit(False), customer_state())
        existing_df = existing_df.withColumns(
            {"as_of": null_as_of, "original": null_state}
        )
    original_state = when(isnull("as_of"), customer_state()).otherwise(col("original"))
    lookup_df = existing_df.select(
        "customer_id",
        "customer_key",
        col("as_of").alias("known_as_of"),
        original_state.alias("original"),
    )
    changes = latest_updates.join(lookup_df, "customer_id", "left").where(
        "(known_as_of >= as_of) IS NOT TRUE"
    )
    changes = stage(changes.drop("known_as_of"), "customer-updates")

    is_new = isnull("customer_key")
    max_key = coalesce(existing_df.agg(F.max("customer_key")).scalar(), lit(0))
    inserts = number_in_order(
        changes.where(is_new), ["customer_id"], "customer_key"
    ).rows
    inserts = inserts.withColumn("customer_key", col("customer_key") + max_key)
    unchanged_df = existing_df.join(changes, "customer_id", "left_anti").select(
        *existing_df.columns
    )
    draft.replace(
        DIMENSION_TABLE,
        unchanged_df.unionByName(changes.where(~is_new)).unionByName(inserts),
    )


def get_latest_per_customer(updates: DataFrame) -> DataFrame:
    """Return each customer's latest row by ``received_at``, breaking ties by highest ``line_no``."""
    return first_per_key(
        updates, ["customer_id"], [desc("received_at"), desc("line_no")]
    )


def get_rejected_updates(typed_df: DataFrame) -> DataFrame:
    """Return the updates that failed validation, in the rejects table schema."""
    return typed_df.where(isnotnull("fault")).select("line_no", "fault.*")


def get_valid_updates(typed_df: DataFrame) -> DataFrame:
    """Return the updates that passed validation, using the dimension's column names."""
    return typed_df.where(isnull("fault")).withColumnRenamed("name", "full_name")


def customer_state() -> Column:
    """Return a struct of the customer attributes that an update overwrites."""
    return struct(*ATTRIBUTES)
