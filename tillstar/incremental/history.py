"""SCD Type 2 customer history and point-in-time lookup of each order's customer version.

Updates are cleaned like the customer master, except that duplicate ids are allowed. Each update
contains the customer's full new state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, col, desc, expr, isnull, struct

from tillstar.functions.periods import to_utc_date
from tillstar.incremental.upsert import customer_state, get_valid_updates
from tillstar.operators.dedupe import first_per_key
from tillstar.operators.joins import join_lookup, join_spread
from tillstar.operators.ranking import number_in_order
from tillstar.plans import star_schema
from tillstar.plans.silver import CleanedTables
from tillstar.sources.layouts import CUSTOMER_UPDATES, ORDERS
from tillstar.sources.warehouse import get_or_create_table_group

HISTORY_TABLE = "dim_customer_history"


def dim_customer_history(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish and return every version of each customer with its validity period.

    The master row is version 1 and has a null ``valid_from``. An update creates a version only if
    it changes an attribute. If several updates share a timestamp, only the last is used.
    """
    tables = get_or_create_table_group(spark, target, "customer-history")
    with tables.publish() as draft:
        draft.replace(
            HISTORY_TABLE, build_customer_versions(CleanedTables.open(spark, source))
        )
    return tables.current().read(HISTORY_TABLE)


def order_customer_versions(spark: SparkSession, source: str) -> DataFrame:
    """Enrich dated orders of known customers with their city and type as of the order date.

    Uses the version valid at the end of the order date in UTC, so reports grouped by these
    attributes do not restate historical revenue when a customer's city or type changes.
    """
    cleaned_tables = CleanedTables.open(spark, source)
    join_keys = ["customer_id", "order_date"]
    orders = cleaned_tables.reusable(ORDERS, "order_id", *join_keys).dropna()
    changes = build_customer_versions(cleaned_tables).select(
        "customer_id",
        to_utc_date("valid_from").alias("order_date"),
        struct("version_no", "city", "customer_type", "is_current").alias("version"),
    )
    # Aggregating to one row per day bounds the window size, even for heavily skewed customers.
    running_window = Window.partitionBy("customer_id").orderBy(
        asc_nulls_first("order_date")
    )
    effective_versions = (
        changes.unionByName(orders.select(join_keys), allowMissingColumns=True)
        .groupBy(join_keys)
        .agg(F.max("version").alias("version"))
        .withColumn("version", F.max("version").over(running_window))
    )
    return join_lookup(orders, effective_versions, join_keys).select(
        *orders.columns, "version.*"
    )


def build_customer_versions(cleaned_tables: CleanedTables) -> DataFrame:
    """Number each customer's state changes and close each version when the next one starts.

    Adjacent rows are matched on a global row number rather than with a per-customer window, so
    a skewed customer with many updates is still distributed across tasks.
    """
    states = number_in_order(
        _get_customer_states(cleaned_tables), ["customer_id", "valid_from"], "place"
    ).rows
    changes = _with_adjacent_value(states, -1, "state", "earlier").where(
        "NOT state <=> earlier"
    )
    versions = number_in_order(changes.drop("earlier"), ["place"], "place").rows
    min_row_numbers = versions.groupBy("customer_id").agg(
        F.min("place").alias("first_place")
    )
    end_dated_df = _with_adjacent_value(versions, 1, "valid_from", "valid_to")
    return join_spread(
        end_dated_df, min_row_numbers, "customer_id", "place", probe=versions
    ).select(
        "customer_id",
        expr("int(place - first_place + 1)").alias("version_no"),
        "state.*",
        "valid_from",
        "valid_to",
        isnull("valid_to").alias("is_current"),
    )


def _get_customer_states(cleaned_tables: CleanedTables) -> DataFrame:
    valid_df = get_valid_updates(cleaned_tables.typed(CUSTOMER_UPDATES))
    updates = first_per_key(valid_df, ["customer_id", "received_at"], [desc("line_no")])
    master_df = star_schema.master_attributes(cleaned_tables, "dim_customer")
    return master_df.unionByName(updates, allowMissingColumns=True).select(
        "customer_id",
        col("received_at").alias("valid_from"),
        customer_state().alias("state"),
    )


def _with_adjacent_value(
    df: DataFrame, offset: int, column: str, alias: str
) -> DataFrame:
    """Add a per-customer lead of ``column`` as ``alias``, or a lag if ``offset`` is negative."""
    shifted_df = df.selectExpr(
        "customer_id", f"place - ({offset}) AS place", f"{column} AS {alias}"
    )
    return df.join(shifted_df, ["customer_id", "place"], "left")
