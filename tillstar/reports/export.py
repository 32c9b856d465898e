"""Export the star schema as one denormalized table for reporting tools that cannot join."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillstar.functions.periods import month_start
from tillstar.plans.mart import open_mart
from tillstar.sources.warehouse import get_or_create_table_group

WIDE_TABLE = "sales_wide"
_ATTRIBUTES = (
    *("customer_id", "full_name", "customer_type"),
    *("product_id", "product_title", "category"),
    *("store_id", "store_title", "region"),
)


def sales_wide_export(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish every fact with its dimension attributes and return the published rows.

    The table is partitioned by month, with a null partition for undated facts. Each export
    atomically replaces the previous one, so months that no longer have facts are removed.
    """
    wide_df = (
        open_mart(spark, source)
        .lines(*_ATTRIBUTES)
        .select(
            *("item_id", "order_id", "order_status", "order_date"),
            month_start("order_date").alias("month_start"),
            *_ATTRIBUTES,
            *("quantity", "unit_price", "line_total"),
        )
    )
    table_group = get_or_create_table_group(spark, target, "sales-export")
    with table_group.publish() as draft:
        # Rebalance so that a small month is written as one file and a large one by many tasks.
        draft.replace(
            WIDE_TABLE, wide_df.hint("rebalance", "month_start"), ["month_start"]
        )
    return table_group.current().read(WIDE_TABLE).select(*wide_df.columns)
