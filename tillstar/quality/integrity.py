"""Reports on rejected rows and referential integrity in the cleaned tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, isnotnull, lit, when

from tillstar.operators.frames import union_all
from tillstar.plans.silver import CleanedTables
from tillstar.plans.star_schema import OVERFLOW_REJECT_EXPRS
from tillstar.plans.survivors import REJECT_COLUMNS, validate_and_deduplicate
from tillstar.sources.layouts import EXPORTS, ORDER_ITEMS, ORDERS, STORES, Layout
from tillstar.sources.warehouse import get_or_create_table_group

QUARANTINE = "quarantine"


def rejected_rows(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish and return every raw row rejected during cleaning or the fact table load.

    Each row includes its first failing column, that column's raw value, and a ``reason``:
    ``missing``, ``unreadable``, ``duplicate_key`` or ``total_overflow``.
    """
    cleaned = CleanedTables.from_raw(spark, source)

    def find_rejects(layout: Layout) -> DataFrame:
        validated_df = validate_and_deduplicate(
            cleaned.typed(layout, look_up=False), layout
        )
        if layout == ORDER_ITEMS:
            is_overflow = col("accepted") & isnotnull("oversized_qty")
            validated_df = validated_df.withColumns(
                {
                    name: when(is_overflow, F.expr(expr)).otherwise(col(name))
                    for name, expr in OVERFLOW_REJECT_EXPRS.items()
                }
            )
        return validated_df.where(isnotnull("reason")).select(
            lit(layout.raw_name).alias("table_name"), *REJECT_COLUMNS
        )

    table_group = get_or_create_table_group(spark, target, QUARANTINE)
    with table_group.publish() as draft:
        draft.replace(QUARANTINE, union_all(map(find_rejects, EXPORTS.values())))
    return table_group.current().read(QUARANTINE)


def orphan_ids(spark: SparkSession, source: str) -> DataFrame:
    """Find lines without an order, orders at unknown stores, and orders without lines.

    Each row is unpivoted into the primary and foreign keys being checked. A single aggregation
    over those keys covers all three checks without a join, and scans each table once.
    """
    cleaned = CleanedTables.open(spark, source)
    unpivot_exprs = {
        STORES: "stack(1, 'store', store_id, true)",
        ORDERS: "stack(2, 'order', order_id, true, 'store', store_id, false)",
        ORDER_ITEMS: "stack(1, 'order', order_id, false)",
    }
    key_usage = (
        union_all(
            cleaned.table(layout, look_up=False).selectExpr(
                f"{expr} AS (kind, ref_id, defines)"
            )
            for layout, expr in unpivot_exprs.items()
        )
        .where(isnotnull("ref_id"))
        .groupBy("kind", "ref_id")
        .agg(F.max("defines").alias("exists"), count_if(~col("defines")).alias("uses"))
    )
    is_order = col("kind") == "order"
    exists = col("exists")
    violation_type = (
        when(is_order & ~exists, "item_without_order")
        .when(is_order & (col("uses") == 0), "order_without_items")
        .when(~exists, "order_unknown_store")
    )
    return key_usage.select(
        violation_type.alias("problem"),
        "ref_id",
        greatest("uses", lit(1)).alias("row_count"),
    ).where(isnotnull("problem"))
