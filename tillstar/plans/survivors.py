"""Deduplication rules for typed rows that share a key.

Every export keeps the first valid row per id. The order and order line feeds drop resends
beforehand: only the first row per *raw* key is considered, even if it is invalid.

The feeds are the large tables, so both steps share a single shuffle. That shuffle puts all rows
for an id in one partition, so to avoid skew, hot keys must already have been deduplicated by
:func:`~tillstar.operators.dedupe.pre_dedupe_hot_keys` or :func:`deduplicate_resends`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, when, xxhash64

from tillstar.functions.id_blocks import id_block_index
from tillstar.operators.dedupe import first_per_key, flag_first
from tillstar.plans.cleaning import fault, key_text
from tillstar.sources.layouts import FEEDS, ORDERS, STORES, Layout

REJECT_COLUMNS = ("line_no", "reason", "column_name", "raw_value")


def accepted(typed_df: DataFrame, layout: Layout) -> DataFrame:
    """Return the valid, deduplicated rows that make up the cleaned table."""
    if layout not in FEEDS:
        valid_df = typed_df.where("fault IS NULL").drop("fault")
        return first_per_key(valid_df, [layout.id_column], ["line_no"])
    if layout == ORDERS:
        # Partition by order_id alone so the join to per-order totals needs no further shuffle.
        partitioned_df = typed_df.where("order_id IS NOT NULL").repartition("order_id")
        flagged_df = _flag_feed(partitioned_df, "order_id")
    else:
        flagged_df = _flag_feed_in_blocks(typed_df, layout)
    return flagged_df.where("accepted").drop("accepted", "fault")


def validate_and_deduplicate(typed_df: DataFrame, layout: Layout) -> DataFrame:
    """Deduplicate rows, then flag each as ``accepted`` or populate its :data:`REJECT_COLUMNS`."""
    if layout in FEEDS:
        flagged_df = _flag_feed_in_blocks(typed_df, layout)
    else:
        candidates = _deduplicate_stores(typed_df) if layout == STORES else typed_df
        flagged_df = flag_first(
            candidates, layout.id_column, "line_no", isnull("fault"), "accepted"
        )
    duplicate_key_error = fault(
        ~col("accepted"), "duplicate_key", layout.key, key_text(layout)
    )
    validated_df = flagged_df.withColumn(
        "fault", coalesce("fault", duplicate_key_error)
    )
    return validated_df.selectExpr("* EXCEPT (fault)", "fault.*")


def deduplicate_resends(typed_df: DataFrame, layout: Layout) -> DataFrame:
    """Keep a feed's first row per raw key, regardless of how many duplicates it has."""
    return first_per_key(typed_df, [layout.id_column, "spelling"], ["line_no"])


def _flag_feed_in_blocks(typed_df: DataFrame, layout: Layout) -> DataFrame:
    """Flag rows partitioned by id block, co-locating an order's lines for local aggregation."""
    partition_key = coalesce(id_block_index(layout.id_column), xxhash64("spelling"))
    partitioned_df = typed_df.withColumn("home", partition_key).repartition("home")
    return _flag_feed(partitioned_df, layout.id_column, "home").drop("home")


def _flag_feed(partitioned_df: DataFrame, *key_columns: str) -> DataFrame:
    line_no = col("line_no")
    first_line_no = F.min(line_no).over(Window.partitionBy(*key_columns, "spelling"))
    first_valid_line_no = F.min(when(isnull("fault"), line_no)).over(
        Window.partitionBy(*key_columns)
    )
    return (
        partitioned_df.withColumn("accepted", line_no == first_line_no)
        .where("accepted")
        .withColumn("accepted", line_no.eqNullSafe(first_valid_line_no))
    )


def _deduplicate_stores(typed_df: DataFrame) -> DataFrame:
    invalid_row_discriminator = when(isnotnull("fault"), col("line_no"))
    dedupe_keys = ["store_id", "title", "city", "region", invalid_row_discriminator]
    return first_per_key(typed_df, dedupe_keys, ["line_no"])
