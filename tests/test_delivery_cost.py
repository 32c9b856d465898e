"""Test shuffle volume, write amplification and compression for incremental batches."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq

from tests.support import write_raw
from tests.test_refresh import SHOP_TABLES
from tests.work_done import work_done
from tillstar.incremental.delivery import apply_batch, read_batch
from tillstar.plans.bronze import read_exports
from tillstar.plans.refresh import refresh_warehouse
from tillstar.plans.star_schema import FACTS
from tillstar.sources.published import TableGroup
from tillstar.sources.warehouse import Warehouse

NUM_ORDER_ITEMS = 20_000


def test_order_items_are_shuffled_once_for_cleaning_and_once_for_order_join(
    spark, tmp_path
):
    warehouse = Warehouse.at(spark, None)
    refresh_warehouse(
        warehouse, read_exports(spark, write_raw(tmp_path / "first", **SHOP_TABLES))
    )
    initial_count = warehouse.gold.current().read(FACTS).count()
    items = [(str(1000 + n), "1", "Pot", "1", "5") for n in range(NUM_ORDER_ITEMS)]
    duplicates = [(item_id, "1", "Pot", "777", "5") for item_id, *_ in items[:100]]
    batch = read_batch(
        spark, write_raw(tmp_path / "later", order_items=items + duplicates)
    )
    with work_done(spark) as metrics:
        apply_batch(warehouse, "many lines", batch)
    facts_df = warehouse.gold.current().read(FACTS)
    assert (
        facts_df.count() == initial_count + NUM_ORDER_ITEMS
        and facts_df.where("quantity = 777").isEmpty()
    )
    assert (
        metrics.shuffled_rows < 2.5 * NUM_ORDER_ITEMS
        and metrics.written_rows < 5.5 * NUM_ORDER_ITEMS
    )


def test_published_tables_are_compressed_with_zstandard(spark, tmp_path: Path):
    with TableGroup(spark, str(tmp_path)).publish() as transaction:
        transaction.replace("numbers", spark.range(0, 100, 1, 1))
    (file,) = tmp_path.rglob("*.parquet")
    assert pq.read_metadata(file).row_group(0).column(0).compression == "ZSTD"
