"""Test that the inventory counts each table separately instead of grouping a union of all rows."""

from __future__ import annotations

import re

from tests.support import assert_same, defined, executed_plan
from tillstar.plans.refresh import (
    LAYER_TABLES,
    register_warehouse,
    inventory_from_catalog,
)
from tillstar.sources.warehouse import Warehouse


def test_inventory_counts_rows_without_grouping_by_table(spark, shop, shop_warehouse):
    warehouse = Warehouse(spark, shop_warehouse, "counted_")
    register_warehouse(warehouse)
    inventory_df = inventory_from_catalog(warehouse)
    assert (
        len(
            re.findall(
                r"keys=\[\], functions=\[partial_count", executed_plan(inventory_df)
            )
        )
        == 16
    )
    assert_same(inventory_df, defined(shop, "warehouse_inventory"))
    expected_tables = [
        (layer, table) for layer, tables in LAYER_TABLES.items() for table in tables
    ]
    assert [
        (row.layer, row.table_name) for row in inventory_df.collect()[:-1]
    ] == expected_tables
