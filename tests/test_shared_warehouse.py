"""Tests for refreshes, incremental batches, upserts, streams and SQL reads on a shared warehouse."""

from __future__ import annotations

import shutil
from datetime import date
from threading import Lock

import pytest

from tests.brute_force import COLUMN_COUNTS, format_csv, write_exports
from tests.support import assert_same, at, append_raw_file, collect_sorted, write_raw
from tests.test_refresh import EXPECTED_MONTHLY_ROWS, SHOP_TABLES
from tillstar.cli import main
from tillstar.incremental.delivery import RefreshRequiredError, apply_batch, read_batch
from tillstar.incremental.upsert import dim_customer_upsert
from tillstar.plans import bronze, gold
from tillstar.plans.refresh import register_warehouse, refresh_warehouse
from tillstar.reports.customers import customer_value_segments
from tillstar.sources.filesystem import Location
from tillstar.sources.warehouse import Warehouse
from tillstar.streaming.ingest import ingest_files

INCREMENTAL_BATCH = {
    "customer_updates": [
        ("1", "Ada Brül", "New", None, None),
        ("5", "Cato Moved", "Cey", None, None),
        ("2", "No Account", None, None, None),
        ("x", "No Id", None, None, None),
    ],
    "orders": [
        ("2", "Ada Brül", "1", "2024-10-01", "cancelled"),
        ("02", "Ada Brül", "1", "2024-10-01", "cancelled"),
        ("99", "Brül Ada", "2", "2024-03-29", "sent"),
        ("20", "Cato Dunn", "2", "2025-01-09", "sent"),
    ],
    "order_items": [
        ("1", "1", "Rake", "7", "10"),
        ("21", "20", "Pot", "1", "5"),
        ("22", "7", "Pot", "1", "5"),
        ("23", "404", "Pot", "1", "5"),
        ("24", "20", "Pot", "1e6", "500"),
        ("25", "20", "Pot", "many", "5"),
    ],
}


@pytest.fixture(scope="module")
def refreshed(spark, tmp_path_factory) -> str:
    base_dir = tmp_path_factory.mktemp("refreshed")
    exports = bronze.read_exports(
        spark, write_exports(base_dir / "exports", **SHOP_TABLES)
    )
    refresh_warehouse(Warehouse(spark, str(base_dir / "warehouse")), exports)
    return str(base_dir / "warehouse")


@pytest.fixture
def warehouse(spark, refreshed, tmp_path) -> Warehouse:
    """Return a copy of the refreshed warehouse that a test can safely modify."""
    warehouse_copy = Warehouse(
        spark, str(shutil.copytree(refreshed, tmp_path / "warehouse"))
    )
    register_warehouse(warehouse_copy)
    return warehouse_copy


def _collect_query(spark, query: str) -> list[tuple]:
    return collect_sorted(spark.sql(query))


def test_catalog_switches_versions_atomically(spark, warehouse, tmp_path):
    """Query the catalog before each statement to check the state a crash there would leave."""
    updated_tables = {
        "stores": [("0", "Oldest", None, "South"), *SHOP_TABLES["stores"]],
        "orders": [
            ("0", "Ada Brül", "0", "2024-01-05", "sent"),
            *SHOP_TABLES["orders"],
        ],
        "order_items": [("0", "0", "Rake", "1", "1"), *SHOP_TABLES["order_items"]],
    }
    original_sql = spark.sql
    lock = Lock()
    snapshots = []

    def read_snapshot() -> list[tuple]:
        by_store = """SELECT store_title, sum(line_total) FROM gold.fact_sales
            JOIN gold.dim_store USING (store_key) GROUP BY ALL"""
        by_month = "SELECT string(month_start), revenue FROM gold.v_revenue_over_time"
        return collect_sorted(original_sql(f"{by_store} UNION ALL {by_month}"))

    def snapshot_then_execute(statement: str):
        with lock:
            if not statement.startswith("SHOW"):
                snapshots.append(read_snapshot())
            return original_sql(statement)

    before = read_snapshot()
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(spark, "sql", snapshot_then_execute)
        gold.fact_sales(
            spark,
            write_raw(tmp_path / "raw", **SHOP_TABLES | updated_tables),
            warehouse.root,
        )
    after = read_snapshot()
    assert set(after) - set(before) == {("Oldest", 1), ("2024-01-01", 1)}
    assert 0 < snapshots.count(before) < len(snapshots)
    assert snapshots == [before] * snapshots.count(before) + [after] * snapshots.count(
        after
    )


def test_batch_is_applied_exactly_once_per_layer_despite_failures(
    spark, warehouse, tmp_path, monkeypatch
):
    keys_query = "SELECT sales_key, item_id FROM gold.fact_sales"
    existing_keys = _collect_query(spark, keys_query)
    existing_dates = _collect_query(spark, "FROM gold.dim_date")
    batch = read_batch(spark, write_raw(tmp_path / "delivery", **INCREMENTAL_BATCH))
    original_create_text = Location.create_text

    def publish_then_fail(location: Location, text: str) -> None:
        original_create_text(location, text)
        raise ConnectionError("made-up outage")

    with monkeypatch.context() as patch:
        patch.setattr(Location, "create_text", publish_then_fail)
        for _ in warehouse.layers:
            with pytest.raises(ConnectionError):
                apply_batch(warehouse, "one", batch)
    apply_batch(warehouse, "one", batch)
    assert [layer.current().version for layer in warehouse.layers] == [2, 2, 2]

    assert spark.table("stg.orders").count() == len(SHOP_TABLES["orders"]) + 4
    assert _collect_query(spark, "SELECT reason FROM slv.orders_rejects") == [
        ("duplicate_key",)
    ]
    assert _collect_query(spark, "SELECT raw_value FROM slv.order_items_rejects") == [
        ("many",)
    ]
    assert _collect_query(
        spark, "SELECT raw_value FROM slv.customer_updates_rejects"
    ) == [("x",)]
    assert _collect_query(spark, "SELECT raw_value FROM gold.fact_sales_rejects") == [
        ("1e6",)
    ]
    assert _collect_query(spark, "SELECT order_id FROM slv.unmatched_orders") == [
        (7,),
        (20,),
    ]
    assert _collect_query(
        spark, "SELECT customer_key, customer_id, city FROM gold.dim_customer"
    ) == [
        *[(1, 5, "Cey"), (2, 6, "Bay"), (3, 7, "Aby"), (4, 8, "Bay")],
        *[(5, 1, "New"), (6, 2, None)],
    ]
    assert _collect_query(spark, keys_query)[:12] == existing_keys
    assert [key for key, _ in _collect_query(spark, keys_query)] == list(range(1, 16))
    date_rows = _collect_query(spark, "FROM gold.dim_date")
    assert date_rows[:-3] == existing_dates
    assert [row[1] for row in date_rows[-3:]] == [
        date(2024, 3, 29),
        date(2024, 3, 30),
        date(2025, 1, 9),
    ]
    customer_keys_query = "SELECT item_id, customer_key FROM gold.fact_sales WHERE item_id IN (2, 12, 22, 23)"
    assert _collect_query(spark, customer_keys_query) == [
        (2, 3),
        (12, 5),
        (22, None),
        (23, None),
    ]
    revenue = _collect_query(
        spark, "SELECT month, revenue FROM gold.v_revenue_over_time"
    )
    assert revenue == [(1, 5), (3, 30), (10, 29), (11, None), (12, 25)]


def test_batch_builds_on_previous_batches(
    spark, spread_out, warehouse, tmp_path, monkeypatch
):
    monkeypatch.setattr("tillstar.sources.published.FOLDERS_PER_MERGE", 2)
    second_batch = {
        "customer_updates": [("5", "Cato Older", "Old", None, None, at("2020-01-01"))],
        "orders": [("404", "Ada Brül", "1", "2024-12-02", "sent")],
        "order_items": [("25", "20", "Pot", "1", "5"), ("26", "99", "Pot", "2", "5")],
    }
    for name, tables in {"first": INCREMENTAL_BATCH, "second": second_batch}.items():
        batch_dir = write_raw(tmp_path / name, **tables)
        assert main(["update", warehouse.root, "--delivery", batch_dir]) == 0
    assert _collect_query(
        spark, "SELECT name FROM slv.customers WHERE customer_id = 5"
    ) == [("Cato Moved",)]
    assert _collect_query(
        spark, "SELECT count(*), count(date_key) FROM gold.fact_sales"
    ) == [(16, 16)]
    # Customers 1 and 5 tie on revenue; customer 1 has the higher surrogate key but the lower ID.
    segments = customer_value_segments(spark, warehouse.root).select(
        "customer_id", "total_revenue"
    )
    assert list(map(tuple, segments.collect())) == [
        (6, None),
        (7, 41),
        (1, 25),
        (5, 25),
    ]


def test_batch_fails_when_layers_come_from_different_refreshes(
    spark, warehouse, tmp_path
):
    raw_dir = write_raw(tmp_path / "raw", **SHOP_TABLES)
    bronze.refresh_staging(warehouse, bronze.read_exports(spark, raw_dir))
    with pytest.raises(RefreshRequiredError):
        apply_batch(warehouse, "one", read_batch(spark, raw_dir))


def test_stream_appends_to_refreshed_warehouse(spark, warehouse, tmp_path):
    def make_upload(table: str, received_date: str, *rows: tuple) -> tuple:
        return (
            f"{table}.csv",
            format_csv(rows, COLUMN_COUNTS[f"{table}.csv"]),
            at(received_date),
        )

    files = [
        make_upload(
            "orders", "2025-02-02", ("30", "Elm Falka", "1", "2025-02-01", "cancelled")
        ),
        make_upload(
            "orders", "2025-02-01", ("30", "Elm Falka", "1", "2025-02-01", "sent")
        ),
        make_upload("order_items", "2025-02-01", ("31", "30", "Pot", "2", "4")),
        make_upload("order_items", "2020-01-01", ("1", "30", "Pot", "9", "9")),
    ]
    source = write_raw(tmp_path / "raw", files)
    assert (
        main(["run", "streaming.ingest_files", source, "--target", warehouse.root]) == 0
    )
    assert spark.table("stg.orders").count() == len(SHOP_TABLES["orders"]) + 2

    expected_rows = [*EXPECTED_MONTHLY_ROWS, (2025, 1, 2, date(2025, 2, 1), 8)]
    for command in ("update", "refresh"):
        assert main([command, warehouse.root]) == 0
        assert collect_sorted(spark.table("gold.v_revenue_over_time")) == expected_rows


def test_stream_skips_files_already_loaded_by_batch(spark, tmp_path):
    source = write_raw(
        tmp_path / "raw", [("stores.csv", "h\n1,a,b,c\n"), ("stores.csv", "h\n,\n")]
    )
    target = str(tmp_path / "warehouse")
    bronze.load_uploaded_files(spark, source, target)
    append_raw_file(
        source, "export_files", [(30, "stores.csv", "h\n2,d,e,f\n", at("2024-01-02"))]
    )
    ingest_summary = ingest_files(spark, source, target)
    assert collect_sorted(ingest_summary) == [("stores.csv", date(2024, 1, 1), 2, 1, 2)]
    assert _collect_query(spark, "SELECT store_id FROM stg.stores") == [("1",), ("2",)]


def test_upsert_is_visible_in_dimension_and_analysis_views(spark, warehouse, tmp_path):
    gold.sql_analyses(spark, warehouse.root, warehouse.root)
    merged_df = dim_customer_upsert(
        spark, write_raw(tmp_path / "raw", **INCREMENTAL_BATCH), warehouse.root
    )
    assert merged_df.count() == 6
    assert_same(spark.table("gold.dim_customer"), merged_df.drop("change"))

    register_warehouse(Warehouse(spark, warehouse.root, "elsewhere_"))
    assert _collect_query(spark, "FROM elsewhere_gold.v_customer_value_segments") == [
        (5, "Cato Moved", 25, "Low Value"),
        (6, "Elm Falka", None, "High Value"),
        (7, "Ada Brül", 41, "Mid Value"),
    ]
