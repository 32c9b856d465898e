"""End-to-end tests from five CSV exports to reports, using hand-verifiable synthetic data."""

from __future__ import annotations

import logging
from datetime import UTC, date, datetime
from decimal import Decimal

import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException

from tests.brute_force import COLUMN_COUNTS, format_csv, write_exports
from tests.support import assert_same, at, collect_sorted, write_raw
from tillstar.cli import main
from tillstar.plans import gold
from tillstar.plans.bronze import read_exports, refresh_staging
from tillstar.plans.refresh import (
    register_warehouse,
    full_refresh,
    inventory,
    refresh_from_uploads,
    refresh_warehouse,
    strict_refresh,
)
from tillstar.reports.baskets import top_product_pairs
from tillstar.reports.customers import (
    customer_value_segments,
    multi_quarter_customer_share,
)
from tillstar.reports.export import WIDE_TABLE, sales_wide_export
from tillstar.reports.products import top_products_by_region
from tillstar.reports.revenue import revenue_over_time
from tillstar.sources.filesystem import Location
from tillstar.sources.published import TableGroup
from tillstar.sources.warehouse import Warehouse

SHOP_TABLES = {
    "stores": [("1", "north-GATE", "Aby", "North"), ("2", "Pier", "Bay", None)] * 2,
    "products": [
        ("30", "Rake", "Garden", "4"),
        ("20", "Pot", "Garden", None),
        ("10", "Seed", "Garden", "0.5"),
        ("40", "Quote", "Service", None),
    ],
    "customers": [
        ("7", "Ada Brül", "Aby", "01.02.2020", "Trade"),
        ("5", "Cato Dunn", None, "2020-02-01", None),
        ("6", "Elm Falka", "Bay", None, "Household"),
        ("8", "Gorin Hål", "Bay", None, "Household"),
    ],
    "orders": [
        ("1", "Brül Ada", "1.0", "2024-03-31", "Fulfilled"),
        ("2", "ada brül", "1.0", "01/10/2024", "fulfilled"),
        ("3", "Cato Dunn", "2.0", "31.12.2024", "sent"),
        ("4", "Elm Falka", "2.0", "2024-11-11", "sent"),
        ("5", "Gorin Hål", "1.0", "2024-11-11", None),
        ("6", "Cato Dunn", "1.0", "2025-01-08", "Cancelled"),
        ("7", "No Account", None, "2024-10-02", "sent"),
        ("2", "Ada Brül", "1.0", "01/10/2024", "cancelled"),
    ],
    "order_items": [
        ("1", "1", "Rake", "2.0", "10"),
        ("2", "2", "Rake", None, "10"),
        ("3", "2", "Pot", "2.0", "5"),
        ("4", "2", "Seed", "1.0", "1"),
        ("5", "3", "Pot", "1.0", "5"),
        ("6", "3", "Rake", "1.0", "10"),
        ("7", "3", "Rake", "1.0", "9.995"),
        ("8", "4", "Quote", "1.0", None),
        ("9", "5", "Rake", "9.0", "10"),
        ("10", "6", "Rake", "9.0", "10"),
        ("11", "7", "Unlisted", "1.0", "3"),
        ("12", "99", "Rake", "1.0", "10"),
        ("1", "1", "Rake", "5.0", "10"),
    ],
}
EXPECTED_MONTHLY_ROWS = [
    (2024, 1, 3, date(2024, 3, 1), 20),
    (2024, 4, 10, date(2024, 10, 1), 24),
    (2024, 4, 11, date(2024, 11, 1), None),
    (2024, 4, 12, date(2024, 12, 1), 25),
]


def _shop_with_extra_rows(table: str, *rows: tuple) -> dict[str, list[tuple]]:
    return {**SHOP_TABLES, table: [*SHOP_TABLES[table], *rows]}


def _row_counts(warehouse: Warehouse) -> dict[str, int]:
    return {
        f"{layer}.{table}": count
        for layer, table, count, _ in collect_sorted(inventory(warehouse))
    }


@pytest.fixture(scope="module")
def exports(tmp_path_factory) -> str:
    return write_exports(tmp_path_factory.mktemp("exports"), **SHOP_TABLES)


@pytest.fixture(scope="module")
def published(spark, exports, tmp_path_factory) -> str:
    target = str(tmp_path_factory.mktemp("published") / "the shop's warehouse")
    assert main(["refresh", target, "--exports", exports, "--strict"]) == 0
    return target


@pytest.fixture(params=["exports", "published"])
def source(request) -> str:
    return request.getfixturevalue(request.param)


def test_revenue_excludes_cancelled_and_null_status_orders(spark, source):
    assert collect_sorted(revenue_over_time(spark, source)) == EXPECTED_MONTHLY_ROWS
    assert collect_sorted(spark.table("v_revenue_over_time")) == EXPECTED_MONTHLY_ROWS


def test_top_products_include_ties_and_rank_null_revenue_first(spark, source):
    assert collect_sorted(top_products_by_region(spark, source, top=1)) == [
        ("North", "Pot", 10),
        ("North", "Rake", 10),
        ("West", "Quote", None),
    ]


def test_value_segments_rank_null_revenue_first(spark, source):
    assert [tuple(row) for row in customer_value_segments(spark, source).collect()] == [
        (6, "Elm Falka", None, "High Value"),
        (7, "Ada Brül", 41, "Mid Value"),
        (5, "Cato Dunn", 25, "Low Value"),
    ]


def test_product_pairs_count_once_per_order_with_lower_id_first(spark, source):
    assert [
        tuple(row) for row in top_product_pairs(spark, source, top=2).collect()
    ] == [
        ("Pot", "Rake", 2),
        ("Seed", "Pot", 1),
    ]


def test_multi_quarter_share_counts_only_buyers(spark, source):
    assert collect_sorted(multi_quarter_customer_share(spark, source)) == [
        (1, 3, Decimal("33.33"))
    ]


def test_register_warehouse_exposes_layers_to_sql(spark, published):
    register_warehouse(Warehouse(spark, published, "shop_"))
    assert (
        collect_sorted(spark.table("shop_gold.v_revenue_over_time"))
        == EXPECTED_MONTHLY_ROWS
    )
    assert collect_sorted(spark.table("shop_stg.products")) == sorted(
        SHOP_TABLES["products"]
    )
    assert collect_sorted(spark.table("shop_slv.unmatched_orders")) == [
        (7, "7", "No Account")
    ]
    assert collect_sorted(spark.table("shop_gold.dim_store")) == [
        (1, 1, "North-Gate", "Aby", "North"),
        (2, 2, "Pier", "Bay", "West"),
    ]
    assert collect_sorted(
        spark.sql("FROM shop_gold.fact_sales |> WHERE item_id IN (2, 12)")
    ) == [
        (2, 2, 2, 3, 3, 1, 185, "fulfilled", 1, 10, 10),
        (12, 99, 12, None, 3, None, None, None, 1, 10, 10),
    ]


def test_interrupted_refresh_is_atomic_per_layer_and_completes_on_restart(
    spark, exports, published, tmp_path, caplog
):
    def inject_failure(step: str) -> None:
        if step == "gold.dimensions":
            raise ConnectionError("made-up outage")

    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    old_exports = write_exports(
        tmp_path / "older", **{**SHOP_TABLES, "orders": SHOP_TABLES["orders"][:1]}
    )
    refresh_warehouse(warehouse, read_exports(spark, old_exports))
    with pytest.raises(ConnectionError), caplog.at_level(logging.INFO, "tillstar"):
        refresh_warehouse(
            warehouse, read_exports(spark, exports), on_step=inject_failure
        )
    assert "stg.orders: 8 rows loaded" in caplog.text
    assert "made-up outage" in caplog.text
    counts = _row_counts(warehouse)
    assert (counts["stg.orders"], counts["slv.orders"], counts["gold.dim_date"]) == (
        8,
        7,
        1,
    )
    assert (
        collect_sorted(spark.table("gold.v_revenue_over_time"))
        == EXPECTED_MONTHLY_ROWS[:1]
    )

    refresh_warehouse(warehouse, read_exports(spark, exports))
    assert (
        collect_sorted(spark.table("gold.v_revenue_over_time")) == EXPECTED_MONTHLY_ROWS
    )
    actual = warehouse.gold.current()
    expected = Warehouse(spark, published).gold.current()
    for table in expected:
        assert_same(actual.read(table), expected.read(table))


def test_task_retries_do_not_duplicate_rows_or_inflate_counts(
    spark, exports, tmp_path, caplog
):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("made-up loss of an executor")

    flaky_tables = {
        table: df.mapInArrow(fail_on_first_attempt, df.schema)
        for table, df in read_exports(spark, exports).items()
    }
    warehouse = Warehouse(spark, str(tmp_path))
    with caplog.at_level(logging.INFO, "tillstar"):
        refresh_staging(warehouse, flaky_tables)
    assert "stg.order_items: 13 rows loaded" in caplog.text
    assert _row_counts(warehouse) == {
        f"stg.{table}": len(rows) for table, rows in SHOP_TABLES.items()
    }


def test_malformed_export_rolls_back_all_staging_tables(spark, tmp_path):
    malformed_exports = write_exports(
        tmp_path / "exports", **_shop_with_extra_rows("stores", ("3", "Too Short"))
    )
    with pytest.raises(PySparkException, match="stores.csv needs 4 fields"):
        full_refresh(spark, malformed_exports, str(tmp_path / "warehouse"))
    assert list(Warehouse(spark, str(tmp_path / "warehouse")).stg.current()) == []
    assert not list((tmp_path / "warehouse").rglob("*.parquet"))


def test_strict_refresh_rolls_back_only_gold_on_line_total_overflow(spark, tmp_path):
    raw = write_raw(
        tmp_path,
        **_shop_with_extra_rows("order_items", ("13", "1", "Rake", "1e6", "100")),
    )
    outcomes = {
        (layer, table): rest
        for layer, table, *rest in collect_sorted(strict_refresh(spark, raw))
    }
    assert outcomes["slv", "order_items"] == ["published", 0, None, 13]
    assert outcomes["gold", "dim_store"] == ["rolled_back", 0, None, None]
    assert outcomes["gold", "fact_sales"] == ["rolled_back", 1, 140, None]


def test_refresh_from_uploads_matches_refresh_from_exports(spark, published, tmp_path):
    files = [("orders.csv", "header\nrefused,for,its,width\n", at("2024-01-01"))]
    for table, rows in SHOP_TABLES.items():
        name = f"{table}.csv"
        files.append(
            (name, format_csv(rows[2:], COLUMN_COUNTS[name]), at("2024-03-01"))
        )
        files.append(
            (name, format_csv(rows[:2], COLUMN_COUNTS[name], "\r\n"), at("2024-02-01"))
        )
    inventory_df = refresh_from_uploads(spark, write_raw(tmp_path, files))
    view_row = ("gold", "v_revenue_over_time", 4, 69)
    assert collect_sorted(inventory_df) == sorted(
        [*collect_sorted(inventory(Warehouse(spark, published))), view_row]
    )


def test_surrogate_key_changes_propagate_to_published_facts(spark, exports, tmp_path):
    target = str(tmp_path / "warehouse")
    expected_df = gold.fact_sales(spark, exports, target).selectExpr(
        "item_id", "store_key + 1"
    )
    updated_exports = write_exports(
        tmp_path / "grown", **_shop_with_extra_rows("stores", ("0", "New", None, None))
    )
    assert gold.dim_store(spark, updated_exports, target).count() == 3
    assert collect_sorted(
        spark.table("gold.fact_sales").select("item_id", "store_key")
    ) == collect_sorted(expected_df)


def test_dim_date_defaults_to_today_without_valid_order_dates(spark, tmp_path):
    start_date = datetime.now(UTC).date()
    raw = write_raw(tmp_path, orders=[("1", "Ada Brül", None, "soon", None)])
    ((key, day, *_),) = collect_sorted(gold.dim_date(spark, raw))
    assert key == 1 and start_date <= day <= datetime.now(UTC).date()


def test_wide_export_partitions_by_month_and_replaces_previous_export(
    spark, published, tmp_path
):
    def list_month_partitions() -> list[str]:
        (table_dir,) = TableGroup(spark, target).current().folders(WIDE_TABLE)
        return sorted(
            name.partition("=")[2] for name in Location(spark, table_dir).names()
        )

    target = str(tmp_path / "export")
    sales_wide_export(spark, published, target)
    expected_months = [
        "2024-03-01",
        "2024-10-01",
        "2024-11-01",
        "2024-12-01",
        "2025-01-01",
    ]
    assert list_month_partitions() == [*expected_months, "__HIVE_DEFAULT_PARTITION__"]
    single_item_source = write_raw(
        tmp_path / "raw",
        **{**SHOP_TABLES, "order_items": SHOP_TABLES["order_items"][:1]},
    )
    assert sales_wide_export(spark, single_item_source, target).count() == 1
    assert list_month_partitions() == expected_months[:1]


def test_cli_runs_job_with_parameter_override(spark, published, tmp_path):
    output_args = ["--output", str(tmp_path / "out"), "--format", "csv"]
    job_args = [
        "run",
        "reports.customer_value_segments",
        published,
        "--set",
        "labels=Top,Rest",
    ]
    assert main([*job_args, *output_args]) == 0
    output_df = spark.read.csv(str(tmp_path / "out"), header=True).select(
        "customer_id", "segment"
    )
    assert collect_sorted(output_df) == [("5", "Rest"), ("6", "Top"), ("7", "Top")]


def test_cli_runs_sql_query(published, capsys):
    assert (
        main(
            ["sql", published, "--query", "SELECT sum(line_total) FROM gold.fact_sales"]
        )
        == 0
    )
    assert "259.00" in capsys.readouterr().out


def test_cli_strict_refresh_fails_on_invalid_row(spark, tmp_path):
    invalid_exports = write_exports(
        tmp_path / "exports",
        **_shop_with_extra_rows("products", ("10", "Again", None, None)),
    )
    assert (
        main(
            [
                "refresh",
                str(tmp_path / "warehouse"),
                "--exports",
                invalid_exports,
                "--strict",
            ]
        )
        == 1
    )
    layers = Warehouse(spark, str(tmp_path / "warehouse")).layers
    assert [layer.current().version for layer in layers] == [1, 0, 0]


def test_cli_logs_descriptive_errors(published, tmp_path, caplog):
    assert main(["sql", published, "--query", "SELECT absent FROM gold.dim_store"]) == 1
    assert "`absent` cannot be resolved" in caplog.text
    assert main(["refresh", str(tmp_path)]) == 1
    assert "No table 'customers' is published" in caplog.text


def test_cli_lists_jobs_and_superseded_versions(spark, tmp_path, capsys):
    for _ in range(2):
        with Warehouse(spark, str(tmp_path)).stg.publish() as txn:
            txn.replace("stores", spark.range(1))
    assert main(["unused", str(tmp_path)]) == main(["jobs"]) == 0
    stdout = capsys.readouterr().out
    assert "/stg/data/v1-" in stdout and "/stg/data/v2-" not in stdout
    assert "reports.top_product_pairs [top=10]" in stdout


@pytest.mark.parametrize(
    "arguments",
    [
        "run reports.unknown here",
        "run reports.top_product_pairs here --set unknown=1",
        "run reports.top_product_pairs here --set top=many",
        "run reports.top_product_pairs here --target there",
    ],
)
def test_cli_rejects_invalid_arguments(arguments):
    with pytest.raises(SystemExit) as exc_info:
        main(arguments.split())
    assert exc_info.value.code == 2
