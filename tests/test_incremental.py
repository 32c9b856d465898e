"""Test that incremental merges and streams match a full rebuild, however the rows are batched."""

from __future__ import annotations

import random
import shutil
from collections import Counter
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests import brute_force, made_up_shop
from tests.support import (
    assert_same,
    at,
    defined,
    append_raw_file,
    add_ingest_metadata,
    run_sql,
    collect_sorted,
    write_raw,
)
from tillstar.incremental import upsert
from tillstar.incremental.facts import IncrementalFacts, merge_delivery
from tillstar.operators.frames import create_small_dataframe
from tillstar.plans.silver import CleanedTables
from tillstar.sources.filesystem import Location
from tillstar.sources.layouts import CUSTOMER_UPDATES, FEEDS, Layout
from tillstar.sources.published import TableGroup
from tillstar.sources.warehouse import Warehouse
from tillstar.streaming import ingest, orders, sales
from tillstar.streaming.runner import MissingCheckpointError, TriggerConfig

STREAMS = {
    "kept_order_rows": orders.clean_orders,
    "daily_intake": orders.daily_intake_monitor,
    "repeat_customers": orders.repeat_customers,
    "monthly_sales": sales.monthly_revenue,
    "overdue_order_headers": sales.overdue_order_headers,
}


def _make_out_of_order_batches(table: str) -> list[list[tuple]]:
    """Split a table into three batches so most rows arrive before their export predecessor."""
    rows = add_ingest_metadata(made_up_shop.tables()[table])
    return [rows[start::3] for start in (2, 1, 0)]


def _create_raw_df(spark, layout: Layout, rows: list[tuple]):
    return create_small_dataframe(spark, rows, layout.raw_schema.toDDL())


@pytest.fixture(autouse=True)
def merge_folders_early(monkeypatch) -> None:
    """Lower the compaction threshold so the third batch compacts the folders of the first two."""
    monkeypatch.setattr("tillstar.sources.published.FOLDERS_PER_MERGE", 2)


@pytest.fixture
def masters(tmp_path) -> str:
    """Write the synthetic shop's master data, without any orders, order items or updates."""
    shop = made_up_shop.tables()
    master_tables = {
        table: shop[table] for table in ("stores", "products", "customers")
    }
    return write_raw(tmp_path / "raw", **master_tables)


@pytest.fixture
def target(tmp_path) -> str:
    return str(tmp_path / "target")


def _crash_on_next_publish(monkeypatch, *, after_it: bool) -> None:
    create_text = Location.create_text

    def crash(location: Location, text: str) -> None:
        monkeypatch.setattr(Location, "create_text", create_text)
        if after_it:
            create_text(location, text)
        raise ConnectionError("made-up outage")

    monkeypatch.setattr(Location, "create_text", crash)


def test_facts_match_full_rebuild_after_every_batch(
    spark, masters, target, monkeypatch
):
    facts = IncrementalFacts(
        TableGroup(spark, target), CleanedTables.from_raw(spark, masters)
    )
    for batch_id in range(3):
        rows_by_feed = {
            feed: _make_out_of_order_batches(feed.table)[batch_id] for feed in FEEDS
        }
        batch_dfs = [
            _create_raw_df(spark, feed, rows) for feed, rows in rows_by_feed.items()
        ]
        if batch_id == 1:
            _crash_on_next_publish(monkeypatch, after_it=False)
            with pytest.raises(ConnectionError):
                facts.merge(str(batch_id), *batch_dfs)
            assert facts.applied_deliveries() == ["0"]
        assert facts.merge(str(batch_id), *batch_dfs)
        for feed, rows in rows_by_feed.items():
            append_raw_file(masters, feed.raw_name, rows)
        assert_same(facts.read(), defined(masters, "delivered_facts"))

    assert not facts.merge("2", *batch_dfs)
    assert facts.merge("the same rows under another name", *batch_dfs)
    assert_same(facts.read(), defined(masters, "delivered_facts"))


def test_duplicate_key_in_later_csv_batch_is_ignored(spark, masters, tmp_path, target):
    first = {
        "orders": [
            ("9", "A", "2", "2024-01-02", "sent"),
            ("1", "A", "2", "2024-01-01", "sent"),
        ],
        "order_items": [
            ("11", "1", "Toys 1", "1", "7"),
            ("12", "9", "Toys 1", "1", "7"),
        ],
    }
    second = {
        "orders": [
            ("1", "A", "2", "2024-01-01", "cancelled"),
            ("2", "A", "2", None, "sent"),
        ],
        "order_items": [
            ("11", "1", "Toys 1", "9", "7"),
            ("13", "2", "Toys 1", "1", "7"),
        ],
    }
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_dirs = set(checkpoint_dir.glob("tillstar-*"))
    for name, rows in {"first": first, "second": second}.items():
        export_dir = brute_force.write_exports(tmp_path / name, **rows)
        merged_df = merge_delivery(spark, export_dir, target, masters=masters)
    assert set(checkpoint_dir.glob("tillstar-*")) == existing_dirs

    combined_dir = brute_force.write_exports(
        tmp_path / "both", **{t: first[t] + second[t] for t in first}
    )
    assert_same(merged_df, merge_delivery(spark, combined_dir, masters=masters))
    actual_df = merged_df.select("item_id", "order_status", "line_total")
    assert collect_sorted(actual_df) == [
        (11, "sent", 7),
        (12, "sent", 7),
        (13, "sent", 7),
    ]


def test_customer_upsert_keeps_surrogate_keys_and_ignores_stale_updates(
    spark, tmp_path, target
):
    def merge(*updates: tuple) -> list[tuple]:
        rows = [
            (customer_id, name, None, None, None, at(day))
            for customer_id, name, day in updates
        ]
        upsert.merge_updates(
            warehouse,
            _create_raw_df(spark, CUSTOMER_UPDATES, add_ingest_metadata(rows)),
        )
        dimension_df = warehouse.gold.current().read(upsert.DIMENSION_TABLE)
        return collect_sorted(
            dimension_df.select("customer_key", "customer_id", "full_name")
        )

    raw = write_raw(tmp_path / "raw", customers=[("5", "Master", None, None, None)])
    upsert.dim_customer_upsert(spark, raw, target)
    warehouse = Warehouse(spark, target)
    march_updates = [
        ("9", "Nine", "2024-03-01"),
        ("5", "March", "2024-03-01"),
        ("x", "No", "2024-03-01"),
    ]
    assert (
        merge(*march_updates)
        == merge(*march_updates)
        == [(1, 5, "March"), (2, 9, "Nine")]
    )
    assert merge(("5", "February", "2024-02-01"), ("1", "One", "2024-02-01")) == [
        (1, 5, "March"),
        (2, 9, "Nine"),
        (3, 1, "One"),
    ]
    rejected_df = warehouse.gold.current().read(upsert.REJECTED_UPDATES_TABLE)
    assert collect_sorted(rejected_df) == [(30, "unreadable", "customer_id", "x")]


@pytest.mark.parametrize("result", STREAMS)
def test_stream_handles_out_of_order_rows_and_crashes(
    spark, masters, target, monkeypatch, result
):
    run_stream = STREAMS[result]
    for batch_id, crash_after_publishing in enumerate([True, False, None]):
        for feed in FEEDS:
            append_raw_file(
                masters, feed.raw_name, _make_out_of_order_batches(feed.table)[batch_id]
            )
        if crash_after_publishing is not None:
            _crash_on_next_publish(monkeypatch, after_it=crash_after_publishing)
            with pytest.raises(StreamingQueryException, match="made-up outage"):
                run_stream(spark, masters, target)
    assert_same(run_stream(spark, masters, target), defined(masters, result))
    assert TableGroup(spark, target).current().version == 3


def test_late_first_row_retracts_order_and_promotes_equivalent_key(
    spark, masters, target
):
    def make_order(line_no: int, order_nr: str, name: str | None) -> tuple:
        return line_no, order_nr, name, None, None, None, at("2024-01-01")

    def run_stream() -> tuple[list, list]:
        valid_df = orders.clean_orders(spark, masters, target).select(
            "order_id", "line_no"
        )
        rejected_df = orders.REJECTED_ORDERS.read(TableGroup(spark, target).current())
        return collect_sorted(valid_df), collect_sorted(
            rejected_df.select("line_no", "reason")
        )

    first_batch = [
        make_order(5, "1", "A"),
        make_order(6, "01", "A"),
        make_order(7, "2", "A"),
        make_order(8, "x", "A"),
    ]
    append_raw_file(masters, "raw_orders", first_batch)
    assert run_stream() == ([(1, 5), (2, 7)], [(6, "duplicate_key"), (8, "unreadable")])
    append_raw_file(
        masters,
        "raw_orders",
        [make_order(1, "1", None), make_order(2, "2", None), make_order(3, "x", "A")],
    )
    assert run_stream() == (
        [(1, 6)],
        [(1, "missing"), (2, "missing"), (3, "unreadable")],
    )


def test_alert_is_due_only_after_grace_period(spark, masters, target):
    append_raw_file(
        masters,
        "raw_order_items",
        [(1, "1", "7", None, None, None, at("2024-01-01 12:00"))],
    )
    sales.overdue_order_headers(spark, masters, target)
    snapshot = TableGroup(spark, target).current()
    assert sales.get_due_alerts(snapshot, at("2024-01-02 12:00")).count() == 0
    assert sales.get_due_alerts(snapshot, at("2024-01-02 12:01")).count() == 1


def test_stream_without_input_files_publishes_empty_tables(spark, tmp_path):
    (tmp_path / "raw_orders.parquet").mkdir()
    assert collect_sorted(orders.daily_intake_monitor(spark, str(tmp_path))) == []


def test_stream_fails_on_missing_source(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="raw_orders.parquet"):
        orders.daily_intake_monitor(spark, str(tmp_path))


def test_stream_fails_on_existing_tables_without_checkpoint(
    spark, masters, target, tmp_path
):
    orders.daily_intake_monitor(spark, masters, target)
    copy = shutil.copytree(
        target, tmp_path / "copy", ignore=shutil.ignore_patterns("checkpoint")
    )
    with pytest.raises(MissingCheckpointError):
        orders.daily_intake_monitor(spark, masters, str(copy))


def test_uploads_are_staged_exactly_once(spark, sample, masters, target, monkeypatch):
    files = [
        tuple(row.values()) for row in run_sql(sample, "FROM export_files").to_pylist()
    ]
    files += [
        (-1, "stores.csv", None, at("2024-01-31 23:59")),
        (-2, "x", "", at("2024-02-01")),
    ]
    random.Random(1).shuffle(files)
    append_raw_file(masters, "export_files", files[:50])
    _crash_on_next_publish(monkeypatch, after_it=True)
    with pytest.raises(StreamingQueryException):
        ingest.ingest_files(spark, masters, target)
    append_raw_file(masters, "export_files", files[50:120])
    append_raw_file(masters, "export_files", files[120:])
    summary_df = ingest.ingest_files(
        spark, masters, target, TriggerConfig(files_per_batch=1)
    )

    loaded = Counter()
    rejected = Counter()
    records = Counter()
    for _, name, content, received_at in files:
        status, record_count, *_ = brute_force.validate_csv_file(name, content)
        group = name, received_at.date().replace(day=1)
        (loaded if status == "ok" else rejected)[group] += 1
        records[group] += record_count if status == "ok" else 0
    assert collect_sorted(summary_df) == sorted(
        (*g, loaded[g], rejected[g], records[g]) for g in records
    )
    staging_snapshot = Warehouse(spark, target).stg.current()
    for file_name in brute_force.COLUMN_COUNTS:
        expected = sum(
            count for (name, _), count in records.items() if name == file_name
        )
        assert staging_snapshot.read(Path(file_name).stem).count() == expected
