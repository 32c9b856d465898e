"""Query plan and data skew tests that verify the jobs scale to large datasets."""

from __future__ import annotations

import re
from dataclasses import replace
from statistics import median

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, spark_partition_id

from tests.support import executed_plan, settings, collect_sorted
from tillstar.incremental.keyed import range_partition_by_id, filter_by_ids
from tillstar.operators.components import connected_components
from tillstar.operators.dedupe import pre_dedupe_hot_keys
from tillstar.operators.frames import create_small_dataframe
from tillstar.operators.joins import join_lookup, join_spread
from tillstar.operators.ranking import number_in_partition_order
from tillstar.operators.staging import stage
from tillstar.plans import cleaning, star_schema, survivors
from tillstar.plans.mart import CleanedMart, StarMart, open_mart
from tillstar.plans.silver import CleanedTables
from tillstar.reports.customers import multi_quarter_customer_share, recent_revenue
from tillstar.reports.revenue import revenue_over_time
from tillstar.sources.layouts import ORDER_ITEMS, ORDERS
from tillstar.sources.warehouse import Warehouse

pytestmark = pytest.mark.usefixtures("spread_out")

NUM_ROWS = 300_000


def _shuffle_keys(plan: str) -> list[str]:
    return sorted(re.findall(r"Exchange hashpartitioning\((\w+)", plan))


def test_pre_dedupe_keeps_first_row_per_key_and_drops_most_hot_key_duplicates(spark):
    key_expr = "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN ' hot' ELSE string(id DIV 6) END AS key"
    input_df = spark.range(NUM_ROWS).selectExpr(
        key_expr, f"{NUM_ROWS} - id AS position"
    )
    deduped_df = pre_dedupe_hot_keys(input_df, "key", "position")
    min_positions = (
        df.groupBy("key").agg(F.min("position")) for df in (deduped_df, input_df)
    )
    assert collect_sorted(next(min_positions)) == collect_sorted(next(min_positions))
    assert deduped_df.where("key LIKE '%hot'").count() < NUM_ROWS / 20


@pytest.mark.parametrize("hot_key", ["'7'", "' 007'", "'junk'", "'junk ' || id"])
def test_order_deduplication_avoids_partition_skew(spark, hot_key):
    raw_df = spark.range(NUM_ROWS).selectExpr(
        "id AS line_no",
        f"if(id % 3 = 0, {hot_key}, string(id)) AS order_nr",
        *(f"'' AS {column}" for column in ORDERS.payload),
        "timestamp_seconds(0) AS received_at",
    )
    typed_df = CleanedTables.of(spark, {ORDERS.table: raw_df}).typed(
        ORDERS, look_up=False
    )
    assert (
        typed_df.groupBy("order_id", "spelling").count().agg(F.max("count")).first()[0]
        < NUM_ROWS / 30
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        partition_counts = (
            survivors.validate_and_deduplicate(typed_df, ORDERS)
            .groupBy(spark_partition_id())
            .count()
        )
        assert partition_counts.agg(F.max("count")).first()[0] < NUM_ROWS / 12


def test_order_item_cleaning_uses_one_shuffle_and_one_sort(spark, shop):
    plan = executed_plan(
        CleanedTables.from_raw(spark, shop).table(ORDER_ITEMS, look_up=False)
    )
    assert [key for key in _shuffle_keys(plan) if key != "hot_key"] == ["home"]
    assert len(re.findall(r"\bSort \[", plan)) == 1


def test_revenue_from_raw_data_shuffles_orders_once_and_skips_lookups(spark, shop):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = executed_plan(revenue_over_time(spark, shop))
    assert [key for key in _shuffle_keys(plan) if key == "order_id"] == ["order_id"] * 2
    read_schemas = " ".join(re.findall(r"ReadSchema: (\S+)", plan))
    assert "price" in read_schemas
    assert not re.search("product|title|customer_id|received_at", read_schemas)


def test_revenue_from_star_schema_uses_predicate_pushdown(spark, shop_warehouse):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = executed_plan(revenue_over_time(spark, shop_warehouse))
    assert "Not(EqualTo(order_status,cancelled))" in plan
    assert (
        "struct<date_key:bigint,order_status:string,line_total:decimal(10,2)>" in plan
    )


def test_customer_count_does_not_scan_customer_dimension(spark, shop_warehouse):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = executed_plan(multi_quarter_customer_share(spark, shop_warehouse))
    assert "fact_sales" in plan and "dim_customer" not in plan


def test_skew_join_splits_hot_key_with_aggregated_lookup(spark):
    skewed_df = spark.range(0, 30_000, 1, 6).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "rand(1)"
    )
    lookup = spark.range(30_000).groupBy((col("id") % 1000).alias("key")).count()
    skew_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with settings(spark, skew_conf):
        assert "skew=true" in executed_plan(join_lookup(skewed_df, lookup, "key"))


def _assert_no_join_skew(spark, build_df) -> None:
    """Assert that no partition of the final join exceeds three times the median row count."""
    with settings(spark, {"spark.sql.shuffle.partitions": "32"}):
        row_counts = [
            count
            for _, count in build_df().groupBy(spark_partition_id()).count().collect()
        ]
    assert (
        sum(row_counts) == NUM_ROWS
        and len(row_counts) == 32
        and max(row_counts) <= 3 * median(row_counts)
    )


@pytest.mark.parametrize("hot_name", ["'Buyer 7'", "'Walk In'", "NULL"])
def test_customer_name_lookup_avoids_join_skew(spark, hot_name):
    raw_df = spark.range(NUM_ROWS).selectExpr(
        "id AS line_no",
        "string(id) AS order_nr",
        f"if(id % 3 = 0, {hot_name}, 'Buyer ' || id % 5000) AS customer_name",
        *(f"'' AS {column}" for column in ORDERS.payload[1:]),
        "timestamp_seconds(0) AS received_at",
    )
    customers = spark.range(5000).selectExpr(
        "id line_no", "id customer_id", "'Buyer ' || id name"
    )
    lookup = stage(cleaning.customer_lookup(customers), "ids")
    _assert_no_join_skew(spark, lambda: cleaning.type_orders(raw_df, lookup))


@pytest.mark.parametrize("hot_customer", ["7", "NULL"])
def test_salted_join_avoids_skew_and_matches_every_row(spark, hot_customer):
    orders = spark.range(NUM_ROWS).selectExpr(
        "id", f"if(id % 3 = 0, {hot_customer}, id) AS customer"
    )
    customers = spark.range(NUM_ROWS).selectExpr("id AS customer", "-id AS found")
    _assert_no_join_skew(
        spark, lambda: join_spread(orders, customers, "customer", "id")
    )
    joined_df = join_spread(orders, customers, "customer", "id")
    assert joined_df.where("found <=> -customer").count() == NUM_ROWS


@pytest.mark.parametrize("hot_customer", ["7", "NULL"])
def test_fact_to_customer_dimension_join_avoids_skew(
    spark, shop_warehouse, hot_customer
):
    facts = spark.range(NUM_ROWS).selectExpr(
        f"if(id % 3 = 0, {hot_customer}, id) AS customer_key",
        *(
            f"id AS {column}"
            for column in star_schema.FACT_COLUMNS
            if column != "customer_key"
        ),
    )
    mart = StarMart(Warehouse(spark, shop_warehouse).gold.current(), facts)
    _assert_no_join_skew(spark, lambda: mart.lines("full_name"))


@pytest.mark.parametrize("hub", [0, NUM_ROWS - 3])
def test_connected_components_avoids_skew_on_large_component(spark, hub):
    edges = spark.range(0, NUM_ROWS, 3).selectExpr("id", f"{hub}L AS hub")
    is_correct = f"if(node % 3 = 0, component = 0 AND size = {NUM_ROWS // 3}, size = 1)"
    _assert_no_join_skew(
        spark,
        lambda: connected_components(spark.range(NUM_ROWS), edges).where(is_correct),
    )


def test_salting_cleaned_orders_preserves_customer_matches(spark, shop_warehouse):
    cleaned = CleanedTables.open(spark, shop_warehouse)
    hot_customer_id, name = (
        cleaned.stored["customers"].select("customer_id", "name").first()
    )
    orders = spark.range(NUM_ROWS).selectExpr(
        "id AS order_id",
        f"if(id % 3 = 0, {hot_customer_id}L, NULL) AS customer_id",
        "id AS store_id",
        "date(NULL) AS order_date",
        "'' AS status",
    )
    mart = CleanedMart(
        replace(cleaned, stored={**cleaned.stored, ORDERS.table: orders})
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "8"}):
        lines = mart.lines("full_name").where(col("order_id").between(0, NUM_ROWS - 1))
        assert re.search(
            r"hashpartitioning\(customer_key#\w+, _lane", executed_plan(lines)
        )
    name_rows = lines.selectExpr("order_id % 3 = 0", "full_name").distinct().collect()
    assert set(map(tuple, name_rows)) == {(True, name), (False, None)}


def test_fact_lines_are_numbered_in_place_and_shuffled_once(spark, shop_warehouse):
    cleaned = CleanedTables.open(spark, shop_warehouse)
    dimensions = Warehouse(spark, shop_warehouse).gold.current()
    repartitioned_df = star_schema.fact_lines(cleaned.table(ORDER_ITEMS)).repartition(5)
    lines, row_count = number_in_partition_order(repartitioned_df, "sales_key")
    assert collect_sorted(lines.select("sales_key")) == list(
        zip(range(1, row_count + 1))
    )
    assert not re.search("Exchange|Join", executed_plan(lines))

    keyed_df = star_schema.with_product_keys(
        lines, lambda name: broadcast(dimensions.read(name))
    )
    facts = star_schema.with_order_keys(
        keyed_df, cleaned.table(ORDERS), dimensions.read, lines
    )
    order_join_keys = ["customer_id", "full_date", "order_id", "store_id"]
    assert _shuffle_keys(executed_plan(facts)) == sorted(order_join_keys * 2)


def test_period_reports_prune_month_partitions(spark, shop_warehouse):
    mart = open_mart(spark, shop_warehouse)
    reports = {
        "2025-02-01": recent_revenue(mart, 12),
        "2025-09-01": mart.recent(5).amounts(),
    }
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        for first_month, df in reports.items():
            partition_filter = (
                rf"PartitionFilters: \[[^\]]*order_month#\d+ >= {first_month}"
            )
            assert re.search(partition_filter, executed_plan(df))


def test_filter_by_ids_avoids_full_scan_with_one_old_id(spark):
    many_files_conf = {
        "spark.sql.shuffle.partitions": "30",
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(spark, many_files_conf):
        log_df = stage(
            range_partition_by_id(spark.range(NUM_ROWS).repartition(4), "id"), "log"
        )
        ids = [-(2**63), 5, NUM_ROWS - 70, NUM_ROWS - 1, NUM_ROWS + 9, 2**63 - 1]
        matched_df = filter_by_ids(
            log_df, create_small_dataframe(spark, zip(ids), "id long"), "id"
        )
        assert sorted(row.id for row in matched_df.collect()) == ids[1:4]
    scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert 0 < scan.metrics().apply("numOutputRows").value() < NUM_ROWS / 8
