"""Test reports on a synthetic shop against expected rows calculated by hand from their rules."""

from __future__ import annotations

from datetime import date, timedelta

import pytest

from tests.support import at, sort_rows, collect_sorted, write_raw
from tests.test_refresh import SHOP_TABLES
from tillstar.jobs import discover_jobs
from tillstar.plans.refresh import full_refresh
from tillstar.reports.revenue import like_for_like_growth

# SHOP_TABLES plus a duplicate customer name, a late-arriving order, an older order and a few
# more data quality issues.
TABLES = {
    **SHOP_TABLES,
    "customers": [
        ("4", "Brül Ada", "Aby", "1/2/2020", None),
        *SHOP_TABLES["customers"],
    ],
    "orders": [
        *SHOP_TABLES["orders"],
        ("8", "Ada Brül", "1", "2024-09-30", "sent", at("2024-10-01")),
        ("9", "Cato Dunn", "2", "2023-12-30", "sent", at("2023-12-30")),
        ("10", "Cato Dün", "3", "soon", "sent"),
    ],
    "order_items": [
        *SHOP_TABLES["order_items"],
        ("13", "8", "Rake", "1", "1"),
        ("14", "8", "Pot", "1", "5"),
        ("15", "9", "Rake", "2", "10", at("2023-12-31 23:59")),
        ("16", "1", "Rake", "x", "1"),
        ("17", "99", " rake", "3", "1"),
    ],
}
Q4_2023 = date(2023, 10, 1)
Q1 = date(2024, 1, 1)
Q3 = date(2024, 7, 1)
Q4 = date(2024, 10, 1)
REGISTRATION_DATE = date(2020, 2, 1)

# For large results, only the rows matching these filters are compared.
RESULT_FILTERS = {
    "reports.daily_revenue_calendar": (
        "full_date IN ('2024-10-06', '2024-10-07', '2024-10-08', '2025-01-01') AND revenue_7d > 0"
    ),
    "reports.order_totals": "order_id IN (3, 4, 7, 10)",
    "reports.store_cancellation_rates": "store_id = 1",
    "reports.top_products_every_quarter": "quarter_start >= '2024-10-01'",
    "reports.sales_wide_export": "item_id = 12",
    "quality.column_profile": "column_name IN ('product', 'region')",
    "quality.default_value_impact": "month_start >= '2024-10-01'",
    "quality.monthly_revenue_restatement": "month_start < '2024-10-01'",
}
EXPECTED = {
    "reports.revenue_subtotals_by_store": [
        ("store", 2023, "West", 2, 20, 1, 1),
        ("store", 2024, "North", 1, 47, 3, 1),
        ("store", 2024, "West", 2, 25, 2, 2),
        ("region", 2023, "West", None, 20, 1, 1),
        ("region", 2024, "North", None, 47, 3, 1),
        ("region", 2024, "West", None, 25, 2, 2),
        ("year", 2023, None, None, 20, 1, 1),
        ("year", 2024, None, None, 72, 5, 3),
        ("total", None, None, None, 92, 6, 3),
    ],
    "reports.daily_revenue_calendar": [
        ("North", date(2024, 10, 6), 0, 27, 47),
        ("North", date(2024, 10, 7), 0, 21, 47),
        ("West", date(2025, 1, 1), 0, 25, 0),
    ],
    "reports.like_for_like_growth": [
        ("West", date(2024, 12, 1), 1, 25, 20, 0.25, False)
    ],
    "reports.weekday_sales_by_customer_type": [
        ("Trade", "Sunday", 1, 2, 20, 20),
        ("Trade", "Monday", 1, 2, 6, 6),
        ("Trade", "Tuesday", 1, 4, 21, 21),
        ("Household", "Monday", 1, 1, 0, 0),
        (None, "Tuesday", 1, 3, 25, 25),
        (None, "Saturday", 1, 2, 20, 20),
    ],
    "reports.order_totals": [
        (3, date(2024, 12, 31), "sent", 3, 2, 0, 3, 25),
        (4, date(2024, 11, 11), "sent", 1, 1, 1, 1, None),
        (7, date(2024, 10, 2), "sent", 1, 0, 0, 1, 3),
        (10, None, "sent", 0, 0, 0, 0, None),
    ],
    "reports.store_cancellation_rates": [
        (1, Q1, "North", 1, 0, 0, 0),
        (1, Q3, "North", 1, 0, 0, 0),
        (1, Q4, "North", 2, 0, 1, 0),
        (1, date(2025, 1, 1), "North", 1, 1, 0, 100),
    ],
    "reports.top_products_every_quarter": [
        (Q4, "North", "Pot", 10, 1, 1),
        (Q4, "North", "Rake", 10, 1, 2),
        (Q4, "North", "Seed", 1, 3, None),
        (Q4, "West", "Quote", None, 1, None),
        (Q4, "West", "Rake", 20, 2, None),
        (Q4, "West", "Pot", 5, 3, None),
    ],
    "reports.category_quarterly_growth": [
        ("Garden", Q4_2023, 20, None, None, None, None),
        ("Garden", Q1, 20, 20, None, 0, None),
        ("Garden", Q3, 6, None, None, None, None),
        ("Garden", Q4, 46, 6, 20, 40 / 6, 26 / 20),
        ("Service", Q4, 0, None, None, None, None),
    ],
    "reports.product_margin": [
        (10, "Garden", 1, 1, 0, 0.5, 0.5),
        (20, "Garden", 4, 20, 3, None, None),
        (30, "Garden", 8, 71, 0, 39, 39 / 71),
        (40, "Service", 1, 0, 1, None, None),
    ],
    "reports.product_abc_classes": [
        (30, 71, 1, 71 / 92, "A"),
        (20, 20, 2, 91 / 92, "A"),
        (10, 1, 3, 1, "C"),
    ],
    "reports.customer_segment_migration": [
        ("High Value", "Low Value", 1, 20, 25),
        ("Inactive", "High Value", 1, 0, 0),
        ("Inactive", "Mid Value", 1, 0, 47),
    ],
    "reports.customer_lifetime_summary": [
        (4, 0, 0, 0, 0, None, None, None),
        (5, 2, 45, 2, 1, date(2023, 12, 30), date(2024, 12, 31), 1428),
        (6, 1, 0, 1, 1, date(2024, 11, 11), date(2024, 11, 11), None),
        (7, 3, 47, 3, 2, date(2024, 3, 31), Q4, 1520),
        (8, 0, 0, 0, 0, None, None, None),
    ],
    "reports.customer_cohort_retention": [
        (cohort, quarters, 1, 1, 100)
        for cohort, quarters in [
            (Q4_2023, 0),
            (Q4_2023, 4),
            (Q1, 0),
            (Q1, 2),
            (Q1, 3),
            (Q4, 0),
        ]
    ],
    "reports.customer_rfm_scores": [
        (5, 8, 2, 45, 4, 2, 2),
        (6, 58, 1, 0, 2, 1, 1),
        (7, 99, 3, 47, 1, 4, 4),
    ],
    "reports.product_pair_affinity": [(20, 30, 3, 3, 5, 1, 3 / 5, 18 / 15)],
    "reports.product_affinity_groups": [
        (10, 10, 1),
        (20, 20, 2),
        (30, 20, 2),
        (40, 40, 1),
    ],
    "reports.frequent_product_sets": [("20,30", 2, 3)],
    "reports.sales_wide_export": [
        (12, 99, *[None] * 6, 30, "Rake", "Garden", *[None] * 3, 1, 10, 10)
    ],
    "quality.column_profile": [
        ("raw_order_items", "product", 18, 0, 0, 0, 1, 6, 8),
        ("raw_stores", "region", 4, 2, 0, 0, 0, 1, 5),
    ],
    "quality.date_formats": [
        ("raw_customers", "blank", 2, None, None, 0),
        ("raw_customers", "dot", 1, REGISTRATION_DATE, REGISTRATION_DATE, 1),
        ("raw_customers", "iso", 1, REGISTRATION_DATE, REGISTRATION_DATE, 0),
        ("raw_customers", "slash", 1, REGISTRATION_DATE, REGISTRATION_DATE, 1),
        ("raw_orders", "dot", 1, date(2024, 12, 31), date(2024, 12, 31), 0),
        ("raw_orders", "iso", 7, date(2023, 12, 30), date(2025, 1, 8), 0),
        ("raw_orders", "slash", 2, Q4, Q4, 2),
        ("raw_orders", "unreadable", 1, None, None, 0),
    ],
    "quality.duplicate_keys": [
        ("raw_stores", 1, 2, 1, 1, 10, 30),
        ("raw_stores", 2, 2, 1, 1, 20, 40),
        ("raw_orders", 2, 2, 1, 2, 20, 80),
        ("raw_order_items", 1, 2, 1, 2, 10, 130),
    ],
    "quality.conflicting_resends": [
        ("raw_orders", 80, "customer_name", "2", 20, "ada brül", "Ada Brül"),
        ("raw_orders", 80, "status", "2", 20, "fulfilled", "cancelled"),
        ("raw_order_items", 130, "qty", "1", 10, "2.0", "5.0"),
    ],
    "quality.resent_status_impact": [("fulfilled", "cancelled", 1, 21, -21)],
    "quality.rejected_rows": [("raw_order_items", 170, "unreadable", "qty", "x")],
    "quality.orphan_ids": [
        ("item_without_order", 99, 2),
        ("order_unknown_store", 3, 1),
        ("order_without_items", 10, 1),
    ],
    "quality.ambiguous_lookups": [("customer", "ada brül", 2, 7, 3)],
    "quality.unmatched_order_customers": [
        (7, "7", "No Account"),
        (10, "10", "Cato Dün"),
    ],
    "quality.unmatched_product_titles": [
        ("Unlisted", 1, 1, 1, None),
        ("rake", 1, 1, 3, 30),
    ],
    "quality.revenue_reconciliation": [
        ("no_order", 2, 0, 13),
        ("no_status", 1, 0, 90),
        ("cancelled", 1, 0, 90),
        ("no_store", 1, 0, 3),
        ("complete", 11, 1, 92),
        *[(bucket, 0, 0, 0) for bucket in ("no_date", "no_product", "no_customer")],
    ],
    "quality.default_value_impact": [
        (date(2024, 10, 1), 4, 24, 1, 10, 0, 0),
        (date(2024, 11, 1), 1, 0, 0, 0, 1, 0),
        (date(2024, 12, 1), 3, 25, 0, 0, 3, 25),
    ],
    "quality.monthly_revenue_restatement": [
        (date(2023, 12, 1), 20, 0, 20, 0),
        (date(2024, 3, 1), 20, 0, 20, 0),
        (date(2024, 9, 1), 0, 6, 6, 2),
    ],
    "quality.price_outlier_lines": [(13, 30, 1, 10, "low")],
    "matching.fuzzy_customer_match": [(7, 0, None, None), (10, 1, 5, 1)],
    "matching.customer_duplicate_clusters": [
        (4, 4, 2),
        (5, 5, 1),
        (6, 6, 1),
        (7, 4, 2),
        (8, 8, 1),
    ],
}


@pytest.fixture(scope="module")
def published(spark, tmp_path_factory) -> str:
    base_dir = tmp_path_factory.mktemp("by-hand")
    full_refresh(
        spark, write_raw(base_dir / "raw", **TABLES), str(base_dir / "warehouse")
    )
    return str(base_dir / "warehouse")


@pytest.mark.parametrize("job", EXPECTED)
def test_job_returns_expected_rows(spark, published, job):
    actual_df = discover_jobs()[job](spark, published).where(
        RESULT_FILTERS.get(job, "true")
    )
    assert collect_sorted(actual_df) == sort_rows(EXPECTED[job])


def test_constant_daily_sales_show_no_growth_in_partial_month(spark, tmp_path):
    days = [date(2022, 1, 1) + timedelta(offset) for offset in range(365 + 31 + 17)]
    source = write_raw(
        tmp_path,
        stores=SHOP_TABLES["stores"],
        orders=[
            (str(n), "Anyone", "1", day.isoformat(), "sent")
            for n, day in enumerate(days)
        ],
        order_items=[(str(n), str(n), None, "1", "10") for n in range(len(days))],
    )
    assert collect_sorted(like_for_like_growth(spark, source)) == [
        ("North", date(2023, 1, 1), 1, 310, 310, 0, False),
        ("North", date(2023, 2, 1), 1, 170, 170, 0, True),
    ]
