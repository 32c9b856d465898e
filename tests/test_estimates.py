"""Test that approximate reports stay within their error bounds of the exact results."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict
from math import ceil

import pytest

from tests.support import assert_same, defined, collect_sorted
from tillstar.reports import estimates
from tillstar.reports.customers import SEGMENTS


@pytest.fixture(params=["shop", "sample"])
def tables(request) -> tuple[str, str]:
    """Return the paths of the raw tables (for exact results) and the warehouse built from them."""
    name = request.param
    return request.getfixturevalue(name), request.getfixturevalue(f"{name}_warehouse")


def test_active_customers(spark, tables):
    raw, warehouse = tables
    query = """
        SELECT region, quarter_start, count(*), count(DISTINCT customer_id) FROM result
        WHERE full_date IS NOT NULL AND customer_id IS NOT NULL AND region IS NOT NULL
        GROUP BY CUBE (region, quarter_start)
    """
    estimated = collect_sorted(estimates.approx_active_customers(spark, warehouse))
    exact = collect_sorted(defined(raw, "sales", query))
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    for (*_, estimated_count), (*_, exact_count) in zip(estimated, exact):
        assert abs(estimated_count - exact_count) <= max(2, 0.05 * exact_count)


def test_order_value_quantiles(spark, tables):
    raw, warehouse = tables
    query = """
        SELECT region, year, sum(line_total) FROM result
        WHERE year IS NOT NULL AND region IS NOT NULL AND line_total IS NOT NULL
        GROUP BY region, year, order_id
    """
    order_values = defaultdict(list)
    for region, year, value in collect_sorted(defined(raw, "sales", query)):
        order_values[region, year].append(value)
    estimated = collect_sorted(estimates.approx_order_value_quantiles(spark, warehouse))
    assert [row[:3] for row in estimated] == [
        (*key, len(values)) for key, values in order_values.items()
    ]
    for region, year, count, *quantiles in estimated:
        sorted_values = order_values[region, year]
        tolerance = count / 200 + 1
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            first = bisect_left(sorted_values, value) + 1
            last = bisect_right(sorted_values, value)
            assert (
                first <= last
                and first - tolerance <= probability * count <= last + tolerance
            )


def test_value_segments(spark, tables):
    raw, warehouse = tables
    exact = defined(raw, "customer_value_segments").to_pylist()
    exact.sort(
        key=lambda row: (
            SEGMENTS.index(row["segment"]),
            _descending_sort_key(row["total_revenue"]),
        )
    )
    tolerance = ceil(len(exact) / 100)
    allowed_segments = defaultdict(set)
    for rank, row in enumerate(exact):
        neighbors = exact[max(rank - tolerance, 0) : rank + tolerance + 1]
        allowed_segments[row["total_revenue"]] |= {
            neighbor["segment"] for neighbor in neighbors
        }

    estimated = collect_sorted(
        estimates.approx_customer_value_segments(spark, warehouse)
    )
    revenues = {row["customer_id"]: row["total_revenue"] for row in exact}
    assert [row[:2] for row in estimated] == sorted(revenues.items())
    assert all(
        segment in allowed_segments[revenue] for _, revenue, segment in estimated
    )
    assignments = sorted(
        {
            (_descending_sort_key(revenue), SEGMENTS.index(s))
            for _, revenue, s in estimated
        }
    )
    assert len(assignments) == len(allowed_segments)
    assert [segment for _, segment in assignments] == sorted(
        segment for _, segment in assignments
    )


def test_frequent_pairs(spark, tables):
    raw, warehouse = tables
    assert_same(
        estimates.approx_frequent_pairs(spark, warehouse),
        defined(raw, "frequent_pairs"),
    )


def _descending_sort_key(revenue) -> float:
    return float("-inf") if revenue is None else -float(revenue)
