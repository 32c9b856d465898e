"""Test each job that has a reference SQL query against that query's result in DuckDB."""

from __future__ import annotations

import pytest

from tests.support import assert_same, assert_same_facts, defined, settings
from tillstar.jobs import discover_jobs

JOBS = discover_jobs()

# Jobs that build tables from raw data, mapped to their reference queries.
BUILD_JOBS = {
    "plans.full_refresh": "warehouse_inventory",
    "plans.strict_refresh": "strict_refresh_outcome",
    "plans.load_exports": "staged_exports",
    "plans.refresh_cleaned_layer": "cleaning_account",
    "plans.clean_stores": "clean_stores",
    "plans.clean_products": "clean_products",
    "plans.clean_customers": "clean_customers",
    "plans.clean_orders": "clean_orders",
    "plans.clean_order_items": "clean_order_items",
    "plans.refresh_star_schema": "star_schema_keys",
    "plans.dim_customer": "dim_customer",
    "plans.dim_product": "dim_product",
    "plans.dim_store": "dim_store",
    "plans.dim_date": "dim_date",
    "plans.fact_sales": "fact_sales",
    "plans.sql_analyses": "standing_analyses",
    "incremental.merge_delivery": "delivered_facts",
    "incremental.dim_customer_upsert": "dim_customer_upsert",
    "incremental.dim_customer_history": "dim_customer_history",
    "incremental.order_customer_versions": "order_customer_versions",
}
# Jobs that read either raw data or a published warehouse. Reference queries share their names.
QUERY_JOBS = [
    *(name for name in JOBS if name.startswith("reports.") and ".approx_" not in name),
    *(name for name in JOBS if name.startswith("quality.") and "uploads" not in name),
    "matching.fuzzy_customer_match",
    "matching.customer_duplicate_clusters",
]
REFERENCE_QUERIES = BUILD_JOBS | {name: name.partition(".")[2] for name in QUERY_JOBS}

NON_DEFAULT_SESSION_CONF = {
    "spark.sql.session.timeZone": "Pacific/Chatham",
    "spark.sql.ansi.enabled": "false",
    "spark.sql.maxConcurrentOutputFileWriters": "0",
}


def _assert_matches_reference(spark, job: str, source: str) -> None:
    assert_equal = assert_same_facts if job == "plans.fact_sales" else assert_same
    assert_equal(JOBS[job](spark, source), defined(source, REFERENCE_QUERIES[job]))


@pytest.mark.parametrize("job", REFERENCE_QUERIES)
def test_edge_cases_match_reference_with_non_default_config(
    spark, spread_out, shop, job
):
    with settings(spark, NON_DEFAULT_SESSION_CONF):
        _assert_matches_reference(spark, job, shop)


@pytest.mark.parametrize("job", BUILD_JOBS)
def test_build_job_matches_reference_on_sample(spark, samples, job):
    _assert_matches_reference(spark, job, str(samples / "sf0.001"))


@pytest.mark.parametrize("job", QUERY_JOBS)
def test_query_job_matches_reference_on_published_warehouse(
    spark, sample, sample_warehouse, job
):
    assert_same(
        JOBS[job](spark, sample_warehouse), defined(sample, REFERENCE_QUERIES[job])
    )
