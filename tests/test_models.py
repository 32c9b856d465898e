"""Test that each model beats a baseline on held-out data and is free of target leakage."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import timedelta

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from tests import made_up_shop
from tests.support import assert_same, at, defined, run_sql, collect_sorted, write_raw
from tillstar.matching.linkage import learned_customer_linkage
from tillstar.models.behaviour_clusters import customer_behaviour_clusters
from tillstar.models.cancellation import order_cancellation_risk
from tillstar.models.customer_type import customer_type_inference
from tillstar.models.forecast import regional_revenue_forecast
from tillstar.models.recommendations import product_recommendations
from tillstar.models.repeat_purchase import repeat_purchase_prediction

TEST_QUARTER = "date_trunc('quarter', latest_date) - INTERVAL 3 MONTH"


@pytest.fixture(params=["shop", "sample"])
def raw(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def warehouse(request, raw, shop) -> str:
    return request.getfixturevalue(
        "shop_warehouse" if raw == shop else "sample_warehouse"
    )


def _to_indexed_pandas(data, key: str) -> pd.DataFrame:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    return table.to_pandas().set_index(key, verify_integrity=True).sort_index()


def _roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    n_pos, n_neg = labels.sum(), (~labels).sum()
    return (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def test_repeat_purchase_prediction_beats_constant_baseline(spark, raw, warehouse):
    query = f"""
        SELECT customer_id, max(epoch(full_date)) FILTER (full_date < {TEST_QUARTER}) AS last_seen,
            count_if(quarter_start = {TEST_QUARTER}) > 0 AS bought_again
        FROM result WHERE customer_id IS NOT NULL GROUP BY ALL HAVING last_seen IS NOT NULL
    """
    ground_truth = _to_indexed_pandas(defined(raw, "sales", query), "customer_id")
    predictions = _to_indexed_pandas(
        repeat_purchase_prediction(spark, warehouse), "customer_id"
    )
    labels = ground_truth.bought_again
    assert predictions.bought_again.equals(labels)
    assert ((predictions.probability - labels) ** 2).mean() <= 0.9 * labels.var(ddof=0)
    recency_auc = _roc_auc(ground_truth.last_seen, labels)
    assert _roc_auc(predictions.probability, labels) >= recency_auc - 0.03


def test_cancellation_risk_beats_store_rate_baseline(spark, raw, warehouse):
    ((test_start,),) = collect_sorted(
        defined(raw, "facts", f"SELECT max({TEST_QUARTER})::DATE FROM result")
    )
    query = "SELECT *, status = 'cancelled' AS cancelled FROM result WHERE order_date IS NOT NULL"
    orders = _to_indexed_pandas(defined(raw, "clean_orders", query), "order_id")
    predictions = _to_indexed_pandas(
        order_cancellation_risk(spark, warehouse), "order_id"
    )
    assert predictions.was_cancelled.equals(
        orders.cancelled[orders.order_date >= test_start]
    )
    assert predictions.probability.between(0, 1).all()

    labelled = orders.dropna(subset="cancelled").astype({"cancelled": bool})
    train = labelled[labelled.order_date < test_start]
    test = labelled[labelled.order_date >= test_start]
    store_rates = train.groupby("store_id").cancelled.mean()
    baseline_risk = test.store_id.map(store_rates).fillna(train.cancelled.mean())
    risk = predictions.probability[test.index]
    labels = test.cancelled
    assert abs(risk.mean() - labels.mean()) <= 0.04
    assert _roc_auc(risk, labels) > _roc_auc(baseline_risk, labels)


def test_recommendations_exclude_past_purchases_and_beat_popularity_baseline(
    spark, raw, warehouse
):
    query = f"""
        SELECT DISTINCT customer_id, product_id, full_date < {TEST_QUARTER} FROM result
        WHERE customer_id IS NOT NULL AND product_id IS NOT NULL AND full_date IS NOT NULL
    """
    train_items = defaultdict(set)
    test_items = defaultdict(set)
    buyer_counts = defaultdict(int)
    for customer, product, is_training in collect_sorted(defined(raw, "sales", query)):
        (train_items if is_training else test_items)[customer].add(product)
        buyer_counts[product] += is_training
    popular = sorted(
        (p for p in buyer_counts if buyer_counts[p]),
        key=lambda p: (-buyer_counts[p], p),
    )
    best_sellers = {
        c: [p for p in popular if p not in items][:5]
        for c, items in train_items.items()
    }

    recommendations = collect_sorted(product_recommendations(spark, warehouse))
    expected_ranks = [
        (c, i + 1) for c in sorted(train_items) for i in range(len(best_sellers[c]))
    ]
    assert [row[:2] for row in recommendations] == expected_ranks
    assert len(
        {(customer, product) for customer, _, product, _ in recommendations}
    ) == len(recommendations)
    for customer, _, product, is_hit in recommendations:
        assert buyer_counts[product] and product not in train_items[customer]
        assert is_hit == (product in test_items[customer])
    baseline_hits = sum(
        len(test_items[customer] & set(items))
        for customer, items in best_sellers.items()
    )
    assert sum(is_hit for *_, is_hit in recommendations) > baseline_hits


def test_forecast_error_does_not_exceed_weekday_mean_baseline(spark, raw, warehouse):
    query = """
        SELECT region, full_date, latest_date, coalesce(sum(line_total), 0) FROM result
        WHERE region IS NOT NULL AND full_date IS NOT NULL GROUP BY ALL
    """
    daily_rows = collect_sorted(defined(raw, "sales", query))
    revenue = defaultdict(
        int, {(region, day): amount for region, day, _, amount in daily_rows}
    )
    test_start = daily_rows[0][2] - timedelta(27)
    regions = sorted({region for region, day in revenue if day < test_start})
    expected_keys = [
        (region, test_start + timedelta(offset))
        for region in regions
        for offset in range(28)
    ]

    forecasts = collect_sorted(regional_revenue_forecast(spark, warehouse))
    assert [row[:3] for row in forecasts] == [
        (*key, revenue[key]) for key in expected_keys
    ]
    error = baseline_error = 0
    for region, day, actual, forecast in forecasts:
        first_same_weekday = test_start + timedelta((day - test_start).days % 7)
        weekday_mean = (
            sum(
                revenue[region, first_same_weekday - timedelta(weeks=n)]
                for n in range(1, 9)
            )
            / 8
        )
        assert forecast >= 0
        error += abs(forecast - float(actual))
        baseline_error += abs(float(weekday_mean) - float(actual))
    assert error <= baseline_error


def test_clusters_are_compact_converged_and_ordered_by_revenue(spark, raw, warehouse):
    clustered = customer_behaviour_clusters(spark, warehouse).toArrow()
    feature_cols = ["recency_days", "order_count", "revenue"]
    expected = defined(raw, "customer_rfm_scores").select(
        ["customer_id", *feature_cols]
    )
    assert_same(clustered.drop_columns("cluster"), expected)

    customers = clustered.to_pandas()
    features = np.log1p(customers[feature_cols].astype(float).clip(lower=0))
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(customers.cluster).mean()
    assert (
        list(centroids.index) == [1, 2, 3] and centroids.revenue.is_monotonic_decreasing
    )
    distances = ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assigned_distances = distances[np.arange(len(customers)), customers.cluster - 1]
    assert (assigned_distances == distances.min(axis=1)).mean() >= 0.98
    assert assigned_distances.sum() <= (features.to_numpy() ** 2).sum() / 2


def test_customer_type_inference_beats_majority_class_baseline(spark, raw, warehouse):
    query = "SELECT DISTINCT customer_id, customer_type FROM result WHERE customer_id IS NOT NULL"
    types = _to_indexed_pandas(
        defined(raw, "sales", query), "customer_id"
    ).customer_type
    train_mask = types.notna() & (types.index % 5 != 0)
    predictions = _to_indexed_pandas(
        customer_type_inference(spark, warehouse), "customer_id"
    )
    assert predictions.known_type.equals(types[~train_mask])
    assert set(predictions.predicted_type) <= set(types[train_mask])
    held_out = predictions.dropna(subset="known_type")
    baseline_errors = (held_out.known_type != types[train_mask].mode()[0]).sum()
    assert (
        held_out.known_type != held_out.predicted_type
    ).sum() <= 0.75 * baseline_errors


@pytest.mark.parametrize(
    "model, outcome, held_out_from",
    [
        (repeat_purchase_prediction, "bought_again", "2025-10-01"),
        (order_cancellation_risk, "was_cancelled", "2025-10-01"),
        (product_recommendations, "is_hit", "2025-10-01"),
        (regional_revenue_forecast, "actual", "2026-01-14"),
    ],
)
def test_held_out_orders_do_not_leak_into_training(
    spark, shop_warehouse, tmp_path, model, outcome, held_out_from
):
    def flip_held_out_status(row: tuple) -> tuple:
        status = "fulfilled" if row[4] == "cancelled" else "cancelled"
        return (*row[:4], status, row[5]) if row[5] >= at(held_out_from) else row

    tables = made_up_shop.tables()
    modified_source = write_raw(
        tmp_path, **{**tables, "orders": map(flip_held_out_status, tables["orders"])}
    )
    original = model(spark, shop_warehouse).toArrow()
    modified = model(spark, modified_source).toArrow()
    assert collect_sorted(modified) != collect_sorted(original)
    assert_same(modified.drop_columns(outcome), original.drop_columns(outcome))


def test_held_out_customer_types_do_not_leak_into_training(
    spark, shop_warehouse, tmp_path
):
    tables = made_up_shop.tables()
    held_out_ids = {
        str(customer_id) for customer_id in range(0, made_up_shop.NUM_CUSTOMERS + 1, 5)
    }
    relabelled = [
        (*row[:4], "Other") if row[0] in held_out_ids else row
        for row in tables["customers"]
    ]
    modified_source = write_raw(tmp_path, **{**tables, "customers": relabelled})
    original_df, modified_df = (
        customer_type_inference(spark, source)
        for source in (shop_warehouse, modified_source)
    )
    assert_same(modified_df.drop("known_type"), original_df.drop("known_type"))


def test_clustering_handles_fewer_distinct_points_than_clusters(spark, tmp_path):
    names = ["Ada", "Bo", "Cy"]
    source = write_raw(
        tmp_path,
        customers=[(str(n), name, None, None, None) for n, name in enumerate(names)],
        orders=[
            (str(n), name, None, "2024-01-01", "sent") for n, name in enumerate(names)
        ],
        order_items=[
            (str(n), str(n), None, "1", price) for n, price in enumerate("191")
        ],
    )
    clusters_df = customer_behaviour_clusters(spark, source).select(
        "customer_id", "cluster"
    )
    assert collect_sorted(clusters_df) == [(0, 2), (1, 1), (2, 2)]


def test_linkage_matches_corrupted_names_to_customers(spark, shop, tmp_path):
    """Corrupt a sample of customer names and use the original orders as ground truth."""
    rng = random.Random(9)
    tables = made_up_shop.tables()
    ground_truth = dict(
        collect_sorted(
            defined(shop, "clean_orders").select(["order_id", "customer_id"])
        )
    )
    orders, corruptions = list(tables["orders"]), {}
    for index in rng.sample(range(5000), 600):
        order_nr, name, *rest = orders[index]
        given_name, family_name = sorted(name.split(), key=len)
        variants = {
            "abbreviated": f"{given_name} {family_name[0]}.",
            "mistyped": f"{given_name} {family_name[:-1]}q",
            "same": f"{family_name}, {given_name}",
        }
        corruptions[int(order_nr)] = rng.choice(list(variants))
        orders[index] = (order_nr, variants[corruptions[int(order_nr)]], *rest)

    source = write_raw(tmp_path, **{**tables, "orders": orders})
    links = _to_indexed_pandas(learned_customer_linkage(spark, source), "order_id")
    assert links.linked_customer_id.isna().equals(links.candidates == 0)
    held_out = links.loc[list(corruptions)]
    is_correct = held_out.linked_customer_id == held_out.index.map(ground_truth)
    assert is_correct[held_out.candidates == 1].all()
    ambiguous = held_out[held_out.candidates > 1]
    assert is_correct[ambiguous.index].mean() > 3 * (1 / ambiguous.candidates).mean()
    assert abs(ambiguous.probability.mean() - is_correct[ambiguous.index].mean()) < 0.1
    assert held_out.probability.between(0, 1).all()


def test_linkage_beats_last_row_baseline_on_shared_names(spark, samples, tmp_path):
    """Hold out half of the card scans as ground truth for who placed each order."""
    source = str(samples / "sf0.1")
    scans_query = "FROM raw_card_scans WHERE try_cast(order_nr AS BIGINT) % 2 = "
    pq.write_table(
        run_sql(source, scans_query + "0"), tmp_path / "raw_card_scans.parquet"
    )
    select_ids = "SELECT try_cast(order_nr AS BIGINT), try_cast(customer_id AS BIGINT) "
    ground_truth = dict(collect_sorted(run_sql(source, select_ids + scans_query + "1")))

    links_df = learned_customer_linkage(spark, source, scans=str(tmp_path))
    ambiguous = [
        row
        for row in links_df.collect()
        if row.assigned_customer_id and row.order_id in ground_truth
    ]
    assert len(ambiguous) > 100 and not any(row.by_card for row in ambiguous)
    baseline_errors = sum(
        row.assigned_customer_id != ground_truth[row.order_id] for row in ambiguous
    )
    assert (
        sum(row.linked_customer_id != ground_truth[row.order_id] for row in ambiguous)
        < baseline_errors / 2
    )


def test_customer_type_inference_predicts_rarest_of_many_classes(spark, tmp_path):
    labels = [label for label in range(1, 26) for _ in range(10 if label == 25 else 30)]
    source = write_raw(
        tmp_path,
        customers=[
            (str(n), f"C{n}", None, None, f"Type {label}")
            for n, label in enumerate(labels)
        ],
        orders=[
            (str(n), f"C{n}", None, "2024-01-01", "sent") for n in range(len(labels))
        ],
        order_items=[
            (str(n), str(n), None, str(label), "1") for n, label in enumerate(labels)
        ],
    )
    predictions_df = customer_type_inference(spark, source).select(
        "known_type", "predicted_type"
    )
    assert set(collect_sorted(predictions_df)) == {
        (f"Type {label}",) * 2 for label in labels
    }
