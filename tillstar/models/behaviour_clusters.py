"""K-means clustering of customers by recency, frequency and revenue (RFM).

MLlib's k-means initialises by sampling partitions, so its results depend on the partitioning.
This implementation initialises centroids at fixed quantiles and uses decimal sums, which makes it
deterministic. Each iteration is a single aggregation that returns one row per cluster.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    expr,
    greatest,
    lit,
    log1p,
    try_divide,
)

from tillstar.operators.ranking import number_in_order
from tillstar.operators.staging import stage
from tillstar.plans.mart import open_mart
from tillstar.reports.customers import rfm_measures

# Maps each feature to its source measure. Revenue must be last: clusters are sorted by it.
_RFM_FEATURES = {
    "idle": "recency_days",
    "frequent": "order_count",
    "valuable": "revenue",
}
# Stop iterating once less than this fraction of customers would be reassigned.
CONVERGENCE_THRESHOLD = 0.004

Point = Sequence[float]


def customer_behaviour_clusters(
    spark: SparkSession, source: str, *, groups: int = 3
) -> DataFrame:
    """Return each buyer's RFM measures and ``cluster``, numbered by descending mean revenue.

    Measures are log-transformed and standardised. If there are fewer distinct points than
    ``groups``, each forms its own cluster.
    """
    buyers = rfm_measures(open_mart(spark, source))
    points = stage(_standardise_features(buyers), "rfm-points")
    centroids = _init_centroids(points, groups)
    if not centroids:
        return buyers.withColumn("cluster", lit(1))

    means, _ = _update_centroids(points, centroids, centroids)
    # Every reassignment lowers the sum of squared distances, so the loop terminates.
    while True:
        next_means, reassigned_fraction = _update_centroids(points, means, centroids)
        if reassigned_fraction < CONVERGENCE_THRESHOLD or len(next_means) < len(means):
            break
        centroids, means = means, next_means

    clusters_by_revenue = sorted(range(len(means)), key=lambda i: -means[i][-1])
    cluster = array_position(
        lit(clusters_by_revenue), _nearest_centroid(centroids)
    ).cast("int")
    return points.select(*buyers.columns, cluster.alias("cluster"))


def _standardise_features(buyers: DataFrame) -> DataFrame:
    log_features = {
        feature: log1p(greatest(measure, lit(0)))
        for feature, measure in _RFM_FEATURES.items()
    }
    moments = buyers.agg(
        *(
            array(
                _deterministic_mean(x), _deterministic_mean(x * x), F.max(x) - F.min(x)
            )
            for x in log_features.values()
        )
    ).first()
    scaled_features = {}
    for (feature, log_value), (mean, mean_square, value_range) in zip(
        log_features.items(), moments
    ):
        variance = mean_square - mean**2 if value_range else 0
        scaled_features[feature] = (
            (log_value - mean) / math.sqrt(variance) if variance > 0 else lit(0.0)
        )
    return buyers.withColumns(scaled_features)


def _init_centroids(points: DataFrame, num_clusters: int) -> list[Point]:
    """Select distinct points at evenly spaced engagement quantiles as the initial centroids."""
    engagement = expr("frequent + valuable - idle")
    ranked, count = number_in_order(
        points.select(*_RFM_FEATURES).distinct(), [engagement, *_RFM_FEATURES], "place"
    )
    seed_ranks = [
        count * (2 * i + 1) // (2 * num_clusters) + 1 for i in range(num_clusters)
    ]
    return sorted(
        map(
            tuple,
            ranked.where(col("place").isin(seed_ranks))
            .select(*_RFM_FEATURES)
            .collect(),
        )
    )


def _update_centroids(
    points: DataFrame, centroids: Sequence[Point], previous_centroids: Sequence[Point]
) -> tuple[list[Point], float]:
    """Return the mean of each cluster and the fraction of points that were reassigned."""
    cluster_stats = sorted(
        points.withColumns(
            {
                "group": _nearest_centroid(centroids),
                "earlier": _nearest_centroid(previous_centroids),
            }
        )
        .groupBy("group")
        .agg(
            array(
                *(_deterministic_mean(col(feature)) for feature in _RFM_FEATURES)
            ).alias("mean"),
            F.count("*").alias("members"),
            expr("count_if(group != earlier)").alias("moved"),
        )
        .collect()
    )
    reassigned_fraction = sum(row.moved for row in cluster_stats) / sum(
        row.members for row in cluster_stats
    )
    return [row.mean for row in cluster_stats], reassigned_fraction


def _nearest_centroid(centroids: Sequence[Point]) -> Column:
    def squared_distance_sql(centroid: Point) -> str:
        return " + ".join(
            f"pow({feature} - {value!r}D, 2)"
            for feature, value in zip(_RFM_FEATURES, centroid)
        )

    distances = array(*(expr(squared_distance_sql(centroid)) for centroid in centroids))
    return (array_position(distances, array_min(distances)) - 1).cast("int")


def _deterministic_mean(value: Column) -> Column:
    """Compute the mean with a decimal sum so that it does not depend on row order."""
    return try_divide(F.sum(value.cast("decimal(24,18)")).cast("double"), F.count("*"))
