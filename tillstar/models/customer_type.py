"""Infer missing customer types from purchase behaviour.

Types are free text, so their cardinality is unbounded. The model is naive Bayes over binned
features, stored as a table of counts per type and bin and applied with a join. Types are never
collected to the driver, and even the rarest can be predicted if its features are distinctive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    floor,
    isnotnull,
    lit,
    log,
    log1p,
    max_by,
    size,
    struct,
    try_divide,
    xxhash64,
)

from tillstar.operators.joins import join_spread
from tillstar.operators.staging import scratch_scope, stage
from tillstar.plans.mart import Mart, open_mart, sales

# Each log-scaled feature is binned at all of these widths. Wide bins are robust on small
# samples, while narrow bins separate similar types.
_BIN_WIDTHS = (0.4, 0.1, 0.025)
# Prior weight, in customers, for smoothing a type's counts toward the overall distribution.
_PRIOR_CUSTOMERS = 3


def customer_type_inference(
    spark: SparkSession, source: str, *, hold_out_every: int = 5
) -> DataFrame:
    """Predict the customer type for unlabelled buyers and a holdout set of labelled buyers.

    Customers whose id is divisible by ``hold_out_every`` are excluded from training, so their
    ``known_type`` can be compared with ``predicted_type`` to measure accuracy.
    """
    is_training = isnotnull("known_type") & (col("customer_id") % hold_out_every != 0)
    with scratch_scope() as keep:
        buyers = stage(
            _build_purchase_features(open_mart(spark, source)), "buying-habits"
        )
        train_df = buyers.where(is_training)
        inference_df = buyers.where(~is_training)
        class_counts = stage(
            train_df.groupBy("known_type").agg(F.count("*").alias("size")), "types"
        )
        predictions = _predict_types(
            inference_df.select("bins").distinct(), train_df, class_counts
        )
        majority_class = class_counts.agg(
            max_by("known_type", struct("size", "known_type"))
        ).scalar()
        predicted_type = coalesce("likeliest", majority_class).alias("predicted_type")
        scored_df = join_spread(
            inference_df, stage(predictions, "likeliest"), "bins", "customer_id"
        )
        return keep(scored_df.select("customer_id", "known_type", predicted_type))


def _predict_types(
    feature_vectors: DataFrame, train_df: DataFrame, class_counts: DataFrame
) -> DataFrame:
    """Predict the ``likeliest`` type per distinct ``bins`` array, among types seen in its bins.

    Likelihoods are relative to that of a type never seen in a bin, so only non-zero counts are
    joined. The log-likelihood gains are decimals, so their sums do not depend on row order.
    """
    bin_counts = train_df.select("known_type", explode("bins").alias("bin"))
    bin_counts = stage(bin_counts.groupBy("bin", "known_type").count(), "bin-counts")
    bin_shares = bin_counts.groupBy("bin").agg(
        (F.sum("count") / train_df.count()).alias("share")
    )
    gain = log1p(col("count") / col("share") / _PRIOR_CUSTOMERS).cast("decimal(18,9)")
    bin_gains = join_spread(bin_counts, bin_shares, "bin", "known_type").withColumn(
        "gain", gain
    )
    log_normaliser = size("bins") * log1p(col("size") / _PRIOR_CUSTOMERS)
    score = log("size") + (col("gain") - log_normaliser) / len(_BIN_WIDTHS)
    exploded_bins = feature_vectors.withColumn("bin", explode("bins"))
    total_gains = (
        join_spread(exploded_bins, stage(bin_gains, "gains"), "bin", "bins")
        .groupBy("bins", "known_type")
        .agg(F.sum("gain").alias("gain"))
    )
    return (
        join_spread(total_gains, class_counts, "known_type", "bins")
        .groupBy("bins")
        .agg(max_by("known_type", struct(score, "known_type")).alias("likeliest"))
    )


def _build_purchase_features(mart: Mart) -> DataFrame:
    """Build binned features per customer, averaging logs so mistyped values cannot dominate."""
    line_count = col("line_count")
    units = F.abs("units")
    log_unit_price = log1p(try_divide(F.abs("revenue"), units))

    def weighted_mean(value: Column, weight: Column) -> Column:
        return F.sum((value * weight).cast("decimal(28,9)")) / F.sum(weight)

    def bucket_sample_size(count: Column) -> Column:
        """Bucket the sample size so that noisy and reliable averages get different bins."""
        return floor(log(3.0, count))

    features = [
        (
            weighted_mean(log1p(units / line_count), line_count),
            bucket_sample_size(F.sum(line_count)),
        ),
        (weighted_mean(log(line_count), lit(1)), bucket_sample_size(F.count("*"))),
        (weighted_mean(log_unit_price, line_count), lit(0)),
    ]
    bins = (
        xxhash64(lit(feature_index), lit(width), size_bucket, floor(value / width))
        for feature_index, (value, size_bucket) in enumerate(features)
        for width in _BIN_WIDTHS
    )
    return (
        sales(mart.orders("customer_key"), "customer_key")
        .groupBy("customer_key")
        .agg(array(*bins).alias("bins"))
        .join(mart.dimension("dim_customer"), "customer_key")
        .selectExpr("customer_id", "customer_type AS known_type", "bins")
    )
