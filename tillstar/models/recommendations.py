"""Recommend products a customer has not bought, by popularity and category affinity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    col,
    collect_list,
    count,
    desc,
    explode,
    isnotnull,
    lit,
    row_number,
    sequence,
    size,
    when,
)

from tillstar.operators.joins import join_lookup
from tillstar.operators.ranking import number_in_order
from tillstar.operators.staging import stage
from tillstar.plans.mart import (
    is_sale,
    last_complete_quarter,
    open_mart,
    stage_with_latest_date,
)

# Prior weight, in purchases, for smoothing category affinity toward the overall distribution.
PRIOR_PURCHASES = 10
_ALL_PRODUCTS = 0


def product_recommendations(
    spark: SparkSession, source: str, *, slots: int = 5
) -> DataFrame:
    """Recommend ``slots`` new products to everyone who bought before the last complete quarter.

    A product's score is the customer's share of purchases in its category times the product's
    share of that category's buyers. Only sales before that quarter are used; ``is_hit`` indicates
    whether the customer bought the product in or after it.
    """
    mart = open_mart(spark, source)
    is_purchase = is_sale() & isnotnull("product_id")
    purchases, latest_date = stage_with_latest_date(
        mart.lines("customer_key", "product_id")
        .where(isnotnull("order_date"))
        .groupBy(
            when(is_purchase, col("customer_key")).alias("customer_key"), "product_id"
        )
        .agg(
            F.min("order_date").alias("first_date"),
            F.max("order_date").alias("order_date"),
        ),
        "purchases",
    )
    test_start = last_complete_quarter(latest_date)
    train_df = purchases.where(
        isnotnull("customer_key") & (col("first_date") < test_start)
    )
    test_df = purchases.where(col("order_date") >= test_start)

    rankings = _rank_products_by_popularity(train_df, mart.dimension("dim_product"))
    score_window = Window.partitionBy("customer_key").orderBy(
        desc("score"), "product_id"
    )
    return mart.identify(
        _score_candidates(train_df, rankings, slots)
        .withColumn("slot", row_number().over(score_window))
        .where(col("slot") <= slots)
        .join(test_df, ["customer_key", "product_id"], "left")
        .select(
            "customer_key",
            "slot",
            "product_id",
            isnotnull("order_date").alias("is_hit"),
        )
    )


def _rank_products_by_popularity(
    purchases: DataFrame, products: DataFrame
) -> DataFrame:
    """Rank sold products by buyer count, both within their category and overall.

    ``shelf`` identifies the ranking and ``place`` is the product's rank in it.
    """
    popularity = purchases.groupBy("product_id").agg(count("*").alias("buyers"))
    with_category = popularity.join(
        products.select("product_id", "category"), "product_id"
    )
    ranked = number_in_order(
        with_category, [desc("buyers"), "product_id"], "place"
    ).rows
    category_window = Window.partitionBy("category")
    category_columns = {
        "shelf": F.min("place").over(category_window),
        "place": row_number().over(category_window.orderBy("place")),
        "share_of_category": col("buyers") / F.sum("buyers").over(category_window),
    }
    overall_columns = {"shelf": lit(_ALL_PRODUCTS), "share_of_category": lit(0.0)}
    rankings = ranked.withColumns(category_columns).unionByName(
        ranked.withColumns(overall_columns)
    )
    overall_share = col("buyers") / max(purchases.count(), 1)
    return stage(
        rankings.withColumn("share_of_all", overall_share).drop("category"), "shelves"
    )


def _score_candidates(
    purchases: DataFrame, rankings: DataFrame, slots: int
) -> DataFrame:
    """Generate and score the candidate products for each customer.

    Scores decrease with rank within a ranking, so only its top ``slots`` products that the
    customer has not bought can qualify. This avoids a cross join with the full catalogue.
    """
    purchased_count = size("places")
    top_unpurchased_ranks = F.slice(
        array_except(sequence(lit(1), purchased_count + slots), "places"), 1, slots
    )
    candidates = (
        join_lookup(purchases, rankings, "product_id", "inner")
        .groupBy("customer_key", "shelf")
        .agg(collect_list("place").alias("places"))
        .select(
            "customer_key",
            "shelf",
            purchased_count.alias("owned"),
            explode(top_unpurchased_ranks).alias("place"),
        )
    )
    score = col("owned") * col("share_of_category") + PRIOR_PURCHASES * col(
        "share_of_all"
    )
    return (
        join_lookup(candidates, rankings, ["shelf", "place"], "inner")
        .groupBy("customer_key", "product_id")
        .agg(F.max(score).alias("score"))
    )
