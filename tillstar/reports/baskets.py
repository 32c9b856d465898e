"""Market basket analysis. A basket is the set of distinct known products sold in an order."""

from __future__ import annotations

from fractions import Fraction
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, desc, size

from tillstar.operators.baskets import TILE_ITEMS, Baskets
from tillstar.operators.components import connected_components
from tillstar.operators.joins import join_lookup
from tillstar.operators.staging import scratch_scope
from tillstar.plans.mart import Mart, open_mart, sales


def sales_baskets(mart: Mart) -> Baskets:
    """Build a basket for every order with a sale of a known product, including undated orders."""
    return Baskets.of(
        sales(mart.orders("basket")).withColumnRenamed("order_id", "basket_id")
    )


def top_product_pairs(
    spark: SparkSession, source: str | Mart, *, top: int = 10
) -> DataFrame:
    """Return the product pairs most often bought in one order; ``product_a`` has the lower id.

    Pair counts among the best sellers give a lower bound on the support of the top pairs, which
    prunes nearly all products before the exact count. Each title resolves to one product, so
    counting by product is equivalent to counting by title.
    """
    mart = open_mart(spark, source)
    baskets = sales_baskets(mart)
    seed_pairs = (
        baskets.most_common(TILE_ITEMS).pairs(1).orderBy(desc("pair_count")).take(top)
    )
    pairs = baskets.pairs(
        seed_pairs[-1].pair_count if seed_pairs and len(seed_pairs) == top else 1
    )
    titles = mart.dimension("dim_product").select("product_id", "product_title")
    return (
        _join_pair_values(pairs, titles, "product")
        .select("product_a", "product_b", "pair_count")
        .orderBy(desc("pair_count"), "product_a", "product_b")
        .limit(top)
    )


def product_pair_affinity(
    spark: SparkSession, source: str, *, min_baskets: int = 3
) -> DataFrame:
    """Compute confidence and lift for every pair found in at least ``min_baskets`` baskets.

    A lift above 1 means the products co-occur more often than expected if they were independent.
    """
    baskets = sales_baskets(open_mart(spark, source))
    pair_count, count_a, count_b = (
        col(name).cast("double") for name in ("pair_count", "count_a", "count_b")
    )
    return _join_pair_values(
        baskets.pairs(min_baskets), baskets.supports, "count"
    ).select(
        col("item_a").alias("product_id_a"),
        col("item_b").alias("product_id_b"),
        "pair_count",
        "count_a",
        "count_b",
        (pair_count / count_a).alias("confidence_ab"),
        (pair_count / count_b).alias("confidence_ba"),
        (pair_count * baskets.count / (count_a * count_b)).alias("lift"),
    )


def product_affinity_groups(
    spark: SparkSession,
    source: str,
    *,
    min_baskets: int = 3,
    min_overlap_percent: int = 5,
) -> DataFrame:
    """Group products into connected components of the co-purchase graph.

    Two products share an edge if they co-occur in at least ``min_baskets`` baskets and the
    Jaccard similarity of their basket sets is at least ``min_overlap_percent`` percent.
    """
    baskets = sales_baskets(open_mart(spark, source))
    union_count = col("count_a") + col("count_b") - col("pair_count")
    edges = _join_pair_values(
        baskets.pairs(min_baskets), baskets.supports, "count"
    ).where(col("pair_count") * 100 >= union_count * min_overlap_percent)
    components = connected_components(
        baskets.supports.select("item"), edges.select("item_a", "item_b")
    )
    return components.toDF("product_id", "group_id", "group_size")


def frequent_product_sets(
    spark: SparkSession,
    source: str,
    *,
    min_support: Fraction = Fraction(1, 2000),
    min_baskets: int = 3,
) -> DataFrame:
    """Return itemsets of two or more products that meet ``min_support``, with basket counts."""
    with scratch_scope() as retain:
        baskets = sales_baskets(open_mart(spark, source))
        itemsets = retain(
            baskets.itemsets(max(ceil(baskets.count * min_support), min_baskets))
        )
    return itemsets.select(
        array_join(col("items").cast("array<string>"), ",").alias("product_ids"),
        size("items").alias("set_size"),
        "basket_count",
    )


def _join_pair_values(
    pairs: DataFrame, item_values: DataFrame, prefix: str
) -> DataFrame:
    """Add ``<prefix>_a`` and ``<prefix>_b`` from an (item, value) lookup table."""
    for side in "ab":
        lookup = item_values.toDF(f"item_{side}", f"{prefix}_{side}")
        pairs = join_lookup(pairs, lookup, f"item_{side}")
    return pairs
