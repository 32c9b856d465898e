"""Exact frequent pair and itemset counts for market basket analysis.

A self-join of order lines would generate every pair in every order. This module prunes by
minimum support first:

* items below the minimum support are removed from all baskets;
* oversized baskets are excluded from pair generation as long as there are too few of them to
  reach the minimum alone; they only add to the counts of candidate pairs from other baskets;
* other wide baskets are split into fixed-size tiles that are distributed across the cluster.

The remaining pairs are aggregated map-side, so only partial counts are shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_intersect,
    col,
    collect_list,
    desc,
    explode,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    xxhash64,
)

from tillstar.functions.id_blocks import bitmask_agg
from tillstar.operators.frames import union_all
from tillstar.operators.joins import join_lookup
from tillstar.operators.ranking import number_in_order
from tillstar.operators.staging import release, stage, stage_with_metrics

# Maximum number of items on each side of a tile, which bounds the pairs generated per row.
TILE_ITEMS = 32
# Baskets larger than GIANT_ITEMS are oversized; one BIGINT bitmask tracks up to _MASK_BITS of them.
GIANT_ITEMS = 1024
_MASK_BITS = 63


@dataclass(frozen=True)
class Baskets:
    """Materialized baskets: ``basket_id`` and ``basket``, a sorted array of distinct BIGINT items.

    ``supports`` holds each ``item`` and its ``support``, the number of baskets containing it.
    ``count`` is the total number of baskets and ``widest`` is an upper bound on basket size.
    """

    rows: DataFrame
    supports: DataFrame
    count: int
    widest: int

    @classmethod
    def of(cls, df: DataFrame) -> Baskets:
        """Materialize the non-empty baskets and compute each item's support."""
        basket_size = size("basket")
        non_empty = df.where(basket_size > 0).select("basket_id", "basket")
        staged, (count, max_size) = stage_with_metrics(
            non_empty, "baskets", F.count("*"), F.max(basket_size)
        )
        items = staged.select(explode("basket").alias("item"))
        supports = stage(
            items.groupBy("item").agg(F.count("*").alias("support")), "supports"
        )
        return cls(staged, supports, count, max_size or 0)

    def most_common(self, items: int) -> Baskets:
        """Return a copy that counts only the top ``items`` items by support."""
        top_items = self.supports.orderBy(desc("support"), "item").limit(items)
        return replace(self, supports=top_items, widest=min(self.widest, items))

    def pairs(self, min_count: int) -> DataFrame:
        """Return all pairs ``item_a < item_b`` with a ``pair_count`` of at least ``min_count``."""
        return _count_pairs(self._pruned(min_count), min_count, self.widest)

    def itemsets(self, min_count: int) -> DataFrame:
        """Return all sorted itemsets of two or more ``items`` with ``basket_count >= min_count``.

        Itemsets grow by one item per iteration. A basket extends an itemset only with items that
        were frequent extensions of its prefix, and identical prefix/tail rows are merged.
        """
        baskets = self._pruned(min_count)
        pairs = _count_pairs(baskets, min_count, self.widest).select(
            array("item_a").alias("prefix"),
            col("item_b").alias("item"),
            col("pair_count").alias("basket_count"),
        )
        levels = [stage(pairs, "itemsets")]
        candidates = _extend_prefixes(
            baskets.selectExpr(
                "CAST(array() AS array<bigint>) AS prefix",
                "basket AS tail",
                "1L AS weight",
            )
        )
        previous_tails: list[DataFrame] = []
        while not levels[-1].isEmpty():
            tails = stage(_prune_infrequent_tails(candidates, levels[-1]), "tails")
            release(*previous_tails)
            candidates = _extend_prefixes(tails)
            previous_tails = [tails]
            next_level = (
                candidates.select("prefix", explode("tail").alias("item"), "weight")
                .groupBy("prefix", "item")
                .agg(F.sum("weight").alias("basket_count"))
                .where(col("basket_count") >= min_count)
            )
            levels.append(stage(next_level, "itemsets"))
        return union_all(levels).select(
            array_append("prefix", col("item")).alias("items"), "basket_count"
        )

    def _pruned(self, min_count: int) -> DataFrame:
        """Return the baskets with infrequent items removed."""
        frequent_items = self.supports.where(col("support") >= min_count).select("item")
        multi_item_baskets = self.rows.where(size("basket") >= 2)
        items = multi_item_baskets.select("basket_id", explode("basket").alias("item"))
        return (
            join_lookup(items, frequent_items, "item", "left_semi")
            .groupBy("basket_id")
            .agg(sort_array(collect_list("item")).alias("basket"))
        )


def _count_pairs(baskets: DataFrame, min_count: int, widest: int) -> DataFrame:
    max_excluded = min(min_count - 1, _MASK_BITS)
    if widest <= GIANT_ITEMS or max_excluded < 1:
        return _count_in_tiles(baskets, widest).where(col("pair_count") >= min_count)

    # Every frequent pair occurs in at least one basket outside the `max_excluded` largest.
    basket_size = size("basket")
    largest = (
        baskets.where(basket_size > GIANT_ITEMS)
        .orderBy(basket_size.desc(), "basket_id")
        .limit(max_excluded)
    )
    oversized = number_in_order(largest, ["basket_id"], "giant_no").rows
    oversized_items = oversized.select(explode("basket").alias("item"), "giant_no")
    masks = oversized_items.groupBy("item").agg(bitmask_agg(col("giant_no")))
    candidates = _count_in_tiles(
        baskets.join(oversized, "basket_id", "left_anti"), widest
    )
    for side in "ab":
        candidates = join_lookup(
            candidates, masks.toDF(f"item_{side}", f"in_{side}"), f"item_{side}"
        )
    return candidates.selectExpr(
        "item_a",
        "item_b",
        "pair_count + coalesce(bit_count(in_a & in_b), 0) AS pair_count",
    ).where(col("pair_count") >= min_count)


def _count_in_tiles(baskets: DataFrame, widest: int) -> DataFrame:
    tiles = baskets.selectExpr("basket AS lower", "basket AS upper")
    if widest > TILE_ITEMS:
        wide_basket_tiles = _tiles(baskets.where(size("basket") > TILE_ITEMS))
        tiles = tiles.where(size("lower") <= TILE_ITEMS).unionByName(wide_basket_tiles)
    return (
        tiles.select(explode("lower").alias("item_a"), "upper")
        .select("item_a", explode("upper").alias("item_b"))
        .where("item_a < item_b")
        .groupBy("item_a", "item_b")
        .agg(F.count("*").alias("pair_count"))
    )


def _tiles(baskets: DataFrame) -> DataFrame:
    def explode_block_starts(start: Column) -> Column:
        return explode(sequence(start, size("basket"), lit(TILE_ITEMS)))

    # Tiles are small but expand into many pairs, so don't rely on size estimates to partition them.
    num_partitions = int(baskets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        baskets.withColumn("lower", explode_block_starts(lit(1)))
        .withColumn("upper", explode_block_starts(col("lower")))
        .select(
            xxhash64("basket_id", "lower", "upper").alias("tile"),
            F.slice("basket", col("lower"), TILE_ITEMS).alias("lower"),
            F.slice("basket", col("upper"), TILE_ITEMS).alias("upper"),
        )
        .repartition(num_partitions, "tile")
        .drop("tile")
    )


def _extend_prefixes(df: DataFrame) -> DataFrame:
    """Extend the prefix with each tail item in turn, using the items after it as the new tail."""
    return (
        df.select("*", posexplode("tail").alias("index", "item"))
        .where("index + 1 < size(tail)")
        .selectExpr(
            "array_append(prefix, item) AS prefix",
            "slice(tail, index + 2, size(tail)) AS tail",
            "weight",
        )
    )


def _prune_infrequent_tails(candidates: DataFrame, frequent: DataFrame) -> DataFrame:
    extensions = (
        frequent.groupBy("prefix")
        .agg(collect_list("item").alias("followers"))
        .where(size("followers") >= 2)
    )
    return (
        join_lookup(candidates.where(size("tail") >= 2), extensions, "prefix", "inner")
        .withColumn("tail", sort_array(array_intersect("followers", "tail")))
        .where(size("tail") >= 2)
        .groupBy("prefix", "tail")
        .agg(F.sum("weight").alias("weight"))
    )
