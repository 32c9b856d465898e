"""Deduplicate by key using an explicit sort order, independent of physical row order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    expr,
    pmod,
    when,
    xxhash64,
)

_SALT_BUCKETS = 4096
# Fraction of rows sampled to detect hot keys. The most frequent keys are broadcast. The rest go
# through the shuffle, where each accounts for less than 1/10,000 of the rows.
_SAMPLE_FRACTION = 0.001
_MAX_HOT_KEYS = 10_000


def first_per_key(
    df: DataFrame, keys: Sequence[Column | str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row for each key according to ``order``.

    Spark applies the group limit on both sides of the shuffle, so each map task emits at most
    one row per key regardless of how many duplicates it reads.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("_place", row_number).where("_place = 1").drop("_place")


def pre_dedupe_hot_keys(df: DataFrame, key: str, position_column: str) -> DataFrame:
    """Drop most duplicates of hot keys during the scan, ahead of full deduplication.

    The result can then be shuffled by key without a map-side sort or a skewed task. A sample of
    two columns identifies the hot keys and an early row for each. A row is dropped only if it
    follows that sampled row, so the first row of a key is always retained. Sampling therefore
    never changes the final deduplicated result; it only reduces each hot key, whatever its size,
    to about a thousand rows.
    """
    hot_keys = (
        df.select(col(key).alias("hot_key"), position_column)
        .sample(_SAMPLE_FRACTION, seed=0)
        .groupBy("hot_key")
        .agg(F.min(position_column).alias("seen_at"), count("*").alias("times_seen"))
        .where("times_seen > 1")
        .orderBy(desc("times_seen"))
        .limit(_MAX_HOT_KEYS)
    )
    is_later_duplicate = expr(f"{key} = hot_key AND {position_column} > seen_at")
    return df.join(broadcast(hot_keys), is_later_duplicate, "left_anti")


def flag_first(
    df: DataFrame, key: str, position_column: str, is_eligible: Column, flag_column: str
) -> DataFrame:
    """Add ``flag_column`` to mark the first eligible row for each key, keeping all rows.

    ``position_column`` must be a unique BIGINT. Rows are ranked within salt buckets, then only the
    first row of each bucket is ranked per key, so no task sees all rows of a hot key. Rows that
    are no longer candidates each get a unique salt so that they are distributed evenly.
    """
    flagged = df.withColumn(flag_column, is_eligible)
    is_candidate = col(flag_column)
    for num_buckets in (_SALT_BUCKETS, 1):
        salt = when(
            is_candidate, pmod(xxhash64(position_column), num_buckets)
        ).otherwise(col(position_column))
        row_number = F.row_number().over(
            Window.partitionBy(key, flag_column, salt).orderBy(position_column)
        )
        flagged = flagged.withColumn(flag_column, is_candidate & (row_number == 1))
    return flagged
