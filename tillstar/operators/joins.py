"""Many-to-one joins that tolerate skewed join keys.

These joins never force a broadcast. Spark broadcasts a side only if its size is below
``spark.sql.autoBroadcastJoinThreshold`` and shuffles it otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    desc,
    explode,
    lit,
    max_by,
    pmod,
    sequence,
    when,
    xxhash64,
)

_NO_PARTITION_LIMIT = 2**31 - 1
_SAMPLE_FRACTION = 0.01
_MAX_HOT_KEYS = 1000
_MAX_SALT_BUCKETS = 4096


def join_lookup(
    rows: DataFrame, lookup: DataFrame, on: str | list[str], how: str = "left"
) -> DataFrame:
    """Join potentially skewed rows to a lookup table with one or a few rows per key.

    Adaptive query execution (AQE) splits a skewed partition only when both sides of the join come
    directly from a shuffle, which a lookup just aggregated by the join key does not. An unbounded
    ``coalesce`` moves no data but hides that partitioning, so skew join handling still applies.
    """
    return rows.join(lookup.coalesce(_NO_PARTITION_LIMIT), on, how)


def join_spread(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    spread_by: str,
    how: str = "left",
    *,
    probe: DataFrame | None = None,
) -> DataFrame:
    """Like :func:`join_lookup`, but salt hot keys to distribute their rows across tasks.

    AQE detects skew by compressed size, so it misses hot keys whose rows compress well. This join
    instead samples the keys to find those, including null, that would fill more than one
    partition. Their rows are salted by the ``spread_by`` column, and their lookup rows are
    replicated to every salt bucket. Sampling affects only partitioning, never the result. Pass
    ``probe`` to sample from a DataFrame where the same keys are cheaper to read. Sampling is
    skipped if the lookup is known to be small enough for Spark to broadcast.
    """
    if _is_broadcastable(lookup):
        return rows.join(lookup, key, how)
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    is_hot_key = xxhash64(key).isin(
        _find_hot_key_hashes(rows if probe is None else probe, key, num_partitions)
    )
    num_buckets = when(
        is_hot_key, min(4 * num_partitions, _MAX_SALT_BUCKETS)
    ).otherwise(1)
    salted = rows.withColumn("_lane", pmod(F.hash(spread_by), num_buckets))
    replicated = lookup.withColumn("_lane", explode(sequence(lit(0), num_buckets - 1)))
    return join_lookup(salted, replicated, [key, "_lane"], how).drop("_lane")


def _is_broadcastable(lookup: DataFrame) -> bool:
    threshold = (
        lookup.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        lookup._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold
    )


def _find_hot_key_hashes(rows: DataFrame, key: str, num_partitions: int) -> list[int]:
    sampled = rows.sample(_SAMPLE_FRACTION, seed=0).select(xxhash64(key).alias("hash"))
    counts = dict(
        sampled.rollup("hash").count().orderBy(desc("count")).take(_MAX_HOT_KEYS + 1)
    )
    total = counts.pop(None, 0)
    return [
        key_hash
        for key_hash, count in counts.items()
        if count > max(1, total / num_partitions)
    ]


def last_row_lookup(master: DataFrame, match_text: Column, id_column: str) -> DataFrame:
    """Return the last master row's id and the number of ``candidates`` for each ``match_text``."""
    return master.groupBy(match_text.alias("match_text")).agg(
        max_by(id_column, "line_no").alias(id_column), F.count("*").alias("candidates")
    )
