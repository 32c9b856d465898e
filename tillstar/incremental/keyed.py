"""Merge-on-read tables whose upsert cost scales with the size of the change, not of the table.

An upsert appends the new rows plus tombstones for deleted keys. Readers resolve the latest row
per key, and delta directories are compacted as they accumulate.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, floor, lit, log2, percentile_approx, signum

from tillstar.functions.id_blocks import (
    id_block_index,
    block_id_range,
    bitmask_contains,
    bitmask_agg,
)
from tillstar.operators.dedupe import first_per_key
from tillstar.operators.joins import join_lookup
from tillstar.operators.staging import stage_with_metrics
from tillstar.sources.published import Draft, Snapshot

_MAX_RANGES = 32
_CELLS_PER_DOUBLING = 32


@dataclass(frozen=True)
class KeyedTable:
    """A published table with one current row per value of the non-null column ``key``."""

    name: str
    key: str

    def upsert(
        self, draft: Draft, df: DataFrame, replacing: DataFrame | None = None
    ) -> None:
        """Upsert ``df`` and delete any keys in ``replacing`` that are absent from it."""
        changes = df.withColumn("_removed", lit(False))
        if replacing is not None:
            tombstones = replacing.select(self.key, lit(True).alias("_removed"))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        changes = changes.withColumn("_version", lit(draft.version))
        draft.append(
            self.name,
            changes,
            lambda merged_df: range_partition_by_id(self._newest(merged_df), self.key),
        )

    def read(self, snapshot: Snapshot) -> DataFrame:
        """Read the current rows. Only the deltas are sorted; the base directory is anti-joined."""
        df = snapshot.read(self.name, slice(1))
        if len(snapshot.folders(self.name)) > 1:
            changes = snapshot.read(self.name, slice(1, None))
            df = df.join(changes, self.key, "left_anti").unionByName(
                self._newest(changes)
            )
        columns = (
            snapshot.read(self.name, slice(1)).drop("_removed", "_version").columns
        )
        return df.where("NOT _removed").select(*columns)

    def keys_among(self, snapshot: Snapshot, keys_df: DataFrame) -> DataFrame:
        """Return the keys in ``keys_df`` ever written to the table, without resolving deltas."""
        if self.name not in snapshot:
            return keys_df.select(self.key).limit(0)
        return (
            filter_by_ids(snapshot.read(self.name), keys_df, self.key)
            .select(self.key)
            .distinct()
        )

    def _newest(self, changes: DataFrame) -> DataFrame:
        return first_per_key(changes, [self.key], [desc("_version"), "_removed"])


def range_partition_by_id(df: DataFrame, *id_columns: str) -> DataFrame:
    """Sort by id so each file and page covers a narrow range that :func:`filter_by_ids` can skip."""
    return df.orderBy(*id_columns)


def filter_by_ids(df: DataFrame, ids_df: DataFrame, id_column: str) -> DataFrame:
    """Return the rows of ``df`` whose id appears in ``ids_df``.

    The ids are encoded as per-block bitmasks. For all but very large batches these are small
    enough for Spark to broadcast, which avoids shuffling ``df``. A few range predicates covering
    the ids are pushed down to skip the files between them, so an old or outlier id adds one file
    to the scan rather than the full history.
    """
    id_value = col(id_column)
    block = id_block_index(id_column).alias("_block")
    blocks = (
        ids_df.where(id_value.isNotNull())
        .groupBy(block)
        .agg(bitmask_agg(id_value).alias("_mask"))
    )
    blocks, [median_block] = stage_with_metrics(
        blocks, "wanted-ids", percentile_approx("_block", 0.5, 100)
    )
    if median_block is None:
        return df.limit(0)
    predicates = (
        id_value.between(*block_id_range(*bounds))
        for bounds in _covering_ranges(blocks, median_block)
    )
    pruned_df = df.where(reduce(or_, predicates)).select("*", block)
    return (
        join_lookup(pruned_df, blocks, "_block", "inner")
        .where(bitmask_contains(col("_mask"), id_value))
        .select(*df.columns)
    )


def _covering_ranges(blocks: DataFrame, median_block: int) -> list[tuple[int, int]]:
    """Return ranges that cover all blocks while excluding the largest gaps between them.

    Blocks are bucketed by log distance from the median, so a few thousand buckets span all BIGINTs.
    """
    offset = col("_block") - median_block
    bucket = floor(signum(offset) * log2(F.abs(offset) + 1) * _CELLS_PER_DOUBLING)
    buckets = blocks.groupBy(bucket).agg(F.min("_block"), F.max("_block")).collect()
    _, min_blocks, max_blocks = zip(*sorted(buckets))
    indices_by_gap = sorted(
        range(1, len(buckets)),
        key=lambda index: max_blocks[index - 1] - min_blocks[index],
    )
    splits = [0, *sorted(indices_by_gap[: _MAX_RANGES - 1]), len(buckets)]
    return [
        (min_blocks[start], max_blocks[stop - 1])
        for start, stop in zip(splits, splits[1:])
    ]
