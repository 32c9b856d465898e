"""Count keys across a corpus, and sum lookup table values over each document's keys.

A key is a 64-bit integer representing a word or a byte n-gram. Key tables grow with the corpus
and remain DataFrames; only a bounded set of the most frequent keys is ever broadcast.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, floor, log2

from tillstar.llm.arrays import (
    GOLDEN_RATIO_64,
    TextArray,
    group_into_lists,
    lengths_to_offsets,
    slice_by_weight,
    segment_sums,
)
from tillstar.llm.corpus import Columns, broadcast, map_texts
from tillstar.operators.joins import join_lookup
from tillstar.operators.staging import stage

# Returns the unsigned keys for a batch of texts, and the offset at which each text's keys start.
KeyExtractor = Callable[[TextArray], tuple[np.ndarray, np.ndarray]]

_COUNT_CHUNK_BYTES = 2 << 20
_MAX_PENDING_KEYS = 2 << 20


def count_keys(texts: DataFrame, extract_keys: KeyExtractor) -> DataFrame:
    """Count each ``key`` in all texts (``uses``) and in those flagged ``is_training`` (``count``).

    Each task pre-aggregates its counts in bounded memory before the shuffle.
    """

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merged = np.empty((3, 0), np.int64)
        unmerged: list[np.ndarray] = []
        for batch in batches:
            for is_training in (True, False):
                column = batch["text"].filter(
                    batch["is_training"].to_numpy(False) == is_training
                )
                for chunk in slice_by_weight(
                    TextArray.of(column).lengths + 1, _COUNT_CHUNK_BYTES
                ):
                    keys, counts = np.unique(
                        extract_keys(TextArray.of(column[chunk]))[0], return_counts=True
                    )
                    unmerged.append(
                        np.stack([keys.view(np.int64), counts, counts * is_training])
                    )
                    if sum(map(np.size, [merged, *unmerged])) > 3 * _MAX_PENDING_KEYS:
                        merged = _merge_counts([merged, *unmerged])
                        unmerged = []
                    if merged.shape[1] > _MAX_PENDING_KEYS // 2:
                        yield pa.record_batch(list(merged), ["key", "uses", "count"])
                        merged = merged[:, :0]
        yield pa.record_batch(
            list(_merge_counts([merged, *unmerged])), ["key", "uses", "count"]
        )

    return (
        texts.select("text", "is_training")
        .mapInArrow(count_partition, "key long, uses long, count long")
        .groupBy("key")
        .agg(F.sum("uses").alias("uses"), F.sum("count").alias("count"))
    )


def sum_over_keys(
    texts: DataFrame,
    extract_keys: KeyExtractor,
    lookup_df: DataFrame,
    values: Sequence[str],
    head_keys: int,
) -> DataFrame:
    """Return ``n_keys`` and the sum of each ``values`` column over the keys of each ``doc_id``.

    ``lookup_df`` must be materialized and have a row, including ``uses``, for every key in the
    texts. Up to ``head_keys`` of the most frequent keys are broadcast and summed map-side. The
    rest are joined; each is rarer than every broadcast key, so the join has no hot keys.
    """
    hot_keys = broadcast(
        texts.sparkSession,
        _HotKeyTable(_most_frequent_keys(lookup_df, head_keys), values),
    )

    def sum_hot_keys(batch: pa.RecordBatch, chunk: TextArray) -> Columns:
        keys, offsets = extract_keys(chunk)
        slots, missing = hot_keys.value.find(keys)
        sums = (
            segment_sums(column[slots], offsets, np.float64)
            for column in hot_keys.value.columns
        )
        doc_indices = np.searchsorted(offsets, missing, side="right") - 1
        return {
            "doc_id": batch["doc_id"],
            "n_keys": np.diff(offsets),
            "rare": group_into_lists(
                pa.array(keys[missing].view(np.int64)), doc_indices, len(batch)
            ),
            **dict(zip(values, sums)),
        }

    fields = [
        "doc_id long, n_keys long, rare array<long>",
        *(f"{v} double" for v in values),
    ]
    partial_sums = stage(
        map_texts(texts.select("doc_id", "text"), sum_hot_keys, ", ".join(fields)),
        "sums",
    )
    hot_keys.destroy()
    rare_keys = partial_sums.select("doc_id", explode("rare").alias("key"))
    rare_values = join_lookup(
        rare_keys, lookup_df.select("key", *values), "key", "inner"
    ).drop("key")
    return (
        partial_sums.drop("rare")
        .unionByName(rare_values, allowMissingColumns=True)
        .groupBy("doc_id")
        .agg(*(F.sum(name).alias(name) for name in ("n_keys", *values)))
    )


def _merge_counts(tables: list[np.ndarray]) -> np.ndarray:
    """Merge arrays whose first row holds keys, summing the other rows by key."""
    table = np.concatenate(tables, axis=1)
    order = np.argsort(table[0], kind="stable")
    keys = table[0][order]
    group_starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][: len(keys)])
    return np.stack(
        [
            keys[group_starts],
            *(np.add.reduceat(row[order], group_starts) for row in table[1:]),
        ]
    )


def _most_frequent_keys(df: DataFrame, limit: int) -> DataFrame:
    """Return up to ``limit`` top rows by ``uses``, taking whole log-scale buckets to avoid a sort."""
    bucket = floor(4 * log2("uses"))
    running_total, cutoff_bucket = 0, -1
    for bucket_id, size in sorted(df.groupBy(bucket).count().collect(), reverse=True):
        running_total += size
        if running_total > limit:
            cutoff_bucket = bucket_id
            break
    return df.where(bucket > cutoff_bucket)


class _HotKeyTable:
    """Array-backed hash table storing sorted key hashes and the start offset of each hash prefix."""

    def __init__(self, df: DataFrame, values: Sequence[str]):
        table = df.select("key", *values).toArrow()
        hashes = table["key"].to_numpy().view(np.uint64) * GOLDEN_RATIO_64
        order = np.argsort(hashes)
        bits = len(order).bit_length() + 1
        prefixes = (hashes >> 64 - bits).view(np.int64)
        self._shift = 64 - bits
        self._starts = lengths_to_offsets(
            np.bincount(prefixes, minlength=1 << bits)
        ).astype(np.int32)
        self._scrambled = np.append(hashes[order], ~np.uint64(0))
        self.columns = [
            np.append(table[name].to_numpy()[order], 0.0) for name in values
        ]

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each key's slot and the indices of missing keys, which map to a slot of zeros."""
        hashes = keys * GOLDEN_RATIO_64
        sentinel = len(self._scrambled) - 1
        slots = self._starts[(hashes >> self._shift).view(np.int64)].astype(np.int64)
        needs_probe = (self._scrambled[slots] != hashes) | (slots == sentinel)
        active = probe_indices = np.flatnonzero(needs_probe)
        while active.size:
            active = active[self._scrambled[slots[active]] < hashes[active]]
            slots[active] += 1
        final_slots = slots[probe_indices]
        missing = probe_indices[
            (self._scrambled[final_slots] != hashes[probe_indices])
            | (final_slots == sentinel)
        ]
        slots[missing] = sentinel
        return slots, missing
