"""Bin-pack document chunks into as few training sequences as possible.

Chunks of equal length are interchangeable, so packing is planned from a length histogram, which has
at most ``capacity`` rows regardless of corpus size. This allows one global plan rather than one per
partition. Each chunk is then assigned a slot by its rank among chunks of the same length.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tillstar.llm.arrays import lengths_to_offsets
from tillstar.llm.corpus import workspace


class Slots(NamedTuple):
    """A range of sequences, each holding ``each`` chunks of one length starting at ``offset``."""

    length: int
    first_sequence: int
    sequences: int
    offset: int
    each: int


class _Gaps(NamedTuple):
    """Consecutive sequences with the same remaining capacity."""

    room: int
    first_sequence: int
    sequences: int


def pack_pieces(chunks: DataFrame, *, capacity: int = 2048) -> DataFrame:
    """Assign each chunk a zero-based ``sequence_id`` and an ``offset``, contiguous from 0.

    ``chunks`` must have ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``; any other
    length raises ``ValueError``. Existing ``sequence_id`` and ``offset`` columns are overwritten,
    and other columns, such as token IDs, are preserved. Chunks of equal length are ranked using
    ``doc_id`` and ``piece``. Duplicate rows each get a slot, and empty input returns no rows.
    """
    payload = chunks.drop("sequence_id", "offset")
    with workspace(chunks.sparkSession) as materialize:
        staged = materialize(payload.select(struct("*").alias("row"), "length"))
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(staged.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}."
        )

    plan = np.array(sorted(plan_slots(histogram, capacity)), np.int64).reshape(-1, 5)
    lengths, first_sequences, sequence_counts, offsets, chunks_per_seq = plan.T
    slot_starts = lengths_to_offsets(sequence_counts * chunks_per_seq)

    def assign_slot(length: pa.Array, rank: pa.Array) -> pa.Array:
        slot_index = (
            slot_starts[np.searchsorted(lengths, length.to_numpy())] + rank.to_numpy()
        )
        entry = np.searchsorted(slot_starts, slot_index, side="right") - 1
        sequence, position = np.divmod(
            slot_index - slot_starts[entry], chunks_per_seq[entry]
        )
        fields = [
            first_sequences[entry] + sequence,
            offsets[entry] + position * lengths[entry],
        ]
        return pa.StructArray.from_arrays(fields, ["sequence_id", "offset"])

    slot_udf = arrow_udf(assign_slot, "sequence_id long, offset long")
    assigned = _rank_within_length(staged).select(
        "row", slot_udf("length", "rank").alias("slot")
    )
    return assigned.select("row.*", "slot.*")


def packed_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and its chunks' ``doc_ids`` and ``offsets``."""
    chunks = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(chunks.alias("pieces"))
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def plan_slots(histogram: Mapping[int, int], capacity: int) -> list[Slots]:
    """Allocate slots for ``histogram[length]`` chunks of each length.

    At most two chunks longer than a third of the capacity fit in a sequence, so packing them is a
    matching problem: the longest is paired with the longest that still fits. The remaining chunks
    use best-fit decreasing, opening a new sequence when no gap is large enough.
    """
    plan = _PackingPlan(capacity)
    remaining = dict(histogram)
    large_lengths = sorted(length for length in remaining if 3 * length > capacity)
    while large_lengths:
        longest = large_lengths[-1]
        candidates = large_lengths if remaining[longest] > 1 else large_lengths[:-1]
        n_fitting = bisect_right(candidates, capacity - longest)
        pattern = [longest, candidates[n_fitting - 1]] if n_fitting else [longest]
        gaps = plan.open(
            min(remaining[length] // pattern.count(length) for length in pattern)
        )
        for length in pattern:
            gaps = plan.fill(gaps, length, 1)
            remaining[length] -= gaps.sequences
            if not remaining[length]:
                large_lengths.remove(length)
        insort(plan.gaps, gaps)

    for length in sorted(
        (length for length in remaining if 3 * length <= capacity), reverse=True
    ):
        plan.best_fit(length, remaining[length])
    return plan.slots


class _PackingPlan:
    """Allocated slots and remaining gaps, with gaps sorted by ascending free capacity."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.sequences = 0
        self.slots: list[Slots] = []
        self.gaps: list[_Gaps] = []

    def open(self, n_sequences: int) -> _Gaps:
        self.sequences += n_sequences
        return _Gaps(self.capacity, self.sequences - n_sequences, n_sequences)

    def fill(self, gaps: _Gaps, length: int, chunks_per_seq: int) -> _Gaps:
        offset = self.capacity - gaps.room
        self.slots.append(
            Slots(length, gaps.first_sequence, gaps.sequences, offset, chunks_per_seq)
        )
        return gaps._replace(room=gaps.room - chunks_per_seq * length)

    def best_fit(self, length: int, count: int) -> None:
        """Allocate ``count`` chunks of ``length`` to the smallest gaps that fit them.

        A gap remains the best fit until it cannot hold another chunk, so it is filled in bulk.
        """
        while count:
            best_index = bisect_left(self.gaps, (length,))
            if best_index < len(self.gaps):
                free_space, first_sequence, n_sequences = self.gaps.pop(best_index)
            else:
                free_space, first_sequence, n_sequences = self.open(
                    max(1, count // (self.capacity // length))
                )
            chunks_per_seq = min(count, free_space // length)
            n_used = min(n_sequences, count // chunks_per_seq)
            insort(
                self.gaps,
                self.fill(
                    _Gaps(free_space, first_sequence, n_used), length, chunks_per_seq
                ),
            )
            if n_used < n_sequences:
                insort(
                    self.gaps,
                    _Gaps(free_space, first_sequence + n_used, n_sequences - n_used),
                )
            count -= n_used * chunks_per_seq


def _rank_within_length(chunks: DataFrame) -> DataFrame:
    """Rank chunks from 0 within each length, salting the key to avoid skew on common lengths."""
    n_buckets = int(chunks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = chunks.withColumn(
        "lane", pmod(xxhash64("row.doc_id", "row.piece"), n_buckets)
    )
    running_count = F.sum("count").over(Window.partitionBy("length").orderBy("lane"))
    bucket_offsets = (
        salted.groupBy("length", "lane")
        .count()
        .select("length", "lane", (running_count - col("count")).alias("before"))
    )
    bucket_window = Window.partitionBy("length", "lane").orderBy(
        "row.doc_id", "row.piece"
    )
    rank = col("before") + row_number().over(bucket_window) - 1
    return salted.join(bucket_offsets, ["length", "lane"]).withColumn("rank", rank)
