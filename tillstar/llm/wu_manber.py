"""Vectorized multi-pattern search over bytes.

Implements Wu and Manber, "A Fast Algorithm for Multi-Pattern Searching" (1994). The text is split
into short lanes whose cursors advance in parallel, so that each step is a single array
operation.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from tillstar.llm.arrays import (
    GOLDEN_RATIO_64,
    Spans,
    common_prefix_lengths,
    low_bytes,
    uint64_windows,
    slice_by_weight,
)

_LANE_BYTES = 512
_MAX_PREFIX_BYTES = 64
_COMPARISON_BATCH_SIZE = 1 << 18


class PatternSet:
    """A searchable set of patterns, defined as non-empty spans of a source text.

    The shortest pattern limits the shift distance, so each length range has its own tables. This
    prevents a few short patterns from slowing down the search for long ones.
    """

    def __init__(self, source: np.ndarray, patterns: Spans):
        self._source, self._patterns = source, patterns
        length_ranges = np.log2(
            np.minimum(patterns.lengths, _MAX_PREFIX_BYTES // 2)
        ).astype(int)
        self._tables = [
            _SearchTables(
                uint64_windows(source),
                patterns,
                np.flatnonzero(length_ranges == length_range),
            )
            for length_range in np.unique(length_ranges)
        ]

    def search(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and pattern index of every match, including overlapping ones."""
        text = uint64_windows(data)
        source = uint64_windows(self._source)
        matches = [(np.empty(0, np.int64), np.empty(0, np.int64))]
        for tables in self._tables:
            for starts, pattern_ids in tables.candidates(text, len(data)):
                pattern_starts = self._patterns.starts[pattern_ids]
                lengths = self._patterns.ends[pattern_ids] - pattern_starts
                max_lengths = np.minimum(lengths, len(data) - starts)
                is_match = (
                    common_prefix_lengths(
                        text, starts, source, pattern_starts, max_lengths
                    )
                    == lengths
                )
                matches.append((starts[is_match], pattern_ids[is_match]))
        starts, pattern_ids = zip(*matches)
        return np.concatenate(starts), np.concatenate(pattern_ids)


class _SearchTables:
    """The shift table and hash buckets for the first ``head`` bytes of a subset of patterns."""

    def __init__(self, source: np.ndarray, patterns: Spans, pattern_ids: np.ndarray):
        starts = patterns.starts[pattern_ids]
        self.head = min(int(patterns.lengths[pattern_ids].min()), _MAX_PREFIX_BYTES)
        self.block = min(8, (self.head + 1) // 2)
        self.bits = int(np.clip(np.log2(len(pattern_ids) * self.head) + 3, 8, 25))

        last_offset = self.head - self.block
        self.shifts = np.full(1 << self.bits, last_offset + 1, np.uint8)
        for offset in range(last_offset + 1):
            self.shifts[self._hash(source[starts + offset], self.bits)] = (
                last_offset - offset
            )

        buckets = self._bucket(source, starts)
        order = np.argsort(buckets)
        self.buckets = buckets[order]
        self.members = pattern_ids[order]

    def candidates(
        self, text: np.ndarray, size: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded batches of candidate offsets paired with the patterns in their buckets."""
        starts = self._unskipped(text, size)
        buckets = self._bucket(text, starts)
        bucket_starts, bucket_ends = (
            np.searchsorted(self.buckets, buckets, side) for side in ("left", "right")
        )
        for batch in slice_by_weight(
            bucket_ends - bucket_starts, _COMPARISON_BATCH_SIZE
        ):
            entries = Spans(bucket_starts[batch], bucket_ends[batch])
            yield np.repeat(starts[batch], entries.lengths), self.members[
                entries.positions()
            ]

    def _unskipped(self, text: np.ndarray, size: int) -> np.ndarray:
        cursors = np.arange(0, size - self.head + 1, _LANE_BYTES)
        lane_ends = np.minimum(cursors + _LANE_BYTES, size - self.head + 1)
        candidate_starts = [cursors[:0]]
        while cursors.size:
            shifts = self.shifts[
                self._hash(text[cursors + self.head - self.block], self.bits)
            ]
            candidate_starts.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            in_lane = cursors < lane_ends
            cursors = cursors[in_lane]
            lane_ends = lane_ends[in_lane]
        return np.concatenate(candidate_starts)

    def _bucket(self, text: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Combine the hashes of the prefix's last and first blocks into a bucket key."""
        suffix_hash = self._hash(text[starts + self.head - self.block], 31)
        return suffix_hash << 31 | self._hash(text[starts], 31)

    def _hash(self, values: np.ndarray, bits: int) -> np.ndarray:
        return (low_bytes(values, self.block) * GOLDEN_RATIO_64 >> 64 - bits).view(
            np.int64
        )
