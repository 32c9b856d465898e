"""Vectorized array helpers for processing batches of text in tasks without per-byte loops."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Multiplicative hashing constant: an odd number near 2**64 / golden ratio that spreads keys evenly.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)

_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


class Spans(NamedTuple):
    """Half-open index ranges."""

    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def where(cls, mask: np.ndarray) -> Spans:
        """Return the maximal runs of true values in ``mask``."""
        boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
        return cls(boundaries[0::2], boundaries[1::2])

    @property
    def lengths(self) -> np.ndarray:
        return self.ends - self.starts

    def positions(self) -> np.ndarray:
        """Return the indices covered by each span, concatenated in span order."""
        offsets = lengths_to_offsets(self.lengths)
        return np.arange(offsets[-1]) + np.repeat(
            self.starts - offsets[:-1], self.lengths
        )


class TextArray(NamedTuple):
    """Byte strings in a contiguous buffer. Text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> TextArray:
        """Create a view of an Arrow string or binary column, which must not contain nulls."""
        _, offsets, data = (column := column.cast(pa.large_binary())).buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        data = np.frombuffer(data or b"", np.uint8)
        return cls(data[offsets[0] : offsets[-1]], offsets - offsets[0])

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def to_arrow(self) -> pa.Array:
        """Convert the texts to an Arrow binary array."""
        buffers = [
            None,
            pa.py_buffer(self.offsets.astype(np.int32)),
            pa.py_buffer(self.data),
        ]
        return pa.Array.from_buffers(pa.binary(), len(self.offsets) - 1, buffers)

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each byte position."""
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def cut(self, spans: Spans) -> TextArray:
        """Extract each span of ``data`` as a separate text."""
        return TextArray(
            self.data[spans.positions()], lengths_to_offsets(spans.lengths)
        )

    def framed(self, prefix: bytes, suffix: bytes) -> TextArray:
        """Wrap each text in ``prefix`` and ``suffix``."""
        data = memoryview(self.data)
        offsets = self.offsets.tolist()
        parts = [
            part
            for start, end in zip(offsets, offsets[1:])
            for part in (prefix, data[start:end], suffix)
        ]
        lengths = self.lengths + len(prefix) + len(suffix)
        return TextArray(
            np.frombuffer(b"".join(parts), np.uint8), lengths_to_offsets(lengths)
        )


class WordArray(NamedTuple):
    """Texts tokenized into words, with a single space between words and at both ends of each text.

    ``firsts[i]`` is the index of the first word of text ``i``.
    """

    texts: TextArray
    spans: Spans
    firsts: np.ndarray

    @classmethod
    def of(cls, texts: TextArray, translation_table: bytes) -> WordArray:
        """Split on the bytes mapped to spaces by a table from :func:`build_translation_table`."""
        padded = texts.framed(b" ", b" ")
        data = np.frombuffer(
            padded.data.tobytes().translate(translation_table), np.uint8
        )
        in_word = data != ord(" ")
        is_extra_space = ~in_word
        is_extra_space[1:] &= ~in_word[:-1]
        is_extra_space[padded.offsets[:-1]] = False
        offsets = padded.offsets - np.searchsorted(
            np.flatnonzero(is_extra_space), padded.offsets
        )
        data = data[~is_extra_space]
        spans = Spans.where(data != ord(" "))
        return cls(
            TextArray(data, offsets), spans, np.searchsorted(spans.starts, offsets)
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.firsts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_spans(self.texts.data, self.spans)

    def windows(
        self, size: int, step: int = 1
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return text, first-word and last-word indices for each group of ``step`` sliding windows.

        Each window spans ``size`` words. A shorter, non-empty text yields a single window.
        """
        window_counts = np.maximum(self.counts - size + 1, np.minimum(self.counts, 1))
        text_ids, group_indices = expand_counts(-(-window_counts // step))
        starts = self.firsts[text_ids] + group_indices * step
        return (
            text_ids,
            starts,
            np.minimum(starts + step + size - 1, self.firsts[text_ids + 1]) - 1,
        )


def build_translation_table(separators: bytes) -> bytes:
    """Build a ``bytes.translate`` table that lowercases ASCII and maps ``separators`` to spaces."""
    return bytes(
        ord(" ") if byte in separators else byte for byte in bytes(range(256)).lower()
    )


SPACE_SEPARATED = build_translation_table(b" \t\n\v\f\r")
ALPHANUMERIC = build_translation_table(
    bytes(byte for byte in range(128) if not chr(byte).isalnum())
)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand group sizes into each item's group id and zero-based index within that group."""
    group_ids = np.repeat(np.arange(len(counts)), counts)
    return group_ids, np.arange(len(group_ids)) - lengths_to_offsets(counts)[group_ids]


def segment_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Sum each segment of ``values`` delimited by ``offsets``. Empty segments sum to zero."""
    non_empty = np.flatnonzero(np.diff(offsets))
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype)
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=dtype)
    return sums


def group_into_lists(
    values: pa.Array, group_ids: np.ndarray, num_groups: int
) -> pa.Array:
    """Collect ``values`` into one list per group. The input must be sorted by group id."""
    offsets = np.searchsorted(group_ids, np.arange(num_groups + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices with a total weight of at most ``limit``, or one oversized item."""
    offsets, start = lengths_to_offsets(weights), 0
    while start < len(weights):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return the zero-padded little-endian uint64 at each byte offset, including the end offset."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def low_bytes(values: np.ndarray, num_bytes: np.ndarray | int) -> np.ndarray:
    """Keep the lowest ``num_bytes`` bytes (at most eight) of values from :func:`uint64_windows`."""
    return values & _LOW_BYTE_MASKS[np.minimum(num_bytes, 8)]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit integers."""
    values = values * GOLDEN_RATIO_64
    values ^= values >> 32
    values *= GOLDEN_RATIO_64
    values ^= values >> 29
    return values


def hash_spans(data: np.ndarray, spans: Spans) -> np.ndarray:
    """Return a 64-bit hash of the bytes in each span."""
    chunk_counts = (spans.lengths + 7) // 8
    span_ids, chunk_indices = expand_counts(chunk_counts)
    starts = spans.starts[span_ids] + 8 * chunk_indices
    remaining = spans.ends[span_ids] - starts
    chunk_hashes = mix64(
        mix64(low_bytes(uint64_windows(data)[starts], remaining))
        + remaining.view(np.uint64)
    )
    return segment_sums(chunk_hashes, lengths_to_offsets(chunk_counts), np.uint64)


def hash_windows(hashes: np.ndarray, width: int, covered: int = 1) -> np.ndarray:
    """Hash all sliding windows of length ``width``, given window hashes of length ``covered``."""
    while covered < width:
        step = min(covered, width - covered)
        hashes = mix64(hashes[:-step]) + hashes[step:]
        covered += step
    return mix64(hashes)


def common_prefix_lengths(
    left: np.ndarray,
    left_starts: np.ndarray,
    right: np.ndarray,
    right_starts: np.ndarray,
    max_lengths: np.ndarray,
) -> np.ndarray:
    """Return the common prefix length in bytes for each pair of offsets, up to ``max_lengths``.

    ``left`` and ``right`` must come from :func:`uint64_windows`.
    """
    lengths = max_lengths.copy()
    active_pairs = np.flatnonzero(max_lengths)
    offset = 0
    while active_pairs.size:
        diff_bits = (
            left[left_starts[active_pairs] + offset]
            ^ right[right_starts[active_pairs] + offset]
        )
        is_mismatch = diff_bits != 0
        mismatched_pairs = active_pairs[is_mismatch]
        diff_bits = diff_bits[is_mismatch]
        equal_bytes = (
            np.bitwise_count(~diff_bits & (diff_bits - 1)).astype(np.int64) // 8
        )
        lengths[mismatched_pairs] = np.minimum(
            max_lengths[mismatched_pairs], offset + equal_bytes
        )
        offset += 8
        active_pairs = active_pairs[~is_mismatch & (max_lengths[active_pairs] > offset)]
    return lengths
