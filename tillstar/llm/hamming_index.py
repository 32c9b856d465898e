"""Link 64-bit fingerprints within a small Hamming distance using multi-index hashing.

Based on Norouzi, Punjani and Fleet, "Fast Search in Hamming Space with Multi-Index Hashing"
(2012). Fingerprints within a given distance must be within a smaller radius in at least one
segment. For each fingerprint, the search enumerates a small Hamming ball around each segment,
looks up the table entries with those segment values, and verifies the full distance.

Each segment's table is partitioned into cells by its leading bits. Spark enumerates the flips of
those bits and replicates a probe to every cell it must search. Flips of the remaining bits are
enumerated within the cell and are never materialized as rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    sequence,
    shiftrightunsigned,
    when,
    xxhash64,
)

from tillstar.llm.arrays import Spans, slice_by_weight
from tillstar.operators.frames import union_all
from tillstar.operators.joins import join_spread
from tillstar.operators.staging import stage

_MIN_CELL_BITS = 8
_LOOKUP_BATCH_SIZE = 1 << 18


class _Segment(NamedTuple):
    """A bit range of a fingerprint: ``cell_bits`` high bits followed by ``inner_bits`` low bits."""

    lowest_bit: int
    cell_bits: int
    inner_bits: int
    radius: int


def find_spanning_edges(
    points: DataFrame, max_distance: int, *, segments: int = 2, tile_rows: int = 1 << 19
) -> DataFrame:
    """Return edges ``(a, b)`` spanning the components formed by pairs within ``max_distance`` bits.

    ``points`` must be materialized and have unique ``fingerprint`` and ``node`` values. Each task
    returns a spanning forest of its matches rather than every pair. It handles about ``tile_rows``
    table entries and as many probes; larger cells are split into tiles. Neither ``tile_rows`` nor
    the number of ``segments`` (2 to 8) affects the connected components.
    """
    layout = _plan_segments(
        max_distance, segments, (points.count() // tile_rows).bit_length() + 1
    )
    assignments = union_all(
        _assign_to_cells(points, index, segment) for index, segment in enumerate(layout)
    )

    def search(key: tuple, tile: pa.Table) -> pa.Table:
        cell, segment_index = divmod(key[0].as_py(), 8)
        return _search_tile(tile, cell, layout[segment_index], max_distance)

    return (
        _split_into_tiles(assignments, tile_rows)
        .groupBy("cell", "tile")
        .applyInArrow(search, "a long, b long")
    )


def _plan_segments(max_distance: int, segments: int, cell_bits: int) -> list[_Segment]:
    """Choose segments and radii so any pair within ``max_distance`` bits matches in a segment."""
    if not 2 <= segments <= 8 or max_distance < 0:
        raise ValueError("segments must be from 2 to 8, and max_distance at least 0.")
    layout = []
    for segment_index in range(min(segments, max_distance + 1)):
        start_bit, end_bit = (
            64 * i // segments for i in (segment_index, segment_index + 1)
        )
        prefix_bits = min(max(cell_bits, _MIN_CELL_BITS), end_bit - start_bit)
        radius = (max_distance - segment_index) // segments
        layout.append(
            _Segment(start_bit, prefix_bits, end_bit - start_bit - prefix_bits, radius)
        )
    return layout


def _hamming_ball_masks(bits: int, radius: int) -> list[int]:
    """Return all masks of width ``bits`` with at most ``radius`` bits set."""
    subsets = (
        subset
        for size in range(radius + 1)
        for subset in combinations(range(bits), size)
    )
    return [sum(1 << bit for bit in subset) for subset in subsets]


def _assign_to_cells(
    points: DataFrame, segment_index: int, segment: _Segment
) -> DataFrame:
    """Emit each point as an entry in its own cell and as a probe for cells in its Hamming ball."""
    prefix = shiftrightunsigned("fingerprint", segment.lowest_bit + segment.inner_bits)
    entries = points.withColumn("home", prefix.bitwiseAND(2**segment.cell_bits - 1))
    masks = expr(
        f"array({', '.join(map(str, _hamming_ball_masks(segment.cell_bits, segment.radius)))})"
    )
    probes = (
        entries.withColumn("mask", explode(masks)).withColumn(
            "cell", col("home").bitwiseXOR(col("mask"))
        )
        # Each pair of cells only needs to be probed in one direction.
        .where(F.hash("home", "cell") >= F.hash("cell", "home"))
    )
    return (
        entries.selectExpr("home AS cell", "false AS is_probe", "fingerprint", "node")
        .unionByName(
            probes.selectExpr("cell", "true AS is_probe", "fingerprint", "node")
        )
        .withColumn("cell", col("cell") * 8 + segment_index)
    )


def _split_into_tiles(assignments: DataFrame, tile_rows: int) -> DataFrame:
    """Salt oversized cells into tiles, one for each pair of entry slice and probe slice."""
    is_probe = col("is_probe")
    oversized_cells = (
        assignments.groupBy("cell")
        .agg(
            ceil(count_if(~is_probe) / tile_rows).alias("entry_slices"),
            ceil(count_if(is_probe) / tile_rows).alias("probe_slices"),
        )
        .where("entry_slices > 1 OR probe_slices > 1")
    )
    entry_slices, probe_slices = (
        greatest(name, lit(1)) for name in ("entry_slices", "probe_slices")
    )
    salt = pmod(xxhash64("node"), when(is_probe, probe_slices).otherwise(entry_slices))
    tiles = when(
        is_probe, sequence(salt * entry_slices, (salt + 1) * entry_slices - 1)
    ).otherwise(sequence(salt, salt + (probe_slices - 1) * entry_slices, entry_slices))
    return join_spread(
        assignments, stage(oversized_cells, "cells"), "cell", "node"
    ).select(*assignments.columns, explode(tiles).alias("tile"))


def _search_tile(
    tile: pa.Table, cell: int, segment: _Segment, max_distance: int
) -> pa.Table:
    fingerprints = tile["fingerprint"].to_numpy().view(np.uint64)
    nodes, node_indices = np.unique(tile["node"].to_numpy(), return_inverse=True)
    roots = np.arange(len(nodes))
    for probes, entries in _iter_candidate_pairs(
        fingerprints, tile["is_probe"].to_numpy(), cell, segment
    ):
        is_match = (
            np.bitwise_count(fingerprints[probes] ^ fingerprints[entries])
            <= max_distance
        )
        _union_sets(
            roots, node_indices[probes[is_match]], node_indices[entries[is_match]]
        )
    non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
    return pa.table({"a": nodes[non_roots], "b": nodes[roots[non_roots]]})


def _iter_candidate_pairs(
    fingerprints: np.ndarray, is_probe: np.ndarray, cell: int, segment: _Segment
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of row indices pairing probes with entries in their Hamming balls."""
    shifted = (fingerprints >> segment.lowest_bit).view(np.int64)
    inner_keys = shifted & 2**segment.inner_bits - 1
    prefix_distances = np.bitwise_count(
        (shifted >> segment.inner_bits & 2**segment.cell_bits - 1) ^ cell
    )
    entries = np.flatnonzero(~is_probe)
    entries = entries[np.argsort(inner_keys[entries])]
    sorted_keys = np.append(inner_keys[entries], 2**segment.inner_bits)

    for distance in range(segment.radius + 1):
        probes = np.flatnonzero(is_probe & (prefix_distances == distance))
        masks = np.array(
            _hamming_ball_masks(segment.inner_bits, segment.radius - distance)
        )
        for probe_slice in slice_by_weight(
            np.full(len(probes), len(masks)), _LOOKUP_BATCH_SIZE
        ):
            lookup_keys = (inner_keys[probes[probe_slice], None] ^ masks).ravel()
            starts = np.searchsorted(sorted_keys, lookup_keys)
            hits = np.flatnonzero(sorted_keys[starts] == lookup_keys)
            hit_probes = probes[probe_slice][hits // len(masks)]
            starts = starts[hits]
            ends = np.searchsorted(sorted_keys, lookup_keys[hits], side="right")
            for hit_slice in slice_by_weight(ends - starts, _LOOKUP_BATCH_SIZE):
                spans = Spans(starts[hit_slice], ends[hit_slice])
                yield np.repeat(hit_probes[hit_slice], spans.lengths), entries[
                    spans.positions()
                ]


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the paired nodes' sets in place. ``roots`` maps each node to its set's minimum node."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents
