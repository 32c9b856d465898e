"""Exact substring deduplication: remove long byte strings that occur earlier in the corpus.

The corpus is too large for one index, so it is partitioned into small, highly repetitive shards
that co-locate all occurrences of a string:

1. Each byte window gets an *anchor* (a minimizer), the minimum hash of its shorter substrings.
   Equal windows have equal anchors, and adjacent windows usually share one, so only a few numbers
   per hundred bytes are shuffled. An anchor that occurs once rules out any duplicate.
2. The text around each remaining anchor is routed to the shard of the anchor's first occurrence.
   A copied passage thus stays contiguous and is co-located with its original and other copies.
3. Each shard builds a run-length index and marks its long matches with earlier text.

A hot anchor that is too frequent for one shard is salted across several. Duplicates found in those
shards are final. Their unresolved windows go through further passes with longer anchors, until the
anchor is the whole window and each pass leaves just one window per shard. The result is exact;
hashes only affect partitioning.
"""

from __future__ import annotations

from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    desc,
    floor,
    greatest,
    lit,
    log,
    pmod,
    struct,
    when,
    xxhash64,
)

from tillstar.llm.arrays import (
    Spans,
    TextArray,
    expand_counts,
    hash_windows,
    low_bytes,
    mix64,
    uint64_windows,
    lengths_to_offsets,
)
from tillstar.llm.corpus import Columns, map_groups, map_texts, select_texts, workspace
from tillstar.llm.run_length_index import has_earlier_occurrence
from tillstar.llm.spans import SPANS_TYPE, build_span_lists, flatten_span_lists
from tillstar.operators.frames import union_all
from tillstar.operators.staging import release, stage, stage_with_metrics

_SAMPLE_FRACTION = 0.01
_MIN_SAMPLE_COUNT = 8
_MAX_HOT_ANCHORS = 65_536
_ANCHOR_CHUNK_BYTES = 1 << 16
_ANCHORS_PER_SHARD = 256
_SEPARATOR_BYTES = 4


def remove_repeated_substrings(
    documents: DataFrame, *, window: int = 100, shard_bytes: int = 1 << 19
) -> DataFrame:
    """Return ``n_bytes``, the maximal ``removed_spans`` and the ``kept`` bytes of each document.

    A byte of the UTF-8 text is removed if it lies in a substring of ``window`` bytes that also
    starts earlier, either in the same document or in one with a smaller ``doc_id``. Occurrences
    may overlap, never cross documents, and are matched against the original input. A span may
    split a multi-byte character, so ``kept`` is binary. ``shard_bytes`` controls memory use per
    task and does not affect the result.

    Null text is treated as empty. Rows are deduplicated by ``corpus.deduplicate_by_key``, other
    columns are ignored, and empty input returns no rows.
    """
    if not 1 <= window <= shard_bytes // 8:
        raise ValueError(
            "window must be at least 1 and at most an eighth of shard_bytes."
        )
    texts = select_texts(documents)
    passages = texts.select("doc_id", lit(0).alias("origin"), "text")
    anchor_lengths = chain([-(-window // 3), -(-5 * window // 6)], repeat(window))

    with workspace(documents.sparkSession) as retain:
        duplicate_dfs = []
        for seed, anchor_length in enumerate(anchor_lengths):
            runs = _build_anchor_runs(
                passages, window, anchor_length, shard_bytes, seed
            )
            routes = stage(
                _route_runs_to_shards(runs, window, anchor_length, shard_bytes),
                "routes",
            )
            matches = _find_duplicate_spans(
                _slice_passages_by_shard(passages, routes, window), window
            )
            matches, (unresolved_count,) = stage_with_metrics(
                matches, "matches", count("text")
            )
            release(routes)
            duplicate_dfs.append(matches.where("text IS NULL"))
            if not unresolved_count:
                break
            passages = matches.where("text IS NOT NULL")
            passages = passages.select("doc_id", col("start").alias("origin"), "text")
        spans = collect_list(struct("start", "end")).alias("spans")
        spans_by_doc = retain(union_all(duplicate_dfs).groupBy("doc_id").agg(spans))

    schema = f"doc_id long, n_bytes long, removed_spans {SPANS_TYPE}, kept binary"
    return map_texts(
        texts.join(spans_by_doc, "doc_id", "left"), _remove_spans, schema, 1 << 20
    )


def _build_anchor_runs(
    passages: DataFrame, window: int, anchor_length: int, shard_bytes: int, seed: int
) -> DataFrame:
    """Return one row per run of consecutive ``windows`` that share an ``anchor``.

    Hot anchors detected by sampling are salted before the shuffle and flagged as ``spread``.
    """

    def find_runs(rows: pa.RecordBatch, texts: TextArray) -> Columns:
        positions, window_counts, anchors = _find_anchor_runs(
            texts, window, anchor_length, shard_bytes // 16
        )
        row_indices = texts.owners(positions)
        return {
            "anchor": anchors.view(np.int64),
            "doc_id": rows["doc_id"].to_numpy()[row_indices],
            "origin": rows["origin"].to_numpy()[row_indices],
            "start": positions - texts.offsets[row_indices],
            "windows": window_counts,
        }

    schema = "anchor long, doc_id long, origin int, start int, windows int"
    shards_needed = ceil(
        F.sum(col("windows") + window - 1) / _SAMPLE_FRACTION / shard_bytes
    )
    hot_rows = (
        map_texts(
            passages.sample(_SAMPLE_FRACTION, seed),
            find_runs,
            schema,
            _ANCHOR_CHUNK_BYTES,
        )
        .groupBy("anchor")
        .agg(shards_needed.alias("lanes"), count("*").alias("sightings"))
        .where((col("lanes") > 1) & (col("sightings") >= _MIN_SAMPLE_COUNT))
        .orderBy(desc("lanes"))
        .take(_MAX_HOT_ANCHORS)
    )
    hot_anchors, hot_salt_counts, _ = np.array(
        [*sorted(hot_rows), (2**63 - 1, 1, 0)], np.int64
    ).T

    def find_and_salt_runs(rows: pa.RecordBatch, texts: TextArray) -> Columns:
        runs = find_runs(rows, texts)
        hot_indices = np.searchsorted(hot_anchors, runs["anchor"])
        salt_counts = np.where(
            hot_anchors[hot_indices] == runs["anchor"], hot_salt_counts[hot_indices], 1
        )
        position_key = mix64(runs["doc_id"].view(np.uint64)) + (
            runs["origin"] + runs["start"]
        ).view("u8")
        salt = mix64(position_key).view(np.int64) % salt_counts
        return {**runs, "anchor": runs["anchor"] + salt, "spread": salt_counts > 1}

    return map_texts(
        passages, find_and_salt_runs, f"{schema}, spread boolean", _ANCHOR_CHUNK_BYTES
    )


def _find_anchor_runs(
    texts: TextArray, window: int, anchor_length: int, max_run_length: int
) -> tuple[np.ndarray, ...]:
    """Return the start position, window count and anchor of each run.

    A run whose anchor recurs may contain duplicates within itself. It is split into at least two
    runs, none longer than ``max_run_length``, so an anchor with a single run has no duplicates.
    """
    num_windows = max(0, len(texts.data) - window + 1)
    prefixes = low_bytes(uint64_windows(texts.data), anchor_length)
    anchors = hashes = hash_windows(
        prefixes, anchor_length, covered=min(8, anchor_length)
    )
    covered = 1
    hashes_per_window = window - anchor_length + 1
    while covered < hashes_per_window:
        step = min(covered, hashes_per_window - covered)
        anchors = np.minimum(anchors[:-step], anchors[step:])
        covered += step
    anchors = anchors[:num_windows]

    window_ends = np.maximum(texts.offsets[1:] - window + 1, texts.offsets[:-1])
    is_boundary = np.ones(num_windows + 1, bool)
    is_boundary[1:-1] = anchors[1:] != anchors[:-1]
    is_boundary[np.minimum(np.r_[texts.offsets, window_ends], num_windows)] = True
    boundaries = np.flatnonzero(is_boundary)
    starts = boundaries[:-1]
    window_counts = np.diff(boundaries)

    part_counts = -(-window_counts // max_run_length)
    # A run with two equal windows must continue after its anchor slides out of the window.
    anchor_exits = np.flatnonzero((hashes[:num_windows] == anchors) & ~is_boundary[1:])
    np.maximum.at(
        part_counts, np.searchsorted(starts, anchor_exits, side="right") - 1, 2
    )
    runs, part_indices = expand_counts(
        np.where(starts < window_ends[texts.owners(starts)], part_counts, 0)
    )
    part_starts, part_ends = (
        starts[runs] + window_counts[runs] * i // part_counts[runs]
        for i in (part_indices, part_indices + 1)
    )
    return part_starts, part_ends - part_starts, anchors[part_starts]


def _route_runs_to_shards(
    runs: DataFrame, window: int, anchor_length: int, shard_bytes: int
) -> DataFrame:
    """Assign shards to runs that may contain duplicates, and collect the ``routes`` per passage.

    Each shard covers a range of first-occurrence positions. More frequent anchors use narrower
    ranges to keep shard sizes balanced.
    """
    by_anchor = Window.partitionBy("anchor")
    candidates = runs.withColumn("runs", count("*").over(by_anchor)).where(
        "runs > 1 OR spread"
    )
    position = struct("doc_id", (col("origin") + col("start")).alias("at"))
    load = F.sum(col("windows") + window - 1).over(by_anchor) / shard_bytes
    candidates = candidates.withColumns(
        {"first": F.min(position).over(by_anchor), "load": load}
    )

    tier = greatest(lit(0), ceil(log(16.0, col("load") * _ANCHORS_PER_SHARD / 2)))
    range_width = (
        _ANCHORS_PER_SHARD * (window - anchor_length + 2) / 2 / F.pow(16, tier)
    )
    salt = pmod(xxhash64("doc_id", "origin", "start"), ceil("load"))
    range_shard = xxhash64("first.doc_id", tier, floor(col("first.at") / range_width))
    is_salted = col("spread") | (col("load") > 1)
    shard = when(is_salted, xxhash64("anchor", salt)).otherwise(range_shard)
    route = struct("start", "windows", shard.alias("shard"), is_salted.alias("spread"))
    return candidates.groupBy("doc_id", "origin").agg(
        collect_list(route).alias("routes")
    )


def _slice_passages_by_shard(
    passages: DataFrame, routes: DataFrame, window: int
) -> DataFrame:
    """Extract the text of the routed runs, merging adjacent runs assigned to the same shard."""

    def slice_batch(rows: pa.RecordBatch, texts: TextArray) -> Columns:
        row_indices = np.repeat(np.arange(len(rows)), rows["routes"].value_lengths())
        fields = rows["routes"].flatten().flatten()
        starts, window_counts, shards, is_salted = (
            field.to_numpy(False) for field in fields
        )
        starts = starts + texts.offsets[row_indices]
        order = np.argsort(starts)
        starts, ends, shards = (
            starts[order],
            (starts + window_counts)[order],
            shards[order],
        )
        is_boundary = np.r_[
            True, (starts[1:] != ends[:-1]) | (shards[1:] != shards[:-1]), True
        ]
        is_boundary[1:-1] |= row_indices[1:] != row_indices[:-1]
        is_first = is_boundary[:-1]
        is_last = is_boundary[1:]
        shift = (rows["origin"].to_numpy() - texts.offsets[:-1])[row_indices[is_first]]
        return {
            "shard": shards[is_first],
            "spread": is_salted[order][is_first],
            "doc_id": rows["doc_id"].take(row_indices[is_first]),
            "origin": starts[is_first] + shift,
            "text": texts.cut(
                Spans(starts[is_first], ends[is_last] + window - 1)
            ).to_arrow(),
        }

    schema = "shard long, spread boolean, doc_id long, origin int, text binary"
    return map_texts(passages.join(routes, ["doc_id", "origin"]), slice_batch, schema)


def _find_duplicate_spans(slices: DataFrame, window: int) -> DataFrame:
    """Return duplicate byte ranges (null ``text``) and unresolved ranges that need another pass."""

    def process_shard(rows: pa.RecordBatch, _: TextArray) -> Columns:
        rows = rows.sort_by([("doc_id", "ascending"), ("origin", "ascending")])
        texts = _append_separators(TextArray.of(rows["text"]))
        starts = Spans(
            texts.offsets[:-1], texts.offsets[1:] - _SEPARATOR_BYTES - window + 1
        ).positions()
        is_duplicate, is_unresolved = np.zeros((2, len(texts.data)), bool)
        is_duplicate[starts] = has_earlier_occurrence(texts.data, starts, window)
        is_unresolved[starts] = ~is_duplicate[starts]
        is_unresolved &= np.repeat(rows["spread"].to_numpy(False), texts.lengths)

        duplicates, unresolved = (
            Spans.where(mask) for mask in (is_duplicate, is_unresolved)
        )
        unresolved_text = texts.cut(
            Spans(unresolved.starts, unresolved.ends + window - 1)
        ).to_arrow()
        span_starts, span_ends = np.concatenate([duplicates, unresolved], axis=1)
        row_indices = texts.owners(span_starts)
        shift = (rows["origin"].to_numpy() - texts.offsets[:-1])[row_indices]
        return {
            "doc_id": rows["doc_id"].take(row_indices),
            "start": span_starts + shift,
            "end": span_ends + shift + window - 1,
            "text": pa.concat_arrays(
                [pa.nulls(len(duplicates.starts), pa.binary()), unresolved_text]
            ),
        }

    return map_groups(
        slices, "shard", process_shard, "doc_id long, start int, end int, text binary"
    )


def _append_separators(texts: TextArray) -> TextArray:
    """Append each text's index as a separator so that matches do not extend into the next text."""
    data, offsets = texts.framed(b"", bytes(_SEPARATOR_BYTES))
    data = data.copy()
    separators = np.arange(len(offsets) - 1, dtype=f"u{_SEPARATOR_BYTES}")
    data[Spans(offsets[1:] - _SEPARATOR_BYTES, offsets[1:]).positions()] = (
        separators.view(np.uint8)
    )
    return TextArray(data, offsets)


def _remove_spans(rows: pa.RecordBatch, texts: TextArray) -> Columns:
    removed_spans = build_span_lists(*flatten_span_lists(rows["spans"]), len(rows))
    row_indices, spans = flatten_span_lists(removed_spans)
    removed = Spans(*(bound + texts.offsets[row_indices] for bound in spans))
    removed_before = lengths_to_offsets(spans.lengths)[
        np.searchsorted(removed.starts, texts.offsets)
    ]
    deduplicated = TextArray(
        np.delete(texts.data, removed.positions()), texts.offsets - removed_before
    )
    return {
        "doc_id": rows["doc_id"],
        "n_bytes": texts.lengths,
        "removed_spans": removed_spans,
        "kept": deduplicated.to_arrow(),
    }
