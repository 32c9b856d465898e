"""Detect benchmark contamination in a corpus by word n-gram overlap.

Words are runs of ASCII letters, ASCII digits and non-ASCII characters, with A to Z lowercased.
Each sliding window (n-gram) of a benchmark item becomes a byte pattern, and every task searches
its own documents for all patterns at once. The document texts are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, col, collect_list, flatten, sort_array

from tillstar.llm.arrays import (
    ALPHANUMERIC,
    Spans,
    TextArray,
    WordArray,
    group_into_lists,
    lengths_to_offsets,
    sorted_distinct,
)
from tillstar.llm.corpus import Columns, broadcast, map_texts, select_texts, workspace
from tillstar.llm.spans import SPANS_TYPE, merge_spans, build_span_lists, total_length
from tillstar.llm.wu_manber import PatternSet
from tillstar.operators.frames import union_all
from tillstar.operators.ranking import running_total
from tillstar.operators.staging import stage

_WINDOWS_PER_EXCERPT = 1024
_CHUNK_BYTES = 2 << 20


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = 13,
    min_hit_percent: int = 5,
    block_bytes: int = 4 << 20,
) -> DataFrame:
    """Return per-document ``n_words``, ``n_hit``, ``hit_spans``, ``item_ids`` and ``contaminated``.

    A window is ``window`` consecutive words of a benchmark item, or the whole item if shorter. A
    document word is a hit if it falls within a matched window. ``hit_spans`` holds the ranges of
    those words, and ``item_ids`` the matched items, sorted as strings. A document is contaminated
    if it has a hit and at least ``min_hit_percent`` percent of its words are hits.

    The benchmark is broadcast in blocks of about ``block_bytes`` of text, and the corpus is scanned
    once per block. The block size does not affect the result.

    Null text is treated as empty, and items without words produce no windows. Benchmark rows with
    the same id form one item; rows with a null id produce hits but are omitted from ``item_ids``.
    Documents are deduplicated with ``corpus.deduplicate_by_key``. Extra columns are ignored, and
    either input may be empty.
    """
    texts_df = select_texts(documents)
    with workspace(documents.sparkSession) as materialize:
        block_matches = [
            _find_window_matches(texts_df, _WindowIndex(block, window))
            for block in _iter_benchmark_blocks(benchmark, window, block_bytes)
        ]
        merged_df = (
            union_all(block_matches)
            .groupBy("doc_id", "n_words")
            .agg(
                merge_spans(flatten(collect_list("hit_spans"))).alias("hit_spans"),
                array_distinct(flatten(collect_list("item_ids"))).alias("item_ids"),
            )
        )
        matches_df = materialize(
            merged_df.withColumn("n_hit", total_length(col("hit_spans")))
        )
    n_hit, n_words = col("n_hit"), col("n_words")
    return matches_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        "hit_spans",
        sort_array("item_ids").alias("item_ids"),
        ((n_hit > 0) & (100 * n_hit >= min_hit_percent * n_words)).alias(
            "contaminated"
        ),
    )


class _WindowIndex:
    """Inverted index from each distinct window of a benchmark block to the items containing it."""

    def __init__(self, block: pa.Table, window: int):
        encoded_ids = block["item_id"].combine_chunks().dictionary_encode()
        words = WordArray.of(TextArray.of(block["text"].combine_chunks()), ALPHANUMERIC)
        excerpt_indices, first, last = words.windows(window)
        padded_spans = Spans(words.spans.starts[first] - 1, words.spans.ends[last] + 1)

        data = words.texts.data.tobytes()
        pattern_to_id = {}
        ranges = zip(padded_spans.starts.tolist(), padded_spans.ends.tolist())
        pattern_ids = np.array(
            [
                pattern_to_id.setdefault(data[a:b], len(pattern_to_id))
                for a, b in ranges
            ],
            int,
        )
        _, unique_indices = np.unique(pattern_ids, return_index=True)
        self.word_counts = (last - first + 1)[unique_indices]
        self.patterns = PatternSet(
            words.texts.data, Spans(*(a[unique_indices] for a in padded_spans))
        )

        item_indices = encoded_ids.indices.fill_null(-1).to_numpy()[excerpt_indices]
        postings = sorted_distinct(
            (pattern_ids << 32 | item_indices)[item_indices >= 0]
        )
        self._item_ids = encoded_ids.dictionary
        self._holders = postings.astype(np.int32)
        self._first_holder = lengths_to_offsets(
            np.bincount(postings >> 32, minlength=len(unique_indices))
        )

    def item_lists(
        self, doc_indices: np.ndarray, pattern_ids: np.ndarray, n_docs: int
    ) -> pa.Array:
        """Return the ids of the matched benchmark items for each of ``n_docs`` documents."""
        doc_indices, pattern_ids = np.divmod(
            sorted_distinct(doc_indices << 32 | pattern_ids), 1 << 32
        )
        posting_spans = Spans(
            self._first_holder[pattern_ids], self._first_holder[pattern_ids + 1]
        )
        pairs = (
            np.repeat(doc_indices, posting_spans.lengths) << 32
            | self._holders[posting_spans.positions()]
        )
        doc_indices, item_indices = np.divmod(sorted_distinct(pairs), 1 << 32)
        return group_into_lists(self._item_ids.take(item_indices), doc_indices, n_docs)


def _iter_benchmark_blocks(
    benchmark: DataFrame, window: int, block_bytes: int
) -> Iterator[pa.Table]:
    """Yield the benchmark in one or more blocks, splitting long items into overlapping excerpts."""

    def split_into_excerpts(batch: pa.RecordBatch, texts: TextArray) -> Columns:
        words = WordArray.of(texts, ALPHANUMERIC)
        row_indices, first, last = words.windows(window, _WINDOWS_PER_EXCERPT)
        excerpts = words.texts.cut(
            Spans(words.spans.starts[first], words.spans.ends[last])
        )
        item_ids = batch["item_id"].take(row_indices)
        return {
            "item_id": item_ids,
            "text": excerpts.to_arrow(),
            "size": excerpts.lengths,
        }

    items_df = benchmark.selectExpr(
        "string(item_id) AS item_id", "coalesce(text, '') AS text"
    )
    excerpts_df = stage(
        map_texts(
            items_df, split_into_excerpts, "item_id string, text binary, size long"
        ),
        "items",
    )
    cumulative_df, total_bytes = running_total(
        excerpts_df, ["item_id"], "size", "reached"
    )
    for offset in range(0, max(total_bytes, 1), block_bytes):
        in_block = col("reached").between(offset + 1, offset + block_bytes)
        yield cumulative_df.where(in_block).select("item_id", "text").toArrow()


def _find_window_matches(texts_df: DataFrame, index: _WindowIndex) -> DataFrame:
    broadcast_index = broadcast(texts_df.sparkSession, index)

    def search(batch: pa.RecordBatch, texts: TextArray) -> Columns:
        words = WordArray.of(texts, ALPHANUMERIC)
        starts, pattern_ids = broadcast_index.value.patterns.search(words.texts.data)
        doc_indices = words.texts.owners(starts)
        first = np.searchsorted(words.spans.starts, starts) - words.firsts[doc_indices]
        hits = Spans(first, first + broadcast_index.value.word_counts[pattern_ids])
        return {
            "doc_id": batch["doc_id"],
            "n_words": words.counts,
            "hit_spans": build_span_lists(doc_indices, hits, len(batch)),
            "item_ids": broadcast_index.value.item_lists(
                doc_indices, pattern_ids, len(batch)
            ),
        }

    schema_ddl = (
        f"doc_id long, n_words long, hit_spans {SPANS_TYPE}, item_ids array<string>"
    )
    matches_df = stage(map_texts(texts_df, search, schema_ddl, _CHUNK_BYTES), "hits")
    broadcast_index.destroy()
    return matches_df
