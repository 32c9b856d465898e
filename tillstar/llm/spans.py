"""Helpers for array columns of spans (half-open intervals within a document)."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import aggregate, arrow_udf, lit

from tillstar.llm.arrays import Spans, group_into_lists

SPANS_TYPE = "array<struct<start: int, end: int>>"


def merge_spans_by_owner(
    row_indices: np.ndarray, spans: Spans
) -> tuple[np.ndarray, Spans]:
    """Merge overlapping or adjacent spans within each row. The result is sorted."""
    starts = np.sort(row_indices << 32 | spans.starts)
    ends = np.sort(row_indices << 32 | spans.ends)
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] > ends[:-1]
    row_indices, starts = np.divmod(starts[is_boundary[:-1]], 1 << 32)
    return row_indices, Spans(starts, ends[is_boundary[1:]] % (1 << 32))


def build_span_lists(row_indices: np.ndarray, spans: Spans, n_rows: int) -> pa.Array:
    """Build a ``SPANS_TYPE`` array with the merged spans of each of ``n_rows`` rows."""
    row_indices, spans = merge_spans_by_owner(row_indices, spans)
    values = pa.StructArray.from_arrays(
        [offsets.astype(np.int32) for offsets in spans], ["start", "end"]
    )
    return group_into_lists(values, row_indices, n_rows)


def flatten_span_lists(span_lists: pa.Array) -> tuple[np.ndarray, Spans]:
    """Flatten a ``SPANS_TYPE`` column into row indices and spans, treating null as empty."""
    values = span_lists.flatten()
    starts, ends = (
        values.field(name).to_numpy().astype(np.int64) for name in ("start", "end")
    )
    counts = span_lists.value_lengths().fill_null(0).to_numpy()
    return np.repeat(np.arange(len(span_lists)), counts), Spans(starts, ends)


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans in each array and return them sorted."""

    def merge(span_lists: pa.Array) -> pa.Array:
        return build_span_lists(*flatten_span_lists(span_lists), len(span_lists))

    return arrow_udf(merge, SPANS_TYPE)(spans)


def total_length(spans: Column) -> Column:
    """Sum the span lengths in each array."""
    return aggregate(
        spans, lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
