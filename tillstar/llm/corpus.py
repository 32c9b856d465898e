"""Shared utilities for text operators: deduplication, Arrow batching and temporary storage."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, desc, lit, struct, to_json
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillstar.llm.arrays import TextArray, slice_by_weight
from tillstar.operators.dedupe import first_per_key
from tillstar.operators.staging import scratch_scope

Columns = Mapping[str, Any]

# Spark regex for a word: a run of characters other than ASCII whitespace.
WORD = r"[^\x20\x09-\x0D]+"

_WORKSPACE_SETTINGS = {
    # Delete a step's shuffle files as soon as its result is materialized.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Limit the batch size: several off-heap copies of a batch exist during transfer to Python.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def deduplicate_by_key(
    df: DataFrame, key: str = "doc_id", content: str = "text"
) -> DataFrame:
    """Return one row per non-null ``key``, preserving all columns.

    Rows with a null key are dropped because results reference rows by key. Among duplicates, the
    row with the greatest ``content`` is kept. If the keys are already unique, the check scans only
    the key column and the full rows are not shuffled.
    """
    keyed_df = df.where(col(key).isNotNull())
    key_counts = keyed_df.select(col(key).alias("key")).groupBy("key").count()
    if not key_counts.where("count > 1").count():
        return keyed_df
    aliases = dict(
        zip(
            keyed_df.columns,
            (f"column_{index}" for index in range(len(keyed_df.columns))),
        )
    )
    order = [desc(aliases[content]), to_json(struct(*aliases.values()))]
    return first_per_key(keyed_df.toDF(*aliases.values()), [aliases[key]], order).toDF(
        *keyed_df.columns
    )


def select_texts(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text`` (empty if null), then apply :func:`deduplicate_by_key`."""
    text = coalesce("text", lit("")).alias("text")
    return deduplicate_by_key(documents.select(col("doc_id").cast("long"), text))


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch, TextArray], Columns],
    schema_ddl: str,
    chunk_bytes: int = 1 << 18,
) -> DataFrame:
    """Apply ``func`` to chunks of whole rows, each with about ``chunk_bytes`` of ``text``.

    ``func`` receives the rows and their texts, and returns arrays matching ``schema_ddl``. Small
    chunks keep its temporary arrays in the CPU cache and its memory use independent of batch size.
    """
    schema = arrow_schema(schema_ddl)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_weight(
                TextArray.of(batch["text"]).lengths + 1, chunk_bytes
            ):
                chunk = batch[row_slice]
                yield pa.RecordBatch.from_pydict(
                    func(chunk, TextArray.of(chunk["text"])), schema
                )

    return df.mapInArrow(process_partition, schema_ddl)


def map_groups(
    df: DataFrame,
    group_col: str,
    func: Callable[[pa.RecordBatch, TextArray], Columns],
    schema_ddl: str,
    chunk_bytes: int = 1 << 17,
) -> DataFrame:
    """Like :func:`map_texts`, but keep rows with the same BIGINT ``group_col`` in one chunk.

    The caller must bound the group size. Small groups are batched into a single call.
    """
    schema = arrow_schema(schema_ddl)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_group(batches, group_col):
            group_ids = batch[group_col].to_numpy()
            bounds = np.flatnonzero(np.r_[True, group_ids[1:] != group_ids[:-1], True])
            group_sizes = np.diff(TextArray.of(batch["text"]).offsets[bounds] + bounds)
            for group_slice in slice_by_weight(group_sizes, chunk_bytes):
                chunk = batch[
                    int(bounds[group_slice.start]) : int(bounds[group_slice.stop])
                ]
                yield pa.RecordBatch.from_pydict(
                    func(chunk, TextArray.of(chunk["text"])), schema
                )

    return (
        df.repartition(group_col)
        .sortWithinPartitions(group_col)
        .mapInArrow(process_partition, schema_ddl)
    )


def arrow_schema(schema_ddl: str) -> pa.Schema:
    """Convert a DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema_ddl))


def broadcast(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object of bounded size, using cloudpickle to include its class definition."""

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Open a ``scratch_scope`` with temporary session settings that reduce disk and memory use."""
    original_conf = {name: spark.conf.get(name) for name in _WORKSPACE_SETTINGS}
    try:
        for name, value in _WORKSPACE_SETTINGS.items():
            spark.conf.set(name, value)
        with scratch_scope() as materialize:
            yield materialize
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def _rebatch_by_group(
    batches: Iterable[pa.RecordBatch], group_col: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch a stream sorted by ``group_col`` so that no group spans two batches."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        group_ids = batch[group_col].to_numpy()
        last_group_start = int(np.searchsorted(group_ids, group_ids[-1]))
        offset = 0
        if pending:
            offset = int(
                np.searchsorted(
                    group_ids, pending[0][group_col][0].as_py(), side="right"
                )
            )
            pending.append(batch[:offset])
            if offset == len(batch):
                continue
            yield pa.concat_batches(pending)
        if offset < last_group_start:
            yield batch[offset:last_group_start]
        pending = [batch.take(np.arange(last_group_start, len(batch)))]
    if pending:
        yield pa.concat_batches(pending)
