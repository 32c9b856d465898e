"""Group near-duplicate documents by the SimHash fingerprints of their word shingles."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce
from xxhash import xxh64_intdigest

from tillstar.llm.arrays import (
    SPACE_SEPARATED,
    TextArray,
    WordArray,
    lengths_to_offsets,
    segment_sums,
)
from tillstar.llm.corpus import Columns, map_texts, select_texts, workspace
from tillstar.llm.hamming_index import find_spanning_edges
from tillstar.operators.components import find_component_roots
from tillstar.operators.joins import join_spread
from tillstar.operators.staging import stage

_SEED = 42
_BYTE_COUNTER_LIMIT = 255


def near_duplicate_groups(
    documents: DataFrame, *, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return each document's ``fingerprint`` and ``component_id``.

    Documents are linked if their :func:`fingerprints` are within Hamming distance ``max_distance``,
    and ``component_id`` is the smallest ``doc_id`` in the connected component. Fingerprints are
    deduplicated before the search, so a large group of copies costs no more than one document.

    Texts with no words have fingerprint zero and are linked normally. Input rows are deduplicated
    by ``corpus.deduplicate_by_key``, other columns are ignored, and empty input returns no rows.
    """
    with workspace(documents.sparkSession) as materialize:
        hashed = stage(
            fingerprints(documents, shingle_words=shingle_words), "fingerprints"
        )
        nodes = stage(
            hashed.groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "points"
        )
        components = nodes.join(
            find_component_roots(find_spanning_edges(nodes, max_distance)),
            "node",
            "left",
        )
        labels = components.select(
            "fingerprint", coalesce("component", "node").alias("component_id")
        )
        labelled = join_spread(hashed, labels, "fingerprint", "doc_id")
        return materialize(labelled.select("doc_id", "fingerprint", "component_id"))


def fingerprints(documents: DataFrame, *, shingle_words: int = 4) -> DataFrame:
    """Return each ``doc_id`` and its 64-bit SimHash ``fingerprint`` as a BIGINT.

    A bit is set if it is set in more than half of the XXH64 hashes of the document's shingles,
    including duplicates, so ties give 0. A shingle is ``shingle_words`` words, or all words of a
    shorter text, ASCII-lowercased and joined by single spaces. Null text has no words.
    """

    def hash_batch(batch: pa.RecordBatch, texts: TextArray) -> Columns:
        words = WordArray.of(texts, SPACE_SEPARATED)
        row_indices, first_words, last_words = words.windows(shingle_words)
        data = words.texts.data.tobytes()
        byte_ranges = zip(
            words.spans.starts[first_words].data, words.spans.ends[last_words].data
        )
        hashes = np.fromiter(
            (xxh64_intdigest(data[start:end], _SEED) for start, end in byte_ranges),
            np.uint64,
        )
        counts = np.bincount(row_indices, minlength=len(batch))
        return {
            "doc_id": batch["doc_id"],
            "fingerprint": _majority_vote_bits(hashes, counts),
        }

    return map_texts(
        select_texts(documents), hash_batch, "doc_id long, fingerprint long"
    )


def _majority_vote_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Compute the bitwise majority of each text's hashes.

    Each uint64 packs eight one-byte counters, so one addition counts a bit in all eight bytes.
    """
    offsets = lengths_to_offsets(counts)
    segment_offsets = np.union1d(
        offsets, np.arange(0, len(hashes), _BYTE_COUNTER_LIMIT)
    )
    text_boundaries = np.searchsorted(segment_offsets, offsets)
    result = np.zeros((len(counts), 8), np.uint8)
    for bit in range(8):
        counters = segment_sums(
            hashes >> bit & 0x0101010101010101, segment_offsets, np.uint64
        )
        votes = segment_sums(counters.view(np.uint8).reshape(-1, 8), text_boundaries)
        result |= (2 * votes > counts[:, None]).astype(np.uint8) << bit
    return result.view(np.int64).ravel()
