"""Tests for SimHash fingerprints and near-duplicate groups against a brute-force reference."""

from __future__ import annotations

import random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests.llm.made_up_corpus import EDGE_CASE_TEXTS, collect_by_id
from tillstar.llm import queries
from tillstar.llm.hamming_index import find_spanning_edges
from tillstar.llm.simhash import near_duplicate_groups
from tillstar.operators.frames import create_small_dataframe


def expected_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array([xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64)
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def connected_components(nodes, edges) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return {node: min(component) for node, component in components.items()}


def expected_groups(
    fingerprints: dict[int, int], max_distance: int = 4
) -> dict[int, int]:
    pairs = ((a, b) for a in fingerprints for b in fingerprints if a < b)
    edges = (
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    )
    return connected_components(fingerprints, edges)


def test_sample_documents_match_reference(spark, sample, sample_texts):
    fingerprints = {
        doc_id: expected_fingerprint(text) for doc_id, text in sample_texts.items()
    }
    expected = {
        (i, f"{fingerprints[i]:016x}", group)
        for i, group in expected_groups(fingerprints).items()
    }
    assert (
        set(map(tuple, queries.near_duplicate_components(spark, sample).collect()))
        == expected
    )


def test_edge_case_documents(odd, spread_out):
    fingerprints = {
        doc_id: expected_fingerprint(text) for doc_id, text in EDGE_CASE_TEXTS.items()
    }
    actual = collect_by_id(near_duplicate_groups(odd))
    assert {
        doc_id: row.fingerprint % 2**64 for doc_id, row in actual.items()
    } == fingerprints
    assert {
        doc_id: row.component_id for doc_id, row in actual.items()
    } == expected_groups(fingerprints)
    assert near_duplicate_groups(odd.limit(0)).collect() == []


@pytest.mark.parametrize(
    ("distance", "segments", "tile_rows"),
    [(4, 2, 1 << 19), (4, 2, 40), (7, 3, 100), (1, 8, 100)],
)
def test_spanning_edges_preserve_connected_components(
    spark, distance, segments, tile_rows
):
    rng = random.Random(distance)

    def flip_random_bits(value: int, num_bits: int) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    values = {
        flip_random_bits(2**64 - 1, rng.randrange(distance + 2)) for _ in range(400)
    }
    for _ in range(600):
        values |= {
            base := rng.getrandbits(64),
            flip_random_bits(base, distance + rng.randrange(2)),
        }
    fingerprints = dict(enumerate(values))
    signed_rows = [
        (node, (value + 2**63) % 2**64 - 2**63) for node, value in fingerprints.items()
    ]
    fingerprints_df = create_small_dataframe(
        spark, signed_rows, "node long, fingerprint long"
    )
    edges = find_spanning_edges(
        fingerprints_df, distance, segments=segments, tile_rows=tile_rows
    ).collect()
    assert connected_components(fingerprints, edges) == expected_groups(
        fingerprints, distance
    )


def test_dense_cluster_yields_far_fewer_edges_than_pairs(spark):
    fingerprints_df = spark.range(1024).selectExpr("id AS node", "id AS fingerprint")
    assert find_spanning_edges(fingerprints_df, 4).count() < 3 * 1024
