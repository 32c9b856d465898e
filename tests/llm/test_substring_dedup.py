"""Tests for the run-length index and substring deduplication against a brute-force reference."""

from __future__ import annotations

import hashlib
import random
import re
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.made_up_corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
)
from tillstar.llm import queries
from tillstar.llm.run_length_index import RunLengthIndex
from tillstar.llm.substring_dedup import remove_repeated_substrings
from tillstar.llm.suffix_array import suffix_array


def expected_removals(texts, window) -> dict[int, tuple]:
    seen, result = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        removal_mask = bytearray(len(data))
        for offset in range(len(data) - window + 1):
            if data[offset : offset + window] in seen:
                removal_mask[offset : offset + window] = b"\1" * window
            seen.add(data[offset : offset + window])
        spans = [match.span() for match in re.finditer(b"\1+", removal_mask)]
        result[doc_id] = (
            len(data),
            spans,
            bytes(b for b, is_removed in zip(data, removal_mask) if not is_removed),
        )
    return result


def collect_removals(df, **kwargs) -> dict[int, tuple]:
    return {
        i: row[1:]
        for i, row in collect_by_id(remove_repeated_substrings(df, **kwargs)).items()
    }


@settings(deadline=None, database=None)
@given(st.text("ab\0", min_size=1, max_size=200).map(str.encode))
def test_matching_statistics_point_to_lexicographic_predecessor(data):
    text = np.frombuffer(data, np.uint8)
    suffix_order = sorted(range(len(data) + 1), key=lambda offset: data[offset:])
    assert suffix_array(text).tolist() == suffix_order
    pointers, lengths = RunLengthIndex.of(text).matching_statistics(text, 20)
    for predecessor, offset in zip(suffix_order, suffix_order[1:]):
        assert pointers[offset] == predecessor
        assert min(lengths[offset], 20) == len(
            commonprefix([data[offset : offset + 20], data[predecessor:]])
        )


def test_duplicated_text_adds_few_index_runs():
    base_index, repeated_index = (
        RunLengthIndex.of(
            np.frombuffer(generate_text(300, 1).encode() * copies, np.uint8)
        )
        for copies in (1, 50)
    )
    assert repeated_index.lengths.sum() - 1 == 50 * (base_index.lengths.sum() - 1)
    assert len(repeated_index.letters) < 1.05 * len(base_index.letters)


def test_suffix_array_handles_text_too_long_for_packed_keys():
    symbols = np.random.default_rng(0).permutation(1 << 21)
    assert np.array_equal(suffix_array(symbols)[1:], np.argsort(symbols))


def test_sample_documents_match_reference(spark, sample, sample_texts):
    expected = {
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, (size, spans, retained_bytes) in expected_removals(
            sample_texts, 100
        ).items()
    }
    assert (
        set(map(tuple, queries.substring_removals(spark, sample).collect())) == expected
    )


def test_edge_case_documents(odd, spread_out):
    assert collect_removals(odd) == expected_removals(EDGE_CASE_TEXTS, 100)
    assert collect_removals(odd.limit(0)) == {}


def test_repeats_within_document_and_at_length_threshold(spark):
    line = "".join(map(chr, random.Random(1).choices(range(33, 127), k=300)))
    texts = {
        1: line,
        2: f" {line[:99]} ",
        3: f" {line[150:250]} ",
        4: line[:60],
        5: line[60:120],
    }
    for period in range(1, 120):
        pattern = "".join(
            map(chr, random.Random(period).choices(range(33, 127), k=period))
        )[::-1]
        texts[100 + period] = (pattern * 101)[: 100 + period]
    assert collect_removals(documents(spark, texts)) == expected_removals(texts, 100)


@pytest.mark.parametrize(("window", "shard_bytes"), [(12, 400), (3, 2000)])
def test_skewed_anchors_exceeding_shard_size(spark, window, shard_bytes):
    rng = random.Random(window)

    def generate_noise() -> str:
        return "".join(rng.choices("abc", k=rng.randrange(15)))

    texts = {
        n: generate_noise() + "all of them share this" * (n % 3 > 0) + generate_noise()
        for n in range(2500)
    }
    actual = collect_removals(
        documents(spark, texts), window=window, shard_bytes=shard_bytes
    )
    assert actual == expected_removals(texts, window)
