"""Test pattern search and the contamination report against brute-force references."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import duckdb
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
from tests.support import assert_same
from tillstar.definitions import build_reference_sql
from tillstar.llm import queries
from tillstar.llm.arrays import Spans, lengths_to_offsets
from tillstar.llm.decontamination import find_contamination
from tillstar.llm.wu_manber import PatternSet
from tillstar.operators.frames import create_small_dataframe

ITEM_COLUMNS = "item_id long, text string, size string"


def split_words(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def expected_report(texts, items) -> dict[int, tuple]:
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        if words := split_words(text):
            for start in range(max(1, len(words) - 12)):
                item_ids_by_ngram[tuple(words[start : start + 13])].add(item_id)
    report = {}
    ngram_sizes = set(map(len, item_ids_by_ngram))
    for doc_id, text in texts.items():
        words = split_words(text)
        hit_positions = set()
        matched_ids = set()
        for size in ngram_sizes:
            for start in range(len(words) - size + 1):
                if item_ids := item_ids_by_ngram.get(
                    tuple(words[start : start + size])
                ):
                    hit_positions.update(range(start, start + size))
                    matched_ids |= item_ids
        sorted_ids = sorted(map(str, matched_ids - {None}))
        report[doc_id] = (
            len(words),
            len(hit_positions),
            sorted_ids,
            bool(hit_positions) and 20 * len(hit_positions) >= len(words),
        )
    return report


@settings(deadline=None, database=None)
@given(st.lists(st.text("ab", min_size=1, max_size=80), max_size=8), st.randoms())
def test_search_finds_all_pattern_occurrences(patterns, rng):
    text = "".join(rng.choice([*patterns, "a", "b", "c" * 9]) for _ in range(60))
    offsets = lengths_to_offsets(np.array(list(map(len, patterns)), int))
    pattern_bytes = np.frombuffer("".join(patterns).encode(), np.uint8)
    pattern_set = PatternSet(pattern_bytes, Spans(offsets[:-1], offsets[1:]))
    matches = sorted(zip(*pattern_set.search(np.frombuffer(text.encode(), np.uint8))))
    candidates = (
        (start, index) for start in range(len(text)) for index in range(len(patterns))
    )
    assert matches == [
        (start, index)
        for start, index in candidates
        if text.startswith(patterns[index], start)
    ]


def test_sample_documents_match_reference(spark, sample, sample_texts):
    items = queries.table(spark, sample, "benchmark").collect()
    expected = {
        (
            doc_id,
            n_words,
            n_hit,
            len(item_ids),
            hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
            contaminated,
        )
        for doc_id, (n_words, n_hit, item_ids, contaminated) in expected_report(
            sample_texts, items
        ).items()
    }
    assert (
        set(map(tuple, queries.benchmark_contamination(spark, sample).collect()))
        == expected
    )
    assert any(contaminated for *_, contaminated in expected)


def test_matches_reference_sql(spark, sample):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.read_parquet(f"{sample}/{table}.parquet").create_view(table)
        expected = connection.sql(
            build_reference_sql("benchmark_contamination")
        ).to_arrow_table()
    assert_same(queries.benchmark_contamination(spark, sample), expected)


@pytest.mark.parametrize("block_bytes", [1 << 22, 8000])
def test_edge_cases_match_reference_across_block_sizes(spark, odd, block_bytes):
    items = [
        (10, EDGE_CASE_TEXTS[5].replace(" ", ", ")),
        (9, generate_text(20, 1)),
        (9, "ONE"),
        (9, "ONE"),
        (2, "spam " * 20),
        (3, None),
        (4, "?!"),
        (5, "two three one"),
        (6, generate_text(3000, 5)),
        (None, "two; three"),
    ]
    benchmark = create_small_dataframe(spark, items, ITEM_COLUMNS)
    rows_by_id = collect_by_id(
        find_contamination(odd, benchmark, block_bytes=block_bytes)
    )
    report = {
        doc_id: (row.n_words, row.n_hit, row.item_ids, row.contaminated)
        for doc_id, row in rows_by_id.items()
    }
    assert report == expected_report(EDGE_CASE_TEXTS, items)
    assert rows_by_id[9].hit_spans == [(0, 3000)]


def test_five_percent_threshold_and_empty_inputs(spark):
    corpus = documents(
        spark,
        {
            1: "key " + generate_text(19, 1),
            2: "key " + generate_text(20, 1),
            3: "monkeys",
        },
    )
    benchmark = create_small_dataframe(spark, [(1, "Key")], ITEM_COLUMNS)
    assert list(
        collect_by_id(find_contamination(corpus, benchmark).where("contaminated"))
    ) == [1]
    empty_benchmark_report = find_contamination(corpus, benchmark.limit(0))
    assert [row.n_hit for row in empty_benchmark_report.collect()] == [0] * 3
    assert find_contamination(corpus.limit(0), benchmark).collect() == []
