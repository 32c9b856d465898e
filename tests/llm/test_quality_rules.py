"""Tests for quality rule counts against a Python reference, and for per-group thresholds."""

from __future__ import annotations

import re
from collections import Counter

from tests.llm.made_up_corpus import (
    COLUMNS,
    EDGE_CASE_TEXTS,
    collect_by_id,
    generate_text,
)
from tillstar.llm import queries
from tillstar.llm.quality_rules import apply_quality_rules
from tillstar.operators.frames import create_small_dataframe

WORD = re.compile(r"[^\x20\x09-\x0D]+")
COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def expected_counts(text: str) -> tuple:
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + i
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for i in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 2 * len(repeated_positions) > len(words),
    )


def assert_counts(results, texts):
    actual = {
        doc_id: tuple(row[name] for name in COUNTS) for doc_id, row in results.items()
    }
    assert actual == {
        doc_id: expected_counts(text or "") for doc_id, text in texts.items()
    }
    assert all(row.kept is False for row in results.values() if row.base_failed)


def test_sample_documents_match_reference_counts_and_labels(
    spark, sample, sample_texts
):
    results = collect_by_id(queries.quality_rule_verdicts(spark, sample))
    assert_counts(results, sample_texts)
    labels = queries.table(spark, sample, "labels").collect()
    eligible_labels = [
        label for label in labels if not results[label.doc_id].base_failed
    ]
    num_correct = sum(
        results[label.doc_id].kept == label.quality for label in eligible_labels
    )
    assert num_correct >= 0.98 * len(eligible_labels)


def test_edge_case_documents(odd, spread_out):
    results = collect_by_id(apply_quality_rules(odd))
    assert_counts(results, EDGE_CASE_TEXTS)
    assert results[5].kept and results[6].kept
    assert apply_quality_rules(odd.limit(0)).collect() == []


def test_thresholds_are_per_source_with_fallback_for_small_groups(spark):
    def make_symbol_heavy_text(seed: int) -> str:
        return generate_text(80, seed).replace(" ", " $")

    rows = [(n, generate_text(80, n), "en", "news") for n in range(200)]
    rows += [(n, make_symbol_heavy_text(n), None, "shop") for n in range(200, 240)]
    rows += [
        (300, make_symbol_heavy_text(1), "en", "news"),
        (301, make_symbol_heavy_text(2), "en", "tiny"),
    ]
    rows += [
        (302, make_symbol_heavy_text(3), None, None),
        (303, make_symbol_heavy_text(4), "rare", "tiny"),
    ]
    results = collect_by_id(
        apply_quality_rules(create_small_dataframe(spark, rows, COLUMNS))
    )
    rejected = {
        doc_id: row.failed_rules for doc_id, row in results.items() if not row.kept
    }
    assert rejected == dict.fromkeys((300, 301, 303), ["symbols"])


def test_repetition_thresholds_adapt_to_tail_of_source_distribution(spark):
    # The repetitive texts are synthetic.
    def make_text_with_repeated_words(num_words: int, seed: int) -> str:
        return (
            f"{generate_text(200 - num_words, seed)} {generate_text(num_words, seed)}"
        )

    def make_text_with_repeated_lines(seed: int) -> str:
        return "".join(
            f"{generate_text(20, 10 * seed + i)}\nrefrain\n" for i in range(10)
        )

    rows = [
        (n, generate_text(200, n), "en", "news" if n < 100 else "songs")
        for n in range(180)
    ]
    rows += [
        (n, make_text_with_repeated_words(20, n), "en", "songs")
        for n in range(180, 190)
    ]
    rows += [
        (n, make_text_with_repeated_lines(n), "en", "songs") for n in range(190, 200)
    ]
    rows += [
        (300, make_text_with_repeated_words(47, 1), "en", "news"),
        (301, make_text_with_repeated_words(47, 2), "en", "songs"),
    ]
    rows += [
        (302, make_text_with_repeated_lines(3), "en", "news"),
        (303, make_text_with_repeated_words(3, 4), "en", "news"),
    ]
    results = collect_by_id(
        apply_quality_rules(create_small_dataframe(spark, rows, COLUMNS))
    )
    rejected = {
        doc_id: row.failed_rules for doc_id, row in results.items() if not row.kept
    }
    assert rejected == {300: ["repeated_words"], 302: ["repeated_lines"]}
