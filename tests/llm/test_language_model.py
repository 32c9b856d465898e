"""Test the PPM and unigram language models against symbol-by-symbol reference implementations."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict
from math import log10

import pytest
from pyspark.sql.functions import col, lit

from tests.llm.made_up_corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
)
from tillstar.llm import queries
from tillstar.llm.language_model import (
    BOUNDARY,
    compute_ppm_scores,
    compute_unigram_scores,
)


def count_ngrams(text: str | None, order: int) -> Counter:
    padded = BOUNDARY * order + (text or "").encode() + BOUNDARY
    return Counter(
        (padded[pos - order : pos], padded[pos]) for pos in range(order, len(padded))
    )


def train_reference_model(texts, order: int) -> dict[bytes, Counter]:
    trie = defaultdict(Counter)
    for text in texts:
        for (context, symbol), count in count_ngrams(text, order).items():
            for start in range(order + 1):
                trie[context[start:]][symbol] += count
    return dict(trie)


def chance(trie, context: bytes, symbol: int) -> float:
    escape_prob, excluded = 1.0, set()
    for start in range(len(context) + 1):
        if symbol_counts := trie.get(context[start:]):
            weights = {
                candidate: count - 0.5
                for candidate, count in symbol_counts.items()
                if candidate not in excluded
            }
            total = sum(weights.values()) + len(symbol_counts) / 2
            if symbol in weights:
                return escape_prob * weights[symbol] / total
            escape_prob *= len(symbol_counts) / 2 / total
            excluded |= set(symbol_counts)
    return escape_prob / (256 - len(excluded))


def expected_word_scores(texts, is_training) -> dict[int, tuple]:
    tokens_by_id = {
        doc_id: [*(text or "").encode().lower().split(), b""]
        for doc_id, text in texts.items()
    }
    counts = Counter(
        token
        for doc_id in tokens_by_id
        if is_training(doc_id)
        for token in tokens_by_id[doc_id]
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    return {
        doc_id: (
            len(tokens),
            sum(token in counts for token in tokens),
            counts.total(),
            pytest.approx(
                sum(log10((counts[token] + 0.5) / smoothed_total) for token in tokens),
                rel=1e-9,
            ),
        )
        for doc_id, tokens in tokens_by_id.items()
    }


def test_reference_model_probabilities_sum_to_one():
    trie = train_reference_model([generate_text(200, 1)], 3)
    for context in (b"ba ", b"xba", b"xyz"):
        assert sum(
            chance(trie, context, symbol) for symbol in range(256)
        ) == pytest.approx(1)


@pytest.mark.parametrize(("order", "head_keys"), [(5, 2000), (7, 1 << 20), (0, 0)])
def test_ppm_scores_match_reference_on_edge_cases(odd, order, head_keys):
    trie = train_reference_model(
        (text for doc_id, text in EDGE_CASE_TEXTS.items() if doc_id % 2), order
    )
    scores = compute_ppm_scores(
        odd, col("lang") == "en", order=order, head_keys=head_keys
    )
    expected = {
        doc_id: sum(
            count * log10(chance(trie, *ngram))
            for ngram, count in count_ngrams(text, order).items()
        )
        for doc_id, text in EDGE_CASE_TEXTS.items()
    }
    assert {
        doc_id: row.score for doc_id, row in collect_by_id(scores).items()
    } == pytest.approx(expected, rel=1e-9)


def test_unigram_scores_match_reference_on_edge_cases(odd, spread_out):
    scores = collect_by_id(
        compute_unigram_scores(odd, col("lang") == "en", head_keys=100)
    )
    expected = expected_word_scores(EDGE_CASE_TEXTS, lambda doc_id: doc_id % 2)
    assert {doc_id: row[1:] for doc_id, row in scores.items()} == expected


def test_sample_documents_match_reference(spark, sample, sample_texts):
    def is_training(doc_id: int) -> bool:
        return zlib.crc32(str(doc_id).encode()) % 5 != 1

    scores = collect_by_id(queries.language_model_scores(spark, sample))
    expected = expected_word_scores(sample_texts, is_training)
    assert {doc_id: row[2:6] for doc_id, row in scores.items()} == expected
    assert all(row.held_out != is_training(doc_id) for doc_id, row in scores.items())
    held_out_scores = sorted(
        row.bits_per_byte for row in scores.values() if row.held_out
    )
    assert held_out_scores[len(held_out_scores) // 2] < 3


def test_held_out_text_scores_better_than_shuffled_text(spark):
    held_out_text = generate_text(200, 2)
    texts = {
        0: generate_text(5000, 1),
        1: held_out_text,
        2: "".join(random.Random(0).sample(held_out_text, len(held_out_text))),
    }
    scores = collect_by_id(
        compute_ppm_scores(documents(spark, texts), col("doc_id") == 0, order=2)
    )
    assert 2 * scores[1].bits_per_byte < scores[2].bits_per_byte


def test_handles_empty_training_set_and_empty_input(spark):
    corpus = documents(spark, {1: "abc", 2: None})
    always_false = lit(False)
    scores = compute_ppm_scores(corpus, always_false, order=1).collect()
    assert [row.bits_per_byte for row in scores] == pytest.approx([8, 8])
    assert [
        row.base_score for row in compute_unigram_scores(corpus, always_false).collect()
    ] == [0, 0]
    assert compute_ppm_scores(corpus.limit(0), always_false, order=1).collect() == []
    assert compute_unigram_scores(corpus.limit(0), always_false).collect() == []
