"""Tests for the quality classifier's held-out accuracy and its host and path priors."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.llm.made_up_corpus import EDGE_CASE_TEXTS, collect_by_id, generate_text
from tillstar.llm import queries
from tillstar.llm.quality_classifier import classify_quality, compute_site_posteriors
from tillstar.llm.urls import extract_host, extract_section
from tillstar.operators.frames import create_small_dataframe

LABEL_COLUMNS = "doc_id long, quality int, toxic int"
PROBABILITY_COLUMNS = "site struct<host: string, path: string>, chance double"


def compute_posterior_rates(spark, probabilities) -> dict[tuple, float]:
    posteriors = compute_site_posteriors(
        create_small_dataframe(spark, probabilities, PROBABILITY_COLUMNS)
    ).collect()
    return {
        tuple(site): posterior.defective / posterior.documents
        for site, posterior in posteriors
    }


def held_out_rates(spark, data_dir: str, is_held_out) -> tuple[float, float, float]:
    labels_df = queries.table(spark, data_dir, "labels")
    predictions_df = queries.classify(
        queries.table(spark, data_dir, "documents"), labels_df.where(~is_held_out)
    )
    metrics_df = predictions_df.join(labels_df.where(is_held_out), "doc_id").selectExpr(
        "count_if(in_training) AS seen",
        "avg(int((p_low_quality > 0.5) = (quality = 0))) AS quality",
        "avg(if(toxic = 1, int(NOT kept), NULL)) AS toxic_caught",
        "avg(if(quality = 1 AND toxic = 0, int(kept), NULL)) AS clean_kept",
    )
    leaked_count, quality_accuracy, toxic_recall, clean_retention = metrics_df.first()
    assert leaked_count == 0
    return quality_accuracy, toxic_recall, clean_retention


def test_held_out_accuracy(spark, samples):
    metrics = held_out_rates(spark, str(samples / "sf0.1"), F.hash("doc_id") % 3 == 0)
    quality_accuracy, toxic_recall, clean_retention = metrics
    assert quality_accuracy > 0.99 and toxic_recall > 0.95 and clean_retention > 0.99


def test_held_out_accuracy_with_ten_percent_of_labels(spark, samples):
    metrics = held_out_rates(spark, str(samples / "sf0.1"), F.hash("doc_id") % 10 != 0)
    quality_accuracy, toxic_recall, clean_retention = metrics
    assert quality_accuracy > 0.99 and toxic_recall > 0.85 and clean_retention > 0.98


def test_learns_shared_word_stem_from_three_examples(spark):
    # The abusive words are synthetic, and each appears in only one document.
    def make_text(doc_id: int, is_abusive: bool) -> str:
        stem = "grobnak" if is_abusive else "felimor"
        return " ".join(
            [
                generate_text(80, doc_id),
                *(f"{stem}{doc_id:03}{suffix}" for suffix in "abcdef"),
            ]
        )

    rows = [
        (doc_id, make_text(doc_id, doc_id % 20 == 0), None) for doc_id in range(200)
    ]
    predictions_df = classify_quality(
        create_small_dataframe(spark, rows, "doc_id long, text string, url string"),
        create_small_dataframe(
            spark, [(n, n % 20 == 0) for n in range(60)], "doc_id long, abusive boolean"
        ),
        host=extract_host(col("url")),
        path=extract_section(col("url")),
    )
    assert set(collect_by_id(predictions_df.where("NOT kept"))) == set(
        range(0, 200, 20)
    )


def test_sparse_sites_shrink_toward_host_and_corpus_rates(spark):
    rng, probabilities = random.Random(0), []
    for host, rate in {
        "bad": 0.8,
        **{f"fine{n}": 0.05 + n / 50 for n in range(12)},
    }.items():
        probabilities += [
            ((host, f"p{n % 4}"), float(rng.random() < rate)) for n in range(400)
        ]
    rates = compute_posterior_rates(
        spark, [*probabilities, (("bad", "new"), 0.0), ((None, None), 1.0)]
    )
    assert rates["bad", "p0"] == pytest.approx(0.8, abs=0.08)
    assert rates["bad", "new"] > 0.7
    assert 0.2 < rates[None, None] < 0.45


def test_sites_differing_only_by_sampling_noise_share_a_prior(spark):
    rng = random.Random(0)
    probabilities = [
        ((f"h{n % 50}", f"p{n % 3}"), float(rng.random() < 0.3)) for n in range(3000)
    ]
    assert all(
        0.24 < rate < 0.36
        for rate in compute_posterior_rates(spark, probabilities).values()
    )


def test_site_prior_determines_prediction_for_borderline_text(spark, spread_out):
    def make_text(seed: int, num_symbols: int) -> str:
        return generate_text(60, seed) + " $" * num_symbols

    rng, rows, labels = random.Random(0), [], []
    for i in range(900):
        site = ("spam.test/a", "blog.test/posts", "blog.test/guests")[i % 3]
        is_junk = rng.random() < (0.03 if "posts" in site else 0.9)
        rows.append(
            (i, make_text(i, rng.randrange(20) + 10 * is_junk), f"https://{site}/")
        )
        labels.append((i, is_junk))
    rows += [(1000 + i, make_text(0, 12), rows[i][2]) for i in range(3)]
    predictions_df = classify_quality(
        create_small_dataframe(spark, rows, "doc_id long, text string, url string"),
        create_small_dataframe(spark, labels, "doc_id long, junk boolean"),
        host=extract_host(col("url")),
        path=extract_section(col("url")),
        max_labels=600,
    )
    predictions = collect_by_id(predictions_df)
    assert sum(row.in_training for row in predictions.values()) == 600
    assert len({predictions[doc_id].text_junk for doc_id in (1000, 1001, 1002)}) == 1
    assert [predictions[doc_id].kept for doc_id in (1000, 1001, 1002)] == [
        False,
        True,
        False,
    ]


def test_edge_case_documents_and_labels(spark, odd):
    labels = [
        (8, 0, 0),
        (8, 1, None),
        (11, 0, 0),
        (5, 1, 0),
        (6, 1, 0),
        (6, 1, 0),
        (9, 1, 0),
    ]
    labels += [(0, 0, 0), (7, None, None), (None, 0, 1), (404, 0, 1)]
    predictions = collect_by_id(
        queries.classify(odd, create_small_dataframe(spark, labels, LABEL_COLUMNS))
    )
    assert set(predictions) == set(EDGE_CASE_TEXTS)
    assert {doc_id for doc_id, row in predictions.items() if row.in_training} == {
        0,
        5,
        6,
        8,
        9,
        11,
    }
    assert [predictions[doc_id].kept for doc_id in (-1, 0, 1, 8, 5, 10)] == [
        False
    ] * 4 + [True] * 2
    assert all(0 <= value <= 1 for row in predictions.values() for value in row[3:])


def test_empty_labels_or_documents(spark, odd):
    empty_labels_df = create_small_dataframe(spark, [], LABEL_COLUMNS)
    assert set(
        collect_by_id(queries.classify(odd, empty_labels_df).where("NOT kept"))
    ) == {-1, 0, 1}
    assert queries.classify(odd.limit(0), empty_labels_df).collect() == []
