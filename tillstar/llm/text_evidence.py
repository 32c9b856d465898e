"""Predict a document's defects from its text, with one logistic regression model per defect.

The features are style metrics and counts of *markers*: words and stems that are much more common
in documents with the defect. Each term is weighted by its probability of being a marker given the
labelled sample, so many rare terms can provide a signal that none provides alone. A document's
vote for a stem grows with the number of its distinct words that share the stem, so related word
forms are learned from few examples. Features of a labelled document exclude its own votes
(leave-one-out) to avoid target leakage.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from math import log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_repeat,
    coalesce,
    col,
    lit,
    when,
    xxhash64,
)

from tillstar.llm.arrays import (
    ALPHANUMERIC,
    TextArray,
    WordArray,
    hash_windows,
    low_bytes,
    mix64,
    uint64_windows,
    segment_sums,
)
from tillstar.llm.corpus import Columns, broadcast, map_texts
from tillstar.operators.staging import stage, stage_with_metrics

_TERM_BITS = 22
_STEM_BYTES = (4, 6)
# Prior odds that a term is a marker, and the factor by which a marker raises its defect's odds.
_MARKER_ODDS, _MARKER_LIFT = 0.002, 8
# Lower probabilities are zeroed so that ordinary words in a long text do not add up to a marker.
_MIN_PROBABILITY = 1 / 255
_L2_PENALTY = 0.3
# Added to the text length so that very short texts do not produce extreme ratios.
_SMOOTHING_BYTES, _SMOOTHING_WORDS = 60, 10
_TYPICAL_WORD_BYTES = 5

_BYTE_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    "\n",
    ".,",
    "!?",
    "".join(char for char in string.punctuation if char not in ".,!?"),
)
_SOUND, _DEFECTIVE, _UNLABELLED = 0, 1, 2


class Evidence(NamedTuple):
    """Staged feature rows, with the predicted log odds and training base rate for each defect."""

    rows: DataFrame
    log_odds: dict[str, Column]
    base_rates: dict[str, float]


class _MarkerWeights(NamedTuple):
    """Marker log odds per hash bucket for one defect, and the contribution of a vote per label."""

    log_odds: np.ndarray
    per_vote: np.ndarray

    def chances(
        self, terms: np.ndarray, labels: np.ndarray, votes: np.ndarray
    ) -> np.ndarray:
        """Return marker probabilities for ``terms``, excluding ``votes`` cast with ``labels``."""
        probabilities = _sigmoid(self.log_odds[terms] - votes * self.per_vote[labels])
        return np.where(probabilities < _MIN_PROBABILITY, 0, probabilities)


def compute_text_evidence(
    texts: DataFrame, labels: DataFrame, max_labels: int
) -> Evidence:
    """Train on up to ``max_labels`` labelled documents, sampled by hash, and score all documents.

    ``texts`` has ``doc_id``, ``text`` and a ``site`` that is passed through. ``labels`` has
    ``doc_id`` and a boolean per defect. Output rows also include ``n_words`` and ``in_training``.
    """
    defects = [name for name in labels.columns if name != "doc_id"]
    label_columns = (
        coalesce(F.max(name).cast("int"), lit(_UNLABELLED)) for name in defects
    )
    sample = (
        labels.groupBy("doc_id")
        .agg(array(*label_columns).alias("labels"))
        .where(array_min("labels") < _UNLABELLED)
        .join(texts.select("doc_id"), "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_labels)
    )
    sample = F.broadcast(stage(sample, "labels"))
    labelled = texts.join(sample, "doc_id").select("text", "labels")
    marker_weights = broadcast(
        texts.sparkSession, _fit_marker_weights(labelled, len(defects))
    )

    def extract_features(rows: pa.RecordBatch, chunk: TextArray) -> Columns:
        words = WordArray.of(chunk, ALPHANUMERIC)
        label_matrix = _label_matrix(rows["labels"])
        hashes = words.hashes()
        features = _extract_style_features(chunk, words, hashes)
        terms = _hash_terms(words, hashes)
        row_indices = np.repeat(np.arange(len(rows)), words.counts)
        votes = _lookup_own_votes(
            terms, hashes, row_indices, (label_matrix != _UNLABELLED).any(axis=1)
        )
        for weights, defect_labels in zip(marker_weights.value, label_matrix.T):
            for probabilities in weights.chances(
                terms, defect_labels[row_indices], votes
            ):
                hits = segment_sums(probabilities, words.firsts, float)
                features += [
                    np.sqrt(hits / (words.counts + _SMOOTHING_WORDS)),
                    hits / (hits + 2),
                ]
        vectors = pa.FixedSizeListArray.from_arrays(
            np.column_stack(features).ravel(), len(features)
        )
        passthrough = {name: rows[name] for name in ("doc_id", "site", "labels")}
        return {**passthrough, "n_words": words.counts, "features": vectors}

    default_labels = array_repeat(lit(_UNLABELLED), len(defects))
    with_labels = texts.join(sample, "doc_id", "left")
    with_labels = with_labels.withColumn("labels", coalesce("labels", default_labels))
    schema = (
        f"doc_id long, site {texts.schema['site'].dataType.simpleString()}, labels array<int>,"
        " n_words long, features array<float>"
    )
    features_df = stage(map_texts(with_labels, extract_features, schema), "features")
    marker_weights.destroy()
    features_df = features_df.withColumn(
        "in_training", array_min("labels") < _UNLABELLED
    )
    training = (
        features_df.where("in_training AND n_words > 0")
        .select("features", "labels")
        .toArrow()
    )
    return Evidence(features_df, *_fit_classifiers(training, defects))


def _label_matrix(labels: pa.Array) -> np.ndarray:
    return labels.flatten().to_numpy().astype(np.uint8).reshape(len(labels), -1)


def _hash_terms(words: WordArray, hashes: np.ndarray) -> np.ndarray:
    """Return each word's hash buckets: one row for whole words and one row per stem length."""
    prefixes = uint64_windows(words.texts.data)[words.spans.starts]
    lengths = words.spans.lengths
    stems = (
        mix64(low_bytes(prefixes, np.minimum(lengths, size)) << 8 | size)
        for size in _STEM_BYTES
    )
    return (np.stack([hashes, *stems]) >> 64 - _TERM_BITS).view(np.int64)


def _compute_term_votes(
    terms: np.ndarray, hashes: np.ndarray, row_indices: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the sorted ``term << 32 | row`` pairs and their votes. Repeated words count once."""
    _, unique_indices = np.unique(
        hashes + row_indices.view(np.uint64), return_index=True
    )
    pairs, form_counts = np.unique(
        terms[:, unique_indices] << 32 | row_indices[unique_indices], return_counts=True
    )
    return pairs, 1 + np.log(form_counts, dtype=np.float32)


def _lookup_own_votes(
    terms: np.ndarray,
    hashes: np.ndarray,
    row_indices: np.ndarray,
    is_labelled: np.ndarray,
) -> np.ndarray:
    """Return the vote that each of ``terms`` received from the document containing it."""
    votes = np.zeros(terms.shape, np.float32)
    labelled_words = np.flatnonzero(is_labelled[row_indices])
    pairs, pair_votes = _compute_term_votes(
        terms[:, labelled_words], hashes[labelled_words], row_indices[labelled_words]
    )
    votes[:, labelled_words] = pair_votes[
        np.searchsorted(
            pairs, terms[:, labelled_words] << 32 | row_indices[labelled_words]
        )
    ]
    return votes


def _extract_style_features(
    texts: TextArray, words: WordArray, hashes: np.ndarray
) -> list[np.ndarray]:
    """Compute byte class, doubled word and repeated trigram ratios, and log mean word length."""
    class_masks = np.array(
        [np.isin(np.arange(256), list(chars.encode())) for chars in _BYTE_CLASSES]
    ).T
    text_bytes = np.split(texts.data, texts.offsets[1:-1])
    histograms = np.array([np.bincount(text, minlength=256) for text in text_bytes])
    byte_ratios = (histograms @ class_masks).T / (texts.lengths + _SMOOTHING_BYTES)

    num_texts = len(words.counts)
    row_indices = np.repeat(np.arange(len(words.counts)), words.counts)
    doubled_word_rows = row_indices[1:][
        (hashes[1:] == hashes[:-1]) & (row_indices[1:] == row_indices[:-1])
    ]
    trigrams = row_indices[2:] << 40 | (hash_windows(hashes, 3) >> 24).view(np.int64)
    trigrams = np.sort(trigrams[row_indices[2:] == row_indices[:-2]])
    repeated_trigram_rows = trigrams[1:][trigrams[1:] == trigrams[:-1]] >> 40
    smoothed_counts = words.counts + _SMOOTHING_WORDS
    word_ratios = (
        np.bincount(rows, minlength=num_texts) / smoothed_counts
        for rows in (doubled_word_rows, repeated_trigram_rows)
    )
    word_bytes = segment_sums(words.spans.lengths, words.firsts)
    log_word_length = np.log(
        (word_bytes + _SMOOTHING_WORDS * _TYPICAL_WORD_BYTES) / smoothed_counts
    )
    return [*byte_ratios, *word_ratios, log_word_length]


def _fit_marker_weights(labelled: DataFrame, num_defects: int) -> list[_MarkerWeights]:
    """Estimate each hash bucket's log odds of being a marker from its votes, for every defect."""

    def count_votes(rows: pa.RecordBatch, chunk: TextArray) -> Columns:
        words = WordArray.of(chunk, ALPHANUMERIC)
        hashes = words.hashes()
        row_indices = np.repeat(np.arange(len(rows)), words.counts)
        pairs, votes = _compute_term_votes(
            _hash_terms(words, hashes), hashes, row_indices
        )
        terms = pairs >> 32
        labels = _label_matrix(rows["labels"])[pairs.astype(np.int32)]
        boundaries = np.flatnonzero(np.diff(terms, prepend=-1, append=-1))
        negative_votes, positive_votes = (
            np.add.reduceat(
                (labels == label) * votes[:, None], boundaries[:-1], dtype=float
            ).ravel()
            for label in (_SOUND, _DEFECTIVE)
        )
        return {
            "term": np.repeat(terms[boundaries[:-1]], num_defects),
            "defect": np.tile(np.arange(num_defects), len(boundaries[:-1])),
            "sound": negative_votes,
            "defective": positive_votes,
        }

    counts = (
        map_texts(
            labelled,
            count_votes,
            "term int, defect int, sound double, defective double",
            2 << 20,
        )
        .groupBy("defect", "term")
        .agg(F.sum("sound").alias("sound"), F.sum("defective").alias("defective"))
    )
    counts, defect_rates = stage_with_metrics(
        counts, "terms", *map(_smoothed_defect_rate, range(num_defects))
    )
    vote_penalties = [log(1 + (_MARKER_LIFT - 1) * rate) for rate in defect_rates]
    log_odds = (
        log(_MARKER_ODDS)
        + col("defective") * log(_MARKER_LIFT)
        - (col("sound") + col("defective")) * lit(vote_penalties)[col("defect")]
    )
    term_scores = (
        counts.where("defective > 0")
        .select("defect", "term", log_odds.cast("float"))
        .toArrow()
    )
    defect, term, values = (column.to_numpy() for column in term_scores.columns)
    tables = np.full((num_defects, 1 << _TERM_BITS), -np.inf, np.float32)
    tables[defect, term] = values
    return [
        _MarkerWeights(table, np.float32([-penalty, log(_MARKER_LIFT) - penalty, 0]))
        for table, penalty in zip(tables, vote_penalties)
    ]


def _smoothed_defect_rate(defect: int) -> Column:
    """Return the smoothed fraction of all term votes that come from documents with the defect."""
    negative_votes, positive_votes = (
        coalesce(F.sum(when(col("defect") == defect, col(column))), lit(0)) + 1
        for column in ("sound", "defective")
    )
    return positive_votes / (negative_votes + positive_votes)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _fit_classifiers(training: pa.Table, defects: Sequence[str]) -> tuple[dict, dict]:
    """Return log odds and base rates per defect, using the prior if a class has no examples."""
    features, labels = (
        column.combine_chunks().flatten().to_numpy() for column in training.columns
    )
    log_odds, base_rates = {}, {}
    for name, defect_labels in zip(defects, labels.reshape(-1, len(defects)).T):
        is_labelled = defect_labels != _UNLABELLED
        num_positives = int((defect_labels == _DEFECTIVE).sum())
        base_rates[name] = rate = (num_positives + 0.5) / (int(is_labelled.sum()) + 2)
        log_odds[name] = prior_log_odds = lit(float(np.log(rate / (1 - rate))))
        if 0 < num_positives < is_labelled.sum():
            matrix = features.reshape(len(defect_labels), -1)[is_labelled].astype(float)
            intercept, *weights = _fit_logistic(
                matrix, defect_labels[is_labelled]
            ).tolist()
            fitted = intercept + sum(
                col("features")[i] * w for i, w in enumerate(weights)
            )
            log_odds[name] = when(col("n_words") > 0, fitted).otherwise(prior_log_odds)
    return log_odds, base_rates


def _fit_logistic(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit the intercept and weights by Newton's method, L2-regularised on standardised features."""
    means = features.mean(axis=0)
    scales = features.std(axis=0) + 0.01
    design = np.column_stack([np.ones(len(features)), (features - means) / scales])
    weights = np.zeros(design.shape[1])

    def loss(coefficients: np.ndarray) -> float:
        logits = design @ coefficients
        return (
            np.sum(np.logaddexp(0, logits) - labels * logits)
            + _L2_PENALTY / 2 * coefficients @ coefficients
        )

    while True:
        probabilities = _sigmoid(design @ weights)
        hessian = design.T * (
            probabilities * (1 - probabilities)
        ) @ design + _L2_PENALTY * np.eye(len(weights))
        step = np.linalg.solve(
            hessian, design.T @ (labels - probabilities) - _L2_PENALTY * weights
        )
        while loss(weights + step) > loss(weights):
            step /= 2
        improvement = loss(weights) - loss(weights + step)
        weights = weights + step
        if improvement < 1e-9:
            slopes = weights[1:] / scales
            return np.r_[weights[0] - slopes @ means, slopes]
