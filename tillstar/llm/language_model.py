"""Score documents by their likelihood under a language model trained on the corpus.

The main model is byte-level prediction by partial matching (PPM; Cleary and Witten, 1984), with
escape method D and exclusion. Each byte is predicted from the longest context seen in training.
If it never followed that context, the model escapes to the next shorter one, where bytes that
were already ruled out receive no probability mass.

The context trie is stored as one DataFrame per depth. Each node has at most 256 children, so the
joins and windows over it have no hot keys.
"""

from __future__ import annotations

from functools import partial
from math import log2

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expr,
    lit,
    log10,
    shiftrightunsigned,
    struct,
    when,
)

from tillstar.llm.arrays import (
    SPACE_SEPARATED,
    Spans,
    TextArray,
    WordArray,
    low_bytes,
    uint64_windows,
    lengths_to_offsets,
)
from tillstar.llm.corpus import deduplicate_by_key, workspace
from tillstar.llm.key_tables import count_keys, sum_over_keys
from tillstar.operators.staging import stage, stage_with_metrics

# This byte never occurs in UTF-8. It pads the initial context and is predicted as end of text.
BOUNDARY = b"\xff"

_ALPHABET_SIZE = 256
_END_OF_TEXT = 0


def compute_ppm_scores(
    documents: DataFrame,
    is_training: Column,
    *,
    order: int = 5,
    head_keys: int = 1 << 20,
) -> DataFrame:
    """Return each document's ``score`` and ``bits_per_byte`` under a PPM model.

    ``score`` is the log10 probability of the document's bytes and end-of-text marker. The model
    uses contexts of up to ``order`` (0 to 7) bytes and is trained on all documents where
    ``is_training`` is true. ``head_keys`` limits the broadcast size and never changes the result.

    Null text is treated as empty, and its end-of-text marker is still scored. Without training
    documents every byte costs eight bits. Rows are deduplicated by ``corpus.deduplicate_by_key``,
    and empty input yields no rows.
    """
    if not 0 <= order <= 7:
        raise ValueError("order must be from 0 to 7.")
    texts = _flag_training_texts(documents, is_training)
    extract_ngrams = partial(_byte_ngrams, order=order)
    with workspace(documents.sparkSession) as materialize:
        ngram_counts = stage(count_keys(texts, extract_ngrams), "grams")
        ngram_scores = stage(
            _score_ngrams(ngram_counts, order).select("key", "uses", "score"), "trie"
        )
        doc_totals = materialize(
            sum_over_keys(texts, extract_ngrams, ngram_scores, ["score"], head_keys)
        )
    bits_per_byte = -col("score") * log2(10) / col("n_keys")
    return doc_totals.select("doc_id", "score", bits_per_byte.alias("bits_per_byte"))


def compute_unigram_scores(
    documents: DataFrame, is_training: Column, *, head_keys: int = 1 << 20
) -> DataFrame:
    """Return each document's log10 probability under a baseline word unigram model.

    Text is split on ASCII whitespace, with A to Z lowercased and one end-of-text token appended.
    Tokens are identified by a 64-bit hash, and counts use additive smoothing of 0.5. Returns
    ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens`` and
    ``base_score``. Nulls and duplicates are handled as in :func:`compute_ppm_scores`.
    """
    texts = _flag_training_texts(documents, is_training)
    count = col("count")
    with workspace(documents.sparkSession) as materialize:
        word_counts, (train_tokens, vocab_size) = stage_with_metrics(
            count_keys(texts, _word_keys), "words", F.sum(count), count_if(count > 0)
        )
        train_tokens = train_tokens or 0
        probability = (count + 0.5) / (train_tokens + 0.5 * (vocab_size + 1))
        value_columns = {
            "base_score": log10(probability),
            "n_known": (count > 0).cast("double"),
        }
        word_scores = word_counts.withColumns(value_columns)
        doc_totals = materialize(
            sum_over_keys(
                texts, _word_keys, word_scores, list(value_columns), head_keys
            )
        )
    return doc_totals.select(
        "doc_id",
        col("n_keys").alias("n_tokens"),
        col("n_known").cast("long"),
        lit(train_tokens).cast("long").alias("train_tokens"),
        "base_score",
    )


def _flag_training_texts(documents: DataFrame, is_training: Column) -> DataFrame:
    flagged_df = documents.select(
        col("doc_id").cast("long"),
        coalesce("text", lit("")).alias("text"),
        coalesce(is_training, lit(False)).alias("is_training"),
    )
    return deduplicate_by_key(flagged_df)


def _word_keys(texts: TextArray) -> tuple[np.ndarray, np.ndarray]:
    words = WordArray.of(texts, SPACE_SEPARATED)
    return np.insert(
        words.hashes(), words.firsts[1:], _END_OF_TEXT
    ), lengths_to_offsets(words.counts + 1)


def _byte_ngrams(texts: TextArray, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Pack each predicted byte and its context into a key, with the earliest byte least significant."""
    data, offsets = texts.framed(BOUNDARY * order, BOUNDARY)
    incomplete_starts = Spans(offsets[1:] - order, offsets[1:]).positions()
    ngrams = np.delete(
        low_bytes(uint64_windows(data)[:-1], order + 1), incomplete_starts
    )
    return ngrams, lengths_to_offsets(texts.lengths + 1)


def _score_ngrams(ngram_counts: DataFrame, order: int) -> DataFrame:
    """Compute the ``score`` of each n-gram's last byte given its ``order`` bytes of context.

    An observed byte's ``weight`` is its count discounted by 0.5, and the discounted mass goes to
    the escape. Any byte that follows a context also follows its lower-order context, so an escape
    excludes exactly the bytes seen in the context it leaves. All lower-order probabilities are
    therefore rescaled by a single factor.
    """
    count = col("count")
    nodes = ngram_counts.withColumn("suffix", shiftrightunsigned("key", 8))
    if order:
        agg_exprs = (F.sum(name).alias(name) for name in ("uses", "count"))
        lower_order_df = stage(
            nodes.groupBy(col("suffix").alias("key")).agg(*agg_exprs), "grams"
        )
        lower_order_df = _score_ngrams(lower_order_df, order - 1).select(
            col("key").alias("suffix"),
            struct("weight", "total", "score").alias("shorter"),
        )
        nodes = nodes.join(lower_order_df, "suffix")
    else:
        uniform_expr = f"struct(1D AS weight, {_ALPHABET_SIZE}L AS total, -log10({_ALPHABET_SIZE}) AS score)"
        nodes = nodes.withColumn("shorter", expr(uniform_expr))

    context_window = Window.partitionBy(
        col("key").bitwiseAND(_ALPHABET_SIZE**order - 1)
    )
    nodes = nodes.withColumns(
        {
            "weight": count - 0.5,
            "total": F.sum(count).over(context_window),
            "escape": count_if(count > 0).over(context_window) / 2,
            "excluded": F.sum(when(count > 0, col("shorter.weight"))).over(
                context_window
            ),
        }
    )
    score_expr = """CASE
        WHEN count > 0 THEN log10(weight / total)
        WHEN total = 0 THEN shorter.score
        ELSE shorter.score + log10(escape / total * shorter.total / (shorter.total - excluded))
    END"""
    return nodes.select(
        "key", "uses", "weight", "total", expr(score_expr).alias("score")
    )
