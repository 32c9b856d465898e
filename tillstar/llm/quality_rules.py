"""Quality rules with thresholds learned per language and source.

Text metrics are computed in a single pass. Quantile sketches are built per partition and merged
per group, and a document fails a rule if it is an outlier within its group. Thresholds are
Tukey-style fences rather than fixed percentiles, so a group without outliers loses no documents.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_union,
    coalesce,
    col,
    concat_ws,
    count,
    expr,
    flatten,
    greatest,
    length,
    lit,
    percentile_approx,
    regexp_count,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from tillstar.llm.corpus import WORD, deduplicate_by_key
from tillstar.llm.expressions import indices, let
from tillstar.operators.joins import join_spread
from tillstar.operators.staging import scratch_scope, stage

SYMBOL_PATTERN = "[#*$%&|<>]"
_SKETCH_ACCURACY = 10_000
# The lower and upper quartiles, plus a tail quantile that is robust to a few outliers.
_QUANTILES = [0.25, 0.75, 0.95]


class Rule(NamedTuple):
    """A one- or two-sided outlier check on a metric, given as SQL over the text counts.

    The spread is the interquartile range (IQR), floored at ``least_spread`` for groups with little
    variation. Rare-event metrics are 0 at both quartiles, so they set ``step`` instead: the SQL for
    one event's contribution. Their spread extends to the tail quantile and is at least ``step``.
    """

    measure: str
    least_spread: float = 0.0
    two_sided: bool = False
    step: str | None = None


RULES = {
    "word_length": Rule("ln(word_chars / n_words)", 0.1, two_sided=True),
    "symbols": Rule("n_symbols / n_words", 0.02),
    "repeated_lines": Rule("n_dup_lines / n_lines", step="1 / n_lines"),
    "repeated_words": Rule("n_repeat_words / n_words", step="6 / n_words"),
}


def apply_quality_rules(
    documents: DataFrame,
    *,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    fence: float = 4.0,
    min_group: int = 30,
    rules: Mapping[str, Rule] = RULES,
) -> DataFrame:
    """Return each document's :func:`text_counts`, ``failed_rules`` and ``kept`` flag.

    ``base_failed`` flags texts with fewer than ``min_words`` words or with more than
    ``max_repeat_percent`` of their words in repeated trigrams. These are always rejected and do not
    affect the thresholds. Other texts must be within ``fence`` spreads (see :class:`Rule`) of the
    quartiles for their ``lang`` and ``source``, bounds inclusive. A group with fewer than
    ``min_group`` eligible documents falls back to the quantiles of its language, or to those of
    the corpus if the language is also too small.

    Null text has no words. A null language or source forms its own group. Input rows are
    deduplicated by ``corpus.deduplicate_by_key``, other columns are ignored, and empty input
    returns no rows.
    """
    rows = deduplicate_by_key(documents.select("doc_id", "text", "lang", "source"))
    with_counts = rows.select(
        "doc_id", "lang", "source", text_counts(col("text")).alias("counts")
    )
    counts = stage(with_counts, "text-counts").select(
        "doc_id", "lang", "source", "counts.*"
    )
    too_repetitive = 100 * col("n_repeat_words") > max_repeat_percent * col("n_words")
    counts = counts.withColumn(
        "base_failed", (col("n_words") < min_words) | too_repetitive
    )

    is_eligible = ~col("base_failed") & (col("n_words") > 0)
    metrics = struct(*(expr(rule.measure).alias(name) for name, rule in rules.items()))
    with_metrics = counts.withColumns(
        {"group": struct("lang", "source"), "measures": when(is_eligible, metrics)}
    )
    quantiles = _quartiles_by_group(
        with_metrics.where(is_eligible), list(rules), min_group
    )
    failed_rules = (
        when(_is_outlier(name, rule, fence), name) for name, rule in rules.items()
    )
    return (
        join_spread(with_metrics, quantiles, "group", "doc_id")
        .select(
            *counts.columns, array_compact(array(*failed_rules)).alias("failed_rules")
        )
        .withColumn("kept", ~col("base_failed") & (size("failed_rules") == 0))
    )


def text_counts(text: Column) -> Column:
    """Return a struct of counts for the full text, splitting words on ASCII whitespace.

    ``word_chars`` counts code points in words, and ``n_symbols`` counts ``SYMBOL_PATTERN`` matches.
    ``n_lines`` counts non-blank lines, and ``n_dup_lines`` counts those that duplicate an earlier
    line. ``n_repeat_words`` counts words covered by a trigram that occurs more than once.
    """
    text = coalesce(text, lit(""))

    def build_counts(words: Column, lines: Column) -> Column:
        values = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_ngram_words(words),
            "n_lines": size(lines),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in values.items())
        )

    all_words = regexp_extract_all(text, lit(WORD), 0)
    all_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD))
    return let(
        all_words,
        lambda words: let(all_lines, lambda lines: build_counts(words, lines)),
    )


def _count_repeated_ngram_words(words: Column) -> Column:
    """Count the words covered by repeated trigrams.

    Sorting "word word word position" entries makes duplicate trigrams adjacent in O(n log n).
    """

    def count_covered_words(entries: Column, trigrams: Column) -> Column:
        match_indices = F.filter(
            indices(size(trigrams) - 1), lambda i: trigrams[i] == trigrams[i + 1]
        )
        duplicates = array_union(
            match_indices, transform(match_indices, lambda i: i + 1)
        )
        starts = transform(
            duplicates, lambda i: substring_index(entries[i], " ", -1).cast("int")
        )
        positions = flatten(transform(starts, lambda pos: array(pos, pos + 1, pos + 2)))
        return size(array_distinct(positions))

    def count_from_entries(entries: Column) -> Column:
        trigrams = transform(entries, lambda entry: substring_index(entry, " ", 3))
        return let(
            trigrams,
            lambda bound_trigrams: count_covered_words(entries, bound_trigrams),
        )

    def build_entry(pos: Column) -> Column:
        return concat_ws(
            " ", words[pos], words[pos + 1], words[pos + 2], pos.cast("string")
        )

    return let(
        sort_array(transform(indices(size(words) - 2), build_entry)), count_from_entries
    )


def _quartiles_by_group(
    df: DataFrame, rule_names: list[str], min_group: int
) -> DataFrame:
    """Compute quantiles per group, falling back to language, then corpus, for small groups."""
    sketches = (
        percentile_approx(col("measures")[name], _QUANTILES, _SKETCH_ACCURACY).alias(
            name
        )
        for name in rule_names
    )
    quantiles = struct(*sketches)
    quantiles_or_null = when(count("*") >= min_group, quantiles)
    with scratch_scope() as materialize:
        groups = stage(
            df.groupBy("group").agg(quantiles_or_null.alias("own")), "quartiles"
        )
        languages = df.groupBy(struct("lang").alias("language"))
        languages = stage(languages.agg(quantiles_or_null.alias("wider")), "quartiles")
        global_quantiles = df.agg(quantiles).scalar()
        groups = groups.withColumn("language", struct("group.lang"))
        levels = join_spread(groups, languages, "language", "group")
        return materialize(
            levels.select(
                "group", coalesce("own", "wider", global_quantiles).alias("quartiles")
            )
        )


def _is_outlier(name: str, rule: Rule, fence: float) -> Column:
    value = col("measures")[name]
    q1, q3, tail_quantile = (col("quartiles")[name][i] for i in range(len(_QUANTILES)))
    spreads = [q3 - q1, lit(rule.least_spread)]
    if rule.step:
        spreads += [tail_quantile - q1, when(value.isNotNull(), expr(rule.step))]
    margin = fence * greatest(*spreads)
    return (value > q3 + margin) | (lit(rule.two_sided) & (value < q1 - margin))
