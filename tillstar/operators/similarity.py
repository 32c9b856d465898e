"""Fuzzy matching of strings within edit distance 1, without comparing all pairs.

Two strings are within one insertion, deletion or substitution if and only if they match a common
pattern with one wildcard, which stands for zero or one code point: ``an?a`` matches ``anna``,
``anja`` and ``ana``. A string of n code points matches 2n + 1 patterns, and a pattern matches at
most one distinct string per letter of the alphabet, so no pattern becomes a hot key. Patterns
are shuffled as hashes, and every candidate match is verified against the full strings.

Patterns are grouped with a window rather than a join. Spark estimates them to be no larger than
their source strings, so a join would broadcast them and put about 40 rows per name on the driver.

Inputs must have ``id`` and ``text`` columns, with no duplicate ``text``. They are read more than
once, so they should be materialized.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, expr

from tillstar.operators.joins import join_lookup
from tillstar.operators.staging import stage

# Substring window widths used to narrow down the wildcard position. The text outside a window is
# hashed once for all positions inside it, which avoids rescanning long strings for each position.
WINDOWS = (4096, 64, 1)


def within_one_edit(probes: DataFrame, texts: DataFrame) -> DataFrame:
    """Return rows of ``texts`` at edit ``distance`` 0 or 1 from a probe, with its ``probe_text``."""
    probe_ids = probes.selectExpr("text", "id AS probe_id")
    distinct_texts = probe_ids.join(texts.select("text", "id"), "text", "full")
    candidates = (
        _patterns(distinct_texts, ["probe_id"])
        .withColumn("fitting", collect_list("id").over(Window.partitionBy("pattern")))
        .where("probe_id IS NOT NULL")
        .selectExpr("probe_id", "at", "id AS equal_id", "explode(fitting) AS id")
        # An exact match shares every pattern with the probe, so keep it at one position only.
        .where("at = 0 OR NOT id <=> equal_id")
    )
    return _verify_matches(candidates, probes, texts)


def one_edit_links(texts: DataFrame, blocking_keys: Sequence[str]) -> DataFrame:
    """Return id pairs that connect all strings one edit apart with the same ``blocking_keys``.

    Strings that share a pattern are all neighbours, so linking each to the minimum id is enough.
    """
    min_id = F.min("id").over(Window.partitionBy("pattern", *blocking_keys))
    candidates = (
        _patterns(texts, blocking_keys)
        .withColumn("probe_id", min_id)
        .where("probe_id < id")
    )
    return _verify_matches(candidates, texts, texts).select("probe_id", "id")


def _patterns(texts: DataFrame, passthrough_columns: Sequence[str]) -> DataFrame:
    """Generate each string's hashed patterns, with the wildcard's code point offset in ``at``."""
    # The wildcard either replaces a code point or is inserted between two.
    width_expr = "explode(array(length(text), length(text) + 1)) AS width"
    patterns = texts.selectExpr("*", "0L AS pattern", "0 AS at", width_expr).where(
        "width > 0"
    )
    for step in WINDOWS:
        suffix_length = f"greatest(width - before - {step}, 0)"
        prefix_and_suffix = f"left(text, before), right(text, {suffix_length})"
        windows = patterns.selectExpr(
            "*", f"explode(sequence(0, width - 1, {step})) AS before"
        )
        patterns = windows.selectExpr(
            "id",
            *passthrough_columns,
            f"substr(text, before + 1, length(text) - before - {suffix_length}) AS text",
            f"xxhash64(pattern, width, before, {prefix_and_suffix}) AS pattern",
            "at + before AS at",
            f"width - before - {suffix_length} AS width",
        )
    return patterns.select("id", *passthrough_columns, "pattern", "at")


def _verify_matches(
    candidates: DataFrame, probes: DataFrame, texts: DataFrame
) -> DataFrame:
    """Compare the text on both sides of the wildcard, in linear time unlike ``levenshtein``."""
    pairs = stage(
        candidates.groupBy("probe_id", "id").agg(F.min("at").alias("at")), "pairs"
    )
    probe_texts = probes.selectExpr("id AS probe_id", "text AS probe_text")
    with_probes = join_lookup(pairs, probe_texts, "probe_id", "inner")
    suffix_length = "greatest(length(text), length(probe_text)) - at - 1"
    return (
        join_lookup(with_probes, texts, "id", "inner")
        .where("abs(length(text) - length(probe_text)) <= 1")
        .where("left(text, at) = left(probe_text, at)")
        .where(f"right(text, {suffix_length}) = right(probe_text, {suffix_length})")
        .withColumn("distance", expr("int(text != probe_text)"))
        .drop("at")
    )
