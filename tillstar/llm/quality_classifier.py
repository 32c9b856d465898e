"""Classify document quality from text, host and path using hierarchical empirical Bayes.

A text classifier predicts each document's probability of each defect. These probabilities are
summed per path and per host across the corpus. Each host's rate is shrunk toward the corpus rate,
and each path's toward its host's, with more shrinkage for smaller groups. The prior strength is
estimated from the variance between hosts and between paths. The path's rate then replaces the
classifier's base rate as the prior for each of its documents.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exp,
    expr,
    greatest,
    least,
    lit,
    struct,
)

from tillstar.llm.corpus import deduplicate_by_key, workspace
from tillstar.llm.text_evidence import compute_text_evidence
from tillstar.operators.joins import join_spread
from tillstar.operators.staging import stage, stage_with_metrics

# Prior strength is a document pseudo-count, clipped between 1 and this value.
_MAX_PRIOR_STRENGTH = 1e6
_MIN_RATE = 1e-6


def classify_quality(
    documents: DataFrame,
    labels: DataFrame,
    *,
    host: Column,
    path: Column,
    threshold: float = 0.5,
    max_labels: int = 50_000,
) -> DataFrame:
    """Return ``text_d``, ``prior_d`` and the posterior ``p_d`` for each document and defect ``d``.

    ``labels`` has ``doc_id`` and one boolean column per defect. The classifier is trained on at
    most ``max_labels`` rows, flagged by ``in_training``; all other steps use every document.
    ``host`` and ``path`` are expressions over ``documents``, such as those from ``urls``. A
    document is ``kept`` if it has at least one word and no posterior exceeds ``threshold``.

    Null labels are treated as unknown, and conflicting labels resolve to positive. A defect that
    lacks examples of either class falls back to its smoothed base rate, which rejects no text when
    there are no labels. Null text has no words, and a null host or path forms its own group. Input
    rows are deduplicated by ``corpus.deduplicate_by_key``, other columns are ignored, and empty
    input returns no rows.
    """
    site = struct(host.cast("string").alias("host"), path.cast("string").alias("path"))
    texts = documents.select(
        col("doc_id").cast("long"),
        coalesce("text", lit("")).alias("text"),
        site.alias("site"),
    )
    with workspace(documents.sparkSession) as materialize:
        rows, logits, base_rates = compute_text_evidence(
            deduplicate_by_key(texts), labels, max_labels
        )
        columns, is_kept = [], col("n_words") > 0
        for defect, logit in logits.items():
            text_prob, site_posterior = _sigmoid(logit), col(f"belief_{defect}")
            site_posteriors = compute_site_posteriors(
                rows.select("site", text_prob.alias("chance"))
            )
            rows = join_spread(
                rows, site_posteriors.toDF("site", f"belief_{defect}"), "site", "doc_id"
            )
            # Use a leave-one-out prior to avoid counting the document's own text twice.
            prior = _clip_rate(
                (site_posterior["defective"] - text_prob)
                / (site_posterior["documents"] - 1)
            )
            base_logit = log(base_rates[defect] / (1 - base_rates[defect]))
            posterior = _sigmoid(logit - base_logit + F.log(prior / (1 - prior)))
            scores = {"text": text_prob, "prior": prior, "p": posterior}
            columns += [
                value.alias(f"{name}_{defect}") for name, value in scores.items()
            ]
            is_kept &= posterior <= threshold
        return materialize(
            rows.select("doc_id", is_kept.alias("kept"), "in_training", *columns)
        )


def compute_site_posteriors(predictions: DataFrame) -> DataFrame:
    """Compute the beta posterior of the defect rate for each ``site`` (host and path).

    ``chance`` holds the per-document probabilities. The ``belief`` struct holds the ``defective``
    and total ``documents`` counts, both including the prior's pseudo-counts. All steps use partial
    aggregation or skew-aware joins to handle hosts with many documents.
    """
    counts = (count("*").alias("n"), F.sum("chance").alias("found"))
    sites = stage(predictions.groupBy("site").agg(*counts), "sites")
    sites = sites.withColumn("host", struct("site.host"))
    sums = (F.sum("n").alias("n"), F.sum("found").alias("found"))
    hosts, (n_docs, expected_defects) = stage_with_metrics(
        sites.groupBy("host").agg(*sums), "hosts", *sums
    )

    global_rate = lit((expected_defects or 0.0) / (n_docs or 1))
    hosts = _add_shrinkage_posterior(
        hosts.select("*", _parent_stats(lit(n_docs or 0), global_rate, global_rate))
    )
    posterior_mean = expr("belief.defective / belief.documents")
    parents = hosts.select(
        "host", _parent_stats(col("n"), expr("found / n"), posterior_mean)
    )
    sites = stage(join_spread(sites, parents, "host", "site"), "sites")
    return stage(_add_shrinkage_posterior(sites).select("site", "belief"), "beliefs")


def _parent_stats(n_docs: Column, rate: Column, mean: Column) -> Column:
    return struct(n_docs.alias("n"), rate.alias("rate"), mean.alias("mean")).alias(
        "parent"
    )


def _add_shrinkage_posterior(groups: DataFrame) -> DataFrame:
    """Add the posterior ``belief``: each group's counts plus a prior with mean ``parent.mean``.

    Prior strength is estimated by the method of moments. The squared deviation from
    ``parent.rate`` in excess of sampling noise, divided by its maximum possible value, gives the
    between-group fraction of the variance, which equals 1 / (strength + 1).
    """
    variance = "parent.rate * (1 - parent.rate) * (1 - n / parent.n)"
    excess, max_excess = groups.selectExpr(
        f"sum(n * pow(found / n - parent.rate, 2) - {variance})",
        f"sum((n - 1) * {variance})",
    ).first()
    is_overdispersed = max_excess and excess > 0
    strength = (
        min(max(max_excess / excess - 1, 1), _MAX_PRIOR_STRENGTH)
        if is_overdispersed
        else _MAX_PRIOR_STRENGTH
    )
    posterior = struct(
        (col("found") + strength * col("parent.mean")).alias("defective"),
        (col("n") + float(strength)).alias("documents"),
    )
    return groups.withColumn("belief", posterior)


def _sigmoid(logit: Column) -> Column:
    return 1 / (1 + exp(-logit))


def _clip_rate(rate: Column) -> Column:
    return least(greatest(rate, lit(_MIN_RATE)), lit(1 - _MIN_RATE))
