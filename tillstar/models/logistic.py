"""Logistic regression, trained with MLlib and scored with column expressions."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, exp, lit, log

from tillstar.operators.staging import scratch_scope, stage_with_metrics

# L2 penalty, as a number of examples. It stabilises the fit on small or separable samples.
PENALTY = 1.0
# Floating-point sums across partitions vary slightly between runs, so results are rounded.
ROUNDING_DIGITS = 6


@dataclass(frozen=True)
class LinearScore:
    """A linear model that computes log-odds as a weighted sum of named features."""

    intercept: float
    weights: Mapping[str, float]

    def log_odds(self) -> Column:
        """Return the log-odds computed from a row's feature columns."""
        terms = (col(name) * weight for name, weight in self.weights.items())
        return sum(terms, lit(self.intercept))

    def probability(self) -> Column:
        """Return the predicted probability."""
        return F.round(1 / (1 + exp(-self.log_odds())), ROUNDING_DIGITS)


def fit_binary(train_df: DataFrame, features: Sequence[str], label: str) -> LinearScore:
    """Fit a model for the boolean ``label``; it is intercept-only if either class is absent."""
    labelled_df = train_df.select(*features, col(label).cast("int").alias("label"))
    class_counts = (count_if(col("label") == outcome) for outcome in (0, 1))
    with scratch_scope():
        staged_df, (negatives, positives) = stage_with_metrics(
            labelled_df, "examples", *class_counts
        )
        if not (negatives and positives):
            return LinearScore(math.log((positives + 1) / (negatives + 1)), {})
        vector = array_to_vector(array(*features).cast("array<double>")).alias(
            "features"
        )
        estimator = LogisticRegression(
            regParam=PENALTY / (negatives + positives), standardization=False
        )
        model = estimator.fit(staged_df.select(vector, "label"))
    weights = model.coefficients.toArray().round(ROUNDING_DIGITS).tolist()
    return LinearScore(
        round(model.intercept, ROUNDING_DIGITS), dict(zip(features, weights))
    )


def logit(probability: Column) -> Column:
    """Return the log-odds of a probability strictly between 0 and 1."""
    return log(probability / (1 - probability))
