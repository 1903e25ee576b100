"""Logistic regression that is fitted by MLlib and applied as a plain column expression."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, count_if, exp, floor, lit

from feedwright.functions.columns import alias_columns

PROBABILITY_BINS = 1000


@dataclass(frozen=True)
class LogisticModel:
    intercept: float
    weights: dict[str, float]

    @classmethod
    def fit(
        cls, training_df: DataFrame, features: Sequence[str], label: str
    ) -> LogisticModel:
        """Fit the model to a materialized DataFrame with non-null numeric features and a 0/1 label.

        Return an intercept-only model if either class is missing.
        """
        row_count, positives = training_df.agg(
            count("*"), count_if(col(label) == 1)
        ).first()
        if positives in (0, row_count):
            return cls(math.log((positives + 1) / (row_count - positives + 1)), {})
        vectors = training_df.select(
            array_to_vector(array(*features).cast("array<double>")).alias("features"),
            label,
        )
        fitted = LogisticRegression(labelCol=label, regParam=1e-3, tol=1e-4).fit(
            vectors
        )
        return cls(
            fitted.intercept,
            dict(zip(features, fitted.coefficients.toArray().tolist())),
        )

    def probability(self) -> Column:
        margin = sum(
            (col(name) * weight for name, weight in self.weights.items()),
            lit(self.intercept),
        )
        return 1 / (1 + exp(-margin))


def score(
    model: LogisticModel, df: DataFrame, key: str, label: str
) -> tuple[DataFrame, dict]:
    """Score a materialized DataFrame. Return each row's key, label and ``probability``, plus evaluation metrics."""
    predictions = df.select(key, label, model.probability().alias("probability"))
    return predictions, _compute_metrics(predictions, label)


def _compute_metrics(predictions: DataFrame, label: str) -> dict:
    """Compute calibration and ROC AUC from the counts in a fixed number of probability bins."""
    aggregations = alias_columns(
        positives=f"sum({label})",
        negatives=f"sum(1 - {label})",
        expected="sum(probability)",
    )
    bins = sorted(
        predictions.groupBy(floor(col("probability") * PROBABILITY_BINS))
        .agg(*aggregations)
        .collect()
    )
    positives = negatives = concordant_pairs = 0
    for counts in bins:
        concordant_pairs += counts.positives * (negatives + counts.negatives / 2)
        positives = positives + counts.positives
        negatives = negatives + counts.negatives
    row_count = positives + negatives
    return {
        "rows": row_count,
        "true_rate": positives / row_count if row_count else None,
        "mean_probability": (
            sum(counts.expected for counts in bins) / row_count if row_count else None
        ),
        "area_under_roc": (
            concordant_pairs / (positives * negatives)
            if positives and negatives
            else None
        ),
    }
