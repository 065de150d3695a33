"""Linear models fitted in a single pass over the training data.

Spark aggregates the rows into sufficient statistics, whose size depends only on the features. The
weights are solved for on the driver and applied as a column expression.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, count_if, exp, zeroifnull

# A small L2 penalty keeps the weights finite with few rows, a single class or collinear features.
RIDGE_PENALTY = 1e-3
NEWTON_ITERATIONS = 30


@dataclass(frozen=True)
class LinearModel:
    """Named feature expressions and their weights. Features must not be null."""

    features: Mapping[str, Column]
    weights: Mapping[str, float]

    def score(self) -> Column:
        """Return the weighted sum of the features."""
        return sum(
            self.features[name] * weight for name, weight in self.weights.items()
        )

    def probability(self) -> Column:
        """Return the sigmoid of the score, treating the score as log odds."""
        return 1 / (1 + exp(-self.score()))


def fit_least_squares(
    df: DataFrame, features: Mapping[str, Column], target: Column
) -> LinearModel:
    """Fit a least-squares regression by solving the normal equations."""
    terms = [*features.values(), target]
    products = [
        zeroifnull(F.sum(left * right)) for left in terms[:-1] for right in terms
    ]
    sums = np.reshape(df.agg(array(*products)).first()[0], (len(features), len(terms)))
    weights = np.linalg.solve(
        sums[:, :-1] + RIDGE_PENALTY * np.eye(len(features)), sums[:, -1]
    )
    return LinearModel(features, dict(zip(features, weights.tolist())))


def fit_logistic(
    df: DataFrame,
    features: Mapping[str, Column],
    label: Column,
    max_patterns: int = 100_000,
) -> LinearModel:
    """Fit a logistic regression on low-cardinality features from counts per value combination."""
    pattern_counts = df.groupBy(
        *[value.alias(name) for name, value in features.items()]
    ).agg(count_if(label), count("*"))
    table = np.array(pattern_counts.limit(max_patterns + 1).collect(), dtype=float)
    if len(table) > max_patterns:
        raise ValueError(
            f"the features have over {max_patterns} combinations; bin them first"
        )
    table = table.reshape(-1, len(features) + 2)
    patterns = table[:, :-2]
    positives = table[:, -2]
    totals = table[:, -1]

    weights = np.zeros(len(features))
    for _ in range(NEWTON_ITERATIONS):
        probs = 1 / (1 + np.exp(-patterns @ weights))
        gradient = patterns.T @ (positives - totals * probs) - RIDGE_PENALTY * weights
        hessian = (patterns.T * totals * probs * (1 - probs)) @ patterns
        weights += np.linalg.solve(
            hessian + RIDGE_PENALTY * np.eye(len(features)), gradient
        )
    return LinearModel(features, dict(zip(features, weights.tolist())))
