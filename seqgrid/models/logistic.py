"""Logistic regression that returns the fitted model as a native column expression."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Partial sums are merged in nondeterministic order. Round off the floating-point noise for reproducibility.
_COEFFICIENT_DECIMALS = 4
_EXAMPLES_PER_TASK = 250_000


def fit_logistic_regression(
    examples: DataFrame,
    features: Sequence[str],
    label: str,
    weight: Column | None = None,
    penalty: float = 1e-3,
) -> Column:
    """Fit a model and return the probability that ``label`` is true as an expression over the feature columns.

    Returns a constant 0.5 if the training data does not contain both classes.
    """
    feature_columns = [F.col(name).cast("double") for name in features]
    training = examples.select(
        array_to_vector(F.array(*feature_columns)).alias("features"),
        F.col(label).cast("double").alias("label"),
        F.lit(1 if weight is None else weight).cast("double").alias("weight"),
    )
    n_rows, min_label, max_label = training.agg(
        F.count("*"), F.min("label"), F.max("label")
    ).first()
    if min_label == max_label:
        return F.lit(0.5)

    training = training.coalesce(math.ceil(n_rows / _EXAMPLES_PER_TASK))
    model = LogisticRegression(weightCol="weight", regParam=penalty, tol=1e-4).fit(
        training
    )
    intercept, *coefficients = (
        round(float(x), _COEFFICIENT_DECIMALS)
        for x in (model.intercept, *model.coefficients.toArray())
    )
    return 1 / (
        1
        + F.exp(
            -sum(
                (
                    coef * feature
                    for coef, feature in zip(coefficients, feature_columns)
                ),
                F.lit(intercept),
            )
        )
    )
