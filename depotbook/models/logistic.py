"""Logistic regression trained with MLlib and scored as a column expression."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Round coefficients to this many decimals to mask floating-point noise from partition sum order.
_DECIMALS = 6


def fit_logistic_regression(
    examples: DataFrame,
    features: Sequence[Column],
    label_col: str,
    reg_param: float = 0.01,
) -> Column:
    """Fit a logistic regression and return the probability that the boolean ``label_col`` is true.

    Features must be non-null. Returns a constant probability unless both classes are present.
    """
    num_examples, num_positives = examples.agg(
        F.count("*"), F.count_if(label_col)
    ).first()
    if num_positives in (0, num_examples):
        return F.lit((num_positives + 1) / (num_examples + 2))
    training_data = examples.select(
        array_to_vector(F.array(*features)).alias("features"),
        F.col(label_col).cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=reg_param).fit(training_data)
    log_odds = F.lit(round(model.intercept, _DECIMALS))
    for weight, feature in zip(model.coefficients.toArray().tolist(), features):
        log_odds += round(weight, _DECIMALS) * feature
    return 1 / (1 + F.exp(-log_odds))
