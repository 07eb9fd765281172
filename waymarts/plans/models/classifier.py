"""Binary classifier trained on an earlier snapshot of the log to score the latest one."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, exp, expr, lit

from waymarts.sources.scratch import materialize_with_metrics


def fit_logistic_regression(
    examples: DataFrame, feature_columns: Sequence[str], penalty: float
) -> Column:
    """Fit a logistic regression on the boolean ``label`` and return a scoring expression.

    The expression gives a probability for any row with numeric, non-null ``feature_columns``. If
    the training data does not contain both classes, it returns the Laplace-smoothed base rate.
    """
    feature_vector = array_to_vector(array(*feature_columns).cast("array<double>"))
    training_data, metrics = materialize_with_metrics(
        examples.select(feature_vector.alias("features"), col("label").cast("double")),
        examples=count("*"),
        positives=expr("count_if(label = 1)"),
    )
    if metrics["positives"] in (0, metrics["examples"]):
        return lit((metrics["positives"] + 1) / (metrics["examples"] + 2))
    model = LogisticRegression(regParam=penalty, maxIter=30, tol=1e-4).fit(
        training_data
    )
    weights = model.coefficients.toArray().tolist()
    margin = sum(
        (col(name) * weight for name, weight in zip(feature_columns, weights)),
        model.intercept,
    )
    # Round off floating-point noise that depends on the order in which partitions were summed.
    return F.round(1 / (1 + exp(-margin)), 8)
