"""Logistic regression that scores with a native column expression."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, exp, expr, lit, zeroifnull

from factloom.scratch import materialize_with_metrics

_RIDGE_PENALTY = 1e-3


def fit_logistic(examples: DataFrame, features: Sequence[str], label: str) -> Column:
    """Fit a logistic regression and return the probability of ``label`` as an expression of ``features``.

    Duplicate examples are aggregated into one weighted row, which shrinks the training set for low-cardinality
    features. If either class has no examples, the prediction is the Laplace-smoothed positive rate.
    """
    weighted, counts = materialize_with_metrics(
        examples.groupBy(*features, col(label).cast("int").alias("label")).agg(
            count("*").alias("weight")
        ),
        "examples",
        total=zeroifnull(F.sum("weight")),
        positive=zeroifnull(expr("sum(weight * label)")),
    )
    if counts["positive"] in (0, counts["total"]):
        return lit((counts["positive"] + 1) / (counts["total"] + 2))
    training = weighted.withColumn(
        "features", array_to_vector(array(*features).cast("array<double>"))
    )
    model = LogisticRegression(
        weightCol="weight", regParam=_RIDGE_PENALTY, tol=1e-12
    ).fit(training)
    terms = (
        col(name) * float(coef)
        for name, coef in zip(features, model.coefficients, strict=True)
    )
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))
