"""Logistic regression from column expressions, shared by the classifiers."""

from collections.abc import Iterable

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from deedbook.sources.scratch import materialise

_MAX_ITERATIONS = 1_000


def feature_array(expressions: Iterable[str]) -> Column:
    """Combine SQL expressions into a `features` array, mapping true to 1 and false or null to 0."""
    values = ", ".join(
        f"coalesce(double({expression}), 0D)" for expression in expressions
    )
    return expr(f"array({values})").alias("features")


def fit_classifier(
    examples: DataFrame, label: Column
) -> LogisticRegressionModel | None:
    """Fit a logistic regression on `features`, or return None if there are no examples.

    The optimiser makes many passes over its input, so identical examples are aggregated into one
    weighted row. Light L2 regularisation keeps the coefficients finite under perfect separation.
    """
    weighted_examples = materialise(
        examples.groupBy("features", label.cast("double").alias("label")).count()
    )
    if weighted_examples.isEmpty():
        return None
    estimator = LogisticRegression(
        featuresCol="vector",
        weightCol="count",
        regParam=1e-3,
        maxIter=_MAX_ITERATIONS,
        tol=1e-4,
    )
    training = weighted_examples.withColumn("vector", array_to_vector(col("features")))
    model = estimator.setRawPredictionCol("").setPredictionCol("").fit(training)
    if model.summary.totalIterations >= _MAX_ITERATIONS:
        raise RuntimeError(
            f"the classifier did not converge in {_MAX_ITERATIONS} iterations"
        )
    return model


def with_probabilities(df: DataFrame, model: LogisticRegressionModel) -> DataFrame:
    """Add `probabilities`, an array with one entry per label."""
    scored = model.transform(df.withColumn("vector", array_to_vector(col("features"))))
    probabilities = vector_to_array(col("probability"))
    return scored.select(*df.columns, probabilities.alias("probabilities"))
