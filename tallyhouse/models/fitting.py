"""Linear and logistic regression, fitted by Spark ML and returned as plain column expressions."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, exp, lit

PENALTY = 1e-3
"""A small ridge penalty keeps the fit well-defined when features are collinear or classes are separable."""


def fit_linear(
    df: DataFrame, feature_cols: Sequence[str], label_col: str, fallback: Column
) -> Column:
    """Fit a linear regression and return its prediction of `label_col`, or `fallback` if there is no training data."""
    return _fit(
        LinearRegression(regParam=PENALTY, solver="normal"),
        df,
        feature_cols,
        label_col,
        fallback,
    )


def fit_logistic(df: DataFrame, feature_cols: Sequence[str], label_col: str) -> Column:
    """Fit a logistic regression and return the probability that `label_col` is true, or 0.5 if there is no training data."""
    return _fit(
        LogisticRegression(regParam=PENALTY, tol=1e-4),
        df,
        feature_cols,
        label_col,
        lit(0.5),
    )


def _fit(
    estimator: LinearRegression | LogisticRegression,
    df: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    fallback: Column,
) -> Column:
    feature_vector = array_to_vector(array(*feature_cols).cast("array<double>"))
    training_df = df.select(
        feature_vector.alias("features"), col(label_col).cast("double").alias("label")
    )
    min_label, max_label = training_df.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        return fallback if min_label is None else lit(min_label)
    model: LinearRegressionModel | LogisticRegressionModel = estimator.fit(training_df)
    terms = (
        col(name) * float(weight)
        for name, weight in zip(feature_cols, model.coefficients.toArray())
    )
    score = sum(terms, lit(model.intercept))
    return (
        1 / (1 + exp(-score)) if isinstance(model, LogisticRegressionModel) else score
    )
