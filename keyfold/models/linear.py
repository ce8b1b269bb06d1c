"""Linear models that are fitted with MLlib and then applied as plain SQL expressions."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyfold.functions.sql import array

L2_PENALTY = 0.001


def signed_log(number: str) -> str:
    """Build a signed log1p expression, so outliers of either sign do not dominate a fit. Null maps to 0."""
    return f"coalesce(signum({number}) * log1p(abs({number})), 0)"


def _build_training_data(
    df: DataFrame, features: Sequence[str], label: str
) -> DataFrame:
    vector = array_to_vector(
        F.expr(array(f"double({feature})" for feature in features))
    )
    return df.select(vector.alias("features"), F.expr(f"double({label}) AS label"))


def _linear_predictor_expr(model, features: Sequence[str]) -> str:
    terms = (
        f"{float(weight)!r}D * ({feature})"
        for weight, feature in zip(model.coefficients.toArray(), features)
    )
    return f"({' + '.join([f'{model.intercept!r}D', *terms])})"


def fit_logistic_regression(df: DataFrame, features: Sequence[str], label: str) -> str:
    """Fit a logistic regression of the boolean ``label`` on non-null feature expressions.

    Returns a SQL expression for the predicted probability, which is 0.5 if ``df`` is empty.
    """
    if df.isEmpty():
        return "0.5D"
    estimator = LogisticRegression(
        family="binomial", regParam=L2_PENALTY, maxIter=50, tol=1e-4
    )
    model = estimator.fit(_build_training_data(df, features, label))
    if math.isinf(model.intercept):
        return "1D" if model.intercept > 0 else "0D"
    return f"(1 / (1 + exp(-{_linear_predictor_expr(model, features)})))"


def fit_ridge_regression(
    df: DataFrame, features: Sequence[str], target: str, default: str
) -> str:
    """Fit a ridge regression in one pass and return its prediction expression, or ``default`` if ``df`` is empty."""
    if df.isEmpty():
        return default
    model = LinearRegression(solver="normal", regParam=L2_PENALTY).fit(
        _build_training_data(df, features, target)
    )
    return _linear_predictor_expr(model, features)
