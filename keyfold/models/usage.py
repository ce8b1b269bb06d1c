"""Usage-based account segmentation and monthly data usage forecasting."""

from __future__ import annotations

from datetime import date

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyfold.functions.sql import array, literal
from keyfold.functions.times import truncate_to_month
from keyfold.models.linear import fit_ridge_regression
from keyfold.plans.catalog import ACCOUNT_KEY
from keyfold.session import run_concurrently
from keyfold.sources.scratch import materialize

KMEANS_STARTS = 4

_USAGE_FEATURES = {
    "mean_data_gb": "data_used_gb",
    "mean_minutes": "call_minutes_spent",
    "mean_sms": "sms_sent",
}


def segment_accounts(usage: DataFrame, num_segments: int = 4) -> DataFrame:
    """Cluster accounts by their log-transformed mean data, call and SMS usage.

    K-means can converge to a poor local optimum, so the best of several initializations is used.
    ``distance`` is the Euclidean distance from the account to its segment's centroid.
    """
    mean_exprs = (
        f"coalesce(avg(IF({metric} < 0, 0, {metric})), 0) AS {name}"
        for name, metric in _USAGE_FEATURES.items()
    )
    accounts = materialize(usage.groupBy(*ACCOUNT_KEY).agg(*map(F.expr, mean_exprs)))
    if accounts.isEmpty():
        return accounts.selectExpr("*", "0 AS segment", "0D AS distance")
    features_df = accounts.withColumn(
        "features",
        array_to_vector(F.expr(array(f"log1p({name})" for name in _USAGE_FEATURES))),
    )

    def fit_kmeans(seed: int) -> KMeansModel:
        # The default solver fails if there are fewer distinct points than segments.
        return KMeans(
            k=num_segments,
            seed=seed,
            maxIter=100,
            solver="row",
            predictionCol="segment",
        ).fit(features_df)

    models = run_concurrently(usage.sparkSession, fit_kmeans, range(KMEANS_STARTS))
    clustered = min(models, key=lambda model: model.summary.trainingCost).transform(
        features_df
    )
    centroids = clustered.groupBy("segment").agg(
        *(F.expr(f"avg(log1p({name})) AS centre_{name}") for name in _USAGE_FEATURES)
    )
    distance_expr = f"sqrt({' + '.join(f'pow(log1p({name}) - centre_{name}, 2)' for name in _USAGE_FEATURES)})"
    # Safe to broadcast: there are at most `num_segments` centroids.
    with_centroids = clustered.join(F.broadcast(centroids), "segment")
    return with_centroids.selectExpr(
        *accounts.columns, "segment", f"{distance_expr} AS distance"
    )


def forecast_data_usage(usage: DataFrame, month: date) -> DataFrame:
    """Forecast each account's data usage for the month starting on ``month``, using only earlier months.

    A single model shared by all accounts predicts usage from the account's historical mean and its
    previous month. It is fitted on a log scale, so it targets the median and is robust to a single
    outlier month. ``last_gb`` and ``actual_gb`` are included for evaluation.
    """
    monthly_usage = materialize(
        usage.filter("data_used_gb IS NOT NULL")
        .groupBy(*ACCOUNT_KEY, F.expr(f"{truncate_to_month('period')} AS month"))
        .agg(F.expr("sum(data_used_gb) AS gb"))
        .selectExpr(
            "*", f"IF(month < {literal(month)}, log1p(greatest(gb, 0)), NULL) AS known"
        )
    )
    # Each account has one row per month, which bounds the window partition size.
    window_spec = "PARTITION BY customer_id, account_id ORDER BY month"
    train_df = monthly_usage.filter("known IS NOT NULL").selectExpr(
        "known",
        f"avg(known) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS usual",
        f"lag(known) OVER ({window_spec}) AS latest",
    )
    prediction_expr = fit_ridge_regression(
        materialize(train_df.dropna()), ["usual", "latest"], "known", default="usual"
    )
    return (
        monthly_usage.groupBy(*ACCOUNT_KEY)
        .agg(
            F.expr("avg(known) AS usual"),
            F.expr("max_by(known, IF(known IS NULL, NULL, month)) AS latest"),
            F.expr("max_by(gb, IF(known IS NULL, NULL, month)) AS last_gb"),
            F.expr(f"max(IF(month = {literal(month)}, gb, NULL)) AS actual_gb"),
        )
        .filter("usual IS NOT NULL")
        .selectExpr(
            *ACCOUNT_KEY,
            "last_gb",
            "actual_gb",
            f"greatest(expm1({prediction_expr}), 0) AS forecast_gb",
        )
    )
