"""Overdue risk prediction for bills."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyfold.functions.sql import literal
from keyfold.models.linear import fit_logistic_regression, signed_log
from keyfold.operators.joins import lookup_join
from keyfold.plans.catalog import ACCOUNT_KEY, BILLING
from keyfold.sources.scratch import materialize

_FEATURES = (
    "log1p(others_overdue)",
    "log1p(others_paid)",
    "int(others_overdue + others_paid = 0)",
    "log_amount",
)


def predict_overdue_risk(bills: DataFrame, split_date: date) -> DataFrame:
    """Train on paid and overdue bills with a billing period before ``split_date``, and score the later ones.

    The main features are the account's paid and overdue counts before the split. To prevent label
    leakage, training rows use leave-one-out counts, and outcomes on or after the split are never used.
    """
    labelled_bills = bills.filter(
        "billing_period IS NOT NULL AND lower(payment_status) IN ('paid', 'overdue')"
    ).selectExpr(
        *BILLING.key,
        "billing_period",
        "lower(payment_status) = 'overdue' AS is_overdue",
        f"billing_period < {literal(split_date)} AS is_known",
        f"{signed_log('total_amount')} AS log_amount",
    )
    payment_history = (
        labelled_bills.filter("is_known")
        .groupBy(*ACCOUNT_KEY)
        .agg(
            F.expr("count_if(is_overdue) AS overdue"),
            F.expr("count_if(NOT is_overdue) AS paid"),
        )
    )
    examples = materialize(
        lookup_join(labelled_bills, payment_history, ACCOUNT_KEY).selectExpr(
            *labelled_bills.columns,
            "coalesce(overdue, 0) - int(is_known AND is_overdue) AS others_overdue",
            "coalesce(paid, 0) - int(is_known AND NOT is_overdue) AS others_paid",
        )
    )
    risk_expr = fit_logistic_regression(
        examples.filter("is_known"), _FEATURES, "is_overdue"
    )
    return examples.filter("NOT is_known").selectExpr(
        *BILLING.key, "billing_period", "is_overdue", f"{risk_expr} AS risk"
    )
