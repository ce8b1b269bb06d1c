"""Churn prediction for open accounts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyfold.functions.sql import literal
from keyfold.models.linear import fit_logistic_regression, signed_log
from keyfold.plans.catalog import ACCOUNT_KEY, ACCOUNTS, BILLING, TICKETS, USAGE
from keyfold.plans.tables import Table
from keyfold.session import run_concurrently
from keyfold.sources.scratch import materialize

NUM_FOLDS = 3

_AGGREGATES_BY_TABLE = {
    BILLING: (
        "count(*) AS bills",
        "count_if(lower(payment_status) = 'overdue') AS overdue_bills",
    ),
    TICKETS: ("count(*) AS tickets", "count_if(resolved_at IS NULL) AS open_tickets"),
    USAGE: ("avg(data_used_gb) AS mean_data_gb",),
}


def _build_feature_exprs(as_of_date: date) -> list[str]:
    return [
        "coalesce(overdue_bills / (bills + 2), 0)",
        "int(last_payment_date IS NULL)",
        signed_log(f"datediff({literal(as_of_date)}, last_payment_date)"),
        "int(start_date IS NULL)",
        signed_log(f"datediff({literal(as_of_date)}, start_date)"),
        *map(signed_log, ("balance", "tickets", "open_tickets", "mean_data_gb")),
    ]


def score_churn(
    snapshots: dict[Table, DataFrame], account_changes: DataFrame, as_of_date: date
) -> DataFrame:
    """Score each open account from its state on ``as_of_date``, and label whether it later ``churned``.

    ``account_changes`` is used only for labels. Scores are out-of-fold predictions: each fold is
    scored by a model trained on the other folds, which prevents label leakage.
    """
    closures = account_changes.filter("mod_type = 'DELETE' OR status = 'Closed'")
    accounts = snapshots[ACCOUNTS].filter("status IS DISTINCT FROM 'Closed'")
    accounts = accounts.join(
        closures.selectExpr(*ACCOUNT_KEY, "true AS closed").distinct(),
        ACCOUNT_KEY,
        "left",
    )
    for table, agg_exprs in _AGGREGATES_BY_TABLE.items():
        aggregates = snapshots[table].groupBy(*ACCOUNT_KEY).agg(*map(F.expr, agg_exprs))
        accounts = accounts.join(aggregates, ACCOUNT_KEY, "left")
    fold_expr = f"pmod(xxhash64(customer_id, account_id), {NUM_FOLDS})"
    examples = materialize(
        accounts.selectExpr("*", "closed IS TRUE AS churned", f"{fold_expr} AS fold")
    )

    def fit_fold(fold: int) -> str:
        return f"WHEN {fold} THEN {fit_logistic_regression(examples.filter(f'fold <> {fold}'), _build_feature_exprs(as_of_date), 'churned')}"

    when_clauses = run_concurrently(examples.sparkSession, fit_fold, range(NUM_FOLDS))
    return examples.selectExpr(
        *ACCOUNT_KEY,
        "churned",
        f"CASE fold {' '.join(when_clauses)} END AS churn_score",
    )
