"""Fit the models and return their predictions alongside the actual outcomes."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from keyfold.models import churn, issues, overdue, usage
from keyfold.operators.changes import parse_table_changes
from keyfold.plans.catalog import ACCOUNTS, BILLING, TICKETS, USAGE
from keyfold.queries.reports import EXPORT_DAY
from keyfold.sources.exports import Exports

TRAIN_SPLIT_DATE = date(2024, 10, 1)
FORECAST_MONTH = date(2024, 12, 1)


def account_churn_scores(
    spark: SparkSession, data_dir: str, today: date = EXPORT_DAY
) -> DataFrame:
    """Predict the churn probability of each open account."""
    exports = Exports(spark, data_dir)
    changes_df = parse_table_changes(exports.change_records(), ACCOUNTS)
    return churn.score_churn(
        exports.tables([ACCOUNTS, BILLING, TICKETS, USAGE]), changes_df, today
    )


def overdue_bill_risk(
    spark: SparkSession, data_dir: str, split: date = TRAIN_SPLIT_DATE
) -> DataFrame:
    """Predict the probability that each bill from ``split`` onward is overdue."""
    return overdue.predict_overdue_risk(Exports(spark, data_dir).table(BILLING), split)


def ticket_issue_classifier(
    spark: SparkSession, data_dir: str, split: date = TRAIN_SPLIT_DATE
) -> DataFrame:
    """Predict the issue type of unlabeled tickets and tickets from ``split`` onward."""
    return issues.predict_issue_types(Exports(spark, data_dir).table(TICKETS), split)


def usage_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each account to one of four segments based on its data, call and text usage."""
    return usage.segment_accounts(Exports(spark, data_dir).table(USAGE))


def data_usage_forecast(
    spark: SparkSession, data_dir: str, month: date = FORECAST_MONTH
) -> DataFrame:
    """Forecast each account's data usage for ``month``."""
    return usage.forecast_data_usage(Exports(spark, data_dir).table(USAGE), month)
