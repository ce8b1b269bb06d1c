"""Reports on the billing table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyfold.functions.numbers import to_cents
from keyfold.functions.sql import literal
from keyfold.functions.times import truncate_to_month

AGING_BUCKETS = {
    "not_due_cents": "coalesce(age, 0) <= 0",
    "days_1_30_cents": "age BETWEEN 1 AND 30",
    "days_31_60_cents": "age BETWEEN 31 AND 60",
    "days_61_90_cents": "age BETWEEN 61 AND 90",
    "over_90_cents": "age > 90",
}


def compute_monthly_rollup(bills: DataFrame) -> DataFrame:
    """Roll up billed and paid cents by month and payment method (level 0), by month (1) and overall (2)."""
    bill_amounts = bills.selectExpr(
        "*",
        f"{truncate_to_month('billing_period')} AS billing_month",
        f"{to_cents('total_amount')} AS cents",
    )
    rollup_totals = bill_amounts.rollup("billing_month", "payment_method").agg(
        F.expr("int(bit_count(grouping_id())) AS rollup_level"),
        F.expr("count(*) AS bills"),
        F.expr("count(DISTINCT customer_id, account_id) AS accounts"),
        F.expr("sum(cents) AS billed_cents"),
        F.expr("sum(IF(lower(payment_status) = 'paid', cents, 0)) AS paid_cents"),
    )
    # Spark's rollup emits no grand total for empty input, so add a default row that aggregates to zeros.
    default_total = bills.sparkSession.range(1).selectExpr("2 AS rollup_level")
    metric_columns = ("bills", "accounts", "billed_cents", "paid_cents")
    return (
        rollup_totals.unionByName(default_total, allowMissingColumns=True)
        .groupBy("rollup_level", "billing_month", "payment_method")
        .agg(
            *(F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in metric_columns)
        )
    )


def compute_receivables_aging(bills: DataFrame, as_of_date: date) -> DataFrame:
    """Summarize each customer's pending and overdue bills, with amounts in cents bucketed by days past due."""
    return (
        bills.filter("lower(payment_status) IN ('pending', 'overdue')")
        .selectExpr(
            "*",
            f"datediff({literal(as_of_date)}, due_date) AS age",
            f"{to_cents('total_amount')} AS cents",
        )
        .groupBy("customer_id")
        .agg(
            F.expr("count(*) AS open_bills"),
            F.expr("min(due_date) AS oldest_due_date"),
            *(
                F.expr(f"sum(IF({condition}, cents, 0)) AS {name}")
                for name, condition in AGING_BUCKETS.items()
            ),
        )
    )
