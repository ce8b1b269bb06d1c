"""Account and billing history reports built from the change feed.

``states`` holds account changes with their before and after row images, as returned by ``build_row_images``.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyfold.functions.numbers import to_cents
from keyfold.functions.sql import literal, struct
from keyfold.functions.times import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    truncate_to_month,
    seconds_between,
    to_utc_date,
)
from keyfold.operators.changes import COMMIT_ORDER
from keyfold.operators.joins import as_of_join
from keyfold.operators.ordered import (
    over_preceding,
    with_running_aggregates,
    over_cumulative,
)
from keyfold.plans.catalog import ACCOUNT_KEY, BILLING


def compute_daily_totals(
    states: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Compute the end-of-day account count and total balance per status.

    Each change subtracts its before image from one status's totals and adds its after image to another's.
    These deltas are summed per day and accumulated, which avoids generating a row per account per day.
    """
    start_sql = literal(start_date)
    end_sql = literal(end_date)
    daily_deltas = (
        states.selectExpr(
            f"greatest({to_utc_date('commit_timestamp')}, {start_sql}) AS day",
            "stack(2, before, -1, after, 1) AS (account, sign)",
        )
        .filter(f"account IS NOT NULL AND day <= {end_sql}")
        .groupBy("day", F.expr("account.status AS status"))
        .agg(
            F.expr("sum(sign) AS accounts"),
            F.expr(f"sum(sign * {to_cents('account.balance')}) AS balance_cents"),
        )
    )
    status_window = "OVER (PARTITION BY status ORDER BY day)"
    return (
        daily_deltas.selectExpr(
            "day",
            "status",
            f"sum(accounts) {status_window} AS accounts",
            f"sum(balance_cents) {status_window} AS balance_cents",
            f"coalesce(date_sub(lead(day) {status_window}, 1), {end_sql}) AS holds_until",
        )
        .filter("accounts > 0")
        .selectExpr(
            "explode(sequence(day, holds_until)) AS day",
            "status",
            "accounts",
            "balance_cents",
        )
    )


def summarize_status_transitions(states: DataFrame) -> DataFrame:
    """Count status transitions per month, with the mean hours spent in the previous status.

    The start time of an account's initial stored status is unknown, so the mean excludes transitions out of it.
    """
    transitions = states.filter(
        "after IS NOT NULL AND (before IS NULL OR before.status IS DISTINCT FROM after.status)"
    )
    transitions = transitions.selectExpr(
        *ACCOUNT_KEY,
        *COMMIT_ORDER,
        "before IS NULL AS is_new",
        "before.status from_status",
        "after.status to_status",
    )
    return (
        with_running_aggregates(
            transitions,
            ACCOUNT_KEY,
            COMMIT_ORDER,
            entered=over_preceding("max", "commit_timestamp"),
        )
        .filter("NOT is_new")
        .groupBy(
            F.expr(
                f"{truncate_to_month(to_utc_date('commit_timestamp'))} AS commit_month"
            ),
            "from_status",
            "to_status",
        )
        .agg(
            F.expr("count(*) AS transitions"),
            F.expr("count(DISTINCT customer_id, account_id) AS accounts"),
            F.expr(
                f"avg({seconds_between('entered', 'commit_timestamp')}) / {SECONDS_PER_HOUR} AS mean_hours"
            ),
        )
    )


def join_bills_to_account_state(
    billing_changes: DataFrame, states: DataFrame
) -> DataFrame:
    """Join each inserted bill to its account's state as of the bill's commit."""
    bill_columns = (
        "record_id",
        "mod_position",
        *BILLING.key,
        "commit_timestamp",
        "total_amount",
    )
    bills = billing_changes.filter("mod_type = 'INSERT'").selectExpr(*bill_columns)
    accounts = states.selectExpr(
        *ACCOUNT_KEY,
        *COMMIT_ORDER,
        "struct(after IS NOT NULL AS present, after.status, after.balance) AS account",
    )
    return as_of_join(bills, accounts, ACCOUNT_KEY, COMMIT_ORDER, "account").selectExpr(
        *bill_columns,
        "account.present IS TRUE AS account_exists",
        "account.status AS account_status",
        "account.balance AS account_balance",
    )


def summarize_payment_delays(billing_changes: DataFrame) -> DataFrame:
    """Count bills issued, paid and paid late, with the mean days to pay, per issue month and payment method."""
    sort_key = struct(COMMIT_ORDER)
    events = billing_changes.selectExpr(
        *BILLING.key,
        *COMMIT_ORDER,
        "mod_type = 'INSERT' AS issues",
        "mod_type <> 'DELETE' AND lower(payment_status) = 'paid' AS pays",
        "payment_method",
        "due_date",
    ).filter("issues OR pays")
    events_since_issue = with_running_aggregates(
        events, BILLING.key, COMMIT_ORDER, is_issued=over_cumulative("max", "issues")
    ).filter("is_issued")
    bills = events_since_issue.groupBy(*BILLING.key).agg(
        F.expr(
            f"min_by(struct(commit_timestamp AS time, payment_method, due_date), {sort_key}) AS issue"
        ),
        F.expr("min(IF(pays, commit_timestamp, NULL)) AS paid_at"),
    )
    return bills.groupBy(
        F.expr(f"{truncate_to_month(to_utc_date('issue.time'))} AS issue_month"),
        F.expr("issue.payment_method AS payment_method"),
    ).agg(
        F.expr("count(*) AS bills"),
        F.expr("count(paid_at) AS paid"),
        F.expr(f"count_if({to_utc_date('paid_at')} > issue.due_date) AS paid_late"),
        F.expr(
            f"avg({seconds_between('issue.time', 'paid_at')}) / {SECONDS_PER_DAY} AS mean_days_to_pay"
        ),
    )
