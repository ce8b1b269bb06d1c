"""Reports on monthly usage and plans."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyfold.functions.numbers import to_minor_units
from keyfold.functions.text import is_blank
from keyfold.functions.times import truncate_to_month
from keyfold.plans.catalog import ACCOUNT_KEY, PLANS

MEGABYTES_PER_GIGABYTE = 1000

_USAGE_MONTH = f"{truncate_to_month('period')} AS usage_month"


def summarize_allowance_overages(usage_df: DataFrame, plans_df: DataFrame) -> DataFrame:
    """Count allowance overages and sum excess data per plan and month. A null limit means unlimited."""
    return (
        usage_df.join(plans_df, list(PLANS.key))
        .groupBy("plan_id", F.expr(_USAGE_MONTH))
        .agg(
            F.expr("count(*) AS usage_rows"),
            F.expr("count_if(data_used_gb > data_limit_gb) AS over_data"),
            F.expr("count_if(call_minutes_spent > call_minutes) AS over_minutes"),
            F.expr("count_if(sms_sent > sms_limit) AS over_sms"),
            F.expr("sum(greatest(data_used_gb - data_limit_gb, 0)) AS excess_gb"),
        )
    )


def summarize_plan_migrations(usage_df: DataFrame) -> DataFrame:
    """Count migrations between plans, using each account's plan with the highest data usage per period."""
    primary_plans_df = usage_df.groupBy(*ACCOUNT_KEY, "period").agg(
        F.expr(
            "min(struct(data_used_gb IS NULL, -data_used_gb, plan_id)).plan_id AS to_plan_id"
        )
    )
    # Each account now has at most one row per calendar day, which bounds the window partition size.
    previous_plan_expr = (
        "lag(to_plan_id) OVER (PARTITION BY customer_id, account_id ORDER BY period)"
    )
    return (
        primary_plans_df.selectExpr("*", f"{previous_plan_expr} AS from_plan_id")
        .filter("from_plan_id <> to_plan_id")
        .groupBy("from_plan_id", "to_plan_id")
        .agg(
            F.expr("count(*) AS moves"),
            F.expr("count(DISTINCT customer_id, account_id) AS accounts"),
            F.expr("max(period) AS last_period"),
        )
    )


def compute_cohort_retention(accounts_df: DataFrame, usage_df: DataFrame) -> DataFrame:
    """Compute the share of each start-month cohort that used any service in that month and each later month."""
    cohorts_df = accounts_df.filter("start_date IS NOT NULL").selectExpr(
        *ACCOUNT_KEY, f"{truncate_to_month('start_date')} AS cohort_month"
    )
    cohort_sizes_df = cohorts_df.groupBy("cohort_month").agg(
        F.expr("count(*) AS cohort_accounts")
    )
    return (
        usage_df.filter("data_used_gb > 0 OR call_minutes_spent > 0 OR sms_sent > 0")
        .selectExpr(*ACCOUNT_KEY, _USAGE_MONTH)
        .distinct()
        .join(cohorts_df, ACCOUNT_KEY)
        .filter("usage_month >= cohort_month")
        .groupBy("cohort_month", "usage_month")
        .agg(F.expr("count(*) AS active_accounts"))
        .join(cohort_sizes_df, "cohort_month")
        .selectExpr(
            "cohort_month",
            "usage_month",
            "int(months_between(usage_month, cohort_month)) AS months_since_start",
            "cohort_accounts",
            "active_accounts",
            "active_accounts / cohort_accounts AS retention",
        )
    )


def get_top_users_by_state(
    usage_df: DataFrame, addresses_df: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the top customers by data usage per state and month, breaking ties by lowest customer ID.

    Spark applies the rank limit within each task before the shuffle, so populous states do not cause skew.
    """
    customer_states_df = (
        addresses_df.filter(f"NOT {is_blank('state')}")
        .groupBy("customer_id")
        .agg(F.expr("max_by(state, address_id) AS state"))
    )
    rank_expr = "row_number() OVER (PARTITION BY state, usage_month ORDER BY data_mb DESC, customer_id)"
    return (
        usage_df.filter("data_used_gb IS NOT NULL")
        .groupBy("customer_id", F.expr(_USAGE_MONTH))
        .agg(
            F.expr(
                f"sum({to_minor_units('data_used_gb', MEGABYTES_PER_GIGABYTE)}) AS data_mb"
            )
        )
        .join(customer_states_df, "customer_id")
        .selectExpr(
            "state",
            "usage_month",
            f"{rank_expr} AS usage_rank",
            "customer_id",
            "data_mb",
        )
        .filter(f"usage_rank <= {top_n}")
    )
