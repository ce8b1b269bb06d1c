"""Entry points for business reports and approximate aggregations."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from keyfold.analytics import billing, customers, estimates, support, usage
from keyfold.operators.changes import get_row_changes
from keyfold.operators.joins import union_all
from keyfold.operators.messages import get_usable_documents
from keyfold.plans.catalog import (
    ACCOUNTS,
    ADDRESS,
    BILLING,
    CUSTOMER_TABLES,
    CUSTOMERS,
    DEVICES,
    FULL_MAPPING,
    PLANS,
    TICKETS,
    USAGE,
)
from keyfold.sources.exports import Exports

EXPORT_DAY = date(2025, 1, 1)


def customer_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one summary row per customer across accounts, usage, bills, devices and tickets."""
    return customers.build_customer_overview(
        Exports(spark, data_dir).tables(
            [CUSTOMERS, ACCOUNTS, USAGE, BILLING, DEVICES, TICKETS]
        )
    )


def link_duplicate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customer IDs that share an email address or phone number."""
    return customers.cluster_duplicate_customers(
        Exports(spark, data_dir).table(CUSTOMERS)
    )


def monthly_billing_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up billed and paid amounts by month and payment method, with subtotals and a grand total."""
    return billing.compute_monthly_rollup(Exports(spark, data_dir).table(BILLING))


def receivables_aging(
    spark: SparkSession, data_dir: str, today: date = EXPORT_DAY
) -> DataFrame:
    """Bucket each customer's unpaid bills by days past due."""
    return billing.compute_receivables_aging(
        Exports(spark, data_dir).table(BILLING), today
    )


def plan_allowance_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the frequency and size of allowance overages per plan."""
    exports = Exports(spark, data_dir)
    return usage.summarize_allowance_overages(
        exports.table(USAGE), exports.table(PLANS)
    )


def plan_migrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize account migrations between plans."""
    return usage.summarize_plan_migrations(
        Exports(spark, data_dir).table(USAGE, keep_copies=True)
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly account retention rates for each start-month cohort."""
    exports = Exports(spark, data_dir)
    return usage.compute_cohort_retention(
        exports.table(ACCOUNTS), exports.table(USAGE, keep_copies=True)
    )


def top_data_users_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customers by data usage for each state and month."""
    exports = Exports(spark, data_dir)
    return usage.get_top_users_by_state(exports.table(USAGE), exports.table(ADDRESS))


def ticket_resolution_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize ticket volumes and exact resolution times by month and issue type."""
    return support.summarize_resolution_times(Exports(spark, data_dir).table(TICKETS))


def device_ticket_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute tickets per device for each brand and model."""
    exports = Exports(spark, data_dir)
    return support.compute_ticket_rate_by_model(
        exports.table(DEVICES), exports.table(TICKETS)
    )


def approx_changed_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct customers affected by each table's changes, per day and per month."""
    return estimates.estimate_changed_customers(
        get_row_changes(Exports(spark, data_dir).change_records(), CUSTOMER_TABLES)
    )


def approx_lateness_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate arrival delay quantiles per document type and day."""
    return estimates.estimate_lateness_quantiles(
        get_usable_documents(Exports(spark, data_dir).messages(), FULL_MAPPING)
    )


def approx_hot_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the topic's heavy-hitter entities and their approximate document counts."""
    return estimates.find_heavy_hitters(
        get_usable_documents(Exports(spark, data_dir).messages(), FULL_MAPPING)
    )


def approx_store_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every stored column: row count, nulls, lengths and approximate distinct count."""
    table_dfs = Exports(spark, data_dir).tables(keep_copies=True)
    return union_all(
        estimates.profile_columns(df, table) for table, df in table_dfs.items()
    )


def approx_usage_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of monthly data, call and text usage per plan."""
    return estimates.estimate_usage_percentiles(Exports(spark, data_dir).table(USAGE))
