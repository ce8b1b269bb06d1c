"""Reports with one row per customer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyfold.functions.numbers import to_cents
from keyfold.functions.text import strip
from keyfold.operators.components import connected_components, link_by_shared_value
from keyfold.operators.joins import lookup_join
from keyfold.plans.catalog import ACCOUNTS, BILLING, CUSTOMERS, DEVICES, TICKETS, USAGE
from keyfold.plans.tables import Table

_METRICS_BY_TABLE = {
    ACCOUNTS: {"accounts": "count(*)", "balance_cents": f"sum({to_cents('balance')})"},
    USAGE: {"data_used_gb": "sum(data_used_gb)"},
    BILLING: {
        "bills": "count(*)",
        "billed_cents": f"sum({to_cents('total_amount')})",
        "last_billing_period": "max(billing_period)",
    },
    DEVICES: {"devices": "count(*)"},
    TICKETS: {"open_tickets": "count_if(resolved_at IS NULL)"},
}


def build_customer_overview(table_dfs: dict[Table, DataFrame]) -> DataFrame:
    """Summarize each customer's accounts, usage, bills, devices and open tickets.

    Each table is aggregated to one row per customer before joining to avoid join fan-out.
    """
    summary = table_dfs[CUSTOMERS].selectExpr("customer_id")
    for table, metrics in _METRICS_BY_TABLE.items():
        aggregates = (
            F.expr(f"{agg_expr} AS {name}") for name, agg_expr in metrics.items()
        )
        summary = summary.join(
            table_dfs[table].groupBy("customer_id").agg(*aggregates),
            "customer_id",
            "left",
        )
    return summary.fillna(0)


def cluster_duplicate_customers(customers: DataFrame) -> DataFrame:
    """Cluster customer ids that are linked, directly or transitively, by shared email addresses or phone numbers."""
    email = f"named_struct('kind', 'email', 'text', lower({strip('email')}))"
    phone = "named_struct('kind', 'phone', 'text', regexp_replace(phone, '[^0-9]', ''))"
    contacts = customers.selectExpr(
        "customer_id AS node", f"explode(array({email}, {phone})) AS value"
    )
    components = connected_components(
        link_by_shared_value(contacts.filter("value.text <> ''"))
    )
    sizes = components.groupBy(F.expr("component AS cluster_id")).agg(
        F.expr("count(*) + 1 AS size")
    )
    members = customers.join(
        components.withColumnRenamed("node", "customer_id"), "customer_id", "left"
    ).selectExpr("customer_id", "coalesce(component, customer_id) AS cluster_id")
    return lookup_join(members, sizes, ["cluster_id"]).selectExpr(
        *members.columns, "coalesce(size, 1) AS cluster_size"
    )
