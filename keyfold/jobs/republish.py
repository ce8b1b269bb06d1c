"""Denormalize the customer tables into nested documents, the inverse of shredding."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyfold.functions.json_values import json_object, to_json
from keyfold.functions.sql import literal, struct
from keyfold.operators.joins import lookup_join
from keyfold.operators.ordered import over_preceding, with_running_aggregates
from keyfold.plans.catalog import (
    ACCOUNT_KEY,
    ACCOUNTS,
    ADDRESS,
    BILLING,
    CUSTOMER_MAPPING,
    CUSTOMERS,
    DEVICES,
    PLANS,
    TICKETS,
    USAGE,
)
from keyfold.plans.tables import Table


def _build_section_struct(table: Table, *nested_columns: str) -> str:
    """Build a struct of a table's non-inherited columns, aliased to their document field names, plus ``nested_columns``."""
    (mapped_table,) = CUSTOMER_MAPPING.only(table.name).mapped_tables
    inherited_key = (
        CUSTOMER_MAPPING.table(table.parent).key if table.parent else table.key
    )
    column_paths = (
        (name, field.path)
        for name, field in zip(table.column_names, mapped_table.fields)
        if name not in inherited_key
    )
    return struct(
        [
            *(f"{name} AS {path[-1]}" for name, path in column_paths if path),
            *nested_columns,
        ]
    )


def _build_json_document(**members: str) -> str:
    """Build a JSON object from expressions that yield JSON strings, omitting null members."""
    return json_object(
        f"""concat('"{name}":', {json_expr})""" for name, json_expr in members.items()
    )


def build_account_documents(
    table_dfs: dict[Table, DataFrame], start_time: datetime
) -> DataFrame:
    """Build one customer document, as a JSON string ``payload``, per account whose customer exists.

    A document holds a single address, plan, usage row and bill, so the latest of each is selected
    and identified in the other output columns. All of the account's devices and tickets are included,
    so they must fit in one message. Nulls are written explicitly, since shredding falls back to the
    document root for missing fields. A customer's documents are timestamped one microsecond apart
    from ``start_time``, so that they all pass the high-water mark filter.
    """

    def aggregate_by_account(df: DataFrame, *aggregates: str) -> DataFrame:
        return df.groupBy(*ACCOUNT_KEY).agg(*map(F.expr, aggregates))

    addresses = (
        table_dfs[ADDRESS]
        .groupBy("customer_id")
        .agg(
            F.expr("max(address_id) AS address_id"),
            F.expr(f"max_by({_build_section_struct(ADDRESS)}, address_id) AS address"),
        )
    )
    json_without_address = to_json(_build_section_struct(CUSTOMERS))
    json_with_address = to_json(_build_section_struct(CUSTOMERS, "address"))
    customers = (
        table_dfs[CUSTOMERS]
        .join(addresses, "customer_id", "left")
        .selectExpr(
            "customer_id",
            "address_id",
            f"IF(address IS NULL, {json_without_address}, {json_with_address}) AS personal_info",
        )
    )
    plans = table_dfs[PLANS].selectExpr(
        *PLANS.key, f"{_build_section_struct(PLANS)} AS plan"
    )
    sections = [
        aggregate_by_account(
            table_dfs[USAGE].join(plans, list(PLANS.key)),
            "max_by(plan, struct(period, plan_id)) AS plan",
            f"max_by({_build_section_struct(USAGE)}, struct(period, plan_id)) AS usage",
        ),
        aggregate_by_account(
            table_dfs[BILLING],
            f"max_by({_build_section_struct(BILLING)}, struct(billing_period, billing_id)) AS bill",
        ),
        aggregate_by_account(
            table_dfs[DEVICES],
            f"sort_array(collect_list({_build_section_struct(DEVICES)})) AS devices",
        ),
        aggregate_by_account(
            table_dfs[TICKETS],
            f"sort_array(collect_list({_build_section_struct(TICKETS)})) AS tickets",
        ),
    ]
    ranked_accounts = with_running_aggregates(
        table_dfs[ACCOUNTS],
        ["customer_id"],
        ["account_id"],
        _rank=over_preceding("sum", "1L"),
    )
    document_time_expr = (
        f"timestamp_micros(unix_micros({literal(start_time)}) + _rank) AS document_time"
    )
    accounts = ranked_accounts.selectExpr(
        *ACCOUNT_KEY,
        f"{_build_section_struct(ACCOUNTS)} AS account",
        document_time_expr,
    )
    for section in sections:
        accounts = accounts.join(section, ACCOUNT_KEY, "left")
    payload = _build_json_document(
        customer_id="to_json(CAST(customer_id AS variant))",
        personal_info="personal_info",
        account_info=to_json("account"),
        plan_details=to_json("plan"),
        usage=to_json("usage"),
        billing=to_json("bill"),
        devices=to_json("devices"),
        support_tickets=to_json("tickets"),
        document_type=literal(f'"{CUSTOMER_MAPPING.document_types[0].name}"'),
        created_at=f"btrim({to_json('array(document_time)')}, '[]')",
    )
    return lookup_join(accounts, customers, ["customer_id"], "inner").selectExpr(
        *ACCOUNT_KEY,
        "address_id",
        "plan.plan_id",
        "usage.period",
        "bill.billing_id",
        "coalesce(array_size(devices), 0L) AS devices",
        "coalesce(array_size(tickets), 0L) AS tickets",
        f"{payload} AS payload",
        "document_time",
    )
