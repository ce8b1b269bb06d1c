"""Reports computed directly from raw, out-of-order messages, without an intermediate store."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyfold.functions.numbers import to_cents
from keyfold.operators.gate import get_fresh_rows
from keyfold.operators.joins import lookup_join
from keyfold.operators.messages import get_usable_documents
from keyfold.operators.ordered import (
    over_following,
    over_preceding,
    with_running_aggregates,
)
from keyfold.operators.shred import HAS_ALL_IDS, IS_VALID, shred
from keyfold.operators.tagged import select_table_rows
from keyfold.operators.upsert import TIME_ORDER, merge_latest_non_null
from keyfold.plans.catalog import (
    ACCOUNTS,
    CUSTOMER_MAPPING,
    FEATURES,
    MANUFACTURERS,
    PRODUCT_MAPPING,
    PRODUCTS,
)
from keyfold.plans.tables import Table
from keyfold.sources.scratch import materialize


def summarize_balance_by_status(
    messages: DataFrame, watermarks: DataFrame
) -> DataFrame:
    """Compute the account count, total balance and number of admitted versions per current status."""
    versions = get_fresh_rows(messages, watermarks, CUSTOMER_MAPPING, ACCOUNTS)
    return (
        merge_latest_non_null(versions, ACCOUNTS, ["seq"], "count(*) AS versions")
        .groupBy("status")
        .agg(
            F.expr("count(*) AS accounts"),
            F.expr(f"sum({to_cents('balance')}) AS balance_cents"),
            F.expr("sum(versions) AS versions"),
        )
    )


def build_price_history(messages: DataFrame, watermarks: DataFrame) -> DataFrame:
    """Build each product's price history with validity intervals. Documents without a price leave it unchanged."""
    prices = (
        get_fresh_rows(messages, watermarks, PRODUCT_MAPPING, PRODUCTS, made_ids=True)
        .filter("price IS NOT NULL")
        .selectExpr("product_id", "seq", "document_time AS valid_from", "price")
    )
    with_previous_price = with_running_aggregates(
        prices,
        ["product_id"],
        ["seq"],
        previous_price=over_preceding("nearest", "price"),
    )
    price_changes = with_previous_price.filter("price IS DISTINCT FROM previous_price")
    intervals = with_running_aggregates(
        price_changes,
        ["product_id"],
        ["seq"],
        valid_to=over_following("nearest", "valid_from"),
    )
    return intervals.selectExpr(
        "product_id", "seq", "valid_from", "valid_to", "price", "previous_price"
    )


def summarize_catalog(messages: DataFrame) -> DataFrame:
    """Summarize the current catalog's products, features and prices by manufacturer and category."""
    shredded = shred(
        get_usable_documents(messages, PRODUCT_MAPPING),
        PRODUCT_MAPPING,
        "seq",
        "document_time",
    )
    valid_rows = materialize(
        shredded.filter(f"{IS_VALID} AND {HAS_ALL_IDS}").drop("flaws"),
        read_by="table_name",
    )

    def get_current_rows(table: Table) -> DataFrame:
        return merge_latest_non_null(
            select_table_rows(valid_rows, table, *TIME_ORDER), table, TIME_ORDER
        )

    feature_counts = (
        select_table_rows(valid_rows, FEATURES)
        .groupBy("product_id")
        .agg(F.expr("count(DISTINCT feature_id) AS features"))
    )
    metrics = {
        "products": "count(*)",
        "features": "coalesce(sum(features), 0)",
        "min_price": "min(price)",
        "mean_price": "avg(price)",
        "max_price": "max(price)",
    }
    summary = (
        get_current_rows(PRODUCTS)
        .join(feature_counts, "product_id", "left")
        .groupBy("manufacturer_id", "category")
        .agg(*(F.expr(f"{agg_expr} AS {name}") for name, agg_expr in metrics.items()))
    )
    enriched = lookup_join(
        summary, get_current_rows(MANUFACTURERS), ["manufacturer_id"]
    )
    return enriched.selectExpr(
        "manufacturer_id", "category", "name AS manufacturer_name", "country", *metrics
    )
