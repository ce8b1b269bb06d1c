"""Purge customers from the topic, document files and change feed, which cascading deletes do not cover."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyfold.functions.json_arrays import split_array
from keyfold.functions.json_values import as_column_text
from keyfold.functions.sql import let
from keyfold.operators.changes import (
    CHANGE_DATA,
    deduplicate_records,
    flatten_mods,
    parse_table_changes,
)
from keyfold.operators.joins import lookup_join, union_all
from keyfold.operators.messages import documents
from keyfold.plans.catalog import (
    CHANGE_FEED,
    CUSTOMER_MAPPING,
    CUSTOMERS,
    DOCUMENT_FILES,
    MESSAGES,
)
from keyfold.plans.tables import Table, required
from keyfold.session import run_concurrently, limit_arrow_batch_size
from keyfold.sources.scratch import materialize, scratch_scope
from keyfold.sources.sizing import repartition_for_parsing
from keyfold.sources.store import Snapshot, Store

ERASED_CUSTOMERS = Table(
    "erased_customers",
    required(
        customer_id="string",
        deleted_at="timestamp",
        messages_removed="bigint",
        elements_removed="bigint",
    )
    + required(files_affected="bigint", changes_removed="bigint"),
    key=("customer_id",),
)


def find_deleted_customers(records: DataFrame) -> DataFrame:
    """Return each customer deleted in the feed, with the earliest delete timestamp as ``deleted_at``."""
    deletes = parse_table_changes(records.filter("mod_type = 'DELETE'"), CUSTOMERS)
    return deletes.groupBy("customer_id").agg(
        F.min("commit_timestamp").alias("deleted_at")
    )


def purge_customers(
    customers: DataFrame,
    messages: DataFrame,
    files: DataFrame,
    records: DataFrame,
    store: Store,
) -> Snapshot:
    """Write copies of the messages, files and change records with ``customers`` purged, plus an audit table.

    Removes documents (messages or file elements) whose entity is one of the customers, and changes
    whose data has a matching customer id. Everything else, including unparseable data, is preserved
    verbatim and in order. The originals are not modified. If the store already holds purged copies,
    this is a no-op.
    """
    commit = store.begin()
    if ERASED_CUSTOMERS.name in commit.base.tables:
        return commit.base
    with scratch_scope():
        customers = materialize(customers)
        files = limit_arrow_batch_size(repartition_for_parsing(files, "file_id"))
        split_df = materialize(
            files.withColumn("elements", split_array("body")["elements"])
        )

        def find_rows_to_purge(df: DataFrame) -> DataFrame:
            return materialize(lookup_join(df, customers, ["customer_id"], "left_semi"))

        elements = split_df.selectExpr(
            "file_id AS seq", "posexplode(elements) AS (position, payload)"
        )
        customer_refs = [
            _map_messages_to_customers(messages),
            _map_messages_to_customers(elements, "position"),
            _map_changes_to_customers(records),
        ]
        topic_matches, file_matches, feed_matches = run_concurrently(
            store.spark, find_rows_to_purge, customer_refs
        )
        file_matches = file_matches.withColumnRenamed("seq", "file_id")
        body_expr = f"IF(_gone IS NULL, body, '[' || array_join({_drop_purged_items('elements')}, ', ') || ']')"
        purged_dfs = {
            MESSAGES: messages.join(topic_matches, "seq", "left_anti"),
            DOCUMENT_FILES: _with_purge_positions(
                split_df, file_matches, "file_id"
            ).withColumn("body", F.expr(body_expr)),
            CHANGE_FEED: _with_purge_positions(
                records, feed_matches, "record_id"
            ).withColumn("mods", F.expr(_drop_purged_items("mods"))),
        }
        for table, df in purged_dfs.items():
            commit.create(table).append(table.name, df)
        audit_df = _with_purge_counts(
            customers, topic_matches, file_matches, feed_matches
        )
        return (
            commit.create(ERASED_CUSTOMERS)
            .put(ERASED_CUSTOMERS.name, audit_df)
            .publish()
        )


def _map_messages_to_customers(messages: DataFrame, *kept: str) -> DataFrame:
    return documents(messages, CUSTOMER_MAPPING).selectExpr(
        "seq", *kept, "entity_id AS customer_id"
    )


def _map_changes_to_customers(records: DataFrame) -> DataFrame:
    customer_id_expr = let(
        "_owner", f"{CHANGE_DATA}['customer_id']", as_column_text("_owner")
    )
    changes = flatten_mods(deduplicate_records(records)).filter("defect IS NULL")
    return changes.selectExpr(
        "record_id", "mod_position AS position", f"{customer_id_expr} AS customer_id"
    )


def _with_purge_positions(rows: DataFrame, matches: DataFrame, key: str) -> DataFrame:
    """Add the array positions to purge from each row. The collected list is bounded by that row's array size."""
    return rows.join(
        matches.groupBy(key).agg(F.collect_list("position").alias("_gone")), key, "left"
    )


def _drop_purged_items(array_column: str) -> str:
    retained_positions = f"array_except(sequence(0, size({array_column}) - 1), _gone)"
    return f"IF(_gone IS NULL, {array_column}, transform({retained_positions}, _position -> {array_column}[_position]))"


def _with_purge_counts(
    customers: DataFrame,
    topic_matches: DataFrame,
    file_matches: DataFrame,
    feed_matches: DataFrame,
) -> DataFrame:
    counts_per_file = file_matches.groupBy("customer_id", "file_id").count()
    partial_counts = [
        customers,
        topic_matches.selectExpr("customer_id", "1L AS messages_removed"),
        counts_per_file.selectExpr(
            "customer_id", "count AS elements_removed", "1L AS files_affected"
        ),
        feed_matches.selectExpr("customer_id", "1L AS changes_removed"),
    ]
    totals = (
        F.expr(f"coalesce(sum({name}), 0) AS {name}")
        for name in ERASED_CUSTOMERS.value_names[1:]
    )
    return (
        union_all(partial_counts)
        .groupBy("customer_id")
        .agg(F.min("deleted_at").alias("deleted_at"), *totals)
    )
