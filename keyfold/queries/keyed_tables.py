"""Entry points for validating, loading and updating the keyed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keyfold.functions.sql import switch
from keyfold.jobs import feed, retention, upkeep
from keyfold.jobs.archive import ingest_archive
from keyfold.jobs.extend import evolve_store_schema
from keyfold.jobs.purge import ERASED_CUSTOMERS, find_deleted_customers, purge_customers
from keyfold.operators.capture import named_columns
from keyfold.operators.changes import get_row_changes
from keyfold.operators.gate import get_fresh_rows
from keyfold.operators.integrity import find_foreign_key_violations, find_duplicate_keys
from keyfold.operators.joins import union_all
from keyfold.operators.tagged import union_tables, select_table_rows
from keyfold.operators.upsert import upsert
from keyfold.plans.catalog import (
    ACCOUNT_KEY,
    ACCOUNTS,
    ADDRESS,
    BILLING,
    CHANGE_FEED,
    CUSTOMER_MAPPING,
    CUSTOMER_TABLES,
    CUSTOMERS,
    MARKS,
    PREFERENCES_MAPPING_FILE,
)
from keyfold.plans.tables import Table
from keyfold.queries._run import open_run
from keyfold.session import run_concurrently
from keyfold.sources.exports import Exports
from keyfold.sources.scratch import materialize
from keyfold.sources.sieve import prefilter_by_keys
from keyfold.sources.sizing import fits_broadcast
from keyfold.sources.store import Store
from keyfold.streaming.ingest import Ingestion, hide_made_ids


def upsert_billing(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Upsert bills from fresh documents into the billing table and return the outcome for each key."""
    exports, store = open_run(spark, data_dir, out)
    store.seed(exports.tables([BILLING]))
    bills_df = get_fresh_rows(
        exports.messages(), exports.marks(), CUSTOMER_MAPPING, BILLING
    )
    return upkeep.upsert_rows(bills_df, BILLING, store)


def capture_account_changes(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Upsert accounts from fresh documents, drop closed accounts and publish the diff as change records."""
    exports, store = open_run(spark, data_dir, out)
    before_df = exports.table(ACCOUNTS)
    updates_df = get_fresh_rows(
        exports.messages(), exports.marks(), CUSTOMER_MAPPING, ACCOUNTS
    )
    after_df = upsert(before_df, updates_df, ACCOUNTS).filter(
        "status IS DISTINCT FROM 'Closed'"
    )
    return upkeep.publish_table_diff(before_df, after_df, ACCOUNTS, store).selectExpr(
        *ACCOUNT_KEY,
        "mod_type",
        f"{named_columns(ACCOUNTS)} AS written_columns",
        *ACCOUNTS.value_names,
    )


def foreign_key_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored rows that violate a declared foreign key."""
    return find_foreign_key_violations(
        Exports(spark, data_dir).tables(keep_copies=True)
    )


def duplicate_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys in the stored tables, distinguishing exact duplicates from conflicting rows."""
    return find_duplicate_keys(Exports(spark, data_dir).tables(keep_copies=True))


def load_store_by_hierarchy(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Load the exported tables in parent-first order and return the rows rejected for a missing ancestor."""
    exports, store = open_run(spark, data_dir, out)
    return upkeep.bulk_load_tables(exports.tables(), store).drop("row_json")


def _delete_churned_entities(exports: Exports, store: Store) -> DataFrame:
    closed_accounts_df = store.read(ACCOUNTS.name).filter("status = 'Closed'")
    deletes_by_table = {
        CUSTOMERS: find_deleted_customers(exports.change_records()),
        ACCOUNTS: closed_accounts_df,
    }
    return upkeep.delete_with_descendants(deletes_by_table, store)


def cascade_delete(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Remove customers deleted in the change feed and all closed accounts, cascading to their descendant rows."""
    exports, store = open_run(spark, data_dir, out)
    store.seed(exports.tables())
    cause_expr = switch(
        "deleted_with", {CUSTOMERS.name: "'customer'", ACCOUNTS.name: "'account'"}
    )
    return _delete_churned_entities(exports, store).selectExpr(
        "table_name", "row_key", f"{cause_expr} AS cause"
    )


def mirror_store_with_deletes(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Ingest documents, apply cascading deletes and sync a replica using only the store's own change feed.

    Returns the replica's rows and the keys deleted by the feed. Surrogate IDs are masked as null.
    """
    exports, root_store = open_run(spark, data_dir, out)
    store, replica = (
        Store(spark, root_store.path(name)) for name in ("store", "replica")
    )
    store.seed({**exports.tables(), MARKS: exports.marks()})
    ingest_archive(
        exports.messages(), Ingestion(CUSTOMER_MAPPING, capture_changes=True), store
    )
    _delete_churned_entities(exports, store)
    source_snapshot = store.snapshot()
    replica_snapshot = feed.merge_feed(
        source_snapshot.read(CHANGE_FEED.name), exports.tables(), replica
    )
    deletes_df = get_row_changes(
        source_snapshot.read(CHANGE_FEED.name).filter("mod_type = 'DELETE'"),
        CUSTOMER_TABLES,
    )
    deletes_df = materialize(deletes_df, read_by="table_name")

    def build_table_output(table: Table) -> DataFrame:
        live_df = replica_snapshot.read(table.name)
        tombstones_df = select_table_rows(deletes_df, table, "true AS is_deleted")
        # Skip the first commit: it holds the seed rows, which have no surrogate IDs.
        written_df = source_snapshot.newest(
            table.name, [part for part in source_snapshot.parts[table.name] if part > 1]
        )
        surrogate_keys_df = materialize(
            written_df.filter("size(made_ids) > 0").select(*table.key, "made_ids")
        )
        df = live_df.selectExpr("false AS is_deleted", "*").union(tombstones_df)
        # Prefiltering scans the rows twice to reduce the shuffle, so skip it for a broadcast join, which has none.
        candidate_df, unmatched_df = (
            (df, df.limit(0))
            if fits_broadcast(surrogate_keys_df)
            else prefilter_by_keys(df, surrogate_keys_df.select(*table.key))
        )
        return union_all(
            [
                hide_made_ids(
                    candidate_df.join(surrogate_keys_df, list(table.key), "left"), table
                ),
                unmatched_df,
            ]
        )

    return union_tables(
        dict(
            zip(
                CUSTOMER_TABLES,
                run_concurrently(spark, build_table_output, CUSTOMER_TABLES),
            )
        ),
        "is_deleted",
    )


def enforce_constraints_on_write(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Apply the change feed, enforcing table constraints on every write, and return the rejected writes."""
    exports, store = open_run(spark, data_dir, out)
    snapshot = feed.merge_enforcing_constraints(
        exports.change_records(), exports.tables(), store
    )
    return snapshot.read(feed.REJECTED_WRITES.name).drop(
        "mod_type", "commit_timestamp", "raw_values"
    )


def expire_store_history(
    spark: SparkSession, data_dir: str, out: str | None = None, keep: int = 2
) -> DataFrame:
    """Apply the feed by month, retain the latest ``keep`` snapshots and report every snapshot's retention status."""
    exports, store = open_run(spark, data_dir, out)
    store.seed(
        exports.tables(), also=[retention.APPLIED_CHANGES, retention.APPLIED_COUNTS]
    )
    retention.apply_changes_by_month(exports.change_records(), CUSTOMER_TABLES, store)
    retention.expire_history(store, keep)
    return retention.build_retention_report(store, CUSTOMER_TABLES)


def extend_mapping_and_backfill(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    mapping_file: str = str(PREFERENCES_MAPPING_FILE),
) -> DataFrame:
    """Add a column and a child table to the customers table, backfill them from the archive and return both tables."""
    exports, store = open_run(spark, data_dir, out)
    store.seed(exports.tables([CUSTOMERS]))
    snapshot = evolve_store_schema(store, mapping_file, exports.messages())
    table_dfs = {table: snapshot.read(name) for name, table in snapshot.tables.items()}
    columns = dict.fromkeys(name for table in table_dfs for name in table.column_names)
    return union_tables(table_dfs).select("table_name", *columns)


def purge_deleted_customers(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Copy the topic, files and change feed, excluding customers deleted in the feed, and return the purge counts."""
    exports, store = open_run(spark, data_dir, out)
    records_df = exports.change_records()
    snapshot = purge_customers(
        find_deleted_customers(records_df),
        exports.messages(),
        exports.document_files(),
        records_df,
        store,
    )
    return snapshot.read(ERASED_CUSTOMERS.name)


def deduplicate_addresses(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Deduplicate each customer's addresses and map each duplicate's ID to the surviving ID."""
    exports, store = open_run(spark, data_dir, out)
    return upkeep.deduplicate_rows(exports.table(ADDRESS), ADDRESS, store)
