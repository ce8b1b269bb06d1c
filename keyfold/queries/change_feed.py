"""Entry points for replicating, applying and analyzing the change data capture (CDC) feed."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.analytics import accounts, feed_quality, history
from keyfold.functions.times import to_utc_date
from keyfold.jobs import feed
from keyfold.operators.changes import audit_mods, parse_table_changes
from keyfold.operators.replay import build_row_images
from keyfold.operators.tagged import union_tables, with_row_key
from keyfold.plans.catalog import (
    ACCOUNTS,
    ADDRESS,
    BILLING,
    CUSTOMER_TABLES,
    CUSTOMERS,
    PRODUCT_TABLES,
    STAGING,
)
from keyfold.queries._run import feed_source, open_run
from keyfold.sources.exports import Exports
from keyfold.streaming.replicate import Replication, read_history, start_replication

REPLICATION_START = datetime(2025, 2, 1, tzinfo=timezone.utc)
RESTORE_POINT = datetime(2025, 2, 15, tzinfo=timezone.utc)
QUARTER = (date(2025, 1, 1), date(2025, 3, 31))


def _account_states(exports: Exports) -> DataFrame:
    return build_row_images(
        exports.table(ACCOUNTS),
        parse_table_changes(exports.change_records(), ACCOUNTS),
        ACCOUNTS,
    )


def replicate_change_feed(
    spark: SparkSession, data_dir: str, out: str | None = None, batches: int = 1
) -> DataFrame:
    """Stream the change feed into the eight history tables and return their final rows."""
    exports, store = open_run(spark, data_dir, out)
    store.create(Replication().destinations)
    source, schedule = feed_source(exports, batches)
    start_replication(source, store, schedule=schedule).awaitTermination()
    return read_history(store.snapshot(), CUSTOMER_TABLES).drop(
        "record_id", "mod_position"
    )


def replicate_from_start_time(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    batches: int = 2,
    start_at: datetime = REPLICATION_START,
) -> DataFrame:
    """Replicate from ``start_at``, restarting after the first micro-batch, and return daily row counts."""
    exports, store = open_run(spark, data_dir, out)
    store.create(Replication().destinations)
    source, catch_up_schedule = feed_source(exports, batches)
    for schedule in (
        replace(catch_up_schedule, stop_when=lambda snapshot: True),
        catch_up_schedule,
    ):
        start_replication(source, store, start_at, schedule=schedule).awaitTermination()
    agg_exprs = (
        "count(*) AS row_count",
        "min(record_timestamp) AS first_commit",
        "max(record_timestamp) AS last_commit",
    )
    return (
        read_history(store.snapshot(), CUSTOMER_TABLES)
        .groupBy(
            "destination",
            "mod_type",
            F.expr(f"{to_utc_date('record_timestamp')} AS commit_day"),
        )
        .agg(*map(F.expr, agg_exprs))
    )


def staging_change_log(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write the changes for all tables to the staging log and return the staged rows."""
    exports, store = open_run(spark, data_dir, out)
    staged_df = feed.stage_changes(exports.change_records(), store).read(
        STAGING.name, hidden=True
    )
    return staged_df.selectExpr(
        *(
            "record_id",
            "mod_position",
            "table_name",
            "mod_type",
            "record_timestamp",
            "record_date",
            "data_json",
        ),
        "cardinality(json_object_keys(data_json)) AS field_count",
    )


def audit_change_mods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each mod's replication destination, or the reason it is skipped."""
    return audit_mods(Exports(spark, data_dir).change_records(), CUSTOMER_TABLES)


def change_feed_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize duplicate records, late-arriving records and their delay per table."""
    return feed_quality.summarize_lateness(Exports(spark, data_dir).change_records())


def replication_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find replica rows that drift from the source because the replication cutoff excluded changes."""
    exports = Exports(spark, data_dir)
    return feed_quality.detect_replica_drift(exports.tables(), exports.change_records())


def backfill_product_history(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Create and backfill the product history tables and return their rows."""
    exports, store = open_run(spark, data_dir, out)
    return read_history(
        feed.backfill_history(exports.change_records(), PRODUCT_TABLES, store),
        PRODUCT_TABLES,
    )


def apply_changes_to_store(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Merge the change feed into a copy of the eight stored tables and return their rows."""
    exports, store = open_run(spark, data_dir, out)
    snapshot = feed.merge_feed(exports.change_records(), exports.tables(), store)
    return union_tables(
        {
            table: with_row_key(snapshot.read(table.name), table)
            for table in CUSTOMER_TABLES
        },
        "row_key",
    )


def compact_change_history(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Compact the change feed to one net change per row."""
    exports, store = open_run(spark, data_dir, out)
    return feed.compact_feed(exports.change_records(), CUSTOMER_TABLES, store)


def account_version_history(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write the account history as an SCD Type 2 table and return its rows."""
    exports, store = open_run(spark, data_dir, out)
    table = history.define_scd2_table(ACCOUNTS)
    return store.load(
        {table: history.build_scd2_history(_account_states(exports), ACCOUNTS)}
    ).read(table.name)


def accounts_as_of(
    spark: SparkSession, data_dir: str, as_of: datetime = RESTORE_POINT
) -> DataFrame:
    """Return the point-in-time state of the accounts table at ``as_of``."""
    exports = Exports(spark, data_dir)
    return history.get_table_as_of(
        exports.table(ACCOUNTS), exports.change_records(), ACCOUNTS, as_of
    )


def change_sequence_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find inserts of existing rows, and updates or deletes of missing rows."""
    exports = Exports(spark, data_dir)
    return history.run_multi_table_report(
        history.sequence_problems, exports.tables(), exports.change_records()
    )


def column_change_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each column is written, changed in value and set to null."""
    exports = Exports(spark, data_dir)
    return history.run_multi_table_report(
        history.column_activity, exports.tables(), exports.change_records()
    )


def customer_audit_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the old and new value for every change to personal details and addresses."""
    exports = Exports(spark, data_dir)
    pii_tables = exports.tables([CUSTOMERS, ADDRESS])
    audit_df = history.run_multi_table_report(
        history.audit_trail, pii_tables, exports.change_records()
    )
    return audit_df.selectExpr(
        *("record_id", "mod_position", "column_name", "table_name", *ADDRESS.key),
        *("mod_type", "commit_timestamp", "old_value", "new_value"),
    )


def daily_balance_totals(
    spark: SparkSession, data_dir: str, days: tuple[date, date] = QUARTER
) -> DataFrame:
    """Compute end-of-day account counts and balances per status over the inclusive date range ``days``."""
    return accounts.compute_daily_totals(
        _account_states(Exports(spark, data_dir)), *days
    )


def account_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize account status transitions per month."""
    return accounts.summarize_status_transitions(
        _account_states(Exports(spark, data_dir))
    )


def bills_with_account_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each new bill to its account's state as of the time the bill was issued."""
    exports = Exports(spark, data_dir)
    return accounts.join_bills_to_account_state(
        parse_table_changes(exports.change_records(), BILLING), _account_states(exports)
    )


def bill_payment_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize time to payment and late payment counts for new bills."""
    return accounts.summarize_payment_delays(
        parse_table_changes(Exports(spark, data_dir).change_records(), BILLING)
    )
