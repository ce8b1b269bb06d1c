"""Entry points for table setup, document publishing and ingestion."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.functions.json_values import OBJECT_TYPE, as_text, is_string, parse_json
from keyfold.functions.sql import let, literal
from keyfold.functions.times import SECONDS_PER_DAY, to_utc_date
from keyfold.jobs import archive
from keyfold.jobs.end_to_end import run_pipeline
from keyfold.jobs.publish import publish_documents, publish_files, read_published
from keyfold.jobs.republish import build_account_documents
from keyfold.jobs.retry import build_recovery_report, retry_orphans
from keyfold.jobs.setup import create_tables, describe_tables
from keyfold.operators.joins import union_all
from keyfold.operators.messages import SENTINEL
from keyfold.operators.ordered import number_rows
from keyfold.operators.tagged import union_tables
from keyfold.operators.upsert import merge_latest_non_null
from keyfold.plans.catalog import (
    ACCOUNT_KEY,
    ACCOUNTS,
    CUSTOMER_MAPPING,
    CUSTOMER_MAPPING_FILE,
    CUSTOMER_TABLES,
    FULL_MAPPING,
    MARKS,
    PRODUCT_MAPPING_FILE,
    PRODUCT_TABLES,
    history_table,
)
from keyfold.queries._run import open_run, topic_source
from keyfold.sources.streams import read_message_stream
from keyfold.streaming.forward import ADMITTED_MESSAGES, start_forwarding
from keyfold.streaming.ingest import (
    WRITES,
    Ingestion,
    finish_ingestion,
    read_as_sent,
    read_ledger,
    start_ingestion,
)
from keyfold.streaming.intake import (
    DRAIN_SIGNALS,
    after_drain,
    at_mark_count,
    count_marks,
)

RESTART_AT = datetime(2025, 2, 15, tzinfo=timezone.utc)
REPUBLISHED_AT = datetime(2025, 1, 1, tzinfo=timezone.utc)


def create_declared_tables(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Create any missing tables in a store seeded with watermarks and describe every column in the store."""
    exports, store = open_run(spark, data_dir, out)
    store.seed({MARKS: exports.marks()})
    return describe_tables(
        create_tables(store, FULL_MAPPING.tables, with_history=CUSTOMER_TABLES)
    )


def publish_document_files(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Publish the elements of JSON array files in order and return the published messages."""
    exports, topic = open_run(spark, data_dir, out)
    publish_files(exports.document_files(), topic)
    raw_type_expr = f"{parse_json('payload', OBJECT_TYPE)}['document_type']"
    document_type = let(
        "_type", raw_type_expr, f"IF({is_string('_type')}, {as_text('_type')}, NULL)"
    )
    return read_published(topic, "file_id bigint, element_position int").selectExpr(
        "*",
        f"{document_type} AS document_type",
        f"payload = {literal(SENTINEL)} AS is_sentinel",
    )


def republish_stored_accounts(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Denormalize the stored tables into one document per account, publish the documents and read them back."""
    exports, topic = open_run(spark, data_dir, out)
    documents_df = build_account_documents(exports.tables(), REPUBLISHED_AT)
    publish_documents(documents_df, topic, ACCOUNT_KEY)
    return read_published(
        topic, documents_df.drop("payload").schema.simpleString()
    ).select(*documents_df.columns, "seq")


def ingest_product_stream(
    spark: SparkSession, data_dir: str, out: str | None = None, batches: int = 1
) -> DataFrame:
    """Stream product documents into three empty tables and return their final rows."""
    exports, store = open_run(spark, data_dir, out)
    store.seed({MARKS: exports.marks()})
    source, schedule = topic_source(exports, batches)
    start_ingestion(source, PRODUCT_MAPPING_FILE, store, schedule).awaitTermination()
    return union_tables(read_as_sent(store.snapshot(), PRODUCT_TABLES))


def ingest_with_message_ledger(
    spark: SparkSession, data_dir: str, out: str | None = None, batches: int = 1
) -> DataFrame:
    """Stream product documents into three empty tables and return each message's processing outcome."""
    exports, store = open_run(spark, data_dir, out)
    store.seed({MARKS: exports.marks()})
    source, schedule = topic_source(exports, batches)
    start_ingestion(source, PRODUCT_MAPPING_FILE, store, schedule).awaitTermination()
    return read_ledger(store.snapshot()).drop("document_type")


def ingest_customer_stream(
    spark: SparkSession, data_dir: str, out: str | None = None, batches: int = 1
) -> DataFrame:
    """Stream customer documents into the eight stored tables and return their final rows."""
    exports, store = open_run(spark, data_dir, out)
    store.seed({**exports.tables(), MARKS: exports.marks()})
    source, schedule = topic_source(exports, batches)
    start_ingestion(source, CUSTOMER_MAPPING_FILE, store, schedule).awaitTermination()
    return union_tables(read_as_sent(store.snapshot(), CUSTOMER_TABLES))


def ingest_by_timed_panes(
    spark: SparkSession, data_dir: str, out: str | None = None, batches: int = 1
) -> DataFrame:
    """Stream all documents in ten-second panes, writing rows atomically per entity and table.

    Panes are based on publish time, so a backlog is split at the same granularity as live traffic.
    A sentinel also closes its pane. Returns one row per write with its outcome.
    """
    exports, store = open_run(spark, data_dir, out)
    store.seed({MARKS: exports.marks()})
    source, schedule = topic_source(exports, batches)
    ingestion = Ingestion(FULL_MAPPING, pane_seconds=10)
    start_ingestion(source, ingestion, store, schedule).awaitTermination()
    return finish_ingestion(ingestion, store).read(WRITES.name)


def isolate_failed_writes(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write each day's rows atomically per customer and table and return each write's outcome."""
    exports, store = open_run(spark, data_dir, out)
    store.seed({**exports.tables(), MARKS: exports.marks()})
    ingestion = Ingestion(CUSTOMER_MAPPING, pane_seconds=SECONDS_PER_DAY)
    writes_df = archive.ingest_archive(exports.messages(), ingestion, store).read(
        WRITES.name
    )
    return writes_df.selectExpr(
        f"{to_utc_date('pane_start')} AS publish_day", *WRITES.column_names[1:]
    )


def backfill_mixed_documents(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Backfill eleven tables from the whole topic in one batch and return a row reconciliation report."""
    exports, store = open_run(spark, data_dir, out)
    return archive.backfill(exports.messages(), FULL_MAPPING, store)


def retry_orphaned_rows(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Load the whole topic, retry orphaned rows with late-arriving parents and return counts per table."""
    exports, store = open_run(spark, data_dir, out)
    ingestion = Ingestion(FULL_MAPPING)
    archive.ingest_archive(exports.messages(), ingestion, store)
    return build_recovery_report(retry_orphans(ingestion, store))


def files_to_history_run(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Run the end-to-end pipeline from files to history tables, then rebuild each account from its history alone."""
    exports, root_store = open_run(spark, data_dir, out)
    run = run_pipeline(
        exports.document_files(), CUSTOMER_MAPPING, root_store.folder.root
    )
    history_df = run.history.read(history_table(ACCOUNTS).name)
    rebuilt_df = merge_latest_non_null(
        history_df,
        ACCOUNTS,
        ["record_timestamp"],
        "count_if(mod_type = 'INSERT') AS inserts",
    )
    surrogate_accounts_df = run.store.read(ACCOUNTS.name, hidden=True).filter(
        "array_contains(made_ids, 'account_id')"
    )
    return rebuilt_df.join(surrogate_accounts_df, ACCOUNT_KEY, "left_anti").selectExpr(
        *ACCOUNT_KEY, "inserts", *ACCOUNTS.value_names
    )


def stream_freshness_gate(
    spark: SparkSession, data_dir: str, out: str | None = None, batches: int = 1
) -> DataFrame:
    """Forward and return only documents newer than their entity's watermark, starting with no watermarks."""
    exports, store = open_run(spark, data_dir, out)
    source, schedule = topic_source(exports, batches)
    messages_df = read_message_stream(spark, source, *schedule.limits)
    start_forwarding(messages_df, FULL_MAPPING, store, schedule).awaitTermination()
    return store.read(ADMITTED_MESSAGES.name).selectExpr(
        "seq", "entity_name", "document_time", "previous_time"
    )


def ingest_restart_from_marks(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    batches: int = 1,
    restart_at: datetime = RESTART_AT,
) -> DataFrame:
    """Run the freshness filter up to ``restart_at``, then replay the whole topic using only the saved watermarks.

    Returns every watermark with the number of documents each run admitted for its entity.
    """
    exports, store = open_run(spark, data_dir, out)
    store.seed({MARKS: exports.marks()})
    source, schedule = topic_source(exports, batches)
    messages_df = read_message_stream(spark, source, *schedule.limits)
    streams_by_run = {
        "first": messages_df.filter(f"publish_time < {literal(restart_at)}"),
        "second": messages_df,
    }
    for run_name, stream_df in streams_by_run.items():
        start_forwarding(
            stream_df, FULL_MAPPING, store, schedule, run_name
        ).awaitTermination()
    count_exprs = (
        F.expr(f"count_if(run = {literal(run_name)}) AS admitted_{run_name}")
        for run_name in streams_by_run
    )
    admitted_counts_df = (
        store.read(ADMITTED_MESSAGES.name).groupBy("entity_name").agg(*count_exprs)
    )
    return (
        store.read(MARKS.name).join(admitted_counts_df, "entity_name", "left").fillna(0)
    )


def drain_on_sentinel(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    batches: int = 1,
    stop_after_drain: bool = False,
) -> DataFrame:
    """Run the freshness filter over the topic and return the drain signal written for each sentinel."""
    exports, store = open_run(spark, data_dir, out)
    store.seed({MARKS: exports.marks()})
    source, schedule = topic_source(exports, batches)
    schedule = replace(schedule, stop_when=after_drain if stop_after_drain else None)
    messages_df = read_message_stream(spark, source, *schedule.limits)
    start_forwarding(
        messages_df, FULL_MAPPING, store, schedule, drain_signals=True
    ).awaitTermination()
    return store.read(DRAIN_SIGNALS.name)


def ingest_stop_at_mark_count(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    batches: int = 1,
    threshold: int = 20,
) -> DataFrame:
    """Filter the topic until ``threshold`` watermarks are saved and return the first ``threshold`` by creation order."""
    exports, store = open_run(spark, data_dir, out)
    source, schedule = topic_source(exports, batches)
    schedule = replace(schedule, stop_when=at_mark_count(threshold))
    messages_df = read_message_stream(spark, source, *schedule.limits)
    start_forwarding(messages_df, FULL_MAPPING, store, schedule).awaitTermination()
    final_snapshot = store.snapshot()
    first_seen_df = (
        final_snapshot.read(ADMITTED_MESSAGES.name)
        .groupBy("entity_name")
        .agg(F.expr("min(seq) AS first_seq"))
    )
    ranked_df = number_rows(
        first_seen_df.orderBy("first_seq").limit(threshold),
        ["first_seq"],
        "number",
        start=1,
    )
    watermark_count = count_marks(final_snapshot)
    return ranked_df.selectExpr(
        "entity_name",
        "first_seq",
        "int(number) AS mark_number",
        f"{watermark_count}L AS marks_at_stop",
    )


def mark_table_snapshots(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Advance the watermarks month by month and return the watermark table's snapshot at each commit."""
    exports, store = open_run(spark, data_dir, out)
    initial_snapshot = store.seed({MARKS: exports.marks()})
    snapshots = [
        initial_snapshot,
        *archive.advance_watermarks_by_month(exports.messages(), FULL_MAPPING, store),
    ]
    return union_all(
        snapshot.read(MARKS.name).selectExpr(
            f"{snapshot_number} AS snapshot_number", "entity_name", "last_timestamp"
        )
        for snapshot_number, snapshot in enumerate(snapshots)
    )
