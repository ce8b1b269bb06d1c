"""Entry points for routing, filtering, shredding and profiling the documents in a topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keyfold.analytics import document_quality, from_documents
from keyfold.analytics.gate_rules import measure_first_match_regressions
from keyfold.jobs import archive
from keyfold.operators.extract import extract_rows
from keyfold.operators.gate import check_freshness
from keyfold.operators.messages import documents, get_usable_documents
from keyfold.operators.shred import (
    IS_VALID,
    get_surrogate_ids,
    preview_mapping,
    rank_writes,
    shred,
)
from keyfold.operators.tagged import select_table_rows
from keyfold.operators.upsert import merge_latest_non_null
from keyfold.operators.validation import REJECTED_ROWS, violations
from keyfold.plans.catalog import (
    ACCOUNTS,
    CUSTOMER_MAPPING,
    CUSTOMER_MAPPING_FILE,
    CUSTOMERS,
    DEVICES,
    FULL_MAPPING,
    LAUNCHES_MAPPING_FILE,
    MARKS,
    PRODUCT_MAPPING_FILE,
    SUPPORT_DESK_MAPPING_FILE,
)
from keyfold.plans.mapping import load_mapping
from keyfold.queries._run import open_run
from keyfold.sources.exports import Exports


def triage_messages(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Route raw messages to documents, sentinels or quarantine and return each message's classification."""
    exports, store = open_run(spark, data_dir, out)
    return archive.route_messages(exports.messages(), FULL_MAPPING, store)


def freshness_gate_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each usable document as fresh, duplicate or stale against its entity's watermark."""
    exports = Exports(spark, data_dir)
    usable_df = get_usable_documents(exports.messages(), FULL_MAPPING).selectExpr(
        "seq", "entity_name", "document_time"
    )
    return check_freshness(usable_df, exports.marks())


def first_match_gate(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Check customer documents against the watermarks of all their tables and report which one admitted each."""
    exports, store = open_run(spark, data_dir, out)
    store.seed({MARKS: exports.marks()})
    evaluated_df = archive.apply_first_match_filter(
        exports.messages(), CUSTOMER_MAPPING, store
    )
    return evaluated_df.filter("document_time IS NOT NULL").select(
        "seq", "admitted", "gate_table", "entity_name"
    )


def gate_by_table_times(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    mapping_file: str = str(LAUNCHES_MAPPING_FILE),
) -> DataFrame:
    """Check freshness using a mapping with per-table timestamps and report which watermark admitted each document."""
    exports, store = open_run(spark, data_dir, out)
    store.seed({MARKS: exports.marks()})
    evaluated_df = archive.apply_first_match_filter(
        exports.messages(), load_mapping(mapping_file), store
    )
    return evaluated_df.selectExpr(
        "seq",
        "admitted",
        "gate_table",
        "entity_name",
        "gate_time",
        "entity_id AS primary_id",
    )


def compare_gate_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per table, documents its watermarks admit but the entity-level filter rejects, and their regressions."""
    exports = Exports(spark, data_dir)
    evaluated_df = archive.evaluate_first_match(
        exports.messages(), CUSTOMER_MAPPING, exports.marks()
    )
    return measure_first_match_regressions(
        evaluated_df.join(exports.messages(), "seq"), exports.tables(), exports.marks()
    )


def shred_customer_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shred customer documents into typed rows for their eight tables, with a count of invalid values."""
    return preview_mapping(
        Exports(spark, data_dir).messages(), load_mapping(CUSTOMER_MAPPING_FILE)
    )


def shred_product_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shred product documents into typed product, feature and manufacturer rows."""
    return preview_mapping(
        Exports(spark, data_dir).messages(), load_mapping(PRODUCT_MAPPING_FILE)
    ).drop("misfits")


def shred_with_custom_mapping(
    spark: SparkSession,
    data_dir: str,
    mapping_file: str = str(SUPPORT_DESK_MAPPING_FILE),
) -> DataFrame:
    """Shred documents into typed rows using ``mapping_file``, which defaults to the support desk mapping."""
    return preview_mapping(
        Exports(spark, data_dir).messages(), load_mapping(mapping_file)
    ).drop("misfits")


def assign_surrogate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deterministic surrogate ID generated for each ID missing from the documents."""
    parsed_df = documents(Exports(spark, data_dir).messages(), FULL_MAPPING)
    id_mapping = FULL_MAPPING.ids_only()
    return get_surrogate_ids(
        shred(parsed_df, id_mapping, "seq", "entity_id"), id_mapping
    )


def order_entity_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each entity's rows in write order: parents first, then oldest first."""
    usable_df = get_usable_documents(Exports(spark, data_dir).messages(), FULL_MAPPING)
    extracted_df = extract_rows(
        usable_df, FULL_MAPPING.ids_only(), "seq", "entity_name", "document_time"
    )
    positions_df = extracted_df.selectExpr(
        "seq", "table_name", "item_position", "entity_name", "document_time"
    )
    return rank_writes(positions_df, FULL_MAPPING)


def latest_non_null_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per customer with each column's latest non-null value, including late-arriving documents."""
    mapping = CUSTOMER_MAPPING.only(CUSTOMERS.name)
    order_cols = ("document_time", "seq")
    shredded_df = shred(
        get_usable_documents(Exports(spark, data_dir).messages(), mapping),
        mapping,
        *order_cols,
    )
    versions_df = select_table_rows(
        shredded_df.filter(IS_VALID), CUSTOMERS, *order_cols
    )
    return merge_latest_non_null(
        versions_df,
        CUSTOMERS,
        order_cols,
        "count(*) AS versions",
        "max(document_time) AS last_time",
    )


def validate_mapped_rows(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Validate shredded rows, quarantine the invalid ones and return every violation."""
    exports, store = open_run(spark, data_dir, out)
    return violations(
        archive.validate_documents(exports.messages(), FULL_MAPPING, store).read(
            REJECTED_ROWS.name
        )
    )


def mapping_fill_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each mapped column's fill rate, counting only usable values."""
    return document_quality.compute_fill_rates(
        Exports(spark, data_dir).messages(), FULL_MAPPING
    )


def discover_document_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every JSON path and type in the documents to detect schema drift."""
    return document_quality.profile_document_paths(
        Exports(spark, data_dir).messages(), FULL_MAPPING
    )


def replays_and_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents with the same entity and timestamp: harmless replays, or conflicts the freshness filter drops."""
    return document_quality.find_replays_and_conflicts(
        Exports(spark, data_dir).messages(), FULL_MAPPING
    )


def ingest_progress_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize messages received, documents admitted and the cumulative watermark count per day."""
    exports = Exports(spark, data_dir)
    return document_quality.summarize_daily_progress(
        exports.messages(), exports.marks(), FULL_MAPPING
    )


def repair_rejected_usage(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Repair usage rows rejected for a missing time zone or a year-month period and stage them for a later upsert."""
    exports, store = open_run(spark, data_dir, out)
    table = document_quality.REPAIRED_USAGE
    return store.load(
        {table: document_quality.repair_usage_rows(exports.messages())}
    ).read(table.name)


def reconcile_marks_with_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers that have a watermark or a stored row, but not both."""
    exports = Exports(spark, data_dir)
    return document_quality.find_unreconciled_customers(
        exports.marks(), exports.table(CUSTOMERS), exports.table(ACCOUNTS)
    )


def unlisted_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored devices that are missing from their account's latest document."""
    exports = Exports(spark, data_dir)
    return document_quality.find_stale_devices(
        exports.messages(), exports.table(DEVICES)
    )


def balance_by_account_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute account counts and balances per status directly from raw messages."""
    exports = Exports(spark, data_dir)
    return from_documents.summarize_balance_by_status(
        exports.messages(), exports.marks()
    )


def product_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each product's price history from its admitted documents."""
    exports = Exports(spark, data_dir)
    return from_documents.build_price_history(exports.messages(), exports.marks())


def catalog_by_manufacturer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the current product catalog by manufacturer and category."""
    return from_documents.summarize_catalog(Exports(spark, data_dir).messages())
