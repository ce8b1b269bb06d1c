"""Batch jobs that process a full message archive."""

from __future__ import annotations

import re
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyfold.functions.sql import literal
from keyfold.functions.times import truncate_to_month, to_utc_date
from keyfold.operators.gate import (
    gate_attempts_expr,
    gate_paths,
    apply_gate,
    get_marks_to_advance,
    get_admitted_marks,
)
from keyfold.operators.joins import union_all
from keyfold.operators.messages import documents, triage, get_usable_documents
from keyfold.operators.shred import IS_VALID, shred
from keyfold.operators.tagged import select_table_rows
from keyfold.operators.validation import REJECTED_ROWS, as_rejected
from keyfold.plans.catalog import MARKS, MESSAGES
from keyfold.plans.mapping import Mapping
from keyfold.plans.tables import Table, required
from keyfold.sources.scratch import materialize, scratch_scope
from keyfold.sources.store import Snapshot, Store
from keyfold.streaming.ingest import Ingestion
from keyfold.streaming.intake import set_aside


def define_documents_table(document_type: str) -> Table:
    """Define the table for a document type's usable messages. Its directory can be streamed as a topic."""
    columns = MESSAGES.columns + required(entity_id="string", document_time="timestamp")
    return Table(
        "documents_" + re.sub(r"\W", "_", document_type), columns, ordered_by="seq"
    )


def valid_rows_table(table: Table) -> Table:
    """Define the append-only log of all valid rows shredded for a keyed table."""
    return Table(
        f"valid_{table.name}",
        required(seq="bigint", item_position="int") + table.columns,
    )


def route_messages(messages_df: DataFrame, mapping: Mapping, store: Store) -> DataFrame:
    """Route usable documents to per-type tables, sentinels to the control table and the rest to quarantine.

    Returns the classification of each message. Reruns are idempotent.
    """
    classified_df = materialize(
        triage(messages_df, mapping).drop("document", "stated_type", "entity_name"),
        read_by="verdict",
    )
    usable_by_table = {
        define_documents_table(doc_type.name): classified_df.filter(
            f"verdict = 'usable' AND document_type = {literal(doc_type.name)}"
        )
        for doc_type in mapping.document_types
    }
    commit = store.begin()
    for table, df in (usable_by_table | set_aside(classified_df)).items():
        commit.create(table).append_new(table.name, df, ["seq", "publish_time"])
    commit.publish()
    return classified_df.selectExpr(
        "seq", "verdict", "document_type", "entity_id", "document_time"
    )


def validate_documents(
    messages_df: DataFrame, mapping: Mapping, store: Store
) -> Snapshot:
    """Shred all documents without watermark filtering; idempotently append valid rows and quarantine the rest."""
    commit = store.begin().create(REJECTED_ROWS, *map(valid_rows_table, mapping.tables))
    dedup_key = ("seq", "item_position")
    with scratch_scope():
        shredded_df = shred(
            documents(messages_df, mapping),
            mapping,
            "seq",
            "entity_id",
            "document_time",
        )
        rows_df = materialize(shredded_df, read_by="table_name")
        for table in mapping.tables:
            commit.append_new(
                valid_rows_table(table).name,
                select_table_rows(rows_df.filter(IS_VALID), table, *dedup_key),
                dedup_key,
            )
        rejected_df = as_rejected(
            rows_df.filter(f"NOT ({IS_VALID})"), mapping, "'invalid'"
        )
        return commit.append_new(
            REJECTED_ROWS.name, rejected_df, [*dedup_key, "table_name"]
        ).publish()


def evaluate_first_match(
    messages_df: DataFrame, mapping: Mapping, watermarks_df: DataFrame
) -> DataFrame:
    """Evaluate documents against the watermarks using the first-match rule.

    Returns each document's ``entity_id``, ``document_time``, ``admitted`` flag and the table whose
    watermark admitted it, if any.
    """
    mapping = replace(mapping, gate="first_match")
    candidates_df = documents(messages_df, mapping, gate_paths(mapping)).selectExpr(
        "seq",
        "document_type",
        "entity_id",
        "document_time",
        f"{gate_attempts_expr(mapping)} AS attempts",
    )
    is_admitted = F.col("gate_table").isNotNull()
    watermark_columns = {
        name: F.when(is_admitted, F.col(name)) for name in ("entity_name", "gate_time")
    }
    return apply_gate(materialize(candidates_df), mapping, watermarks_df).withColumns(
        {"admitted": is_admitted, **watermark_columns}
    )


def apply_first_match_filter(
    messages_df: DataFrame, mapping: Mapping, store: Store
) -> DataFrame:
    """Run :func:`evaluate_first_match` against a store, commit the advanced watermarks and return the results."""
    commit = store.begin().create(MARKS)
    evaluated_df = evaluate_first_match(messages_df, mapping, commit.read(MARKS.name))
    commit.put(MARKS.name, get_admitted_marks(evaluated_df)).publish()
    return evaluated_df


def advance_watermarks_by_month(
    messages_df: DataFrame, mapping: Mapping, store: Store
) -> list[Snapshot]:
    """Advance watermarks in one commit per publish month, oldest first. Returns the snapshot after each commit."""
    month_expr = f"{truncate_to_month(to_utc_date('publish_time'))} AS month"
    months = sorted(
        row.month for row in messages_df.selectExpr(month_expr).distinct().collect()
    )
    snapshots = []
    with scratch_scope():
        latest_times_df = materialize(
            get_usable_documents(messages_df, mapping)
            .groupBy(F.expr(month_expr), "entity_name")
            .agg(F.expr("max(document_time) AS document_time")),
            read_by="month",
        )
        for month_start in months:
            commit = store.begin().create(MARKS)
            month_df = latest_times_df.filter(f"month = {literal(month_start)}")
            watermarks_df = commit.find(MARKS.name, month_df.selectExpr("entity_name"))
            snapshots.append(
                commit.put(
                    MARKS.name, get_marks_to_advance(month_df, watermarks_df)
                ).publish()
            )
    return snapshots


def ingest_archive(
    messages_df: DataFrame, ingestion: Ingestion, store: Store
) -> Snapshot:
    """Ingest a full archive in one commit."""
    commit = store.begin()
    with scratch_scope():
        ingestion.ingest(messages_df, commit)
        return commit.publish()


def backfill(messages_df: DataFrame, mapping: Mapping, store: Store) -> DataFrame:
    """Ingest a full archive in one commit and return a per-table row count reconciliation for admitted documents."""
    commit = store.begin()
    mapped_df, rejected_df = Ingestion(mapping).ingest(messages_df, commit)
    snapshot = commit.publish()
    stored_counts = [
        snapshot.read(table.name).selectExpr(
            f"{literal(table.name)} table_name", "'stored' outcome", "count(*) count"
        )
        for table in mapping.tables
    ]
    outcome_counts = [
        mapped_df.groupBy("table_name", F.lit("mapped").alias("outcome")).count(),
        rejected_df.groupBy("table_name", "outcome").count(),
    ]
    metric_conditions = {
        "mapped_rows": "outcome = 'mapped'",
        "invalid_rows": "outcome = 'invalid'",
        "orphan_rows": "outcome IN ('orphan', 'unknown_reference')",
        "stored_rows": "outcome = 'stored'",
    }
    accepted_rows_expr = "mapped_rows - invalid_rows - orphan_rows AS accepted_rows"
    return (
        union_all([*outcome_counts, *stored_counts])
        .groupBy("table_name")
        .agg(
            *(
                F.expr(f"sum(IF({condition}, count, 0)) AS {name}")
                for name, condition in metric_conditions.items()
            )
        )
        .selectExpr(
            "table_name",
            "mapped_rows",
            "invalid_rows",
            "orphan_rows",
            accepted_rows_expr,
            "stored_rows",
        )
    )
