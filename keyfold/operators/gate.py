"""The freshness gate: admit a document only if it is newer than everything admitted before it.

Each entity name has a high watermark. Documents are checked in ``seq`` order, and one with a strictly
later timestamp advances the watermark and passes. This is not "keep the latest": given timestamps
1, 3, 2, 3, 4 it admits 1, 3 and 4. Since a rejected timestamp never exceeds the watermark, the
watermark is simply a running maximum, and no document depends on another's verdict.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyfold.functions.ids import (
    extract_id,
    concat_key,
    watermark_key,
    watermark_prefix,
)
from keyfold.functions.json_values import as_text
from keyfold.functions.paths import Path, first_element_path
from keyfold.functions.sql import array, let, literal, struct, switch
from keyfold.functions.times import parse_timestamp
from keyfold.operators.joins import union_all
from keyfold.operators.messages import (
    PAYLOAD_TEXT,
    by_document_type,
    get_usable_documents,
)
from keyfold.operators.ordered import over_preceding, with_running_aggregates
from keyfold.operators.shred import HAS_ALL_IDS, IS_VALID, shred
from keyfold.operators.tagged import select_table_rows
from keyfold.plans.mapping import DocumentType, GateKey, Mapping
from keyfold.plans.tables import Table
from keyfold.sources.scratch import materialize
from keyfold.sources.store import IS_NEW

_ATTEMPT_SCHEMA = "entity_name: string, gate_time: timestamp"


def check_freshness(
    documents: DataFrame,
    watermarks: DataFrame | None = None,
    time_column: str = "document_time",
) -> DataFrame:
    """Check the freshness of rows with ``seq``, ``entity_name`` and ``time_column``, starting from ``watermarks``.

    Adds ``prior_mark`` (null for a new entity) and ``verdict``: admitted, repeat or stale.
    """
    timeline = documents
    if watermarks is not None:
        # Union stored watermarks as rows with a null seq, which sort before all documents. This avoids a join.
        timeline = union_all(
            [
                documents,
                watermarks.selectExpr(
                    "entity_name", f"last_timestamp AS {time_column}"
                ),
            ]
        )
    return (
        with_running_aggregates(
            timeline,
            ["entity_name"],
            ["seq"],
            prior_mark=over_preceding("max", time_column),
        )
        .filter("seq IS NOT NULL")
        .selectExpr(
            "*",
            f"""CASE WHEN {time_column} = prior_mark THEN 'repeat'
                     WHEN {time_column} < prior_mark THEN 'stale'
                     ELSE 'admitted' END AS verdict""",
        )
    )


def get_admitted_marks(gate_results: DataFrame) -> DataFrame:
    """Return the watermarks set by admitted documents, flagging those that are new."""
    aggregates = (
        "max(gate_time) AS last_timestamp",
        f"bool_or(prior_mark IS NULL) AS {IS_NEW}",
    )
    return (
        gate_results.filter("verdict = 'admitted'")
        .groupBy("entity_name")
        .agg(*map(F.expr, aggregates))
    )


def get_marks_to_advance(documents: DataFrame, watermarks: DataFrame) -> DataFrame:
    """Return the watermarks the documents create or advance, with their new timestamps. Independent of order."""
    stored = watermarks.selectExpr("entity_name", "last_timestamp AS _stored")
    latest = documents.groupBy("entity_name").agg(
        F.expr("max(document_time) AS last_timestamp")
    )
    joined = latest.join(stored, "entity_name", "left")
    return joined.filter("_stored IS NULL OR last_timestamp > _stored").drop("_stored")


def gate_keys(mapping: Mapping, doc_type: DocumentType) -> tuple[GateKey, ...]:
    """Return the watermark keys to check for a document type under the mapping's gate rule, in order."""
    if mapping.gate == "first_match":
        return doc_type.gate_keys
    return (doc_type.entity,) if doc_type.entity else ()


def gate_paths(mapping: Mapping) -> list[Path]:
    """Return the paths that triage must retain for :func:`gate_attempts_expr`."""
    keys = [
        key
        for doc_type in mapping.document_types
        for key in gate_keys(mapping, doc_type)
    ]
    return [
        path
        for key in keys
        for path in (*key.paths, key.needs_items_at, key.time_path)
        if path
    ]


def gate_attempts_expr(mapping: Mapping) -> str:
    """Build a triaged document's array of (watermark key, timestamp) per gate table. Inapplicable entries are null."""

    def build_entity_name(doc_type: DocumentType, key: GateKey) -> str:
        if doc_type.entity and key.paths == doc_type.entity.paths:
            name = watermark_key(key.table_name, "entity_id")
        else:
            ids = [
                extract_id(
                    "document", PAYLOAD_TEXT, partial(first_element_path, path=path)
                )
                for path in key.paths
            ]
            name = watermark_key(key.table_name, concat_key(ids))
        if key.needs_items_at is None:
            return name
        items = first_element_path("document", key.needs_items_at)
        return f"IF(try_variant_get({items}, '$[0]') IS NULL, NULL, {name})"

    def build_gate_time(doc_type: DocumentType, key: GateKey) -> str:
        if key.time_path == doc_type.time_path:
            return "document_time"
        return let(
            "_time",
            as_text(first_element_path("document", key.time_path)),
            parse_timestamp("_time"),
        )

    def build_attempts(doc_type: DocumentType) -> str:
        pairs = (
            f"named_struct('entity_name', {build_entity_name(doc_type, key)}, 'gate_time', {build_gate_time(doc_type, key)})"
            for key in gate_keys(mapping, doc_type)
        )
        return f"CAST({array(pairs)} AS array<struct<{_ATTEMPT_SCHEMA}>>)"

    null_if_incomplete = (
        "IF(_try.entity_name IS NULL OR _try.gate_time IS NULL, NULL, _try)"
    )
    return f"transform({by_document_type(mapping, build_attempts)}, _try -> {null_if_incomplete})"


def apply_gate(
    documents: DataFrame, mapping: Mapping, watermarks: DataFrame
) -> DataFrame:
    """Apply the mapping's gate to rows with ``seq``, ``document_type`` and ``attempts``.

    A document is checked against its watermarks in order and admitted by the first one it advances;
    no other watermark changes. Watermarks of different tables are independent, so each table is one
    freshness check over the documents that no earlier table admitted.

    Adds the admitting ``gate_table``, and the ``entity_name``, ``gate_time``, ``prior_mark`` and
    ``verdict`` of the successful attempt, falling back to the first attempt, then null. The input is read
    once per table, so it should be narrow and materialized; the result is materialized.
    """
    input_columns = documents.columns
    result_columns = ("entity_name", "gate_time", "prior_mark", "verdict")
    keys_by_type = {
        doc_type.name: gate_keys(mapping, doc_type)
        for doc_type in mapping.document_types
    }
    null_result = f"CAST(NULL AS struct<{_ATTEMPT_SCHEMA}, prior_mark: timestamp, verdict: string>)"
    pending = documents.selectExpr("*", f"{null_result} AS _first")
    resolved = []
    result_expr = f"coalesce(IF(verdict = 'admitted', NULL, _first), {struct(result_columns)}) AS _first"
    max_attempts = max(map(len, keys_by_type.values()))
    for attempt in range(max_attempts):
        tables = {
            name: keys[attempt].table_name
            for name, keys in keys_by_type.items()
            if attempt < len(keys)
        }
        table_watermarks = watermarks.filter(
            " OR ".join(
                f"startswith(entity_name, {watermark_prefix(t)})"
                for t in tables.values()
            )
        )
        candidates = pending.selectExpr(
            "*",
            *(
                f"get(attempts, {attempt}).{name} AS {name}"
                for name in result_columns[:2]
            ),
        )
        checked = materialize(
            check_freshness(
                candidates.filter("entity_name IS NOT NULL"),
                table_watermarks,
                "gate_time",
            )
        )
        gate_table = switch(
            "document_type", {name: literal(table) for name, table in tables.items()}
        )
        gate_table_expr = f"IF(verdict = 'admitted', {gate_table}, NULL) AS gate_table"
        # The last attempt also resolves rejected documents, so a single scan returns all its verdicts.
        is_resolved = F.expr(
            "verdict = 'admitted'" if attempt < max_attempts - 1 else "true"
        )
        resolved.append(
            checked.filter(is_resolved).selectExpr(
                *input_columns, gate_table_expr, result_expr
            )
        )
        rejected = checked.filter(~is_resolved)
        skipped = candidates.filter("entity_name IS NULL")
        pending = rejected.selectExpr(*input_columns, result_expr).union(
            skipped.selectExpr(*input_columns, "_first")
        )
    resolved.append(
        pending.selectExpr(*input_columns, "string(NULL) AS gate_table", "_first")
    )
    return (
        union_all(resolved)
        .selectExpr(*input_columns, "gate_table", "_first.*")
        .drop("attempts")
    )


def get_fresh_rows(
    messages: DataFrame,
    watermarks: DataFrame,
    mapping: Mapping,
    table: Table,
    made_ids: bool = False,
) -> DataFrame:
    """Return valid, typed rows for one flat table from fresh documents.

    Rows with surrogate IDs are included only if ``made_ids`` is set.
    A flat table has one row per document, so the rows are gated directly and nothing
    is parsed twice. They retain ``seq``, ``item_position`` and ``document_time``.
    """
    mapping = mapping.only(table.name)
    if mapping.mapped_tables[0].items_path:
        raise ValueError(f"table {table.name} is repeated")
    metadata_columns = ("seq", "entity_name", "document_time")
    shredded = shred(
        get_usable_documents(messages, mapping), mapping, *metadata_columns
    )
    is_valid = IS_VALID if made_ids else f"{IS_VALID} AND {HAS_ALL_IDS}"
    typed = select_table_rows(
        shredded, table, *metadata_columns, "item_position", f"{is_valid} AS _sound"
    )
    fresh = check_freshness(typed, watermarks).filter("verdict = 'admitted' AND _sound")
    return fresh.selectExpr(
        "seq", "item_position", "document_time", *table.column_names
    )
