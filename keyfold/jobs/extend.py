"""Add a mapping's new columns and tables to a populated store, and backfill them from an archive."""

from __future__ import annotations

import pathlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyfold.functions.ids import concat_key
from keyfold.functions.sql import literal
from keyfold.operators.joins import lookup_join, union_all
from keyfold.operators.messages import get_usable_documents
from keyfold.operators.shred import VIOLATIONS, shred
from keyfold.operators.tagged import select_table_rows
from keyfold.operators.upsert import TIME_ORDER, upsert
from keyfold.plans.mapping import Mapping, MappingError, load_mapping
from keyfold.sources.scratch import materialize, scratch_scope
from keyfold.sources.store import Commit, Snapshot, Store

_NULL_SURROGATE_IDS = "CAST(NULL AS array<string>) AS made_ids"


def evolve_store_schema(
    store: Store, mapping: Mapping | str | pathlib.Path, archive: DataFrame
) -> Snapshot:
    """Add the tables and columns in ``mapping`` that the store lacks, in one commit. A rerun is a no-op.

    The high-water mark filter would reject archived documents, so the backfill bypasses it and reads
    all usable documents of stored entities. For each key and new column, the value with the latest
    timestamp is used, and invalid values are treated as null. No rows are inserted into existing
    tables, and their existing values are unchanged.
    """
    mapping = mapping if isinstance(mapping, Mapping) else load_mapping(mapping)
    commit = store.begin()
    existing = commit.base.tables
    changed_tables = [
        t
        for t in mapping.tables
        if t.name not in existing or t.column_names != existing[t.name].column_names
    ]
    if not changed_tables:
        return commit.base
    entities = _read_stored_entities(mapping, commit)
    documents = lookup_join(
        get_usable_documents(archive, mapping), entities, entities.columns, "left_semi"
    )
    valid_texts_expr = f"zip_with(texts, flaws, (_text, _flaw) -> IF(array_contains({VIOLATIONS}, _flaw), NULL, _text))"
    with scratch_scope():
        shredded = shred(
            documents,
            mapping.only(*(table.name for table in changed_tables)),
            "seq",
            "document_time",
        )
        rows = materialize(
            shredded.withColumn("texts", F.expr(valid_texts_expr)), read_by="table_name"
        )
        for table in changed_tables:
            writes = select_table_rows(
                rows, table, *TIME_ORDER, _NULL_SURROGATE_IDS
            ).dropna(subset=table.key)
            stored = (
                commit.create(table)
                .extend(table)
                .find(table.name, writes.select(*table.key), hidden=True)
            )
            if table.name in existing:
                null_columns = {
                    column.name: F.lit(None).cast(column.type)
                    for column in existing[table.name].value_columns
                }
                merged = upsert(
                    stored, writes.withColumns(null_columns), table, "time"
                ).filter("action = 'updated'")
            else:
                merged = upsert(stored, writes, table, "time")
            commit.put(table.name, merged)
        return commit.publish()


def _read_stored_entities(mapping: Mapping, commit: Commit) -> DataFrame:
    entities = []
    for document_type in mapping.document_types:
        entity_table = document_type.entity and commit.base.tables.get(
            document_type.entity.table_name
        )
        if not entity_table:
            raise MappingError(
                f"the store has no table for the entities of {document_type.name}"
            )
        entity_exprs = (
            f"{literal(document_type.name)} AS document_type",
            f"{concat_key(entity_table.key)} AS entity_id",
        )
        entities.append(commit.read(entity_table.name).selectExpr(*entity_exprs))
    return union_all(entities)
