"""Batch jobs that load, update and maintain keyed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyfold.functions.ids import concat_key
from keyfold.functions.sql import literal, struct
from keyfold.operators.capture import as_deletes, as_mods, as_records, capture_changes
from keyfold.operators.integrity import (
    TableFrames,
    flag_cascade_deletes,
    with_missing_ancestor,
)
from keyfold.operators.joins import lookup_join, union_all
from keyfold.operators.upsert import upsert
from keyfold.plans.catalog import CHANGE_FEED
from keyfold.plans.tables import Table, ancestors, required
from keyfold.session import run_concurrently
from keyfold.sources.scratch import materialize
from keyfold.sources.store import DELETED, Store

ORPHANED_ROWS = Table(
    "orphaned_rows",
    required(
        table_name="string",
        row_key="string",
        missing_table="string",
        levels_up="int",
        row_json="string",
    ),
)


def _materialize_tables(table_dfs: TableFrames, store: Store) -> TableFrames:
    return dict(
        zip(table_dfs, run_concurrently(store.spark, materialize, table_dfs.values()))
    )


def _row_identity_exprs(table: Table) -> tuple[str, str]:
    return f"{literal(table.name)} AS table_name", f"{concat_key(table.key)} AS row_key"


def bulk_load_tables(table_dfs: TableFrames, store: Store) -> DataFrame:
    """Bulk-load tables, parents first, quarantining every row with a missing ancestor.

    Returns the quarantined rows.
    """
    flagged_dfs = _materialize_tables(with_missing_ancestor(table_dfs), store)
    commit = store.begin().create(*table_dfs, ORPHANED_ROWS)
    for table, df in flagged_dfs.items():
        commit.replace(table.name, df.filter("missing_table IS NULL"))
    orphans = union_all(
        df.filter("missing_table IS NOT NULL").selectExpr(
            *_row_identity_exprs(table),
            "missing_table",
            "levels_up",
            f"to_json({struct(table.column_names)}) AS row_json",
        )
        for table, df in flagged_dfs.items()
    )
    commit.append_new(ORPHANED_ROWS.name, orphans, ["table_name", "row_json"]).publish()
    return orphans


def delete_with_descendants(delete_keys: TableFrames, store: Store) -> DataFrame:
    """Delete the stored rows matching ``delete_keys`` and cascade to their descendants, in one commit.

    Each deleted row emits a DELETE record to the store's change feed, so the delete propagates to replicas.
    Returns the deleted rows' ``table_name``, ``row_key`` and ``deleted_with``; the result is empty on a rerun.
    """
    commit = store.begin().create(CHANGE_FEED)
    stored_tables = commit.base.tables
    delete_keys = _materialize_tables(
        {
            stored_tables[table.name]: keys.select(*table.key)
            for table, keys in delete_keys.items()
        },
        store,
    )
    affected_tables = [
        table
        for table in stored_tables.values()
        if delete_keys.keys() & {table, *ancestors(table, stored_tables.values())}
    ]

    def read_delete_candidates(table: Table) -> DataFrame:
        key_dfs = [
            delete_keys[source_table]
            for source_table in (table, *ancestors(table, stored_tables.values()))
            if source_table in delete_keys
        ]
        return commit.read(table.name, hidden=True, near=key_dfs)

    flagged_dfs = flag_cascade_deletes(
        {table: read_delete_candidates(table) for table in affected_tables}, delete_keys
    )
    rows_to_delete = {
        table: df.filter("deleted_with IS NOT NULL").drop(*table.value_names)
        for table, df in flagged_dfs.items()
    }
    deleted_dfs = _materialize_tables(rows_to_delete, store)
    mods = []
    for table, df in deleted_dfs.items():
        deletes = as_deletes(df, table)
        commit.put(table.name, deletes.withColumn(DELETED, F.lit(True)))
        mods.append(
            as_mods(deletes, table, f"{literal(commit.time)} AS commit_timestamp")
        )
    commit.append(
        CHANGE_FEED.name,
        as_records(mods, commit.base.appended.get(CHANGE_FEED.name, 0)),
    ).publish()
    return union_all(
        df.selectExpr(*_row_identity_exprs(table), "deleted_with")
        for table, df in deleted_dfs.items()
    )


def upsert_rows(writes: DataFrame, table: Table, store: Store) -> DataFrame:
    """Upsert ``writes`` into a stored table in one commit that contains only the changed rows.

    Returns every row of the merged table with the ``action`` taken on it.
    """
    commit = store.begin()
    merged = materialize(
        upsert(commit.read(table.name), writes, table).selectExpr(
            *table.column_names, "action"
        )
    )
    commit.put(table.name, merged.filter("action IN ('inserted', 'updated')")).publish()
    return merged


def publish_table_diff(
    before: DataFrame, after: DataFrame, table: Table, store: Store
) -> DataFrame:
    """Diff two versions of a table and append the resulting change records to the store's change feed.

    Returns the changes with typed columns.
    """
    changes = materialize(capture_changes(before, after, table))
    commit = store.begin().create(CHANGE_FEED)
    mods = as_mods(changes, table, f"{literal(commit.time)} AS commit_timestamp")
    commit.append(
        CHANGE_FEED.name,
        as_records([mods], commit.base.appended.get(CHANGE_FEED.name, 0)),
    ).publish()
    return changes


def deduplicate_rows(df: DataFrame, table: Table, store: Store) -> DataFrame:
    """Deduplicate rows that differ only in their id (the last key column), keeping the lowest, and write the table.

    These duplicates accumulate when each update is assigned a new surrogate id. Returns every input
    row's key, the id retained for its group, and the ``group_size``.
    """
    id_column = table.key[-1]
    dedup_columns = [name for name in table.column_names if name != id_column]
    groups = df.groupBy(*dedup_columns).agg(
        F.expr(f"min({id_column}) AS kept_{id_column}"),
        F.expr("count(*) AS group_size"),
    )
    joined_df = materialize(lookup_join(df, groups, dedup_columns, "inner"))
    store.load({table: joined_df.filter(f"{id_column} = kept_{id_column}")})
    return joined_df.selectExpr(*table.key, f"kept_{id_column}", "group_size")
