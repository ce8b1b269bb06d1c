"""Idempotent batch jobs that process an entire change feed."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from keyfold.functions.ids import KEY_SEPARATOR, concat_key
from keyfold.functions.sql import literal
from keyfold.operators.capture import as_mods, as_records, named_columns
from keyfold.operators.changes import (
    CHANGE_JSON,
    IS_SYSTEM,
    select_table_changes,
    deduplicate_records,
    flatten_mods,
    filter_records_by_table,
    get_row_changes,
)
from keyfold.operators.enforce import apply_with_cascade, check_write_constraints
from keyfold.operators.joins import union_all
from keyfold.operators.replay import apply_changes, compact_changes
from keyfold.operators.tagged import column_names, per_table
from keyfold.plans.catalog import CHANGE_FEED, STAGING
from keyfold.plans.tables import Table, optional, required
from keyfold.sources.scratch import materialize, scratch_scope
from keyfold.sources.sieve import prefilter_by_keys
from keyfold.sources.sizing import has_known_size, input_bytes, partition_bytes
from keyfold.sources.store import Snapshot, Store
from keyfold.streaming.feed import claim_unseen_records
from keyfold.streaming.replicate import (
    REJECTED_MODS,
    Replication,
    to_staging_rows,
    quarantine_mods,
    route_mods,
)

COMPACTED_FEED = replace(CHANGE_FEED, name="compacted_feed", key=("record_id",))

REJECTED_WRITES = Table(
    "refused_writes",
    required(
        record_id="bigint",
        mod_position="int",
        table_name="string",
        row_key="string",
        reason="string",
    )
    + optional(missing_key="string")
    + required(
        mod_type="string",
        commit_timestamp="timestamp",
        raw_values="map<string, string>",
    ),
)


def stage_changes(records: DataFrame, store: Store) -> Snapshot:
    """Append the changes of all tables to the staging log as JSON, without schema validation."""
    commit = store.begin().create(STAGING)
    new_records = claim_unseen_records(
        records.filter(f"NOT {IS_SYSTEM}"), commit, STAGING.name
    )
    changes = (
        flatten_mods(new_records)
        .filter("defect IS NULL")
        .selectExpr("*", f"{CHANGE_JSON} AS data_json")
    )
    return commit.append(STAGING.name, to_staging_rows(changes)).publish()


def backfill_history(
    records: DataFrame, tables: Sequence[Table], store: Store
) -> Snapshot:
    """Create missing history tables and backfill them from the entire feed.

    Every parseable change is kept, regardless of its mod type.
    """
    name = "_".join(["backfill", *sorted(table.name.lower() for table in tables)])
    replication = Replication(
        tables, stop_at_defect=False, any_mod_type=True, name=name
    )
    commit = store.begin().create(*replication.destinations)
    with scratch_scope():
        replication.replicate(filter_records_by_table(records, tables), commit)
        return commit.publish()


def merge_feed(
    records: DataFrame, table_dfs: dict[Table, DataFrame], store: Store
) -> Snapshot:
    """Apply the feed's changes to the given tables and write them to the store. Invalid mods are quarantined."""
    tables = list(table_dfs)
    commit = store.begin().create(*tables, REJECTED_MODS)
    with scratch_scope():
        routed = route_mods(
            deduplicate_records(filter_records_by_table(records, tables)), tables
        )
        added_bytes = partition_bytes(routed)
        for table, df in table_dfs.items():
            changes = select_table_changes(routed.filter("route = 'ok'"), table)
            candidate_df, unchanged_df = prefilter_by_keys(
                df, changes.select(*table.key)
            )
            estimated_bytes = (
                input_bytes(df) + added_bytes.get(table.name, 0)
                if has_known_size(df)
                else 0
            )
            commit.replace(
                table.name,
                union_all([apply_changes(candidate_df, changes, table), unchanged_df]),
                estimated_bytes,
            )
        # Predicate pushdown on this filter skips Parquet row groups that contain only valid mods.
        invalid_mods = routed.filter("route <> 'ok'")
        quarantined = commit.read(REJECTED_MODS.name)
        quarantine_mods(
            invalid_mods.join(quarantined, ["record_id", "mod_position"], "left_anti"),
            commit,
        )
        return commit.publish()


def merge_enforcing_constraints(
    records: DataFrame, table_dfs: dict[Table, DataFrame], store: Store
) -> Snapshot:
    """Like :func:`merge_feed`, but enforce declared limits and parent and foreign key constraints on each write.

    Deletes cascade. Rejected writes have no effect and are recorded in ``refused_writes``.
    """
    tables = list(table_dfs)
    commit = store.begin().create(*tables, REJECTED_WRITES)
    with scratch_scope():
        checked_writes = check_write_constraints(
            get_row_changes(records, tables), table_dfs
        )
        for table, df in apply_with_cascade(
            checked_writes.filter("reason IS NULL"), table_dfs
        ).items():
            commit.replace(table.name, df)
        key_expr = (
            f"slice(texts, 1, {per_table(tables, lambda table: len(table.key), 'int')})"
        )
        entries_expr = f"zip_with({column_names(tables)}, texts, (_name, _text) -> struct(_name, _text))"
        rejected_writes = checked_writes.filter("reason IS NOT NULL").selectExpr(
            "*",
            f"array_join({key_expr}, {literal(KEY_SEPARATOR)}) AS row_key",
            f"map_from_entries(filter({entries_expr}, (_entry, _index) -> named[_index])) AS raw_values",
        )
        return commit.append_new(
            REJECTED_WRITES.name, rejected_writes, ["record_id", "mod_position"]
        ).publish()


def compact_feed(
    records: DataFrame, tables: Sequence[Table], store: Store
) -> DataFrame:
    """Write ``compacted_feed``: one record per changed row, with the same effect as the whole feed.

    Returns the net changes, each with the number of changes compacted into it.
    """
    changes = materialize(get_row_changes(records, tables), read_by="table_name")

    def build_net_mods(table: Table) -> DataFrame:
        metadata_exprs = (
            f"{concat_key(table.key)} AS row_key",
            f"{named_columns(table)} AS net_columns",
        )
        return as_mods(
            compact_changes(select_table_changes(changes, table), table),
            table,
            "commit_timestamp",
            "changes",
            *metadata_exprs,
        )

    mods = materialize(union_all(map(build_net_mods, tables)))
    store.load({COMPACTED_FEED: as_records([mods])})
    return mods.selectExpr(
        "table_name",
        "row_key",
        "changes",
        "commit_timestamp AS last_commit",
        "mod_type AS net_type",
        "net_columns",
        "new_values_json",
    )
