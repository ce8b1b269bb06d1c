"""Validate each write in a change feed against the constraints as of its commit position.

A DELETE always succeeds and cascades to all rows under its key, so the lifetime of any written row
is known up front: until the next DELETE of its own key or an ancestor's. A referenced row therefore
exists at the time of a write if an earlier, accepted write of it is still live. Tables are validated
one foreign key at a time, parents first, and no write depends on another write to the same table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyfold.functions.ids import KEY_SEPARATOR
from keyfold.functions.sql import any_of, array, struct, switch
from keyfold.operators.changes import COMMIT_ORDER, select_table_changes
from keyfold.operators.integrity import TableFrames
from keyfold.operators.joins import lookup_join, union_all
from keyfold.operators.ordered import (
    over_following,
    over_preceding,
    with_running_aggregates,
)
from keyfold.operators.replay import as_inserts, get_last_writes, with_current_values
from keyfold.operators.tagged import texts_of
from keyfold.plans.tables import ForeignKey, Table, ancestors
from keyfold.sources.scratch import materialize

_COMMIT_POSITION = struct(COMMIT_ORDER)
_IS_DELETE = "mod_type = 'DELETE'"


def check_write_constraints(changes: DataFrame, table_dfs: TableFrames) -> DataFrame:
    """Add the rejection ``reason``, if any, and the corresponding ``missing_key`` to tagged row changes.

    The reason is the first failed check: too_long, no_parent, then foreign keys (e.g. unknown_device
    for device_id). ``table_dfs`` holds the tables, in write order, before the first change.
    """
    tables = {table.name: table for table in table_dfs}
    too_long = switch(
        "table_name",
        {name: _exceeds_max_length(table) for name, table in tables.items()},
    )
    initial_checks = (
        f"IF(NOT {_IS_DELETE} AND {too_long}, 'too_long', NULL) AS reason",
        "string(NULL) AS missing_key",
    )
    changes = materialize(
        changes.selectExpr("*", *initial_checks), read_by="table_name"
    )
    results = {name: changes.filter(F.col("table_name") == name) for name in tables}
    for (fk, reason), child_tables in _links(list(table_dfs)).items():
        target = tables[fk.table]
        accepted_writes = results[target.name].filter(
            f"reason IS NULL AND NOT {_IS_DELETE}"
        )
        lifetimes = _get_key_lifetimes(
            target,
            table_dfs[target],
            accepted_writes,
            changes,
            ancestors(target, table_dfs),
        )
        writes = union_all(results[table.name] for table in child_tables)
        fk_expr = switch(
            "table_name",
            {table.name: texts_of(table, fk.columns) for table in child_tables},
        )
        checked = materialize(
            _check_references(writes, fk_expr, lifetimes, fk, reason),
            read_by="table_name",
        )
        results.update(
            (table.name, checked.filter(F.col("table_name") == table.name))
            for table in child_tables
        )
    return union_all(results.values())


def apply_with_cascade(changes: DataFrame, table_dfs: TableFrames) -> TableFrames:
    """Apply tagged row changes to the tables, cascading each DELETE to all rows under its key."""

    def apply_table_changes(table: Table) -> DataFrame:
        events = union_all(
            [select_table_changes(changes, table), as_inserts(table_dfs[table])]
        )
        for ancestor in ancestors(table, table_dfs):
            deletes = select_table_changes(
                changes.filter(_IS_DELETE), ancestor
            ).groupBy(*ancestor.key)
            joined = lookup_join(
                events,
                deletes.agg(F.expr(f"max({_COMMIT_POSITION}) AS _cleared")),
                ancestor.key,
            )
            events = joined.filter(
                f"_cleared IS NULL OR {_COMMIT_POSITION} > _cleared"
            ).drop("_cleared")
        return (
            with_current_values(get_last_writes(events, table), table)
            .filter("NOT is_deleted")
            .select(*table.column_names)
        )

    return {table: apply_table_changes(table) for table in table_dfs}


def _exceeds_max_length(table: Table) -> str:
    max_lengths = (
        (index, column.max_length)
        for index, column in enumerate(table.columns)
        if column.max_length
    )
    return any_of(
        f"char_length(get(texts, {index})) > {limit}" for index, limit in max_lengths
    )


def _links(tables: Sequence[Table]) -> dict[tuple[ForeignKey, str], list[Table]]:
    """Map each (foreign key, rejection reason) pair to its referencing tables, in dependency order."""
    tables_by_check, primary_keys = {}, {}
    for table in tables:
        if table.parent:
            tables_by_check.setdefault(
                (ForeignKey(table.parent, primary_keys[table.parent]), "no_parent"), []
            ).append(table)
        for fk in table.foreign_keys:
            if not set(fk.columns) <= set(primary_keys.get(fk.table, ())):
                raise ValueError(
                    f"table {table.name} must refer to key columns of a table written before it"
                )
            check = (fk, f"unknown_{fk.columns[-1].removesuffix('_id')}")
            tables_by_check[check] = [*tables_by_check.pop(check, []), table]
        primary_keys[table.name] = table.key
    return tables_by_check


def _get_key_lifetimes(
    table: Table,
    snapshot: DataFrame,
    writes: DataFrame,
    changes: DataFrame,
    ancestor_tables: list[Table],
) -> DataFrame:
    """Return existing and written keys with ``_until``, the commit position of the next DELETE affecting each, if any."""
    lifetimes = union_all(
        [select_table_changes(writes, table), as_inserts(snapshot)]
    ).select(*COMMIT_ORDER, *table.key)
    lifetimes = lifetimes.selectExpr(
        "*", f"IF(false, {_COMMIT_POSITION}, NULL) AS _until"
    )
    for source_table in (table, *ancestor_tables):
        deletes = select_table_changes(changes.filter(_IS_DELETE), source_table).select(
            *COMMIT_ORDER, *source_table.key
        )
        events = union_all(
            [lifetimes, deletes.selectExpr("*", f"{_COMMIT_POSITION} AS _delete")]
        )
        with_next_delete = with_running_aggregates(
            events,
            source_table.key,
            COMMIT_ORDER,
            _next=over_following("nearest", "_delete"),
        )
        lifetimes = (
            with_next_delete.filter("_delete IS NULL")
            .withColumn("_until", F.least("_until", "_next"))
            .select(*lifetimes.columns)
        )
    return lifetimes


def _check_references(
    writes: DataFrame, fk_expr: str, lifetimes: DataFrame, fk: ForeignKey, reason: str
) -> DataFrame:
    """Reject otherwise valid writes whose ``fk_expr`` values match no live row at their commit position."""
    needs_check = f"reason IS NULL AND NOT {_IS_DELETE} AND NOT exists({fk_expr}, _text -> _text IS NULL)"
    referenced_key = array(f"string({name})" for name in fk.columns)
    timeline = union_all(
        [
            writes.filter(needs_check).selectExpr("*", f"{fk_expr} AS _link"),
            lifetimes.selectExpr(
                *COMMIT_ORDER,
                f"{referenced_key} AS _link",
                "struct(_until IS NULL AS lasts, _until) AS _life",
            ),
        ]
    )
    is_missing = F.expr(
        f"(_longest.lasts OR _longest._until > {_COMMIT_POSITION}) IS NOT TRUE"
    )
    rejection_columns = {
        "reason": F.lit(reason),
        "missing_key": F.array_join("_link", KEY_SEPARATOR),
    }
    return (
        with_running_aggregates(
            timeline, ["_link"], COMMIT_ORDER, _longest=over_preceding("max", "_life")
        )
        .filter("_life IS NULL")
        .withColumns(
            {
                name: F.when(is_missing, value)
                for name, value in rejection_columns.items()
            }
        )
        .select(*writes.columns)
        .union(writes.filter(f"NOT ({needs_check})"))
    )
