"""Change feed reports for any keyed table: version history, audit trail and write patterns.

``states`` holds a table's changes with their before and after row images, as returned by ``build_row_images``.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyfold.functions.ids import concat_key
from keyfold.functions.sql import array, literal, struct
from keyfold.operators.changes import (
    COMMIT_ORDER,
    select_table_changes,
    get_row_changes,
    parse_table_changes,
)
from keyfold.operators.joins import union_all
from keyfold.operators.ordered import (
    over_following,
    with_running_aggregates,
    over_cumulative,
)
from keyfold.operators.replay import apply_changes, is_column_present, build_row_images
from keyfold.plans.tables import Table, optional, required
from keyfold.session import run_concurrently
from keyfold.sources.scratch import materialize


def run_multi_table_report(
    report_fn: Callable[[DataFrame, Table], DataFrame],
    table_dfs: dict[Table, DataFrame],
    records: DataFrame,
) -> DataFrame:
    """Run a report on each table's changed rows and union the results, parsing the feed only once."""
    changes = materialize(
        get_row_changes(records, list(table_dfs)), read_by="table_name"
    )

    def run_table_report(table: Table) -> DataFrame:
        table_changes = select_table_changes(changes, table)
        affected_rows = table_dfs[table].join(
            table_changes.selectExpr(*table.key).distinct(),
            list(table.key),
            "left_semi",
        )
        return report_fn(build_row_images(affected_rows, table_changes, table), table)

    return union_all(
        run_concurrently(records.sparkSession, run_table_report, table_dfs)
    )


def get_table_as_of(
    snapshot: DataFrame, records: DataFrame, table: Table, as_of: datetime
) -> DataFrame:
    """Return the table's state at ``as_of``, with each row's ``last_commit`` timestamp up to that point."""
    return apply_changes(
        snapshot,
        parse_table_changes(
            records.filter(f"commit_timestamp <= {literal(as_of)}"), table
        ),
        table,
    )


def define_scd2_table(table: Table) -> Table:
    """Return the table definition for the output of :func:`build_scd2_history`."""
    scd2_columns = required(version_number="int") + optional(
        valid_from="timestamp", valid_to="timestamp", is_current="boolean"
    )
    columns = table.columns[: len(table.key)] + scd2_columns + table.value_columns
    return Table(
        f"{table.name.lower()}_versions", columns, key=(*table.key, "version_number")
    )


def build_scd2_history(states: DataFrame, table: Table) -> DataFrame:
    """Build an SCD Type 2 history with one version per maximal interval in which a row's values were unchanged.

    ``valid_from`` is null for the initial snapshot, and ``valid_to`` is null for the current version.
    Changes with the same commit timestamp are collapsed into their net effect.
    """
    sort_key = struct(COMMIT_ORDER)
    net_changes = (
        states.groupBy(*table.key, F.expr("commit_timestamp AS valid_from"))
        .agg(
            F.expr(f"min_by(before, {sort_key}) AS before"),
            F.expr(f"max_by(after, {sort_key}) AS after"),
        )
        .filter("before IS DISTINCT FROM after")
        .drop("before")
    )
    intervals = with_running_aggregates(
        net_changes,
        table.key,
        ["valid_from"],
        number=over_cumulative("sum", "int(after IS NOT NULL)"),
        valid_to=over_following("nearest", "valid_from"),
    )
    return intervals.filter("after IS NOT NULL").selectExpr(
        *table.key,
        "int(number) AS version_number",
        "valid_from",
        "valid_to",
        "valid_to IS NULL is_current",
        "after.*",
    )


def sequence_problems(states: DataFrame, table: Table) -> DataFrame:
    """Find inserts on existing rows and updates or deletes on missing rows, which suggest lost or duplicate records."""
    inconsistent_changes = states.filter(
        "record_id IS NOT NULL AND (mod_type = 'INSERT') = (before IS NOT NULL)"
    )
    return inconsistent_changes.selectExpr(
        "record_id",
        "mod_position",
        f"{literal(table.name)} AS table_name",
        f"{concat_key(table.key)} AS row_key",
        "commit_timestamp",
        "previous_commit",
        "concat(lower(mod_type), IF(before IS NULL, '_on_missing', '_on_existing')) AS problem",
    )


def column_activity(states: DataFrame, table: Table) -> DataFrame:
    """Count the updates that write, change or null out each column, and the distinct rows written."""
    column_writes = array(
        f"""named_struct('column_name', {literal(name)}, 'is_named', {is_column_present(table, name)},
                         'changes', before.{name} IS DISTINCT FROM after.{name},
                         'clears', before.{name} IS NOT NULL AND after.{name} IS NULL)"""
        for name in table.value_names
    )
    return (
        states.filter("mod_type = 'UPDATE'")
        .selectExpr(*table.key, f"inline({column_writes})")
        .filter("is_named")
        .groupBy(F.lit(table.name).alias("table_name"), "column_name")
        .agg(
            F.expr("count(*) AS writes"),
            F.expr("count_if(changes) AS changed"),
            F.expr("count_if(clears) AS cleared"),
            F.expr(f"count(DISTINCT {', '.join(table.key)}) AS rows_written"),
        )
    )


def audit_trail(states: DataFrame, table: Table) -> DataFrame:
    """Return one row per change and modified column, with the old and new values as strings."""
    column_diffs = array(
        f"""named_struct('column_name', {literal(name)}, 'old_value', CAST(before.{name} AS string),
                         'new_value', CAST(after.{name} AS string))"""
        for name in table.value_names
    )
    return (
        states.filter("record_id IS NOT NULL")
        .selectExpr(
            *COMMIT_ORDER,
            f"{literal(table.name)} AS table_name",
            *table.key,
            "mod_type",
            f"inline({column_diffs})",
        )
        .filter("old_value IS DISTINCT FROM new_value")
    )
