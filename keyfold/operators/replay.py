"""Apply a table's typed row changes in commit order, regardless of arrival order.

An INSERT replaces the row, an UPDATE sets the columns it contains (creating the row if needed), and a
DELETE removes it. Treating an INSERT or DELETE as a write to every column gives each column
last-write-wins semantics, so final states are aggregates and historical states are running aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyfold.functions.sql import array, struct
from keyfold.operators.changes import COMMIT_ORDER
from keyfold.operators.joins import union_all
from keyfold.operators.ordered import over_preceding, with_running_aggregates
from keyfold.plans.tables import Column, Table

_COMMIT_POSITION_SCHEMA = (
    "commit_timestamp: timestamp, record_id: bigint, mod_position: int"
)


def is_column_present(table: Table, name: str) -> str:
    """Return a SQL predicate that is true if a change's data contains the column, even as null."""
    return f"named[{table.column_names.index(name)}]"


def _column_write_expr(table: Table, name: str, *extra_fields: str) -> str:
    """Build a struct of ``extra_fields`` and the ``value`` a change writes to a column, or null if not written."""
    value = f"IF(mod_type = 'DELETE', NULL, {name}) AS value"
    return f"IF(mod_type <> 'UPDATE' OR {is_column_present(table, name)}, {struct([*extra_fields, value])}, NULL)"


def as_inserts(stored_df: DataFrame) -> DataFrame:
    """Convert stored rows to INSERT changes. Their commit timestamp is null, so they sort first."""
    return stored_df.selectExpr(
        "CAST(NULL AS timestamp) AS commit_timestamp",
        "CAST(NULL AS bigint) AS record_id",
        "CAST(NULL AS int) AS mod_position",
        "'INSERT' AS mod_type",
        "CAST(NULL AS array<boolean>) AS named",
        "*",
    )


def last_write_columns(table: Table) -> tuple[Column, ...]:
    """Return the non-key columns produced by :func:`get_last_writes`."""
    columns = (Column("mod_type"), *table.value_columns)
    return tuple(
        Column(
            f"_last_{column.name}",
            f"struct<{_COMMIT_POSITION_SCHEMA}, value: {column.type}>",
        )
        for column in columns
    )


def _last_write_aggregates(table: Table) -> list[str]:
    return [
        f"max({struct([*COMMIT_ORDER, 'mod_type AS value'])}) AS _last_mod_type",
        *(
            f"max({_column_write_expr(table, name, *COMMIT_ORDER)}) AS _last_{name}"
            for name in table.value_names
        ),
    ]


def get_last_writes(changes_df: DataFrame, table: Table, *aggregates: str) -> DataFrame:
    """Return each key's last write per column and last mod type, along with their commit positions."""
    return changes_df.groupBy(*table.key).agg(
        *map(F.expr, [*_last_write_aggregates(table), *aggregates])
    )


def merge_last_writes(
    left_df: DataFrame, right_df: DataFrame, table: Table
) -> DataFrame:
    """Merge two sets of last writes. Either input may contain the more recent writes."""
    names = [column.name for column in last_write_columns(table)]
    combined_df = left_df.selectExpr(*table.key, *names).union(
        right_df.selectExpr(*table.key, *names)
    )
    return combined_df.groupBy(*table.key).agg(
        *(F.expr(f"max({name}) AS {name}") for name in names)
    )


def with_current_values(last_writes_df: DataFrame, table: Table) -> DataFrame:
    """Add the current column values and an ``is_deleted`` flag to the last writes."""
    values = (f"_last_{name}.value AS {name}" for name in table.value_names)
    return last_writes_df.selectExpr(
        "*", *values, "_last_mod_type.value = 'DELETE' AS is_deleted"
    )


def compact_changes(changes_df: DataFrame, table: Table) -> DataFrame:
    """Compact each key's changes into one net change at the commit position of the last one.

    The ``changes`` column holds the number of changes compacted.
    """
    # An INSERT sets omitted columns to null, but the net change does not need to mark them as present.
    presence_aggregates = [
        f"max_by(mod_type <> 'DELETE' AND {is_column_present(table, name)}, {_column_write_expr(table, name, *COMMIT_ORDER)})"
        f" AS _named_{name}"
        for name in table.value_names
    ]
    last_writes_df = get_last_writes(
        changes_df,
        table,
        "count(*) AS changes",
        "bool_or(mod_type <> 'UPDATE') AS _replaces",
        *presence_aggregates,
    )
    is_deleted = "_last_mod_type.value = 'DELETE'"
    presence_flags = ["true"] * len(table.key) + [
        f"NOT {is_deleted} AND _named_{name}" for name in table.value_names
    ]
    return last_writes_df.selectExpr(
        *(f"_last_mod_type.{name}" for name in COMMIT_ORDER),
        f"CASE WHEN {is_deleted} THEN 'DELETE' WHEN _replaces THEN 'INSERT' ELSE 'UPDATE' END AS mod_type",
        f"{array(presence_flags)} AS named",
        *table.key,
        *(f"_last_{name}.value AS {name}" for name in table.value_names),
        "changes",
    )


def apply_changes(
    stored_df: DataFrame, changes_df: DataFrame, table: Table
) -> DataFrame:
    """Apply all changes to the stored rows and add ``last_commit``, the time of each row's last change, if any."""
    return (
        stored_df.join(get_last_writes(changes_df, table), list(table.key), "full")
        .filter("_last_mod_type.value IS DISTINCT FROM 'DELETE'")
        .selectExpr(
            *table.key,
            *(
                f"IF(_last_{name} IS NULL, {name}, _last_{name}.value) AS {name}"
                for name in table.value_names
            ),
            "_last_mod_type.commit_timestamp AS last_commit",
        )
    )


def build_row_images(
    stored_df: DataFrame, changes_df: DataFrame, table: Table
) -> DataFrame:
    """Return each change with ``before`` and ``after`` row images, as structs that are null if the row is absent.

    Stored rows are included as INSERTs with no commit timestamp. ``previous_commit`` is the timestamp
    of the key's preceding change.
    """
    previous_writes = {
        f"_old_{name}": over_preceding("nearest", _column_write_expr(table, name))
        for name in table.value_names
    }
    history_df = with_running_aggregates(
        union_all([changes_df, as_inserts(stored_df)]),
        table.key,
        COMMIT_ORDER,
        _previous=over_preceding("nearest", "struct(commit_timestamp, mod_type)"),
        **previous_writes,
    )
    before_image = struct(f"_old_{name}.value AS {name}" for name in table.value_names)
    after_image = struct(
        f"coalesce({_column_write_expr(table, name)}, _old_{name}).value AS {name}"
        for name in table.value_names
    )
    return history_df.selectExpr(
        *table.key,
        *COMMIT_ORDER,
        "mod_type",
        "named",
        "_previous.commit_timestamp AS previous_commit",
        f"IF(_previous.mod_type <> 'DELETE', {before_image}, NULL) AS before",
        f"IF(mod_type <> 'DELETE', {after_image}, NULL) AS after",
    )
