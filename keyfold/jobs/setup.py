"""Create a store's tables from their definitions."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from keyfold.functions.sql import typed_literal, literal
from keyfold.operators.joins import union_all
from keyfold.plans.catalog import MARKS, STAGING, history_table
from keyfold.plans.tables import Table
from keyfold.sources.store import Snapshot, Store


def create_tables(
    store: Store, keyed_tables: Iterable[Table], with_history: Iterable[Table] = ()
) -> Snapshot:
    """Create the keyed tables, history tables for ``with_history``, the staging log and the high-water mark table.

    Keys, parents and length limits are saved with each table. Existing tables are left unchanged, so
    the job is idempotent.
    """
    return store.create(
        [*keyed_tables, *map(history_table, with_history), STAGING, MARKS]
    )


def describe_tables(snapshot: Snapshot) -> DataFrame:
    """Return one row per table column, with its type as read, whether it is required, and the table's row count."""

    def describe_table(table: Table) -> DataFrame:
        df = snapshot.read(table.name)
        columns = [
            {
                "column_name": name,
                "data_type": data_type,
                "is_required": not column.nullable,
            }
            for (name, data_type), column in zip(df.dtypes, table.columns)
        ]
        columns_expr = typed_literal(
            columns,
            "array<struct<column_name: string, data_type: string, is_required: boolean>>",
        )
        row_count_df = df.selectExpr("count(*) AS row_count")
        return row_count_df.selectExpr(
            f"{literal(table.name)} AS table_name",
            f"inline({columns_expr})",
            "row_count",
        )

    return union_all(map(describe_table, snapshot.tables.values()))
