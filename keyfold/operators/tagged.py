"""Tagged rows: rows from multiple tables in one DataFrame.

A tagged row has a ``table_name`` and ``texts``, its values as strings in the table's column order.
Documents and change records are both converted to this format so that all tables can be processed
in one pass. Values are cast to their types only when a table's rows are selected. The optional
``flaws`` column is a parallel array holding each value's validation error, if any.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyfold.functions.ids import concat_key
from keyfold.functions.json_values import cast_to_column_type
from keyfold.functions.sql import array, typed_literal, literal, switch
from keyfold.plans.tables import Column, Table, combined_columns
from keyfold.sources.scratch import materialize
from keyfold.sources.sizing import partition_bytes


def per_table(
    tables: Iterable[Table], get_value: Callable[[Table], object], data_type: str
) -> str:
    """Build an expression that looks up a constant of the given type by ``table_name``."""
    return f"{typed_literal({table.name: get_value(table) for table in tables}, f'map<string, {data_type}>')}[table_name]"


def column_names(tables: Iterable[Table]) -> str:
    """Build an expression for the column names corresponding to a row's ``texts``."""
    return per_table(tables, lambda table: table.column_names, "array<string>")


def max_column_count(tables: Iterable[Table]) -> int:
    """Return the number of columns in the widest table."""
    return max(len(table.columns) for table in tables)


def materialize_padded(df: DataFrame, tables: Iterable[Table]) -> DataFrame:
    """Materialize tagged rows that have ``flaws``, storing each element of ``texts`` in a separate column.

    Scalar columns are much faster to write and read than arrays, and allow column pruning for key-only
    reads. In the result, ``texts`` is null-padded to the widest table and ``flaws`` is null if there are no errors.
    """
    passthrough_cols = [name for name in df.columns if name not in ("texts", "flaws")]
    text_cols = [f"_text{index}" for index in range(max_column_count(tables))]
    text_exprs = (
        f"get(texts, {index}) AS {name}" for index, name in enumerate(text_cols)
    )
    flat_df = df.selectExpr(
        *passthrough_cols,
        *text_exprs,
        "IF(array_max(flaws) IS NULL, NULL, flaws) AS flaws",
    )
    return materialize(flat_df, read_by="table_name").selectExpr(
        *passthrough_cols, f"{array(text_cols)} AS texts", "flaws"
    )


def unpad_rows(df: DataFrame, tables: Iterable[Table]) -> DataFrame:
    """Restore ``texts`` and ``flaws`` from :func:`materialize_padded` to one element per table column."""
    column_count = per_table(tables, lambda table: len(table.columns), "int")
    errors_expr = f"coalesce(flaws, array_repeat(CAST(NULL AS string), {column_count}))"
    return df.withColumns(
        {
            "texts": F.expr(f"slice(texts, 1, {column_count})"),
            "flaws": F.expr(errors_expr),
        }
    )


def bytes_per_table(df: DataFrame) -> dict[str, int]:
    """Return each table's size in bytes in the output of :func:`materialize_padded`, which is partitioned by table."""
    return partition_bytes(df)


def texts_of(table: Table, names: Iterable[str]) -> str:
    """Build an array expression of a tagged row's string values for the given columns of the table."""
    return array(f"get(texts, {table.column_names.index(name)})" for name in names)


def typed_columns(columns: Sequence[Column]) -> list[str]:
    """Build select expressions that cast and alias the leading elements of ``texts`` to match ``columns``."""
    return [
        f"{cast_to_column_type(f'texts[{index}]', column.type)} AS {column.name}"
        for index, column in enumerate(columns)
    ]


def select_table_rows(df: DataFrame, table: Table, *extra_exprs: str) -> DataFrame:
    """Filter to one table's rows and select ``extra_exprs`` followed by its typed columns."""
    return df.filter(f"table_name = {literal(table.name)}").selectExpr(
        *extra_exprs, *typed_columns(table.columns)
    )


def to_wide_rows(
    df: DataFrame, tables: Sequence[Table], *extra_exprs: str
) -> DataFrame:
    """Expand tagged rows into the typed columns of all tables. Columns not in a row's table are null."""

    def build_column_expr(column: Column) -> str:
        index_by_table = {
            t.name: str(t.column_names.index(column.name))
            for t in tables
            if column.name in t.column_names
        }
        text_expr = f"texts[{switch('table_name', index_by_table)}]"
        return f"{cast_to_column_type(text_expr, column.type)} AS {column.name}"

    return df.selectExpr(
        *extra_exprs, *map(build_column_expr, combined_columns(tables))
    )


def with_row_key(df: DataFrame, table: Table) -> DataFrame:
    """Add ``row_key``, the key values concatenated into one string, to a typed table's rows."""
    return df.selectExpr("*", f"{concat_key(table.key)} AS row_key")


def union_tables(
    table_dfs: dict[Table, DataFrame], *passthrough_cols: str
) -> DataFrame:
    """Union typed tables, selecting ``table_name``, ``passthrough_cols`` and then the columns of all tables."""
    columns = combined_columns(table_dfs)

    def align_schema(table: Table, df: DataFrame) -> DataFrame:
        column_exprs = (
            (
                c.name
                if c.name in table.column_names
                else f"CAST(NULL AS {c.type}) AS {c.name}"
            )
            for c in columns
        )
        return df.selectExpr(
            f"{literal(table.name)} AS table_name", *passthrough_cols, *column_exprs
        )

    return reduce(
        DataFrame.union, (align_schema(table, df) for table, df in table_dfs.items())
    )
