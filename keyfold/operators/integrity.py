"""Check and enforce declared integrity constraints across entire tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyfold.functions.ids import concat_key
from keyfold.functions.sql import literal
from keyfold.operators.joins import lookup_join, union_all
from keyfold.plans.tables import ForeignKey, Table, ancestors

TableFrames = dict[Table, DataFrame]


def _foreign_keys(table: Table, tables: Sequence[Table]) -> list[ForeignKey]:
    parent_fks = [
        ForeignKey(parent.name, parent.key) for parent in ancestors(table, tables)[:1]
    ]
    return parent_fks + list(table.foreign_keys)


def find_foreign_key_violations(table_dfs: TableFrames) -> DataFrame:
    """Return one row per foreign key violation, including missing parent rows.

    The columns are ``child_table``, ``row_key``, ``parent_table`` and ``missing_key``. A key containing
    a null is not a violation. Duplicate rows are reported once.
    """
    dfs_by_name = {table.name: df for table, df in table_dfs.items()}

    def find_violations(table: Table, fk: ForeignKey) -> DataFrame:
        child_keys = (
            table_dfs[table]
            .selectExpr(*dict.fromkeys(table.key + fk.columns))
            .dropna(subset=fk.columns)
        )
        parent_keys = dfs_by_name[fk.table].selectExpr(*fk.columns).distinct()
        return (
            lookup_join(child_keys, parent_keys, fk.columns, "left_anti")
            .distinct()
            .selectExpr(
                f"{literal(table.name)} AS child_table",
                f"{concat_key(table.key)} AS row_key",
                f"{literal(fk.table)} AS parent_table",
                f"{concat_key(fk.columns)} AS missing_key",
            )
        )

    return union_all(
        find_violations(table, fk)
        for table in table_dfs
        for fk in _foreign_keys(table, list(table_dfs))
    )


def find_duplicate_keys(table_dfs: TableFrames) -> DataFrame:
    """Return one row per duplicated value of a primary key or of columns referenced by a foreign key.

    ``row_count`` counts the rows with that value and ``distinct_rows`` the distinct ones, so 1 means exact duplicates.
    """
    foreign_keys = dict.fromkeys(fk for table in table_dfs for fk in table.foreign_keys)

    def find_duplicates(table: Table, key_name: str, key: Sequence[str]) -> DataFrame:
        return (
            table_dfs[table]
            .groupBy(*table.column_names)
            .agg(F.expr("count(*) AS _copies"))
            .groupBy(*key)
            .agg(
                F.expr("sum(_copies) AS row_count"), F.expr("count(*) AS distinct_rows")
            )
            .filter("row_count > 1")
            .selectExpr(
                f"{literal(table.name)} AS table_name",
                f"{literal(key_name)} AS key_name",
                f"{concat_key(key)} AS key_value",
                "row_count",
                "distinct_rows",
            )
        )

    checks = [(table, "primary", table.key) for table in table_dfs] + [
        (table, ",".join(fk.columns), fk.columns)
        for table in table_dfs
        for fk in foreign_keys
        if fk.table == table.name and fk.columns != table.key
    ]
    return union_all(find_duplicates(*check) for check in checks)


def with_missing_ancestor(table_dfs: TableFrames) -> TableFrames:
    """Add ``missing_table`` and ``levels_up``, which identify each row's nearest missing ancestor.

    Both are null if all ancestors exist. Each table is joined only to its parent, whose own result
    propagates to its children.
    """
    results: dict[str, DataFrame] = {}
    for table in sorted(table_dfs, key=lambda table: len(ancestors(table, table_dfs))):
        df = table_dfs[table]
        if not table.parent:
            results[table.name] = df.selectExpr(
                "*", "string(NULL) AS missing_table", "int(NULL) AS levels_up"
            )
            continue
        parent = ancestors(table, table_dfs)[0]
        parent_df = results[parent.name].selectExpr(
            *parent.key, "struct(missing_table, levels_up) AS _parent"
        )
        results[table.name] = lookup_join(df, parent_df, parent.key).selectExpr(
            *df.columns,
            f"IF(_parent IS NULL, {literal(parent.name)}, _parent.missing_table) AS missing_table",
            "IF(_parent IS NULL, 1, _parent.levels_up + 1) AS levels_up",
        )
    return {table: results[table.name] for table in table_dfs}


def flag_cascade_deletes(table_dfs: TableFrames, deletions: TableFrames) -> TableFrames:
    """Add ``deleted_with``: the topmost table whose deletes cascade to the row, or null if it is not deleted.

    ``deletions`` holds the keys to delete per table. A key is prefixed by the keys of all its
    ancestors, so rows are matched directly, even if intermediate rows are missing.
    """
    delete_keys = {
        table: keys.selectExpr(
            *table.key, f"{literal(table.name)} AS _by_{table.name}"
        ).distinct()
        for table, keys in deletions.items()
    }

    def flag_deletes(table: Table, df: DataFrame) -> DataFrame:
        delete_sources = [
            source
            for source in reversed([table, *ancestors(table, table_dfs)])
            if source in delete_keys
        ]
        joined = df
        for source in delete_sources:
            joined = lookup_join(joined, delete_keys[source], source.key)
        causes = [
            *(f"_by_{source.name}" for source in delete_sources),
            "CAST(NULL AS string)",
        ]
        return joined.selectExpr(
            *df.columns, f"coalesce({', '.join(causes)}) AS deleted_with"
        )

    return {table: flag_deletes(table, df) for table, df in table_dfs.items()}
