"""Table definitions: columns, keys, parents and constraints. Operators enforce these because Parquet does not."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import asdict, dataclass


@dataclass(frozen=True)
class Column:
    name: str
    type: str = "string"
    nullable: bool = True
    max_length: int | None = None


@dataclass(frozen=True)
class ForeignKey:
    """Columns whose non-null values must exist in the same-named columns of the referenced table."""

    table: str
    columns: tuple[str, ...]


@dataclass(frozen=True)
class Table:
    """A keyed table, or an append-only log if it has no key.

    Key columns come first, and a child table's key starts with its parent's key. ``hidden`` columns
    hold internal job metadata, stored with the rows and read only on request. A log's files are either
    partitioned by ``partition_by`` and sorted by ``cluster_by``, or cover successive ranges of the
    ``ordered_by`` column. A large keyed table is bucketed by a hash of ``bucket_by``, which defaults
    to the full key so that one customer's rows do not cause bucket skew.
    """

    name: str
    columns: tuple[Column, ...]
    key: tuple[str, ...] = ()
    parent: str | None = None
    foreign_keys: tuple[ForeignKey, ...] = ()
    hidden: tuple[Column, ...] = ()
    partition_by: tuple[str, ...] = ()
    cluster_by: tuple[str, ...] = ()
    ordered_by: str | None = None
    bucket_by: tuple[str, ...] | None = None

    def __post_init__(self) -> None:
        if self.column_names[: len(self.key)] != self.key:
            raise ValueError(
                f"table {self.name}: the columns must begin with the key {self.key}"
            )

    @property
    def column_names(self) -> tuple[str, ...]:
        return tuple(column.name for column in self.columns)

    @property
    def bucket_key(self) -> tuple[str, ...]:
        return self.key if self.bucket_by is None else self.bucket_by

    @property
    def value_columns(self) -> tuple[Column, ...]:
        return self.columns[len(self.key) :]

    @property
    def value_names(self) -> tuple[str, ...]:
        return self.column_names[len(self.key) :]

    def to_dict(self) -> dict:
        return asdict(self)

    @classmethod
    def from_dict(cls, data: dict) -> Table:
        return cls(
            name=data["name"],
            columns=tuple(Column(**column) for column in data["columns"]),
            key=tuple(data["key"]),
            parent=data["parent"],
            foreign_keys=tuple(
                ForeignKey(fk["table"], tuple(fk["columns"]))
                for fk in data["foreign_keys"]
            ),
            hidden=tuple(Column(**column) for column in data["hidden"]),
            partition_by=tuple(data["partition_by"]),
            cluster_by=tuple(data["cluster_by"]),
            ordered_by=data.get("ordered_by"),
            bucket_by=(
                None if data.get("bucket_by") is None else tuple(data["bucket_by"])
            ),
        )


def optional(**types: str) -> tuple[Column, ...]:
    """Create nullable columns from ``name=type`` arguments."""
    return tuple(Column(name, data_type) for name, data_type in types.items())


def required(**types: str) -> tuple[Column, ...]:
    """Create non-nullable columns from ``name=type`` arguments."""
    return tuple(
        Column(name, data_type, nullable=False) for name, data_type in types.items()
    )


def schema_ddl(columns: Iterable[Column]) -> str:
    """Return the columns as a DDL schema string for Spark readers."""
    return ", ".join(f"{column.name} {column.type}" for column in columns)


def ancestors(table: Table, tables: Iterable[Table]) -> list[Table]:
    """Return a table's ancestors, nearest first, stopping when a parent is not in ``tables``."""
    by_name = {other.name: other for other in tables}
    ancestor_tables = []
    while table.parent in by_name:
        table = by_name[table.parent]
        ancestor_tables.append(table)
    return ancestor_tables


def combined_columns(tables: Iterable[Table]) -> list[Column]:
    """Return the columns of all tables, deduplicated by name, with key columns before value columns."""
    tables = list(tables)
    key_columns = [
        column for table in tables for column in table.columns[: len(table.key)]
    ]
    value_columns = [column for table in tables for column in table.value_columns]
    combined: dict[str, Column] = {}
    for column in key_columns + value_columns:
        if combined.setdefault(column.name, column).type != column.type:
            raise ValueError(
                f"column {column.name} has different types in different tables"
            )
    return list(combined.values())
