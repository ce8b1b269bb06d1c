"""Mappings define the target tables for each document type and the source path of each column.

The README describes the file format; ``mappings/`` contains complete examples.
"""

from __future__ import annotations

import math
import pathlib
import re
from dataclasses import dataclass, replace
from typing import Literal, get_args

import yaml

from keyfold.functions.json_values import COLUMN_TYPES
from keyfold.functions.paths import Path
from keyfold.plans.tables import Column, ForeignKey, Table, optional

GateRule = Literal["entity", "first_match"]
Precedence = Literal["arrival", "time"]

ID_SUFFIX = "_id"
TIME_FIELD = "created_at"

# Metadata stored with every ingested row: which IDs are surrogates, and which write set each value.
INGEST_COLUMNS = optional(
    made_ids="array<string>",
    written_by="array<struct<document_time: timestamp, seq: bigint, item_position: int>>",
)

# Names reserved for the internal columns that operators add alongside a table's columns.
RESERVED_NAMES = frozenset(
    {
        *(
            "seq",
            "table_name",
            "item_position",
            "document_time",
            "entity_id",
            "entity_name",
        ),
        *(
            "record_id",
            "mod_position",
            "mod_type",
            "commit_timestamp",
            "record_timestamp",
            "commit_number",
        ),
        *(
            "made_ids",
            "written_by",
            "before",
            "after",
            "named",
            "action",
            "null",
            "true",
            "false",
        ),
        *("key_bucket", "record_month"),
    }
)


class MappingError(ValueError):
    """Raised when a mapping is invalid."""


@dataclass(frozen=True)
class Field:
    """The source of a column's value. Without a path, the value is always missing."""

    path: Path | None
    is_id: bool = False
    fallback: str | None = None


@dataclass(frozen=True)
class MappedTable:
    """A table and its field mappings for one document type. ``fields`` follows the table's column order."""

    table: Table
    document_type: str
    fields: tuple[Field, ...]
    items_path: Path | None
    write_order: float

    @property
    def name(self) -> str:
        return self.table.name


@dataclass(frozen=True)
class GateKey:
    """A table's watermark key: its ID paths, the array a document needs to use it, and its timestamp path."""

    table_name: str
    paths: tuple[Path, ...]
    needs_items_at: Path | None
    time_path: Path


@dataclass(frozen=True)
class DocumentType:
    """A document type's entity key, timestamp path, and candidate watermark keys in evaluation order."""

    name: str
    entity: GateKey | None
    time_path: Path
    gate_keys: tuple[GateKey, ...]


@dataclass(frozen=True)
class Mapping:
    """Document types and their tables, with the tables in write order.

    ``gate`` controls whether a document is checked against its entity's watermark only, or against the
    first of its tables' watermarks that it can advance. ``precedence`` controls whether the value that
    arrived last or the one with the latest document time is stored. ``pass_over`` lists document types
    on the same topic that this mapping ignores. With ``through_arrays``, an array along the entity or
    timestamp path resolves to its first element, as it always does for other tables' watermarks.
    """

    document_types: tuple[DocumentType, ...]
    mapped_tables: tuple[MappedTable, ...]
    gate: GateRule = "entity"
    precedence: Precedence = "arrival"
    pass_over: tuple[str, ...] = ()
    through_arrays: bool = False

    @property
    def tables(self) -> tuple[Table, ...]:
        return tuple(mapped.table for mapped in self.mapped_tables)

    @property
    def checked_tables(self) -> tuple[Table, ...]:
        """The tables with only the foreign keys that documents can violate: those whose columns they populate."""

        def prune_foreign_keys(mapped: MappedTable) -> Table:
            populated_cols = {
                name
                for name, field in zip(mapped.table.column_names, mapped.fields)
                if field.path or field.is_id
            }
            foreign_keys = tuple(
                fk
                for fk in mapped.table.foreign_keys
                if populated_cols.issuperset(fk.columns)
            )
            return replace(mapped.table, foreign_keys=foreign_keys)

        return tuple(map(prune_foreign_keys, self.mapped_tables))

    def table(self, name: str) -> Table:
        return {table.name: table for table in self.tables}[name]

    def tables_of(self, doc_type: DocumentType) -> list[MappedTable]:
        return [
            mapped
            for mapped in self.mapped_tables
            if mapped.document_type == doc_type.name
        ]

    def only(self, *names: str) -> Mapping:
        """Return a copy restricted to the named tables and their document types."""
        selected_tables = tuple(
            mapped for mapped in self.mapped_tables if mapped.name in names
        )
        type_names = {mapped.document_type for mapped in selected_tables}
        document_types = tuple(
            doc_type for doc_type in self.document_types if doc_type.name in type_names
        )
        return replace(
            self, document_types=document_types, mapped_tables=selected_tables
        )

    def ids_only(self) -> Mapping:
        """Return a copy with only key and ID columns, for operations that need no other values."""

        def prune_columns(mapped: MappedTable) -> MappedTable:
            pairs = zip(mapped.table.columns, mapped.fields)
            selected = {
                column: field
                for column, field in pairs
                if field.is_id or column.name in mapped.table.key
            }
            return replace(
                mapped,
                table=replace(mapped.table, columns=tuple(selected)),
                fields=tuple(selected.values()),
            )

        return replace(
            self, mapped_tables=tuple(map(prune_columns, self.mapped_tables))
        )


def load_mapping(*files: str | pathlib.Path, **settings: str) -> Mapping:
    """Load a mapping from one or more YAML files. ``settings`` override ``gate`` and ``precedence``."""
    configs = [
        yaml.safe_load(pathlib.Path(file).read_text(encoding="utf-8")) or {}
        for file in files
    ]
    merged = {
        "tables": [entry for config in configs for entry in config.get("tables", [])]
    }
    merged["pass_over"] = [
        name for config in configs for name in _parse_names(config.get("pass_over"))
    ]
    for name in ("gate", "precedence", "through_arrays"):
        configured_values = {config[name] for config in configs if name in config}
        if len(configured_values) > 1 and name not in settings:
            raise MappingError(
                f"the files disagree on {name}; choose one of {sorted(configured_values)}"
            )
        if configured_values:
            merged[name] = configured_values.pop()
    return build_mapping({**merged, **settings})


def build_mapping(config: dict) -> Mapping:
    """Build and validate a mapping from a parsed mapping file."""
    entries = [
        _TableEntry(entry)
        for entry in config.get("tables", [])
        if entry.get("enabled", True)
    ]
    by_type: dict[str, list[_TableEntry]] = {}
    for entry in entries:
        by_type.setdefault(entry.document_type, []).append(entry)
    mapped_tables = [
        entry.mapped_table(entry is _get_primary_entry(by_type[entry.document_type]))
        for entry in entries
    ]
    mapping = Mapping(
        document_types=tuple(
            _build_document_type(name, group) for name, group in by_type.items()
        ),
        mapped_tables=tuple(sorted(mapped_tables, key=lambda table: table.write_order)),
        gate=config.get("gate", "entity"),
        precedence=config.get("precedence", "arrival"),
        pass_over=tuple(
            name
            for name in _parse_names(config.get("pass_over"))
            if name not in by_type
        ),
        through_arrays=bool(config.get("through_arrays")),
    )
    _validate_mapping(mapping)
    return mapping


def _get_primary_entry(entries: list[_TableEntry]) -> _TableEntry:
    """Return the entry for the table that identifies a document's entity.

    A missing ``write_order`` is treated as 0 here, although such a table is written last.
    """
    return min(entries, key=lambda table: table.entry.get("write_order", 0))


def _build_document_type(name: str, entries: list[_TableEntry]) -> DocumentType:
    primary = _get_primary_entry(entries)
    default_time_path = primary.entry.get("time_path") or TIME_FIELD
    gate_keys = tuple(
        key for entry in entries if (key := entry.gate_key(default_time_path))
    )
    return DocumentType(
        name,
        primary.gate_key(default_time_path),
        primary.time_path(default_time_path),
        gate_keys,
    )


def _validate_mapping(mapping: Mapping) -> None:
    if not mapping.tables:
        raise MappingError("the mapping has no enabled table")
    if mapping.gate not in get_args(GateRule):
        raise MappingError(f"gate must be one of {get_args(GateRule)}")
    if mapping.precedence not in get_args(Precedence):
        raise MappingError(f"precedence must be one of {get_args(Precedence)}")
    seen_tables: dict[str, Table] = {}
    for table in mapping.tables:
        if table.name.lower() in map(str.lower, seen_tables):
            raise MappingError(f"table {table.name} is declared twice")
        if table.parent:
            parent = seen_tables.get(table.parent)
            if parent is None:
                raise MappingError(
                    f"table {table.name} must be written after its parent {table.parent}"
                )
            if not parent.key or table.key[: len(parent.key)] != parent.key:
                raise MappingError(
                    f"the key of {table.name} must begin with that of {parent.name}"
                )
        seen_tables[table.name] = table
    watermarked_tables = [
        key.table_name
        for doc_type in mapping.document_types
        for key in doc_type.gate_keys
    ]
    for name in watermarked_tables:
        if any(other.startswith(f"{name}_") for other in watermarked_tables):
            raise MappingError(
                f"the marks of {name} could not be told from those of a table named {name}_..."
            )


def _parse_path(text: str | None) -> Path | None:
    return tuple(str(text).split(".")) if text else None


def _parse_names(value: str | list[str] | None) -> tuple[str, ...]:
    """Parse names from a list or a comma-separated string."""
    return tuple(
        name.strip()
        for name in (value.split(",") if isinstance(value, str) else value or ())
    )


def _validate_identifier(name: object, object_type: str) -> str:
    if not isinstance(name, str) or not re.fullmatch(r"[A-Za-z][A-Za-z0-9_]*", name):
        raise MappingError(
            f"{name!r} cannot name a {object_type}: use letters, digits and underscores"
        )
    return name


class _TableEntry:
    """One entry under ``tables`` in a mapping file."""

    def __init__(self, entry: dict):
        self.entry = entry
        self.name = _validate_identifier(entry.get("name"), "table")
        if not entry.get("document_type"):
            raise MappingError(f"table {self.name} has no document_type")
        self.document_type = str(entry["document_type"])
        self.write_order = entry.get("write_order", math.inf)
        self.is_repeated = bool(entry.get("is_repeated"))
        field_specs = entry.get("fields") or []
        if isinstance(field_specs, dict):
            field_specs = [
                {"name": name, **(spec if isinstance(spec, dict) else {"path": spec})}
                for name, spec in field_specs.items()
            ]
        self.fields = {
            field["name"]: field
            for field in field_specs
            if field.get("name") and (field.get("path") or field.get("source"))
        }

    def time_path(self, default_time_path: str) -> Path:
        """Return the configured ``time_path``, else infer it from an untyped time field, else use the default."""
        untyped = (
            []
            if self.is_repeated
            else [name for name, field in self.fields.items() if "type" not in field]
        )
        candidates = sorted(
            (name for name in untyped if TIME_FIELD in name.lower()),
            key=lambda name: name != TIME_FIELD,
        )
        inferred = self.fields[candidates[0]].get("path") if candidates else None
        return _parse_path(self.entry.get("time_path") or inferred or default_time_path)

    def gate_key(self, default_time_path: str) -> GateKey | None:
        key_cols = _parse_names(self.entry.get("primary_key"))
        paths = tuple(
            _parse_path(self.fields.get(name, {}).get("path") or name)
            for name in key_cols
        )
        required_array_path = self.entry.get("gate_needs_items") or (
            self.is_repeated and self.entry.get("repeated_path")
        )
        return (
            GateKey(
                self.name,
                paths,
                _parse_path(required_array_path),
                self.time_path(default_time_path),
            )
            if paths
            else None
        )

    def mapped_table(self, is_primary: bool) -> MappedTable:
        # An untyped time field only supplies the document timestamp. It is stored only if it declares a type.
        stored_fields = {
            name: field
            for name, field in self.fields.items()
            if name != TIME_FIELD or "type" in field
        }
        if not stored_fields:
            raise MappingError(f"table {self.name} has no fields")
        key = self._storage_key(stored_fields, is_primary)
        ordered_fields = [
            stored_fields[name]
            for name in (*key, *(name for name in stored_fields if name not in key))
        ]
        table = Table(
            name=self.name,
            columns=tuple(self._column(field, key) for field in ordered_fields),
            key=key,
            parent=self.entry.get("parent"),
            foreign_keys=tuple(
                ForeignKey(fk["table"], _parse_names(fk["columns"]))
                for fk in self.entry.get("foreign_keys", [])
            ),
            hidden=INGEST_COLUMNS,
        )
        fields = tuple(self._field(field) for field in ordered_fields)
        return MappedTable(
            table, self.document_type, fields, self._items_path(), self.write_order
        )

    def _storage_key(self, stored_fields: dict, is_primary: bool) -> tuple[str, ...]:
        """Return the configured storage key, falling back to the primary key.

        A non-primary table may have many rows per watermark key, so its ID columns are added to the fallback.
        """
        storage_key = _parse_names(self.entry.get("storage_key"))
        primary_key = _parse_names(self.entry.get("primary_key"))
        if not stored_fields.keys() >= set(storage_key):
            raise MappingError(
                f"the storage_key of {self.name} names a column that it lacks"
            )
        id_cols = (
            ()
            if is_primary
            else (
                name
                for name, field in stored_fields.items()
                if self._field(field).is_id
            )
        )
        return storage_key or tuple(
            dict.fromkeys(
                [
                    *(primary_key if stored_fields.keys() >= set(primary_key) else ()),
                    *id_cols,
                ]
            )
        )

    def _items_path(self) -> Path | None:
        if not self.is_repeated:
            return None
        first_path = next(
            (
                _parse_path(field["path"])
                for field in self.fields.values()
                if field.get("path")
            ),
            (),
        )
        items_path = _parse_path(self.entry.get("repeated_path")) or first_path[:1]
        if not items_path:
            raise MappingError(f"repeated table {self.name} needs a repeated_path")
        return items_path

    def _column(self, field: dict, key: tuple[str, ...]) -> Column:
        name = _validate_identifier(field["name"], "column")
        data_type = field.get("type", "string")
        if name.lower() in RESERVED_NAMES:
            raise MappingError(f"{self.name}.{name}: this column name is reserved")
        if data_type not in COLUMN_TYPES:
            raise MappingError(
                f"{self.name}.{name}: the type must be one of {COLUMN_TYPES}"
            )
        if name.endswith(ID_SUFFIX) and data_type != "string":
            raise MappingError(f"{self.name}.{name}: ids are strings")
        return Column(
            name,
            data_type,
            name not in key and field.get("nullable", True),
            field.get("max_length"),
        )

    def _field(self, field: dict) -> Field:
        source = field.get("source")
        if source not in (None, "generated", "none"):
            raise MappingError(
                f"{self.name}.{field['name']}: source must be generated or none"
            )
        if source:
            return Field(path=None, is_id=source == "generated")
        default = field.get("default")
        fallback = (
            (default if isinstance(default, str) else "")
            if field.get("required")
            else None
        )
        return Field(
            _parse_path(field["path"]), field["name"].endswith(ID_SUFFIX), fallback
        )
