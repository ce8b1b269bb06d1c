"""Extract mapped values from a document's JSON text.

Most documents have the structure the mapping expects, and Spark parses those much faster with a
schema than as variants. Each document is therefore first parsed with a schema derived from the mapping.
Only if the result could differ from the path and value rules (e.g. a section has another type, or a
field has moved to the root) does it fall back to variant parsing, which applies the rules in full.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from contextlib import suppress
from functools import partial

from pyspark.sql import DataFrame

from keyfold.functions.ids import is_valid_id_type
from keyfold.functions.json_values import (
    MAYBE_NON_STRING_PATTERN,
    STRICT_OPTIONS,
    CORRUPT_RECORD_COLUMN,
    as_column_text,
    as_items,
    as_object,
    is_string,
    tag_exact_numbers,
)
from keyfold.functions.paths import Path, with_scoped_paths
from keyfold.functions.sql import any_of, array, let, literal, quote_identifier, switch
from keyfold.functions.text import strip
from keyfold.plans.mapping import MappedTable, Mapping

_NULL_STRING = "CAST(NULL AS string)"

# Path segment that matches every element of an array.
_ARRAY_WILDCARD = None


def extract_rows(
    documents: DataFrame, mapping: Mapping, *passthrough_columns: str
) -> DataFrame:
    """Explode documents into rows with ``passthrough_columns``, ``table_name``, ``item_position`` and ``found``.

    ``found`` holds the values as untrimmed strings. An entry is null if the value is missing or null,
    or if it is an ID with an invalid type.
    """
    text = "CAST(payload AS string)"
    parsed_columns, rows_by_type = [], {}
    for index, doc_type in enumerate(mapping.document_types):
        tables = mapping.tables_of(doc_type)
        rows_by_type[doc_type.name] = _rows_by_rules(text, tables)
        with suppress(_SchemaInferenceError):
            reader = _SchemaReader(tables, f"_document{index}")
            parse_expr = (
                f"from_json({text}, {literal(reader.schema)}, {STRICT_OPTIONS})"
            )
            parsed_columns.append(
                f"IF(document_type = {literal(doc_type.name)}, {parse_expr}, NULL) AS {reader.column}"
            )
            rows_by_type[doc_type.name] = (
                f"IF({reader.doubt()}, {rows_by_type[doc_type.name]}, {reader.rows()})"
            )
    # Build the rows in a projection, where they are compiled; in the generator they would be interpreted.
    # Don't pass the bare column to the generator, or Spark would recompute it to filter out nulls.
    return (
        documents.selectExpr("*", *parsed_columns)
        .selectExpr(
            *passthrough_columns, f"{switch('document_type', rows_by_type)} AS _rows"
        )
        .selectExpr(*passthrough_columns, "inline(coalesce(_rows, array()))")
    )


def _row_struct(mapped: MappedTable, position: str, values_expr: str) -> str:
    return f"named_struct('table_name', {literal(mapped.name)}, 'item_position', {position}, 'found', {values_expr})"


def _field_paths(mapped: MappedTable) -> list[Path]:
    return [field.path for field in mapped.fields if field.path]


def _root_paths(tables: Iterable[MappedTable]) -> list[Path]:
    return [
        path
        for mapped in tables
        for path in ([mapped.items_path] if mapped.items_path else _field_paths(mapped))
    ]


def _rows_by_rules(text: str, tables: Sequence[MappedTable]) -> str:
    def build_row(mapped: MappedTable, position: str, values: dict[Path, str]) -> str:
        values_expr = array(
            values[field.path] if field.path else "CAST(NULL AS variant)"
            for field in mapped.fields
        )
        types_expr = array(
            literal("id" if f.is_id else c.type)
            for c, f in zip(mapped.table.columns, mapped.fields)
        )
        # Keep the quotes on strings in boolean columns, so that "true" is not parsed as a boolean.
        text_expr = f"""CASE WHEN _kind = 'id' AND NOT {is_valid_id_type("_value")} THEN NULL
                        WHEN _kind = 'boolean' AND {is_string("_value")} THEN to_json(_value)
                        ELSE {as_column_text("_value")} END"""
        return _row_struct(
            mapped,
            position,
            f"zip_with({values_expr}, {types_expr}, (_value, _kind) -> {text_expr})",
        )

    def build_table_rows(mapped: MappedTable, values: dict[Path, str]) -> str:
        if not mapped.items_path:
            return array([build_row(mapped, "0", values)])
        item_row = with_scoped_paths(
            "_root",
            _field_paths(mapped),
            partial(build_row, mapped, "_position"),
            item="_item",
        )
        items = let("_items", values[mapped.items_path], as_items("_items"))
        return f"transform({items}, (_item, _position) -> {item_row})"

    def build_all_rows(values: dict[Path, str]) -> str:
        return f"concat({', '.join(build_table_rows(mapped, values) for mapped in tables)})"

    root = as_object(f"try_parse_json({tag_exact_numbers(strip(text))})")
    return let(
        "_root", root, with_scoped_paths("_root", _root_paths(tables), build_all_rows)
    )


class _SchemaInferenceError(Exception):
    """No single schema fits the paths: they index into an array, or define a field in conflicting ways."""


class _SchemaReader:
    """Reads a document parsed into ``column``, assuming every value is at its mapped path.

    An item's path resolves against the root if it shares its first segment with a root path, else against the item.
    """

    def __init__(self, tables: Sequence[MappedTable], column: str):
        self.tables, self.column = tables, column
        self.root_names = {path[0] for path in _root_paths(tables)}
        leaves = {((CORRUPT_RECORD_COLUMN,), "string")}
        for mapped in tables:
            if not _field_paths(mapped) or CORRUPT_RECORD_COLUMN in self.root_names:
                raise _SchemaInferenceError
            for column, path in (
                (c, f.path)
                for c, f in zip(mapped.table.columns, mapped.fields)
                if f.path
            ):
                data_type = "boolean" if column.type == "boolean" else "string"
                leaves.add(
                    (
                        (
                            (*mapped.items_path, _ARRAY_WILDCARD, *path)
                            if self._in_item(mapped, path)
                            else path
                        ),
                        data_type,
                    )
                )
                if mapped.items_path and not self._in_item(mapped, path):
                    leaves.add(
                        ((*mapped.items_path, _ARRAY_WILDCARD, path[0]), "variant")
                    )
                leaves.update(
                    ((name,), "string")
                    for name in {*path, *(mapped.items_path or ())} - self.root_names
                )
        self.schema = _build_schema(leaves)

    def _in_item(self, mapped: MappedTable, path: Path) -> bool:
        return bool(mapped.items_path) and path[0] not in self.root_names

    def _value(self, mapped: MappedTable, path: Path) -> str:
        return f"CAST({_at('_item' if self._in_item(mapped, path) else self.column, path)} AS string)"

    def rows(self) -> str:
        """Return an expression for the document's rows, valid only if no variant fallback is needed."""
        row_arrays = []
        for mapped in self.tables:
            values_expr = array(
                self._value(mapped, field.path) if field.path else _NULL_STRING
                for field in mapped.fields
            )
            if mapped.items_path:
                items = f"coalesce({_at(self.column, mapped.items_path)}, array())"
                row_arrays.append(
                    f"transform({items}, (_item, _position) -> {_row_struct(mapped, '_position', values_expr)})"
                )
            else:
                row_arrays.append(array([_row_struct(mapped, "0", values_expr)]))
        return f"concat({', '.join(row_arrays)})"

    def doubt(self) -> str:
        """Return the fallback predicate, which is true if variant parsing could produce different rows."""
        conditions = [
            f"{self.column}.{CORRUPT_RECORD_COLUMN} IS NOT NULL",
            *self._doubts([t for t in self.tables if not t.items_path]),
        ]
        for mapped in (mapped for mapped in self.tables if mapped.items_path):
            items = _at(self.column, mapped.items_path)
            conditions += self._may_be_in_root(items, mapped.items_path[1:])
            conditions.append(
                f"exists({items}, _item -> {any_of(['_item IS NULL', *self._doubts([mapped])])})"
            )
        return any_of(conditions)

    def _doubts(self, tables: Sequence[MappedTable]) -> Iterator[str]:
        values_by_type = defaultdict(dict)
        for mapped in tables:
            for column, field in (
                (c, f) for c, f in zip(mapped.table.columns, mapped.fields) if f.path
            ):
                value = self._value(mapped, field.path)
                in_item = self._in_item(mapped, field.path)
                values_by_type[column.type][value] = None
                yield from self._may_be_in_root(
                    value, field.path if in_item else field.path[1:]
                )
                if mapped.items_path and not in_item:
                    yield f"{_at('_item', field.path[:1])} IS NOT NULL"
        for values, prefix_pattern in (
            (values_by_type["string"], MAYBE_NON_STRING_PATTERN),
            (values_by_type["double"], '"'),
        ):
            if values:
                yield f"concat_ws('|', '', {', '.join(values)}) RLIKE {literal(f'[|]{prefix_pattern}')}"

    def _may_be_in_root(self, value: str, segments: Path) -> list[str]:
        """Check for a null value with a path segment present in the root. A schema cannot tell null from missing."""
        in_root = " OR ".join(
            f"{_at(self.column, (name,))} IS NOT NULL" for name in segments
        )
        return [f"{value} IS NULL AND ({in_root})"] if segments else []


def _build_schema(leaves: set[tuple[tuple, str]]) -> str:
    """Build a DDL type string from (path, data type) pairs."""
    if any(not path for path, _ in leaves):
        if len(leaves) > 1:
            raise _SchemaInferenceError
        return next(iter(leaves))[1]
    children = defaultdict(set)
    for path, data_type in leaves:
        children[path[0]].add((path[1:], data_type))
    if children.keys() == {_ARRAY_WILDCARD}:
        return f"array<{_build_schema(children[_ARRAY_WILDCARD])}>"
    if any(not name or name.isdecimal() for name in children) or len(
        {name.lower() for name in children}
    ) < len(children):
        raise _SchemaInferenceError
    return f"struct<{', '.join(f'{quote_identifier(name)}: {_build_schema(children[name])}' for name in sorted(children))}>"


def _at(struct_expr: str, path: Path) -> str:
    return struct_expr + "".join(f"[{literal(name)}]" for name in path)
