"""Flatten nested documents into table rows according to a mapping."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame

from keyfold.functions.ids import made_id
from keyfold.functions.json_values import is_type_mismatch
from keyfold.functions.sql import any_of, array, literal, is_in, switch
from keyfold.functions.text import strip_each
from keyfold.operators.derive import derive_columns
from keyfold.operators.extract import extract_rows
from keyfold.operators.messages import documents
from keyfold.operators.ordered import (
    with_running_aggregates,
    over_cumulative,
    over_partition,
)
from keyfold.operators.tagged import (
    column_names,
    per_table,
    to_wide_rows,
    max_column_count,
)
from keyfold.plans.mapping import Field, MappedTable, Mapping
from keyfold.plans.tables import Column, Table

# Errors that make a row invalid. The only other error, missing_id, is fixed by generating a surrogate ID.
VIOLATIONS = "array('wrong_type', 'null_key', 'null_value', 'too_long')"

IS_VALID = f"arrays_overlap(flaws, {VIOLATIONS}) IS NOT TRUE"
HAS_ALL_IDS = "array_contains(flaws, 'missing_id') IS NOT TRUE"


def shred(
    documents_df: DataFrame, mapping: Mapping, *passthrough_cols: str
) -> DataFrame:
    """Shred triaged documents into tagged rows.

    The output has ``passthrough_cols``, ``table_name``, ``item_position``, ``texts`` and ``flaws``.
    A document produces one row per flat table of its type, and one row per item for each repeated table.
    Strings are trimmed, missing IDs are replaced with surrogate IDs, and all-null rows are dropped. Rows
    are validated but not rejected: each value's entry in ``flaws`` is missing_id, wrong_type, null_key,
    null_value, too_long or null. All tables are processed in a single pass with no shuffle.
    """
    extracted_df = extract_rows(
        documents_df, mapping, *dict.fromkeys([*passthrough_cols, "seq", "entity_id"])
    )
    cleaning_steps = {"_found": _with_fallbacks(mapping)}, {
        "_texts": strip_each("_found", max_column_count(mapping.tables))
    }
    errors_expr = switch(
        "table_name",
        {
            mapped.name: _validation_errors_expr(mapped)
            for mapped in mapping.mapped_tables
        },
    )
    # In a separate step, the checks would be compiled into one method too large for the JVM to optimize.
    validated_df = derive_columns(
        extracted_df,
        *cleaning_steps,
        {"texts": _with_surrogate_ids(mapping), "flaws": errors_expr},
    )
    tagged_df = validated_df.selectExpr(
        *passthrough_cols, "table_name", "item_position", "texts", "flaws"
    )
    if all(
        any(field.is_id for field in mapped.fields) for mapped in mapping.mapped_tables
    ):
        return tagged_df
    return tagged_df.filter("exists(texts, _text -> _text IS NOT NULL)")


def _with_fallbacks(mapping: Mapping) -> str:
    """Build an expression that fills null extracted values of required fields with their fallbacks."""
    fallbacks = {
        mapped.table: [field.fallback for field in mapped.fields]
        for mapped in mapping.mapped_tables
    }
    if all(
        fallback is None
        for table_fallbacks in fallbacks.values()
        for fallback in table_fallbacks
    ):
        return "found"
    fallbacks_expr = per_table(mapping.tables, fallbacks.get, "array<string>")
    return f"zip_with(found, {fallbacks_expr}, (_found, _fallback) -> coalesce(_found, _fallback))"


def _with_surrogate_ids(mapping: Mapping) -> str:
    """Build an expression that replaces missing IDs in the trimmed values with surrogate IDs."""
    id_flags = {
        mapped.table: [field.is_id for field in mapped.fields]
        for mapped in mapping.mapped_tables
    }
    missing_id_checks = {
        table.name: any_of(
            _is_empty(f"get(_texts, {index})")
            for index, is_id in enumerate(flags)
            if is_id
        )
        for table, flags in id_flags.items()
    }
    is_missing = f"{_is_empty('_text')} AND {per_table(mapping.tables, id_flags.get, 'array<boolean>')}[_i]"
    surrogate_id = made_id(
        "table_name",
        f"{column_names(mapping.tables)}[_i]",
        "item_position",
        "entity_id",
        "seq",
    )
    filled_values = (
        f"transform(_texts, (_text, _i) -> IF({is_missing}, {surrogate_id}, _text))"
    )
    return f"IF({switch('table_name', missing_id_checks)}, {filled_values}, _texts)"


def _is_empty(expr: str) -> str:
    return f"coalesce({expr}, '') = ''"


def _exceeds_length(expr: str, max_length: int) -> str:
    """Build a length check. Byte length is tested first because counting characters requires a scan."""
    return f"octet_length({expr}) > {max_length} AND char_length({expr}) > {max_length}"


def _validation_errors_expr(mapped: MappedTable) -> str:
    def build_error_expr(expr: str, column: Column, field: Field) -> str:
        checks = {
            "missing_id": field.is_id and _is_empty(expr),
            (
                "null_key" if column.name in mapped.table.key else "null_value"
            ): not column.nullable
            and f"{expr} IS NULL",
            "wrong_type": column.type != "string"
            and is_type_mismatch(expr, column.type),
            "too_long": column.max_length is not None
            and _exceeds_length(expr, column.max_length),
        }
        cases = " ".join(
            f"WHEN {check} THEN '{name}'" for name, check in checks.items() if check
        )
        return f"CASE {cases} END" if cases else "CAST(NULL AS string)"

    return array(
        build_error_expr(f"get(_texts, {i})", *pair)
        for i, pair in enumerate(zip(mapped.table.columns, mapped.fields))
    )


def get_count_proxy_tables(mapping: Mapping) -> dict[str, str]:
    """Map each table name to the name of a proxy table with the same row count.

    A flat table with an ID gets exactly one row per document, so all such tables of a document type share a proxy.
    """
    proxies = {table.name: table.name for table in mapping.tables}
    for doc_type in mapping.document_types:
        flat_tables = [
            m.name
            for m in mapping.tables_of(doc_type)
            if not m.items_path and any(f.is_id for f in m.fields)
        ]
        proxies.update((name, flat_tables[0]) for name in flat_tables)
    return proxies


def with_count_weights(df: DataFrame, mapping: Mapping) -> DataFrame:
    """Filter shredded rows to the proxy tables and add ``weight``. A document's weights sum to its row count."""
    weights = Counter(get_count_proxy_tables(mapping).values())
    weight_expr = per_table(mapping.tables, lambda table: weights[table.name], "bigint")
    return df.filter(is_in("table_name", weights)).selectExpr(
        "*", f"{weight_expr} AS weight"
    )


def preview_mapping(messages_df: DataFrame, mapping: Mapping) -> DataFrame:
    """Apply a mapping to every document, without watermark filtering, and return all tables' typed rows together.

    Missing IDs and values of the wrong type are returned as null. ``misfits`` counts the type mismatches.
    """
    position_cols = ("seq", "table_name", "item_position")
    cleaned_values = "zip_with(texts, flaws, (_text, _flaw) -> IF(_flaw IN ('missing_id', 'wrong_type'), NULL, _text))"
    tagged_df = shred(documents(messages_df, mapping), mapping, "seq").selectExpr(
        *position_cols, f"{cleaned_values} AS texts", "flaws"
    )
    return to_wide_rows(
        tagged_df,
        mapping.tables,
        *position_cols,
        "size(filter(flaws, _flaw -> _flaw = 'wrong_type')) AS misfits",
    )


def surrogate_id_columns(table: Table) -> str:
    """Build an array expression listing the columns that have surrogate IDs in a shredded row of the table."""
    names = (
        f"IF(flaws[{i}] = 'missing_id', {literal(name)}, NULL)"
        for i, name in enumerate(table.column_names)
    )
    return f"IF({HAS_ALL_IDS}, array(), array_except({array(names)}, array(NULL)))"


def get_surrogate_ids(df: DataFrame, mapping: Mapping) -> DataFrame:
    """Return one row per surrogate ID generated during shredding. Requires ``seq`` and ``entity_id`` columns."""
    position_cols = ("seq", "table_name", "item_position")
    missing_ids_df = df.selectExpr("*", "posexplode(flaws) AS (_i, _flaw)").filter(
        "_flaw = 'missing_id'"
    )
    names = column_names(mapping.tables)
    return missing_ids_df.selectExpr(
        *position_cols,
        f"{names}[_i] AS column_name",
        "entity_id",
        "texts[_i] AS made_id",
    )


def rank_writes(df: DataFrame, mapping: Mapping) -> DataFrame:
    """Rank each entity's rows in write order: parent tables first, then oldest first.

    Adds ``apply_rank``, starting at 1 for each ``entity_name``, and ``group_size``. The rows stay flat
    because a single entity may have too many to collect into an array.
    """
    ranked_df = with_running_aggregates(
        df.selectExpr(
            "*",
            f"{per_table(mapping.tables, mapping.tables.index, 'int')} AS _write_order",
        ),
        ["entity_name"],
        ["_write_order", "document_time", "seq", "item_position"],
        apply_rank=over_cumulative("sum", "1L"),
        group_size=over_partition("sum", "1L"),
    )
    return ranked_df.drop("_write_order")
