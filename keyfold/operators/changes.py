"""Change feed parsing: filter records, flatten their mods and validate them against the table schemas."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from keyfold.functions.json_values import (
    MAYBE_NON_STRING_PATTERN,
    OBJECT_TYPE,
    as_column_text,
    matches_regex,
    is_type_mismatch,
    merge_objects,
    parse_json,
    read_framed,
    unwrap_object,
    untag_numbers,
    tag_exact_numbers,
)
from keyfold.functions.sql import (
    any_of,
    array,
    typed_literal,
    let,
    literal,
    is_in,
    switch,
)
from keyfold.functions.text import is_blank
from keyfold.operators.derive import derive_columns
from keyfold.operators.tagged import column_names, select_table_rows
from keyfold.plans.catalog import HISTORY_SUFFIX
from keyfold.plans.tables import Table
from keyfold.session import configure_session
from keyfold.sources.sizing import repartition_for_parsing

MOD_TYPES = ("INSERT", "UPDATE", "DELETE")
COMMIT_ORDER = ("commit_timestamp", "record_id", "mod_position")
ROW_CHANGE_COLUMNS = (*COMMIT_ORDER, "mod_type", "table_name", "texts", "named")

# Identifiers for the feed's system tables (case-sensitive prefix, case-insensitive names) and the
# columns that mark its partition metadata rows (case-sensitive).
SYSTEM_TABLE_PREFIX = "change_stream_"
SYSTEM_TABLE_NAMES = ("spanner_sys",)
PARTITION_METADATA_FIELDS = (
    "PartitionToken",
    "State",
    "ScheduledAt",
    "RunningAt",
    "FinishedAt",
    "Watermark",
)

IS_SYSTEM = f"""(startswith(table_name, {literal(SYSTEM_TABLE_PREFIX)})
                 OR {is_in("lower(table_name)", SYSTEM_TABLE_NAMES)})"""

# A flattened change's new values merged with its keys, as JSON values. Keys take precedence.
CHANGE_DATA = merge_objects(
    *(
        parse_json(tag_exact_numbers(column), OBJECT_TYPE)
        for column in ("new_values_json", "keys_json")
    )
)
CHANGE_JSON = untag_numbers(f"to_json({CHANGE_DATA})")

_JSON_NULL = r"[ \t\n\r]*null[ \t\n\r]*"


def deduplicate_records(records: DataFrame) -> DataFrame:
    """Deduplicate redelivered records by ``record_id``."""
    return records.dropDuplicates(["record_id"])


def filter_records_by_table(records: DataFrame, tables: Sequence[Table]) -> DataFrame:
    """Filter records to the given tables, matching table names case-insensitively."""
    return records.filter(
        is_in("lower(table_name)", [table.name.lower() for table in tables])
    )


def flatten_mods(records: DataFrame) -> DataFrame:
    """Explode records into one parsed row per mod.

    A mod that is not a data change has a ``defect``: system, blank, bad_json, bookkeeping or bad_keys.
    ``keys`` and ``new_values`` map field names to strings, and ``sent_table`` is the raw table name.
    ``cut_off`` indicates whether an earlier mod in the same record has a mod-level defect.
    """
    configure_session(records.sparkSession)
    envelope_columns = ("record_id", "commit_timestamp", "mod_type")
    cut_off_expr = (
        "(NOT is_system AND _first_defect BETWEEN 1 AND pos) IS TRUE AS cut_off"
    )
    mods = (
        repartition_for_parsing(records, "record_id")
        .selectExpr(
            *envelope_columns,
            "table_name AS sent_table",
            f"{IS_SYSTEM} AS is_system",
            "mods",
        )
        .selectExpr("*", f"{_first_defect_position()} AS _first_defect")
        .selectExpr("* EXCEPT (mods)", "posexplode(mods)")
        .selectExpr(
            "* EXCEPT (pos, col, _first_defect)",
            "pos AS mod_position",
            "col.*",
            cut_off_expr,
        )
    )
    return derive_columns(
        mods,
        {
            "_keys": read_framed("keys_json"),
            "_new_values": read_framed("new_values_json"),
        },
        {"keys": unwrap_object("_keys"), "new_values": unwrap_object("_new_values")},
        {
            "defect": f"IF(is_system, 'system', {_defect_expr('keys_json', 'new_values_json', 'keys', 'new_values')})"
        },
    )


def _defect_expr(
    keys_json: str, new_values_json: str, keys: str, new_values: str
) -> str:
    keys_missing = f"{is_blank(keys_json)} OR {matches_regex(keys_json, _JSON_NULL)}"
    return f"""CASE
        WHEN {new_values} IS NULL THEN IF({is_blank(new_values_json)}, 'blank', 'bad_json')
        WHEN arrays_overlap(map_keys({new_values}), {array(map(literal, PARTITION_METADATA_FIELDS))}) THEN 'bookkeeping'
        WHEN {keys} IS NULL AND NOT ({keys_missing}) THEN 'bad_keys'
    END"""


def _first_defect_position() -> str:
    """Build an expression for the 1-based position of a record's first defective mod, or 0 if there is none.

    The last mod is ignored because no others follow it. Scanning the array parses the earlier mods
    twice, but avoids sorting all parsed mods for a window function.
    """
    raw_json = ("_mod.keys_json", "_mod.new_values_json")
    defect = let(
        "_read",
        array(map(read_framed, raw_json)),
        _defect_expr(*raw_json, unwrap_object("_read[0]"), unwrap_object("_read[1]")),
    )
    mods_except_last = "slice(mods, 1, greatest(size(mods) - 1, 0))"
    return f"array_position(transform({mods_except_last}, _mod -> {defect} IS NOT NULL), true)"


def validate_mods(
    mods: DataFrame, tables: Sequence[Table], any_mod_type: bool = False
) -> DataFrame:
    """Validate flattened mods against the table schemas, converting those of a known table to tagged rows.

    A change's payload is its new values merged with its keys, with keys taking precedence. Adds the
    canonical ``table_name``, ``texts``, ``named`` (whether each column is present in the payload, even
    if null) and ``verdict``: the mod's defect if any, otherwise the first match of no_destination,
    bad_mod_type, null_key and wrong_type, otherwise ok. Strings are neither trimmed nor length-limited.
    """
    canonical_names = typed_literal(
        {table.name.lower(): table.name for table in tables}, "map<string, string>"
    )
    names = column_names(tables)
    fast_path_values = (
        f"transform({names}, _name -> coalesce(keys[_name], new_values[_name]))"
    )
    reparsed_values = let(
        "_data",
        CHANGE_DATA,
        f"transform({names}, _name -> {as_column_text('_data[_name]')})",
    )
    is_present = "_text IS NOT NULL OR map_contains_key(new_values, _name) OR map_contains_key(keys, _name) IS TRUE"
    verdict_expr = f"""CASE
        WHEN defect IS NOT NULL THEN defect
        WHEN table_name IS NULL THEN 'no_destination'
        WHEN NOT {"true" if any_mod_type else is_in("mod_type", MOD_TYPES)} THEN 'bad_mod_type'
        ELSE {switch("table_name", {table.name: _value_verdict_expr(table) for table in tables})}
    END"""
    return derive_columns(
        mods,
        {"table_name": f"{canonical_names}[lower(sent_table)]"},
        {"_given": fast_path_values},
        {"texts": f"IF({_needs_variant_parse(tables)}, {reparsed_values}, _given)"},
        {
            "named": f"zip_with({names}, texts, (_name, _text) -> {is_present})",
            "verdict": verdict_expr,
        },
    )


def _needs_variant_parse(tables: Sequence[Table]) -> str:
    """Build a predicate for mods that must be reparsed as variants because the fast path may be wrong.

    The fast path takes the first of duplicate field names, lets a new value override a null key, and
    serializes objects, arrays and fractional numbers differently.
    """
    prefix_patterns = {"string": MAYBE_NON_STRING_PATTERN, "double": '"'}

    def has_ambiguous_value(table: Table) -> str:
        return any_of(
            f"get(_given, {index}) RLIKE {literal('^' + prefix_patterns[column.type])}"
            for index, column in enumerate(table.columns)
            if column.type in prefix_patterns
        )

    duplicate_checks = (
        f"size(array_distinct(map_keys({column}))) < size({column})"
        for column in ("keys", "new_values")
    )
    ambiguity_check = switch(
        "table_name", {table.name: has_ambiguous_value(table) for table in tables}
    )
    return any_of(
        [
            *duplicate_checks,
            "exists(map_values(keys), _key -> _key IS NULL)",
            ambiguity_check,
        ]
    )


def _value_verdict_expr(table: Table) -> str:
    columns_by_expr = {
        f"get(texts, {index})": column for index, column in enumerate(table.columns)
    }
    has_null_key = any_of(
        f"{expr} IS NULL"
        for expr, column in columns_by_expr.items()
        if column.name in table.key
    )
    has_type_mismatch = any_of(
        is_type_mismatch(expr, column.type) for expr, column in columns_by_expr.items()
    )
    return f"CASE WHEN {has_null_key} THEN 'null_key' WHEN {has_type_mismatch} THEN 'wrong_type' ELSE 'ok' END"


def audit_mods(records: DataFrame, tables: Sequence[Table]) -> DataFrame:
    """Report each mod's verdict, its destination history table, and whether it follows a defective mod in its record."""
    destination_expr = f"IF(verdict = 'system', NULL, concat(lower(sent_table), {literal(HISTORY_SUFFIX)})) AS destination"
    mods = validate_mods(flatten_mods(deduplicate_records(records)), tables)
    return mods.selectExpr(
        "record_id", "mod_position", "verdict", destination_expr, "cut_off"
    )


def get_valid_changes(records: DataFrame, tables: Sequence[Table]) -> DataFrame:
    """Return the valid mods as tagged rows. An invalid mod is skipped without affecting the rest of its record."""
    mods = validate_mods(flatten_mods(records), tables)
    return mods.filter("verdict = 'ok'").selectExpr(*ROW_CHANGE_COLUMNS)


def get_row_changes(records: DataFrame, tables: Sequence[Table]) -> DataFrame:
    """Return the feed's valid, deduplicated changes for the given tables."""
    return get_valid_changes(
        deduplicate_records(filter_records_by_table(records, tables)), tables
    )


def select_table_changes(changes: DataFrame, table: Table) -> DataFrame:
    """Select one table's row changes, with its typed columns."""
    return select_table_rows(changes, table, *COMMIT_ORDER, "mod_type", "named")


def parse_table_changes(records: DataFrame, table: Table) -> DataFrame:
    """Parse raw feed records into typed row changes for one table."""
    return select_table_changes(get_row_changes(records, [table]), table)
