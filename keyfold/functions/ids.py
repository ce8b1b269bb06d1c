"""ID extraction, surrogate ID generation and key construction."""

from collections.abc import Callable, Sequence

from keyfold.functions.json_values import (
    as_object,
    as_text,
    is_tagged_number,
    untag_numbers,
    tag_exact_numbers,
)
from keyfold.functions.sql import literal
from keyfold.functions.text import strip

KEY_SEPARATOR = "/"

_ID_TYPES = "('STRING', 'BIGINT', 'BOOLEAN')"


def is_valid_id_type(value: str) -> str:
    """Check whether a value parsed with tagged numbers has a valid ID type: string, integer or boolean."""
    return f"(schema_of_variant({value}) IN {_ID_TYPES} AND NOT {is_tagged_number(value, '.*[.]0')})"


def extract_id(root: str, raw_json: str, accessor: Callable[[str], str]) -> str:
    """Extract the trimmed ID from the ``root`` object via ``accessor``; null if missing, blank or of an invalid type.

    A parsed number beyond 64 bits no longer indicates whether it was an integer, so in that case
    the object is reparsed from ``raw_json``.
    """
    value = accessor(root)
    exact_value = accessor(as_object(f"try_parse_json({tag_exact_numbers(raw_json)})"))
    return f"""CASE WHEN schema_of_variant({value}) IN {_ID_TYPES} THEN nullif({strip(as_text(value))}, '')
                    WHEN abs(try_cast({value} AS double)) > 9e18
                    THEN IF({is_tagged_number(exact_value, "[^.]*")}, {untag_numbers(as_text(exact_value))}, NULL) END"""


def made_id(
    table_name: str, column_name: str, item_position: str, entity_id: str, seq: str
) -> str:
    """Generate a deterministic 16-digit hex surrogate for a missing ID.

    The hash is based on the entity rather than the message, so a replayed or updated document matches
    the row it wrote earlier. Only documents without an entity ID fall back to their ``seq``.
    """
    scope_key = f"coalesce(concat('entity ', {entity_id}), concat('message ', {seq}))"
    hash_input = f"concat_ws(' ', {table_name}, {column_name}, CAST({item_position} AS string), {scope_key})"
    return f"substring(sha2({hash_input}, 256), 1, 16)"


def concat_key(values: Sequence[str]) -> str:
    """Concatenate key values into a readable string; null if any value is null."""
    separator = f", {literal(KEY_SEPARATOR)}, "
    return f"concat({separator.join(f'CAST({value} AS string)' for value in values)})"


def watermark_prefix(table_name: str) -> str:
    """Return the prefix of a table's watermark keys as a SQL literal."""
    return literal(f"{table_name}_")


def watermark_key(table_name: str, entity_id: str) -> str:
    """Build the watermark key for a table and entity ID; null if the ID is null."""
    return f"concat({watermark_prefix(table_name)}, {entity_id})"
