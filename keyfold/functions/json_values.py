"""Strict JSON parsing and rules for casting JSON values to column types.

Values are Spark variants, and objects are maps or structs of variants. This distinguishes a missing
field (SQL null) from a field explicitly set to ``null`` (a variant).

Spark's parsers ignore trailing content after the first value. To detect it, the input is parsed as
the first element of an array whose second element must be a random sentinel that producers cannot guess.
"""

from __future__ import annotations

import secrets
from collections.abc import Iterable

from keyfold.functions.numbers import finite_or_null
from keyfold.functions.sql import any_of, array, let, literal, quote_identifier
from keyfold.functions.times import parse_date, parse_timestamp

OBJECT_TYPE = "map<string, variant>"
ARRAY_TYPE = "array<variant>"

COLUMN_TYPES = ("string", "date", "double", "bigint", "boolean", "timestamp")

# The field where from_json reports input that it could not parse with the given schema.
CORRUPT_RECORD_COLUMN = "_unread"
STRICT_OPTIONS = f"map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', '{CORRUPT_RECORD_COLUMN}')"

# from_json loses the JSON type when it reads a value as a string. A string with this prefix may have
# been an object, an array, a fractional number or an infinite number, and needs a further check.
MAYBE_NON_STRING_PATTERN = r'(?:[{\["]|-?\d+\.)'

# Integer and number syntax from the JSON grammar.
_INTEGER_PATTERN = r"-?(?:0|[1-9]\d*)"
_NUMBER_PATTERN = _INTEGER_PATTERN + r"(?:\.\d+)?(?:[eE][+-]?\d+)?"

_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'

_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

_SENTINEL_KEY = f"end_{secrets.token_hex(8)}"
_SENTINEL_ELEMENT = f'{{"{_SENTINEL_KEY}":"."}}'
_NUMBER_TAG = f"number_{secrets.token_hex(8)}:"


def matches_regex(text: str, pattern: str) -> str:
    """Check whether the entire string matches a regular expression."""
    anchored_pattern = literal(rf"\A(?:{pattern})\z")
    return f"{text} RLIKE {anchored_pattern}"


def _parse_variant_with_sentinel(text: str) -> str:
    return f"try_parse_json(concat('[', {text}, ',{_SENTINEL_ELEMENT}]'))"


def is_json(text: str) -> str:
    """Check whether a string is exactly one JSON value."""
    return f"try_variant_get({_parse_variant_with_sentinel(text)}, '$[1].{_SENTINEL_KEY}') IS NOT NULL"


def parse_json(text: str, data_type: str = "variant") -> str:
    """Parse a single JSON value as ``data_type``; null if the input is invalid or has an incompatible type."""
    is_fully_parsed = f"try_variant_get(_framed, '$[1].{_SENTINEL_KEY}') IS NOT NULL"
    value = (
        f"IF({is_fully_parsed}, try_variant_get(_framed, '$[0]', '{data_type}'), NULL)"
    )
    return let("_framed", _parse_variant_with_sentinel(text), value)


def exceeds_parser_limit(text: str) -> str:
    """Check whether JSON exceeds a Spark parser limit: depth 1,000, 1,000 digits, or a 50,000-character field name."""
    without_strings = f"regexp_replace({text}, {literal(_STRING_PATTERN)}, '')"
    brackets = f"translate(regexp_replace({without_strings}, {literal(r'[^\[\]{}]+')}, ''), '{{}}', '[]')"
    for _ in range(8):
        brackets = f"replace({brackets}, '[]', '')"
    limit_patterns = {
        brackets: r"(?<!\[)\[{980}.*?\]{980}",
        without_strings: r"(?<!\d)\d{1001}",
        text: r'"[^"]{50001,}+"\s*:',
    }
    return f"(octet_length({text}) > 1000 AND {any_of(f'{expr} RLIKE {literal(pattern)}' for expr, pattern in limit_patterns.items())})"


def tag_exact_numbers(text: str) -> str:
    """Replace JSON numbers that variant parsing would alter with tagged strings.

    Variants round long integers and cannot distinguish 7.0 from 7. :func:`untag_numbers` restores the numbers.
    """
    lossy_number = r"-?(?:[1-9]\d{18,}+|(?:0|[1-9]\d*+)\.0)"
    number_suffix = r"0*+(?![\d.eE])"
    other_tokens = rf"""(?:[^"\d-]++|{_STRING_PATTERN}|(?!{lossy_number}{number_suffix})[-+.\deE]++)*+"""
    pattern = rf"\G({other_tokens})({lossy_number}){number_suffix}"
    replacement = f'$1"{_NUMBER_TAG}$2"'
    return f"regexp_replace({text}, {literal(pattern)}, {literal(replacement)})"


def untag_numbers(text: str) -> str:
    """Restore the numeric literals tagged by :func:`tag_exact_numbers`."""
    return f"""regexp_replace({text}, '"?{_NUMBER_TAG}([-.0-9]+)"?', {literal("$1")})"""


def is_tagged_number(value: str, pattern: str) -> str:
    """Check whether a value is a number tagged by :func:`tag_exact_numbers` whose text matches ``pattern``."""
    return matches_regex(as_text(value), _NUMBER_TAG + pattern)


def read_framed(text: str, members: Iterable[str] | None = None) -> str:
    """Start a cheaper, two-step object parse. Select the result as a column and pass it to :func:`unwrap_object`.

    If ``members`` is given, the object becomes a struct of only those fields, as variants; other fields are
    validated but not materialized. Otherwise, it becomes a map with string values.
    """
    data_type = "map<string, string>"
    if members is not None:
        data_type = f"struct<{', '.join(f'{quote_identifier(name)}: variant' for name in (*sorted(set(members)), _SENTINEL_KEY))}>"
    schema = literal(f"framed array<{data_type}>, {CORRUPT_RECORD_COLUMN} string")
    return f"""from_json(concat('{{"framed":[', {text}, ',{_SENTINEL_ELEMENT}]}}'), {schema}, {STRICT_OPTIONS})"""


def unwrap_object(column: str) -> str:
    """Extract the object parsed by :func:`read_framed`; null unless the input was exactly one JSON object."""
    is_fully_parsed = f"{column}.{CORRUPT_RECORD_COLUMN} IS NULL AND get({column}.framed, 1)['{_SENTINEL_KEY}'] IS NOT NULL"
    return f"IF({is_fully_parsed}, get({column}.framed, 0), NULL)"


def is_string(value: str) -> str:
    """Check whether a JSON value is a string. Objects are ruled out first, as inferring their schema is expensive."""
    return f"(try_cast({value} AS struct<>) IS NULL AND schema_of_variant({value}) = 'STRING')"


def as_object(value: str) -> str:
    """Cast a JSON object to a map of variants; null for any other value."""
    return f"try_cast({value} AS {OBJECT_TYPE})"


def as_array(value: str) -> str:
    """Cast a JSON array to an array of variants; null for any other value."""
    return f"try_cast({value} AS {ARRAY_TYPE})"


def as_text(value: str) -> str:
    """Return the content of a JSON string, null for JSON null, and compact JSON with sorted keys otherwise."""
    return f"CAST({value} AS string)"


def as_column_text(value: str) -> str:
    """Like :func:`as_text`, but render numbers from :func:`tag_exact_numbers`, and 1e999, as numeric literals."""
    text = as_text(value)
    return f"IF(schema_of_variant({value}) = 'DOUBLE', replace({text}, 'Infinity', '1e999'), {untag_numbers(text)})"


def as_items(value: str) -> str:
    """Normalize a value to an array: keep arrays, wrap non-empty objects, and return an empty array otherwise."""
    return f"""coalesce({as_array(value)},
                        CASE WHEN cardinality({as_object(value)}) > 0 THEN array({value}) END,
                        array())"""


def merge_objects(base: str, overrides: str) -> str:
    """Merge two objects. ``overrides`` takes precedence on duplicate keys and may be null."""
    return f"map_zip_with({base}, coalesce({overrides}, map()), (_name, _base, _winning) -> coalesce(_winning, _base))"


def to_json(value: str) -> str:
    """Serialize a struct or array to JSON, preserving null fields and microsecond timestamp precision."""
    return f"to_json({value}, map('ignoreNullFields', 'false', 'timestampFormat', {literal(_TIMESTAMP_FORMAT)}))"


def json_object(members: Iterable[str]) -> str:
    """Build a JSON object from ``"name":value`` fragments, skipping null fragments."""
    return f"concat('{{', concat_ws(',', {array(members)}), '}}')"


def is_type_mismatch(text: str, column_type: str) -> str:
    """Check whether a value's text is invalid for a column type. Null is always valid, and numbers may be quoted."""
    type_checks = {
        "string": "true",
        "date": f"{parse_date(text)} IS NOT NULL",
        "double": matches_regex(text, _NUMBER_PATTERN),
        "bigint": f"{matches_regex(text, _INTEGER_PATTERN)} AND try_cast({text} AS bigint) IS NOT NULL",
        "boolean": f"{text} IN ('true', 'false')",
        "timestamp": f"{parse_timestamp(text)} IS NOT NULL",
    }
    return f"({text} IS NOT NULL AND NOT ({type_checks[column_type]}))"


def cast_to_column_type(text: str, column_type: str) -> str:
    """Cast an already validated string to ``column_type``."""
    if column_type == "string":
        return text
    value = f"try_cast({text} AS {column_type})"
    return finite_or_null(value) if column_type == "double" else value
