"""Helpers for building Spark SQL expressions."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from datetime import date, datetime


def literal(value: str | int | float | bool | date | datetime | None) -> str:
    """Convert a Python value to a SQL literal. Datetimes must be timezone-aware."""
    if value is None:
        return "NULL"
    if isinstance(value, datetime):
        if value.tzinfo is None:
            raise ValueError(f"{value} has no time zone")
        return f"TIMESTAMP '{value.isoformat()}'"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, str):
        return "'" + "".join(_escape(character) for character in value) + "'"
    return json.dumps(value)


def _escape(character: str) -> str:
    if character in "'\\":
        return "\\" + character
    # Spark substitutes ${...} variables before parsing, so the dollar sign is escaped too.
    if character == "$" or (not character.isprintable() and ord(character) <= 0xFFFF):
        return f"\\u{ord(character):04x}"
    return character


def quote_identifier(name: str) -> str:
    """Quote an arbitrary string as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def typed_literal(value: object, data_type: str) -> str:
    """Build a nested constant of the given type. Spark constant-folds it into a single literal."""
    return f"from_json({literal(json.dumps(value))}, {literal(data_type)})"


def array(items: Iterable[str]) -> str:
    return f"array({', '.join(items)})"


def struct(items: Iterable[str]) -> str:
    return f"struct({', '.join(items)})"


def any_of(conditions: Iterable[str]) -> str:
    """Check whether any condition is true. Uses a flat CASE because long OR chains are slow to optimize."""
    when_clauses = " ".join(
        f"WHEN {condition} THEN true" for condition in dict.fromkeys(conditions)
    )
    return f"CASE {when_clauses} ELSE false END" if when_clauses else "false"


def is_in(value: str, choices: Iterable[str]) -> str:
    """Check whether ``value`` equals one of the given strings."""
    in_list = ", ".join(literal(choice) for choice in choices)
    return f"{value} IN ({in_list})" if in_list else "false"


def switch(selector: str, branches: Mapping[str, str]) -> str:
    """Build a CASE expression that returns the branch matching ``selector``, or null if none matches."""
    when_clauses = " ".join(
        f"WHEN {literal(value)} THEN {branch}" for value, branch in branches.items()
    )
    return f"CASE {selector} {when_clauses} END"


def let(name: str, value: str, body: str) -> str:
    """Bind ``name`` to ``value`` within ``body``, so that ``value`` is evaluated only once."""
    return f"transform(array({value}), {name} -> {body})[0]"
