"""Split a JSON array into elements, preserving the source text of each.

Spark's built-in JSON functions cannot do this: they round and reformat numbers, and reject the
entire input if a single element is nested too deeply.
"""

from __future__ import annotations

import json
import re
import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Serialize this module with each task so that executors do not need keyfold installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_WHITESPACE_PATTERN = re.compile(r"[ \t\n\r]*")
_SPLIT_RESULT_TYPE = pa.struct(
    [("elements", pa.list_(pa.string())), ("reason", pa.string())]
)


def split_array(text: str, done: str | None = None) -> Column:
    """Split the JSON array in column ``text``, returning a struct with its ``elements`` or a failure ``reason``.

    The reason is bad_utf8 (null input), bad_json or not_array. If ``done`` is given, it replaces
    any element that is an object containing only ``"done": true``.
    """

    @F.arrow_udf("elements array<string>, reason string")
    def split(batch: pa.Array) -> pa.Array:
        return pa.array(
            [_split_array(scalar.as_py(), done) for scalar in batch], _SPLIT_RESULT_TYPE
        )

    return split(text)


def _split_array(
    text: str | None, done: str | None
) -> tuple[list[str] | None, str | None]:
    if text is None:
        return None, "bad_utf8"
    scanner, elements = _JsonScanner(text), []
    try:
        if not scanner.takes("["):
            scanner.value()
            return None, "not_array" if scanner.at == len(text) else "bad_json"
        while not scanner.takes("]"):
            if elements:
                scanner.expect(",")
            start, value = scanner.at, scanner.value()
            is_sentinel = (
                done
                and isinstance(value, dict)
                and len(value) == 1
                and value.get("done") is True
            )
            elements.append(done if is_sentinel else text[start : scanner.at].rstrip())
    except ValueError:
        return None, "bad_json"
    return (elements, None) if scanner.at == len(text) else (None, "bad_json")


class _JsonScanner:
    """A cursor over a JSON string that skips whitespace. Raises ValueError on malformed JSON."""

    def __init__(self, text: str):
        self._text = text
        self.at = _WHITESPACE_PATTERN.match(text).end()
        # Numbers are only skipped, so they need no conversion. Using int rejects NaN and Infinity.
        self._decode = json.JSONDecoder(
            parse_int=len, parse_float=len, parse_constant=int
        ).raw_decode

    def takes(self, token: str) -> bool:
        if matched := self._text.startswith(token, self.at):
            self.at = _WHITESPACE_PATTERN.match(self._text, self.at + 1).end()
        return matched

    def expect(self, token: str) -> None:
        if not self.takes(token):
            raise ValueError(f"expected {token}")

    def value(self) -> object:
        """Consume and return the next value, or return None if its nesting exceeds Python's recursion limit."""
        try:
            value, end = self._decode(self._text, self.at)
        except RecursionError:
            return self._pass_deep_value()
        self.at = _WHITESPACE_PATTERN.match(self._text, end).end()
        return value

    def _pass_deep_value(self) -> None:
        bracket_stack = []
        while True:
            new_closing_bracket = (
                "]" if self.takes("[") else "}" if self.takes("{") else None
            )
            if new_closing_bracket:
                bracket_stack.append(new_closing_bracket)
            else:
                self.value()
            while bracket_stack and self.takes(bracket_stack[-1]):
                bracket_stack.pop()
                new_closing_bracket = None
            if not bracket_stack:
                return
            if not new_closing_bracket:
                self.expect(",")
            if bracket_stack[-1] == "}":
                if not self._text.startswith('"', self.at):
                    raise ValueError("expected a name")
                self.value()
                self.expect(":")
