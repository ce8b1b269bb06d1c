"""Format conversations with any chat template and compute the spans for loss masking.

A template is an opaque function from turns to text. Successive prefixes of a conversation are
rendered, and a turn's span is the text it appends to the previous output. If an output does not
start with the previous one, the template rewrites history.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Callable, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from keyfold.llm.corpus import checkpoint_and_cleanup, text_or_empty
from keyfold.operators.joins import lookup_join
from keyfold.operators.ordered import over_preceding, with_running_aggregates
from keyfold.session import limit_arrow_batch_size

MAX_TURNS = 64


class Turn(NamedTuple):
    role: str
    text: str


Template = Callable[[Sequence[Turn]], str]

_OFFSET_FIELDS = [
    (name, pa.int64()) for name in ("start", "end", "text_start", "text_end")
]
_SPAN_TYPE = pa.struct([("role", pa.string()), *_OFFSET_FIELDS, ("loss", pa.bool_())])
_EXAMPLE_TYPE = pa.struct(
    [
        ("formatted", pa.string()),
        ("spans", pa.list_(_SPAN_TYPE)),
        ("rewrites_history", pa.bool_()),
    ]
)


class BracketTemplate:
    """A chat template using ``[SYS] text [/SYS]``, ``[INST] text [/INST]`` and ``<s>text</s>`` for replies.

    Other roles are rendered as replies prefixed with ``[ROLE] name [/ROLE]``. A control token inside a
    text or role is escaped with a backslash after its first character, even if it already has
    backslashes there. All other text is unchanged, and :meth:`parse` is the exact inverse.
    """

    _MARKS = {
        "system": ("[SYS] ", " [/SYS]"),
        "user": ("[INST] ", " [/INST]"),
        "assistant": ("<s>", "</s>"),
    }
    _CONTROL = r"(<(?=\\*/?s>)|\[(?=\\*/?(?:SYS|INST|ROLE)\]))"
    _TURN = re.compile(
        r"(?s)\[SYS\] (?P<system>.*?) \[/SYS\]|\[INST\] (?P<user>.*?) \[/INST\]"
        r"|(?:\[ROLE\] (?P<role>.*?) \[/ROLE\])?<s>(?P<assistant>.*?)</s>"
    )

    def __call__(self, turns: Sequence[Turn]) -> str:
        return "".join(map(self._render, turns))

    def _render(self, turn: Turn) -> str:
        prefix, suffix = self._MARKS.get(turn.role) or (
            f"[ROLE] {self.escape(turn.role)} [/ROLE]<s>",
            "</s>",
        )
        return prefix + self.escape(turn.text) + suffix

    def escape(self, text: str) -> str:
        return (
            re.sub(self._CONTROL, r"\1\\", text) if "<" in text or "[" in text else text
        )

    def unescape(self, text: str) -> str:
        return re.sub(self._CONTROL + r"\\", r"\1", text) if "\\" in text else text

    def parse(self, formatted: str) -> list[Turn]:
        """Parse rendered text back into turns."""
        return [
            Turn(
                (
                    match.lastgroup
                    if match["role"] is None
                    else self.unescape(match["role"])
                ),
                self.unescape(match[match.lastgroup]),
            )
            for match in self._TURN.finditer(formatted)
        ]


def format_conversations(
    turns: DataFrame,
    template: Template,
    loss_roles: Sequence[str] = ("assistant",),
    max_turns: int = MAX_TURNS,
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text`` as training examples.

    Returns ``conv_id``, ``part``, ``is_whole``, the ``formatted`` text, ``rewrites_history``, and
    ``spans``. Each span holds a turn's ``role``, its offsets (``start``, ``end``), the offsets of its text
    (``text_start``, ``text_end``; all in code points) and whether that text counts toward the ``loss``.
    Conversations longer than ``max_turns`` are split into consecutive parts, one example each, which
    bounds the conversation length a task must hold without dropping any turns.

    Null roles and texts are treated as empty, and text is never truncated. Rows are ordered by ``turn``
    (nulls last), then role, then text; duplicate rows count as separate turns. Rows with a null
    ``conv_id`` form one conversation. Other columns are ignored, and empty input yields empty output.
    """
    role, text = (text_or_empty(name).alias(name) for name in ("role", "text"))
    entries_df = limit_arrow_batch_size(turns).select(
        "conv_id", F.struct(F.isnull("turn"), "turn", role, text).alias("entry")
    )
    oversized_ids = checkpoint_and_cleanup(
        entries_df.groupBy("conv_id")
        .count()
        .where(F.col("count") > max_turns)
        .select("conv_id")
    )
    parts = lookup_join(entries_df, oversized_ids, ["conv_id"], "left_anti").selectExpr(
        "*", "0L AS part", "true AS is_whole"
    )
    if not oversized_ids.isEmpty():
        ranked = with_running_aggregates(
            lookup_join(entries_df, oversized_ids, ["conv_id"], "left_semi"),
            ["conv_id"],
            ["entry"],
            rank=over_preceding("sum", "1L"),
        )
        parts = parts.union(
            ranked.selectExpr("conv_id", "entry", f"rank DIV {max_turns}", "false")
        )

    @F.arrow_udf(from_arrow_type(_EXAMPLE_TYPE))
    def render(conversations: pa.Array) -> pa.Array:
        turn_lists = (
            [Turn(entry["role"], entry["text"]) for entry in entries]
            for entries in conversations.to_pylist()
        )
        return pa.array(
            [locate_turns(template, turn_list, loss_roles) for turn_list in turn_lists],
            _EXAMPLE_TYPE,
        )

    grouped = parts.groupBy("conv_id", "part", "is_whole").agg(
        F.sort_array(F.collect_list("entry")).alias("entries")
    )
    return grouped.select(
        "conv_id", "part", "is_whole", F.inline(F.array(render("entries")))
    )


def locate_turns(
    template: Template, turns: list[Turn], loss_roles: Sequence[str]
) -> tuple[str, list[tuple], bool]:
    """Return the rendered text, each turn's span, and whether rendering a turn changed earlier output.

    If it did, offsets from the prefixes do not apply to the final output. Each turn's text is then located
    in the final output instead, and its span runs from the end of the previous text to the end of its own.
    """
    formatted, spans, rewrites_history = "", [], False
    for num_turns in range(1, len(turns) + 1):
        previous = formatted
        formatted = template(turns[:num_turns])
        rewrites_history = rewrites_history or not formatted.startswith(previous)
        if not rewrites_history:
            text_span = _find_text_span(
                template, turns[:num_turns], num_turns - 1, formatted
            ) or (len(formatted), len(formatted))
            spans.append((len(previous), len(formatted), *text_span))
    if rewrites_history:
        spans, start = [], 0
        for index in range(len(turns)):
            text_span = _find_text_span(template, turns, index, formatted) or (
                start,
                start,
            )
            end = max(start, text_span[1]) if index < len(turns) - 1 else len(formatted)
            spans.append((start, end, *text_span))
            start = end
    return (
        formatted,
        [
            (turn.role, *span, turn.role in loss_roles)
            for turn, span in zip(turns, spans)
        ],
        rewrites_history,
    )


def _find_text_span(
    template: Template, turns: list[Turn], index: int, formatted: str
) -> tuple[int, int] | None:
    """Locate a turn's text by substituting two placeholders and finding the unchanged prefix and suffix."""
    first, second = (
        template(
            [
                *turns[:index],
                turns[index]._replace(text=placeholder),
                *turns[index + 1 :],
            ]
        )
        for placeholder in "xy"
    )
    if first == second:
        return None
    start = min(
        _common_prefix_length(first, second), _common_prefix_length(first, formatted)
    )
    suffix_length = min(
        _common_prefix_length(first[::-1], other[start:][::-1])
        for other in (second, formatted)
    )
    return start, len(formatted) - suffix_length


def _common_prefix_length(first: str, second: str) -> int:
    lengths = range(1, min(len(first), len(second)) + 1)
    return bisect_left(
        lengths, True, key=lambda length: not second.startswith(first[:length])
    )
