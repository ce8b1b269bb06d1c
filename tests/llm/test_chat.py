"""Tests for chat formatting. All conversations are synthetic."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from keyfold.llm.chat import BracketTemplate, Turn, format_conversations, locate_turns
from tests.llm.support import LONG_TEXT, frame, with_conflicting_columns
from tests.support import collect_sorted_tuples

TURNS_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    }
)
TEMPLATE = BracketTemplate()

FRAGMENTS = [
    "<s>",
    "</s>",
    "[INST]",
    " [/INST]",
    "[SYS] ",
    "[/SYS]",
    "[ROLE] ",
    " [/ROLE]",
    "INST]",
    *"<[\\/s> xy\né",
]
ADVERSARIAL_TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=8).map("".join)
ROLES = st.sampled_from(["system", "user", "assistant"]) | ADVERSARIAL_TEXTS


def get_span_texts_and_rewrite_flag(template, turns):
    formatted, spans, rewrites_history = locate_turns(
        template, [Turn(*turn) for turn in turns], ["assistant"]
    )
    assert "".join(formatted[start:end] for _, start, end, *_ in spans) == formatted
    return [formatted[start:end] for *_, start, end, _ in spans], rewrites_history


@settings(deadline=None, max_examples=400)
@given(st.lists(st.builds(Turn, ROLES, ADVERSARIAL_TEXTS), min_size=1, max_size=5))
def test_turns_round_trip_through_formatted_text_and_spans(turns):
    assert TEMPLATE.parse(TEMPLATE(turns)) == turns
    texts, rewrites_history = get_span_texts_and_rewrite_flag(TEMPLATE, turns)
    assert (
        list(map(TEMPLATE.unescape, texts)) == [turn.text for turn in turns]
        and not rewrites_history
    )


def test_locates_spans_when_template_transforms_text():
    def template(turns):
        return "<bos>" + "".join(
            f"<{turn.role}>{turn.text.strip().upper()}<end>" for turn in turns
        )

    assert get_span_texts_and_rewrite_flag(
        template, [("user", " user "), ("assistant", "x<end>")]
    ) == (["USER", "X<END>"], False)


def test_flags_history_rewrite_when_template_drops_earlier_reasoning():
    def template(turns):
        texts = [turn.text.rpartition("</think>")[2] for turn in turns[:-1]] + [
            turns[-1].text
        ]
        return "".join(
            f"<{turn.role}>{text}\n"
            for turn, text in zip(turns, texts)
            if turn.role != "system"
        )

    turns = [
        ("system", "s"),
        ("user", "q"),
        ("assistant", "hm</think>a"),
        ("user", "r"),
        ("assistant", "so</think>b"),
    ]
    assert get_span_texts_and_rewrite_flag(template, turns[:3]) == (
        ["", "q", "hm</think>a"],
        False,
    )
    assert get_span_texts_and_rewrite_flag(template, turns) == (
        ["", "q", "a", "r", "so</think>b"],
        True,
    )


def test_handles_nulls_ties_duplicates_and_conflicting_columns(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        *[(1, 1, "assistant", None)] * 2,
    ]
    turns_df = with_conflicting_columns(
        frame(spark, [*rows, (None, 0, None, LONG_TEXT)], TURNS_SCHEMA)
    )
    null_id_row, valid_id_row = collect_sorted_tuples(
        format_conversations(turns_df, TEMPLATE), "conv_id", "formatted", "spans.loss"
    )
    assert TEMPLATE.parse(null_id_row[1]) == [("", LONG_TEXT)]
    assert (
        valid_id_row[1]
        == "[INST] a [/INST][INST] b [/INST]<s></s><s></s>[INST] last [/INST]"
    )
    assert valid_id_row[2] == [False, False, True, True, False]


def test_splits_long_conversation_without_dropping_turns(spark):
    turns = [Turn(("user", "assistant")[n % 2], f"text {n}") for n in range(10)]
    rows = [(1, n * n, *turn) for n, turn in enumerate(turns)] + [
        (2, 0, "user", "short")
    ]
    examples_df = format_conversations(
        frame(spark, rows[::-1], TURNS_SCHEMA), TEMPLATE, max_turns=4
    )
    *parts, unsplit_row = collect_sorted_tuples(
        examples_df, "conv_id", "part", "is_whole", "formatted"
    )
    assert parts == [
        (1, part, False, TEMPLATE(turns[4 * part :][:4])) for part in range(3)
    ]
    assert unsplit_row == (2, 0, True, "[INST] short [/INST]")


def test_empty_input_returns_no_rows(spark):
    assert format_conversations(frame(spark, [], TURNS_SCHEMA), TEMPLATE).isEmpty()
