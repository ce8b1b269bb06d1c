import hashlib

import pytest

from keyfold.llm.exact import drop_exact_duplicates, flag_exact_duplicates
from tests.llm.support import LONG_TEXT, frame, with_conflicting_columns
from tests.support import collect_sorted_tuples

# A published pair of texts with the same MD5 digest.
MD5_COLLISION_TEXTS = [
    f"TEXTCOLLBYfGiJUETHQ4h{letter}cKSMd5zYpgqf1YRDhkmxHkhPWptrkoyz28wnI9V0aHeAuaKnak"
    for letter in "AE"
]


def marks(spark, rows, **options):
    return collect_sorted_tuples(
        flag_exact_duplicates(frame(spark, rows), **options),
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
    )


@pytest.mark.parametrize("keep, keeper", [("smallest", 1), ("largest", 3)])
def test_keeps_one_document_per_duplicate_group(spark, keep, keeper):
    rows = [
        (3, LONG_TEXT),
        (1, LONG_TEXT),
        (2, LONG_TEXT),
        (4, LONG_TEXT + " "),
        (5, LONG_TEXT.upper()),
    ]
    expected_duplicates = [
        (doc_id, keeper, 3, doc_id == keeper) for doc_id in (1, 2, 3)
    ]
    assert marks(spark, rows, keep=keep) == [
        *expected_duplicates,
        (4, 4, 1, True),
        (5, 5, 1, True),
    ]


def test_hash_collisions_are_not_treated_as_duplicates(spark):
    assert (
        len({hashlib.md5(text.encode()).digest() for text in MD5_COLLISION_TEXTS}) == 1
    )
    rows = list(enumerate([*MD5_COLLISION_TEXTS, MD5_COLLISION_TEXTS[1]]))
    assert marks(spark, rows) == [(0, 0, 1, True), (1, 1, 2, True), (2, 1, 2, False)]


@pytest.mark.parametrize("keep", ["smallest", "largest"])
def test_handles_nulls_and_duplicate_rows(spark, keep):
    rows = [(1, None), (1, ""), (None, "a"), (2, "a"), (None, "b"), (None, "b")]
    assert marks(spark, rows, keep=keep) == [
        *[(None, None, 2, False), (None, None, 2, True), (None, 2, 2, False)],
        *[(1, 1, 2, False), (1, 1, 2, True), (2, 2, 2, True)],
    ]


def test_preserves_passthrough_columns(spark):
    docs = with_conflicting_columns(frame(spark, [(1, "a"), (2, "a"), (3, None)]))
    assert collect_sorted_tuples(drop_exact_duplicates(docs)) == collect_sorted_tuples(
        docs.filter("doc_id <> 2")
    )
    assert collect_sorted_tuples(flag_exact_duplicates(docs), "kept", "digest") == [
        (False, "mine"),
        (True, "mine"),
        (True, "mine"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert marks(spark, []) == []
