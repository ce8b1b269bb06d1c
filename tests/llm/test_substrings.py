import random
from collections import Counter

import pytest

from keyfold.llm.substrings import remove_duplicate_passages
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    frame,
    prose,
    with_conflicting_columns,
    words,
)
from tests.support import collect_dicts, collect_sorted_tuples


def find_duplicate_positions(texts, length):
    tokenized = list(map(words, texts))
    ngrams = [
        [tuple(doc[start : start + length]) for start in range(len(doc) - length + 1)]
        for doc in tokenized
    ]
    counts = Counter(ngram for doc_ngrams in ngrams for ngram in doc_ngrams)
    return [
        sorted(
            {
                start + i
                for start, ngram in enumerate(doc_ngrams)
                if counts[ngram] > 1
                for i in range(length)
            }
        )
        for doc_ngrams in ngrams
    ]


@pytest.mark.parametrize("length", [1, 8, 35])
def test_passage_removal_matches_brute_force_ngram_counts(spark, length):
    rng = random.Random(length)
    # Inject duplicate passages just below, at and above the minimum length, at every offset from the block boundaries.
    injected_texts = [
        f"{prose((n, variant), (n + 7 * variant) % 40)} {prose(n, length - 1 + n % 3)} {prose((variant, n, 0), n % 4)}"
        for n in range(120)
        for variant in (0, 1)
    ]
    small_vocab_texts = [prose(n, rng.randrange(60), vocabulary=3) for n in range(40)]
    texts = [
        *injected_texts,
        *small_vocab_texts,
        *EDGE_CASE_TEXTS,
        f"{prose('twice', 40)} between {prose('twice', 40)}",
    ]
    result_df = remove_duplicate_passages(
        frame(spark, enumerate(texts)), length, shard_bytes=30_000
    )
    rows = sorted(collect_dicts(result_df), key=lambda row: row["doc_id"])
    for text, row, positions in zip(
        texts, rows, find_duplicate_positions(texts, length), strict=True
    ):
        assert [
            pos for span in row["spans"] for pos in range(span["start"], span["end"])
        ] == positions
        assert (row["n_words"], row["n_removed"]) == (len(words(text)), len(positions))
        removed_positions = set(positions)
        assert words(row["text"]) == [
            word for pos, word in enumerate(words(text)) if pos not in removed_positions
        ]


def test_spans_are_maximal_and_remaining_whitespace_is_preserved(spark):
    rows = [
        (1, "Title\n\na b c d e\nThe  end."),
        (2, "a b c"),
        (3, "c d e"),
        (4, "p q"),
        (5, "r"),
        (6, "p q r"),
    ]
    first, *_, last = collect_sorted_tuples(
        remove_duplicate_passages(frame(spark, rows), min_words=3)
    )
    assert first == (1, 8, 5, [{"start": 1, "end": 6}], "Title\n\nThe  end.")
    assert last == (6, 3, 0, [], "p q r")


def test_handles_null_ids_duplicate_rows_and_conflicting_columns(spark):
    docs = with_conflicting_columns(
        frame(spark, [(1, "a b"), (1, "a b"), (None, "c d"), (None, None)])
    )
    result = collect_sorted_tuples(
        remove_duplicate_passages(docs, min_words=2), "doc_id", "n_removed", "text"
    )
    assert result == [(None, 0, ""), (None, 0, "c d"), (1, 2, ""), (1, 2, "")]


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_passages(frame(spark, [])).isEmpty()
