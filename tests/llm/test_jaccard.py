import random
from fractions import Fraction
from itertools import combinations

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from keyfold.llm.jaccard import drop_near_duplicates, cluster_near_duplicates
from keyfold.llm.signature_trees import Forest, build_tree
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    frame,
    prose,
    with_conflicting_columns,
)
from tests.support import collect_sorted_tuples


def get_shingles(text, length):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + length])
        for start in range(max(len(words) - length + 1, bool(words)))
    }


def find_connected_components(sets, threshold):
    labels = list(range(len(sets)))
    for a, b in combinations(range(len(sets)), 2):
        overlap = len(sets[a] & sets[b])
        if overlap and overlap >= Fraction(str(threshold)) * (
            len(sets[a]) + len(sets[b]) - overlap
        ):
            min_label, max_label = sorted((labels[a], labels[b]))
            labels = [min_label if label == max_label else label for label in labels]
    return labels


def make_overlapping_texts():
    """Generate clusters that straddle the threshold, a chain of edits, shared boilerplate and random overlaps."""
    rng = random.Random(1)
    chain = [prose("chain", 90)]
    for step in range(25):
        chain.append(replace_random_words(chain[-1], step, 2))
    clusters = [
        replace_random_words(prose(n % 4, 60), n, rng.randrange(5)) for n in range(160)
    ]
    boilerplate = [
        f"{prose('footer', 40)} {prose(n, rng.randrange(16))}" for n in range(50, 100)
    ]
    small_vocab_texts = [
        prose(n, rng.randrange(1, 14), vocabulary=14) for n in range(150)
    ]
    texts = [*chain, *clusters, *boilerplate, *small_vocab_texts, *EDGE_CASE_TEXTS]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "threshold, length, sizes",
    [(0.75, 5, {}), (0.75, 5, dict(tree_tokens=900)), (0.8, 1, dict(tree_tokens=600))],
)
def test_clusters_match_all_pairs_comparison(spark, threshold, length, sizes):
    texts = make_overlapping_texts()
    shingle_sets = [get_shingles(text, length) for text in texts]
    result_df = cluster_near_duplicates(
        frame(spark, enumerate(texts)), threshold, length, shard_bytes=20_000, **sizes
    )
    expected = list(
        zip(
            range(len(texts)),
            map(len, shingle_sets),
            find_connected_components(shingle_sets, threshold),
        )
    )
    assert (
        collect_sorted_tuples(result_df, "doc_id", "n_shingles", "component_id")
        == expected
    )


def make_forest(sets, threshold):
    nodes = pa.table(
        {
            "node": range(len(sets)),
            "size": list(map(len, sets)),
            "tokens": list(map(list, sets)),
        }
    )
    return Forest(nodes, Fraction(str(threshold)))


@settings(deadline=None)
@given(
    st.lists(st.sets(st.integers(0, 11), min_size=1), min_size=1, max_size=30),
    st.sampled_from([0.5, 0.75, 1]),
)
def test_dual_tree_traversal_finds_exact_connected_components(sets, threshold):
    forest = make_forest(sets, threshold)
    forest.link_within(build_tree(forest.leaves))
    assert [
        forest.root(member) for member in range(len(sets))
    ] == find_connected_components(sets, threshold)


@pytest.mark.parametrize(
    "make",
    [lambda n: {*range(50), 100 + n}, lambda n: {n // 2 * 9 + k for k in range(9)}],
)
def test_traversal_is_subquadratic_for_near_duplicates_and_disjoint_sets(
    monkeypatch, make
):
    forest = make_forest([make(n) for n in range(1000)], 0.75)
    calls = []
    original_link_between = Forest.link_between
    monkeypatch.setattr(
        Forest, "link_between", lambda *args: calls.append(original_link_between(*args))
    )
    forest.link_within(build_tree(forest.leaves))
    assert len(calls) < 10_000


def test_threshold_is_inclusive_and_edge_cases_keep_one_row_per_cluster(spark):
    text = prose(0, 8)
    at_threshold = text.rsplit(" ", 1)[0]
    below_threshold = text.rsplit(" ", 3)[0]
    rows = [
        (None, text),
        (7, text),
        (5, at_threshold),
        (5, at_threshold),
        (5, below_threshold),
        (8, None),
        (9, ""),
        (None, "x"),
    ]
    docs = with_conflicting_columns(frame(spark, rows))
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert collect_sorted_tuples(deduped_df, "doc_id", "text") == [
        (None, "x"),
        (5, below_threshold),
        (5, at_threshold),
        (8, None),
        (9, ""),
    ]


def test_empty_input_returns_no_rows(spark):
    assert cluster_near_duplicates(frame(spark, [])).isEmpty()
