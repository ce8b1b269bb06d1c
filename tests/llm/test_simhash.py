import math
import random
from collections import Counter
from statistics import mean

import pytest

from keyfold.llm.arrays import hash_shingles
from keyfold.llm.simhash import (
    hamming_similarity,
    find_fingerprint_neighbors,
    with_fingerprint,
    with_neighbor_count,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    frame,
    prose,
    with_conflicting_columns,
)
from tests.support import collect_sorted_tuples


def compute_reference_simhash(text):
    (terms,) = hash_shingles([(text or "").encode()], 5)
    weights = {
        term: round(256 * (1 + math.log(count)))
        for term, count in Counter(terms.tolist()).items()
    }
    bit_sums = (
        sum(weight if term >> bit & 1 else -weight for term, weight in weights.items())
        for bit in range(64)
    )
    return sum(1 << bit for bit, bit_sum in enumerate(bit_sums) if bit_sum > 0)


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def test_fingerprints_match_reference_simhash(spark):
    texts = [*EDGE_CASE_TEXTS, prose(1, 70_000), "a b c d e " * 9 + prose(2, 20)]
    fingerprints_df = with_fingerprint(
        with_conflicting_columns(frame(spark, [(None, text) for text in texts]))
    )
    actual = collect_sorted_tuples(fingerprints_df, "text", "fingerprint", "row")
    assert len(actual) == len(texts) and actual[0] == (None, 0, "mine")
    assert all(
        fingerprint % 2**64 == compute_reference_simhash(text)
        for text, fingerprint, _ in actual
    )


def test_similarity_decreases_with_edit_count(spark):
    rows = [
        (edits, prose(n, 400), replace_random_words(prose(n, 400), n, edits))
        for n in range(20)
        for edits in (0, 2, 20, 2000)
    ]
    fingerprints_df = with_fingerprint(
        with_fingerprint(frame(spark, rows)), "source", "other"
    )
    scores = collect_sorted_tuples(
        fingerprints_df, "doc_id", hamming_similarity("fingerprint", "other")
    )
    identical, few_edits, many_edits, unrelated = (
        mean(score for edits, score in scores if edits == n) for n in (0, 2, 20, 2000)
    )
    assert (
        1 == identical > few_edits > 0.9 > many_edits > 0.7 and 0.45 < unrelated < 0.55
    )


@pytest.mark.parametrize("radius, bucket_rows", [(0, 512), (3, 512), (2, 12)])
def test_neighbors_within_hamming_radius_match_brute_force(spark, radius, bucket_rows):
    rng = random.Random(radius)
    centers = [rng.getrandbits(64) for _ in range(4)]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randrange(4)))
        for _ in range(300)
    )
    fingerprints = [(rng.choice(centers) ^ mask) - 2**63 for mask in flip_masks]
    neighbors = {
        fp: sorted(
            {
                other
                for other in fingerprints
                if 0 < hamming_distance(fp, other) <= radius
            }
        )
        for fp in fingerprints
    }
    df = spark.createDataFrame(
        [(fp,) for fp in [*fingerprints, None]], "fingerprint long"
    )
    assert dict(
        collect_sorted_tuples(find_fingerprint_neighbors(df, radius, bucket_rows))
    ) == {fp: matches for fp, matches in neighbors.items() if matches}


def test_neighbor_counts_include_identical_fingerprints(spark):
    df = spark.createDataFrame(
        [(fp, "old") for fp in (0, 0, 7, 15, -1, None)],
        "fingerprint long, n_near string",
    )
    assert collect_sorted_tuples(with_neighbor_count(df)) == [
        (None, 0),
        (-1, 0),
        (0, 2),
        (0, 2),
        (7, 3),
        (15, 1),
    ]


def test_empty_input_returns_no_rows(spark):
    assert with_neighbor_count(with_fingerprint(frame(spark, []))).isEmpty()
