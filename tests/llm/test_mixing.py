from collections import Counter
from itertools import accumulate

import pytest

from keyfold.llm.mixing import cycled_weights, plan_source_mix, named_weights
from tests.llm.support import LONG_TEXT, frame, prose, with_conflicting_columns
from tests.support import collect_dicts, settings, collect_sorted_tuples

# Sorted by code point, nulls last. The first and third sources are too small for their weights.
SOURCE_SIZES = {"B": 3, "a": 200, "b": 2, "￿": 40, "😀": 60, None: 50}
BLOCK_SIZE = 16


@pytest.fixture(scope="module")
def docs(spark):
    sources = [source for source, count in SOURCE_SIZES.items() for _ in range(count)]
    return frame(
        spark, [(n, prose(n, n * 7 % 50), source) for n, source in enumerate(sources)]
    )


@pytest.fixture(scope="module")
def mix(docs):
    return plan_source_mix(docs, cycled_weights([5, 2, 1]), block_words=BLOCK_SIZE)


def redistribute_capped_targets(sizes, weights):
    """Cap each source's target at three epochs and redistribute the excess until no target exceeds its cap."""
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        scale = (sum(sizes.values()) - sum(capped.values())) / sum(uncapped.values())
        over_cap = {
            source: 3 * sizes[source]
            for source in uncapped
            if uncapped[source] * scale > 3 * sizes[source]
        }
        if not over_cap:
            return capped | {
                source: weight * scale for source, weight in uncapped.items()
            }
        capped |= over_cap


def test_every_source_meets_its_capped_target(mix):
    usage = collect_dicts(mix.usage())
    sizes = Counter()
    sampled_words = Counter()
    for row in usage:
        sizes[row["source"]] += row["size"]
        sampled_words[row["source"]] += row["taken"]
    targets = redistribute_capped_targets(sizes, dict(zip(SOURCE_SIZES, [5, 2, 1] * 2)))
    assert len(usage) == sum(SOURCE_SIZES.values()) and targets["B"] == 3 * sizes["B"]
    for row in usage:
        source = row["source"]
        epochs = targets[row["source"]] / sizes[row["source"]]
        assert (row["source_size"], row["target"]) == (
            sizes[source],
            pytest.approx(targets[source]),
        )
        assert abs(sampled_words[source] - targets[source]) <= 0.5
        assert (
            int(epochs) * row["size"]
            <= row["taken"]
            <= min(3, int(epochs) + 1) * row["size"]
        )


def test_schedule_follows_van_der_corput_sequence_over_cumulative_weights(mix):
    schedule = [
        source
        for _, source in sorted(
            {
                (row["position"], row["source"] or "")
                for row in collect_dicts(mix.pieces)
            }
        )
    ]
    sorted_sources = sorted(schedule)
    num_bits = (len(schedule) - 1).bit_length()
    bit_reversed_indices = (
        int(f"{index:0{num_bits}b}"[::-1], 2) for index in range(1 << num_bits)
    )
    assert schedule == [
        sorted_sources[index] for index in bit_reversed_indices if index < len(schedule)
    ]
    for source, total in Counter(schedule).items():
        prefix_counts = accumulate(block_source == source for block_source in schedule)
        assert all(
            abs(count - n * total / len(schedule)) <= num_bits / 2
            for n, count in enumerate(prefix_counts, 1)
        )


def test_blocks_are_fully_packed_and_read_documents_sequentially(mix):
    block_sizes = Counter()
    doc_offsets = Counter()
    epochs = Counter()
    for chunk in sorted(
        collect_dicts(mix.pieces), key=lambda row: (row["position"], row["offset"])
    ):
        assert (
            chunk["offset"] == block_sizes[chunk["position"]]
            and chunk["epoch"] >= epochs[chunk["source"]]
        )
        assert chunk["first_word"] == doc_offsets[chunk["doc_id"], chunk["epoch"]]
        block_sizes[chunk["position"]] += chunk["n_words"]
        doc_offsets[chunk["doc_id"], chunk["epoch"]] += chunk["n_words"]
        epochs[chunk["source"]] = chunk["epoch"]
    assert list(block_sizes) == list(range(len(block_sizes)))
    assert max(block_sizes.values()) == BLOCK_SIZE and sum(
        size < BLOCK_SIZE for size in block_sizes.values()
    ) <= len(SOURCE_SIZES)


def test_mix_depends_on_seed_but_not_partitioning(spark, docs, mix):
    def collect_chunks(df, seed):
        return collect_sorted_tuples(
            plan_source_mix(
                df, cycled_weights([5, 2, 1]), block_words=BLOCK_SIZE, seed=seed
            ).pieces
        )

    with settings(spark, {"spark.sql.shuffle.partitions": 3}):
        assert (
            collect_chunks(docs.repartition(5), 0)
            == collect_sorted_tuples(mix.pieces)
            != collect_chunks(docs, 1)
        )


def test_plan_has_no_python_udfs_or_cartesian_or_nested_loop_joins(mix, capsys):
    mix.usage().explain()
    plan = capsys.readouterr().out
    assert not any(
        name in plan for name in ("Python", "Arrow", "Cartesian", "NestedLoop")
    )


def test_usage_and_whole_documents_handle_edge_case_rows(spark):
    rows = [
        (1, "a b", "x"),
        (1, "a b", "x"),
        (None, "c", "x"),
        (2, None, "x"),
        (3, "", "y"),
        (4, LONG_TEXT, None),
    ]
    docs = with_conflicting_columns(frame(spark, rows))
    mix = plan_source_mix(docs, named_weights({"x": 1, "y": 1}))
    assert collect_sorted_tuples(mix.usage(), "doc_id", "taken") == [
        (None, 3),
        (1, 6),
        (2, 0),
        (3, 0),
        (4, 0),
    ]
    assert collect_sorted_tuples(mix.whole_documents(docs)) == [
        row for row in collect_sorted_tuples(docs.distinct())[:2] for _ in range(3)
    ]


def test_empty_input_returns_empty_mix(spark):
    mix = plan_source_mix(frame(spark, []), cycled_weights([1]))
    assert mix.usage().isEmpty() and mix.pieces.isEmpty()
