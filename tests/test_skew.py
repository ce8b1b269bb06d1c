"""Test that skew-aware operators split hot keys across tasks and match their naive equivalents."""

import random

import pytest

from keyfold.operators import ordered
from keyfold.operators.components import connected_components, link_by_shared_value
from keyfold.operators.joins import interval_join, lookup_join
from keyfold.operators.ordered import (
    over_following,
    over_preceding,
    number_rows,
    with_running_aggregates,
    over_cumulative,
    over_partition,
)
from keyfold.queries import named_queries
from tests.brute_force import change_feed, documents, ingestion, monitors
from tests.support import assert_same_rows, at, settings, collect_sorted_tuples

LARGE_INPUT_SMALL_BLOCKS_CONF = {
    "spark.keyfold.smallInputBytes": 0,
    "spark.keyfold.minBlockRows": 5,
}
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": -1}


@pytest.mark.parametrize("keys", [["k"], []])
def test_blockwise_running_aggregates_match_reference(spark, keys):
    choice = random.Random(0).choice
    rows = [
        (
            choice(["hot", "hot", None, str(n)]),
            choice([None, 1, 1, 2]),
            n,
            choice([None] * 9 + [n % 17]),
        )
        for n in range(600)
    ]
    expected = []
    for key in {row[0] for row in rows} if keys else [None]:
        partition = sorted(
            (row for row in rows if not keys or row[0] == key),
            key=lambda row: (row[1] or 0, row[2]),
        )
        for index, row in enumerate(partition):
            preceding, cumulative, following, all_values = (
                [r[3] for r in frame if r[3] is not None]
                for frame in (
                    partition[:index],
                    partition[: index + 1],
                    partition[index + 1 :],
                    partition,
                )
            )
            nearest = (
                preceding[-1] if preceding else None,
                following[0] if following else None,
            )
            expected.append(
                (
                    row[2],
                    max(preceding, default=None),
                    sum(cumulative),
                    *nearest,
                    sum(all_values),
                )
            )
    aggregates = dict(
        a=over_preceding("max", "v"),
        b=over_cumulative("sum", "v"),
        c=over_preceding("nearest", "v"),
        d=over_following("nearest", "v"),
        e=over_partition("sum", "v"),
    )
    with settings(spark, LARGE_INPUT_SMALL_BLOCKS_CONF):
        result_df = with_running_aggregates(
            spark.createDataFrame(rows, "k string, t int, n int, v int"),
            keys,
            ["t", "n"],
            **aggregates,
        )
        assert collect_sorted_tuples(result_df, "n", *aggregates) == sorted(expected)


def test_running_aggregates_split_hot_key_across_partitions(spark):
    df = spark.range(60_000).selectExpr("IF(id % 3 = 0, -1, id) AS k", "id")
    shuffle_conf = {
        "spark.sql.shuffle.partitions": 40,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with settings(
        spark,
        {
            **LARGE_INPUT_SMALL_BLOCKS_CONF,
            **shuffle_conf,
            ordered.BLOCK_ROWS_SETTING: 100,
        },
    ):
        ranked_df = with_running_aggregates(
            df, ["k"], ["id"], rank=over_cumulative("sum", "1")
        ).filter("rank > 0")
        partition_counts_df = (
            ranked_df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
        )
        assert (
            max(count for _, count in collect_sorted_tuples(partition_counts_df))
            < 60_000 / 10
        )


def test_rows_are_numbered_without_gaps(spark):
    with settings(spark, LARGE_INPUT_SMALL_BLOCKS_CONF):
        numbered_df = number_rows(
            spark.range(300).selectExpr("-id * id AS n"), ["n"], "number", start=7
        )
        assert [number for _, number in collect_sorted_tuples(numbered_df)] == list(
            range(7, 307)
        )


def test_lookup_join_on_aggregate_uses_aqe_skew_handling(spark, capsys):
    df = spark.range(0, 100_000, 1, 16).selectExpr(
        "IF(id % 3 = 0, -1, id) AS k", "sha2(string(id), 256) AS v"
    )
    small_partitions_conf = {
        "spark.sql.shuffle.partitions": 40,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
    }
    with settings(spark, {**NO_BROADCAST_CONF, **small_partitions_conf}):
        joined_df = lookup_join(df, df.groupBy("k").count(), ["k"]).selectExpr(
            "max(v)", "max(count)"
        )
        assert joined_df.collect()[0][1] == 33_334
        joined_df.explain()
    assert "skew=true" in capsys.readouterr().out


def test_sharded_interval_join_emits_each_pair_once(spark):
    choice = random.Random(0).choice
    events, prior_events = (
        [(choice("aaab"), n, at(choice(range(40)))) for n in range(80)]
        for _ in range(2)
    )
    expected = [
        (n, m)
        for k, n, t in events
        for j, m, u in prior_events
        if k == j and 0 <= (t - u).total_seconds() <= 10
    ]
    join_inputs = (
        spark.createDataFrame(events, "k string, n int, t timestamp"),
        spark.createDataFrame(prior_events, "k string, m int, u timestamp"),
    )
    with settings(spark, {**LARGE_INPUT_SMALL_BLOCKS_CONF, **NO_BROADCAST_CONF}):
        assert collect_sorted_tuples(
            interval_join(*join_inputs, ["k"], ("t", "u"), seconds=10, shard_rows=6),
            "n",
            "m",
        ) == sorted(expected)


def test_connected_components_handles_long_chain_and_hot_value(spark):
    chain = random.Random(0).sample(range(100, 164), 64)
    node_values = [
        (node, f"link {index + offset}")
        for index, node in enumerate(chain)
        for offset in (0, 1)
    ]
    node_values += [(node, "crowd") for node in range(200, 400)] + [(500, "alone")]
    edges_df = link_by_shared_value(
        spark.createDataFrame(node_values, "node int, value string")
    )
    assert edges_df.count() <= len(node_values)
    expected = [(node, 100) for node in range(101, 164)] + [
        (node, 200) for node in range(201, 400)
    ]
    assert collect_sorted_tuples(connected_components(edges_df)) == expected


@pytest.mark.parametrize(
    "expected",
    [
        documents.order_entity_writes,
        documents.product_price_changes,
        ingestion.ingest_product_stream,
        ingestion.drain_on_sentinel,
        change_feed.account_version_history,
        change_feed.bills_with_account_state,
        change_feed.staging_change_log,
    ],
)
def test_queries_match_reference_on_large_input_paths(spark, data, expected):
    with settings(spark, {**LARGE_INPUT_SMALL_BLOCKS_CONF, **NO_BROADCAST_CONF}):
        assert_same_rows(
            named_queries()[expected.__name__](spark, data.folder), expected(data)
        )


@pytest.mark.parametrize(
    "expected",
    [monitors.stream_update_bursts, monitors.stream_tickets_after_device_change],
)
def test_streams_match_reference_when_large_state_is_filtered_per_batch(
    spark, data, expected
):
    with settings(spark, {"spark.keyfold.smallInputBytes": 0}):
        assert_same_rows(
            named_queries()[expected.__name__](spark, data.folder, batches=3),
            expected(data),
        )
