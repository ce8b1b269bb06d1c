"""Joins that keep partitions balanced when join keys are skewed."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyfold.functions.sql import struct
from keyfold.functions.times import time_bucket
from keyfold.operators.ordered import with_running_aggregates, over_cumulative
from keyfold.session import configure_session
from keyfold.sources.scratch import materialize
from keyfold.sources.sizing import is_small

SHARD_ROWS = 1_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: Literal["left", "inner", "left_semi", "left_anti"] = "left",
) -> DataFrame:
    """Perform a null-safe join to a lookup table that has one row per key.

    Adaptive query execution splits a skewed partition only if both sides come directly from a shuffle,
    which a table just grouped by the same keys does not. Packing the join keys into one struct forces
    that shuffle. Spark still broadcasts the lookup table if it is small enough.
    """
    configure_session(df.sparkSession)
    join_key = f"{struct(keys)} AS _lookup_key"
    value_columns = [name for name in lookup_df.columns if name not in keys]
    return (
        df.selectExpr("*", join_key)
        .join(lookup_df.selectExpr(join_key, *value_columns), "_lookup_key", how)
        .drop("_lookup_key")
    )


def as_of_join(
    events: DataFrame,
    states: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    state_column: str,
) -> DataFrame:
    """Add ``state_column`` from the latest state for each event's key as of its time, or null if there is none.

    Both sides have the ``order_by`` columns, the first being the timestamp. A state at the event's exact
    time matches, and the remaining columns break ties among states. ``state_column`` must not contain nulls.
    """
    time_column, *tiebreakers = order_by
    timeline = union_all(
        [
            events.selectExpr("*", "true AS _is_event"),
            states.selectExpr(*keys, *order_by, f"{state_column} AS _state"),
        ]
    )
    matched = with_running_aggregates(
        timeline,
        keys,
        [time_column, "_is_event", *tiebreakers],
        **{state_column: over_cumulative("nearest", "_state")},
    )
    return matched.filter("_is_event").drop("_is_event", "_state")


def interval_join(
    events: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    time_columns: tuple[str, str],
    seconds: int,
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """Join each event to the ``history`` rows with the same key in the preceding ``seconds``, bounds inclusive.

    ``time_columns`` names the timestamps of the two sides, which share no columns except ``keys``. Rows
    are joined within time buckets as wide as the interval, so an event is compared with two buckets
    rather than its key's entire history.
    """
    event_time, history_time = time_columns
    bucket = time_bucket(event_time, seconds)
    left = events.selectExpr("*", f"explode(array({bucket} - 1, {bucket})) AS _slot")
    right = history.selectExpr("*", f"{time_bucket(history_time, seconds)} AS _slot")
    join_keys = [*keys, "_slot"]
    if is_small(left) and is_small(right):
        joined = left.join(right, join_keys)
    else:
        joined = _salted_join(
            materialize(left), materialize(right), join_keys, shard_rows
        )
    gap_micros = f"unix_micros({event_time}) - unix_micros({history_time})"
    return joined.filter(f"{gap_micros} BETWEEN 0 AND {seconds * 1_000_000}").drop(
        "_slot"
    )


def _salted_join(
    left: DataFrame, right: DataFrame, keys: list[str], shard_rows: int
) -> DataFrame:
    """Perform a many-to-many join, salting skewed keys to spread them across tasks.

    Each side of a skewed key is hashed into shards, and each shard is joined to every shard of the other side.
    """

    def with_shard_counts(df: DataFrame) -> DataFrame:
        for side, name in ((left, "_lefts"), (right, "_rights")):
            skewed_keys = (
                side.groupBy(*keys)
                .agg(F.expr(f"ceil(count(*) / {shard_rows}) AS {name}"))
                .filter(f"{name} > 1")
            )
            df = lookup_join(df, skewed_keys, keys).fillna(1, name)
        return df

    def add_salt(df: DataFrame, salt_column: str, other_salt_column: str) -> DataFrame:
        salted = with_shard_counts(df).selectExpr(
            *df.columns,
            f"pmod(xxhash64({', '.join(df.columns)}), {salt_column}s) AS {salt_column}",
            f"explode(sequence(0, {other_salt_column}s - 1)) AS {other_salt_column}",
        )
        # An explicit partition count stops Spark from coalescing partitions that are small only before the join.
        return salted.repartition(num_partitions, *keys, "_left", "_right")

    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    joined = add_salt(left, "_left", "_right").join(
        add_salt(right, "_right", "_left"), [*keys, "_left", "_right"]
    )
    return joined.drop("_left", "_right")
