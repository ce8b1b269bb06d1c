"""Streaming monitors for a message topic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keyfold.operators.joins import lookup_join, union_all
from keyfold.operators.messages import triage, get_usable_documents
from keyfold.operators.ordered import (
    over_preceding,
    with_running_aggregates,
    over_cumulative,
)
from keyfold.plans.mapping import Mapping
from keyfold.plans.tables import Table, required
from keyfold.sources.scratch import materialize
from keyfold.sources.store import DELETED, Commit, Store
from keyfold.sources.streams import read_message_stream
from keyfold.streaming.runner import CONTINUOUSLY, Schedule, start_stream

BURST_GAP_SECONDS = 30 * 60

MESSAGE_HEALTH = Table(
    "message_health",
    required(hour_start="timestamp", kind="string")
    + required(messages="bigint", payload_bytes="bigint", max_payload_bytes="bigint"),
    key=("hour_start", "kind"),
)

UPDATE_BURSTS = Table(
    "update_bursts",
    required(
        entity_name="string",
        first_publish_time="timestamp",
        last_publish_time="timestamp",
    )
    + required(messages="bigint", newest_document_time="timestamp"),
    key=("entity_name", "first_publish_time"),
    bucket_by=("entity_name",),
)


def message_health(messages: DataFrame, mapping: Mapping) -> DataFrame:
    """Aggregate hourly message counts and payload sizes by kind: sentinel, a usable document's type, or unusable."""
    kind_expr = "CASE verdict WHEN 'sentinel' THEN verdict WHEN 'usable' THEN document_type ELSE 'unusable' END AS kind"
    return (
        triage(messages, mapping)
        .selectExpr(
            "publish_time", kind_expr, "CAST(length(payload) AS bigint) AS bytes"
        )
        .groupBy(F.window("publish_time", "1 hour"), "kind")
        .agg(
            *map(
                F.expr,
                [
                    "count(*) AS messages",
                    "sum(bytes) AS payload_bytes",
                    "max(bytes) AS max_payload_bytes",
                ],
            )
        )
        .selectExpr("window.start AS hour_start", *MESSAGE_HEALTH.column_names[1:])
    )


def start_message_health(
    source: str, mapping: Mapping, store: Store, schedule: Schedule = CONTINUOUSLY
) -> StreamingQuery:
    """Start a stream that maintains ``message_health``.

    The state is only a few rows per hour, so it is kept in Spark's state store.
    """

    def upsert_metrics(updated_metrics: DataFrame, commit: Commit) -> None:
        commit.put(MESSAGE_HEALTH.name, updated_metrics)

    store.create([MESSAGE_HEALTH])
    hourly_metrics = message_health(
        read_message_stream(store.spark, source, *schedule.limits), mapping
    )
    return start_stream(
        hourly_metrics,
        store,
        MESSAGE_HEALTH.name,
        upsert_metrics,
        schedule,
        output_mode="update",
    )


def merge_bursts(bursts: DataFrame, gap_seconds: int = BURST_GAP_SECONDS) -> DataFrame:
    """Merge each entity's bursts that overlap or are at most ``gap_seconds`` apart."""
    order_by = ["first_publish_time"]
    distinct_bursts = _aggregate_bursts(bursts)
    with_previous_end = with_running_aggregates(
        distinct_bursts,
        ["entity_name"],
        order_by,
        _reach=over_preceding("max", "last_publish_time"),
    )
    is_within_gap = f"unix_micros(first_publish_time) - unix_micros(_reach) <= {gap_seconds * 1_000_000}"
    with_burst_start = with_running_aggregates(
        with_previous_end,
        ["entity_name"],
        order_by,
        _start=over_cumulative("max", f"IF({is_within_gap}, NULL, first_publish_time)"),
    )
    return _aggregate_bursts(
        with_burst_start.drop("first_publish_time").withColumnRenamed(
            "_start", "first_publish_time"
        )
    )


def _aggregate_bursts(bursts: DataFrame) -> DataFrame:
    return bursts.groupBy(*UPDATE_BURSTS.key).agg(
        F.expr("max(last_publish_time) AS last_publish_time"),
        F.expr("sum(messages) AS messages"),
        F.expr("max(newest_document_time) AS newest_document_time"),
    )


def _filter_mergeable_bursts(
    bursts: DataFrame, single_message_bursts: DataFrame, gap_seconds: int
) -> DataFrame:
    """Filter out bursts that ended more than ``gap_seconds`` before their entity's earliest new message."""
    earliest_times = single_message_bursts.groupBy("entity_name").agg(
        F.expr("min(first_publish_time) AS _earliest")
    )
    is_mergeable = f"last_publish_time + INTERVAL {gap_seconds} SECONDS >= _earliest"
    return (
        lookup_join(bursts, earliest_times, ["entity_name"], "inner")
        .filter(is_mergeable)
        .drop("_earliest")
    )


def start_update_bursts(
    source: str,
    mapping: Mapping,
    store: Store,
    schedule: Schedule = CONTINUOUSLY,
    gap_seconds: int = BURST_GAP_SECONDS,
) -> StreamingQuery:
    """Start a stream that sessionizes each entity's messages by inactivity gap into ``update_bursts``.

    A late message can move a burst's start or merge two bursts, so superseded rows are deleted.
    """

    def upsert_bursts(messages: DataFrame, commit: Commit) -> None:
        single_message_bursts = materialize(
            get_usable_documents(messages, mapping).selectExpr(
                "entity_name",
                "publish_time AS first_publish_time",
                "publish_time AS last_publish_time",
                "1L AS messages",
                "document_time AS newest_document_time",
            )
        )
        existing_bursts = _filter_mergeable_bursts(
            commit.find(
                UPDATE_BURSTS.name, single_message_bursts.selectExpr("entity_name")
            ),
            single_message_bursts,
            gap_seconds,
        )
        merged_bursts = materialize(
            merge_bursts(
                union_all([existing_bursts, single_message_bursts]), gap_seconds
            )
        )
        superseded_bursts = existing_bursts.join(
            merged_bursts, list(UPDATE_BURSTS.key), "left_anti"
        ).selectExpr("*", f"true AS {DELETED}")
        commit.put(UPDATE_BURSTS.name, union_all([merged_bursts, superseded_bursts]))

    store.create([UPDATE_BURSTS])
    messages = read_message_stream(store.spark, source, *schedule.limits)
    return start_stream(messages, store, UPDATE_BURSTS.name, upsert_bursts, schedule)
