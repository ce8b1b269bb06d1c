"""Publish documents to a topic, in the format that ingestion reads.

A topic is a store with a ``messages`` table. Each file holds one range of ``seq`` and has a
later timestamp than the previous file, so a stream can read them in batches of any size.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyfold.functions.json_arrays import split_array
from keyfold.functions.json_values import to_json
from keyfold.functions.sql import literal, struct
from keyfold.operators.messages import SENTINEL
from keyfold.operators.ordered import (
    over_preceding,
    number_rows,
    with_running_aggregates,
)
from keyfold.plans.catalog import DOCUMENT_FILES, MESSAGES
from keyfold.plans.tables import Table, optional, required
from keyfold.session import limit_arrow_batch_size
from keyfold.sources.scratch import materialize, scratch_scope
from keyfold.sources.sizing import repartition_for_parsing
from keyfold.sources.store import Commit, Snapshot, Store

_FILE_KEY_COLUMNS = ("file_id", "file_name")

# The hidden origin column holds each message's source metadata as JSON.
TOPIC = replace(MESSAGES, hidden=optional(origin="string"))
PUBLISHED_FILES = Table(
    "published_files", DOCUMENT_FILES.columns[:2], key=_FILE_KEY_COLUMNS
)
REJECTED_FILES = Table(
    "rejected_files",
    PUBLISHED_FILES.columns + optional(body="string") + required(reason="string"),
)


def split_files(files: DataFrame) -> DataFrame:
    """Split each file into ``elements`` (JSON strings), or set ``reason`` if it is not a single JSON array.

    Elements are preserved verbatim, except that an object containing only ``"done": true``
    is replaced with the sentinel.
    """
    split_df = limit_arrow_batch_size(
        repartition_for_parsing(files, "file_name")
    ).withColumn("_split", split_array("body", SENTINEL))
    return split_df.select(*files.columns, "_split.*")


def publish_files(files: DataFrame, topic: Store) -> Snapshot:
    """Publish each element of every valid file as one message, ordered by ``file_id`` and then position.

    Invalid files are quarantined. Files processed by an earlier run are skipped.
    """
    commit = topic.begin().create(TOPIC, PUBLISHED_FILES, REJECTED_FILES)
    new_files = files.join(
        commit.read(PUBLISHED_FILES.name), list(_FILE_KEY_COLUMNS), "left_anti"
    )
    with scratch_scope():
        split_df = materialize(
            split_files(new_files).selectExpr(
                *_FILE_KEY_COLUMNS,
                "elements",
                "array_size(elements) AS size",
                "reason",
                "IF(reason IS NULL, NULL, body) AS body",
            )
        )
        file_offsets = with_running_aggregates(
            split_df.selectExpr(*_FILE_KEY_COLUMNS, "size"),
            [],
            _FILE_KEY_COLUMNS,
            earlier=over_preceding("sum", "size"),
        )
        elements = split_df.join(file_offsets, list(_FILE_KEY_COLUMNS)).selectExpr(
            "file_id", "earlier", "posexplode(elements) AS (element_position, payload)"
        )
        numbered_df = elements.selectExpr("*", "earlier + element_position AS position")
        _append_messages(numbered_df, ["file_id", "element_position"], commit)
        commit.put(PUBLISHED_FILES.name, split_df).append(
            REJECTED_FILES.name, split_df.filter("reason IS NOT NULL")
        )
        return commit.publish()


def publish_documents(
    documents: DataFrame, topic: Store, order_by: Sequence[str]
) -> Snapshot:
    """Publish each row's JSON string ``payload`` as one message, sorted by the ``order_by`` columns.

    Payloads already in the topic are skipped, so the job is idempotent.
    """
    commit = topic.begin().create(TOPIC)
    if commit.base.appended.get(TOPIC.name):
        published_hashes = commit.read(TOPIC.name).selectExpr(
            "sha2(payload, 256) AS _held"
        )
        documents = documents.join(
            published_hashes, F.expr("sha2(payload, 256) = _held"), "left_anti"
        )
    with scratch_scope():
        origin_columns = [name for name in documents.columns if name != "payload"]
        return _append_messages(
            number_rows(documents, order_by, "position"), origin_columns, commit
        ).publish()


def _append_messages(
    numbered_df: DataFrame, origin_columns: Sequence[str], commit: Commit
) -> Commit:
    messages = numbered_df.selectExpr(
        f"position + {commit.base.appended.get(TOPIC.name, 0)} AS seq",
        f"{literal(commit.time)} AS publish_time",
        "CAST(payload AS binary) AS payload",
        f"{to_json(struct(origin_columns))} AS origin",
    )
    return commit.append(TOPIC.name, messages)


def read_published(topic: Store, origin_schema: str) -> DataFrame:
    """Read a topic's messages, returning their origin fields, ``seq`` and the ``payload`` as a string."""
    return (
        topic.read(TOPIC.name, hidden=True)
        .selectExpr(
            f"from_json(origin, {literal(origin_schema)}) AS origin",
            "seq",
            "CAST(payload AS string) payload",
        )
        .selectExpr("origin.*", "seq", "payload")
    )
