"""End-to-end pipeline from document files to history tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from keyfold.jobs.publish import TOPIC, publish_files
from keyfold.plans.catalog import CHANGE_FEED
from keyfold.plans.mapping import Mapping
from keyfold.sources.store import Store
from keyfold.streaming.ingest import Ingestion, start_ingestion
from keyfold.streaming.replicate import Replication, start_replication
from keyfold.streaming.runner import CATCH_UP


@dataclass(frozen=True)
class Deployment:
    """The three stores used by the pipeline. Each has a single writer, so the jobs can also run concurrently."""

    topic: Store
    store: Store
    history: Store


def run_pipeline(files_df: DataFrame, mapping: Mapping, root_path: str) -> Deployment:
    """Create the tables, publish the files, ingest the messages and replicate the store's changes.

    All data is stored under ``root_path``. Each step checkpoints its progress, so later runs process
    only new files and resume where they left off after a failure.
    """
    topic, store, history = (
        Store(files_df.sparkSession, f"{root_path}/{name}")
        for name in ("topic", "store", "history")
    )
    ingestion = Ingestion(mapping, capture_changes=True)
    store.create(ingestion.tables)
    history.create(Replication(mapping.tables).destinations)

    publish_files(files_df, topic)
    start_ingestion(
        topic.path(TOPIC.name), ingestion, store, CATCH_UP
    ).awaitTermination()
    change_feed_path = store.path(CHANGE_FEED.name)
    start_replication(
        change_feed_path, history, tables=mapping.tables, schedule=CATCH_UP
    ).awaitTermination()
    return Deployment(topic, store, history)
