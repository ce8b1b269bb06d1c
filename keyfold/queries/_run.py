"""Shared helpers for the query entry points: input, output store and streaming source setup."""

from __future__ import annotations

import math
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from keyfold.sources.exports import Exports
from keyfold.sources.scratch import new_folder
from keyfold.sources.sizing import input_bytes
from keyfold.sources.store import Store
from keyfold.sources.streams import has_ordered_mtimes, write_replay_files
from keyfold.streaming.runner import CATCH_UP, Schedule

BATCH_BYTES = 16 << 30


def open_run(
    spark: SparkSession, data_dir: str, out: str | None
) -> tuple[Exports, Store]:
    return Exports(spark, data_dir), Store(
        spark, out or new_folder(spark, "store").root
    )


def topic_source(exports: Exports, batches: int) -> tuple[str, Schedule]:
    """Return a source path and a schedule that streams the topic export in at least ``batches`` batches, then stops."""
    return _prepare_source(
        exports.messages(), exports.topic_path, "seq", batches, needs_order=True
    )


def feed_source(exports: Exports, batches: int) -> tuple[str, Schedule]:
    """Return a source path and schedule for the change feed export, whose records may arrive in any order."""
    return _prepare_source(
        exports.change_records(),
        exports.feed_path,
        "record_id",
        batches,
        needs_order=False,
    )


def _prepare_source(
    archive_df: DataFrame, path: str, order_col: str, batches: int, needs_order: bool
) -> tuple[str, Schedule]:
    """Use the archive in place, or rewrite it as replay files if its files are too few or out of order for batching."""
    total_bytes = input_bytes(archive_df)
    file_count = len(archive_df.inputFiles())
    batches = max(batches, min(file_count, math.ceil(total_bytes / BATCH_BYTES)))
    if batches == 1:
        return path, CATCH_UP
    if file_count >= batches and (
        not needs_order or has_ordered_mtimes(archive_df, order_col)
    ):
        return path, replace(CATCH_UP, bytes_per_batch=math.ceil(total_bytes / batches))
    replay_dir = new_folder(archive_df.sparkSession, "replay")
    files_per_batch = write_replay_files(
        archive_df, order_col, replay_dir.root, batches
    )
    replay_dir.remove_at_exit()
    return replay_dir.root, replace(CATCH_UP, files_per_batch=files_per_batch)
