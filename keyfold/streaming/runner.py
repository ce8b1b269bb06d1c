"""Write a stream to a store with exactly-once batch semantics.

None of the jobs sets a watermark: lateness is evaluated per entity with no time limit, and a
watermark would drop an old document for a previously unseen entity.
"""

from __future__ import annotations

import threading
import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from keyfold.sources.scratch import scratch_scope
from keyfold.sources.store import Commit, Snapshot, Store

BatchHandler = Callable[[DataFrame, Commit], object]
StopCondition = Callable[[Snapshot], bool]

_QUERY_ID_PROPERTY = "sql.streaming.queryId"


@dataclass(frozen=True)
class Schedule:
    """Trigger, batch size and termination settings for a stream.

    A batch is triggered every ``interval_seconds`` indefinitely. With ``until_caught_up``, the stream
    instead processes the available data and stops. ``stop_when`` is evaluated after each commit and,
    if true, stops the stream before the next batch.

    A batch reads all new files, oldest first, unless limited by ``files_per_batch`` or, if that is unset,
    ``bytes_per_batch``. With ``keep_snapshots``, older snapshots are expired as the stream runs.
    """

    interval_seconds: float = 10
    until_caught_up: bool = False
    files_per_batch: int | None = None
    bytes_per_batch: int | None = None
    stop_when: StopCondition | None = None
    keep_snapshots: int | None = None

    @property
    def limits(self) -> tuple[int | None, int | None]:
        return self.files_per_batch, self.bytes_per_batch


CONTINUOUSLY = Schedule()
CATCH_UP = Schedule(until_caught_up=True)


def start_stream(
    stream_df: DataFrame,
    store: Store,
    name: str,
    batch_handler: BatchHandler,
    schedule: Schedule,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a stream in which ``batch_handler`` adds each batch's writes to a single commit.

    The checkpoint is saved in the store under ``name``, and restarting with that name resumes
    from it. Spark replays the last batch after a crash; the batch id is saved in the commit, so a
    batch that was already published is skipped.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = store.spark.sparkContext.getLocalProperty(_QUERY_ID_PROPERTY)
        commit = store.begin()
        saved_progress = commit.progress.get(name, {})
        if (
            saved_progress.get("query_id") == query_id
            and saved_progress["batch_id"] >= batch_id
        ):
            # Spark's stateful operators only save their state when their output is consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        with scratch_scope():
            batch_handler(batch_df, commit)
            if commit.has_writes:
                commit.progress[name] = {"query_id": query_id, "batch_id": batch_id}
            snapshot = commit.publish()
        store.compact()
        if schedule.keep_snapshots:
            store.expire(schedule.keep_snapshots)
        if schedule.stop_when and schedule.stop_when(snapshot):
            _stop_query_async(store.spark.streams.get(query_id))

    writer = stream_df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", store.path(f"_streams/{name}")
    )
    if schedule.until_caught_up:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{schedule.interval_seconds} seconds")
    return writer.foreachBatch(process_batch).start()


def _stop_query_async(query: StreamingQuery) -> None:
    """Stop the query from a background thread, because ``stop()`` waits for the running batch.

    The calling batch blocks until the query is inactive, which prevents the next batch from starting.
    """
    threading.Thread(target=query.stop, daemon=True).start()
    while query.isActive:
        time.sleep(0.01)
