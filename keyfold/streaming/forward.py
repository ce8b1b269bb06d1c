"""Filter out stale documents and forward the rest, unchanged, as a topic for downstream consumers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from keyfold.plans.catalog import MARKS, MESSAGES
from keyfold.plans.mapping import Mapping
from keyfold.plans.tables import Table, optional, required
from keyfold.sources.store import Commit, Store
from keyfold.streaming.intake import DRAIN_SIGNALS, signal_drains, take_in
from keyfold.streaming.runner import CONTINUOUSLY, Schedule, start_stream

# The leading columns match the topic schema, so this table's directory can be streamed as a topic.
ADMITTED_MESSAGES = Table(
    "admitted_messages",
    MESSAGES.columns
    + required(entity_name="string", document_time="timestamp", run="string")
    + optional(previous_time="timestamp"),
    ordered_by="seq",
)


def start_forwarding(
    messages: DataFrame,
    mapping: Mapping,
    store: Store,
    schedule: Schedule = CONTINUOUSLY,
    run_name: str = "forward",
    drain_signals: bool = False,
) -> StreamingQuery:
    """Start filtering a message stream into ``admitted_messages``, saving high-water marks in the same commits.

    Reusing a ``run_name`` resumes from its checkpoint. A new name reads the source from the beginning
    and relies on the saved high-water marks alone to reject previously admitted documents.
    """

    def forward_batch(batch_df: DataFrame, commit: Commit) -> None:
        intake = take_in(batch_df, mapping, commit, run_name)
        commit.append(
            ADMITTED_MESSAGES.name,
            intake.documents.withColumnRenamed("prior_mark", "previous_time"),
        )
        if drain_signals:
            signal_drains(intake, commit)

    store.create(
        [MARKS, ADMITTED_MESSAGES, *([DRAIN_SIGNALS] if drain_signals else [])]
    )
    return start_stream(messages, store, run_name, forward_batch, schedule)
