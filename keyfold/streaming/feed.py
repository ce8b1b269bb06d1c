"""Deduplicate redelivered change records across batches and runs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from keyfold.operators.changes import deduplicate_records
from keyfold.plans.tables import Table, required
from keyfold.sources.store import Commit


def claim_unseen_records(
    records: DataFrame, commit: Commit, consumer: str
) -> DataFrame:
    """Return the distinct records ``consumer`` has not processed, and mark them as seen in the commit.

    A duplicate can arrive after any delay, so ids are retained indefinitely in a table alongside the results.
    """
    seen_table = Table(
        f"{consumer}_seen",
        required(record_id="bigint"),
        key=("record_id",),
        bucket_by=(),
    )
    record_ids = records.selectExpr("record_id")
    seen_ids = commit.create(seen_table).find(seen_table.name, record_ids)
    commit.put(
        seen_table.name, record_ids.distinct().join(seen_ids, "record_id", "left_anti")
    )
    return deduplicate_records(records).join(seen_ids, "record_id", "left_anti")
