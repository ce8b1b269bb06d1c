"""Replication: append a change feed's mods to one history table per source table."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from keyfold.functions.sql import literal
from keyfold.functions.times import truncate_to_month, to_utc_date
from keyfold.operators.changes import (
    CHANGE_JSON,
    COMMIT_ORDER,
    IS_SYSTEM,
    validate_mods,
    flatten_mods,
)
from keyfold.operators.tagged import union_tables, select_table_rows
from keyfold.plans.catalog import CUSTOMER_TABLES, STAGING, history_table
from keyfold.plans.tables import Table, optional, required
from keyfold.sources.scratch import materialize
from keyfold.sources.store import Commit, Snapshot, Store
from keyfold.sources.streams import read_change_stream
from keyfold.streaming.feed import claim_unseen_records
from keyfold.streaming.runner import CONTINUOUSLY, Schedule, start_stream

REJECTED_MODS = Table(
    "rejected_mods",
    required(
        record_id="bigint",
        mod_position="int",
        commit_timestamp="timestamp",
        table_name="string",
    )
    + required(mod_type="string", reason="string")
    + optional(keys_json="string", new_values_json="string"),
)


def to_staging_rows(changes: DataFrame) -> DataFrame:
    """Project flattened changes with a ``data_json`` column to the staging log schema."""
    return changes.selectExpr(
        "record_id",
        "mod_position",
        "sent_table AS table_name",
        "mod_type",
        "commit_timestamp AS record_timestamp",
        f"{to_utc_date('commit_timestamp')} AS record_date",
        "data_json",
    )


def route_mods(
    records: DataFrame,
    tables: Sequence[Table],
    stop_at_defect: bool = False,
    any_mod_type: bool = False,
) -> DataFrame:
    """Parse and validate deduplicated records once for all destinations.

    Each mod's ``route`` is ok, no_destination, or a rejection reason. Only the payload for that route
    is retained: the tagged row, ``data_json``, or the raw JSON, respectively.
    """
    is_cut_off = "cut_off AND defect IS NULL" if stop_at_defect else "false"
    is_rejected = "route NOT IN ('ok', 'no_destination')"
    return materialize(
        validate_mods(flatten_mods(records), tables, any_mod_type)
        .selectExpr("*", f"IF({is_cut_off}, 'cut_off', verdict) AS route")
        .selectExpr(
            *COMMIT_ORDER,
            *("route", "sent_table", "table_name", "mod_type", "texts", "named"),
            f"IF(route = 'no_destination', {CHANGE_JSON}, NULL) AS data_json",
            f"IF({is_rejected}, struct(keys_json, new_values_json), NULL) AS rejected",
        ),
        read_by="table_name",
    )


def quarantine_mods(routed_mods: DataFrame, commit: Commit) -> None:
    """Append rejected mods to ``rejected_mods`` with their raw JSON and rejection reason."""
    rejected_mods = routed_mods.filter("rejected IS NOT NULL").selectExpr(
        *COMMIT_ORDER,
        "sent_table AS table_name",
        "mod_type",
        "route AS reason",
        "rejected.*",
    )
    commit.create(REJECTED_MODS).append(REJECTED_MODS.name, rejected_mods)


@dataclass(frozen=True)
class Replication:
    """A job that replicates changes to history tables, for either streaming batches or a one-off load.

    Records committed before ``start_at`` are excluded regardless of arrival time. With
    ``stop_at_defect``, a record is truncated at its first malformed mod; otherwise only that mod is
    skipped. ``name`` identifies this job's deduplication state and checkpoint in the dataset.
    """

    tables: Sequence[Table] = CUSTOMER_TABLES
    start_at: datetime | None = None
    stop_at_defect: bool = True
    any_mod_type: bool = False
    name: str = "replicate"

    @property
    def destinations(self) -> list[Table]:
        """The tables that must exist before the first batch."""
        return [*map(history_table, self.tables), STAGING]

    def replicate(self, records: DataFrame, commit: Commit) -> None:
        """Append a batch of records. Changes to tables without a history table go to the staging log."""
        records = records.filter(f"NOT {IS_SYSTEM}")
        if self.start_at:
            records = records.filter(f"commit_timestamp >= {literal(self.start_at)}")
        unseen_records = claim_unseen_records(records, commit, self.name)
        routed_mods = route_mods(
            unseen_records, self.tables, self.stop_at_defect, self.any_mod_type
        )
        valid_mods = routed_mods.filter("route = 'ok'")
        month_expr = (
            f"{truncate_to_month(to_utc_date('commit_timestamp'))} AS record_month"
        )
        metadata_columns = (
            "record_id",
            "mod_position",
            "commit_timestamp AS record_timestamp",
            "mod_type",
            month_expr,
        )
        for table in self.tables:
            commit.append(
                history_table(table).name,
                select_table_rows(valid_mods, table, *metadata_columns),
            )
        commit.append(
            STAGING.name,
            to_staging_rows(routed_mods.filter("route = 'no_destination'")),
        )
        quarantine_mods(routed_mods, commit)


def start_replication(
    feed: str,
    dataset: Store,
    start_at: datetime | None = None,
    tables: Sequence[Table] = CUSTOMER_TABLES,
    schedule: Schedule = CONTINUOUSLY,
) -> StreamingQuery:
    """Start replicating the change records under ``feed``, or resume from the last checkpoint.

    The history tables and the staging log must exist in ``dataset``; if any is missing, the batch
    fails without writing anything.
    """
    replication = Replication(tables, start_at)
    records = read_change_stream(dataset.spark, feed, *schedule.limits)
    return start_stream(
        records, dataset, replication.name, replication.replicate, schedule
    )


def read_history(snapshot: Snapshot, tables: Sequence[Table]) -> DataFrame:
    """Union the history of several tables, with each row's history table name in ``destination``."""
    metadata_columns = (
        "record_id",
        "mod_position",
        "destination",
        "record_timestamp",
        "mod_type",
    )

    def read_history_table(history: Table) -> DataFrame:
        return snapshot.read(history.name, hidden=True).selectExpr(
            "*", f"{literal(history.name)} AS destination"
        )

    return union_tables(
        {table: read_history_table(history_table(table)) for table in tables},
        *metadata_columns,
    ).drop("table_name")
