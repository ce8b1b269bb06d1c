"""Retry dead-lettered orphan rows once their parents have arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyfold.operators.validation import REJECTED_ROWS, as_shredded, screen
from keyfold.plans.mapping import MappingError
from keyfold.plans.tables import Table
from keyfold.sources.scratch import materialize, ensure_materialized, scratch_scope
from keyfold.sources.store import Snapshot, Store
from keyfold.streaming.ingest import WRITTEN_BY_ARRIVAL, Ingestion

_REJECTED_ROW_KEY = ["seq", "table_name", "item_position"]

# Keys of the dead-lettered rows that were retried successfully.
RECOVERED_ROWS = Table(
    "recovered_rows",
    REJECTED_ROWS.columns[: len(_REJECTED_ROW_KEY)],
    key=tuple(_REJECTED_ROW_KEY),
)


def retry_orphans(ingestion: Ingestion, store: Store) -> Snapshot:
    """Write the orphan rows whose parent now exists or is also recovered. Each row is recovered only once.

    The high-water mark filter rejects their documents on redelivery, so only this job can recover them.
    The store must have been populated with time precedence, which keeps an old row from overwriting newer values.
    """
    commit = store.begin().create(RECOVERED_ROWS)
    arrival_order_tables = commit.progress.get(WRITTEN_BY_ARRIVAL, {})
    if ingestion.mapping.precedence != "time" or any(
        table.name in arrival_order_tables for table in ingestion.mapping.tables
    ):
        raise MappingError(
            "orphans can be retried only in tables that are filled with time precedence"
        )
    orphans = commit.read(REJECTED_ROWS.name, hidden=True).filter("reason = 'orphan'")
    pending = as_shredded(
        orphans.join(commit.read(RECOVERED_ROWS.name), _REJECTED_ROW_KEY, "left_anti")
    )
    with scratch_scope():
        validated = screen(
            materialize(pending, read_by="table_name"),
            ingestion.mapping.checked_tables,
            commit.find,
        )
        recovered = ensure_materialized(
            validated.filter("outcome = 'written'"), read_by="table_name"
        )
        ingestion.write_rows(recovered, commit)
        return commit.put(
            RECOVERED_ROWS.name, recovered.selectExpr(*_REJECTED_ROW_KEY).distinct()
        ).publish()


def build_recovery_report(snapshot: Snapshot) -> DataFrame:
    """Count the total, recovered and pending orphan rows per table."""
    recovered = snapshot.read(RECOVERED_ROWS.name).selectExpr(
        "*", "true AS is_recovered"
    )
    return (
        snapshot.read(REJECTED_ROWS.name)
        .filter("reason = 'orphan'")
        .join(recovered, _REJECTED_ROW_KEY, "left")
        .groupBy("table_name")
        .agg(
            F.expr("count(*) AS orphan_rows"),
            F.expr("count(is_recovered) AS recovered_rows"),
        )
        .selectExpr("*", "orphan_rows - recovered_rows AS waiting_rows")
    )
