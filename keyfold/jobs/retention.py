"""Apply a change feed in monthly commits that retain history, and expire old snapshots and changes."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyfold.functions.sql import literal
from keyfold.functions.times import truncate_to_month, to_utc_date
from keyfold.operators.changes import select_table_changes, get_row_changes
from keyfold.operators.joins import union_all
from keyfold.operators.replay import as_inserts, get_last_writes, with_current_values
from keyfold.plans.tables import Table, required
from keyfold.session import run_concurrently
from keyfold.sources.scratch import materialize, scratch_scope
from keyfold.sources.store import DELETED, Commit, Expiry, Store

# The tagged row changes that each commit applied.
APPLIED_CHANGES = Table(
    "applied_changes",
    required(
        applied_in="bigint",
        commit_day="date",
        commit_timestamp="timestamp",
        record_id="bigint",
    )
    + required(mod_position="int", mod_type="string", table_name="string")
    + required(texts="array<string>", named="array<boolean>"),
    partition_by=("commit_day",),
    cluster_by=("table_name",),
)

# Change counts per commit and table, retained after the changes themselves expire.
APPLIED_COUNTS = Table(
    "applied_counts",
    required(applied_in="bigint", table_name="string", changes="bigint"),
)

_LAST_APPLIED_MONTH_KEY = "last_applied_month"


def apply_changes_by_month(
    records: DataFrame, tables: Sequence[Table], store: Store
) -> None:
    """Write one commit per month that has row changes, oldest first, resuming after the last applied month."""
    with scratch_scope():
        day_expr = to_utc_date("commit_timestamp")
        dated_changes = get_row_changes(records, tables).selectExpr(
            "*", f"{day_expr} AS commit_day", f"{truncate_to_month(day_expr)} AS month"
        )
        changes = materialize(dated_changes, read_by="month")
        last_applied_month = store.snapshot().progress.get(_LAST_APPLIED_MONTH_KEY, "")
        for month in sorted(
            row.month
            for row in changes.select("month").distinct().collect()
            if str(row.month) > last_applied_month
        ):
            commit = store.begin().create(APPLIED_CHANGES, APPLIED_COUNTS)
            month_changes = changes.filter(f"month = {literal(month)}").withColumn(
                "applied_in", F.lit(commit.number)
            )
            for table, df in zip(
                tables,
                run_concurrently(
                    store.spark,
                    partial(_compute_changed_rows, month_changes, commit),
                    tables,
                ),
            ):
                commit.put(table.name, df)
            counts = month_changes.groupBy("applied_in", "table_name").agg(
                F.count("*").alias("changes")
            )
            commit.progress[_LAST_APPLIED_MONTH_KEY] = str(month)
            commit.append(APPLIED_CHANGES.name, month_changes).append(
                APPLIED_COUNTS.name, counts
            ).publish()


def _compute_changed_rows(
    changes: DataFrame, commit: Commit, table: Table
) -> DataFrame:
    writes = select_table_changes(changes, table)
    stored = as_inserts(commit.find(table.name, writes.select(*table.key)))
    return with_current_values(
        get_last_writes(union_all([writes, stored]), table), table
    ).withColumnRenamed("is_deleted", DELETED)


def expire_history(store: Store, keep: int) -> Expiry:
    """Expire all but the latest ``keep`` snapshots and the changes applied between them."""
    return store.expire(
        keep, logs=store.snapshot().tables.keys() & {APPLIED_CHANGES.name}
    )


def build_retention_report(store: Store, tables: Sequence[Table]) -> DataFrame:
    """Report retention status, row count, and retained and expired change counts per snapshot (0-based) and table."""
    latest = store.snapshot()
    oldest_retained = max(store.kept_from(), 1)
    group_columns = ["applied_in", "table_name"]
    table_names = F.lit([table.name for table in tables])
    partial_counts = [
        store.spark.range(1, latest.number + 1)
        .select("id", F.explode(table_names))
        .toDF(*group_columns),
        latest.read(APPLIED_COUNTS.name),
        latest.read(APPLIED_CHANGES.name).selectExpr(*group_columns, "1L AS remaining"),
        *(
            snapshot.read(table.name)
            .selectExpr(f"{snapshot.number}L", literal(table.name), "1L")
            .toDF(*group_columns, "rows")
            for snapshot in map(
                store.snapshot, range(oldest_retained, latest.number + 1)
            )
            for table in tables
        ),
    ]
    totals = (
        F.expr(f"coalesce(sum({name}), 0) AS {name}")
        for name in ("rows", "changes", "remaining")
    )
    return (
        union_all(partial_counts)
        .groupBy(group_columns)
        .agg(*totals)
        .selectExpr(
            "int(applied_in - 1) AS snapshot_number",
            "table_name",
            f"applied_in >= {oldest_retained} AS kept",
            f"IF(applied_in >= {oldest_retained}, rows, NULL) AS row_count",
            "remaining AS changes_kept",
            "changes - remaining AS changes_removed",
        )
    )
