"""Data quality reports for a change feed: late-arriving records and replica drift."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyfold.functions.ids import concat_key
from keyfold.functions.sql import literal, switch
from keyfold.functions.times import SECONDS_PER_DAY, SECONDS_PER_HOUR, seconds_between
from keyfold.operators.capture import capture_changes, named_columns
from keyfold.operators.changes import (
    ROW_CHANGE_COLUMNS,
    select_table_changes,
    validate_mods,
    deduplicate_records,
    flatten_mods,
    filter_records_by_table,
)
from keyfold.operators.joins import lookup_join, union_all
from keyfold.operators.ordered import with_running_aggregates, over_cumulative
from keyfold.operators.replay import apply_changes
from keyfold.plans.tables import Table
from keyfold.session import run_concurrently
from keyfold.sources.scratch import materialize

LATENESS_THRESHOLDS = {
    "late": 0,
    "over_an_hour": SECONDS_PER_HOUR,
    "over_a_day": SECONDS_PER_DAY,
    "over_a_week": 7 * SECONDS_PER_DAY,
}


def summarize_lateness(records: DataFrame) -> DataFrame:
    """Count redelivered and late records per table, measuring lag against the latest commit received so far.

    Each threshold's count is the number of records a consumer with that watermark delay could drop.
    """
    delivery_counts = records.groupBy(
        "record_id", "table_name", "commit_timestamp"
    ).agg(F.expr("count(*) AS deliveries"))
    lag = seconds_between("commit_timestamp", "newest")
    return (
        with_running_aggregates(
            delivery_counts,
            [],
            ["record_id"],
            newest=over_cumulative("max", "commit_timestamp"),
        )
        .groupBy(F.expr("lower(table_name) AS table_name"))
        .agg(
            F.expr("count(*) AS records"),
            F.expr("count_if(deliveries > 1) AS redelivered"),
            *(
                F.expr(f"count_if({lag} > {seconds}) AS {name}")
                for name, seconds in LATENESS_THRESHOLDS.items()
            ),
            F.expr(f"max({lag}) AS max_seconds"),
        )
    )


def detect_replica_drift(
    table_dfs: dict[Table, DataFrame], records: DataFrame
) -> DataFrame:
    """Find replica rows that drift because replication stops processing a record at its first invalid mod.

    ``problem`` is ``missing``, ``extra`` or ``differs``, and ``columns`` lists the columns that need repair.
    Only keys with a skipped change are rebuilt, once with all changes and once without the skipped ones.
    """
    tables = list(table_dfs)
    mods = validate_mods(
        flatten_mods(deduplicate_records(filter_records_by_table(records, tables))),
        tables,
    )
    changes = materialize(
        mods.filter("verdict = 'ok'").selectExpr(*ROW_CHANGE_COLUMNS, "cut_off"),
        read_by="table_name",
    )
    drift_type = switch(
        "mod_type", {"INSERT": "'missing'", "DELETE": "'extra'", "UPDATE": "'differs'"}
    )

    def find_drifted_rows(table: Table) -> DataFrame:
        affected_keys = (
            select_table_changes(changes.filter("cut_off"), table)
            .selectExpr(*table.key)
            .distinct()
        )

        def rebuild_rows(changes_to_apply: DataFrame) -> DataFrame:
            existing_rows = lookup_join(
                table_dfs[table], affected_keys, table.key, "left_semi"
            )
            return apply_changes(
                existing_rows,
                lookup_join(
                    select_table_changes(changes_to_apply, table),
                    affected_keys,
                    table.key,
                    "left_semi",
                ),
                table,
            )

        return capture_changes(
            rebuild_rows(changes.filter("NOT cut_off")), rebuild_rows(changes), table
        ).selectExpr(
            f"{literal(table.name)} AS table_name",
            f"{concat_key(table.key)} AS row_key",
            f"{drift_type} AS problem",
            f"{named_columns(table)} AS columns",
        )

    return union_all(
        run_concurrently(
            records.sparkSession,
            lambda table: materialize(find_drifted_rows(table)),
            tables,
        )
    )
