"""Streaming monitors for a change feed. All count a redelivered record once and accept arbitrarily late data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keyfold.functions.numbers import overflows_cents, to_cents
from keyfold.functions.times import SECONDS_PER_DAY, to_utc_date
from keyfold.operators.changes import (
    COMMIT_ORDER,
    IS_SYSTEM,
    select_table_changes,
    flatten_mods,
    filter_records_by_table,
    get_valid_changes,
)
from keyfold.operators.joins import interval_join, lookup_join, union_all
from keyfold.operators.replay import (
    as_inserts,
    last_write_columns,
    get_last_writes,
    with_current_values,
    merge_last_writes,
)
from keyfold.plans.catalog import ACCOUNT_KEY, ACCOUNTS, DEVICES, PLANS, TICKETS, USAGE
from keyfold.plans.tables import Table, optional, required
from keyfold.sources.scratch import materialize
from keyfold.sources.store import Commit, Store
from keyfold.sources.streams import read_change_stream
from keyfold.streaming.feed import claim_unseen_records
from keyfold.streaming.runner import CONTINUOUSLY, BatchHandler, Schedule, start_stream

DEVICE_LOOKBACK_SECONDS = 7 * SECONDS_PER_DAY

_ACCOUNT_KEY_COLUMNS = ACCOUNTS.columns[: len(ACCOUNTS.key)]

CHANGE_RATES = Table(
    "change_rates",
    required(
        window_start="timestamp",
        table_name="string",
        mod_type="string",
        records="bigint",
        changes="bigint",
    ),
    key=("window_start", "table_name", "mod_type"),
)

# A deleted account is kept as a tombstone, so a late change committed before the delete cannot restore it.
LIVE_ACCOUNTS = Table(
    "live_accounts",
    ACCOUNTS.columns + required(is_deleted="boolean"),
    key=ACCOUNTS.key,
    hidden=last_write_columns(ACCOUNTS),
)

# A total that overflows 64 bits is reported as null, and recovers once it is back in range.
BALANCE_TOTALS = Table(
    "balance_totals",
    optional(status="string")
    + required(accounts="bigint", accounts_owing="bigint")
    + optional(balance_cents="bigint"),
    key=("status",),
    hidden=optional(exact_cents="decimal(38, 0)"),
)

# Changes that were not applied. Rows rejected during the initial load have no feed position.
REJECTED_ACCOUNT_CHANGES = Table(
    "rejected_account_changes",
    optional(record_id="bigint", mod_position="int", commit_timestamp="timestamp")
    + required(mod_type="string", reason="string")
    + ACCOUNTS.columns,
)

OVERAGE_ALERTS = Table(
    "overage_alerts",
    required(record_id="bigint", mod_position="int", commit_timestamp="timestamp")
    + USAGE.columns[: len(USAGE.key)]
    + required(data_used_gb="double", data_limit_gb="bigint"),
)

_TICKET_ORIGIN_COLUMNS = required(ticket_record_id="bigint", ticket_mod_position="int")
_DEVICE_ORIGIN_COLUMNS = required(device_record_id="bigint", device_mod_position="int")
_TICKET_COLUMNS = required(ticket_id="string") + optional(issue_type="string")
_DAILY_PARTITIONING = {
    "hidden": optional(commit_day="date"),
    "partition_by": ("commit_day",),
}
NEW_TICKETS = Table(
    "new_tickets",
    _ACCOUNT_KEY_COLUMNS
    + _TICKET_ORIGIN_COLUMNS
    + _TICKET_COLUMNS
    + required(ticket_commit="timestamp"),
    **_DAILY_PARTITIONING,
)
DEVICE_WRITES = Table(
    "device_writes",
    _ACCOUNT_KEY_COLUMNS
    + _DEVICE_ORIGIN_COLUMNS
    + required(device_id="string", device_commit="timestamp"),
    **_DAILY_PARTITIONING,
)
TICKET_DEVICE_PAIRS = Table(
    "ticket_device_pairs",
    _TICKET_ORIGIN_COLUMNS
    + _DEVICE_ORIGIN_COLUMNS
    + _ACCOUNT_KEY_COLUMNS
    + _TICKET_COLUMNS
    + required(
        device_id="string", ticket_commit="timestamp", device_commit="timestamp"
    ),
)


def _start(
    feed: str,
    store: Store,
    tables: Sequence[Table],
    batch_handler: BatchHandler,
    schedule: Schedule,
) -> StreamingQuery:
    store.create(tables)
    records = read_change_stream(store.spark, feed, *schedule.limits)
    return start_stream(records, store, tables[0].name, batch_handler, schedule)


def _sum_by_key(parts: Sequence[DataFrame], table: Table) -> DataFrame:
    return (
        union_all(parts)
        .groupBy(*table.key)
        .agg(*(F.expr(f"sum({name}) AS {name}") for name in table.value_names))
    )


def change_rates(
    records: DataFrame,
    window_duration: str = "1 hour",
    slide_duration: str = "15 minutes",
) -> DataFrame:
    """Count changes and their records per table, mod type and sliding window. Expects deduplicated records.

    Changes are pre-aggregated per slide interval, so only those counts are copied into the overlapping windows.
    """
    slide_counts = (
        flatten_mods(records)
        .filter("defect IS NULL")
        .groupBy(
            F.window("commit_timestamp", slide_duration),
            F.expr("lower(sent_table) AS table_name"),
            "mod_type",
        )
        .agg(
            F.expr("count(DISTINCT record_id) AS records"),
            F.expr("count(*) AS changes"),
        )
        .selectExpr("window.start AS step_start", *CHANGE_RATES.column_names[1:])
    )
    windowed_counts = slide_counts.select(
        "*", F.window("step_start", window_duration, slide_duration)
    ).selectExpr("*", "window.start window_start")
    return _sum_by_key([windowed_counts], CHANGE_RATES)


def start_change_rates(
    feed: str, store: Store, schedule: Schedule = CONTINUOUSLY
) -> StreamingQuery:
    """Start a stream that maintains ``change_rates``, the write load on the store."""

    def upsert_rates(records: DataFrame, commit: Commit) -> None:
        batch_rates = materialize(
            change_rates(
                claim_unseen_records(
                    records.filter(f"NOT {IS_SYSTEM}"), commit, CHANGE_RATES.name
                )
            )
        )
        existing_rates = commit.find(
            CHANGE_RATES.name, batch_rates.selectExpr(*CHANGE_RATES.key)
        )
        commit.put(
            CHANGE_RATES.name, _sum_by_key([existing_rates, batch_rates], CHANGE_RATES)
        )

    return _start(feed, store, [CHANGE_RATES], upsert_rates, schedule)


def _balance_deltas(accounts: DataFrame, sign: int) -> DataFrame:
    return accounts.filter("NOT is_deleted").selectExpr(
        "status",
        f"{sign}L AS accounts",
        f"IF(balance > 0, {sign}L, 0L) AS accounts_owing",
        f"CAST({sign} * {to_cents('balance')} AS decimal(38, 0)) AS balance_cents",
    )


def _update_accounts(changes: DataFrame, commit: Commit) -> None:
    """Merge changes into the affected accounts and apply the resulting deltas to the totals."""
    changes = materialize(changes)
    is_out_of_range = overflows_cents("balance")
    rejected_changes = (
        changes.filter(is_out_of_range)
        .distinct()
        .selectExpr("*", "'amount_out_of_range' AS reason")
    )
    commit.create(REJECTED_ACCOUNT_CHANGES).append_new(
        REJECTED_ACCOUNT_CHANGES.name, rejected_changes, COMMIT_ORDER
    )
    last_writes = materialize(
        get_last_writes(changes.filter(f"NOT {is_out_of_range}"), ACCOUNTS)
    )
    existing_accounts = commit.find(
        LIVE_ACCOUNTS.name, last_writes.selectExpr(*ACCOUNT_KEY), hidden=True
    )
    updated_accounts = materialize(
        with_current_values(
            merge_last_writes(existing_accounts, last_writes, ACCOUNTS), ACCOUNTS
        )
    )
    existing_totals = commit.read(BALANCE_TOTALS.name, hidden=True)
    existing_totals = existing_totals.withColumn(
        "balance_cents", F.coalesce("exact_cents", "balance_cents")
    )
    totals = _sum_by_key(
        [
            existing_totals,
            _balance_deltas(existing_accounts, -1),
            _balance_deltas(updated_accounts, 1),
        ],
        BALANCE_TOTALS,
    )
    balance_columns = {
        "exact_cents": F.col("balance_cents"),
        "balance_cents": F.col("balance_cents").try_cast("bigint"),
    }
    commit.put(LIVE_ACCOUNTS.name, updated_accounts).replace(
        BALANCE_TOTALS.name, totals.filter("accounts > 0").withColumns(balance_columns)
    )


def start_balance_totals(
    feed: str, accounts: DataFrame, store: Store, schedule: Schedule = CONTINUOUSLY
) -> StreamingQuery:
    """Start a stream that maintains ``live_accounts`` and ``balance_totals``, seeded from ``accounts`` on the first run.

    Each value is stored with its position in commit order, so a late-arriving change never overwrites
    a newer one and redelivery is idempotent. A change whose balance overflows when converted to cents
    is quarantined in ``rejected_account_changes``.
    """

    def apply_account_changes(records: DataFrame, commit: Commit) -> None:
        _update_accounts(
            select_table_changes(
                get_valid_changes(
                    filter_records_by_table(records, [ACCOUNTS]), [ACCOUNTS]
                ),
                ACCOUNTS,
            ),
            commit,
        )

    initial_commit = store.begin()
    if LIVE_ACCOUNTS.name not in initial_commit.base.tables:
        _update_accounts(
            as_inserts(accounts), initial_commit.create(LIVE_ACCOUNTS, BALANCE_TOTALS)
        )
        initial_commit.publish()
    return _start(feed, store, [BALANCE_TOTALS], apply_account_changes, schedule)


def find_overages(usage_changes: DataFrame, plans: DataFrame) -> DataFrame:
    """Return the usage changes that exceed their plan's data limit."""
    readings = usage_changes.filter("mod_type <> 'DELETE' AND data_used_gb IS NOT NULL")
    limits = plans.selectExpr(*PLANS.key, "data_limit_gb").filter(
        "data_limit_gb IS NOT NULL"
    )
    overages = lookup_join(readings, limits, PLANS.key, "inner").filter(
        "data_used_gb > data_limit_gb"
    )
    return overages.selectExpr(*OVERAGE_ALERTS.column_names)


def start_overage_alerts(
    feed: str, plans: DataFrame, store: Store, schedule: Schedule = CONTINUOUSLY
) -> StreamingQuery:
    """Start a stream that appends to ``overage_alerts`` whenever a usage change exceeds the limit in ``plans``."""

    def append_alerts(records: DataFrame, commit: Commit) -> None:
        unseen_records = claim_unseen_records(
            filter_records_by_table(records, [USAGE]), commit, OVERAGE_ALERTS.name
        )
        commit.append(
            OVERAGE_ALERTS.name,
            find_overages(
                select_table_changes(get_valid_changes(unseen_records, [USAGE]), USAGE),
                plans,
            ),
        )

    return _start(feed, store, [OVERAGE_ALERTS], append_alerts, schedule)


def _select_events(
    changes: DataFrame, table: Table, prefix: str, *values: str
) -> DataFrame:
    origin_columns = (
        f"record_id AS {prefix}_record_id",
        f"mod_position AS {prefix}_mod_position",
    )
    return select_table_changes(changes, table).selectExpr(
        *ACCOUNT_KEY, *origin_columns, *values, f"commit_timestamp AS {prefix}_commit"
    )


def start_tickets_after_device_change(
    feed: str,
    store: Store,
    schedule: Schedule = CONTINUOUSLY,
    lookback_seconds: int = DEVICE_LOOKBACK_SECONDS,
) -> StreamingQuery:
    """Start a stream that joins each new ticket to its account's device changes within the lookback window.

    Either side may arrive first, so both are persisted. A pair is appended to ``ticket_device_pairs``
    in the batch that completes it.
    """

    def join_tickets_to_devices(tickets: DataFrame, devices: DataFrame) -> DataFrame:
        return interval_join(
            tickets,
            devices,
            ACCOUNT_KEY,
            ("ticket_commit", "device_commit"),
            lookback_seconds,
        )

    def read_join_candidates(
        table: Table, new_events: DataFrame, commit: Commit
    ) -> DataFrame:
        """Read the stored events that could match new events from the other side of the join."""
        # The commit time is the last column on both sides. Prune to the daily partitions the new events can match.
        lookback_days = lookback_seconds // SECONDS_PER_DAY + 1
        date_bounds = (
            f"{agg_func}({to_utc_date(new_events.columns[-1])})"
            for agg_func in ("min", "max")
        )
        min_date, max_date = (
            F.lit(day).cast("date")
            for day in new_events.selectExpr(*date_bounds).first()
        )
        stored_events = commit.read(table.name, hidden=True).filter(
            F.col("commit_day").between(
                min_date - lookback_days, max_date + lookback_days
            )
        )
        return lookup_join(
            stored_events.drop("commit_day"),
            new_events.select(ACCOUNT_KEY).distinct(),
            ACCOUNT_KEY,
            "left_semi",
        )

    def append_pairs(records: DataFrame, commit: Commit) -> None:
        unseen_records = claim_unseen_records(
            filter_records_by_table(records, [TICKETS, DEVICES]),
            commit,
            TICKET_DEVICE_PAIRS.name,
        )
        changes = materialize(get_valid_changes(unseen_records, [TICKETS, DEVICES]))
        tickets = _select_events(
            changes.filter("mod_type = 'INSERT'"),
            TICKETS,
            "ticket",
            "ticket_id",
            "issue_type",
        )
        devices = _select_events(
            changes.filter("mod_type <> 'DELETE'"), DEVICES, "device", "device_id"
        )
        new_ticket_pairs = join_tickets_to_devices(
            tickets,
            union_all([devices, read_join_candidates(DEVICE_WRITES, tickets, commit)]),
        )
        stored_ticket_pairs = join_tickets_to_devices(
            read_join_candidates(NEW_TICKETS, devices, commit), devices
        )
        commit.append(
            TICKET_DEVICE_PAIRS.name, union_all([new_ticket_pairs, stored_ticket_pairs])
        )
        for table, events in ((NEW_TICKETS, tickets), (DEVICE_WRITES, devices)):
            commit.append(
                table.name,
                events.selectExpr(
                    "*", f"{to_utc_date(events.columns[-1])} AS commit_day"
                ),
            )

    return _start(
        feed,
        store,
        [TICKET_DEVICE_PAIRS, NEW_TICKETS, DEVICE_WRITES],
        append_pairs,
        schedule,
    )
