"""Reference implementations that compute the expected rows of the change feed queries."""

from collections import deque
from datetime import date, datetime, timedelta, timezone

from tests.brute_force import model
from tests.brute_force.model import TABLE_SPECS, group_by, joined


def _history_row(mod):
    return dict(
        mod.values,
        destination=f"{mod.table.lower()}_changes",
        record_timestamp=mod.time,
        mod_type=mod.mod_type,
    )


def replicate_change_feed(data):
    return [_history_row(change) for change in data.changes() if not change.cut_off]


def replicate_from_start_time(data):
    rows = [
        row
        for row in replicate_change_feed(data)
        if row["record_timestamp"].date() >= date(2025, 2, 1)
    ]
    daily_groups = group_by(
        rows,
        lambda row: (
            row["destination"],
            row["mod_type"],
            row["record_timestamp"].date(),
        ),
    )
    for (destination, mod_type, day), rows in daily_groups.items():
        commit_times = dict(
            first_commit=rows[0]["record_timestamp"],
            last_commit=rows[-1]["record_timestamp"],
        )
        yield dict(
            commit_times,
            destination=destination,
            mod_type=mod_type,
            commit_day=day,
            row_count=len(rows),
        )


def staging_change_log(data):
    for mod in (mod for mod in data.mods if not mod.defect):
        metadata = dict(
            mod.origin,
            table_name=mod.sent_table,
            mod_type=mod.mod_type,
            record_timestamp=mod.time,
        )
        yield dict(
            metadata,
            record_date=mod.time.date(),
            data_json=mod.data,
            field_count=len(mod.data),
        )


def audit_change_mods(data):
    for mod in data.mods:
        destination = (
            None if mod.defect == "system" else f"{mod.sent_table.lower()}_changes"
        )
        yield dict(
            mod.origin,
            verdict=mod.verdict(),
            destination=destination,
            cut_off=mod.cut_off,
        )


def replication_drift(data):
    source, replica = data.tables(), data.tables()
    for change in data.changes():
        for tables in [source] if change.cut_off else [source, replica]:
            model.apply_change(tables, change)
    for table in model.STORED_TABLES:
        for key in source[table].keys() | replica[table].keys():
            source_row, replica_row = source[table].get(key), replica[table].get(key)
            mismatched_columns = sorted(
                name
                for name in TABLE_SPECS[table].values
                if source_row
                and (not replica_row or replica_row[name] != source_row[name])
            )
            problem = (
                "missing" if not replica_row else "differs" if source_row else "extra"
            )
            if source_row != replica_row:
                yield dict(
                    table_name=table,
                    row_key=joined(key),
                    problem=problem,
                    columns=",".join(mismatched_columns),
                )


def backfill_product_history(data):
    tables = model.TABLES_BY_DOCUMENT_TYPE[model.PRODUCT]
    return [
        _history_row(mod) | mod.origin
        for mod in data.mods
        if mod.verdict(tables, mod_types=None) == "ok"
    ]


def apply_changes_to_store(data):
    tables = data.tables()
    for change in data.changes():
        model.apply_change(tables, change)
    return [
        dict(row, table_name=name, row_key=joined(key))
        for name, rows in tables.items()
        for key, row in rows.items()
    ]


def compact_change_history(data):
    for (table, key), changes in group_by(
        data.changes(), lambda change: (change.table, change.key)
    ).items():
        net_type, values = "UPDATE", {}
        for change in changes:
            if change.mod_type != "UPDATE":
                net_type, values = "INSERT", {}
            if change.mod_type != "DELETE":
                values |= {
                    name: value
                    for name, value in change.values.items()
                    if name not in TABLE_SPECS[table].key
                }
        json_values = {
            name: str(value) if type(value) in (date, int) else value
            for name, value in values.items()
        }
        yield dict(
            table_name=table,
            row_key=joined(key),
            changes=len(changes),
            last_commit=changes[-1].time,
            net_type="DELETE" if changes[-1].mod_type == "DELETE" else net_type,
            net_columns=",".join(sorted(values)),
            new_values_json=json_values,
        )


def account_version_history(data):
    timelines = {key: {None: row} for key, row in data.stored("Accounts").items()}
    for change, _, after in data.applied("Accounts"):
        timelines.setdefault(change.key, {})[change.time] = after
    for timeline in timelines.values():
        versions, current_row = [], None
        for commit_time, row in timeline.items():
            if row != current_row and current_row:
                versions[-1].update(valid_to=commit_time, is_current=False)
            if row != current_row and row:
                versions.append(
                    dict(
                        row,
                        version_number=len(versions) + 1,
                        valid_from=commit_time,
                        is_current=True,
                    )
                )
            current_row = row
        yield from versions


def accounts_as_of(data):
    tables, last_commits = data.tables(), {}
    for change in data.changes("Accounts"):
        if change.time <= datetime(2025, 2, 15, tzinfo=timezone.utc):
            model.apply_change(tables, change)
            last_commits[change.key] = change.time
    return [
        dict(row, last_commit=last_commits.get(key))
        for key, row in tables["Accounts"].items()
    ]


def change_sequence_audit(data):
    problems = {
        ("INSERT", True): "insert_on_existing",
        ("UPDATE", False): "update_on_missing",
    }
    problems["DELETE", False] = "delete_on_missing"
    previous_commits = {}
    for change, before, _ in data.applied():
        if problem := problems.get((change.mod_type, bool(before))):
            commit_times = dict(
                commit_timestamp=change.time,
                previous_commit=previous_commits.get((change.table, change.key)),
            )
            yield dict(
                change.origin | commit_times,
                table_name=change.table,
                row_key=joined(change.key),
                problem=problem,
            )
        previous_commits[change.table, change.key] = change.time


def column_change_frequency(data):
    writes = [
        (change.table, name, change.key, (before or {}).get(name), after[name])
        for change, before, after in data.applied()
        for name in change.values
        if change.mod_type == "UPDATE" and name not in TABLE_SPECS[change.table].key
    ]
    for (table, name), rows in group_by(writes, lambda write: write[:2]).items():
        yield dict(
            table_name=table,
            column_name=name,
            writes=len(rows),
            changed=sum(old != new for *_, old, new in rows),
            cleared=sum(old is not None and new is None for *_, old, new in rows),
            rows_written=len({write[2] for write in rows}),
        )


def customer_audit_trail(data):
    for change, before, after in data.applied("Customers", "Address"):
        metadata = dict(
            change.origin,
            table_name=change.table,
            mod_type=change.mod_type,
            commit_timestamp=change.time,
        )
        metadata.update(zip(TABLE_SPECS[change.table].key, change.key))
        for name in TABLE_SPECS[change.table].values:
            old, new = ((row or {}).get(name) for row in (before, after))
            if old != new:
                yield dict(
                    metadata,
                    column_name=name,
                    old_value=old and str(old),
                    new_value=new and str(new),
                )


def daily_balance_totals(data):
    tables = data.tables()
    pending_changes = deque(data.changes("Accounts"))
    for day in (date(2025, 1, 1) + timedelta(day_offset) for day_offset in range(90)):
        while pending_changes and pending_changes[0].time.date() <= day:
            model.apply_change(tables, pending_changes.popleft())
        for status, rows in group_by(
            tables["Accounts"].values(), lambda row: row["status"]
        ).items():
            balance_cents = sum(model.cents(row["balance"]) for row in rows)
            yield dict(
                day=day, status=status, accounts=len(rows), balance_cents=balance_cents
            )


def account_status_transitions(data):
    status_start_times, transitions = {}, []
    for change, before, after in data.applied("Accounts"):
        if before and after and before["status"] != after["status"]:
            hours = (
                (change.time - status_start_times[change.key]) / timedelta(hours=1)
                if change.key in status_start_times
                else None
            )
            transitions.append(
                (
                    model.month(change.time),
                    before["status"],
                    after["status"],
                    change.key,
                    hours,
                )
            )
            status_start_times[change.key] = change.time
        elif after and not before:
            status_start_times[change.key] = change.time
    for (month, from_status, to_status), rows in group_by(
        transitions, lambda transition: transition[:3]
    ).items():
        counts = dict(
            transitions=len(rows), accounts=len({transition[3] for transition in rows})
        )
        hours = model.mean(
            transition[4] for transition in rows if transition[4] is not None
        )
        yield dict(
            counts,
            commit_month=month,
            from_status=from_status,
            to_status=to_status,
            mean_hours=hours,
        )


def bills_with_account_state(data):
    tables = data.tables()
    pending_changes = deque(data.changes("Accounts"))
    for bill in (
        change for change in data.changes("Billing") if change.mod_type == "INSERT"
    ):
        while pending_changes and pending_changes[0].time <= bill.time:
            model.apply_change(tables, pending_changes.popleft())
        account = tables["Accounts"].get(bill.key[:2], {})
        yield dict(
            bill.origin | dict(zip(TABLE_SPECS["Billing"].key, bill.key)),
            commit_timestamp=bill.time,
            total_amount=bill.values.get("total_amount"),
            account_exists=bool(account),
            account_status=account.get("status"),
            account_balance=account.get("balance"),
        )


def bill_payment_delays(data):
    issued_bills, payment_times = {}, {}
    for change in (
        change for change in data.changes("Billing") if change.mod_type != "DELETE"
    ):
        if change.mod_type == "INSERT":
            issued_bills.setdefault(change.key, change)
        if (
            change.key in issued_bills
            and (change.values.get("payment_status") or "").lower() == "paid"
        ):
            payment_times.setdefault(change.key, change.time)
    groups = group_by(
        issued_bills.values(),
        lambda bill: (model.month(bill.time), bill.values.get("payment_method")),
    )
    for (month, method), bills in groups.items():
        paid_bills = [bill for bill in bills if bill.key in payment_times]
        yield dict(
            issue_month=month,
            payment_method=method,
            bills=len(bills),
            paid=len(paid_bills),
            paid_late=sum(
                payment_times[bill.key].date()
                > (bill.values.get("due_date") or date.max)
                for bill in paid_bills
            ),
            mean_days_to_pay=model.mean(
                (payment_times[bill.key] - bill.time) / timedelta(days=1)
                for bill in paid_bills
            ),
        )
