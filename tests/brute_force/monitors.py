"""Expected final output of the streaming monitoring queries."""

from datetime import timedelta

from tests.brute_force import model
from tests.brute_force.model import TABLE_SPECS, group_by


def stream_message_health(data):
    def get_group_key(m):
        kind = (
            m.type
            if m.verdict == "usable"
            else "sentinel" if m.verdict == "sentinel" else "unusable"
        )
        return m.publish_time.replace(minute=0, second=0, microsecond=0), kind

    for (hour, kind), messages in group_by(data.messages, get_group_key).items():
        sizes = [len(m.payload) for m in messages]
        yield dict(
            hour_start=hour,
            kind=kind,
            messages=len(sizes),
            payload_bytes=sum(sizes),
            max_payload_bytes=max(sizes),
        )


def stream_update_bursts(data):
    for name, messages in group_by(data.usable(), lambda m: m.name).items():
        bursts = []
        for m in sorted(messages, key=lambda m: m.publish_time):
            if not bursts or m.publish_time - bursts[-1][-1].publish_time > timedelta(
                minutes=30
            ):
                bursts.append([])
            bursts[-1].append(m)
        for burst in bursts:
            bounds = dict(
                first_publish_time=burst[0].publish_time,
                last_publish_time=burst[-1].publish_time,
            )
            yield dict(
                bounds,
                entity_name=name,
                messages=len(burst),
                newest_document_time=max(m.time for m in burst),
            )


def stream_change_rates(data):
    windowed_mods = []
    for mod in (mod for mod in data.mods if not mod.defect):
        latest_start = mod.time.replace(
            minute=mod.time.minute // 15 * 15, second=0, microsecond=0
        )
        window_starts = (
            latest_start - timedelta(minutes=offset) for offset in (0, 15, 30, 45)
        )
        windowed_mods += [
            (start, mod.sent_table.lower(), mod.mod_type, mod.record_id)
            for start in window_starts
        ]
    for (start, table, mod_type), rows in group_by(
        windowed_mods, lambda row: row[:3]
    ).items():
        yield dict(
            window_start=start,
            table_name=table,
            mod_type=mod_type,
            records=len(set(rows)),
            changes=len(rows),
        )


def stream_balance_totals(data):
    tables = data.tables()
    for change in data.changes("Accounts"):
        model.apply_change(tables, change)
    for status, rows in group_by(
        tables["Accounts"].values(), lambda row: row["status"]
    ).items():
        balances = [row["balance"] or 0 for row in rows]
        num_owing = sum(balance > 0 for balance in balances)
        yield dict(
            status=status,
            accounts=len(rows),
            accounts_owing=num_owing,
            balance_cents=sum(map(model.cents, balances)),
        )


def stream_overage_alerts(data):
    plans = data.stored("Plans")
    for change in (
        change for change in data.changes("Usage") if change.mod_type != "DELETE"
    ):
        used_gb = change.values.get("data_used_gb")
        limit_gb = plans.get(change.key[:3], {}).get("data_limit_gb")
        if used_gb is not None and limit_gb is not None and used_gb > limit_gb:
            key = dict(zip(TABLE_SPECS["Usage"].key, change.key))
            yield dict(
                change.origin | key,
                commit_timestamp=change.time,
                data_used_gb=used_gb,
                data_limit_gb=limit_gb,
            )


def stream_tickets_after_device_change(data):
    def get_prefixed_columns(prefix, change):
        values = dict(
            record_id=change.record_id,
            mod_position=change.position,
            id=change.key[2],
            commit=change.time,
        )
        return {f"{prefix}_{column}": value for column, value in values.items()}

    devices = group_by(
        (change for change in data.changes("Devices") if change.mod_type != "DELETE"),
        lambda c: c.key[:2],
    )
    for ticket in (
        change for change in data.changes("Tickets") if change.mod_type == "INSERT"
    ):
        base_row = dict(
            customer_id=ticket.key[0],
            account_id=ticket.key[1],
            issue_type=ticket.values.get("issue_type"),
        )
        for device in devices[ticket.key[:2]]:
            if ticket.time - timedelta(days=7) <= device.time <= ticket.time:
                yield base_row | get_prefixed_columns(
                    "ticket", ticket
                ) | get_prefixed_columns("device", device)
