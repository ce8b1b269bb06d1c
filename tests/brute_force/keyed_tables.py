"""Reference implementations that compute the expected rows for keyed table validations and updates."""

import json
from collections import Counter

from tests.brute_force import model
from tests.brute_force.model import TABLE_SPECS, group_by, joined, get_primary_key


def _simulate_upsert(data, table):
    rows = [
        row
        for m in data.fresh(model.CUSTOMER)
        if not (row := m.row(table)).flaws and not row.made
    ]
    after = data.stored(table)
    for row in rows:
        model.upsert(after, row)
    return data.stored(table), after, {row.key for row in rows}


def upsert_billing(data):
    before, after, upserted_keys = _simulate_upsert(data, "Billing")
    for key, row in after.items():
        no_op_action = "unchanged" if key in upserted_keys else "untouched"
        yield dict(
            row,
            action=(
                "inserted"
                if key not in before
                else no_op_action if row == before[key] else "updated"
            ),
        )


def capture_account_changes(data):
    before, after, _ = _simulate_upsert(data, "Accounts")
    for key, row in after.items():
        old_row, new_row = before.get(key), None if row["status"] == "Closed" else row
        if old_row != new_row:
            changed_values = {
                name: new_row[name]
                for name in TABLE_SPECS["Accounts"].values
                if new_row and (not old_row or old_row[name] != new_row[name])
            }
            mod_type = "INSERT" if not old_row else "UPDATE" if new_row else "DELETE"
            changed_columns = ",".join(sorted(changed_values))
            yield dict(
                changed_values,
                customer_id=key[0],
                account_id=key[1],
                mod_type=mod_type,
                written_columns=changed_columns,
            )


def foreign_key_orphans(data):
    relationships = [
        (table, TABLE_SPECS[table].parent, TABLE_SPECS[TABLE_SPECS[table].parent].key)
        for table in model.STORED_TABLES[1:]
    ]
    for child, parent, columns in [
        *relationships,
        ("Tickets", "Devices", ["device_id"]),
    ]:
        parent_keys = {
            tuple(row[name] for name in columns) for row in data.exported[parent]
        }
        for key, row in data.stored(child).items():
            foreign_key = tuple(row[name] for name in columns)
            if None not in foreign_key and foreign_key not in parent_keys:
                yield dict(
                    child_table=child,
                    row_key=joined(key),
                    parent_table=parent,
                    missing_key=joined(foreign_key),
                )


def duplicate_key_check(data):
    unique_constraints = [
        (table, "primary", TABLE_SPECS[table].key) for table in model.STORED_TABLES
    ] + [("Devices", "device_id", ["device_id"])]
    for table, key_name, columns in unique_constraints:
        for key, rows in group_by(
            data.exported[table],
            lambda row, columns=columns: tuple(map(row.get, columns)),
        ).items():
            counts = dict(
                row_count=len(rows),
                distinct_rows=len({tuple(row.values()) for row in rows}),
            )
            if len(rows) > 1:
                yield dict(
                    counts, table_name=table, key_name=key_name, key_value=joined(key)
                )


def load_store_by_hierarchy(data):
    tables = data.tables()
    for table, rows in tables.items():
        for key, row in rows.items():
            ancestor, levels_up = TABLE_SPECS[table].parent, 1
            while ancestor and get_primary_key(ancestor, row) in tables[ancestor]:
                ancestor = TABLE_SPECS[ancestor].parent
                levels_up = levels_up + 1
            if ancestor:
                yield dict(
                    table_name=table,
                    row_key=joined(key),
                    missing_table=ancestor,
                    levels_up=levels_up,
                )


def cascade_delete(data):
    deleted_customer_ids = {
        change.key[0]
        for change in data.changes("Customers")
        if change.mod_type == "DELETE"
    }
    closed_account_keys = {
        key for key, row in data.stored("Accounts").items() if row["status"] == "Closed"
    }
    for table, rows in data.tables().items():
        for key, row in rows.items():
            if (
                key[0] in deleted_customer_ids
                or (key[0], row.get("account_id")) in closed_account_keys
            ):
                yield dict(
                    table_name=table,
                    row_key=joined(key),
                    cause="customer" if key[0] in deleted_customer_ids else "account",
                )


def _delete_with_descendants(tables, table, key):
    """Delete the row with the given key and its descendants, yielding (table name, row) for each."""
    for name, rows in tables.items():
        if TABLE_SPECS[name].key[: len(key)] == TABLE_SPECS[table].key:
            yield from (
                (name, rows.pop(row_key))
                for row_key in [
                    row_key for row_key in rows if row_key[: len(key)] == key
                ]
            )


def mirror_store_with_deletes(data):
    tables = data.tables()
    model.write_rows_individually(tables, data.fresh(model.CUSTOMER))
    keys_to_delete = [
        ("Customers", change.key)
        for change in data.changes("Customers")
        if change.mod_type == "DELETE"
    ]
    keys_to_delete += [
        ("Accounts", key)
        for key, row in tables["Accounts"].items()
        if row["status"] == "Closed"
    ]
    for name, row in [
        deleted
        for table, key in keys_to_delete
        for deleted in _delete_with_descendants(tables, table, key)
    ]:
        key = {column: row[column] for column in TABLE_SPECS[name].key}
        yield dict(model.mask_generated_ids(key), table_name=name, is_deleted=True)
    yield from (dict(row, is_deleted=False) for row in model.flatten_tables(tables))


def enforce_constraints_on_write(data, tables=None):
    tables = tables or data.tables()
    for change in data.changes():
        spec, values = TABLE_SPECS[change.table], change.values
        rejection = dict(
            change.origin, table_name=change.table, row_key=joined(change.key)
        )
        device_id = values.get("device_id") if change.table == "Tickets" else None
        if change.mod_type == "DELETE":
            list(_delete_with_descendants(tables, change.table, change.key))
        elif any(
            isinstance(value, str) and len(value) > spec.kinds[name]
            for name, value in values.items()
        ):
            yield dict(rejection, reason="too_long")
        elif (
            spec.parent
            and get_primary_key(spec.parent, values) not in tables[spec.parent]
        ):
            yield dict(
                rejection,
                reason="no_parent",
                missing_key=joined(get_primary_key(spec.parent, values)),
            )
        elif device_id is not None and all(
            key[-1] != device_id for key in tables["Devices"]
        ):
            yield dict(rejection, reason="unknown_device", missing_key=device_id)
        else:
            model.apply_change(tables, change)


def expire_store_history(data):
    tables = data.tables()
    commits = [
        [],
        *group_by(data.changes(), lambda change: model.month(change.time)).values(),
    ]
    oldest_retained = max(len(commits) - 2, 0)
    for snapshot_number, changes in enumerate(commits):
        for change in changes:
            model.apply_change(tables, change)
        for table, rows in tables.items():
            change_count = sum(change.table == table for change in changes)
            retention_counts = dict(
                changes_kept=change_count * (snapshot_number > oldest_retained),
                changes_removed=change_count * (snapshot_number <= oldest_retained),
            )
            snapshot_status = (
                dict(kept=True, row_count=len(rows))
                if snapshot_number >= oldest_retained
                else dict(kept=False)
            )
            yield dict(
                retention_counts,
                **snapshot_status,
                snapshot_number=snapshot_number,
                table_name=table,
            )


def extend_mapping_and_backfill(data):
    customers = {key[0]: dict(row) for key, row in data.stored("Customers").items()}
    channels = {}
    for m in sorted(
        (m for m in data.usable(model.CUSTOMER) if m.entity in customers),
        key=lambda m: m.time,
    ):
        if isinstance(
            paperless := model.resolve_scoped_path(
                m.document, "preferences.paperless", m.document
            ),
            bool,
        ):
            customers[m.entity]["paperless"] = paperless
        for channel in model.to_item_list(
            model.resolve_scoped_path(m.document, "preferences.channels", m.document)
        ):
            kind, consent = (
                model.resolve_scoped_path(channel, path, m.document)
                for path in ("kind", "consent.given")
            )
            if kind is not None:
                key = dict(customer_id=m.entity, kind=model.strip(model.to_text(kind)))
                row = channels.setdefault(
                    tuple(key.values()), dict(key, table_name="Channels")
                )
                row.update({"consent": consent} if isinstance(consent, bool) else {})
    return [
        *(dict(row, table_name="Customers") for row in customers.values()),
        *channels.values(),
    ]


def purge_deleted_customers(data):
    deletes = [
        change for change in data.changes("Customers") if change.mod_type == "DELETE"
    ]
    elements = (
        model.Message(file_id, None, json.dumps(value).encode())
        for file_id, _, value in data.file_elements()
    )
    elements_by_customer = group_by(
        (m for m in elements if m.type == model.CUSTOMER), lambda m: m.entity
    )
    message_counts = Counter(m.entity for m in data.documents(model.CUSTOMER))
    change_counts = Counter(
        model.to_text(mod.data.get("customer_id"))
        for mod in data.mods
        if not mod.defect
    )
    for customer_id, customer_deletes in group_by(
        deletes, lambda change: change.key[0]
    ).items():
        file_ids = [m.seq for m in elements_by_customer[customer_id]]
        counts = dict(
            messages_removed=message_counts[customer_id],
            changes_removed=change_counts[customer_id],
        )
        counts.update(elements_removed=len(file_ids), files_affected=len(set(file_ids)))
        yield dict(counts, customer_id=customer_id, deleted_at=customer_deletes[0].time)


def merge_repeated_addresses(data):
    dedup_columns = ["customer_id", *TABLE_SPECS["Address"].values]
    for (customer_id, *_), rows in group_by(
        data.exported["Address"], lambda row: tuple(map(row.get, dedup_columns))
    ).items():
        address_ids = [row["address_id"] for row in rows]
        for address_id in address_ids:
            yield dict(
                customer_id=customer_id,
                address_id=address_id,
                kept_address_id=min(address_ids),
                group_size=len(address_ids),
            )
