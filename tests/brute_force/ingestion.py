"""Reference implementations that compute the expected rows for the setup and ingestion jobs."""

import json
from collections import Counter
from datetime import datetime, timezone
from itertools import accumulate

from tests.brute_force import model
from tests.brute_force.model import (
    CUSTOMER,
    PRODUCT,
    TABLE_SPECS,
    flatten_tables,
    group_by,
    write_rows_individually,
)


def _write_in_panes(tables, messages, get_pane):
    existing_keys = {(table, key) for table, rows in tables.items() for key in rows}
    rows = (row for m in messages for row in m.rows)
    write_batches = group_by(
        rows,
        lambda row: (
            get_pane(row.message),
            list(TABLE_SPECS).index(row.table),
            row.message.entity,
        ),
    )
    for (pane, _, entity_id), rows in sorted(write_batches.items()):
        has_orphan = any(row.parent and row.parent not in existing_keys for row in rows)
        outcome = (
            "invalid"
            if any(row.flaws for row in rows)
            else "orphan" if has_orphan else "written"
        )
        if outcome == "written":
            existing_keys.update((row.table, row.key) for row in rows)
        yield pane, dict(
            entity_id=entity_id,
            table_name=rows[0].table,
            row_count=len(rows),
            outcome=outcome,
        )


def create_declared_tables(data):
    schemas = {"marks": (dict(entity_name="string", last_timestamp="timestamp"), 2)}
    staging_types = dict(
        table_name="string",
        mod_type="string",
        record_timestamp="timestamp",
        data_json="string",
    )
    schemas["staging"] = staging_types, 3
    for table, spec in TABLE_SPECS.items():
        column_types = {
            name: data_type if isinstance(data_type, str) else "string"
            for name, data_type in spec.kinds.items()
        }
        schemas[table] = column_types, len(spec.key)
        if table in model.STORED_TABLES:
            schemas[f"{table.lower()}_changes"] = dict(
                column_types, record_timestamp="timestamp", mod_type="string"
            ), len(spec.key)
    for table, (column_types, required_count) in schemas.items():
        row_count = len(data.marks()) if table == "marks" else 0
        for index, (name, data_type) in enumerate(column_types.items()):
            yield dict(
                table_name=table,
                column_name=name,
                data_type=data_type,
                is_required=index < required_count,
                row_count=row_count,
            )


def _get_product_ledger_entries(data):
    """Yield (message, ledger entry) for each product document checked against a watermark."""
    watermarks = data.marks()
    for m in (m for m in data.documents(PRODUCT) if m.time):
        features = model.resolve_plain_path(m.document, "product.features")
        manufacturer_id = model.normalize_id(
            model.resolve_plain_path(
                m.document, model.SHARED_ID_PATHS["manufacturer_id"], into_arrays=True
            )
        )
        ids = (
            m.entity,
            isinstance(features, list) and features and m.entity,
            manufacturer_id,
        )
        entity_names = [
            f"{table}_{entity_id}"
            for table, entity_id in zip(model.TABLES_BY_DOCUMENT_TYPE[PRODUCT], ids)
            if entity_id
        ]
        if prior_watermarks := {name: watermarks.get(name) for name in entity_names}:
            advanced_name = model.advance_first_watermark(
                watermarks, entity_names, m.time
            )
            name = advanced_name or entity_names[0]
            outcome = (
                "admitted"
                if advanced_name
                else "repeat" if prior_watermarks[name] == m.time else "stale"
            )
            yield m, dict(
                outcome=outcome,
                entity_name=name,
                prior_mark=prior_watermarks[name],
                document_time=m.time,
            )


def ingest_product_stream(data):
    tables = {}
    write_rows_individually(
        tables,
        [
            m
            for m, entry in _get_product_ledger_entries(data)
            if entry["outcome"] == "admitted"
        ],
        by_time=True,
    )
    return flatten_tables(tables)


def ingest_with_message_ledger(data):
    entries = {m.seq: entry for m, entry in _get_product_ledger_entries(data)}
    outcome_counts = write_rows_individually(
        {},
        [
            m
            for m in data.messages
            if entries.get(m.seq, {}).get("outcome") == "admitted"
        ],
    )
    for m in data.messages:
        default_outcome = (
            "sentinel"
            if m.verdict == "sentinel"
            else "passed_over" if m.type == CUSTOMER else "quarantined"
        )
        accepted = outcome_counts[m.seq, "accepted"]
        rejected = outcome_counts[m.seq, "invalid"] + outcome_counts[m.seq, "orphan"]
        yield dict(
            entries.get(m.seq, {"outcome": default_outcome}),
            seq=m.seq,
            rows_accepted=accepted,
            rows_rejected=rejected,
        )


def ingest_customer_stream(data):
    tables = data.tables()
    write_rows_individually(tables, data.fresh(CUSTOMER))
    return flatten_tables(tables)


def ingest_by_timed_panes(data):
    running_max_times = accumulate((m.publish_time for m in data.messages), max)
    pane_starts = (
        time.replace(second=time.second // 10 * 10, microsecond=0)
        for time in running_max_times
    )
    sentinel_counts = accumulate(m.verdict == "sentinel" for m in data.messages)
    pane_by_seq = dict(
        zip((m.seq for m in data.messages), zip(pane_starts, sentinel_counts))
    )
    writes = _write_in_panes({}, data.fresh(), lambda m: pane_by_seq[m.seq])
    return [dict(write, pane_start=start) for (start, _), write in writes]


def isolate_failed_writes(data):
    writes = _write_in_panes(
        data.tables(), data.fresh(CUSTOMER), lambda m: m.publish_time.date()
    )
    return [dict(write, publish_day=day) for day, write in writes]


def backfill_mixed_documents(data):
    tables = {table: {} for table in TABLE_SPECS}
    outcome_counts = write_rows_individually(tables, data.fresh(marks={}), by_time=True)
    for table, rows in tables.items():
        counts = {
            f"{outcome}_rows": outcome_counts[table, outcome]
            for outcome in ("invalid", "orphan", "accepted")
        }
        yield dict(
            counts,
            table_name=table,
            mapped_rows=sum(counts.values()),
            stored_rows=len(rows),
        )


def retry_orphaned_rows(data):
    fresh_messages = data.fresh(marks={})
    outcome_counts = write_rows_individually({}, fresh_messages)
    existing_keys = {None}
    for table in TABLE_SPECS:
        valid_rows = [
            row
            for m in fresh_messages
            for row in m.rows
            if row.table == table and not row.flaws
        ]
        existing_keys.update(
            [(table, row.key) for row in valid_rows if row.parent in existing_keys]
        )
        orphan_count = outcome_counts[table, "orphan"]
        pending_count = sum(row.parent not in existing_keys for row in valid_rows)
        if orphan_count:
            yield dict(
                table_name=table,
                orphan_rows=orphan_count,
                recovered_rows=orphan_count - pending_count,
                waiting_rows=pending_count,
            )


def files_to_history_run(data):
    payloads = (json.dumps(element).encode() for _, _, element in data.file_elements())
    messages = [
        model.Message(seq, None, payload) for seq, payload in enumerate(payloads)
    ]
    usable_messages = [
        m for m in messages if m.verdict == "usable" and m.type == CUSTOMER
    ]
    watermarks, tables = {}, {"Accounts": {}}
    write_rows_individually(
        tables,
        [
            m
            for m in usable_messages
            if model.advance_first_watermark(watermarks, [m.name], m.time)
        ],
    )
    return [
        dict(row, inserts=1)
        for key, row in tables["Accounts"].items()
        if not isinstance(key[1], model.GeneratedId)
    ]


def stream_freshness_gate(data):
    previous_times = {}
    for m in data.fresh(marks={}):
        yield dict(
            seq=m.seq,
            entity_name=m.name,
            document_time=m.time,
            previous_time=previous_times.get(m.name),
        )
        previous_times[m.name] = m.time


def ingest_restart_from_marks(data):
    watermarks = data.marks()
    first_run_messages = [
        m
        for m in data.usable()
        if m.publish_time < datetime(2025, 2, 15, tzinfo=timezone.utc)
    ]
    first_run_counts, second_run_counts = (
        Counter(
            model.advance_first_watermark(watermarks, [m.name], m.time) for m in run
        )
        for run in (first_run_messages, data.usable())
    )
    for name, time in watermarks.items():
        yield dict(
            entity_name=name,
            last_timestamp=time,
            admitted_first=first_run_counts[name],
            admitted_second=second_run_counts[name],
        )


def drain_on_sentinel(data):
    fresh_seqs = {m.seq for m in data.fresh()}
    drain_events = []
    pending_seqs = set()
    for m in data.messages:
        if m.verdict == "sentinel":
            drain_events.append(
                dict(
                    seq=m.seq,
                    drain_number=len(drain_events) + 1,
                    messages=len(pending_seqs),
                    admitted=len(pending_seqs & fresh_seqs),
                )
            )
            pending_seqs = set()
        else:
            pending_seqs.add(m.seq)
    return drain_events


def mark_table_snapshots(data):
    watermarks = data.marks()
    months = sorted({model.month(m.publish_time) for m in data.messages})
    messages_by_month = group_by(data.usable(), lambda m: model.month(m.publish_time))
    for snapshot_number, month in enumerate([None, *months]):
        for m in messages_by_month[month]:
            model.advance_first_watermark(watermarks, [m.name], m.time)
        yield from (
            dict(snapshot_number=snapshot_number, entity_name=name, last_timestamp=time)
            for name, time in watermarks.items()
        )
