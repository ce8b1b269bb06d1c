"""Check that the tables written by batch jobs are consistent with their reported results."""

import json
from collections import Counter

import pytest

from keyfold.jobs.retention import (
    APPLIED_CHANGES,
    apply_changes_by_month,
    expire_history,
)
from keyfold.jobs.upkeep import delete_with_descendants, deduplicate_rows
from keyfold.operators.changes import select_table_changes
from keyfold.operators.integrity import find_foreign_key_violations
from keyfold.operators.replay import apply_changes
from keyfold.plans.catalog import ACCOUNTS, ADDRESS, CUSTOMER_TABLES
from keyfold.queries import documents, ingestion, keyed_tables
from keyfold.sources.exports import Exports
from tests.brute_force import model
from tests.brute_force.keyed_tables import enforce_constraints_on_write
from tests.support import assert_same_rows, collect_dicts


def count_stored_keys(store):
    rows = (
        (table, row)
        for table in model.STORED_TABLES
        for row in collect_dicts(store.read(table))
    )
    return Counter(
        (table, model.joined(model.get_primary_key(table, row))) for table, row in rows
    )


def assert_each_row_is_stored_or_reported(data, store, report_df):
    exported_keys = Counter(
        (table, model.joined(key))
        for table, rows in data.tables().items()
        for key in rows
    )
    assert (
        count_stored_keys(store)
        + Counter(
            (row["table_name"], row["row_key"]) for row in collect_dicts(report_df)
        )
        == exported_keys
    )


def test_triage_routes_each_message_to_one_table(spark, data, store):
    documents.triage_messages(spark, data.folder, store.folder.root)
    table_by_verdict = {"usable": "documents_{}", "sentinel": "sentinels"}
    expected = Counter(
        table_by_verdict.get(m.verdict, "rejected_messages").format(m.type)
        for m in data.messages
    )
    assert Counter(store.snapshot().appended) == expected


def test_validation_routes_each_row_to_one_table(spark, data, store):
    documents.validate_mapped_rows(spark, data.folder, store.folder.root)
    expected = Counter(
        "rejected_rows" if row.flaws else f"valid_{row.table}"
        for m in data.documents()
        for row in m.rows
    )
    assert Counter(store.snapshot().appended) == expected


def test_hierarchical_load_leaves_no_orphan_rows(spark, data, store):
    assert_each_row_is_stored_or_reported(
        data,
        store,
        keyed_tables.load_store_by_hierarchy(spark, data.folder, store.folder.root),
    )
    loaded_tables = {table: store.read(table.name) for table in CUSTOMER_TABLES}
    assert (
        find_foreign_key_violations(loaded_tables)
        .filter("parent_table <> 'Devices'")
        .isEmpty()
    )


def test_cascade_delete_preserves_unrelated_rows_and_is_idempotent(spark, data, store):
    assert_each_row_is_stored_or_reported(
        data, store, keyed_tables.cascade_delete(spark, data.folder, store.folder.root)
    )
    assert delete_with_descendants(
        {ACCOUNTS: store.read("Accounts").filter("status = 'Closed'")}, store
    ).isEmpty()


def test_repeated_billing_upsert_creates_no_new_commit(spark, data, store):
    merged_rows = collect_dicts(
        keyed_tables.upsert_billing(spark, data.folder, store.folder.root).drop(
            "action"
        )
    )
    assert_same_rows(store.read("Billing"), merged_rows)
    snapshot_number = store.snapshot().number
    keyed_tables.upsert_billing(spark, data.folder, store.folder.root)
    assert store.snapshot().number == snapshot_number


def test_address_deduplication_leaves_no_duplicates(spark, data, store):
    keyed_tables.deduplicate_addresses(spark, data.folder, store.folder.root)
    assert (
        deduplicate_rows(store.read("Address"), ADDRESS, store)
        .filter("group_size > 1")
        .isEmpty()
    )


def test_table_creation_persists_definitions_and_is_idempotent(spark, data, store):
    ingestion.create_declared_tables(spark, data.folder, store.folder.root)
    first_snapshot = store.snapshot()
    ingestion.create_declared_tables(spark, data.folder, store.folder.root)
    assert store.snapshot().number == first_snapshot.number
    assert all(first_snapshot.tables[table.name] == table for table in CUSTOMER_TABLES)


@pytest.mark.parametrize(
    "job",
    [
        documents.triage_messages,
        documents.validate_mapped_rows,
        keyed_tables.load_store_by_hierarchy,
        ingestion.republish_stored_accounts,
        keyed_tables.extend_mapping_and_backfill,
    ],
)
def test_rerun_adds_no_rows(spark, data, store, job):
    row_counts = []
    for _ in range(2):
        job(spark, data.folder, store.folder.root)
        snapshot = store.snapshot()
        row_counts.append(
            {
                **snapshot.appended,
                **{name: snapshot.count(name) for name in snapshot.parts},
            }
        )
    assert row_counts[0] == row_counts[1]


def test_constraint_enforcement_matches_row_by_row_writes(spark, data, store):
    keyed_tables.enforce_constraints_on_write(spark, data.folder, store.folder.root)
    tables = data.tables()
    assert (
        len(list(enforce_constraints_on_write(data, tables)))
        == store.snapshot().appended["refused_writes"]
    )
    for name, rows in tables.items():
        assert_same_rows(store.read(name), rows.values())


def test_replaying_retained_changes_on_oldest_snapshot_reproduces_latest(
    spark, data, store
):
    exports = Exports(spark, data.folder)
    store.seed(exports.tables([ACCOUNTS]), also=[APPLIED_CHANGES])
    apply_changes_by_month(exports.change_records(), [ACCOUNTS], store)
    oldest_df = store.snapshot(expire_history(store, keep=3).oldest).read("Accounts")
    replayed_df = apply_changes(
        oldest_df,
        select_table_changes(store.read(APPLIED_CHANGES.name), ACCOUNTS),
        ACCOUNTS,
    )
    assert_same_rows(
        replayed_df.drop("last_commit"), collect_dicts(store.read("Accounts"))
    )
    apply_changes_by_month(exports.change_records(), [ACCOUNTS], store)
    assert expire_history(store, keep=3).freed == []


def test_purge_removes_only_deleted_customers_data(spark, data, store):
    report_df = keyed_tables.purge_deleted_customers(
        spark, data.folder, store.folder.root
    )
    deleted_ids = {row["customer_id"] for row in collect_dicts(report_df)}

    def should_retain(payload):
        message = model.Message(0, None, payload)
        return message.type != model.CUSTOMER or message.entity not in deleted_ids

    assert_same_rows(
        store.read("messages"),
        [row for row in data.read("topic_messages") if should_retain(row["payload"])],
    )
    bodies = {
        row["file_id"]: row["body"]
        for row in collect_dicts(store.read("document_files"))
    }
    for file in data.read("document_files"):
        if isinstance(elements := model.parse(file["body"]), list):
            assert json.loads(bodies[file["file_id"]]) == [
                element
                for element in elements
                if should_retain(json.dumps(element).encode())
            ]
        else:
            assert bodies[file["file_id"]] == file["body"]
    records = data.read("change_records")
    for record in records:
        customer_ids = (
            model.to_text((mod.data or {}).get("customer_id"))
            for mod in model.read_mods(record)
        )
        record["mods"] = [
            mod
            for mod, customer_id in zip(record["mods"], customer_ids)
            if customer_id not in deleted_ids
        ]
    assert Counter(
        map(repr, collect_dicts(store.read("change_feed").drop("commit_timestamp")))
    ) == Counter(
        repr(
            {
                name: value
                for name, value in record.items()
                if name != "commit_timestamp"
            }
        )
        for record in records
    )
