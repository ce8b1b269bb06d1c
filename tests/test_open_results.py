"""Test invariants (round trips, ordering and bounds) of queries whose output is not fully specified."""

import json
import re
from datetime import timedelta

from keyfold.queries import documents, ingestion
from tests.brute_force import model
from tests.brute_force.model import TABLE_SPECS, group_by
from tests.support import at, collect_dicts


def test_published_messages_round_trip_to_file_elements(spark, data):
    published = sorted(
        collect_dicts(ingestion.publish_document_files(spark, data.folder)),
        key=lambda row: row["seq"],
    )
    elements = data.file_elements()
    assert [row["seq"] for row in published] == list(range(len(elements)))
    for row, (file_id, position, element) in zip(published, elements):
        declared_type = (
            element.get("document_type") if isinstance(element, dict) else None
        )
        assert (row["file_id"], row["element_position"]) == (file_id, position)
        assert json.dumps(model.parse(row["payload"]), sort_keys=True) == json.dumps(
            element, sort_keys=True
        )
        assert row["document_type"] == (
            declared_type if isinstance(declared_type, str) else None
        )
        assert (
            row["is_sentinel"]
            == (json.dumps(element) == '{"done": true}')
            == (row["payload"] == '{"done": true}')
        )


def test_republished_documents_round_trip_to_stored_rows(spark, data):
    tables = data.tables()
    rows_by_parent = {
        table: group_by(
            rows.values(), lambda r: (r["customer_id"], r.get("account_id"))
        )
        for table, rows in tables.items()
    }
    published = {
        (r["customer_id"], r["account_id"]): r
        for r in collect_dicts(ingestion.republish_stored_accounts(spark, data.folder))
    }
    assert published.keys() == {
        key for key in tables["Accounts"] if key[:1] in tables["Customers"]
    }

    def sort_rows(rows, *columns):
        return sorted(
            rows, key=lambda row: [str(row[column] or "") for column in columns]
        )

    for key, row in published.items():
        usage_with_plan = [
            usage
            for usage in rows_by_parent["Usage"][key]
            if model.get_primary_key("Plans", usage) in tables["Plans"]
        ]
        expected = {
            "Customers": [tables["Customers"][key[:1]]],
            "Address": sort_rows(rows_by_parent["Address"][key[0], None], "address_id")[
                -1:
            ],
            "Accounts": [tables["Accounts"][key]],
            "Usage": sort_rows(usage_with_plan, "period", "plan_id")[-1:],
            "Billing": sort_rows(
                rows_by_parent["Billing"][key], "billing_period", "billing_id"
            )[-1:],
            "Devices": sort_rows(rows_by_parent["Devices"][key], "device_id"),
            "Tickets": sort_rows(rows_by_parent["Tickets"][key], "ticket_id"),
        }
        expected["Plans"] = [
            tables["Plans"][model.get_primary_key("Plans", usage)]
            for usage in expected["Usage"]
        ]
        for table, column in dict(
            Address="address_id", Plans="plan_id", Usage="period", Billing="billing_id"
        ).items():
            assert row[column] == (
                expected[table][0][column] if expected[table] else None
            )
        assert (row["devices"], row["tickets"]) == (
            len(expected["Devices"]),
            len(expected["Tickets"]),
        )

        message = model.Message(0, None, row["payload"].encode())
        preceding_rows = [
            other
            for other_key, other in published.items()
            if other_key[0] == key[0] and other_key < key
        ]
        assert message.verdict == "usable" and all(
            other["seq"] < row["seq"] for other in preceding_rows
        )
        assert (
            message.time
            == row["document_time"]
            == at(0) + timedelta(microseconds=len(preceding_rows))
        )
        for table, stored_rows in expected.items():
            assert (
                model.resolve_plain_path(message.document, TABLE_SPECS[table].place)
                is not None
            ) == bool(stored_rows)
            for stored, mapped in zip(
                stored_rows,
                (mapped for mapped in message.rows if mapped.table == table),
            ):
                for column in stored.keys() - {
                    "address_id",
                    "device_id" if table == "Tickets" else None,
                }:
                    value = stored[column]
                    assert mapped.values[column] == (
                        model.strip(value) if isinstance(value, str) else value
                    )


def test_surrogate_ids_map_one_to_one_to_location_and_entity(spark, data):
    id_rows = collect_dicts(documents.assign_surrogate_ids(spark, data.folder))
    ids = {tuple(row.values())[:5]: row["made_id"] for row in id_rows}
    seeds = {
        (m.seq, row.table, row.position, column, m.entity): row.values[column]
        for m in data.documents()
        for row in m.rows
        for column in row.made
    }
    assert len(id_rows) == len(seeds) and ids.keys() == seeds.keys()
    assert all(re.fullmatch("[0-9a-f]{16}", value) for value in ids.values())
    assert (
        len({(ids[key], seeds[key]) for key in ids})
        == len(set(ids.values()))
        == len(set(seeds.values()))
    )


def test_ingestion_stops_after_reaching_mark_count(spark, data):
    first_seqs = {}
    for message in data.usable():
        first_seqs.setdefault(message.name, message.seq)
    result_df = ingestion.ingest_stop_at_mark_count(spark, data.folder, batches=8)
    rows = sorted(collect_dicts(result_df), key=lambda row: row["mark_number"])
    assert [(row["entity_name"], row["first_seq"]) for row in rows] == list(
        first_seqs.items()
    )[:20]
    assert [row["mark_number"] for row in rows] == list(range(1, len(rows) + 1))
    assert all(len(rows) <= row["marks_at_stop"] <= len(first_seqs) for row in rows)
