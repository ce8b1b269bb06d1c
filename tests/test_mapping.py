"""Tests for parsing and validating mapping files."""

import pytest

from keyfold.plans.catalog import CUSTOMER_MAPPING_FILE, PRODUCT_MAPPING_FILE, TICKETS
from keyfold.plans.mapping import Field, MappingError, build_mapping, load_mapping
from keyfold.plans.tables import Table


def entry(name="T", **keys):
    return {"name": name, "document_type": "D", "fields": {"t_id": "a.id"}, **keys}


def test_types_and_storage_key_are_optional():
    fields = {"label": "a.label", "t_id": "a.id", "created_at": "meta.time"}
    mapping = build_mapping({"tables": [entry(primary_key="t_id", fields=fields)]})
    assert (mapping.tables[0].key, mapping.tables[0].column_names) == (
        ("t_id",),
        ("t_id", "label"),
    )
    assert mapping.document_types[0].time_path == ("meta", "time")
    assert mapping.document_types[0].entity.paths == (("a", "id"),)


def test_secondary_table_key_defaults_to_all_id_columns():
    fields = {"t_id": "a.id", "part_id": "id", "label": "label"}
    tables = [entry(name, primary_key="t_id", fields=fields) for name in ("T", "Parts")]
    assert [table.key for table in build_mapping({"tables": tables}).tables] == [
        ("t_id",),
        ("t_id", "part_id"),
    ]


def test_composite_primary_key_accepts_columns_and_paths():
    mapping = build_mapping(
        {"tables": [entry(primary_key="t_id, b.other", storage_key=["t_id"])]}
    )
    assert mapping.document_types[0].entity.paths == (("a", "id"), ("b", "other"))


def test_incomplete_fields_are_skipped_and_defaults_apply_only_to_required_fields():
    fields = [
        {"name": "no_path"},
        {"path": "no.name"},
        {"name": "a", "path": "a", "required": True, "default": "n/a"},
        {"name": "b", "path": "b", "required": True, "default": 0},
        {"name": "c", "path": "c", "default": "n/a"},
    ]
    (mapped_table,) = build_mapping({"tables": [entry(fields=fields)]}).mapped_tables
    assert mapped_table.fields == (
        Field(("a",), fallback="n/a"),
        Field(("b",), fallback=""),
        Field(("c",)),
    )


def test_tables_follow_write_order_and_gate_keys_follow_file_order():
    key_config = {"primary_key": "t_id"}
    tables = [
        entry("Last", **key_config),
        entry("B", write_order=2, **key_config),
        entry("A", write_order=1, **key_config),
    ]
    mapping = build_mapping(
        {"tables": [*tables, entry("Off", enabled=False, write_order=0)]}
    )
    assert [table.name for table in mapping.tables] == ["A", "B", "Last"]
    assert [key.table_name for key in mapping.document_types[0].gate_keys] == [
        "Last",
        "B",
        "A",
    ]


def test_table_without_write_order_is_primary():
    tables = [
        entry("A", write_order=1, primary_key="t_id"),
        entry("B", write_order=2),
        entry("C", primary_key="t_id"),
    ]
    assert [
        build_mapping({"tables": tables[:n]}).document_types[0].entity.table_name
        for n in (2, 3)
    ] == ["A", "C"]


def test_gate_keys_use_per_table_time_path():
    override_table = entry(
        "B",
        write_order=1,
        primary_key="t_id",
        fields={"t_id": "id", "created_at": "b.at"},
    )
    for time_config, default_path in (
        ({}, "created_at"),
        ({"time_path": "sent"}, "sent"),
    ):
        tables = [
            entry("A", primary_key="t_id", **time_config),
            override_table,
            entry("C", write_order=2, primary_key="t_id"),
        ]
        keys = build_mapping({"tables": tables}).document_types[0].gate_keys
        assert [key.time_path for key in keys] == [
            (default_path,),
            ("b", "at"),
            (default_path,),
        ]


@pytest.mark.parametrize(
    ("tables", "complaint"),
    [
        ([], "no enabled table"),
        ([entry(), entry("t")], "twice"),
        ([entry("a b")], "cannot name"),
        ([entry(document_type=None)], "no document_type"),
        ([entry(fields={"seq": "a"})], "reserved"),
        ([entry(fields={"a": {"path": "a", "type": "money"}})], "the type must"),
        ([entry(storage_key=["absent"])], "lacks"),
        ([entry("Child", parent="T"), entry()], "after its parent"),
        (
            [
                entry(primary_key="t_id"),
                entry("Child", parent="T", fields={"own_id": "id"}),
            ],
            "must begin with",
        ),
        (
            [entry("a", primary_key="t_id"), entry("a_b", primary_key="t_id")],
            "could not be told",
        ),
    ],
)
def test_invalid_mappings_are_rejected(tables, complaint):
    with pytest.raises(MappingError, match=complaint):
        build_mapping({"tables": tables})


def test_conflicting_mapping_files_are_rejected():
    with pytest.raises(MappingError, match="disagree on gate"):
        load_mapping(CUSTOMER_MAPPING_FILE, PRODUCT_MAPPING_FILE)


def test_table_definition_round_trips_through_dict():
    assert Table.from_dict(TICKETS.to_dict()) == TICKETS
