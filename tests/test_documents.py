"""Test message validation, path resolution and value parsing. Payloads are synthetic, some deliberately malformed."""

import json

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from keyfold.functions.sql import literal
from keyfold.operators.gate import check_freshness
from keyfold.operators.messages import documents, triage, get_usable_documents
from keyfold.operators.shred import preview_mapping, shred
from keyfold.plans.catalog import CUSTOMER_MAPPING, FULL_MAPPING
from keyfold.plans.mapping import build_mapping
from tests.brute_force import model
from tests.support import (
    at,
    make_customer_document,
    make_message_table,
    collect_sorted_tuples,
)


def make_mapping(fields, **table_options):
    return build_mapping(
        {
            "tables": [
                {"name": "T", "document_type": "D", "fields": fields, **table_options}
            ]
        }
    )


def make_messages_df(spark, payloads):
    return spark.createDataFrame(
        make_message_table({**payload, "document_type": "D"} for payload in payloads)
    )


def test_triage_assigns_expected_verdicts(spark):
    cases = [
        (b"\xff", "bad_utf8"),
        (b' {"done": true}\n', "sentinel"),
        (b'{"done":true}', "no_type"),
        (b"", "bad_json"),
        (b'{"customer_id": "c', "bad_json"),
        (b'{"a": 1} x', "bad_json"),
        (b'{"a": 1}], "b": [1', "bad_json"),
        (b'{"a": 1}, {"b": 2}', "bad_json"),
        (b'{"a": "raw\ttab"}', "bad_json"),
        (b'{"a": 01}', "bad_json"),
        (b"[{}]", "not_object"),
        (b"null", "not_object"),
        (b'""', "not_object"),
        ({"document_type": "customerprofile"}, "unknown_type"),
        (make_customer_document(1.5, 0), "no_entity"),
        (
            {**make_customer_document("c", 0), "created_at": "2030-01-02T03:04:05"},
            "bad_time",
        ),
        (make_customer_document(0, 0), "usable"),
        ({**make_customer_document("c", 0), "_unread": 1, "framed": 2}, "usable"),
        (b'{"a": ' + b"[" * 1500 + b"]" * 1500 + b"}", "over_limit"),
        ({"n" * 60_000: 1}, "over_limit"),
        ({"a": 10**1200}, "over_limit"),
        (b'{"a": ' + b"[" * 1500, "bad_json"),
        (b'{"a": [' + b"{}," * 1500 + b"]}", "bad_json"),
    ]
    triaged_df = triage(
        spark.createDataFrame(make_message_table(payload for payload, _ in cases)),
        FULL_MAPPING,
    )
    assert collect_sorted_tuples(triaged_df, "seq", "verdict") == list(
        enumerate(verdict for _, verdict in cases)
    )


def test_freshness_check_admits_every_newer_document_not_only_latest(spark):
    messages_df = spark.createDataFrame(
        make_message_table(
            make_customer_document(c, time) for c in "ab" for time in (1, 3, 2, 3, 4)
        )
    )
    watermarks_df = spark.createDataFrame(
        [("Customers_b", at(3))], "entity_name string, last_timestamp timestamp"
    )
    usable_df = get_usable_documents(messages_df, CUSTOMER_MAPPING).select(
        "seq", "entity_name", "document_time"
    )
    verdicts = [
        verdict
        for _, verdict in collect_sorted_tuples(
            check_freshness(usable_df, watermarks_df), "seq", "verdict"
        )
    ]
    assert verdicts[:5] == ["admitted", "admitted", "stale", "repeat", "admitted"]
    assert verdicts[5:] == ["stale", "repeat", "stale", "repeat", "admitted"]


def test_missing_path_segment_falls_back_to_root_but_null_does_not(spark):
    payloads = [
        {"a": {}, "n": 7},
        {"a": {"n": None}, "n": 7},
        {"a": 1, "n": 7},
        {"a": [{"n": 1}], "n": 7},
        {"n": 7},
    ]
    assert collect_sorted_tuples(
        preview_mapping(make_messages_df(spark, payloads), make_mapping({"v": "a.n"})),
        "seq",
        "v",
    ) == [(0, "7")]


def test_repeated_path_explodes_arrays_wraps_objects_and_skips_scalars(spark):
    payloads = [
        {"a": value} for value in ([{"n": 1}, {"n": 2}], {"n": 3}, [], {}, None, "x")
    ] + [{}]
    preview_df = preview_mapping(
        make_messages_df(spark, payloads),
        make_mapping({"v": "n"}, is_repeated=True, repeated_path="a"),
    )
    assert collect_sorted_tuples(preview_df, "seq", "item_position", "v") == [
        (0, 0, "1"),
        (0, 1, "2"),
        (1, 0, "3"),
    ]


def test_paths_support_arbitrary_field_names(spark):
    for names in (
        ["it's", 'a"b', "a`b", "${x}", "a b", "é", "\\", "*"],
        ["Name", "name", "_unread"],
    ):
        mapping = make_mapping(
            {f"v{index}": f"{name}.{name}" for index, name in enumerate(names)}
        )
        preview_df = preview_mapping(
            make_messages_df(spark, [{name: {name: name} for name in names}]), mapping
        )
        assert collect_sorted_tuples(preview_df, *mapping.tables[0].column_names) == [
            tuple(names)
        ]


@pytest.mark.parametrize(
    ("declared", "cases"),
    [
        (
            {"type": "date"},
            {
                '"2024-02-29"': None,
                '"2025-02-29"': "wrong_type",
                '"2025-02"': "wrong_type",
            },
        ),
        (
            {"type": "bigint"},
            {
                '"15"': None,
                "20.0": "wrong_type",
                "1e2": "wrong_type",
                str(2**63): "wrong_type",
            },
        ),
        (
            {"type": "double"},
            {
                '" 1.5 "': None,
                "1e999": None,
                '"NaN"': "wrong_type",
                "true": "wrong_type",
            },
        ),
        (
            {"type": "boolean"},
            {
                "true": None,
                "1": "wrong_type",
                '"true"': "wrong_type",
                '""': "wrong_type",
            },
        ),
        (
            {"type": "timestamp"},
            {
                '"2025-01-01T00:00:00+05:30"': None,
                '"2025-01-01T00:00:00"': "wrong_type",
            },
        ),
        (
            {"max_length": 2, "nullable": False},
            {'" éé "': None, "7.0": "too_long", "null": "null_value"},
        ),
    ],
)
def test_validates_values_against_column_constraints(spark, declared, cases):
    mapping = make_mapping({"v": {"path": "v", **declared}, "kind": "document_type"})
    messages = make_message_table(
        f'{{"document_type": "D", "v": {text}}}'.encode() for text in cases
    )
    shredded_df = shred(
        documents(spark.createDataFrame(messages), mapping), mapping, "seq"
    )
    assert collect_sorted_tuples(shredded_df, "seq", "flaws[0]") == list(
        enumerate(cases.values())
    )


@pytest.mark.parametrize(
    "other", ["{}", "[]"], ids=["read with a schema", "read as a variant"]
)
def test_distinguishes_integer_and_float_literals(spark, other):
    integers = ["7", str(2**63), str(-(10**38)), "1" * 60]
    floats = ["7.0", f"{10**20}.0", "-0.0"]
    template = '{{"document_type": "D", "t_id": {0}, "a": {{"own_id": {0}, "v": {0}}}, "b": {1}}}'
    mapping = make_mapping(
        {"t_id": "t_id", "own_id": "a.own_id", "v": "a.v", "w": "b.w"},
        primary_key="t_id",
    )
    messages_df = spark.createDataFrame(
        make_message_table(
            template.format(n, other).encode() for n in integers + floats
        )
    )
    expected_ids = list(enumerate(integers + [None] * len(floats)))
    assert (
        collect_sorted_tuples(triage(messages_df, mapping), "seq", "entity_id")
        == expected_ids
    )
    rows = collect_sorted_tuples(
        preview_mapping(messages_df, mapping), "seq", "own_id", "v"
    )
    assert rows == [
        (*id_row, raw_number)
        for id_row, raw_number in zip(expected_ids, integers + floats)
    ]


def test_nested_value_stored_as_string_preserves_number_format(spark):
    nested = {"b": 7.0, "a": [10**40, '" 7.0 \\', 1.5, -2.0]}
    preview_df = preview_mapping(
        make_messages_df(spark, [{"v": nested}]), make_mapping({"v": "v"})
    )
    assert collect_sorted_tuples(preview_df, "v") == [(model.to_text(nested),)]


FIELD_NAMES = st.sampled_from("abc")
JSON_VALUES = st.recursive(
    st.sampled_from([None, True, 3, 1.5, "x", " y ", "1.5", "[", ""]),
    lambda inner: st.lists(inner, max_size=2) | st.dictionaries(FIELD_NAMES, inner),
    max_leaves=8,
)
FIELD_PATHS = st.lists(st.sampled_from("abcabc0"), min_size=1, max_size=3).map(".".join)


@settings(
    max_examples=20,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(FIELD_PATHS, min_size=1, max_size=3),
    st.none() | FIELD_PATHS,
    st.lists(st.dictionaries(FIELD_NAMES, JSON_VALUES), min_size=40),
)
def test_path_resolution_matches_reference_model(spark, paths, repeated_path, payloads):
    mapping = make_mapping(
        {f"v{i}": path for i, path in enumerate(paths)},
        is_repeated=bool(repeated_path),
        repeated_path=repeated_path,
    )
    expected = []
    for seq, root in enumerate(payloads):
        items = (
            model.to_item_list(model.resolve_scoped_path(root, repeated_path, root))
            if repeated_path
            else [root]
        )
        for position, item in enumerate(items):
            texts = [
                model.to_text(model.resolve_scoped_path(item, path, root))
                for path in paths
            ]
            if texts.count(None) < len(texts):
                expected.append(
                    (seq, position, *(text and text.strip() for text in texts))
                )
    preview_df = preview_mapping(make_messages_df(spark, payloads), mapping)
    assert (
        collect_sorted_tuples(
            preview_df, "seq", "item_position", *mapping.tables[0].column_names
        )
        == expected
    )


def test_literals_round_trip_through_sql_parser(spark):
    texts = [
        "it's",
        "back\\slash",
        "${spark.master}",
        "line\nbreak\0",
        chr(0x1F61E),
        json.dumps({"a": "\\n"}),
    ]
    assert list(spark.range(1).selectExpr(*map(literal, texts)).first()) == texts
