"""Tests for replication and other change feed jobs. All records are synthetic, and some are deliberately malformed."""

import pytest
from pyspark.errors import StreamingQueryException

from keyfold.jobs import feed, upkeep
from keyfold.operators.changes import parse_table_changes
from keyfold.operators.replay import apply_changes
from keyfold.plans.catalog import ACCOUNTS, CUSTOMERS, MANUFACTURERS, USAGE
from keyfold.sources.exports import Exports
from keyfold.streaming.replicate import Replication, start_replication
from keyfold.streaming.runner import CATCH_UP
from tests.support import (
    assert_same_rows,
    at,
    write_stream_file,
    make_change_record,
    make_record_table,
    collect_dicts,
    collect_sorted_tuples,
)

KEY = {"customer_id": "c"}
RECORDS = [
    make_change_record(
        1,
        "CUSTOMERS",
        "INSERT",
        1,
        (KEY, {"customer_id": "loses", "gender": " x "}),
        (KEY, " "),
        (KEY, {}),
    ),
    make_change_record(
        2,
        "Customers",
        "UPDATE",
        2,
        (KEY, {"date_of_birth": "1975"}),
        (KEY, {"State": None}),
    ),
    make_change_record(
        3,
        "Manufacturers",
        "UPDATE",
        90_000,
        ({"manufacturer_id": "m"}, {"name": None}),
        ("null", {}),
    ),
    make_change_record(4, "change_stream_x", "UPDATE", 4, (KEY, {})),
    make_change_record(5, "Customers", "DELETE", 5, (KEY, {})),
]


def replicate(source_dir, store, records, **options):
    source = write_stream_file(source_dir, make_record_table(records))
    start_replication(
        source, store, tables=[CUSTOMERS], schedule=CATCH_UP, **options
    ).awaitTermination()


def test_each_mod_is_appended_staged_or_quarantined_exactly_once(store, tmp_path):
    store.create(Replication([CUSTOMERS]).destinations)
    replicate(tmp_path / "feed", store, RECORDS[:4] * 2)
    replicate(tmp_path / "feed", store, RECORDS)
    history = collect_sorted_tuples(
        store.read("customers_changes"),
        "record_timestamp",
        "mod_type",
        "customer_id",
        "gender",
    )
    assert history == [(at(1), "INSERT", "c", " x "), (at(5), "DELETE", "c", None)]
    assert "table_name" not in store.read("customers_changes", hidden=True).columns
    expected_staged = [
        {"data_json": {"manufacturer_id": "m", "name": None}},
        {"data_json": {}},
    ]
    assert_same_rows(store.read("staging").select("data_json"), expected_staged)
    rejected = collect_sorted_tuples(
        store.read("rejected_mods"), "record_id", "mod_position", "reason"
    )
    assert rejected == [
        (1, 1, "blank"),
        (1, 2, "cut_off"),
        (2, 0, "wrong_type"),
        (2, 1, "bookkeeping"),
    ]


def test_start_time_is_inclusive(store, tmp_path):
    store.create(Replication([CUSTOMERS]).destinations)
    replicate(tmp_path / "feed", store, RECORDS, start_at=at(5))
    assert collect_sorted_tuples(store.read("customers_changes"), "mod_type") == [
        ("DELETE",)
    ]


def test_replication_does_not_create_destination_tables(store, tmp_path):
    with pytest.raises(
        StreamingQueryException, match="customers_changes has not been created"
    ):
        replicate(tmp_path / "feed", store, RECORDS)
    assert not store.snapshot().tables


@pytest.mark.parametrize(
    "job",
    [
        lambda records, customers, store: feed.stage_changes(records, store),
        lambda records, customers, store: feed.backfill_history(
            records, [MANUFACTURERS], store
        ),
        lambda records, customers, store: feed.merge_feed(
            records, {CUSTOMERS: customers}, store
        ),
    ],
    ids=["stage", "backfill", "merge"],
)
def test_job_is_idempotent(spark, data, store, job):
    inputs = spark.createDataFrame(make_record_table(RECORDS)), Exports(
        spark, data.folder
    ).table(CUSTOMERS)
    first = job(*inputs, store)
    second = job(*inputs, store)
    assert any(first.appended.values()) and second.appended == first.appended
    for name in first.parts:
        assert collect_sorted_tuples(second.read(name)) == collect_sorted_tuples(
            first.read(name)
        )


def test_staging_log_is_partitioned_by_date_and_clustered(spark, data, store):
    staged_df = feed.stage_changes(
        Exports(spark, data.folder).change_records(), store
    ).read("staging", hidden=True)
    rows_by_file = {}
    for row in staged_df.selectExpr("*", "input_file_name() AS file").collect():
        assert f"/record_date={row.record_date}/" in row.file
        rows_by_file.setdefault(row.file, []).append((row.table_name, row.mod_type))
    assert all(rows == sorted(rows) for rows in rows_by_file.values())


def test_compacted_feed_replay_matches_full_feed_replay(spark, data, store):
    exports = Exports(spark, data.folder)
    feed.compact_feed(exports.change_records(), [ACCOUNTS, USAGE], store)
    for table in (ACCOUNTS, USAGE):
        full_replay_df, compacted_replay_df = (
            apply_changes(
                exports.table(table), parse_table_changes(records, table), table
            )
            for records in (exports.change_records(), store.read("compacted_feed"))
        )
        assert_same_rows(compacted_replay_df, collect_dicts(full_replay_df))


def test_replaying_published_diff_reproduces_target_state(spark, data, store):
    exports = Exports(spark, data.folder)
    before_df = exports.table(ACCOUNTS)
    after_df = apply_changes(
        before_df, parse_table_changes(exports.change_records(), ACCOUNTS), ACCOUNTS
    ).drop("last_commit")
    upkeep.publish_table_diff(before_df, after_df, ACCOUNTS, store)
    replayed_df = apply_changes(
        before_df, parse_table_changes(store.read("change_feed"), ACCOUNTS), ACCOUNTS
    )
    assert_same_rows(replayed_df.drop("last_commit"), collect_dicts(after_df))
