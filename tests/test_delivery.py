"""Test exactly-once delivery of messages and records under batching, backdating, replays and crashes.

All documents and changes are synthetic, and some are deliberately malformed.
"""

import json
from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException

from keyfold.jobs.publish import publish_files
from keyfold.plans.catalog import ACCOUNTS
from keyfold.sources.store import Commit, Store
from keyfold.streaming.replicate import Replication, start_replication
from keyfold.streaming.runner import CATCH_UP
from tests.support import (
    at,
    make_customer_document,
    write_stream_file,
    make_change_record,
    make_record_table,
    collect_sorted_tuples,
)

parametrize_crash_points = pytest.mark.parametrize(
    "crash_at", [(Commit, "_stage"), (Store, "compact")], ids=["before", "after"]
)


def make_customer_with_personal_info(customer_id, second, **personal_info):
    return make_customer_document(customer_id, second, personal_info=personal_info)


def make_files_df(spark, *bodies):
    rows = [(file_id, "f", body) for file_id, body in enumerate(bodies)]
    return spark.createDataFrame(rows, "file_id long, file_name string, body string")


def make_account_insert(record_id, second=0):
    return make_change_record(
        record_id,
        "Accounts",
        "INSERT",
        second,
        (dict(customer_id="c", account_id=str(record_id)), {}),
    )


def replicate(feed_dir, store):
    store.create(Replication([ACCOUNTS]).destinations)
    start_replication(
        feed_dir, store, tables=[ACCOUNTS], schedule=CATCH_UP
    ).awaitTermination()
    return store.read("accounts_changes", hidden=True)


def run_with_injected_crash(monkeypatch, crash_at, run):
    def crash(*_):
        raise OSError("crash")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(*crash_at, crash)
        run()


def test_publishes_array_elements_verbatim(spark, store):
    deeply_nested = '{"a":[' * 30_000 + "{},[],1" + "]}" * 30_000
    elements = [
        '{"price":1e999}',
        "12345678901234567890.5",
        deeply_nested,
        f'{{"{"n" * 60_000}": 20.0}}',
        '{"done": 1}',
    ]
    sentinels = [f'{{"done": "{"x" * size}", "done": true}}' for size in (1, 200)]
    invalid_bodies = [
        f"[{deeply_nested.replace('[],', '[],,')}]",
        "[NaN]",
        "[1,]",
        "[1] 2",
        deeply_nested,
    ]
    snapshot = publish_files(
        make_files_df(
            spark, f" [{' , '.join(elements + sentinels)}]\n", *invalid_bodies
        ),
        store,
    )
    published = collect_sorted_tuples(
        snapshot.read("messages"), "seq", "string(payload)"
    )
    assert published == list(enumerate(elements + ['{"done": true}'] * 2))
    assert collect_sorted_tuples(snapshot.read("rejected_files"), "reason") == [
        ("bad_json",)
    ] * 4 + [("not_array",)]


@parametrize_crash_points
def test_replicates_exactly_once_after_crash_and_backdated_file(
    store, tmp_path, monkeypatch, crash_at
):
    feed_dir = write_stream_file(
        tmp_path / "feed", make_record_table([make_account_insert(1)])
    )
    run_with_injected_crash(monkeypatch, crash_at, lambda: replicate(feed_dir, store))
    write_stream_file(
        tmp_path / "feed",
        make_record_table([make_account_insert(1), make_account_insert(2)]),
        days_back=30,
    )
    assert collect_sorted_tuples(replicate(feed_dir, store), "account_id") == [
        ("1",),
        ("2",),
    ]


def test_timestamp_filter_skips_files_outside_range(store, tmp_path, capsys):
    records = [make_account_insert(n, second=n * 86_400) for n in range(90)]
    history_df = replicate(
        write_stream_file(tmp_path / "feed", make_record_table(records)), store
    )
    recent_df = history_df.filter(
        "record_timestamp >= TIMESTAMP '2025-03-30T00:00:00Z'"
    ).select("account_id")
    assert len(recent_df.collect()) == 2
    scan = recent_df._jdf.queryExecution().executedPlan().collectLeaves().apply(0)
    assert scan.metrics().apply("numOutputRows").value() == 31
