"""Test that store commits are atomic and snapshots are immutable."""

import os
import re

import pytest

from keyfold.plans.catalog import MARKS
from keyfold.plans.tables import Table, optional, required
from keyfold.sources.folders import Folder
from keyfold.sources.scratch import (
    materialize,
    ensure_materialized,
    scratch_scope,
    shared_folder,
)
from keyfold.sources.store import Expiry, Store
from tests.support import settings, collect_sorted_tuples

PAIRS = Table("pairs", required(k="bigint") + optional(v="string"), key=("k",))
LOG = Table("log", PAIRS.columns)


@pytest.fixture
def rows(spark):
    def build_df(**values):
        records = [
            (int(name[1:]), value, value is None) for name, value in values.items()
        ]
        return spark.createDataFrame(
            records, "k bigint, v string, _deleted boolean"
        ).coalesce(1)

    return build_df


def test_read_returns_latest_row_per_key_and_old_snapshots_are_unchanged(store, rows):
    first = store.load({PAIRS: rows(k1="a", k2="a", k3="a")})
    store.begin().put("pairs", rows(k1="b", k2=None)).publish()
    store.begin().put("pairs", rows(k1="c", k4="c")).publish()
    assert collect_sorted_tuples(store.read("pairs")) == [(1, "c"), (3, "a"), (4, "c")]
    assert collect_sorted_tuples(store.snapshot(first.number).read("pairs")) == [
        (1, "a"),
        (2, "a"),
        (3, "a"),
    ]


def test_log_is_readable_by_snapshot_and_as_plain_parquet(spark, store, rows):
    first = store.begin().create(LOG).append("log", rows(k1="a")).publish()
    second = store.begin().append("log", rows(k1="a")).publish()
    assert (
        first.read("log").count(),
        second.read("log").count(),
        second.appended["log"],
    ) == (1, 2, 2)
    assert collect_sorted_tuples(
        spark.read.parquet(store.path("log")), "commit_number"
    ) == [(1,), (2,)]


def test_create_and_seed_do_not_modify_existing_table(store, rows):
    first = store.seed({PAIRS: rows(k1="a")})
    assert (
        store.create([PAIRS]).number
        == store.seed({PAIRS: rows(k2="b")}).number
        == first.number
    )
    assert collect_sorted_tuples(store.read("pairs")) == [(1, "a")]


def test_empty_input_writes_nothing(store, rows):
    first = store.load({PAIRS: rows(k1="a")})
    assert store.begin().put("pairs", rows()).publish().number == first.number
    assert os.listdir(store.path("pairs")) == ["commit_number=1"]


def test_write_to_missing_table_raises(store, rows):
    with pytest.raises(LookupError):
        store.begin().append("log", rows(k1="a"))


def test_failed_write_aborts_entire_commit(store, rows):
    store.create([PAIRS, LOG])
    failing_df = rows(k1="a").selectExpr(
        "k", "CAST(raise_error('lost') AS string) AS v"
    )
    with pytest.raises(Exception, match="lost"):
        store.begin().append("log", rows(k1="a")).put("pairs", failing_df).publish()
    assert store.snapshot().number == 1 and os.listdir(store.path("log")) == []


@pytest.mark.parametrize("renames_before_crash", [0, 1, 2, 3])
def test_publish_is_atomic_on_crash(store, rows, monkeypatch, renames_before_crash):
    store.create([PAIRS, LOG])
    original_rename = Folder.rename
    allowed_renames = iter(range(renames_before_crash))

    def rename_or_crash(folder, source, target):
        if next(allowed_renames, None) is None:
            raise OSError("crash")
        original_rename(folder, source, target)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="crash"):
        patch.setattr(Folder, "rename", rename_or_crash)
        store.begin().put("pairs", rows(k1="a")).append("log", rows(k1="a")).publish()
    assert store.read("pairs").count() == store.read("log").count() == 0
    recovered = store.begin().base
    assert (
        recovered.read("pairs").count()
        == recovered.read("log").count()
        == min(renames_before_crash, 1)
    )


def test_concurrent_commit_is_rejected(store, rows):
    store.create([PAIRS])
    stale_commit = store.begin().put("pairs", rows(k1="late"))
    store.begin().put("pairs", rows(k1="early")).publish()
    with pytest.raises(FileExistsError):
        stale_commit.publish()
    assert collect_sorted_tuples(store.read("pairs")) == [(1, "early")]


def test_compaction_preserves_rows_and_skips_large_base_part(spark, store, rows):
    store.load(
        {PAIRS: spark.range(5_000).selectExpr("id AS k", "sha2(string(id), 256) AS v")}
    )
    for changes_df in (rows(k1="a", k2="a"), rows(k1=None), rows(k2="b", k3=None)):
        store.begin().put("pairs", changes_df).publish()
    rows_before = collect_sorted_tuples(store.read("pairs"))
    compacted = store.compact(max_parts=2)
    assert (
        compacted.parts["pairs"] == [1, 5]
        and collect_sorted_tuples(compacted.read("pairs")) == rows_before
    )


def test_key_lookup_returns_matches_on_small_and_large_input_paths(spark, store, rows):
    store.load({PAIRS: spark.range(5_000).selectExpr("id AS k", "'old' AS v")})
    snapshot = store.begin().put("pairs", rows(k1="new", k2=None)).publish()
    for threshold_bytes in (0, 1 << 30):
        with settings(spark, {"spark.keyfold.smallInputBytes": threshold_bytes}):
            assert collect_sorted_tuples(
                snapshot.find("pairs", spark.range(3).toDF("k"))
            ) == [(0, "old"), (1, "new")]


def test_key_lookup_prunes_buckets_across_parts_of_different_sizes(
    spark, store, capsys
):
    def make_marks_df(count, year):
        return spark.range(count).selectExpr(
            "md5(string(id)) entity_name", f"timestamp('{year}') last_timestamp"
        )

    with settings(spark, {"spark.keyfold.bucketBytes": 20_000}):
        store.load({MARKS: make_marks_df(20_000, 2021)})
        store.begin().put("marks", make_marks_df(2_000, 2022)).publish()
        snapshot = (
            store.begin().put("marks", make_marks_df(1, 2023).coalesce(1)).publish()
        )
    assert (
        snapshot.buckets["marks/commit_number=1"]
        > snapshot.buckets["marks/commit_number=2"]
        > 1
    )
    matched_df = snapshot.find(
        "marks",
        spark.range(0, 4_500, 1_500).selectExpr("md5(string(id)) AS entity_name"),
    )
    assert collect_sorted_tuples(matched_df, "year(last_timestamp)") == [
        (2021,),
        (2022,),
        (2023,),
    ]
    assert (
        len(matched_df.inputFiles()) <= 7 < len(snapshot.read("marks").inputFiles()) / 5
    )
    matched_df.explain("formatted")
    assert re.search(r"PartitionFilters: \[key_bucket#\d+ IN", capsys.readouterr().out)
    assert snapshot.find(
        "marks", make_marks_df(0, 2021).select("entity_name")
    ).isEmpty()
    assert (
        store.compact(max_parts=1).read("marks").count()
        == snapshot.read("marks").count()
        == 20_000
    )


def test_row_count_is_tracked_only_while_upserts_flag_new_keys(store, rows):
    store.load({PAIRS: rows(k1="a", k2=None)})
    flagged_df = rows(k1="b", k3="b").selectExpr("k", "v", "k = 3 AS _is_new")
    assert store.begin().put("pairs", flagged_df).publish().known_counts == {"pairs": 2}
    unflagged_snapshot = store.begin().put("pairs", rows(k4="c")).publish()
    assert (
        unflagged_snapshot.known_counts == {} and unflagged_snapshot.count("pairs") == 3
    )


def test_expiry_deletes_parts_not_needed_by_retained_snapshots(store, rows):
    for write_method, value in (
        ("replace", "a"),
        ("replace", "b"),
        ("put", "c"),
        ("replace", "d"),
    ):
        commit = store.begin().create(PAIRS, LOG).append("log", rows(k1=value))
        getattr(commit, write_method)(
            "pairs", rows(**{f"k{commit.number}": value})
        ).publish()
    expiry = store.expire(keep=2, logs=["log"])
    assert (expiry.oldest, len(expiry.freed), expiry.left) == (3, 4, [])
    assert sorted(os.listdir(store.path("pairs"))) == [
        f"commit_number={number}" for number in (2, 3, 4)
    ]
    assert collect_sorted_tuples(store.snapshot(3).read("pairs")) == [
        (2, "b"),
        (3, "c"),
    ] and collect_sorted_tuples(store.read("log")) == [(1, "d")]
    with pytest.raises(LookupError, match="expired"):
        store.snapshot(2)
    assert (
        store.expire(keep=2, logs=["log"]) == store.expire(keep=9) == Expiry(3, [], [])
    )


def test_expiry_reports_but_does_not_delete_parts_from_previous_runs(
    spark, store, rows
):
    for value in "ab":
        store.load({PAIRS: rows(k1=value)})
    expiry = Store(spark, store.folder.root).expire(keep=1)
    assert expiry == Expiry(
        2, [], [store.path("pairs/commit_number=1")]
    ) and os.listdir(expiry.left[0])


def test_scratch_tables_use_shared_folder_and_are_deleted_on_scope_exit(spark):
    folder = shared_folder(spark)
    assert folder == spark.conf.get("spark.checkpoint.dir")
    entries_before = set(os.listdir(folder))
    with scratch_scope():
        assert (
            materialize(spark.range(3)).count() == 3
            and len(set(os.listdir(folder)) - entries_before) == 1
        )
    assert set(os.listdir(folder)) == entries_before


def test_simple_file_scans_are_not_rematerialized(spark):
    stored_df = materialize(spark.range(3))
    scan_df = stored_df.filter("id > 0").selectExpr("id + 1").union(stored_df)
    grouped_df = stored_df.groupBy("id").count()
    assert (
        ensure_materialized(scan_df) is scan_df
        and ensure_materialized(grouped_df).inputFiles() != stored_df.inputFiles()
    )
