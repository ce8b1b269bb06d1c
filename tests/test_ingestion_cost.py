"""Test that large-batch ingestion minimizes scans without changing the result. All rows are synthetic."""

from dataclasses import replace

import pytest
from keyfold.operators.upsert import upsert
from keyfold.plans.tables import Table, optional
from tests.support import LARGE_INPUT_CONF, at, collect_dicts, settings

NOTES = Table(
    "notes", optional(note_id="string", text="string", stars="bigint"), key=("note_id",)
)


@pytest.mark.parametrize("precedence", ["arrival", "time"])
@pytest.mark.parametrize("key_type", ["string", "bigint"])
def test_touched_only_upsert_matches_affected_rows_of_full_merge(
    spark, precedence, key_type
):
    version_expr = "named_struct('document_time', timestamp_seconds(5), 'seq', 0L, 'item_position', 0)"
    stored_df = spark.sql(
        f"""SELECT {key_type}(id) AS note_id, text, stars, array({version_expr}, NULL) AS written_by
            FROM VALUES (1, 'copy', 1L), (1, 'copy', 1L), (2, NULL, NULL), (3, 'same', 3L), (4, 'alone', 4L),
                        (NULL, 'no key', 5L) AS stored(id, text, stars)"""
    )
    updates_df = spark.sql(
        """SELECT note_id, text, stars, seq, 0 AS item_position, timestamp_seconds(9 - seq) AS document_time
           FROM VALUES ('1', 'early', 7L, 1L), ('1', '', NULL, 6L), ('2', NULL, NULL, 2L), ('3', 'same', NULL, 7L),
                       ('5', NULL, 8L, 3L), ('5', NULL, 8L, 3L) AS writes(note_id, text, stars, seq)"""
    )
    with settings(spark, LARGE_INPUT_CONF):
        for inputs in (
            (stored_df, updates_df),
            (stored_df.limit(0), updates_df),
            (stored_df, updates_df.limit(0)),
        ):
            expected_df = upsert(*inputs, NOTES, precedence).filter(
                "action <> 'untouched'"
            )
            actual_df = upsert(*inputs, NOTES, precedence, touched_only=True)
            assert sorted(map(repr, collect_dicts(actual_df))) == sorted(
                map(repr, collect_dicts(expected_df))
            )


def test_small_batch_uses_exact_key_lookup(spark, store):
    notes_df = spark.range(5_000).selectExpr(
        "md5(string(id)) AS note_id", "'' AS text", "id AS stars"
    )
    with settings(spark, {"spark.keyfold.bucketBytes": 30_000}):
        snapshot = store.load({NOTES: notes_df}, also=[replace(NOTES, name="empty")])
        pruning_strategies = [
            snapshot.narrowing_for("notes", size) for size in (0, 10**3, 10**5, 10**6)
        ]
    assert pruning_strategies == ["exact", "exact", "sieve", "none"]
    assert snapshot.narrowing_for("empty", 10**6) == "exact"
