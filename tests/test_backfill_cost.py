"""Test that large backfills are correct and minimize passes over the data. All documents are synthetic."""

from keyfold.functions.text import WHITESPACE, strip_each
from keyfold.jobs.archive import backfill
from keyfold.plans.catalog import FULL_MAPPING
from keyfold.sources.exports import Exports
from keyfold.sources.store import Store
from tests.brute_force import ingestion
from tests.support import (
    LARGE_INPUT_CONF,
    assert_same_rows,
    collect_dicts,
    settings,
    collect_sorted_tuples,
    work_done,
)
from tests.test_screening import OWNERS


def test_put_with_size_hint_writes_directly_to_buckets(spark, store):
    owners_df = spark.range(5_000).selectExpr(
        "string(id) AS owner_id", "true AS _is_new"
    )
    with settings(spark, {"spark.keyfold.bucketBytes": 5_000}), work_done(
        spark
    ) as metrics:
        snapshot = (
            store.begin()
            .create(OWNERS)
            .put("owners", owners_df, expected_bytes=20_000)
            .publish()
        )
        assert (
            store.begin()
            .put("owners", owners_df.filter("owner_id = ''"), 20_000)
            .publish()
            .number
            == 1
        )
    assert metrics["written"] == snapshot.count("owners") == 5_000
    assert snapshot.buckets == {"owners/commit_number=1": 4}
    assert collect_sorted_tuples(
        snapshot.find("owners", owners_df.filter("owner_id = '7'").select("owner_id"))
    ) == [("7",)]


def test_large_input_path_produces_identical_tables(spark, data, store, tmp_path):
    messages_df = Exports(spark, data.folder).messages()
    large_store = Store(spark, str(tmp_path / "large"))
    backfill(messages_df, FULL_MAPPING, store)
    with settings(spark, {**LARGE_INPUT_CONF, "spark.keyfold.bucketBytes": 8_000}):
        assert_same_rows(
            backfill(messages_df, FULL_MAPPING, large_store),
            ingestion.backfill_mixed_documents(data),
        )
    assert large_store.snapshot().buckets
    for name in store.snapshot().tables:
        expected, actual = (
            sorted(map(repr, collect_dicts(target.read(name, hidden=True))))
            for target in (store, large_store)
        )
        assert actual == expected, name


def test_strip_each_trims_all_leading_and_trailing_whitespace(spark):
    texts = [
        "",
        "~x",
        "é",
        "xà",
        "a b",
        *(
            template.format(space)
            for space in WHITESPACE
            for template in ("{}x", "x{}")
        ),
    ]
    arrays = [array for text in texts for array in ([text], ["a", None, text])]
    df = spark.createDataFrame(list(enumerate(arrays)), "n int, texts array<string>")
    expected = [[text and text.strip(WHITESPACE) for text in array] for array in arrays]
    assert collect_sorted_tuples(
        df, "n", f"{strip_each('texts', 3)} AS stripped"
    ) == list(enumerate(expected))
