"""Test that key prefiltering returns every row exactly once and has no false negatives."""

from keyfold.sources.sieve import prefilter_by_keys
from tests.support import LARGE_INPUT_CONF, settings, collect_sorted_tuples


def test_prefilter_keeps_all_matches_with_few_false_positives(spark):
    df = spark.range(10_000).selectExpr(
        "id", "nullif(id % 5000, 7) AS k", "array(string(id)) AS path"
    )
    key_dfs = df.filter("id < 10").select("k"), df.filter("id = 99").select("path")
    with settings(spark, LARGE_INPUT_CONF):
        candidate_ids, excluded_ids = (
            [n for (n,) in collect_sorted_tuples(split_df, "id")]
            for split_df in prefilter_by_keys(df, *key_dfs)
        )
    assert {*range(10), *range(5_000, 5_010), 99} <= set(candidate_ids) and len(
        candidate_ids
    ) < 30
    assert sorted(candidate_ids + excluded_ids) == list(range(10_000))


def test_prefilter_excludes_no_rows_on_key_type_mismatch(spark):
    with settings(spark, LARGE_INPUT_CONF):
        splits = prefilter_by_keys(
            spark.range(10), spark.range(3).selectExpr("int(id) AS id")
        )
        assert [split_df.count() for split_df in splits] == [10, 0]
