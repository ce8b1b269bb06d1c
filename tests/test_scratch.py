"""Test the storage and memory cost of materializing intermediate tables, using synthetic data."""

from keyfold.sources.scratch import materialize
from keyfold.sources.sizing import input_bytes
from tests.support import collect_sorted_tuples, work_done


def test_materialized_tagged_rows_are_smaller_than_default_parquet(spark, tmp_path):
    df = spark.range(0, 50_000, 1, 1).selectExpr(
        "array(string(xxhash64(id)), 'Active', md5(string(id))) AS texts"
    )
    df.write.parquet(str(tmp_path / "plain"))
    assert input_bytes(materialize(df)) < 0.7 * input_bytes(
        spark.read.parquet(str(tmp_path / "plain"))
    )


def test_materializing_by_table_avoids_spillable_sort(spark):
    df = spark.range(0, 11_000, 1, 1).selectExpr(
        "id", "concat('table', id % 11) AS table_name"
    )
    with work_done(spark) as metrics:
        materialized_df = materialize(df, read_by="table_name")
    assert metrics["memory"] == 0
    assert [
        count
        for _, count in collect_sorted_tuples(
            materialized_df.groupBy("table_name").count()
        )
    ] == [1_000] * 11
