"""Test that the purge job limits the size of Arrow batches sent to Python, using synthetic files."""

from pyspark.sql import functions as F

from keyfold.jobs import purge
from keyfold.plans.catalog import CHANGE_FEED, MESSAGES
from keyfold.plans.tables import schema_ddl
from tests.support import settings, collect_sorted_tuples


def test_purge_limits_arrow_batch_size(spark, store, monkeypatch):
    @F.arrow_udf("string")
    def check_batch_size(bodies):
        if bodies.nbytes > 4 << 20:
            raise MemoryError(f"a batch of {bodies.nbytes} bytes")
        return bodies

    split_array = purge.split_array
    monkeypatch.setattr(
        purge, "split_array", lambda body: split_array(check_batch_size(body))
    )
    files_df = spark.range(0, 200, 1, 1).selectExpr(
        "id file_id", "'f' file_name", "'[' || space(100000) || ']' body"
    )
    customers_df = spark.range(1).selectExpr(
        "'c' AS customer_id", "timestamp_seconds(0) AS deleted_at"
    )
    messages_df, records_df = (
        spark.createDataFrame([], schema_ddl(t.columns))
        for t in (MESSAGES, CHANGE_FEED)
    )
    with settings(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": 64 << 20}):
        purged = purge.purge_customers(
            customers_df, messages_df, files_df, records_df, store
        )
    assert collect_sorted_tuples(
        purged.read("document_files"), "count(*)", "min(length(body))"
    ) == [(200, 100_002)]
