"""Partitioning, bucketing and sorting of table files, for data skipping and ordered reads."""

from __future__ import annotations

import math
import re

from pyspark.sql import DataFrame, SparkSession

from keyfold.plans.tables import Table
from keyfold.sources.folders import Folder
from keyfold.sources.sizing import is_small

KEY_BUCKET = "key_bucket"
BUCKET_BYTES_SETTING = "spark.keyfold.bucketBytes"
BUCKET_BYTES = 8 << 20
MAX_BUCKETS = 1 << 16


def apply_table_layout(df: DataFrame, table: Table) -> DataFrame:
    """Repartition and sort rows according to the table definition."""
    if table.ordered_by:
        return df.repartitionByRange(table.ordered_by).sortWithinPartitions(
            table.ordered_by
        )
    if not table.partition_by:
        return df
    # Rebalancing splits large partitions across tasks, but coalesces a small input into a single task.
    if is_small(df):
        df = df.repartition(
            df.sparkSession.sparkContext.defaultParallelism, *table.partition_by
        )
    else:
        df = df.hint("rebalance", *table.partition_by)
    return df.sortWithinPartitions(*table.partition_by, *table.cluster_by)


def bucket_bytes(spark: SparkSession) -> int:
    """Return the target maximum bucket size in bytes."""
    return int(spark.conf.get(BUCKET_BYTES_SETTING, str(BUCKET_BYTES)))


def bucket_count(spark: SparkSession, size_bytes: int) -> int:
    """Return the bucket count for ``size_bytes``, rounded up to a power of two and capped at ``MAX_BUCKETS``."""
    min_buckets = math.ceil(size_bytes / bucket_bytes(spark))
    return min(1 << (max(min_buckets, 1) - 1).bit_length(), MAX_BUCKETS)


def bucket_expr(table: Table, num_buckets: int) -> str:
    """Build the SQL for a row's bucket ID. With half as many buckets, the ID becomes ``id % (num_buckets // 2)``."""
    column_types = {column.name: column.type for column in table.columns}
    return f"pmod(xxhash64({', '.join(f'CAST({name} AS {column_types[name]})' for name in table.bucket_key)}), {num_buckets})"


def repartition_by_bucket(df: DataFrame, table: Table, num_buckets: int) -> DataFrame:
    """Add a bucket column to a keyed table's rows, repartition by it, and sort by key within each bucket."""
    bucketed_df = df.selectExpr(
        "*", f"{bucket_expr(table, num_buckets)} AS {KEY_BUCKET}"
    ).hint("rebalance", KEY_BUCKET)
    return bucketed_df.sortWithinPartitions(KEY_BUCKET, *table.key)


def set_ordered_mtimes(folder: Folder, start_millis: int) -> None:
    """Set increasing modification times on sorted output files so that a stream reads them in row order."""

    def parse_file_index(name: str) -> tuple[int, ...]:
        return tuple(map(int, re.match(r"part-(\d+)-.*[-.]c(\d+)\.", name).groups()))

    for offset, name in enumerate(
        sorted(
            (name for name in folder.names() if name.startswith("part-")),
            key=parse_file_index,
        )
    ):
        folder.set_modified(name, start_millis + offset)
