"""Parquet file streaming sources for topics and change feeds."""

from __future__ import annotations

import math
import posixpath
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.plans.catalog import CHANGE_FEED, MESSAGES
from keyfold.plans.tables import Table, schema_ddl
from keyfold.session import configure_session
from keyfold.sources.folders import Folder
from keyfold.sources.layout import set_ordered_mtimes
from keyfold.sources.sizing import input_bytes

_REPLAY_FILE_BYTES = 32 << 20
_MAX_REPLAY_FILES = 100_000

# By default Spark silently skips files a week older than the newest, which affects moved and restored files.
_MAX_FILE_AGE = "36500000d"


def _read_stream(
    spark: SparkSession,
    path: str,
    table: Table,
    files_per_batch: int | None,
    bytes_per_batch: int | None,
) -> DataFrame:
    reader = configure_session(spark).readStream.schema(schema_ddl(table.columns))
    reader = reader.options(recursiveFileLookup=True, maxFileAge=_MAX_FILE_AGE)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    elif bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
    # The file source rejects a path to a single file, so pass it as a glob pattern.
    parent, name = posixpath.split(str(path).rstrip("/"))
    return reader.parquet(
        posixpath.join(parent, f"{{{name}}}")
        if name.endswith(".parquet")
        else str(path)
    )


def read_message_stream(
    spark: SparkSession,
    path: str,
    files_per_batch: int | None = None,
    bytes_per_batch: int | None = None,
) -> DataFrame:
    """Stream messages from ``path``. File modification times must follow ``seq`` order; rows need not be sorted."""
    return _read_stream(spark, path, MESSAGES, files_per_batch, bytes_per_batch)


def read_change_stream(
    spark: SparkSession,
    path: str,
    files_per_batch: int | None = None,
    bytes_per_batch: int | None = None,
) -> DataFrame:
    """Stream change records from ``path``. Records may arrive late or be duplicated."""
    return _read_stream(spark, path, CHANGE_FEED, files_per_batch, bytes_per_batch)


def has_ordered_mtimes(archive_df: DataFrame, order_col: str) -> bool:
    """Return whether the files have non-overlapping ``order_col`` ranges and modification times in the same order."""
    grouped_by_file = archive_df.groupBy(
        "_metadata.file_path", F.expr("_metadata.file_modification_time AS dated")
    )
    in_order_expr = "dated > lag(dated) OVER (ORDER BY low) AND low > lag(high) OVER (ORDER BY low) AS follows"
    ranges_df = grouped_by_file.agg(
        F.min(order_col).alias("low"), F.max(order_col).alias("high")
    )
    return ranges_df.selectExpr(in_order_expr).filter("NOT follows").isEmpty()


def write_replay_files(
    archive_df: DataFrame, order_col: str, path: str, num_batches: int
) -> int:
    """Write an archive to a new folder for ordered replay in about ``num_batches`` micro-batches.

    Files are range-partitioned by ``order_col``. Returns the ``files_per_batch`` to stream with.
    """
    num_files = min(
        math.ceil(input_bytes(archive_df) / _REPLAY_FILE_BYTES), _MAX_REPLAY_FILES
    )
    files_per_batch = max(1, math.ceil(num_files / num_batches))
    archive_df.repartitionByRange(
        num_batches * files_per_batch, order_col
    ).write.parquet(path)
    set_ordered_mtimes(Folder(archive_df.sparkSession, path), time.time_ns() // 10**6)
    return files_per_batch
