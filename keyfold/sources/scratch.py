"""Intermediate tables in the cluster's shared checkpoint folder.

A result used by several steps is materialized once as Parquet. It then survives executor
loss, each reader scans only the columns it needs, and Spark has accurate size statistics
when choosing a join strategy.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from keyfold.sources.folders import OwnedFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_FILE_OPTIONS = {
    # Level 1 is fast and still compresses text much better than the default codec.
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    # IDs and text rarely repeat enough to benefit from dictionary encoding.
    "parquet.enable.dictionary": "false",
    # Each task keeps one file open per partition and buffers a row group in memory for each.
    "parquet.block.size": str(8 << 20),
}

_FILE_SCAN_NODES = ("LogicalRelation", "Filter", "Project", "Union")

_scoped_folders: ContextVar[list[OwnedFolder] | None] = ContextVar(
    "made_in_scope", default=None
)


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. Local sessions fall back to a temporary folder."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    temp_folder = OwnedFolder(spark, tempfile.gettempdir(), "keyfold")
    sc.setCheckpointDir(temp_folder.root)
    temp_folder.remove_at_exit()
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, prefix: str) -> OwnedFolder:
    """Return a uniquely named folder under the shared checkpoint folder."""
    return OwnedFolder(spark, shared_folder(spark), prefix)


def materialize(rows: DataFrame, read_by: str | None = None) -> DataFrame:
    """Write the rows to a scratch table and read them back, truncating their lineage.

    ``read_by`` is the partition column: a low-cardinality column that readers will filter on.
    The table is deleted when the enclosing :func:`scratch_scope` ends, or at application exit if there is none.
    """
    spark = rows.sparkSession
    folder = new_folder(spark, "scratch")
    tracked_folders = _scoped_folders.get()
    if tracked_folders is not None:
        tracked_folders.append(folder)
    rows.write.options(**_FILE_OPTIONS).parquet(folder.root, partitionBy=read_by)
    if tracked_folders is None:
        folder.remove_at_exit()
    return spark.read.schema(rows.schema).parquet(folder.root)


def ensure_materialized(rows: DataFrame, read_by: str | None = None) -> DataFrame:
    """Materialize the rows for cheap reuse, unless their plan is already a simple, deterministic file scan."""
    stack = [rows._jdf.queryExecution().optimizedPlan()]
    while stack:
        node = stack.pop()
        if node.nodeName() not in _FILE_SCAN_NODES or not node.deterministic():
            return materialize(rows, read_by)
        stack.extend(
            node.children().apply(index) for index in range(node.children().size())
        )
    return rows


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete tables materialized in this scope on exit, so they do not accumulate in a long-running stream."""
    tracked_folders: list[OwnedFolder] = []
    token = _scoped_folders.set(tracked_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in tracked_folders:
            folder.remove()
