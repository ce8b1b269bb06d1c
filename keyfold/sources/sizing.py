"""Size estimates that operators use to choose an execution strategy. They never affect results."""

from __future__ import annotations

import posixpath
from urllib.parse import unquote

from pyspark.sql import DataFrame

from keyfold.sources.folders import Folder

SMALL_INPUT_SETTING = "spark.keyfold.smallInputBytes"
SMALL_INPUT_BYTES = 8 << 20

# Spark's file splits are at least 4 MiB, far more compressed JSON than a short task can parse.
_MIN_SPLIT_BYTES = 4 << 20
_PARSE_TASK_BYTES = 128 << 10


def input_bytes(df: DataFrame) -> int:
    """Return the total size of the DataFrame's sources. Spark reports a very large default for unknown sizes."""
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(sources.apply(index).stats().sizeInBytes())
        for index in range(sources.size())
    )


def partition_bytes(df: DataFrame) -> dict[str, int]:
    """Return each partition's size without reading rows. Assumes one partition column whose values need no escaping."""
    folders = {unquote(posixpath.dirname(file)) for file in df.inputFiles()}
    return {
        folder.rpartition("=")[2]: Folder(df.sparkSession, folder).size()
        for folder in folders
    }


def has_known_size(df: DataFrame) -> bool:
    """Return whether :func:`input_bytes` reflects actual statistics rather than Spark's default."""
    return input_bytes(df) < df.sparkSession._jconf.defaultSizeInBytes()


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether a materialized DataFrame is within Spark's broadcast join threshold."""
    return input_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


def is_small(df: DataFrame) -> bool:
    """Return whether the DataFrame's input is small enough for a single task."""
    return input_bytes(df) < int(
        df.sparkSession.conf.get(SMALL_INPUT_SETTING, str(SMALL_INPUT_BYTES))
    )


def repartition_for_parsing(df: DataFrame, partition_col: str) -> DataFrame:
    """Repartition to use idle cores before expensive parsing. Inputs with enough splits are not shuffled."""
    if df.isStreaming:
        return df
    size_bytes = input_bytes(df)
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_tasks = min(num_cores, size_bytes // _PARSE_TASK_BYTES)
    return (
        df.repartition(num_tasks, partition_col)
        if num_tasks > max(1, size_bytes // _MIN_SPLIT_BYTES)
        else df
    )
