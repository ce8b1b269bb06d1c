"""Spark session configuration and concurrent execution of independent Spark jobs."""

from __future__ import annotations

import contextvars
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

REQUIRED_SETTINGS = {
    # If a JSON object has duplicate keys, keep the last value.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # The default, INT96, has no statistics, which prevents data skipping on timestamp filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Avoid a sort when writing to only a few partitions, such as a mapping's tables.
    "spark.sql.maxConcurrentOutputFileWriters": "16",
}

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # A single ingestion batch generates more classes than the codegen cache holds by default.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

MAX_CONCURRENT_JOBS = 12

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2 << 20

# The JVM never JIT-compiles methods over 8,000 bytes, and is slow to compile those half that size.
_METHOD_BYTES_SETTING = "spark.sql.codegen.hugeMethodLimit"
_METHOD_BYTES = 3_000


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the session settings that operators require. Operators call this automatically."""
    for key, value in REQUIRED_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Cap Arrow batches in the DataFrame's session at a few megabytes, regardless of text length."""
    configure_session(df.sparkSession).conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)
    return df


def limit_codegen_method_size(df: DataFrame) -> DataFrame:
    """Make the DataFrame's session skip whole-stage codegen for methods too large to JIT-compile promptly."""
    configure_session(df.sparkSession).conf.set(_METHOD_BYTES_SETTING, _METHOD_BYTES)
    return df


def get_session(
    app_name: str = "keyfold", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a configured session with the UI off. Master and resources come from ``spark-submit`` or ``settings``."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return configure_session(builder.getOrCreate())


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Submit ``action`` for each item in order and wait for all results, so small jobs can share the cluster.

    The threads inherit the caller's job group, so cancelling the caller cancels their jobs too.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(
                contextvars.copy_context().run,
                inheritable_thread_target(spark)(action),
                item,
            )
            for item in items
        ]
        return [future.result() for future in futures]
