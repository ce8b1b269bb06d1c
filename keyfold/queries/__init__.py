"""Built-in queries that run the library on a directory of exported tables.

Every public function in this package takes ``(spark, data_dir)`` and returns a DataFrame. Queries that
write tables also take ``out``, the store directory, which defaults to a new directory under
``spark.checkpoint.dir``. Streaming queries also take ``batches``, the minimum number of batches; each
batch is limited to about 16 GiB.
"""

from __future__ import annotations

import inspect
import pathlib
from collections.abc import Callable

from pyspark.sql import DataFrame

from keyfold.queries import (
    change_feed,
    documents,
    ingestion,
    keyed_tables,
    monitors,
    predictions,
    reports,
)


def named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all built-in queries, keyed by name."""
    return {
        name: function
        for module in (
            ingestion,
            documents,
            keyed_tables,
            change_feed,
            monitors,
            reports,
            predictions,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def duckdb_sql(name: str) -> str:
    """Return the equivalent DuckDB SQL for a query. It reads from views named after the exported tables."""
    return (pathlib.Path(__file__).parent / f"{name}.sql").read_text(encoding="utf-8")
