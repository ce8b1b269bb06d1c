"""Add expensive derived columns so that each is evaluated only once per row."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from keyfold.functions.sql import struct


def derive_columns(df: DataFrame, *steps: Mapping[str, str]) -> DataFrame:
    """Add columns in steps that can reference earlier steps. New columns prefixed with ``_`` are dropped at the end.

    Predicate pushdown inlines projected expressions into filters, which would reparse a message for
    every condition. Spark cannot push predicates on a generator's output below it, so the new columns
    are emitted through a generator as an optimization barrier.
    """
    input_columns = df.columns
    for step in steps:
        df = df.selectExpr("*", *(f"{expr} AS {name}" for name, expr in step.items()))
    derived_columns = (
        name for step in steps for name in step if not name.startswith("_")
    )
    return df.selectExpr(*input_columns, f"inline(array({struct(derived_columns)}))")
