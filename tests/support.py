"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import json
import os
import pathlib
import uuid
from collections import Counter
from collections.abc import Iterable
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone
from math import isclose

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.odd_data import SCHEMAS

# Spark config that forces the large-input query plans on small test data.
LARGE_INPUT_CONF = {
    "spark.keyfold.smallInputBytes": 0,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


def get_env_dir_or_skip(env_var: str) -> str:
    """Return the directory set in an environment variable, or skip the test if it is unset."""
    return os.environ.get(env_var) or pytest.skip(f"{env_var} is not set")


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect a DataFrame's rows as dictionaries with timezone-aware timestamps."""
    return df.toArrow().to_pylist()


def canonical_json(value) -> str:
    """Serialize a JSON string or value with sorted keys and normalized numbers."""
    text = value if isinstance(value, str) else json.dumps(value)
    return json.dumps(
        json.loads(text, parse_int=float, parse_float=lambda n: float(n) + 0.0),
        sort_keys=True,
    )


def _rows_approx_equal(left: tuple, right: tuple) -> bool:
    return all(
        (
            isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
            if isinstance(a, float) and isinstance(b, float)
            else a == b
        )
        for a, b in zip(left, right)
    )


def assert_same_rows(df: DataFrame, expected: Iterable[dict]) -> None:
    """Assert that the rows match, ignoring order. Omitted columns are null, and JSON columns are compared by value."""
    columns, expected = df.columns, list(expected)
    assert {name for row in expected for name in row} <= set(columns)

    def count_rows(rows: list[dict]) -> Counter:
        return Counter(
            tuple(
                (
                    canonical_json(row.get(name))
                    if name.endswith("_json")
                    else row.get(name)
                )
                for name in columns
            )
            for row in rows
        )

    actual_counts = count_rows(collect_dicts(df))
    expected_counts = count_rows(expected)
    extra = list((actual_counts - expected_counts).elements())
    missing = []
    for row in (expected_counts - actual_counts).elements():
        approx_match = next(
            (candidate for candidate in extra if _rows_approx_equal(row, candidate)),
            None,
        )
        if approx_match is None:
            missing.append(row)
        else:
            extra.remove(approx_match)
        if len(missing) == 3:
            break

    def preview_rows(rows: list[tuple]) -> list[dict]:
        return [
            {name: value for name, value in zip(columns, row) if value is not None}
            for row in rows[:3]
        ]

    if extra or missing:
        raise AssertionError(
            f"{actual_counts.total()} rows for {expected_counts.total()}\nextra {preview_rows(extra)}\nmissing {preview_rows(missing)}"
        )


@contextmanager
def settings(spark: SparkSession, values: dict[str, object]):
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def at(offset_seconds: int) -> datetime:
    """Return the UTC timestamp ``offset_seconds`` after the start of 2025."""
    return datetime(2025, 1, 1, tzinfo=timezone.utc) + timedelta(seconds=offset_seconds)


def make_customer_document(
    customer_id: object, offset_seconds: int, **sections
) -> dict:
    """Build a synthetic customer document."""
    return dict(
        document_type="CustomerProfile",
        customer_id=customer_id,
        created_at=at(offset_seconds).isoformat(),
        **sections,
    )


def make_product_document(product_id: object, offset_seconds: int, **fields) -> dict:
    """Build a synthetic product document."""
    return dict(
        document_type="ProductProfile",
        product=dict(fields, product_id=product_id),
        created_at=at(offset_seconds).isoformat(),
    )


def make_message_table(
    payloads: Iterable[dict | bytes], first_seq: int = 0
) -> pa.Table:
    """Build an Arrow table of messages from documents or raw payloads, with publish times one second apart."""
    rows = [
        dict(
            seq=seq,
            publish_time=at(seq),
            payload=(
                payload if isinstance(payload, bytes) else json.dumps(payload).encode()
            ),
        )
        for seq, payload in enumerate(payloads, first_seq)
    ]
    return pa.Table.from_pylist(rows, pa.schema(SCHEMAS["topic_messages"]))


def make_change_record(
    record_id: int, table: str, mod_type: str, offset_seconds: int, *mods: tuple
) -> dict:
    """Build a change record. Each mod is a (keys, new values) pair of dictionaries or raw strings."""
    serialized_mods = [
        [json.dumps(field) if isinstance(field, dict) else field for field in mod]
        for mod in mods
    ]
    mod_structs = [
        dict(keys_json=keys, new_values_json=values) for keys, values in serialized_mods
    ]
    return dict(
        record_id=record_id,
        table_name=table,
        mod_type=mod_type,
        commit_timestamp=at(offset_seconds),
        mods=mod_structs,
    )


def make_record_table(records: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(records), pa.schema(SCHEMAS["change_records"]))


def write_stream_file(
    source_dir: pathlib.Path, rows: pa.Table, days_back: int = 0
) -> str:
    """Add a Parquet file to a streaming source. It has the latest mtime unless backdated by ``days_back``."""
    source_dir.mkdir(exist_ok=True)
    file_index = len(list(source_dir.iterdir()))
    temp_path = source_dir / "_unfinished"
    pq.write_table(rows, temp_path)
    os.utime(temp_path, (file_index + 1e9 - days_back * 86_400,) * 2)
    temp_path.rename(source_dir / f"{file_index}.parquet")
    return str(source_dir)


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    return sorted(
        (
            tuple(row.values())
            for row in collect_dicts(df.selectExpr(*columns or ["*"]))
        ),
        key=_nulls_first_key,
    )


def _nulls_first_key(row: tuple) -> list:
    return [(value is not None, value) for value in row]


@contextmanager
def work_done(spark: SparkSession):
    """Yield the block's stage metrics, populated on exit: rows ``read``, ``shuffled``, ``written``, and ``memory``."""
    sc = spark.sparkContext
    tag = uuid.uuid4().hex
    metrics = Counter()
    sc.addJobTag(tag)
    try:
        yield metrics
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    # In a long session, Spark soon evicts skipped stages from its status store. They did no work, so ignore them.
    stage_ids = filter(
        sc.statusTracker().getStageInfo,
        {stage_id for job in jobs for stage_id in job.stageIds},
    )
    for stage in map(jvm_sc.statusStore().lastStageAttempt, stage_ids):
        metrics.update(
            shuffled=stage.shuffleWriteRecords(), memory=stage.peakExecutionMemory()
        )
        metrics.update(read=stage.inputRecords(), written=stage.outputRecords())
