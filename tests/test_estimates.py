"""Test that approximate aggregates stay within their documented error bounds."""

from collections import Counter

import pytest

from keyfold.queries import reports
from tests.brute_force import model
from tests.brute_force.model import TABLE_SPECS, group_by
from tests.support import collect_dicts


@pytest.fixture(params=["data", "sample"])
def tables(request):
    return request.getfixturevalue(request.param)


def collect_by_key(df, *key_columns):
    rows = collect_dicts(df)
    rows_by_key = {tuple(row[name] for name in key_columns): row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def assert_quantiles(values, estimates):
    for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
        assert estimate in values
        assert sum(value < estimate for value in values) <= (quantile + 0.005) * len(
            values
        )
        assert sum(value <= estimate for value in values) >= (quantile - 0.005) * len(
            values
        )


def test_changed_customers(spark, tables):
    changes = tables.changes()
    exact = group_by(changes, lambda change: (change.table, "day", change.time.date()))
    exact |= group_by(
        changes, lambda change: (change.table, "month", model.month(change.time))
    )
    rows = collect_by_key(
        reports.approx_changed_customers(spark, tables.folder),
        "table_name",
        "grain",
        "period_start",
    )
    assert rows.keys() == exact.keys()
    for key, row in rows.items():
        assert row["changes"] == len(exact[key])
        assert row["customers"] == pytest.approx(
            len({change.key[0] for change in exact[key]}), rel=0.05
        )


def test_hot_entities(spark, tables):
    counts = Counter(message.name for message in tables.usable())
    total = counts.total()
    rows = collect_by_key(
        reports.approx_hot_entities(spark, tables.folder), "entity_name"
    )
    assert rows.keys() >= {
        (name,) for name, count in counts.items() if count >= 0.002 * total
    }
    for (name,), row in rows.items():
        assert counts[name] >= 0.001 * total and row["total_documents"] == total
        assert abs(row["estimated_documents"] - counts[name]) <= 0.001 * total


def test_lateness_quantiles(spark, tables):
    exact = group_by(
        tables.usable(), lambda message: (message.type, message.publish_time.date())
    )
    rows = collect_by_key(
        reports.approx_lateness_quantiles(spark, tables.folder),
        "document_type",
        "publish_day",
    )
    assert rows.keys() == exact.keys()
    for key, row in rows.items():
        lateness_seconds = [
            (message.publish_time - message.time).total_seconds()
            for message in exact[key]
        ]
        assert (row["documents"], row["max_seconds"]) == (
            len(lateness_seconds),
            max(lateness_seconds),
        )
        assert_quantiles(
            lateness_seconds,
            [row["p50_seconds"], row["p90_seconds"], row["p99_seconds"]],
        )


def test_usage_percentiles(spark, tables):
    readings = [
        (row["plan_id"], name, row[name])
        for row in tables.stored("Usage").values()
        for name in TABLE_SPECS["Usage"].values
    ]
    exact = group_by(
        (reading for reading in readings if reading[2] is not None),
        lambda reading: reading[:2],
    )
    rows = collect_by_key(
        reports.approx_usage_percentiles(spark, tables.folder), "plan_id", "measure"
    )
    assert rows.keys() == exact.keys()
    for key, row in rows.items():
        assert row["readings"] == len(exact[key])
        assert_quantiles(
            [reading[2] for reading in exact[key]], [row["p50"], row["p90"], row["p99"]]
        )


def test_store_profile(spark, tables):
    rows = collect_by_key(
        reports.approx_store_profile(spark, tables.folder), "table_name", "column_name"
    )
    assert rows.keys() == {
        (table, name)
        for table in model.STORED_TABLES
        for name in TABLE_SPECS[table].kinds
    }
    for (table, name), row in rows.items():
        values = [stored_row[name] for stored_row in tables.exported[table]]
        assert (row["row_count"], row["null_count"]) == (
            len(values),
            values.count(None),
        )
        assert row["max_length"] == max(
            (len(value) for value in values if isinstance(value, str)), default=None
        )
        assert row["distinct_values"] == pytest.approx(
            len(set(values) - {None}), rel=0.05
        )
