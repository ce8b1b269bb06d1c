"""Approximate aggregations using mergeable sketches. Tasks shuffle fixed-size sketches instead of rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyfold.functions.sql import array, literal
from keyfold.functions.times import truncate_to_month, seconds_between, to_utc_date
from keyfold.plans.catalog import USAGE
from keyfold.plans.tables import Table

# HyperLogLog with 2^14 registers: a standard error of 0.8 percent in at most 16 KiB.
HLL_PRECISION = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

_MERGE_TASKS = 256


def _hll_sketch_expr(value_expr: str) -> str:
    # Hash first so the sketch accepts any type and counts empty strings, which it would otherwise skip.
    return f"hll_sketch_agg(IF({value_expr} IS NULL, NULL, xxhash64({value_expr})), {HLL_PRECISION})"


def _approx_quantiles_expr(value_expr: str) -> str:
    return f"percentile_approx({value_expr}, {array(map(str, QUANTILES.values()))}, {QUANTILE_ACCURACY}) AS quantiles"


def estimate_changed_customers(changes: DataFrame) -> DataFrame:
    """Count tagged row changes and estimate the distinct customers affected per table, by day and by month.

    Monthly sketches are merged from the daily sketches, so the changes are scanned only once.
    """
    daily_sketches = changes.groupBy(
        "table_name", F.expr(f"{to_utc_date('commit_timestamp')} AS day")
    ).agg(
        F.expr("count(*) AS changes"),
        F.expr(f"{_hll_sketch_expr('texts[0]')} AS sketch"),
    )
    return (
        daily_sketches.selectExpr(
            "*",
            f"stack(2, 'day', day, 'month', {truncate_to_month('day')}) AS (grain, period_start)",
        )
        .groupBy("table_name", "grain", "period_start")
        .agg(
            F.expr("sum(changes) AS changes"),
            F.expr("hll_sketch_estimate(hll_union_agg(sketch)) AS customers"),
        )
    )


def find_heavy_hitters(documents: DataFrame, min_share: float = 0.0015) -> DataFrame:
    """Find entities with roughly ``min_share`` or more of all documents, using a frequent-items sketch.

    The count error is less than ``min_share / 4`` of the total, regardless of input order.
    """
    max_items_tracked = int(16 / min_share)
    # Spark cannot combine an empty set of sketches, so always add one row with a null name.
    entity_names = documents.selectExpr("entity_name").union(
        documents.sparkSession.sql("SELECT string(NULL)")
    )
    sketches = entity_names.groupBy(
        F.expr(f"pmod(spark_partition_id(), {_MERGE_TASKS})")
    ).agg(
        F.expr(f"approx_top_k_accumulate(entity_name, {max_items_tracked}) AS sketch"),
        F.expr("count(entity_name) AS documents"),
    )
    return (
        sketches.selectExpr(
            f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch",
            "sum(documents) AS total_documents",
        )
        .selectExpr(
            f"inline(approx_top_k_estimate(sketch, {int(2 / min_share)}))",
            "total_documents",
        )
        .filter(f"item IS NOT NULL AND count >= {min_share} * total_documents")
        .selectExpr(
            "item AS entity_name", "count AS estimated_documents", "total_documents"
        )
    )


def estimate_lateness_quantiles(documents: DataFrame) -> DataFrame:
    """Estimate quantiles of the seconds from event time to publish time, per document type and publish day."""
    lateness = seconds_between("document_time", "publish_time")
    return (
        documents.groupBy(
            "document_type", F.expr(f"{to_utc_date('publish_time')} AS publish_day")
        )
        .agg(
            F.expr("count(*) AS documents"),
            F.expr(f"max({lateness}) AS max_seconds"),
            F.expr(_approx_quantiles_expr(lateness)),
        )
        .selectExpr(
            "*",
            *(
                f"quantiles[{index}] AS {name}_seconds"
                for index, name in enumerate(QUANTILES)
            ),
        )
        .drop("quantiles")
    )


def estimate_usage_percentiles(usage: DataFrame) -> DataFrame:
    """Estimate percentiles of monthly data, call and text usage per plan."""
    measures = ", ".join(
        f"{literal(name)}, double({name})" for name in USAGE.value_names
    )
    return (
        usage.selectExpr(
            "plan_id",
            f"stack({len(USAGE.value_names)}, {measures}) AS (measure, value)",
        )
        .filter("value IS NOT NULL")
        .groupBy("plan_id", "measure")
        .agg(F.expr("count(*) AS readings"), F.expr(_approx_quantiles_expr("value")))
        .selectExpr(
            "*",
            *(f"quantiles[{index}] AS {name}" for index, name in enumerate(QUANTILES)),
        )
        .drop("quantiles")
    )


def profile_columns(df: DataFrame, table: Table) -> DataFrame:
    """Compute each column's row count, null count, max string length and approximate distinct count in one pass."""
    column_stats = array(
        f"""named_struct(
            'column_name', {literal(column.name)},
            'row_count', count(*),
            'null_count', count(*) - count({column.name}),
            'max_length', {f"max(char_length({column.name}))" if column.type == "string" else "int(NULL)"},
            'distinct_values', hll_sketch_estimate({_hll_sketch_expr(column.name)}))"""
        for column in table.columns
    )
    summary = df.selectExpr(f"{column_stats} AS columns")
    return summary.selectExpr(f"{literal(table.name)} AS table_name", "inline(columns)")
