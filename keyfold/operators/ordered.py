"""Per-key running aggregates that stay parallel when keys are skewed.

A window sends all rows of a key to one task. :func:`with_running_aggregates` instead splits a large
key into blocks of consecutive rows, runs the window within each block, and combines each result with
the aggregate of the preceding blocks. The result is identical to that of a plain window.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyfold.functions.json_values import to_json
from keyfold.functions.sql import struct
from keyfold.sources.scratch import ensure_materialized
from keyfold.sources.sizing import is_small

BLOCK_ROWS_SETTING = "spark.keyfold.minBlockRows"
MIN_BLOCK_ROWS = 50_000
MAX_SPLIT_POINTS = 8_192

_SAMPLES_PER_BLOCK = 32

AggregateFunction = Literal["max", "sum", "nearest"]


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of ``value`` over a window frame within the current row's partition.

    ``max`` and ``nearest`` ignore nulls; ``nearest`` is the value closest to the current row.
    ``sum`` is 0 for an empty frame.
    """

    function: AggregateFunction
    value: str
    frame: Literal["before", "through", "after", "whole"]

    def over(self, value: str, keys: Sequence[str], order_by: Sequence[str]) -> str:
        """Return a window expression that applies this aggregate to ``value``."""
        agg_expr = (
            f"last({value}, true)"
            if self.function == "nearest"
            else f"{self.function}({value})"
        )
        # Spark evaluates a frame that ends at the last row in quadratic time, so reverse the sort order instead.
        ordering = ", ".join(
            f"{name} DESC" if self.frame == "after" else name for name in order_by
        )
        frame_end = {"through": "CURRENT ROW", "whole": "UNBOUNDED FOLLOWING"}.get(
            self.frame, "1 PRECEDING"
        )
        frame = f"ROWS BETWEEN UNBOUNDED PRECEDING AND {frame_end}"
        window_expr = f"{agg_expr} OVER (PARTITION BY {', '.join(keys)} ORDER BY {ordering} {frame})"
        return f"coalesce({window_expr}, 0)" if self.function == "sum" else window_expr

    def of_block(self, order_by: Sequence[str]) -> str:
        """Return the partial aggregate expression for one block."""
        if self.function != "nearest":
            return f"{self.function}({self.value})"
        agg_function = "min_by" if self.frame == "after" else "max_by"
        return f"{agg_function}({self.value}, IF(({self.value}) IS NULL, NULL, {struct(order_by)}))"

    def carried(self, partial_column: str) -> str:
        """Return a window expression for a block's carry-over value, computed from its key's partial aggregates."""
        frame = "before" if self.frame == "through" else self.frame
        return replace(self, frame=frame).over(partial_column, ["_key"], ["_block"])

    def combine(self, local_value: str, carry_over: str) -> str:
        """Return an expression that merges the block-local value with the carry-over value, if any."""
        if self.frame == "whole":
            return f"coalesce({carry_over}, {local_value})"
        if self.function == "sum":
            return f"{local_value} + coalesce({carry_over}, 0)"
        return f"{'greatest' if self.function == 'max' else 'coalesce'}({local_value}, {carry_over})"


def over_preceding(function: AggregateFunction, value: str) -> RunningAggregate:
    """Aggregate over the preceding rows with the same key."""
    return RunningAggregate(function, value, "before")


def over_cumulative(function: AggregateFunction, value: str) -> RunningAggregate:
    """Aggregate over the current row and the preceding rows with the same key."""
    return RunningAggregate(function, value, "through")


def over_following(function: AggregateFunction, value: str) -> RunningAggregate:
    """Aggregate over the following rows with the same key."""
    return RunningAggregate(function, value, "after")


def over_partition(function: Literal["max", "sum"], value: str) -> RunningAggregate:
    """Aggregate over all rows with the same key."""
    return RunningAggregate(function, value, "whole")


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    **columns: RunningAggregate,
) -> DataFrame:
    """Add running aggregates per key, ordered by the ``order_by`` columns with nulls first.

    If ``keys`` is empty, the aggregates run over all rows.
    """
    if not keys:
        return _scan_in_blocks(
            rows.selectExpr("*", "0 AS _all"), ["_all"], order_by, columns
        ).drop("_all")
    return (
        _scan_with_window(rows, keys, order_by, columns)
        if is_small(rows)
        else _scan_in_blocks(rows, keys, order_by, columns)
    )


def number_rows(
    rows: DataFrame, order_by: Sequence[str], name: str, start: int = 0
) -> DataFrame:
    """Add a column of consecutive row numbers in the given order, beginning at ``start``."""
    return with_running_aggregates(
        rows, [], order_by, **{name: over_preceding("sum", "1L")}
    ).withColumn(name, F.expr(f"{name} + {start}"))


def _scan_with_window(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: dict[str, RunningAggregate],
) -> DataFrame:
    return rows.selectExpr(
        "*",
        *(
            f"{agg.over(agg.value, keys, order_by)} AS {name}"
            for name, agg in columns.items()
        ),
    )


def _scan_in_blocks(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: dict[str, RunningAggregate],
) -> DataFrame:
    rows = ensure_materialized(rows)
    key_expr = f"{struct(keys)} AS _key"
    keyed = rows.selectExpr(
        "*", f"struct({key_expr}, {struct(order_by)} AS _order) AS _place"
    )
    split_points = _sample_split_points(keyed.selectExpr("_place.*"))
    if not split_points:
        return _scan_with_window(rows, keys, order_by, columns)

    with_block_ids = _with_blocks(keyed, split_points)
    aggregates = (
        F.expr(f"{agg.of_block(order_by)} AS {name}") for name, agg in columns.items()
    )
    partials = (
        with_block_ids.filter("_is_cut")
        .groupBy(F.expr(key_expr), "_block")
        .agg(*aggregates)
    )
    carry_overs = partials.selectExpr(
        "_key",
        "_block",
        *(f"{agg.carried(name)} AS _{name}" for name, agg in columns.items()),
    )
    local_results = _scan_with_window(
        with_block_ids.selectExpr(*rows.columns, "_block"),
        [*keys, "_block"],
        order_by,
        columns,
    )
    # Only blocks adjacent to a split point have a carry-over, so at most 2 * MAX_SPLIT_POINTS rows are broadcast.
    return (
        local_results.selectExpr("*", key_expr)
        .join(F.broadcast(carry_overs), ["_key", "_block"], "left")
        .selectExpr(
            *rows.columns,
            *(
                f"{agg.combine(name, f'_{name}')} AS {name}"
                for name, agg in columns.items()
            ),
        )
    )


def _sample_split_points(sort_keys: DataFrame) -> list[str]:
    """Return up to MAX_SPLIT_POINTS split points, as JSON, for keys that are too large for one task.

    The points are chosen by sampling. Any split points give the same result, so sampling only affects load balance.
    """
    conf = sort_keys.sparkSession.conf
    total_rows = sort_keys.count()
    num_blocks = min(
        4 * int(conf.get("spark.sql.shuffle.partitions")), MAX_SPLIT_POINTS // 2
    )
    block_rows = max(
        int(conf.get(BLOCK_ROWS_SETTING, str(MIN_BLOCK_ROWS))),
        math.ceil(total_rows / num_blocks),
    )
    if total_rows <= block_rows:
        return []
    step = min(_SAMPLES_PER_BLOCK, block_rows)
    split_points = (
        sort_keys.sample(step / block_rows, seed=0)
        .selectExpr(
            "*", "row_number() OVER (PARTITION BY _key ORDER BY _order) AS _rank"
        )
        .filter(f"_rank % {step} = 0")
        .selectExpr(to_json("struct(_key, _order)"))
    )
    return [point for (point,) in split_points.take(MAX_SPLIT_POINTS)]


def _with_blocks(df: DataFrame, split_points: list[str]) -> DataFrame:
    """Add ``_block``, the number of split points before a row's sort key, and ``_is_cut``, whether its key is split.

    The binary search is unrolled into one projection per step, which Spark compiles.
    """
    data_type = f"array<{df.schema['_place'].dataType.simpleString()}>"
    boundaries = F.sort_array(
        F.from_json(F.lit(f"[{','.join(split_points)}]"), data_type)
    )
    block, sort_key = F.col("_block"), F.col("_place")
    with_block_ids = df.withColumn("_block", F.lit(0))
    for stride in (1 << bit for bit in reversed(range(len(split_points).bit_length()))):
        is_past_boundary = F.get(boundaries, block + (stride - 1)) < sort_key
        with_block_ids = with_block_ids.withColumn(
            "_block", F.when(is_past_boundary, block + stride).otherwise(block)
        )
    matches_lower, matches_upper = (
        F.get(boundaries, index)["_key"].eqNullSafe(sort_key["_key"])
        for index in (block - 1, block)
    )
    # Use a generator so that filters on these columns are not pushed down into every step.
    return with_block_ids.select(
        *df.columns,
        F.inline(
            F.array(F.struct(block, (matches_lower | matches_upper).alias("_is_cut")))
        ),
    )
