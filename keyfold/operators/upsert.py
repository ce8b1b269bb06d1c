"""Upserts in which a null never overwrites an existing value.

Applying these writes in order yields the last non-null value per key and column. This is computed
as an aggregate, so Spark partially aggregates each key's writes before the shuffle and a hot key
with many versions costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyfold.functions.sql import array, quote_identifier, struct
from keyfold.operators.joins import union_all
from keyfold.plans.mapping import Precedence
from keyfold.plans.tables import Table
from keyfold.session import limit_codegen_method_size

ARRIVAL_ORDER = ("seq", "item_position")
TIME_ORDER = ("document_time", *ARRIVAL_ORDER)

# An all-null write stamp sorts before the stamp of any write.
_NULL_WRITE_STAMPS = "CAST(NULL AS array<struct<document_time: timestamp, seq: bigint, item_position: int>>)"


def last_non_null(value: str, sort_key: str) -> str:
    """Build an aggregate that returns the non-null value with the highest ``sort_key``."""
    return f"max_by({value}, IF({value} IS NULL, NULL, {sort_key}))"


def merge_latest_non_null(
    df: DataFrame, table: Table, order_cols: Sequence[str], *aggregates: str
) -> DataFrame:
    """Merge each key's versions into one row of the latest non-null values, plus any extra ``aggregates``."""
    values = [
        f"{last_non_null(name, struct(order_cols))} AS {name}"
        for name in table.value_names
    ]
    return df.groupBy(*table.key).agg(*map(F.expr, [*values, *aggregates]))


def upsert(
    stored_df: DataFrame,
    writes_df: DataFrame,
    table: Table,
    precedence: Precedence = "arrival",
    touched_only: bool = False,
) -> DataFrame:
    """Merge writes into stored rows, returning one row per key, or only the written keys if ``touched_only``.

    Writes must have ``seq`` and ``item_position``, plus ``document_time`` for time precedence. The result
    has the table's columns, ``before`` and ``after`` (the values as structs; ``before`` is null for a
    new key) and ``action``: inserted, updated, unchanged, or untouched if the key had no writes.

    With arrival precedence, writes always take priority over stored values. With time precedence, each
    stored value keeps the stamp of its original write in ``written_by``, so the result does not depend
    on how writes are batched. If the writes have ``made_ids``, it is merged like any other value column.
    """
    by_time = precedence == "time"
    value_cols = [
        *table.value_names,
        *(["made_ids"] if "made_ids" in writes_df.columns else []),
    ]
    order_cols = TIME_ORDER if by_time else ARRIVAL_ORDER
    write_stamps = (
        "written_by"
        if by_time and "written_by" in stored_df.columns
        else _NULL_WRITE_STAMPS
    )
    candidate_cols = [f"_offer{index}" for index in range(len(value_cols))]

    def build_candidates(
        get_sort_fields: Callable[[int], Iterable[str]],
    ) -> Iterator[str]:
        """Yield a struct of sort fields and value per column, so one max finds the latest value and its stamp."""
        for index, name in enumerate(value_cols):
            yield f"IF({name} IS NULL, NULL, {struct([*get_sort_fields(index), f'{quote_identifier(name)} AS _value'])})"

    def alias_candidates(expressions: Iterable[str]) -> list[str]:
        return [
            f"{expression} AS {candidate}"
            for expression, candidate in zip(expressions, candidate_cols)
        ]

    # Parquet does not support empty structs, so key-only tables use their key columns instead.
    row_image = struct(table.value_names or table.key)
    stored_candidates = build_candidates(
        lambda index: _select_struct_fields(f"get({write_stamps}, {index})", order_cols)
    )
    incoming_df = limit_codegen_method_size(writes_df).selectExpr(
        *table.key,
        *alias_candidates(build_candidates(lambda _: order_cols)),
        "1L AS _writes",
    )
    aggregates = [
        *alias_candidates(f"max({candidate})" for candidate in candidate_cols),
        "count(_writes) AS _writes",
    ]
    # Spark uses sort-based aggregation here, and hashes compare much faster than keys with a common prefix.
    hash_expr = f"xxhash64({', '.join(table.key)}) AS _hash"
    group_cols = ["_hash", *table.key]
    # Equal keys of different types hash differently, so mismatched key types must use the union branch.
    if (
        touched_only
        and stored_df.select(*table.key).dtypes == writes_df.select(*table.key).dtypes
    ):
        # The join preserves the partitioning and sort order of the aggregated writes, so regrouping needs no shuffle.
        latest_writes_df = (
            incoming_df.selectExpr(hash_expr, "*")
            .groupBy(group_cols)
            .agg(*map(F.expr, aggregates))
        )
        versions_df = latest_writes_df.join(
            stored_df.selectExpr(hash_expr, "*", "true AS _is_stored"),
            group_cols,
            "left",
        ).selectExpr(
            *group_cols,
            *alias_candidates(
                f"greatest({incoming}, {stored})"
                for incoming, stored in zip(candidate_cols, stored_candidates)
            ),
            "_writes",
            f"IF(_is_stored, {row_image}, NULL) AS before",
        )
    else:
        existing_df = stored_df.selectExpr(
            *table.key, *alias_candidates(stored_candidates), f"{row_image} AS before"
        )
        versions_df = union_all([incoming_df, existing_df]).selectExpr(hash_expr, "*")
    output_exprs = [
        f"{candidate}._value AS {name}"
        for name, candidate in zip(value_cols, candidate_cols)
    ]
    if by_time:
        latest_stamps = array(
            f"IF({candidate} IS NULL, NULL, {struct(_select_struct_fields(candidate, order_cols))})"
            for candidate in candidate_cols
        )
        output_exprs.append(f"{latest_stamps} AS written_by")
    latest_df = versions_df.groupBy(group_cols).agg(
        *map(F.expr, [*aggregates, "first(before, true) AS before"])
    )
    merged_df = (
        latest_df.filter("_writes > 0") if touched_only else latest_df
    ).selectExpr(*table.key, *output_exprs, "before", "_writes")
    action = f"""CASE WHEN before IS NULL THEN 'inserted'
                      WHEN _writes = 0 THEN 'untouched'
                      WHEN before = {row_image} THEN 'unchanged'
                      ELSE 'updated' END AS action"""
    return merged_df.selectExpr("*", f"{row_image} AS after", action).drop("_writes")


def _select_struct_fields(struct_expr: str, names: Iterable[str]) -> list[str]:
    return [f"{struct_expr}.{name} AS {name}" for name in names]
