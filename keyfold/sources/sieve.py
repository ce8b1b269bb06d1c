"""Prefilter join inputs with a Bloom filter to avoid shuffling rows that cannot match.

The other side's join keys are hashed into a fixed-size bitmap, which is broadcast. The filter has
no false negatives but allows false positives, so an exact join must follow. With very many keys it
saturates and passes all rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyfold.functions.sql import any_of
from keyfold.sources.sizing import is_small

_BITMAP_WORDS = 1 << 17


def prefilter_by_keys(
    df: DataFrame, *key_dfs: DataFrame, also: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into candidate rows that may match any of ``key_dfs`` and rows that definitely do not.

    Each of ``key_dfs`` has a subset of the columns of ``df``, and matching is null-safe. All inputs are
    rescanned for each output that is used, so they should be simple file scans. Rows that satisfy the
    predicate ``also`` are always included in the candidates.
    """
    # Equal values of different types have different hashes.
    if (key_dfs or also) and (
        is_small(df)
        or not all(set(keys_df.dtypes) <= set(df.dtypes) for keys_df in key_dfs)
    ):
        return df, df.limit(0)
    probed_df, conditions = df, [also] if also else []
    for index, keys_df in enumerate(key_dfs):
        hash_expr = f"xxhash64({', '.join(keys_df.columns)})"
        word_expr = f"{hash_expr} & {_BITMAP_WORDS - 1} AS _word{index}"
        mask_expr = " | ".join(
            f"shiftleft(1L, int(shiftright({hash_expr}, {shift}) & 63))"
            for shift in (32, 40)
        )
        bitmap_df = keys_df.groupBy(F.expr(word_expr)).agg(
            F.expr(f"bit_or({mask_expr}) AS _bits{index}")
        )
        probed_df = probed_df.selectExpr("*", word_expr).join(
            F.broadcast(bitmap_df), f"_word{index}", "left"
        )
        conditions.append(f"(_bits{index} | {mask_expr}) = _bits{index}")
    may_match = any_of(conditions)
    return probed_df.filter(may_match).select(*df.columns), probed_df.filter(
        f"NOT {may_match}"
    ).select(*df.columns)
