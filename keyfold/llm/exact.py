"""Exact deduplication: group by a 128-bit content hash, then compare the bytes within each group.

Only texts whose hash occurs more than once are compared. The comparison is an aggregation, so partial
aggregation reduces even a huge group of duplicates to one row per task before the shuffle.
"""

from __future__ import annotations

from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyfold.llm.corpus import checkpoint_and_cleanup, text_or_empty
from keyfold.operators.joins import lookup_join
from keyfold.session import configure_session

_MARKS = ("keep_id", "group_size", "kept")


def flag_exact_duplicates(
    docs: DataFrame, keep: Literal["smallest", "largest"] = "smallest"
) -> DataFrame:
    """Flag rows with identical text by adding ``keep_id`` (the retained row's id), ``group_size`` and ``kept``.

    Texts are compared in full without normalization, and null is treated as empty. Exactly one row per
    group is kept, even among identical rows; a null id is kept only if all ids in the group are null.
    Existing columns with these names are replaced; all others are preserved. Empty input yields empty output.
    """
    passthrough_cols = (
        F.col("row")[name].alias(name)
        for name in docs.columns
        if name.lower() not in _MARKS
    )
    return _flag_duplicates(docs, keep).select(*passthrough_cols, *_MARKS)


def drop_exact_duplicates(
    docs: DataFrame, keep: Literal["smallest", "largest"] = "smallest"
) -> DataFrame:
    """Return the rows that :func:`flag_exact_duplicates` keeps, with only their original columns."""
    return _flag_duplicates(docs, keep).filter("kept").select("row.*")


def _flag_duplicates(docs: DataFrame, keep: str) -> DataFrame:
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be smallest or largest, not {keep!r}")
    configure_session(docs.sparkSession)
    hashed = docs.select(
        F.struct("*").alias("row"), F.unhex(F.md5(text_or_empty())).alias("digest")
    )
    duplicate_digests = checkpoint_and_cleanup(
        hashed.groupBy("digest").count().filter("count > 1").select("digest")
    )
    singletons = hashed.join(duplicate_digests, "digest", "left_anti")

    # The serial column only breaks ties between duplicate rows. Checkpointing keeps its values stable.
    candidates = checkpoint_and_cleanup(
        hashed.join(duplicate_digests, "digest", "left_semi").withColumn(
            "serial", F.monotonically_increasing_id()
        )
    )
    candidates = candidates.withColumn(
        "content", text_or_empty("row.text").cast("binary")
    )
    agg_fn, null_sort_key = (
        (F.min, F.isnull) if keep == "smallest" else (F.max, F.isnotnull)
    )
    groups = candidates.groupBy("digest", "content").agg(
        agg_fn(F.struct(null_sort_key("row.doc_id"), "row.doc_id", "serial")).alias(
            "keeper"
        ),
        F.count("*").alias("group_size"),
    )
    joined = lookup_join(candidates, groups, ["digest", "content"], "inner")
    return singletons.selectExpr(
        "row", "row.doc_id AS keep_id", "1L AS group_size", "true AS kept"
    ).unionByName(
        joined.selectExpr(
            "row",
            "keeper.doc_id AS keep_id",
            "group_size",
            "serial = keeper.serial AS kept",
        )
    )
