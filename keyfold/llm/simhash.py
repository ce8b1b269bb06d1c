"""SimHash fingerprints, and permuted block tables that find all fingerprints within a Hamming radius.

Fingerprints follow Charikar (STOC 2002), and the tables follow Manku et al. (WWW 2007): if the bits
are split into radius + k blocks, two fingerprints within the radius match on at least k blocks. Each
combination of k blocks is the key of one table. The other bits are masked instead of permuted.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyfold.llm.arrays import hash_shingles, to_utf8_bytes
from keyfold.llm.corpus import checkpoint_and_cleanup, text_or_empty
from keyfold.operators.joins import lookup_join, union_all
from keyfold.session import limit_arrow_batch_size

FINGERPRINT_BITS = 64
HAMMING_RADIUS = 3
TERM_WORDS = 5
BUCKET_ROWS = 512

_VOTE_BATCH_SIZE = 1 << 16


def with_fingerprint(
    docs: DataFrame,
    text_col: str = "text",
    output_col: str = "fingerprint",
    shingle_size: int = TERM_WORDS,
) -> DataFrame:
    """Add the 64-bit SimHash of ``text_col`` as the long column ``output_col``.

    Terms are shingles of ``shingle_size`` words with A-Z lowercased; a shorter text forms one term.
    Each term votes with weight 1 + ln(count) for the set bits of its hash and against the unset bits.

    Ties resolve to 0, so a null text or one without words has fingerprint 0. Texts are never truncated,
    and rows are processed independently. Existing columns are preserved, but ``output_col`` is replaced.
    """

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(_compute_simhash, hash_shingles(to_utf8_bytes(texts), shingle_size)),
            pa.int64(),
        )

    return limit_arrow_batch_size(docs).withColumn(
        output_col, simhash(text_or_empty(text_col))
    )


def _compute_simhash(terms: np.ndarray) -> int:
    terms, counts = np.unique(terms, return_counts=True)
    # Integer-valued weights sum exactly, so rounding cannot flip a near-tied bit between machines.
    weights = np.rint(256 * (1 + np.log(counts)))
    set_bit_weights = np.zeros(FINGERPRINT_BITS)
    for start in range(0, len(terms), _VOTE_BATCH_SIZE):
        batch = slice(start, start + _VOTE_BATCH_SIZE)
        set_bit_weights += weights[batch] @ np.unpackbits(
            terms[batch].astype(">u8").view(np.uint8)
        ).reshape(-1, FINGERPRINT_BITS)
    return int.from_bytes(
        np.packbits(2 * set_bit_weights > weights.sum()).tobytes(), signed=True
    )


def hamming_similarity(left: str, right: str) -> str:
    """Return a SQL expression for the fraction of matching bits in two fingerprints. Unrelated texts score about 0.5."""
    return f"1D - bit_count({left} ^ {right}) / {FINGERPRINT_BITS}D"


def find_fingerprint_neighbors(
    docs: DataFrame, radius: int = HAMMING_RADIUS, max_bucket_rows: int = BUCKET_ROWS
) -> DataFrame:
    """Return each distinct ``fingerprint`` that has neighbors within ``radius`` bits, with them sorted in ``near``.

    Null fingerprints are dropped and the rest are deduplicated first. Buckets larger than
    ``max_bucket_rows`` are subdivided by additional tables over the remaining bits, never truncated.
    """
    if not 0 <= radius < FINGERPRINT_BITS // 4:
        raise ValueError(f"radius must be from 0 to {FINGERPRINT_BITS // 4 - 1}")
    spark = docs.sparkSession
    entries = (
        docs.filter("fingerprint IS NOT NULL")
        .select("fingerprint")
        .distinct()
        .withColumn("parent", F.lit(0))
    )
    tables = [
        (0, table)
        for table in _LshTable(0, ()).refined(radius, agreeing=max(1, min(radius, 3)))
    ]
    # A bucket with too few remaining bits to subdivide holds at most 2^radius fingerprints.
    max_bucket_rows = max(max_bucket_rows, 1 << radius)
    neighbor_dfs = []
    while tables:
        table_rows = [
            (parent, table_id, *table.as_longs())
            for table_id, (parent, table) in enumerate(tables)
        ]
        # The broadcast holds only one row per LSH table, regardless of the input size.
        tables_df = F.broadcast(
            spark.createDataFrame(
                table_rows, "parent int, number int, mask long, skipped array<long>"
            )
        )
        keyed_df = (
            checkpoint_and_cleanup(entries)
            .join(tables_df, "parent")
            .selectExpr("fingerprint", "number", "fingerprint & mask AS key")
        )
        candidate_buckets = checkpoint_and_cleanup(
            keyed_df.groupBy("number", "key").count().filter("count > 1")
        )
        bucketed_df = checkpoint_and_cleanup(
            lookup_join(keyed_df, candidate_buckets, ["number", "key"], "inner")
        )
        neighbor_dfs.append(
            _compare_within_buckets(
                bucketed_df.filter(F.col("count") <= max_bucket_rows), tables_df, radius
            )
        )
        entries = bucketed_df.filter(F.col("count") > max_bucket_rows).selectExpr(
            "fingerprint", "number AS parent"
        )
        skewed_table_ids = sorted(
            parent for (parent,) in entries.select("parent").distinct().collect()
        )
        tables = [
            (parent, table)
            for parent in skewed_table_ids
            for table in tables[parent][1].refined(radius, agreeing=1)
        ]
    return (
        union_all(neighbor_dfs)
        .groupBy("fingerprint")
        .agg(F.sort_array(F.flatten(F.collect_list("near"))).alias("near"))
    )


def with_neighbor_count(docs: DataFrame, radius: int = HAMMING_RADIUS) -> DataFrame:
    """Add ``n_near``, the number of other rows whose ``fingerprint`` is within ``radius`` bits.

    Duplicate rows count as neighbors, and a null fingerprint has none. An existing ``n_near`` column
    is replaced. ``docs`` is scanned twice, so it should be materialized.
    """
    fingerprint_counts = checkpoint_and_cleanup(
        docs.filter("fingerprint IS NOT NULL").groupBy("fingerprint").count()
    )
    neighbor_counts = (
        find_fingerprint_neighbors(fingerprint_counts, radius)
        .join(fingerprint_counts, "fingerprint")
        .selectExpr("explode(near)", "count")
    )
    totals = (
        fingerprint_counts.union(neighbor_counts)
        .groupBy("fingerprint")
        .agg((F.sum("count") - 1).alias("n_near"))
    )
    return (
        docs.drop("n_near")
        .join(checkpoint_and_cleanup(totals), "fingerprint", "left")
        .fillna(0, "n_near")
    )


def _compare_within_buckets(
    bucketed_df: DataFrame, tables_df: DataFrame, radius: int
) -> DataFrame:
    """Compare fingerprints pairwise within each bucket. Only the first table containing a neighbor pair emits it."""
    neighbor_predicate = f"b <> a AND bit_count(a ^ b) <= {radius} AND forall(skipped, block -> ((a ^ b) & block) <> 0)"
    neighbors_expr = f"transform(members, a -> struct(a AS fingerprint, filter(members, b -> {neighbor_predicate}) AS near))"
    buckets = bucketed_df.groupBy("number", "key").agg(
        F.collect_list("fingerprint").alias("members")
    )
    return buckets.join(tables_df, "number").selectExpr(
        f"inline(filter({neighbors_expr}, own -> size(own.near) > 0))"
    )


@dataclass(frozen=True)
class _LshTable:
    """An LSH table that emits pairs matching on ``mask`` and differing in every ``skipped`` block."""

    mask: int
    skipped: tuple[int, ...]

    def refined(self, radius: int, agreeing: int) -> list[_LshTable]:
        """Return child tables, keyed on ``agreeing`` additional blocks, that partition this table's neighbor pairs."""
        free_bits = [
            1 << bit for bit in range(FINGERPRINT_BITS) if not self.mask >> bit & 1
        ]
        blocks = [
            sum(free_bits[start :: radius + agreeing])
            for start in range(radius + agreeing)
        ]
        return [
            _LshTable(
                self.mask + sum(blocks[index] for index in key_indices),
                (
                    *self.skipped,
                    *(
                        blocks[index]
                        for index in range(key_indices[-1])
                        if index not in key_indices
                    ),
                ),
            )
            for key_indices in combinations(range(len(blocks)), agreeing)
        ]

    def as_longs(self) -> tuple[int, list[int]]:
        mask, *skipped = (
            np.array([self.mask, *self.skipped], np.uint64).view(np.int64).tolist()
        )
        return mask, skipped
