"""Count hashed word windows across the corpus without creating a Spark row per window.

Documents are hash-partitioned into shards of a few megabytes, and window hashes are range-partitioned
into the same number of buckets. Each shard pre-aggregates its counts and sends each bucket one row of
packed arrays, so even a passage found in most documents is shuffled only once per shard. Each bucket
responds with the totals in request order. Shard assignment depends only on the document, so a retried
task sees the same shard.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from keyfold.llm.arrays import sizes_to_offsets
from keyfold.llm.corpus import document_key, text_or_empty
from keyfold.operators.joins import union_all
from keyfold.session import limit_arrow_batch_size

SHARD_BYTES = 4 << 20

_ROW_BYTES = 64
_COUNT_REQUEST_SCHEMA = (
    "bucket long, shard long, codes binary, counts binary, asked binary"
)
_COUNT_RESPONSE_SCHEMA = "shard long, bucket long, totals binary"


@dataclass(frozen=True)
class Occurrences:
    """The word windows of one shard. ``asked`` selects those whose corpus-wide count is requested.

    ``hashes`` determine the bucket, and ``codes`` identify windows within it. 32-bit codes halve the
    shuffle volume but occasionally overcount due to collisions, so they suit prefiltering. Use 64-bit
    codes for final counts.
    """

    hashes: np.ndarray
    codes: np.ndarray
    asked: np.ndarray | slice = slice(None)

    def totals(self, response: np.ndarray) -> np.ndarray:
        """Return the corpus-wide count of each requested window."""
        return response[np.unique(self.hashes[self.asked], return_inverse=True)[1]]


class Shards:
    """Documents partitioned into shards of about ``shard_bytes``, as Arrow tables of ``identity`` and ``text``.

    Callbacks passed to :meth:`count` and :meth:`describe` receive a shard, followed by one response
    array per earlier result in ``counts``. A task needs about thirty times ``shard_bytes`` of memory.
    """

    def __init__(self, docs: DataFrame, shard_bytes: int = SHARD_BYTES):
        texts = limit_arrow_batch_size(docs).select(
            document_key(), text_or_empty().alias("text")
        )
        total_bytes = (
            texts.agg(F.sum(F.octet_length("text") + _ROW_BYTES)).first()[0] or 0
        )
        shuffle_partitions = int(
            docs.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        self._number = max(shuffle_partitions, math.ceil(total_bytes / shard_bytes))
        self._texts = texts.withColumn(
            "shard", F.pmod(F.xxhash64("identity"), F.lit(self._number))
        )

    def count(
        self, occurrences_fn: Callable[..., Occurrences], *counts: DataFrame
    ) -> DataFrame:
        """Compute corpus-wide counts of the windows that ``occurrences_fn`` extracts from each shard."""
        num_buckets = self._number

        def build_requests(shard: pa.Table, *responses: np.ndarray) -> pa.Table:
            return _build_count_requests(
                occurrences_fn(shard, *responses),
                shard["shard"][0].as_py(),
                num_buckets,
            )

        return (
            self._apply(build_requests, _COUNT_REQUEST_SCHEMA, counts)
            .groupBy("bucket")
            .applyInArrow(_build_count_responses, _COUNT_RESPONSE_SCHEMA)
        )

    def describe(
        self, columns_fn: Callable[..., dict], schema: str, *counts: DataFrame
    ) -> DataFrame:
        """Return each document's ``identity`` with the columns that ``columns_fn`` computes for its shard."""

        def compute_columns(shard: pa.Table, *responses: np.ndarray) -> pa.Table:
            return pa.table(
                {"identity": shard["identity"], **columns_fn(shard, *responses)}
            )

        fields = [self._texts.schema["identity"], *StructType.fromDDL(schema)]
        return self._apply(compute_columns, StructType(fields), counts)

    def _apply(
        self,
        shard_fn: Callable[..., pa.Table],
        schema: StructType | str,
        counts: Sequence[DataFrame],
    ) -> DataFrame:
        shards = self._texts.groupBy("shard")
        if not counts:
            return shards.applyInArrow(lambda shard: shard_fn(shard), schema)
        steps = range(len(counts))

        def apply_with_responses(shard: pa.Table, responses: pa.Table) -> pa.Table:
            responses = responses.sort_by("bucket")
            totals = (
                _unpack(responses.filter(pc.equal(responses["step"], step))["totals"])
                for step in steps
            )
            return shard_fn(shard, *(packed.view(np.uint32) for packed in totals))

        responses = union_all(
            counts[step].withColumn("step", F.lit(step)) for step in steps
        )
        return shards.cogroup(responses.groupBy("shard")).applyInArrow(
            apply_with_responses, schema
        )


def _build_count_requests(
    occurrences: Occurrences, shard_id: int, num_buckets: int
) -> pa.Table:
    hashes, inverse, counts = np.unique(
        occurrences.hashes, return_inverse=True, return_counts=True
    )
    codes = np.empty(len(hashes), occurrences.codes.dtype)
    is_requested = np.zeros(len(hashes), bool)
    codes[inverse] = occurrences.codes
    is_requested[inverse[occurrences.asked]] = True
    # Buckets are contiguous hash ranges, so sorting responses by bucket also sorts them by hash.
    bucket_ids, sizes = np.unique(
        (hashes >> 32) * num_buckets >> 32, return_counts=True
    )
    return pa.table(
        {
            "bucket": bucket_ids.astype(np.int64),
            "shard": np.full(len(bucket_ids), shard_id),
            "codes": _pack(codes, sizes),
            "counts": _pack(counts.astype(np.uint32), sizes),
            "asked": _pack(is_requested, sizes),
        }
    )


def _build_count_responses(questions: pa.Table) -> pa.Table:
    """Sum the counts of the requested codes by indexing them and probing the index with all codes."""
    counts = _unpack(questions["counts"]).view(np.uint32)
    is_requested = _unpack(questions["asked"]).view(bool)
    codes = _unpack(questions["codes"])
    codes = codes.view(f"u{len(codes) // len(counts)}")
    index, inverse = np.unique(codes[is_requested], return_inverse=True)
    positions = np.searchsorted(index, codes)
    is_match = np.append(index, codes[:1])[positions] == codes
    totals = (
        np.bincount(positions[is_match], counts[is_match], len(index))
        .clip(max=np.iinfo(np.uint32).max)
        .astype(np.uint32)
    )
    sizes = np.diff(
        sizes_to_offsets(is_requested)[
            sizes_to_offsets(pc.binary_length(questions["asked"]).to_numpy())
        ]
    )
    return questions.select(["shard", "bucket"]).append_column(
        "totals", _pack(totals[inverse], sizes)
    )


def _pack(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    offsets = pa.array(sizes_to_offsets(sizes) * values.itemsize, pa.int32())
    return pa.Array.from_buffers(
        pa.binary(), len(sizes), [None, offsets.buffers()[1], pa.py_buffer(values)]
    )


def _unpack(packed: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(packed.to_pylist()), np.uint8)
