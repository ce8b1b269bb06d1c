"""Mix sources to target weights with a low-discrepancy schedule, using only DataFrame operations.

Each source's documents are shuffled, concatenated once per epoch and split into blocks with a fixed
word count. The mix is a sequence of slots, each holding one block. A slot's van der Corput point
(its bit-reversed index) falls into one source's range of the cumulative weights, and that source's
k-th slot is assigned its k-th block. Every source therefore meets its target word count exactly,
and any contiguous range of the mix approximates the target proportions.

Only the sources table (one row per source) is ever processed in a single task.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyfold.llm.corpus import (
    document_key,
    join_source_rows,
    checkpoint_and_cleanup,
    text_or_empty,
    extract_words,
)
from keyfold.operators.joins import lookup_join

MAX_EPOCHS = 3
BLOCK_WORDS = 1024

WeightFunction = Callable[[Column], Column]

# Prefix sums over a source's shuffled documents use 2^12 hash buckets (the "stretch" column).
# The range join from points to sources uses bins of 2^12 points (the "cell" column).
_STRETCH_BITS = 12
_CELL_BITS = 12


def named_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> WeightFunction:
    """Return a function that looks up weights by source name. The ``None`` key matches the null source."""
    return lambda source: F.coalesce(
        *(
            F.when(source.eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        ),
        F.lit(float(default)),
    )


def cycled_weights(weights: Sequence[float]) -> WeightFunction:
    """Return a function that assigns weights round-robin to sources in code point order, nulls last."""

    def get_weight(source: Column) -> Column:
        rank = F.row_number().over(Window.orderBy(source.asc_nulls_last())) - 1
        return F.get(F.lit([float(value) for value in weights]), rank % len(weights))

    return get_weight


@dataclass(frozen=True)
class MixPlan:
    """A plan for mixing documents from weighted sources.

    ``sizes`` has each document's ``identity``, ``source`` and ``size``. ``sources`` has each source's
    ``source_size``, ``weight`` and ``target``. ``pieces`` defines the mix: each row places ``n_words``
    words of a document, starting at its ``first_word``, at word ``offset`` of block ``position``.
    """

    sizes: DataFrame
    sources: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return each document's sampled word count (``taken``, including repeats) and ``first_position``."""
        usage_df = self.pieces.groupBy("identity").agg(
            F.sum("n_words").alias("taken"), F.min("position").alias("first")
        )
        joined_df = lookup_join(
            self.sizes.join(usage_df, "identity", "left"),
            self.sources,
            ["source"],
            "inner",
        )
        return joined_df.selectExpr(
            "identity.doc_id",
            "size",
            "source_size",
            "target",
            "coalesce(taken, 0) AS taken",
            "source",
            "first AS first_position",
            "identity",
        )

    def whole_documents(self, docs: DataFrame) -> DataFrame:
        """Return the rows of ``docs`` unchanged, repeated once per occurrence in the mix.

        A target truncates at most one document per source. That copy is kept if at least half of it is sampled.
        """
        copy_counts = (
            self.usage()
            .filter("taken > 0")
            .selectExpr("identity", "CAST(round(taken / size) AS INT) AS copies")
        )
        return (
            join_source_rows(docs, copy_counts)
            .selectExpr("row", "explode(array_repeat(0, copies))")
            .select("row.*")
        )


def plan_source_mix(
    docs: DataFrame,
    weights: WeightFunction,
    share: float = 1.0,
    max_epochs: float = MAX_EPOCHS,
    block_words: int = BLOCK_WORDS,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``share`` times the corpus word count, allocated to each ``source`` by weight.

    Targets are capped at ``max_epochs`` times the source size. Any excess is redistributed by weight
    to the other sources, up to their own caps. The mix is deterministic for the same rows and seed.

    A null source is treated as a separate source, and a null or negative weight as 0. A null or empty
    text has size 0 and is never sampled; a long text spans several blocks. Rows are deduplicated by id
    and text, keeping the minimum source. Rows with null or duplicate ids but different texts remain
    distinct documents. Other columns are ignored, and empty input produces an empty mix.
    """
    word_count = F.size(extract_words(text_or_empty())).cast("long")
    sizes = docs.select(document_key(), "source", word_count.alias("size"))
    sizes = checkpoint_and_cleanup(
        sizes.groupBy("identity", "size").agg(F.min("source").alias("source"))
    )
    sources = checkpoint_and_cleanup(
        _with_cumulative_weights(
            _targets(sizes, weights, share, max_epochs), block_words
        )
    )
    blocks = _split_into_blocks(_shuffle_documents(sizes, sources, seed), block_words)
    pieces = blocks.join(
        _build_block_schedule(sources), ["first_point", "block"]
    ).select(
        "position",
        "offset",
        "source",
        "epoch",
        "identity.doc_id",
        "first_word",
        "n_words",
        "identity",
    )
    return MixPlan(
        sizes, sources.select("source", "source_size", "weight", "target"), pieces
    )


def _targets(
    sizes: DataFrame, weights: WeightFunction, share: float, max_epochs: float
) -> DataFrame:
    """Compute capped source targets by water-filling to a common level of words per unit of weight.

    Sources saturate in order of their cap-to-weight ratio. Each source's candidate level assumes that
    only the preceding sources are saturated. No candidate overestimates the level and one is exact,
    so the true level is their maximum.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weight = F.col("weight")
    cap = F.col("source_size") * float(max_epochs)
    saturation_window = Window.orderBy(
        F.try_divide(cap, weight).asc_nulls_last(), "source"
    )
    full_window = saturation_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    remaining_window = Window.orderBy(
        F.try_divide(cap, weight).desc_nulls_first(), F.desc("source")
    )
    remaining_words = F.sum("source_size").over(full_window) * float(share) - (
        F.sum(cap).over(saturation_window) - cap
    )
    return (
        sources.withColumn(
            "weight", F.greatest(weights(F.col("source")).cast("double"), F.lit(0.0))
        )
        .withColumn(
            "level",
            F.when(
                weight > 0, remaining_words / F.sum(weight).over(remaining_window)
            ).otherwise(0.0),
        )
        .withColumn("target", F.least(cap, weight * F.max("level").over(full_window)))
        .withColumn("quota", F.least(F.round("target"), F.floor(cap)).cast("long"))
        .drop("level")
    )


def _with_cumulative_weights(sources: DataFrame, block_words: int) -> DataFrame:
    """Add cumulative weights in whole blocks, assigning each source the range [``first_point``, ``end_point``)."""
    num_blocks = F.expr(f"(quota + {block_words - 1}) DIV {block_words}")
    cumulative_df = sources.withColumn(
        "end_point", F.sum(num_blocks).over(Window.orderBy("source"))
    )
    return cumulative_df.withColumn("first_point", F.col("end_point") - num_blocks)


def _build_block_schedule(sources: DataFrame) -> DataFrame:
    """Return each slot's mix ``position``, its source's ``first_point`` and its rank within that source (``block``)."""
    num_points = sources.agg(F.max("end_point")).first()[0] or 0
    num_bits = max(1, (num_points - 1).bit_length())
    reversed_bits = " + ".join(
        f"shiftleft(shiftright(id, {bit}) & 1, {num_bits - 1 - bit})"
        for bit in range(num_bits)
    )
    slots = (
        sources.sparkSession.range(1 << num_bits)
        .selectExpr(f"{reversed_bits} AS point")
        .filter(f"point < {num_points}")
    )
    bins_expr = f"explode(sequence(shiftright(first_point, {_CELL_BITS}), shiftright(end_point - 1, {_CELL_BITS})))"
    source_ranges = sources.filter("quota > 0").selectExpr(
        "first_point", "end_point", f"{bins_expr} AS cell"
    )
    return (
        slots.withColumn("cell", F.shiftright("point", _CELL_BITS))
        .join(source_ranges, "cell")
        .filter("point >= first_point AND point < end_point")
        .select(
            "first_point",
            (
                _count_earlier_slots_below("end_point", num_bits)
                - _count_earlier_slots_below("first_point", num_bits)
            ).alias("block"),
            _count_earlier_slots_below(f"{num_points}L", num_bits).alias("position"),
        )
    )


def _count_earlier_slots_below(limit: str, num_bits: int) -> Column:
    """Count earlier slots whose point is below ``limit``. This ranks slots without a per-source sort.

    Of two points, the earlier one has a 0 at the lowest bit where they differ. For each set bit of
    the current point, those earlier points form an arithmetic progression.
    """

    def build_count_expr(bit: int) -> str:
        start = f"(point & {(1 << bit) - 1}L)"
        step = 2 << bit
        return f"(shiftright(point, {bit}) & 1) * shiftright({limit} - {start} + {step - 1}L, {bit + 1})"

    return F.expr(" + ".join(map(build_count_expr, range(num_bits))))


def _shuffle_documents(sizes: DataFrame, sources: DataFrame, seed: int) -> DataFrame:
    """Return one row per document and epoch, with its ``start`` word offset in the shuffled source."""
    hashed_df = (
        lookup_join(
            sizes.filter("size > 0"), sources.filter("quota > 0"), ["source"], "inner"
        )
        .withColumn(
            "epoch", F.explode(F.expr("sequence(0, (quota - 1) DIV source_size)"))
        )
        .withColumn("draw", F.xxhash64(F.lit(seed), "epoch", "identity"))
        .withColumn("stretch", F.shiftright("draw", 64 - _STRETCH_BITS))
    )
    bucket_keys = ["first_point", "epoch", "stretch"]
    bucket_totals = hashed_df.groupBy(bucket_keys).agg(F.sum("size").alias("size"))
    bucket_offsets = bucket_totals.select(
        *bucket_keys,
        _word_offset(["first_point"], ["epoch", "stretch"]).alias("before"),
    )
    offset_in_bucket = _word_offset(bucket_keys, ["draw", "identity"])
    return hashed_df.join(bucket_offsets, bucket_keys).withColumn(
        "start", F.col("before") + offset_in_bucket
    )


def _word_offset(partition_cols: list[str], order_cols: list[str]) -> Column:
    return F.sum("size").over(
        Window.partitionBy(partition_cols).orderBy(order_cols)
    ) - F.col("size")


def _split_into_blocks(shuffled_df: DataFrame, block_words: int) -> DataFrame:
    """Truncate each source to its quota and split its documents at block boundaries."""
    return (
        shuffled_df.filter("start < quota")
        .withColumn("end", F.expr("least(start + size, quota)"))
        .withColumn(
            "block",
            F.explode(
                F.expr(
                    f"sequence(start DIV {block_words}, (end - 1) DIV {block_words})"
                )
            ),
        )
        .withColumn("begin", F.expr(f"greatest(start, block * {block_words})"))
        .selectExpr(
            "*",
            f"begin % {block_words} AS offset",
            "begin - start AS first_word",
            f"least(end, (block + 1) * {block_words}) - begin AS n_words",
        )
    )
