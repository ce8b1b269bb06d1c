"""An exact Jaccard self-join on word shingles, using dual traversal of signature trees.

A single tree over the whole corpus would saturate its upper bitmaps and prune nothing. Instead,
similar sets are grouped into size-bounded trees, and Spark selects which trees to compare:

1. Shingles are counted across the corpus, and each set is sorted rarest first. Two similar sets must
   share a *prefix* token in that order (Xiao et al., WWW 2008). Identical sets are deduplicated.
2. Each set is assigned a ``leader``: the set with the highest ``typicality`` (mean log shingle
   frequency) that shares a prefix token with it. Sets with the same leader form one tree, or several
   with the leader replicated to each. Each tree is self-joined.
3. A leader's sets that need no further comparison with each other form a *partition*. Those that were
   split across trees and did not connect to the leader are flagged ``stray`` and form another. Each set
   then probes the candidate partitions that match its prefix: a tree of probe-side (``visitor``) sets
   is traversed against each build-side tree of the partition.

Tasks emit only edges that connect separate components, so the cost of a huge cluster of near
duplicates is linear in its size.
"""

from __future__ import annotations

from fractions import Fraction
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from keyfold.llm.arrays import (
    to_list_array,
    sizes_to_offsets,
    flatten,
    hash_shingles,
    to_utf8_bytes,
)
from keyfold.llm.corpus import join_source_rows, checkpoint_and_cleanup
from keyfold.llm.shards import SHARD_BYTES, Occurrences, Shards
from keyfold.llm.signature_trees import Forest, build_tree
from keyfold.operators.components import connected_components
from keyfold.operators.joins import lookup_join

SHINGLE_WORDS = 5
SIMILARITY_THRESHOLD = 0.75
TOKENS_PER_TREE = 1 << 18

# Each set counts as at least this many tokens, which also bounds the number of leaves per tree.
_MIN_SET_COST = 256
_SET_COLUMNS = ["node", "size", "tokens"]
_PARTITION_KEY = ["leader", "stray"]


def cluster_near_duplicates(
    docs: DataFrame,
    threshold: float = SIMILARITY_THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    tree_tokens: int = TOKENS_PER_TREE,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Cluster documents that are connected by a Jaccard similarity of at least ``threshold``.

    Each document is represented by its distinct shingles, with A-Z lowercased; a text shorter than
    ``shingle_words`` is a single shingle. Returns ``doc_id``, ``n_shingles``, ``component_id`` (the
    smallest id in the cluster), ``group_size``, ``kept`` and ``identity`` for each row. ``tree_tokens``
    and ``shard_bytes`` bound memory per task and never affect the result.

    A text that is null or has no words has an empty set and matches nothing. Text is never truncated.
    Every row is counted regardless of its id; a null id is kept only if all ids in the cluster are null,
    and rows with the same id and text get the same flags. Other columns are ignored, and empty input
    yields empty output.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    min_similarity = Fraction(str(threshold)).limit_denominator(10**6)
    sets = checkpoint_and_cleanup(
        _build_ordered_token_sets(
            Shards(docs, shard_bytes), shingle_words, min_similarity
        )
    )
    candidates = sets.filter("digest IS NOT NULL")
    representatives = candidates.groupBy("digest").agg(F.min("node").alias("node"))
    assigned_sets = checkpoint_and_cleanup(
        _assign_leaders(
            candidates.join(representatives, "node", "left_semi"), min_similarity
        )
    )
    local_edges = checkpoint_and_cleanup(
        _link_within_partitions(assigned_sets, min_similarity, tree_tokens)
    )
    partitioned_sets = assigned_sets.join(
        local_edges.filter("NOT visitor").select("node", "stray"), "node"
    )
    edges = local_edges.select("node", "low").unionByName(
        _link_across_partitions(partitioned_sets, min_similarity, tree_tokens)
    )
    components = connected_components(edges.withColumnRenamed("node", "high"))

    labels = representatives.join(components, "node", "left").select(
        "digest", F.coalesce("component", "node").alias("label")
    )
    labelled = lookup_join(
        candidates.select("identity", "size", "digest"), labels, ["digest"], "inner"
    )
    canonical_key = F.min(F.struct(F.isnull("identity.doc_id"), "identity"))["identity"]
    clusters = labelled.groupBy("label").agg(
        canonical_key.alias("first"), F.count("*").alias("group_size")
    )
    singletons = sets.filter("digest IS NULL").selectExpr(
        "identity", "size", "identity AS first", "1L AS group_size"
    )
    return singletons.unionByName(
        lookup_join(labelled, clusters, ["label"], "inner").select(singletons.columns)
    ).selectExpr(
        "identity.doc_id",
        "size AS n_shingles",
        "first.doc_id AS component_id",
        "group_size",
        "identity = first AS kept",
        "identity",
    )


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = SIMILARITY_THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Return the full row with the smallest id in each cluster from :func:`cluster_near_duplicates`."""
    canonical_keys = (
        cluster_near_duplicates(docs, threshold, shingle_words)
        .filter("kept")
        .select("identity")
        .distinct()
    )
    return join_source_rows(docs, canonical_keys).select("row.*")


def _build_ordered_token_sets(
    shards: Shards, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Compute each row's ``node`` id, set ``size`` and the ``tokens`` it shares with other rows, rarest first.

    A set that shares too few tokens to meet the threshold gets no tokens and a null ``digest``.
    """

    def extract_shingles(shard: pa.Table) -> tuple[Occurrences, np.ndarray]:
        hashes_per_doc = hash_shingles(to_utf8_bytes(shard["text"]), shingle_words)
        hashes, sizes = flatten(
            [
                np.unique(doc_hashes, return_counts=True)[0]
                for doc_hashes in hashes_per_doc
            ],
            np.uint64,
        )
        return Occurrences(hashes, hashes.astype(np.uint32)), sizes

    def sort_by_frequency(shard: pa.Table, global_counts: np.ndarray) -> dict:
        occurrences, sizes = extract_shingles(shard)
        counts = occurrences.totals(global_counts)
        offsets = sizes_to_offsets(sizes)
        num_shared = np.diff(sizes_to_offsets(counts > 1)[offsets])
        digests = [None] * len(sizes)
        mean_log_freq = np.zeros(len(sizes))
        tokens = [np.empty(0, np.int64)] * len(sizes)
        for row in np.flatnonzero(
            (num_shared > 0)
            & (num_shared * threshold.denominator >= sizes * threshold.numerator)
        ):
            hashes, frequencies = (
                values[offsets[row] : offsets[row + 1]]
                for values in (occurrences.hashes, counts)
            )
            digests[row], mean_log_freq[row] = (
                xxh3_128_digest(hashes),
                np.log(frequencies).mean(),
            )
            tokens[row] = hashes[
                np.argsort(frequencies, kind="stable")[-num_shared[row] :]
            ].view(np.int64)
        return {
            "node": (shard["shard"].to_numpy() << 32) + np.arange(len(sizes)),
            "size": sizes,
            "digest": pa.array(digests, pa.binary()),
            "typicality": mean_log_freq,
            "tokens": to_list_array(*flatten(tokens, np.int64)),
        }

    schema = (
        "node long, size long, digest binary, typicality double, tokens array<long>"
    )
    return shards.describe(
        sort_by_frequency,
        schema,
        shards.count(lambda shard: extract_shingles(shard)[0]),
    )


def _explode_prefix_tokens(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Emit one row per prefix ``token``, with ``reach``: the maximum overlap if it is the first common token."""
    numerator, denominator = threshold.as_integer_ratio()
    min_overlap = (
        f"CAST((size * {numerator} + {denominator - 1}) DIV {denominator} AS INT)"
    )
    passthrough_cols = [name for name in sets.columns if name != "tokens"]
    return (
        sets.withColumn("shared", F.size("tokens"))
        .selectExpr(
            *passthrough_cols,
            "shared",
            f"posexplode(slice(tokens, 1, shared - {min_overlap} + 1)) AS (place, token)",
        )
        .selectExpr(*passthrough_cols, "token", "shared - place AS reach")
    )


def _meets_threshold(overlap: Column, size_sum: Column, threshold: Fraction) -> Column:
    return (
        overlap.cast("long") * threshold.denominator
        >= (size_sum - overlap) * threshold.numerator
    )


def _required_tree_count(tree_tokens: int) -> Column:
    return F.ceil(F.sum(F.greatest("size", F.lit(_MIN_SET_COST))) / tree_tokens)


def _assign_bucket(num_buckets_col: str) -> Column:
    return F.pmod(F.xxhash64("node"), num_buckets_col)


def _explode_buckets(num_buckets_col: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(num_buckets_col) - 1))


def _assign_leaders(sets: DataFrame, threshold: Fraction) -> DataFrame:
    prefixes = _explode_prefix_tokens(sets, threshold)
    token_leaders = prefixes.groupBy("token").agg(
        F.max(F.struct("typicality", "node")).alias("best")
    )
    candidate_leaders = lookup_join(
        prefixes.select("token", "node"), token_leaders, ["token"], "inner"
    )
    return sets.select(_SET_COLUMNS).join(
        candidate_leaders.groupBy("node").agg(F.max("best")["node"].alias("leader")),
        "node",
    )


def _link_within_partitions(
    assigned_sets: DataFrame, threshold: Fraction, tree_tokens: int
) -> DataFrame:
    """Link each ``node`` to the smallest node connected to it within its tree.

    Where a leader has several trees, nodes that do not connect to it are flagged ``stray``.
    """

    def traverse(sets: pa.Table) -> pa.Table:
        forest = Forest(sets, threshold)
        forest.link_within(build_tree(forest.leaves))
        roots = np.array([forest.root(leaf.member) for leaf in forest.leaves])
        leader_roots = roots[sets["visitor"].to_numpy()]
        is_disconnected = (
            roots != leader_roots[0]
            if len(leader_roots)
            else np.zeros(len(roots), bool)
        )
        return pa.table(
            {
                "node": sets["node"],
                "low": roots,
                "stray": is_disconnected,
                "visitor": sets["visitor"],
            }
        )

    tree_counts = assigned_sets.groupBy("leader").agg(
        _required_tree_count(tree_tokens).alias("trees")
    )
    build_sets = lookup_join(assigned_sets, tree_counts, ["leader"], "inner").select(
        *_SET_COLUMNS, "leader", _assign_bucket("trees").alias("tree")
    )
    leaders = assigned_sets.select(*_SET_COLUMNS, F.col("node").alias("leader")).join(
        tree_counts.filter("trees > 1"), "leader"
    )
    bucketed = _union_build_and_probe(
        build_sets,
        leaders.select(
            *_SET_COLUMNS, "leader", _explode_buckets("trees").alias("tree")
        ),
    )
    schema = "node long, low long, stray boolean, visitor boolean"
    return bucketed.groupBy("leader", "tree").applyInArrow(traverse, schema)


def _find_candidate_partitions(
    partitioned_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """For each ``node``, find the partitions that may contain a matching set of equal or smaller size."""
    prefixes = _explode_prefix_tokens(partitioned_sets, threshold)
    inverted_index = (
        prefixes.filter(_meets_threshold(F.col("reach"), 2 * F.col("size"), threshold))
        .groupBy("token", *_PARTITION_KEY)
        .agg(F.min("size").alias("size"), F.max("reach").alias("reach"))
        .select("token", F.struct(*_PARTITION_KEY, "size", "reach").alias("host"))
    )
    return (
        prefixes.join(inverted_index, "token")
        .filter("(leader <> host.leader OR stray OR host.stray) AND host.size <= size")
        .filter(
            _meets_threshold(
                F.least("reach", "host.reach"),
                F.col("size") + F.col("host.size"),
                threshold,
            )
        )
        .select("node", "host.leader", "host.stray")
        .distinct()
    )


def _link_across_partitions(
    partitioned_sets: DataFrame, threshold: Fraction, tree_tokens: int
) -> DataFrame:
    """Find edges across partitions, comparing each probe batch (``wave``) with each tree as a separate group."""

    def traverse(sets: pa.Table) -> pa.Table:
        forest = Forest(sets, threshold)
        is_probe = sets["visitor"].to_numpy()
        if is_probe.any() and not is_probe.all():
            forest.link_between(
                build_tree(compress(forest.leaves, is_probe)),
                build_tree(compress(forest.leaves, ~is_probe)),
            )
        return pa.table(
            {
                "node": sets["node"],
                "low": [forest.root(leaf.member) for leaf in forest.leaves],
            }
        )

    probe_sets = partitioned_sets.select(_SET_COLUMNS).join(
        checkpoint_and_cleanup(_find_candidate_partitions(partitioned_sets, threshold)),
        "node",
    )
    batch_counts = probe_sets.groupBy(_PARTITION_KEY).agg(
        _required_tree_count(tree_tokens).alias("waves")
    )
    bucket_counts = (
        partitioned_sets.groupBy(_PARTITION_KEY)
        .agg(_required_tree_count(tree_tokens).alias("trees"))
        .join(batch_counts, _PARTITION_KEY)
    )

    def with_buckets(sets: DataFrame, tree_id: Column, batch_id: Column) -> DataFrame:
        return lookup_join(sets, bucket_counts, _PARTITION_KEY, "inner").select(
            *_SET_COLUMNS,
            *_PARTITION_KEY,
            tree_id.alias("tree"),
            batch_id.alias("wave"),
        )

    bucketed = _union_build_and_probe(
        with_buckets(
            partitioned_sets, _assign_bucket("trees"), _explode_buckets("waves")
        ),
        with_buckets(probe_sets, _explode_buckets("trees"), _assign_bucket("waves")),
    )
    return bucketed.groupBy(*_PARTITION_KEY, "tree", "wave").applyInArrow(
        traverse, "node long, low long"
    )


def _union_build_and_probe(build_sets: DataFrame, probe_sets: DataFrame) -> DataFrame:
    return build_sets.withColumn("visitor", F.lit(False)).unionByName(
        probe_sets.withColumn("visitor", F.lit(True))
    )
