"""Exact substring deduplication using fixed-size blocks as anchors.

Each document is split into non-overlapping blocks of half the minimum duplicate length, so every
occurrence of a duplicate contains a complete block. The blocks are indexed and probed with every
sliding window of the same length. A block that matches at any other position is an anchor, and only
the text around anchors is examined in the second pass.

Extending an anchor against each of its matches would be quadratic for a common passage. Instead,
all minimum-length windows containing the anchor are generated, and identical windows are counted.
Overlapping duplicate windows are then merged into maximal spans.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from keyfold.llm.arrays import sizes_to_offsets, to_utf8_bytes, hash_windows, hash_words
from keyfold.llm.shards import SHARD_BYTES, Occurrences, Shards

MIN_REPEAT_WORDS = 35

_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def remove_duplicate_passages(
    docs: DataFrame, min_words: int = MIN_REPEAT_WORDS, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove every passage of at least ``min_words`` words that occurs more than once in the corpus.

    Words are compared without normalization. All occurrences are removed, including overlapping ones
    and those within a single document. Each output row has ``doc_id``, ``n_words``, ``n_removed``, the
    maximal removed ``spans`` (word offsets, end exclusive) and the remaining ``text``, with its
    original whitespace.

    Null text is treated as empty, and long texts are never truncated. Rows are counted independently
    of their id, so a duplicate row makes its passages duplicates. Other columns are ignored, and empty
    input produces empty output. Passages are compared by hash, with a false positive rate of about
    1 in 10^13 for those around an anchor.
    """
    if min_words < 1:
        raise ValueError("min_words must be positive")
    shards = Shards(docs, shard_bytes)
    block_counts = shards.count(lambda shard: _Passages(shard, min_words).probes)
    extension_counts = shards.count(
        lambda shard, counts: _Passages(shard, min_words).extensions(counts)[1],
        block_counts,
    )
    schema = "n_words long, n_removed long, spans array<struct<start: long, end: long>>, text string"
    deduplicated = shards.describe(
        lambda shard, *counts: _Passages(shard, min_words).cut(*counts),
        schema,
        block_counts,
        extension_counts,
    )
    return deduplicated.select(
        "identity.doc_id", "n_words", "n_removed", "spans", "text"
    )


class _Passages:
    """Passage matching over the concatenated word hashes of a shard's documents."""

    def __init__(self, shard: pa.Table, min_words: int):
        self.texts = to_utf8_bytes(shard["text"])
        self.min_words = min_words
        self.block = (min_words + 1) // 2
        self.words, self.sizes = hash_words(self.texts)
        self.behind = np.arange(len(self.words)) - np.repeat(
            sizes_to_offsets(self.sizes)[:-1], self.sizes
        )
        self.ahead = np.repeat(self.sizes, self.sizes) - self.behind
        window_starts = np.flatnonzero(
            (self.ahead >= self.block) & (self.behind + self.ahead >= min_words)
        )
        is_block = self.behind[window_starts] % self.block == 0
        hashes = hash_windows(self.words, self.block)[window_starts]
        self.blocks = window_starts[is_block]
        self.probes = Occurrences(hashes, hashes.astype(np.uint32), asked=is_block)

    def extensions(self, block_counts: np.ndarray) -> tuple[np.ndarray, Occurrences]:
        """Return the start offsets and hashes of all ``min_words`` windows that contain an anchor and fit in its document."""
        anchors = self.blocks[self.probes.totals(block_counts) > 1]
        leftmost = anchors - np.minimum(
            self.behind[anchors], self.min_words - self.block
        )
        starts = np.flatnonzero(
            self._covered(leftmost, anchors + 1) & (self.ahead >= self.min_words)
        )
        hashes, check_hashes = (
            hash_windows(self.words, self.min_words, seed)[starts] for seed in (0, 1)
        )
        return starts, Occurrences(hashes, check_hashes)

    def cut(self, block_counts: np.ndarray, extension_counts: np.ndarray) -> dict:
        starts, extensions = self.extensions(block_counts)
        duplicate_starts = starts[extensions.totals(extension_counts) > 1]
        removal_masks = np.split(
            self._covered(duplicate_starts, duplicate_starts + self.min_words),
            sizes_to_offsets(self.sizes)[1:-1],
        )
        spans = [
            _find_true_runs(mask).tolist() if mask.any() else []
            for mask in removal_masks
        ]
        return {
            "n_words": self.sizes,
            "n_removed": pa.array(map(np.count_nonzero, removal_masks), pa.int64()),
            "spans": pa.array(
                [list(map(tuple, doc_spans)) for doc_spans in spans], _SPANS_TYPE
            ),
            "text": pa.array(map(_remove_spans, self.texts, spans), pa.binary()).view(
                pa.string()
            ),
        }

    def _covered(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the words covered by any of the ranges."""
        num_boundaries = len(self.words) + 1
        return (
            np.cumsum(
                np.bincount(starts, minlength=num_boundaries)
                - np.bincount(ends, minlength=num_boundaries)
            )[:-1]
            > 0
        )


def _find_true_runs(mask: np.ndarray) -> np.ndarray:
    """Return the start and exclusive end of each run of true values."""
    return np.flatnonzero(np.diff(mask, prepend=False, append=False)).reshape(-1, 2)


def _remove_spans(text: bytes, spans: list[list[int]]) -> bytes:
    """Remove the words in the given spans, along with their trailing whitespace."""
    if not spans:
        return text
    byte_values = np.frombuffer(text, np.uint8)
    word_starts = np.append(
        _find_true_runs(
            (byte_values != 0x20) & ((byte_values < 0x09) | (byte_values > 0x0D))
        )[:, 0],
        len(text),
    )
    boundaries = [0, *word_starts[np.ravel(spans)].tolist(), len(text)]
    return b"".join(
        text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )
