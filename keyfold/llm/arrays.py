"""Array helpers for tasks. The items of many documents lie in one flat array, beside the documents' sizes."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

# Odd 64-bit multipliers: the golden ratio, and the first of the SplitMix64 finalizer.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)


def to_utf8_bytes(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    return texts.cast(pa.large_binary()).to_pylist()


def sizes_to_offsets(sizes: Iterable[int]) -> np.ndarray:
    """Where each run of the given sizes starts, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers of all the ranges, one range after the other."""
    edges = sizes_to_offsets(sizes)
    return np.arange(edges[-1]) + np.repeat(starts - edges[:-1], sizes)


def flatten(runs: list[np.ndarray], dtype: type) -> tuple[np.ndarray, np.ndarray]:
    """The items of all runs, and the runs' sizes."""
    return np.concatenate([np.empty(0, dtype), *runs]), np.fromiter(
        map(len, runs), np.int64, len(runs)
    )


def to_list_array(items: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), items
    )


def hash_words(texts: Iterable[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash for every word, and the number of words in each text."""
    return flatten(
        [
            np.fromiter(map(xxh3_64_intdigest, text.split()), np.uint64)
            for text in texts
        ],
        np.uint64,
    )


def hash_windows(words: np.ndarray, length: int, seed: int = 0) -> np.ndarray:
    """A hash for every ``length`` consecutive words. Windows double in length, so this takes few passes."""
    hashes = _mix_bits(words + np.uint64(seed))
    span = 1
    while span < length:
        step = min(span, length - span)
        hashes = _mix_bits(hashes[:-step] * _GOLDEN_RATIO_64 + hashes[step:])
        span += step
    return hashes


def hash_shingles(texts: Iterable[bytes], length: int) -> list[np.ndarray]:
    """Each text's shingles of ``length`` words, with A-Z in lower case. Fewer words make one shingle."""
    words, sizes = hash_words(text.lower() for text in texts)
    windows = hash_windows(words, length)
    return [
        (
            windows[start : start + size - length + 1]
            if size >= length
            else hash_windows(words[start:][:size], size)
        )
        for start, size in zip(sizes_to_offsets(sizes).tolist(), sizes.tolist())
    ]


def _mix_bits(values: np.ndarray) -> np.ndarray:
    values ^= values >> np.uint64(32)
    values *= _MIX_MULTIPLIER
    values ^= values >> np.uint64(29)
    return values
