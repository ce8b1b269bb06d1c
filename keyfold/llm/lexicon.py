"""A minimal acyclic finite-state transducer (FST) from words to token ids, stored as a flat, memory-mappable array.

Ids are emitted on the earliest arc that determines them, and equivalent states are merged
(Mihov and Maurel, CIAA 2000). Words therefore share both prefixes and suffixes.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Mapping
from os.path import commonprefix

import numpy as np

from keyfold.llm.arrays import sizes_to_offsets, concat_ranges

MAX_WORD_BYTES = 64

# Words never contain a space, so an arc with that label ends every word and leads to the single final state.
_WORD_TERMINATOR = b" "


def compile_lexicon(entries: Mapping[bytes, tuple[int, ...]]) -> bytes:
    """Compile words of at most MAX_WORD_BYTES into a serialized FST that :class:`Lexicon` can load."""
    words = sorted(word + _WORD_TERMINATOR for word in entries)
    outputs = [entries[word[:-1]] for word in words]
    states: dict[tuple, int] = {(): 0}

    def build_state(start: int, end: int, depth: int, num_emitted: int) -> int:
        """Return the state id for ``words[start:end]`` after ``depth`` input bytes and ``num_emitted`` output ids."""
        arcs = []
        while start < end and depth < len(words[start]):
            label = words[start][depth]
            stop = bisect_left(
                words, label + 1, start + 1, end, key=lambda word: word[depth]
            )
            common_output = (
                commonprefix(outputs[start:stop])
                if stop > start + 1
                else outputs[start]
            )
            arcs.append(
                (
                    label,
                    build_state(start, stop, depth + 1, len(common_output)),
                    common_output[num_emitted:],
                )
            )
            start = stop
        return states.setdefault(tuple(arcs), len(states))

    root = build_state(0, len(words), 0, 0)
    keys = [
        state_id << 8 | label
        for arcs, state_id in states.items()
        for label, _, _ in arcs
    ]
    targets = [target for arcs in states for _, target, _ in arcs]
    arc_outputs = [ids for arcs in states for _, _, ids in arcs]
    pool = [token_id for ids in arc_outputs for token_id in ids]
    offsets = sizes_to_offsets(list(map(len, arc_outputs))).tolist()
    return np.array(
        [root, len(keys), *keys, *targets, *offsets, *pool], "<u4"
    ).tobytes()


class Lexicon:
    """A compiled FST, memory-mapped so that all workers on a machine share one copy."""

    def __init__(self, path: str):
        table = np.asarray(np.memmap(path, "<u4", "r"))
        self.root, self.arcs = table[:2].tolist()
        self._keys, self._targets, self._edges, self._pool = np.split(
            table[2:], [self.arcs, 2 * self.arcs, 3 * self.arcs + 1]
        )

    def look_up(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and the token count per word (0 if unknown), using a vectorized lookup."""
        if not self.arcs:
            return np.empty(0, np.int32), np.zeros(len(words), np.int64)
        labels = np.frombuffer(_WORD_TERMINATOR.join([*words, b""]), np.uint8)
        lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
        offsets = sizes_to_offsets(lengths)
        matched_arcs = np.full(len(labels), -1, np.int32)
        positions = offsets[:-1]
        states = np.full(len(words), self.root, np.uint32)
        while len(positions):
            keys = states << 8 | labels[positions]
            arcs = np.searchsorted(self._keys, keys).clip(max=self.arcs - 1)
            found = self._keys[arcs] == keys
            matched_arcs[positions[found]] = arcs[found]
            active = found & (labels[positions] != _WORD_TERMINATOR[0])
            positions = positions[active] + 1
            states = self._targets[arcs[active]]
        in_lexicon = np.repeat(matched_arcs[offsets[1:] - 1] >= 0, lengths)
        starts = self._edges[matched_arcs].astype(np.int64)
        sizes = np.where(in_lexicon, self._edges[matched_arcs + 1] - starts, 0)
        return self._pool[concat_ranges(starts, sizes)].astype(np.int32), np.diff(
            sizes_to_offsets(sizes)[offsets]
        )
