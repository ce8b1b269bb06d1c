"""Signature trees and dual-tree traversal over the token sets of a single task.

Each token shared by at least two of the task's sets is assigned a unique bit. The similarity upper
bound for a pair of nodes therefore never prunes a true match, and for a pair of leaves it equals
their exact Jaccard similarity.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from keyfold.llm.arrays import sizes_to_offsets


@dataclass
class Node:
    """A tree node that summarizes token sets by the OR of their bitmaps and bounds on their sizes.

    ``smallest`` counts all tokens of a set, while ``largest`` counts only shared tokens. ``member`` is
    the id of a representative set, and ``joined`` is true if all the sets are known to be connected.
    """

    bitmap: int
    smallest: int
    largest: int
    member: int
    children: tuple[Node, ...] = ()
    joined: bool = True


class Forest:
    """Union-find over ``token_sets`` (``node``, ``size``, ``tokens``) that links rows meeting the Jaccard ``threshold``."""

    def __init__(self, token_sets: pa.Table, threshold: Fraction):
        self._part, self._whole = threshold.as_integer_ratio()
        members = token_sets["node"].to_pylist()
        sizes = token_sets["size"].to_pylist()
        self._parents = dict(zip(members, members))
        self.leaves = [
            Node(bitmap, size, bitmap.bit_count(), member)
            for bitmap, size, member in zip(
                _build_bitmaps(token_sets["tokens"]), sizes, members
            )
        ]

    def root(self, member: int) -> int:
        """Return the smallest id in the current connected component of ``member``."""
        parents = self._parents
        while parents[member] != member:
            parents[member] = member = parents[parents[member]]
        return member

    def link_within(self, tree: Node) -> None:
        if tree.children:
            for child in tree.children:
                self.link_within(child)
            self.link_between(*tree.children)
            self._update(tree)

    def link_between(self, left: Node, right: Node) -> None:
        """Link similar sets by descending both trees alternately, pruning node pairs that cannot add a connection."""
        overlap = min(
            (left.bitmap & right.bitmap).bit_count(), left.largest, right.largest
        )
        union = max(left.smallest, overlap) + max(right.smallest, overlap) - overlap
        if overlap * self._whole < union * self._part or self._connected(left, right):
            return
        if left.children:
            for child in left.children:
                self.link_between(right, child)
            self._update(left)
        elif right.children:
            self.link_between(right, left)
        else:
            min_root, max_root = sorted(
                (self.root(left.member), self.root(right.member))
            )
            self._parents[max_root] = min_root

    def _connected(self, left: Node, right: Node) -> bool:
        return (
            left.joined
            and right.joined
            and self.root(left.member) == self.root(right.member)
        )

    def _update(self, tree: Node) -> None:
        tree.joined = tree.joined or self._connected(*tree.children)


def build_tree(leaves: Iterable[Node]) -> Node:
    """Build a balanced tree that groups sets with similar sizes and similar unshared token counts."""
    level = sorted(
        leaves,
        key=lambda leaf: (
            leaf.largest.bit_length(),
            leaf.smallest - leaf.largest,
            leaf.bitmap,
        ),
    )
    while len(level) > 1:
        level = [
            *map(_merge_nodes, level[::2], level[1::2]),
            *level[len(level) // 2 * 2 :],
        ]
    return level[0]


def _merge_nodes(left: Node, right: Node) -> Node:
    smallest = min(left.smallest, right.smallest)
    largest = max(left.largest, right.largest)
    return Node(
        left.bitmap | right.bitmap,
        smallest,
        largest,
        left.member,
        (left, right),
        joined=False,
    )


def _build_bitmaps(tokens: pa.ChunkedArray) -> Iterable[int]:
    _, inverse, counts = np.unique(
        pc.list_flatten(tokens).to_numpy(), return_inverse=True, return_counts=True
    )
    bit_positions = np.cumsum(counts > 1)
    for token_indices in np.split(
        inverse, sizes_to_offsets(pc.list_value_length(tokens).to_numpy())[1:-1]
    ):
        flags = np.zeros(bit_positions[-1] + 1, bool)
        flags[bit_positions[token_indices[counts[token_indices] > 1]]] = True
        yield int.from_bytes(np.packbits(flags).tobytes())
