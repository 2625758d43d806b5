"""Segment tree for prefix sums of character and token counts within a document."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

_NODE_DTYPE = np.dtype("<i4")


def _build_node_sums(leaves: Sequence[int], leaf_count: int) -> list[int]:
    level = [*leaves, *[0] * (leaf_count - len(leaves))]
    nodes = level
    while len(level) > 1:
        level = list(map(operator.add, level[::2], level[1::2]))
        nodes = level + nodes
    return [0, *nodes]


@dataclass
class SegmentTree:
    """A binary tree whose leaves are consecutive, possibly empty, segments of a text.

    Each node stores the character and token counts of its subtree. Node 1 is the root, and node n has children 2n
    and 2n + 1. Position lookups, span queries and updates each traverse a single root-to-leaf path.
    """

    chars: list[int]
    tokens: list[int]

    @classmethod
    def over(
        cls, char_counts: Sequence[int], token_counts: Sequence[int]
    ) -> SegmentTree:
        """Build a tree from per-segment character and token counts."""
        leaf_count = 1 << max(len(char_counts) - 1, 0).bit_length()
        return cls(
            _build_node_sums(char_counts, leaf_count),
            _build_node_sums(token_counts, leaf_count),
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> SegmentTree:
        """Deserialize a tree written by :meth:`to_bytes`."""
        return cls(*np.frombuffer(data, _NODE_DTYPE).reshape(2, -1).tolist())

    def to_bytes(self) -> bytes:
        """Serialize the tree for storage in a binary column."""
        return np.array([self.chars, self.tokens], _NODE_DTYPE).tobytes()

    @property
    def leaves(self) -> range:
        """The leaf node indices, in text order."""
        return range(len(self.chars) // 2, len(self.chars))

    @property
    def token_count(self) -> int:
        """The total number of tokens in the text."""
        return self.tokens[1]

    def leaf_at(self, position: int) -> int:
        """Return the leaf containing the character at ``position``, clamping out-of-range positions."""
        node = 1
        position = min(max(position, 0), self.chars[1] - 1)
        while (node := 2 * node) < len(self.chars):
            if position >= self.chars[node]:
                node, position = node + 1, position - self.chars[node]
        return node // 2

    def span(self, leaf: int) -> slice:
        """Return the character range covered by a leaf."""
        start, node = 0, leaf
        while node > 1:
            start = start + self.chars[node - 1] * (node % 2)
            node = node // 2
        return slice(start, start + self.chars[leaf])

    def put(self, leaf: int, char_count: int, token_count: int) -> None:
        """Set a leaf's counts and update the sums of its ancestors."""
        char_delta = char_count - self.chars[leaf]
        token_delta = token_count - self.tokens[leaf]
        node = leaf
        while node:
            self.chars[node] += char_delta
            self.tokens[node] += token_delta
            node //= 2
