"""Hamming-distance self-join of 64-bit fingerprints, implemented by traversing node pairs of a binary trie.

Two nodes at the same depth are descended together. Each step where they take different branches adds one to their
distance, and a pair that exceeds its distance budget is pruned along with its subtrees.

Spark traverses the top of the trie one byte at a time, until a node pair is small enough for a single task; dense
clusters are split further down. The task then traverses the remaining levels bit by bit.

Pruning can start early because one half of a matching pair contains at most half of the differing bits. Two tries
are therefore used, one with the fingerprint halves swapped, and each allows only its share of the budget in its
upper half.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    explode,
    least,
    lit,
    shiftleft,
    shiftrightunsigned,
    when,
)

from pricetide.llm.documents import LookupTable
from pricetide.runtime import checkpoint, task_count_by_cores

FINGERPRINT_BITS = 64
MAX_FINGERPRINTS_PER_TASK = 500_000

_HALF_BITS = FINGERPRINT_BITS // 2
_STRIDE_BITS = 8
_PAIR_BATCH_SIZE = 1 << 16

# A node pair is keyed by its trie, its depth, the smaller of the two prefixes, and the XOR of the prefixes.
_NODE_PAIR_KEYS = ("swapped", "depth", "node", "flips")


@dataclass(frozen=True)
class _DistanceBudget:
    max_distance: int

    def at(self, depth: int, swapped: bool) -> int:
        """Return the maximum distance allowed at ``depth``. The swapped trie finds the matches the other one prunes."""
        return (
            self.max_distance
            if depth > _HALF_BITS
            else (self.max_distance - swapped) // 2
        )


def _path_prefix(depth: int) -> Column:
    return shiftrightunsigned("path", FINGERPRINT_BITS - depth)


def _build_root_pairs(fingerprints: DataFrame) -> DataFrame:
    """Assign every fingerprint to the (root, root) pair of each trie, along with its ``path`` in that trie."""
    rotated = shiftleft("fingerprint", _HALF_BITS).bitwiseOR(
        shiftrightunsigned("fingerprint", _HALF_BITS)
    )
    per_trie = fingerprints.select(
        "fingerprint", explode(lit([False, True])).alias("swapped")
    )
    path = when(col("swapped"), rotated).otherwise(col("fingerprint"))
    return per_trie.withColumns({"path": path, "flips": lit(0).cast("long")})


def _expand_node_pairs(
    members: DataFrame, depth: int, budget: _DistanceBudget
) -> DataFrame:
    """Expand fingerprints from their node pairs to all pairs within budget one byte deeper, at ``depth``."""
    flip_masks = [
        mask
        for mask in range(1 << _STRIDE_BITS)
        if mask.bit_count() <= budget.at(depth, False)
    ]
    max_flips = when(col("swapped"), budget.at(depth, True)).otherwise(
        budget.at(depth, False)
    )
    return (
        members.withColumn("turn", explode(lit(flip_masks)))
        .withColumn("flips", shiftleft("flips", _STRIDE_BITS).bitwiseOR(col("turn")))
        .filter(bit_count("flips") <= max_flips)
        .withColumn(
            "node",
            least(_path_prefix(depth), _path_prefix(depth).bitwiseXOR(col("flips"))),
        )
        .withColumn("depth", lit(depth))
        .select(*_NODE_PAIR_KEYS, "path", "fingerprint")
    )


def _iter_task_sized_pairs(
    fingerprints: DataFrame, budget: _DistanceBudget, max_per_task: int
) -> Iterator[DataFrame]:
    """Yield, level by level, the members of the node pairs that are small enough for a single task."""
    members = _build_root_pairs(fingerprints)
    for depth in range(_STRIDE_BITS, FINGERPRINT_BITS + 1, _STRIDE_BITS):
        members = _expand_node_pairs(members, depth, budget)
        has_both_nodes = (col("flips") == 0) | (
            F.min(_path_prefix(depth)) != F.max(_path_prefix(depth))
        )
        pairs = members.groupBy(*_NODE_PAIR_KEYS).agg(
            count("*").alias("size"), has_both_nodes.alias("has_both_nodes")
        )
        oversized_pairs = LookupTable(pairs.filter(col("size") > max(max_per_task, 2)))
        if not oversized_pairs.size:
            yield members
            return
        members = checkpoint(oversized_pairs.onto(members, _NODE_PAIR_KEYS))
        yield members.filter("size is null").drop("size", "has_both_nodes")
        members = members.filter("has_both_nodes")


def _find_matching_leaves(
    paths: np.ndarray, depth: int, flips: int, swapped: bool, budget: _DistanceBudget
) -> Iterator[np.ndarray]:
    """Yield the index pairs of the matching ``paths`` under one node pair, as arrays of shape (2, n).

    The paths are sorted, so each node is a contiguous range. A pair is a column (start, end, start, end, distance).
    The traversal is depth-first over batches of pairs, which bounds memory use.
    """
    end = len(paths)
    middle = np.count_nonzero((paths ^ paths[0]) >> (FINGERPRINT_BITS - depth) == 0)
    stack = [
        (
            depth,
            np.array(
                [
                    [
                        0,
                        middle,
                        middle if flips else 0,
                        end,
                        (flips % 2**FINGERPRINT_BITS).bit_count(),
                    ]
                ]
            ).T,
        )
    ]
    while stack:
        depth, pairs = stack.pop()
        a, a_end, b, b_end, distance = pairs
        is_candidate = (
            (a < a_end)
            & (b < b_end)
            & (a <= b)
            & (distance <= budget.at(depth, swapped))
        )
        is_leaf_pair = (a_end - a == 1) & (b_end - b == 1)

        leaves = pairs[[0, 2]][:, is_candidate & is_leaf_pair]
        yield leaves[
            :,
            np.bitwise_count(paths[leaves[0]] ^ paths[leaves[1]])
            <= budget.max_distance,
        ]

        inner_pairs = pairs[:, is_candidate & ~is_leaf_pair]
        for offset in range(0, inner_pairs.shape[1], _PAIR_BATCH_SIZE):
            a, a_end, b, b_end, distance = inner_pairs[
                :, offset : offset + _PAIR_BATCH_SIZE
            ]
            bit = FINGERPRINT_BITS - 1 - depth
            a_split, b_split = np.searchsorted(paths, (paths[[a, b]] >> bit | 1) << bit)
            children = [
                (a, a_split, b, b_split, distance),
                (a_split, a_end, b_split, b_end, distance),
                (a, a_split, b_split, b_end, distance + 1),
                (a_split, a_end, b, b_split, distance + 1),
            ]
            stack.append((depth + 1, np.hstack(children)))


def _union_components(roots: np.ndarray, edges: np.ndarray) -> None:
    """Union the components joined by ``edges`` in place. Before and after, every index points directly to its root."""
    while (unmerged := roots[edges[0]] != roots[edges[1]]).any():
        edges = roots[edges[:, unmerged]]
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def find_spanning_edges(
    fingerprints: DataFrame,
    max_distance: int,
    max_per_task: int = MAX_FINGERPRINTS_PER_TASK,
) -> DataFrame:
    """Return edges (left, right) that connect exactly those distinct ``fingerprint`` values that match transitively.

    Two fingerprints match if they differ in at most ``max_distance`` bits. Each task returns a spanning forest of
    its matches, so a dense cluster yields no more edges than it has members. ``max_per_task`` limits the fingerprints
    per task to bound memory use and does not affect connectivity.
    """
    budget = _DistanceBudget(max_distance)

    def build_spanning_forest(pair_key: tuple, members: pa.Table) -> pa.Table:
        swapped, depth, _, flips = (value.as_py() for value in pair_key)
        paths = members["path"].to_numpy().view(np.uint64)
        order = np.argsort(paths)
        values = members["fingerprint"].to_numpy()[order]
        roots = np.arange(len(order))
        for edges in _find_matching_leaves(paths[order], depth, flips, swapped, budget):
            _union_components(roots, edges)
        is_non_root = values != values[roots]
        return pa.table(
            {"left": values[is_non_root], "right": values[roots[is_non_root]]}
        )

    members = reduce(
        DataFrame.unionByName,
        _iter_task_sized_pairs(fingerprints, budget, max_per_task),
    )
    pairs = members.repartition(
        task_count_by_cores(members.sparkSession), *_NODE_PAIR_KEYS
    ).groupBy(*_NODE_PAIR_KEYS)
    return pairs.applyInArrow(build_spanning_forest, "left bigint, right bigint")
