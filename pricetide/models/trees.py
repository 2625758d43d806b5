"""Tree ensembles for the repeated refits in a model comparison.

A comparison fits over a hundred ensembles per series, each on roughly a hundred rows. Scheduling overhead would
dominate in MLlib, so Spark distributes the series and each task grows their trees locally. Jobs that fit only once
use MLlib instead (:mod:`pricetide.models.pooled_trees`).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from pricetide.models.learner import Learner, Parameters, compute_mean_and_scale
from pricetide.models.node_totals import (
    BinRowIndex,
    sum_by_bin,
    sum_by_rank,
    sum_by_subset,
)

SPLIT_BINS = 32

# A forest grows its trees in batches of about this many rows in total.
_MAX_BATCH_ROWS = 40_000

# Nodes are searched in groups of about this many rows or bins, so their histograms fit in the CPU cache.
_GROUP_ROWS = 2_000

# Up to this many rows, ranking a node's bin indices is cheaper than scanning its empty bins.
_SMALL_NODE_ROWS = 20

# Up to this many rows, scoring every subset of a node's rows is cheaper than scoring the splits of every feature.
_TINY_NODE_ROWS = 8

# If there are fewer tiny or small nodes than this, they are searched together with the larger ones.
_NODE_COUNT_THRESHOLD = 24

# Number of low bits in a packed integer that hold the row count, and their dtype. The high bits hold the target sum.
_WEIGHT_BITS = {np.int32: 8, np.int64: 32}
_WEIGHT_DTYPES = {np.int32: np.uint8, np.int64: np.uint32}


def _soft_threshold_magnitude(sums: np.ndarray, l1: np.ndarray | float) -> np.ndarray:
    """Compute ``max(abs(sums) - l1, 0)`` in place."""
    return np.subtract(np.maximum(np.abs(sums, out=sums), l1, out=sums), l1, out=sums)


def _sort_by_node_size(
    node: np.ndarray, nodes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort ``nodes`` by ascending size and return their row indices grouped by node, the nodes and their sizes."""
    sizes = np.bincount(node)
    nodes = nodes[
        sizes[nodes].astype(np.min_scalar_type(len(node))).argsort(kind="stable")
    ]
    node_rank = np.full(len(sizes), len(nodes), np.min_scalar_type(len(nodes)))
    sizes = sizes[nodes]
    node_rank[nodes] = np.arange(len(nodes))
    return node_rank.take(node).argsort(kind="stable")[: sizes.sum()], nodes, sizes


def _iter_node_groups(sizes: np.ndarray) -> Iterator[tuple[slice, slice]]:
    """Yield the node slice and row slice of each group of consecutive nodes. ``sizes`` must be in ascending order."""
    offsets, start = np.append(0, sizes.cumsum()), 0
    for boundary in (
        *sizes.searchsorted([_TINY_NODE_ROWS, _SMALL_NODE_ROWS], side="right"),
        len(sizes),
    ):
        if boundary - start < _NODE_COUNT_THRESHOLD and boundary < len(sizes):
            continue
        while remaining_rows := int(offsets[boundary] - offsets[start]):
            num_groups = -(-remaining_rows // _GROUP_ROWS)
            end = offsets.searchsorted(offsets[start] + remaining_rows // num_groups)
            yield slice(start, end), slice(offsets[start], offsets[end])
            start = end


def _pack_sums_and_weights(
    node: np.ndarray, num_nodes: int, weights: np.ndarray, sums: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Pack each row's quantized target sum and weight into one integer, so a single pass aggregates both.

    Also returns each node's quantization step. Integer totals are exact, so a retried task grows the same trees on
    any machine.
    """
    quant_step = np.maximum(np.bincount(node, np.abs(sums), num_nodes), 1e-12) / 2**22
    dtype = weights.dtype.type
    return (
        np.rint(sums / quant_step.take(node)).astype(dtype) << _WEIGHT_BITS[dtype]
    ) + weights, quant_step


def _build_parameters(
    base: float, edges: np.ndarray, tree_arrays: np.ndarray, tree_weight: float
) -> Parameters:
    feature, split_bin = tree_arrays[:2].astype(np.intp)
    return {
        "base": base,
        "feature": feature,
        "threshold": edges[split_bin, feature],
        "value": tree_arrays[2] * tree_weight,
    }


@dataclass(frozen=True)
class TreeEnsemble(Learner):
    """Histogram-based regression trees with ``bins`` quantile bins per feature, computed from all training rows.

    ``l1`` and ``l2`` regularize both leaf values and split selection (Chen and Guestrin, 2016). A fit has a ``base``
    value, a ``feature`` and a ``threshold`` per tree and node, and a ``value`` per tree and leaf. Node 1 is the root,
    and node n has the children 2n and 2n + 1. A node that does not split has an infinite threshold.
    """

    trees: int = 250
    max_depth: int = 3
    min_leaf_rows: int = 1
    l1: float = 0.0
    l2: float = 0.0
    bins: int = SPLIT_BINS
    seed: int = 42

    def predict(self, parameters: Parameters, x: np.ndarray) -> np.ndarray:
        feature = parameters["feature"].astype(np.intp)
        tree = np.arange(len(parameters["value"]))
        node = np.ones((len(x), len(tree)), np.intp)
        for _ in range(self.max_depth):
            node = 2 * node + (
                np.take_along_axis(x, feature[tree, node], axis=1)
                > parameters["threshold"][tree, node]
            )
        return parameters["base"] + parameters["value"][
            tree, node - 2**self.max_depth
        ].sum(axis=1)

    def _binned(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the upper bin edges as ``[bin, feature]`` and the bin index of each value in ``x``."""
        edges = np.vstack(
            [
                np.quantile(x, np.arange(1, self.bins) / self.bins, axis=0),
                np.full(x.shape[1], np.inf),
            ]
        )
        return edges, (x > edges[:, None]).sum(
            axis=0, dtype=np.min_scalar_type(self.bins)
        )

    @property
    def _least_rows(self) -> int:
        """Minimum rows per child when choosing a split feature, or 0 to skip the check.

        A split with an empty child scores the same as no split, so a minimum of 1 cannot affect the choice.
        """
        return self.min_leaf_rows if self.min_leaf_rows > 1 else 0

    def _split_scores(
        self,
        cum_totals: np.ndarray,
        l1: np.ndarray | float,
        least_rows: int,
        chunk: slice = slice(0, None),
    ) -> np.ndarray:
        """Return the loss reduction of each candidate split in ``cum_totals[chunk]``.

        The last row of ``cum_totals`` represents not splitting.
        """
        bits = _WEIGHT_BITS[cum_totals.dtype.type]
        dtype = _WEIGHT_DTYPES[cum_totals.dtype.type]
        left_rows = cum_totals[chunk].astype(dtype)
        left = (cum_totals[chunk] >> bits).astype(np.float32)
        right_rows = cum_totals[-1].astype(dtype) - left_rows
        right = (cum_totals[-1] >> bits).astype(np.float32) - left
        divisor = np.empty_like(left)
        for rows, gain in ((left_rows, left), (right_rows, right)):
            divisor[:] = rows
            divisor += max(self.l2, 1e-9)
            np.divide(
                np.square(
                    _soft_threshold_magnitude(gain, l1) if self.l1 else gain, out=gain
                ),
                divisor,
                out=gain,
            )
        scores = np.add(left, right, out=left)
        if least_rows:
            is_allowed = np.minimum(left_rows, right_rows) >= least_rows
            is_allowed[len(cum_totals) - 1 - chunk.start :] = True
            scores *= is_allowed.view(np.uint8)
        return scores

    def _best_features(
        self,
        x_binned: np.ndarray,
        rows: np.ndarray,
        sizes: np.ndarray,
        packed: np.ndarray,
        l1: np.ndarray,
    ) -> np.ndarray:
        """Return the best split feature for each node in a group."""
        l1_by_feature = self.l1 and l1.repeat(x_binned.shape[1])
        if sizes[-1] > min(_SMALL_NODE_ROWS, self.bins):
            cum_totals = sum_by_bin(
                x_binned.take(rows, axis=0), sizes, packed, self.bins
            )
            scores = self._split_scores(cum_totals, l1_by_feature, self._least_rows)
        elif sizes[-1] > _TINY_NODE_ROWS:
            scores = self._split_scores(
                sum_by_rank(x_binned, rows, sizes, packed),
                l1_by_feature,
                self._least_rows,
            )
        else:
            totals, subset_idx = sum_by_subset(x_binned, rows, sizes, packed)
            scores = self._split_scores(totals, l1, self._least_rows).take(
                subset_idx, mode="wrap"
            )
        return scores.max(axis=0).reshape(len(sizes), -1).argmax(axis=1)

    def _best_splits(
        self,
        x_binned: np.ndarray,
        rows: np.ndarray,
        sizes: np.ndarray,
        packed: np.ndarray,
        l1: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's split feature and last left bin. ``rows`` must be grouped by node, smallest node first."""
        feature = np.empty(len(sizes), np.intp)
        for nodes, row_slice in _iter_node_groups(sizes):
            feature[nodes] = self._best_features(
                x_binned, rows[row_slice], sizes[nodes], packed[row_slice], l1[nodes]
            )
        feature_bins = x_binned.take(rows * x_binned.shape[1] + feature.repeat(sizes))
        cum_totals = sum_by_bin(feature_bins[:, None], sizes, packed, self.bins)
        return feature, self._split_scores(cum_totals, l1, self.min_leaf_rows).argmax(
            axis=0
        )

    def _level_splits(
        self,
        bin_row_index: BinRowIndex,
        feature_subset: np.ndarray,
        node: np.ndarray,
        packed: np.ndarray,
        l1: np.ndarray,
    ) -> np.ndarray:
        """Return the split feature (an index into ``feature_subset``) and last left bin of every node in a level."""
        num_nodes = len(l1)
        chunk_size = -(-_GROUP_ROWS // len(l1))
        chunks = [
            slice(start, start + chunk_size)
            for start in range(0, self.bins, chunk_size)
        ]
        cum_totals = bin_row_index.totals(node, num_nodes, packed, chunks)
        l1_by_feature = self.l1 and np.tile(l1, cum_totals.shape[1] // num_nodes)
        scores = [
            self._split_scores(cum_totals, l1_by_feature, self._least_rows, chunk).max(
                axis=0
            )
            for chunk in chunks
        ]
        feature = (
            np.maximum.reduce(scores)
            .reshape(-1, num_nodes)
            .take(feature_subset, axis=0)
            .argmax(axis=0)
        )
        feature_totals = cum_totals.take(
            feature_subset[feature] * num_nodes + np.arange(num_nodes), axis=1
        )
        return np.array(
            [
                feature,
                self._split_scores(feature_totals, l1, self.min_leaf_rows).argmax(
                    axis=0
                ),
            ]
        )

    def _grow(
        self,
        x_binned: np.ndarray,
        row: np.ndarray,
        tree: np.ndarray,
        weights: np.ndarray,
        targets: np.ndarray,
        feature_subset: np.ndarray,
        bin_row_index: BinRowIndex | None = None,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Grow several trees level by level on ``feature_subset``. Each target has a ``row`` and a ``tree`` index.

        Returns the split features, last left bins and leaf values stacked as ``[3, tree, node or leaf]``, and the
        leaf value of each target.
        """
        num_trees, in_bag, weights = (
            int(tree[-1]) + 1,
            np.flatnonzero(weights),
            weights.astype(np.float64),
        )
        dtype = (
            np.int32
            if np.bincount(tree, weights).max() < 1 << _WEIGHT_BITS[np.int32]
            else np.int64
        )
        counts, sums, row_offsets, node = (
            weights.astype(dtype),
            weights * targets,
            row * x_binned.shape[1],
            tree,
        )
        tree_arrays = np.zeros((3, num_trees, 2**self.max_depth))
        tree_arrays[1, :, 0] = self.bins - 1
        for depth in range(self.max_depth):
            feature = np.zeros(num_trees << depth, np.intp)
            split_bin = np.full(num_trees << depth, self.bins - 1)
            if len(
                nodes := np.flatnonzero(
                    np.bincount(node, weights) >= 2 * self.min_leaf_rows
                )
            ):
                packed, quant_step = _pack_sums_and_weights(
                    node, len(feature), counts, sums
                )
                l1 = (self.l1 / quant_step).astype(np.float32)
                if bin_row_index and len(node) > _SMALL_NODE_ROWS * len(feature):
                    best, split_bin[nodes] = self._level_splits(
                        bin_row_index, feature_subset, node, packed, l1
                    )[:, nodes]
                else:
                    order, nodes, sizes = _sort_by_node_size(node.take(in_bag), nodes)
                    indices = in_bag.take(order)
                    x_subset = x_binned.take(feature_subset, axis=1)
                    best, split_bin[nodes] = self._best_splits(
                        x_subset, row[indices], sizes, packed[indices], l1[nodes]
                    )
                feature[nodes] = feature_subset[best]
            for tree_array, level_values in zip(tree_arrays, (feature, split_bin)):
                tree_array[:, 1 << depth : 2 << depth] = level_values.reshape(
                    num_trees, -1
                )
            node = (
                node
                + node
                + (
                    x_binned.take(row_offsets + feature.take(node))
                    > split_bin.take(node)
                )
            )

        leaf_rows, leaf_sums = (
            np.bincount(node, row_values, tree_arrays[2].size)
            for row_values in (weights, sums)
        )
        leaf_values = (
            np.sign(leaf_sums)
            * _soft_threshold_magnitude(leaf_sums, self.l1)
            / np.maximum(leaf_rows + self.l2, 1)
        )
        tree_arrays[2] = leaf_values.reshape(num_trees, -1)
        return tree_arrays, leaf_values.take(node)


@dataclass(frozen=True)
class RandomForest(TreeEnsemble):
    """Averages trees fitted on bootstrap samples, considering every feature at every split."""

    max_depth: int = 8
    min_leaf_rows: int = 2

    def fit(self, x: np.ndarray, y: np.ndarray) -> Parameters:
        (edges, x_binned), (base, _), tree_batches = (
            self._binned(x),
            compute_mean_and_scale(y),
            [],
        )
        bootstrap_counts = np.random.default_rng(self.seed).multinomial(
            len(y), np.full(len(y), 1 / len(y)), self.trees
        )
        for batch in np.array_split(
            bootstrap_counts,
            min(bootstrap_counts.size // _MAX_BATCH_ROWS + 1, self.trees),
        ):
            tree, row = np.nonzero(batch)
            tree_batches.append(
                self._grow(
                    x_binned,
                    row,
                    tree,
                    batch[tree, row],
                    y[row] - base,
                    np.arange(x.shape[1]),
                )[0]
            )
        label_range = {"label_range": np.array([y.min(), y.max()])}
        return (
            _build_parameters(
                base, edges, np.concatenate(tree_batches, axis=1), 1 / self.trees
            )
            | label_range
        )

    def predict(self, parameters: Parameters, x: np.ndarray) -> np.ndarray:
        return super().predict(parameters, x).clip(*parameters["label_range"])


@dataclass(frozen=True)
class BoostedTrees(TreeEnsemble):
    """Gradient boosting on squared error, with row and feature subsampling for each tree."""

    learning_rate: float = 0.05
    row_share: float = 0.9
    feature_share: float = 1.0

    def fit(self, x: np.ndarray, y: np.ndarray) -> Parameters:
        return self.fit_prefixes(x, y, [len(y)])[0]

    def fit_prefixes(
        self, x: np.ndarray, y: np.ndarray, sizes: Sequence[int]
    ) -> list[Parameters]:
        # The fits are independent; they are only batched so that one call grows the next tree for all of them.
        edges, x_binned = zip(*[self._binned(x[:size]) for size in sizes])
        x_binned = np.ascontiguousarray(np.vstack(x_binned))
        fit_idx = np.arange(len(sizes)).repeat(sizes)
        row = np.arange(len(x_binned))
        bin_row_index = BinRowIndex(x_binned, fit_idx, self.bins)
        bases = [compute_mean_and_scale(y[:size])[0] for size in sizes]
        residuals = np.concatenate(
            [y[:size] - base for size, base in zip(sizes, bases)]
        )
        rounds = []
        row_masks = np.hstack(
            [self._sample(size, self.row_share, stream=0) for size in sizes]
        )
        for row_mask, feature_mask in zip(
            row_masks, self._sample(x.shape[1], self.feature_share, stream=1)
        ):
            trees, updates = self._grow(
                x_binned,
                row,
                fit_idx,
                row_mask,
                residuals,
                np.flatnonzero(feature_mask),
                bin_row_index,
            )
            rounds.append(trees)
            residuals -= self.learning_rate * updates
        fit_results = zip(bases, edges, np.transpose(rounds, (2, 1, 0, 3)))
        return [
            _build_parameters(*fit_result, self.learning_rate)
            for fit_result in fit_results
        ]

    def _sample(self, count: int, fraction: float, stream: int) -> np.ndarray:
        """Return a boolean mask per tree that selects a random ``fraction`` of ``count`` items."""
        random_keys = np.random.default_rng([self.seed, stream]).random(
            (self.trees, count)
        )
        return random_keys.argsort(axis=1) < max(int(fraction * count), 1)
