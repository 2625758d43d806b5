"""Left-child totals for every candidate split of many tree nodes at once. The fastest method depends on node size.

All methods sum integers, so their results agree exactly. ``x_binned`` holds the bin index of each row and feature.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

import numpy as np

# Below this many columns, NumPy's cumsum is faster than accumulating row by row.
_NARROW_TABLE_COLUMNS = 200


def _flat_indices(
    row_idx: np.ndarray, col_idx: np.ndarray, num_columns: int
) -> np.ndarray:
    """Return row-major flat indices into a 2-D array, computed in the narrow dtype of ``col_idx``."""
    flat_idx = row_idx.astype(col_idx.dtype)
    flat_idx *= num_columns
    flat_idx += col_idx
    return flat_idx.astype(np.intp)


def _cumulative_histogram(
    totals: np.ndarray, flat_idx: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Scatter-add ``values`` into ``totals`` at ``flat_idx`` and return the cumulative sum along axis 0."""
    np.add.at(totals.ravel(), flat_idx.ravel(), values)
    if totals.shape[1] < _NARROW_TABLE_COLUMNS:
        return totals.cumsum(axis=0, dtype=totals.dtype)
    for previous, current in pairwise(totals):
        current += previous
    return totals


def _pad_nodes(
    x_binned: np.ndarray, rows: np.ndarray, sizes: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return bin indices and values by ``[row, node]``, padding each node with zero-valued copies of its last row."""
    row = np.arange(sizes.max())[:, None]
    indices = sizes.cumsum() + np.minimum(row - sizes, -1)
    return x_binned.take(rows.take(indices), axis=0).reshape(len(row), -1), values.take(
        indices
    ) * (row < sizes)


def sum_by_bin(
    x_binned: np.ndarray, sizes: np.ndarray, values: np.ndarray, bins: int
) -> np.ndarray:
    """Return cumulative sums of ``values`` as ``[bin, node and feature]``, for consecutive nodes of given ``sizes``."""
    num_features = x_binned.shape[1]
    num_columns = len(sizes) * x_binned.shape[1]
    col_idx = (
        np.arange(num_columns, dtype=np.min_scalar_type(bins * num_columns))
        .reshape(-1, num_features)
        .repeat(sizes, axis=0)
    )
    totals = np.zeros((bins, num_columns), values.dtype)
    return _cumulative_histogram(
        totals,
        _flat_indices(x_binned, col_idx, num_columns),
        values.repeat(num_features),
    )


def sum_by_rank(
    x_binned: np.ndarray, rows: np.ndarray, sizes: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Like :func:`sum_by_bin` for the selected ``rows``, but with each bin replaced by its rank within the node."""
    num_features, (x_binned, values) = x_binned.shape[1], _pad_nodes(
        x_binned, rows, sizes, values
    )
    ranks = (x_binned[:, None] < x_binned).view(np.uint8).sum(axis=0, dtype=np.uint8)
    col_idx = np.arange(x_binned.shape[1], dtype=np.min_scalar_type(x_binned.size))
    totals = np.zeros(x_binned.shape, values.dtype)
    return _cumulative_histogram(
        totals, _flat_indices(ranks, col_idx, len(col_idx)), values.repeat(num_features)
    )


def sum_by_subset(
    x_binned: np.ndarray, rows: np.ndarray, sizes: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return totals as ``[row subset, node]`` for nodes of up to eight rows. The last subset is the whole node.

    Also returns, for each ``[row, node and feature]``, the flat index of the left subset when splitting after that row.
    """
    num_features, (x_binned, values) = x_binned.shape[1], _pad_nodes(
        x_binned, rows, sizes, values
    )
    totals = np.zeros((1 << len(x_binned), len(sizes)), values.dtype)
    bitmasks = np.zeros(x_binned.shape, np.uint8)
    for bit, row_data in enumerate(values):
        np.add(totals[: 1 << bit], row_data, out=totals[1 << bit : 2 << bit])
    for row_data in x_binned[::-1]:
        bitmasks += bitmasks
        bitmasks += (row_data <= x_binned).view(np.uint8)
    node = np.arange(len(sizes), dtype=np.min_scalar_type(totals.size))
    return totals, _flat_indices(bitmasks, node.repeat(num_features), len(sizes))


class BinRowIndex:
    """Inverted index from bins to rows across several fits, for growing many trees on the same rows.

    Quantile bins hold roughly equal row counts, so nearly all rows fit in a table with a few slots per bin. Gathering
    values through it covers all nodes of a level at once and is cheaper than scatter-adding each row to its bins.
    """

    def __init__(self, x_binned: np.ndarray, fit_idx: np.ndarray, bins: int) -> None:
        num_features = x_binned.shape[1]
        self.fits = int(fit_idx[-1]) + 1
        num_columns = num_features * self.fits
        num_slots = -(-np.bincount(fit_idx).max() // bins)
        flat_idx = _flat_indices(
            x_binned,
            np.arange(0, num_columns, self.fits) + fit_idx[:, None],
            num_columns,
        ).ravel()
        order = flat_idx.astype(np.min_scalar_type(bins * num_columns)).argsort(
            kind="stable"
        )
        sizes = np.bincount(flat_idx)
        flat_idx = flat_idx[order]
        row_idx = order // num_features
        slot = np.arange(len(flat_idx)) - (sizes.cumsum() - sizes)[flat_idx]
        has_slot, (bin_idx, col_idx) = slot < num_slots, np.divmod(
            flat_idx, num_columns
        )
        self.rows = np.full((bins, num_slots, num_columns), len(x_binned))
        self.rows[bin_idx[has_slot], slot[has_slot], col_idx[has_slot]] = row_idx[
            has_slot
        ]
        self.other_rows = row_idx[~has_slot]
        self.other_places = flat_idx[~has_slot]

    def totals(
        self,
        node: np.ndarray,
        num_nodes: int,
        values: np.ndarray,
        bin_chunks: Sequence[slice],
    ) -> np.ndarray:
        """Return cumulative sums of ``values`` as ``[bin, feature and node]``, gathered in the given ``bin_chunks``."""
        width, (bins, _, num_columns) = num_nodes // self.fits, self.rows.shape
        local_node = node & width - 1
        totals = np.empty((bins, num_columns, width), values.dtype)
        # Empty slots point to an extra all-zero sentinel row.
        values_by_node = np.zeros((len(node) + 1, width), values.dtype)
        values_by_node.ravel()[
            np.arange(0, len(node) * width, width) + local_node
        ] = values
        for chunk in bin_chunks:
            values_by_node.take(self.rows[chunk], axis=0, mode="wrap").sum(
                axis=1, dtype=totals.dtype, out=totals[chunk]
            )
        overflow_idx = self.other_places * width + local_node.take(self.other_rows)
        return _cumulative_histogram(
            totals.reshape(bins, -1), overflow_idx, values.take(self.other_rows)
        )
