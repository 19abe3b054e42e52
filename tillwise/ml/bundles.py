"""Bundle consecutive rows that differ in only a few features, so a task can aggregate them as one weighted row.

Between two invoices, a customer's snapshots differ in little more than recency and weekday. A *bundle* is
a run of such rows that share a leaf in every tree. Bundling only affects performance, never the sums.
"""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

from tillwise.ml.binning import NUM_BINS

# The split directions of a bundle's rows are packed into one byte, one bit per row.
ROWS_PER_BUNDLE = 8
# Bundling is not worth its overhead with fewer rows or more varying features than this.
MIN_ROWS, MAX_MOVING = 10_000, 4
# A feature counts as varying if it changes between more than this fraction of consecutive rows.
VARYING_INPUT_SHARE = 1 / 3


class Bundles(NamedTuple):
    """Each bundle's first row index and size, and its rows' bins (``members``) for the varying features (``moving``).

    Unused slots in a short bundle are padded with a bin above every split threshold.
    """

    firsts: np.ndarray
    sizes: np.ndarray
    moving: np.ndarray
    members: np.ndarray


class Neighbours(NamedTuple):
    """Short runs of consecutive rows in ``bins`` that are identical except for the varying features.

    ``moving`` holds the indices of those features and ``moves`` holds a copy of their bins.
    """

    bins: np.ndarray
    is_first: np.ndarray
    moving: np.ndarray
    moves: np.ndarray

    @classmethod
    def among(cls, bins: np.ndarray) -> "Neighbours | None":
        """Find the runs in ``bins``, or return None if too few rows are similar. Rows must be padded to 64-bit words."""
        if len(bins) < MIN_ROWS:
            return None
        changes = bins[1:] != bins[:-1]
        varying_features = np.flatnonzero(
            changes[:MIN_ROWS].mean(axis=0) > VARYING_INPUT_SHARE
        )
        changes[:, varying_features] = False
        is_first = np.append(True, changes.view(np.uint64).any(axis=1))
        positions = np.arange(len(bins))
        if not 0 < len(varying_features) <= MAX_MOVING or 2 * is_first.sum() > len(
            bins
        ):
            return None
        is_first = (
            positions - np.maximum.accumulate(positions * is_first)
        ) % ROWS_PER_BUNDLE == 0
        return cls(bins, is_first, varying_features, bins[:, varying_features].T.copy())

    def bundles(
        self, key_columns: Iterable[np.ndarray], trees: Iterable[np.ndarray]
    ) -> Bundles:
        """Split the runs into bundles whose rows match on all ``key_columns`` and share a leaf in every tree."""
        is_first = self.is_first.copy()
        for column in key_columns:
            is_first[1:] |= column[1:] != column[:-1]
        is_first[self._parted(_padded_row_indices(is_first), trees)] = True
        row_indices = _padded_row_indices(is_first)
        sizes = row_indices[:, -1] - row_indices[:, 0] + 1
        members = self.moves.take(row_indices, axis=1)
        members |= (np.arange(ROWS_PER_BUNDLE) >= sizes[:, None]) * np.uint8(NUM_BINS)
        return Bundles(row_indices[:, 0].copy(), sizes, self.moving, np.hstack(members))

    def _parted(
        self, row_indices: np.ndarray, trees: Iterable[np.ndarray]
    ) -> np.ndarray:
        """Return the indices of rows that a tree split separates from the previous row.

        A run that straddles a split is followed down both branches.
        """
        varying_bins = dict(
            zip(self.moving.tolist(), self.moves.take(row_indices, axis=1))
        )
        constant_bins = self.bins.take(row_indices[:, 0], axis=0)
        boundary_bits = np.zeros(len(row_indices), np.uint8)
        root = np.arange(len(row_indices)), {}
        for nodes in trees:
            stack, node_list = [(0, *root)], nodes.tolist()
            while stack:
                node, runs, split_cache = stack.pop()
                feature, threshold, left, right, _ = node_list[node]
                if left == node or not len(runs):
                    continue
                if (branches := split_cache.get((feature, threshold))) is None:
                    if feature in varying_bins:
                        left_bits = np.packbits(
                            varying_bins[feature].take(runs, axis=0) <= int(threshold)
                        )
                        boundary_bits[runs] |= left_bits ^ left_bits >> 1
                        goes_left = left_bits != 0
                        goes_right = left_bits != 0xFF
                    else:
                        goes_left = constant_bins[:, feature][runs] <= int(threshold)
                        goes_right = ~goes_left
                    branches = split_cache[feature, threshold] = (
                        runs[goes_left],
                        {},
                    ), (runs[goes_right], {})
                stack += (left, *branches[0]), (right, *branches[1])
        return row_indices.ravel()[np.unpackbits(boundary_bits).view(bool)]


def _padded_row_indices(is_first: np.ndarray) -> np.ndarray:
    """Return each run's row indices, padded to ``ROWS_PER_BUNDLE`` by repeating the last one."""
    bounds = np.flatnonzero(np.append(is_first, True))
    return np.minimum(
        bounds[:-1, None] + np.arange(ROWS_PER_BUNDLE), bounds[1:, None] - 1
    )
