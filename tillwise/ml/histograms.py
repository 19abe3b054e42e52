"""Task-side boosting: build histograms over a block of rows and find splits from the merged histograms.

Each leaf evaluates only a few evenly spaced thresholds (``cuts``) within its own bin range for each feature.
Its children evaluate finer ones, so a deep tree still reaches every bin, with histograms a twentieth of the
full size. A leaf only has histograms for the classes with a non-zero residual in it.

Rows with the same class and the same leaf in all earlier trees have identical gradient statistics (``terms``)
and form one group (``Block.kinds``). Terms are computed once per group, so its rows only need to be counted.
"""

import pickle
from collections.abc import Iterable, Iterator, Sequence
from itertools import batched
from typing import NamedTuple

import numpy as np

from tillwise.ml.binning import NUM_BINS
from tillwise.ml.bundles import ROWS_PER_BUNDLE, Bundles
from tillwise.ml.ensembles import NODE_DTYPE
from tillwise.ml.objectives import Boosting

# Minimum number of intervals that a leaf divides each feature's bin range into. Shallow trees use more.
MIN_PIECES = 4
# Number of open leaves whose histograms are shuffled and evaluated together.
LEAVES_PER_PART = 32

SPLIT_DTYPE = np.dtype(
    [
        ("slot", "i4"),
        ("column", "i4"),
        ("last_left", "i4"),
        ("gain", "f8"),
        ("weights", "f8", 2),
    ]
)
# Small enough for a batch to fit in the CPU cache and for its quantized split terms to sum exactly in float32.
_ROWS_PER_BATCH = 1024
# Run counts must fit in a byte, and the maximum must divide _ROWS_PER_BATCH. Short runs are not worth counting.
_MAX_RUN, _MIN_RUN = 128, 2
# Above this many thresholds per feature, summing by bin is cheaper than comparing against each threshold.
_MAX_COMPARED_CUTS = 7
# Number of tree levels whose splits a block caches. Deeper splits are rarely shared between trees.
_SHARED_LEVELS = 6
# Maximum number of histogram values cached for reuse by other trees with the same leaves.
_SHARED_VALUES = 2**22
_NEGLIGIBLE_GAIN = 1e-9


def pad_to_words(bins: np.ndarray) -> np.ndarray:
    """Pad rows to a multiple of eight features, so that one 64-bit addition can count eight at once."""
    return (
        np.pad(bins, [(0, 0), (0, -bins.shape[1] % 8)]) if bins.shape[1] % 8 else bins
    )


class Block:
    """A block of rows for one fit, with their binned features, key hashes and group ids (``kinds``).

    ``rows`` indexes the rows to train on, ordered by group. By default all are used, each in its own group.
    With ``bundles``, each row represents one bundle, and all bundles in a group have the same size.
    """

    def __init__(
        self,
        bins: np.ndarray,
        key_hashes: np.ndarray,
        rows: np.ndarray | None = None,
        bundles: Bundles | None = None,
    ):
        self.bins = pad_to_words(bins)
        self.hashes = key_hashes
        self.kinds = np.arange(len(bins))
        self.bundles = bundles
        self.rows = self.kinds.copy() if rows is None else rows
        self._columns, self._splits = {}, {}

    def sort_into_kinds(self, group_keys: Sequence[np.ndarray]) -> np.ndarray:
        """Group rows by integer key arrays aligned with ``bins``, and return one row index per group."""
        group_keys = (
            group_keys if self.bundles is None else [*group_keys, self.bundles.sizes]
        )
        group_hashes = np.zeros(len(self.bins), np.uint64)
        for key in group_keys:
            group_hashes += key.astype(np.uint64)
            group_hashes *= np.uint64(0x9E3779B97F4A7C15)
        # The hash only makes equal rows adjacent. A collision may split a group, which does not affect any sum.
        self.rows = self.rows[
            np.argsort((group_hashes[self.rows] >> 48).astype(np.uint16), kind="stable")
        ]
        is_first = np.arange(len(self.rows)) == 0
        for key in group_keys:
            values = key.take(self.rows)
            is_first[1:] |= values[1:] != values[:-1]
        self.kinds[self.rows], self._splits = is_first.cumsum() - 1, {}
        return self.rows[is_first]

    def by_leaf(self, nodes: np.ndarray) -> dict[int, np.ndarray]:
        """Map each non-empty leaf to its rows, preserving order. Top-level splits are cached across trees."""
        rows_by_leaf = {}
        stack = [(0, 0, self.rows, self._splits)]
        node_list = nodes.tolist()
        while stack:
            node, depth, rows, split_cache = stack.pop()
            feature, threshold, left, right, _ = node_list[node]
            if not len(rows):
                continue
            if left == node:
                rows_by_leaf[node] = rows
                continue
            if (children := split_cache.get((feature, threshold))) is None:
                goes_left = self._values(feature, rows) <= int(threshold)
                children = (rows[goes_left], {}), (rows[~goes_left], {})
                if depth < _SHARED_LEVELS:
                    split_cache[feature, threshold] = children
            stack += (left, depth + 1, *children[0]), (right, depth + 1, *children[1])
        return rows_by_leaf

    def reached(self, nodes: np.ndarray) -> np.ndarray:
        """Return the leaf index for each row of ``bins``, or 0 for rows excluded from the fit."""
        leaves = np.zeros(len(self.bins), np.min_scalar_type(len(nodes)))
        for leaf, rows in self.by_leaf(nodes).items():
            leaves[rows] = leaf
        return leaves

    def _values(self, feature: int, rows: np.ndarray) -> np.ndarray:
        """Return one feature's bins for ``rows``. The column is copied and cached if many rows are requested."""
        if feature not in self._columns:
            if 8 * len(rows) < len(self.bins):
                return self.bins[:, feature][rows]
            self._columns[feature] = self.bins[:, feature].copy()
        return self._columns[feature].take(rows)


class SparseSums(NamedTuple):
    """The rows of a sparse matrix, indexed by ascending keys."""

    keys: np.ndarray
    values: np.ndarray

    def packed(self) -> bytes:
        """Serialize for the shuffle, downcasting to float32 when that is lossless."""
        downcast = self.values.astype(np.float32)
        values = downcast if np.array_equal(downcast, self.values) else self.values
        return pickle.dumps(
            (self.keys.tobytes(), values.dtype.char, values.shape, values.tobytes())
        )


def merge_sums(packed: Iterable[bytes]) -> SparseSums:
    """Sum ``SparseSums.packed`` payloads by key, in small batches to limit memory use."""
    partials = []
    for batch in batched(map(pickle.loads, packed), 16):
        partials += [
            SparseSums(np.frombuffer(keys, np.int64), np.ndarray(shape, dtype, data))
            for keys, dtype, shape, data in batch
        ]
        keys = np.unique(np.concatenate([part.keys for part in partials]))
        values = np.zeros((len(keys), partials[0].values.shape[1]))
        for part in partials:
            values[keys.searchsorted(part.keys)] += part.values
        partials = [SparseSums(keys, values)]
    return partials[0]


class GrowingTree:
    """One boosting round's tree over binned features. Its ``open_leaves`` share one depth and can still split.

    The round index seeds feature and row subsampling, so all tasks draw the same sample.
    """

    def __init__(self, settings: Boosting, round_idx: int, num_features: int):
        rng = np.random.default_rng([round_idx, 1])
        self.settings = settings
        self.columns = np.sort(
            rng.permutation(num_features)[
                : max(1, round(settings.column_share * num_features))
            ]
        )
        self.row_mixer = int(rng.integers(2**64, dtype=np.uint64)) | 1
        self.nodes = np.zeros(1, NODE_DTYPE)
        self.open_leaves = np.zeros(1, int)
        self._depth = 0
        # First and last possible bin for each open leaf and sampled feature.
        self._ranges = np.tile(
            np.uint8([[0], [NUM_BINS - 1]]), (1, 1, len(self.columns))
        )

    def cuts(self) -> np.ndarray:
        """Return split thresholds (the last bin that goes left) by open leaf, candidate and sampled feature."""
        num_intervals = max(MIN_PIECES, 2 * NUM_BINS >> self.settings.max_depth)
        first_bin, last_bin = self._ranges.astype(np.int16).transpose(1, 0, 2)[
            :, :, None
        ]
        steps = np.arange(1, num_intervals, dtype=np.int16)[:, None]
        return (
            first_bin + ((last_bin - first_bin + 1) * steps - 1) // num_intervals
        ).astype(np.uint8)

    def histograms(
        self, block: Block, terms: np.ndarray, cache: dict | None = None
    ) -> Iterator[SparseSums]:
        """Yield histograms for each batch of open leaves, keyed by leaf and term.

        Each histogram holds the sum left of every threshold, followed by the overall sum.
        ``terms`` has one row per group in the block. Trees with the same block and terms can share ``cache``,
        so that leaves they have in common are aggregated only once.
        """
        rows_by_leaf = block.by_leaf(self.nodes)
        sampled_cuts = self.cuts()
        # Aggregating all features and then dropping the unsampled ones is faster than selecting from each row.
        cuts = np.zeros((*sampled_cuts.shape[:2], block.bins.shape[1]), np.uint8)
        cuts[:, :, self.columns] = sampled_cuts
        output_indices = np.append(
            np.arange(cuts[0].size).reshape(cuts[0].shape)[:, self.columns],
            cuts[0].size,
        )
        row_sampling = self.settings.row_share < 1 and (
            self.settings.row_share,
            self.row_mixer,
        )
        config_key = self.columns.tobytes(), cuts.shape[1], row_sampling
        for leaf_batch in batched(
            enumerate(self.open_leaves.tolist()), LEAVES_PER_PART
        ):
            keys = [np.zeros(0, np.int64)]
            values = [np.zeros((0, cuts[0].size + 1))]
            for slot, leaf in leaf_batch:
                # A leaf's bin ranges determine both its rows and its thresholds.
                cache_key = config_key, self._ranges[slot].tobytes()
                if cache and cache_key in cache:
                    term_indices, sums = cache[cache_key]
                elif leaf in rows_by_leaf and len(
                    rows := self._drawn(block, rows_by_leaf[leaf])
                ):
                    starts, sizes = _runs(block.kinds.take(rows))
                    run_terms = terms.take(block.kinds.take(rows[starts]), axis=0)
                    is_active = run_terms.any(axis=0)
                    is_active[0] = True
                    (term_indices,) = is_active.nonzero()
                    sums = _compute_left_sums(
                        cuts[slot],
                        block,
                        rows,
                        sizes,
                        run_terms.take(term_indices, axis=1),
                    )
                    if (
                        cache is not None
                        and len(cache) * terms.shape[1] * cuts[0].size < _SHARED_VALUES
                    ):
                        cache[cache_key] = term_indices, sums
                else:
                    continue
                keys.append(slot << 32 | term_indices)
                values.append(sums)
            yield SparseSums(
                np.concatenate(keys),
                np.concatenate(values).take(output_indices, axis=1),
            )

    def best_splits(self, total: SparseSums) -> np.ndarray:
        """Return each leaf's best valid split as a ``SPLIT_DTYPE`` record, omitting those with too little gain."""
        settings = self.settings
        is_weight = total.keys & 0xFFFFFFFF == 0
        leaf_starts = np.flatnonzero(is_weight)
        child_sums = np.stack([total.values, total.values[:, -1:] - total.values])
        weights = child_sums[:, leaf_starts]
        child_sums[:, leaf_starts] = 0
        scores = (
            np.add.reduceat(child_sums**2, leaf_starts, axis=1)
            / (np.abs(weights) + settings.smoothing)
        ).sum(axis=0)
        gains = np.where(
            weights.min(axis=0) >= settings.min_leaf_weight, scores - scores[:, -1:], 0
        )[:, :-1]
        leaves = np.arange(len(leaf_starts))
        best_idx = gains.argmax(axis=1)
        splits = np.zeros(len(leaf_starts), SPLIT_DTYPE)
        splits["slot"], splits["gain"] = (
            total.keys[leaf_starts] >> 32,
            gains[leaves, best_idx],
        )
        candidates, splits["column"] = np.divmod(best_idx, len(self.columns))
        splits["last_left"] = self.cuts()[splits["slot"], candidates, splits["column"]]
        splits["weights"] = weights[:, leaves, best_idx].T
        return splits[
            splits["gain"]
            > settings.min_split_gain + _NEGLIGIBLE_GAIN * weights[0, :, -1]
        ]

    def deepen(self, splits: np.ndarray) -> None:
        """Apply ``splits`` and replace the open leaves with the children whose weight and depth allow another split."""
        children = len(self.nodes) + np.arange(2 * len(splits))
        nodes = np.zeros(len(self.nodes) + len(children), NODE_DTYPE)
        parents = self.open_leaves[splits["slot"]]
        nodes[: len(self.nodes)] = self.nodes
        nodes["left"][children] = nodes["right"][children] = children
        field_values = (
            self.columns[splits["column"]],
            splits["last_left"],
            children[::2],
            children[1::2],
            splits["gain"],
        )
        for name, values in zip(NODE_DTYPE.names, field_values):
            nodes[name][parents] = values
        self.nodes, self._depth = nodes, self._depth + 1

        ranges = self._ranges[splits["slot"].repeat(2)]
        left_indices = 2 * np.arange(len(splits))
        ranges[left_indices, 1, splits["column"]] = splits["last_left"]
        ranges[left_indices + 1, 0, splits["column"]] = splits["last_left"] + 1
        is_open = splits["weights"].ravel() >= 2 * self.settings.min_leaf_weight
        is_open &= self._depth < self.settings.max_depth
        self.open_leaves, self._ranges = children[is_open], ranges[is_open]

    def leaf_sums(self, block: Block, terms: np.ndarray) -> SparseSums:
        """Sum the leaf terms over the sampled rows of each leaf. ``terms`` has one row per group."""
        rows_by_leaf = block.by_leaf(self.nodes)
        sums = SparseSums(
            np.array(sorted(rows_by_leaf), np.int64),
            np.zeros((len(rows_by_leaf), terms.shape[1])),
        )
        for leaf, total in zip(*sums):
            group_ids = block.kinds.take(rows := self._drawn(block, rows_by_leaf[leaf]))
            starts, sizes = _runs(group_ids)
            if block.bundles is not None:
                sizes *= block.bundles.sizes.take(rows[starts])
            total += sizes @ terms.take(group_ids[starts], axis=0)
        return sums

    def leaf_votes(self, total: SparseSums) -> np.ndarray:
        """Compute each node's per-class output values from the merged ``leaf_sums``."""
        sums = np.zeros((len(self.nodes), total.values.shape[1]))
        sums[total.keys] = total.values
        return self.settings.leaf_votes(sums).astype(np.float32)

    def _drawn(self, block: Block, rows: np.ndarray) -> np.ndarray:
        """Filter ``rows`` to this tree's subsample."""
        if self.settings.row_share >= 1:
            return rows
        return rows[
            block.hashes.take(rows) * self.row_mixer
            <= np.uint64(self.settings.row_share * 2**64)
        ]


def _runs(group_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and lengths of runs of equal ids. A new run also starts at each multiple of ``_MAX_RUN``."""
    is_boundary = np.ones(len(group_ids) + 1, bool)
    is_boundary[1:-1] = group_ids[1:] != group_ids[:-1]
    is_boundary[::_MAX_RUN] = True
    (boundaries,) = is_boundary.nonzero()
    return boundaries[:-1], boundaries[1:] - boundaries[:-1]


def _compute_left_sums(
    cuts: np.ndarray,
    block: Block,
    rows: np.ndarray,
    sizes: np.ndarray,
    terms: np.ndarray,
) -> np.ndarray:
    """Compute the ``_sums_by_cut`` result by the cheapest method, expanding bundles only for varying features."""
    sum_fn = _sums_by_cut if len(cuts) <= _MAX_COMPARED_CUTS else _sums_by_bin
    if block.bundles is None:
        return sum_fn(cuts, block.bins, rows, sizes, terms)
    _, weights, varying_features, member_bins = block.bundles
    # Weighted terms need float64 to sum exactly.
    total = sum_fn(
        cuts,
        block.bins,
        rows,
        sizes,
        terms.astype(float) * weights[rows[sizes.cumsum() - 1], None],
    )
    member_sums = _sums_by_cut(
        cuts[:, varying_features].repeat(ROWS_PER_BUNDLE, axis=1),
        member_bins,
        rows,
        sizes,
        terms,
    )[:, :-1]
    varying_indices = (
        np.arange(0, cuts.size, cuts.shape[1])[:, None] + varying_features
    ).ravel()
    total[:, varying_indices] = member_sums.reshape(
        len(total), -1, ROWS_PER_BUNDLE
    ).sum(axis=2)
    return total


def _sums_by_cut(
    cuts: np.ndarray,
    bins: np.ndarray,
    rows: np.ndarray,
    sizes: np.ndarray,
    terms: np.ndarray,
) -> np.ndarray:
    """Sum each term over the rows left of each threshold using matrix products. The last column sums all rows.

    ``sizes`` gives the run lengths of ``rows``, and ``terms`` has one row per run.
    """
    total = np.zeros((terms.shape[1], cuts.size + 1))
    total[:, -1] = sizes @ terms
    use_run_counts = len(rows) >= _MIN_RUN * len(sizes)
    starts = sizes.cumsum() - sizes
    if not use_run_counts:
        terms = terms.repeat(sizes, axis=0)
    # Comparing arrays of the same shape is several times faster than broadcasting a short row.
    repeated_cuts = cuts[:, None].repeat(min(len(rows), _ROWS_PER_BATCH), axis=1)
    left_sums = total[:, :-1].reshape(-1, *cuts.shape).transpose(1, 0, 2)
    for start in range(0, len(rows), _ROWS_PER_BATCH):
        batch = slice(start, start + _ROWS_PER_BATCH)
        batch_bins = bins.take(rows[batch], axis=0)
        counts = batch_bins <= repeated_cuts[:, : len(batch_bins)]
        if use_run_counts:
            batch = slice(*starts.searchsorted((batch.start, batch.stop)))
            counts = np.add.reduceat(
                counts.view(np.uint64), starts[batch] - start, axis=1
            )
        left_sums += terms[batch].T @ counts.view(np.uint8).astype(terms.dtype)
    return total


def _sums_by_bin(
    cuts: np.ndarray,
    bins: np.ndarray,
    rows: np.ndarray,
    sizes: np.ndarray,
    terms: np.ndarray,
) -> np.ndarray:
    """Compute the ``_sums_by_cut`` result from cumulative bin sums, at a cost independent of the threshold count."""
    total = np.zeros((terms.shape[1], cuts.size + 1))
    for term, sums in zip(terms.T.repeat(sizes, axis=1), total):
        (nonzero_idx,) = term.nonzero()
        columns, weights = bins.take(rows[nonzero_idx], axis=0).T, term[nonzero_idx]
        cumulative = np.cumsum(
            [np.bincount(column, weights, NUM_BINS) for column in columns], axis=1
        )
        sums[:-1], sums[-1] = (
            cumulative[np.arange(len(columns)), cuts].ravel(),
            cumulative[0, -1],
        )
    return total
