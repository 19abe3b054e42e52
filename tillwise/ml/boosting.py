"""Distributed multi-class tree boosting that trains many labels, settings and folds at once.

MLlib only supports binary boosting, trains one model at a time and runs a job per tree level, so tuning
five scores would take about half a million jobs. Here all fits share each pass over the data: tasks build
partial histograms, a shuffle aggregates them per tree node and selects the best split, and only splits and
leaf votes are collected. Rows stay in their partitions, and the trees do not depend on the partitioning.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from hashlib import sha256
from itertools import batched, chain, groupby
from math import ceil
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.concurrency import map_concurrently
from tillwise.ml.arrays import (
    PARCELS,
    unpack_matrix,
    unpack_batches,
    coalesce_batches,
    split_batches_by_key,
    freeze_worker_gc,
    pack_matrix,
    to_parcels,
)
from tillwise.ml.binning import compute_bin_edges, bin_features
from tillwise.ml.bundles import Bundles, Neighbours
from tillwise.ml.ensembles import Ensemble, FitSpec, Tree
from tillwise.ml.histograms import SPLIT_DTYPE, Block, GrowingTree, SparseSums, merge_sums, pad_to_words
from tillwise.ml.objectives import GradientBoosting
from tillwise.ml.splits import TrainingSet
from tillwise.scratch import checkpoint

# Values a task holds in memory at once, as rows * (features + votes), and the fewest rows that justify a task.
BLOCK_VALUES, MIN_BLOCK_ROWS = 16_000_000, 4_000
# The votes stored per row limit how many fits share a batch; batches below the minimum size are not split further.
VOTES_PER_ROW, MIN_BATCH_FITS = 4_096, 10
# Checkpoint the votes after this many passes that finish a tree, so each pass only replays the few newer trees.
PASSES_PER_CHECKPOINT = 12
# Maximum number of partitions whose partial sums one task merges. Beyond this, aggregation takes several levels.
FAN_IN = 128

# Small enough for the votes to stay in the CPU cache while their objective terms are computed.
_VOTES_PER_BATCH = 2**16
_LEAF_VOTES_PART = -1
_KEY_COLUMNS = ["fit", "round_no", "part"]
_SUMS_SCHEMA = "fit long, round_no long, part long, source long, sums binary"

Classes = Mapping[str, Sequence[int]]


class BoostingLearner:
    """Trains ``GradientBoosting`` and ``AdaBoost`` models on one training set."""

    def __init__(self, training: TrainingSet, partitions: int | None = None):
        self._classes = {label: training.classes(label) for label in training.class_sizes}
        self._inputs, rows, num_rows = len(training.scaling.columns), training.training_rows(), training.size()
        # Each partition shuffles sums for every open leaf, so use only as many as the cores or data size require.
        cores = rows.sparkSession.sparkContext.defaultParallelism
        waves = ceil(num_rows * self._inputs / BLOCK_VALUES / cores)
        self._partitions = partitions or max(2, min(waves * cores, 2 + num_rows // MIN_BLOCK_ROWS))
        scaling = training.pending_scaling()
        self._edges = compute_bin_edges(rows, scaling)
        self._rows = checkpoint(bin_features(rows, self._edges, self._partitions, scaling).mapInArrow(to_parcels, PARCELS))

    def fit(self, fits: Sequence[FitSpec]) -> list[Ensemble]:
        """Return one ensemble per fit, in order. A label with a single class gets no trees.

        No tree depends on a later one, so fits that differ only in ``rounds`` reuse a prefix of the longest fit.
        """

        def group_key(fit: FitSpec) -> FitSpec:
            return fit._replace(settings=replace(fit.settings, rounds=0))

        longest_fits = {group_key(fit): fit for fit in sorted(fits, key=lambda fit: fit.settings.rounds)}
        to_train = [fit for fit in longest_fits.values() if len(self._classes[fit.label]) > 1]
        # Batches run concurrently. Use more than memory requires if the partitions alone would leave cores idle.
        spark, max_classes = self._rows.sparkSession, max(map(len, self._classes.values()))
        min_batches = min(ceil(len(to_train) / MIN_BATCH_FITS), ceil(spark.sparkContext.defaultParallelism / self._partitions))
        num_batches = max(min_batches, ceil(len(to_train) * max_classes / VOTES_PER_ROW))
        batches = [to_train[i::num_batches] for i in range(min(num_batches, len(to_train)))]
        trees_by_key = dict(zip(map(group_key, chain(*batches)), chain(*map_concurrently(spark, self._boost, batches))))
        trees_per_fit = (trees_by_key.get(group_key(fit), [])[: fit.settings.rounds] for fit in fits)
        return [Ensemble(self._classes[fit.label], list(map(self._unbinned, trees))) for fit, trees in zip(fits, trees_per_fit)]

    def _unbinned(self, tree: Tree) -> Tree:
        nodes = tree.nodes.copy()
        nodes["threshold"] = self._edges[nodes["feature"], nodes["threshold"].astype(int)]
        return Tree(nodes, tree.votes)

    def _boost(self, fits: Sequence[FitSpec]) -> list[list[Tree]]:
        """Train a batch of fits, growing every unfinished tree by one level per pass over the data.

        With ``overlap``, a new tree starts on every pass, so a fit takes rounds + depth passes instead of
        rounds * depth. Splits near the root then use slightly stale residuals, but leaf votes always
        account for all earlier trees.
        """
        offsets = np.cumsum([len(self._classes[fit.label]) for fit in fits]).tolist()
        states = [_FitState(fit, self._classes[fit.label], slice(*bounds)) for fit, *bounds in zip(fits, [0, *offsets], offsets)]
        rows, finished_trees = self._rows, [[] for _ in fits]
        # A task processes one fit at a time, but holds the checkpointed votes of all fits.
        block_rows = BLOCK_VALUES // (self._inputs + max(len(state.classes) for state in states))
        while True:
            for state in states:
                state.start_tree(self._inputs)
            if not any(state.growing for state in states):
                return finished_trees
            if any(state.growing and len(state.recent) >= PASSES_PER_CHECKPOINT for state in states):
                block_rows = BLOCK_VALUES // (self._inputs + offsets[-1])
                rows = _store_votes(rows, block_rows, states)
            results = sorted(_run_boosting_pass(rows, self._partitions, block_rows, states).collect())
            for (index, round_no), parts in groupby(results, key=itemgetter(0, 1)):
                finished_trees[index] += states[index].advance(round_no, b"".join(part[-1] for part in parts))


@dataclass
class _FitState:
    """Training state of one fit.

    ``columns`` is its slice of the checkpointed votes, ``recent`` holds the trees finished since the
    last checkpoint, and ``growing`` holds the unfinished trees by round.
    """

    fit: FitSpec
    classes: Sequence[int]
    columns: slice
    finished: int = 0
    recent: list[Tree] = field(default_factory=list)
    growing: dict[int, GrowingTree] = field(default_factory=dict)
    digest: bytes = b""

    def standing(self) -> tuple:
        """Return a key shared by fits with the same rows and finished trees, and hence the same objective terms."""
        return self.fit.label, self.fit.held_out, type(self.fit.settings), self.digest

    def start_tree(self, num_features: int) -> None:
        """Start the next round's tree if one is due."""
        settings, next_round = self.fit.settings, self.finished + len(self.growing)
        if next_round < settings.rounds and (settings.overlap or not self.growing):
            self.growing[next_round] = GrowingTree(settings, next_round, num_features)

    def advance(self, round_no: int, payload: bytes) -> list[Tree]:
        """Apply a pass's splits or leaf votes to one tree. Return ``[tree]`` if it is now finished, else ``[]``."""
        if len(self.growing[round_no].open_leaves):
            self.growing[round_no].deepen(np.frombuffer(payload, SPLIT_DTYPE))
            return []
        self.finished += 1
        votes = np.frombuffer(payload, np.float32).reshape(-1, len(self.classes))
        self.recent.append(Tree(self.growing.pop(round_no).nodes, votes))
        self.digest = sha256(self.digest + self.recent[-1].nodes.tobytes() + payload).digest()
        return self.recent[-1:]

    def votes(self, bins: np.ndarray, stored_votes: np.ndarray | None) -> np.ndarray:
        """Sum the votes of all finished trees, starting from this fit's checkpointed votes, if any."""
        votes = np.zeros((len(bins), len(self.classes)), np.float32) if stored_votes is None else stored_votes.copy()
        block = Block(bins, np.zeros(len(bins), np.uint64))
        for nodes, leaf_votes in self.recent:
            votes += leaf_votes.take(block.reached(nodes), axis=0)
        return votes

    def sums(
        self,
        rows: pa.Table,
        bins: np.ndarray,
        stored_votes: np.ndarray | None,
        cache: list | None = None,
        bundles: Bundles | None = None,
    ) -> Iterator[tuple[int, int, SparseSums]]:
        """Yield ``(round_no, part, partial sums)`` for the unfinished trees, excluding the held-out fold.

        Fits with the same ``standing()`` key can share one ``cache`` list, which the first call populates.
        """
        label, _, held_out = self.fit
        cache = [] if cache is None else cache
        if not cache:
            selection = slice(None) if bundles is None else bundles.firsts
            train_indices = None if held_out is None else np.flatnonzero(rows[f"fold_{label}"].to_numpy()[selection] != held_out)
            block = Block(bins[selection], rows["hash"].to_numpy().view(np.uint64)[selection], train_indices, bundles)
            votes = None if stored_votes is None else stored_votes[selection, self.columns]
            cache += block, *self._terms_by_kind(block, rows[label].to_numpy()[selection], votes), {}
        block, split_terms, leaf_terms, histogram_cache = cache
        for round_no, tree in self.growing.items():
            if len(tree.open_leaves):
                parts = enumerate(tree.histograms(block, split_terms, histogram_cache))
                yield from ((round_no, part, sums) for part, sums in parts)
            elif round_no == self.finished:
                yield round_no, _LEAF_VOTES_PART, tree.leaf_sums(block, leaf_terms)

    def _terms_by_kind(self, block: Block, labels: np.ndarray, stored_votes: np.ndarray | None) -> list[np.ndarray]:
        """Group the block's rows by label and votes, and return each group's split and leaf terms."""
        leaves_per_tree = [block.reached(tree.nodes) for tree in self.recent]
        vote_keys = () if stored_votes is None else stored_votes.T.copy().view(np.uint32)
        representatives = block.sort_into_kinds([labels, *vote_keys, *leaves_per_tree])

        def compute_terms(indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            shape = len(indices), len(self.classes)
            votes = np.zeros(shape, np.float32) if stored_votes is None else stored_votes[indices]
            for tree, leaves in zip(self.recent, leaves_per_tree):
                votes += tree.votes.take(leaves[indices], axis=0)
            return self.fit.settings.terms(votes, np.searchsorted(self.classes, labels[indices]))

        chunks = np.array_split(representatives, 1 + len(representatives) * len(self.classes) // _VOTES_PER_BATCH)
        return [np.concatenate(arrays) for arrays in zip(*map(compute_terms, chunks))]


def _unpack_rows(rows: pa.Table) -> tuple[np.ndarray, np.ndarray | None]:
    stored_votes = unpack_matrix(rows["votes"], np.float32) if "votes" in rows.column_names else None
    return pad_to_words(unpack_matrix(rows["bins"], np.uint8)), stored_votes


def _select_bundles(
    neighbours: Neighbours | None, rows: pa.Table, stored_votes: np.ndarray | None, states: Sequence[_FitState]
) -> Bundles | None:
    """Return row bundles that are valid for all the given fits, which must share a ``standing()`` key.

    Returns None if any fit subsamples rows, or has unquantised terms that would round differently when bundled.
    """
    fit_settings = [state.fit.settings for state in states]
    if neighbours is None or not all(isinstance(s, GradientBoosting) and s.row_share >= 1 for s in fit_settings):
        return None
    label, _, held_out = states[0].fit
    key_columns = [rows[name].to_numpy() for name in ([label] if held_out is None else [label, f"fold_{label}"])]
    votes = () if stored_votes is None else stored_votes[:, states[0].columns].T.copy()
    trees = chain(states[0].recent, *(state.growing.values() for state in states))
    return neighbours.bundles([*key_columns, *votes], [tree.nodes for tree in trees])


def _store_votes(rows: DataFrame, block_rows: int, states: Sequence[_FitState]) -> DataFrame:
    """Checkpoint the rows with the votes of all finished trees, then clear each state's ``recent`` trees."""

    def add_votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in coalesce_batches(unpack_batches(batches), block_rows):
            bins, stored_votes = _unpack_rows(table)
            votes = [state.votes(bins, None if stored_votes is None else stored_votes[:, state.columns]) for state in states]
            base_table = table if stored_votes is None else table.drop_columns("votes")
            yield from to_parcels(base_table.append_column("votes", pack_matrix(np.hstack(votes))).to_batches())

    checkpointed_df = checkpoint(rows.mapInArrow(add_votes, PARCELS))
    for state in states:
        state.recent = []
    return checkpointed_df


def _run_boosting_pass(rows: DataFrame, partitions: int, block_rows: int, states: Sequence[_FitState]) -> DataFrame:
    """Compute the best split of every open leaf, and the leaf votes of each fit's oldest tree once fully grown.

    Tasks are stateless between passes, so they are safe to retry.
    """
    growing_trees, fit_groups = [state.growing for state in states], {}
    for index, state in enumerate(states):
        if state.growing:
            fit_groups.setdefault(state.standing(), []).append(index)

    def compute_partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        freeze_worker_gc()
        for table in coalesce_batches(unpack_batches(batches), block_rows):
            bins, stored_votes = _unpack_rows(table)
            neighbours = Neighbours.among(bins)
            for indices in fit_groups.values():
                cache, bundles = [], _select_bundles(neighbours, table, stored_votes, [states[index] for index in indices])
                for index in indices:
                    partials = states[index].sums(table, bins, stored_votes, cache, bundles)
                    yield _to_record_batch([(index, round_no, part, 0, sums.packed()) for round_no, part, sums in partials])

    def finalize_part(index: int, round_no: int, part: int, total: SparseSums) -> bytes:
        tree = growing_trees[index][round_no]
        return (tree.leaf_votes(total) if part == _LEAF_VOTES_PART else tree.best_splits(total)).tobytes()

    sums_df = rows.mapInArrow(compute_partial_sums, _SUMS_SCHEMA).withColumn("source", F.spark_partition_id())
    num_sources = partitions
    while num_sources > FAN_IN:
        sums_df, num_sources = _tree_aggregate_sums(sums_df, partitions, lambda *args: args[-1].packed()), ceil(num_sources / FAN_IN)
    return _tree_aggregate_sums(sums_df, ceil(partitions / 2), finalize_part)


def _tree_aggregate_sums(sums_df: DataFrame, num_tasks: int, finalize: Callable[[int, int, int, SparseSums], bytes]) -> DataFrame:
    """Merge each tree part's partial sums in groups of ``FAN_IN`` sources and apply ``finalize`` to each total."""
    keys = [*_KEY_COLUMNS, "source"]

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        freeze_worker_gc()
        groups = groupby(split_batches_by_key(batches, keys), key=itemgetter(0))
        totals = ((key, merge_sums(packed for _, run in runs for packed in run["sums"].to_pylist())) for key, runs in groups)
        yield from map(_to_record_batch, batched(((*key, finalize(*key[:-1], total)) for key, total in totals), 64))

    shuffled_df = sums_df.withColumn("source", F.expr(f"source div {FAN_IN}")).repartition(num_tasks, *keys)
    return shuffled_df.sortWithinPartitions(*keys).mapInArrow(merge_partition, _SUMS_SCHEMA)


def _to_record_batch(rows: Sequence[tuple]) -> pa.RecordBatch:
    *keys, sums = zip(*rows)
    return pa.record_batch([*map(np.array, keys), pa.array(sums, pa.binary())], [*_KEY_COLUMNS, "source", "sums"])
