"""Random forests and bagged trees, trained with MLlib."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from tillwise.concurrency import map_concurrently
from tillwise.ml.arrays import split_batches_by_key, to_matrix
from tillwise.ml.ensembles import NODE_DTYPE, Ensemble, FitSpec, Tree
from tillwise.ml.splits import TrainingSet
from tillwise.scratch import new_scratch_path


@dataclass(frozen=True)
class Forest:
    """Hyperparameters for trees trained on bootstrap samples.

    ``max_features`` ('log2', 'sqrt' or 'all') sets how many features are considered per split.
    """

    trees: int = 30
    max_depth: int = 9
    max_features: str = "sqrt"
    min_split: int = 2


BAGGED_TREES = Forest(trees=5, max_depth=10, max_features="all")
FOREST_GRID = {
    "max_depth": (6, 7, 8, 9),
    "max_features": ("log2", "sqrt"),
    "min_split": (2, 3, 4),
}


class ForestLearner:
    """Trains forests, sharing one across all settings that differ only in ``max_depth`` or ``min_split``.

    Both are stopping criteria, so the smaller forests can be derived by pruning the largest one.
    The default grid therefore needs 2 fits per fold instead of 24.
    """

    def __init__(self, training: TrainingSet, seed: int = 0):
        self.training = training
        self.seed = seed

    def fit(self, fits: Sequence[FitSpec]) -> list[Ensemble]:
        """Return one forest per fit, in order."""

        def group_key(fit: FitSpec) -> tuple:
            return (
                fit.label,
                fit.held_out,
                fit.settings.trees,
                fit.settings.max_features,
            )

        deepest_fits = {
            group_key(fit): fit
            for fit in sorted(fits, key=lambda fit: fit.settings.max_depth)
        }
        forests = dict(
            zip(
                deepest_fits,
                map_concurrently(
                    self.training.rows.sparkSession, self._grow, deepest_fits.values()
                ),
            )
        )
        return [
            Ensemble(
                self.training.classes(fit.label),
                [_prune_tree(*tree, fit.settings) for tree in forests[group_key(fit)]],
                [tree.nodes for tree, _ in forests[group_key(fit)]],
            )
            for fit in fits
        ]

    def _grow(self, fit: FitSpec) -> list[tuple[Tree, np.ndarray]]:
        """Train one forest and return each tree with its row count per node."""
        classes = self.training.classes(fit.label)
        if len(classes) < 2:
            return []
        train_df = self.training.training_rows()
        if fit.held_out is not None:
            train_df = train_df.filter(f"fold_{fit.label} != {fit.held_out}")
        class_index = F.expr(
            f"double(array_position(array({', '.join(map(str, classes))}), {fit.label}) - 1)"
        )
        label_col = class_index.alias(
            "label", metadata={"ml_attr": {"type": "nominal", "num_vals": len(classes)}}
        )
        classifier = RandomForestClassifier(
            numTrees=fit.settings.trees,
            maxDepth=fit.settings.max_depth,
            featureSubsetStrategy=fit.settings.max_features,
            seed=self.seed,
        )
        # Saving the model is the only way to get a table of internal nodes and their class counts from MLlib.
        path = new_scratch_path(train_df.sparkSession, "forest")
        classifier.fit(
            train_df.select(label_col, array_to_vector("vector").alias("features"))
        ).save(path)
        nodes_df = train_df.sparkSession.read.parquet(f"{path}/data").select(
            "treeID", "nodeData.*", "nodeData.split.*"
        )
        node_table = (
            nodes_df.toArrow()
            .sort_by([("treeID", "ascending"), ("id", "ascending")])
            .combine_chunks()
        )
        return [
            (_to_tree(nodes), nodes["rawCount"].to_numpy())
            for _, nodes in split_batches_by_key(node_table.to_batches(), ["treeID"])
        ]


def _to_tree(node_data: pa.RecordBatch) -> Tree:
    counts = to_matrix(node_data["impurityStats"])
    weights = counts.sum(axis=1)
    is_internal = node_data["leftChild"].to_numpy() >= 0
    nodes = np.zeros(len(node_data), NODE_DTYPE)
    nodes["left"], nodes["right"] = (
        np.where(is_internal, node_data[child], node_data["id"])
        for child in ("leftChild", "rightChild")
    )
    nodes["feature"] = np.where(is_internal, node_data["featureIndex"], 0)
    nodes["threshold"][is_internal] = (
        node_data["leftCategoriesOrThreshold"].flatten().to_numpy()
    )
    nodes["gain"] = np.where(is_internal, node_data["gain"].to_numpy() * weights, 0)
    return Tree(nodes, (counts / np.maximum(weights, 1)[:, None]).astype(np.float32))


def _prune_tree(tree: Tree, node_sizes: np.ndarray, settings: Forest) -> Tree:
    """Prune the tree at ``max_depth`` and at nodes with fewer than ``min_split`` rows.

    Nodes below a new leaf inherit its votes.
    """
    nodes = tree.nodes.copy()
    is_internal = np.zeros(len(nodes), bool)
    level = np.array([0])
    for _ in range(settings.max_depth):
        level = level[
            (node_sizes[level] >= settings.min_split) & (nodes["left"][level] != level)
        ]
        is_internal[level] = True
        level = np.concatenate([nodes["left"][level], nodes["right"][level]])
    leaves = np.flatnonzero(~is_internal)
    nodes["left"][leaves] = nodes["right"][leaves] = leaves
    nodes["gain"][leaves] = 0
    votes = tree.votes.copy()
    level = np.array([0])
    left = tree.nodes["left"]
    right = tree.nodes["right"]
    while len(level := level[left[level] != level]):
        pruned = level[~is_internal[level]]
        votes[left[pruned]] = votes[right[pruned]] = votes[pruned]
        level = np.concatenate([left[level], right[level]])
    return Tree(nodes, votes)
