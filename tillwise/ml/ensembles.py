"""Fitted tree ensembles. Forests and boosted trees share one representation for prediction, validation and storage."""

from collections.abc import Hashable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.ml.arrays import to_matrix
from tillwise.ml.inputs import Scaling

# A row goes left if its feature value is <= the threshold. A leaf's left and right children point to itself.
NODE_DTYPE = np.dtype(
    [
        ("feature", "i4"),
        ("threshold", "f8"),
        ("left", "i4"),
        ("right", "i4"),
        ("gain", "f8"),
    ]
)


def reached_nodes(nodes: np.ndarray, inputs: np.ndarray) -> np.ndarray:
    """Return the index of the leaf that each row of ``inputs`` reaches."""
    feature = nodes["feature"].astype(np.intp)
    threshold = nodes["threshold"].copy()
    children = np.column_stack([nodes["right"], nodes["left"]]).astype(np.intp).ravel()
    is_internal = nodes["left"] != np.arange(len(nodes))
    values = inputs.ravel()
    node_ids = children.take((inputs[:, feature[0]] <= threshold[0]).view(np.uint8))
    active_rows = np.flatnonzero(is_internal.take(node_ids))
    while len(active_rows):
        current = node_ids.take(active_rows)
        goes_left = values.take(
            active_rows * inputs.shape[1] + feature.take(current)
        ) <= threshold.take(current)
        node_ids[active_rows] = child_ids = children.take(2 * current + goes_left)
        active_rows = active_rows[is_internal.take(child_ids)]
    return node_ids


class Tree(NamedTuple):
    """A decision tree: its nodes, root first, and each leaf's per-class votes."""

    nodes: np.ndarray
    votes: np.ndarray


def sum_votes(
    trees: Sequence[Tree], inputs: np.ndarray, num_classes: int
) -> np.ndarray:
    """Sum the votes of all trees per row and class."""
    total = np.zeros((len(inputs), num_classes), np.float32)
    for nodes, votes in trees:
        total += votes.take(reached_nodes(nodes, inputs), axis=0)
    return total


@dataclass(frozen=True)
class Ensemble:
    """Trees that vote on the classes seen in training. An ensemble with no trees predicts the first class.

    For pruned trees, ``uncut`` may hold the unpruned nodes. Each node below a pruning point must then
    have the same votes as that point.
    """

    classes: Sequence[int]
    trees: Sequence[Tree] = ()
    uncut: Sequence[np.ndarray] = ()

    def predict(self, inputs: np.ndarray) -> np.ndarray:
        """Return the class with the most votes for each row."""
        return np.asarray(self.classes, np.int32)[
            sum_votes(self.trees, inputs, len(self.classes)).argmax(axis=1)
        ]

    def importances(self, inputs: int) -> np.ndarray:
        """Return each feature's fraction of the total split gain, or all zeros if there are no splits."""
        gains = sum(
            (
                np.bincount(nodes["feature"], nodes["gain"], inputs)
                for nodes, _ in self.trees
            ),
            np.zeros(inputs),
        )
        return gains / (gains.sum() or 1)


def predict_each(
    ensembles: Sequence[Ensemble], inputs: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield each ensemble's predictions, traversing a tree only once for all ensembles pruned from it."""
    leaf_cache = {}
    for ensemble in ensembles:
        if not ensemble.uncut:
            yield ensemble.predict(inputs)
            continue
        total = np.zeros((len(inputs), len(ensemble.classes)), np.float32)
        for nodes, tree in zip(ensemble.uncut, ensemble.trees):
            if id(nodes) not in leaf_cache:
                leaf_cache[id(nodes)] = reached_nodes(nodes, inputs)
            total += tree.votes.take(leaf_cache[id(nodes)], axis=0)
        yield np.asarray(ensemble.classes, np.int32)[total.argmax(axis=1)]


class FitSpec(NamedTuple):
    """A model to train: its label, hyperparameters and optional held-out fold."""

    label: str
    settings: Hashable
    held_out: int | None = None


class Learner(Protocol):
    """Trains models on one training set. Requesting many fits in one call lets them share computation."""

    def fit(self, fits: Sequence[FitSpec]) -> list[Ensemble]:
        """Return one ensemble per fit, in order."""


def with_predictions(
    df: DataFrame, ensembles: Mapping[str, Ensemble], scaling: Scaling | None = None
) -> DataFrame:
    """Replace ``vector`` with one predicted-class column per ensemble, named after its key.

    If ``scaling`` is given, ``raw`` is read and replaced instead, and is standardised batch by batch.
    """
    ensembles, input_col = dict(ensembles), "raw" if scaling else "vector"

    @F.arrow_udf(", ".join(f"{name} int" for name in ensembles))
    def predict(vectors: pa.Array) -> pa.Array:
        inputs = (
            scaling.standardised(to_matrix(vectors)) if scaling else to_matrix(vectors)
        )
        return pa.StructArray.from_arrays(
            [ensemble.predict(inputs) for ensemble in ensembles.values()],
            list(ensembles),
        )

    return (
        df.withColumn("predicted", predict(input_col))
        .select("*", "predicted.*")
        .drop("predicted", "vector", input_col)
    )
