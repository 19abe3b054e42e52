"""Tests for clustering against brute-force pairwise NumPy reference implementations."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.compare import run_reference_sql
from tillwise.ml import components
from tillwise.plans.clusters_sql import STANDARDIZED_VECTORS

KEY_COLUMNS = ["customer_id", "snapshot_date"]


def pairwise_distances(points: np.ndarray, other_points: np.ndarray) -> np.ndarray:
    return np.array([np.linalg.norm(other_points - point, axis=1) for point in points])


def reference_dbscan(
    distances: np.ndarray, radius: float
) -> tuple[np.ndarray, np.ndarray]:
    is_neighbour = distances <= radius
    is_core = is_neighbour.sum(axis=1) >= 5
    labels = np.full(len(distances), -1)
    for seed_idx in np.flatnonzero(is_core):
        if labels[seed_idx] < 0:
            cluster_id = labels.max() + 1
            frontier = np.arange(len(distances)) == seed_idx
            while frontier.any():
                labels[frontier] = cluster_id
                frontier = is_neighbour[frontier & is_core].any(axis=0) & (labels < 0)
    return labels, is_core


def reference_silhouette(distances: np.ndarray, labels: np.ndarray) -> float | None:
    clusters, cluster_idx, sizes = np.unique(
        labels, return_inverse=True, return_counts=True
    )
    if len(clusters) < 2:
        return None
    membership = np.eye(len(clusters))[cluster_idx]
    distance_sums = distances @ membership
    intra = (distance_sums * membership).sum(axis=1) / np.maximum(
        sizes[cluster_idx] - 1, 1
    )
    inter = np.where(membership, np.inf, distance_sums / sizes).min(axis=1)
    return np.mean(
        (sizes[cluster_idx] > 1)
        * (inter - intra)
        / np.maximum(np.maximum(intra, inter), 1e-300)
    )


def best_inertia(vectors: np.ndarray, k: int) -> float:
    """Return the lowest inertia across ten converged k-means++ runs."""
    rng, inertias = np.random.default_rng(0), []
    for _ in range(10):
        centres = vectors[rng.integers(len(vectors), size=1)]
        while len(centres) < k:
            costs = pairwise_distances(centres, vectors).min(axis=0) ** 2
            centres = np.vstack([centres, rng.choice(vectors, p=costs / costs.sum())])
        labels = None
        while not np.array_equal(
            labels,
            labels := ((centres**2).sum(axis=1) - 2 * vectors @ centres.T).argmin(
                axis=1
            ),
        ):
            centres = np.array(
                [vectors[labels == label].mean(axis=0) for label in np.unique(labels)]
            )
        inertias.append((pairwise_distances(centres, vectors).min(axis=0) ** 2).sum())
    return min(inertias)


def to_sorted_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas().sort_values(KEY_COLUMNS, ignore_index=True)


class Panel:
    def __init__(self, data_dir: str):
        self.data_dir = data_dir
        self.rows = pd.read_parquet(f"{data_dir}/customer_panel.parquet").sort_values(
            KEY_COLUMNS, ignore_index=True
        )
        self.vectors = np.stack(
            run_reference_sql(STANDARDIZED_VECTORS, data_dir)
            .to_pandas()
            .sort_values(KEY_COLUMNS)
            .vector
        )
        self.apart = pairwise_distances(self.vectors, self.vectors)


@pytest.fixture(scope="module", params=["medium_dir", "awkward_dir"])
def panel(request) -> Panel:
    return Panel(request.getfixturevalue(request.param))


def assert_profiles(profiles_df, panel: Panel, labels: np.ndarray) -> None:
    groups = {
        str(label): pdf for label, pdf in panel.rows.groupby(labels) if len(pdf) > 25
    } | {"all": panel.rows}
    actual = profiles_df.collect()
    assert len(actual) == 111 * len(groups)
    for cluster, feature, row_count, mean in actual:
        values = np.nan_to_num(groups[cluster][feature], posinf=0, neginf=0)
        assert (row_count, mean) == (
            len(values),
            pytest.approx(values.mean(), abs=1e-9),
        )


@given(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19)), min_size=1))
def test_merge_roots_returns_lowest_reachable_node(edges):
    src, dst = np.array(edges).T
    adjacency = np.eye(20, dtype=bool)
    adjacency[src, dst] = adjacency[dst, src] = True
    expected = np.linalg.matrix_power(adjacency, 20).argmax(axis=1)
    assert components.merge_roots(np.arange(20), src, dst).tolist() == expected.tolist()


def test_graph_contraction_preserves_connected_components(spark, monkeypatch):
    monkeypatch.setattr(components, "TASK_EDGES", 60)
    chain_edges_df = (
        spark.range(300)
        .where("id % 100 != 99")
        .selectExpr("0 AS graph", "id AS a", "id + 1 AS b")
    )
    star_edges_df = spark.range(1, 300).selectExpr("1 AS graph", "0L AS a", "id AS b")
    components_pdf = components.connected_components(
        chain_edges_df.union(star_edges_df)
    ).toPandas()
    stats = components_pdf.groupby(["graph", "component"]).node.agg(
        ["min", "max", "size"]
    )
    assert sorted(stats.to_numpy().tolist()) == [
        [0, 99, 100],
        [0, 299, 300],
        [100, 199, 100],
        [200, 299, 100],
    ]
