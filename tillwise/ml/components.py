"""Connected components for graphs of any size and diameter."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.operators.joins import lookup
from tillwise.scratch import materialize

# Graphs are contracted until at most this many edges remain, few enough to solve in a single task.
TASK_EDGES = 2_000_000


def merge_roots(roots: np.ndarray, first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Union the given node pairs and return each node's root, the smallest node in its component."""
    roots = roots.copy()
    while (is_disjoint := roots[first] != roots[second]).any():
        first = roots[first[is_disjoint]]
        second = roots[second[is_disjoint]]
        np.minimum.at(roots, np.maximum(first, second), np.minimum(first, second))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def _solve_components_locally(edges: pa.Table) -> pa.Table:
    nodes, endpoints = np.unique(
        [edges["a"].to_numpy(), edges["b"].to_numpy()], return_inverse=True
    )
    roots = merge_roots(np.arange(len(nodes)), *endpoints.reshape(2, -1))
    return pa.table(
        {
            "graph": pa.repeat(edges["graph"][0], len(nodes)),
            "node": nodes,
            "component": nodes[roots],
        }
    )


def connected_components(edges: DataFrame, seed: int = 0) -> DataFrame:
    """Return a materialized DataFrame with the ``component`` of every ``node`` that has an edge, per ``graph``.

    ``edges`` has the columns ``graph``, ``a`` and ``b``. A component is identified by one of its nodes.
    While there are more than ``TASK_EDGES`` edges, every node is merged into its lowest-hash neighbour,
    which shrinks even a long chain by a constant factor per iteration
    (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """
    edges = materialize(
        edges.filter("a != b")
        .selectExpr("graph", "least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )
    if edges.count() <= TASK_EDGES:
        return materialize(
            edges.groupBy("graph").applyInArrow(
                _solve_components_locally, "graph int, node long, component long"
            )
        )

    lowest_hash_expr = f"if(xxhash64(a, {seed}) < xxhash64(b, {seed}), a, b) AS lowest"
    candidates = edges.selectExpr(
        "graph", "explode(array(a, b)) AS node", lowest_hash_expr
    ).groupBy("graph", "node")
    leaders_df = materialize(
        candidates.agg(F.expr(f"min_by(lowest, xxhash64(lowest, {seed})) AS leader"))
    )
    for endpoint in ("a", "b"):
        joined_df = lookup(
            edges, leaders_df.withColumnRenamed("node", endpoint), ["graph", endpoint]
        )
        edges = joined_df.drop(endpoint).withColumnRenamed("leader", endpoint)
    leader_components_df = connected_components(edges, seed + 1).withColumnRenamed(
        "node", "leader"
    )
    node_components_df = lookup(
        leaders_df, leader_components_df, ["graph", "leader"], "left"
    )
    return materialize(
        node_components_df.selectExpr(
            "graph", "node", "coalesce(component, leader) AS component"
        )
    )
