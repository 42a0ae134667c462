"""Connected components, computed in memory within a task or over a DataFrame of edges."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerrank.functions.sql import aggregate
from peerrank.operators.joins import salted_join
from peerrank.runtime import materialize, max_group_rows


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` to its `root`, the smallest node in its component. Roots have no row.

    Each edge points from a `node` to a smaller `target`. Large-star and small-star steps alternate
    (Kiveris et al., 2014), so even a long chain takes a logarithmic number of steps. The edge count
    never grows, and no task has to hold all neighbours of a high-degree node.
    """
    edges = materialize(edges.select("node", "target"), "links")
    n_edges = n_changed = edges.count()
    while n_changed:
        # Large star: redirect each edge to the smallest target of its current target.
        large_star = _with_smallest_target(edges, "target", n_edges).selectExpr(
            "node", "coalesce(best, target) AS target", "best IS NOT NULL AS changed"
        )
        large_star = materialize(
            aggregate(large_star, ["node", "target"], changed="max(changed)"), "links"
        )

        # Small star: keep each node's smallest target and connect its other targets to that one.
        small_star = _with_smallest_target(large_star, "node", n_edges).selectExpr(
            "IF(target = best, node, target)", "best", "changed OR target != best"
        )
        edges = materialize(small_star.toDF("node", "target", "changed"), "links")
        n_edges, n_changed = aggregate(
            edges, n="count(*)", changed="count_if(changed)"
        ).first()
    return edges.selectExpr("node", "target AS root")


def find_component_roots(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Map nodes 0 to `n_nodes - 1` to the smallest node reachable via the `left`-`right` edges."""
    root = np.arange(n_nodes)
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(root, grandparent := root[root]):
            root = grandparent
        is_unmerged = root[left] != root[right]
        left = root[left[is_unmerged]]
        right = root[right[is_unmerged]]
    return root


def _with_smallest_target(edges: DataFrame, join_key: str, n_edges: int) -> DataFrame:
    """Add `best`, the smallest target of each edge's `join_key` node. The key may be skewed."""
    min_targets = aggregate(edges, ["node"], best="min(target)").toDF(join_key, "best")
    if n_edges <= max_group_rows(edges.sparkSession):
        return edges.join(F.broadcast(min_targets), join_key, "left")
    return salted_join(edges, min_targets, [join_key], "left")
