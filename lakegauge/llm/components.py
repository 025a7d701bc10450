"""Distributed connected components for graphs too large for a single task or the driver."""

import numpy as np
from pyspark.sql import DataFrame

from lakegauge.functions.expressions import alias_columns
from lakegauge.operators.joins import StoredPartners
from lakegauge.sources.scratch import materialize


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its connected component.

    ``edges`` has the columns ``node`` and ``other``, with ``other < node``. In each iteration, a node takes its
    smallest neighbour as its parent. That edge is shortcut to the grandparent, and the node's other edges are rewired
    to the parents of their endpoints (Liu and Tarjan, "Simple Concurrent Labeling Algorithms for Connected Components",
    2019). The edge count never grows, and a chain's length halves per iteration. Large components are only aggregated
    or joined, never collected in one place.
    """
    edges = materialize(edges.select("node", "other"))
    while True:
        parents = StoredPartners.of(
            edges.groupBy(*alias_columns(child="node")).agg(
                *alias_columns(parent="min(other)")
            ),
            ["child"],
        )
        with_node_parent = parents.join(edges.selectExpr("node AS child", "other"))
        with_both_parents = parents.join(
            with_node_parent.selectExpr(
                "child AS node", "parent AS node_parent", "other AS child"
            ),
            "left",
        )
        rewired_edges = with_both_parents.select(
            *alias_columns(
                one_end="if(child = node_parent, node, node_parent)",
                other_end="nvl(parent, child)",
                has_moved="child != node_parent OR parent IS NOT NULL",
            )
        )
        edges = materialize(
            rewired_edges.filter("one_end != other_end")
            .groupBy(
                *alias_columns(
                    node="greatest(one_end, other_end)",
                    other="least(one_end, other_end)",
                )
            )
            .agg(*alias_columns(has_moved="max(has_moved)"))
        )
        if edges.filter("has_moved").isEmpty():
            return edges.select("node", *alias_columns(root="other"))


def reduce_to_spanning_edges(edges: np.ndarray) -> np.ndarray:
    """Reduce one task's edges, a 2 x N array, to one edge from each node to the smallest node in its component.

    Connectivity is preserved, but a dense component yields one edge per node rather than one per pair.
    """
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(edges.shape)
    roots = np.arange(len(nodes))
    while (roots[endpoints[0]] != roots[endpoints[1]]).any():
        np.minimum.at(roots, roots[endpoints].max(axis=0), roots[endpoints].min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return np.array([nodes, nodes[roots]])[:, nodes != nodes[roots]]
