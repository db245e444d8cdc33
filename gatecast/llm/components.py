"""Connected components of a graph with 64-bit integer node ids."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr, inline, lit, struct, xxhash64

from gatecast.operators.lookups import join_lookup
from gatecast.sources.scratch import materialize


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each connected ``node`` to ``leader``, the representative of its component.

    ``input_edges`` has the columns ``node`` and ``other``. The graph is contracted until no edges
    remain: each node is relabelled to the highest-degree node among itself and its neighbours, with
    ties broken by a hash that is reseeded every iteration. Hubs and dense clusters collapse
    immediately, and paths shrink by a constant factor. Each iteration uses only aggregations and
    joins, so no task holds a node's adjacency list in memory.
    """
    both_directions = inline(
        expr("array((node, other), (other as node, node as other))")
    )
    edges = materialize(
        input_edges.select(both_directions).filter("node != other").distinct()
    )
    mappings = []
    while not edges.isEmpty():
        mappings.append(materialize(_select_representatives(edges, seed=len(mappings))))
        relabelled = _relabel_nodes(
            _relabel_nodes(edges, "node", mappings[-1]), "other", mappings[-1]
        )
        edges = materialize(relabelled.filter("node != other").distinct())

    components = mappings.pop() if mappings else edges.toDF("node", "leader")
    while mappings:
        components = _relabel_nodes(mappings.pop(), "leader", components)
    return components


def spanning_edges(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce the edges to one per non-root node, pointing to the smallest node in its component."""
    nodes, endpoints = np.unique(np.stack([left, right]), return_inverse=True)
    roots = np.arange(len(nodes))
    while (roots[endpoints[0]] != roots[endpoints[1]]).any():
        np.minimum.at(roots, roots[endpoints].max(axis=0), roots[endpoints].min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    non_root_mask = roots != np.arange(len(nodes))
    return nodes[non_root_mask], nodes[roots[non_root_mask]]


def _select_representatives(edges: DataFrame, seed: int) -> DataFrame:
    priority = struct(count("*"), xxhash64("other", lit(seed)), "other")
    priorities = edges.groupBy("other").agg(priority.alias("standing"))
    neighbours = join_lookup(edges, priorities, ["other"], "inner").select(
        "node", "standing"
    )
    candidates = neighbours.union(priorities)
    return candidates.groupBy("node").agg(F.max("standing")["other"].alias("leader"))


def _relabel_nodes(df: DataFrame, column: str, mapping_df: DataFrame) -> DataFrame:
    joined_df = df.join(mapping_df.toDF(column, "new_name"), column, "left")
    return joined_df.withColumn(column, coalesce("new_name", column)).select(
        *df.columns
    )
