"""Connected components using alternating large-star and small-star operations.

Implements the algorithm of Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). It
converges in a logarithmic number of iterations even for long chains, and never increases the edge count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from feedmart.operators.frames import aggregate, project
from feedmart.operators.lookups import lookup_join
from feedmart.sources.scratch import ScratchDir


def connected_components(
    pairs: DataFrame, src: str, dst: str, scratch: ScratchDir
) -> DataFrame:
    """Return one row per ``node`` connected to another node, with its component's minimum node as ``component``."""
    edges = project(
        pairs.filter(f"{src} != {dst}"),
        high=f"greatest({src}, {dst})",
        low=f"least({src}, {dst})",
    )
    edges = scratch.materialize(edges.distinct())
    while not _has_converged(edges):
        edges = scratch.materialize(_small_star(_large_star(edges)))
    roots = project(edges, node="low", component="low").distinct()
    return project(edges, node="high", component="low").unionByName(roots)


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return aggregate(edges, ["high"], lowest="min(low)")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    return project(
        lookup_join(edges, min_neighbours, ["low"]), "high", low="coalesce(lowest, low)"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    joined_df = lookup_join(edges, _min_neighbours(edges), ["high"])
    return project(
        joined_df, high="IF(low = lowest, high, low)", low="lowest"
    ).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_leaf)")
    nodes = aggregate(
        endpoints, ["node"], is_leaf="bool_or(is_leaf)", degree="count(*)"
    )
    return nodes.filter("is_leaf AND degree > 1").isEmpty()
