"""Connected components of an undirected graph, using alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The
edge count never grows, and the number of iterations is logarithmic in the longest path length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from starloom.functions.expressions import alias_columns
from starloom.operators.joins import lookup
from starloom.session import restage, stage


def connected_components(edges: DataFrame, src: str, dst: str) -> DataFrame:
    """Return ``(node, root)``, where ``root`` is the minimum node in the component.

    Roots and isolated nodes, including those with only self-loops, are omitted.
    """
    directed_edges = stage(
        edges.where(f"{src} != {dst}")
        .select(
            *alias_columns(node=f"greatest({src}, {dst})", root=f"least({src}, {dst})")
        )
        .distinct()
    )
    while not _is_star_forest(directed_edges):
        directed_edges = restage(
            directed_edges, lambda df: _small_star(_large_star(df))
        )
    return directed_edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that each node is either only a root or a leaf with exactly one outgoing edge."""
    endpoints = edges.selectExpr("stack(2, node, 1, root, 0) AS (member, owned)")
    degrees = endpoints.groupBy("member").agg(
        *alias_columns(owned="sum(owned)", links="count(*)")
    )
    return degrees.where("owned > 0 AND links > 1").isEmpty()


def _min_root_per_node(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(*alias_columns(least_root="min(root)"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to its root's own minimum root, if there is one."""
    min_roots = _min_root_per_node(edges).withColumnRenamed("node", "root")
    joined = lookup(edges, min_roots, ["root"])
    return joined.select(
        "node", *alias_columns(root="coalesce(least_root, root)")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all of its other roots to its minimum root."""
    joined = lookup(edges, _min_root_per_node(edges), ["node"])
    return joined.select(
        *alias_columns(node="if(root = least_root, node, root)", root="least_root")
    ).distinct()
