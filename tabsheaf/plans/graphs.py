"""Chain traversal and connected components, with an iteration count logarithmic in the path length."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabsheaf.plans.joins import lookup_join, with_group_totals
from tabsheaf.plans.scratch import materialize, release


def find_terminal_nodes(edges: DataFrame) -> DataFrame:
    """Follow `(node, next)` edges to a node whose `next` is null, and return `(node, end, steps)`.

    Every non-null `next` must exist as a node. `end` and `steps` are null if the path reaches a cycle.
    Each iteration doubles the distance covered (pointer jumping), and only unresolved paths are
    extended in the next one.
    """
    is_terminal = F.col("next").isNull()
    paths = materialize(
        edges.select(
            "node",
            F.coalesce("next", "node").alias("end"),
            (~is_terminal).cast("bigint").alias("steps"),
            is_terminal.alias("done"),
        )
    )
    resolved = paths.where("done")
    unresolved = paths.where("not done")
    prev_n_unresolved = None
    n_unresolved = unresolved.count()
    # Each iteration resolves at least the shortest remaining acyclic path, so no progress means only cycles remain.
    while n_unresolved not in (0, prev_n_unresolved):
        next_hops = resolved.unionByName(unresolved).select(
            F.col("node").alias("via"), "end", "steps", "done"
        )
        partial_paths = unresolved.select(
            "node", F.col("end").alias("via"), F.col("steps").alias("steps_so_far")
        )
        paths = materialize(
            lookup_join(partial_paths, next_hops, ["via"], spread_by=["node"]).select(
                "node",
                "end",
                (F.col("steps_so_far") + F.col("steps")).alias("steps"),
                "done",
            )
        )
        resolved = resolved.unionByName(paths.where("done"))
        unresolved = paths.where("not done")
        prev_n_unresolved = n_unresolved
        n_unresolved = unresolved.count()
    return resolved.drop("done").unionByName(
        unresolved.select("node"), allowMissingColumns=True
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `(node, component)` for undirected `(a, b)` edges, using each component's smallest node as its id.

    That smallest node has no output row. The algorithm alternates the large-star and small-star steps of
    Kiveris et al., "Connected Components in MapReduce and Beyond" (2014), neither of which adds edges.
    """
    oriented_edges = edges.where(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
    )
    oriented_edges = materialize(oriented_edges.distinct())
    while not _is_star_forest(oriented_edges):
        oriented_edges, prev_edges = (
            materialize(_small_star(_large_star(oriented_edges))),
            oriented_edges,
        )
        release(prev_edges)
    return oriented_edges.select(
        F.col("high").alias("node"), F.col("low").alias("component")
    )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, high, low, low, high) as (node, other)")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.count("*").alias("n_links"), F.min("other").alias("least"))
    )
    return nodes.where("least < node and n_links > 1").isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of that node and its neighbours."""
    edges_with_min = with_group_totals(
        _symmetrize_edges(edges),
        ["node"],
        spread_by=["other"],
        low=(F.min, F.least("node", "other")),
    )
    return edges_with_min.where("other > node").select(
        F.col("other").alias("high"), "low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    edges_with_min = with_group_totals(
        edges, ["high"], spread_by=["low"], least=(F.min, F.col("low"))
    )
    source_node = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    return edges_with_min.select(
        source_node.alias("high"), F.col("least").alias("low")
    ).distinct()
