"""Distributed connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, least

from shelfmark.operators.skew import look_up
from shelfmark.sources.storage import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in materialized ``edges`` (node, other) with ``root``, the smallest node in its component.

    Each round hooks every node to its smallest neighbour, compresses the resulting trees, and contracts each to its
    root. Every two rounds at least halve the number of nodes that still have an edge, regardless of graph diameter.
    """
    levels = []
    while not levels or not edges.isEmpty():
        roots = _compress_paths(_hook_to_min_neighbour(edges))
        levels.append(roots)
        contracted = _relabel_nodes(
            _relabel_nodes(edges, "node", roots, "other"), "other", roots, "node"
        )
        edges = materialize(contracted.filter("node != other").distinct())
    roots = levels.pop()
    for level in reversed(levels):
        roots = materialize(_relabel_nodes(level, "root", roots, "node"))
    return roots


def _hook_to_min_neighbour(edges: DataFrame) -> DataFrame:
    endpoints = edges.select(
        explode(array("node", "other")).alias("node"),
        least("node", "other").alias("root"),
    )
    return materialize(endpoints.groupBy("node").agg(F.min("root").alias("root")))


def _compress_paths(parents: DataFrame) -> DataFrame:
    """Point every node at the root of its tree by pointer jumping, which halves the depth on each iteration."""
    while True:
        grandparents = materialize(
            _relabel_nodes(
                parents.withColumn("parent", col("root")), "root", parents, "node"
            )
        )
        if grandparents.filter("root != parent").isEmpty():
            return parents
        parents = grandparents.drop("parent")


def _relabel_nodes(
    df: DataFrame, column: str, roots: DataFrame, salt_by: str
) -> DataFrame:
    """Replace each node in ``column`` with its root, leaving unmatched nodes unchanged."""
    lookup = roots.filter("node != root").select(
        col("node").alias(column), col("root").alias("label")
    )
    joined = look_up(df, lookup, column, "left", salt_by=salt_by)
    return joined.withColumn(column, coalesce("label", column)).select(df.columns)
