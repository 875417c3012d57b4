"""Site link graph algorithms. Edges are (``source``, ``target``) rows, heavily skewed towards a few hub nodes."""

from __future__ import annotations

from functools import partial, reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bool_or,
    col,
    collect_list,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    zeroifnull,
)

from shelfmark.operators.skew import (
    join_salted,
    estimate_broadcast_size,
    filter_by_keys,
    with_group_aggregates,
)
from shelfmark.sources.storage import materialize

# Compact the accumulated BFS levels into one table at this interval to keep the query plan small.
_LEVELS_APART = 32


def local_graph_sizes(centres: DataFrame, edges: DataFrame) -> DataFrame:
    """Return ``n_nodes`` and ``n_edges`` of the one-hop ego graph of each distinct ``node`` in ``centres``.

    An edge between two neighbours of a node forms a triangle with that node, so this uses triangle counting
    instead of enumerating every pair of neighbours.
    """
    endpoints = least("source", "target").alias("a"), greatest(
        "source", "target"
    ).alias("b")
    n_directions = expr("max(int(source <= target)) + max(int(source > target))")
    node_pairs = edges.groupBy(*endpoints).agg(n_directions.alias("n_edges"))
    node_pairs = materialize(
        node_pairs.withColumn("pair_no", monotonically_increasing_id())
    )
    adjacency = materialize(_higher_degree_neighbours(node_pairs))
    # Each neighbour contributes one node, its edges to and from the centre, and its self-loop if it has one.
    neighbours = adjacency.selectExpr("low", "inline(higher)").selectExpr(
        "stack(2, low.node, low.name, n_edges + n_loops, node, name, n_edges + low.n_loops) AS (node, name, n_edges)"
    )
    neighbourhood_counts = (
        neighbours.unionByName(
            _count_opposite_edges(adjacency), allowMissingColumns=True
        )
        .groupBy("node")
        .agg(
            F.max("name").alias("name"),
            F.count("name").alias("n_neighbours"),
            F.sum("n_edges").alias("n_edges"),
        )
    )
    contributions = [
        centres.selectExpr("node", "true AS is_centre"),
        node_pairs.filter("a = b").selectExpr("a AS node", "n_edges"),
        neighbourhood_counts.selectExpr("name AS node", "n_neighbours", "n_edges"),
    ]
    sizes = (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), contributions)
        .groupBy("node")
        .agg(
            (zeroifnull(F.sum("n_neighbours")) + 1).alias("n_nodes"),
            zeroifnull(F.sum("n_edges")).alias("n_edges"),
            bool_or("is_centre").alias("is_centre"),
        )
    )
    return sizes.filter("is_centre").drop("is_centre")


def bfs_distances(
    start_nodes: DataFrame, edges: DataFrame, max_depth: int | None = None
) -> DataFrame:
    """Return ``hops`` and ``n_neighbours`` for each ``node`` reachable from ``start_nodes``, ignoring edge direction.

    Runs a breadth-first search and materializes each level. Small frontiers are broadcast to avoid shuffling
    the edges. A frontier node's neighbours can only be in the previous, current or next level, so the last
    two levels are enough to identify unvisited nodes.
    """
    symmetric_edges = edges.filter("source != target").selectExpr(
        "stack(2, source, target, target, source) AS (node, other)"
    )
    neighbours = materialize(symmetric_edges.distinct())
    prev_frontier = frontier = materialize(
        start_nodes.select("node").distinct().withColumn("hops", lit(0))
    )
    levels = [frontier]
    for hops in count(1) if max_depth is None else range(1, max_depth + 1):
        n_nodes, n_bytes = estimate_broadcast_size(frontier, "node")
        if not n_nodes:
            break
        frontier_edges = filter_by_keys(
            neighbours, frontier.select("node"), n_bytes, salt_by="other"
        )
        candidates = frontier_edges.select("other", lit(hops))
        min_distances = (
            prev_frontier.union(frontier)
            .union(candidates)
            .groupBy("node")
            .agg(F.min("hops").alias("hops"))
        )
        prev_frontier = frontier
        frontier = materialize(min_distances.filter(col("hops") == hops))
        levels.append(frontier)
        if len(levels) == _LEVELS_APART:
            levels = [materialize(reduce(DataFrame.union, levels).hint("rebalance"))]
    degrees = neighbours.groupBy("node").agg(F.count("*").alias("n_neighbours"))
    return (
        reduce(DataFrame.union, levels)
        .join(degrees, "node", "left")
        .fillna({"n_neighbours": 0})
    )


def induced_edges(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the edges whose source and target are both in ``nodes``."""
    node_keys = materialize(nodes.select("node"))
    incoming_edges = join_salted(
        edges, node_keys.toDF("target"), "target", "semi", salt_by="source"
    )
    return join_salted(
        incoming_edges, node_keys.toDF("source"), "source", "semi", salt_by="target"
    )


def with_degrees(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add the outgoing, incoming and total counts of distinct edges per ``node``. A self-loop counts once in each."""
    endpoints = edges.selectExpr(
        "explode(array_distinct(array(source, target))) AS node", "source", "target"
    )
    degrees = endpoints.groupBy("node").agg(
        expr("count_if(node = source) AS n_out"),
        expr("count_if(node = target) AS n_in"),
        expr("count(*) AS n_links"),
    )
    return nodes.join(degrees, "node", "left").fillna(0, degrees.columns[1:])


def _higher_degree_neighbours(node_pairs: DataFrame) -> DataFrame:
    """Build adjacency lists from each node (``low``) to its higher-degree neighbours (``higher``), sorted ascending.

    With m edges, a node has at most sqrt(2m) higher-degree neighbours, and hubs have almost none. Each node gets
    a numeric id (``node``) alongside its ``name``, so triangle counting only has to shuffle ids.
    """
    endpoints = node_pairs.selectExpr(
        "*", "posexplode(array_distinct(array(a, b))) AS (side, name)"
    )
    endpoint_stats = with_group_aggregates(
        endpoints,
        ["name"],
        expr("min(2 * pair_no + side) AS node"),
        expr("count_if(a != b) AS degree"),
        expr("int(count_if(a = b)) AS n_loops"),
        salt_by="pair_no",
    )
    endpoint = struct("degree", "node", "name", "n_loops")
    edges = (
        endpoint_stats.filter("a != b")
        .groupBy("pair_no", "n_edges")
        .agg(F.min(endpoint).alias("low"), F.max(endpoint).alias("high"))
    )
    return edges.groupBy("low").agg(
        sort_array(collect_list(struct("high.*", "n_edges"))).alias("higher")
    )


def _count_opposite_edges(adjacency: DataFrame) -> DataFrame:
    """For each triangle vertex (``node``), count the edges (``n_edges``) between the other two vertices.

    Each triangle is found exactly once, by intersecting the higher-degree neighbours of its low and middle vertices.
    """

    def build_neighbour_columns(prefix: str, neighbours: Column) -> dict[str, Column]:
        """Return columns for a vertex's higher-degree neighbour ids and the subset linked in both directions."""
        mutual = F.filter(neighbours, lambda neighbour: neighbour["n_edges"] == 2)
        return {
            f"{prefix}_tops": neighbours["node"],
            f"{prefix}_mutual": mutual["node"],
        }

    low_neighbours = (
        adjacency.selectExpr(
            "low.node AS low",
            "higher",
            "posexplode(slice(higher, 1, size(higher) - 1)) AS (place, up)",
        )
        .withColumns({"mid": col("up.node"), "n_edges": col("up.n_edges")})
        .withColumns(
            build_neighbour_columns(
                "low", expr("slice(higher, place + 2, size(higher))")
            )
        )
    )
    mid_neighbours = adjacency.selectExpr("low.node AS mid", "higher").withColumns(
        build_neighbour_columns("mid", col("higher"))
    )
    paths = join_salted(
        low_neighbours.drop("higher", "up"),
        mid_neighbours.drop("higher"),
        "mid",
        "inner",
        salt_by="low",
    )
    triangles = paths.withColumn("tops", array_intersect("low_tops", "mid_tops"))
    vertex_counts_sql = """concat(
        array(named_struct('node', low, 'n_edges', size(tops) + size(array_intersect(tops, mid_mutual))),
              named_struct('node', mid, 'n_edges', size(tops) + size(array_intersect(tops, low_mutual)))),
        transform(tops, top -> named_struct('node', top, 'n_edges', n_edges)))"""
    return triangles.selectExpr(f"inline({vertex_counts_sql})")
