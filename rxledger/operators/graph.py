"""Connected components and PageRank implemented with joins and aggregations.

A node's neighbours are never collected into a list or expanded into pairs, so a supernode with a
third of all edges is supported. Lineage is truncated by materializing to the shared scratch folder.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, expr, inline, lit, struct

from rxledger.operators.joins import skew_aware_join
from rxledger.scratch import materialize

_ITERATIONS_PER_PLAN = 5


def group_by_shared_links(pairs: DataFrame, node_col: str, link_col: str) -> DataFrame:
    """Group nodes that share a link value, directly or transitively.

    Returns the materialized pairs with their ``component``: the smallest node in the group. Null
    links do not connect nodes.
    """
    pairs = materialize(pairs.select(node_col, link_col), "pairs")
    min_nodes = pairs.dropna().groupBy(link_col).agg(F.min(node_col).alias("b"))
    # An edge from each node to its link's smallest node gives the same components as all pairs.
    edges = skew_aware_join(pairs.dropna(), min_nodes, link_col).select(
        col(node_col).alias("a"), "b"
    )
    labels = connected_components(edges).withColumnRenamed("node", node_col)
    grouped = skew_aware_join(pairs, labels, node_col, "left")
    return materialize(
        grouped.withColumn("component", coalesce("component", node_col)), "groups"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the edges ``(a, b)`` with its component's smallest node.

    Uses randomized contraction (Bögeholz, Brand and Todor, 2020): nodes are merged into a nearby
    node with a low hash until no edges remain. Each step removes a constant fraction of the nodes
    on average, so even a long chain takes a logarithmic number of progressively cheaper steps.
    """
    root_mappings = []
    for step in count():
        edges = edges.filter("a != b").selectExpr(
            "least(a, b) AS a", "greatest(a, b) AS b"
        )
        edges = materialize(edges.distinct(), "edges")
        if edges.isEmpty():
            break
        roots = materialize(_choose_roots(edges, step), "roots")
        root_mappings.append(roots)
        edges = skew_aware_join(edges, roots.toDF("a", "root"), "a").selectExpr(
            "root AS a", "b"
        )
        edges = skew_aware_join(edges, roots.toDF("b", "root"), "b").selectExpr(
            "a", "root AS b"
        )

    labels = root_mappings.pop() if root_mappings else edges.toDF("node", "root")
    for roots in reversed(root_mappings):
        merged = skew_aware_join(
            roots, labels.toDF("root", "later_root"), "root", "left"
        )
        labels = merged.selectExpr("node", "coalesce(later_root, root) AS root")
    component_ids = labels.groupBy("root").agg(F.min("node").alias("component"))
    return skew_aware_join(labels, component_ids, "root").select("node", "component")


def _choose_roots(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to its min-hash neighbour or that neighbour's own, whichever hashes lower.

    The second hop contracts a star of any size in a single step.
    """
    min_neighbours = (
        edges.selectExpr("stack(2, a, b, b, a) AS (node, pick)")
        .groupBy("node")
        .agg(expr(f"min(struct(xxhash64({seed}, pick), pick)).pick AS pick"))
    )
    return skew_aware_join(
        min_neighbours, min_neighbours.toDF("pick", "onward"), "pick", "left"
    ).selectExpr(
        "node",
        f"IF(xxhash64({seed}, pick) < xxhash64({seed}, onward), pick, onward) AS root",
    )


def bipartite_pagerank(
    edges: DataFrame,
    ranked_col: str,
    other_col: str,
    iterations: int,
    damping: float = 0.85,
    edges_per_task: int = 1_000_000,
) -> DataFrame:
    """Compute ``degree`` and PageRank ``score`` for the ``ranked_col`` side of a bipartite graph.

    Edges must be distinct and are treated as undirected. One side's scores depend only on the other
    side's previous scores, so each iteration updates just one side. If a node has more than
    ``edges_per_task`` edges, they are salted into buckets and its score is replicated to each.
    """
    directions = array(
        expr(f"struct(true AS inward, {other_col} AS node, {ranked_col} AS neighbour)"),
        expr(
            f"struct(false AS inward, {ranked_col} AS node, {other_col} AS neighbour)"
        ),
    )
    directed_edges = materialize(edges.select(inline(directions)), "edges")
    directed_edges = directed_edges.withColumn("sender", struct("inward", "node"))
    degrees = directed_edges.groupBy("sender").agg(F.count("*").alias("degree"))
    node_count = max(degrees.count(), 1)
    salt_count = f"int(ceil(degree / {edges_per_task}))"
    salted = skew_aware_join(directed_edges, degrees, "sender").selectExpr(
        "inward", "node", "neighbour", f"pmod(hash(neighbour), {salt_count}) AS salt"
    )
    salted = materialize(salted, "salted-edges")

    inward = iterations % 2 == 1
    scores = degrees.filter(col("sender.inward") == inward).select(
        "sender.node", "degree", lit(1 / node_count).alias("score")
    )
    score = (1 - damping) / node_count + damping * F.sum("share")
    agg_exprs = (F.count("*").alias("degree"), score.alias("score"))
    edges_by_direction = {
        direction: salted.filter(col("inward") == direction)
        for direction in (True, False)
    }
    for iteration in range(iterations):
        if iteration and iteration % _ITERATIONS_PER_PLAN == 0:
            scores = materialize(scores, "scores")
        contribs = scores.selectExpr(
            "node",
            "score / degree AS share",
            f"explode(sequence(0, {salt_count} - 1)) AS salt",
        )
        new_scores = (
            edges_by_direction[inward]
            .join(contribs, ["node", "salt"])
            .groupBy("neighbour")
            .agg(*agg_exprs)
        )
        scores = new_scores.withColumnRenamed("neighbour", "node")
        inward = not inward
    return scores.withColumnRenamed("node", ranked_col)
