"""Iterative graph operators.

Each iteration is checkpointed and releases the previous checkpoint, so losing an executor costs at
most one iteration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tastemesh.functions.ratings import SIDES
from tastemesh.operators.prepare import distinct_pairs, join_sides, select_side
from tastemesh.operators.profile import degrees
from tastemesh.operators.reports import union_with_labels
from tastemesh.operators.skew import HotKeys, skew_join
from tastemesh.sources.workspace import IterationCheckpoint, materialize, scratch_scope

# Most runs converge in fewer iterations than this, so searching for chains sooner does not pay off.
_CHAIN_PRUNING_INTERVAL = 10


def compute_k_core(ratings: DataFrame, k: int = 5) -> DataFrame:
    """Return ``side, id, core_degree`` for the largest subgraph with all degrees at least ``k``.

    Each iteration removes nodes with degree below ``k`` and decrements their neighbours' degrees.
    Once few nodes are being removed, the edges are scanned without a shuffle. The edge table is
    rewritten whenever more than half of its edges have been removed.
    """
    edge_checkpoint = IterationCheckpoint()
    node_checkpoint = IterationCheckpoint()
    removed_checkpoint = IterationCheckpoint()
    edges = edge_checkpoint.replace(distinct_pairs(ratings))
    nodes = node_checkpoint.replace(degrees(edges))
    hot_keys = HotKeys.of_counts(nodes, "degree", "id")
    stored_edge_count = edges.count()
    iteration = 0
    while not (
        removed := removed_checkpoint.replace(nodes.where(F.col("degree") < k))
    ).isEmpty():
        neighbours = {
            other_side: hot_keys.join(
                edges, select_side(removed, side), f"{side}_id", "left_semi"
            ).select(F.col(f"{other_side}_id").alias("id"))
            for side, other_side in (SIDES, SIDES[::-1])
        }
        degree_decrements = (
            union_with_labels(neighbours, "side").groupBy("side", "id").count()
        )
        nodes = node_checkpoint.replace(
            nodes.where(F.col("degree") >= k)
            .join(degree_decrements, ["side", "id"], "left")
            .select(
                "side", "id", (F.col("degree") - F.zeroifnull("count")).alias("degree")
            )
        )
        iteration += 1
        remaining_edge_count = nodes.selectExpr(
            "zeroifnull(sum(degree) div 2)"
        ).first()[0]
        if 2 * remaining_edge_count < stored_edge_count:
            edges = edge_checkpoint.replace(
                join_sides(edges, nodes, how="left_semi", hot=hot_keys)
            )
            stored_edge_count = remaining_edge_count
        if iteration % _CHAIN_PRUNING_INTERVAL == 0:
            with scratch_scope():
                nodes = node_checkpoint.replace(
                    _prune_chains(edges, nodes, k, hot_keys)
                )
    return nodes.withColumnRenamed("degree", "core_degree")


def _prune_chains(
    edges: DataFrame, nodes: DataFrame, k: int, hot_keys: HotKeys
) -> DataFrame:
    """Zero the degree of nodes certain to be removed, so a long chain is pruned in one iteration.

    A node with degree exactly ``k`` is removed as soon as any neighbour is. Among nodes with degree
    at most ``k``, a whole connected component is therefore removed if any of them is below ``k``.
    """
    low_degree_edges = join_sides(
        edges, nodes.where(F.col("degree") <= k), how="left_semi", hot=hot_keys
    )
    endpoints = (
        F.concat_ws(":", F.lit(side), f"{side}_id").alias(side) for side in SIDES
    )
    components = connected_components(low_degree_edges.select(*endpoints), *SIDES)
    keyed_nodes = nodes.withColumn("node", F.concat_ws(":", "side", "id"))
    labelled_nodes = materialize(keyed_nodes.join(components, "node", "left"))
    pruned_components = (
        labelled_nodes.where(F.col("degree") < k)
        .selectExpr("component", "true as falls")
        .distinct()
    )
    flagged_nodes = skew_join(labelled_nodes, pruned_components, "component", "left")
    return flagged_nodes.selectExpr("side", "id", "if(falls, 0, degree) as degree")


def connected_components(edges: DataFrame, src: str, dst: str) -> DataFrame:
    """Return ``node, component`` for each node connected to another node.

    A component's id is its smallest node. The algorithm alternates large-star and small-star steps
    (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014), which never increase the
    edge count and at least halve the length of a chain in each iteration.
    """
    checkpoint = IterationCheckpoint()
    edges = checkpoint.replace(
        edges.where(F.col(src) != F.col(dst)).select(
            F.greatest(src, dst).alias("child"), F.least(src, dst).alias("parent")
        )
    )
    while True:
        converged, hot_keys = _check_convergence_and_skew(edges)
        if converged:
            break
        edges = checkpoint.replace(_small_star(_large_star(edges, hot_keys), hot_keys))
    roots = edges.select(F.col("parent").alias("child"), "parent").distinct()
    return edges.unionByName(roots).toDF("node", "component")


def _check_convergence_and_skew(edges: DataFrame) -> tuple[bool, HotKeys]:
    """Return whether every child node has exactly one edge, and hot keys for high-degree nodes."""
    endpoints = edges.unpivot([], ["child", "parent"], "role", "node")
    nodes = endpoints.groupBy("node").agg(
        F.expr("count(*) n"), F.expr("bool_or(role = 'child') child")
    )
    observation = Observation()
    nodes = nodes.observe(observation, F.expr("count_if(child and n > 1) as unsettled"))
    hot_keys = HotKeys.of_counts(nodes, "n", "node")
    return not observation.get.get("unsettled"), hot_keys


def _get_min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("child").agg(F.min("parent").alias("lowest"))


def _large_star(edges: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Redirect each edge to its parent's minimum parent, if there is one."""
    grandparents = _get_min_parents(edges).withColumnRenamed("child", "parent")
    joined = hot_keys.join(edges, grandparents, "parent", "left")
    return joined.select("child", F.coalesce("lowest", "parent").alias("parent"))


def _small_star(edges: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Connect each child, and all of its other parents, to its minimum parent."""
    new_child = F.when(F.col("parent") == F.col("lowest"), F.col("child")).otherwise(
        F.col("parent")
    )
    joined = hot_keys.join(edges, _get_min_parents(edges), "child")
    return joined.select(
        new_child.alias("child"), F.col("lowest").alias("parent")
    ).distinct()
