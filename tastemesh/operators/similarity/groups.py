"""Find groups of identical sets and clusters of similar sets without enumerating all pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemesh.operators.graph import connected_components
from tastemesh.operators.similarity.copies import (
    IDENTITY_COLUMNS,
    SET_PAIR,
    symmetrize_pairs,
    find_duplicate_groups,
)
from tastemesh.operators.similarity.exact import find_exact_pairs
from tastemesh.operators.similarity.family import SetFamily, sketch_sets
from tastemesh.operators.skew import skew_join
from tastemesh.sources.workspace import materialize


def identical_sets(edges: DataFrame) -> DataFrame:
    """Return ``set_id, group_id, group_size, size`` for sets that have a duplicate.

    Sets are grouped by fingerprint, then verified by comparing members. ``group_id`` is the
    smallest set id in the group.
    """
    edges = materialize(edges)
    sets = materialize(sketch_sets(edges).select("set_id", *IDENTITY_COLUMNS))
    groups = find_duplicate_groups(sets, edges)
    if groups is None:
        groups = sets.selectExpr(
            "set_id", "set_id as group_id", "0L as group_size"
        ).limit(0)
    return groups.join(sets, "set_id").select(
        "set_id", "group_id", "group_size", "size"
    )


def similar_clusters(edges: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Return ``set_id, cluster_id, cluster_size, link_count`` for sets similar to another set.

    A cluster is a connected component of the similarity graph, identified by its smallest set id.
    """
    family = SetFamily.of(edges)
    pairs = materialize(family.copies.weigh(find_exact_pairs(family, threshold)))
    is_self_pair = (F.col("set_id_1") == F.col("set_id_2")).cast("long")
    nodes = (
        symmetrize_pairs(pairs, "copies")
        .groupBy(F.col("set_id_1").alias("node"), F.col("copies_1").alias("copies"))
        .agg(F.sum(F.col("copies_2") - is_self_pair).alias("link_count"))
    )
    labelled_nodes = materialize(
        nodes.join(connected_components(pairs, *SET_PAIR), "node", "left").select(
            F.col("node").alias("set_id"),
            F.coalesce("component", "node").alias("cluster_id"),
            "copies",
            "link_count",
        )
    )
    sizes = labelled_nodes.groupBy("cluster_id").agg(
        F.sum("copies").alias("cluster_size")
    )
    clusters = skew_join(labelled_nodes, sizes, "cluster_id")
    columns = ["set_id", "cluster_id", "cluster_size", "link_count"]
    return family.copies.spread(clusters.select(*columns), "set_id")
