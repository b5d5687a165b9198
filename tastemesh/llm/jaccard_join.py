"""Near-duplicate detection using the exact connected components of an n-gram Jaccard join.

Texts with the same words share a node. Parity sketches group candidate nodes into buckets, and
every edge is verified against the actual words. To avoid an all-pairs comparison within a bucket,
nodes are first compared with its most representative node (the centre), which merges tight clusters
in one step. Looser clusters are then linked block by block and contracted iteratively. Finally,
only the nodes still outside a bucket's largest component are compared with all the others, which
makes the result exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemesh.llm.batches import row_wise_udf
from tastemesh.llm.parity_buckets import candidate_buckets, compute_node_keys
from tastemesh.llm.parity_sketch import Resemblance, folded_sketch, split_words
from tastemesh.llm.parity_tiles import (
    close_pairs,
    select_nearest_partners,
    assign_tiles,
    plan_grids,
)
from tastemesh.llm.selection import (
    mark_canonical_rows,
    row_key_columns,
    select_canonical_documents,
    filter_by_row_keys,
)
from tastemesh.operators.graph import connected_components
from tastemesh.operators.skew import HotKeys, skew_join
from tastemesh.sources.workspace import (
    IterationCheckpoint,
    materialize_and_clean_up,
    materialize,
    scratch_scope,
)

# One edge is enough to attach a node to a cluster, so start with a low partner limit and raise it
# only while candidates remain.
_INITIAL_MAX_PARTNERS = 2
_BUDGET_GROWTH_FACTOR = 4


def near_duplicates(
    docs: DataFrame, similarity: Resemblance = Resemblance()
) -> DataFrame:
    """Cluster near-duplicate documents into connected components.

    Returns ``doc_id, n_shingles, component_id, component_size, kept`` for every row. The component
    ID is its smallest ``doc_id``, nulls last, and exactly one row with that ID is kept. A text that
    is null or has no words has no shingles and forms a singleton. Identical rows are treated like
    any other duplicates, and columns other than ``doc_id`` and ``text`` are ignored. Texts are
    never truncated, and empty input returns no rows.
    """
    return _mark_duplicates(docs, similarity).selectExpr(
        "doc_id",
        "n_shingles",
        "keep_id as component_id",
        "group_size as component_size",
        "kept",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Resemblance = Resemblance()
) -> DataFrame:
    """Return the rows kept by :func:`near_duplicates`, unchanged."""
    return select_canonical_documents(docs, _mark_duplicates(docs, similarity))


def _mark_duplicates(docs: DataFrame, similarity: Resemblance) -> DataFrame:
    return mark_canonical_rows(
        materialize_and_clean_up(lambda: _label_components(docs, similarity)),
        "component",
    )


def _label_components(docs: DataFrame, similarity: Resemblance) -> DataFrame:
    """Return each row's key columns, ``n_shingles`` and ``component``."""
    profiles = materialize(_build_profiles(docs, similarity))
    members = materialize_and_clean_up(
        lambda: _bucket_members(docs, profiles, similarity)
    )
    centre = F.max(F.struct("votes", "node"))["node"].alias("centre")
    buckets = members.groupBy("bucket").agg(F.count("*").alias("nodes"), centre)
    buckets = materialize(buckets.where("nodes > 1"))
    hot_buckets = HotKeys.of_counts(buckets, "nodes", "bucket")
    texts = materialize(
        _node_texts(docs, hot_buckets.join(members, buckets, "bucket"), similarity)
    )
    labelled = skew_join(
        profiles,
        _find_connected_components(members, hot_buckets, texts, similarity),
        "node",
        "left",
    )
    return labelled.withColumn("component", F.coalesce("component", "node")).drop(
        "node", "tag"
    )


def _build_profiles(docs: DataFrame, similarity: Resemblance) -> DataFrame:
    """Compute each row's ``n_shingles``, plus its ``node`` and ``tag`` if it has any words."""

    def build_profile(text: bytes | None) -> tuple[int, bytes | None, int | None]:
        words = split_words(text)
        return (
            (len(similarity.shingles(words)), *compute_node_keys(words))
            if words
            else (0, None, None)
        )

    profile_udf = row_wise_udf(build_profile, "n_shingles long, node binary, tag long")
    profiles = docs.select(
        *row_key_columns(), profile_udf(F.col("text").cast("binary")).alias("found")
    )
    return profiles.select("*", "found.*").drop("found")


def _bucket_members(
    docs: DataFrame, profiles: DataFrame, similarity: Resemblance
) -> DataFrame:
    """Return ``bucket, node, votes`` and the row key (``handle``) of one document per node."""
    shingle_count = profiles.agg(F.zeroifnull(F.sum("n_shingles"))).first()[0]
    row_key = F.min(F.struct("doc_id", "text_hash")).alias("handle")
    nodes = profiles.groupBy("tag", "node").agg(row_key)
    return (
        candidate_buckets(docs, similarity, shingle_count)
        .join(nodes, "tag")
        .drop("tag")
    )


def _node_texts(
    docs: DataFrame, members: DataFrame, similarity: Resemblance
) -> DataFrame:
    """Return each node's ``text, size, sketch, is_centre`` and its top-voted bucket's ``centre``."""

    def sketch_text(text: bytes) -> tuple[bytes, int, bytes]:
        words = split_words(text)
        addresses = similarity.addresses(words)
        return compute_node_keys(words)[0], len(addresses), folded_sketch(addresses)

    nodes = members.groupBy("node").agg(
        F.min("handle").alias("handle"),
        F.max(F.struct("votes", "centre"))["centre"].alias("centre"),
        F.expr("bool_or(node = centre) as is_centre"),
    )
    nodes = materialize(nodes)
    texts = filter_by_row_keys(docs.select("doc_id", "text"), nodes.select("handle.*"))
    sketch_col = row_wise_udf(sketch_text, "node binary, size long, sketch binary")(
        "text"
    ).alias("found")
    texts = texts.select(F.col("text").cast("binary")).select("text", sketch_col)
    # With an inner join, Spark would infer a filter on the join key and run the UDF twice per text.
    return (
        texts.select("text", "found.*")
        .dropDuplicates(["node"])
        .join(nodes, "node", "left")
    )


def _find_connected_components(
    members: DataFrame, hot: HotKeys, texts: DataFrame, similarity: Resemblance
) -> DataFrame:
    """Return ``node, component`` by building star graphs around bucket centres and merging them.

    Iterates until every pair in a bucket is connected, pruned by its sketches or verified.
    """
    hot_centres = HotKeys.of(texts, "centre")
    centres = texts.selectExpr("node as centre", "text as centre_text")
    star_id = F.when(
        _is_near_duplicate(similarity, "text", "centre_text"), F.col("centre")
    ).otherwise(F.col("node"))
    stars = hot_centres.join(texts, centres, "centre").withColumn("star", star_id)
    stars = materialize(stars.select("node", "star", "is_centre", "size", "sketch"))

    def label_nodes(components: DataFrame) -> DataFrame:
        joined = hot_centres.join(
            stars, components.toDF("star", "component"), "star", "left"
        )
        return joined.selectExpr(
            "node", "coalesce(component, star) as component", "size", "sketch"
        )

    components_checkpoint = IterationCheckpoint()
    pending_checkpoint = IterationCheckpoint()
    components = components_checkpoint.replace(
        connected_components(stars.where("is_centre"), "node", "star")
    )
    pending = members.select("bucket", "node")
    budget = 1
    while not pending.isEmpty():
        with scratch_scope():
            labelled_nodes = materialize(pending.join(label_nodes(components), "node"))
            if (grids := materialize(plan_grids(labelled_nodes, budget))).isEmpty():
                break
            nearest_pairs, remaining = _search_candidate_pairs(
                labelled_nodes,
                grids,
                hot,
                similarity,
                _INITIAL_MAX_PARTNERS * budget**2,
            )
            if not nearest_pairs.isEmpty():
                edges = components.union(_verify(nearest_pairs, texts, similarity))
                components = components_checkpoint.replace(
                    connected_components(edges, *edges.columns)
                )
            pending = pending_checkpoint.replace(remaining)
        budget *= _BUDGET_GROWTH_FACTOR
    return label_nodes(components).select("node", "component")


def _search_candidate_pairs(
    labelled_nodes: DataFrame,
    grids: DataFrame,
    hot: HotKeys,
    similarity: Resemblance,
    max_partners: int,
) -> tuple[DataFrame, DataFrame]:
    """Return this iteration's nearest candidate pairs and the ``bucket, node`` rows still pending.

    A bucket is resolved if its grid was fully searched and no node reached ``max_partners``. If any
    did, only the endpoints of its candidate pairs carry over, so a full grid is never built twice.
    """
    candidates = materialize(
        close_pairs(
            assign_tiles(hot.join(labelled_nodes, grids, "bucket")),
            similarity,
            max_partners,
        )
    )
    nearest_pairs = materialize(select_nearest_partners(candidates, max_partners))
    query_nodes = candidates.select("bucket", "node").distinct()
    capped_nodes = query_nodes.join(
        nearest_pairs.where(F.col("rank") == max_partners), "node", "left_semi"
    )
    endpoints = candidates.select(
        "bucket", F.explode(F.array("node", "partner")).alias("node")
    )
    pending_endpoints = hot.join(
        endpoints, capped_nodes.select("bucket").distinct(), "bucket"
    )
    partial_buckets = grids.where("reach < cols").select("bucket")
    partial_bucket_nodes = hot.join(
        labelled_nodes.select("bucket", "node"), partial_buckets, "bucket"
    )
    return nearest_pairs, pending_endpoints.union(partial_bucket_nodes).distinct()


def _is_near_duplicate(similarity: Resemblance, first: str, second: str) -> Column:
    return row_wise_udf(similarity.links, "boolean")(first, second)


def _verify(pairs: DataFrame, texts: DataFrame, similarity: Resemblance) -> DataFrame:
    """Verify the materialized candidate ``pairs`` and return both component IDs of each match."""
    hot_nodes = HotKeys.for_lookup(pairs, texts, "node", "partner")
    for side in ("node", "partner"):
        pairs = hot_nodes.join(
            pairs, texts.selectExpr(f"node as {side}", f"text as {side}_text"), side
        )
    return pairs.where(
        _is_near_duplicate(similarity, "node_text", "partner_text")
    ).select("ours", "theirs")
