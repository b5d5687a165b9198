"""Incrementally update a table of similar pairs as members are added to sets."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemesh.functions.sketches import Banding
from tastemesh.operators.narrowing import bloom_prefilter
from tastemesh.operators.similarity.copies import SET_PAIR
from tastemesh.operators.similarity.exact import find_exact_pairs
from tastemesh.operators.similarity.family import (
    SetFamily,
    with_band_buckets,
    merge_sketches,
    sketch_sets,
    store_edges,
)
from tastemesh.operators.similarity.lsh import find_lsh_pairs, filter_by_probe_buckets
from tastemesh.operators.skew import HotKeys
from tastemesh.sources.workspace import materialize

_EDGE_KEY = ["set_id", "member"]
_VERSION_KEY = ["set_id", "size"]


@dataclass(frozen=True)
class SimilarityIndex:
    """Edges, sketches and similar pairs, as either a full snapshot or a delta.

    ``sketches`` may contain stale versions. Sets only grow, so a set's current sketch is the one
    with the largest ``size``.
    """

    edges: DataFrame
    sketches: DataFrame
    pairs: DataFrame


@dataclass(frozen=True)
class SimilaritySearch:
    """Similarity search at a fixed threshold: MinHash LSH if ``banding`` is set, otherwise exact."""

    threshold: float = 0.5
    banding: Banding | None = None

    def build(self, edges: DataFrame) -> SimilarityIndex:
        edges = store_edges(edges)
        sketches = materialize(sketch_sets(edges, self.banding))
        return SimilarityIndex(edges, sketches, self._pairs(edges, sketches))

    def changes(self, index: SimilarityIndex, edges: DataFrame) -> SimilarityIndex:
        """Compute the delta for a batch of edges: new edges, updated sketches and changed pairs.

        Pairs have ``old_similarity`` and ``similarity``, each null where the pair is not similar.
        Only pairs involving an updated set can change, so the search is limited to those.
        """
        # Prefilter the stored table so that the batch can be joined without shuffling all of it.
        edges = store_edges(edges)
        new_edges = store_edges(
            edges.join(
                bloom_prefilter(index.edges, edges, *_EDGE_KEY), _EDGE_KEY, "left_anti"
            )
        )
        current_versions = materialize(
            index.sketches.select(*_VERSION_KEY)
            .unionByName(new_edges.select("set_id"), allowMissingColumns=True)
            .groupBy("set_id")
            .agg(
                F.max("size").alias("size"), F.bool_or(F.isnull("size")).alias("grows")
            ),
            compact=True,
        )
        old_sketches = _current_sketches(
            index.sketches, current_versions.where("grows")
        )
        updated_sketches = materialize(
            merge_sketches(old_sketches, sketch_sets(new_edges, self.banding))
        )
        unchanged_sets = current_versions.where("not grows")
        if self.banding:
            prefiltered = bloom_prefilter(index.sketches, unchanged_sets, *_VERSION_KEY)
            colliding_sets = filter_by_probe_buckets(
                prefiltered, updated_sketches, self.banding
            )
            unchanged_sets = materialize(
                unchanged_sets.join(colliding_sets, "set_id", "left_semi")
            )
        candidates = materialize(
            with_band_buckets(
                _current_sketches(index.sketches, unchanged_sets), self.banding
            )
        )
        sketches = (
            with_band_buckets(updated_sketches, self.banding)
            .withColumn("focus", F.lit(True))
            .unionByName(candidates.withColumn("focus", F.lit(False)))
        )
        new_pairs = self._pairs(index.edges.unionByName(new_edges), sketches)

        old_pairs = index.pairs.withColumnRenamed("similarity", "old_similarity")
        hot_keys = HotKeys.of(old_pairs, *SET_PAIR)
        for side in "12":
            updated_flags = updated_sketches.select("set_id", F.lit(True)).toDF(
                f"set_id_{side}", f"altered_{side}"
            )
            old_pairs = hot_keys.join(
                old_pairs, updated_flags, f"set_id_{side}", "left"
            )
        changed_pairs = (
            old_pairs.where("altered_1 or altered_2")
            .join(new_pairs, SET_PAIR, "full")
            .where("old_similarity is distinct from similarity")
            .select(*SET_PAIR, "old_similarity", "similarity")
        )
        return SimilarityIndex(new_edges, updated_sketches, changed_pairs)

    def _pairs(self, edges: DataFrame, sketches: DataFrame) -> DataFrame:
        family = SetFamily.of_stored(edges, sketches)
        if self.banding:
            pairs = find_lsh_pairs(family, self.banding, self.threshold)
        else:
            pairs = find_exact_pairs(family, self.threshold)
        return family.copies.expand(pairs).select(*SET_PAIR, "similarity")


def _current_sketches(sketches: DataFrame, versions: DataFrame) -> DataFrame:
    """Look up sketches by set id and current size, prefiltering to minimize the shuffle."""
    sizes = versions.select("set_id", F.col("size").alias("current_size"))
    joined = bloom_prefilter(sketches, versions, *_VERSION_KEY).join(sizes, "set_id")
    # An equality predicate would make size a join key and add a shuffle to downstream joins.
    return joined.where("size >= current_size").drop("current_size")
