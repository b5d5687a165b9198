"""Counts of similar pairs at each similarity threshold."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemesh.operators.hubs import Hubs, pair_by_shared_hub
from tastemesh.operators.matrix import RatingMatrix
from tastemesh.operators.reports import report, sum_where
from tastemesh.operators.similarity.copies import SET_PAIR, symmetrize_pairs
from tastemesh.operators.similarity.overlap import Overlaps
from tastemesh.operators.skew import skew_join
from tastemesh.sources.workspace import materialize

_SET_CLASS_KEY = ["size", "profile"]


def threshold_profile(ratings: DataFrame, percents: Sequence[int]) -> DataFrame:
    """Count the business pairs that reach each ``threshold_pct``, and the businesses involved.

    Hub-only pairs can be far too numerous to enumerate. Their similarity depends only on the sizes
    and hubs of the two businesses, so they are counted per (size, profile) class: first as if every
    pair shared only hubs, then corrected for the pairs that also share other members.
    """
    matrix = RatingMatrix.of_visits(ratings)
    overlaps = Overlaps.of(matrix, "business")
    sets = _get_set_classes(matrix, overlaps.hubs)
    enumerated_pairs = materialize(
        overlaps.copies.weigh(_enumerate_pairs(overlaps, sets, min(percents)))
    )
    pairs = enumerated_pairs.select("pct", "pair_count")
    endpoints = symmetrize_pairs(enumerated_pairs, "copies").select(
        "set_id_1", "copies_1", "pct"
    )
    if overlaps.hubs:
        sets = materialize(
            sets.where(100 * F.size("profile") >= min(percents) * F.col("size"))
        )
        class_pairs = materialize(_pair_set_classes(sets))
        pairs = pairs.union(class_pairs.select("pct", "pair_count"))
        pairs = pairs.union(enumerated_pairs.select("hub_pct", -F.col("pair_count")))
        max_pct_by_class = class_pairs.groupBy(*_SET_CLASS_KEY).agg(
            F.max("pct").alias("pct")
        )
        # A representative's duplicate count comes from its enumerated pair, so 1 is enough here.
        class_endpoints = skew_join(
            overlaps.copies.thin(sets, "set_id"), max_pct_by_class, _SET_CLASS_KEY
        )
        endpoints = endpoints.union(class_endpoints.select("set_id", F.lit(1), "pct"))
    businesses = endpoints.groupBy("set_id_1").agg(
        F.max("pct").alias("pct"), F.max("copies_1").alias("business_count")
    )
    report_rows = (
        {
            "threshold_pct": percent,
            "pair_count": sum_where(F.col("pct") >= percent, "pair_count"),
            "business_count": sum_where(F.col("pct") >= percent, "business_count"),
        }
        for percent in percents
    )
    return report(pairs.unionByName(businesses, allowMissingColumns=True), report_rows)


def _similarity_pct(shared_count_sql: str) -> Column:
    """Return the Jaccard similarity, rounded down to a whole percentage."""
    return F.expr(
        f"100 * {shared_count_sql} div (size_1 + size_2 - {shared_count_sql})"
    )


def _get_set_classes(matrix: RatingMatrix, hubs: Hubs) -> DataFrame:
    """Return ``set_id, size, profile`` per business; the profile is empty if it has no hubs."""
    hub_entry = F.when(
        hubs.contain("user_degree"), F.struct(F.col("user_id").alias("hub"))
    )
    sets = matrix.cells.groupBy("business_id", "business_degree")
    return sets.agg(F.sort_array(F.collect_list(hub_entry))).toDF(
        "set_id", *_SET_CLASS_KEY
    )


def _enumerate_pairs(overlaps: Overlaps, sets: DataFrame, min_pct: int) -> DataFrame:
    """List duplicates and pairs sharing a non-hub member, with ``pct`` and hub-only ``hub_pct``."""
    overlapping_pairs = overlaps.pairs(overlaps.meetings()).select(
        *SET_PAIR,
        _similarity_pct("shared_count").alias("pct"),
        _similarity_pct("hub_count").alias("hub_pct"),
    )
    duplicate_pairs = (
        overlaps.copies.inner_pairs(sets)
        .withColumns({"size_1": F.col("size"), "size_2": F.col("size")})
        .select(*SET_PAIR, F.lit(100), _similarity_pct("size(profile)"))
    )
    return overlapping_pairs.where(F.col("pct") >= min_pct).union(duplicate_pairs)


def _pair_set_classes(sets: DataFrame) -> DataFrame:
    """Pair classes that share a hub, in both directions; only one direction carries the count."""
    left_key, right_key = (
        F.array_prepend(f"profile_{suffix}.hub", F.col(f"size_{suffix}"))
        for suffix in "12"
    )
    pair_count = (
        F.when(left_key == right_key, F.expr("count_1 * (count_1 - 1) div 2"))
        .when(left_key < right_key, F.col("count_1") * F.col("count_2"))
        .otherwise(0)
    )
    shared_count_sql = "size(array_intersect(profile_1.hub, profile_2.hub))"
    return (
        pair_by_shared_hub(sets.groupBy(*_SET_CLASS_KEY).count())
        .where((left_key != right_key) | (F.col("count_1") > 1))
        .select("size_1", "profile_1", _similarity_pct(shared_count_sql), pair_count)
        .toDF(*_SET_CLASS_KEY, "pct", "pair_count")
    )
