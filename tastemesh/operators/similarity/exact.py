"""Exact set similarity search using prefix filtering.

With each set's members sorted by ascending frequency, any two sets with enough overlap must share
a member in their prefixes (Bayardo et al., "Scaling Up All Pairs Similarity Search", 2007).
Joining on prefix members only is therefore lossless. A very frequent member sorts last in every
set, so it generates no candidate pairs of its own.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tastemesh import settings
from tastemesh.concurrency import run_concurrently
from tastemesh.functions.sketches import may_reach_threshold
from tastemesh.operators.similarity.copies import symmetrize_pairs
from tastemesh.operators.similarity.family import (
    SIZED_PAIR,
    SMALLER_FIRST,
    SetFamily,
    check_threshold,
    rename_pair_ids,
    build_set_edges,
    sketch_sets,
)
from tastemesh.operators.skew import NO_HOT_KEYS, HotKeys, join_pairs
from tastemesh.sources.workspace import materialize


@dataclass(frozen=True)
class MemberFrequency:
    """The number of sets that contain each member.

    Attributes:
        table: ``member, popularity``.
        hot: the members frequent enough to skew a join.
        per_edge: the mean member frequency, averaged over edges.
    """

    table: DataFrame
    hot: HotKeys
    per_edge: float

    @classmethod
    def of(cls, edges: DataFrame) -> MemberFrequency:
        counts = materialize(
            edges.groupBy("member").agg(F.count("*").alias("popularity"))
        )
        hot_keys, (mean_frequency,) = run_concurrently(
            edges.sparkSession,
            lambda: HotKeys.of_counts(counts, "popularity", "member"),
            counts.selectExpr(
                "zeroifnull(sum(pow(popularity, 2)) / sum(popularity))"
            ).first,
        )
        return cls(counts, hot_keys, mean_frequency)


def exact_similar_items(
    rows: DataFrame,
    threshold: float = 0.5,
    set_column: str = "business_id",
    member_column: str = "user_id",
    min_size: int = 1,
) -> DataFrame:
    """Return ``shared, similarity`` for every pair that meets the threshold, smaller id first."""
    family = SetFamily.of(
        build_set_edges(rows, set_column, member_column), min_size=min_size
    )
    return rename_pair_ids(
        family.copies.expand(find_exact_pairs(family, threshold)), set_column
    )


def find_exact_pairs(family: SetFamily, threshold: float) -> DataFrame:
    """Return all similar pairs in a family, in the format of :meth:`SetFamily.similar_among`.

    When the mean member frequency per edge is low, joining on all members is cheaper than sorting
    them for prefix filtering, and yields the overlap counts directly.
    """
    check_threshold(threshold)
    frequency = MemberFrequency.of(family.edges)
    if (
        frequency.per_edge
        > settings.get_max_join_key_rows(family.edges.sparkSession) / 10
    ):
        return family.verify(
            prefix_filter_candidates(family, frequency, threshold), threshold
        )
    members = family.hot.join(family.edges, family.outlines, "set_id")
    matches = _join_on_members(
        members, members, family.focused, frequency.hot, threshold
    )
    overlap_counts = matches.groupBy(*SIZED_PAIR).agg(F.count("*").alias("shared"))
    return family.similar_among(overlap_counts, threshold)


def prefix_filter_candidates(
    family: SetFamily, frequency: MemberFrequency, threshold: float, also: str = "true"
) -> DataFrame:
    """Return candidate pairs with set sizes, including every similar pair that satisfies ``also``."""
    long_prefixes = materialize(_get_prefix_members(family, frequency, threshold))
    # The smaller set of a pair must share a larger fraction of its members, so its prefix is shorter.
    short_prefixes = long_prefixes.where(
        _is_in_prefix(2 * threshold / (1 + threshold), threshold)
    )
    # Frequent members rarely appear in a prefix, so hot keys are recomputed before tiling the join.
    hot_keys = None if frequency.hot else NO_HOT_KEYS
    return (
        _join_on_members(
            short_prefixes, long_prefixes, family.focused, hot_keys, threshold
        )
        .where(also)
        .groupBy(*SIZED_PAIR)
        .count()
        .where(F.col("count") >= _min_prefix_overlap(F.col("size_1"), threshold))
        .drop("count")
    )


def _join_on_members(
    smaller: DataFrame,
    larger: DataFrame,
    focused: bool,
    hot_keys: HotKeys | None,
    threshold: float,
) -> DataFrame:
    """Return one row per set pair and shared member, pruning pairs that the sketches rule out."""
    if focused:
        matches = join_pairs(
            smaller.where("focus"), larger, "member", hot_keys
        ).unionByName(
            join_pairs(
                smaller.where("not focus"), larger.where("focus"), "member", hot_keys
            )
        )
    else:
        matches = join_pairs(smaller, larger, "member", hot_keys)
    return matches.where(SMALLER_FIRST).where(may_reach_threshold(threshold))


def _min_prefix_overlap(size: Column, threshold: float) -> Column:
    """Return the prefix overlap required of a similar pair; prefixes are extended to match.

    Bitmaps filter large sets poorly, so requiring an overlap above one for them avoids most of
    their verifications (Wang et al., "Can We Beat the Prefix Filtering?", 2012).
    """
    return 1 + F.floor(size * threshold / 8)


def _is_in_prefix(overlap_fraction: float, threshold: float) -> Column:
    """Check whether a member is in the prefix needed to match ``overlap_fraction`` of its set."""
    size = F.col("size")
    min_overlap = F.ceil(size * overlap_fraction - 1e-9)
    return F.col("position") <= size - min_overlap + _min_prefix_overlap(
        size, threshold
    )


def _get_prefix_members(
    family: SetFamily, frequency: MemberFrequency, threshold: float
) -> DataFrame:
    """Return each set's prefix members, or all members if it is too large to sort in one task."""
    members = frequency.hot.join(family.edges, frequency.table, "member")
    members = family.hot.join(members, family.outlines, "set_id")
    is_oversized = F.col("size") > settings.get_max_group_rows(members.sparkSession)
    set_window = Window.partitionBy("set_id", F.when(is_oversized, F.col("member")))
    position = F.row_number().over(set_window.orderBy("popularity", "member"))
    prefixes = members.withColumn("position", position).where(
        _is_in_prefix(threshold, threshold)
    )
    return prefixes.drop("popularity")


def match_new_sets(
    old_rows: DataFrame,
    new_rows: DataFrame,
    threshold: float = 0.5,
    set_column: str = "business_id",
    member_column: str = "user_id",
) -> DataFrame:
    """Match sets that appear only in ``new_rows`` to similar sets in ``old_rows``.

    Columns: ``new_id, old_id, shared, similarity``.
    """
    old_edges = materialize(build_set_edges(old_rows, set_column, member_column))
    old_sets = materialize(sketch_sets(old_edges).withColumn("focus", F.lit(False)))
    incoming_edges = build_set_edges(new_rows, set_column, member_column)
    new_edges = materialize(
        HotKeys.of(new_rows, set_column).join(
            incoming_edges, old_sets, "set_id", "anti"
        )
    )
    new_sets = materialize(sketch_sets(new_edges).withColumn("focus", F.lit(True)))
    family = SetFamily.of_stored(
        old_edges.unionByName(new_edges), old_sets.unionByName(new_sets)
    )

    pairs = symmetrize_pairs(materialize(find_exact_pairs(family, threshold)))
    hot_keys = HotKeys.of(pairs, "set_id_1")
    for column, how in (("set_id_1", "left_semi"), ("set_id_2", "left_anti")):
        pairs = hot_keys.join(
            pairs, new_sets.select(F.col("set_id").alias(column)), column, how
        )
    return family.copies.spread(
        family.copies.spread(pairs, "set_id_1"), "set_id_2"
    ).select(
        F.col("set_id_1").alias("new_id"),
        F.col("set_id_2").alias("old_id"),
        "shared",
        "similarity",
    )
