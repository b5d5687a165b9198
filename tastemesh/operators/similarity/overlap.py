"""Pairwise set overlaps, for searches that have no high threshold to prune by.

Sets are paired on their non-hub members, and shared hubs are derived from their hub profiles. Each
search then adds the small subset of hub-only pairs that it needs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemesh import settings
from tastemesh.functions.pearson import MOMENTS, moment_sums
from tastemesh.functions.ratings import opposite_side
from tastemesh.functions.sketches import fingerprint
from tastemesh.operators.hubs import (
    Hubs,
    hub_moments,
    pair_by_shared_hub,
    with_hub_moments,
)
from tastemesh.operators.matrix import RatingMatrix
from tastemesh.operators.ranking import running_totals, top_per_group
from tastemesh.operators.similarity.copies import DuplicateSets, symmetrize_pairs
from tastemesh.operators.similarity.family import SIZED_PAIR
from tastemesh.operators.skew import (
    SaltingStrategy,
    skew_join,
    most_parts,
    join_pairs,
    add_column_suffix,
)
from tastemesh.sources.workspace import materialize

_SET_COLUMNS = ["set_id", "size", "profile"]
# Exploding the partner arrays grows the data severalfold, so use more partitions.
_EXPLODE_SPREAD_FACTOR = 4


@dataclass(frozen=True)
class Overlaps:
    """One side of a rating matrix, represented as sets.

    Attributes:
        cells: ``set_id, member, stars, size, popularity`` and, with hubs, the set's ``profile``.
        copies: the sets dropped as duplicates of a retained set (same members and stars).
        hubs: the members excluded from the join.
        split: the salting strategy for hot members.
    """

    cells: DataFrame
    copies: DuplicateSets
    hubs: Hubs
    split: SaltingStrategy

    @classmethod
    def of(
        cls, matrix: RatingMatrix, side: str, min_size: int = 1, keep: int = 1
    ) -> Overlaps:
        """Build sets of at least ``min_size`` members, retaining ``keep`` per duplicate group."""
        member_side = opposite_side(side)
        columns = [
            f"{side}_id",
            f"{member_side}_id",
            "stars",
            f"{side}_degree",
            f"{member_side}_degree",
        ]
        cells = matrix.cells.select(columns).toDF(
            "set_id", "member", "stars", "size", "popularity"
        )
        cells = cells.where(F.col("size") >= min_size)
        fingerprint_col = fingerprint("member", "stars").alias("fingerprint")
        sets = cells.groupBy("set_id", "size").agg(fingerprint_col)
        duplicates = DuplicateSets.find(
            sets, cells.select("set_id", "member", "stars"), keep=keep
        )
        cells = duplicates.thin(cells, "set_id")
        if hubs := Hubs.of(matrix.crowds[member_side]):
            profiles = hubs.profiles(cells, "set_id", "member", "popularity")
            cells = materialize(
                matrix.crowds[side].hot.join(cells, profiles, "set_id", "left")
            )
        return cls(cells, duplicates, hubs, matrix.crowds[member_side].by_degree)

    def meetings(self) -> DataFrame:
        """Return the co-occurrences of sets on each non-hub member, smaller id first.

        Columns ending in ``_1`` describe a set, and those in ``_2`` are arrays of its partners.
        Sets that share a hot member are paired by a tiled join, with one partner per row.
        """
        spark = self.cells.sparkSession
        columns = ["set_id", *self.cells.drop("set_id", "member", "popularity").columns]
        non_hub_cells = self.cells.where(~self.hubs.contain("popularity"))
        is_hot = F.col("popularity") > settings.get_max_join_key_rows(spark)
        cooccurrences = (
            non_hub_cells.where(~is_hot if self.split else "true")
            .repartition(settings.get_fanout_partitions(spark), "member")
            .groupBy("member")
            .agg(F.sort_array(F.collect_list(F.struct(*columns))).alias("sets"))
            .where("size(sets) > 1")
            .select(*(f"sets.{name}" for name in columns))
            .withColumn("nth", F.expr("explode(sequence(1, size(set_id) - 1))"))
            .selectExpr(
                *(f"element_at({name}, nth) as {name}_1" for name in columns),
                *(
                    f"slice({name}, nth + 1, size(set_id) - nth) as {name}_2"
                    for name in columns
                ),
            )
        )
        if not self.split:
            return cooccurrences
        hot_cells = non_hub_cells.where(is_hot)
        hot_pairs = join_pairs(
            hot_cells, hot_cells, ["member", "popularity"], self.split
        )
        return _union_single_pairs(
            cooccurrences, hot_pairs.where("set_id_1 < set_id_2")
        )

    def with_smallest_on_hubs(self, cooccurrences: DataFrame, count: int) -> DataFrame:
        """Also pair each set on a hub with that hub's ``count`` smallest sets per profile."""
        if not self.hubs:
            return cooccurrences
        hub_cells = self.cells.where(self.hubs.contain("popularity")).select(
            "member", *_SET_COLUMNS
        )
        smallest = top_per_group(
            hub_cells, ["member", "profile"], ["size", "set_id"], count, "position"
        )
        return _add_placeholder_pairs(
            cooccurrences,
            join_pairs(hub_cells, materialize(smallest.drop("position")), "member"),
        )

    def with_best_on_hubs(
        self, cooccurrences: DataFrame, count: int, min_shared: int, score: Column
    ) -> DataFrame:
        """Also pair each set with its top ``count`` hub-only candidates.

        Candidates share at least ``min_shared`` hubs and are ranked by a positive ``score`` of
        their moments, then by id. All sets with the same profile share one ranking. Each existing
        co-occurrence extends a set's cutoff by one rank, as that partner's true score may be lower.
        """
        if len(self.hubs) < min_shared:
            return cooccurrences
        cooccurrences = materialize(cooccurrences)
        shares_enough_hubs = (
            F.size(F.array_intersect("profile_1.hub", "profile_2.hub")) >= min_shared
        )
        known_pairs = symmetrize_pairs(
            _explode_partners(cooccurrences).where(shares_enough_hubs)
        )
        known_pairs = known_pairs.groupBy(F.col("set_id_1").alias("set_id"))
        sets = (
            self.cells.where(F.size("profile") >= min_shared)
            .select(*_SET_COLUMNS)
            .distinct()
        )
        depth = (count + F.zeroifnull("count")).alias("depth")
        sets = materialize(
            sets.join(known_pairs.count(), "set_id", "left").select(
                *_SET_COLUMNS, depth
            )
        )
        ranking = _rank_by_profile(
            sets, F.when(F.col("shared_count") >= min_shared, score)
        )
        rank_lookups = add_column_suffix(sets, "_1").withColumn(
            "place", F.expr("explode(sequence(1, depth_1))")
        )
        return _add_placeholder_pairs(
            cooccurrences, skew_join(rank_lookups, ranking, ["profile_1", "place"])
        )

    def pairs(self, cooccurrences: DataFrame) -> DataFrame:
        """Aggregate to sized pairs, with ``hub_count`` and ``MOMENTS`` over all shared members."""
        sums = moment_sums("stars_1", "stars_2")
        cooccurrences = _explode_partners(_repartition_by_first_set(cooccurrences))
        group_key = [*SIZED_PAIR, "share"]
        if not self.hubs:
            return (
                cooccurrences.groupBy(*group_key)
                .agg(F.lit(0).alias("hub_count"), *sums)
                .drop("share")
            )
        totals = (
            F.expr(f"zeroifnull({name}) + on_hubs.{name} as {name}") for name in MOMENTS
        )
        return (
            cooccurrences.withColumn("on_hubs", hub_moments())
            .groupBy(*group_key, "on_hubs")
            .agg(*sums)
            .select(
                *SIZED_PAIR, F.col("on_hubs.shared_count").alias("hub_count"), *totals
            )
        )


def _add_placeholder_pairs(cooccurrences: DataFrame, pairs: DataFrame) -> DataFrame:
    """Append pairs with null stars, so they appear in the output without affecting the sums."""
    pairs = pairs.select(
        *(f"{name}_{suffix}" for name in _SET_COLUMNS for suffix in "12")
    )
    canonical_pairs = symmetrize_pairs(pairs, "size", "profile").where(
        "set_id_1 < set_id_2"
    )
    null_stars = dict.fromkeys(("stars_1", "stars_2"), F.lit(None))
    return _union_single_pairs(cooccurrences, canonical_pairs.withColumns(null_stars))


def _get_partner_columns(cooccurrences: DataFrame) -> list[str]:
    return [name for name in cooccurrences.columns if name.endswith("_2")]


def _union_single_pairs(cooccurrences: DataFrame, pairs: DataFrame) -> DataFrame:
    """Append flat pairs, wrapping their partner columns in single-element arrays."""
    wrapped_pairs = pairs.withColumns(
        {name: F.array(name) for name in _get_partner_columns(cooccurrences)}
    )
    return cooccurrences.union(wrapped_pairs.select(*cooccurrences.columns))


def _explode_partners(cooccurrences: DataFrame) -> DataFrame:
    """Explode the partner arrays into one row per partner."""
    partner_columns = _get_partner_columns(cooccurrences)
    return cooccurrences.select(
        *cooccurrences.drop(*partner_columns).columns,
        F.inline(F.arrays_zip(*partner_columns)),
    )


def _repartition_by_first_set(cooccurrences: DataFrame) -> DataFrame:
    """Co-locate each pair's rows in one partition, salting hot sets with the ``share`` column."""
    spark = cooccurrences.sparkSession
    partner_columns = _get_partner_columns(cooccurrences)
    is_hot_sql = f"size_1 > {settings.get_max_join_key_rows(spark)}"
    partner_index_sql = (
        f"explode(if({is_hot_sql}, sequence(1, size(set_id_2)), array(0)))"
    )
    sliced_columns = {
        name: F.expr(f"if(nth > 0, slice({name}, nth, 1), {name})")
        for name in partner_columns
    }
    salt_sql = f"if(nth > 0, pmod(xxhash64(set_id_2), {most_parts(spark)}), 0)"
    return (
        cooccurrences.withColumn("nth", F.expr(partner_index_sql))
        .withColumns(sliced_columns)
        .withColumn("share", F.expr(salt_sql))
        .drop("nth")
        .repartition(
            _EXPLODE_SPREAD_FACTOR * settings.get_fanout_partitions(spark),
            "set_id_1",
            "share",
        )
    )


def _rank_by_profile(sets: DataFrame, score: Column) -> DataFrame:
    """Rank candidates as ``place`` per ``profile_1``, covering that profile's maximum ``depth``."""
    profile_stats = sets.groupBy("profile").agg(
        F.count("*").alias("count"), F.max("depth").alias("depth")
    )
    scored_profile_pairs = materialize(
        with_hub_moments(pair_by_shared_hub(materialize(profile_stats)))
        .withColumn("score", score)
        .where("score > 0")
        .withColumn("nth_2", F.expr("explode(sequence(1, least(depth_1, count_2)))"))
        .select("profile_1", "profile_2", "score", "nth_2")
    )
    numbered_sets = running_totals(sets, ["profile"], ["set_id"], nth=F.lit(1)).select(
        *_SET_COLUMNS, "nth"
    )
    candidates = materialize(
        skew_join(
            scored_profile_pairs,
            add_column_suffix(numbered_sets, "_2"),
            ["profile_2", "nth_2"],
        )
    )
    return running_totals(
        candidates, ["profile_1"], [F.desc("score"), "set_id_2"], place=F.lit(1)
    )
