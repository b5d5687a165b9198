"""Deduplicate large groups of identical sets so that each is searched via one representative."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemesh import settings
from tastemesh.operators.ranking import top_per_group
from tastemesh.operators.skew import HotKeys, skew_join, tiled_join
from tastemesh.sources.workspace import materialize

SET_PAIR = ["set_id_1", "set_id_2"]
IDENTITY_COLUMNS = ("fingerprint", "size")


@dataclass(frozen=True)
class DuplicateSets:
    """Mapping from duplicate sets to their representatives.

    In a pairs DataFrame, a representative's self-pair denotes all pairs within its group.

    Attributes:
        members: ``set_id, representative, copies`` for each set in a duplicate group, or ``None``
            if there are no such groups.
    """

    members: DataFrame | None = None

    @classmethod
    def find(
        cls,
        sets: DataFrame,
        edges: DataFrame,
        identity_columns: Sequence[str] = IDENTITY_COLUMNS,
        keep: int = 1,
    ) -> DuplicateSets:
        """Build the mapping for the large groups found by :func:`find_duplicate_groups`.

        The first ``keep`` sets of a large group stay in the search, and the last of those
        represents the remaining sets. Small groups are cheaper to search without deduplication.
        """
        limit = max(settings.get_max_duplicate_sets(sets.sparkSession), keep)
        duplicates = find_duplicate_groups(
            sets, edges, identity_columns, more_than=limit
        )
        group_key = ["group_id"]
        if duplicates is None:
            return cls()
        representatives = (
            top_per_group(duplicates, group_key, ["set_id"], keep, "position")
            .where(F.col("position") == keep)
            .select(*group_key, F.col("set_id").alias("representative"))
        )
        members = (
            skew_join(duplicates, representatives, group_key)
            .where(F.col("set_id") >= F.col("representative"))
            .select(
                "set_id",
                "representative",
                (F.col("group_size") - keep + 1).alias("copies"),
            )
        )
        return cls(materialize(members))

    def represent(self, df: DataFrame, column: str, output_column: str) -> DataFrame:
        """Add ``output_column`` with the representative of ``column``, defaulting to its own id."""
        if self.members is None:
            return df.withColumn(output_column, F.col(column))
        lookup = self.members.select("set_id", "representative").toDF(
            column, output_column
        )
        return skew_join(df, lookup, column, "left").withColumn(
            output_column, F.coalesce(output_column, column)
        )

    def thin(self, df: DataFrame, column: str) -> DataFrame:
        """Drop the rows of sets that are represented by another set."""
        if self.members is None:
            return df
        duplicates = self.members.where(F.col("set_id") != F.col("representative"))
        return skew_join(
            df, duplicates.select(F.col("set_id").alias(column)), column, "left_anti"
        )

    def spread(self, df: DataFrame, column: str) -> DataFrame:
        """Replicate each representative's rows for every set it represents."""
        if self.members is None:
            return df
        df = materialize(df)
        lookup = self.members.select("representative", "set_id").toDF(column, "_member")
        replicated = tiled_join(df, lookup, column).withColumn(column, F.col("_member"))
        ungrouped = skew_join(
            df, self._groups().toDF(column, "copies"), column, "left_anti"
        )
        return ungrouped.select(*df.columns).union(replicated.select(*df.columns))

    def expand(self, pairs: DataFrame) -> DataFrame:
        """Expand pairs of representatives into all underlying set pairs, smaller id first."""
        if self.members is None:
            return pairs
        left_id, right_id = map(F.col, SET_PAIR)
        pairs = pairs.withColumn("_within", left_id == right_id)
        return (
            self.spread(self.spread(pairs, "set_id_1"), "set_id_2")
            .where(~F.col("_within") | (left_id < right_id))
            .withColumns(canonical_pair_columns())
            .drop("_within")
        )

    def weigh(self, pairs: DataFrame) -> DataFrame:
        """Add ``copies_1``, ``copies_2`` and ``pair_count`` without expanding the pairs."""
        if self.members is None:
            one = F.lit(1).cast("long")
            return pairs.withColumns(
                {"copies_1": one, "copies_2": one, "pair_count": one}
            )
        pairs = materialize(pairs)
        hot_keys = HotKeys.of(pairs, *SET_PAIR)
        for side in ("1", "2"):
            groups = self._groups().toDF(f"set_id_{side}", f"copies_{side}")
            pairs = hot_keys.join(pairs, groups, f"set_id_{side}", "left").fillna(
                1, f"copies_{side}"
            )
        intra_group_count = F.expr("copies_1 * (copies_1 - 1) div 2")
        inter_group_count = F.col("copies_1") * F.col("copies_2")
        is_self_pair = F.col("set_id_1") == F.col("set_id_2")
        return pairs.withColumn(
            "pair_count",
            F.when(is_self_pair, intra_group_count).otherwise(inter_group_count),
        )

    def inner_pairs(self, sets: DataFrame) -> DataFrame:
        """Return a self-pair for each group representative in ``sets``."""
        if self.members is None:
            representatives = sets.limit(0)
        else:
            representatives = sets.join(self._groups(), "set_id", "left_semi")
        return representatives.withColumns(dict.fromkeys(SET_PAIR, F.col("set_id")))

    def _groups(self) -> DataFrame:
        is_representative = F.col("set_id") == F.col("representative")
        return self.members.where(is_representative).select("set_id", "copies")


def find_duplicate_groups(
    sets: DataFrame,
    edges: DataFrame,
    identity_columns: Sequence[str] = IDENTITY_COLUMNS,
    more_than: int = 1,
) -> DataFrame | None:
    """Return ``set_id, group_id, group_size`` for duplicate groups larger than ``more_than``, if any.

    ``identity_columns`` define candidate groups and must distinguish sets of different sizes. Each
    set's ``edges`` are verified against those of the group's smallest id, and mismatched sets are
    regrouped in the next iteration.
    """
    group_key = list(identity_columns)
    verified_dfs = []
    while True:
        groups = sets.groupBy(*group_key).agg(
            F.min("set_id").alias("group_id"), F.count("*").alias("n")
        )
        groups = groups.where(F.col("n") > more_than)
        if groups.isEmpty():
            break
        groups = materialize(groups)
        hot_keys = HotKeys.of_counts(groups, "n", group_key)
        candidates = materialize(
            hot_keys.join(
                sets.select("set_id", *group_key), groups.drop("n"), group_key
            )
        )
        mismatches = materialize(
            _find_group_mismatches(candidates.select("set_id", "group_id"), edges)
        )
        verified_dfs.append(candidates.join(mismatches, "set_id", "left_anti"))
        sets = candidates.join(mismatches, "set_id", "left_semi")
    if not verified_dfs:
        return None
    members = materialize(
        reduce(DataFrame.union, verified_dfs).select("set_id", "group_id")
    )
    sizes = members.groupBy("group_id").agg(F.count("*").alias("group_size"))
    return materialize(
        skew_join(members, sizes.where(F.col("group_size") > more_than), "group_id")
    )


def _find_group_mismatches(candidates: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each ``set_id`` that has an edge missing from its reference set, ``group_id``."""
    candidate_edges = materialize(skew_join(edges, candidates, "set_id"))
    reference = candidate_edges.where("set_id = group_id").drop("set_id")
    return (
        skew_join(candidate_edges, reference, reference.columns, "left_anti")
        .select("set_id")
        .distinct()
    )


def canonical_pair_columns() -> dict[str, Column]:
    return {"set_id_1": F.least(*SET_PAIR), "set_id_2": F.greatest(*SET_PAIR)}


def symmetrize_pairs(pairs: DataFrame, *paired_columns: str) -> DataFrame:
    """Emit each pair in both directions, swapping ``_1`` and ``_2`` of the ids and ``paired_columns``.

    Self-pairs are emitted once.
    """
    is_self_pair = F.col("set_id_1") == F.col("set_id_2")
    swap_flags = F.when(is_self_pair, F.lit([False])).otherwise(F.lit([False, True]))
    swapped_columns = {
        f"{name}_{side}": F.when(
            F.col("_swap"), F.col(f"{name}_{other_side}")
        ).otherwise(F.col(f"{name}_{side}"))
        for name in ("set_id", *paired_columns)
        for side, other_side in ("12", "21")
    }
    return (
        pairs.withColumn("_swap", F.explode(swap_flags))
        .withColumns(swapped_columns)
        .drop("_swap")
    )
