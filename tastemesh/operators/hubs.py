"""Skew handling for *hubs*, the highest-degree users or businesses.

Using a hub as a join key would pair a large share of the opposite side with itself. Instead, each
id on that side gets a ``profile`` column, a sorted array of ``hub, stars`` structs, and the hubs
two ids share are found by comparing their profiles. The choice of hubs affects only the query plan,
never the result.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemesh.functions.pearson import MOMENTS, moment_sql
from tastemesh.operators.matrix import HighDegreeIds
from tastemesh.operators.skew import join_pairs


@dataclass(frozen=True)
class Hubs:
    """The ids with at least ``min_degree`` ratings. ``count`` is a lower bound on their number."""

    min_degree: int = 0
    count: int = 0

    @classmethod
    def of(cls, high_degree: HighDegreeIds) -> Hubs:
        """Select the high-degree ids whose squared degree exceeds the total rating count.

        There are no hubs unless ``high_degree.dominant`` is true. The number of hubs is less than
        the square root of the rating count, which bounds the size of a profile.
        """
        degrees = [
            degree
            for degree in high_degree.degrees.values()
            if degree**2 > high_degree.cells
        ]
        return (
            cls(min(degrees), len(degrees))
            if degrees and high_degree.dominant
            else cls()
        )

    def __len__(self) -> int:
        return self.count

    def contain(self, degree_column: str) -> Column:
        """Return a condition that is true where ``degree_column`` meets the hub threshold."""
        return F.col(degree_column) >= self.min_degree if self else F.lit(False)

    def profiles(
        self, cells: DataFrame, group_key: str, hub_column: str, degree_column: str
    ) -> DataFrame:
        """Collect hub ratings into a sorted ``profile`` for each ``group_key`` that has any."""
        entries = F.collect_list(F.struct(F.col(hub_column).alias("hub"), "stars"))
        hub_ratings = cells.where(self.contain(degree_column))
        return hub_ratings.groupBy(group_key).agg(
            F.sort_array(entries).alias("profile")
        )


def hub_moments() -> Column:
    """Return a struct of ``MOMENTS`` over the hubs shared by ``profile_1`` and ``profile_2``."""
    terms = moment_sql("first.stars", "second.stars")
    initial_sql = ", ".join(
        f"0{'D' if i else 'L'} as {name}" for i, name in enumerate(MOMENTS)
    )
    merge_sql = ", ".join(f"sums.{name} + {terms[name]} as {name}" for name in MOMENTS)
    matches_sql = "filter(coalesce(profile_2, array()), other -> other.hub = first.hub)"
    return F.expr(
        f"aggregate(coalesce(profile_1, array()), struct({initial_sql}),"
        f" (so_far, first) -> aggregate({matches_sql}, so_far, (sums, second) -> struct({merge_sql})))"
    )


def with_hub_moments(pairs: DataFrame) -> DataFrame:
    """Add :func:`hub_moments` as columns, using a generator so filters do not recompute them."""
    return pairs.select("*", F.inline(F.array(hub_moments())))


def pair_by_shared_hub(profiles: DataFrame) -> DataFrame:
    """Return each ordered pair of rows whose profiles share a hub, including self-pairs."""
    by_hub = profiles.withColumn("hub", F.explode("profile.hub"))
    min_shared_hub = F.array_min(F.array_intersect("profile_1.hub", "profile_2.hub"))
    return (
        join_pairs(by_hub, by_hub, "hub")
        .where(F.col("hub") == min_shared_hub)
        .drop("hub")
    )
