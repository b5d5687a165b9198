"""Neighbour selection settings and fallback weights for item-based prediction."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemesh.functions.ratings import PAIR

# Fallback weights for an undefined correlation: the business has no raters in common with the
# target, or either one's ratings have zero variance across the common raters.
NO_OVERLAP_WEIGHT = 0.1
CONSTANT_WEIGHT = 1.0


@dataclass(frozen=True)
class Neighbourhood:
    """Selects the top ``k`` of a user's businesses, or the top ``fraction`` if ``k`` is unset.

    ``positive_only`` restricts the candidates to those with a positive weight. A sequence of ``k``
    values produces one prediction per value in a single pass over the weights.
    """

    fraction: float = 0.5
    k: int | Sequence[int] | None = None
    positive_only: bool = False

    def with_sizes(self, df: DataFrame, num_candidates: Column) -> DataFrame:
        """Repeat rows for each ``k`` and add ``size``, the number of neighbours to keep."""
        fraction_size = F.floor(num_candidates * self.fraction + 1e-9)
        size = fraction_size if self.k is None else F.least("k", num_candidates)
        return self.with_k(df).withColumn("size", size)

    def with_k(self, df: DataFrame) -> DataFrame:
        """Add a ``k`` column, repeating rows for each value. It is 0 when selecting by fraction."""
        if isinstance(self.k, Sequence):
            return df.withColumn("k", F.explode(F.lit(list(self.k))))
        return df.withColumn("k", F.lit(self.k or 0))

    def side_by_side(self, df: DataFrame, *columns: str) -> DataFrame:
        """Aggregate to one row per pair, with a ``by_k`` array of ``(k, *columns)`` structs."""

        def build_struct(k: int) -> Column:
            fields = (
                F.max(F.when(F.col("k") == k, F.col(name))).alias(name)
                for name in columns
            )
            return F.struct(F.lit(k).alias("k"), *fields)

        return df.groupBy(*PAIR).agg(F.array(*map(build_struct, self.k)).alias("by_k"))

    def sizes(self, num_candidates: int) -> dict[int, int]:
        """Return the neighbour count per ``k`` for a single request, as in :meth:`with_sizes`."""
        if self.k is None:
            return {0: min(int(num_candidates * self.fraction + 1e-9), num_candidates)}
        k_values = self.k if isinstance(self.k, Sequence) else [self.k]
        return {k: min(k, num_candidates) for k in k_values}


TOP_HALF = Neighbourhood()
