"""Prediction requests and the co-ratings needed to score them.

Both prediction methods need the same inputs for a user and a target business: the *other*
businesses the user rated, and the *raters* each has in common with the target. Looking these up by
business pair, or *link*, avoids pairing the raters of a popular business with each other.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemesh import settings
from tastemesh.concurrency import run_concurrently
from tastemesh.functions.ratings import PAIR, SIDES
from tastemesh.operators.matrix import RatingMatrix
from tastemesh.operators.narrowing import with_bloom_flag, bloom_prefilter
from tastemesh.operators.neighbourhood.link_filter import (
    may_be_linked,
    with_link_filters,
)
from tastemesh.operators.prepare import distinct_pairs, join_sides
from tastemesh.operators.skew import (
    NO_HOT_KEYS,
    HotKeys,
    SaltingStrategy,
    fits_broadcast,
    join_pairs,
    add_column_suffix,
    tiled_join,
)
from tastemesh.sources.workspace import IterationCheckpoint, materialize, scratch_scope

# A link's two businesses in canonical order, regardless of which is the target.
LINK_KEY = ["low", "high"]
_USER_COLUMNS = ["user_id", "user_degree"]


@dataclass(frozen=True)
class Requests:
    """Distinct pairs to predict, resolved against a rating matrix.

    Attributes:
        rows: original ids in ``asked_user, asked_business``; encoded ids in ``user_id,
            business_id``; each side's ``_degree`` and ``_mean``; ``known_stars``; and ``is_cold``.
        hot: encoded ids that are hot keys in the matrix or the requests.
    """

    matrix: RatingMatrix
    rows: DataFrame
    hot: HotKeys

    @classmethod
    def of(cls, train: DataFrame | RatingMatrix, pairs: DataFrame) -> Requests:
        matrix, hot_keys = run_concurrently(
            pairs.sparkSession,
            lambda: RatingMatrix.of(train),
            lambda: HotKeys.of(pairs.dropna(subset=PAIR), *PAIR),
        )
        unique_pairs = distinct_pairs(pairs)
        encoded = join_sides(
            unique_pairs, matrix.ids, "code", "degree", "mean", hot=hot_keys
        )
        encoded = encoded.withColumnsRenamed(
            {f"{side}_id": f"asked_{side}" for side in SIDES}
            | {f"{side}_code": f"{side}_id" for side in SIDES}
        )
        is_cold = F.expr("user_id is null or business_id is null")
        rows = _with_known_stars(encoded.withColumn("is_cold", is_cold), matrix.cells)
        is_covered = (hot_keys | matrix.hot) == matrix.hot
        return cls(
            matrix,
            rows,
            matrix.hot if is_covered else matrix.hot | HotKeys.of(rows, *PAIR),
        )

    def where(self, condition: Column | str) -> Requests:
        return replace(self, rows=self.rows.where(condition))

    def described(self) -> DataFrame:
        """Return the rows with original ids in place of encoded ids."""
        return self.rows.drop(*PAIR).withColumnsRenamed(
            {f"asked_{s}": f"{s}_id" for s in SIDES}
        )

    def answer(self, results: DataFrame) -> DataFrame:
        """Left-join ``results`` to the requests and restore their ids with :meth:`described`."""
        warm = self.rows.where("not is_cold").join(results, PAIR, "left")
        combined = warm.unionByName(
            self.rows.where("is_cold"), allowMissingColumns=True
        )
        return replace(self, rows=combined).described()

    @property
    def hot_links(self) -> HotKeys | None:
        """Hot link keys: empty if no link can have two hot endpoints, otherwise None (unknown)."""
        at_most_one_hot = len(self.matrix.crowds["business"].degrees) <= 1
        return NO_HOT_KEYS if at_most_one_hot and self.hot == self.matrix.hot else None

    def histories(self) -> DataFrame:
        """Join each request to its user's ratings, adding ``other_id, own_stars`` and the link key.

        The join is materialized because each prediction method reads it more than once.
        """
        user_skew = self.matrix.crowds["user"]
        request_df = self.rows.select(
            *PAIR, "user_degree", "business_degree", "known_stars"
        )
        ratings = bloom_prefilter(
            self.matrix.cells, request_df, "user_id"
        ).withColumnsRenamed(
            {
                "business_id": "other_id",
                "stars": "own_stars",
                "business_degree": "other_degree",
            }
        )
        if user_skew.dominant or self.hot != self.matrix.hot:
            joined = tiled_join(ratings, request_df, _USER_COLUMNS)
        else:
            joined = user_skew.by_degree.join(ratings, request_df, _USER_COLUMNS)
        endpoints = "business_id, other_id"
        link_exprs = f"least({endpoints}) as low", f"greatest({endpoints}) as high"
        return materialize(joined).selectExpr("*", *link_exprs)

    def common_raters(self, histories: DataFrame) -> DataFrame:
        """Return ``low, high, rater_id, low_stars, high_stars`` for the links in ``histories``.

        The result may include extra links. Each rater's targets are paired with their other
        businesses. If heavy raters would generate most of these pairs, they are looked up per link
        instead. Only linked businesses' ratings are used, so a few requests cost about one scan.
        """
        cells = with_link_filters(self.matrix.cells, histories, self.hot)
        user_skew = self.matrix.crowds["user"]
        if not user_skew.dominant:
            return _pair_with_targets(cells, user_skew.by_degree)
        is_hot = F.col("user_degree") > settings.get_max_join_key_rows(
            self.matrix.spark
        )
        coratings = _pair_with_targets(cells.where(~is_hot), NO_HOT_KEYS)
        return coratings.union(self._look_up(cells.where(is_hot), histories))

    def _look_up(self, cells: DataFrame, histories: DataFrame) -> DataFrame:
        """Join the raters of each link's lower-degree endpoint to those of its other endpoint."""
        links = histories.selectExpr(
            "if(business_degree = other_degree, low, "
            "   if(business_degree < other_degree, business_id, other_id)) as business_id_1",
            "if(business_id_1 = low, high, low) as business_id_2",
        )
        ratings = cells.select(*PAIR, "stars")
        left = add_column_suffix(ratings, "_1", "user_id")
        right = add_column_suffix(ratings, "_2", "user_id")
        raters = tiled_join(links.distinct(), left, "business_id_1", self.hot_links)
        return _to_link_rows(raters.join(right, ["user_id", "business_id_2"]))


def _with_known_stars(encoded: DataFrame, cells: DataFrame) -> DataFrame:
    """Add ``known_stars`` to the requests and checkpoint them.

    Few requested pairs have a rating, so only Bloom filter matches go through the shuffle join.
    """
    checkpoint = IterationCheckpoint(compact=True)
    ratings = cells.selectExpr(*PAIR, "stars as known_stars")
    if fits_broadcast(cells):
        return checkpoint.replace(encoded.join(F.broadcast(ratings), PAIR, "left"))
    encoded = checkpoint.replace(encoded)
    with scratch_scope():
        ratings = materialize(bloom_prefilter(ratings, encoded, *PAIR), compact=True)
        encoded = with_bloom_flag(encoded, ratings, "may_match", *PAIR)
        # Cold-start rows never match, and their null join keys would hash to a single partition.
        joined = encoded.where("may_match and not is_cold").join(ratings, PAIR, "left")
        rows = joined.unionByName(
            encoded.where("is_cold or not may_match"), allowMissingColumns=True
        )
        return checkpoint.replace(rows.drop("may_match"))


def _pair_with_targets(cells: DataFrame, salting: SaltingStrategy) -> DataFrame:
    """Self-join on user, emitting each pair once and pruning most non-links before the shuffle."""
    # A predicate on only one side would be pushed down and prevent exchange reuse between sides.
    return _to_link_rows(
        join_pairs(cells, cells, _USER_COLUMNS, salting)
        .where(
            "if(is_target_2, is_target_1 and business_id_1 <= business_id_2, is_target_1)"
        )
        .where(may_be_linked())
    )


def _to_link_rows(coratings: DataFrame) -> DataFrame:
    return coratings.selectExpr(
        "least(business_id_1, business_id_2) as low",
        "greatest(business_id_1, business_id_2) as high",
        "user_id as rater_id",
        "if(business_id_1 < business_id_2, stars_1, stars_2) as low_stars",
        "if(business_id_1 < business_id_2, stars_2, stars_1) as high_stars",
    )


def orient_to_target(low_col: str, high_col: str) -> tuple[Column, Column]:
    """Reorder a link's (low, high) columns as (target, other)."""
    return (
        F.expr(f"if(business_id = low, {low_col}, {high_col})"),
        F.expr(f"if(business_id = low, {high_col}, {low_col})"),
    )
