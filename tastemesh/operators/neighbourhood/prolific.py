"""Request handling for heavy users, who have rated a very large number of businesses.

Expanding a heavy user's full history for each of their requests would take quadratic time.
Co-ratings are instead found by joining the target's raters to their other ratings.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemesh import settings
from tastemesh.functions.pearson import moment_sums
from tastemesh.functions.ratings import PAIR
from tastemesh.operators.hubs import Hubs
from tastemesh.operators.neighbourhood.requests import Requests
from tastemesh.operators.skew import skew_join, tiled_join
from tastemesh.sources.workspace import materialize


def split_heavy_user_requests(
    requests: Requests, hubs: Hubs = Hubs()
) -> tuple[Requests, Requests | None]:
    """Split warm requests into those served by user history and those cheaper via target raters.

    Requests are split only if heavy users would otherwise account for most of the work. Raters in
    ``hubs`` are not traversed, so they add no cost.
    """
    matrix = requests.matrix
    degree = F.col("user_degree")
    if not matrix.crowds["user"].dominant:
        return requests, None
    is_hot = degree > settings.get_max_join_key_rows(matrix.spark)
    excess_cost = requests.rows.agg(
        F.sum(F.when(is_hot, degree).otherwise(-degree))
    ).first()[0]
    if excess_cost is None or excess_cost <= 0:
        return requests, None

    rater_cost = F.when(hubs.contain("user_degree"), 0).otherwise(degree)
    fanout = matrix.cells.groupBy("business_id").agg(F.sum(rater_cost).alias("reach"))
    cost = F.col("reach") - F.when(F.col("known_stars").isNull(), 0).otherwise(
        rater_cost
    )
    is_heavy = (
        is_hot & (cost < degree) & (cost <= settings.get_max_group_rows(matrix.spark))
    )
    joined = requests.hot.join(requests.rows, fanout, "business_id")
    flagged = replace(
        requests, rows=materialize(joined.withColumn("is_prolific", is_heavy))
    )
    return flagged.where("not is_prolific"), flagged.where("is_prolific")


def coratings_via_raters(requests: Requests, hubs: Hubs = Hubs()) -> DataFrame:
    """Find each request's co-ratings through the target's raters, excluding ``hubs``.

    Rows include ``other_id, own_stars`` and ``rater_id, target_stars, other_stars``.
    """
    cells = requests.matrix.cells
    non_hub_cells = cells.where(~hubs.contain("user_degree")).select(*PAIR, "stars")
    raters = tiled_join(
        requests.rows.select(*PAIR),
        non_hub_cells.toDF("rater_id", "business_id", "target_stars"),
        PAIR[1],
    )
    raters = materialize(raters.where(F.col("rater_id") != F.col("user_id")))
    coratings = tiled_join(
        raters, non_hub_cells.toDF("rater_id", "other_id", "other_stars"), "rater_id"
    )
    user_ratings = cells.drop("user_degree").toDF(
        "user_id", "other_id", "own_stars", "other_degree"
    )
    return skew_join(materialize(coratings), user_ratings, ["user_id", "other_id"])


@dataclass(frozen=True)
class HubWeightInputs:
    """Inputs for computing item-based weights without a row per request and business.

    Attributes:
        asked: each request with its ``user_degree`` and the target's ``profile_1``, excluding the
            requesting user.
        histories: ``user_id, user_degree, neighbour_id, stars, profile_2`` for requesting users.
        shared: ``asked`` joined to each ``neighbour_id`` that shares non-hub raters with the
            target, with the user's ``stars`` for it and the moments over those raters.
    """

    asked: DataFrame
    histories: DataFrame
    shared: DataFrame

    @classmethod
    def of(cls, requests: Requests, hubs: Hubs) -> HubWeightInputs:
        cells = requests.matrix.cells
        hot_keys = requests.hot
        profiles = materialize(
            hubs.profiles(cells, "business_id", "user_id", "user_degree")
        )
        profile_expr = "filter(coalesce(profile, array()), entry -> entry.hub != user_id) as profile_1"
        request_df = hot_keys.join(requests.rows, profiles, "business_id", "left")
        request_df = materialize(
            request_df.selectExpr(*PAIR, "user_degree", profile_expr)
        )
        histories = hot_keys.join(
            cells, request_df.select("user_id").distinct(), "user_id", "left_semi"
        )
        histories = histories.selectExpr(
            "user_id", "user_degree", "business_id as neighbour_id", "stars"
        )
        histories = hot_keys.join(
            histories,
            profiles.toDF("neighbour_id", "profile_2"),
            "neighbour_id",
            "left",
        )
        moments = (
            coratings_via_raters(requests, hubs)
            .withColumnsRenamed({"other_id": "neighbour_id", "own_stars": "stars"})
            .groupBy(*PAIR, "neighbour_id", "stars")
            .agg(*moment_sums("target_stars", "other_stars"))
        )
        return cls(
            request_df,
            materialize(histories),
            skew_join(materialize(moments), request_df, PAIR),
        )

    def split_by_profile(self) -> tuple[HubWeightInputs, HubWeightInputs]:
        """Split the inputs into frequently requested ``(user_id, profile_1)`` keys and the rest."""
        key = ["user_id", "profile_1"]
        threshold = settings.get_max_duplicate_sets(self.asked.sparkSession)
        frequent = materialize(
            self.asked.groupBy(*key).count().where(F.col("count") > threshold)
        )

        def filter_inputs(how: str) -> HubWeightInputs:
            request_df, moments = (
                skew_join(df, frequent, key, how) for df in (self.asked, self.shared)
            )
            return HubWeightInputs(materialize(request_df), self.histories, moments)

        return filter_inputs("left_semi"), filter_inputs("left_anti")
