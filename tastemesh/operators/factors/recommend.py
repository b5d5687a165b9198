"""Top-k recommendations from a factor model, without a cross join of users and businesses.

A user's ranking of businesses depends only on the direction of their factor vector, so users are
grouped by direction into a bounded number of clusters (the ``cone`` column). For each cluster,
businesses are ranked by an upper bound on their score against any unit vector in the cluster, and
its users are scored against only the top candidates. A user's list is final once no remaining
business could improve it. The few remaining users are retried with tighter clusters and more
candidates.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemesh import settings
from tastemesh.functions.ratings import PAIR, is_valid_rating
from tastemesh.functions.vectors import dot, norm
from tastemesh.operators.factors.model import FactorModel
from tastemesh.operators.narrowing import bloom_prefilter
from tastemesh.operators.prepare import distinct_pairs
from tastemesh.operators.ranking import top_per_group
from tastemesh.operators.skew import tiled_join
from tastemesh.sources.workspace import materialize

MAX_USER_CLUSTERS = 64
RECOMMENDATION_COLUMNS = [
    "user_id",
    "list_rank",
    "business_id",
    "score",
    "user_factors",
    "business_factors",
]

_INITIAL_GRID_STEPS = 24
_DEPTH_GROWTH_FACTOR = 16


def recommend_als(
    model: FactorModel, train: DataFrame, k: int = 10, tolerance: float = 0.01
) -> DataFrame:
    """Return each user's top ``k`` businesses, excluding those they have a valid rating for.

    No omitted eligible business scores more than ``tolerance`` above the user's last result.
    """
    rank = model.settings.rank
    businesses = model.side("business")
    pending = model.side("user")
    business_count = businesses.count()
    ratings = train.where(is_valid_rating())
    max_pruned_score = norm(F.col("user_factors"), rank) * F.col("lowest_ceiling")
    is_final = (F.col("list_rank") == k) & (
        F.col("score") + tolerance >= max_pruned_score
    )

    depth = 3 * k
    grid_steps = _INITIAL_GRID_STEPS
    results = []
    while True:
        users, clusters = _cluster_users_by_direction(pending, rank, grid_steps)
        candidates = _build_cluster_candidates(businesses, clusters, rank, depth)
        top_k = _select_top_k(
            _get_unrated_candidates(users, candidates, ratings, depth), rank, k
        )
        if depth >= business_count:
            results.append(top_k)
            break
        top_k = materialize(top_k, compact=True)
        pending = materialize(
            pending.join(top_k.where(is_final), "user_id", "left_anti")
        )
        results.append(top_k.join(pending, "user_id", "left_anti"))
        if pending.isEmpty():
            break
        depth = depth * _DEPTH_GROWTH_FACTOR
        grid_steps = grid_steps * 2
    return reduce(
        DataFrame.union, (top_k.select(*RECOMMENDATION_COLUMNS) for top_k in results)
    )


def _cluster_users_by_direction(
    users: DataFrame, rank: int, grid_steps: int
) -> tuple[DataFrame, Column]:
    """Assign each user to the cluster with the nearest axis.

    Return the users with their cluster id in ``cone``, and an array of ``cone, axis, spread``
    structs. ``spread`` is the maximum angle between a cluster's axis and any of its users.
    """
    vector = F.col("user_factors")
    axes = F.lit(_find_cluster_axes(users, rank, grid_steps))
    projections = F.transform(
        axes,
        lambda axis, i: F.struct(
            dot(vector, axis, rank).alias("along"), i.alias("cone")
        ),
    )
    with_nearest_axis = users.withColumn("nearest", F.array_max(projections))
    assigned = materialize(with_nearest_axis.select(*users.columns, "nearest.*"))
    spreads = assigned.groupBy("cone").agg(
        F.max(_angle_to_axis(F.col("along"), norm(vector, rank)))
    )
    clusters = [
        F.struct(
            F.lit(i).alias("cone"), axes[i].alias("axis"), F.lit(spread).alias("spread")
        )
        for i, spread in spreads.take(MAX_USER_CLUSTERS) or [(0, 0.0)]
    ]
    return assigned.drop("along"), F.array(*clusters)


def _find_cluster_axes(
    users: DataFrame, rank: int, grid_steps: int
) -> list[list[float]]:
    """Quantise user directions to a grid and return unit vectors for the most populated cells."""
    vector = F.col("user_factors")
    cell = F.col("cell")
    quantised = F.transform(
        vector, lambda x: F.rint(F.try_divide(x * grid_steps, norm(vector, rank)))
    )
    ranked_axes = (
        users.groupBy(quantised.alias("cell"))
        .count()
        .where(norm(cell, rank) > 0)
        .orderBy(F.desc("count"), "cell")
        .select(F.transform(cell, lambda x: x / norm(cell, rank)))
    )
    return [row[0] for row in ranked_axes.take(MAX_USER_CLUSTERS)] or [
        [rank**-0.5] * rank
    ]


def _angle_to_axis(projection: Column, vector_norm: Column) -> Column:
    """Compute the angle between a vector and an axis from its scalar projection and norm.

    A zero vector scores the same in every direction and is treated as lying on the axis.
    """
    return F.acos(
        F.greatest(
            F.least(F.try_divide(projection, vector_norm), F.lit(1.0)), F.lit(-1.0)
        )
    )


def _build_cluster_candidates(
    businesses: DataFrame, clusters: Column, rank: int, depth: int
) -> DataFrame:
    """Return each cluster's top ``depth`` businesses by score upper bound.

    ``lowest_ceiling`` holds the minimum upper bound among the cluster's candidates.
    """
    vector = F.col("business_factors")
    angle = _angle_to_axis(dot(vector, F.col("axis"), rank), norm(vector, rank))
    upper_bound = norm(vector, rank) * F.cos(
        F.greatest(angle - F.col("spread"), F.lit(0.0))
    )
    with_bounds = businesses.select("*", F.inline(clusters)).select(
        "cone", *businesses.columns, upper_bound.alias("ceiling")
    )
    sort_order = [F.desc("ceiling"), "business_id"]
    candidates = materialize(
        top_per_group(with_bounds, ["cone"], sort_order, depth, "position")
    )
    min_bounds = candidates.groupBy("cone").agg(
        F.min("ceiling").alias("lowest_ceiling")
    )
    # Safe to broadcast: min_bounds has at most MAX_USER_CLUSTERS rows.
    return candidates.drop("ceiling", "position").join(F.broadcast(min_bounds), "cone")


def _get_unrated_candidates(
    users: DataFrame, candidates: DataFrame, ratings: DataFrame, depth: int
) -> DataFrame:
    """Join each user to their cluster's candidates, excluding businesses they have already rated.

    Small candidate sets are broadcast so that ranking them per user needs no further shuffle.
    """
    spark = users.sparkSession
    if MAX_USER_CLUSTERS * depth > settings.get_max_group_rows(spark):
        ratings = distinct_pairs(bloom_prefilter(ratings, users, "user_id"))
        return tiled_join(users, candidates, "cone").join(ratings, PAIR, "left_anti")
    candidate_ratings = ratings.join(
        F.broadcast(candidates.select("business_id")), "business_id", "left_semi"
    )
    rated_by_user = candidate_ratings.groupBy("user_id").agg(
        F.collect_set("business_id").alias("seen")
    )
    return (
        users.repartition(settings.get_fanout_partitions(spark), "user_id")
        .join(rated_by_user, "user_id", "left")
        .join(F.broadcast(candidates), "cone")
        .where("seen is null or not array_contains(seen, business_id)")
        .drop("seen")
    )


def _select_top_k(candidates: DataFrame, rank: int, k: int) -> DataFrame:
    score = dot(F.col("user_factors"), F.col("business_factors"), rank)
    scored = candidates.withColumn("score", score)
    return top_per_group(
        scored, ["user_id"], [F.desc("score"), "business_id"], k, "list_rank"
    )
