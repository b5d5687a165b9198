"""Exact nearest-neighbour lists for businesses and users, and recommendations based on them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemesh import settings
from tastemesh.functions.pearson import pearson
from tastemesh.functions.ratings import PAIR, rounded_sort_key
from tastemesh.functions.sketches import jaccard
from tastemesh.operators.matrix import RatingMatrix
from tastemesh.operators.ranking import top_per_group
from tastemesh.operators.similarity.copies import SET_PAIR, symmetrize_pairs
from tastemesh.operators.similarity.overlap import Overlaps
from tastemesh.operators.skew import NO_HOT_KEYS, HotKeys
from tastemesh.sources.workspace import materialize


def nearest_businesses(ratings: DataFrame, k: int = 10) -> DataFrame:
    """Return each business's ``k`` nearest neighbours by Jaccard similarity of their raters.

    Ties are broken by the lower id.

    Columns: ``business_id, neighbour_rank, neighbour_id, shared_count, similarity``.
    """
    matrix = RatingMatrix.of_visits(ratings)
    neighbours = _build_neighbour_lists(matrix, k)
    return _decode_ids(
        matrix, neighbours, business_id="business", neighbour_id="business"
    )


def _build_neighbour_lists(matrix: RatingMatrix, k: int) -> DataFrame:
    # Among businesses that overlap with a given one only on the same hubs, the smallest are the most
    # similar. Each profile thus needs only its k smallest, plus one since self-matches are excluded.
    overlaps = Overlaps.of(matrix, "business", keep=k + 1)
    pairs = overlaps.pairs(
        overlaps.with_smallest_on_hubs(overlaps.meetings(), k + 1)
    ).select(
        *SET_PAIR, "shared_count", jaccard(F.col("shared_count")).alias("similarity")
    )
    return _lists(overlaps, pairs, F.col("similarity"), k, "business_id")


def nearest_users(
    train: DataFrame | RatingMatrix, k: int = 10, min_shared: int = 3
) -> DataFrame:
    """Return each user's ``k`` nearest neighbours by Pearson correlation.

    Neighbours must have a positive correlation and at least ``min_shared`` co-rated businesses.

    Columns: ``user_id, neighbour_rank, neighbour_id, shared_count, weight``.
    """
    matrix = RatingMatrix.of(train)
    overlaps = Overlaps.of(matrix, "user", min_size=min_shared, keep=k + 1)
    weight = pearson(constant=None)
    matches = overlaps.with_best_on_hubs(
        overlaps.meetings(), k + 1, min_shared, rounded_sort_key(weight)
    )
    pairs = (
        overlaps.pairs(matches)
        .select(*SET_PAIR, "shared_count", weight.alias("weight"))
        .where((F.col("shared_count") >= min_shared) & (F.col("weight") > 0))
    )
    neighbours = _lists(
        overlaps, pairs, rounded_sort_key(F.col("weight")), k, "user_id"
    )
    return _decode_ids(matrix, neighbours, user_id="user", neighbour_id="user")


def _lists(
    overlaps: Overlaps, pairs: DataFrame, score: Column, k: int, id_column: str
) -> DataFrame:
    directed_pairs = symmetrize_pairs(pairs).withColumnsRenamed(
        {"set_id_1": id_column, "set_id_2": "neighbour_id"}
    )
    top_k = top_per_group(
        directed_pairs, [id_column], [score.desc(), "neighbour_id"], k, "neighbour_rank"
    )
    top_k = top_k.select(
        id_column, "neighbour_rank", *directed_pairs.drop(id_column).columns
    )
    return overlaps.copies.spread(top_k, id_column)


def recommend_by_audience(
    ratings: DataFrame, k: int = 10, num_neighbours: int = 10
) -> DataFrame:
    """Return ``user_id, list_rank, business_id, score`` for each user's top ``k`` unrated businesses.

    Each business the user rated votes for its ``num_neighbours`` nearest neighbours, weighted by
    similarity.
    """
    matrix = RatingMatrix.of_visits(ratings)
    neighbours_agg = F.collect_list(F.struct("neighbour_id", "similarity")).alias(
        "kept"
    )
    neighbour_lists = (
        _build_neighbour_lists(matrix, num_neighbours)
        .groupBy("business_id")
        .agg(neighbours_agg)
    )
    neighbour_lists = materialize(
        neighbour_lists.select("business_id", "kept.neighbour_id", "kept.similarity")
    )
    is_hot_user = F.col("user_degree") > settings.get_max_join_key_rows(matrix.spark)
    regular_ratings, hot_ratings = (
        matrix.hot.join(
            matrix.cells.where(condition).select(*PAIR),
            neighbour_lists,
            "business_id",
            "left",
        )
        for condition in (~is_hot_user, is_hot_user)
    )
    # Partition regular users by user_id before exploding the neighbour arrays, so that summing and
    # ranking need no further shuffle.
    recommendations = _top_k_by_votes(
        NO_HOT_KEYS.cluster(regular_ratings, "user_id"), k
    )
    if matrix.crowds["user"].degrees:
        recommendations = recommendations.union(_top_k_by_votes(hot_ratings, k))
    return _decode_ids(matrix, recommendations, business_id="business", user_id="user")


def _top_k_by_votes(rated_businesses: DataFrame, k: int) -> DataFrame:
    """Rank each user's top ``k`` businesses from the ``neighbour_id`` and ``similarity`` arrays."""
    # Append the rated business itself; arrays_zip pads its similarity with null, marking it as rated.
    votes = rated_businesses.selectExpr(
        "user_id",
        "inline(arrays_zip(array_append(coalesce(neighbour_id, array()), business_id),"
        " coalesce(similarity, array()))) as (business_id, similarity)",
    )
    scores = (
        votes.groupBy(*PAIR)
        .agg(
            F.sum("similarity").alias("score"),
            F.expr("bool_or(similarity is null) as is_rated"),
        )
        .where("not is_rated")
    )
    order_by = [rounded_sort_key(F.col("score")).desc(), "business_id"]
    top_k = top_per_group(scores, ["user_id"], order_by, k, "list_rank")
    return top_k.select("user_id", "list_rank", "business_id", "score")


def _decode_ids(matrix: RatingMatrix, df: DataFrame, **sides: str) -> DataFrame:
    """Decode id columns, recomputing hot keys since an id with few ratings can be in most lists."""
    df = materialize(df)
    return matrix.decode(df, HotKeys.of(df, *sides), **sides)
