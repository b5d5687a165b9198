"""Rating predictions using neighbours found by similarity search."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemesh.functions.pearson import MOMENTS, moment_sums
from tastemesh.functions.ratings import DEFAULT_STARS, PAIR
from tastemesh.functions.sketches import may_contain, bloom_filter
from tastemesh.operators.completion import clip_predictions, fill_cold_start
from tastemesh.operators.hubs import Hubs, with_hub_moments
from tastemesh.operators.matrix import RatingMatrix
from tastemesh.operators.neighbourhood.requests import Requests
from tastemesh.operators.neighbourhood.user_based import (
    UNRATED,
    predict_from_votes,
    user_corating_stats,
    user_pearson,
    weighted_deviation,
)
from tastemesh.operators.prepare import (
    distinct_pairs,
    join_sides,
    latest_ratings,
    side_means,
)
from tastemesh.operators.similarity.copies import symmetrize_pairs
from tastemesh.operators.similarity.exact import find_exact_pairs
from tastemesh.operators.similarity.family import SetFamily, sketch_sets
from tastemesh.operators.skew import skew_join, add_column_suffix, tiled_join
from tastemesh.sources.workspace import materialize

# Users overlap far less than near-duplicates do, so use a few LSH bands with one hash value each.
USER_BANDS = 4


def predict_from_similar_items(
    train: DataFrame,
    pairs: DataFrame,
    threshold: float = 0.5,
    default: float = DEFAULT_STARS,
) -> DataFrame:
    """Return ``neighbour_count, prediction`` per pair from the user's ratings of similar items.

    Each rating is weighted by the Jaccard similarity between its business's raters and the
    target's. A warm pair with no such ratings falls back to the user's mean.
    """
    ratings = materialize(latest_ratings(train).select(*PAIR, "stars"))
    edges = ratings.select("business_id", "user_id").toDF("set_id", "member")
    family = SetFamily.of_stored(edges, materialize(sketch_sets(edges)))
    similar_pairs = materialize(symmetrize_pairs(find_exact_pairs(family, threshold)))
    requested = materialize(distinct_pairs(pairs).join(ratings, PAIR, "left"))

    # Businesses with identical rater sets share all similarities, so sum a user's stars per group.
    group_totals = (
        family.copies.represent(ratings, "business_id", "set_id_2")
        .groupBy("user_id", "set_id_2")
        .agg(F.count("*").alias("count"), F.sum("stars").alias("total"))
    )
    has_target = (F.col("set_id_1") == F.col("set_id_2")) & F.col("stars").isNotNull()
    count = F.col("count") - has_target.cast("int")
    total = F.col("total") - F.when(has_target, F.col("stars")).otherwise(0)
    average = F.try_divide(
        F.sum(F.col("similarity") * total), F.sum(F.col("similarity") * count)
    )
    neighbour_stats = (
        tiled_join(
            family.copies.represent(requested, "business_id", "set_id_1"),
            similar_pairs,
            "set_id_1",
        )
        .join(group_totals, ["user_id", "set_id_2"])
        .groupBy(*PAIR)
        .agg(F.sum(count).alias("neighbour_count"), average.alias("average"))
    )
    prediction = F.when(
        F.col("business_mean").isNotNull(), F.coalesce("average", "user_mean")
    )
    raw_predictions = (
        join_sides(requested, side_means(ratings), "mean")
        .join(neighbour_stats, PAIR, "left")
        .withColumns(
            {
                "neighbour_count": F.zeroifnull("neighbour_count"),
                "prediction": prediction,
            }
        )
    )
    predictions = clip_predictions(fill_cold_start(raw_predictions, default))
    return predictions.select(*PAIR, "neighbour_count", "prediction")


def compute_user_buckets(matrix: RatingMatrix, bands: int = USER_BANDS) -> DataFrame:
    """Return ``user_id, buckets, hub_buckets`` using MinHash weighted by inverse business degree.

    In each band, a user's bucket is determined by their rated business with the smallest
    exponentially distributed hash. Very popular businesses say little about a user's preferences
    and are rarely selected. ``hub_buckets`` is the subset of ``buckets`` determined by a hub.
    """

    def build_hash_sql(band: int) -> str:
        uniform = f"(pmod(xxhash64(business_hash, {band}), {2**52}) + 0.5) / {2**52}D"
        return f"-ln({uniform}) * business_degree"

    # Hash the original ids because codes are not stable across runs.
    businesses = matrix.ids.where("side = 'business'").selectExpr(
        "code as business_id", "xxhash64(side, id) as business_hash"
    )
    high_degree = matrix.crowds["business"]
    ratings = high_degree.hot.join(
        matrix.cells.select(*PAIR, "business_degree"), businesses, "business_id"
    )
    # Shuffle by user before computing the per-band hashes, which are larger than the rating itself.
    ratings = matrix.crowds["user"].hot.cluster(ratings.drop("business_id"), "user_id")
    signatures = ratings.groupBy("user_id").agg(
        *(
            F.expr(f"xxhash64({i}, min({build_hash_sql(i)})) as bucket_{i}")
            for i in range(bands)
        ),
        *(
            F.expr(f"min_by(business_degree, {build_hash_sql(i)}) as degree_{i}")
            for i in range(bands)
        ),
    )
    buckets = [F.col(f"bucket_{i}") for i in range(bands)]
    hub_buckets = [
        F.when(Hubs.of(high_degree).contain(f"degree_{i}"), buckets[i])
        for i in range(bands)
    ]
    return signatures.select(
        "user_id",
        F.array(buckets).alias("buckets"),
        F.array_compact(F.array(hub_buckets)).alias("hub_buckets"),
    )


def predict_from_user_buckets(
    requests: Requests, bands: int = USER_BANDS, default: float = DEFAULT_STARS
) -> DataFrame:
    """Compute user-based predictions from all raters who share an LSH bucket with the user.

    A neighbour has rated both the target and the business that determines the shared bucket (see
    :func:`compute_user_buckets`). Neighbours are aggregated by profile if both businesses are hubs,
    and weighted individually otherwise.
    """
    buckets = materialize(compute_user_buckets(requests.matrix, bands))
    hubs = Hubs.of(requests.matrix.crowds["business"])
    if len(hubs) < 2:
        votes = _aggregate_pairwise_votes(requests, buckets)
    else:
        rows = requests.hot.join(
            requests.rows.where(UNRATED), buckets.drop("buckets"), "user_id"
        )
        is_hub_request = hubs.contain("business_degree") & (F.size("hub_buckets") > 0)
        bucketed = replace(requests, rows=materialize(rows))
        votes = _aggregate_pairwise_votes(bucketed.where(~is_hub_request), buckets)
        votes = votes.unionByName(
            _aggregate_hub_votes(bucketed.where(is_hub_request), buckets, hubs)
        )
    return predict_from_votes(requests, votes, default)


def _aggregate_pairwise_votes(requests: Requests, buckets: DataFrame) -> DataFrame:
    coratings = _get_shared_ratings(
        requests, _find_bucket_neighbours(requests, buckets.drop("hub_buckets"))
    )
    by_neighbour = coratings.groupBy(*PAIR, "neighbour_id", "neighbour_stars")
    return weighted_deviation(
        user_pearson(by_neighbour.agg(*moment_sums("own_stars", "other_stars")))
    )


def _aggregate_hub_votes(
    requests: Requests, buckets: DataFrame, hubs: Hubs
) -> DataFrame:
    """Aggregate votes for requests whose target is a hub and whose user is in a hub bucket.

    Raters in a hub bucket are grouped by profile and weighted as if they had co-rated only hubs
    with the user. For the few neighbours who also co-rated a non-hub business, that vote is
    replaced by one computed from all their co-ratings.
    """
    cells = requests.matrix.cells
    profiles = hubs.profiles(cells, "user_id", "business_id", "business_degree")
    bucketed_profiles = materialize(profiles.join(buckets, "user_id"))
    users = add_column_suffix(bucketed_profiles, "_1", "user_id")
    raters = add_column_suffix(bucketed_profiles, "_2", "user_id").withColumnRenamed(
        "user_id", "neighbour_id"
    )
    shares_hub_bucket = F.arrays_overlap("hub_buckets_1", "hub_buckets_2")

    group_keys = ["business_id", "profile_1", "hub_buckets_1"]
    requested = materialize(
        requests.hot.join(requests.rows.select(*PAIR), users, "user_id")
    )
    hub_ratings = cells.where(hubs.contain("business_degree")).selectExpr(
        "user_id as neighbour_id", "business_id", "stars as neighbour_stars"
    )
    rater_groups = materialize(
        hub_ratings.join(raters.where("size(hub_buckets_2) > 0"), "neighbour_id")
        .groupBy("business_id", "neighbour_stars", "profile_2", "hub_buckets_2")
        .count()
    )
    matched = tiled_join(
        requested.select(*group_keys).distinct(), rater_groups, "business_id"
    ).where(shares_hub_bucket)
    group_votes = weighted_deviation(
        user_pearson(with_hub_moments(matched)), group_keys, F.col("count")
    )

    stats = user_corating_stats(requests, counted=~hubs.contain("other_degree"))
    stats = requests.hot.join(
        requests.hot.join(stats, users, "user_id"), raters, "neighbour_id"
    )
    neighbours = stats.where(F.arrays_overlap("buckets_1", "buckets_2"))
    corrections = (
        with_hub_moments(
            neighbours.withColumnsRenamed({m: f"other_{m}" for m in MOMENTS})
        )
        .withColumn(
            "times",
            F.explode(F.when(shares_hub_bucket, F.lit([1, -1])).otherwise(F.lit([1]))),
        )
        .withColumns({m: F.expr(f"{m} + if(times > 0, other_{m}, 0)") for m in MOMENTS})
    )
    votes = weighted_deviation(user_pearson(corrections), times=F.col("times"))
    votes = votes.union(
        skew_join(requested, materialize(group_votes), group_keys).select(
            *votes.columns
        )
    )
    totals = (F.sum(name).alias(name) for name in votes.columns if name not in PAIR)
    return votes.groupBy(*PAIR).agg(*totals)


def _find_bucket_neighbours(requests: Requests, buckets: DataFrame) -> DataFrame:
    """Join each request to ``neighbour_id, neighbour_stars, degree`` of raters sharing a bucket.

    Only raters of a target business are considered. A Bloom filter drops most of those who share no
    bucket with a requesting user before the join.
    """

    def explode_buckets(df: DataFrame) -> DataFrame:
        with_buckets = requests.hot.join(df, buckets, "user_id")
        return with_buckets.select(*df.columns, F.explode("buckets").alias("bucket"))

    requested = explode_buckets(
        requests.rows.where(UNRATED).select(*PAIR, "user_degree")
    )
    bucket_filters = materialize(
        requested.groupBy("business_id").agg(bloom_filter("bucket").alias("wanted"))
    )
    raters = explode_buckets(
        requests.hot.join(requests.matrix.cells, bucket_filters, "business_id")
    )
    raters = raters.where(may_contain("wanted", "bucket")).selectExpr(
        "bucket",
        "business_id",
        "user_id as neighbour_id",
        "stars as neighbour_stars",
        "user_degree as degree",
    )
    matched = tiled_join(requested, materialize(raters), ["bucket", "business_id"])
    return matched.drop("bucket").distinct()


def _get_shared_ratings(requests: Requests, pairs: DataFrame) -> DataFrame:
    """Return ``own_stars, other_stars`` for each business rated by both users in a pair.

    The join expands the user with fewer ratings and looks up the other user's matching ratings.
    """
    cells = requests.matrix.cells.select(*PAIR, "stars")

    def select_by_degree(if_user_smaller: str, otherwise: str) -> Column:
        return F.expr(f"if(user_degree <= degree, {if_user_smaller}, {otherwise})")

    oriented_pairs = pairs.withColumns(
        {
            "walker": select_by_degree("user_id", "neighbour_id"),
            "partner": select_by_degree("neighbour_id", "user_id"),
        }
    )
    expanded = requests.hot.join(
        cells.toDF("walker", "other_id", "walked"), oriented_pairs, "walker"
    )
    coratings = expanded.join(
        cells.toDF("partner", "other_id", "found"), ["partner", "other_id"]
    )
    return coratings.withColumns(
        {
            "own_stars": select_by_degree("walked", "found"),
            "other_stars": select_by_degree("found", "walked"),
        }
    )
