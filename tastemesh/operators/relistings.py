"""Entity resolution: merge businesses relisted under a new id into their original listing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemesh.functions.ratings import PAIR, is_valid_rating
from tastemesh.operators.prepare import deduplicate_events
from tastemesh.operators.ranking import top_per_group
from tastemesh.operators.similarity.exact import match_new_sets
from tastemesh.operators.skew import HotKeys


def find_relistings(
    train: DataFrame, feed: DataFrame, threshold: float = 0.5, min_shared: int = 2
) -> DataFrame:
    """Return ``replaced_id, surviving_id, similarity`` for businesses relisted in the feed.

    Each new business is matched to the existing one with the most similar rater set, with ties
    broken by smallest id. One shared rater is insufficient evidence, so ``min_shared`` are required.
    """
    matches = match_new_sets(train, feed, threshold).where(
        F.col("shared") >= min_shared
    )
    best_matches = top_per_group(
        matches, ["new_id"], [F.desc("similarity"), "old_id"], 1, "place"
    )
    return best_matches.selectExpr(
        "new_id as replaced_id", "old_id as surviving_id", "similarity"
    )


def merge_relisted(
    train: DataFrame, feed: DataFrame, relistings: DataFrame
) -> DataFrame:
    """Remap relisted businesses to their surviving ids and return each pair's current ``stars``.

    Events take precedence over training rows. Conflicts between events are resolved by latest
    ``rated_at``, then highest ``event_id``; between training rows, by highest ``seq``.
    ``rated_business_id`` is the selected row's id before remapping, and ``row_count`` is the pair's
    number of valid rows after deduplicating events.
    """
    id_mapping = relistings.selectExpr("replaced_id as business_id", "surviving_id")
    hot = HotKeys.for_lookup(feed, id_mapping, "business_id")
    events = hot.join(
        deduplicate_events(feed), id_mapping, "business_id", "left"
    ).selectExpr(
        "user_id",
        "coalesce(surviving_id, business_id) as business_id",
        "(true as is_event, rated_at, event_id as place, stars, business_id as rated) as claim",
    )
    train_ratings = train.where(is_valid_rating()).selectExpr(
        *PAIR,
        "(false as is_event, null as rated_at, seq as place, stars, business_id as rated) as claim",
    )
    pairs = train_ratings.union(events).groupBy(*PAIR)
    return pairs.agg(
        F.max("claim").alias("winner"), F.count("*").alias("row_count")
    ).selectExpr(
        *PAIR, "winner.stars", "winner.rated as rated_business_id", "row_count"
    )
