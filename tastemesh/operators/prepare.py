"""Transform raw ratings into the input views for similarity search and prediction.

Ratings have ``user_id``, ``business_id`` and ``stars``. Ids are matched exactly. Rows missing
either id are ignored, as are rows without finite stars wherever stars are used.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemesh.functions.ratings import PAIR, SIDES, has_ids, is_valid_rating
from tastemesh.operators.ranking import running_totals
from tastemesh.operators.skew import HotKeys


def distinct_pairs(ratings: DataFrame, carried: Sequence[str] = ()) -> DataFrame:
    """Return the distinct user-business pairs, regardless of stars.

    ``carried`` columns must be functionally dependent on the pair.
    """
    return ratings.where(has_ids()).select(*PAIR, *carried).distinct()


def interaction_counts(ratings: DataFrame) -> DataFrame:
    """Count the rows per distinct pair, returning ``business_id, user_id, row_count``."""
    pairs = ratings.where(has_ids()).groupBy("business_id", "user_id")
    return pairs.agg(F.count("*").alias("row_count"))


def latest_ratings(
    ratings: DataFrame, order_by: str | None = None, carried: Sequence[str] = ()
) -> DataFrame:
    """Return the latest valid rating for each pair, according to ``order_by``.

    ``order_by`` defaults to ``seq``; if there is no ``seq`` column, the highest rating is kept.
    ``carried`` columns must be functionally dependent on the pair.
    """
    pairs = ratings.where(is_valid_rating()).groupBy(*PAIR, *carried)
    if order_by is None and "seq" not in ratings.columns:
        return pairs.agg(F.max("stars").alias("stars"))
    order_col = order_by or "seq"
    return pairs.agg(
        F.max(order_col).alias(order_col), F.max_by("stars", order_col).alias("stars")
    )


def build_initial_ratings(train: DataFrame) -> DataFrame:
    """Build the upsert target from the latest ratings, with null ``rated_at`` and ``event_id``."""
    null_cols = {
        "rated_at": F.lit(None).cast("timestamp_ntz"),
        "event_id": F.lit(None).cast("long"),
    }
    return latest_ratings(train).select(*PAIR, "stars").withColumns(null_cols)


def deduplicate_events(feed: DataFrame) -> DataFrame:
    """Return the valid events with duplicate deliveries removed."""
    return (
        feed.where(is_valid_rating())
        .select("event_id", *PAIR, "stars", "rated_at")
        .distinct()
    )


def select_upsert_events(current: DataFrame, feed: DataFrame) -> DataFrame:
    """Return the valid events that update or insert a pair's row in ``current``.

    The latest ``rated_at`` takes precedence, then the highest ``event_id``; nulls sort lowest. The
    result is independent of arrival order, so late and duplicate events are safe.
    """
    event = F.struct("rated_at", "event_id", "stars")
    latest = (
        feed.where(is_valid_rating()).groupBy(*PAIR).agg(F.max(event).alias("event"))
    )
    # Semi-join first so that a small feed can be matched with a table scan, avoiding a shuffle.
    existing = current.join(latest, PAIR, "left_semi").select(
        *PAIR, event.alias("held")
    )
    return (
        latest.join(existing, PAIR, "left")
        .where(F.col("held").isNull() | (F.col("event") > F.col("held")))
        .select(*PAIR, "event.stars", "event.rated_at", "event.event_id")
    )


def rating_totals(ratings: DataFrame, by: str) -> DataFrame:
    """Compute ``rating_count, stars_sum, mean_stars`` over all valid rows, grouped on ``by``."""
    return (
        ratings.where(is_valid_rating())
        .groupBy(by)
        .agg(F.count("*").alias("rating_count"), F.sum("stars").alias("stars_sum"))
        .withColumn("mean_stars", F.col("stars_sum") / F.col("rating_count"))
    )


def user_means(ratings: DataFrame) -> DataFrame:
    """Compute :func:`rating_totals` per user, using only their latest rating of each business."""
    return rating_totals(latest_ratings(ratings), "user_id")


def unpivot_sides(ratings: DataFrame, *carried: str) -> DataFrame:
    """Unpivot both ids into ``side, id`` rows so one aggregation covers users and businesses."""
    ids = ratings.select(*carried, *(F.col(f"{side}_id").alias(side) for side in SIDES))
    return ids.unpivot(list(carried), list(SIDES), "side", "id")


def side_means(ratings: DataFrame) -> DataFrame:
    """Compute ``side, id, degree, mean`` from a table with one valid rating per pair."""
    grouped = unpivot_sides(ratings, "stars").groupBy("side", "id")
    return grouped.agg(F.count("*").alias("degree"), F.avg("stars").alias("mean"))


def select_side(table: DataFrame, side: str, *columns: str) -> DataFrame:
    """Filter a ``side, id`` table to users or businesses, prefixing column names with the side."""
    prefixed_cols = (F.col(name).alias(f"{side}_{name}") for name in ("id", *columns))
    return table.where(F.col("side") == side).select(*prefixed_cols)


def join_sides(
    rows: DataFrame,
    lookup: DataFrame,
    *columns: str,
    how: str = "left",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join the user and business ``columns`` from a ``side, id`` lookup table onto each row."""
    if hot is None:
        hot = HotKeys.for_lookup(rows, lookup, *PAIR)
    for side in SIDES:
        rows = hot.join(rows, select_side(lookup, side, *columns), f"{side}_id", how)
    return rows


def group_members(
    rows: DataFrame,
    key: str,
    member: str,
    order_by: str | None = None,
    page_size: int = 1_000,
) -> DataFrame:
    """Collect each key's members into pages: ``key, page_no, members, member_count``.

    By default, members are deduplicated and sorted ascending. Given a unique ``order_by`` column,
    they follow that order and duplicates are kept. ``member_count`` is the key's total across pages.
    """
    rows = rows.dropna(subset=[key, member])
    rows = (
        rows.select(key, member, order_by)
        if order_by
        else rows.select(key, member).distinct()
    )
    numbered = running_totals(rows, [key], [order_by or member], position=F.lit(1))
    page_no = F.floor((F.col("position") - 1) / page_size).cast("int")
    return numbered.groupBy(key, page_no.alias("page_no")).agg(
        F.sort_array(F.collect_list(F.struct("position", member)))[member].alias(
            "members"
        ),
        F.max("group_size").alias("member_count"),
    )


def rating_histories(ratings: DataFrame) -> DataFrame:
    """Collect each user's businesses into an array in ``seq`` order, with their distinct count.

    Each history must fit in a single row. Use :func:`group_members` to paginate larger ones.
    """
    history = F.sort_array(F.collect_list(F.struct("seq", "business_id")))[
        "business_id"
    ]
    return (
        ratings.where(has_ids())
        .groupBy("user_id")
        .agg(history.alias("business_ids"))
        .withColumn(
            "business_count", F.size(F.array_distinct("business_ids")).cast("long")
        )
    )


def split_cold_start(pairs: DataFrame, train: DataFrame) -> DataFrame:
    """Flag whether each distinct pair, its user and its business appear in the training data.

    A pair is a cold start unless both ids are known.
    """
    pairs = distinct_pairs(pairs)
    valid_train = train.where(is_valid_rating())
    hot = HotKeys.for_lookup(pairs, valid_train, *PAIR)
    flags = {
        "user_known": ["user_id"],
        "business_known": ["business_id"],
        "pair_known": PAIR,
    }
    for flag, join_keys in flags.items():
        known = valid_train.select(*join_keys).distinct().withColumn(flag, F.lit(True))
        pairs = hot.join(pairs, known, join_keys, "left")
    is_cold = ~(F.col("user_known") & F.col("business_known"))
    return pairs.fillna(False, list(flags)).select(
        *PAIR, *flags, is_cold.alias("is_cold")
    )
