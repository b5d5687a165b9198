"""Post-process predictions: fill missing values and clip to the rating scale."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemesh.functions.ratings import DEFAULT_STARS, MAX_STARS, MIN_STARS, PAIR, clip
from tastemesh.operators.prepare import distinct_pairs, latest_ratings

# Output columns of a neighbourhood prediction.
BREAKDOWN_COLUMNS = [
    *PAIR,
    "is_cold",
    "basis",
    "neighbour_count",
    "was_clipped",
    "prediction",
]


def fill_cold_start(
    predictions: DataFrame,
    default: float = DEFAULT_STARS,
    pairs: DataFrame | None = None,
) -> DataFrame:
    """Fill null predictions with ``default``. If ``pairs`` is given, return exactly those pairs."""
    if pairs is not None:
        predictions = distinct_pairs(pairs).join(predictions, PAIR, "left")
    return predictions.withColumn(
        "prediction", F.coalesce("prediction", F.lit(float(default)))
    )


def keep_known_ratings(
    predictions: DataFrame, train: DataFrame | None = None
) -> DataFrame:
    """Override predictions with known ratings from ``train`` if given, else ``known_stars``."""
    if train is not None:
        known_ratings = latest_ratings(train).selectExpr(*PAIR, "stars as known_stars")
        predictions = predictions.join(known_ratings, PAIR, "left")
    return predictions.withColumn("prediction", F.coalesce("known_stars", "prediction"))


def clip_predictions(
    predictions: DataFrame, low: float = MIN_STARS, high: float = MAX_STARS
) -> DataFrame:
    """Clip each ``prediction`` to ``[low, high]``; ``was_clipped`` ignores floating-point noise."""
    clipped = clip(F.col("prediction"), low, high)
    was_clipped = F.abs(F.col("prediction") - clipped) > 1e-9
    return predictions.withColumns({"was_clipped": was_clipped, "prediction": clipped})
