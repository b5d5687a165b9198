"""Baseline predictors, used as benchmarks and fallbacks for the other models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemesh.functions.ratings import (
    DEFAULT_STARS,
    PAIR,
    SIDES,
    clip,
    is_valid_rating,
    squared_error,
)
from tastemesh.operators.matrix import RatingMatrix
from tastemesh.operators.prepare import (
    distinct_pairs,
    join_sides,
    latest_ratings,
    side_means,
)
from tastemesh.operators.reports import report
from tastemesh.sources.workspace import IterationCheckpoint, materialize


def baseline_errors(
    train: DataFrame, validation: DataFrame, default: float = DEFAULT_STARS
) -> DataFrame:
    """Evaluate the constant, global mean, user mean and business mean baselines.

    Returns ``row_count, filled_rows, mse, rmse`` per method. ``filled_rows`` counts the rows that
    fell back to the default because no mean was available.
    """
    means = materialize(side_means(latest_ratings(train)))
    global_mean = means.agg(F.expr("sum(mean * degree) / sum(degree)")).first()[0]
    baselines = {
        "constant": F.lit(default),
        "global_mean": F.lit(global_mean).cast("double"),
        "user_mean": F.col("user_mean"),
        "business_mean": F.col("business_mean"),
    }
    report_rows = (
        {
            "method": method,
            "row_count": F.count("*"),
            "filled_rows": F.count_if(prediction.isNull()),
            "mse": F.avg(squared_error(clip(F.coalesce(prediction, F.lit(default))))),
        }
        for method, prediction in baselines.items()
    )
    with_means = join_sides(validation.where(is_valid_rating()), means, "mean")
    return report(with_means, report_rows).withColumn("rmse", F.sqrt("mse"))


def predict_cold_from_means(
    train: DataFrame, pairs: DataFrame, default: float = DEFAULT_STARS
) -> DataFrame:
    """Return ``basis, prediction`` for cold-start pairs, using the known mean or the default."""
    user = F.col("user_mean")
    business = F.col("business_mean")
    basis = F.when(user.isNotNull(), "user_mean").when(
        business.isNotNull(), "business_mean"
    )
    return (
        join_sides(
            distinct_pairs(pairs),
            materialize(side_means(latest_ratings(train))),
            "mean",
        )
        .where(user.isNull() | business.isNull())
        .select(
            *PAIR,
            basis.otherwise("constant").alias("basis"),
            clip(F.coalesce(user, business, F.lit(default))).alias("prediction"),
        )
    )


def fit_biases(
    train: DataFrame | RatingMatrix, iterations: int = 10, damping: float = 5
) -> DataFrame:
    """Fit ``stars = global mean + user bias + business bias`` (Koren, 2010).

    Each iteration updates business biases, then user biases. ``damping`` shrinks the bias of ids
    with few ratings towards 0. Returns ``side, id, rating_count, global_mean, bias``.
    """
    matrix = RatingMatrix.of(train)
    global_mean = F.lit(matrix.cells.agg(F.avg("stars")).first()[0]).cast("double")
    centred = matrix.cells.select(*PAIR, (F.col("stars") - global_mean).alias("excess"))
    checkpoints = {key: IterationCheckpoint() for key in PAIR}

    def update_biases(residuals: DataFrame, key: str) -> DataFrame:
        bias = F.sum(F.col("excess") - F.col("bias")) / (F.count("*") + damping)
        return checkpoints[key].replace(residuals.groupBy(key).agg(bias.alias("bias")))

    users, businesses = (
        matrix.ids.where(F.col("side") == side).selectExpr(
            f"code as {side}_id", "0D as bias"
        )
        for side in SIDES
    )
    with (
        matrix.crowds["user"].hot.pinned(centred, "user_id") as join_users,
        matrix.crowds["business"].hot.pinned(centred, "business_id") as join_businesses,
    ):
        for _ in range(iterations):
            businesses = update_biases(join_users(users), "business_id")
            users = update_biases(join_businesses(businesses), "user_id")
    return matrix.ids.join(users.union(businesses).toDF("code", "bias"), "code").select(
        "side",
        "id",
        F.col("degree").alias("rating_count"),
        global_mean.alias("global_mean"),
        F.when(F.abs("bias") < 1e-9, 0.0).otherwise(F.col("bias")).alias("bias"),
    )


def predict_from_biases(
    biases: DataFrame, pairs: DataFrame, default: float = DEFAULT_STARS
) -> DataFrame:
    """Return ``is_cold, prediction`` for each distinct pair, treating missing biases as zero."""
    biases = materialize(biases)
    row = biases.select("global_mean").first()
    prediction = (row[0] if row else default) + sum(
        F.zeroifnull(f"{side}_bias") for side in SIDES
    )
    return join_sides(distinct_pairs(pairs), biases, "bias").select(
        *PAIR,
        F.expr("user_bias is null or business_bias is null as is_cold"),
        clip(prediction).alias("prediction"),
    )
