"""Evaluation of predictions, similar pairs and recommendation lists against ground truth."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemesh.functions.ratings import (
    BUSINESS_PAIR,
    PAIR,
    is_valid_rating,
    squared_error,
)
from tastemesh.operators.narrowing import bloom_prefilter
from tastemesh.operators.prepare import distinct_pairs
from tastemesh.operators.reports import report
from tastemesh.operators.skew import skew_join


def prediction_errors(
    predictions: DataFrame, actual: DataFrame, variants_column: str | None = None
) -> DataFrame:
    """Join each valid actual rating to its pair's single prediction and add ``squared_error``.

    Alternatively, ``variants_column`` names an array of structs with a ``prediction`` field, which
    is exploded into one row per variant.
    """
    error = squared_error(F.col("prediction"))
    joined = skew_join(actual.where(is_valid_rating()), predictions, PAIR)
    if variants_column:
        joined = joined.select("*", F.inline(variants_column)).drop(variants_column)
    return joined.withColumn(
        "squared_error", F.when(error < 1e-12, 0.0).otherwise(error)
    )


def error_metrics(condition: Column | None = None) -> dict[str, Column]:
    """Return the ``row_count, mse, rmse`` aggregates, optionally filtered by ``condition``."""
    error = squared_error(F.col("prediction"))
    if condition is not None:
        error = F.when(condition, error)
    return {
        "row_count": F.count(error),
        "mse": F.avg(error),
        "rmse": F.sqrt(F.avg(error)),
    }


def rmse(
    predictions: DataFrame, actual: DataFrame, warm_only: bool = False
) -> DataFrame:
    """Return one row of :func:`error_metrics`. ``warm_only`` excludes pairs flagged ``is_cold``."""
    metrics = error_metrics(~F.col("is_cold") if warm_only else None)
    return report(prediction_errors(predictions, actual), [metrics])


def rmse_with_and_without_cold(predictions: DataFrame, actual: DataFrame) -> DataFrame:
    """Compute :func:`rmse` for both values of ``warm_only`` in a single pass."""
    report_rows = [
        {"warm_only": False, **error_metrics()},
        {"warm_only": True, **error_metrics(~F.col("is_cold"))},
    ]
    return report(prediction_errors(predictions, actual), report_rows)


def rmse_by_activity(
    errors: DataFrame,
    rating_counts: DataFrame,
    bounds: Sequence[int] = (0, 1, 2, 5, 20),
) -> DataFrame:
    """Compute RMSE per bucket of user ``rating_count``, with ``min_ratings`` as the lower bound."""
    rating_count = F.zeroifnull("rating_count")
    bucket = F.array_max(
        F.filter(F.lit(list(bounds)), lambda bound: bound <= rating_count)
    )
    per_user = errors.groupBy("user_id").agg(
        F.count("*").alias("rows"), F.sum("squared_error").alias("total")
    )
    return (
        per_user.join(rating_counts, "user_id", "left")
        .groupBy(bucket.alias("min_ratings"))
        .agg(
            F.sum("rows").alias("row_count"),
            F.sqrt(F.sum("total") / F.sum("rows")).alias("rmse"),
        )
    )


def error_quantiles(
    errors: DataFrame, percents: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Return approximate percentiles as ``pct, row_count, abs_error``, within 0.01% rank error."""
    abs_error = F.abs(F.col("stars") - F.col("prediction"))
    quantiles = F.percentile_approx(abs_error, [percent / 100 for percent in percents])
    report_rows = (
        {"pct": percent, "row_count": F.count("*"), "abs_error": F.get(quantiles, i)}
        for i, percent in enumerate(percents)
    )
    return report(errors, report_rows)


def _join_ground_truth(found: DataFrame, ground_truth: DataFrame) -> DataFrame:
    found, ground_truth = (
        pairs.select(*BUSINESS_PAIR).distinct().withColumn(flag_column, F.lit(True))
        for pairs, flag_column in ((found, "is_found"), (ground_truth, "is_true"))
    )
    return found.join(ground_truth, BUSINESS_PAIR, "full").fillna(False)


def pair_errors(found: DataFrame, ground_truth: DataFrame) -> DataFrame:
    """Return false positives and negatives with ``error_kind``. Id order within a pair matters."""
    error_kind = F.when(F.col("is_true"), "false_negative").otherwise("false_positive")
    mismatches = _join_ground_truth(found, ground_truth).where("is_found != is_true")
    return mismatches.select(*BUSINESS_PAIR, error_kind.alias("error_kind"))


def precision_recall(found: DataFrame, ground_truth: DataFrame) -> DataFrame:
    """Return one row with the TP, FP and FN pair counts, precision and recall."""
    true_positives = F.expr("count_if(is_found and is_true)")
    metrics = precision_recall_columns(
        true_positives, F.count_if("is_found"), F.count_if("is_true")
    )
    return report(_join_ground_truth(found, ground_truth), [metrics])


def precision_recall_columns(
    right: Column, found: Column, true: Column
) -> dict[str, Column]:
    """Build the :func:`precision_recall` columns from true-positive, found and actual counts."""
    return {
        "true_positives": right,
        "false_positives": found - right,
        "false_negatives": true - right,
        "pair_precision": F.try_divide(right, found),
        "pair_recall": F.try_divide(right, true),
    }


def list_precision_recall(
    recommendations: DataFrame, train: DataFrame, test: DataFrame
) -> DataFrame:
    """Return one row with the precision and recall of the recommendation lists.

    Targets are pairs rated in ``test`` but not in ``train``. Users without a target are excluded.
    """
    train_pairs = distinct_pairs(bloom_prefilter(train, test, *PAIR))
    targets = distinct_pairs(test).join(train_pairs, PAIR, "left_anti")
    recommendations = bloom_prefilter(recommendations, test, "user_id")
    targets, recommended_pairs = (
        pairs.select(*PAIR, F.lit(True).alias(flag_column))
        for pairs, flag_column in (
            (targets, "is_target"),
            (recommendations, "is_listed"),
        )
    )
    count_conditions = {
        "target_count": F.col("is_target"),
        "listed_count": F.col("is_listed"),
        "hit_count": F.col("is_target") & F.col("is_listed"),
    }
    return (
        targets.join(recommended_pairs, PAIR, "full")
        .groupBy("user_id")
        .agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            )
        )
        .where("target_count > 0")
        .agg(*(F.zeroifnull(F.sum(name)).alias(name) for name in count_conditions))
        .withColumn("list_precision", F.try_divide("hit_count", "listed_count"))
        .withColumn("list_recall", F.try_divide("hit_count", "target_count"))
    )
