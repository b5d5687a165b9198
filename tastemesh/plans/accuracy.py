"""Queries that evaluate the prediction methods on the validation ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemesh.functions.ratings import PAIR
from tastemesh.jobs.tune import NEIGHBOURHOOD_SIZES
from tastemesh.operators import baselines, ensemble, evaluation
from tastemesh.operators.cross_validation import cross_validate
from tastemesh.operators.matrix import RatingMatrix
from tastemesh.operators.neighbourhood import comparison
from tastemesh.operators.neighbourhood.item_based import predict_item_based
from tastemesh.operators.neighbourhood.requests import Requests
from tastemesh.operators.neighbourhood.user_based import predict_user_based
from tastemesh.operators.prepare import select_side
from tastemesh.operators.reports import union_with_labels
from tastemesh.sources.catalog import train, validation


def prediction_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each actual rating with its user-based prediction and squared error."""
    actual = validation(spark, data_dir)
    predictions = predict_user_based(train(spark, data_dir), actual)
    errors = evaluation.prediction_errors(predictions, actual)
    return errors.select("seq", *PAIR, "stars", "prediction", "squared_error")


def neighbourhood_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute user-based and item-based MSE and RMSE, with and without cold-start pairs."""
    actual = validation(spark, data_dir)
    predictions_by_method = ensemble.neighbourhood_answers(
        Requests.of(train(spark, data_dir), actual)
    )
    metrics = {
        method: evaluation.rmse_with_and_without_cold(predictions, actual)
        for method, predictions in predictions_by_method.items()
    }
    return union_with_labels(metrics, "method")


def baseline_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the errors of four naive baselines that the other methods should outperform."""
    return baselines.baseline_errors(
        train(spark, data_dir), validation(spark, data_dir)
    )


def bias_baseline_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the error of the mean-plus-biases baseline, with and without cold-start pairs."""
    biases = baselines.fit_biases(train(spark, data_dir))
    actual = validation(spark, data_dir)
    predictions = baselines.predict_from_biases(biases, actual)
    return evaluation.rmse_with_and_without_cold(predictions, actual)


def rmse_by_user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the user-based RMSE by the user's number of training ratings."""
    matrix = RatingMatrix.of(train(spark, data_dir))
    actual = validation(spark, data_dir)
    errors = evaluation.prediction_errors(predict_user_based(matrix, actual), actual)
    counts = select_side(matrix.ids, "user", "degree").withColumn(
        "rating_count", F.col("user_degree")
    )
    return evaluation.rmse_by_activity(errors, counts)


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median and tail quantiles of item-based absolute error, which RMSE hides."""
    actual = validation(spark, data_dir)
    predictions = predict_item_based(train(spark, data_dir), actual)
    errors = evaluation.prediction_errors(predictions, actual)
    return evaluation.error_quantiles(errors, percents=(50, 90, 99))


def item_neighbourhood_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the item-based RMSE for six neighbourhood sizes."""
    actual = validation(spark, data_dir)
    return comparison.neighbourhood_sweep(
        train(spark, data_dir), actual, NEIGHBOURHOOD_SIZES
    )


def user_based_hashed_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the cost/accuracy trade-off of using only neighbours that share a MinHash bucket."""
    return comparison.hashed_against_all(
        train(spark, data_dir), validation(spark, data_dir)
    )


def blend_neighbourhood_methods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the blend of user-based and item-based predictions with the lowest validation error."""
    actual = validation(spark, data_dir)
    predictions = ensemble.neighbourhood_predictions(
        Requests.of(train(spark, data_dir), actual)
    )
    return ensemble.best_blend(predictions, actual)


def cross_validation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-fold errors of all three methods from 3-fold cross-validation on training data."""
    return cross_validate(train(spark, data_dir), folds=3)
