"""Streaming predictions based on static training ratings that are preprocessed once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemesh.functions.ratings import PAIR, has_ids
from tastemesh.operators.evaluation import prediction_errors
from tastemesh.operators.matrix import RatingMatrix
from tastemesh.operators.neighbourhood.item_based import predict_item_based
from tastemesh.operators.neighbourhood.link_blocks import ServingMatrix
from tastemesh.operators.neighbourhood.user_based import predict_user_based
from tastemesh.operators.skew import skew_join
from tastemesh.streaming.job import StreamJob
from tastemesh.streaming.ratings import RunningTotals


class ItemBasedScorer(StreamJob):
    """Adds a ``prediction`` to each request that has both IDs and appends it to ``predictions``."""

    def __init__(
        self, spark: SparkSession, store_dir: str, train: DataFrame | RatingMatrix
    ):
        super().__init__(spark, store_dir)
        self._matrix = ServingMatrix.around(RatingMatrix.of(train))

    def catch_up(self, stream: DataFrame) -> DataFrame:
        try:
            return super().catch_up(stream)
        finally:
            self._matrix.release()

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.where(has_ids()).drop("stars")

    def changes(self, batch_df: DataFrame) -> dict[str, DataFrame]:
        scored_df = skew_join(
            batch_df, predict_item_based(self._matrix, batch_df), PAIR
        )
        return {"predictions": scored_df.select(*batch_df.columns, "prediction")}

    def read(self) -> DataFrame:
        return self.store.read("predictions")


class DailyErrorMonitor(RunningTotals):
    """Tracks user-based prediction RMSE and cold-start event counts by date received."""

    keys = {"totals": ["received_day"]}

    def __init__(
        self,
        spark: SparkSession,
        store_dir: str,
        train: DataFrame | RatingMatrix,
        dedup_ttl: str | None = None,
    ):
        super().__init__(spark, store_dir, dedup_ttl)
        self._matrix = RatingMatrix.of(train)

    def changes(self, batch_df: DataFrame) -> dict[str, DataFrame]:
        errors = prediction_errors(predict_user_based(self._matrix, batch_df), batch_df)
        batch_totals = errors.groupBy(
            F.col("received_at").cast("date").alias("received_day")
        ).agg(
            F.count("*").alias("event_count"),
            F.count_if("is_cold").alias("cold_count"),
            F.sum("squared_error").alias("squared_error"),
        )
        return self.added_to_totals(batch_totals)

    def read(self) -> DataFrame:
        rmse = F.sqrt(F.col("squared_error") / F.col("event_count"))
        return self.store.read("totals").withColumn("rmse", rmse).drop("squared_error")
