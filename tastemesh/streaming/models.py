"""Streaming jobs that incrementally update the similar pairs and the factor model."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from tastemesh.functions.ratings import PAIR, is_valid_rating
from tastemesh.jobs.refresh import SimilarPairTable
from tastemesh.operators.factors.model import (
    VECTOR_KEYS,
    AlsSettings,
    FactorModel,
    refresh_vectors,
)
from tastemesh.operators.factors.training import DEFAULT_ALS, fit_als
from tastemesh.operators.similarity.incremental import SimilaritySearch
from tastemesh.operators.similarity.lsh import DEFAULT_BANDING
from tastemesh.streaming.job import StreamJob, deduplicate_events

LSH_SEARCH = SimilaritySearch(banding=DEFAULT_BANDING)


class SimilarBusinessTracker(StreamJob):
    """Maintains a :class:`SimilarPairTable`, building it from training data on the first run.

    Each micro-batch merges its new raters into the stored signatures, and inserts, updates or
    deletes the pairs of the affected businesses.
    """

    def __init__(
        self,
        spark: SparkSession,
        store_dir: str,
        train: DataFrame,
        search: SimilaritySearch = LSH_SEARCH,
    ):
        super().__init__(spark, store_dir)
        self._table = SimilarPairTable(spark, store_dir)
        self.store = self._table.store
        if "pairs" not in self.store:
            self._table.build(train, search)

    def changes(self, batch_df: DataFrame) -> dict[str, DataFrame]:
        return self._table.changes(batch_df)

    def read(self) -> DataFrame:
        return self._table.read()


class FactorRefresher(StreamJob):
    """Incrementally updates a factor model, training it on the first run.

    Each micro-batch is appended to ``ratings``, and the vectors of its users and businesses are
    recomputed. Other vectors are unchanged. Load the model with :meth:`FactorModel.load`.
    """

    keys = VECTOR_KEYS

    def __init__(
        self,
        spark: SparkSession,
        store_dir: str,
        train: DataFrame,
        settings: AlsSettings = DEFAULT_ALS,
        dedup_ttl: str | None = None,
    ):
        super().__init__(spark, store_dir)
        self._memory = dedup_ttl
        if "vectors" not in self.store:
            ratings = train.where(is_valid_rating()).select(*PAIR, "stars")
            tables = {"vectors": fit_als(train, settings).vectors, "ratings": ratings}
            self.store.replace(tables, als=asdict(settings))

    def prepare(self, stream: DataFrame) -> DataFrame:
        return deduplicate_events(stream.where(is_valid_rating()), self._memory).select(
            *PAIR, "stars"
        )

    def changes(self, batch_df: DataFrame) -> dict[str, DataFrame]:
        model = FactorModel(self.read(), AlsSettings(**self.store.properties["als"]))
        ratings = self.store.read("ratings").unionByName(batch_df)
        return {
            "vectors": refresh_vectors(model, ratings, batch_df),
            "ratings": batch_df,
        }

    def read(self) -> DataFrame:
        return self.store.read("vectors")
