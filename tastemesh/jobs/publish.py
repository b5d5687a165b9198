"""Retrain the factor model and promote the new version only if it outperforms the serving one."""

from __future__ import annotations

import hashlib
import logging
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemesh.functions.ratings import (
    DEFAULT_STARS,
    PAIR,
    is_valid_rating,
    squared_error,
)
from tastemesh.operators.factors.model import AlsSettings, FactorModel, score_als
from tastemesh.operators.factors.training import DEFAULT_ALS, fit_als
from tastemesh.operators.narrowing import bloom_prefilter
from tastemesh.operators.prepare import deduplicate_events, distinct_pairs
from tastemesh.operators.skew import skew_join
from tastemesh.sources.store import TableStore
from tastemesh.sources.workspace import materialize, scratch_scope

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class VersionComparison:
    """A comparison of two model versions on the same rows. With no rows, both RMSEs are ``None``."""

    old_version: int
    new_version: int
    compared_rows: int
    old_rmse: float | None
    new_rmse: float | None

    @property
    def winner(self) -> int:
        """The new version if its RMSE is strictly lower, otherwise the old version."""
        is_better = self.compared_rows > 0 and self.new_rmse < self.old_rmse
        return self.new_version if is_better else self.old_version


class ModelRegistry:
    """A directory of versioned factor models, one of which is the serving version.

    Each change is a single :class:`TableStore` commit, so an interrupted job leaves the serving
    version complete and all earlier versions loadable. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, registry_dir: str):
        self._store = TableStore(spark, registry_dir)

    def __len__(self) -> int:
        return len(self._versions)

    @property
    def _versions(self) -> list[dict]:
        return self._store.properties.get("versions", [])

    @property
    def serving(self) -> int | None:
        return self._store.properties.get("serving")

    @property
    def decisions(self) -> list[VersionComparison]:
        return [
            VersionComparison(**fields)
            for fields in self._store.properties.get("decisions", [])
        ]

    def load(self, version: int | None = None) -> FactorModel:
        """Load a model version, defaulting to the serving version."""
        version = version or self.serving
        vectors = self._store.read(f"version_{version}")
        return FactorModel(vectors, AlsSettings(**self._versions[version - 1]["als"]))

    def train(self, ratings: DataFrame, settings: AlsSettings = DEFAULT_ALS) -> int:
        """Return the version for these ratings and settings, training it if not yet registered.

        The first version is promoted to serving immediately.
        """
        entry = {"rows": _fingerprint(ratings), "als": asdict(settings)}
        if entry not in self._versions:
            with scratch_scope():
                tables = {
                    f"version_{len(self) + 1}": fit_als(ratings, settings).vectors
                }
                versions = [*self._versions, entry]
                self._store.commit(tables, versions=versions, serving=self.serving or 1)
        return self._versions.index(entry) + 1

    def decide(self, decision: VersionComparison) -> None:
        """Atomically record a comparison and make its winner the serving version."""
        history = [asdict(entry) for entry in (*self.decisions, decision)]
        self._store.commit({}, decisions=history, serving=decision.winner)


def _fingerprint(ratings: DataFrame) -> str:
    """Compute an order-independent digest of the valid ratings, including duplicates."""
    hashes = (
        F.xxhash64(F.lit(seed), *PAIR, "stars").cast("decimal(20)") for seed in range(2)
    )
    totals = (
        ratings.where(is_valid_rating()).agg(F.count("*"), *map(F.sum, hashes)).first()
    )
    return hashlib.sha256(" ".join(map(str, totals)).encode()).hexdigest()


@dataclass(frozen=True)
class RetrainingRun:
    """The result of a retraining job.

    Attributes:
        scored: valid holdout rows whose pair is not in the training data, with ``old_cold, new_cold,
            old_prediction, new_prediction``, the ``serving_version`` and its ``prediction``.
    """

    decision: VersionComparison
    scored: DataFrame


def run_retraining_job(
    train: DataFrame,
    feed: DataFrame,
    holdout: DataFrame,
    registry_dir: str,
    settings: AlsSettings = DEFAULT_ALS,
    default_stars: float = DEFAULT_STARS,
) -> RetrainingRun:
    """Retrain on historical ratings plus the feed, and promote the model if it beats the serving one.

    An empty registry is first bootstrapped with a model of the historical ratings alone. The two
    models are compared on the holdout rows that the old one can predict. The job is idempotent: a
    rerun on the same input resumes where it stopped, without duplicating a version or a decision.
    """
    registry = ModelRegistry(train.sparkSession, registry_dir)
    historical = train.where(is_valid_rating()).select("seq", *PAIR, "stars")
    ratings = historical.union(
        materialize(deduplicate_events(feed).select("event_id", *PAIR, "stars"))
    )
    old_version = registry.serving or registry.train(historical, settings)
    new_version = registry.train(ratings, settings)
    decision = next(
        (entry for entry in registry.decisions if entry.new_version == new_version),
        None,
    )
    old_version = decision.old_version if decision else old_version

    valid_holdout = holdout.where(is_valid_rating())
    seen_pairs = distinct_pairs(bloom_prefilter(ratings, valid_holdout, *PAIR))
    unseen_pairs = materialize(
        distinct_pairs(valid_holdout).join(seen_pairs, PAIR, "left_anti")
    )

    def predict(version: int | None, prefix: str = "") -> DataFrame:
        return score_als(registry.load(version), unseen_pairs).select(
            *PAIR,
            F.isnull("prediction").alias(f"{prefix}cold"),
            F.coalesce("prediction", F.lit(default_stars)).alias(f"{prefix}prediction"),
        )

    predictions = predict(old_version, "old_").join(predict(new_version, "new_"), PAIR)
    comparison = materialize(skew_join(valid_holdout, predictions, PAIR))
    if decision is None:
        errors = (
            squared_error(F.col(f"{model}_prediction")) for model in ("old", "new")
        )
        metrics = comparison.where("not old_cold").agg(
            F.count("*"), *map(F.sqrt, map(F.avg, errors))
        )
        registry.decide(
            decision := VersionComparison(old_version, new_version, *metrics.first())
        )
    log.info(
        "version %d is in service in %s: %s", registry.serving, registry_dir, decision
    )

    serving_predictions = predict(version=None).withColumn(
        "serving_version", F.lit(registry.serving)
    )
    added_cols = (
        "old_cold",
        "new_cold",
        "old_prediction",
        "new_prediction",
        "serving_version",
    )
    scored = skew_join(comparison, serving_predictions, PAIR).select(
        *holdout.columns, *added_cols, "prediction"
    )
    return RetrainingRun(decision, scored)
