"""Build the current ratings table from historical ratings and a feed, merging relisted businesses."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from tastemesh.operators.relistings import find_relistings, merge_relisted
from tastemesh.sources.store import TableStore
from tastemesh.sources.workspace import materialize, scratch_scope


@dataclass(frozen=True)
class RelistingRun:
    relistings: DataFrame
    ratings: DataFrame


def run_relisting_job(
    train: DataFrame,
    feed: DataFrame,
    output_dir: str,
    threshold: float = 0.5,
    min_shared: int = 2,
) -> RelistingRun:
    """Write the ``relistings`` and ``ratings`` tables to ``output_dir``.

    Both tables are replaced in one atomic commit, so readers never see ratings whose ids are
    inconsistent with ``relistings``, and an interrupted run changes nothing.
    """
    store = TableStore(train.sparkSession, output_dir)
    with scratch_scope():
        relistings = materialize(find_relistings(train, feed, threshold, min_shared))
        ratings = merge_relisted(train, feed, relistings)
        store.replace({"relistings": relistings, "ratings": ratings})
    return RelistingRun(store.read("relistings"), store.read("ratings"))
