"""Streaming jobs that ingest, upsert and aggregate ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemesh.functions.ratings import PAIR, has_ids, is_valid_rating
from tastemesh.operators.prepare import build_initial_ratings, select_upsert_events
from tastemesh.sources.lines import (
    RATING_FILE_SCHEMA,
    get_accepted_lines,
    assign_line_numbers,
    parse_lines,
    get_rejected_lines,
    with_positions,
)
from tastemesh.sources.workspace import materialize
from tastemesh.streaming.job import StreamJob, deduplicate_events
from tastemesh.streaming.replay import read_text_stream


class LineIngestJob(StreamJob):
    """Parses raw lines, appending valid ones to ``ratings`` and the rest to ``rejected``.

    Rejected lines record the reason. Input must have a ``line_no`` or come from
    :func:`~tastemesh.streaming.replay.read_text_stream`. In the latter case lines are numbered per
    ``file``, and headers are rejected because their stars field is not numeric.
    """

    def prepare(self, stream: DataFrame) -> DataFrame:
        return parse_lines(stream, RATING_FILE_SCHEMA, header=False)

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        has_line_numbers = "line_no" in batch_df.columns
        super().apply_batch(
            batch_df if has_line_numbers else with_positions(batch_df), batch_id
        )

    def changes(self, batch_df: DataFrame) -> dict[str, DataFrame]:
        if "line_no" not in batch_df.columns:
            batch_df = assign_line_numbers(batch_df, per_file=True)
        return {
            "ratings": get_accepted_lines(batch_df),
            "rejected": get_rejected_lines(batch_df),
        }

    def read(self) -> DataFrame:
        return self.store.read("ratings")


class FileUpsertJob(LineIngestJob):
    """Upserts lines from :func:`~tastemesh.streaming.replay.read_text_stream` into ``ratings``.

    Keeps the latest line per user-business pair, ordered by file name and then line number. Both
    are stored, so files may arrive out of order. Invalid lines are appended to ``rejected``.
    """

    keys = {"ratings": PAIR}

    def changes(self, batch_df: DataFrame) -> dict[str, DataFrame]:
        tables = super().changes(batch_df)
        # The path is a URI, so a plus sign is literal and must not be decoded as a space.
        file_name_expr = "url_decode(replace(substring_index(file, '/', -1), '+', '%2B')) as file_name"
        lines = tables["ratings"].selectExpr(
            *PAIR, file_name_expr, "line_no", "stars", "1L as line_count"
        )
        updates_df = self._last_lines(lines)
        if "ratings" in self.store:
            updates_df = materialize(updates_df)
            existing_df = self.store.read("ratings").join(updates_df, PAIR, "left_semi")
            updates_df = self._last_lines(updates_df.unionByName(existing_df))
        return tables | {"ratings": updates_df}

    @staticmethod
    def _last_lines(lines: DataFrame) -> DataFrame:
        latest_line = F.max(F.struct("file_name", "line_no", "stars")).alias("last")
        latest_df = lines.groupBy(*PAIR).agg(
            latest_line, F.sum("line_count").alias("line_count")
        )
        return latest_df.select(*PAIR, "last.*", "line_count")

    def read(self) -> DataFrame:
        if "ratings" not in self.store:
            return self.spark.createDataFrame(
                [], f"{RATING_FILE_SCHEMA.toDDL()}, line_count long"
            )
        return self.store.read("ratings").select(*PAIR, "stars", "line_count")


def follow_landing_folder(
    spark: SparkSession, landing_dir: str, store_dir: str, files_per_batch: int = 1_000
) -> DataFrame:
    """Upsert new text files from ``landing_dir`` into ``store_dir`` and return its ratings."""
    return FileUpsertJob(spark, store_dir).catch_up(
        read_text_stream(spark, landing_dir, files_per_batch)
    )


class FeedUpsertJob(StreamJob):
    """Upserts feed events into ``ratings``, initializing it from training data on the first run.

    Invalid events are appended to ``rejected`` with a ``reason``.
    """

    keys = {"ratings": PAIR}

    def __init__(self, spark: SparkSession, store_dir: str, train: DataFrame):
        super().__init__(spark, store_dir)
        if "ratings" not in self.store:
            self.store.replace({"ratings": build_initial_ratings(train)})

    def changes(self, batch_df: DataFrame) -> dict[str, DataFrame]:
        reason = F.when(has_ids(), "bad_stars").otherwise("missing_id")
        return {
            "ratings": select_upsert_events(self.store.read("ratings"), batch_df),
            "rejected": batch_df.where(~is_valid_rating()).withColumn("reason", reason),
        }

    def read(self) -> DataFrame:
        return self.store.read("ratings").select(*PAIR, "stars", "event_id")


class RunningTotals(StreamJob):
    """Base class for jobs that aggregate valid, deduplicated events into a keyed ``totals`` table.

    See :func:`deduplicate_events` for ``dedup_ttl``.
    """

    def __init__(
        self, spark: SparkSession, store_dir: str, dedup_ttl: str | None = None
    ):
        super().__init__(spark, store_dir)
        self._memory = dedup_ttl

    def prepare(self, stream: DataFrame) -> DataFrame:
        return deduplicate_events(stream.where(is_valid_rating()), self._memory)

    def added_to_totals(self, batch_totals: DataFrame) -> dict[str, DataFrame]:
        """Return the updated ``totals`` rows for the keys in ``batch_totals``."""
        if "totals" not in self.store:
            return {"totals": batch_totals}
        key, batch_totals = self.keys["totals"], materialize(batch_totals)
        combined_df = batch_totals.unionByName(
            self.store.read("totals").join(batch_totals, key, "left_semi")
        )
        sum_exprs = (
            F.sum(name).alias(name) for name in batch_totals.columns if name not in key
        )
        return {"totals": combined_df.groupBy(*key).agg(*sum_exprs)}


class DailyBusinessTotals(RunningTotals):
    """Aggregates rating counts and stars per business and day, based on event time."""

    keys = {"totals": ["business_id", "rating_day"]}

    def changes(self, batch_df: DataFrame) -> dict[str, DataFrame]:
        rating_day = (
            F.coalesce("rated_at", "received_at").cast("date").alias("rating_day")
        )
        is_late = F.expr("received_at > rated_at + interval 24 hours")
        batch_totals = batch_df.groupBy("business_id", rating_day).agg(
            F.count("*").alias("rating_count"),
            F.sum("stars").alias("stars_sum"),
            F.count_if(is_late).alias("late_count"),
        )
        return self.added_to_totals(batch_totals)

    def read(self) -> DataFrame:
        mean_stars = (F.col("stars_sum") / F.col("rating_count")).alias("mean_stars")
        totals = self.store.read("totals")
        return totals.select(
            *self.keys["totals"], "rating_count", "stars_sum", mean_stars, "late_count"
        )
