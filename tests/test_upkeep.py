"""Streaming jobs keep stored tables correct across replays, failures and restarts."""

from collections import Counter, defaultdict
from datetime import datetime

import pytest

from tastemesh import RatingMatrix, exact_similar_items, similar_items
from tastemesh.sources.catalog import (
    FEED_SCHEMA,
    load_rating_feed,
    load_table,
    train,
    validation,
)
from tastemesh.streaming.models import SimilarBusinessTracker
from tastemesh.streaming.ratings import (
    FeedUpsertJob,
    DailyBusinessTotals,
    LineIngestJob,
)
from tastemesh.streaming.replay import (
    read_parquet_stream,
    replay_as_stream,
    read_text_stream,
)
from tastemesh.streaming.scoring import DailyErrorMonitor, ItemBasedScorer
from tests import brute_force, samples
from tests.support import assert_same_rows, ratings, collect_tuples

EVENTS = samples.make_feed_events()
VALID_EVENTS = brute_force.filter_valid_ratings(
    {event[0]: event[1:4] for event in EVENTS}.values()
)
ALL_RATINGS = samples.make_train_ratings() + [event[1:4] for event in EVENTS]


def fail_on_second_batch(job, stream_df, after_commit):
    """Run the job and inject a failure just before or after the second micro-batch commits."""
    original_commit = job.store.commit

    def failing_commit(changes, last_batch):
        if last_batch != 1 or after_commit:
            original_commit(changes, last_batch=last_batch)
        if last_batch == 1:
            raise RuntimeError("stopped")

    job.store.commit = failing_commit
    with pytest.raises(Exception, match="stopped"):
        job.catch_up(stream_df)


@pytest.mark.parametrize(
    "after_commit, memory", [(False, None), (True, None), (True, "1 day")]
)
def test_daily_totals_count_events_exactly_once_after_restart(
    spark, odd_dir, tmp_path, after_commit, memory
):
    landing_dir = tmp_path / "landing"
    job_dir = str(tmp_path / "job")
    landing_dir.mkdir()
    for file_index in range(3):
        samples.write_table(
            landing_dir / f"{file_index}.parquet", "rating_feed", EVENTS[file_index::3]
        )
    stream_df = read_parquet_stream(
        spark, str(landing_dir), FEED_SCHEMA, files_per_batch=1
    )
    fail_on_second_batch(
        DailyBusinessTotals(spark, job_dir, memory), stream_df, after_commit
    )
    totals_df = DailyBusinessTotals(spark, job_dir, memory).catch_up(stream_df)
    rating_counts = dict(
        collect_tuples(totals_df.groupBy("business_id").sum("rating_count"))
    )
    assert rating_counts == Counter(business for _, business, _ in VALID_EVENTS)


def test_ingest_writes_lines_exactly_once_after_restart(spark, odd_dir, tmp_path):
    lines_df = load_table(spark, odd_dir, "train_lines")
    stream_df = replay_as_stream(lines_df, "line_no")
    fail_on_second_batch(
        LineIngestJob(spark, str(tmp_path)), stream_df, after_commit=True
    )
    job = LineIngestJob(spark, str(tmp_path))
    written_rows = (
        job.catch_up(stream_df).collect() + job.store.read("rejected").collect()
    )
    assert sorted(row.line_no for row in written_rows) == sorted(
        row.line_no for row in lines_df.collect()
    )
    assert job.store.properties["last_batch"] == 2
    with pytest.raises(RuntimeError, match="behind its tables"):
        job.apply_batch(job.prepare(lines_df), 0)


def test_landing_text_files_are_ingested_once_with_line_numbers(strained, tmp_path):
    strained.conf.set("spark.sql.files.maxPartitionBytes", "200")
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    for name in "ab":
        lines = [
            "user,business,stars",
            *(f"u{line_no},{name},4" for line_no in range(2, 90)),
        ]
        (landing_dir / name).write_text("\n".join(lines))
        job = LineIngestJob(strained, str(tmp_path / "job"))
        rows = job.catch_up(read_text_stream(strained, str(landing_dir))).collect()
    assert sorted(
        (row.file[-1], row.line_no, row.user_id, row.business_id) for row in rows
    ) == [
        (name, line_no, f"u{line_no}", name)
        for name in "ab"
        for line_no in range(2, 90)
    ]
    assert [row.line_no for row in job.store.read("rejected").collect()] == [1, 1]


def test_upserted_ratings_are_independent_of_arrival_order(spark, odd_dir, tmp_path):
    results = []
    for order_col in ("received_at", "event_id"):
        job = FeedUpsertJob(spark, str(tmp_path / order_col), train(spark, odd_dir))
        results.append(
            collect_tuples(
                job.catch_up(
                    replay_as_stream(load_rating_feed(spark, odd_dir), order_col)
                )
            )
        )
    assert_same_rows(*results)
    reasons = {row.reason for row in job.store.read("rejected").collect()}
    assert reasons == {"missing_id", "bad_stars"}


def test_upsert_keeps_latest_event_per_pair_after_restart(spark, odd_dir, tmp_path):
    def create_job():
        return FeedUpsertJob(spark, str(tmp_path), train(spark, odd_dir))

    stream_df = replay_as_stream(load_rating_feed(spark, odd_dir), "received_at")
    fail_on_second_batch(create_job(), stream_df, after_commit=True)
    expected = {
        row[:2]: (*row, None)
        for row in brute_force.filter_valid_ratings(samples.make_train_ratings())
    }
    for event in sorted(EVENTS, key=lambda event: (event[4] or datetime.min, event[0])):
        expected |= {
            row[:2]: (*row, event[0])
            for row in brute_force.filter_valid_ratings([event[1:4]])
        }
    assert_same_rows(
        collect_tuples(create_job().catch_up(stream_df)), list(expected.values())
    )
    valid_ratings = brute_force.filter_valid_ratings([event[1:4] for event in EVENTS])
    assert create_job().store.read("rejected").count() == len(EVENTS) - len(
        valid_ratings
    )


def test_scorer_processes_requests_exactly_once_after_restart(spark, odd_dir, tmp_path):
    matrix = RatingMatrix.of(train(spark, odd_dir))
    stream_df = replay_as_stream(validation(spark, odd_dir), "seq")
    fail_on_second_batch(
        ItemBasedScorer(spark, str(tmp_path), matrix), stream_df, after_commit=True
    )
    predictions_df = (
        ItemBasedScorer(spark, str(tmp_path), matrix).catch_up(stream_df).drop("seq")
    )
    reference = brute_force.Ratings(samples.make_train_ratings())
    requested_pairs = [
        row[:2] for row in samples.make_validation_ratings() if None not in row[:2]
    ]
    assert_same_rows(
        collect_tuples(predictions_df),
        [(*pair, reference.item_based(*pair)) for pair in requested_pairs],
    )


def test_error_monitor_scores_events_exactly_once_after_restart(
    spark, odd_dir, tmp_path
):
    matrix = RatingMatrix.of(train(spark, odd_dir))
    job_dir = str(tmp_path)
    stream_df = replay_as_stream(load_rating_feed(spark, odd_dir), "received_at")
    fail_on_second_batch(
        DailyErrorMonitor(spark, job_dir, matrix), stream_df, after_commit=True
    )
    daily_metrics = (
        DailyErrorMonitor(spark, job_dir, matrix).catch_up(stream_df).collect()
    )
    reference = brute_force.Ratings(samples.make_train_ratings())
    errors_by_day = defaultdict(list)
    for event in {event[0]: event for event in EVENTS}.values():
        for user, business, stars in brute_force.filter_valid_ratings([event[1:4]]):
            errors_by_day[event[5].date()].append(
                stars - reference.user_based(user, business)
            )
    expected = [
        (day, len(errors), brute_force.rmse(errors))
        for day, errors in errors_by_day.items()
    ]
    assert_same_rows(
        [(row.received_day, row.event_count, row.rmse) for row in daily_metrics],
        expected,
    )


def test_similarity_tracker_matches_full_recompute_after_restart(
    strained, odd_dir, tmp_path
):
    def create_tracker():
        return SimilarBusinessTracker(strained, str(tmp_path), train(strained, odd_dir))

    stream_df = replay_as_stream(load_rating_feed(strained, odd_dir), "received_at")
    fail_on_second_batch(create_tracker(), stream_df, after_commit=False)
    recomputed_df = similar_items(ratings(strained, ALL_RATINGS))
    assert_same_rows(
        collect_tuples(create_tracker().catch_up(stream_df)),
        collect_tuples(recomputed_df),
    )
