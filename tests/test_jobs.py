"""Test tuning, cross-validation, retraining, relisting and file ingestion against plain Python."""

import json
from collections import Counter
from statistics import fmean

import pytest

import tastemesh as tm
from tastemesh.__main__ import main
from tastemesh.jobs.publish import VersionComparison
from tastemesh.plans import accuracy
from tastemesh.sources.catalog import FEED_SCHEMA, load_table
from tastemesh.sources.store import TableStore
from tastemesh.streaming.ratings import FileUpsertJob
from tests import brute_force, samples
from tests.support import create_df, ratings, collect_tuples

HEADER = "user_id,business_id,stars"
TRAIN, ASKED = (
    [
        row
        for row in brute_force.filter_valid_ratings(
            samples.make_random_ratings(seed, count)
        )
        if row[0]
    ]
    for seed, count in ((11, 500), (12, 120))
)


def to_csv_lines(rows):
    return [",".join(map(str, row)) for row in rows]


def create_events_df(spark, rows):
    return create_df(
        spark, [(n, *row, None, None) for n, row in enumerate(rows)] * 2, FEED_SCHEMA
    )


def test_cross_validated_als_outperforms_mean_baseline(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    rows = brute_force.filter_valid_ratings(
        collect_tuples(load_table(spark, data_dir, "train_ratings").drop("seq"))
    )
    mean = fmean(row[2] for row in rows)
    metrics = accuracy.cross_validation_job(spark, data_dir).collect()
    warm_metrics = [metric for metric in metrics if metric.warm_only]
    assert sum(
        metric.row_count for metric in metrics if metric not in warm_metrics
    ) == len({r[:2] for r in rows})
    assert max(metric.als_rmse for metric in warm_metrics) < brute_force.rmse(
        row[2] - mean for row in rows
    )


def test_new_version_is_selected_only_if_strictly_better():
    assert (
        VersionComparison(1, 2, 9, 0.9, 0.9).winner
        == VersionComparison(1, 2, 0, None, None).winner
        == 1
    )


def test_relisted_businesses_are_merged_into_original_ids(spark, tmp_path):
    history = [(user, business, 2.0) for user in "ab" for business in ("twin", "old")]
    train_df = ratings(
        spark, [*history, ("c", "solo", 1.0), ("c", "solo", 3.0), ("c", "solo", None)]
    )
    feed_rows = [
        ("a", "again", 4.0),
        ("b", "again", None),
        ("a", "again", 5.0),
        ("c", "other", 4.0),
    ]
    tm.run_relisting_job(train_df, create_events_df(spark, []), str(tmp_path))
    result = tm.run_relisting_job(
        train_df, create_events_df(spark, feed_rows), str(tmp_path)
    )
    assert collect_tuples(result.relistings) == [("again", "old", 1.0)]
    assert sorted(collect_tuples(TableStore(spark, str(tmp_path)).read("ratings"))) == [
        ("a", "old", 5.0, "again", 3),
        ("a", "twin", 2.0, "twin", 1),
        ("b", "old", 2.0, "old", 1),
        ("b", "twin", 2.0, "twin", 1),
        ("c", "other", 4.0, "other", 1),
        ("c", "solo", 3.0, "solo", 2),
    ]


def test_upsert_handles_out_of_order_files_and_restart_after_failure(
    spark, tmp_path, monkeypatch, capsys
):
    landing_dir = tmp_path / "landing"
    output_dir = str(tmp_path / "out")
    landing_dir.mkdir()
    assert tm.follow_landing_folder(spark, str(landing_dir), output_dir).count() == 0
    # These file names sort differently when URI-encoded.
    names = ["day 1.csv", "day!2.csv", "day+3.csv", "day4.csv", "dayé5.csv"]
    files = {
        name: TRAIN[n::5] + [("u1", "b1", n + 0.5)] for n, name in enumerate(names)
    }

    def write_landing_files(*indices):
        for name in (names[index] for index in indices):
            (landing_dir / name).write_text(
                "\n".join([HEADER, "u1,b1", *to_csv_lines(files[name])])
            )

    write_landing_files(4, 1)
    tm.follow_landing_folder(spark, str(landing_dir), output_dir, files_per_batch=1)
    write_landing_files(3)
    apply_batch = FileUpsertJob.apply_batch
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="division by zero"
    ):
        patch.setattr(
            FileUpsertJob, "apply_batch", lambda *args: apply_batch(*args) or 1 / 0
        )
        tm.follow_landing_folder(spark, str(landing_dir), output_dir)
    write_landing_files(0, 2)
    main(["follow", str(landing_dir), output_dir])

    ordered_rows = [row for name in sorted(names) for row in files[name]]
    latest = {row[:2]: row[2] for row in ordered_rows}
    counts = Counter(row[:2] for row in ordered_rows)
    assert json.loads(capsys.readouterr().out) == {"rated_pairs": len(latest)}
    job = FileUpsertJob(spark, output_dir)
    assert sorted(collect_tuples(job.read())) == sorted(
        (*p, latest[p], counts[p]) for p in latest
    )
    status_counts_df = job.store.read("rejected").groupBy("status").count()
    assert dict(collect_tuples(status_counts_df)) == {
        "bad_stars": 5,
        "too_few_fields": 5,
    }
