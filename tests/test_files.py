"""Test raw file parsing, sorted CSV output and the end-to-end file jobs."""

import json
import math

import pytest

from tastemesh import (
    exact_similar_items,
    read_ratings,
    run_similarity_job,
)
from tastemesh.__main__ import main
from tastemesh.sources.catalog import LINES_SCHEMA
from tastemesh.sources.lines import RATING_FILE_SCHEMA, parse_file, parse_lines
from tests import brute_force, samples
from tests.support import (
    assert_same_rows,
    read_csv_lines,
    create_df,
    ratings,
    collect_tuples,
)

PAIRS_SCHEMA = "business_id_1 string, business_id_2 string, similarity double"


def write_text_file(path, lines):
    path.write_text("\n".join(lines) + "\n")
    return str(path)


def write_rating_file(path, rows):
    lines = (f"{user},{business},{stars}" for user, business, stars in rows)
    return write_text_file(path, ["user_id,business_id,stars", *lines, "not a rating"])


def drop_missing_ids(rows):
    return [row for row in rows if row[0] and row[1]]


def test_parse_lines_assigns_first_matching_status(spark):
    # The malformed lines are synthetic test data.
    expected = {
        "a,b,1": ("header", None, None, None),
        "": ("too_few_fields", None, None, None),
        ",b": ("too_few_fields", None, None, None),
        ",b,oops": ("empty_id", None, None, None),
        "a,b,4f": ("bad_stars", None, None, None),
        "a,b,-1e999": ("bad_stars", None, None, None),
        "a,b," + "1" * 50_000 + "x": ("bad_stars", None, None, None),
        ' a,"b", -.5E1 ,"x,y"': ("ok", " a", '"b"', -5.0),
    }
    parsed_df = parse_lines(
        create_df(spark, enumerate(expected), LINES_SCHEMA), RATING_FILE_SCHEMA
    )
    assert {row.line: row[2:] for row in parsed_df.collect()} == expected


def test_text_lines_are_numbered_in_order_across_splits_and_files(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "300")
    lines = [f"line {n}" * (n % 3) for n in range(300)]
    write_text_file(tmp_path / "a.csv", lines[:180])
    write_text_file(tmp_path / "b.csv", lines[180:])
    parsed_df = parse_file(session, str(tmp_path), RATING_FILE_SCHEMA).select(
        "line_no", "line"
    )
    assert sorted(collect_tuples(parsed_df)) == list(enumerate(lines, 1))


def test_header_is_first_line_of_first_non_empty_file(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "100")
    (tmp_path / "a.csv").touch()
    write_text_file(
        tmp_path / "b [1].csv", ["u,b,1", *(f"u{n},b,1" for n in range(100))]
    )
    write_text_file(tmp_path / "c.csv", ["last,b,1", "u,b,1"])
    assert sorted(
        row.seq for row in read_ratings(session, str(tmp_path)).collect()
    ) == [*range(2, 103)]


def test_repeated_headers_and_extra_columns_are_ignored(spark, tmp_path):
    path = write_text_file(
        tmp_path / "in.csv", ["u,b,s", "ann,inn,4,extra", "u,b,s", "bo,inn,2.5"]
    )
    expected = [(2, "ann", "inn", 4.0), (4, "bo", "inn", 2.5)]
    assert sorted(collect_tuples(read_ratings(spark, path))) == expected


def test_similarity_job_overwrites_partial_output_and_keeps_other_files(
    spark, tmp_path
):
    rows = drop_missing_ids(samples.make_train_ratings())
    output_dir = tmp_path / "out"
    (output_dir / "pairs").mkdir(parents=True)
    write_text_file(
        output_dir / "pairs" / "part-left-over.csv", ["header", "stale,pair,1.0"]
    )
    write_text_file(output_dir / "notes.txt", ["kept"])

    result = run_similarity_job(
        spark, write_rating_file(tmp_path / "in.csv", rows), str(output_dir)
    )

    expected = brute_force.find_similar_pairs(brute_force.build_rater_sets(rows), 0.5)
    actual = {(a, b): similarity for a, b, similarity in collect_tuples(result.pairs)}
    assert actual.items() <= expected.items() and len(actual) >= 0.97 * len(expected)
    assert (
        sum(len(part) - 1 for part in read_csv_lines(output_dir / "pairs"))
        == result.pairs_written
    )
    assert result.pairs_written == len(actual) and (output_dir / "notes.txt").exists()
    rejected_df = spark.read.parquet(str(output_dir / "input" / "rejected"))
    assert {row.status for row in rejected_df.collect()} == {"header", "too_few_fields"}


def test_prediction_command_output_matches_report(spark, tmp_path, capsys):
    train = drop_missing_ids(samples.make_train_ratings())
    validation = drop_missing_ids(samples.make_validation_ratings())
    paths = write_rating_file(tmp_path / "t.csv", train), write_rating_file(
        tmp_path / "v.csv", validation
    )
    main(["predict", *paths, "2", str(tmp_path / "out")])

    reference = brute_force.Ratings(train)
    valid_rows = sorted(brute_force.filter_valid_ratings(validation))
    expected = [
        (user, business, reference.user_based(user, business))
        for user, business, _ in valid_rows
    ]
    parts = read_csv_lines(tmp_path / "out" / "predictions")
    output_rows = [line.split(",") for part in parts for line in part[1:]]
    assert [tuple(fields[:2]) for fields in output_rows] == [
        row[:2] for row in expected
    ]
    assert_same_rows(
        [(user, business, float(p)) for user, business, p in output_rows], expected
    )
    report = json.loads(capsys.readouterr().out)
    squared_errors = [
        (actual[2] - predicted[2]) ** 2
        for actual, predicted in zip(valid_rows, expected)
    ]
    assert report["rows_written"] == report["rows_scored"] == len(valid_rows)
    assert report["rmse"] == pytest.approx(
        math.sqrt(sum(squared_errors) / len(squared_errors))
    )


def test_similarity_command_evaluates_against_ground_truth(spark, tmp_path, capsys):
    rows = [(user, business, 4) for user in "uv" for business in ("b10", "b9")]
    truth_path = write_text_file(
        tmp_path / "truth.csv", ["first,second", "b10,b9", "x,y"]
    )
    input_path = write_rating_file(tmp_path / "in.csv", rows)
    main(["similar", input_path, str(tmp_path / "out"), "--truth", truth_path])
    report = json.loads(capsys.readouterr().out)
    assert (
        report["pairs_written"],
        report["pair_precision"],
        report["pair_recall"],
    ) == (1, 1, 0.5)
