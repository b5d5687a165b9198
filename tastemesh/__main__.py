"""Command line for the jobs that start from raw files."""

from __future__ import annotations

import argparse
import json
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tastemesh.functions.ratings import DEFAULT_STARS
from tastemesh.functions.sketches import Banding
from tastemesh.jobs.predict import CASES, run_prediction_job
from tastemesh.jobs.similar import run_similarity_job
from tastemesh.operators.cross_validation import cross_validate
from tastemesh.operators.evaluation import precision_recall
from tastemesh.operators.factors.model import AlsSettings
from tastemesh.operators.neighbourhood.choice import Neighbourhood
from tastemesh.sources.lines import read_pairs, read_ratings
from tastemesh.streaming.ratings import follow_landing_folder


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job and print its report as one line of JSON."""
    options = _build_parser().parse_args(argv)
    spark = SparkSession.builder.getOrCreate()
    print(json.dumps(options.run(spark, options)))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tastemesh", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    similar = subparsers.add_parser(
        "similar", help="find businesses with nearly the same raters"
    )
    similar.add_argument(
        "ratings", help="CSV file of user,business[,stars] with a header"
    )
    similar.add_argument("output", help="folder for the results")
    similar.add_argument(
        "--threshold", type=float, default=0.5, help="least Jaccard similarity"
    )
    similar.add_argument("--bands", type=int, default=Banding.bands)
    similar.add_argument(
        "--rows", type=int, default=Banding.rows, help="MinHash values per band"
    )
    similar.add_argument(
        "--truth", help="CSV file of true pairs to score the result against"
    )
    similar.set_defaults(run=_run_similar)

    predict = subparsers.add_parser(
        "predict", help="predict the stars of every validation line"
    )
    predict.add_argument("train", help="CSV file of user,business,stars with a header")
    predict.add_argument("validation", help="CSV file of the same layout")
    case_help = ", ".join(
        f"{case_id}: {case.method}" for case_id, case in CASES.items()
    )
    predict.add_argument("case", type=int, choices=sorted(CASES), help=case_help)
    predict.add_argument("output", help="folder for the results")
    predict.add_argument(
        "--default", type=float, default=DEFAULT_STARS, help="stars if unknown"
    )
    als_group = predict.add_argument_group("case 1")
    als_group.add_argument("--rank", type=int, default=AlsSettings.rank)
    als_group.add_argument("--penalty", type=float, default=AlsSettings.reg)
    als_group.add_argument("--iterations", type=int, default=AlsSettings.max_iter)
    item_cf_group = predict.add_argument_group("case 3")
    item_cf_group.add_argument(
        "--neighbours", type=int, help="businesses to weigh; by default half"
    )
    item_cf_group.add_argument(
        "--positive-only", action="store_true", help="skip weights of 0 or less"
    )
    predict.set_defaults(run=_run_predict)

    validate = subparsers.add_parser(
        "cross-validate", help="compare the methods on one rating file"
    )
    validate.add_argument(
        "ratings", help="CSV file of user,business,stars with a header"
    )
    validate.add_argument("--folds", type=int, default=3)
    validate.set_defaults(run=_run_cross_validate)

    follow = subparsers.add_parser(
        "follow", help="apply newly landed files to the current ratings"
    )
    follow.add_argument(
        "landing", help="folder in which CSV files of user,business,stars land"
    )
    follow.add_argument(
        "output", help="folder for the tables and the stream's progress"
    )
    follow.set_defaults(run=_run_follow)
    return parser


def _run_similar(spark: SparkSession, options: argparse.Namespace) -> dict:
    banding = Banding(options.bands, options.rows)
    result = run_similarity_job(
        spark, options.ratings, options.output, options.threshold, banding
    )
    metrics = {"pairs_written": result.pairs_written}
    if options.truth:
        metrics |= (
            precision_recall(result.pairs, read_pairs(spark, options.truth))
            .first()
            .asDict()
        )
    return metrics


def _run_predict(spark: SparkSession, options: argparse.Namespace) -> dict:
    result = run_prediction_job(
        spark,
        options.train,
        options.validation,
        options.case,
        options.output,
        AlsSettings(options.rank, options.iterations, options.penalty),
        Neighbourhood(k=options.neighbours, positive_only=options.positive_only),
        options.default,
    )
    return result.report.first().asDict()


def _run_cross_validate(spark: SparkSession, options: argparse.Namespace) -> list[dict]:
    metrics = cross_validate(read_ratings(spark, options.ratings), options.folds)
    return [row.asDict() for row in metrics.collect()]


def _run_follow(spark: SparkSession, options: argparse.Namespace) -> dict:
    return {
        "rated_pairs": follow_landing_folder(
            spark, options.landing, options.output
        ).count()
    }


if __name__ == "__main__":
    main()
