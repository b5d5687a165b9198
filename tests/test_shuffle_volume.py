"""Jobs shuffle only the rows and columns that they need. All ids are synthetic."""

import re
from contextlib import suppress
from pathlib import Path

import pytest

from tastemesh import RatingMatrix, settings
from tastemesh.functions.ratings import SIDES
from tastemesh.operators.evaluation import list_precision_recall
from tastemesh.operators.neighbourhood import item_based
from tastemesh.operators.neighbourhood.requests import Requests
from tastemesh.operators.similarity import lsh, tuning
from tastemesh.operators.similarity.family import build_set_edges
from tastemesh.operators.similarity.nearest import recommend_by_audience
from tastemesh.operators.similarity.overlap import Overlaps
from tastemesh.sources.workspace import SHUFFLE_CLEANUP_ENABLED, materialize
from tests.support import ratings, collect_tuples

ROWS = 20_000
ID_BYTES = 128
SMALL_RATINGS = [(f"u{n % 7}", f"b{n % 5}", n % 4 + 1.0) for n in range(20)]
PAIR_EXCHANGE_PATTERN = r"Exchange hashpartitioning\(user_id#\w+, business_id#"


@pytest.fixture
def session(spark):
    """Return a session with automatic broadcast joins and shuffle file cleanup disabled."""
    new_session = spark.newSession()
    new_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    new_session.conf.set(settings.SHUFFLE_PARTITIONS, "2")
    new_session.conf.set(SHUFFLE_CLEANUP_ENABLED, "false")
    return new_session


def measure_shuffle_bytes(spark, action):
    disk_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )

    def list_shuffle_files():
        paths = (Path(local_dir.getPath()) for local_dir in disk_manager.localDirs())
        return {file for path in paths for file in path.glob("*/shuffle_*.data")}

    existing_files = list_shuffle_files()
    total_bytes = 0
    action()
    for file in list_shuffle_files() - existing_files:
        with suppress(FileNotFoundError):
            total_bytes += file.stat().st_size
    return total_bytes


def make_long_id_ratings(spark, num_users=307, num_businesses=311):
    """Build ratings whose ids dominate row size, so shuffle bytes show how often ids are shuffled."""
    user_expr, business_expr = (
        f"sha2(concat({n}, ':', id % {n}), 512)" for n in (num_users, num_businesses)
    )
    columns = (
        "id as seq",
        f"{user_expr} as user_id",
        f"{business_expr} as business_id",
        "3D as stars",
    )
    return materialize(spark.range(0, ROWS, 1, 2).selectExpr(*columns))


def get_final_plan(df):
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def test_list_evaluation_shuffles_only_rows_matching_holdout_ratings(session):
    df = make_long_id_ratings(session, ROWS)
    metrics_df = list_precision_recall(df, df.where("seq > 0"), df.where("seq < 2"))
    assert measure_shuffle_bytes(session, metrics_df.collect) < ROWS * ID_BYTES / 4
    assert collect_tuples(metrics_df) == [(1, 1, 1, 1.0, 1.0)]


def test_vote_aggregation_and_ranking_share_partitioning(session, written_plans):
    assert recommend_by_audience(
        ratings(session, SMALL_RATINGS)
    ).count() == 7 * 5 - len(SMALL_RATINGS)
    (plan,) = (plan for plan in written_plans if "list_rank" in plan)
    assert not re.search(PAIR_EXCHANGE_PATTERN, plan)


def test_matrix_build_shuffles_three_ids_per_rating(session):
    train_df = make_long_id_ratings(session, ROWS, ROWS + 1)
    assert (
        measure_shuffle_bytes(session, lambda: RatingMatrix.of(train_df))
        < 4 * ROWS * ID_BYTES
    )


def test_id_spanning_range_partitions_gets_one_order_preserving_code(strained):
    strained.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    pairs = [(f"{n:03d}", "050") for n in range(100)] + [
        ("050", f"{n:03d}") for n in range(100)
    ]
    duplicate_ratings = [(*pair, stars) for stars in (1.0, 4.0) for pair in pairs]
    matrix = RatingMatrix.of(ratings(strained, duplicate_ratings))
    id_rows = sorted(collect_tuples(matrix.ids), key=lambda row: row[-1])
    for side in SIDES:
        expected = [(side, f"{n:03d}", 100 if n == 50 else 1, 4.0) for n in range(100)]
        assert [row[:-1] for row in id_rows if row[0] == side] == expected
    id_by_code = {code: raw_id for _, raw_id, *_, code in id_rows}
    assert len(id_by_code) == len(id_rows)
    assert sorted(
        (id_by_code[u], id_by_code[b]) for u, b, *_ in collect_tuples(matrix.cells)
    ) == sorted(set(pairs))


def test_item_weights_reuse_both_request_ids(session):
    plan = get_final_plan(
        item_based.item_weights(
            ratings(session, SMALL_RATINGS), ratings(session, SMALL_RATINGS[:3])
        )
    )
    assert "asked_user" in plan and "= user)" not in plan


def test_lsh_search_materializes_no_signatures_and_shuffles_buckets_once(
    session, written_plans
):
    lsh.similar_items(ratings(session, SMALL_RATINGS))
    assert not re.search(r"FileScan parquet \[[^\]]*signature#", "".join(written_plans))
    (plan,) = (plan for plan in written_plans if "explode(band_buckets" in plan)
    assert plan.count("Exchange") == 1


def test_banding_sweep_sizes_buckets_without_set_ids(session, monkeypatch):
    captured_columns = []

    def spy_shared_buckets(entries):
        captured_columns.append(entries.columns)
        return lsh.shared_buckets(entries)

    monkeypatch.setattr(tuning, "shared_buckets", spy_shared_buckets)
    tuning.banding_sweep(
        build_set_edges(ratings(session, SMALL_RATINGS)), [(2, 2), (4, 1)]
    )
    assert captured_columns == [["bucket", "handle"]]


def test_small_request_batch_does_not_shuffle_full_matrix(session):
    train_df = session.range(ROWS).selectExpr(
        "id % 149 user_id", "id % 151 business_id", "3D stars"
    )
    matrix = RatingMatrix.of(train_df)
    requests_df = train_df.where("user_id = 0 and business_id = 0")
    assert (
        measure_shuffle_bytes(
            session, lambda: Requests.of(matrix, requests_df).histories()
        )
        < 2 * ROWS
    )


def test_item_neighbours_reuse_both_request_ids(session):
    plan = get_final_plan(
        item_based.item_neighbours(
            ratings(session, SMALL_RATINGS), ratings(session, SMALL_RATINGS[:3])
        )
    )
    assert "asked_user" in plan and "= user)" not in plan


def test_co_rater_pairs_are_packed_into_one_row_per_rater(session):
    matrix = RatingMatrix.of(ratings(session, [(f"u{n}", "b", 3.0) for n in range(40)]))
    overlaps = Overlaps.of(matrix, "user")
    assert overlaps.meetings().count() == 39
    assert (
        overlaps.pairs(overlaps.meetings()).where("shared_count = 1").count()
        == 40 * 39 // 2
    )


def test_bucket_self_join_reuses_exchange(session):
    plan = get_final_plan(
        tuning.recall_report(build_set_edges(ratings(session, SMALL_RATINGS)))
    )
    assert re.search(r"ReusedExchange \[bucket#", plan)


def test_matrix_is_stored_as_zstd_parquet(session):
    matrix = RatingMatrix.of(ratings(session, SMALL_RATINGS))
    for df in (matrix.ids, matrix.cells):
        assert all(file.endswith(".zstd.parquet") for file in df.inputFiles())


def test_known_stars_lookup_shuffles_only_possibly_rated_requests(session):
    df = make_long_id_ratings(session, 1_009, 1_013)
    matrix = RatingMatrix.of(df.where("seq < 2000"))
    requests_df = df.where("seq >= 1990")
    results = []
    shuffle_bytes = measure_shuffle_bytes(
        session, lambda: results.append(Requests.of(matrix, requests_df))
    )
    assert results[0].rows.where("known_stars = 3").count() == 10
    assert results[0].rows.count() == 18_010
    # Both ids are shuffled to deduplicate and to join each side's codes, but not a fourth time.
    assert shuffle_bytes < 3 * 18_010 * 2 * ID_BYTES
