"""Test user-based and item-based prediction against a worked example and brute force."""

import random

import pytest

from tastemesh import (
    Neighbourhood,
    RatingMatrix,
    predict_item_based,
    rmse,
    settings,
)
from tastemesh.operators.completion import (
    clip_predictions,
    fill_cold_start,
    keep_known_ratings,
)
from tastemesh.operators.evaluation import error_quantiles
from tastemesh.operators.hubs import Hubs
from tastemesh.operators.neighbourhood import by_similarity
from tastemesh.operators.neighbourhood.by_similarity import (
    predict_from_user_buckets,
    compute_user_buckets,
)
from tastemesh.operators.neighbourhood.link_filter import (
    may_be_linked,
    with_link_filters,
)
from tastemesh.operators.neighbourhood.prolific import (
    HubWeightInputs,
    split_heavy_user_requests,
)
from tastemesh.operators.neighbourhood.requests import Requests
from tastemesh.operators.neighbourhood.tile_selection import averages_from_tiles
from tastemesh.operators.skew import NO_HOT_KEYS, add_column_suffix, tiled_join
from tastemesh.plans import accuracy
from tests import brute_force, samples
from tests.support import create_df, ratings, collect_tuples

EXAMPLE = {
    "u1": {"A": 5, "B": 3, "C": 4},
    "u2": {"A": 4, "B": 2, "C": 3, "D": 5},
    "u3": {"A": 1, "B": 5, "D": 2},
    "u4": {"A": 3, "D": 4},
    "u5": {"E": 2},
    "u6": {"E": 4, "F": 5},
    "u7": {"A": 2, "D": 1},
}

# Per pair: the actual stars, then the user-based and item-based predictions from the formulas.
EXPECTED_PREDICTIONS = {
    ("u1", "D"): (4, 5.0, 4.0),
    ("u3", "C"): (3, 2.970744, 1.0),
    ("u4", "B"): (2, 3.825581, 1.0),
    ("u7", "B"): (1, 1.0, 1.0),
    ("u5", "A"): (1, 2.0, 2.75),
    ("u6", "A"): (4, 4.5, 4.0),
    ("u9", "A"): (3, 2.75, 2.75),
    ("u1", "Z"): (2, 2.75, 2.75),
    ("u2", "B"): (2, 2.0, 2.5),
}


def collect_predictions(df):
    rows = df.collect()
    assert len({row[:2] for row in rows}) == len(rows)
    return {row[:2]: row.prediction for row in rows}


def get_requested_pairs(rows):
    return {row[:2] for row in rows if None not in row[:2]}


@pytest.mark.parametrize("predict, column, error", [(predict_item_based, 2, 0.996522)])
def test_worked_example(spark, predict, column, error):
    train = [
        (user, b, float(stars))
        for user in EXAMPLE
        for b, stars in EXAMPLE[user].items()
    ]
    validation_df = ratings(
        spark,
        [(*pair, float(values[0])) for pair, values in EXPECTED_PREDICTIONS.items()],
    )
    predictions_df = predict(ratings(spark, train), validation_df)
    expected = {pair: values[column] for pair, values in EXPECTED_PREDICTIONS.items()}
    assert collect_predictions(predictions_df) == pytest.approx(expected, abs=1e-6)
    assert rmse(predictions_df, validation_df).first().rmse == pytest.approx(
        error, abs=1e-6
    )
    assert rmse(predictions_df, validation_df, warm_only=True).first().row_count == 7


@pytest.mark.parametrize(
    "neighbourhood, size",
    [
        (Neighbourhood(), lambda n: n // 2),
        (Neighbourhood(fraction=0.99), lambda n: n * 99 // 100),
        (Neighbourhood(k=4, positive_only=True), lambda n: 4),
        (Neighbourhood(fraction=1, positive_only=True), lambda n: n),
    ],
)
def test_heavy_user_predictions_match_brute_force(strained, neighbourhood, size):
    rng = random.Random(1)
    train = [("bot", f"b{n}", float(rng.randint(1, 5))) for n in range(400)]
    for user in range(150):
        businesses = rng.sample(range(user // 5 * 6, user // 5 * 6 + 6), 4)
        train += [
            (f"u{user}", f"b{n * 3}", float(rng.randint(1, 5))) for n in businesses
        ]
    request_rows = [("bot", f"b{n * 3}", None) for n in range(100, 180)]
    matrix = RatingMatrix.of(ratings(strained, train))
    pairs_df = ratings(strained, request_rows)
    _, heavy_requests = split_heavy_user_requests(
        Requests.of(matrix, pairs_df).where("not is_cold")
    )
    assert heavy_requests.rows.count() > 70

    reference = brute_force.Ratings(train)
    expected = {
        pair: reference.item_based(*pair, size, neighbourhood.positive_only)
        for pair in get_requested_pairs(request_rows)
    }
    predictions_df = predict_item_based(matrix, pairs_df, neighbourhood=neighbourhood)
    assert collect_predictions(predictions_df) == pytest.approx(expected)


@pytest.mark.parametrize("positive_only", [False, True])
def test_businesses_shared_by_heavy_users_are_ranked_once_per_profile(
    strained, positive_only
):
    rng = random.Random(3)
    profiles = [[float(rng.randint(1, 5)) for _ in range(10)] for _ in range(6)]
    train = [
        (f"bot{u}", f"b{n}", profiles[n % 6][u])
        for u in range(10)
        for n in range(u, 300)
    ]
    for user in range(120):
        businesses = rng.sample(range(user // 4 * 5, user // 4 * 5 + 5), 3)
        train += [(f"u{user}", f"b{n}", float(rng.randint(1, 5))) for n in businesses]
    request_rows = [
        (f"bot{u}", f"b{n}", None) for u in (0, 4, 9) for n in range(0, 300, 3)
    ]
    matrix = RatingMatrix.of(ratings(strained, train))
    pairs_df = ratings(strained, request_rows)
    hubs = Hubs.of(matrix.crowds["user"])
    assert len(hubs) == 10
    assert split_heavy_user_requests(Requests.of(matrix, pairs_df), hubs)[
        0
    ].rows.isEmpty()

    reference = brute_force.Ratings(train)
    expected = {
        p: reference.item_based(*p, positive_only=positive_only)
        for p in get_requested_pairs(request_rows)
    }
    predictions_df = predict_item_based(
        matrix, pairs_df, 2.75, Neighbourhood(positive_only=positive_only)
    )
    assert collect_predictions(predictions_df) == pytest.approx(expected)


def make_heavy_user_ratings():
    """Generate random ratings: ten heavy users rate most businesses, the others only a few."""
    rng = random.Random(5)
    pairs = [
        (f"bot{u}", n) for u in range(10) for n in range(260) if rng.random() < 0.9
    ]
    for user in range(120):
        pairs += [(f"u{user}", user // 4 * 5 + n) for n in rng.sample(range(5), 3)]
    pairs += [("bot0", n) for n in range(300, 340)]
    return [(user, f"b{n}", float(rng.randint(1, 5))) for user, n in pairs]


@pytest.mark.parametrize("page_rows", [16, 1_000])
@pytest.mark.parametrize(
    "choice", [Neighbourhood(), Neighbourhood(0, (1, 30, 999), True)]
)
def test_heavy_users_with_random_ratings_use_tiled_neighbour_selection(
    strained, page_rows, choice
):
    train = make_heavy_user_ratings()
    request_rows = [(f"bot{n % 3}", f"b{n}", None) for n in range(0, 260, 4)]
    requests = Requests.of(ratings(strained, train), ratings(strained, request_rows))
    weight_inputs = HubWeightInputs.of(
        requests, Hubs.of(requests.matrix.crowds["user"])
    )
    assert (
        weight_inputs.split_by_profile()[0].asked.isEmpty()
        and not weight_inputs.shared.isEmpty()
    )

    strained.conf.set(settings.MAX_GROUP_ROWS, page_rows)
    averages_df = averages_from_tiles(weight_inputs, choice)
    actual = requests.matrix.decode(
        averages_df, user_id="user", business_id="business"
    ).collect()
    reference = brute_force.Ratings(train)
    assert len(actual) == len(request_rows) * len(choice.sizes(1))
    for row in actual:
        expected = reference.item_based(
            *row[:2], lambda n: row.k or n // 2, choice.positive_only
        )
        assert min(max(row.prediction, 1), 5) == pytest.approx(expected)


def test_heavy_user_predictions_cover_common_and_rare_profiles(strained):
    train = make_heavy_user_ratings()
    request_rows = [
        ("bot0", f"b{n}", None) for n in [*range(0, 260, 2), *range(300, 340)]
    ]
    actual = collect_predictions(
        predict_item_based(ratings(strained, train), ratings(strained, request_rows))
    )
    reference = brute_force.Ratings(train)
    assert actual == pytest.approx(
        {
            pair: reference.item_based(*pair)
            for pair in get_requested_pairs(request_rows)
        }
    )


@pytest.mark.parametrize("degree", [3, 1_000_000], ids=["rarely rated", "popular"])
def test_link_filter_prunes_unlinked_pairs_for_business_with_5000_links(spark, degree):
    candidates_df = spark.range(1, 10_001).toDF("business_id")
    links_df = spark.range(1, 5_001).selectExpr("0L", f"{degree}L", "id", "50L")
    # The candidates are also densely linked to each other, so their own filters must not saturate.
    offsets_df = candidates_df.selectExpr(
        "business_id", "50L", "explode(sequence(1, 60)) as step"
    )
    links_df = links_df.union(
        offsets_df.selectExpr("business_id", "50L", "business_id + step", "50L")
    )
    histories_df = links_df.toDF(
        "business_id", "business_degree", "other_id", "other_degree"
    )
    cells_df = spark.range(10_001).selectExpr(
        "id as business_id",
        f"if(id = 0, {degree}, 50) as business_degree",
        "2 as user_degree",
    )
    with_filters_df = with_link_filters(cells_df, histories_df, NO_HOT_KEYS)
    target_df = with_filters_df.where("business_id = 0")
    others_df = with_filters_df.where("business_id > 0")
    for left_df, right_df in ((target_df, others_df), (others_df, target_df)):
        matched_df = (
            add_column_suffix(left_df, "_1")
            .join(add_column_suffix(right_df, "_2"))
            .where(may_be_linked())
        )
        matched_ids = {
            other_id
            for (other_id,) in collect_tuples(
                matched_df.selectExpr("business_id_1 + business_id_2")
            )
        }
        assert matched_ids >= set(range(1, 5_001)) and len(matched_ids) < 5_000 * 1.03
    assert len(target_df.first().links) == pytest.approx(
        1 if degree > 50 else 1_250, rel=0.01
    )


def test_lsh_neighbours_are_raters_sharing_a_bucket(strained):
    train = samples.make_train_ratings()
    request_rows = samples.make_validation_ratings()
    matrix = RatingMatrix.of(ratings(strained, train))
    signatures = matrix.decode(
        compute_user_buckets(matrix, 3), user_id="user"
    ).collect()
    buckets = {row.user_id: set(row.buckets) for row in signatures}
    reference = brute_force.Ratings(train)

    def compute_expected(user, target):
        return reference.user_based(
            user, target, admit=lambda rater: buckets[user] & buckets[rater]
        )

    predictions_df = predict_from_user_buckets(
        Requests.of(matrix, ratings(strained, request_rows)), 3
    )
    assert collect_predictions(predictions_df) == pytest.approx(
        {p: compute_expected(*p) for p in get_requested_pairs(request_rows)}
    )


def test_users_who_rated_only_a_hot_business_share_a_bucket_in_every_band(spark):
    ratings_df = spark.range(20_000).selectExpr(
        "string(id) user_id", "'x' business_id", "3D stars"
    )
    signature_counts_df = (
        compute_user_buckets(RatingMatrix.of(ratings_df)).groupBy("buckets").count()
    )
    assert collect_tuples(signature_counts_df.selectExpr("size(buckets)", "count")) == [
        (4, 20_000)
    ]


def test_each_neighbour_in_hot_bucket_is_counted_once(strained):
    rng = random.Random(4)
    hot_businesses = ["x", "y", "z"]
    small_businesses = [f"b{n}" for n in range(14)]
    train = [
        (f"u{user}", business, float(rng.randint(1, 5)))
        for user in range(240)
        for business in rng.sample(hot_businesses, user % 4)
        + rng.sample(small_businesses, user % 3)
    ]
    request_rows = [
        (f"u{user}", business, None)
        for user in range(240)
        for business in [*hot_businesses, "b0"]
    ]
    matrix = RatingMatrix.of(ratings(strained, train))
    reference = brute_force.Ratings(train)
    assert len(Hubs.of(matrix.crowds["business"])) >= 3
    signatures = matrix.decode(compute_user_buckets(matrix), user_id="user").collect()
    buckets = {row.user_id: set(row.buckets) for row in signatures}
    assert {len(user_buckets) for user_buckets in buckets.values()} == {4}

    actual = predict_from_user_buckets(
        Requests.of(matrix, ratings(strained, request_rows))
    ).collect()
    assert len(actual) == len(request_rows)
    for row in actual:
        user, raters = row.user_id, reference.of_business[row.business_id]
        neighbours = {
            rater for rater in raters if buckets[rater] & buckets.get(user, set())
        }
        assert row.neighbour_count == (0 if user in raters else len(neighbours))
        assert row.prediction == pytest.approx(
            reference.user_based(*row[:2], neighbours.__contains__)
        )


@pytest.mark.parametrize("bands", [4, 16])
def test_lsh_join_size_grows_at_most_linearly_with_two_hot_businesses(
    spark, monkeypatch, bands
):
    def count_joined_rows(num_users):
        joined_dfs = []

        def tiled_join_spy(*args):
            joined_dfs.append(tiled_join(*args))
            return joined_dfs[-1]

        monkeypatch.setattr(by_similarity, "tiled_join", tiled_join_spy)
        pairs_df = spark.range(num_users).selectExpr(
            "*", "explode(array('x', 'y')) as business_id"
        )
        ratings_df = pairs_df.selectExpr(
            "string(id) as user_id", "business_id", "id % 5 + 1D as stars"
        )
        is_requested = "business_id = 'y' and user_id % 50 = 0"
        requests = Requests.of(
            ratings_df.where(f"not ({is_requested})"), ratings_df.where(is_requested)
        )
        counts_df = (
            predict_from_user_buckets(requests, bands)
            .groupBy("neighbour_count")
            .count()
        )
        assert collect_tuples(counts_df) == [
            (num_users - num_users // 50, num_users // 50)
        ]
        return sum(df.count() for df in joined_dfs)

    small_count = count_joined_rows(20_000)
    large_count = count_joined_rows(80_000)
    assert 0 < large_count <= 4 * small_count


def test_lsh_uses_fewer_neighbours_with_small_rmse_increase(spark, data_root):
    report_df = accuracy.user_based_hashed_neighbours(spark, str(data_root / "sf0.01"))
    baseline, lsh = sorted(report_df.collect())
    assert (baseline.neighbour_share, baseline.rmse_increase) == (1, 0)
    assert lsh.row_count == baseline.row_count and lsh.neighbour_share < 0.5
    assert lsh.rmse_increase == pytest.approx(lsh.rmse - baseline.rmse)
    assert lsh.rmse_increase < 0.15


def test_postprocessing_fills_cold_start_keeps_known_ratings_and_clips(spark):
    schema = "user_id string, business_id string, prediction double"
    raw_df = create_df(spark, [("a", "x", 7.0), ("a", "y", 3.0)], schema)
    filled_df = fill_cold_start(
        raw_df, pairs=ratings(spark, [("a", b, None) for b in "xyzz"])
    )
    final_df = clip_predictions(
        keep_known_ratings(filled_df, ratings(spark, [("a", "y", 2.0)]))
    )
    assert collect_predictions(final_df) == {
        ("a", "x"): 5.0,
        ("a", "y"): 2.0,
        ("a", "z"): 2.75,
    }


def test_error_quantiles_are_within_one_percent_of_their_rank(spark):
    errors_df = spark.range(30_000).selectExpr("0D as stars", "id / 1000 as prediction")
    for pct, row_count, abs_error in error_quantiles(errors_df).collect():
        assert row_count == 30_000 and abs_error == pytest.approx(0.3 * pct, abs=0.3)
