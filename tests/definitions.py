"""Pure-Python reference implementations of the named queries on the edge-case tables.

``REFERENCE_QUERIES`` compute the full expected results. ``PROPERTY_CHECKS`` assert invariants
for queries that have no single expected result.
"""

from collections import Counter, defaultdict
from itertools import product
from statistics import fmean

import numpy as np
import pytest

from tests import brute_force, samples

TRAIN = samples.make_train_ratings()
VALIDATION = samples.make_validation_ratings()
EVENTS = list({event[0]: event[1:4] for event in samples.make_feed_events()}.values())
RATERS = brute_force.build_rater_sets(TRAIN)
VALIDATION_PAIRS = {row[:2] for row in VALIDATION if None not in row[:2]}


def top_similar_businesses():
    return brute_force.find_nearest_businesses(RATERS)


def user_nearest_neighbours():
    return brute_force.Ratings(TRAIN).nearest_users()


def similarity_threshold_profile():
    return brute_force.compute_threshold_profile(RATERS)


def audience_recommendations():
    scores = defaultdict(Counter)
    for business, _, neighbour, _, similarity in top_similar_businesses():
        for user in RATERS[business] - RATERS[neighbour]:
            scores[user][neighbour] += similarity
    for user, user_scores in scores.items():
        yield from (
            (user, rank, b, user_scores[b])
            for rank, b in brute_force.rank_top_k(user_scores)
        )


def recommendation_precision_recall():
    targets = {
        (user, business)
        for user, business in VALIDATION_PAIRS
        if user not in RATERS.get(business, ())
    }
    recommended = {
        (row[0], row[2])
        for row in audience_recommendations()
        if row[0] in dict(targets)
    }
    hits = len(recommended & targets)
    yield len(targets), len(recommended), hits, hits / len(recommended), hits / len(
        targets
    )


def match_new_listings():
    event_raters = brute_force.build_rater_sets(EVENTS)
    for new, existing in product(event_raters.keys() - RATERS.keys(), RATERS):
        n_shared = len(event_raters[new] & RATERS[existing])
        n_union = len(event_raters[new] | RATERS[existing])
        if 2 * n_shared >= n_union:
            yield new, existing, n_shared, n_shared / n_union


def verify_listed_pairs():
    pairs = {
        tuple(line.split(",")[:2]) for line in samples.make_pair_lines() if "," in line
    }
    for first, second in pairs:
        if first in RATERS and second in RATERS:
            n_shared = len(RATERS[first] & RATERS[second])
            n_union = len(RATERS[first] | RATERS[second])
            yield first, second, n_shared, n_union, n_shared / n_union, 2 * n_shared >= n_union


def item_based_on_similar_pairs():
    reference = brute_force.Ratings(TRAIN)
    raters = brute_force.build_rater_sets(brute_force.filter_valid_ratings(TRAIN))
    similarities = brute_force.find_similar_pairs(raters, 0.5)
    for user, target in VALIDATION_PAIRS:
        user_ratings = reference.of_user[user]
        weights = {
            other: similarities.get(tuple(sorted((other, target))))
            for other in user_ratings
        }
        weighted_ratings = [
            (user_ratings[other], weight) for other, weight in weights.items() if weight
        ]
        prediction = 2.75
        if user_ratings and target in raters:
            prediction = (
                fmean(*zip(*weighted_ratings))
                if weighted_ratings
                else fmean(user_ratings.values())
            )
        yield user, target, len(weighted_ratings), min(max(prediction, 1.0), 5.0)


def bias_baseline():
    reference = brute_force.Ratings(TRAIN)
    bias = defaultdict(float)
    mean = fmean(
        stars
        for user_ratings in reference.of_user.values()
        for stars in user_ratings.values()
    )
    sides = [
        ("business", "user", reference.of_business),
        ("user", "business", reference.of_user),
    ]
    for side, other_side, table in sides * 10:
        for entity_id, ratings in table.items():
            residual_sum = sum(
                stars - mean - bias[other_side, other_id]
                for other_id, stars in ratings.items()
            )
            bias[side, entity_id] = residual_sum / (len(ratings) + 5)
    for side, _, table in sides:
        yield from (
            (side, entity_id, len(table[entity_id]), mean, bias[side, entity_id])
            for entity_id in table
        )


def blend_neighbourhood_methods():
    reference = brute_force.Ratings(TRAIN)
    rows = brute_force.filter_valid_ratings(VALIDATION)
    user_errors, item_errors = (
        np.array([stars - predict(user, business) for user, business, stars in rows])
        for predict in (reference.user_based, reference.item_based)
    )
    user_weight = (
        np.linalg.lstsq((item_errors - user_errors)[:, None], item_errors)[0]
        .clip(0, 1)
        .item()
    )
    blend_errors = user_weight * user_errors + (1 - user_weight) * item_errors
    yield len(rows), user_weight, *map(
        brute_force.rmse, (user_errors, item_errors, blend_errors)
    )


def als_factors(rows, rated=TRAIN):
    rated, factors = brute_force.filter_valid_ratings(rated), {
        row[:2]: row[3] for row in rows
    }
    counts = Counter(key for row in rated for key in zip(("user", "business"), row))
    assert {row[:2]: row[2] for row in rows} == counts
    observations = [
        (factors["user", user], stars) for user, b, stars in rated if b == "b2"
    ]
    assert factors["business", "b2"] == pytest.approx(
        brute_force.solve_nonnegative_ridge(*zip(*observations), 0.5)
    )


def stream_als_refresh(rows):
    als_factors(rows, TRAIN + EVENTS)


def als_top_recommendations(rows):
    ratings_by_user = brute_force.Ratings(TRAIN).of_user
    item_factors = {row[2]: row[5] for row in rows}
    assert sorted(row[:2] for row in rows) == sorted(
        product(ratings_by_user, range(1, 11))
    )
    for user, rank, business, score, user_factors, _ in rows:
        assert business not in ratings_by_user[user]
        assert score == pytest.approx(np.dot(user_factors, item_factors[business]))
        unrated_scores = sorted(
            np.dot(user_factors, item_factors[b])
            for b in item_factors.keys() - ratings_by_user[user].keys()
        )
        assert score >= unrated_scores[-rank] - 0.05


def approx_error_quantiles(rows):
    reference = brute_force.Ratings(TRAIN)
    valid_ratings = brute_force.filter_valid_ratings(VALIDATION)
    errors = [
        abs(stars - reference.item_based(user, business))
        for user, business, stars in valid_ratings
    ]
    assert sorted(row[:2] for row in rows) == [
        (pct, len(errors)) for pct in (50, 90, 99)
    ]
    for pct, _, error in rows:
        low, high = np.percentile(errors, [pct - 1, pct + 1], method="inverted_cdf")
        assert low - 1e-9 <= error <= high + 1e-9


def stream_similar_businesses(rows, visits=TRAIN + EVENTS):
    expected = brute_force.find_similar_pairs(brute_force.build_rater_sets(visits), 0.5)
    assert {row[:2]: row[2] for row in rows}.items() <= expected.items()
    assert len(rows) >= 0.97 * len(expected)


def similar_businesses_job(rows):
    header, *lines = samples.make_rating_lines(TRAIN[::2])
    fields = [line.split(",")[:2] for line in lines if line != header and "," in line]
    stream_similar_businesses(rows, [(*ids, None) for ids in fields if all(ids)])


REFERENCE_QUERIES = [
    top_similar_businesses,
    user_nearest_neighbours,
    similarity_threshold_profile,
    audience_recommendations,
    recommendation_precision_recall,
    match_new_listings,
    verify_listed_pairs,
    item_based_on_similar_pairs,
    bias_baseline,
    blend_neighbourhood_methods,
]
PROPERTY_CHECKS = [
    als_factors,
    stream_als_refresh,
    als_top_recommendations,
    approx_error_quantiles,
    stream_similar_businesses,
    similar_businesses_job,
]
