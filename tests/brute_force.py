"""Brute-force reference implementations of the operators, in plain Python."""

import math
from collections import defaultdict
from itertools import combinations, product
from statistics import correlation, fmean

import numpy as np


def filter_valid_ratings(rows):
    return [row for row in rows if None not in row and math.isfinite(row[2])]


def rmse(errors):
    return math.sqrt(fmean(error**2 for error in errors))


def build_sets(edges, min_size=1):
    """Group ``(set_id, member)`` pairs into sets, keeping those with at least ``min_size`` members."""
    sets = defaultdict(set)
    for set_id, member in edges:
        if set_id is not None and member is not None:
            sets[set_id].add(member)
    return {
        set_id: members for set_id, members in sets.items() if len(members) >= min_size
    }


def build_rater_sets(rows):
    return build_sets((business, user) for user, business, _ in rows)


def find_similar_pairs(sets, threshold):
    """Return the Jaccard similarity of each ID pair at or above ``threshold``."""
    scores = {
        (a, b): len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        for a, b in combinations(sorted(sets), 2)
    }
    return {pair: score for pair, score in scores.items() if score >= threshold}


def rank_top_k(scores, k=10):
    """Return ``(rank, id)`` for the top ``k`` scores at nine decimals, breaking ties by lowest ID."""
    return list(
        enumerate(sorted(scores, key=lambda key: (-round(scores[key], 9), key))[:k], 1)
    )


def find_nearest_businesses(sets):
    for business, raters in sets.items():
        scores = {
            b: len(raters & sets[b]) / len(raters | sets[b])
            for b in sets
            if raters & sets[b]
        }
        del scores[business]
        for rank, neighbour in rank_top_k(scores):
            yield business, rank, neighbour, len(raters & sets[neighbour]), scores[
                neighbour
            ]


def compute_threshold_profile(sets):
    for percent in range(10, 101, 10):
        pairs = find_similar_pairs(sets, percent / 100)
        yield percent, len(pairs), len(
            {business for pair in pairs for business in pair}
        )


class Ratings:
    """The latest valid rating of each pair, indexed by user and by business."""

    def __init__(self, rows):
        self.of_user = defaultdict(dict)
        self.of_business = defaultdict(dict)
        for user, business, stars in filter_valid_ratings(rows):
            self.of_user[user][business] = self.of_business[business][user] = stars

    def nearest_users(self):
        for user, user_ratings in self.of_user.items():
            co_ratings = {
                other: [
                    (user_ratings[b], other_ratings[b])
                    for b in user_ratings.keys() & other_ratings.keys()
                ]
                for other, other_ratings in self.of_user.items()
                if other != user
            }
            weights = {
                other: _pearson_weight(pairs, 0)
                for other, pairs in co_ratings.items()
                if len(pairs) >= 3
            }
            for rank, other in rank_top_k(
                {v: weight for v, weight in weights.items() if weight > 0}
            ):
                yield user, rank, other, len(co_ratings[other]), weights[other]

    def user_based(self, user, target, admit=lambda rater: True):
        user_ratings = self.of_user[user]
        raters = self.of_business[target]
        if not user_ratings or not raters:
            return 2.75
        if target in user_ratings:
            return _clip(user_ratings[target])
        neighbours = []
        for rater in filter(admit, raters):
            co_ratings = [
                (user_ratings[b], stars)
                for b, stars in self.of_user[rater].items()
                if b in user_ratings
            ]
            if co_ratings:
                neighbours.append(
                    (
                        _pearson_weight(co_ratings, 0.15),
                        raters[rater] - fmean(y for _, y in co_ratings),
                    )
                )
        return _clip(
            fmean(user_ratings.values()) + _weighted_mean(neighbours, otherwise=0)
        )

    def item_based(
        self, user, target, neighbourhood_size=lambda n: n // 2, positive_only=False
    ):
        user_ratings = self.of_user[user]
        raters = self.of_business[target]
        if not user_ratings or not raters:
            return 2.75
        neighbours = []
        for other in sorted(user_ratings):
            co_raters = (raters.keys() & self.of_business[other].keys()) - {user}
            co_ratings = [(raters[v], self.of_business[other][v]) for v in co_raters]
            neighbours.append(
                (
                    _pearson_weight(co_ratings, 1.0) if co_ratings else 0.1,
                    user_ratings[other],
                )
            )
        neighbours = [
            neighbour
            for neighbour in neighbours
            if neighbour[0] > 0 or not positive_only
        ]
        neighbours.sort(key=lambda neighbour: -round(neighbour[0], 9))
        return _clip(
            _weighted_mean(
                neighbours[: neighbourhood_size(len(neighbours))], otherwise=2.75
            )
        )


def _pearson_weight(co_ratings, zero_variance_weight):
    xs, ys = zip(*co_ratings)
    return (
        round(correlation(xs, ys), 13)
        if len(set(xs)) > 1 < len(set(ys))
        else zero_variance_weight
    )


def _weighted_mean(weighted_values, otherwise):
    total_weight = sum(abs(weight) for weight, _ in weighted_values)
    return (
        sum(weight * value for weight, value in weighted_values) / total_weight
        if total_weight
        else otherwise
    )


def _clip(value):
    return min(5.0, max(1.0, value))


def solve_nonnegative_ridge(fixed_factors, stars, reg):
    """Solve non-negative ridge regression by enumerating all active sets (entries fixed at zero)."""
    fixed_factors = np.array(fixed_factors)
    stars = np.array(stars)
    rank = fixed_factors.shape[1]
    gram = fixed_factors.T @ fixed_factors + reg * len(stars) * np.eye(rank)
    rhs = fixed_factors.T @ stars
    solutions = []
    for free_mask in map(np.array, product([False, True], repeat=rank)):
        vector = np.zeros(rank)
        vector[free_mask] = np.linalg.solve(
            gram[np.ix_(free_mask, free_mask)], rhs[free_mask]
        )
        if (vector >= 0).all():
            solutions.append(vector)
    return min(solutions, key=lambda vector: vector @ gram @ vector - 2 * rhs @ vector)


def fit_als(rows, initial_vectors, num_iterations, reg):
    """Run ALS from the initial business vectors and return all vectors keyed by ``(side, id)``."""
    vectors = {
        ("business", business): vector for business, vector in initial_vectors.items()
    }
    for _, (side, fixed_side) in product(
        range(num_iterations), [("user", "business"), ("business", "user")]
    ):
        observations = defaultdict(list)
        for user, business, stars in rows:
            ids = {"user": user, "business": business}
            observations[side, ids[side]].append(
                (vectors[fixed_side, ids[fixed_side]], stars)
            )
        vectors |= {
            key: solve_nonnegative_ridge(*zip(*pairs), reg)
            for key, pairs in observations.items()
        }
    return vectors
