"""Test that merging profiles that match on a subset of hubs preserves sums and bounds the cost."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tastemesh.functions.pearson import correlations
from tastemesh.operators.profile_products import Profiles

PROFILE_TYPE = pa.list_(pa.struct({"hub": pa.int64(), "stars": pa.float64()}))
WHOLE_STARS = [1.0, 2.0, 3.0, 4.0, 5.0]


def make_random_profiles(seed, count, num_hubs, lengths, stars=WHOLE_STARS):
    rng = random.Random(seed)
    hub_samples = (
        sorted(rng.sample(range(num_hubs), rng.choice(lengths))) for _ in range(count)
    )
    profiles = [
        [(hub, rng.choice(stars)) for hub in hub_ids] or None for hub_ids in hub_samples
    ]
    return Profiles(pa.chunked_array([profiles], PROFILE_TYPE))


def compute_weight_sums(queries, candidates, totals):
    weight_sums = np.zeros((len(queries), len(totals)))
    for rows in queries.row_blocks():
        for columns, moments in queries.moments(rows, candidates):
            weight_sums[rows] += correlations(moments, 0.15, 0.0) @ totals[:, columns].T
    return weight_sums


@pytest.mark.parametrize(
    "hubs, lengths, stars",
    [
        (6, [0, 1, 2, 3, 5], [0.0, 1.5, 5.0]),
        (70, [70], [0.0]),
        (40, [39, 40], [1.0] * 30 + [2, 3]),
    ],
    ids=["few hubs", "all alike", "more stars than 64 bits can tell apart"],
)
def test_merging_profiles_preserves_weight_sums(hubs, lengths, stars):
    queries, candidates = (
        make_random_profiles(seed, 400, hubs, lengths, stars) for seed in (1, 2)
    )
    totals = np.random.default_rng(0).integers(1, 9, (2, len(candidates))).astype(float)
    actual = np.zeros((len(queries), 2))
    seen_rows = []
    for rows, query_group, merged, merged_totals in queries.facing(candidates, totals):
        actual[rows] = compute_weight_sums(query_group, merged, merged_totals)
        seen_rows += rows
    assert sorted(seen_rows) == list(range(len(queries)))
    assert actual == pytest.approx(compute_weight_sums(queries, candidates, totals))


def test_product_count_scales_linearly_with_profile_count():
    def count_products(count):
        queries, candidates = (
            make_random_profiles(seed, count, 8, [3]) for seed in (1, 2)
        )
        groups = queries.facing(candidates, np.ones((1, count)))
        return sum(
            len(query_group) * len(merged) for _, query_group, merged, _ in groups
        )

    assert count_products(20_000) <= 2.3 * count_products(10_000) <= 2.3 * 10_000 * 6**3
