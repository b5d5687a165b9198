"""Test the predictions and shuffle volume of block-wise co-rater lookup on synthetic ratings."""

import random
import re

import numpy as np
import pytest

from tastemesh import settings
from tastemesh.operators.neighbourhood.item_based import predict_item_based_requests
from tastemesh.operators.neighbourhood.requests import Requests
from tastemesh.operators.parcels import unpack_batches, pack_by_block
from tastemesh.sources.workspace import SHUFFLE_CLEANUP_ENABLED, materialize
from tastemesh.streaming.replay import replay_as_stream
from tastemesh.streaming.scoring import ItemBasedScorer
from tests import brute_force
from tests.support import ratings
from tests.test_neighbourhood import get_requested_pairs
from tests.test_shuffle_volume import measure_shuffle_bytes

USERS, HISTORY = 1_000, 20


@pytest.fixture
def session(spark):
    """Return a session with automatic broadcast joins and shuffle cleanup disabled."""
    new_session = spark.newSession()
    new_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    new_session.conf.set(settings.SHUFFLE_PARTITIONS, "2")
    new_session.conf.set(SHUFFLE_CLEANUP_ENABLED, "false")
    return new_session


def make_skewed_dataset(crowded=()):
    """Generate ratings of 60 small businesses and the hot ones in ``crowded``, plus requests."""
    rng = random.Random(7)
    small_businesses = [f"b{n}" for n in range(60)]
    train = [
        (f"u{user}", business, rng.choice([-1.0, 1.0, 2.0, 3.3, 4.5, 5.0]))
        for user in range(90)
        for business in rng.sample(small_businesses[user // 15 * 10 :][:10], user % 7)
        + [name for name in crowded if rng.random() < 0.7]
    ]
    request_rows = [
        (f"u{user}", small_businesses[user * 7 % 60], 3.0) for user in range(92)
    ]
    request_rows += [
        (f"u{user}", small_businesses[user // 15 * 10 + user % 10], 3.0)
        for user in range(90)
    ]
    return train, request_rows + [
        (f"u{n}", name, 3.0) for name in crowded for n in range(0, 90, 4)
    ]


def make_dense_dataset(spark):
    """Generate 20 ratings and one prediction request per user, across 200 businesses."""
    df = spark.range(USERS * (HISTORY + 1)).selectExpr(
        f"id % {USERS} as user_id",
        "pmod(hash(id), 200L) as business_id",
        "pmod(xxhash64(id), 5) + 1D as stars",
        f"id < {USERS} as is_asked",
    )
    return df.where("not is_asked"), df.where("is_asked")


def test_pack_and_unpack_round_trip():
    keys = np.array([2**62, 0, 5, 0, 5])
    members = np.array([1, 2**63 - 1, 256, 255, 256])
    values = np.array([np.nan, 3.3, -1e300, 0.0, 5.0])
    batches = list(
        pack_by_block("rows", np.array([1, 0, 1, 0, 1]), keys, members, values)
    )
    assert [batch["block"].to_pylist() for batch in batches] == [[0], [1]]
    for actual, column in zip(
        unpack_batches(iter(batches))["rows"], (keys, members, values), strict=True
    ):
        np.testing.assert_array_equal(actual, column[[3, 1, 2, 4, 0]])
    assert not list(pack_by_block("rows", keys[:0], keys[:0], members[:0]))


def test_item_neighbours_are_ranked_without_extra_shuffle(session):
    requests = Requests.of(*make_dense_dataset(session))
    shuffle_bytes = measure_shuffle_bytes(
        session, lambda: predict_item_based_requests(requests).collect()
    )
    assert shuffle_bytes < 25 * USERS * HISTORY


def test_streaming_scorer_reuses_cached_raters_across_batches(
    session, tmp_path, written_plans
):
    session.conf.set(settings.MAX_JOIN_KEY_ROWS, "30")
    session.conf.set(settings.BLOCK_ROWS, "400")
    train, request_rows = make_skewed_dataset("x")
    num_cached_before = session.sparkContext._jsc.getPersistentRDDs().size()
    scorer = ItemBasedScorer(session, str(tmp_path), ratings(session, train))
    stream = replay_as_stream(
        materialize(ratings(session, request_rows)), "seq", batches=2
    )
    predictions_df = scorer.catch_up(stream).select(
        "user_id", "business_id", "prediction"
    )
    reference = brute_force.Ratings(train)
    expected = {
        pair: reference.item_based(*pair) for pair in get_requested_pairs(request_rows)
    }
    assert predictions_df.count() == len(request_rows)
    assert {
        row[:2]: row.prediction for row in predictions_df.collect()
    } == pytest.approx(expected)
    assert sum("InMemoryTableScan" in plan for plan in written_plans) >= 2
    assert session.sparkContext._jsc.getPersistentRDDs().size() <= num_cached_before
