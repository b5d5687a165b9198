"""Compare exact and LSH similarity search with brute-force reference results."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from tastemesh import (
    Banding,
    exact_similar_items,
    pair_errors,
    precision_recall,
    similar_items,
)
from tastemesh.functions.pearson import pearson
from tastemesh.operators.matrix import RatingMatrix
from tastemesh.operators.similarity.copies import find_duplicate_groups
from tastemesh.operators.similarity.lsh import bucket_pages, minhash_signatures
from tastemesh.operators.similarity.nearest import nearest_businesses, nearest_users
from tastemesh.operators.similarity.overlap import Overlaps
from tastemesh.operators.similarity.thresholds import threshold_profile
from tastemesh.plans import similarity
from tastemesh.settings import MAX_JOIN_KEY_ROWS
from tastemesh.sources.catalog import load_rating_feed
from tests import brute_force, samples
from tests.support import assert_same_rows, create_df, ratings, collect_tuples

RATERS = brute_force.build_rater_sets(samples.make_train_ratings())
EXPECTED_SIMILAR_PAIRS = brute_force.find_similar_pairs(RATERS, 0.5)


@pytest.fixture(scope="module")
def signatures(spark, odd_dir):
    rows = similarity.minhash_signatures(spark, odd_dir).collect()
    assert {row[0]: row.rater_count for row in rows} == {
        b: len(RATERS[b]) for b in RATERS
    }
    return {row.business_id: row.signature for row in rows}


def build_lsh_buckets(signatures, num_bands=40, rows_per_band=3, sort_band=True):
    buckets = defaultdict(list)
    for set_id in sorted(signatures):
        for band in range(num_bands):
            values = signatures[set_id][
                band * rows_per_band : (band + 1) * rows_per_band
            ]
            buckets[band, tuple(sorted(values) if sort_band else values)].append(set_id)
    return buckets


def count_candidate_pairs(signatures, *banding_args):
    buckets = build_lsh_buckets(signatures, *banding_args).values()
    return Counter(pair for members in buckets for pair in combinations(members, 2))


def collect_by_pair(df):
    rows = collect_tuples(df)
    assert len({row[:2] for row in rows}) == len(rows)
    return {row[:2]: row[-1] for row in rows}


def estimate_jaccard(signature_a, signature_b):
    return sum(a == b for a, b in zip(signature_a, signature_b)) / len(signature_a)


def make_set_families():
    """Build edges for families of small to large sets, each set a perturbation of the previous one."""
    rng, edges = random.Random(0), []
    for size in (1, 2, 3, 6, 20, 60, 500):
        members = rng.sample(range(1500), size)
        for step in range(8):
            edges += [(size * 10 + step, member) for member in members]
            members = rng.sample(members, len(members) * 9 // 10 or 1)
            members += rng.sample(range(1500), size // 8 + step % 2)
    return edges


@pytest.mark.parametrize("crowd", [1000, 10], ids=["on all members", "on rare members"])
@pytest.mark.parametrize("threshold", [0.1, 1 / 3, 0.5, 0.8, 1.0])
def test_exact_search_finds_all_pairs_for_generic_sets(spark, threshold, crowd):
    session = spark.newSession()
    edges = make_set_families()
    session.conf.set(MAX_JOIN_KEY_ROWS, crowd)
    words_df = create_df(session, edges, "doc int, word int")
    pairs_df = exact_similar_items(words_df, threshold, "doc", "word")
    assert pairs_df.columns == ["doc_1", "doc_2", "shared", "similarity"]
    assert collect_by_pair(pairs_df) == brute_force.find_similar_pairs(
        brute_force.build_sets(edges), threshold
    )


def test_fingerprint_collisions_are_resolved_by_comparing_members(strained):
    member_sets = ["ab", "ac", "ab", "bc", "ac", "ab"]
    edges = [
        (set_id, member)
        for set_id, members in enumerate(member_sets)
        for member in members
    ]
    edges = create_df(strained, edges, "set_id int, member string")
    groups_df = find_duplicate_groups(edges.groupBy("set_id").count(), edges, ["count"])
    assert sorted(
        collect_tuples(groups_df.select("set_id", "group_id", "group_size"))
    ) == [
        (0, 0, 3),
        (1, 1, 2),
        (2, 0, 3),
        (4, 1, 2),
        (5, 0, 3),
    ]


def test_nearest_neighbours_and_threshold_profile_match_brute_force_with_hubs(strained):
    rows = samples.make_hub_ratings(240)
    expected = brute_force.Ratings(rows).nearest_users()
    assert_same_rows(
        collect_tuples(nearest_users(ratings(strained, rows))), list(expected)
    )
    transposed = [(business, user, stars) for user, business, stars in rows]
    rater_sets = brute_force.build_rater_sets(transposed)
    ratings_df = ratings(strained, transposed)
    assert_same_rows(
        collect_tuples(nearest_businesses(ratings_df)),
        list(brute_force.find_nearest_businesses(rater_sets)),
    )
    profile_df = threshold_profile(ratings_df, range(10, 101, 10))
    assert_same_rows(
        collect_tuples(profile_df),
        list(brute_force.compute_threshold_profile(rater_sets)),
    )


def test_overlap_rows_scale_linearly_with_hub_users(strained):
    def count_overlap_rows(num_users):
        matrix = RatingMatrix.of(ratings(strained, samples.make_hub_ratings(num_users)))
        overlaps = Overlaps.of(matrix, "user", min_size=3, keep=num_users)
        assert len(overlaps.hubs) == 12
        return overlaps.with_best_on_hubs(
            overlaps.meetings(), 11, 3, pearson(None)
        ).count()

    assert count_overlap_rows(4_000) <= 2.2 * count_overlap_rows(2_000)


def test_zero_threshold_is_rejected(spark):
    with pytest.raises(ValueError, match="threshold"):
        exact_similar_items(ratings(spark, []), threshold=0)


def test_signatures_satisfy_minhash_properties(signatures):
    assert all(
        len(values) == 120 and min(values) >= 0 for values in signatures.values()
    )
    for a, b in combinations(RATERS, 2):
        if RATERS[a] >= RATERS[b]:
            assert all(x <= y for x, y in zip(signatures[a], signatures[b]))
    similar_pairs = brute_force.find_similar_pairs(RATERS, 0.2)
    errors = [
        abs(estimate_jaccard(signatures[a], signatures[b]) - s)
        for (a, b), s in similar_pairs.items()
    ]
    assert sum(error <= 0.15 for error in errors) >= 0.98 * len(errors)


def test_signatures_ignore_row_order_duplicates_and_partitioning(strained, signatures):
    reordered_df = ratings(strained, samples.make_train_ratings()[::-1] * 2)
    assert {
        row[0]: row.signature for row in minhash_signatures(reordered_df).collect()
    } == signatures


def test_band_index_contains_signature_slices(spark, odd_dir, signatures):
    rows = collect_tuples(similarity.lsh_band_index(spark, odd_dir))
    assert len({row[:2] for row in rows}) == len(rows) == 40 * len(signatures)
    for business, band, values, key in rows:
        assert values == signatures[business][
            3 * band : 3 * band + 3
        ] and key == sorted(values)


def test_index_probe_finds_candidates_for_new_businesses(strained, odd_dir, signatures):
    feed_rows = minhash_signatures(load_rating_feed(strained, odd_dir)).collect()
    new_signatures = {
        row[0]: row.signature for row in feed_rows if row[0] not in signatures
    }
    expected = {
        (a, b) if a in new_signatures else (b, a): shared_bands
        for (a, b), shared_bands in count_candidate_pairs(
            signatures | new_signatures
        ).items()
        if (a in new_signatures) != (b in new_signatures)
    }
    assert expected["relisted0", "twin0"] == 40
    assert collect_by_pair(similarity.probe_band_index(strained, odd_dir)) == expected


def test_buckets_list_colliding_businesses(spark, odd_dir, signatures):
    shared_buckets = {
        key: members
        for key, members in build_lsh_buckets(signatures).items()
        if len(members) > 1
    }
    expected = [
        (band, members[0], len(members), members)
        for (band, _), members in shared_buckets.items()
    ]
    assert sorted(collect_tuples(similarity.lsh_buckets(spark, odd_dir))) == sorted(
        expected
    )


def test_large_buckets_are_paginated(strained, signatures):
    expected = [
        (band, list(key), start // 20, members[start : start + 20], len(members))
        for (band, key), members in build_lsh_buckets(signatures).items()
        for start in range(0, len(members), 20)
        if len(members) > 1
    ]
    assert any(page_no > 0 for _, _, page_no, _, _ in expected)
    signatures_df = minhash_signatures(ratings(strained, samples.make_train_ratings()))
    assert sorted(collect_tuples(bucket_pages(signatures_df, page_size=20))) == sorted(
        expected
    )


def test_candidate_pairs_include_shared_band_counts(strained, odd_dir, signatures):
    assert collect_by_pair(
        similarity.lsh_candidate_pairs(strained, odd_dir)
    ) == count_candidate_pairs(signatures)


def test_lsh_search_returns_candidates_meeting_threshold(spark, odd_dir, signatures):
    candidates = count_candidate_pairs(signatures)
    expected = {
        pair: score
        for pair, score in EXPECTED_SIMILAR_PAIRS.items()
        if pair in candidates
    }
    assert collect_by_pair(similarity.similar_businesses(spark, odd_dir)) == expected


def test_hot_buckets_yield_expected_pairs_with_low_recall_banding(strained, signatures):
    banding = Banding(bands=2, rows=2, sort_band=False)
    candidates = count_candidate_pairs(signatures, 2, 2, False)
    expected = {
        pair: score
        for pair, score in EXPECTED_SIMILAR_PAIRS.items()
        if pair in candidates
    }
    assert len(expected) < len(EXPECTED_SIMILAR_PAIRS)
    assert (
        collect_by_pair(
            similar_items(ratings(strained, samples.make_train_ratings()), 0.5, banding)
        )
        == expected
    )


def test_similar_users_require_at_least_two_rated_businesses(strained, odd_dir):
    user_sets = brute_force.build_sets(
        (row[:2] for row in samples.make_train_ratings()), min_size=2
    )
    expected = brute_force.find_similar_pairs(user_sets, 0.5)
    actual = collect_by_pair(similarity.similar_users(strained, odd_dir))
    assert actual.items() <= expected.items() and len(actual) >= 0.97 * len(expected)


def test_recall_report_counts_pairs_among_duplicate_sets(strained, odd_dir, signatures):
    candidates = count_candidate_pairs(signatures)
    exact_count = len(EXPECTED_SIMILAR_PAIRS)
    true_positives = len(EXPECTED_SIMILAR_PAIRS.keys() & candidates.keys())
    expected = (
        exact_count,
        len(candidates),
        true_positives,
        exact_count - true_positives,
        0,
        1.0,
        true_positives / exact_count,
    )
    assert collect_tuples(similarity.lsh_recall_report(strained, odd_dir)) == [expected]


def test_banding_sweep_matches_reference_for_each_configuration(
    strained, odd_dir, signatures
):
    rows = similarity.lsh_banding_sweep(strained, odd_dir).collect()
    assert len({row[:3] for row in rows}) == len(rows) == 8
    for row in rows:
        candidates = count_candidate_pairs(signatures, *row[:3])
        collision_probs = [
            1 - (1 - s**row.rows_per_band) ** row.bands
            for s in EXPECTED_SIMILAR_PAIRS.values()
        ]
        counts = (
            len(candidates),
            len(EXPECTED_SIMILAR_PAIRS),
            len(EXPECTED_SIMILAR_PAIRS.keys() & candidates.keys()),
        )
        assert row[3:] == (*counts, pytest.approx(sum(collision_probs)))


def test_jaccard_estimate_is_fraction_of_matching_signature_positions(
    spark, odd_dir, signatures
):
    listed_pairs = {
        tuple(line.split(",")[:2]) for line in samples.make_pair_lines() if "," in line
    }
    known_pairs = [
        (a, b) for a, b in listed_pairs if a in signatures and b in signatures
    ]
    expected = {
        (a, b): estimate_jaccard(signatures[a], signatures[b]) for a, b in known_pairs
    }
    assert collect_by_pair(similarity.estimate_listed_pairs(spark, odd_dir)) == expected


def test_pair_metrics_deduplicate_and_treat_pairs_as_ordered(spark):
    schema = "business_id_1 string, business_id_2 string"
    predicted_df = create_df(spark, ["ab", "ab", "cd", "ef"], schema)
    ground_truth_df = create_df(spark, ["ab", "cd", "cd", "fe", "gh"], schema)
    assert collect_tuples(precision_recall(predicted_df, ground_truth_df)) == [
        (2, 1, 2, 2 / 3, 0.5)
    ]
    assert sorted(collect_tuples(pair_errors(predicted_df, ground_truth_df))) == [
        ("e", "f", "false_positive"),
        ("f", "e", "false_negative"),
        ("g", "h", "false_negative"),
    ]
