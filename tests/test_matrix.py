"""Test rating matrix preparation and statistics not covered by the SQL comparisons."""

import random

import pytest

from tastemesh.operators import dictionary, graph, prepare
from tastemesh.plans import matrix
from tastemesh.sources.catalog import load_rating_feed, train, validation
from tests import samples
from tests.support import create_df, ratings, collect_tuples


def test_latest_ratings_keeps_highest_stars_without_ordering_column(spark):
    rows = [("u", "b", 4.0), ("u", "b", 2.0), ("u", "b", float("nan"))]
    unordered_df = create_df(
        spark, rows, "user_id string, business_id string, stars double"
    )
    assert collect_tuples(prepare.latest_ratings(unordered_df)) == [("u", "b", 4.0)]


def test_id_encoding_round_trips_using_only_codes(strained):
    index = dictionary.build_id_index(ratings(strained, samples.make_train_ratings()))
    df = ratings(strained, samples.make_validation_ratings()).drop("stars")
    encoded_df = dictionary.encode_ids(df, index)
    assert encoded_df.where("user_code is not null and user_id is not null").isEmpty()
    decoded_df = dictionary.decode_ids(encoded_df, index).select(*df.columns)
    assert sorted(collect_tuples(decoded_df)) == sorted(collect_tuples(df))


def test_estimated_counts_are_within_five_percent(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    pairs = {
        name: collect_tuples(
            load(spark, data_dir).select("user_id", "business_id").dropna()
        )
        for name, load in {
            "train": train,
            "validation": validation,
            "feed": load_rating_feed,
        }.items()
    }
    pairs["all"] = [pair for rows in pairs.values() for pair in rows]
    summary = matrix.approx_matrix_summary(spark, data_dir).collect()
    assert {row.dataset for row in summary} == pairs.keys()
    for name, row_count, *estimates in summary:
        users, businesses = zip(*pairs[name])
        exact_counts = [len(set(values)) for values in (users, businesses, pairs[name])]
        assert row_count == len(pairs[name]) and estimates == pytest.approx(
            exact_counts, rel=0.05
        )


def test_k_core_iteratively_prunes_dangling_chain(spark):
    cycle = [(user, business, None) for user in ("u0", "v") for business in ("p", "q")]
    chain = [(f"u{n + step}", f"b{n}", None) for n in range(5) for step in (0, 1)]
    core_df = graph.compute_k_core(ratings(spark, cycle + chain), k=2)
    assert sorted(collect_tuples(core_df)) == [
        ("business", "p", 2),
        ("business", "q", 2),
        ("user", "u0", 2),
        ("user", "v", 2),
    ]


def test_k_core_retains_core_nodes_after_long_pruning_cascade(strained):
    ring = [
        (f"u{n}", f"b{(n + step) % 30}", None) for n in range(30) for step in range(3)
    ]
    chain = [(f"v{n}", f"c{n + step}", None) for n in range(2000) for step in range(3)]
    core_df = graph.compute_k_core(
        ratings(strained, [*ring, *chain, ("v0", "b0", None)]), k=3
    )
    expected = {
        (side, row[n], 3) for row in ring for n, side in enumerate(("user", "business"))
    }
    assert sorted(collect_tuples(core_df)) == sorted(expected)


def test_connected_components_handles_long_chains_and_large_star_graphs(strained):
    chain = random.Random(0).sample(range(300), 300)
    star_edges = [(1100, leaf) for leaf in range(1000, 1100)]
    edges_df = create_df(
        strained,
        [*zip(chain, chain[1:]), *star_edges, *star_edges, (7, 7)],
        "a int, b int",
    )
    expected = [(node, 0) for node in range(300)] + [
        (node, 1000) for node in range(1000, 1101)
    ]
    assert (
        sorted(collect_tuples(graph.connected_components(edges_df, "a", "b")))
        == expected
    )
