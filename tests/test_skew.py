"""Skew handling distributes hot keys across tasks without changing results."""

import re
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from tastemesh import exact_similar_items, similar_items
from tastemesh.operators.prepare import group_members
from tastemesh.operators.ranking import running_totals, top_per_group
from tastemesh.operators.skew import CountBasedSalting, HotKeys, skew_join, tiled_join
from tests.support import create_df, ratings, collect_tuples

SKEWED_ROWS = [
    ("hot" if n % 2 else None if n % 10 == 0 else f"k{n % 40}", n) for n in range(600)
]


@pytest.fixture
def shuffling(strained):
    """Return a session with AQE disabled, so small shuffle partitions can be measured uncoalesced."""
    strained.conf.set("spark.sql.shuffle.partitions", "8")
    strained.conf.set("spark.sql.adaptive.enabled", "false")
    return strained


def max_partition_fraction(df):
    partition_sizes = [
        count for _, count in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_standard_join(shuffling, how):
    df = create_df(shuffling, SKEWED_ROWS, "key string, n int")
    lookup_df = create_df(
        shuffling,
        [("hot", 1), ("k2", 2), ("k2", 3), (None, 4)],
        "key string, value int",
    )
    expected = collect_tuples(df.join(lookup_df, "key", how))
    assert Counter(collect_tuples(skew_join(df, lookup_df, "key", how))) == Counter(
        expected
    )


def test_skew_join_distributes_hot_key_across_partitions(shuffling):
    df = create_df(shuffling, SKEWED_ROWS, "key string, n int")
    assert max_partition_fraction(skew_join(df, df.groupBy("key").count(), "key")) < 0.3


@pytest.mark.parametrize("found_by", ["counting", "hot keys"])
def test_tiled_join_matches_standard_join_and_balances_partitions(shuffling, found_by):
    left_df = create_df(shuffling, SKEWED_ROWS, "key string, a int")
    right_df = create_df(shuffling, SKEWED_ROWS[:300], "key string, b int")
    hot_keys = HotKeys.of(left_df, "key") if found_by == "hot keys" else None
    joined_df = tiled_join(left_df, right_df, "key", hot_keys)
    assert Counter(collect_tuples(joined_df)) == Counter(
        collect_tuples(left_df.join(right_df, "key"))
    )
    assert max_partition_fraction(joined_df) < 0.3


def test_count_based_salting_handles_many_hot_keys(shuffling):
    df = shuffling.range(5_000 * 40).selectExpr(
        "id % 5000 as key", "40L as count", "id"
    )
    join_keys = ["key", "count"]
    salting = CountBasedSalting.of(shuffling)
    salt_counts_df = (
        salting.scatter(df, join_keys, "part")
        .groupBy("key")
        .agg(F.count_distinct("part").alias("n"))
    )
    assert salt_counts_df.where("n > 1").count() == 5_000
    assert (
        salting.join(df, df.select(*join_keys).distinct(), join_keys).count()
        == df.count()
    )


def test_cached_rows_are_joined_without_reshuffling(shuffling, capsys):
    df = create_df(shuffling, SKEWED_ROWS, "key string, n int")
    lookup_df = create_df(shuffling, [("hot", 1), ("k2", 2)], "key string, value int")
    with HotKeys.of(df, "key").pinned(df, "key") as join:
        assert Counter(collect_tuples(join(lookup_df))) == Counter(
            collect_tuples(df.join(lookup_df, "key"))
        )
        join(lookup_df).explain()
    plan_above_cache_scan, _ = capsys.readouterr().out.split("InMemoryTableScan")
    assert "Exchange" not in plan_above_cache_scan


def test_mismatched_join_key_types_are_rejected(spark):
    with pytest.raises(TypeError, match="same type"):
        skew_join(
            create_df(spark, [(1,)], "key int"),
            create_df(spark, [(1,)], "key bigint"),
            "key",
        )


def test_running_totals_continue_across_range_partitions(shuffling):
    df = create_df(
        shuffling, [row for row in SKEWED_ROWS if row[0]], "key string, n int"
    )
    totals_df = running_totals(df, ["key"], [F.desc("n")], so_far=F.col("n"))
    values = list(range(599, 0, -2))
    expected = [("hot", n, 300, total) for n, total in zip(values, accumulate(values))]
    assert (
        sorted(collect_tuples(totals_df.where("key = 'hot'")), reverse=True) == expected
    )
    assert totals_df.count() == df.count() and max_partition_fraction(totals_df) < 0.45


def test_top_per_group_is_unchanged_above_window_group_limit_threshold(shuffling):
    df = create_df(
        shuffling, [row for row in SKEWED_ROWS if row[0]], "key string, n int"
    )
    expected = sorted(collect_tuples(top_per_group(df, ["key"], ["n"], 20, "place")))
    shuffling.conf.set("spark.sql.optimizer.windowGroupLimitThreshold", "5")
    assert (
        sorted(collect_tuples(top_per_group(df, ["key"], ["n"], 20, "place")))
        == expected
    )


def test_multi_stage_top_k_finds_top_rows_without_materializing(
    shuffling, written_plans
):
    shuffling.conf.set("spark.sql.optimizer.windowGroupLimitThreshold", "2")
    shuffling.conf.set("spark.sql.shuffle.partitions", "11")
    df = create_df(shuffling, SKEWED_ROWS, "key string, n int")
    expected = [
        (key, n, rank)
        for key in dict(SKEWED_ROWS)
        for rank, n in enumerate(
            [n for row_key, n in SKEWED_ROWS[::-1] if row_key == key][:5], 1
        )
    ]
    top_df = top_per_group(df, ["key"], [F.desc("n")], 5, "place")
    assert Counter(collect_tuples(top_df)) == Counter(expected) and not written_plans


def test_hot_group_is_split_into_full_pages(shuffling):
    df = create_df(shuffling, SKEWED_ROWS * 2, "key string, n int")
    pages = sorted(
        collect_tuples(group_members(df, "key", "n", page_size=70).where("key = 'hot'"))
    )
    members = list(range(1, 600, 2))
    assert pages == [("hot", n, members[70 * n : 70 * n + 70], 300) for n in range(5)]
