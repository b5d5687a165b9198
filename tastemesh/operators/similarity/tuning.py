"""Evaluation of LSH search against exact search, and of exact search against ground truth."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemesh import settings
from tastemesh.concurrency import run_concurrently
from tastemesh.functions.ratings import BUSINESS_PAIR
from tastemesh.functions.sketches import Banding
from tastemesh.operators.evaluation import precision_recall_columns
from tastemesh.operators.hubs import pair_by_shared_hub
from tastemesh.operators.reports import report, sum_where
from tastemesh.operators.similarity.copies import SET_PAIR, canonical_pair_columns
from tastemesh.operators.similarity.exact import find_exact_pairs
from tastemesh.operators.similarity.family import SetFamily
from tastemesh.operators.similarity.lsh import (
    DEFAULT_BANDING,
    hash_band,
    find_band_collisions,
    entry_columns,
    hash_set_id,
    find_lsh_pairs,
    lsh_bands,
    shared_buckets,
)
from tastemesh.operators.skew import NO_HOT_KEYS, HotKeys, add_column_suffix
from tastemesh.sources.workspace import materialize


def recall_report(
    edges: DataFrame, threshold: float = 0.5, banding: Banding = DEFAULT_BANDING
) -> DataFrame:
    """Return a single row comparing the LSH candidates and matches with the exact pairs."""
    family = SetFamily.of(edges, banding)
    exact_pairs, lsh_pairs, entries = run_concurrently(
        edges.sparkSession,
        lambda: find_exact_pairs(family, threshold),
        lambda: find_lsh_pairs(family, banding, threshold),
        lambda: _layout_entries(family.sets, [banding]),
    )
    exact_pairs, lsh_pairs = (
        pairs.select(*SET_PAIR, F.lit(True).alias(flag_col))
        for flag_col, pairs in {"exact": exact_pairs, "found": lsh_pairs}.items()
    )
    is_exact = F.isnotnull("exact")
    is_found = F.isnotnull("found")
    return _tally(
        family, *entries, 1, exact_pairs.join(lsh_pairs, SET_PAIR, "full")
    ).agg(
        _pairs(is_exact).alias("exact_pairs"),
        _pairs(F.isnotnull("layout_0") | _is_identical()).alias("candidate_pairs"),
        _pairs(is_found).alias("found_pairs"),
        _pairs(is_exact & ~is_found).alias("false_negatives"),
        _pairs(is_found & ~is_exact).alias("false_positives"),
        F.try_divide(_pairs(is_exact & is_found), _pairs(is_found)).alias(
            "pair_precision"
        ),
        F.try_divide(_pairs(is_exact & is_found), _pairs(is_exact)).alias(
            "pair_recall"
        ),
    )


def score_against_list(
    edges: DataFrame, ground_truth: DataFrame, threshold: float = 0.5
) -> DataFrame:
    """Compute :func:`precision_recall` for exact search without enumerating duplicate-set pairs."""
    family = SetFamily.of(edges)
    pairs = ground_truth.select(*BUSINESS_PAIR).distinct()
    for business_col, set_col in zip(BUSINESS_PAIR, SET_PAIR):
        pairs = family.copies.represent(pairs, business_col, set_col)
    truth_counts = (
        pairs.withColumns(canonical_pair_columns())
        .groupBy(*SET_PAIR)
        .agg(
            F.count("*").alias("listed"),
            F.expr("count_if(business_id_1 < business_id_2) as in_order"),
        )
    )
    is_found = F.isnotnull("similarity")
    metrics = precision_recall_columns(
        right=sum_where(is_found, "in_order"),
        found=_pairs(is_found),
        true=F.zeroifnull(F.sum("listed")),
    )
    exact_pairs = family.copies.weigh(find_exact_pairs(family, threshold))
    return report(exact_pairs.join(truth_counts, SET_PAIR, "full"), [metrics])


def banding_sweep(
    edges: DataFrame,
    layouts: Sequence[tuple[int, int]],
    threshold: float = 0.5,
    seed: int = 42,
) -> DataFrame:
    """Count candidates and matches per ``(bands, rows)`` layout, for sorted and positional keys.

    All layouts reuse one signature. A positional match is also a sorted match, so a single join on
    sorted keys covers both key types.
    """
    bandings = [Banding(bands, rows, seed=seed) for bands, rows in layouts]
    family = SetFamily.of(edges, max(bandings, key=lambda banding: banding.num_hashes))
    exact_pairs, entries = run_concurrently(
        edges.sparkSession,
        lambda: find_exact_pairs(family, threshold),
        lambda: _layout_entries(family.sets, bandings),
    )
    similarity, report_rows = F.col("similarity"), []
    for index, banding in enumerate(bandings):
        positional_match = F.when(_is_identical(), True).otherwise(
            F.col(f"layout_{index}")
        )
        expected_count = F.col("pair_count") * banding.collision_chance(similarity)
        report_rows += [
            {
                "bands": banding.bands,
                "rows_per_band": banding.rows,
                "sorted_keys": sorted_keys,
                "candidate_pairs": _pairs(collides),
                "exact_pairs": _pairs(similarity.isNotNull()),
                "found_pairs": _pairs(collides & similarity.isNotNull()),
                "expected_pairs": sum_where(similarity.isNotNull(), expected_count),
            }
            for sorted_keys, collides in (
                (True, positional_match.isNotNull()),
                (False, positional_match),
            )
        ]
    return report(_tally(family, *entries, len(bandings), exact_pairs), report_rows)


def _layout_entries(
    sets: DataFrame, bandings: Sequence[Banding]
) -> tuple[DataFrame, HotKeys]:
    """Build :func:`band_entries` for every ``layout``, adding each entry's ``positional`` bucket.

    Bucket sizes are computed from hashed set ids alone. Full entries are then built only for
    buckets with more than one set.
    """
    bucket_handles = _build_layout_bands(sets, bandings).select(
        hash_band().alias("bucket"), hash_set_id()
    )
    shared, hot = shared_buckets(bucket_handles)
    bucket_sizes = F.map_from_entries(
        F.collect_set(F.struct("bucket", "bucket_size"))
    ).alias("sizes")
    sizes_by_set = shared.repartition("handle").groupBy("handle").agg(bucket_sizes)
    entries = _build_layout_bands(
        sets.select("*", hash_set_id()).join(sizes_by_set, "handle"), bandings
    ).select(
        *entry_columns(),
        "layout",
        hash_band("band_values").alias("positional"),
        F.try_element_at("sizes", hash_band()).alias("bucket_size"),
    )
    return materialize(entries.where("bucket_size > 1"), compact=True), hot


def _build_layout_bands(sets: DataFrame, bandings: Sequence[Banding]) -> DataFrame:
    band_dfs = (
        lsh_bands(sets, banding).withColumns(
            {"layout": F.lit(index), "band": F.col("band") * len(bandings) + index}
        )
        for index, banding in enumerate(bandings)
    )
    return reduce(DataFrame.unionByName, band_dfs)


def _tally(
    family: SetFamily,
    entries: DataFrame,
    hot: HotKeys,
    num_layouts: int,
    pairs: DataFrame,
) -> DataFrame:
    """Combine ``pairs`` with all LSH candidates, as rows weighted by ``pair_count``.

    ``layout_<n>`` is true for a positional match, false for a sorted-only match, otherwise null.
    Pairs in hot buckets are not enumerated: sets with the same hot buckets are counted as a group,
    and pairs that were already enumerated are subtracted to avoid double counting.
    """
    is_hot = F.col("bucket_size") > settings.get_max_join_key_rows(entries.sparkSession)
    positional_match = F.col("positional_1") == F.col("positional_2")
    # Both sides have the same layout. Reading the same columns from each lets them share a shuffle.
    layout = F.least("layout_1", "layout_2")
    match_flags = (
        F.max(F.when(layout == n, positional_match)).alias(f"layout_{n}")
        for n in range(num_layouts)
    )
    candidates = (
        find_band_collisions(entries.where(~is_hot), NO_HOT_KEYS)
        .groupBy(*SET_PAIR)
        .agg(*match_flags)
    )
    enumerated_pairs = family.copies.weigh(candidates.join(pairs, SET_PAIR, "full"))
    if not hot:
        return enumerated_pairs

    hot_bucket = F.struct(F.col("bucket").alias("hub"), "positional", "layout")
    profile = F.sort_array(F.collect_list(hot_bucket)).alias("profile")
    profiles = materialize(entries.where(is_hot).groupBy("set_id").agg(profile))
    enumerated_pairs = materialize(enumerated_pairs)
    hot_set_ids = HotKeys.for_lookup(enumerated_pairs, profiles, *SET_PAIR)
    for suffix in ("_1", "_2"):
        enumerated_pairs = hot_set_ids.join(
            enumerated_pairs,
            add_column_suffix(profiles, suffix),
            f"set_id{suffix}",
            "left",
        )
    hot_flags = {
        f"layout_{n}": _positional_match_in_hot_buckets(n) for n in range(num_layouts)
    }
    corrections = enumerated_pairs.where(~_is_identical()).selectExpr(
        "profile_1", "profile_2", "-pair_count"
    )
    hot_pair_counts = (
        _count_pairs_by_profile(family, profiles, num_layouts)
        .union(corrections)
        .withColumns(hot_flags)
    )
    merged_flags = {name: F.greatest(name, flag) for name, flag in hot_flags.items()}
    return enumerated_pairs.withColumns(merged_flags).unionByName(
        hot_pair_counts, allowMissingColumns=True
    )


def _count_pairs_by_profile(
    family: SetFamily, profiles: DataFrame, num_layouts: int
) -> DataFrame:
    """Return ``profile_1, profile_2, pair_count`` per layout, excluding duplicate-set pairs."""
    sets = family.copies.weigh(
        profiles.withColumns(dict.fromkeys(SET_PAIR, F.col("set_id")))
    )
    profile_counts = (
        sets.withColumn(
            "profile",
            F.explode(
                F.array(
                    *(
                        _filter_profile_by_layout("profile", n)
                        for n in range(num_layouts)
                    )
                )
            ),
        )
        .groupBy("profile")
        .agg(F.sum("copies_1").alias("sets"), F.sum("pair_count").alias("inner"))
    )
    same_profile_sql = "sets_1 * (sets_1 - 1) div 2 - inner_1"
    cross_profile_sql = "sets_1 * sets_2"
    profile_pairs = pair_by_shared_hub(materialize(profile_counts)).where(
        "profile_1 <= profile_2"
    )
    return profile_pairs.selectExpr(
        "profile_1",
        "profile_2",
        f"if(profile_1 = profile_2, {same_profile_sql}, {cross_profile_sql}) as pair_count",
    )


def _filter_profile_by_layout(profile_col: str, layout: int) -> Column:
    return F.filter(profile_col, lambda bucket: bucket["layout"] == layout)


def _positional_match_in_hot_buckets(layout: int) -> Column:
    def overlaps_on(field: str) -> Column:
        return F.arrays_overlap(
            _filter_profile_by_layout("profile_1", layout)[field], f"profile_2.{field}"
        )

    return F.when(overlaps_on("hub"), overlaps_on("positional"))


def _is_identical() -> Column:
    """Match pairs within a duplicate group, which collide in every band."""
    return F.col("set_id_1") == F.col("set_id_2")


def _pairs(condition: Column) -> Column:
    return sum_where(condition, "pair_count")
