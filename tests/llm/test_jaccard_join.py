"""Test the parity-sketch similarity join against a brute-force all-pairs comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tastemesh.llm import jaccard_join, queries, queries_sql
from tastemesh.llm.jaccard_join import drop_near_duplicates, near_duplicates
from tastemesh.llm.parity_buckets import candidate_buckets
from tastemesh.llm.parity_sketch import (
    Resemblance,
    folded_sketch,
    split_words,
    stack_sketches,
)
from tastemesh.llm.parity_tiles import plan_grids
from tastemesh.operators.skew import NO_HOT_KEYS
from tests.llm.corpus import DOCS_SCHEMA, documents, generate_text, run_sql, words
from tests.support import assert_same_rows, create_df, collect_tuples


def brute_force(rows, rule):
    """Yield ``(doc_id, n_shingles, component_id)`` using exact all-pairs Jaccard similarity."""
    shingle_sets = []
    for _, text in rows:
        lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        tokens = re.findall("[^ \t-\r]+", lowered)
        starts = range(max(len(tokens) - rule.width + 1, 1) if tokens else 0)
        shingle_sets.append(
            {tuple(tokens[start : start + rule.width]) for start in starts}
        )
    components = [{i} for i in range(len(rows))]
    for (a, left), (b, right) in combinations(enumerate(shingle_sets), 2):
        n_shared = len(left & right)
        if n_shared and 100 * n_shared >= rule.percent * (
            len(left) + len(right) - n_shared
        ):
            for member in (merged := components[a] | components[b]):
                components[member] = merged
    for (doc_id, _), shingles, component in zip(rows, shingle_sets, components):
        ids = [rows[member][0] for member in component if rows[member][0] is not None]
        yield doc_id, len(shingles), min(ids, default=None)


def apply_random_edits(tokens, seed, n_edits):
    rng, edited = random.Random(seed), list(tokens)
    for _ in range(n_edits):
        pos = rng.randrange(len(edited))
        edited[pos : pos + rng.randint(0, 1)] = [f"new{seed}x{pos}"]
    return " ".join(edited)


def make_edge_case_rows():
    rng, tokens = random.Random(7), words(1, 400)
    texts = [
        None,
        "",
        " \n",
        "",
        "One",
        "one",
        "Ünï",
        "ünï",
        "a b c",
        "A  b\tc",
        "a\xa0b c",
    ]
    texts += ["a b " * 20, "b a " * 31, "x " * 9, "x " * 50]
    texts += [" ".join(tokens[start : start + 100]) for start in range(0, 300, 6)]
    texts += [
        apply_random_edits(words(2, 120), seed, rng.randint(0, 4)) for seed in range(90)
    ]
    texts += [
        apply_random_edits(words(3, 9_000), seed, n_edits)
        for seed, n_edits in enumerate((0, 100, 400))
    ]
    texts += [
        f"{generate_text(4, 60)} {generate_text(seed, rng.randint(1, 20))}"
        for seed in range(10, 50)
    ]
    texts += [
        apply_random_edits(words(n // 3, 5 + n // 3), n, n % 3) for n in range(15, 150)
    ]
    rng.shuffle(texts)
    return [
        *enumerate(texts),
        (None, "one"),
        (None, "no id"),
        (900, "twice"),
        (900, "twice"),
    ]


@pytest.mark.parametrize("rule", [Resemblance(), Resemblance(width=2, percent=93)])
def test_components_match_brute_force(strained, rule):
    rows = make_edge_case_rows()
    result_df = near_duplicates(create_df(strained, rows, DOCS_SCHEMA), rule).drop(
        "component_size", "kept"
    )
    assert_same_rows(collect_tuples(result_df), list(brute_force(rows, rule)))


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(
    st.integers(1, 300),
    st.sampled_from([50, 80, 85, 100]),
    st.randoms(use_true_random=False),
)
def test_sets_at_threshold_pass_blocking_and_sketch_filters(n_shared, percent, rng):
    rule = Resemblance(1, percent)
    n_unshared = n_shared * (100 - percent) // percent
    tokens = [
        f"{rng.getrandbits(16)}-{n}".encode() for n in range(n_shared + n_unshared)
    ]
    n_left_only = rng.randint(0, n_unshared)
    texts = [
        b" ".join(tokens[: n_left_only + n_shared]),
        b" ".join(tokens[n_left_only:]),
    ]
    assert rule.links(*texts)
    hash_sets = [rule.addresses(split_words(text)) for text in texts]
    left_keys, right_keys = (
        {
            key
            for _, keys, surplus in rule.block_keys(hashes)
            for key in sorted(keys)[surplus:]
        }
        for hashes in hash_sets
    )
    assert left_keys & right_keys
    sketches = [folded_sketch(hashes) for hashes in hash_sets]
    left_sketch, right_sketch = stack_sketches(sketches, min(map(len, sketches)))
    distance = int(np.bitwise_count(left_sketch ^ right_sketch).sum())
    assert distance <= n_unshared and rule.admits(distance, *map(len, hash_sets))


def track_input_row_counts(monkeypatch, func_name):
    """Patch a ``jaccard_join`` function and return a list that records each call's input row count."""
    counts = []
    original = getattr(jaccard_join, func_name)

    def wrapper(df, *args):
        counts.append(df.count())
        return original(df, *args)

    monkeypatch.setattr(jaccard_join, func_name, wrapper)
    return counts


def make_sparse_near_duplicates(n_docs):
    """Yield copies of one text with two words replaced in each, so few pairs meet the similarity threshold."""
    for seed in range(n_docs):
        tokens = words(1, 120)
        for pos in random.Random(seed).sample(range(len(tokens)), 2):
            tokens[pos] = f"new{seed}x{pos}"
        yield seed, " ".join(tokens)


def test_dense_cluster_needs_few_pairwise_verifications(spark, monkeypatch):
    verified_counts = track_input_row_counts(monkeypatch, "_verify")
    rows = [(n, apply_random_edits(words(1, 200), n, 1), "x", 0) for n in range(1_000)]
    deduplicated_df = drop_near_duplicates(
        create_df(spark, rows, f"{DOCS_SCHEMA}, node string, text_hash int")
    )
    assert collect_tuples(deduplicated_df) == rows[:1]
    assert sum(verified_counts) <= 0.1 * len(rows)


@pytest.mark.parametrize("rule", [Resemblance(5, 80), Resemblance(4, 85)])
def test_sparse_cluster_components_match_brute_force(strained, rule):
    rows = list(make_sparse_near_duplicates(150))
    result_df = near_duplicates(create_df(strained, rows, DOCS_SCHEMA), rule).drop(
        "component_size", "kept"
    )
    assert_same_rows(collect_tuples(result_df), list(brute_force(rows, rule)))


def test_tile_rows_scale_near_linearly_with_sparse_cluster_size(spark, monkeypatch):
    tile_row_counts = track_input_row_counts(monkeypatch, "close_pairs")
    totals = []
    for n_docs in (3_000, 6_000):
        assert (
            drop_near_duplicates(
                create_df(spark, make_sparse_near_duplicates(n_docs), DOCS_SCHEMA)
            ).count()
            == 1
        )
        totals.append(sum(tile_row_counts))
        tile_row_counts.clear()
    assert totals[1] <= 2.5 * totals[0]


def test_full_grid_search_retains_only_nodes_in_candidate_pairs(spark):
    rule = Resemblance()
    texts = [apply_random_edits(words(1, 200), n, 1) for n in range(6)] + [
        generate_text(n, 200) for n in range(2, 40)
    ]
    rows = [
        (
            7,
            bytes([n]),
            bytes([1 if 0 < n < 6 else n]),
            len(hashes),
            folded_sketch(hashes),
        )
        for n, hashes in enumerate(
            rule.addresses(split_words(text.encode())) for text in texts
        )
    ]
    schema = "bucket long, node binary, component binary, size long, sketch binary"
    bucketed_df = create_df(spark, rows, schema)
    candidates_df, remaining_df = jaccard_join._search_candidate_pairs(
        bucketed_df, plan_grids(bucketed_df, 1), NO_HOT_KEYS, rule, 2
    )
    assert candidates_df.count() == 2
    assert sorted(collect_tuples(remaining_df)) == [(7, bytes([n])) for n in range(6)]


def test_boilerplate_alone_forms_no_buckets(spark):
    docs_df = documents(
        spark,
        [
            f"{generate_text(0, 50)} {generate_text(seed, 150)}"
            for seed in range(1, 300)
        ],
    )
    assert candidate_buckets(docs_df, Resemblance(), 60_000).count() == 0


def test_empty_input_has_no_components(spark):
    assert near_duplicates(documents(spark, [])).count() == 0


def test_query_matches_reference_sql(spark, corpus_dir):
    expected = run_sql(corpus_dir, queries_sql.NEAR_DUPLICATE_GROUPS_SQL)
    assert_same_rows(
        collect_tuples(queries.near_duplicate_groups(spark, corpus_dir)), expected
    )
