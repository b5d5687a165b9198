"""Tests for 1-bit quantized vector search against exact inner products."""

import math

import numpy as np
import pytest

from tastemesh.llm import queries, vector_search
from tastemesh.llm.vector_index import build_vector_index, estimate_products
from tastemesh.llm.vector_search import nearest_vectors
from tests.llm.corpus import read_table_rows
from tests.support import create_df, collect_tuples

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def validate_and_compute_recall(results, vectors, query_ids, k):
    """Validate the scores and ranking in ``results``, then return recall@k."""
    ids = np.array(sorted(vectors))
    matrix = np.array([vectors[i] for i in sorted(vectors)])
    hits = 0
    for query_id in query_ids:
        exact_scores = dict(zip(ids, (matrix * vectors[query_id]).sum(axis=1)))
        del exact_scores[query_id]
        top_k = sorted(row for row in results if row[0] == query_id)
        assert [row[1] for row in top_k] == list(range(1, k + 1))
        assert [row[3] for row in top_k] == pytest.approx(
            [exact_scores[row[2]] for row in top_k], rel=1e-12
        )
        assert top_k == sorted(top_k, key=lambda row: (-row[3], row[2]))
        hits += len(
            {row[2] for row in top_k}
            & set(sorted(exact_scores, key=lambda i: -exact_scores[i])[:k])
        )
    assert len(results) == k * len(query_ids)
    return hits / len(results)


def test_blockwise_search_handles_varying_norms_and_many_duplicates(strained):
    rng = np.random.default_rng(1)
    matrix = (rng.standard_normal((3_000, 48)) + 0.5) * rng.uniform(0.2, 3, (3_000, 1))
    matrix[::3] = 2 * matrix[0]
    vectors = dict(enumerate(matrix.tolist()))
    vectors_df = create_df(strained, vectors.items(), VECTORS_SCHEMA)
    queries_df = vectors_df.where("vec_id % 50 = 0")
    index = build_vector_index(vectors_df)
    result_df = nearest_vectors(
        index, queries_df, 10, block_entries=1_000, block_queries=25
    )
    assert (
        validate_and_compute_recall(
            collect_tuples(result_df), vectors, range(0, 3_000, 50), 10
        )
        >= 0.99
    )


def search_with_costs(spark, monkeypatch, matrix, **options):
    """Query every 20th row; return recall and the mean pages probed and vectors fetched per query."""
    probe_counts, fetch_counts = [], []
    original_scan = vector_search._scan
    original_rerank = vector_search._rerank

    def counting_scan(probes_df, codes_df, *args):
        assert "vector" not in codes_df.columns
        probe_counts.append(probes_df.count())
        return original_scan(probes_df, codes_df, *args)

    def counting_rerank(pairs_df, *args):
        fetch_counts.append(pairs_df.count())
        return original_rerank(pairs_df, *args)

    monkeypatch.setattr(vector_search, "_scan", counting_scan)
    monkeypatch.setattr(vector_search, "_rerank", counting_rerank)
    vectors = dict(enumerate(matrix.tolist()))
    query_ids = range(0, len(matrix), 20)
    vectors_df = create_df(spark, vectors.items(), VECTORS_SCHEMA)
    result_df = nearest_vectors(
        build_vector_index(vectors_df),
        vectors_df.where("vec_id % 20 = 0"),
        10,
        **options,
    )
    costs = (sum(counts) / len(query_ids) for counts in (probe_counts, fetch_counts))
    return (
        validate_and_compute_recall(collect_tuples(result_df), vectors, query_ids, 10),
        *costs,
    )


def test_bounds_prune_most_pages_for_clustered_vectors(spark, monkeypatch):
    rng = np.random.default_rng(3)
    centroids = rng.standard_normal((20, 32))[rng.integers(20, size=8_000)]
    matrix = centroids + 0.1 * rng.standard_normal(centroids.shape)
    recall, pages_probed, vectors_fetched = search_with_costs(
        spark, monkeypatch, matrix, block_entries=200
    )
    assert recall >= 0.98 and pages_probed < 8 and vectors_fetched < 80


def test_search_avoids_fetching_all_near_duplicate_vectors(spark, monkeypatch):
    matrix = np.random.default_rng(4).standard_normal((3_000, 32))
    matrix[:1_000] = matrix[-1] + 1e-4 * matrix[:1_000]
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    recall, _, vectors_fetched = search_with_costs(spark, monkeypatch, matrix)
    assert recall >= 0.98 and vectors_fetched < 80


def test_estimates_are_unbiased_and_consistent_with_reported_errors(spark):
    rng = np.random.default_rng(2)
    matrix = rng.standard_normal((500, 64))
    query_vectors = rng.standard_normal((70, 64))
    index = build_vector_index(
        create_df(spark, enumerate(matrix.tolist()), VECTORS_SCHEMA)
    )
    bounds = estimate_products(
        query_vectors, index.entries.orderBy("vec_id").toArrow(), index.quantizer
    )
    estimates, errors = np.array(list(bounds)).swapaxes(0, 1)
    z_scores = (estimates - query_vectors @ matrix.T) / errors
    assert abs(z_scores.mean()) < 0.02 and z_scores.std() < 1.05
    assert errors.mean() < (query_vectors @ matrix.T).std() / 2


def test_skips_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors, 10),
        (None, [9.0, 9.0]),
        (1, [1.0, 1.0]),
        (3, [2.0]),
    ]
    rows += [(2, [0.0, 2.0])] * 2
    vectors_df = create_df(
        spark, [(*row, "x") for row in rows], f"{VECTORS_SCHEMA}, vector string"
    )
    assert sorted(
        collect_tuples(nearest_vectors(build_vector_index(vectors_df), vectors_df, 5))
    ) == [
        (1, 1, 2, 2.0),
        (1, 2, 2, 2.0),
        (1, 3, 3, 2.0),
        (2, 1, 1, 2.0),
        (2, 2, 3, 0.0),
        (3, 1, 1, 2.0),
        (3, 2, 2, 0.0),
        (3, 3, 2, 0.0),
    ]


def test_empty_index_returns_no_results(spark):
    index = build_vector_index(create_df(spark, [], VECTORS_SCHEMA))
    assert (
        nearest_vectors(
            index, create_df(spark, [(1, [1.0])], VECTORS_SCHEMA), 3
        ).count()
        == 0
    )


def test_query_achieves_high_recall(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    vectors = dict(read_table_rows(data_dir, "embeddings", "vec_id", "embedding"))
    results = collect_tuples(queries.nearest_embeddings(spark, data_dir))
    assert (
        validate_and_compute_recall(
            results, vectors, [i for i in vectors if i % 20 == 0], 20
        )
        >= 0.99
    )
