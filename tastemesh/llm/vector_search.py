"""Approximate maximum inner product search over an IVF index of one-bit codes.

Cells are laid out contiguously across equal-sized pages. Each query scans the page of its best
cell first, then a growing number of other pages per pass. The codes give a confidence interval for
each entry's score, and the ``k``-th highest lower bound so far is the query's score threshold (the
``floor`` column). Pages and entries whose upper bounds fall below the threshold are pruned. Full
vectors are fetched only for the few remaining candidates, which are reranked by exact score.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tastemesh import settings
from tastemesh.llm.vector_index import (
    Cells,
    Quantizer,
    VectorIndex,
    estimate_products,
    select_valid_vectors,
)
from tastemesh.operators.ranking import top_per_group
from tastemesh.operators.skew import HotKeys, skew_join
from tastemesh.sources.workspace import IterationCheckpoint, materialize, scratch_scope

# Each pass multiplies the total number of pages considered per query by this factor.
_PAGE_STEP = 8
_CANDIDATES_SCHEMA = "query_id long, slot long, lower double, upper double"


def nearest_vectors(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    key: str = "vec_id",
    vector: str = "embedding",
    skip_own_id: bool = True,
    confidence: float = 2.5,
    block_entries: int = 16_384,
    block_queries: int = 4_096,
) -> DataFrame:
    """Return each query's top ``k`` entries as ``query_id, rank, vec_id, score``.

    Scores are exact, and ties go to the smaller id. Queries are validated as in
    :func:`build_vector_index` and deduplicated by key, keeping the smallest vector. The result is
    empty if no query is valid. An entry is pruned only if its estimate is ``confidence`` standard
    errors below those of ``k`` others. Each task scores one page of codes against one block of
    queries at a time.
    """
    query_df = select_valid_vectors(queries, key, vector).groupBy(
        F.col("vec_id").alias("query_id")
    )
    layout = _PageLayout.of(index, block_entries)
    quantizer = index.quantizer
    query_df = materialize(
        query_df.agg(F.min("vector").alias("query")).withColumn("home", layout.home())
    )
    entries = _prune_duplicate_vectors(index.entries, k)
    codes = entries.drop("vector", "across").withColumn("page", layout.of_entry())

    def search(block: pa.Table, page: pa.Table) -> pa.Table:
        return _search_tile(block, page, quantizer, k, confidence / 2, skip_own_id)

    candidate_checkpoint = IterationCheckpoint()
    threshold_checkpoint = IterationCheckpoint()
    candidates = None
    thresholds = query_df.withColumn("floor", F.lit(-math.inf))
    page_offsets = range(1)
    while page_offsets:
        with scratch_scope():
            routed = materialize(
                thresholds.withColumn("pages", layout.worth_a_visit(page_offsets))
            )
            probes = routed.select(
                "query_id", "query", "floor", F.explode("pages").alias("page")
            )
            hits = materialize(_scan(probes, codes, search, block_queries))
            hits = hits if candidates is None else hits.unionByName(candidates)
            thresholds = threshold_checkpoint.replace(
                _with_score_thresholds(query_df, hits, k)
            )
            eligible = hits.join(thresholds, "query_id").where("upper >= floor")
            candidates = candidate_checkpoint.replace(eligible.select(hits.columns))
        page_offsets = range(
            page_offsets.stop, min(page_offsets.stop * _PAGE_STEP, layout.count)
        )
    return _rerank(candidates.select("query_id", "slot"), entries, query_df, k)


@dataclass(frozen=True)
class _PageLayout:
    """A layout of ``count`` pages of ``size`` entries, with each cell's end offset in ``ends``."""

    quantizer: Quantizer
    cells: Cells
    ends: np.ndarray
    count: int
    size: int

    @classmethod
    def of(cls, index: VectorIndex, max_size: int) -> _PageLayout:
        ends = np.cumsum(index.cells.sizes).astype(np.int64)
        total = max(ends.item(-1), 1)
        page_size = math.ceil(total / math.ceil(total / max_size))
        return cls(
            index.quantizer, index.cells, ends, math.ceil(total / page_size), page_size
        )

    def of_entry(self) -> Column:
        """Return each entry's page, hashing a large cell's entries across the pages it spans."""
        starts = F.expr(f"array(0L, {', '.join(f'{end}L' for end in self.ends)})")
        start = F.get(starts, "cell")
        end = F.get(starts, F.col("cell") + 1)
        return F.floor((start + F.pmod(F.xxhash64("slot"), end - start)) / self.size)

    def home(self) -> Column:
        """Return the first page of the cell with the highest estimated score for each ``query``."""
        first_pages = (self.ends - self.cells.sizes) // self.size % self.count

        def select_start_pages(queries: pa.Array) -> pa.Array:
            matrix = self.quantizer.matrix(queries)
            best_cells = [
                (self.quantizer.axes @ query * self.cells.high).argmax()
                for query in matrix
            ]
            return pa.array(first_pages[best_cells].astype(np.int64))

        return F.arrow_udf(select_start_pages, "long")("query")

    def worth_a_visit(self, page_offsets: range) -> Column:
        """Return pages at ``page_offsets`` from ``home`` whose upper bound reaches ``floor``."""
        page_boundaries = np.minimum(
            np.arange(self.count + 1) * self.size, self.ends[-1]
        )
        first_cells = np.searchsorted(
            self.ends[:-1], page_boundaries[:-1], side="right"
        )
        last_cells = np.searchsorted(
            self.ends[:-1], page_boundaries[1:] - 1, side="right"
        )

        def route(query: np.ndarray, start_page: int, threshold: float) -> np.ndarray:
            bounds = self.cells.bounds(*self.quantizer.split(query))
            max_scores = np.maximum(
                np.maximum.reduceat(bounds, first_cells), bounds[last_cells]
            )
            pages = (
                start_page + np.arange(page_offsets.start, page_offsets.stop)
            ) % self.count
            return pages[~(max_scores[pages] < threshold)]

        def select_pages(
            queries: pa.Array, starts: pa.Array, thresholds: pa.Array
        ) -> pa.Array:
            routes = map(
                route,
                self.quantizer.matrix(queries),
                starts.to_numpy(),
                thresholds.to_numpy(),
            )
            return pa.array(routes, pa.list_(pa.int64()))

        return F.arrow_udf(select_pages, "array<long>")("query", "home", "floor")


def _prune_duplicate_vectors(entries: DataFrame, k: int) -> DataFrame:
    """Drop duplicate vectors that cannot appear in any top-``k`` result.

    Identical vectors tie, so keep only their ``k + 1`` smallest ids, with up to ``k`` rows per id.
    """
    hashed = entries.withColumn("digest", F.xxhash64("vector"))
    dup_counts = materialize(
        hashed.groupBy("digest").count().where(F.col("count") > k + 1)
    )
    if dup_counts.isEmpty():
        return entries
    hot_keys = HotKeys.of_counts(dup_counts, "count", "digest")
    duplicates, others = (
        hot_keys.join(hashed, dup_counts, "digest", how) for how in ("semi", "anti")
    )
    capped = top_per_group(duplicates, ["vector", "vec_id"], ["slot"], k, "copy")
    window = Window.partitionBy("vector").orderBy("vec_id")
    retained = capped.withColumn("place", F.dense_rank().over(window)).where(
        F.col("place") <= k + 1
    )
    return materialize(
        others.select(entries.columns).union(retained.select(entries.columns))
    )


def _scan(
    probes: DataFrame,
    codes: DataFrame,
    search: Callable[[pa.Table, pa.Table], pa.Table],
    block_queries: int,
) -> DataFrame:
    """Replicate each page's codes to every query block that probes it and apply ``search``."""
    num_blocks = F.ceil(F.count("*") / block_queries).alias("blocks")
    block_counts = materialize(probes.groupBy("page").agg(num_blocks))
    salt = F.expr("pmod(hash(query_id), blocks)")
    all_salts = F.expr("explode(sequence(0, blocks - 1))")
    sides = (
        skew_join(probes, block_counts, "page")
        .withColumn("block", salt)
        .drop("blocks"),
        codes.join(block_counts, "page").withColumn("block", all_salts).drop("blocks"),
    )
    num_partitions = settings.get_fanout_partitions(probes.sparkSession)
    keys = ("page", "block")
    left, right = (
        side.repartition(num_partitions, *keys).groupBy(*keys) for side in sides
    )
    return left.cogroup(right).applyInArrow(search, _CANDIDATES_SCHEMA)


def _search_tile(
    block: pa.Table,
    page: pa.Table,
    quantizer: Quantizer,
    k: int,
    margin: float,
    skip_own_id: bool,
) -> pa.Table:
    """Return entries whose estimate plus ``margin`` standard errors meets a query's threshold."""
    hits = [(np.empty(0, np.int64),) * 2 + (np.empty(0),) * 2]
    if len(block) and len(page):
        ids = page["vec_id"].to_numpy()
        slots = page["slot"].to_numpy()
        queries = quantizer.matrix(block["query"].combine_chunks())
        thresholds = zip(block["query_id"].to_pylist(), block["floor"].to_pylist())
        for (query_id, threshold), result in zip(
            thresholds, estimate_products(queries, page, quantizer)
        ):
            estimates, std_errors = result
            half_width = margin * std_errors + 1e-13 * np.abs(estimates)
            lower = estimates - half_width
            upper = estimates + half_width
            is_eligible = (ids != query_id) | (not skip_own_id)
            idx = np.flatnonzero(is_eligible & ~(upper < threshold))
            if len(idx) > k:
                idx = idx[~(upper[idx] < np.partition(lower[idx], -k)[-k])]
            hits.append(
                (np.full(len(idx), query_id), slots[idx], lower[idx], upper[idx])
            )
    return pa.table(
        [*map(np.concatenate, zip(*hits))], ["query_id", "slot", "lower", "upper"]
    )


def _with_score_thresholds(asked: DataFrame, found: DataFrame, k: int) -> DataFrame:
    """Add each query's score threshold as ``floor``, or -inf with fewer than ``k`` candidates."""
    top_k = top_per_group(
        found.select("query_id", "lower"), ["query_id"], [F.desc("lower")], k, "n"
    )
    thresholds = top_k.where(F.col("n") == k).selectExpr("query_id", "lower as floor")
    return asked.join(thresholds, "query_id", "left").fillna({"floor": -math.inf})


def _rerank(
    pairs: DataFrame, entries: DataFrame, asked: DataFrame, k: int
) -> DataFrame:
    """Join both vectors to the materialized ``query_id, slot`` pairs and rank by exact score."""
    candidates = skew_join(pairs, entries.select("slot", "vec_id", "vector"), "slot")
    products = F.zip_with("vector", "query", lambda x, y: x.cast("double") * y)
    score = F.aggregate(products, F.lit(0.0), lambda acc, x: F.coalesce(acc + x, acc))
    scored = candidates.join(asked, "query_id").select(
        "query_id", "vec_id", score.alias("score")
    )
    top_k = top_per_group(scored, ["query_id"], [F.desc("score"), "vec_id"], k, "rank")
    return top_k.select("query_id", "rank", "vec_id", "score")
