"""Item-based weighted averages via tiled top-k, for prolific users with distinct target profiles.

A tile pairs a subset of one user's requests with a *page* (hash bucket) of that user's history.
Weights are computed from matrix products of hub profiles, corrected for the few non-hub raters.
They are never materialized as rows: the top neighbours are selected and aggregated in the tile.

Multi-page histories take two passes, as in sample-based selection (Floyd and Rivest, 1975). The
first pass takes evenly spaced samples from each page's ranking. These bound the top-k cutoff, so
the second pass aggregates all neighbours up to the lower bound and emits individual rows only for
those between the bounds.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tastemesh import settings
from tastemesh.functions.pearson import MOMENTS, correlations
from tastemesh.functions.ratings import PAIR
from tastemesh.operators.neighbourhood.choice import (
    CONSTANT_WEIGHT,
    NO_OVERLAP_WEIGHT,
    Neighbourhood,
)
from tastemesh.operators.neighbourhood.prolific import HubWeightInputs
from tastemesh.operators.profile_products import Profiles
from tastemesh.operators.tiles import map_tiles
from tastemesh.sources.workspace import materialize

# Each row represents ``count`` neighbours; ``grade`` and ``neighbour_id`` refer to the last one.
_TILE_RESULT_SCHEMA = pa.schema(
    dict.fromkeys([*PAIR, "k", "size", "grade", "neighbour_id", "count"], pa.int64())
    | dict.fromkeys(["weighted_stars", "total_weight"], pa.float64())
)
_NEIGHBOUR_SORT_ORDER = ["grade", "neighbour_id"]
# Number of corrections that use as much memory as one request in a tile.
_CORRECTIONS_PER_REQUEST = 500


def averages_from_tiles(
    evidence: HubWeightInputs, neighbourhood: Neighbourhood
) -> DataFrame:
    """Return ``k, neighbour_count, prediction`` for each request with at least one neighbour."""
    spark = evidence.asked.sparkSession
    page_size = settings.get_max_group_rows(spark)
    num_pages = F.ceil(F.col("user_degree") / page_size)
    page = F.pmod(F.xxhash64("neighbour_id"), num_pages).alias("page")
    corrections = evidence.shared.groupBy(*PAIR, page).agg(
        F.collect_list(F.struct("neighbour_id", *MOMENTS)).alias("corrections")
    )
    requests = evidence.asked.withColumns({"pages": num_pages}).selectExpr(
        "*", "explode(sequence(0, pages - 1)) as page"
    )
    requests = materialize(requests.join(corrections, [*PAIR, "page"], "left"))
    histories = evidence.histories.select("*", page)

    def apply_in_tiles(
        page_requests: DataFrame, step: Callable[[_Ranking, dict], Iterator]
    ) -> DataFrame:
        load = F.sum(
            1 + F.zeroifnull(F.array_size("corrections")) / _CORRECTIONS_PER_REQUEST
        )
        grids = page_requests.groupBy("user_id", "page").agg(
            F.ceil(load / settings.get_max_join_key_rows(spark)).alias("rows"),
            F.expr("1L as cols"),
        )
        tile_fn = partial(_process_tile, step, neighbourhood.positive_only)
        return map_tiles(page_requests, histories, grids, tile_fn, _TILE_RESULT_SCHEMA)

    selected = apply_in_tiles(
        requests.where("pages = 1"), partial(_sum_top_neighbours, neighbourhood)
    )
    if not (multi_page := requests.where("pages > 1")).isEmpty():
        stride = math.isqrt(page_size)
        samples = apply_in_tiles(multi_page, partial(_sample_ranking, stride)).drop(
            "k", "size"
        )
        with_bounds = materialize(
            multi_page.join(
                _compute_cutoff_bounds(samples, multi_page, stride, neighbourhood), PAIR
            )
        )
        rank_window = Window.partitionBy(*PAIR, "k").orderBy(*_NEIGHBOUR_SORT_ORDER)
        candidates = apply_in_tiles(with_bounds, _collect_within_bounds).withColumn(
            "place", F.sum("count").over(rank_window)
        )
        selected = selected.union(candidates.where("place <= size").drop("place"))
    total_weight = F.sum("total_weight")
    return selected.groupBy(*PAIR, F.col("k").cast("int").alias("k")).agg(
        F.sum("count").alias("neighbour_count"),
        F.when(total_weight > 1e-9, F.sum("weighted_stars") / total_weight).alias(
            "prediction"
        ),
    )


def _compute_cutoff_bounds(
    samples: DataFrame, asked: DataFrame, stride: int, neighbourhood: Neighbourhood
) -> DataFrame:
    """Return the lower (``surely``) and upper (``ends``) cutoff bounds per request and ``k``.

    The lower bound is the last sample guaranteed to be selected; no selected neighbour ranks after
    the upper bound. A sample's rank in the full history is at least the running ``count`` up to
    it, and exceeds that by less than one stride per page.
    """
    request_window = Window.partitionBy(*PAIR)
    ranked_samples = samples.join(
        asked.where("page = 0").select(*PAIR, "pages"), PAIR
    ).withColumns(
        {
            "at_least": F.sum("count").over(
                request_window.orderBy(*_NEIGHBOUR_SORT_ORDER)
            ),
            "available": F.sum("count").over(request_window),
            "mark": F.struct(*_NEIGHBOUR_SORT_ORDER),
        }
    )
    return (
        neighbourhood.with_sizes(ranked_samples, F.col("available"))
        .groupBy(*PAIR, "k", "size")
        .agg(
            F.expr(
                f"max(mark) filter (where at_least + pages * {stride} <= size) as surely"
            ),
            F.expr(
                "min(mark) filter (where at_least >= least(size, available)) as ends"
            ),
        )
        .groupBy(*PAIR)
        .agg(F.collect_list(F.struct("k", "size", "surely", "ends")).alias("brackets"))
    )


@dataclass(frozen=True)
class _Ranking:
    """One request's neighbour weights and sort keys for a history page sorted by id.

    A *grade* is ``1 - weight`` in fixed point with nine decimals. A *key* packs the grade into the
    high 32 bits and the index within the page into the low 32 bits, so keys are unique and the
    smallest ranks first.
    """

    ids: np.ndarray
    stars: np.ndarray
    weights: np.ndarray
    keys: np.ndarray

    def up_to(self, bound: dict | None) -> np.ndarray:
        """Return a mask of the keys at or before ``bound``, which may come from another page."""
        if bound is None:
            return np.zeros(len(self.keys), bool)
        end_index = int(np.searchsorted(self.ids, bound["neighbour_id"], side="right"))
        return self.keys < bound["grade"] << 32 | end_index

    def summed(self, keys: np.ndarray) -> tuple:
        """Aggregate the given neighbours into one row that sorts before any individual row."""
        weights = self.weights[keys & 0xFFFFFFFF]
        stars = self.stars[keys & 0xFFFFFFFF]
        return -1, -1, len(keys), weights @ stars, np.abs(weights).sum()

    def each(self, keys: np.ndarray, counts: np.ndarray | int = 1) -> tuple:
        indices = keys & 0xFFFFFFFF
        weights = self.weights[indices]
        return (
            keys >> 32,
            self.ids[indices],
            counts,
            weights * self.stars[indices],
            np.abs(weights),
        )


def _sum_top_neighbours(
    neighbourhood: Neighbourhood, ranking: _Ranking, _: dict
) -> Iterator[tuple]:
    for k, size in neighbourhood.sizes(len(ranking.keys)).items():
        if size:
            yield k, size, *ranking.summed(np.partition(ranking.keys, size - 1)[:size])


def _sample_ranking(stride: int, ranking: _Ranking, _: dict) -> Iterator[tuple]:
    count = len(ranking.keys)
    ranks = np.minimum(np.arange(stride, count + stride, stride), count)
    yield 0, 0, *ranking.each(
        np.sort(ranking.keys)[ranks - 1], np.diff(ranks, prepend=0)
    )


def _collect_within_bounds(ranking: _Ranking, request: dict) -> Iterator[tuple]:
    for bounds in request["brackets"]:
        is_guaranteed = ranking.up_to(bounds["surely"])
        is_candidate = ranking.up_to(bounds["ends"])
        yield bounds["k"], bounds["size"], *ranking.summed(ranking.keys[is_guaranteed])
        yield bounds["k"], bounds["size"], *ranking.each(
            ranking.keys[is_candidate & ~is_guaranteed]
        )


def _process_tile(
    step: Callable[[_Ranking, dict], Iterator],
    positive_only: bool,
    asked: pa.Table,
    page: pa.Table,
) -> pa.Table:
    """Apply ``step`` to each request's ranking and concatenate the results."""
    requests = asked.drop_columns(["profile_1", "corrections"]).to_pylist()
    results = [
        np.broadcast_arrays(*np.atleast_1d(*map(request.get, PAIR), *columns))
        for request, ranking in zip(
            requests, _iter_rankings(asked, page, positive_only)
        )
        for columns in step(ranking, request)
    ]
    columns = [np.concatenate(chunks) for chunks in zip(*results)]
    return (
        pa.table(columns, _TILE_RESULT_SCHEMA.names)
        if results
        else _TILE_RESULT_SCHEMA.empty_table()
    )


def _iter_rankings(
    asked: pa.Table, page: pa.Table, positive_only: bool
) -> Iterator[_Ranking]:
    page = page.sort_by("neighbour_id")
    ids = page["neighbour_id"].to_numpy()
    stars = page["stars"].to_numpy()
    targets = Profiles(asked["profile_1"])
    neighbours = Profiles(page["profile_2"])
    for rows in targets.row_blocks():
        corrections = asked["corrections"][rows].combine_chunks()
        row_idx, entries = (
            corrections.value_parent_indices().to_numpy(),
            corrections.flatten(),
        )
        col_idx = np.searchsorted(ids, entries.field("neighbour_id"))
        deltas = np.array([entries.field(name) for name in MOMENTS], float)
        weights = np.empty((len(corrections), len(ids)))
        for columns, moments in targets.moments(rows, neighbours):
            in_block = (col_idx >= columns.start) & (col_idx < columns.stop)
            moments[:, row_idx[in_block], col_idx[in_block] - columns.start] += deltas[
                :, in_block
            ]
            weights[:, columns] = correlations(
                moments, CONSTANT_WEIGHT, NO_OVERLAP_WEIGHT
            )
        for row_weights in weights:
            keys = (1e9 - np.rint(row_weights * 1e9)).clip(0).astype(
                np.int64
            ) << 32 | np.arange(len(ids))
            yield _Ranking(
                ids,
                stars,
                row_weights,
                keys[row_weights > 0] if positive_only else keys,
            )
