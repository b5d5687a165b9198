"""Item-based prediction (Sarwar et al., "Item-Based Collaborative Filtering", 2001).

Each business a user rated is weighted by its Pearson correlation with the target, computed over
other users' ratings. The prediction is the weighted mean of the user's top-neighbour ratings.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemesh import settings
from tastemesh.functions.pearson import (
    MOMENT_SCHEMA,
    MOMENTS,
    correlations,
    moment_columns,
    moment_sums,
    moment_terms,
    moments_by_group,
    pearson,
)
from tastemesh.functions.ratings import (
    BUSINESS_PAIR,
    DEFAULT_STARS,
    PAIR,
    rounded_sort_key,
)
from tastemesh.operators.completion import (
    BREAKDOWN_COLUMNS,
    clip_predictions,
    fill_cold_start,
)
from tastemesh.operators.hubs import Hubs
from tastemesh.operators.matrix import RatingMatrix
from tastemesh.operators.neighbourhood.choice import (
    CONSTANT_WEIGHT,
    NO_OVERLAP_WEIGHT,
    TOP_HALF,
    Neighbourhood,
)
from tastemesh.operators.neighbourhood.link_blocks import Histories, LinkBlocks, Raters
from tastemesh.operators.neighbourhood.prolific import (
    HubWeightInputs,
    split_heavy_user_requests,
)
from tastemesh.operators.neighbourhood.requests import (
    LINK_KEY,
    Requests,
    orient_to_target,
)
from tastemesh.operators.neighbourhood.shared_ranking import averages_from_rankings
from tastemesh.operators.neighbourhood.tile_selection import averages_from_tiles
from tastemesh.operators.parcels import Batches, find_group_starts
from tastemesh.operators.passes import run_in_passes, get_pass_count
from tastemesh.operators.ranking import rank_rows
from tastemesh.operators.skew import HotKeys
from tastemesh.sources.workspace import materialize

_STATS_SCHEMA = (
    "user_id long, business_id long, user_degree long, neighbour_id long, neighbour_stars double, "
    + MOMENT_SCHEMA
)


def predict_item_based(
    train: DataFrame | RatingMatrix,
    pairs: DataFrame,
    default: float = DEFAULT_STARS,
    neighbourhood: Neighbourhood = TOP_HALF,
) -> DataFrame:
    """Predict each distinct pair, returning ``BREAKDOWN_COLUMNS`` plus ``k`` if it is set.

    ``basis`` is ``cold``, ``no_weight`` or ``neighbours``. A pair in the training set is predicted
    like any other, with the target among its own neighbours.
    """
    return predict_item_based_requests(
        Requests.of(train, pairs), default, neighbourhood
    )


def predict_item_based_requests(
    requests: Requests,
    default: float = DEFAULT_STARS,
    neighbourhood: Neighbourhood = TOP_HALF,
    model: DataFrame | None = None,
) -> DataFrame:
    """Run :func:`predict_item_based` on requests already resolved against the rating matrix.

    If ``model`` is given, moments are read from it. It must be the stored :func:`item_model` of
    the same ratings.
    """
    hubs = Hubs.of(requests.matrix.crowds["user"])
    regular, heavy = split_heavy_user_requests(requests.where("not is_cold"), hubs)
    averages = weighted_average(
        _select_neighbours(regular, neighbourhood, model), neighbourhood
    )
    if heavy:
        frequent, rare = HubWeightInputs.of(heavy, hubs).split_by_profile()
        for inputs, average_fn in (
            (frequent, averages_from_rankings),
            (rare, averages_from_tiles),
        ):
            if not inputs.asked.isEmpty():
                averages = averages.unionByName(average_fn(inputs, neighbourhood))
    basis = (
        F.when(F.col("is_cold"), "cold")
        .when(F.col("prediction").isNull(), "no_weight")
        .otherwise("neighbours")
    )
    raw = _with_averages(requests, averages, neighbourhood)
    raw = raw.withColumns(
        {"basis": basis, "neighbour_count": F.zeroifnull("neighbour_count")}
    )
    columns = (
        BREAKDOWN_COLUMNS if neighbourhood.k is None else [*BREAKDOWN_COLUMNS, "k"]
    )
    return clip_predictions(fill_cold_start(raw, default)).select(*columns)


def item_weights(train: DataFrame | RatingMatrix, pairs: DataFrame) -> DataFrame:
    """Compute :func:`item_pearson` for every business rated by each warm pair's user."""
    requests = Requests.of(train, pairs).where("not is_cold")
    return _decode_ids(requests, item_pearson(item_corating_stats(requests)))


def item_neighbours(
    train: DataFrame | RatingMatrix,
    pairs: DataFrame,
    neighbourhood: Neighbourhood = TOP_HALF,
) -> DataFrame:
    """Return the neighbours used to predict each warm pair, with their ``neighbour_rank``."""
    requests = Requests.of(train, pairs).where("not is_cold")
    neighbours = _select_neighbours(requests, neighbourhood).select(
        *PAIR,
        "user_degree",
        "neighbour_rank",
        "neighbour_id",
        "weight",
        "neighbour_stars",
    )
    return _decode_ids(requests, neighbours)


def item_corating_stats(
    requests: Requests, model: DataFrame | None = None
) -> DataFrame:
    """Compute co-rating moments between each warm pair's target and every business its user rated.

    Moments are aggregated once per link over all its raters. If the user rated the target, their
    contribution is then subtracted from their own rows.
    """
    blocks = LinkBlocks.of(requests) if model is None else None
    if blocks is None:
        return _compute_stats_with_joins(requests, model)
    stats = blocks.by_target(_compute_block_stats, _STATS_SCHEMA)
    return reduce(DataFrame.unionByName, _compute_hot_target_stats(blocks), stats)


def _compute_block_stats(histories: Histories, raters: Raters) -> Batches:
    yield pa.record_batch(_compute_stats_columns(histories, raters))


def _compute_stats_columns(
    histories: Histories, raters: Raters
) -> dict[str, np.ndarray]:
    """Compute the :func:`item_corating_stats` columns for one block."""
    count = len(histories.link)
    rated = np.flatnonzero(~np.isnan(histories.known_stars))
    link_moments = moments_by_group(
        raters.link, count, raters.target_stars, raters.other_stars
    )
    user_moments = moments_by_group(
        rated, count, histories.known_stars[rated], histories.own_stars[rated]
    )
    request_cols = {name: getattr(histories, name) for name in (*PAIR, "user_degree")}
    neighbour_cols = {
        "neighbour_id": histories.other_id,
        "neighbour_stars": histories.own_stars,
    }
    return (
        request_cols
        | neighbour_cols
        | moment_columns(link_moments[:, histories.link] - user_moments)
    )


def _rank_block_stats(
    histories: Histories, raters: Raters, positive_only: bool
) -> Batches:
    """Yield the :func:`_compute_block_stats` rows, ranked as in :func:`top_neighbours`."""
    stats = _compute_stats_columns(histories, raters)
    moments = np.array([stats[name] for name in MOMENTS], float)
    weights = correlations(moments, CONSTANT_WEIGHT, NO_OVERLAP_WEIGHT)
    pair_cols = [stats[name] for name in PAIR]
    order = np.lexsort((stats["neighbour_id"], -np.rint(weights * 1e9), *pair_cols))
    if positive_only:
        order = order[weights[order] > 0]
    starts = find_group_starts(*(column[order] for column in pair_cols))
    sizes = np.diff(starts, append=len(order))
    ranks = np.arange(1, len(order) + 1) - np.repeat(starts, sizes)
    rank_cols = {
        "neighbour_rank": ranks.astype(np.int32),
        "group_size": np.repeat(sizes, sizes),
    }
    yield pa.record_batch(
        {name: column[order] for name, column in stats.items()} | rank_cols
    )


def _compute_hot_target_stats(blocks: LinkBlocks) -> list[DataFrame]:
    """Compute :func:`item_corating_stats` for any hot targets, which target blocks exclude."""
    if blocks.left_over:
        return [_compute_stats_with_joins(blocks.left_over)]
    if blocks.crowded is None:
        return []
    is_target = F.col("business_id") == blocks.crowded
    moments = blocks.requests.matrix.cells.where(is_target).agg(
        *moment_sums("stars", "stars")
    )
    rated_requests = blocks.requests.rows.where(
        is_target & F.col("known_stars").isNotNull()
    )
    user_terms = moment_terms("known_stars", "known_stars")
    self_links = rated_requests.crossJoin(F.broadcast(moments)).select(
        *PAIR,
        "user_degree",
        F.col("business_id").alias("neighbour_id"),
        F.col("known_stars").alias("neighbour_stars"),
        *((F.col(name) - user_terms[name]).alias(name) for name in MOMENTS),
    )
    return [
        blocks.by_other_end(_compute_block_stats, _STATS_SCHEMA).unionByName(self_links)
    ]


def _compute_stats_with_joins(
    requests: Requests, model: DataFrame | None = None
) -> DataFrame:
    """Compute co-rating stats with joins, for a stored model or requests unsuited to blocks."""
    histories = requests.histories()
    if model is None:
        by_link = requests.common_raters(histories).groupBy(*LINK_KEY)
        moments = by_link.agg(*moment_sums("low_stars", "high_stars"))
    else:
        moments = _lookup_model_moments(model, requests, histories)
    hot_keys = (
        HotKeys.of(histories, LINK_KEY) if requests.hot_links is None else requests.hot
    )
    joined = hot_keys.join(histories, moments, LINK_KEY, "left")
    sums = (
        "shared_count",
        *orient_to_target("sum_x", "sum_y"),
        *orient_to_target("sum_xx", "sum_yy"),
        "sum_xy",
    )
    user_terms = moment_terms("known_stars", "own_stars")
    return joined.select(
        *PAIR,
        "user_degree",
        F.col("other_id").alias("neighbour_id"),
        F.col("own_stars").alias("neighbour_stars"),
        *(
            (F.zeroifnull(total) - user_terms[name]).alias(name)
            for name, total in zip(MOMENTS, sums)
        ),
    )


def item_pearson(
    stats: DataFrame,
    no_overlap: float = NO_OVERLAP_WEIGHT,
    zero_variance: float = CONSTANT_WEIGHT,
) -> DataFrame:
    """Derive the Pearson ``weight`` and both businesses' means over common raters from moments."""
    derived_cols = {
        "business_mean": F.try_divide("sum_x", "shared_count"),
        "neighbour_mean": F.try_divide("sum_y", "shared_count"),
        "weight": pearson(zero_variance, no_overlap),
    }
    return stats.withColumns(derived_cols).drop(*MOMENTS[1:])


def top_neighbours(
    weights: DataFrame,
    neighbourhood: Neighbourhood = TOP_HALF,
    is_large: Column | None = None,
) -> DataFrame:
    """Keep each pair's top rows by signed weight, breaking ties by id, with ``neighbour_rank``.

    ``is_large`` flags pairs with too many rows to sort in one task. Input that already has
    ``neighbour_rank`` and ``group_size`` is not shuffled.
    """
    ranked = (
        weights.where(F.col("weight") > 0) if neighbourhood.positive_only else weights
    )
    if "neighbour_rank" not in weights.columns:
        ranked = rank_rows(
            ranked, PAIR, _neighbour_sort_order(), "neighbour_rank", is_large
        )
    sized = neighbourhood.with_sizes(ranked, F.col("group_size"))
    return sized.where(F.col("neighbour_rank") <= F.col("size")).drop(
        "size", "group_size"
    )


def weighted_average(
    neighbours: DataFrame, neighbourhood: Neighbourhood = TOP_HALF
) -> DataFrame:
    """Compute ``neighbour_count`` and the raw ``prediction`` per pair and ``k``.

    The prediction is null if there is no non-zero weight. Multiple ``k`` values are aggregated in
    one row per pair and then exploded.
    """

    def build_aggregates(weight: Column) -> tuple[Column, Column]:
        prediction = F.try_divide(
            F.sum(weight * F.col("neighbour_stars")), F.sum(F.abs(weight))
        )
        return F.count(weight).alias("neighbour_count"), prediction.alias("prediction")

    def build_struct(k: int) -> Column:
        return F.struct(
            F.lit(k).alias("k"),
            *build_aggregates(F.when(F.col("k") == k, F.col("weight"))),
        )

    if not isinstance(neighbourhood.k, Sequence):
        return neighbours.groupBy(*PAIR, "k").agg(*build_aggregates(F.col("weight")))
    by_pair = neighbours.groupBy(*PAIR).agg(
        F.array(*map(build_struct, neighbourhood.k)).alias("by_k")
    )
    return by_pair.select(*PAIR, F.inline("by_k"))


def _with_averages(
    requests: Requests, averages: DataFrame, neighbourhood: Neighbourhood
) -> DataFrame:
    """Join averages to requests, exploding to one row per ``k`` only after the join."""
    if not isinstance(neighbourhood.k, Sequence):
        return neighbourhood.with_k(requests.answer(averages.drop("k")))
    columns = "neighbour_count", "prediction"
    exploded = neighbourhood.with_k(
        requests.answer(neighbourhood.side_by_side(averages, *columns))
    )
    k_struct = F.get(
        "by_k",
        F.array_position(F.lit(list(neighbourhood.k)), F.col("k")).cast("int") - 1,
    )
    return exploded.withColumns({name: k_struct[name] for name in columns}).drop("by_k")


def _decode_ids(requests: Requests, neighbours: DataFrame) -> DataFrame:
    """Restore the original ids. Requests retain both of theirs, so one join recovers the pair."""
    matrix = requests.matrix
    join_key = [*PAIR, "user_degree"]
    decoded = matrix.decode(neighbours, requests.hot, neighbour_id="business")
    id_lookup = requests.rows.select(*join_key, "asked_user", "asked_business")
    joined = replace(
        requests,
        rows=matrix.crowds["user"].by_degree.join(decoded, id_lookup, join_key),
    )
    return joined.described().select(*neighbours.drop("user_degree").columns)


def _neighbour_sort_order() -> list[Column]:
    return [rounded_sort_key(F.col("weight")).desc(), F.col("neighbour_id")]


def _lookup_model_moments(
    model: DataFrame, requests: Requests, histories: DataFrame
) -> DataFrame:
    """Return the model's moments for the links in ``histories``, plus each business's self-link.

    The model is far larger than the links, so the links are decoded and joined on original ids.
    """
    matrix, hot_keys = requests.matrix, requests.hot
    links = histories.where("low < high").select(*LINK_KEY).distinct()
    links = links.withColumns(dict(zip(BUSINESS_PAIR, map(F.col, LINK_KEY))))
    links = materialize(
        matrix.decode(links, hot_keys, business_id_1="business"), compact=True
    )

    def join_model(pass_filter: Column) -> DataFrame:
        decoded = matrix.decode(
            links.where(pass_filter), hot_keys, business_id_2="business"
        )
        return decoded.join(model.where(pass_filter), BUSINESS_PAIR).select(
            *LINK_KEY, *MOMENTS
        )

    self_moments = matrix.cells.groupBy("business_id").agg(
        *moment_sums("stars", "stars")
    )
    link_moments = run_in_passes(join_model, "business_id_1", get_pass_count(model))
    return link_moments.union(
        self_moments.select("business_id", "business_id", *MOMENTS)
    )


def _select_neighbours(
    requests: Requests, neighbourhood: Neighbourhood, model: DataFrame | None = None
) -> DataFrame:
    max_rows = settings.get_max_group_rows(requests.matrix.spark)
    has_large_groups = (
        max(requests.matrix.crowds["user"].degrees.values(), default=0) > max_rows
    )
    is_large = F.col("user_degree") > max_rows if has_large_groups else None
    blocks = LinkBlocks.of(requests) if model is None else None
    if blocks is None:
        stats_dfs = [_compute_stats_with_joins(requests, model)]
    else:
        rank_fn = partial(_rank_block_stats, positive_only=neighbourhood.positive_only)
        ranked = blocks.by_target(
            rank_fn, f"{_STATS_SCHEMA}, neighbour_rank int, group_size long"
        )
        stats_dfs = [ranked, *_compute_hot_target_stats(blocks)]
    neighbour_dfs = (
        top_neighbours(item_pearson(df), neighbourhood, is_large) for df in stats_dfs
    )
    return reduce(DataFrame.unionByName, neighbour_dfs)
