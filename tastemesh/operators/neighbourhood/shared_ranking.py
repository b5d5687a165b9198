"""Item-based weighted averages for prolific users, without expanding their history per request.

If a business shares only hubs with the target, or no raters at all, its weight depends only on the
two hub profiles. A user's history is therefore ranked once per distinct target profile, with
running sums. The few businesses that share a non-hub rater with a target get per-request *rank
adjustments*: they are removed from the shared ranking and reinserted at their exact weight.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tastemesh.functions.pearson import MOMENTS, pearson
from tastemesh.functions.ratings import PAIR, rounded_sort_key
from tastemesh.operators.hubs import hub_moments, with_hub_moments
from tastemesh.operators.neighbourhood.choice import (
    CONSTANT_WEIGHT,
    NO_OVERLAP_WEIGHT,
    Neighbourhood,
)
from tastemesh.operators.neighbourhood.prolific import HubWeightInputs
from tastemesh.operators.ranking import running_totals
from tastemesh.operators.reports import sum_where
from tastemesh.operators.skew import skew_join, tiled_join
from tastemesh.sources.workspace import materialize

_RANKING_KEY = ["user_id", "profile_1"]
# SQL expression for a business's contribution to each running sum.
_RUNNING_SUM_EXPRS = {
    "place": "1",
    "stars_so_far": "weight * stars",
    "weight_so_far": "abs(weight)",
}


def averages_from_rankings(
    evidence: HubWeightInputs, neighbourhood: Neighbourhood
) -> DataFrame:
    """Return ``k, neighbour_count, prediction`` for each request."""
    requests = evidence.asked
    weight = pearson(CONSTANT_WEIGHT, NO_OVERLAP_WEIGHT)
    if neighbourhood.positive_only:
        weight = F.when(weight > 0, weight)
    rankings = tiled_join(
        requests.select(*_RANKING_KEY).distinct(), evidence.histories, "user_id"
    )
    rows = with_hub_moments(rankings).unionByName(
        _build_rank_adjustments(evidence), allowMissingColumns=True
    )
    rows = rows.select(
        *PAIR, "profile_1", "neighbour_id", "stars", "sign", weight.alias("weight")
    )
    sum_exprs = {
        name: F.expr(f"if(sign is null, {term}, 0)")
        for name, term in _RUNNING_SUM_EXPRS.items()
    }
    weighted = materialize(rows).where("weight is not null")
    ranked = materialize(
        running_totals(weighted, _RANKING_KEY, _ranking_sort_order(), **sum_exprs)
    )
    prefix_sums = ranked.where("sign is null").select(
        *_RANKING_KEY, *_RUNNING_SUM_EXPRS
    )

    lengths = materialize(
        prefix_sums.groupBy(*_RANKING_KEY).agg(F.max("place").alias("length"))
    )
    adjustments = ranked.where("sign is not null").drop("profile_1")
    adjustments = skew_join(requests, lengths, _RANKING_KEY, "left").join(
        adjustments, PAIR, "left"
    )
    cutoffs = skew_join(
        materialize(_find_rank_cutoffs(adjustments, neighbourhood)),
        prefix_sums,
        [*_RANKING_KEY, "place"],
        "left",
    )
    weighted_stars, total_weight = (
        F.zeroifnull(f"{n}_so_far") + F.col(f"moved_{n}") for n in ("stars", "weight")
    )
    prediction = F.when(total_weight > 1e-9, weighted_stars / total_weight).alias(
        "prediction"
    )
    return cutoffs.select(
        *PAIR, "k", F.col("size").alias("neighbour_count"), prediction
    )


def _ranking_sort_order() -> list[Column | str]:
    """Return the sort keys. A base row's null ``business_id`` sorts it before its adjustments."""
    return [
        rounded_sort_key(F.col("weight")).desc(),
        "neighbour_id",
        "business_id",
        "sign",
    ]


def _build_rank_adjustments(evidence: HubWeightInputs) -> DataFrame:
    """Return a removal row and an insertion row for each adjusted business.

    The removal has ``sign`` -1 and hub-only moments; the insertion has ``sign`` 1 and exact ones.
    """
    join_keys = ["user_id", "neighbour_id"]
    moments = {
        name: F.expr(f"on_hubs.{name} + if(sign > 0, {name}, 0)") for name in MOMENTS
    }
    return (
        skew_join(
            evidence.shared,
            evidence.histories.select(*join_keys, "profile_2"),
            join_keys,
        )
        .withColumns({"on_hubs": hub_moments(), "sign": F.explode(F.lit([-1, 1]))})
        .withColumns(moments)
    )


def _find_rank_cutoffs(
    adjustments: DataFrame, neighbourhood: Neighbourhood
) -> DataFrame:
    """Return each neighbourhood's cutoff rank (``place``) and the adjustment totals up to it.

    Prolific requests are selected so that their adjustments fit in a single window partition.
    """
    request_window = Window.partitionBy(*PAIR)
    adjusted = adjustments.withColumns(
        {
            "true_place": F.col("place")
            + F.sum("sign").over(request_window.orderBy(*_ranking_sort_order())),
            "available": F.zeroifnull("length")
            + F.zeroifnull(F.sum("sign").over(request_window)),
        }
    )
    within_cutoff = F.col("true_place") <= F.col("size")
    rank_delta, stars_delta, weight_delta = (
        sum_where(within_cutoff, F.expr(f"sign * {t}"))
        for t in _RUNNING_SUM_EXPRS.values()
    )
    return (
        neighbourhood.with_sizes(adjusted, F.col("available"))
        .groupBy(*PAIR, "profile_1", "k", "size")
        .agg(
            (F.col("size") - rank_delta).alias("place"),
            stars_delta.alias("moved_stars"),
            weight_delta.alias("moved_weight"),
        )
    )
