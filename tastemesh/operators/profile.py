"""Data profiling and data quality reports for ratings."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemesh.functions.ratings import MAX_STARS, MIN_STARS, PAIR, has_ids
from tastemesh.operators.prepare import unpivot_sides, distinct_pairs
from tastemesh.operators.reports import report, union_with_labels
from tastemesh.sources.lines import HEADER, OK

# 2^14 HyperLogLog registers estimate distinct counts with a standard error of 0.8%.
_HLL_PRECISION = 14


def matrix_summary(ratings: DataFrame) -> DataFrame:
    """Return a one-row summary with exact row, user, business and pair counts, and the density."""
    pairs = ratings.groupBy(*PAIR).agg(F.count("*").alias("rows"))
    counts = pairs.agg(
        F.zeroifnull(F.sum("rows")).alias("row_count"),
        F.count_distinct(F.when(has_ids(), F.col("user_id"))).alias("user_count"),
        F.count_distinct(F.when(has_ids(), F.col("business_id"))).alias(
            "business_count"
        ),
        F.count_if(has_ids()).alias("pair_count"),
    )
    cell_count = F.col("user_count").cast("double") * F.col("business_count")
    return counts.select(
        "*",
        F.try_divide("pair_count", "business_count").alias("raters_per_business"),
        F.try_divide("pair_count", cell_count).alias("density"),
    )


def approx_matrix_summary(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Estimate distinct users, businesses and pairs per source and for ``all`` sources combined.

    Each source is read once, and only fixed-size sketches are shuffled.
    """
    metric_keys = {
        "user_count": ["user_id"],
        "business_count": ["business_id"],
        "pair_count": PAIR,
    }
    sketch_aggs = [
        F.hll_sketch_agg(F.xxhash64(*key), _HLL_PRECISION).alias(name)
        for name, key in metric_keys.items()
    ]
    sketches_by_source = {
        name: ratings.where(has_ids()).agg(
            F.count("*").alias("row_count"), *sketch_aggs
        )
        for name, ratings in sources.items()
    }
    return (
        union_with_labels(sketches_by_source, "dataset")
        .withColumn("dataset", F.explode(F.array("dataset", F.lit("all"))))
        .groupBy("dataset")
        .agg(
            F.sum("row_count").alias("row_count"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in metric_keys
            ),
        )
    )


def degrees(pairs: DataFrame) -> DataFrame:
    """Compute ``side, id, degree`` from distinct pairs."""
    return unpivot_sides(pairs).groupBy("side", "id").agg(F.count("*").alias("degree"))


def degree_profile(ratings: DataFrame) -> DataFrame:
    """Count the ids, and the co-rating pairs they generate, per side and degree."""
    return (
        degrees(distinct_pairs(ratings))
        .groupBy("side", "degree")
        .agg(F.count("*").alias("id_count"))
        .withColumn(
            "corating_pairs", F.expr("id_count * (degree * (degree - 1) div 2)")
        )
    )


def audit_rating_files(files: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per parsed rating file, with line counts by category and pair counts.

    A pair is conflicting if its stars differ within a file, and shared if it is in another file too.
    """
    status, stars = F.col("status"), F.col("stars")
    line_conditions = {
        "line_count": F.lit(True),
        "header_lines": status == HEADER,
        "accepted_lines": status == OK,
        "rejected_lines": ~status.isin(HEADER, OK),
        "off_scale_lines": ~stars.between(MIN_STARS, MAX_STARS),
    }
    pair_aggs, file_aggs = [], []
    files_with_pair = sum(F.sign(f"file_{n}.accepted_lines") for n in range(len(files)))
    for n, name in enumerate(files):
        in_file, pair_stats = F.col("file_name") == name, F.col(f"file_{n}")
        pair_aggs.append(
            F.struct(
                *(
                    F.count_if(in_file & cond).alias(metric)
                    for metric, cond in line_conditions.items()
                ),
                (F.min(F.when(in_file, stars)) < F.max(F.when(in_file, stars))).alias(
                    "conflicting"
                ),
            ).alias(f"file_{n}")
        )
        is_accepted = pair_stats["accepted_lines"] > 0
        file_aggs.append(
            {
                "file_name": name,
                **{
                    metric: F.zeroifnull(F.sum(pair_stats[metric]))
                    for metric in line_conditions
                },
                "distinct_pairs": F.count_if(is_accepted),
                "conflicting_pairs": F.count_if(pair_stats["conflicting"]),
                "shared_pairs": F.count_if(is_accepted & (files_with_pair > 1)),
            }
        )
    return report(
        union_with_labels(files, "file_name").groupBy(*PAIR).agg(*pair_aggs), file_aggs
    )
