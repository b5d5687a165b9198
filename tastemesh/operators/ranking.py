"""Ranks and running sums within groups that may be too large for one task."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tastemesh import settings
from tastemesh.operators.skew import row_hash_sql
from tastemesh.sources.workspace import materialize

Order = Sequence[Column | str]

# Ranges are later hash-partitioned, which only balances the load if each task gets several.
_RANGES_PER_TASK = 8
# If a task cannot merge the top k of this many buckets, a tree reduction needs too many shuffles.
_MIN_MERGE_FAN_IN = 8


def running_totals(
    rows: DataFrame, group: Sequence[str], order: Order, **values: Column
) -> DataFrame:
    """Add ``group_size`` and a running sum within the group for each of the named ``values``.

    Rows are range-partitioned evenly. Each range is summed independently and offset by the
    subtotals of the preceding ranges, so no task has to process a whole group. ``order`` must be
    unique within a group.
    """
    num_tasks = settings.get_fanout_partitions(rows.sparkSession)
    partitioned = rows.repartitionByRange(_RANGES_PER_TASK * num_tasks, *group, *order)
    # Range boundaries are resampled on every execution, so materialize to keep them stable.
    partitioned = materialize(
        partitioned.withColumn("_range", F.spark_partition_id()).coalesce(num_tasks)
    )
    range_keys = [*group, "_range"]
    group_window = Window.partitionBy(*group)
    preceding_ranges = group_window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    range_window = (
        Window.partitionBy(*range_keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    subtotals = partitioned.groupBy(*range_keys).agg(
        F.count("*").alias("_rows"),
        *(F.sum(value).alias(name) for name, value in values.items()),
    )
    offsets = subtotals.select(
        *range_keys,
        F.sum("_rows").over(group_window).alias("group_size"),
        *(
            F.zeroifnull(F.sum(name).over(preceding_ranges)).alias(f"_{name}")
            for name in values
        ),
    )
    totals = [
        (F.col(f"_{name}") + F.sum(value).over(range_window)).alias(name)
        for name, value in values.items()
    ]
    return partitioned.join(offsets, range_keys).select(
        *rows.columns, "group_size", *totals
    )


def rank_rows(
    rows: DataFrame,
    group: Sequence[str],
    order: Order,
    rank_col: str,
    is_large: Column | None = None,
) -> DataFrame:
    """Add ``group_size`` and a 1-based row number within each group.

    Groups matching ``is_large`` are ranked with range partitioning; the rest use a plain window.
    """
    rank_window = Window.partitionBy(*group).orderBy(*order)
    group_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    window_cols = {
        rank_col: F.row_number().over(rank_window),
        "group_size": F.count("*").over(group_window),
    }
    if is_large is None:
        return rows.withColumns(window_cols)
    rows = materialize(rows)
    ranked_large = _rank_in_ranges(rows.where(is_large), group, order, rank_col)
    return rows.where(~is_large).withColumns(window_cols).unionByName(ranked_large)


def top_per_group(
    rows: DataFrame, group: Sequence[str], order: Order, k: int, rank_col: str
) -> DataFrame:
    """Return the top ``k`` rows of each group, with a 1-based rank in ``rank_col``.

    Spark limits each task to ``k`` rows per group before the shuffle, but only for small ``k``.
    Larger values use a tree reduction, or range partitioning if ``k`` is near a task's capacity.
    """
    spark = rows.sparkSession
    if k > int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        fan_in = settings.get_max_group_rows(spark) // k
        if fan_in < _MIN_MERGE_FAN_IN:
            ranked = _rank_in_ranges(rows, group, order, rank_col)
            return ranked.drop("group_size").where(F.col(rank_col) <= k)
        rows = _prune_top_k_candidates(rows, group, order, k, fan_in)
    return _top_k_by_window(rows, group, order, k, rank_col)


def _top_k_by_window(
    rows: DataFrame, group: Sequence[str], order: Order, k: int, rank_col: str
) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    return rows.withColumn(rank_col, row_number).where(F.col(rank_col) <= k)


def _prune_top_k_candidates(
    rows: DataFrame, group: Sequence[str], order: Order, k: int, fan_in: int
) -> DataFrame:
    """Reduce each group to at most ``fan_in * k`` rows that include its top ``k``.

    Each group is salted into one bucket per task. Every round keeps the top ``k`` rows per bucket,
    then merges ``fan_in`` buckets into one.
    """
    num_buckets = settings.get_fanout_partitions(rows.sparkSession)
    rows = rows.withColumn(
        "_heat", F.expr(f"pmod({row_hash_sql(rows)}, {num_buckets})")
    )
    while num_buckets > 1:
        bucket_top_k = _top_k_by_window(
            rows, [*group, "_heat"], order, k, "_place"
        ).drop("_place")
        rows = bucket_top_k.withColumn("_heat", F.expr(f"_heat div {fan_in}"))
        num_buckets = math.ceil(num_buckets / fan_in)
    return rows.drop("_heat")


def _rank_in_ranges(
    rows: DataFrame, group: Sequence[str], order: Order, rank_col: str
) -> DataFrame:
    ranked = running_totals(rows, group, order, **{rank_col: F.lit(1)})
    return ranked.withColumn(rank_col, F.col(rank_col).cast("int"))
