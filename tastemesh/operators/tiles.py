"""Process the per-key cross product of two tables with numpy, one bounded tile at a time.

Unlike a join, this never produces a row per match: only each tile's input rows are shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tastemesh import settings
from tastemesh.operators.skew import skew_join, most_parts
from tastemesh.sources.workspace import materialize


def plan_wide_grids(left: DataFrame, right: DataFrame, key: Sequence[str]) -> DataFrame:
    """Plan each key's tile grid (``rows`` by ``cols``), spreading large keys across all tasks.

    A tile gets as many right rows as a task may hold, which suits functions that merge them first.
    """
    spark = left.sparkSession
    left_counts, right_counts = (
        df.groupBy(*key).agg(F.count("*").alias(name))
        for df, name in ((left, "height"), (right, "width"))
    )
    min_tile_size = settings.get_max_join_key_rows(spark)
    max_tile_size = settings.get_max_group_rows(spark)
    cols_sql = f"ceil(width / {max_tile_size})"
    tile_height_sql = f"least(greatest(height / {most_parts(spark)} * {cols_sql}, {min_tile_size}), {max_tile_size})"
    shape_exprs = f"ceil(height / {tile_height_sql}) as rows", f"{cols_sql} as cols"
    return left_counts.join(right_counts, list(key)).selectExpr(*key, *shape_exprs)


def map_tiles(
    left: DataFrame,
    right: DataFrame,
    grids: DataFrame,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: pa.Schema,
    left_tile_index: Column | None = None,
) -> DataFrame:
    """Apply ``func`` per tile, covering each left/right row pair with the same key exactly once.

    ``grids`` holds the key columns and each key's grid dimensions, ``rows`` and ``cols``. Both
    sides must be materialized, so that a retried task assigns rows to the same tiles. Rows are
    assigned by hash, unless ``left_tile_index`` gives each left row an index below its grid's
    ``rows``.
    """
    key, grids = grids.drop("rows", "cols").columns, materialize(grids)
    num_partitions = settings.get_fanout_partitions(left.sparkSession)
    tile_key = [*key, "_rows", "_cols"]

    def group_by_tile(
        df: DataFrame,
        split_axis: str,
        replicate_axis: str,
        tile_index: Column | None = None,
    ) -> GroupedData:
        if tile_index is None:
            tile_index = F.pmod(F.xxhash64(*df.columns), split_axis)
        assigned_df = skew_join(df, grids, key).withColumn(f"_{split_axis}", tile_index)
        replicated_df = assigned_df.withColumn(
            f"_{replicate_axis}", F.expr(f"explode(sequence(0, {replicate_axis} - 1))")
        )
        # Re-alias to avoid ambiguous column references when both sides derive from the same table.
        aliased_columns = (
            F.col(name).alias(name) for name in [*df.columns, "_rows", "_cols"]
        )
        return (
            replicated_df.select(*aliased_columns)
            .repartition(num_partitions, *tile_key)
            .groupBy(*tile_key)
        )

    def process_tile(left_table: pa.Table, right_table: pa.Table) -> pa.Table:
        return (
            func(left_table, right_table).cast(schema)
            if left_table and right_table
            else schema.empty_table()
        )

    cogrouped = group_by_tile(left, "rows", "cols", left_tile_index).cogroup(
        group_by_tile(right, "cols", "rows")
    )
    return cogrouped.applyInArrow(process_tile, from_arrow_schema(schema))
