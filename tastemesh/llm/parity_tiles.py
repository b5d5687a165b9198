"""Compare the parity sketches of each bucket in tiles, with a configurable cost limit.

Only nodes outside a bucket's largest connected component need to search for matches; these are the
query nodes. Comparing them with every node takes a grid of tiles that grows quadratically with
bucket size. Each pass uses at most ``max_grid_rows`` rows of the grid and compares each query node
with a proportional share of its columns, which keeps the work linear. The grid becomes exhaustive
once few enough query nodes remain.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemesh import settings
from tastemesh.llm.parity_sketch import Resemblance, stack_sketches
from tastemesh.operators.ranking import top_per_group

_PAIRS_SCHEMA = "bucket long, node binary, partner binary, ours binary, theirs binary, distance long"


def plan_grids(bucketed_nodes: DataFrame, max_grid_rows: int) -> DataFrame:
    """Return ``bucket, largest, rows, cols, reach`` for each bucket with multiple components.

    Each query node is compared with ``reach`` of the ``cols`` blocks of nodes. The search is
    exhaustive when ``reach`` equals ``cols``.
    """
    tile_size = settings.get_max_join_key_rows(bucketed_nodes.sparkSession)
    component_sizes = bucketed_nodes.groupBy("bucket", "component").count()
    full_grids = component_sizes.groupBy("bucket").agg(
        F.max(F.struct("count", "component"))["component"].alias("largest"),
        F.ceil((F.sum("count") - F.max("count")) / tile_size).alias("all_rows"),
        F.ceil(F.sum("count") / tile_size).alias("cols"),
    )
    grids = full_grids.where("all_rows > 0").withColumn(
        "rows", F.least("all_rows", F.lit(max_grid_rows))
    )
    return grids.withColumn("reach", F.expr("ceil(cols * rows / all_rows)")).drop(
        "all_rows"
    )


def assign_tiles(nodes_with_grid: DataFrame) -> DataFrame:
    """Replicate each node to every ``tile`` of its bucket's grid where it is a query or candidate.

    Every node is a candidate in one column. A query node (``asks``) also probes along one row,
    starting at its own column. Nodes are rehashed whenever the grid changes, so that later passes
    compare different pairs.
    """
    row_expr = "pmod(xxhash64(node, bucket), rows)"
    col_expr = "pmod(xxhash64(node, bucket, rows, reach), cols)"
    tile_expr = f"if(asks, {row_expr} * cols + ({col_expr} + step) % cols, step * cols + {col_expr})"
    return (
        nodes_with_grid.withColumn("asks", F.explode(F.lit([False, True])))
        .where("not asks or component != largest")
        .withColumn("step", F.expr("explode(sequence(0, if(asks, reach, rows) - 1))"))
        .withColumn("tile", F.expr(tile_expr))
        .drop("rows", "cols", "reach", "step")
    )


def close_pairs(tiles: DataFrame, similarity: Resemblance, top_k: int) -> DataFrame:
    """Return the cross-component pairs in each ``bucket`` that pass the sketch distance filter.

    Each tile emits the ``top_k`` nearest candidates per query node, plus one pair for each
    candidate cut off by that limit. In an exhaustive grid, a node that appears in no pair therefore
    has no edge to add in that bucket.
    """

    def compare_tile(tile: pa.Table) -> pa.Table:
        return _compare_tile(tile, similarity, top_k)

    num_partitions = settings.get_fanout_partitions(tiles.sparkSession)
    by_tile = tiles.repartition(num_partitions, "bucket", "tile").groupBy(
        "bucket", "tile"
    )
    # Rebalance to avoid small files, since most tasks produce very few pairs.
    return by_tile.applyInArrow(compare_tile, _PAIRS_SCHEMA).hint(
        "rebalance", "node", "partner"
    )


def select_nearest_partners(pairs: DataFrame, top_k: int) -> DataFrame:
    """Return each node's ``top_k`` nearest candidates across all buckets, with their ``rank``.

    ``pairs`` is the output of :func:`close_pairs`.
    """
    by_pair = pairs.groupBy("node", "partner", "ours", "theirs")
    distinct_pairs = by_pair.agg(F.max("distance").alias("distance"))
    return top_per_group(
        distinct_pairs, ["node"], ["distance", "partner"], top_k, "rank"
    )


def _compare_tile(tile: pa.Table, similarity: Resemblance, top_k: int) -> pa.Table:
    """Compare a tile's query nodes with its candidates by Hamming distance.

    A pair of query nodes occurs in both directions, so only the node with the smaller component ID
    acts as the query.
    """
    tile = tile.sort_by("asks")
    num_candidates = len(tile) - pc.sum(tile["asks"]).as_py()
    sketches = tile["sketch"].to_pylist()
    sizes = tile["size"].to_numpy()
    bits = stack_sketches(sketches, min(map(len, sketches)))
    component_rank = pc.rank(tile["component"], tiebreaker="dense").to_numpy()
    component_rank = np.where(
        pc.equal(tile["component"], tile["largest"]), len(tile) + 1, component_rank
    )
    selected_pairs = []
    overflow_pairs = np.full((3, num_candidates), -1)
    for query_idx in range(num_candidates, len(tile)):
        candidate_idx = np.flatnonzero(
            component_rank[:num_candidates] > component_rank[query_idx]
        )
        distance = np.bitwise_count(bits[candidate_idx] ^ bits[query_idx]).sum(
            axis=1, dtype=np.int64
        )
        hits = np.flatnonzero(
            similarity.admits(distance, sizes[query_idx], sizes[candidate_idx])
        )
        hits = hits[np.argsort(distance[hits], kind="stable")]
        pairs = np.stack(
            [np.full_like(hits, query_idx), candidate_idx[hits], distance[hits]]
        )
        selected_pairs.append(pairs[:, :top_k].copy())
        overflow_pairs[:, pairs[1, top_k:]] = pairs[:, top_k:]
    selected_pairs.append(overflow_pairs[:, overflow_pairs[0] >= 0])
    query_rows, candidate_rows, distance = np.concatenate(selected_pairs, axis=1)
    endpoints = [
        tile[name].take(rows)
        for name in ("node", "component")
        for rows in (query_rows, candidate_rows)
    ]
    column_names = ["bucket", "node", "partner", "ours", "theirs", "distance"]
    return pa.table(
        [tile["bucket"].take(query_rows), *endpoints, distance], column_names
    )
