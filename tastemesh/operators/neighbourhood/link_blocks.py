"""Block-partitioned lookup of the common raters of links, without shuffling a row per co-rating.

Ratings and requests are first co-partitioned by user. Each target block then receives one copy of
the history of every user who rated or requested one of its targets, so it can be processed locally.

A hot target has too many raters to fit in a block. If there is only one hot target, the other
endpoint of each of its links is not hot, so the link is processed in that endpoint's block.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tastemesh import settings
from tastemesh.functions.ratings import PAIR
from tastemesh.operators.matrix import RatingMatrix
from tastemesh.operators.narrowing import with_bloom_flag
from tastemesh.operators.neighbourhood.requests import Requests
from tastemesh.operators.parcels import (
    PACKED_BATCH_SCHEMA,
    Batches,
    Columns,
    hash_to_block,
    repartition_by_block,
    find_group_starts,
    factorize,
    unpack_batches,
    pack_batch,
    pack_by_block,
    pack_rows,
    split_by_label,
)

# Blocks may shrink to this fraction of their size to use all cores; below it, startup cost dominates.
_MIN_BLOCK_FRACTION = 0.1
# Joins are cheaper when the requesting users account for less than this fraction of all ratings.
_SMALL_REQUEST_FRACTION = 0.01


class Histories(NamedTuple):
    """One row per request and business its user rated. ``known_stars`` is NaN for unrated pairs."""

    link: np.ndarray
    user_id: np.ndarray
    business_id: np.ndarray
    user_degree: np.ndarray
    known_stars: np.ndarray
    other_id: np.ndarray
    own_stars: np.ndarray


class Raters(NamedTuple):
    """Users who rated both endpoints of a link, sorted by link."""

    link: np.ndarray
    rater_id: np.ndarray
    target_stars: np.ndarray
    other_stars: np.ndarray


BlockProcessor = Callable[[Histories, Raters], Batches]


@dataclass(frozen=True)
class ServingMatrix(RatingMatrix):
    """A matrix for serving successive request sets, shuffling rater histories only once.

    The first large request set caches the histories in the blocks of all non-hot businesses. Blocks
    that are released or lost with an executor are recomputed from the stored cells.
    """

    @classmethod
    def around(cls, matrix: RatingMatrix) -> ServingMatrix:
        return cls(matrix.ids, matrix.cells, matrix.crowds)

    @cached_property
    def target_blocks(self) -> tuple[DataFrame, int]:
        """The cached packed batches, with partition id equal to block id, and the block count."""
        count = get_block_count(
            self.spark, self.cells.agg(F.sum("user_degree")).first()[0]
        )
        user_blocks = _partition_by_user_block(
            self, self.cells.withColumn("on_target", F.lit(True))
        )
        routed = user_blocks.mapInArrow(
            partial(_route_histories, crowded=None, count=count), PACKED_BATCH_SCHEMA
        )
        cached = (
            repartition_by_block(routed, count).sortWithinPartitions("block").persist()
        )
        # Spark only knows a cached table's partitioning after it has been materialized.
        cached.count()
        return cached, count

    def release(self) -> None:
        if cached := vars(self).pop("target_blocks", None):
            cached[0].unpersist()


@dataclass(frozen=True)
class LinkBlocks:
    """Warm requests and ratings, co-partitioned into user blocks.

    Attributes:
        listed: the total number of history rows, i.e. ``user_degree`` summed over the requests.
        crowded: the encoded id of the only hot business, if it is requested.
        left_over: any requests for hot businesses, when more than one business is hot.
    """

    requests: Requests
    users: DataFrame
    listed: int
    crowded: int | None
    left_over: Requests | None

    @classmethod
    def of(cls, requests: Requests) -> LinkBlocks | None:
        """Build blocks, or return None if requests are few or user or request skew is too high."""
        matrix = requests.matrix
        spark = requests.matrix.spark
        if matrix.crowds["user"].dominant or requests.hot != matrix.hot:
            return None
        is_hot = F.col("business_degree") > settings.get_max_join_key_rows(spark)
        history_count, hot_count = requests.rows.agg(
            F.sum("user_degree"), F.count_if(is_hot)
        ).first()
        rating_count = matrix.crowds["user"].cells
        if not history_count or history_count < rating_count * _SMALL_REQUEST_FRACTION:
            return None
        hot_ids = list(matrix.crowds["business"].degrees)
        hot_target = None
        hot_requests = None
        if hot_count and len(hot_ids) == 1:
            (hot_target,) = hot_ids
        elif hot_count:
            requests, hot_requests = requests.where(~is_hot), requests.where(is_hot)

        if isinstance(matrix, ServingMatrix):
            ratings = matrix.cells.withColumn("on_target", F.lit(False))
        else:
            ratings = with_bloom_flag(
                matrix.cells, requests.rows, "on_target", "business_id"
            )
        return cls(
            requests,
            _partition_by_user_block(matrix, ratings, requests),
            history_count,
            hot_target,
            hot_requests,
        )

    def by_target(self, processor: BlockProcessor, schema: str) -> DataFrame:
        """Apply ``processor`` to requests for non-hot targets. A request never spans blocks."""
        matrix = self.requests.matrix
        if isinstance(matrix, ServingMatrix):
            return self._visit_cached(*matrix.target_blocks, processor, schema)
        estimated_rows = self.listed + matrix.cells.agg(F.sum("user_degree")).first()[0]
        count = get_block_count(matrix.spark, estimated_rows)
        route = partial(_route_histories, crowded=self.crowded, count=count)
        return self._visit(route, count, _build_target_links, processor, schema)

    def by_other_end(self, processor: BlockProcessor, schema: str) -> DataFrame:
        """Apply ``processor`` to the hot target's links, excluding its self-link."""
        count = get_block_count(
            self.users.sparkSession, self.requests.matrix.crowds["user"].cells
        )
        route = partial(_route_hot_target_links, crowded=self.crowded, count=count)
        return self._visit(
            route,
            count,
            partial(_build_hot_target_links, crowded=self.crowded),
            processor,
            schema,
        )

    def _visit(
        self,
        route: Callable[[Batches], Batches],
        count: int,
        build_links: Callable[[dict[str, Columns]], tuple[Histories, Raters]],
        processor: BlockProcessor,
        schema: str,
    ) -> DataFrame:
        def process_block(batches: Batches) -> Batches:
            if "asked" in (received := unpack_batches(batches)):
                yield from processor(*build_links(received))

        return repartition_by_block(
            self.users.mapInArrow(route, PACKED_BATCH_SCHEMA), count
        ).mapInArrow(process_block, schema)

    def _visit_cached(
        self, raters: DataFrame, count: int, processor: BlockProcessor, schema: str
    ) -> DataFrame:
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

        def process_block(cached_table: pa.Table, request_table: pa.Table) -> pa.Table:
            if not request_table:
                return arrow_schema.empty_table()
            received = unpack_batches(request_table.to_batches())
            received = {
                **received,
                "askers": received["ratings"],
                **unpack_batches(cached_table.to_batches()),
            }
            return pa.Table.from_batches(
                processor(*_build_target_links(received)), arrow_schema
            )

        route = partial(_route_histories, crowded=self.crowded, count=count)
        request_blocks = repartition_by_block(
            self.users.mapInArrow(route, PACKED_BATCH_SCHEMA), count
        ).groupBy("block")
        return (
            raters.groupBy("block")
            .cogroup(request_blocks)
            .applyInArrow(process_block, schema)
        )


def get_block_count(spark: SparkSession, num_rows: int) -> int:
    """Return the number of blocks to hash-partition ``num_rows`` rows into."""
    full_blocks = max(num_rows, 1) / settings.get_block_rows(spark)
    parallelism = min(
        settings.get_fanout_partitions(spark), spark.sparkContext.defaultParallelism
    )
    return math.ceil(
        max(full_blocks, min(full_blocks / _MIN_BLOCK_FRACTION, parallelism))
    )


def iter_corating_indices(
    histories: Histories, raters: Raters, batch_size: int
) -> Iterator[Columns]:
    """Yield indices joining history rows to raters on link, about ``batch_size`` pairs at a time.

    A request's rows are never split across batches.
    """
    sizes = np.bincount(raters.link, minlength=len(histories.link))[histories.link]
    starts = find_group_starts(histories.user_id, histories.business_id)
    offsets = np.repeat(
        (np.cumsum(sizes) - sizes)[starts], np.diff(starts, append=len(sizes))
    )
    for rows in split_by_label(np.arange(len(sizes)), offsets // batch_size):
        history_idx, rater_idx = _matches(histories.link[rows], raters.link)
        yield [rows[history_idx], rater_idx]


def _partition_by_user_block(
    matrix: RatingMatrix, cells: DataFrame, requests: Requests | None = None
) -> DataFrame:
    """Pack ``cells``, which need an ``on_target`` flag, and any ``requests`` into user blocks."""
    spark = matrix.spark
    count = get_block_count(spark, matrix.crowds["user"].cells)
    batch_size = settings.get_block_rows(spark)
    is_routed = F.col("on_target") & (
        F.col("business_degree") <= settings.get_max_join_key_rows(spark)
    )
    packed = pack_rows(
        cells.select(*PAIR, "stars", is_routed.cast("double")),
        "ratings",
        count,
        batch_size,
    )
    if requests:
        request_df = requests.rows.select(
            *PAIR, F.coalesce("known_stars", F.lit(math.nan))
        )
        packed = packed.union(pack_rows(request_df, "asked", count, batch_size))
    return repartition_by_block(packed, count)


def _matches(
    keys: np.ndarray, sorted_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the left and right indices of an inner equi-join, in the order of ``keys``."""
    starts = np.searchsorted(sorted_keys, keys)
    sizes = np.searchsorted(sorted_keys, keys, "right") - starts
    left_idx = np.repeat(np.arange(len(keys)), sizes)
    return (
        left_idx,
        np.arange(len(left_idx)) + (starts - np.cumsum(sizes) + sizes)[left_idx],
    )


def _find_indices(values: np.ndarray, uniques: np.ndarray) -> np.ndarray:
    """Return each value's index in ``uniques``, or -1 if it is missing."""
    return (
        pc.index_in(values, pa.array(uniques)).fill_null(-1).to_numpy().astype(np.int64)
    )


def _get_columns_by_kind(
    received: dict[str, Columns], kind: str, num_value_cols: int
) -> Columns:
    return (
        received.get(kind)
        or [np.empty(0, np.int64)] * 2 + [np.empty(0)] * num_value_cols
    )


def _route_histories(batches: Batches, crowded: int | None, count: int) -> Batches:
    received = unpack_batches(batches)
    ratings = _get_columns_by_kind(received, "ratings", 2)
    requests = _get_columns_by_kind(received, "asked", 1)
    order = np.lexsort(ratings[1::-1])
    users, businesses, stars, on_target = (column[order] for column in ratings)
    request_users, targets, known_stars = (
        column[requests[1] != crowded] for column in requests
    )
    yield from pack_by_block(
        "asked", hash_to_block(targets, count), request_users, targets, known_stars
    )

    routed_users = np.concatenate([users[on_target > 0], request_users])
    blocks = hash_to_block(np.concatenate([businesses[on_target > 0], targets]), count)
    order = np.argsort(blocks)
    for routes in split_by_label(order, blocks[order]):
        rows = _matches(np.unique(routed_users[routes]), users)[1]
        yield pack_batch(
            "ratings", blocks[routes[0]], users[rows], businesses[rows], stars[rows]
        )


def _build_target_links(received: dict[str, Columns]) -> tuple[Histories, Raters]:
    """Build a block's links. Request histories come from ``askers`` if present, else ``ratings``."""
    (users, businesses, stars), (request_users, targets, known_stars) = (
        received["ratings"],
        received["asked"],
    )
    history_users, other_ids, own_stars = received.get("askers", received["ratings"])
    request_idx, history_idx = _matches(request_users, history_users)
    uniques, codes = factorize(np.concatenate([businesses, other_ids[history_idx]]))
    codes, history_codes = np.split(codes, [len(businesses)])
    target_codes = _find_indices(targets, uniques)
    links, link_idx = factorize(
        target_codes[request_idx] * len(uniques) + history_codes
    )
    request_cols = (
        column[request_idx]
        for column in (request_users, targets, np.bincount(request_idx), known_stars)
    )
    histories = Histories(
        link_idx, *request_cols, other_ids[history_idx], own_stars[history_idx]
    )

    target_rows = np.flatnonzero(np.isin(codes, target_codes))
    target_idx, other_idx = _matches(users[target_rows], users)
    target_idx = target_rows[target_idx]
    rater_links = _find_indices(
        codes[target_idx] * len(uniques) + codes[other_idx], links
    )
    return histories, _filter_linked_raters(
        rater_links, users[target_idx], stars[target_idx], stars[other_idx]
    )


def _route_hot_target_links(batches: Batches, crowded: int, count: int) -> Batches:
    received = unpack_batches(batches)
    users, businesses, stars, _ = _get_columns_by_kind(received, "ratings", 2)
    requests = _get_columns_by_kind(received, "asked", 1)
    for kind, (target_users, targets, target_stars) in (
        ("ratings", (users, businesses, stars)),
        ("asked", requests),
    ):
        target_users = target_users[targets == crowded]
        target_stars = target_stars[targets == crowded]
        user_idx, rows = _matches(target_users, users)
        columns = [businesses[rows], users[rows], target_stars[user_idx], stars[rows]]
        if kind == "asked":
            columns.append(np.bincount(user_idx)[user_idx])
        columns = [column[businesses[rows] != crowded] for column in columns]
        yield from pack_by_block(kind, hash_to_block(columns[0], count), *columns)


def _build_hot_target_links(
    received: dict[str, Columns], crowded: int
) -> tuple[Histories, Raters]:
    order = np.argsort(received["asked"][1], kind="stable")
    other_ids, request_users, known_stars, stars, degrees = (
        column[order] for column in received["asked"]
    )
    links, link_idx = factorize(other_ids)
    targets = np.full(len(link_idx), crowded)
    histories = Histories(
        link_idx,
        request_users,
        targets,
        degrees.astype(np.int64),
        known_stars,
        other_ids,
        stars,
    )
    endpoints, *rater_cols = _get_columns_by_kind(received, "ratings", 2)
    return histories, _filter_linked_raters(
        _find_indices(endpoints, links), *rater_cols
    )


def _filter_linked_raters(link_idx: np.ndarray, *columns: np.ndarray) -> Raters:
    """Drop co-ratings that match no link and sort the rest by link."""
    rows = np.flatnonzero(link_idx >= 0)
    rows = rows[np.argsort(link_idx[rows], kind="stable")]
    return Raters(link_idx[rows], *(column[rows] for column in columns))
