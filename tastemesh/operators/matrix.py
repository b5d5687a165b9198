"""A compact, integer-encoded rating matrix that reduces shuffle size in co-rating joins."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tastemesh import settings
from tastemesh.concurrency import run_concurrently
from tastemesh.functions.ratings import PAIR, SIDES, has_ids, opposite_side
from tastemesh.operators.prepare import distinct_pairs, latest_ratings
from tastemesh.operators.skew import (
    NO_HOT_KEYS,
    CountBasedSalting,
    HotKeys,
    SaltingStrategy,
    most_parts,
)
from tastemesh.operators.slots import find_heavy_keys
from tastemesh.sources.workspace import IterationCheckpoint, materialize, scratch_scope


@dataclass(frozen=True)
class HighDegreeIds:
    """The users or businesses with too many ratings for a single task.

    Attributes:
        degrees: degree by code for the highest-degree ids, in descending order.
        hot: hot keys covering their ids, their codes, and each code paired with itself.
        by_degree: salting strategy covering all high-degree ids, for joins on an id and its degree.
        dominant: whether these ids generate more rating pairs than all other ids combined.
        cells: total number of ratings in the matrix.
    """

    degrees: dict[int, int]
    hot: HotKeys
    by_degree: SaltingStrategy
    dominant: bool
    cells: int

    @classmethod
    def of_sides(cls, ids: DataFrame) -> dict[str, HighDegreeIds]:
        spark = ids.sparkSession
        is_high_degree = f"degree > {settings.get_max_join_key_rows(spark)}"
        hashes_sql = (
            "array(xxhash64(id), xxhash64(code), xxhash64(code, code)) as hashes"
        )
        high_degree = ids.where(is_high_degree).selectExpr(
            "side", "code", "degree", hashes_sql
        )
        users, businesses = (
            high_degree.where(F.col("side") == side)
            .orderBy(F.desc("degree"), "code")
            .limit(most_parts(spark))
            for side in SIDES
        )
        side_stats = ids.groupBy("side").agg(
            F.expr(
                f"(sum(if({is_high_degree}, 1D, -1D) * degree * degree) > 0, sum(degree))"
            )
        )
        top_rows, totals = run_concurrently(
            spark, users.union(businesses).collect, side_stats.collect
        )

        def build_for_side(side: str) -> HighDegreeIds:
            rows = [row for row in top_rows if row.side == side]
            return cls(
                {row.code: row.degree for row in rows},
                HotKeys.of_sizes(
                    spark, {key: row.degree for row in rows for key in row.hashes}
                ),
                CountBasedSalting.of(spark) if rows else NO_HOT_KEYS,
                *dict(totals).get(side, (False, 0)),
            )

        return {side: build_for_side(side) for side in SIDES}


@dataclass(frozen=True)
class RatingMatrix:
    """A sparse matrix with one cell per rated pair and ids encoded as 64-bit integers.

    Build it once and reuse it across predictions. Codes preserve the sort order of the ids, but are
    not contiguous and are only valid within this matrix.

    Attributes:
        ids: ``side, id, degree, mean, code``.
        cells: ``user_id, business_id`` as codes, ``stars, user_degree, business_degree``.
        crowds: the high-degree ids, keyed by side.
    """

    ids: DataFrame
    cells: DataFrame
    crowds: dict[str, HighDegreeIds]

    @classmethod
    def of(cls, train: DataFrame | RatingMatrix) -> RatingMatrix:
        """Build a matrix from each pair's latest valid rating, or return a given matrix as is."""
        if isinstance(train, RatingMatrix):
            return train
        return cls._of_distinct(
            latest_ratings(
                _range_partition_by_side(train, "business"), carried=["_part"]
            )
        )

    @classmethod
    def of_visits(cls, ratings: DataFrame) -> RatingMatrix:
        """Build a binary interaction matrix, with 1 for every rated pair regardless of stars."""
        interactions = distinct_pairs(
            _range_partition_by_side(ratings, "business"), carried=["_part"]
        )
        return cls._of_distinct(interactions.withColumn("stars", F.lit(1.0)))

    @classmethod
    def _of_distinct(cls, ratings: DataFrame) -> RatingMatrix:
        """Build a matrix from deduplicated ratings that are range-partitioned by business.

        The ratings are shuffled once more, to range-partition them by user.
        """
        ids_checkpoint = IterationCheckpoint(compact=True)
        cells_checkpoint = IterationCheckpoint(compact=True)
        with scratch_scope():
            businesses, ratings = _encode_side(
                ratings.select(*PAIR, "_part", "stars"), "business"
            )
            users, ratings = _encode_side(
                _range_partition_by_side(ratings, "user"), "user"
            )
            encoded = ratings.select(*PAIR, "stars", "user_degree", "business_degree")
            ids, cells = run_concurrently(
                ratings.sparkSession,
                lambda: ids_checkpoint.replace(users.union(businesses)),
                lambda: cells_checkpoint.replace(encoded),
            )
        return cls(ids, cells, HighDegreeIds.of_sides(ids))

    @property
    def spark(self) -> SparkSession:
        return self.cells.sparkSession

    @property
    def hot(self) -> HotKeys:
        return self.crowds["user"].hot | self.crowds["business"].hot

    def encode(self, rows: DataFrame, **column_sides: str) -> DataFrame:
        """Replace ids with codes in the columns given as ``column=side`` keyword arguments."""
        return self._translate(rows, "id", "code", None, column_sides)

    def decode(
        self, rows: DataFrame, hot: HotKeys | None = None, **column_sides: str
    ) -> DataFrame:
        """Reverse :meth:`encode`. Pass ``hot`` if ``rows`` has hot keys beyond the matrix's own."""
        return self._translate(rows, "code", "id", hot, column_sides)

    def _translate(
        self,
        rows: DataFrame,
        source: str,
        target: str,
        hot: HotKeys | None,
        column_sides: dict[str, str],
    ) -> DataFrame:
        column_order = rows.columns
        for column, side in column_sides.items():
            lookup = (
                self.ids.where(F.col("side") == side)
                .select(source, target)
                .toDF(column, "_new")
            )
            rows = (hot or self.crowds[side].hot).join(rows, lookup, column)
            rows = rows.drop(column).withColumnRenamed("_new", column)
        return rows.select(*column_order)


def _range_partition_by_side(ratings: DataFrame, side: str) -> DataFrame:
    """Range-partition by one side's id, salting hot keys so each pair stays in one ``_part``."""
    key = f"{side}_id"
    ratings = ratings.where(has_ids())
    salt_count = F.when(
        find_heavy_keys(ratings, key).contain(key), most_parts(ratings.sparkSession)
    )
    salt = F.pmod(F.hash(f"{opposite_side(side)}_id"), salt_count.otherwise(1))
    return ratings.withColumn("_part", salt).repartitionByRange(key, "_part")


def _encode_side(partitioned: DataFrame, side: str) -> tuple[DataFrame, DataFrame]:
    """Return one side's ``ids`` table and the ratings with that side's codes and degrees.

    The ratings are not shuffled. An id's code is derived from the global position of its first
    rating across the range partitions. Each salt bucket is aggregated within its partition, and
    partial sums are merged only for the few ids that span several buckets.
    """
    key = f"{side}_id"
    window = Window.partitionBy(key, "_part")
    positions = {
        "range": F.spark_partition_id(),
        "place": F.monotonically_increasing_id() % (1 << 33),
    }
    aggregates = {
        "first": F.min("place"),
        "degree": F.count("*"),
        "total": F.sum("stars"),
    }
    # Range boundaries are resampled on every execution, so materialize the rows to pin them.
    rows = materialize(
        partitioned.sortWithinPartitions(key, "_part")
        .withColumns(positions)
        .withColumns(
            {name: aggregate.over(window) for name, aggregate in aggregates.items()}
        )
        .withColumn("is_first", F.col("place") == F.col("first"))
        .drop("place"),
        compact=True,
    )
    partition_stats = rows.groupBy("range").agg(F.count("*"), F.max("_part")).collect()
    sizes = {partition_id: size for partition_id, size, _ in partition_stats}
    offsets = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=0
    )
    partition_offset = F.expr(
        f"array({', '.join(f'{offset}L' for offset in offsets)})"
    )[F.col("range")]
    rows = rows.withColumn("first", partition_offset + F.col("first"))
    first_position, degree, total = map(F.col, aggregates)
    if any(max_salt for *_, max_salt in partition_stats):
        rows = rows.join(
            F.broadcast(_merge_partial_sums(rows.where("is_first"), key)), key, "left"
        )
        first_position, degree, total = (
            F.coalesce(f"whole_{name}", name) for name in aggregates
        )
    code = first_position * len(SIDES) + SIDES.index(side)
    ids = rows.where(F.col("is_first") & (F.col("first") == first_position))
    ids = ids.select(F.lit(side), key, degree, total / degree, code)
    output_columns = (
        code.alias(key),
        degree.alias(f"{side}_degree"),
        *partitioned.drop(key, "_part").columns,
    )
    return ids.toDF("side", "id", "degree", "mean", "code"), rows.select(
        *output_columns
    )


def _merge_partial_sums(partials: DataFrame, key: str) -> DataFrame:
    """Merge the partial aggregates of salted ids, of which there are at most :func:`most_parts`."""
    salted = partials.join(
        F.broadcast(partials.where("_part > 0").select(key).distinct()), key
    )
    aggregates = {
        "first": F.min("first"),
        "degree": F.sum("degree"),
        "total": F.sum("total"),
    }
    aliased = (
        aggregate.alias(f"whole_{name}") for name, aggregate in aggregates.items()
    )
    return materialize(salted.groupBy(key).agg(*aliased))
