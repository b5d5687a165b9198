"""Skew-aware joins, for data in which one key holds a large share of the rows.

Hot keys are salted across many tasks, and other keys are joined as usual. Rows that carry their
key's count are salted based on that count. Otherwise, hot keys are found by a pre-aggregated count.
"""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, DoubleType, FloatType

from tastemesh import settings

Key = str | Sequence[str]


class SaltingStrategy(ABC):
    """A rule for the number of salt buckets (parts) per key. Falsy if it salts no keys."""

    @abstractmethod
    def at_most(self, max_salts: int) -> SaltingStrategy:
        """Return this strategy capped at ``max_salts`` salt buckets per key."""

    @abstractmethod
    def _is_hot_sql(self, key: Key) -> str: ...

    @abstractmethod
    def _parts_sql(self, key: Key) -> str: ...

    def join(
        self, df: DataFrame, lookup_df: DataFrame, key: Key, how: str = "inner"
    ) -> DataFrame:
        """Join a large ``df`` to a ``lookup_df`` with few rows per key (inner or any left join).

        The lookup table is broadcast if it fits the session's threshold. Otherwise, hot keys in
        ``df`` are salted and the matching lookup rows are replicated to every salt bucket.
        """
        _check_key_types(df, lookup_df, key)
        if fits_broadcast(lookup_df):
            return df.join(F.broadcast(lookup_df), _key_columns(key), how)
        if not self:
            return df.join(lookup_df, _key_columns(key), how)
        salted_df = self.scatter(df, key, "_part")
        replicated_df = self.repeat(lookup_df, key, "_part")
        return salted_df.join(replicated_df, [*_key_columns(key), "_part"], how).drop(
            "_part"
        )

    @contextmanager
    def pinned(
        self, df: DataFrame, key: Key
    ) -> Iterator[Callable[[DataFrame], DataFrame]]:
        """Yield a function that runs an inner :meth:`join` of ``df`` to successive lookup tables.

        ``df`` is shuffled, sorted and cached once, so only the lookup tables are transferred.
        Cached partitions that are lost with an executor are recomputed.
        """
        join_columns = [*_key_columns(key), "_part"] if self else _key_columns(key)
        cached_df = (
            (self.scatter(df, key, "_part") if self else df)
            .repartition(settings.get_fanout_partitions(df.sparkSession), *join_columns)
            .sortWithinPartitions(*join_columns)
            .persist()
        )

        def join(lookup_df: DataFrame) -> DataFrame:
            _check_key_types(df, lookup_df, key)
            if fits_broadcast(lookup_df):
                return cached_df.join(F.broadcast(lookup_df), _key_columns(key)).drop(
                    "_part"
                )
            return cached_df.join(
                self.repeat(lookup_df, key, "_part") if self else lookup_df,
                join_columns,
            ).drop("_part")

        try:
            yield join
        finally:
            cached_df.unpersist()

    def cluster(self, df: DataFrame, key: Key) -> DataFrame:
        """Repartition by key, and additionally by salt for hot keys."""
        num_partitions = settings.get_fanout_partitions(df.sparkSession)
        if not self:
            return df.repartition(num_partitions, *_key_columns(key))
        salted_df = self.scatter(df, key, "_part")
        return salted_df.repartition(num_partitions, *_key_columns(key), "_part").drop(
            "_part"
        )

    def scatter(self, df: DataFrame, key: Key, salt_col: str) -> DataFrame:
        """Assign each row one of its key's salt values, stored in ``salt_col``."""
        salt_sql = f"int(pmod({row_hash_sql(df)}, {self._parts_sql(key)}))"
        return df.withColumn(
            salt_col, F.expr(f"if({self._is_hot_sql(key)}, {salt_sql}, 0)")
        )

    def repeat(self, df: DataFrame, key: Key, salt_col: str) -> DataFrame:
        """Replicate each row for every salt value of its key, stored in ``salt_col``."""
        salts_sql = f"if({self._is_hot_sql(key)}, sequence(0, {self._parts_sql(key)} - 1), array(0))"
        return df.withColumn(salt_col, F.expr(f"explode({salts_sql})"))


@dataclass(frozen=True)
class CountBasedSalting(SaltingStrategy):
    """Salting for keys whose last column is their row count. Supports any number of hot keys."""

    rows_per_part: int
    most_parts: int

    @classmethod
    def of(cls, spark: SparkSession) -> CountBasedSalting:
        return cls(settings.get_max_join_key_rows(spark), most_parts(spark))

    def at_most(self, max_salts: int) -> CountBasedSalting:
        return replace(self, most_parts=min(self.most_parts, max_salts))

    def _is_hot_sql(self, key: Key) -> str:
        return f"`{_key_columns(key)[-1]}` > {self.rows_per_part}"

    def _parts_sql(self, key: Key) -> str:
        return f"int(least(ceil(`{_key_columns(key)[-1]}` / {self.rows_per_part}), {self.most_parts}))"


@dataclass(frozen=True)
class HotKeys(SaltingStrategy):
    """The number of salt buckets for each hot key, indexed by the key's ``xxhash64``.

    The mapping scales with the cluster, up to :func:`most_parts` keys. Any other key therefore has
    less than an eighth of one task's share of rows. A hash collision only salts one extra key.
    """

    parts: Mapping[int, int] = field(default_factory=dict)

    @classmethod
    def of(cls, df: DataFrame, *keys: Key) -> HotKeys:
        """Detect the hot values of all ``keys`` in one pass over their columns."""
        return cls._heaviest(
            df.select(_explode_key_hashes(keys)).groupBy("key_hash").count()
        )

    @classmethod
    def for_lookup(cls, df: DataFrame, lookup_df: DataFrame, *keys: Key) -> HotKeys:
        """Run :meth:`of`, unless either side is too small for a :meth:`join` to be skewed."""
        return (
            cls()
            if fits_broadcast(lookup_df) or fits_broadcast(df)
            else cls.of(df, *keys)
        )

    @classmethod
    def of_counts(cls, counts: DataFrame, count: str, *keys: Key) -> HotKeys:
        """Detect hot keys from a table of precomputed row counts."""
        return cls._heaviest(
            counts.select(_explode_key_hashes(keys), F.col(count).alias("count"))
        )

    @classmethod
    def of_sizes(cls, spark: SparkSession, sizes: Mapping[int, int]) -> HotKeys:
        """Build from a mapping of hot key hashes to row counts."""
        max_key_rows = settings.get_max_join_key_rows(spark)
        max_salts = most_parts(spark)
        return cls(
            {
                key: min(math.ceil(size / max_key_rows), max_salts)
                for key, size in sizes.items()
            }
        )

    @classmethod
    def _heaviest(cls, counts: DataFrame) -> HotKeys:
        spark = counts.sparkSession
        hot_counts = counts.where(
            F.col("count") > settings.get_max_join_key_rows(spark)
        )
        return cls.of_sizes(
            spark, dict(hot_counts.orderBy(F.desc("count")).take(most_parts(spark)))
        )

    def __bool__(self) -> bool:
        return bool(self.parts)

    def __or__(self, other: HotKeys) -> HotKeys:
        overrides = {
            key: max(n, self.parts.get(key, 1)) for key, n in other.parts.items()
        }
        return HotKeys({**self.parts, **overrides})

    def at_most(self, max_salts: int) -> HotKeys:
        return HotKeys({key: min(n, max_salts) for key, n in self.parts.items()})

    def contain(self, key: Key) -> Column:
        """Return a predicate that is true for rows with a hot key."""
        return F.expr(self._is_hot_sql(key)) if self else F.lit(False)

    # A SQL string passes thousands of literals in one call, and Spark turns them into hash sets.
    def _is_hot_sql(self, key: Key) -> str:
        return _hash_in_sql(key, self.parts)

    def _parts_sql(self, key: Key) -> str:
        """Return SQL for the salt count, rounded up to 3 significant bits for fewer IN lists."""
        hashes_by_num_salts = defaultdict(list)
        for key_hash, num_salts in self.parts.items():
            step = 1 << max(num_salts.bit_length() - 3, 0)
            hashes_by_num_salts[math.ceil(num_salts / step) * step].append(key_hash)
        sorted_groups = sorted(hashes_by_num_salts.items(), reverse=True)
        cases = (
            f"when {_hash_in_sql(key, hashes)} then {num_salts}"
            for num_salts, hashes in sorted_groups
        )
        return f"case {' '.join(cases)} end"


NO_HOT_KEYS = HotKeys()


def skew_join(
    df: DataFrame, lookup_df: DataFrame, key: Key, how: str = "inner"
) -> DataFrame:
    """Run :meth:`HotKeys.join` with the hot keys detected in ``df``, which may be read twice."""
    return HotKeys.for_lookup(df, lookup_df, key).join(df, lookup_df, key, how)


def tiled_join(
    left: DataFrame, right: DataFrame, key: Key, salting: SaltingStrategy | None = None
) -> DataFrame:
    """Run a many-to-many inner join in which both sides may be skewed.

    The cross product of each hot key is split into tiles that run in different tasks. Unless
    ``salting`` is given, both sides are read an extra time to detect hot keys.
    """
    _check_key_types(left, right, key)
    spark = left.sparkSession
    if salting is None:
        left_salting, right_salting = _plan_tiles(
            _count_join_rows_by_key(left, right, key)
        )
    else:
        left_salting = right_salting = salting.at_most(math.isqrt(most_parts(spark)))
    tile_columns = []
    if left_salting:
        left = left_salting.scatter(left, key, "_row")
        right = left_salting.repeat(right, key, "_row")
        tile_columns.append("_row")
    if right_salting:
        left = right_salting.repeat(left, key, "_col")
        right = right_salting.scatter(right, key, "_col")
        tile_columns.append("_col")
    join_columns = [*_key_columns(key), *tile_columns]
    num_partitions = settings.get_fanout_partitions(spark)
    left = left.repartition(num_partitions, *join_columns)
    right = right.repartition(num_partitions, *join_columns)
    return left.join(right.hint("merge"), join_columns).drop(*tile_columns)


def join_pairs(
    left: DataFrame, right: DataFrame, key: Key, salting: SaltingStrategy | None = None
) -> DataFrame:
    """Run :func:`tiled_join` on similar tables, suffixing non-key columns ``_1`` and ``_2``."""
    if left is right and salting is not None:
        return _tiled_self_join(left, key, salting)
    return tiled_join(
        add_column_suffix(left, "_1", key),
        add_column_suffix(right, "_2", key),
        key,
        salting,
    )


def _tiled_self_join(df: DataFrame, key: Key, salting: SaltingStrategy) -> DataFrame:
    """Self-join with identically partitioned sides, so Spark reuses a single shuffle.

    Each tile holds two salt buckets of a hot key and pairs them in both orders.
    """
    spark = df.sparkSession
    join_columns = _key_columns(key)
    if salting:
        salting = salting.at_most(math.isqrt(2 * most_parts(spark)))
        df = salting.repeat(salting.scatter(df, key, "_own"), key, "_other")
        tile_columns = {
            "_row": F.least("_own", "_other"),
            "_col": F.greatest("_own", "_other"),
        }
        df = df.withColumns(tile_columns).drop("_other")
        join_columns = [*join_columns, *tile_columns]
    df = df.repartition(settings.get_fanout_partitions(spark), *join_columns)
    pairs = add_column_suffix(df, "_1", join_columns).join(
        add_column_suffix(df, "_2", join_columns).hint("merge"), join_columns
    )
    if not salting:
        return pairs
    return pairs.where("_own_1 != _own_2 or _row = _col").drop(
        "_row", "_col", "_own_1", "_own_2"
    )


def add_column_suffix(df: DataFrame, suffix: str, exclude: Key = ()) -> DataFrame:
    """Append ``suffix`` to every column name except those in ``exclude``."""
    return df.toDF(
        *(
            name if name in _key_columns(exclude) else name + suffix
            for name in df.columns
        )
    )


def _count_join_rows_by_key(left: DataFrame, right: DataFrame, key: Key) -> DataFrame:
    """Count the left rows (``height``) and right rows (``width``) per key hash."""
    return (
        left.selectExpr(f"{_hash_sql(key)} as key_hash", "1 as height", "0 as width")
        .union(right.selectExpr(_hash_sql(key), "0", "1"))
        .groupBy("key_hash")
        .agg(F.sum("height").alias("height"), F.sum("width").alias("width"))
    )


def _plan_tiles(key_counts: DataFrame) -> tuple[HotKeys, HotKeys]:
    """Choose near-square tiles, which minimize row replication for a given tile count."""
    max_key_rows = settings.get_max_join_key_rows(key_counts.sparkSession)
    max_parts = most_parts(key_counts.sparkSession)
    area = F.expr("(height + 1D) * (width + 1D)")
    hot_counts = key_counts.where(f"greatest(height, width) > {max_key_rows}").orderBy(
        area.desc()
    )
    left_parts, right_parts = {}, {}
    for key_hash, height, width in hot_counts.take(max_parts):
        tile_size = max(max_key_rows, math.sqrt(height * width / max_parts))
        for parts, row_count in ((left_parts, height), (right_parts, width)):
            if row_count > tile_size:
                parts[key_hash] = min(math.ceil(row_count / tile_size), max_parts)
    return HotKeys(left_parts), HotKeys(right_parts)


def _check_key_types(left: DataFrame, right: DataFrame, key: Key) -> None:
    """Reject mismatched join key types, as equal values would be hashed and salted differently."""
    for name in _key_columns(key):
        left_type, right_type = (
            df.schema[name].dataType.simpleString() for df in (left, right)
        )
        if left_type != right_type:
            raise TypeError(
                f"{name} is both {left_type} and {right_type}; give all ids the same type"
            )


def fits_broadcast(df: DataFrame) -> bool:
    """The check that Spark makes itself, against ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return df._jdf.queryExecution().analyzed().stats().sizeInBytes() <= threshold


def most_parts(spark: SparkSession) -> int:
    """Return the salt bucket limit: enough for hashing to spread one key evenly over all tasks."""
    return 8 * settings.get_fanout_partitions(spark)


def row_hash_sql(df: DataFrame) -> str:
    """Return SQL for a deterministic row hash, used to distribute rows.

    A retried task must distribute rows identically, so the hash excludes floating-point columns,
    whose last digits can depend on the order of summation.
    """
    stable_columns = [
        column.name
        for column in df.schema
        if isinstance(column.dataType, AtomicType)
        and not isinstance(column.dataType, DoubleType | FloatType)
    ]
    return _hash_sql(stable_columns)


def _key_columns(key: Key) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def _hash_sql(key: Key) -> str:
    return f"xxhash64({', '.join('`' + name.replace('`', '``') + '`' for name in _key_columns(key))})"


def _hash_in_sql(key: Key, hashes: Iterable[int]) -> str:
    return f"{_hash_sql(key)} in ({', '.join(f'{key_hash}L' for key_hash in hashes)})"


def _explode_key_hashes(keys: Sequence[Key]) -> Column:
    return F.expr(f"explode(array({', '.join(map(_hash_sql, keys))}))").alias(
        "key_hash"
    )
