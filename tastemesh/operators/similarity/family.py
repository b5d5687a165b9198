"""Prepare a family of sets for similarity search and compute the exact similarity of given pairs.

Sets are always represented as ``set_id, member`` rows and never collected into arrays, so there
is no limit on set size.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemesh.concurrency import run_concurrently
from tastemesh.functions.sketches import (
    BITMAP_WORDS,
    FINGERPRINT_WORDS,
    Banding,
    fingerprint,
    jaccard,
    merge_words,
    minhash,
    parity_bitmap,
)
from tastemesh.operators.narrowing import bloom_prefilter
from tastemesh.operators.similarity.copies import (
    IDENTITY_COLUMNS,
    SET_PAIR,
    DuplicateSets,
    canonical_pair_columns,
)
from tastemesh.operators.skew import NO_HOT_KEYS, HotKeys, add_column_suffix, tiled_join
from tastemesh.sources.workspace import materialize

SIZED_PAIR = [*SET_PAIR, "size_1", "size_2"]
SMALLER_FIRST = "size_1 < size_2 or size_1 = size_2 and set_id_1 < set_id_2"


def build_set_edges(
    rows: DataFrame, set_column: str = "business_id", member_column: str = "user_id"
) -> DataFrame:
    """Return the distinct, non-null ``set_id, member`` rows in evenly sized range partitions."""
    edges = rows.select(set_column, member_column).toDF("set_id", "member").dropna()
    return edges.repartitionByRange("set_id", "member").distinct()


def store_edges(edges: DataFrame) -> DataFrame:
    """Materialize edges sorted by set, so that ids compress well on disk and in later shuffles."""
    return materialize(edges.sortWithinPartitions("set_id"), compact=True)


def sketch_sets(
    edges: DataFrame, banding: Banding | None = None, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Compute ``set_id, size, bitmap, fingerprint``, plus ``signature`` if a banding is given.

    Computing signatures takes an extra scan of the edges unless ``hot_keys`` is provided.
    """
    aggregations = [
        F.count("*").alias("size"),
        parity_bitmap("member_hash").alias("bitmap"),
        fingerprint("member").alias("fingerprint"),
    ]

    def aggregate_sketches(df: DataFrame) -> DataFrame:
        return (
            df.withColumn("member_hash", F.xxhash64("member"))
            .groupBy("set_id")
            .agg(*aggregations)
        )

    if not banding:
        return aggregate_sketches(edges)
    aggregations.append(
        minhash("member_hash", banding.num_hashes, banding.seed).alias("signature")
    )
    # A partial signature is 20 times the size of an edge, so only hot sets use partial aggregation.
    hot_keys = HotKeys.of(edges, "set_id") if hot_keys is None else hot_keys
    regular = aggregate_sketches(
        NO_HOT_KEYS.cluster(edges.where(~hot_keys.contain("set_id")), "set_id")
    )
    return (
        regular.union(aggregate_sketches(edges.where(hot_keys.contain("set_id"))))
        if hot_keys
        else regular
    )


def with_band_buckets(sketches: DataFrame, banding: Banding | None) -> DataFrame:
    """Replace ``signature``, if present, with the smaller ``band_buckets`` that a search needs."""
    if "signature" not in sketches.columns:
        return sketches
    return sketches.withColumn("band_buckets", banding.buckets("signature")).drop(
        "signature"
    )


def merge_sketches(stored: DataFrame, added: DataFrame) -> DataFrame:
    """Merge sketches of newly ``added`` members into the ``stored`` sketches of the same sets."""
    merge_exprs = {
        "size": F.col("size") + F.col("size_old"),
        "bitmap": merge_words("bitmap", "bitmap_old", BITMAP_WORDS),
        "fingerprint": merge_words("fingerprint", "fingerprint_old", FINGERPRINT_WORDS),
    }
    if "signature" in added.columns:
        merge_exprs["signature"] = F.zip_with(
            "signature", "signature_old", lambda a, b: F.least(a, b)
        )
    is_new = F.col("size_old").isNull()
    return added.join(
        add_column_suffix(stored, "_old", "set_id"), "set_id", "left"
    ).select(
        "set_id",
        *(
            F.when(is_new, F.col(name)).otherwise(expr).alias(name)
            for name, expr in merge_exprs.items()
        ),
    )


@dataclass(frozen=True)
class SetFamily:
    """A collection of sets prepared for similarity search.

    Attributes:
        edges: materialized ``set_id, member`` rows.
        sets: one sketch per set to search. If a boolean ``focus`` column is present, the search
            is limited to pairs in which at least one set is flagged.
        copies: the duplicate sets, which are searched through a representative.
        hot: the ids of the largest sets, handled as hot keys.
    """

    edges: DataFrame
    sets: DataFrame
    copies: DuplicateSets
    hot: HotKeys

    @classmethod
    def of(
        cls,
        edges: DataFrame,
        banding: Banding | None = None,
        min_size: int = 1,
        signatures: bool = True,
    ) -> SetFamily:
        """Build a family from :func:`build_set_edges` output, dropping sets below ``min_size``.

        If ``signatures`` is false, :func:`with_band_buckets` is applied before materializing.
        """
        edges = store_edges(edges)
        sets = sketch_sets(edges, banding).where(F.col("size") >= min_size)
        return cls.of_stored(
            edges, materialize(sets if signatures else with_band_buckets(sets, banding))
        )

    @classmethod
    def of_stored(cls, edges: DataFrame, sketches: DataFrame) -> SetFamily:
        """Build a family from edges and sketches that are already materialized."""
        identity_columns = (
            [*IDENTITY_COLUMNS, "focus"]
            if "focus" in sketches.columns
            else IDENTITY_COLUMNS
        )
        duplicates, hot_keys = run_concurrently(
            edges.sparkSession,
            lambda: DuplicateSets.find(sketches, edges, identity_columns),
            lambda: HotKeys.of_counts(sketches, "size", "set_id"),
        )
        return cls(edges, duplicates.thin(sketches, "set_id"), duplicates, hot_keys)

    @property
    def focused(self) -> bool:
        return "focus" in self.sets.columns

    @property
    def outlines(self) -> DataFrame:
        """The narrow projection of ``sets`` that is carried through the candidate joins."""
        return self.sets.drop("fingerprint", "signature", "band_buckets")

    def verify(self, candidates: DataFrame, threshold: float) -> DataFrame:
        """Count the shared members of each candidate pair, then apply :meth:`similar_among`.

        ``candidates`` must be distinct and include both set sizes.
        """
        overlap_counts = count_shared_members(
            materialize(candidates), self.edges, tiles=self.hot
        )
        return self.similar_among(overlap_counts, threshold)

    def similar_among(self, overlap_counts: DataFrame, threshold: float) -> DataFrame:
        """Return ``set_id_1, set_id_2, shared, similarity`` for pairs that meet the threshold.

        The input must include both set sizes. The result uses representative ids and includes a
        self-pair for each duplicate group.
        """
        similar_pairs = (
            overlap_counts.withColumns(
                {"similarity": jaccard(F.col("shared")), **canonical_pair_columns()}
            )
            .where(F.col("similarity") >= threshold)
            .select(*SET_PAIR, "shared", "similarity")
        )
        self_pairs = self.copies.inner_pairs(
            self.sets.where("focus") if self.focused else self.sets
        )
        return similar_pairs.union(self_pairs.select(*SET_PAIR, "size", F.lit(1.0)))


def count_shared_members(
    pairs: DataFrame, edges: DataFrame, tiles: HotKeys | None = None
) -> DataFrame:
    """Add the ``shared`` member count to materialized, distinct pairs that include both set sizes.

    Each member of the smaller set is looked up in the larger one, so the cost of a pair depends
    only on its smaller set. If ``tiles`` is omitted, hot keys are computed first.
    """
    first_is_smaller = F.col("size_1") <= F.col("size_2")
    smaller_id = F.when(first_is_smaller, F.col("set_id_1")).otherwise(
        F.col("set_id_2")
    )
    larger_id = F.when(first_is_smaller, F.col("set_id_2")).otherwise(F.col("set_id_1"))
    smaller_edges, larger_edges = (
        bloom_prefilter(edges, pairs.select(set_id.alias("set_id")), "set_id")
        for set_id in (smaller_id, larger_id)
    )
    keyed_pairs = pairs.select(*SIZED_PAIR, smaller_id.alias("set_id"))
    return (
        tiled_join(keyed_pairs, smaller_edges, "set_id", tiles)
        .withColumn("set_id", larger_id)
        .join(
            larger_edges.withColumn("found", F.lit(True)), ["member", "set_id"], "left"
        )
        .groupBy(*SIZED_PAIR)
        .agg(F.count("found").alias("shared"))
    )


def check_threshold(threshold: float) -> None:
    if not 0 < threshold <= 1:
        raise ValueError(f"threshold must be above 0 and at most 1, not {threshold}")


def rename_pair_ids(pairs: DataFrame, set_column: str) -> DataFrame:
    """Rename the pair id columns to ``<set_column>_1`` and ``<set_column>_2``."""
    return pairs.withColumnsRenamed(
        {f"set_id_{side}": f"{set_column}_{side}" for side in "12"}
    )


def join_sets_to_pairs(pairs: DataFrame, sets: DataFrame, set_column: str) -> DataFrame:
    """Deduplicate pairs and join both sets' columns, dropping pairs with an unknown set."""
    pairs = (
        pairs.select(f"{set_column}_1", f"{set_column}_2").toDF(*SET_PAIR).distinct()
    )
    hot_keys = HotKeys.of(pairs, *SET_PAIR)
    for suffix in ("_1", "_2"):
        pairs = hot_keys.join(pairs, add_column_suffix(sets, suffix), f"set_id{suffix}")
    return pairs


def verify_jaccard(
    pairs: DataFrame,
    rows: DataFrame,
    threshold: float = 0.5,
    set_column: str = "business_id",
    member_column: str = "user_id",
) -> DataFrame:
    """Compute exact ``shared, total, similarity, is_similar`` for pairs whose sets both exist."""
    edges = store_edges(build_set_edges(rows, set_column, member_column))
    sizes = edges.groupBy("set_id").agg(F.count("*").alias("size"))
    sized_pairs = materialize(join_sets_to_pairs(pairs, sizes, set_column))
    similarity = jaccard(F.col("shared"))
    verified = count_shared_members(sized_pairs, edges).select(
        *SET_PAIR,
        "shared",
        F.expr("size_1 + size_2 - shared as total"),
        similarity.alias("similarity"),
        (similarity >= threshold).alias("is_similar"),
    )
    return rename_pair_ids(verified, set_column)
