"""Similarity search using MinHash and LSH banding (Broder 1997; Leskovec et al., chapter 3).

Sets whose signatures match in a whole band become candidates, which are then verified exactly.
The search can have false negatives but no false positives.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tastemesh import settings
from tastemesh.functions.sketches import Banding, may_reach_threshold
from tastemesh.operators.narrowing import bloom_prefilter
from tastemesh.operators.prepare import group_members
from tastemesh.operators.similarity.copies import SET_PAIR, DuplicateSets
from tastemesh.operators.similarity.exact import (
    MemberFrequency,
    prefix_filter_candidates,
)
from tastemesh.operators.similarity.family import (
    SIZED_PAIR,
    SMALLER_FIRST,
    SetFamily,
    join_sets_to_pairs,
    with_band_buckets,
    check_threshold,
    rename_pair_ids,
    build_set_edges,
    sketch_sets,
)
from tastemesh.operators.skew import (
    NO_HOT_KEYS,
    HotKeys,
    skew_join,
    join_pairs,
    tiled_join,
)
from tastemesh.operators.slots import may_be_heavy
from tastemesh.sources.workspace import materialize

DEFAULT_BANDING = Banding()


def minhash_signatures(
    rows: DataFrame,
    banding: Banding = DEFAULT_BANDING,
    set_column: str = "business_id",
    member_column: str = "user_id",
) -> DataFrame:
    """Compute the ``size`` and MinHash ``signature`` of each set."""
    edges = build_set_edges(rows, set_column, member_column)
    sketches = sketch_sets(edges, banding, HotKeys.of(rows, set_column))
    return sketches.select(F.col("set_id").alias(set_column), "size", "signature")


def lsh_bands(signatures: DataFrame, banding: Banding = DEFAULT_BANDING) -> DataFrame:
    """Explode each signature into one row per ``band``, with ``band_values`` and ``band_key``."""
    band_values = F.slice("signature", F.col("band") * banding.rows + 1, banding.rows)
    band_key = (
        F.sort_array("band_values") if banding.sort_band else F.col("band_values")
    )
    return (
        signatures.withColumn(
            "band", F.explode(F.sequence(F.lit(0), F.lit(banding.bands - 1)))
        )
        .withColumn("band_values", band_values)
        .withColumn("band_key", band_key)
        .drop("signature")
    )


def hash_band(values_column: str = "band_key") -> Column:
    """Hash a band and its values to a single long, which is far cheaper to shuffle and sort."""
    return F.xxhash64("band", values_column)


def hash_set_id() -> Column:
    """Hash ``set_id`` to a surrogate key that bucket rows carry instead of the set's columns."""
    return F.xxhash64("set_id").alias("handle")


def lsh_buckets(
    signatures: DataFrame,
    banding: Banding = DEFAULT_BANDING,
    set_column: str = "business_id",
) -> DataFrame:
    """Return ``band, bucket_size, members`` for buckets with two or more sets, for inspection.

    Each bucket must fit in a single row, unlike in :func:`bucket_pages` and the searches below.
    """
    return (
        _colliding_entries(signatures, banding, set_column)
        .groupBy("bucket", "key")
        .agg(F.sort_array(F.collect_list(set_column)).alias("members"))
        .select(
            "key.band", F.size("members").cast("long").alias("bucket_size"), "members"
        )
        .where(F.col("bucket_size") > 1)
    )


def bucket_pages(
    signatures: DataFrame,
    banding: Banding = DEFAULT_BANDING,
    set_column: str = "business_id",
    page_size: int = 1_000,
) -> DataFrame:
    """Return a paginated form of :func:`lsh_buckets` that supports buckets of any size.

    Columns: ``band, band_key, page_no, members, bucket_size``.
    """
    entries = _colliding_entries(signatures, banding, set_column)
    pages = group_members(entries, "key", set_column, page_size=page_size).where(
        "member_count > 1"
    )
    return pages.selectExpr(
        "key.*", "page_no", "members", "member_count as bucket_size"
    )


def _colliding_entries(
    signatures: DataFrame, banding: Banding, set_column: str
) -> DataFrame:
    """Return the signatures' :func:`shared_buckets` entries, with band and values as ``key``."""
    bands = lsh_bands(materialize(signatures), banding)
    key = F.struct("band", "band_key").alias("key")
    return shared_buckets(bands.select(hash_band().alias("bucket"), key, set_column))[0]


def shared_buckets(entries: DataFrame) -> tuple[DataFrame, HotKeys]:
    """Return the entries that share a ``bucket``, with ``bucket_size``, and the hot bucket keys.

    Nearly all entries are in singleton buckets, so the result is small. If a ``focus`` column is
    present, buckets with no flagged entry are also dropped.
    """
    max_bucket_size = settings.get_max_join_key_rows(entries.sparkSession)
    window = Window.partitionBy("bucket")
    has_focus = F.bool_or("focus" if "focus" in entries.columns else F.lit(True))
    bucket_size = F.when(has_focus.over(window), F.count("*").over(window))
    # A window sizes buckets and keeps their entries in one shuffle, but heavy hitters are
    # aggregated separately so that they do not land in a single task.
    is_heavy = may_be_heavy(entries, "bucket")
    if is_heavy is None:
        sized_entries = entries.withColumn("bucket_size", bucket_size)
    else:
        heavy_entries = materialize(entries.where(is_heavy), compact=True)
        sizes = heavy_entries.groupBy("bucket").agg(
            F.when(has_focus, F.count("*")).alias("bucket_size")
        )
        sized_entries = entries.where(~is_heavy).withColumn("bucket_size", bucket_size)
        sized_entries = sized_entries.unionByName(
            skew_join(heavy_entries, sizes.where("bucket_size > 1"), "bucket")
        )
    colliding = materialize(sized_entries.where("bucket_size > 1"), compact=True)
    return colliding, HotKeys.of(
        colliding.where(F.col("bucket_size") > max_bucket_size), "bucket"
    )


def filter_by_probe_buckets(
    sets: DataFrame, probes: DataFrame, banding: Banding
) -> DataFrame:
    """Keep the ``sets`` whose signature matches a signature in ``probes`` in at least one band."""
    bucket = hash_band().alias("bucket")
    probe_buckets = lsh_bands(probes, banding).select(bucket).distinct()
    matches = (
        lsh_bands(sets, banding)
        .select(hash_set_id(), bucket)
        .join(probe_buckets, "bucket", "left_semi")
    )
    return (
        sets.select("*", hash_set_id())
        .join(matches, "handle", "left_semi")
        .drop("handle")
    )


def entry_columns() -> list[Column]:
    """Return the ``bucket, check, set_id`` columns required by :func:`find_band_collisions`."""
    # The band's first value disambiguates rare hash collisions between buckets.
    return [
        hash_band().alias("bucket"),
        F.col("band_key")[0].alias("check"),
        F.col("set_id"),
    ]


def band_entries(bands: DataFrame) -> tuple[DataFrame, HotKeys]:
    """Apply :func:`shared_buckets` to bands to build the input of :func:`find_band_collisions`."""
    return shared_buckets(bands.select(*entry_columns()))


def find_band_collisions(entries: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Return one row per set pair and matching band, smaller ``set_id`` first."""
    matches = join_pairs(entries, entries, "bucket", hot_keys)
    # An equality predicate would make check a join key and add another shuffle.
    return matches.where("set_id_1 < set_id_2 and check_1 ^ check_2 = 0")


def candidate_pairs(
    signatures: DataFrame,
    banding: Banding = DEFAULT_BANDING,
    set_column: str = "business_id",
) -> DataFrame:
    """Return the distinct set pairs that match in any band, with their ``shared_bands`` count."""
    sets = materialize(
        signatures.select(F.col(set_column).alias("set_id"), "signature")
    )
    digests = {f"digest_{n}": F.xxhash64(F.lit(n), "signature") for n in range(2)}
    signature_values = sets.select("set_id", F.posexplode("signature"))
    duplicates = DuplicateSets.find(
        sets.withColumns(digests), signature_values, list(digests)
    )
    inter_group_pairs = (
        find_band_collisions(
            *band_entries(lsh_bands(duplicates.thin(sets, "set_id"), banding))
        )
        .groupBy(*SET_PAIR)
        .agg(F.count("*").cast("int").alias("shared_bands"))
    )
    self_pairs = duplicates.inner_pairs(sets).select(*SET_PAIR, F.lit(banding.bands))
    return rename_pair_ids(
        duplicates.expand(inter_group_pairs.union(self_pairs)), set_column
    )


def probe_index(
    index: DataFrame,
    signatures: DataFrame,
    banding: Banding,
    set_column: str = "business_id",
) -> DataFrame:
    """Look up signatures in a stored :func:`lsh_bands` index.

    Columns: ``probe_id, indexed_id, shared_bands``.
    """
    join_key = ["bucket", "band", "band_key"]
    probes, indexed = (
        bands.withColumn("bucket", hash_band()).select(
            *join_key, F.col(set_column).alias(name)
        )
        for bands, name in (
            (lsh_bands(signatures, banding), "probe_id"),
            (index, "indexed_id"),
        )
    )
    probes = materialize(probes)
    hits = materialize(
        indexed.join(probes.select("bucket").distinct(), "bucket", "left_semi")
    )
    matches_by_pair = tiled_join(probes, hits, join_key).groupBy(
        "probe_id", "indexed_id"
    )
    return matches_by_pair.agg(F.count("*").cast("int").alias("shared_bands"))


def estimate_jaccard(
    pairs: DataFrame, signatures: DataFrame, set_column: str = "business_id"
) -> DataFrame:
    """Compute each pair's Jaccard ``estimate`` as the fraction of matching signature positions."""
    sets = signatures.select(F.col(set_column).alias("set_id"), "signature")
    position_matches = F.zip_with("signature_1", "signature_2", lambda a, b: a == b)
    estimate = F.size(F.array_remove(position_matches, False)) / F.size("signature_1")
    signature_pairs = join_sets_to_pairs(pairs, materialize(sets), set_column)
    return rename_pair_ids(
        signature_pairs.select(*SET_PAIR, estimate.alias("estimate")), set_column
    )


def similar_items(
    rows: DataFrame,
    threshold: float = 0.5,
    banding: Banding = DEFAULT_BANDING,
    set_column: str = "business_id",
    member_column: str = "user_id",
    min_size: int = 1,
) -> DataFrame:
    """Return candidate pairs whose exact ``similarity`` meets the threshold, smaller id first."""
    edges = build_set_edges(rows, set_column, member_column)
    family = SetFamily.of(edges, banding, min_size, signatures=False)
    pairs = family.copies.expand(find_lsh_pairs(family, banding, threshold))
    return rename_pair_ids(pairs.drop("shared"), set_column)


def find_lsh_pairs(family: SetFamily, banding: Banding, threshold: float) -> DataFrame:
    """Return the similar pairs that share a bucket, in the format of :meth:`SetFamily.verify`.

    A very frequent member hashes many small, unrelated sets to the same bucket. These hot buckets
    use prefix filtering instead of a self-join, which finds the same similar pairs.
    """
    check_threshold(threshold)
    bucket = F.explode("band_buckets").alias("bucket")
    focus_columns = ["focus"] if family.focused else []
    colliding, hot_keys = shared_buckets(
        with_band_buckets(family.sets, banding).select(
            bucket, hash_set_id(), *focus_columns
        )
    )
    set_metadata = family.outlines.select("*", hash_set_id())
    entries = colliding.drop("focus").join(set_metadata, "handle").drop("handle")
    is_hot = F.col("bucket_size") > settings.get_max_join_key_rows(entries.sparkSession)
    regular_entries = entries.where(~is_hot)
    candidates = (
        join_pairs(regular_entries, regular_entries, "bucket", NO_HOT_KEYS)
        .where("focus_1 or focus_2" if family.focused else "true")
        .where(SMALLER_FIRST)
        .where(may_reach_threshold(threshold))
        .select(*SIZED_PAIR)
    )
    if hot_keys:
        hot_candidates = _find_hot_bucket_candidates(
            family, entries.where(is_hot), threshold
        )
        candidates = candidates.unionByName(hot_candidates)
    return family.verify(candidates.distinct(), threshold)


def _find_hot_bucket_candidates(
    family: SetFamily, entries: DataFrame, threshold: float
) -> DataFrame:
    """Return prefix filter candidates that share a bucket. A set has at most one bucket per band."""
    buckets = F.collect_list("bucket").alias("buckets")
    sets = materialize(entries.groupBy(*family.outlines.columns).agg(buckets))
    edges = bloom_prefilter(family.edges, sets, "set_id")
    edges = materialize(family.hot.join(edges, sets, "set_id", "left_semi"))
    return prefix_filter_candidates(
        replace(family, sets=sets, edges=edges),
        MemberFrequency.of(edges),
        threshold,
        also="arrays_overlap(buckets_1, buckets_2)",
    )
