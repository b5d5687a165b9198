"""Map-side prefilters that drop non-matching rows before a join shuffles them."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemesh.operators.skew import fits_broadcast

# A key sets one bit per word of its block. At this load the false positive rate is about 1 in 300.
_WORD_COLUMNS = [f"_word_{n}" for n in range(4)]
_KEYS_PER_BLOCK = 16
_MAX_BLOOM_BLOCKS = 1 << 19


def bloom_prefilter(df: DataFrame, keys_df: DataFrame, *join_keys: str) -> DataFrame:
    """Keep rows whose key may be in ``keys_df``. An exact join must follow to drop false positives.

    ``keys_df`` is scanned twice to build a broadcast Bloom filter of at most 16 MB. The false
    positive rate increases beyond eight million keys.
    """
    if not _should_prefilter(df, keys_df, join_keys):
        return df
    if fits_broadcast(keys_df):
        matched = df.join(
            F.broadcast(keys_df.select(*join_keys)), list(join_keys), "left_semi"
        )
        return matched.select(*df.columns)
    bloom, block_matches, all_bits_set = _build_bloom_filter(keys_df, join_keys)
    return df.join(bloom, block_matches & all_bits_set, "left_semi")


def with_bloom_flag(
    df: DataFrame, keys_df: DataFrame, flag_column: str, *join_keys: str
) -> DataFrame:
    """Add a boolean ``flag_column`` that is false only if the row's key is not in ``keys_df``."""
    if not _should_prefilter(df, keys_df, join_keys):
        return df.withColumn(flag_column, F.lit(True))
    bloom, block_matches, all_bits_set = _build_bloom_filter(keys_df, join_keys)
    flag = F.coalesce(all_bits_set, F.lit(False)).alias(flag_column)
    return df.join(bloom, block_matches, "left").select(*df.columns, flag)


def _should_prefilter(
    df: DataFrame, keys_df: DataFrame, join_keys: Sequence[str]
) -> bool:
    # Key types must match because equal values of different types hash differently.
    return (
        not fits_broadcast(df)
        and df.select(*join_keys).dtypes == keys_df.select(*join_keys).dtypes
    )


def _build_bloom_filter(
    keys_df: DataFrame, join_keys: Sequence[str]
) -> tuple[DataFrame, Column, Column]:
    """Return the filter's blocks, the join condition for a row's block, and the membership test."""
    block_count = F.lit(min(keys_df.count() // _KEYS_PER_BLOCK + 1, _MAX_BLOOM_BLOCKS))
    block, masks = _get_block_and_masks(F.col("_hash"), block_count)
    bloom = (
        keys_df.select(F.xxhash64(*join_keys).alias("_hash"))
        .groupBy(block.alias("_cell"))
        .agg(*(F.bit_or(mask).alias(word) for word, mask in zip(_WORD_COLUMNS, masks)))
    )
    block, masks = _get_block_and_masks(F.xxhash64(*join_keys), block_count)
    bit_checks = (
        F.col(word).bitwiseAND(mask) != 0 for word, mask in zip(_WORD_COLUMNS, masks)
    )
    return F.broadcast(bloom), block == F.col("_cell"), reduce(and_, bit_checks)


def _get_block_and_masks(
    key_hash: Column, block_count: Column
) -> tuple[Column, list[Column]]:
    """Return the block index for a hash and a single-bit mask for each word in that block."""
    bit_offsets = (
        F.shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(len(_WORD_COLUMNS))
    )
    masks = [
        F.call_function("shiftleft", F.expr("1L"), offset) for offset in bit_offsets
    ]
    return F.pmod(F.shiftright(key_hash, 6 * len(_WORD_COLUMNS)), block_count), masks
