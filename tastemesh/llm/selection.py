"""Select a canonical row from each duplicate group and filter the documents accordingly.

Selection runs on a narrow projection. Results are joined back to the documents on a row key of
``doc_id`` and text hash, which distinguishes rows even if an id is null or duplicated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemesh.operators.skew import HotKeys
from tastemesh.sources.workspace import materialize

# Broadcast up to this many 16-byte row keys to avoid shuffling the documents.
MAX_BROADCAST_ROW_KEYS = 1_000_000
_FILTER_CELLS = MAX_BROADCAST_ROW_KEYS


def row_key_columns() -> list[Column]:
    """Return the ``doc_id, text_hash, row_no`` columns that identify a document.

    ``row_no`` is nondeterministic, so materialize these columns before using it.
    """
    return [
        F.col("doc_id"),
        F.xxhash64("text").alias("text_hash"),
        F.monotonically_increasing_id().alias("row_no"),
    ]


def mark_canonical_rows(df: DataFrame, group_by: str) -> DataFrame:
    """Add ``keep_id, group_size, kept`` to a materialized DataFrame with :func:`row_key_columns`.

    Exactly one row per group is kept: one with the smallest ``doc_id``, ordering nulls last.
    A row with a null group key is treated as its own group.
    """
    sort_key = F.struct(F.isnull("doc_id"), "doc_id", "row_no")
    # Null keys never match in the join, but are counted so that null-key skew is also handled.
    groups = materialize(
        df.groupBy(group_by)
        .agg(F.min(sort_key).alias("keeper"), F.count("*").alias("group_size"))
        .where("group_size > 1")
        .selectExpr(
            group_by,
            "keeper.doc_id as keep_id",
            "keeper.row_no as keep_row",
            "group_size",
        )
    )
    output_cols = {
        "keep_id": F.coalesce("keep_id", "doc_id"),
        "group_size": F.coalesce("group_size", F.lit(1)),
        "kept": F.coalesce("keep_row", "row_no") == F.col("row_no"),
    }
    hot_keys = HotKeys.of_counts(groups, "group_size", group_by)
    return (
        hot_keys.join(df, groups, group_by, "left")
        .withColumns(output_cols)
        .drop("keep_row")
    )


def filter_by_row_keys(
    docs: DataFrame, row_keys: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Return the documents matching the materialized ``row_keys``, or the rest with ``left_anti``.

    Above ``MAX_BROADCAST_ROW_KEYS`` keys, a Bloom filter of that size is broadcast instead, and
    only documents that pass it are shuffled. False positives increase as the filter saturates.
    """
    keys = row_keys.select(F.col("doc_id").alias("named_id"), "text_hash")
    text_hash = F.xxhash64(docs["text"])
    key_match = docs["doc_id"].eqNullSafe(keys["named_id"]) & (
        text_hash == keys["text_hash"]
    )
    if row_keys.count() <= MAX_BROADCAST_ROW_KEYS:
        return docs.join(F.broadcast(keys), key_match, how)

    cell, mask = _bloom_positions(F.col("text_hash"))
    bloom = materialize(
        keys.groupBy(cell.alias("cell")).agg(F.bit_or(mask).alias("bits"))
    )
    cell, mask = _bloom_positions(text_hash)
    bloom_match = (cell == bloom["cell"]) & (mask.bitwiseAND(bloom["bits"]) == mask)
    filtered = docs.join(F.broadcast(bloom), bloom_match, "left_semi").join(
        keys, key_match, how
    )
    if how == "left_semi":
        return filtered
    return filtered.union(docs.join(F.broadcast(bloom), bloom_match, "left_anti"))


def _bloom_positions(text_hash: Column) -> tuple[Column, Column]:
    """Return the index of a hash's 64-bit Bloom filter cell and its two-bit mask in that cell."""
    positions = (
        F.shiftright(text_hash, shift).bitwiseAND(63).cast("int") for shift in (0, 6)
    )
    first, second = (
        F.call_function("shiftleft", F.expr("1L"), pos) for pos in positions
    )
    return F.pmod(F.shiftright(text_hash, 12), F.lit(_FILTER_CELLS)), first.bitwiseOR(
        second
    )


def select_canonical_documents(docs: DataFrame, marked_rows: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` kept by :func:`mark_canonical_rows`, with all their columns."""
    # A row key that is both dropped and kept identifies duplicate rows; one must be added back.
    dropped_keys = materialize(
        marked_rows.where("group_size > 1")
        .groupBy("doc_id", "text_hash")
        .agg(
            F.bool_or("kept").alias("also_kept"), F.bool_and("kept").alias("only_kept")
        )
        .where("not only_kept")
    )
    result = filter_by_row_keys(docs, dropped_keys, "left_anti")
    dup_keys = dropped_keys.where("also_kept")
    if dup_keys.isEmpty():
        return result
    return result.unionByName(
        filter_by_row_keys(docs, dup_keys).dropDuplicates(["doc_id", "text"])
    )
