"""Pack documents into training sequences of bounded length with minimal padding.

Pieces are partitioned into groups of bounded size, and each group is packed with best-fit
decreasing. Nearly full bins are final. The rest are regrouped as single items and packed again,
until no two of them fit together. Bin assignment shuffles only lengths, never tokens.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemesh.llm.batches import unflatten_bytes, iter_slices, sanitise_text
from tastemesh.llm.bpe import SLICE_BYTES, ByteBpe
from tastemesh.sources.workspace import materialize

_ID_BYTES = 4


def cut_pieces(
    docs: DataFrame, tokenizer: ByteBpe, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each text, append ``end_id`` and split into pieces of at most ``capacity`` tokens.

    Returns ``doc_id, piece, start, length, ids``. Only documents longer than ``capacity`` are
    split, and only their first piece may be shorter. ``ids`` holds little-endian unsigned 32-bit
    values. A null or empty text produces just the end token. Every row is treated as a document,
    even if its ``doc_id`` is null or duplicated; other columns are ignored.
    """
    get_codec = tokenizer.shared(docs.sparkSession)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        codec = get_codec()
        for batch in batches:
            for row_slice in iter_slices(batch["text"], SLICE_BYTES):
                ids = codec.encode(batch["text"][row_slice])
                yield _split_into_pieces(
                    batch["doc_id"][row_slice], ids, capacity, end_id
                )

    texts = docs.select(
        F.col("doc_id").cast("long"), sanitise_text("text").alias("text")
    )
    return texts.mapInArrow(
        tokenize_and_split,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def _split_into_pieces(
    doc_ids: pa.Array, ids: pa.ListArray, capacity: int, end_id: int
) -> pa.RecordBatch:
    offsets = ids.offsets.to_numpy().astype(np.int64)
    tokens = np.insert(ids.values.to_numpy().astype("<u4"), offsets[1:], end_id)
    doc_lengths = np.diff(offsets) + 1
    piece_counts = -(-doc_lengths // capacity)
    doc_idx = np.repeat(np.arange(len(piece_counts)), piece_counts)
    piece_idx = (
        np.arange(len(doc_idx)) - (np.cumsum(piece_counts) - piece_counts)[doc_idx]
    )
    end = doc_lengths[doc_idx] - (piece_counts[doc_idx] - 1 - piece_idx) * capacity
    start = np.maximum(end - capacity, 0)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "piece": piece_idx.astype(np.int32),
            "start": start,
            "length": end - start,
            "ids": unflatten_bytes(
                tokens, _ID_BYTES * np.cumsum(np.append(0, end - start))
            ),
        }
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    fill_threshold: float = 0.99,
    group_items: int = 32_768,
) -> DataFrame:
    """Pack rows by ``length``, adding a ``sequence_id`` and a contiguous ``offset`` within it.

    Each task packs about ``group_items`` items at a time. Rows whose length is null, negative or
    over ``capacity`` cannot be packed and get nulls. Duplicate rows are packed separately, empty
    input gives empty output, and existing ``sequence_id`` and ``offset`` columns are replaced.
    """
    # Use a unique row ID as the sequence ID until the row is assigned to a bin.
    rows = pieces.drop("offset").withColumn(
        "sequence_id", F.monotonically_increasing_id()
    )
    rows = materialize(rows)
    is_full = F.col("length") == capacity
    is_short = F.coalesce(F.col("length").between(0, capacity - 1), F.lit(False))
    items = rows.where(is_short).selectExpr(
        "sequence_id as item", "bigint(length) as size"
    )
    assignments = _assign_bins(items, capacity, fill_threshold, group_items)
    packed = (
        rows.where(is_short)
        .alias("piece")
        .join(
            assignments.alias("place"),
            F.col("piece.sequence_id") == F.col("place.item"),
        )
    )
    packed = packed.select(
        "piece.*", "place.offset", F.col("place.bin").alias("sequence_id")
    )
    packed = packed.drop(F.col("piece.sequence_id"))
    full_or_invalid = rows.where(~is_short).withColumns(
        {
            "sequence_id": F.when(is_full, F.col("sequence_id")),
            "offset": F.when(is_full, 0).cast("long"),
        }
    )
    return full_or_invalid.unionByName(packed)


def _assign_bins(
    items: DataFrame, capacity: int, fill_threshold: float, group_items: int
) -> DataFrame:
    """Return ``item, bin, offset`` assignments. Each bin takes the ID of its first item."""

    def pack_group(group: pa.Table) -> pa.Table:
        return _pack_group(group, capacity, fill_threshold * capacity)

    def pack_level(level: DataFrame) -> DataFrame:
        schema = "item long, bin long, offset long, load long, open boolean"
        return materialize(level.groupBy("group").applyInArrow(pack_group, schema))

    num_groups = max(math.ceil(items.count() / group_items), 1)
    levels = [
        pack_level(
            items.withColumn("group", F.pmod(F.xxhash64("item"), F.lit(num_groups)))
        )
    ]
    # Bins can only merge in a group of two or more.
    bins_per_group = max(group_items, 2)
    while num_groups > 1:
        open_bins = levels[-1].where("open").selectExpr("bin as item", "load as size")
        size_counts = dict(sorted(open_bins.groupBy("size").count().collect()))
        smallest_sizes = [
            size for size, count in size_counts.items() for _ in range(min(count, 2))
        ][:2]
        if len(smallest_sizes) < 2 or sum(smallest_sizes) > capacity:
            break
        num_groups = math.ceil(sum(size_counts.values()) / bins_per_group)
        levels.append(
            pack_level(
                _group_bins_by_size(open_bins, size_counts, bins_per_group, len(levels))
            )
        )
    assignments = levels.pop()
    for level in reversed(levels):
        parent_bins = assignments.selectExpr(
            "item as bin", "bin as merged", "offset as base"
        )
        assignments = level.join(parent_bins, "bin", "left").selectExpr(
            "item",
            "coalesce(merged, bin) as bin",
            "offset + zeroifnull(base) as offset",
        )
    return assignments


def _group_bins_by_size(
    bins: DataFrame, size_counts: dict[int, int], bins_per_group: int, seed: int
) -> DataFrame:
    """Assign each bin to a ``group`` of about ``bins_per_group`` bins, in order of ``size``.

    ``size_counts`` holds the number of bins of each size, in ascending size order. The emptiest
    bins are the most likely to fit together, so they share a group. Bins of equal size are
    distributed by hash across the range of ranks for that size.
    """
    tie_counts = np.array(list(size_counts.values()))
    rank_ranges = pa.table(
        {
            "size": list(size_counts),
            "first": np.cumsum(tie_counts) - tie_counts,
            "ties": tie_counts,
        }
    )
    rank_expr = f"first + pmod(xxhash64(item, {seed}), ties)"
    ranked = bins.join(
        F.broadcast(bins.sparkSession.createDataFrame(rank_ranges)), "size"
    )
    return ranked.selectExpr(
        "item", "size", f"({rank_expr}) div {bins_per_group} as group"
    )


def _pack_group(group: pa.Table, capacity: int, load_threshold: float) -> pa.Table:
    """Pack one group, marking the first item of each bin below ``load_threshold`` as ``open``."""
    group = group.sort_by([("size", "descending"), ("item", "ascending")])
    bins, offsets, loads = best_fit(group["size"].to_pylist(), capacity)
    first_idx = np.unique(bins, return_index=True)[1]
    is_open = np.zeros(len(group), bool)
    is_open[first_idx] = loads < load_threshold
    return pa.table(
        {
            "item": group["item"],
            "bin": group["item"].take(first_idx[bins]),
            "offset": offsets,
            "load": loads[bins],
            "open": is_open,
        }
    )


def best_fit(
    sizes: list[int], capacity: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Put each item in the fullest bin it fits; return item bins, item offsets and bin loads."""
    bins_by_free_space: dict[int, list[int]] = defaultdict(list)
    free_space_mask = (
        0  # Bit r is set while some bin has exactly r units of free space.
    )
    bins, offsets, loads = [], [], []
    for size in sizes:
        if fit_mask := free_space_mask >> size:
            free_space = size + (fit_mask & -fit_mask).bit_length() - 1
            bin_idx = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            bin_idx = len(loads)
            loads.append(0)
        bins.append(bin_idx)
        offsets.append(loads[bin_idx])
        loads[bin_idx] += size
        bins_by_free_space[capacity - loads[bin_idx]].append(bin_idx)
        free_space_mask |= 1 << (capacity - loads[bin_idx])
    return np.array(bins), np.array(offsets), np.array(loads)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed pieces into ``sequence_id, length, offsets, doc_ids, ids`` training rows."""
    sorted_pieces = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    assigned = packed.where(F.col("sequence_id").isNotNull())
    return assigned.groupBy("sequence_id").agg(
        F.sum("length").alias("length"),
        sorted_pieces["offset"].alias("offsets"),
        sorted_pieces["doc_id"].alias("doc_ids"),
        F.aggregate(
            sorted_pieces["ids"], F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
    )
