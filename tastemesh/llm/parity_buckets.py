"""Pigeonhole similarity join on parity sketches: bucket texts that share a rare block.

Nearly all blocks occur in only one text. These are filtered out in a single shuffle of packed
records, and only shared blocks are expanded into rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tastemesh import settings
from tastemesh.llm.batches import (
    unflatten_bytes,
    flatten_bytes,
    run_starts,
    iter_slices,
)
from tastemesh.llm.parity_sketch import Resemblance, split_words
from tastemesh.operators.skew import HotKeys
from tastemesh.sources.workspace import materialize

_POSTING = np.dtype(
    [
        ("key", "<i8"),
        ("tag", "<i8"),
        ("surplus", "<i4"),
        ("band", "i1"),
        ("shared", "?"),
    ]
)
_SLICE_BYTES = 8 << 20
_SHINGLES_PER_SHARD = 2_000_000


def compute_node_keys(words: list[bytes]) -> tuple[bytes, int]:
    """Return the ``node`` hash shared by all texts with these words, and its 64-bit ``tag``."""
    node = hashlib.sha256(b" ".join(words)).digest()[:16]
    return node, int.from_bytes(node[:8], signed=True)


def candidate_buckets(
    docs: DataFrame, similarity: Resemblance, shingle_count: int
) -> DataFrame:
    """Return ``bucket, tag, votes`` such that any two distinct matching texts share a bucket.

    Each text's most frequent blocks are dropped, which keeps boilerplate from forming buckets.
    Blocks with the same band and minimum tag (``first_holder``) form one bucket, and ``votes``
    counts a text's blocks in that bucket.
    """
    shared_blocks = materialize(_find_shared_blocks(docs, similarity, shingle_count))
    key_stats = materialize(
        shared_blocks.groupBy("key").agg(
            F.count("*").alias("holders"), F.min("tag").alias("first_holder")
        )
    )
    blocks_with_stats = HotKeys.of_counts(key_stats, "holders", "key").join(
        shared_blocks, key_stats, "key"
    )
    frequency_window = Window.partitionBy("tag", "band").orderBy(
        F.desc("holders"), "key"
    )
    rare_blocks = blocks_with_stats.withColumn(
        "rank", F.row_number().over(frequency_window)
    ).where("rank > surplus")
    votes = rare_blocks.groupBy("tag", "band", "first_holder").agg(
        F.count("*").alias("votes")
    )
    return votes.select(
        F.xxhash64("band", "first_holder").alias("bucket"), "tag", "votes"
    )


def _find_shared_blocks(
    docs: DataFrame, similarity: Resemblance, shingle_count: int
) -> DataFrame:
    """Return ``key, tag, surplus, band`` for blocks that occur in more than one distinct text."""
    num_partitions = settings.get_fanout_partitions(docs.sparkSession)
    num_shards = max(shingle_count // _SHINGLES_PER_SHARD, 3 * num_partitions)

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch["text"], _SLICE_BYTES):
                yield _shard_postings(
                    _postings(batch["text"][row_slice].to_pylist(), similarity),
                    num_shards,
                )

    sharded = docs.select(F.col("text").cast("binary")).mapInArrow(
        emit_postings, "shard long, records binary"
    )
    by_shard = sharded.groupBy("shard")
    return by_shard.applyInArrow(
        _filter_shared_keys, "key long, tag long, surplus int, band byte"
    )


def _postings(texts: list[bytes | None], similarity: Resemblance) -> np.ndarray:
    """Build one posting for each block of each distinct text."""
    seen_tags = set()
    key_arrays = []
    posting_templates = []
    for words in filter(None, map(split_words, texts)):
        if (tag := compute_node_keys(words)[1]) not in seen_tags:
            seen_tags.add(tag)
            for band, band_keys, surplus in similarity.block_keys(
                similarity.addresses(words)
            ):
                key_arrays.append(band_keys)
                posting_templates.append((0, tag, surplus, band, False))
    postings = np.repeat(
        np.array(posting_templates, _POSTING), [len(keys) for keys in key_arrays]
    )
    postings["key"] = np.concatenate(key_arrays or [[]])
    return postings


def _shard_postings(postings: np.ndarray, num_shards: int) -> pa.RecordBatch:
    """Partition postings by key and pack them into one binary value per shard.

    A key that repeats within the batch is flagged as shared. One of its postings carries the flag
    to the key's shard, and the rest are salted across all shards to avoid skew. Even the hottest
    key therefore sends only one unsalted posting per batch to its shard.
    """
    _, first_idx, inverse_idx, counts = np.unique(postings["key"], True, True, True)
    postings["shared"] = counts[inverse_idx] > 1
    salt = postings["tag"].copy()
    salt[first_idx] = 0
    shard_ids = ((postings["key"] ^ salt) >> 8) % num_shards
    order = np.argsort(shard_ids, kind="stable")
    starts = run_starts(shard_ids[order])
    offsets = np.append(starts, len(order)) * _POSTING.itemsize
    records = unflatten_bytes(postings.take(order).view(np.uint8), offsets)
    return pa.record_batch({"shard": shard_ids[order[starts]], "records": records})


def _filter_shared_keys(shard: pa.Table) -> pa.Table:
    postings = flatten_bytes(shard["records"].combine_chunks())[0].view(_POSTING)
    postings = postings.take(np.argsort(postings["key"]))
    starts = run_starts(postings["key"])
    run_lengths = np.diff(starts, append=len(postings))
    tag_differs = postings["tag"] != np.repeat(postings["tag"][starts], run_lengths)
    is_shared = np.logical_or.reduceat(tag_differs | postings["shared"], starts)
    postings = postings[np.repeat(is_shared, run_lengths)]
    columns = ["key", "tag", "surplus", "band"]
    table = pa.table({name: postings[name].copy() for name in columns})
    return table.group_by(columns, use_threads=False).aggregate([])
