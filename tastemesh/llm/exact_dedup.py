"""Exact deduplication using content-defined chunking.

Each text is chunked and represented by a manifest (the ``recipe`` column): its ordered chunk IDs.
Chunk fingerprints are counted first. A text containing a fingerprint that occurs only once is
unique and needs no verification. Only the chunks of the remaining texts are shuffled, in rows of
bounded size with map-side aggregation, to verify that each ID maps to a single byte string.
Manifests are compared afterwards, so equality never relies on a hash alone and shuffle volume
scales with the amount of duplicated data.
"""

from __future__ import annotations

import hashlib
import re
from dataclasses import dataclass

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemesh.llm.batches import row_wise_udf
from tastemesh.llm.selection import (
    mark_canonical_rows,
    row_key_columns,
    select_canonical_documents,
    filter_by_row_keys,
)
from tastemesh.operators.skew import skew_join
from tastemesh.sources.workspace import materialize

_WHITESPACE_TO_SPACE = bytes.maketrans(b"\t\n\v\f\r", b"     ")
_REPEATED_SPACES = re.compile(b"  +")
_WINDOW = 8
# Fibonacci hashing multiplier: 2**64 divided by the golden ratio.
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class ChunkingConfig:
    """Chunk sizes in bytes and fingerprint width in bits. These do not affect the result."""

    shortest: int = 512
    anchor_spacing: int = 2_048
    longest: int = 16_384
    fingerprint_bits: int = 63

    def chunks(self, data: bytes) -> list[bytes]:
        """Split after each 8-byte window that hashes below a threshold, subject to size limits."""
        if len(data) <= max(self.shortest, _WINDOW):
            return [data]
        windows = np.ndarray(len(data) - _WINDOW, "<u8", data, strides=(1,))
        anchors = (
            np.flatnonzero(windows * _MULTIPLIER < 2**64 // self.anchor_spacing)
            + _WINDOW
        )
        boundaries = [0]
        for anchor in [*anchors.tolist(), len(data)]:
            boundaries.extend(
                range(boundaries[-1] + self.longest, anchor, self.longest)
            )
            if anchor - boundaries[-1] >= self.shortest or anchor == len(data):
                boundaries.append(anchor)
        return [data[start:end] for start, end in zip(boundaries, boundaries[1:])]

    def fingerprint(self, chunk: bytes) -> int:
        return xxhash.xxh3_64_intdigest(chunk) >> (64 - self.fingerprint_bits)


def exact_duplicates(
    docs: DataFrame, chunking: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Group exact duplicates, returning ``doc_id, keep_id, group_size, kept, text_sha256`` per row.

    Texts are compared after collapsing each run of ASCII whitespace to a single space; null is
    treated as empty. Exactly one row per group is kept, even among identical rows: one with the
    smallest ``doc_id``, nulls last. Columns other than ``doc_id`` and ``text`` are ignored. Texts
    are never truncated, and empty input returns no rows.
    """
    return _mark_duplicates(docs, chunking).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def drop_exact_duplicates(
    docs: DataFrame, chunking: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Return the rows kept by :func:`exact_duplicates`, unchanged."""
    return select_canonical_documents(docs, _mark_duplicates(docs, chunking))


def _mark_duplicates(docs: DataFrame, chunking: ChunkingConfig) -> DataFrame:
    manifests = materialize(_build_manifests(docs, chunking))
    candidates = filter_by_row_keys(
        docs.select("doc_id", "text"),
        materialize(_find_duplicate_candidates(manifests)),
    )
    chunks = _split_into_chunks(candidates, chunking)
    if not (collisions := materialize(_find_collisions(chunks))).isEmpty():
        manifests = materialize(_resolve_collisions(manifests, chunks, collisions))
    return mark_canonical_rows(manifests, "recipe")


def _normalise(text: bytes | None) -> bytes:
    return _REPEATED_SPACES.sub(b" ", (text or b"").translate(_WHITESPACE_TO_SPACE))


def _build_manifests(docs: DataFrame, chunking: ChunkingConfig) -> DataFrame:
    """Compute each row's ``text_sha256`` and manifest (``recipe``), with fingerprints as chunk IDs."""

    def build_manifest(text: bytes | None) -> tuple[str, list[int]]:
        data = _normalise(text)
        return hashlib.sha256(data).hexdigest(), [
            *map(chunking.fingerprint, chunking.chunks(data))
        ]

    manifest_udf = row_wise_udf(
        build_manifest, "text_sha256 string, recipe array<long>"
    )
    manifests = docs.select(
        *row_key_columns(), manifest_udf(F.col("text").cast("binary")).alias("found")
    )
    return manifests.select("*", "found.*").drop("found")


def _find_duplicate_candidates(manifests: DataFrame) -> DataFrame:
    """Return the keys of possible duplicates: rows whose fingerprints all occur more than once."""
    occurrences = manifests.select("row_no", F.explode("recipe").alias("fingerprint"))
    counts = occurrences.groupBy("fingerprint").agg(
        F.expr("count(*) uses"), F.expr("min(row_no) row_no")
    )
    unique_rows = counts.where("uses = 1").select("row_no")
    return manifests.select("doc_id", "text_hash", "row_no").join(
        unique_rows, "row_no", "left_anti"
    )


def _split_into_chunks(docs: DataFrame, chunking: ChunkingConfig) -> DataFrame:
    """Explode each document into one ``text_sha256, position, fingerprint, chunk`` row per chunk."""

    def chunk_text(text: bytes | None) -> tuple[str, list[tuple[int, int, bytes]]]:
        data = _normalise(text)
        chunks = enumerate(chunking.chunks(data))
        parts = [
            (position, chunking.fingerprint(chunk), chunk) for position, chunk in chunks
        ]
        return hashlib.sha256(data).hexdigest(), parts

    parts_schema = (
        "parts array<struct<position: int, fingerprint: long, chunk: binary>>"
    )
    chunks_col = row_wise_udf(chunk_text, f"text_sha256 string, {parts_schema}")(
        F.col("text").cast("binary")
    )
    chunked = docs.select(chunks_col.alias("found"))
    return chunked.select("found.text_sha256", F.inline_outer("found.parts"))


def _find_collisions(chunks: DataFrame) -> DataFrame:
    """Return ``fingerprint, chunk, identifier`` for all but the first chunk of each hash collision.

    Fingerprints are non-negative, so replacement IDs count down from -1.
    """
    distinct_chunks = chunks.groupBy("fingerprint").agg(
        F.collect_set("chunk").alias("chunks")
    )
    extra_chunks = F.slice(F.array_sort("chunks"), 2, F.size("chunks"))
    collisions = distinct_chunks.where(F.size("chunks") > 1)
    collisions = collisions.select(
        "fingerprint", F.explode(extra_chunks).alias("chunk")
    )
    return collisions.withColumn("identifier", -1 - F.monotonically_increasing_id())


def _resolve_collisions(
    manifests: DataFrame, chunks: DataFrame, collisions: DataFrame
) -> DataFrame:
    """Replace colliding fingerprints in the manifests with the unique IDs from ``collisions``."""
    occurrences = skew_join(chunks, collisions, ["fingerprint", "chunk"])
    corrections = occurrences.groupBy("text_sha256").agg(
        F.map_from_entries(F.collect_set(F.struct("position", "identifier"))).alias(
            "corrections"
        )
    )
    corrected = F.transform(
        "recipe",
        lambda fingerprint, i: F.coalesce(
            F.try_element_at("corrections", i), fingerprint
        ),
    )
    joined = skew_join(manifests, materialize(corrections), "text_sha256", "left")
    return joined.withColumn("recipe", corrected).drop("corrections")
