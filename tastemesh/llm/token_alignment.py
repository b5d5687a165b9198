"""Align the tokens of two tokenizers for cross-tokenizer distillation.

Both tokenize the same bytes: the text with a leading space. A *group* ends at each shared token
boundary, and a *link* is two tokens whose byte ranges overlap. Counting links by token id pair
across a corpus yields a mapping between the two vocabularies.

The corpus is shuffled on the full text, so each distinct text is tokenized and aligned once and
its links are weighted by its frequency. Links are stored in blocks, as indices into each block's
dictionary of id pairs. Only those dictionaries are joined with the corpus-wide counts, so links
are never exploded into rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tastemesh.llm.batches import (
    flatten_bytes,
    to_single_row_batch,
    iter_slices,
    sanitise_text,
)
from tastemesh.llm.bpe import ByteBpe, Codec
from tastemesh.llm.gap_coding import encode_gaps, decode_gaps
from tastemesh.llm.pieces import PieceCodec, PieceModel
from tastemesh.operators.skew import skew_join
from tastemesh.sources.workspace import materialize

_BLOCK_BYTES = 2 << 20
_IDS = pa.list_(pa.int32())
_GROUPS = pa.list_(pa.struct({"a": _IDS, "b": _IDS}))
_SIZES = ("n_a", "n_b", "n_groups", "n_links")
_MEASURES = (*_SIZES, "n_best", "count_sum")

Summary = Callable[[pa.ListArray], pa.Array]


@dataclass(frozen=True)
class CorpusAlignment:
    """The result of :func:`align_corpus`.

    Attributes:
        documents: one row per input row, with ``doc_id``; the token, group and link counts ``n_a,
            n_b, n_groups, n_links``; ``n_best``, the number of links whose pair has ``is_best``
            set; ``count_sum``, the sum of its links' corpus-wide pair counts; and ``groups``, each
            holding the token ids ``a`` and ``b``.
        pairs: ``a_id, b_id, count, is_best`` for every linked id pair. ``is_best`` marks the pairs
            with the highest count for their ``b_id``, including ties.
    """

    documents: DataFrame
    pairs: DataFrame


def align_corpus(
    docs: DataFrame, a: ByteBpe, b: PieceModel, summary: Summary = lambda groups: groups
) -> CorpusAlignment:
    """Align each text in full and count the linked token id pairs across all rows.

    The groups are several times larger than the text. Pass a ``summary`` function such as
    :func:`group_digests` to store a compact representation instead.

    A text has no tokens if it is null or empty, or fails to round-trip through either tokenizer.
    Special token strings are treated as plain text. Duplicate rows are all counted and returned,
    regardless of ``doc_id``, and empty input gives empty results. Columns other than ``doc_id``
    and ``text`` are ignored.
    """
    texts = docs.select("doc_id", sanitise_text("text").alias("text"))
    text_counts = texts.groupBy("text").agg(F.count("*").alias("copies"))
    blocks = materialize(
        _align_blocks(text_counts.withColumn("key", _text_key()), a, b, summary)
    )
    block_pairs = blocks.select("block", F.posexplode("pairs").alias("place", "pair"))
    block_pairs = block_pairs.select("block", "place", "pair.*")
    pair_counts = block_pairs.groupBy("a_id", "b_id").agg(
        F.sum("weight").alias("count")
    )
    # Each window partition is bounded by the vocabulary size of tokenizer ``a``.
    max_count = F.max("count").over(Window.partitionBy("b_id"))
    pairs = materialize(pair_counts.withColumn("is_best", F.col("count") == max_count))

    # A pair appears at most once per block, so this join is not skewed.
    totals = block_pairs.join(pairs, ["a_id", "b_id"]).groupBy("block")
    totals = totals.agg(
        F.collect_list(F.struct("place", "count", "is_best")).alias("totals")
    )
    metrics = materialize(
        _compute_text_metrics(blocks.drop("pairs").join(totals, "block", "left"))
    )
    doc_keys = materialize(texts.select("doc_id", _text_key().alias("key")))
    documents = skew_join(doc_keys, metrics, "key").select(
        "doc_id", *_MEASURES, "groups"
    )
    return CorpusAlignment(documents, pairs)


def _text_key() -> Column:
    return F.unhex(F.sha2("text", 256))


@dataclass(frozen=True)
class _Alignment:
    """The alignment of a batch of texts: groups, ``sizes`` by name, and each link's token ids."""

    groups: pa.ListArray
    sizes: dict[str, np.ndarray]
    linked_a: np.ndarray
    linked_b: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, *codecs: Codec | PieceCodec) -> _Alignment:
        prefixed = pc.binary_replace_slice(texts.cast(pa.binary()), 0, 0, " ")
        encoded = [codec.encode(prefixed) for codec in codecs]
        is_valid = pc.not_equal(texts, "")
        for codec, ids in zip(codecs, encoded):
            is_valid = pc.and_(is_valid, pc.equal(codec.decode(ids), prefixed))
        valid_indices = pc.if_else(is_valid, np.arange(len(texts)), None)
        encoded = [ids.take(valid_indices) for ids in encoded]
        flat_ids = [ids.values.to_numpy() for ids in encoded]

        # Each span between adjacent token boundaries overlaps one token per side, forming a link.
        token_ends = [
            np.cumsum(codec.sizes(ids)) for codec, ids in zip(codecs, flat_ids)
        ]
        end_flags = np.zeros(token_ends[0].max(initial=0) + 1, np.uint8)
        for side, ends in enumerate(token_ends):
            end_flags[ends] |= 1 << side
        link_flags = end_flags[end_flags > 0]
        members, token_indices = [], []
        for side, ends in enumerate(token_ends):
            group_ends = np.flatnonzero(np.append(True, end_flags[ends] == 3)).astype(
                np.int32
            )
            members.append(pa.ListArray.from_arrays(group_ends, flat_ids[side]))
            is_token_end = link_flags >> side & 1
            token_indices.append(np.cumsum(is_token_end, dtype=np.int32) - is_token_end)

        a_bounds, b_bounds = (ids.offsets.to_numpy() for ids in encoded)
        group_bounds = np.searchsorted(members[0].offsets.to_numpy(), a_bounds).astype(
            np.int32
        )
        all_bounds = (
            a_bounds,
            b_bounds,
            group_bounds,
            np.searchsorted(token_indices[0], a_bounds),
        )
        return cls(
            pa.ListArray.from_arrays(
                group_bounds, pa.StructArray.from_arrays(members, ["a", "b"])
            ),
            {
                name: np.diff(bounds).astype(np.int64)
                for name, bounds in zip(_SIZES, all_bounds)
            },
            *(ids[indices] for ids, indices in zip(flat_ids, token_indices)),
        )

    def tally(self, text_counts: np.ndarray) -> tuple[pa.StructArray, bytes]:
        """Return the weighted distinct pairs and each text's links as gap-encoded pair indices."""
        encoded = pa.array(
            self.linked_a.astype(np.int64) << 32 | self.linked_b
        ).dictionary_encode()
        pair_keys = encoded.dictionary.to_numpy()
        indices = encoded.indices.to_numpy()
        weights = np.zeros(len(pair_keys), np.int64)
        np.add.at(weights, indices, np.repeat(text_counts, self.sizes["n_links"]))
        ids = (pair_keys >> 32).astype(np.int32), pair_keys.astype(np.int32)
        # Frequent pairs appear early and get low indices, so a text's sorted indices have small gaps.
        link_keys = (
            np.repeat(np.arange(len(text_counts)) << 32, self.sizes["n_links"])
            | indices
        )
        link_keys.sort()
        pairs = pa.StructArray.from_arrays([*ids, weights], ["a_id", "b_id", "weight"])
        return pairs, encode_gaps(link_keys)


def _align_blocks(
    text_counts: DataFrame, a: ByteBpe, b: PieceModel, summary: Summary
) -> DataFrame:
    """Align distinct texts into one ``block, texts, pairs, links`` row per few megabytes."""
    codec_getters = [tokenizer.shared(text_counts.sparkSession) for tokenizer in (a, b)]

    def build_block(batch: pa.RecordBatch) -> pa.RecordBatch:
        alignment = _Alignment.of(
            batch["text"], *(get_codec() for get_codec in codec_getters)
        )
        pairs, links = alignment.tally(batch["copies"].to_numpy())
        columns = {
            "key": batch["key"],
            **alignment.sizes,
            "groups": summary(alignment.groups),
        }
        texts = pa.record_batch(columns).to_struct_array()
        return to_single_row_batch(texts=texts, pairs=pairs).append_column(
            "links", [links]
        )

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                build_block(batch[s]) for s in iter_slices(batch["text"], _BLOCK_BYTES)
            )

    groups_type = from_arrow_type(summary(pa.array([], _GROUPS)).type).simpleString()
    size_fields = ", ".join(f"{name}: long" for name in _SIZES)
    schema = (
        f"texts array<struct<key: binary, {size_fields}, groups: {groups_type}>>,"
        " pairs array<struct<a_id: int, b_id: int, weight: long>>, links binary"
    )
    return text_counts.mapInArrow(align, schema).withColumn(
        "block", F.monotonically_increasing_id()
    )


def _compute_text_metrics(blocks: DataFrame) -> DataFrame:
    """Return one row of metrics per text, given blocks with their corpus-wide pair ``totals``."""

    def sum_over_links(
        totals: pa.Array | None, links: pa.Buffer, n_links: np.ndarray
    ) -> list[dict]:
        sums = np.zeros((2, len(n_links)), object)
        if totals:
            order = np.argsort(totals.field("place").to_numpy())
            pair_indices = order[decode_gaps(links, n_links.sum())]
            is_best, counts = (
                np.asarray(totals.field(name)) for name in ("is_best", "count")
            )
            # Fall back to Python integers if a sum could silently overflow int64.
            sum_dtype = (
                np.int64 if int(counts.max()) * int(n_links.max()) < 2**63 else object
            )
            starts = (np.cumsum(n_links) - n_links)[n_links > 0]
            for row, values in zip(sums, (is_best.astype(np.int64), counts)):
                row[n_links > 0] = np.add.reduceat(
                    values[pair_indices], starts, dtype=sum_dtype
                )
        return [
            {"n_best": n_best, "count_sum": count_sum} for n_best, count_sum in sums.T
        ]

    @F.arrow_udf("array<struct<n_best: long, count_sum: long>>")
    def compute_link_sums(
        totals: pa.Array, links: pa.Array, n_links: pa.Array
    ) -> pa.Array:
        sums = [
            sum_over_links(
                block_totals.values, block_links.as_buffer(), sizes.values.to_numpy()
            )
            for block_totals, block_links, sizes in zip(totals, links, n_links)
        ]
        return pa.array(
            sums, pa.list_(pa.struct({"n_best": pa.int64(), "count_sum": pa.int64()}))
        )

    sums_col = compute_link_sums("totals", "links", F.col("texts.n_links")).alias(
        "sums"
    )
    metrics = blocks.select("texts", sums_col).select(
        F.inline_outer(F.arrays_zip("texts", "sums"))
    )
    return metrics.select("texts.*", "sums.*")


def group_digests(groups: pa.ListArray) -> pa.Array:
    """Return the SHA-256 of each text's groups, serialized as ``a1,a2|b1;a3|b2,b3``.

    A text with no groups yields ``""``.
    """
    flat_groups = groups.flatten()
    sides = flat_groups.field("a"), flat_groups.field("b")
    a_bounds, b_bounds = (
        np.cumsum(np.append(0, side.value_lengths())) for side in sides
    )
    # Encode each id together with its trailing delimiter; the last id of a text has none.
    delimiters = (",", "|", ";", "")
    codes = np.empty(a_bounds[-1] + b_bounds[-1], np.int32)
    for side, bounds, shifts in zip(
        sides, (a_bounds, b_bounds), (b_bounds[:-1], a_bounds[1:])
    ):
        positions = np.arange(bounds[-1]) + np.repeat(shifts, np.diff(bounds))
        codes[positions] = side.flatten().to_numpy() * len(delimiters)
    group_bounds = a_bounds + b_bounds
    group_counts = groups.value_lengths().to_numpy()
    text_bounds = group_bounds[np.cumsum(np.append(0, group_counts))]
    codes[a_bounds[1:] + b_bounds[:-1] - 1] += delimiters.index("|")
    codes[group_bounds[1:] - 1] += delimiters.index(";")
    codes[text_bounds[1:][group_counts > 0] - 1] += delimiters.index(
        ""
    ) - delimiters.index(";")

    token_ids, delimiter_indices = np.divmod(
        np.arange(codes.max(initial=0) + 1), len(delimiters)
    )
    parts = pa.array(token_ids).cast(pa.string()), pa.array(delimiters).take(
        delimiter_indices
    )
    data, byte_offsets = flatten_bytes(
        pc.binary_join_element_wise(*parts, "").take(codes)
    )
    text_offsets = byte_offsets[text_bounds].tolist()
    buffers = (data[start:end] for start, end in zip(text_offsets, text_offsets[1:]))
    return pa.array(
        [hashlib.sha256(buf).hexdigest() if len(buf) else "" for buf in buffers], "str"
    )
