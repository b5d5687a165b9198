"""A positional inverted index of a corpus, with phrase and proximity search.

The index is a table of *segments*. Each covers a few megabytes of documents and stores the sorted
positions of every term in them. This keeps posting lists short even for the most frequent terms,
and postings are never shuffled during indexing or search.

Phrase search begins with the rarest term. Its positions, minus its offset in the phrase, give the
candidate start positions, which are then filtered by the other terms in ascending frequency order.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemesh.llm.batches import (
    to_single_row_batch,
    run_starts,
    iter_slices,
    sanitise_text,
)
from tastemesh.llm.gap_coding import encode_gaps, decode_gaps
from tastemesh.llm.selection import row_key_columns
from tastemesh.llm.words import TokenizedTexts
from tastemesh.sources.workspace import materialize, write_table

# Every non-alphanumeric ASCII character is a word separator.
SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
WORD_PATTERN = "[^" + "".join(f"\\x{code:02X}" for code in SEPARATORS) + "]+"
# Phrases are broadcast in blocks of about this size. Each block requires one scan of the index.
PHRASE_BLOCK_BYTES = 32 << 20

_SEGMENT_BYTES = 8 << 20
_STARTS_AT_ONCE = 1 << 20


@dataclass(frozen=True)
class PositionalIndex:
    """An index with one row per segment: ``documents, terms, counts, places`` (encoded positions)."""

    segments: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> PositionalIndex:
        return cls(spark.read.parquet(path))

    def documents(self) -> DataFrame:
        """Return ``doc_id, text_hash, row_no, n_words`` per indexed row; ``row_no`` is unique."""
        return self.segments.select(F.inline("documents"))

    def term_counts(self) -> DataFrame:
        """Return ``term, count`` for the whole corpus without reading the postings."""
        segment_counts_df = self.segments.select(
            F.inline(F.arrays_zip("terms", "counts"))
        )
        return segment_counts_df.groupBy(F.col("terms").alias("term")).agg(
            F.sum("counts").alias("count")
        )


def build_positional_index(docs: DataFrame, path: str | None = None) -> PositionalIndex:
    """Index the full text of each document into a new table at ``path`` or a temporary table.

    Only ASCII letters are lowercased. Null and empty texts are indexed with no words, and a very
    long text produces a larger segment. Duplicate rows and rows with a null ``doc_id`` are indexed
    individually, and empty input gives an empty index. Other columns are ignored.
    """
    keyed_df = docs.select(*row_key_columns(), sanitise_text("text").alias("text"))

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                _build_segment(batch[row_slice])
                for row_slice in iter_slices(batch["text"], _SEGMENT_BYTES)
            )

    doc_type = (
        keyed_df.drop("text")
        .withColumn("n_words", F.lit(0).cast("long"))
        .schema.simpleString()
    )
    schema = f"documents array<{doc_type}>, terms array<string>, counts array<int>, places binary"
    segments_df = keyed_df.mapInArrow(index_partition, schema)
    return PositionalIndex(
        write_table(segments_df, path) if path else materialize(segments_df)
    )


def _build_segment(rows: pa.RecordBatch) -> pa.RecordBatch:
    """Build one segment. Positions are numbered across all its documents and grouped by term."""
    tokenized = TokenizedTexts.of(rows["text"], SEPARATORS)
    postings = tokenized.ids.astype(np.int64) << 32 | np.arange(len(tokenized.ids))
    postings.sort()
    documents = rows.drop_columns("text").append_column(
        "n_words", np.diff(tokenized.text_bounds)
    )
    counts = np.bincount(tokenized.ids).astype(np.int32)
    segment = to_single_row_batch(
        documents=documents.to_struct_array(), terms=tokenized.vocabulary, counts=counts
    )
    return segment.append_column("places", [encode_gaps(postings)])


def find_phrases(
    index: PositionalIndex,
    phrases: DataFrame,
    slop: int = 0,
    block_bytes: int = PHRASE_BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id, row_no, phrase, start, end`` for every match of each distinct ``phrase``.

    Positions are word offsets in the document, and ``end`` is exclusive. The phrase's words must
    appear in order, with at most ``slop`` other words between them in total. The shortest match is
    returned for each start position. Matches may overlap. A phrase without words matches nothing.
    """
    if slop < 0:
        raise ValueError("slop must not be negative")
    distinct_df = phrases.select(sanitise_text("phrase").alias("phrase")).distinct()
    distinct_df = materialize(distinct_df.where(F.col("phrase").rlike(WORD_PATTERN)))
    total_bytes = distinct_df.agg(F.sum(F.octet_length("phrase"))).first()[0] or 1
    n_blocks = math.ceil(total_bytes / block_bytes)
    block_id = F.pmod(F.xxhash64("phrase"), F.lit(n_blocks))
    match_dfs = (
        _search(
            index,
            distinct_df.where(block_id == i).toArrow()["phrase"].combine_chunks(),
            slop,
        )
        for i in range(n_blocks)
    )
    return reduce(DataFrame.union, match_dfs)


def _search(index: PositionalIndex, phrases: pa.Array, slop: int) -> DataFrame:
    tokenized = TokenizedTexts.of(phrases, SEPARATORS)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_struct_array():
                segment = _Segment(row)
                for phrase_ids, starts in segment.starts(tokenized, slop):
                    yield segment.matches(tokenized, phrases, phrase_ids, starts, slop)

    id_type = index.documents().schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, row_no long, phrase string, start long, end long"
    return index.segments.mapInArrow(search_partition, schema)


class _Segment:
    """A decoded index row. ``_postings`` holds sorted ``term << 32 | position`` values."""

    def __init__(self, row: pa.StructScalar):
        self._documents = row["documents"].values
        self._terms = row["terms"].values
        self._document_bounds = np.cumsum(
            np.append(0, self._documents.field("n_words"))
        )
        # Append a sentinel term with no postings to represent out-of-vocabulary terms.
        self._counts = np.append(row["counts"].values, 0)
        self._firsts = np.cumsum(self._counts) - self._counts
        positions = decode_gaps(row["places"].as_buffer(), self._document_bounds[-1])
        postings = (
            np.repeat(np.arange(len(self._counts)) << 32, self._counts) | positions
        )
        self._postings = np.append(postings, np.iinfo(np.int64).max)

    def starts(
        self, phrases: TokenizedTexts, slop: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield phrase ids and candidate starts where each term is within ``slop`` of its offset."""
        terms = self._terms_of(phrases)
        phrase_offsets = phrases.text_bounds[:-1]
        lengths = np.diff(phrases.text_bounds)
        min_counts = np.minimum.reduceat(self._counts[terms], phrase_offsets)
        candidate_ids = np.flatnonzero(min_counts)
        cumulative_cost = np.cumsum(
            min_counts[candidate_ids] * (slop + 1) + lengths[candidate_ids]
        )
        for phrase_ids in np.split(
            candidate_ids, run_starts(cumulative_cost // _STARTS_AT_ONCE)
        )[1:]:
            phrase_idx, term_offsets = _ragged_indices(lengths[phrase_ids])
            batch_terms = terms[phrase_offsets[phrase_ids][phrase_idx] + term_offsets]
            order = np.argsort(phrase_idx << 32 | self._counts[batch_terms])
            matched_idx, starts = self._intersect(
                batch_terms[order], term_offsets[order], lengths[phrase_ids], slop
            )
            yield phrase_ids[matched_idx], starts

    def _intersect(
        self, terms: np.ndarray, offsets: np.ndarray, lengths: np.ndarray, slop: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Intersect the posting lists of each phrase, whose ``terms`` must be sorted rarest first."""
        phrase_offsets = np.cumsum(lengths) - lengths
        phrase_idx, posting_idx = _ragged_indices(self._counts[terms[phrase_offsets]])
        anchors = (
            self._postings[
                self._firsts[terms[phrase_offsets]][phrase_idx] + posting_idx
            ]
            & 0xFFFFFFFF
        )
        starts = np.maximum(
            (anchors - offsets[phrase_offsets][phrase_idx])[:, None]
            - np.arange(slop + 1),
            0,
        )
        candidates = np.sort(phrase_idx[:, None] << 32 | starts, axis=None)
        phrase_idx, starts = np.divmod(candidates[run_starts(candidates)], 1 << 32)
        for rank in range(1, lengths.max()):
            term_idx = phrase_offsets[phrase_idx] + np.minimum(
                rank, lengths[phrase_idx] - 1
            )
            min_positions = starts + offsets[term_idx]
            within_slop = (
                self._next(terms[term_idx], min_positions) <= min_positions + slop
            )
            phrase_idx = phrase_idx[within_slop]
            starts = starts[within_slop]
        return phrase_idx, starts

    def matches(
        self,
        phrases: TokenizedTexts,
        texts: pa.Array,
        phrase: np.ndarray,
        start: np.ndarray,
        slop: int,
    ) -> pa.RecordBatch:
        """Return the candidates from :meth:`starts` whose words occur in order in one document."""
        terms = self._terms_of(phrases)
        phrase_offsets = phrases.text_bounds[phrase]
        lengths = phrases.text_bounds[phrase + 1] - phrase_offsets
        doc_idx = np.searchsorted(self._document_bounds, start, side="right") - 1
        max_end = np.minimum(start + lengths + slop, self._document_bounds[doc_idx + 1])
        end = start
        for offset in range(lengths.max(initial=0)):
            next_positions = self._next(
                terms[phrase_offsets + np.minimum(offset, lengths - 1)], end
            )
            end = np.where(
                offset < lengths, np.minimum(next_positions, max_end) + 1, end
            )
        is_match = (end <= max_end) & (
            self._next(terms[phrase_offsets], start) == start
        )
        matched_docs = self._documents.take(doc_idx[is_match])
        doc_starts = self._document_bounds[doc_idx[is_match]]
        key_columns = {name: matched_docs.field(name) for name in ("doc_id", "row_no")}
        span_columns = {
            "start": start[is_match] - doc_starts,
            "end": end[is_match] - doc_starts,
        }
        return pa.record_batch(
            key_columns | {"phrase": texts.take(phrase[is_match])} | span_columns
        )

    def _terms_of(self, phrases: TokenizedTexts) -> np.ndarray:
        term_ids = pc.index_in(phrases.vocabulary, self._terms).fill_null(
            len(self._terms)
        )
        return term_ids.to_numpy()[phrases.ids]

    def _next(self, terms: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Find each term's next occurrence at or after its position; past the segment end if none."""
        base_keys = terms.astype(np.int64) << 32
        return (
            self._postings[np.searchsorted(self._postings, base_keys + positions)]
            - base_keys
        )


def _ragged_indices(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's list index and offset in that list, for lists of the given lengths."""
    list_idx = np.repeat(np.arange(len(lengths)), lengths)
    return list_idx, np.arange(len(list_idx)) - (np.cumsum(lengths) - lengths)[list_idx]
