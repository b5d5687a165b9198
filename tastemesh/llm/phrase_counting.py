"""Exact counts of a corpus's candidate phrases and their negative border.

A phrase is counted if it is a single word, or if removing its first word and removing its last word
both give candidates. This covers the candidates themselves and their *negative border*, the minimal
phrases that are not candidates. The border is never enumerated: its members are counted as they
occur in the text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemesh import settings
from tastemesh.llm.batches import run_starts, iter_slices
from tastemesh.llm.words import TokenizedTexts

# Spaces and tabs separate words. Phrases never span punctuation or line breaks.
WORD_SEPARATORS = b" \t"
PHRASE_DELIMITERS = b".,;:!?\n\v\f\r"

_SLICE_BYTES = 4 << 20
_TEXT_BYTES_PER_SHARD = 4 << 20
_RECORDS_PER_MERGE = 2_000_000
_BITS_PER_PHRASE = 16
# The two multipliers of the SplitMix64 finaliser.
_STEP = np.uint64(0xBF58476D1CE4E5B9)
_MIXER = np.uint64(0x94D049BB133111EB)


@dataclass(frozen=True)
class CandidateFilter:
    """A size-bounded Bloom filter of candidate phrases, sent to tasks in place of the full set.

    A false positive only adds a candidate: it costs extra counting but does not affect the result.
    """

    bits: np.ndarray

    @classmethod
    def everything(cls) -> CandidateFilter:
        return cls(~np.zeros(1, np.uint64))

    @classmethod
    def of(cls, phrases: DataFrame, max_bytes: int) -> CandidateFilter:
        """Build a filter from materialized ``lang, phrase`` rows."""
        num_bytes = min(
            max(phrases.count() * _BITS_PER_PHRASE // 8, 1 << 16), max_bytes
        )
        return cls(np.zeros(max(num_bytes // 8, 1), np.uint64)).including(phrases)

    def including(self, phrases: DataFrame) -> CandidateFilter:
        """Return a copy with the ``lang, phrase`` rows added. Only filter cells are collected."""
        num_cells = len(self.bits)

        def compute_positions(lang: str, texts: pa.Array) -> pa.RecordBatch:
            cell, mask = _bloom_positions(
                _phrase_hashes(TokenizedTexts.of(texts, WORD_SEPARATORS), lang),
                num_cells,
            )
            return pa.record_batch({"cell": cell, "mask": mask.view(np.int64)})

        positions = _map_by_language(
            phrases.select("lang", "phrase"), compute_positions, "cell long, mask long"
        )
        cells = positions.groupBy("cell").agg(F.bit_or("mask").alias("mask")).toArrow()
        bits = self.bits.copy()
        bits[cells["cell"].to_numpy()] |= cells["mask"].to_numpy().view(np.uint64)
        return CandidateFilter(bits)

    def hold(self, hashes: np.ndarray) -> np.ndarray:
        cell, mask = _bloom_positions(hashes, len(self.bits))
        return self.bits[cell] & mask == mask

    def __eq__(self, other: object) -> bool:
        return isinstance(other, CandidateFilter) and np.array_equal(
            self.bits, other.bits
        )


def _mix_hashes(hashes: np.ndarray) -> np.ndarray:
    mixed = (hashes ^ hashes >> 31) * _MIXER
    return mixed ^ mixed >> 29


def _bloom_positions(hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each hash's 64-bit filter cell and its three-bit mask in that cell."""
    mixed, one = _mix_hashes(hashes), np.uint64(1)
    mask = one << (mixed & 63) | one << (mixed >> 6 & 63) | one << (mixed >> 12 & 63)
    return ((mixed >> 18) % size).astype(np.int64), mask


def _word_hashes(words: TokenizedTexts, lang: str) -> np.ndarray:
    seed = xxhash.xxh3_64_intdigest(lang.encode())
    word_bytes = words.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64
    ) ^ np.uint64(seed)


def _phrase_hashes(phrases: TokenizedTexts, lang: str) -> np.ndarray:
    """Hash each phrase with the same word-level rolling hash as :class:`PhraseScan`."""
    starts = phrases.text_bounds[:-1]
    lengths = np.diff(phrases.text_bounds)
    word_hashes = _word_hashes(phrases, lang)[phrases.ids]
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(lengths.max(initial=0)):
        has_word = lengths > offset
        hashes[has_word] = (
            hashes[has_word] * _STEP + word_hashes[starts[has_word] + offset]
        )
    return hashes


class _NgramLevel(NamedTuple):
    """N-grams of one length, each a prefix from the previous level (``stem``) plus a ``word``."""

    stem: np.ndarray | None
    word: np.ndarray | None
    hashes: np.ndarray
    new_places: np.ndarray
    new_kinds: np.ndarray


@dataclass(frozen=True)
class PhraseScan:
    """A counting pass over ``lang, text`` rows that skips phrases covered by ``earlier``."""

    max_words: int
    proposed: CandidateFilter
    earlier: CandidateFilter | None = None

    def frequent(self, texts: DataFrame, text_bytes: int, min_count: int) -> DataFrame:
        """Return ``lang, phrase, count`` for phrases that occur at least ``min_count`` times.

        The empty phrase holds the total word count. Counts are pre-aggregated over slices of a few
        megabytes of text and packed by shard for the shuffle, so even the most frequent phrase
        emits only one record per slice.
        """
        spark = texts.sparkSession
        num_shards = max(
            text_bytes // _TEXT_BYTES_PER_SHARD, settings.get_fanout_partitions(spark)
        )

        def count_and_shard(lang: str, text_slice: pa.Array) -> pa.RecordBatch:
            return _shard_counts(
                lang,
                self._tally(
                    TokenizedTexts.of(text_slice, WORD_SEPARATORS, PHRASE_DELIMITERS),
                    lang,
                ),
                num_shards,
            )

        def aggregate_shard(
            key: tuple, batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            frequent_phrases = _merge_shard_counts(batches).filter(
                pc.field("count") >= min_count
            )
            yield from frequent_phrases.append_column(
                "lang", pa.repeat(key[0], len(frequent_phrases))
            ).to_batches()

        packed_schema = "lang string, shard long, phrases string, counts array<int>"
        by_shard = _map_by_language(texts, count_and_shard, packed_schema).groupBy(
            "lang", "shard"
        )
        return by_shard.applyInArrow(
            aggregate_shard, "lang string, phrase string, count long"
        )

    def open_pieces(self, texts: DataFrame) -> DataFrame:
        """Return ``lang, text`` for only the text segments with phrases to count in this pass."""

        def filter_segments(lang: str, text_slice: pa.Array) -> pa.RecordBatch:
            words = TokenizedTexts.of(text_slice, WORD_SEPARATORS, PHRASE_DELIMITERS)
            positions = np.concatenate(
                [level.new_places for level in self._levels(words, lang)]
            )
            segment_idx = np.unique(
                np.searchsorted(words.piece_bounds, positions, side="right") - 1
            )
            ids = pa.ListArray.from_arrays(words.piece_bounds, words.ids).take(
                segment_idx
            )
            segment_words = pa.ListArray.from_arrays(
                ids.offsets, words.vocabulary.take(ids.values)
            )
            segments = pc.binary_join(segment_words, " ")
            return pa.record_batch(
                {"lang": pa.repeat(lang, len(segments)), "text": segments}
            )

        return _map_by_language(texts, filter_segments, "lang string, text string")

    def _levels(self, words: TokenizedTexts, lang: str) -> Iterator[_NgramLevel]:
        """Yield n-grams by length, extending where two candidates start at adjacent positions."""
        is_segment_start = np.zeros(len(words.ids) + 1, bool)
        is_segment_start[words.piece_bounds] = True
        hashes = word_hashes = _word_hashes(words, lang)
        positions = np.arange(len(words.ids), dtype=np.int32)
        ngram_ids = words.ids
        prefix_ids = word_ids = None
        is_counted = np.full(len(positions), self.earlier is not None)
        for length in range(1, self.max_words + 1):
            yield _NgramLevel(
                prefix_ids,
                word_ids,
                hashes,
                positions[~is_counted],
                ngram_ids[~is_counted],
            )
            if length == self.max_words:
                return
            is_candidate = self.proposed.hold(hashes)[ngram_ids]
            if self.earlier is not None:
                is_counted &= self.earlier.hold(hashes)[ngram_ids]
            is_adjacent = (np.diff(positions) == 1) & ~is_segment_start[positions[1:]]
            extend_idx = np.flatnonzero(
                is_candidate[:-1] & is_candidate[1:] & is_adjacent
            )
            positions = positions[extend_idx]
            is_counted = is_counted[extend_idx] & is_counted[extend_idx + 1]
            ngram_keys = (
                ngram_ids[extend_idx].astype(np.int64) << 32
                | words.ids[positions + length]
            )
            encoded = pa.array(ngram_keys).dictionary_encode()
            ngram_ids = encoded.indices.to_numpy()
            ngram_keys = encoded.dictionary.to_numpy()
            prefix_ids = ngram_keys >> 32
            word_ids = ngram_keys & 0xFFFFFFFF
            hashes = hashes[prefix_ids] * _STEP + word_hashes[word_ids]

    def _tally(self, words: TokenizedTexts, lang: str) -> pa.Table:
        """Count the phrases in one slice of texts, returning ``phrase, count, hash``."""
        level_tables, phrases = [], words.vocabulary
        for level in self._levels(words, lang):
            if level.stem is not None:
                parts = phrases.take(level.stem), words.vocabulary.take(level.word)
                phrases = pc.binary_join_element_wise(*parts, " ")
            counts = np.bincount(level.new_kinds, minlength=len(phrases)).astype(
                np.int32
            )
            level_tables.append(
                pa.table({"phrase": phrases, "count": counts, "hash": level.hashes})
            )
        if self.earlier is not None:
            return pa.concat_tables(level_tables).filter(pc.field("count") > 0)
        word_count_row = {"phrase": [""], "count": [len(words.ids)], "hash": [0]}
        return pa.concat_tables(
            [*level_tables, pa.table(word_count_row, level_tables[0].schema)]
        )


def _map_by_language(
    rows: DataFrame, func: Callable[[str, pa.Array], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply ``func`` to single-language slices of ``rows``, whose columns are language and text."""

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch[0].dictionary_encode()
            texts = batch[1]
            lang_ids = langs.indices.to_numpy()
            order = np.argsort(lang_ids, kind="stable")
            for lang, row_idx in zip(
                langs.dictionary, np.split(order, run_starts(lang_ids[order]))[1:]
            ):
                lang_texts = texts.take(row_idx)
                yield from (
                    func(lang.as_py(), lang_texts[row_slice])
                    for row_slice in iter_slices(lang_texts, _SLICE_BYTES)
                )

    return rows.mapInArrow(map_batches, schema)


def _shard_counts(
    lang: str, phrase_counts: pa.Table, num_shards: int
) -> pa.RecordBatch:
    """Pack phrases and their counts into one row per shard.

    Phrases are joined with newlines, which is safe because no phrase contains one.
    """
    shard_ids = (_mix_hashes(phrase_counts["hash"].to_numpy()) % num_shards).astype(
        np.int64
    )
    shard_ids, order = np.divmod(
        np.sort(shard_ids << 32 | np.arange(len(shard_ids))), 1 << 32
    )
    starts = run_starts(shard_ids)
    offsets = np.append(starts, len(order)).astype(np.int32)
    phrases, counts = (
        pa.ListArray.from_arrays(
            offsets, phrase_counts[name].combine_chunks().take(order)
        )
        for name in ("phrase", "count")
    )
    keys = {"lang": pa.repeat(lang, len(starts)), "shard": shard_ids[starts]}
    return pa.record_batch(
        keys | {"phrases": pc.binary_join(phrases, "\n"), "counts": counts}
    )


def _merge_shard_counts(batches: Iterator[pa.RecordBatch]) -> pa.Table:
    """Return a shard's ``phrase, count`` totals, aggregating incrementally to limit memory use."""

    def sum_counts(tables: list[pa.Table]) -> pa.Table:
        by_phrase = pa.concat_tables(tables).group_by("phrase", use_threads=False)
        return by_phrase.aggregate([("count", "sum")]).rename_columns(
            {"count_sum": "count"}
        )

    pending, pending_rows = [], 0
    for batch in batches:
        phrases = pc.split_pattern(batch["phrases"], "\n").flatten()
        counts = batch["counts"].flatten().cast(pa.int64())
        pending.append(pa.table({"phrase": phrases, "count": counts}))
        if (pending_rows := pending_rows + len(phrases)) > _RECORDS_PER_MERGE:
            pending, pending_rows = [sum_counts(pending)], 0
    return sum_counts(pending)
