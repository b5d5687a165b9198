"""Test that packing places each token exactly once, without gaps, in a near-minimal number of sequences."""

import math
import random
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from tastemesh.llm import queries
from tastemesh.llm.packing import assemble_sequences, best_fit, cut_pieces, pack_pieces
from tests.llm.corpus import DOCS_SCHEMA, documents, generate_text, read_table_rows
from tests.support import create_df, collect_tuples


def validate_and_count_sequences(rows, capacity):
    """Assert that each sequence is contiguous and within capacity, and return the sequence count."""
    loads = defaultdict(int)
    for row in sorted(rows, key=lambda row: (row.offset, row.length)):
        assert row.offset == loads[row.sequence_id]
        loads[row.sequence_id] += row.length
    assert max(loads.values()) <= capacity
    return len(loads)


def create_lengths_df(spark, lengths):
    return create_df(spark, enumerate(lengths), "item long, length long")


def test_best_fit_matches_brute_force():
    rng = random.Random(3)
    sizes = [rng.randint(1, 50) for _ in range(400)]
    loads = []
    for size in sizes:
        best_load = max((load for load in loads if load + size <= 50), default=0)
        if best_load:
            loads.remove(best_load)
        loads.append(best_load + size)
    assert sorted(best_fit(sizes, 50)[2]) == sorted(loads)


def test_merges_underfull_bins_across_groups(strained):
    rows = pack_pieces(
        create_lengths_df(strained, [1] * 1_000), 1_000, group_items=40
    ).collect()
    assert sorted(row.item for row in rows) == list(range(1_000))
    assert validate_and_count_sequences(rows, 1_000) == 1


def test_mixed_lengths_pack_close_to_lower_bound(strained):
    rng = random.Random(5)
    sizes = [rng.randint(1, 60) for _ in range(6_000)]
    rows = pack_pieces(
        create_lengths_df(strained, sizes), 100, group_items=500
    ).collect()
    assert sorted((row.item, row.length) for row in rows) == list(enumerate(sizes))
    assert validate_and_count_sequences(rows, 100) <= 1.005 * sum(sizes) / 100


def test_preserves_unmergeable_bins(strained):
    rows = pack_pieces(
        create_lengths_df(strained, [60] * 500), 100, group_items=64
    ).collect()
    assert validate_and_count_sequences(rows, 100) == 500


def test_all_underfull_bins_in_a_group_are_merge_candidates(strained):
    # One group holds all pieces of length 60. The other three each have one of length 40 and the rest of length 70.
    groups_df = strained.range(32, numPartitions=1).selectExpr(
        "id", "pmod(xxhash64(id), 4) as group"
    )
    groups = [row.group for row in groups_df.collect()]
    sizes = [
        60 if not g else 40 if groups.index(g) == n else 70
        for n, g in enumerate(groups)
    ]
    rows = pack_pieces(
        create_lengths_df(strained, sizes).coalesce(1), 100, group_items=8
    ).collect()
    assert sorted((row.item, row.length) for row in rows) == list(enumerate(sizes))
    assert validate_and_count_sequences(rows, 100) == 29


def test_invalid_lengths_get_null_sequence_id_and_offset(spark):
    rows = [(length, "old", "old", 1) for length in (None, -1, 11, 10, 0)]
    pieces_df = create_df(
        spark, rows, "length long, offset string, sequence_id string, bin int"
    )
    packed_df = pack_pieces(pieces_df, 10).selectExpr(
        "length", "offset", "sequence_id is null", "bin"
    )
    assert set(collect_tuples(packed_df)) == {
        (None, None, True, 1),
        (-1, None, True, 1),
        (11, None, True, 1),
        (10, 0, False, 1),
        (0, 0, False, 1),
    }


def test_packing_round_trips_tokens_of_edge_case_documents(spark, vocabulary):
    rows = [
        (1, generate_text(1, 20_000)),
        (2, None),
        (3, ""),
        (None, "no id"),
        (4, " a" * 15),
    ]
    rows += [(5, "twice")] * 2
    packed_df = pack_pieces(
        cut_pieces(create_df(spark, rows, DOCS_SCHEMA), vocabulary, 16, end_id=2), 16
    )
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    restored = defaultdict(list)
    expected = defaultdict(list)
    for row in packed_df.orderBy("piece").collect():
        ids = np.frombuffer(sequences[row.sequence_id], "<u4")
        restored[row.doc_id] += ids[row.offset : row.offset + row.length].tolist()
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    for doc_id, text in rows:
        expected[doc_id] += [*tokenizer.encode(text or "").ids, 2]
    assert restored == expected


def test_empty_input_produces_no_sequences(spark):
    pieces_df = queries.token_pieces(documents(spark, []))
    assert pack_pieces(pieces_df, queries.SEQUENCE_TOKENS).count() == 0


def test_query_splits_and_packs_entire_corpus(spark, corpus_dir, vocabulary):
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    expected = []
    for doc_id, text in read_table_rows(corpus_dir, "documents", "doc_id", "text"):
        ids = np.array([*tokenizer.encode(text).ids, 2], "<u4")
        bounds = [0, *range(len(ids) % 1_024 or 1_024, len(ids) + 1, 1_024)]
        for piece, (start, end) in enumerate(zip(bounds, bounds[1:])):
            expected.append(
                (doc_id, piece, start, end - start, zlib.crc32(ids[start:end]))
            )
    rows = queries.packed_sequences(spark, corpus_dir).collect()
    assert rows[0].__fields__[4:] == ["ids_crc32", "sequence_id", "offset"]
    assert sorted(row[:5] for row in rows) == sorted(expected)
    min_sequences = math.ceil(sum(row.length for row in rows) / 1_024)
    assert validate_and_count_sequences(rows, 1_024) <= 1.01 * min_sequences
