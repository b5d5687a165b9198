"""Tests for token alignment against a brute-force reference using tokenizers and SentencePiece."""

import hashlib
import random
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tastemesh.llm import queries, token_alignment
from tastemesh.llm.bpe import bytes_to_unicode, tokenizer_file
from tastemesh.llm.gap_coding import encode_gaps, decode_gaps
from tastemesh.llm.pieces import PieceCodec, PieceModel
from tastemesh.llm.token_alignment import align_corpus, group_digests
from tests.llm.corpus import (
    DOCS_SCHEMA,
    documents,
    generate_text,
    read_table_rows,
    write_tables,
)
from tests.support import assert_same_rows, create_df, collect_tuples

EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        " ",
        "  ",
        "a",
        "a ",
        " a",
        "a  b   c ",
        "\n",
        "a \n b\t\tc \t d",
        "\x00 \x7f",
    ),
    *(
        "naïve café",
        "日本語のテキスト",
        "👩‍👩‍👧 🙂🙂",
        "a\xa0b 　 c",
        "low▁line",
        "▁",
        "�",
    ),
    *("<s> </s> <unk> <0x41> <|endoftext|>", "don't they'll 1234567 3.14", "x" * 3_000),
]


@pytest.fixture(scope="module")
def model():
    return PieceModel.from_file(tokenizer_file("piece_bpe_32k.model"))


@pytest.fixture(scope="module")
def processor(model):
    return SentencePieceProcessor(model_proto=model.definition)


@pytest.fixture(scope="module")
def codec(model):
    return PieceCodec(model.definition)


@pytest.fixture(scope="module")
def align(processor):
    """Return a function that computes alignment groups and links from both full-text encodings."""
    tokenizer = Tokenizer.from_file(str(tokenizer_file("byte_bpe_50k.json")))
    tokenizer.encode_special_tokens = True
    char_to_byte = {char: byte for byte, char in bytes_to_unicode().items()}

    def get_piece_bytes(piece_id):
        piece = processor.id_to_piece(piece_id)
        is_byte = len(piece) == 6 and piece.startswith("<0x")
        return (
            bytes([int(piece[3:5], 16)])
            if is_byte
            else piece.replace("▁", " ").encode()
        )

    def align_text(text):
        prefixed_text = f" {text}"
        encoded = tokenizer.encode(prefixed_text, add_special_tokens=False)
        ids = encoded.ids, processor.encode(text or "")
        a_tokens = [bytes(map(char_to_byte.get, token)) for token in encoded.tokens]
        tokens = a_tokens, [get_piece_bytes(piece_id) for piece_id in ids[1]]
        if not text or any(b"".join(side) != prefixed_text.encode() for side in tokens):
            return [], []
        byte_to_token = (
            [i for i, token in enumerate(side) for _ in token] for side in tokens
        )
        links = [(ids[0][a], ids[1][b]) for a, b in set(zip(*byte_to_token))]
        end_offsets = (accumulate(map(len, side), initial=0) for side in tokens)
        a_ends, b_ends = (
            {end: count for count, end in enumerate(side)} for side in end_offsets
        )
        boundaries = sorted(a_ends.keys() & b_ends.keys())
        return [
            (ids[0][a_ends[start] : a_ends[end]], ids[1][b_ends[start] : b_ends[end]])
            for start, end in zip(boundaries, boundaries[1:])
        ], links

    return align_text


def brute_force(rows, align):
    """Return the expected document rows, including alignment groups, and token-pair rows."""
    alignments = [align(text) for _, text in rows]
    counts = Counter(link for _, links in alignments for link in links)
    max_counts = Counter()
    for (_, b), count in counts.items():
        max_counts[b] = max(max_counts[b], count)
    doc_rows = [
        (
            doc_id,
            *(sum(len(group[side]) for group in groups) for side in (0, 1)),
            len(groups),
            len(links),
            sum(counts[link] == max_counts[link[1]] for link in links),
            sum(counts[link] for link in links),
            groups,
        )
        for (doc_id, _), (groups, links) in zip(rows, alignments)
    ]
    return doc_rows, [
        (*pair, count, count == max_counts[pair[1]]) for pair, count in counts.items()
    ]


def with_digests(doc_rows):
    def hash_groups(groups):
        serialized = (
            "|".join(",".join(map(str, side)) for side in group) for group in groups
        )
        return (
            hashlib.sha256(";".join(serialized).encode()).hexdigest() if groups else ""
        )

    return [(*row[:-1], hash_groups(row[-1])) for row in doc_rows]


def make_edge_case_rows():
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(n, 60, 400) for n in range(40)),
        *["Copied text."] * 30,
    ]
    random.Random(0).shuffle(texts)
    return [
        *enumerate(texts),
        *[(None, "no id")] * 2,
        (3, "same id"),
        (7, generate_text(1, 30_000)),
    ]


def test_groups_and_counts_match_brute_force(
    strained, vocabulary, model, align, monkeypatch
):
    monkeypatch.setattr(token_alignment, "_BLOCK_BYTES", 2_000)
    rows = make_edge_case_rows()
    docs_df = create_df(
        strained,
        [(*row, 1, "x") for row in rows],
        f"{DOCS_SCHEMA}, copies int, key string",
    )
    result = align_corpus(docs_df, vocabulary, model)
    expected_docs, expected_pairs = brute_force(rows, align)
    actual_docs = [
        (*row[:-1], [*map(tuple, row.groups)]) for row in result.documents.collect()
    ]
    assert_same_rows(actual_docs, expected_docs)
    assert_same_rows(collect_tuples(result.pairs), expected_pairs)


def test_query_matches_brute_force_on_edge_cases(spark, align, tmp_path):
    data_dir = write_tables(
        spark, tmp_path, documents=(make_edge_case_rows(), DOCS_SCHEMA)
    )
    expected = with_digests(brute_force(make_edge_case_rows(), align)[0])
    assert_same_rows(
        collect_tuples(queries.token_alignments(spark, data_dir)), expected
    )


def test_query_matches_brute_force_on_corpus(spark, corpus_dir, align):
    expected_docs, _ = brute_force(
        read_table_rows(corpus_dir, "documents", "doc_id", "text"), align
    )
    assert_same_rows(
        collect_tuples(queries.token_alignments(spark, corpus_dir)),
        with_digests(expected_docs),
    )


@pytest.mark.parametrize("texts", [[], [None, "", "▁"]])
def test_corpus_without_tokens_has_no_pairs(spark, vocabulary, model, texts):
    result = align_corpus(documents(spark, texts), vocabulary, model, group_digests)
    assert sorted(collect_tuples(result.documents)) == [
        (n, *[0] * 6, "") for n in range(len(texts))
    ]
    assert result.pairs.count() == 0


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text(" \t\nab.é語▁") | st.text(), max_size=5))
def test_per_word_encoding_matches_full_text_encoding(codec, processor, texts):
    prefixed_texts = pa.array([f" {text}" for text in texts], pa.string())
    assert codec.encode(prefixed_texts).to_pylist() == [
        processor.encode(text) for text in texts
    ]


@settings(max_examples=50, deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(0, 2**32 - 1)))
def test_gap_encoding_round_trips_unsorted_values(values):
    assert (
        decode_gaps(encode_gaps(np.array(values, np.int64)), len(values)).tolist()
        == values
    )
