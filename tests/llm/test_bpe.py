"""Test byte-level BPE against tiktoken and tokenizers, and with encode/decode round trips."""

import base64
import hashlib

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tastemesh.llm import bpe, queries
from tastemesh.llm.batches import iter_slices
from tastemesh.llm.bpe import ByteBpe, Codec, decode_ids, encode_text, tokenizer_file
from tests.llm.corpus import collect_by_id, documents, generate_text, read_table_rows
from tests.support import create_df

PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
RANK_FILES = ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
EDGE_CASE_TEXT = st.text(
    alphabet=" \n\t\r\x0b\x1c\x85\xa0 　'sta1é«—語😀\x00.", max_size=14
)


def load_tiktoken_encoding(name):
    lines = map(bytes.split, tokenizer_file(name).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        name, pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.mark.parametrize("name", RANK_FILES)
def test_batch_encoding_matches_tiktoken_and_round_trips(name, monkeypatch):
    monkeypatch.setattr(bpe, "_KNOWN_BYTES", 2_000)
    codec = Codec(ByteBpe.from_ranks(tokenizer_file(name)))
    reference = load_tiktoken_encoding(name)

    @settings(max_examples=600, deadline=None, database=None, derandomize=True)
    @given(st.lists(EDGE_CASE_TEXT | st.text(max_size=30), max_size=8))
    def check(texts):
        ids = codec.encode(pa.array(["before", *texts], pa.string())[1:])
        assert ids.to_pylist() == [reference.encode_ordinary(text) for text in texts]
        assert codec.decode(ids).to_pylist() == [text.encode() for text in texts]

    check()


def test_ids_and_offsets_match_full_text_tokenization(spark, vocabulary):
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    tokenizer.encode_special_tokens = True
    texts = [
        "",
        "a 😀 語語\n\n it's",
        "<|endoftext|>",
        "x" * 50_000,
        generate_text(1, 60_000),
        "  ",
        "  ",
    ]
    actual = collect_by_id(
        encode_text(documents(spark, texts), vocabulary, offsets=True)
    )
    for doc_id, text in enumerate(texts):
        expected = tokenizer.encode(text, add_special_tokens=False)
        assert actual[doc_id].ids == expected.ids
        assert list(zip(actual[doc_id].starts, actual[doc_id].ends)) == expected.offsets


def test_truncated_utf8_or_unknown_id_decodes_to_replacement_character(
    spark, vocabulary
):
    ids = Codec(vocabulary).encode(pa.array(["a😀"]))[0].as_py()
    id_lists = [ids, ids[:-1], [10**6, None, -1], None, [50_256]]
    decoded_df = decode_ids(
        create_df(spark, enumerate(id_lists), "doc_id long, ids array<int>"), vocabulary
    )
    rows = sorted(decoded_df.collect())
    assert [row.decoded_text for row in rows] == [
        "a😀",
        "a�",
        "���",
        "",
        "<|endoftext|>",
    ]
    assert "a😀".encode().startswith(rows[1].decoded_bytes)


def test_handles_nulls_column_name_collisions_and_empty_input(spark, vocabulary):
    df = create_df(spark, [(None, None, "old")], "doc_id long, text string, ids string")
    assert tuple(encode_text(df, vocabulary, offsets=True).first()) == (
        None,
        None,
        [],
        [],
        [],
    )
    assert (
        decode_ids(encode_text(documents(spark, []), vocabulary), vocabulary).count()
        == 0
    )


def test_rejects_non_byte_level_vocabulary():
    with pytest.raises(ValueError, match="byte-level"):
        ByteBpe.from_json(tokenizer_file("word_bpe_49k.json"))


def test_iter_slices_covers_batch_in_bounded_chunks():
    texts = pa.array(["abc", "", "d" * 20, "ef", "g"])
    assert list(iter_slices(texts, 4)) == [slice(0, 3), slice(3, 4), slice(4, 5)]
    assert list(iter_slices(texts[:0], 4)) == []


def test_query_digests_match_tiktoken(spark, corpus_dir):
    actual = collect_by_id(queries.token_round_trips(spark, corpus_dir))
    rank_file = RANK_FILES[0]
    encode = load_tiktoken_encoding(rank_file).encode_ordinary
    for doc_id, text in read_table_rows(corpus_dir, "documents", "doc_id", "text"):
        ids = encode(text)
        digests = [
            hashlib.sha256(s.encode()).hexdigest()
            for s in (" ".join(map(str, ids)), text)
        ]
        assert tuple(actual.pop(doc_id)) == (doc_id, len(ids), *digests, len(text))
    assert not actual
