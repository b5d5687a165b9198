"""Test the positional index and benchmark overlap detection against a brute-force phrase search."""

import random
import re
from collections import Counter

import pytest

from tastemesh.llm import positional_index, queries, queries_sql
from tastemesh.llm.decontamination import drop_contaminated, find_contamination
from tastemesh.llm.positional_index import (
    PositionalIndex,
    build_positional_index,
    find_phrases,
)
from tests.llm.corpus import (
    DOCS_SCHEMA,
    documents,
    get_physical_plan,
    generate_text,
    run_sql,
)
from tests.support import assert_same_rows, create_df, collect_tuples

ITEMS_SCHEMA = "item_id long, text string"


def tokenize(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def find_occurrences(words, phrase, slop):
    for start in (pos for pos, word in enumerate(words) if [word] == phrase[:1]):
        remaining = list(phrase)
        for end, word in enumerate(
            words[start : start + len(phrase) + slop], start + 1
        ):
            if word == remaining[0] and not (remaining := remaining[1:]):
                yield start, end
                break


def brute_force(rows, items, ngram_size, slop):
    ngrams = [
        (item_id, item_words[start : start + ngram_size])
        for item_id, item_words in (
            (item_id, tokenize(text)) for item_id, text in items
        )
        for start in range(max(len(item_words) - ngram_size + 1, 1))
    ]
    for doc_id, text in rows:
        words, matched_positions, matched_ids = tokenize(text), set(), set()
        for item_id, ngram in ngrams:
            for start, end in find_occurrences(words, ngram, slop):
                matched_positions.update(range(start, end))
                matched_ids.add(item_id)
        bounds = sorted(matched_positions ^ {pos + 1 for pos in matched_positions})
        yield doc_id, len(words), len(matched_positions), [
            *zip(bounds[::2], bounds[1::2])
        ], sorted(matched_ids - {None})


@pytest.fixture
def small_segments(monkeypatch):
    monkeypatch.setattr(positional_index, "_SEGMENT_BYTES", 700)
    monkeypatch.setattr(positional_index, "_STARTS_AT_ONCE", 300)


@pytest.mark.parametrize("slop", [0, 1, 3])
def test_finds_all_phrase_and_proximity_matches(spark, small_segments, slop):
    rng = random.Random(slop)
    texts = [
        None,
        "",
        "...",
        *(generate_text(n, rng.randint(1, 60), vocabulary=6) for n in range(80)),
    ]
    phrases = {
        generate_text(n, rng.randint(1, 6), vocabulary=7).title()
        for n in range(100, 160)
    }
    phrases_df = create_df(
        spark,
        [(phrase,) for phrase in [*phrases, *phrases, None, "?"]],
        "phrase string",
    )
    index = build_positional_index(documents(spark, texts))
    result_df = find_phrases(index, phrases_df, slop, block_bytes=200).drop("row_no")
    expected = [
        (doc_id, phrase, *span)
        for doc_id, text in enumerate(texts)
        for phrase in phrases
        for span in find_occurrences(tokenize(text), tokenize(phrase), slop)
    ]
    assert_same_rows(collect_tuples(result_df), expected)
    assert "Exchange" not in get_physical_plan(result_df)


def make_edge_case_tables():
    passages = [generate_text(n, 25) for n in range(6)]
    items = [*enumerate(passages, 8), (20, "Short Ünï item"), (21, None), (22, "?!")]
    items += [(8, passages[0]), (30, passages[1]), (None, "an item without any id")]
    items += [(23, "la " * 12), (31, "alone")]
    words = passages[2].split()
    texts = [
        None,
        "",
        "short ünï item",
        "SHORT, Ünï_item!",
        "la " * 9,
        "la " * 40,
        "alone",
    ]
    texts += [
        " ".join(words[:9]),
        " ".join(words[9:18]),
        " ".join([*words[:7], "um", *words[7:14]]),
    ]
    texts += [
        f"{generate_text(n, 30)} {passages[1].upper()} {generate_text(n + 1, 5)}"
        for n in range(50, 90)
    ]
    texts += [
        f"{passages[0]} {passages[3]} x {passages[4]}",
        f"{generate_text(9, 20_000)} {passages[5]}",
    ]
    duplicate_rows = [
        (None, "an item without any id"),
        (900, "alone"),
        (901, "clean"),
    ] * 2
    return [*enumerate(texts), *duplicate_rows, (900, "same id, clean")], items


@pytest.mark.parametrize("slop", [0, 1])
def test_overlaps_match_brute_force(strained, small_segments, slop):
    rows, items = make_edge_case_tables()
    index = build_positional_index(create_df(strained, rows, DOCS_SCHEMA))
    result_df = find_contamination(
        index, create_df(strained, items, ITEMS_SCHEMA), slop=slop
    ).drop("text_hash")
    actual = [
        (*row[:3], [*map(tuple, row.spans)], row.item_ids)
        for row in result_df.collect()
    ]
    assert_same_rows(actual, list(brute_force(rows, items, 10, slop)))


def test_drop_contaminated_preserves_clean_rows_and_all_columns(spark):
    rows, items = make_edge_case_tables()
    docs_df = create_df(
        spark,
        [(*row, 1, "x") for row in rows],
        f"{DOCS_SCHEMA}, row_no int, text_hash string",
    )
    benchmark_df = create_df(
        spark, [(*item, "x") for item in items], f"{ITEMS_SCHEMA}, phrase string"
    )
    hit_counts = [overlap[2] for overlap in brute_force(rows, items, 10, 0)]
    expected = [(*row, 1, "x") for row, n_hit in zip(rows, hit_counts) if not n_hit]
    assert_same_rows(collect_tuples(drop_contaminated(docs_df, benchmark_df)), expected)


def test_saved_index_preserves_term_counts(spark, tmp_path):
    rows, _ = make_edge_case_tables()
    build_positional_index(create_df(spark, rows, DOCS_SCHEMA), f"{tmp_path}/index")
    counts_df = PositionalIndex.load(spark, f"{tmp_path}/index").term_counts()
    assert dict(collect_tuples(counts_df)) == Counter(
        word for _, text in rows for word in tokenize(text)
    )


@pytest.mark.parametrize(
    "texts, items", [([], [(1, "a b")]), (["a b"], []), ([None], [(1, "a")])]
)
def test_empty_input_has_no_overlaps(spark, texts, items):
    index = build_positional_index(documents(spark, texts))
    result_df = find_contamination(index, create_df(spark, items, ITEMS_SCHEMA))
    assert collect_tuples(result_df.select("n_hit", "spans", "item_ids")) == [
        (0, [], [])
    ] * len(texts)


def test_query_matches_reference_sql(spark, corpus_dir):
    expected = run_sql(corpus_dir, queries_sql.BENCHMARK_OVERLAPS_SQL)
    assert any(row[5] for row in expected)
    assert_same_rows(
        collect_tuples(queries.benchmark_overlaps(spark, corpus_dir)), expected
    )
