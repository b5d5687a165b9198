"""Test that phrase mining matches brute-force counts regardless of the sampled candidates."""

import logging
import random
import re
from collections import Counter

import pytest

from tastemesh.llm import phrase_counting, queries, queries_sql
from tastemesh.llm.collocations import (
    Sampling,
    frequent_phrases,
    score_collocations,
    top_collocations,
)
from tastemesh.llm.phrase_counting import CandidateFilter, PhraseScan
from tests.llm.corpus import generate_text, run_sql
from tests.support import assert_same_rows, create_df, collect_tuples

TEXTS_SCHEMA = "lang string, text string"
PHRASES_SCHEMA = "lang string, phrase string, count long"


def frequent(rows, min_count):
    counts = Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        for clause in re.split("[.,;:!?\n-\r]", lowered):
            words = re.findall("[^ \t]+", clause)
            for start in range(len(words)):
                ends = range(start, min(start + 5, len(words)) + 1)
                counts.update((lang, " ".join(words[start:end])) for end in ends)
    return {key: count for key, count in counts.items() if count >= min_count}


def rank_phrases(counts, k, percent):
    for lang in {lang for lang, _ in counts}:
        lang_counts, rows = {
            phrase: count
            for (phrase_lang, phrase), count in counts.items()
            if phrase_lang == lang
        }, []
        for phrase, count in lang_counts.items():
            words = phrase.split(" ")
            containing_phrases = (
                other
                for other in lang_counts
                if other != phrase and f" {phrase} " in f" {other} "
            )
            if len(words) > 1 and not any(
                100 * lang_counts[other] >= percent * count
                for other in containing_phrases
            ):
                split_points = range(1, len(words))
                split_counts = [
                    (lang_counts[" ".join(words[:i])], lang_counts[" ".join(words[i:])])
                    for i in split_points
                ]
                scores = [
                    1000 * count * lang_counts[""] // (left * right)
                    for left, right in split_counts
                ]
                min_score_counts = split_counts[scores.index(min(scores))]
                rows.append(
                    (
                        lang,
                        phrase,
                        count,
                        *min_score_counts,
                        lang_counts[""],
                        min(scores),
                    )
                )
        rows.sort(key=lambda row: (-row[-1], -row[2], row[1].encode()))
        yield from ((*row, rank) for rank, row in enumerate(rows[:k], 1))


def make_edge_case_rows():
    rng = random.Random(0)
    separators = [" ", " ", " ", " ", "\t", "  ", ". ", ",", "\n", "\r", "?"]
    words = ["a", "B", "b", "É", "é", "x\xa0y", "🙂", "～", "it's", "\x00"]
    rows = [
        (
            lang,
            "".join(
                rng.choice(words) + rng.choice(separators)
                for _ in range(rng.randint(0, 60))
            ),
        )
        for lang in rng.choices(
            ["en", "de", None, "und", "", "a\nb"], [9, 3, 1, 1, 1, 1], k=200
        )
    ]
    rows += [("en", None), ("fr", ""), ("fr", "..."), ("en", "la " * 40)]
    rows += [("de", "zum Glück")] * 9
    return [
        *rows,
        ("en", "Only one text has these six.\n" * 12),
        ("es", generate_text(1, 20_000, 40)),
    ]


@pytest.mark.parametrize(
    "sampling",
    [
        Sampling(),
        Sampling(0.5, margin=-3),
        Sampling(0.5, margin=-3, max_filter_bytes=64),
    ],
    ids=["default", "too few proposals", "crowded filter"],
)
def test_frequent_phrases_match_brute_force(strained, monkeypatch, sampling):
    monkeypatch.setattr(phrase_counting, "_SLICE_BYTES", 1_500)
    monkeypatch.setattr(phrase_counting, "_RECORDS_PER_MERGE", 100)
    docs_df = create_df(
        strained,
        [(*row, 1) for row in make_edge_case_rows()],
        f"{TEXTS_SCHEMA}, phrase int",
    )
    expected = [
        (*key, count) for key, count in frequent(make_edge_case_rows(), 6).items()
    ]
    assert_same_rows(
        collect_tuples(frequent_phrases(docs_df, 6, sampling=sampling)), expected
    )


@pytest.mark.parametrize("share, expansions", [(1.0, 0), (1e-9, 4)])
def test_each_negative_border_failure_adds_a_pass(spark, caplog, share, expansions):
    rows = [("en", "one two three four five six. other words")] * 3 + [
        ("en", "two three")
    ]
    with caplog.at_level(logging.INFO, "tastemesh.llm.collocations"):
        result_df = frequent_phrases(
            create_df(spark, rows, TEXTS_SCHEMA), 3, sampling=Sampling(share)
        )
    assert sum("border failed" in message for message in caplog.messages) == expansions
    assert {row[:2]: row[2] for row in result_df.collect()} == frequent(rows, 3)


def test_scan_counts_only_candidates_and_negative_border(spark):
    candidates_df = create_df(
        spark,
        [("en", phrase, 1) for phrase in ("a", "b", "a b", "b a")],
        PHRASES_SCHEMA,
    )
    texts_df = create_df(spark, [("en", "a b a b b c a"), ("de", "a b")], TEXTS_SCHEMA)
    rows = (
        PhraseScan(5, CandidateFilter.of(candidates_df, 1 << 16))
        .frequent(texts_df, 0, 1)
        .collect()
    )
    assert {row.phrase for row in rows if row.lang == "de"} == {"", "a", "b"}
    assert {row.phrase: row["count"] for row in rows if row.lang == "en"} == {
        **{"": 7, "a": 3, "b": 3, "a b": 2, "b a": 1},
        **{"c": 1, "b b": 1, "a b a": 1, "b a b": 1},
    }


@pytest.mark.parametrize("k, percent", [(2_000, 100), (7, 30)])
def test_scores_and_ranks_match_brute_force(strained, k, percent):
    counts = frequent(make_edge_case_rows()[:-1], 4)
    phrases_df = create_df(
        strained, [(*key, count) for key, count in counts.items()], PHRASES_SCHEMA
    )
    assert_same_rows(
        collect_tuples(top_collocations(phrases_df, k, percent)),
        rank_phrases(counts, k, percent),
    )


def test_scores_are_exact_beyond_64_bits(spark):
    counts = {"": 10**16 + 1, "a": 3 * 10**12 + 1, "b": 10**13 - 1, "a b": 10**12 + 7}
    scored_df = score_collocations(
        create_df(spark, [("en", *item) for item in counts.items()], PHRASES_SCHEMA)
    )
    assert scored_df.first().score == 1000 * counts["a b"] * counts[""] // (
        counts["a"] * counts["b"]
    )


@pytest.mark.parametrize("rows", [[], [(None, None)] * 30])
def test_corpus_without_words_has_no_collocations(spark, rows):
    assert (
        top_collocations(
            frequent_phrases(create_df(spark, rows, TEXTS_SCHEMA)), 2_000
        ).count()
        == 0
    )


def test_query_matches_reference_sql(spark, corpus_dir):
    expected = run_sql(corpus_dir, queries_sql.STRONGEST_COLLOCATIONS_SQL)
    assert expected
    assert_same_rows(
        collect_tuples(queries.strongest_collocations(spark, corpus_dir)), expected
    )
