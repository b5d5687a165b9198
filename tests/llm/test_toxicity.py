"""Tests for maximal segments against a brute-force reference, and for held-out toxicity accuracy."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tastemesh.llm import queries
from tastemesh.llm.toxicity import (
    _labelled_texts,
    drop_toxic,
    fit_toxicity,
    maximal_segments,
    score_toxicity,
)
from tests.llm import plain_toxicity
from tests.llm.corpus import (
    DOCS_SCHEMA,
    collect_by_id,
    documents,
    generate_text,
    read_table_rows,
    words,
)
from tests.support import create_df, collect_tuples

LABELS_SCHEMA = "doc_id long, toxic int"
# These insults are synthetic.
INSULTS = ["Grumpf", "snarlish", "snarling", "snarler", "zwix"]


def find_max_scoring_segments(scores, shift=0):
    """Find the highest-scoring positive segment (shortest on ties), then recurse on both sides."""
    spans = [(a, b) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)]
    best = max(((sum(scores[a:b]), a - b, a, b) for a, b in spans), default=[0])
    if best[0] <= 0:
        return []
    total, _, a, b = best
    left = find_max_scoring_segments(scores[:a], shift)
    right = find_max_scoring_segments(scores[b:], shift + b)
    return [*left, (shift + a, shift + b, total), *right]


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(-6, 5), max_size=25))
def test_maximal_segments_match_brute_force(scores):
    segments = maximal_segments(np.array(scores, float))
    assert [
        (segment.start, segment.end, segment.score) for segment in segments
    ] == find_max_scoring_segments(scores)


@pytest.fixture(scope="module")
def model(spark):
    rng, texts = random.Random(1), []
    for seed in range(600):
        tokens = words(seed, rng.randint(20, 300), vocabulary=400)
        tokens += rng.choices(INSULTS, k=3 * (seed % 5 == 0))
        texts.append(" ".join(rng.sample(tokens, len(tokens))))
    labels = [(n, int(n % 5 == 0)) for n in range(602)] + [(None, 1), (1, None), (0, 0)]
    return fit_toxicity(
        documents(spark, [*texts, None, ""]), create_df(spark, labels, LABELS_SCHEMA)
    )


def test_detects_toxic_passages_at_both_ends_of_long_text(spark, model):
    clean_text = generate_text(999, 100_000, vocabulary=400)
    texts = [clean_text, f"😀 GRUMPF, zwix! {clean_text} snarled b zwix"]
    rows_by_id = collect_by_id(score_toxicity(documents(spark, texts), model))
    assert rows_by_id[0].toxicity.score < 0.1 and not rows_by_id[0].toxicity.passages
    assert rows_by_id[1].toxicity.score > 0.9
    passages = [
        texts[1][passage.start : passage.end]
        for passage in rows_by_id[1].toxicity.passages
    ]
    assert passages == ["GRUMPF, zwix", "snarled b zwix"]


def test_drops_only_toxic_rows_and_preserves_columns(spark, model):
    rows = [
        (None, None, "a"),
        (1, "", "b"),
        (1, "", "b"),
        (2, "zwix grumpf snarler", "c"),
    ]
    docs_df = create_df(spark, rows, f"{DOCS_SCHEMA}, toxicity string")
    assert collect_tuples(drop_toxic(docs_df, model, 0.7)) == rows[:3]
    assert all(
        0 < row.toxicity.score < 1 for row in score_toxicity(docs_df, model).collect()
    )
    assert score_toxicity(documents(spark, []), model).count() == 0


@pytest.mark.parametrize("labels", [[], [(0, 1)]])
def test_score_defaults_to_half_when_a_class_is_missing(spark, labels):
    docs_df = documents(spark, ["zwix", "calm"])
    scored_df = score_toxicity(
        docs_df, fit_toxicity(docs_df, create_df(spark, labels, LABELS_SCHEMA))
    )
    assert collect_tuples(scored_df.select("toxicity.score")) == [(0.5,), (0.5,)]


def test_fit_raises_when_predictive_terms_exceed_max_terms(spark):
    docs_df = documents(
        spark, [f"{'grumpf zwix' if n % 2 else 'calm'} {n}" for n in range(80)]
    )
    labels_df = create_df(spark, [(n, n % 2) for n in range(80)], LABELS_SCHEMA)
    with pytest.raises(ValueError, match="raise max_terms"):
        fit_toxicity(docs_df, labels_df, max_terms=1)


def test_scores_match_python_reference_model(spark):
    rng, texts = random.Random(2), []
    for seed in range(500):
        tokens = words(seed, rng.randint(10, 40), vocabulary=300)
        tokens += rng.choices(
            INSULTS, k=rng.randint(0, 4) if seed % 5 == 0 else seed % 83 == 1
        )
        texts.append(" ".join(rng.sample(tokens, len(tokens))))
    docs_df = documents(spark, texts)
    labels_df = create_df(
        spark, [(n, int(n % 5 == 0)) for n in range(400)], LABELS_SCHEMA
    )
    reference_scorer = plain_toxicity.fit(
        collect_tuples(_labelled_texts(docs_df, labels_df, 1_000)),
        find_max_scoring_segments,
    )
    test_df = documents(spark, [*texts[400:], "snarled", ""])
    scored_rows = score_toxicity(test_df, fit_toxicity(docs_df, labels_df)).collect()
    assert len({row.toxicity.score for row in scored_rows}) > 10
    for row in scored_rows:
        assert row.toxicity.score == pytest.approx(reference_scorer(row.text), abs=1e-6)


def test_training_examples_deduplicate_only_exact_and_near_duplicates(strained):
    # The footer, texts and duplicates are synthetic.
    footer = " ".join(f"footer{n}" for n in range(60))
    distinct_texts = [
        " ".join([*(f"w{k}x{n}" for n in range(40)), footer]) for k in range(60)
    ]
    near_duplicates = [
        " ".join([*(f"c{n}" for n in range(2_000)), f"end{k}"]) for k in range(20)
    ]
    texts = [
        *distinct_texts,
        *distinct_texts,
        *map(str.upper, distinct_texts),
        *near_duplicates,
    ]
    labels_df = create_df(strained, [(n, 1) for n in range(len(texts))], LABELS_SCHEMA)
    examples = _labelled_texts(
        documents(strained, texts), labels_df, max_labels=1_000
    ).collect()
    assert sorted(row.text.lower() for row in examples) == sorted(
        [*distinct_texts, near_duplicates[0]]
    )


def test_held_out_precision_and_recall_are_high_without_label_leakage(
    spark, data_root, tmp_path
):
    data_dir = str(data_root / "sf0.1")
    flipped_label = F.when(queries.is_held_out(), 1 - F.col("toxic")).otherwise(
        F.col("toxic")
    )
    labels_df = queries.load_corpus_table(spark, data_dir, "labels").withColumn(
        "toxic", flipped_label
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    docs_df = queries.load_corpus_table(spark, data_dir)
    lexicons = [
        queries.train_corpus_toxicity_model(docs_df, path).lexicon
        for path in (data_dir, str(tmp_path))
    ]
    assert lexicons[0] == lexicons[1]

    rows_by_id = collect_by_id(queries.toxicity_scores(spark, data_dir))
    ground_truth = read_table_rows(data_dir, "labels", "doc_id", "toxic", "quality")
    held_out = [
        (rows_by_id[row[0]].predicted, *row[1:])
        for row in ground_truth
        if rows_by_id[row[0]].held_out
    ]
    assert np.mean([toxic for predicted, toxic, _ in held_out if predicted]) >= 0.95
    # Exclude corrupted texts from recall: they keep their label but have no toxic words to detect.
    assert (
        np.mean(
            [predicted for predicted, toxic, intact in held_out if toxic and intact]
        )
        >= 0.98
    )
