"""Tests that each corpus pipeline stage correctly processes the previous stage's output."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from tastemesh.llm import queries
from tastemesh.llm.bpe import Codec
from tastemesh.sources import workspace
from tastemesh.sources.workspace import materialize
from tests.llm.corpus import DOCS_SCHEMA, collect_by_id, generate_text, write_tables
from tests.support import create_df, collect_tuples

CORPUS_SCHEMA = f"{DOCS_SCHEMA}, lang string, source string, n_chars long"


def write_corpus(spark, data_dir, texts, labels):
    rows = [
        (doc_id, text, None, "a source", text and len(text) or 0)
        for doc_id, text in texts.items()
    ]
    create_df(spark, rows, CORPUS_SCHEMA).write.parquet(f"{data_dir}/documents.parquet")
    create_df(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    spark.conf.set(queries.SURROGATE_SECRET_CONF, "a test key")
    return str(data_dir)


def test_each_stage_produces_expected_output(strained, tmp_path, written_plans):
    # The insults, email address and password are synthetic.
    texts = {n: generate_text(n, 80, vocabulary=300) for n in range(200)}
    texts |= {
        n: f"{generate_text(n, 80, vocabulary=300)} grumpf zwix"
        for n in range(200, 260)
    }
    labels = [(n, int(n >= 200)) for n in texts]
    texts |= {300: texts[0].replace(" ", "\n"), 301: f"{texts[1]} more", 302: None}
    texts |= {303: "write to Mary Quimby at mary@example.com password= hunter2hunter2"}
    data_dir = write_corpus(strained, tmp_path, texts, labels)

    docs_df = queries.load_corpus_table(strained, data_dir)
    results = {}
    for stage_name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == queries.load_corpus_table(strained, data_dir).dtypes
        docs_df = materialize(stage(strained, docs_df, data_dir))
        results[stage_name] = collect_by_id(docs_df)
    assert results["toxicity"].keys() == {*range(200), 300, 301, 302, 303}
    assert results["exact_dedup"].keys() == {*range(200), 301, 302, 303}
    assert (
        results["jaccard_join"].keys()
        == results["packing"].keys()
        == {*range(200), 302, 303}
    )
    pseudonymised_row = results["pii"].pop(303)
    assert not {"Mary", "Quimby", "mary@example.com", "hunter2hunter2"} & {
        *pseudonymised_row.text.split()
    }
    assert pseudonymised_row.n_chars == len(pseudonymised_row.text)
    assert results["pii"].items() < results["jaccard_join"].items()
    assert max(plan.count("ArrowEvalPython") for plan in written_plans) == 1


def test_pipeline_handles_edge_case_rows_and_column_name_collisions(
    spark, tmp_path, vocabulary, monkeypatch
):
    long_text = generate_text(1, 60_000)
    colliding_columns = ["pii", "secrets", "row", "safe", "toxicity", "kept", "ids"]
    texts = [
        (1, long_text),
        (2, f"{long_text} more"),
        (3, "twice"),
        (3, "twice"),
        (None, "no id"),
    ]
    texts += [(4, None), (5, ""), (6, "AKIA" + "MADEUP" * 3)]
    rows = [(*row, *colliding_columns) for row in texts]
    schema = ", ".join(
        [DOCS_SCHEMA, *(f"`{name}` string" for name in colliding_columns)]
    )
    session = spark.newSession()
    labels = ([], "doc_id long, toxic int")
    session.conf.set(queries.SURROGATE_SECRET_CONF, "a test key")
    data_dir = write_tables(session, tmp_path, documents=(rows, schema), labels=labels)
    captured_rows = []
    original_token_pieces = queries.token_pieces
    monkeypatch.setattr(
        queries,
        "token_pieces",
        lambda df: captured_rows.extend(collect_tuples(df))
        or original_token_pieces(df),
    )
    monkeypatch.setattr(workspace, "shared_folder", lambda _: f"{tmp_path}/shared")

    sequences = corpus_pipeline.write_sequences(
        session, data_dir, f"{tmp_path}/out"
    ).collect()

    expected_texts = {1: long_text, 3: "twice", None: "no id", 4: None, 6: "[secret]"}
    assert Counter(captured_rows) == Counter(
        (*row, *colliding_columns) for row in expected_texts.items()
    )
    assert not any((tmp_path / "shared/tastemesh/scratch").iterdir())
    token_ids = (
        Codec(vocabulary)
        .encode(pa.array([text or "" for text in expected_texts.values()]))
        .values
    )
    written_ids = np.frombuffer(b"".join(row.ids for row in sequences), "<u4")
    assert sorted(written_ids) == sorted(
        [*token_ids.to_pylist(), *[queries.END_OF_DOCUMENT] * len(expected_texts)]
    )
    assert max(row.length for row in sequences) == queries.SEQUENCE_TOKENS


def test_empty_corpus_produces_empty_output(strained, tmp_path):
    assert (
        corpus_pipeline.run(strained, write_corpus(strained, tmp_path, {}, [])).count()
        == 0
    )


def test_cluster_without_secret_still_replaces_pii(spark, monkeypatch):
    monkeypatch.setattr(queries, "is_local", lambda _: False)
    # The email address and password are synthetic.
    text = "Write to jo@example.com with password=abcdefgh1"
    docs_df = spark.newSession().sql(
        "select 1L as doc_id, :text as text", {"text": text}
    )
    with pytest.warns(UserWarning, match="surrogateSecret"):
        (row,) = corpus_pipeline.pseudonymise(
            docs_df.sparkSession, docs_df, ""
        ).collect()
    assert row.text.startswith("Write to ") and row.text.endswith(
        ".com with password=[secret]"
    )
    assert "@" in row.text and "jo@example.com" not in row.text
