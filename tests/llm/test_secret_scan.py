"""Tests for secret scanning against reference regex and entropy implementations in Python."""

import hashlib
import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tastemesh.llm import queries
from tastemesh.llm.secret_scan import (
    ALLOW_LIST,
    CHARACTER_CLASSES,
    peak_entropy,
    scan_secrets,
    redact_secrets,
)
from tests.llm.corpus import (
    DOCS_SCHEMA,
    collect_by_id,
    documents,
    get_physical_plan,
    generate_text,
    create_parquet_documents,
    read_table_rows,
    write_tables,
)
from tests.support import create_df, collect_tuples

# All credentials in this file are synthetic.
RANDOM_KEY = "q7Zp2Lx9Vb4Nk8Rw1Tc6Hy3Jd5Mf0Gs"
ASSIGNMENT_PATTERN = r"""(?ia)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
SECRET_RULES = {
    "assign": (ASSIGNMENT_PATTERN, 2, 8),
    "access": ("AKIA[A-Z0-9]+", 0, 16),
    "hex": ("[0-9a-f]+", 0, 32),
}


def find_pattern_spans(text, whole=False):
    spans = [
        (kind, *match.span(0 if whole else group))
        for kind, (pattern, group, min_length) in SECRET_RULES.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def max_window_entropy(text, width):
    window_counts = (
        Counter(text[start : start + width]) for start in range(len(text) - width + 1)
    )
    return max(
        -sum(c / width * math.log2(c / width) for c in counts.values())
        for counts in window_counts
    )


def find_expected_spans(text, whole=False):
    spans = find_pattern_spans(text, whole)
    for char_class in CHARACTER_CLASSES:
        for match in re.finditer(
            f"[{re.escape(char_class.alphabet)}]{{{char_class.window},}}", text or ""
        ):
            allow_patterns = (
                pattern.replace(r"\p{XDigit}", "[0-9A-Fa-f]") for pattern in ALLOW_LIST
            )
            is_high_entropy = (
                max_window_entropy(match[0], char_class.window) >= char_class.min_bits
            )
            if is_high_entropy and not any(
                re.search(pattern, match[0]) for pattern in allow_patterns
            ):
                spans.append((char_class.kind, *match.span()))
    spans.sort(key=lambda span: span[1])
    previous_ends = [0, *(end for _, _, end in spans)]
    return [
        span
        for span, end in zip(spans, previous_ends)
        if span[0] in SECRET_RULES or span[2] > end
    ]


def make_texts_with_secrets():
    rng = random.Random(3)

    def make_key():
        alphabet = rng.choice(CHARACTER_CLASSES).alphabet[: rng.choice([6, 16, 66])]
        prefix = rng.choice(["", "", "", "token=", "AKIA", "😀"])
        return prefix + "".join(rng.choices(alphabet, k=rng.randint(15, 60)))

    texts = [
        f"{make_key()}{rng.choice(' .x')}{make_key()} {generate_text(n, 20)} {make_key()}"
        for n in range(200)
    ]
    return [None, "", "clean", *texts, " ".join(texts)]


def collect_secret_spans(spark, texts):
    rows_by_id = collect_by_id(scan_secrets(create_parquet_documents(spark, texts)))
    return [
        [span[:3] for span in rows_by_id[doc_id].secrets]
        for doc_id in range(len(texts))
    ]


def test_pattern_matches_use_code_point_offsets(spark):
    rng = random.Random(1)
    parts = [
        "Token",
        "secret",
        "API_KEY",
        "=",
        ": ",
        '"',
        " ",
        "😀",
        "\n",
        "AKIA",
        "ſecret",
        "x",
    ]
    parts += ["0123456789abcdef", "ABCDEF123456", "9" * 20]
    texts = ["".join(rng.choices(parts, k=40)) for _ in range(300)]
    texts += [
        None,
        "",
        "token=secret: abcdefghij",
        f"é passwd={'5' * 32} {generate_text(2, 30)} " * 700,
    ]
    for text, spans in zip(texts, collect_secret_spans(spark, texts)):
        assert [
            span for span in spans if span[0] in SECRET_RULES
        ] == find_pattern_spans(text)


@pytest.mark.parametrize("members", CHARACTER_CLASSES)
def test_sliding_window_peak_entropy_matches_reference(spark, members):
    rng, width = random.Random(2), members.window
    texts = [
        "".join(
            rng.choices(
                members.alphabet[-rng.randint(1, 66) :], k=rng.randint(width, 90)
            )
        )
        for _ in range(60)
    ]
    entropy_df = create_parquet_documents(spark, texts).select(
        "text", peak_entropy(F.col("text"), members)
    )
    for text, entropy in collect_tuples(entropy_df):
        assert entropy == pytest.approx(max_window_entropy(text, width), abs=1e-7)


def test_reports_high_entropy_strings_unless_allowlisted_or_already_matched(spark):
    padded_key = "z" * 200 + RANDOM_KEY + "z" * 200
    non_secrets = [
        "3f2b8c1e-9a47-4d65-b0e2-7c5a1f9d8e34",
        f"sha256-{RANDOM_KEY}",
        f"EXAMPLE{RANDOM_KEY}",
        "TheQuickBrownFoxJumpsOverLazyDogs",
        "docs/quick-brown/fox2/jumps_lazy",
        "a1" * 15,
    ]
    assert collect_secret_spans(
        spark, [f"😀 {RANDOM_KEY}.", padded_key, f"token={RANDOM_KEY}", *non_secrets]
    ) == [
        [("entropy_base64", 2, 33)],
        [("entropy_base64", 0, 431)],
        [("assign", 6, 37)],
        *[[]] * len(non_secrets),
    ]
    assert collect_secret_spans(spark, ["id 9F3A71C0E5B82D469F3A"]) == [
        [("entropy_hex", 3, 23)]
    ]


def test_scan_handles_nulls_empty_input_and_existing_secrets_column(spark):
    docs_df = create_df(
        spark, [(None, None, 1)] * 2, "doc_id long, text string, secrets int"
    )
    assert collect_tuples(scan_secrets(docs_df)) == [(None, None, [])] * 2
    assert scan_secrets(documents(spark, [])).count() == 0


def test_query_counts_and_hashes_pattern_matches(spark, corpus_dir):
    result_df = queries.secret_findings(spark, corpus_dir)
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(result_df))
    rows_by_id = collect_by_id(result_df)
    assert any(row.n_assign for row in rows_by_id.values())
    for doc_id, text in read_table_rows(corpus_dir, "documents", "doc_id", "text"):
        spans, row = find_pattern_spans(text, whole=True), rows_by_id[doc_id]
        labels = [":".join(map(str, span)) for span in spans]
        counts = [sum(span[0] == kind for span in spans) for kind in SECRET_RULES]
        assert row[1:5] == (
            *counts,
            hashlib.sha256(",".join(labels).encode()).hexdigest(),
        )
        expected = find_expected_spans(text, whole=True)
        assert row.spans == ",".join(":".join(map(str, span)) for span in expected)


def test_query_detects_injected_high_entropy_keys_in_parquet(spark, tmp_path):
    rows = list(enumerate(make_texts_with_secrets()))
    data_dir = write_tables(spark, tmp_path, documents=(rows, DOCS_SCHEMA))
    rows_by_id = collect_by_id(queries.secret_findings(spark, data_dir))
    assert sum("entropy" in row.spans for row in rows_by_id.values()) > 100
    for doc_id, text in rows:
        expected = find_expected_spans(text, whole=True)
        assert rows_by_id[doc_id].spans == ",".join(
            ":".join(map(str, span)) for span in expected
        )


def test_query_assignment_spans_start_at_keyword(spark, tmp_path):
    rows = list(
        enumerate(['😀 Token = "abcdefgh"', "password=1234567", f"secret:{'a' * 32}"])
    )
    data_dir = write_tables(spark, tmp_path, documents=(rows, DOCS_SCHEMA))
    rows_by_id = collect_by_id(queries.secret_findings(spark, data_dir))
    assert [rows_by_id[n].spans for n in range(3)] == [
        "assign:2:19",
        "",
        "assign:0:39,hex:7:39",
    ]


def test_redacts_exactly_the_reported_spans(spark):
    redacted_df = create_parquet_documents(spark, make_texts_with_secrets()).select(
        "text", redact_secrets(F.col("text"))
    )
    for text, redacted in collect_tuples(redacted_df):
        secret_offsets = {
            i for _, start, end in find_expected_spans(text) for i in range(start, end)
        }
        masked = text and "".join(
            "\0" if i in secret_offsets else char for i, char in enumerate(text)
        )
        assert redacted == (masked and re.sub("\0+", "[secret]", masked))
