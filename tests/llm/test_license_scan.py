"""Test license detection on handcrafted texts, and each algorithm step against its definition."""

import random
import re
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tastemesh.llm import queries
from tastemesh.llm.license_scan import (
    TemplateIndex,
    _words,
    align,
    alignment_to_match,
    best_matches,
    scan_licenses,
    winnow,
)
from tastemesh.llm.license_templates import TEMPLATES, Template
from tests.llm.corpus import DOCS_SCHEMA, documents, generate_text, read_table_rows
from tests.support import create_df, collect_tuples

SENTENCES = st.lists(st.sampled_from("abc"), min_size=1, max_size=12)
INDEX = TemplateIndex(TEMPLATES)


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(SENTENCES, SENTENCES, st.integers(-3, 8), st.integers(0, 12))
def test_banded_alignment_matches_full_matrix_restricted_to_band(
    template_words, words, offset, band_radius
):
    scores = {}
    for i, template_word in enumerate(template_words):
        for j, word in enumerate(words):
            if abs(j - i - offset) <= band_radius:
                diagonal = scores.get((i - 1, j - 1), 0) + (
                    2 if template_word == word else -1
                )
                gap = max(scores.get((i - 1, j), 0), scores.get((i, j - 1), 0)) - 1
                scores[i, j] = max(diagonal, gap, 0)
    score, positions = align(template_words, words, offset, band_radius)
    assert score == max(scores.values(), default=0)
    remaining = iter(template_words)
    assert positions == sorted(set(positions)) and all(
        words[pos] in remaining for pos in positions
    )


def test_common_17_character_substring_always_shares_a_fingerprint():
    text = generate_text(1, 200).replace(" ", "")
    fingerprints = set(winnow(text)[0])
    assert len(fingerprints) < len(text) / 3
    assert all(
        fingerprints.issuperset(winnow(text[pos : pos + 17])[0])
        for pos in range(len(text) - 16)
    )


def test_each_template_matches_only_its_own_license():
    for template in TEMPLATES:
        matches = INDEX.scan(
            f"{generate_text(1, 30)} {template.text} {generate_text(2, 30)}"
        )
        assert [match[:2] for match in matches] == [(template.license, 1.0)]


def test_edited_license_in_comment_matches_full_span_with_lower_coverage():
    words = TEMPLATES[0].text.split()
    rng = random.Random(1)
    for pos in rng.sample(range(3, len(words) - 3), 8):
        words[pos] = rng.choice(["", "something else entirely"])
    text = (
        f"İ😀 {generate_text(1, 50_000)}\n# "
        + "\n# ".join(words).upper()
        + f" {generate_text(2, 50)}"
    )
    ((license, coverage, start, end),) = INDEX.scan(text)
    assert license == "MIT" and 0.85 < coverage < 0.95
    assert text[start:end].startswith("PERMISSION") and text[start:end].endswith(
        "THE\n# SOFTWARE"
    )


def test_finds_all_occurrences_and_rejects_near_misses():
    assert len(INDEX.scan("All rights reserved. " * 500)) == 500
    assert (
        INDEX.scan("Released under the XYZ License. Apache License, Version 1.1") == []
    )
    with pytest.raises(ValueError, match="too short"):
        TemplateIndex([Template("MIT", "MIT License")])


def match_license_names(text):
    return [
        match[0]
        for match in INDEX.scan(f"{generate_text(1, 20)} {text} {generate_text(2, 20)}")
    ]


def test_identifies_each_official_creative_commons_title():
    editions = [
        "1.0 Generic",
        "2.0 Generic",
        "2.5 Generic",
        "3.0 Unported",
        "4.0 International",
    ]
    for edition, usage in product(editions, [("", ""), ("-NC", "-NonCommercial")]):
        no_derivatives = "-NoDerivatives" if edition.startswith("4") else "-NoDerivs"
        for sharing in [("", ""), ("-SA", "-ShareAlike"), ("-ND", no_derivatives)]:
            code = f"BY{usage[0]}{sharing[0]}"
            title = f"Attribution{usage[1]}{sharing[1]} {edition}"
            assert match_license_names(f"a Creative Commons {title} License") == [
                f"CC-{code}-{edition[:3]}"
            ]
            assert match_license_names(f"licensed under CC {code} {edition}") == [
                f"CC-{code}-{edition[:3]}"
            ]


def test_identifies_each_gnu_title():
    titles = {
        "GPL-1.0": ("General Public", "1"),
        "GPL-2.0": ("General Public", "2"),
        "GPL-3.0": ("General Public", "3"),
        "LGPL-2.0": ("Library General Public", "2"),
        "LGPL-2.1": ("Lesser General Public", "2.1"),
        "LGPL-3.0": ("Lesser General Public", "3"),
        "AGPL-3.0": ("Affero General Public", "3"),
        **{f"GFDL-1.{n}": ("Free Documentation", f"1.{n}") for n in (1, 2, 3)},
    }
    fsf_prefix = "as published by the Free Software Foundation; either version "
    for (name, (title, version)), prefix in product(
        titles.items(), ["Version ", "v", fsf_prefix]
    ):
        assert match_license_names(f"GNU {title} License {prefix}{version}") == [name]


def test_unknown_license_variants_do_not_match():
    assert match_license_names("Creative Commons Attribution-Sampling 3.0") == []
    assert match_license_names("GNU Strict General Public License, version 2") == []
    assert match_license_names("Apache License, Version 1.1 or 2.0") == []
    assert (
        match_license_names(
            TEMPLATES[0].text.replace("to any person", "to any non-commercial person")
        )
        == []
    )


def test_breaks_ties_alphabetically_by_license_name():
    index = TemplateIndex(
        [Template(name, "one and the same wording") for name in "BAC"]
    )
    assert [match[0] for match in index.scan("One and the same wording.")] == ["A"]


def test_index_has_high_recall_against_exhaustive_alignment():
    rng, n_expected, n_found = random.Random(2), 0, 0
    for seed, template in enumerate([*TEMPLATES[:11] * 4, *TEMPLATES[11::12]]):
        edited = template.text.split()
        for _ in range(int(len(edited) * rng.choice([0.05, 0.15, 0.3]))):
            pos = rng.randrange(len(edited))
            edited[pos : pos + rng.randint(0, 1)] = ["other"] * rng.randint(0, 2)
        text = " ".join([generate_text(seed, 8), *edited, generate_text(-seed, 8)])
        words = _words(text)
        matches = (
            alignment_to_match(
                candidate,
                words,
                *align(
                    template_words := _words(candidate.text),
                    words,
                    0,
                    len(words + template_words),
                ),
            )
            for candidate in TEMPLATES
        )
        expected = {
            (match.license, match.coverage)
            for match in best_matches(filter(None, matches))
        }
        n_expected += len(expected)
        n_found += len(expected & {match[:2] for match in INDEX.scan(text)})
    assert n_expected > 40 and n_found >= 0.9 * n_expected


def test_scan_preserves_null_empty_and_duplicate_rows(spark):
    rows = [(None, None, 1), (1, "", 1), *[(2, "© all RIGHTS reserved", 1)] * 2]
    actual = collect_tuples(
        scan_licenses(create_df(spark, rows, f"{DOCS_SCHEMA}, licenses int")).select(
            "licenses"
        )
    )
    assert (
        actual
        == [([],)] * 2 + [([("LicenseRef-All-Rights-Reserved", 1.0, 2, 21)],)] * 2
    )
    assert scan_licenses(documents(spark, [])).count() == 0


def test_query_matches_literal_search(spark, corpus_dir):
    rows = read_table_rows(corpus_dir, "documents", "doc_id", "text")
    expected = {
        (doc_id, template.license, 1.0, *match.span())
        for doc_id, text in rows
        for template in TEMPLATES
        for match in re.finditer(re.escape(template.text.lower()), text.lower())
    }
    actual = collect_tuples(queries.license_findings(spark, corpus_dir))
    assert {row for row in actual if row[1]} == expected != set()
    assert {row[0] for row in actual} == {doc_id for doc_id, _ in rows}
