"""Tests that PII surrogates preserve kind, format, script and gender, and map 1:1 to entities.

All names, addresses and numbers in this file are synthetic.
"""

import ipaddress
import re
import runpy
import unicodedata
from itertools import product

import pytest

from tastemesh.llm import queries
from tastemesh.llm.pii import replace_personal_data
from tastemesh.llm.pii_patterns import GIVEN_NAMES
from tests.llm.corpus import (
    DOCS_SCHEMA,
    collect_by_id,
    documents,
    get_physical_plan,
    generate_text,
    create_parquet_documents,
    read_table_rows,
    words,
    write_tables,
)
from tests.support import create_df, collect_tuples

IDENTIFIERS = {
    "Jo.Doe42@Mail.example.com": "email",
    "+1 (212) 555-0147": "phone",
    "+44 20 7946 0958": "phone",
    "4111 1111 1111 1111": "card",
    "4111111111111112": "card",
    "3782-822463-10005": "card",
    "987-65-4320": "ssn",
    "192.0.2.44": "ipv4",
}


def rewrite_texts(spark, texts, key="a test key"):
    rows_by_id = collect_by_id(
        replace_personal_data(create_parquet_documents(spark, texts), key)
    )
    return [rows_by_id[doc_id] for doc_id in range(len(texts))]


def get_format_mask(text):
    return re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub(r"\d", "0", text)))


def luhn_checksum(number):
    digits = map(int, reversed(re.sub(r"\D", "", number)))
    return (
        sum(sum(divmod(digit * (1 + i % 2), 10)) for i, digit in enumerate(digits)) % 10
    )


def test_identifier_surrogates_depend_on_key_and_preserve_format(spark):
    texts = [f"😀 see {value}, thanks" for value in IDENTIFIERS]
    rows = rewrite_texts(spark, texts)
    other_key_rows = rewrite_texts(spark, texts, "another key")
    for (value, kind), row, other_key_row in zip(
        IDENTIFIERS.items(), rows, other_key_rows
    ):
        (mention,) = row.pii
        assert (
            mention.kind == kind and row.text == f"😀 see {mention.surrogate}, thanks"
        )
        assert len({value, mention.surrogate, other_key_row.pii[0].surrogate}) == 3
        assert get_format_mask(mention.surrogate) == get_format_mask(value)
        assert kind != "card" or luhn_checksum(mention.surrogate) == luhn_checksum(
            value
        )
        assert kind != "ipv4" or ipaddress.ip_address(mention.surrogate)


def test_name_surrogates_preserve_script_and_gender_and_match_across_mentions(spark):
    people = {
        ("latin", "female"): ("Mary", "Quimby"),
        ("latin", "male"): ("John", "Quimby"),
        ("cyrillic", "female"): ("Ольга", "Петрова"),
        ("cyrillic", "male"): ("Иван", "Петров"),
        ("greek", "male"): ("Νίκος", "Παππας"),
    }
    template = "Dr. {0} {1} came. Then {1} left, and {0} waved."
    surnames = []
    for group, row in zip(
        people, rewrite_texts(spark, [template.format(*n) for n in people.values()])
    ):
        given_name, surname = (mention.surrogate for mention in row.pii[:2])
        assert given_name in GIVEN_NAMES[group] and not {given_name, surname} & set(
            people[group]
        )
        assert row.text == template.format(given_name, surname)
        surnames.append(surname)
    assert surnames[0] == surnames[1] and re.fullmatch(
        "[A-Z][aeiou]{2}[a-z]{3}", surnames[0]
    )
    assert surnames[2] == surnames[3] + "а" and re.fullmatch(
        "[А-Я][а-я]{3}ов", surnames[3]
    )
    assert re.fullmatch("[Α-Ω][α-ω]{3}ας", surnames[4])


def test_replaces_full_names_and_initials_preserving_case(spark):
    cases = {
        "Dr. {} {} called.": "Brian Kowalczyk",
        "{} {}. {} spoke, and {}. {} left.": "John F Kennedy J Kennedy",
        "Ask {} {} {} The end.": "Maria Garcia Lopez",
        "{} {} wrote. Later {} and {} did.": "John Smith SMITH smith",
        "{} {} signed.": "MARY QUIMBY",
        "Prof. Dr. {}.{}. van der {} and {} {}-{}.": "K W Meulen Anna O'Neil Żuk",
        "My name is {} {}.": "Tendai Mukwevho",
        "Regards,\n{} {}": "Oksana Tkachenko",
    }
    texts = [template.format(*names.split()) for template, names in cases.items()]
    for (template, names), row in zip(cases.items(), rewrite_texts(spark, texts)):
        originals, surrogates = names.split(), [
            mention.surrogate for mention in row.pii
        ]
        assert len(surrogates) == len(originals) and row.text == template.format(
            *surrogates
        ), row.text
        assert all(map(str.__ne__, originals, surrogates))
        assert not {name.lower() for name in originals if name[1:]} & {
            name.lower() for name in surrogates
        }
        assert len({*map(str.lower, originals)}) == len({*map(str.lower, surrogates)})
        for case_check in (str.isupper, str.islower):
            assert [*map(case_check, surrogates)] == [*map(case_check, originals)]


def test_title_determines_surrogate_gender_for_unlisted_names(spark):
    text = "Mrs. Thandi Zulu met Herr Dr. Jörg Zulu and Mr. Тарас Шевчук. THANDI waved."
    (row,) = rewrite_texts(spark, [text])
    female, _, male, _, cyrillic_male, _, repeated = (
        mention.surrogate for mention in row.pii
    )
    assert female in GIVEN_NAMES["latin", "female"] and repeated == female.upper()
    assert (
        male in GIVEN_NAMES["latin", "male"]
        and cyrillic_male in GIVEN_NAMES["cyrillic", "male"]
    )


def test_detects_unlisted_names_in_forms_signatures_and_email_headers(spark):
    # The names are synthetic.
    names = ["Thandi Zulu", "Jörg Öztürk", "Xiadani Quispe Mamani", "Тарас Шевчук"]
    positive_templates = [
        "Dr. {} called.",
        "Hello, my name is {}.",
        "Name:\t\t{}",
        "Regards,\r\n{}",
        "Sincerely,\n\n{}",
        "{} <box@example.com>",
        "From: {} <box@example.com>",
        'Cc: jo@example.com, "{}" <box@example.com>',
    ]
    negative_templates = ["we flew to {} in spring", "Topic: {} <b>today</b>"]
    cases = [
        (template, name)
        for template in positive_templates + negative_templates
        for name in names
    ]
    rows = rewrite_texts(spark, [template.format(name) for template, name in cases])
    for (template, name), row in zip(cases, rows, strict=True):
        unreplaced = [word for word in name.split() if word in row.text]
        assert unreplaced == (
            [] if template in positive_templates else name.split()
        ), row.text


def test_unlisted_given_names_get_distinct_surrogates_within_document(spark):
    names = sorted({name.title() for name in words(1, 12)} | {"Mary", "Anna"})
    (row,) = rewrite_texts(spark, [", ".join(f"Ms. {name} Quimby" for name in names)])
    assert len({mention.surrogate for mention in row.pii[::2]}) == len(names)


def test_replaces_pii_in_non_latin_text_preserving_script(spark):
    cases = {
        "电话{}请拨打 卡号{}": ["212-555-0147", "4111111111111111"],
        "邮箱{}です、サーバー{}에서": ["jo@example.com", "192.0.2.44"],
        "{} {} {}": ["张伟@example.com", "민준@example.com", "سلمان@example.org"],
    }

    def get_scripts(text):
        return [unicodedata.name(character).split()[0] for character in text]

    texts = [template.format(*values) for template, values in cases.items()]
    for (template, values), row in zip(cases.items(), rewrite_texts(spark, texts)):
        surrogates = [mention.surrogate for mention in row.pii]
        assert row.text == template.format(*surrogates)
        assert [*map(get_scripts, surrogates)] == [*map(get_scripts, values)]
        assert not any(value.partition("@")[0] in row.text for value in values)


def test_cluster_without_secret_uses_random_per_application_key(spark, monkeypatch):
    monkeypatch.setattr(queries, "is_local", lambda _: False)
    with pytest.warns(UserWarning, match="surrogateSecret"):
        key = queries.get_surrogate_key(spark)
        new_session_key = queries.get_surrogate_key(spark.newSession())
    assert re.fullmatch("[0-9a-f]{64}", key) and key == new_session_key
    assert key != runpy.run_path(queries.__file__)["_APPLICATION_SECRET"]


def test_query_runs_on_cluster_without_secret(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(queries, "is_local", lambda _: False)
    rows = list(enumerate(["jo@example.com"] * 2))
    data_dir = write_tables(spark, tmp_path, documents=(rows, DOCS_SCHEMA))
    with pytest.warns(UserWarning, match="surrogateSecret"):
        first, second = queries.pseudonymised_documents(
            spark.newSession(), data_dir
        ).collect()
    assert first.text == second.text != "jo@example.com" and first.kinds == "email"


def test_surrogates_are_consistent_across_documents_and_formats(spark):
    texts = [
        "jo@example.com +1 (212) 555-0147",
        f"{generate_text(1, 50_000)} JO@EXAMPLE.COM 212.555.0147",
    ]
    (email, phone), (upper_email, dotted_phone) = (
        [m[1] for m in row.pii] for row in rewrite_texts(spark, texts)
    )
    assert email.upper() == upper_email
    assert re.sub(r"\D", "", phone) == "1" + dotted_phone.replace(".", "")


def test_distinct_values_get_distinct_surrogates_across_corpus(spark):
    addresses = [".".join(octets) for octets in product("0123456789", repeat=4)]
    surrogates = [
        row.text for row in rewrite_texts(spark, addresses) if not row.pii[0].redrawn
    ]
    assert len(set(surrogates)) == len(surrogates) > 0.99 * len(addresses)


def test_regenerates_colliding_surrogates_within_document(spark):
    originals = [".".join(f"{number:04d}") for number in range(0, 10_000, 10)]
    (row,) = rewrite_texts(spark, [" ".join(originals * 2)])
    surrogates = row.text.split()
    assert any(mention.redrawn for mention in row.pii)
    assert surrogates[:1_000] == surrogates[1_000:] and len(
        set(surrogates) - set(originals)
    ) == len(originals)


def test_falls_back_to_placeholders_when_surrogates_are_exhausted(spark):
    (row,) = rewrite_texts(
        spark, [" ".join(f"{a}@{b}.org" for a, b in product("aeiou", repeat=2))]
    )
    assert row.text == " ".join(f"[email {number}]" for number in range(1, 26))


def test_pii_free_and_edge_case_rows_are_unchanged(spark):
    clean_text = "The Apache License 2.0, v1.2.3.4.5 of 2024-01-15 @home. Mary had 999.1.1.1 lambs."
    rows = [
        (None, None),
        (1, ""),
        (2, clean_text),
        (2, clean_text),
        (3, "x" * 300_000 + "@"),
    ]
    docs_df = create_df(spark, [(*row, 0) for row in rows], f"{DOCS_SCHEMA}, pii int")
    assert collect_tuples(replace_personal_data(docs_df, "a test key")) == [
        (*row, []) for row in rows
    ]
    assert replace_personal_data(documents(spark, []), "a test key").count() == 0
    with pytest.raises(ValueError, match="key"):
        replace_personal_data(docs_df, "")


def test_query_replaces_all_pii_and_preserves_other_text(spark, corpus_dir):
    with pytest.warns(UserWarning, match="is not set"):
        result_df = queries.pseudonymised_documents(spark, corpus_dir)
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(result_df))
    rows_by_id = collect_by_id(result_df)
    pii_pattern = re.compile(
        r"\S+@\S+\w|\+1 \(\d+\) \d+-\d+|\b\d{16}\b|\b(?:\d+\.){3}\d+"
    )
    assert any(row.n_mentions for row in rows_by_id.values())
    for doc_id, text in read_table_rows(corpus_dir, "documents", "doc_id", "text"):
        row, values = rows_by_id[doc_id], pii_pattern.findall(text)
        assert row.n_mentions == len(values) and not any(
            value in row.text for value in values
        )
        assert pii_pattern.split(row.text) == pii_pattern.split(text)
