"""Tests for PII detection and for format-preserving, consistent and unique surrogates.

All names, numbers, addresses and credentials here are synthetic test data.
"""

import re

import pytest

from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    EDGE_CASE_ROWS,
    collect_by_id,
    read_column_by_id,
    documents,
)
from topicmill.llm import queries
from topicmill.llm.lookalikes import generate_surrogate, get_script, format_surrogate
from topicmill.llm.personal_data import (
    GROUP_BY_GIVEN_NAME,
    find_mentions,
    luhn_remainder,
)
from topicmill.llm.surrogates import replace_personal_data

KEY = b"a key for tests"
PII_CASES = [
    ("email", "", "Jo.Doe+1@mail.example.org"),
    ("email", "", "иван@почта.рф"),
    ("phone", "+1 ", "(202) 555-0143"),
    ("phone", "", "202.555.0143"),
    ("phone", "+44 ", "20 7946 0958"),
    ("card", "", "4111 1111 1111 1111"),
    ("card", "", "9876543210987654"),
    ("card", "", "3782-822463-10005"),
    ("ssn", "", "078-05-1120"),
    ("iban", "", "GB82 WEST 1234 5698 7654 32"),
    ("ipv4", "", "192.0.2.17"),
    ("ipv6", "", "2001:db8::8a2e:370:7334"),
    ("ipv6", "", "0000::ffff:c000:211"),
    ("secret", 'api_key = "', "9f86d081884c7d659a2f"),
    ("secret", "AKIA", "IOSFODNN7EXAMPLE"),
]


def shape(text):
    return [
        "9" if c.isdigit() else (get_script(c), c.isupper()) if c.isalpha() else c
        for c in text
    ]


def pseudonymise_texts(spark, texts, key=KEY):
    rows_by_id = collect_by_id(
        replace_personal_data(documents(spark, enumerate(texts)), key)
    )
    return [rows_by_id[doc_id].text for doc_id in range(len(texts))]


@pytest.mark.parametrize(("kind", "prefix", "written"), PII_CASES)
def test_surrogate_preserves_entity_kind_and_format(kind, prefix, written):
    text = f"see {prefix}{written}, soon"
    (mention,) = find_mentions(text)
    assert (mention.kind, text[mention.start : mention.end]) == (kind, written)
    for attempt in range(5):
        surrogate = generate_surrogate(KEY, kind, mention.value, None, attempt)
        assert surrogate not in (
            mention.value,
            generate_surrogate(b"other", kind, mention.value, None, attempt),
        )
        formatted = format_surrogate(surrogate, kind, written, None)
        if kind != "ipv6":
            assert shape(formatted) == shape(written)
            assert [
                detected[2:4] for detected in find_mentions(prefix + formatted)
            ] == [(kind, surrogate)]
        assert kind != "card" or luhn_remainder(surrogate) == 0


def test_ordinary_text_has_no_mentions():
    assert not find_mentions(
        "The General Public License 3.0 of 2007-06-29 costs 1234567.89 at 12:30:45. See v1.2.3.4.5,"
        " 999.1.1.1, ISBN 9780306406157, run 123456789012345678, the password: required, or Maria."
    )


def test_name_surrogates_preserve_gender_script_and_shared_surname(spark):
    english, titled, russian, greek = pseudonymise_texts(
        spark,
        [
            "Anna Kowalik met Peter Kowalik . KOWALIK thanked Anna",
            "Prof. Dr. Kowalik and Mrs Yvette Ng",
            "Иван Петров и Ольга Петрова",
            "Νίκος Παππάδος και Ελένη Παππάδου",
        ],
    )
    (
        anna,
        surname,
        _,
        peter,
        repeated_surname,
        _,
        uppercase_surname,
        _,
        repeated_anna,
    ) = english.split()
    assert (
        GROUP_BY_GIVEN_NAME[anna.lower()] == ("LATIN", "female")
        and anna == repeated_anna != "Anna"
    )
    assert GROUP_BY_GIVEN_NAME[peter.lower()] == ("LATIN", "male") and peter != "Peter"
    assert (
        surname == repeated_surname != "Kowalik"
        and uppercase_surname == surname.upper()
    )
    assert re.fullmatch(
        rf"Prof\. Dr\. {surname} and Mrs [A-Z][a-z]+a [A-Z][a-z]{{3,}}", titled
    )
    for text, script, suffixes in (
        (russian, "CYRILLIC", "ов ова"),
        (greek, "GREEK", "ος ου"),
    ):
        (male_name, male_surname, _, female_name, female_surname), (
            male_suffix,
            female_suffix,
        ) = (text.split(), suffixes.split())
        assert GROUP_BY_GIVEN_NAME[male_name.lower()] == (script, "male")
        assert GROUP_BY_GIVEN_NAME[female_name.lower()] == (script, "female")
        assert female_surname == male_surname.removesuffix(
            male_suffix
        ) + female_suffix and male_surname not in ("Петров", "Παππάδος")


def test_entity_gets_same_surrogate_across_formats(spark):
    texts = ["é +1 (202) 555-0143 ü jo@a.org!", "202-555-0143 JO@A.ORG"]
    first, second = pseudonymise_texts(spark, texts)
    area_code, exchange, line_number, email = re.fullmatch(
        r"é \+1 \((.*)\) (.*)-(.*) ü (.*)!", first
    ).groups()
    assert second == f"{area_code}-{exchange}-{line_number} {email.upper()}" != texts[1]
    assert pseudonymise_texts(spark, texts[1:]) == [second]


def test_colliding_surrogates_are_regenerated_until_unique(spark, as_if_large):
    # There are only 6,561 addresses of this format, so first candidates often collide.
    addresses = [".".join(str(n)) for n in range(1111, 4000) if "0" not in str(n)]
    texts = [" ".join(addresses), *[addresses[0]] * 1000]
    combined_text, *duplicates = pseudonymise_texts(spark, texts)
    assert len(set(combined_text.split()) - set(addresses)) == len(addresses)
    assert shape(combined_text) == shape(texts[0]) and set(duplicates) == {
        combined_text.split()[0]
    }


def test_surrogate_texts_replace_pii_and_preserve_other_text(spark, small_dir):
    pii_pattern = re.compile(
        r"(?i)[\w.]+@[\w.]+\w|[0-9a-f]{40}|\d{16}|\d+\) \d+-\d+|(?:\d+\.){3}\d+"
    )
    texts = read_column_by_id(small_dir)
    actual = collect_by_id(queries.surrogate_texts(spark, small_dir))
    assert actual.keys() == texts.keys() and any(
        row.n_replaced for row in actual.values()
    )
    for doc_id, text in texts.items():
        pii_values = pii_pattern.findall(text)
        assert not any(value in actual[doc_id].text for value in pii_values)
        assert actual[doc_id].n_replaced == len(pii_values)
        assert pii_pattern.sub("", actual[doc_id].text) == pii_pattern.sub("", text)


def test_handles_edge_case_rows(spark):
    long_text = "é " * 200_000 + "jo@a.org " * 2000
    actual = collect_by_id(
        replace_personal_data(documents(spark, [*EDGE_CASE_ROWS, (10, long_text)]))
    )
    pseudonymised_row = actual.pop(10)
    assert (
        len(pseudonymised_row.replacements) == 2000
        and "jo@a.org" not in pseudonymised_row.text
    )
    assert {doc_id: row.text for doc_id, row in actual.items()} == EDGE_CASE_DOCUMENTS
    assert replace_personal_data(documents(spark, [])).collect() == []
