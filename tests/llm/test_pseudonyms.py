"""Tests that pseudonyms are format-preserving, consistent and reversible. All PII and keys here are synthetic."""

from __future__ import annotations

import re
from datetime import date, datetime, timedelta

import pytest

from footfall.llm.feistel import Cipher
from footfall.llm.pseudonyms import pseudonymize, pseudonymize_text, restore
from tests.compare import sort_nulls_first, rows
from tests.llm.corpus import documents, make_edge_case_rows, make_random_text

KEY = b"test key"
VALUES = {
    "card": [
        *(
            "4111111111111111",
            "4111 1111 1111 1111",
            "5500-0000-0000-0004",
            "3782 822463 10005",
            "4222222222222",
        ),
        *("4111\xa01111\xa01111\u202f1111", "2223 0000 4840 0011"),
    ],
    "iban": [
        *("DE89370400440532013000", "GB82 WEST 1234 5698 7654 32"),
        *("BE68 5390 0754 7034", "ES91 2100 0418 4502 0005 1332"),
    ],
    "ssn": ["078-05-1120"],
    "phone": [
        *("+1 (136) 555-7479", "(202) 555-0143", "202.555.0143", "1-202-555-0143"),
        *("+49 30 5550123", "+593255501234"),
    ],
    "ipv4": ["192.0.2.17", "1.2.3.4"],
    "date": [
        "2024-02-29",
        "3/4/1999",
        "25/12/2001",
        "01.02.2003",
        "7 May 1980",
        "Jan 5, 2020",
        "September 30, 1951",
    ],
    "email": ["Jo.Doe+x7@mail.example.com", "a@example.org"],
}
NON_PII_VALUES = [
    *(
        "4111111111111112",
        "DE89370400440532013001",
        "000-12-3456",
        "666-12-3456",
        "256.1.1.1",
        "1.2.3.4.5",
    ),
    *(
        "2023-02-29",
        "31/31/2000",
        "1741435200000",
        "x4111111111111111",
        "0.4111111111111111",
        "version 2.0",
        "a @ b",
    ),
]


def pseudonym(text: str, key: bytes = KEY) -> str:
    return pseudonymize_text(text, Cipher(key))[0]


@pytest.mark.parametrize("size", [2, 3, 10, 16, 17, 1000])
def test_cipher_is_reversible_permutation_without_fixed_points(size):
    ciphertexts = [Cipher(KEY).number(value, size, "test") for value in range(size)]
    assert sorted(ciphertexts) == list(range(size))
    assert all(ciphertext != value for value, ciphertext in enumerate(ciphertexts))
    assert [
        Cipher(KEY, backwards=True).number(ciphertext, size, "test")
        for ciphertext in ciphertexts
    ] == list(range(size))


@pytest.mark.parametrize(
    ("kind", "value"), [(kind, value) for kind in VALUES for value in VALUES[kind]]
)
def test_pseudonym_is_valid_and_preserves_format(kind, value):
    prefix = make_random_text(1, 200)
    text, spans = pseudonymize_text(f"{prefix} é {value}. End", Cipher(KEY))
    replacement = pseudonym(value)
    assert text == f"{prefix} é {replacement}. End"
    assert spans == [(kind, len(prefix) + 3, len(prefix) + 3 + len(replacement))]
    assert len({value, replacement, pseudonym(value, b"another key")}) == 3
    assert (
        len(
            {
                re.sub(r"\d", "9", re.sub("[A-Za-z]+", "a", variant))
                for variant in (value, replacement)
            }
        )
        == 1
    )
    assert pseudonymize_text(replacement, Cipher(KEY, backwards=True))[0] == value


@pytest.mark.parametrize("text", NON_PII_VALUES)
def test_values_failing_validation_are_unchanged(text):
    assert pseudonymize_text(text, Cipher(KEY)) == (text, [])


def test_pseudonym_is_consistent_across_formats():
    assert pseudonym("4111-1111-1111-1111").replace("-", "") == pseudonym(
        "4111111111111111"
    )
    assert re.sub(r"\D", "", pseudonym("+1 (202) 555-0143")) == "1" + pseudonym(
        "202-555-0143"
    ).replace("-", "")
    assert pseudonym("JO.doe@Example.org").lower() == pseudonym("jo.doe@example.org")
    assert pseudonym("2020-01-05T10:00") == f"{pseudonym('2020-01-05')}T10:00"
    replacements = set()
    for day in (date(2023, 12, 25) + timedelta(3 * n) for n in range(60)):
        date_formats = ("%Y-%m-%d", "%m/%d/%Y", "%d.%m.%Y", "%d %b %Y")
        (replacement,) = {
            datetime.strptime(pseudonym(day.strftime(fmt)), fmt) for fmt in date_formats
        }
        replacements.add(replacement)
    assert len(replacements) == 60


def test_detects_adjacent_values_and_values_after_failed_match():
    text = (
        "2021 4111 1111 1111 1111 +1 (202) 555-0143 4111111111111111 1.2.3.4 a.1@example.org "
        * 300
    )
    _, spans = pseudonymize_text(text, Cipher(KEY))
    assert [kind for kind, _, _ in spans] == "card phone card ipv4 email".split() * 300


def test_pseudonym_is_independent_of_adjacent_text():
    replacements = {
        value: pseudonym(value) for values in VALUES.values() for value in values
    }
    words = ("IBAN", "BIC GKCCBEBB", "EUR", "24 hours", "7", "2024", "REF1", "é")
    for value, replacement in replacements.items():
        for other, other_replacement in [
            *replacements.items(),
            *zip(words, words, strict=True),
        ]:
            assert pseudonym(f"{value} {other}") == f"{replacement} {other_replacement}"
            assert pseudonym(f"{other} {value}") == f"{other_replacement} {replacement}"


@pytest.mark.parametrize(
    "address", ["josé@example.com", "müller@example.de", "Иван@пример.example"]
)
def test_non_ascii_email_local_part_is_fully_pseudonymized(address):
    replacements = [pseudonym(address, bytes([key])) for key in range(1, 9)]
    assert all(
        len({replacement[position] for replacement in replacements}) > 1
        for position in range(address.index("@"))
    )
    assert pseudonymize_text(replacements[0], Cipher(b"\1", backwards=True)) == (
        address,
        [("email", 0, len(address))],
    )


def test_may_dates_do_not_leak_month_and_month_names_round_trip(spark):
    assert len({pseudonym(f"{year}-05-20")[5:7] for year in range(1950, 2000)}) > 5
    days = [date(1990, 1, 1) + timedelta(7 * n) for n in range(200)]
    docs_df = documents(
        spark,
        [
            (
                1,
                "; ".join(
                    day.strftime(fmt)
                    for day in days
                    for fmt in ("%d %b %Y", "%B %d, %Y")
                ),
            )
        ],
    )
    assert rows(restore(pseudonymize(docs_df, KEY), KEY)) == rows(docs_df)


@pytest.mark.parametrize("with_rows", [True, False])
def test_pseudonymize_and_restore_round_trip(spark, with_rows):
    pii_rows = [
        (doc_id, " and\n".join(values)) for doc_id, values in enumerate(VALUES.values())
    ] * with_rows
    non_pii_rows = make_edge_case_rows() * with_rows
    pseudonymized_df = pseudonymize(
        docs_df := documents(spark, pii_rows + non_pii_rows), KEY
    )
    actual = rows(pseudonymized_df, "doc_id", "text", "size(pii_spans)")
    assert actual == sort_nulls_first(
        [(n, pseudonym(t), t.count("\n") + 1) for n, t in pii_rows]
        + [(*r, 0) for r in non_pii_rows]
    )
    assert rows(restore(pseudonymized_df, KEY)) == rows(docs_df)
