"""Detection, validation and format-preserving permutation for each kind of PII."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from datetime import date, timedelta
from functools import partial
from string import ascii_lowercase, ascii_uppercase, digits
from typing import NamedTuple

from footfall.llm.feistel import Cipher

FIRST_DATE = date(1900, 1, 1)
END_DATE = date(2100, 1, 1)
MONTHS = "January February March April May June July August September October November December".split()

# One- and two-digit international calling codes are listed explicitly; all others have three digits.
_COUNTRY_CODE = re.compile(
    r"[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3}"
)
# Calling codes by the typical minimum length of a full national number. Unlisted codes default to eight digits.
_CODES_BY_LENGTH = {
    9: "27 31 33 34 40 41 46 48 49 56 61 84 212 254 351 353 380 420 421 966",
    10: "1 7 44 52 54 55 57 58 63 86 90 91 92 98 234",
}
_NATIONAL_LENGTHS = {
    code: length for length, codes in _CODES_BY_LENGTH.items() for code in codes.split()
}
# Countries by IBAN length. IBANs from unlisted countries are identified by their check digits alone.
_COUNTRIES_BY_LENGTH = {
    15: "NO",
    16: "BE",
    18: "DK FI NL",
    19: "SI",
    20: "AT EE LT LU",
    21: "CH HR LI LV",
    22: "BG DE GB IE",
    24: "CZ ES RO SA SE SK",
    25: "PT",
    26: "IS TR",
    27: "FR GR IT MC",
    28: "CY HU PL",
    29: "BR UA",
    31: "MT",
}
_IBAN_LENGTHS = {
    country: length
    for length, countries in _COUNTRIES_BY_LENGTH.items()
    for country in countries.split()
}
# Code point ranges for accented Latin, Greek and Cyrillic letters.
_SCRIPTS = (
    [*range(0xC0, 0x250), *range(0x1E00, 0x1F00)],
    range(0x370, 0x400),
    range(0x400, 0x530),
)
# Typographic spaces and hyphens used inside numbers to prevent line breaks.
_TYPOGRAPHIC_SEPARATORS = re.compile("[\u00a0\u2007\u2009\u202f]|([\u2010-\u2012])")
_OCTETS_BY_WIDTH = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
# Valid SSN area, group and serial numbers.
_SSN_PARTS = (
    [area for area in range(1, 900) if area != 666],
    range(1, 100),
    range(1, 10_000),
)
_MONTH = "|".join([*MONTHS, *(month[:3] for month in MONTHS)])


class PiiFormat(NamedTuple):
    """A regex for PII candidates and a function that permutes a candidate, returning ``None`` if it is invalid.

    A pattern that accepts a variable number of character groups can overmatch into the next word, so ``readings``
    yields the prefixes of a match that could be the actual value.
    """

    pattern: str
    permute: Callable[[str, Cipher], str | None]
    readings: Callable[[str], Iterator[str]] = lambda found: iter([found])
    has_checksum: bool = False


def normalize_separators(text: str) -> str:
    """Replace typographic spaces and hyphens with their ASCII equivalents, preserving the text's length."""
    return _TYPOGRAPHIC_SEPARATORS.sub(lambda found: "-" if found[1] else " ", text)


def permute(kind: str, value: str, cipher: Cipher) -> tuple[str, str] | None:
    """Return the permuted value and the PII kind needed to restore it, or ``None`` if the value is invalid.

    The original space and hyphen characters are preserved.
    """
    normalized = normalize_separators(value)
    permuted = (
        _permute_spelled_out_date(normalized, cipher)
        if kind == SPELLED_OUT_DATE
        else FORMATS[kind].permute(normalized, cipher)
    )
    if permuted is None:
        return None
    if kind == "date" and "May" in permuted and re.search("[a-z]{3}", normalized):
        kind = SPELLED_OUT_DATE
    return (
        _fill_layout(
            permuted,
            "[ -]",
            (
                raw_char
                for raw_char, char in zip(value, normalized, strict=True)
                if char in " -"
            ),
        ),
        kind,
    )


def _permute_card(value: str, cipher: Cipher) -> str | None:
    """Permute a card number, preserving its one- or two-digit network prefix and recomputing the Luhn check digit."""
    number = _extract_digits(value)
    if _luhn_digit(number[:-1]) != number[-1]:
        return None
    network = number[: 2 if number[0] == "2" else 1]
    payload = network + _permute_characters(
        number[len(network) : -1], cipher, f"card {network}"
    )
    return _fill_layout(value, r"\d", payload + _luhn_digit(payload))


def _permute_iban(value: str, cipher: Cipher) -> str | None:
    """Permute an IBAN, preserving its country code and recomputing the check digits."""
    country = value[:2]
    check_digits = value[2:4]
    account = value[4:].replace(" ", "")
    if len(account) < 11 or _iban_check_digits(country, account) != check_digits:
        return None
    account = _permute_characters(account, cipher, f"iban {country}")
    return _fill_layout(
        value, r"\w", country + _iban_check_digits(country, account) + account
    )


def _iban_candidates(found: str) -> Iterator[str]:
    """Return the prefixes that match the country's IBAN length, falling back to all prefixes."""
    prefixes = list(_token_prefixes(found))
    return iter(
        [
            prefix
            for prefix in prefixes
            if len(prefix.replace(" ", "")) == _IBAN_LENGTHS.get(found[:2])
        ]
        or prefixes
    )


def _phone_candidates(found: str) -> Iterator[str]:
    """Yield candidate phone numbers from a match.

    International candidates end at whitespace and stop once they reach the country's typical number length.
    """
    country = _COUNTRY_CODE.match(_extract_digits(found))[0]
    for candidate in _token_prefixes(found) if found.startswith("+") else [found]:
        length = len(_extract_digits(candidate.replace("(0)", "")))
        if length >= 8 and candidate[-1].isdigit():
            yield candidate
            if length - len(country) >= _NATIONAL_LENGTHS.get(country, 8):
                return


def _token_prefixes(found: str) -> Iterator[str]:
    return (found[: token.end()] for token in re.finditer(r"\S+", found))


def _permute_phone(value: str, cipher: Cipher) -> str:
    """Permute a phone number, preserving its country code.

    A North American number maps to the same digits with or without the country code.
    """
    number = _extract_digits(value)
    country = _COUNTRY_CODE.match(number)[0] if value.startswith("+") else number[:-10]
    national = _permute_characters(
        number[len(country) :], cipher, f"phone {country or 1}"
    )
    return _fill_layout(value, r"\d", country + national)


def _permute_ssn(value: str, cipher: Cipher) -> str | None:
    parts = [int(part) for part in value.split("-")]
    if any(
        part not in allowed for part, allowed in zip(parts, _SSN_PARTS, strict=True)
    ):
        return None
    return "{:03}-{:02}-{:04}".format(*cipher.symbols(parts, _SSN_PARTS, "ssn"))


def _permute_ipv4(value: str, cipher: Cipher) -> str | None:
    """Permute an IPv4 address, preserving the number of digits in each octet."""
    parts = value.split(".")
    octets = [int(part) for part in parts]
    ranges = [_OCTETS_BY_WIDTH[len(part)] for part in parts]
    if any(octet not in allowed for octet, allowed in zip(octets, ranges, strict=True)):
        return None
    return ".".join(map(str, cipher.symbols(octets, ranges, "ipv4")))


def _permute_email(value: str, cipher: Cipher) -> str:
    """Permute an email's local part, preserving the domain. Addresses that differ only in case still do afterwards."""
    local_part, domain = value.split("@")
    return (
        f"{_permute_characters(local_part, cipher, f'email {domain.lower()}')}@{domain}"
    )


def _date(value: str, cipher: Cipher, spells_out: bool = False) -> str | None:
    """Permute a date, preserving its format. A given date maps to the same date in every format.

    "May" is treated as an abbreviated month name unless ``spells_out`` is set.
    """
    parts = re.findall(r"\w+", value)
    order = _infer_date_field_order(value, parts)
    fields = {
        field: (
            int(part)
            if part.isdigit()
            else [month[:3] for month in MONTHS].index(part[:3]) + 1
        )
        for field, part in zip(order, parts, strict=True)
    }
    try:
        parsed = date(**fields)
    except ValueError:
        return None

    def has_same_signature(offset: int) -> bool:
        return _date_format_signature(
            FIRST_DATE + timedelta(offset)
        ) == _date_format_signature(parsed)

    permuted = FIRST_DATE + timedelta(
        cipher.number(
            (parsed - FIRST_DATE).days,
            (END_DATE - FIRST_DATE).days,
            "date",
            has_same_signature,
        )
    )
    month_name = MONTHS[permuted.month - 1][
        : None if spells_out or re.search("[a-z]{3}", value) else 3
    ]
    formatted_parts = [
        f"{getattr(permuted, field):0{len(part)}}" if part.isdigit() else month_name
        for field, part in zip(order, parts, strict=True)
    ]
    return _fill_layout(value, r"\w+", formatted_parts)


# When a full month name maps to "May", this span kind records that the original was not abbreviated.
SPELLED_OUT_DATE = "spelled_out_date"
_permute_spelled_out_date = partial(_date, spells_out=True)


def _infer_date_field_order(value: str, parts: list[str]) -> tuple[str, str, str]:
    """Infer the field order. Ambiguous dates are month-first with slashes and day-first with dots or hyphens."""
    if parts[0].isdigit() and len(parts[0]) == 4:
        return "year", "month", "day"
    if parts[0].isalpha() or parts[1].isalpha():
        month_first = parts[0].isalpha()
    else:
        month_first = int(parts[0]) <= 12 if "/" in value else int(parts[1]) > 12
    return ("month", "day", "year") if month_first else ("day", "month", "year")


def _date_format_signature(dt: date) -> tuple[bool, ...]:
    """Return the properties a permutation must preserve for a date to round-trip in every format.

    These are the digit counts of the day and month, and whether the day could be parsed as a month.
    """
    return dt.day < 10, dt.month < 10, dt.day <= 12


def _alphabets() -> Iterator[str]:
    yield from (digits, ascii_lowercase, ascii_uppercase)
    for script in _SCRIPTS:
        lower = "".join(
            letter
            for letter in map(chr, script)
            if letter.upper() != letter == letter.upper().lower()
        )
        yield from (lower, lower.upper())


_ALPHABET_BY_CHAR = {
    character: alphabet for alphabet in _alphabets() for character in alphabet
}


def _permute_characters(text: str, cipher: Cipher, tweak: str) -> str:
    """Permute digits to digits and letters within their script and case, leaving other characters unchanged."""
    alphabets = [_ALPHABET_BY_CHAR.get(character, character) for character in text]
    return "".join(cipher.symbols(text, alphabets, tweak))


def _fill_layout(layout: str, slot_pattern: str, replacements) -> str:
    remaining = iter(replacements)
    return re.sub(slot_pattern, lambda _: next(remaining), layout)


def _extract_digits(value: str) -> str:
    return re.sub(r"\D", "", value)


def _luhn_digit(payload: str) -> str:
    weighted = (
        int(digit) * (2 - index % 2) for index, digit in enumerate(reversed(payload))
    )
    return str(-sum(sum(divmod(product, 10)) for product in weighted) % 10)


def _iban_check_digits(country: str, account: str) -> str:
    return f"{98 - int(''.join(str(int(character, 36)) for character in f'{account}{country}00')) % 97:02}"


def _with_token_boundaries(pattern: str) -> str:
    """Wrap ``pattern`` so that it cannot match inside a longer word or number."""
    return rf"(?<!\w)(?<!\d\.)(?:{pattern})(?!\w|\.\d)"


_LETTER = r"\w\u00c0-\u024f\u0300-\u052f\u1e00-\u1eff"
_FIRST_GROUP = r"(?<!\d[-/])(?:2[2-7]|[3-9]\d)\d\d"
_YEAR = r"(?:19|20)\d\d"
_NUMERIC_DATES = "|".join(
    rf"{_YEAR}{sep}\d\d?{sep}\d\d?|\d\d?{sep}\d\d?{sep}{_YEAR}"
    for sep in ("-", "/", r"\.")
)

# These patterns must be matched with re.ASCII.
FORMATS = {
    "email": PiiFormat(
        rf"(?<![{_LETTER}.%+-])[{_LETTER}%+-][{_LETTER}.%+-]{{0,63}}+"
        rf"@(?:[{_LETTER}-]{{1,63}}+\.){{1,16}}(?!\d)[{_LETTER}]{{2,}}",
        _permute_email,
    ),
    "iban": PiiFormat(
        _with_token_boundaries(
            r"[A-Z]{2}\d\d(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){2,7}(?: [A-Z\d]{1,3})?)"
        ),
        _permute_iban,
        _iban_candidates,
        has_checksum=True,
    ),
    "card": PiiFormat(
        _with_token_boundaries(
            rf"4\d{{12}}|\d{{14,19}}|{_FIRST_GROUP}(?:(?:[ -]\d{{4}}){{3}}|[ -]\d{{6}}[ -]\d{{4,5}})"
        ),
        _permute_card,
        has_checksum=True,
    ),
    "ssn": PiiFormat(_with_token_boundaries(r"\d{3}-\d\d-\d{4}"), _permute_ssn),
    "ipv4": PiiFormat(
        _with_token_boundaries(r"\d{1,3}(?:\.\d{1,3}){3}"), _permute_ipv4
    ),
    "date": PiiFormat(
        rf"(?<!\w){_YEAR}-\d\d-\d\d(?=T\d)|"
        + _with_token_boundaries(
            rf"{_NUMERIC_DATES}|\d\d? (?:{_MONTH}),? {_YEAR}|(?:{_MONTH}) \d\d?,? {_YEAR}"
        ),
        _date,
    ),
    "phone": PiiFormat(
        _with_token_boundaries(
            r"(?:\+1[ .-]?|1[ .-])?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+[1-9](?:[ ()-]{0,2}\d){7,14}"
        ),
        _permute_phone,
        _phone_candidates,
    ),
}
