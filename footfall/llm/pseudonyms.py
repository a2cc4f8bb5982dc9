"""Replace PII in text with keyed, format-preserving pseudonyms.

Supports payment cards, IBANs, social security numbers, phone numbers, IPv4 addresses, dates from 1900 to 2099 and the
local part of email addresses. Candidates that fail validation, such as a wrong check digit or 30 February, are left
unchanged. Pseudonyms pass the same validation and depend only on the value and the key. Equal values therefore map
consistently across documents and runs, and distinct values never collide, without a lookup table or shuffle.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator

from pyspark.sql import DataFrame

from footfall.llm.feistel import Cipher
from footfall.llm.personal_formats import FORMATS, permute, normalize_separators
from footfall.llm.runtime import map_texts

SPANS_SCHEMA = "pii_spans array<struct<kind: string, start: int, end: int>>"

_PATTERNS = {
    kind: re.compile(pii_format.pattern, re.ASCII)
    for kind, pii_format in FORMATS.items()
}
_CANDIDATE = re.compile(
    "|".join(pii_format.pattern for pii_format in FORMATS.values()), re.ASCII
)

# Every supported value is on a single line and has a digit or @ near its start, so only those regions are searched.
_PREFILTER = re.compile(r"[0-9@](?:[^0-9@\n]{0,400}+[0-9@])*+[^\n]{0,300}")
_LOOKBACK_CHARS = 64


def pseudonymize(docs: DataFrame, key: bytes) -> DataFrame:
    """Pseudonymize PII in ``text`` and add ``pii_spans`` with each pseudonym's kind and offsets in the new text.

    Offsets are zero-based code point indices with an exclusive end. Null, empty and PII-free texts are returned
    unchanged with no spans. Rows are processed independently in linear time, so duplicates, very long texts and
    empty DataFrames need no special handling. An existing ``pii_spans`` column is overwritten. Anyone who has
    ``key`` can reverse the pseudonymization.
    """
    cipher = Cipher(key)
    return map_texts(
        docs,
        "text",
        f"text string, {SPANS_SCHEMA}",
        lambda text: pseudonymize_text(text, cipher),
    )


def restore(docs: DataFrame, key: bytes) -> DataFrame:
    """Reverse :func:`pseudonymize` by restoring the original values in ``text`` and dropping ``pii_spans``."""
    cipher = Cipher(key, backwards=True)

    def restore_text(text: str | None, spans: list[dict] | None) -> tuple[str | None]:
        span_tuples = (
            (span["kind"], span["start"], span["end"]) for span in spans or ()
        )
        replacements = (
            (kind, start, end, permute(kind, text[start:end], cipher)[0])
            for kind, start, end in span_tuples
        )
        return _apply_replacements(text, replacements)[:1]

    return map_texts(docs, "text", "text string", restore_text, "pii_spans").drop(
        "pii_spans"
    )


def pseudonymize_text(
    text: str | None, cipher: Cipher
) -> tuple[str | None, list[tuple[str, int, int]]]:
    """Return the pseudonymized text and a ``(kind, start, end)`` span for each pseudonym."""
    return _apply_replacements(text, _select_replacements(text or "", cipher))


def _select_replacements(
    text: str, cipher: Cipher
) -> Iterator[tuple[str, int, int, str]]:
    """Return ``(kind, start, end, pseudonym)`` for each PII value, from left to right.

    Adjacent numbers can be parsed in several ways. Weighted interval scheduling selects the valid, non-overlapping
    candidates that cover the most characters, with double weight for formats that have a checksum.
    """
    candidates = sorted(
        _find_candidate_replacements(text, cipher), key=lambda candidate: candidate[2]
    )
    ends = [end for _, _, end, _ in candidates]
    best_scores = [0]
    for kind, start, end, _ in candidates:
        weight = 2 if kind in FORMATS and FORMATS[kind].has_checksum else 1
        best_scores.append(
            max(
                best_scores[-1],
                best_scores[bisect_right(ends, start)] + weight * (end - start),
            )
        )
    selected, n_remaining = [], len(candidates)
    while n_remaining:
        if best_scores[n_remaining] == best_scores[n_remaining - 1]:
            n_remaining -= 1
        else:
            selected.append(candidates[n_remaining - 1])
            n_remaining = bisect_right(ends, selected[-1][1])
    return reversed(selected)


def _find_candidate_replacements(
    text: str, cipher: Cipher
) -> Iterator[tuple[str, int, int, str]]:
    normalized = text if text.isascii() else normalize_separators(text)
    position = 0
    for region in _PREFILTER.finditer(normalized):
        position = max(position, region.start() - _LOOKBACK_CHARS)
        while candidate := _CANDIDATE.search(normalized, position, region.end()):
            start = candidate.start()
            position = candidate.start() + 1
            for kind, pattern in _PATTERNS.items():
                for prefix in (
                    FORMATS[kind].readings(match[0])
                    if (match := pattern.match(normalized, start))
                    else ()
                ):
                    if replacement := permute(
                        kind, text[start : start + len(prefix)], cipher
                    ):
                        yield replacement[1], start, start + len(prefix), replacement[0]


def _apply_replacements(
    text: str | None, replacements: Iterator[tuple[str, int, int, str]]
) -> tuple[str | None, list]:
    parts, spans, position, shift = [], [], 0, 0
    for kind, start, end, replacement in replacements:
        parts += [text[position:start], replacement]
        spans.append((kind, start + shift, start + shift + len(replacement)))
        position = end
        shift = shift + len(replacement) - (end - start)
    return "".join([*parts, text[position:]]) if spans else text, spans
