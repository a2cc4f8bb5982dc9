"""Detect and collapse repeated word sequences, such as those produced by broken scrapers and text generators.

A *run* is a maximal repetition: a sequence of at least ``2 * q`` words with smallest period ``q`` (words ``q`` apart
are identical) that cannot be extended in either direction. Runs may overlap or be nested. A single pass of
:mod:`footfall.llm.suffix_automaton` over the words finds all runs, regardless of period.
"""

from __future__ import annotations

import re
from collections.abc import Hashable, Sequence
from itertools import compress
from typing import NamedTuple

from pyspark.sql import DataFrame

from footfall.llm.runtime import map_texts
from footfall.llm.suffix_automaton import find_leading_squares

MIN_RUN_WORDS = 12

_RESULT_SCHEMA = (
    "runs array<struct<start: long, length: long, period: long>>, collapsed_text string"
)
_WORD_WITH_LEADING_WHITESPACE = re.compile(rb"\s*\S+")


class Run(NamedTuple):
    """A periodic run's zero-based start index, length and smallest period, all measured in words."""

    start: int
    length: int
    period: int


def collapse_runs(
    docs: DataFrame, min_words: int = MIN_RUN_WORDS, keep_layout: bool = False
) -> DataFrame:
    """Add ``runs`` (at least ``min_words`` long, sorted by start and period) and ``collapsed_text`` for each full text.

    Words are split on ASCII whitespace and compared exactly. Collapsing removes every word that falls after the first
    period of any run and joins the rest with single spaces. Null, empty and blank texts have no runs and collapse to
    an empty string. Very long texts need about 250 bytes of task memory per word. Rows are processed independently
    without a shuffle, so duplicates, null ids and empty DataFrames pass through. Existing ``runs`` and
    ``collapsed_text`` columns are overwritten.

    With ``keep_layout``, only the repeated words and their leading whitespace are removed. Other line breaks and
    indentation are preserved, and a text without runs is returned unchanged, except that null becomes an empty string.
    """

    def collapse(text: str | None) -> tuple[list[Run], bytes]:
        data = (text or "").encode()
        words = data.split()
        runs = find_runs(words, min_words)
        return runs, (
            _remove_repeats_preserving_layout(data, runs)
            if keep_layout
            else b" ".join(drop_repeated_periods(words, runs))
        )

    return map_texts(docs, "text", _RESULT_SCHEMA, collapse)


def find_runs(words: Sequence[Hashable], min_words: int = MIN_RUN_WORDS) -> list[Run]:
    """Return runs of at least ``min_words`` words, sorted by start and period.

    Each run is found by extending its leading square (its first two periods) to the right.
    """
    runs = []
    for end, period in find_leading_squares(words):
        start = end - 2 * period
        while end < len(words) and words[end] == words[end - period]:
            end += 1
        if end - start >= min_words:
            runs.append(Run(start, end - start, period))
    return sorted(runs, key=lambda run: (run.start, run.period))


def drop_repeated_periods(words: Sequence, runs: Sequence[Run]) -> list:
    """Return ``words`` without those that fall after the first period of any run."""
    keep_mask = bytearray([1]) * len(words)
    for start, length, period in runs:
        keep_mask[start + period : start + length] = bytes(length - period)
    return list(compress(words, keep_mask))


def _remove_repeats_preserving_layout(data: bytes, runs: Sequence[Run]) -> bytes:
    body = data.rstrip()
    return (
        b"".join(
            drop_repeated_periods(_WORD_WITH_LEADING_WHITESPACE.findall(body), runs)
        )
        + data[len(body) :]
    )
