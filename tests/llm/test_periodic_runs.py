"""Tests that the suffix automaton finds the same periodic runs as a brute-force search over all periods."""

from __future__ import annotations

import random
from itertools import product

import pytest

from footfall.llm import suffix_automaton
from footfall.llm.periodic_runs import collapse_runs, find_runs
from tests.compare import sort_nulls_first, rows
from tests.llm.corpus import (
    COLLIDING_COLUMNS,
    documents,
    make_edge_case_rows,
    measure_peak_memory,
    make_random_text,
)


def reference_runs(words, min_words: int = 12) -> list[tuple[int, int, int]]:
    smallest_period = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        for position in range(len(words) - period + 1):
            if (
                position == len(words) - period
                or words[position] != words[position + period]
            ):
                if (length := position - start + period) >= max(min_words, 2 * period):
                    smallest_period.setdefault((start, length), period)
                start = position + 1
    return sorted(
        ((*span, period) for span, period in smallest_period.items()),
        key=lambda run: run[::2],
    )


def reference_retained_words(words, runs) -> list:
    dropped = {
        position
        for start, length, period in runs
        for position in range(start + period, start + length)
    }
    return [word for position, word in enumerate(words) if position not in dropped]


def fibonacci_word(length: int) -> str:
    previous, current = "a", "ab"
    while len(current) < length:
        previous, current = current, current + previous
    return current[:length]


def test_matches_reference_on_all_short_binary_sequences():
    for words in (
        text for length in range(12) for text in product("ab", repeat=length)
    ):
        assert find_runs(words, 2) == reference_runs(words, 2)


@pytest.mark.parametrize("min_words", [2, 12])
def test_nested_and_overlapping_repetitions(min_words):
    rng = random.Random(min_words)
    for _ in range(300):
        words = rng.choices("abcd", k=3)
        while len(words) < 90:
            words += words[rng.randrange(len(words)) :] * rng.randint(
                1, 3
            ) + rng.choices("abcd", k=1)
        assert find_runs(words, min_words) == reference_runs(words, min_words)
    assert find_runs(fibonacci_word(700), min_words) == reference_runs(
        fibonacci_word(700), min_words
    )


def test_minimum_run_length_and_long_period():
    assert find_runs("a" * 11) == []
    assert find_runs("x" + "a" * 12) == [(1, 12, 1)]
    assert find_runs("abcdefg" + "abcdef") == []
    assert find_runs([*range(30_000)] * 2) == [(0, 60_000, 30_000)]


@pytest.mark.parametrize(
    "words",
    ["a" * 20_000, "a" * 10_000 + "b" + "a" * 10_000, fibonacci_word(20_000)],
    ids=len,
)
def test_rotations_per_word_are_bounded_on_long_suffix_link_chains(monkeypatch, words):
    rotations = []
    original_rotate = suffix_automaton._rotate
    monkeypatch.setattr(
        suffix_automaton,
        "_rotate",
        lambda *args: rotations.append(original_rotate(*args)),
    )
    assert find_runs(words)
    assert len(rotations) < 30 * len(words)


def test_packed_states_match_reference_with_bounded_memory(monkeypatch):
    monkeypatch.setattr(suffix_automaton, "_MAX_LISTED_STATES", 0)
    rng = random.Random(1)
    for words in (
        fibonacci_word(300),
        *(rng.choices("ab", k=length) for length in range(80)),
    ):
        assert find_runs(words, 2) == reference_runs(words, 2)
    high_cardinality_words = rng.choices(range(5000), k=20_000)
    assert measure_peak_memory(lambda: find_runs(high_cardinality_words)) < 220 * len(
        high_cardinality_words
    )


@pytest.mark.parametrize("with_rows", [True, False])
def test_collapse_runs_reports_runs_and_removes_repeats(spark, with_rows):
    repetitive_rows = [
        (1, f"{make_random_text(1, 9)}\n" + "buy  now\t" * 7 + "end"),
        (2, "No no " * 6),
        (3, "a\xa0b " * 12),
    ] * with_rows
    plain_rows = make_edge_case_rows() * with_rows
    collapsed_df = collapse_runs(
        documents(spark, repetitive_rows + plain_rows).selectExpr("*", "1 AS runs")
    )
    expected = [
        (1, [[9, 14, 2]], f"{make_random_text(1, 9)} buy now end"),
        (2, [[0, 12, 2]], "No no"),
    ]
    expected.append((3, [[0, 12, 1]], "a\xa0b"))
    expected = expected * with_rows + [
        (doc_id, [], " ".join((text or "").split())) for doc_id, text in plain_rows
    ]
    runs_expr = "transform(runs, run -> array(run.start, run.length, run.period))"
    assert rows(
        collapsed_df, "doc_id", runs_expr, "collapsed_text"
    ) == sort_nulls_first(expected)
    assert set(COLLIDING_COLUMNS) < set(collapsed_df.columns)


def test_keep_layout_preserves_whitespace_around_runs(spark):
    repetitive_row = (
        1,
        "  Título\n\n- first\n" + "buy  now\t" * 6 + "buy now\r\n\n    indented end\n",
    )
    plain_rows = [*make_edge_case_rows(), (2, "word" + " " * 300_000)]
    collapsed_df = collapse_runs(
        documents(spark, [repetitive_row, *plain_rows]), keep_layout=True
    )
    expected = [
        (1, "  Título\n\n- first\nbuy  now\r\n\n    indented end\n"),
        *((n, text or "") for n, text in plain_rows),
    ]
    assert rows(collapsed_df, "doc_id", "collapsed_text") == sort_nulls_first(expected)
