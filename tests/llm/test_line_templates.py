"""Tests that recurring lines are removed regardless of their variable fields and all other text is preserved."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import pytest

from footfall.llm.line_templates import drop_recurring_lines
from tests import by_hand
from tests.compare import sort_nulls_first, rows
from tests.llm.corpus import (
    COLLIDING_COLUMNS,
    documents,
    make_edge_case_rows,
    make_random_text,
    make_near_duplicates,
)

NAMES = ("ana", "bo", "chidi")
PASSAGE = make_random_text(50, 80)

# Case name -> (the middle lines of three otherwise unrelated documents, whether those lines should be dropped).
CASES = {
    "the same line": (["All rights reserved."] * 3, True),
    "a long passage": ([PASSAGE] * 3, True),
    "other spacing": (["Back to top", " Back  to\ttop\r", "Back to top "], True),
    "numbers": ([f"Page {n} of 1{n}" for n in range(3)], True),
    "addresses": (
        [f"{name}@example.org wrote at http://{name}.example" for name in NAMES],
        True,
    ),
    "learned fields": (
        [
            f"Posted by {name} in the {name[::-1]} section of this site"
            for name in NAMES
        ],
        True,
    ),
    "one variant": (
        ["Sign up for our weekly letter now"] * 2
        + ["Sign up for our monthly letter now"],
        True,
    ),
    "only two documents": (["Seen twice", "Seen twice", "Seen once only"], False),
    "one document": (["Chorus\nChorus\nChorus", "Verse one", "Verse two"], False),
    "a common opening": (
        [f"It was {make_random_text(n, 7)}" for n in range(60, 63)],
        False,
    ),
    "short lines": ([f"We went to {name}" for name in NAMES], False),
    "other leading tokens": (
        [f"{name} has joined the room for a chat" for name in NAMES],
        False,
    ),
    "rows of figures": ([f"{n} 2{n} 3{n}" for n in range(3)], False),
    "blank lines": (["", "", ""], False),
}
DUPLICATE_ROWS = [(8000 + n, "A text\nthat was copied") for n in range(5)]


def make_case_rows(case_index: int, middle_lines: list[str | None]) -> list[tuple]:
    ids = range(100 + 3 * case_index, 103 + 3 * case_index)
    texts = (
        [make_random_text(n, 12), middle, make_random_text(1000 + n, 12)]
        for n, middle in zip(ids, middle_lines, strict=True)
    )
    return [
        (n, "\n".join(line for line in lines if line is not None))
        for n, lines in zip(ids, texts, strict=True)
    ]


@pytest.fixture(scope="module")
def cleaned(spark):
    case_rows = [
        row
        for case_index, (lines, _) in enumerate(CASES.values())
        for row in make_case_rows(case_index, lines)
    ]
    boilerplate_only_rows = [
        (7000, "All rights reserved.\nPage 9 of 9"),
        (None, "All rights reserved."),
    ]
    return (
        drop_recurring_lines(
            documents(
                spark,
                case_rows
                + DUPLICATE_ROWS
                + boilerplate_only_rows
                + make_edge_case_rows(),
            )
        )
        .toArrow()
        .to_pylist()
    )


@pytest.mark.parametrize("case", CASES)
def test_drops_line_only_when_template_recurs(cleaned, case):
    lines, should_drop = CASES[case]
    for doc_id, expected in make_case_rows(
        list(CASES).index(case), [None] * 3 if should_drop else lines
    ):
        actual = [
            (row["text"], row["dropped_lines"])
            for row in cleaned
            if row["doc_id"] == doc_id
        ]
        assert actual == [(expected, [1] if should_drop else [])]


def test_drops_frequent_short_lines_with_one_variable_word(spark):
    # The names and lines are synthetic.
    names = [f"{letter}ara" for letter in "bcdfghklmn"]
    stop_words = ("the", "of", "and", "to")
    templates = ("Posted by {}", "Filed under {}", "Share this {} with friends")
    boilerplate = [template.format(name) for template in templates for name in names]
    content_lines = [
        *(f"We went to {name}" for name in names[1:]),
        *(
            f"{first} {second} {name}"
            for first in stop_words
            for second in stop_words
            for name in names
        ),
        *(f"They saw {name} {name[::-1]}" for name in names),
        *(f"1 2 {n}" for n in range(10)),
        *(f"1 2 {name}" for name in names),
        "\n".join(f"Sing along {name}" for name in names),
    ]
    docs = [
        (n, f"{make_random_text(n, 12)}\n{line}")
        for n, line in enumerate(boilerplate + content_lines)
    ]
    expected = [
        (n, make_random_text(n, 12) if n < len(boilerplate) else text)
        for n, text in docs
    ]
    assert rows(
        drop_recurring_lines(documents(spark, docs)), "doc_id", "text"
    ) == sort_nulls_first(expected)


def test_preserves_near_duplicates_but_drops_footer_shared_with_unrelated_documents(
    spark,
):
    plain_texts = [
        *make_near_duplicates(1, 3),
        *make_near_duplicates(2, 50),
        *(make_random_text(3, 90) + "\n" * n for n in range(3)),
    ]
    footer_doc_bodies = [
        *make_near_duplicates(4, 30),
        make_random_text(5, 40),
        make_random_text(6, 40),
    ]
    docs_df = documents(
        spark,
        enumerate(
            plain_texts
            + [f"{text}\nAll rights reserved." for text in footer_doc_bodies]
        ),
    )
    assert rows(drop_recurring_lines(docs_df), "doc_id", "text") == list(
        enumerate(plain_texts + footer_doc_bodies)
    )


def reference_dropped_lines(texts: set[str]) -> dict[str, list[int]]:
    """Return each text's dropped line indices, using dictionaries instead of joins. Omits the short-template rules."""

    def mask_line(line: str) -> tuple[str, ...]:
        tokens = re.findall(r"\S+", line, re.ASCII)
        masked = [
            "<*>" if re.search("[0-9@]|://", token) else token for token in tokens
        ]
        return tuple(masked if any(map(str.isalpha, "".join(masked))) else tokens)

    def get_fields(tokens: tuple) -> list[tuple]:
        return [(len(tokens), tokens[:2], *field) for field in enumerate(tokens)]

    lines = {
        text: {
            n: shape
            for n, line in enumerate(text.split("\n"))
            if (shape := mask_line(line))
        }
        for text in texts
    }
    shapes = {shape for doc_shapes in lines.values() for shape in doc_shapes.values()}
    support = Counter(field for shape in shapes for field in get_fields(shape))

    def get_template_keys(tokens: tuple) -> set:
        ranked = sorted(
            (support[field] for field in get_fields(tokens) if support[field] > 1),
            reverse=True,
        )
        thresholds = ranked[max(math.ceil(len(tokens) * 7 / 10), 5) - 1 :][:1]
        return {
            tokens,
            *(
                frozenset(
                    field
                    for field in get_fields(tokens)
                    if 2 * support[field] > threshold
                )
                for threshold in thresholds
            ),
        }

    texts_by_affix = defaultdict(set)
    texts_by_template = defaultdict(set)
    for text, shape in (
        (text, shape) for text in texts for shape in lines[text].values()
    ):
        for index, keys in (
            (texts_by_affix, (shape[:8], shape[-8:])),
            (texts_by_template, get_template_keys(shape)),
        ):
            for key in keys:
                index[key].add(text)

    def is_near_duplicate(text: str) -> bool:
        doc_shapes = lines[text].values()
        sizes = [
            (
                len(" ".join(shape).encode()),
                texts_by_affix[shape[:8]] | texts_by_affix[shape[-8:]],
            )
            for shape in doc_shapes
        ]
        return sum(
            size for size, matching_texts in sizes if len(matching_texts) > 1
        ) >= 0.8 * sum(size for size, _ in sizes)

    near_duplicates = set(filter(is_near_duplicate, texts))

    def should_drop(key, text: str) -> bool:
        unrelated_count = len(texts_by_template[key] - near_duplicates)
        duplicate_count = len(texts_by_template[key] & near_duplicates)
        return unrelated_count + min(duplicate_count, 1) >= 3 and (
            text not in near_duplicates or 20 * unrelated_count >= duplicate_count
        )

    return {
        text: [
            n
            for n, shape in lines[text].items()
            if any(should_drop(key, text) for key in get_template_keys(shape))
        ]
        for text in texts
    }


def test_dropped_lines_match_reference_on_sample_documents(spark, data_dir):
    input_rows = by_hand.table(data_dir, "documents")
    dropped = reference_dropped_lines({row["text"] or "" for row in input_rows})
    assert sum(map(len, dropped.values())) > 100
    cleaned_df = drop_recurring_lines(
        spark.read.parquet(f"{data_dir}/documents.parquet")
    )
    expected = [(row["doc_id"], dropped[row["text"] or ""]) for row in input_rows]
    assert rows(cleaned_df, "doc_id", "dropped_lines") == sorted(expected)


def test_preserves_duplicates_and_edge_case_rows(cleaned):
    actual = [
        (row["doc_id"], row["text"])
        for row in cleaned
        if (row["doc_id"] or 7000) >= 7000
    ]
    assert sort_nulls_first(actual) == sort_nulls_first(
        [*DUPLICATE_ROWS, *make_edge_case_rows(), (7000, ""), (None, "")]
    )
    assert {row[name] for row in cleaned for name in COLLIDING_COLUMNS} == {"extra"}


def test_empty_input_returns_no_rows(spark):
    assert drop_recurring_lines(documents(spark, [])).collect() == []


def test_plan_shuffles_text_once_and_has_no_python_udfs(
    spark, tiny_dir, settings, capsys
):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.enabled": False,
        }
    )
    drop_recurring_lines(spark.read.parquet(f"{tiny_dir}/documents.parquet")).explain(
        "formatted"
    )
    plan = capsys.readouterr().out
    assert not re.search("Python|Arrow|Pandas|Cartesian", plan)
    assert len(re.findall(r"\) Exchange\nInput .*\brow#", plan)) == 1
