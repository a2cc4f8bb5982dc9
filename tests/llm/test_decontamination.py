"""Tests that the sketch-based search finds the same document and benchmark item pairs as a brute-force comparison."""

from __future__ import annotations

import random
import re

import pytest

from footfall.llm.decontamination import drop_contaminated, find_leaks
from tests.compare import sort_nulls_first, rows
from tests.llm.corpus import documents, make_edge_case_rows, make_random_text

SIZES = (1, 3, 5, 6, 9, 14, 19, 30, 54, 120, 700)
ITEMS = [
    *((size, make_random_text(size, size)) for size in SIZES),
    (800, "Große Straße, kleine Füße im Fluß"),
]
EDGE_CASE_ITEMS = [(900, None), (901, ""), (902, "?!"), (None, ITEMS[5][1]), ITEMS[6]]


def make_contaminated_documents() -> list[tuple]:
    """Embed each item verbatim, reformatted, truncated around the threshold, edited, and split across a long text."""
    rng, texts = random.Random(1), []
    for _, item in ITEMS:
        words = item.split()
        min_words = -(-4 * (len(words) - 4) // 5) + 4
        edited = [word if rng.random() > 0.04 else "changed" for word in words]
        fragmented = f"{' '.join(words[len(words) // 2 :])} {make_random_text(77, 900)} {' '.join(words[: len(words) // 2 + 3])}"
        variants = [
            item,
            item.upper().replace(" ", ",\n"),
            *map(" ".join, (words[:min_words], words[: min_words - 1], edited)),
        ]
        texts += [
            f"{make_random_text(88, rng.randrange(520))} {variant} {make_random_text(99, 9)}"
            for variant in (*variants, fragmented)
        ] + [item]
    texts += [" ".join(item for _, item in ITEMS), texts[40]]
    return [
        *enumerate(texts),
        (None, ITEMS[7][1]),
        (40, texts[40]),
        *make_edge_case_rows(),
    ]


def shingles(text: str | None, width: int = 5) -> set[tuple]:
    words = re.findall(r"[^\W_]+", (text or "").upper())
    return (
        {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, 1))
        }
        if words
        else set()
    )


def brute_force_pairs() -> list[tuple]:
    items = [
        (item_id, item_shingles)
        for item_id, text in ITEMS + EDGE_CASE_ITEMS
        if (item_shingles := shingles(text))
    ]
    docs = [
        (doc_id, {s for n in range(1, 6) for s in shingles(text, n)})
        for doc_id, text in make_contaminated_documents()
    ]
    pairs = {
        (doc_id, item_id, len(item_shingles & doc_shingles), len(item_shingles))
        for doc_id, doc_shingles in docs
        for item_id, item_shingles in items
    }
    return sort_nulls_first(
        (*pair, pair[2] / pair[3]) for pair in pairs if 5 * pair[2] >= 4 * pair[3]
    )


def benchmark(spark, items):
    return documents(spark, items).withColumnRenamed("doc_id", "item_id")


@pytest.mark.parametrize("max_broadcast_hashes", [10_000, 0])
def test_leaks_match_brute_force(spark, settings, capsys, max_broadcast_hashes):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    docs_df = documents(spark, make_contaminated_documents())
    items_df = benchmark(spark, ITEMS + EDGE_CASE_ITEMS)
    leaks_df = find_leaks(docs_df, items_df, max_broadcast_hashes=max_broadcast_hashes)
    leaks_df.explain()
    assert not re.search("Python|Arrow|Pandas|Cartesian", capsys.readouterr().out)
    expected = brute_force_pairs()
    assert {0.8, 1.0} < {pair[-1] for pair in expected}
    assert rows(leaks_df) == expected


def test_finds_item_shorter_than_a_shingle_at_any_offset(spark):
    # The benchmark items and documents are synthetic.
    items = [
        (1, "Zyx"),
        (2, "kiwi jazz"),
        (3, "wax vex quiz"),
        (4, "jay key wok yew"),
        (5, make_random_text(5, 20)),
    ]
    paddings = [(0, 300), (254, 300), (255, 300), (258, 0), (259, 0), (600, 0), (1, 0)]
    contaminated = [
        (
            i,
            f"{make_random_text(7, prefix_len)} {item}, {make_random_text(8, suffix_len)}",
        )
        for i, item in items[:4]
        for prefix_len, suffix_len in paddings
    ]
    texts = [text for _, text in contaminated] + [
        "jazz kiwi zyxw wax vex or quiz jay key wok",
        "kiwi",
    ]
    leaks_df = find_leaks(documents(spark, enumerate(texts)), benchmark(spark, items))
    assert rows(leaks_df) == sort_nulls_first(
        (n, item_id, 1, 1, 1.0) for n, (item_id, _) in enumerate(contaminated)
    )


def test_drops_only_contaminated_rows_when_ids_are_duplicated(spark):
    clean_rows = [(1, make_random_text(1000, 40)), *make_edge_case_rows()]
    docs_df = documents(
        spark, [*clean_rows, (1, f"So {ITEMS[6][1]}."), (None, ITEMS[6][1])]
    )
    result_df = drop_contaminated(docs_df, benchmark(spark, ITEMS))
    assert result_df.columns == docs_df.columns
    # The very long text happens to contain the single-word item, but none of the others.
    (matching_row,) = [
        row for row in clean_rows if ITEMS[0][1] in (row[1] or "").split()
    ]
    assert rows(result_df, "doc_id", "text") == sort_nulls_first(
        row for row in clean_rows if row != matching_row
    )
    assert rows(
        drop_contaminated(docs_df, benchmark(spark, ITEMS[1:])), "doc_id", "text"
    ) == sort_nulls_first(clean_rows)


@pytest.mark.parametrize(("docs", "items"), [([], ITEMS), (ITEMS, [])])
def test_empty_input_has_no_leaks(spark, docs, items):
    assert find_leaks(documents(spark, docs), benchmark(spark, items)).collect() == []
