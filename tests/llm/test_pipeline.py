"""Tests that each pipeline stage applies its filter and clean documents end up in the packed sequences."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from footfall.session import materialize_and_reset_stats
from tests.compare import sort_nulls_first, rows
from tests.llm.corpus import (
    A_TO_M,
    DOCUMENT_SCHEMA,
    N_TO_Z,
    documents,
    make_edge_case_rows,
    make_language_text,
    make_near_duplicates,
)

FOOTER = make_language_text(501, 9, A_TO_M)
ITEM = make_language_text(500, 20, A_TO_M)
CLEAN = [
    (
        n,
        make_language_text(n, 2000 if n == 0 else 60, (A_TO_M, N_TO_Z)[n % 2]),
        "ab"[n % 2],
    )
    for n in range(20)
]
DIRTY_ROWS = [
    (30, None),
    (31, "12 + 34"),
    *((n, f"{make_language_text(n, 60, A_TO_M)}\n{FOOTER}") for n in (32, 33)),
    (34, FOOTER),
    (35, CLEAN[1][1]),
    (36, CLEAN[0][1] + " mane"),
    (37, f"{make_language_text(37, 60, A_TO_M)} {ITEM}"),
    CLEAN[2],
]


def export(folder, docs: list[tuple], benchmark_text: str = ITEM) -> str:
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, row, strict=False)) for row in docs],
        DOCUMENT_SCHEMA,
    )
    pq.write_table(table, folder / "documents.parquet")
    pq.write_table(
        pa.table(dict(item_id=[1], text=[benchmark_text])), folder / "benchmark.parquet"
    )
    return str(folder)


def test_each_stage_drops_expected_rows_and_preserves_schema(spark, tmp_path):
    input_dir = export(tmp_path, CLEAN + DIRTY_ROWS)
    docs_df = input_df = documents(spark, CLEAN + DIRTY_ROWS)
    remaining_ids = {row[0] for row in CLEAN + DIRTY_ROWS}
    for (_, stage), removed_ids in zip(
        corpus_pipeline.STAGES[:-1], ({30, 31}, {34}, {35, 36}, {37}), strict=True
    ):
        docs_df, remaining_ids = (
            materialize_and_reset_stats(stage(spark, docs_df, input_dir)),
            remaining_ids - removed_ids,
        )
        assert docs_df.dtypes == input_df.dtypes
        assert {doc_id for (doc_id,) in rows(docs_df, "doc_id")} == remaining_ids
    stripped_rows = [
        (n, make_language_text(n, 60, A_TO_M), len(make_language_text(n, 60, A_TO_M)))
        for n in (32, 33)
    ]
    assert (
        rows(docs_df, "doc_id", "text", "n_chars")
        == [(*row[:2], None) for row in CLEAN] + stripped_rows
    )
    packed_df = corpus_pipeline.pack_sequences(spark, docs_df, input_dir)
    assert [
        doc_id for (doc_id,) in rows(packed_df.filter("piece = 0"), "doc_id")
    ] == sorted(remaining_ids)


@pytest.mark.parametrize("line_words", [(38, 2, 7, 1), (9, 12, 9)])
def test_drops_benchmark_leaks_partially_stripped_as_boilerplate(
    spark, tmp_path, line_words
):
    # The benchmark item and documents are synthetic.
    benchmark_text = "\n".join(
        make_language_text(600 + n, word_count, A_TO_M)
        for n, word_count in enumerate(line_words)
    )
    ids = (40, 41, None)
    contaminated_rows = [
        (
            i,
            f"{make_language_text(610 + n, 30, A_TO_M)} {benchmark_text} {make_language_text(620 + n, 30, A_TO_M)}",
        )
        for n, i in enumerate(ids)
    ]
    clean_rows = [
        (i, make_language_text(630 + n, 30, A_TO_M)) for n, i in enumerate(ids)
    ]
    words = benchmark_text.split()
    interleaved_row = (
        42,
        f"\n{FOOTER}\n".join(
            " ".join(words[n : n + 6]) for n in range(0, len(words), 6)
        ),
    )
    input_rows = [
        *contaminated_rows,
        interleaved_row,
        *((i, f"{text}\n{FOOTER}") for i, text in clean_rows),
        *make_edge_case_rows(),
    ]
    input_dir = export(tmp_path, input_rows, benchmark_text)
    stripped_df = materialize_and_reset_stats(
        corpus_pipeline.strip_boilerplate(
            spark, documents(spark, input_rows), input_dir
        )
    )
    assert stripped_df.count() == len(input_rows)
    decontaminated_df = corpus_pipeline.drop_benchmark_leaks(
        spark, stripped_df, input_dir
    )
    assert rows(decontaminated_df, "doc_id", "text") == sort_nulls_first(
        [*clean_rows, *make_edge_case_rows()]
    )


def test_strip_boilerplate_preserves_null_and_blank_input_texts(spark):
    docs_df = documents(spark, make_edge_case_rows())
    assert rows(corpus_pipeline.strip_boilerplate(spark, docs_df, "")) == rows(docs_df)


def test_each_near_duplicate_cluster_retains_an_intact_text(spark):
    clusters = [
        make_near_duplicates(1, 3),
        make_near_duplicates(2, 50),
        [make_language_text(3, 500, A_TO_M) + "\n" * n for n in range(3)],
    ]
    docs_df = documents(
        spark, enumerate(text for cluster in clusters for text in cluster)
    )
    stripped_df = materialize_and_reset_stats(
        corpus_pipeline.strip_boilerplate(spark, docs_df, "")
    )
    retained_texts = {
        text
        for (text,) in rows(
            corpus_pipeline.keep_one_of_each_copy(spark, stripped_df, ""), "text"
        )
    }
    retained_counts = [
        len(retained_texts.intersection(cluster)) for cluster in clusters
    ]
    assert sum(retained_counts) == len(retained_texts) < 30
    assert min(retained_counts) == retained_counts[2] == 1


@pytest.mark.parametrize("n_chars", [[], ["'many' AS n_chars"]])
def test_strip_boilerplate_accepts_missing_or_non_numeric_n_chars(spark, n_chars):
    docs_df = documents(spark, DIRTY_ROWS[2:5]).selectExpr("doc_id", "text", *n_chars)
    expected = [
        (n, make_language_text(n, 60, A_TO_M), *["many"] * len(n_chars))
        for n in (32, 33)
    ]
    assert rows(corpus_pipeline.strip_boilerplate(spark, docs_df, "")) == expected


def test_single_word_benchmark_item_is_reported_and_drops_no_rows(
    spark, tmp_path, caplog
):
    input_dir = export(tmp_path, CLEAN, CLEAN[0][1].split()[0])
    assert corpus_pipeline.drop_benchmark_leaks(
        spark, documents(spark, CLEAN), input_dir
    ).count() == len(CLEAN)
    assert rows(spark.read.parquet(caplog.messages[0].split()[-1]), "item_id") == [(1,)]


def test_rejects_corpus_without_language_labels(spark, tmp_path):
    with pytest.raises(ValueError, match="No language"):
        corpus_pipeline.run(spark, export(tmp_path, [row[:2] for row in CLEAN]))


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, export(tmp_path, [])).collect() == []
