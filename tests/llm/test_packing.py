"""Tests that packing places every token exactly once in a near-minimal number of sequences."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest

from footfall.llm import packing, packing_plan
from footfall.llm.packing_plan import knapsack, plan_sequences, solve_fractional
from footfall.llm.queries import PACKING_VOCABULARY
from footfall.llm.token_ids import id_bytes, resolve_tokenizer_path
from tests.compare import sort_nulls_first, rows
from tests.llm.corpus import documents, make_edge_case_rows, make_random_text
from tests.llm.test_tokens import reference_token_ids


def test_knapsack_returns_best_value_for_each_capacity():
    assert knapsack(np.array([0, 0, 3, 5, 0, 7, 0, 0.0])).tolist() == [
        0,
        0,
        3,
        5,
        6,
        8,
        10,
        11,
    ]


def test_plan_is_optimal_where_best_fit_decreasing_is_suboptimal():
    histogram = {51: 600, 27: 600, 26: 600, 23: 1200}
    assert plan_sequences(histogram, 100) == {
        ((51, 1), (26, 1), (23, 1)): 600,
        ((27, 2), (23, 2)): 300,
    }


def reference_min_sequences(lengths: list[int], capacity: int) -> int:
    """Return the optimal sequence count via bitmask DP, minimizing (sequence count, last sequence fill) per subset."""
    best = [(1, 0)]
    for subset in range(1, 2 ** len(lengths)):
        predecessors = (
            (*best[subset ^ 1 << n], size)
            for n, size in enumerate(lengths)
            if subset >> n & 1
        )
        best.append(
            min(
                (n, used + size) if used + size <= capacity else (n + 1, size)
                for n, used, size in predecessors
            )
        )
    return best[-1][0]


def test_small_plans_are_near_optimal():
    cases = [
        np.random.default_rng(seed).integers(12, 60, 11).tolist() for seed in range(40)
    ]
    optimality_gaps = [
        plan_sequences(dict(Counter(lengths)), 100).total()
        - reference_min_sequences(lengths, 100)
        for lengths in cases
    ]
    assert set(optimality_gaps) <= {0, 1}
    assert sum(optimality_gaps) <= 4


def test_weights_reduce_sequence_count_for_large_chunks(monkeypatch):
    histogram = dict(
        Counter(np.random.default_rng(1).integers(100, 260, 20_000).tolist())
    )
    count_with_weights = plan_sequences(histogram, 512).total()
    monkeypatch.setattr(packing_plan, "LEARNING_RATE", 0)
    assert count_with_weights < plan_sequences(histogram, 512).total()


def test_fractional_solution_covers_demand_with_low_waste():
    demand = np.bincount(np.random.default_rng(1).integers(1, 120, 500), minlength=257)
    solution = solve_fractional(demand)
    covered = np.zeros(257)
    for pattern, amount in solution.items():
        for size, count in pattern:
            covered[size] += amount * count
    np.testing.assert_allclose(covered, demand, atol=1e-6)
    assert solution.total() < 1.01 * (demand @ np.arange(257)) / 256


@pytest.mark.parametrize(
    ("pieces", "scale"), [(0, 1), (1, 1), (40, 1), (3000, 1), (3000, 10**7 + 1)]
)
def test_plan_matches_histogram_and_is_near_lower_bound(pieces, scale):
    lengths = (
        np.random.default_rng(pieces)
        .lognormal(4.3, 0.9, pieces)
        .clip(1, 512)
        .astype(int)
    )
    histogram = {
        size: count * scale for size, count in Counter(lengths.tolist()).items()
    }
    plan = plan_sequences(histogram, 512)
    packed_counts = Counter()
    for pattern, sequence_count in plan.items():
        assert 0 < sum(size * count for size, count in pattern) <= 512
        for size, count in pattern:
            packed_counts[size] += sequence_count * count
    assert packed_counts == histogram
    assert plan.total() <= math.ceil(1.003 * lengths.sum() * scale / 512)


@pytest.mark.parametrize(
    "docs",
    [
        [*((n, make_random_text(n, n * 3)) for n in range(60)), *make_edge_case_rows()],
        [],
    ],
    ids=["odd", "empty"],
)
def test_sequences_contain_all_document_tokens(spark, docs):
    encoded = reference_token_ids(PACKING_VOCABULARY, [text or "" for _, text in docs])
    expected = sort_nulls_first(
        (doc_id, start // 256, start, id_bytes([*ids, 1][start : start + 256]))
        for (doc_id, _), ids in zip(docs, encoded, strict=True)
        for start in range(0, len(ids) + 1, 256)
    )
    chunks_df = packing.chunk_documents(
        documents(spark, docs),
        resolve_tokenizer_path(PACKING_VOCABULARY),
        1,
        capacity=256,
    )
    packed_df = packing.pack(chunks_df, capacity=256)
    assert rows(packed_df, "doc_id", "piece", "start", "ids") == expected

    unpacked = []
    for _, ids, doc_ids, offsets in rows(packing.assemble_sequences(packed_df)):
        assert len(ids) <= 4 * 256
        ends = [*offsets[1:], 256]
        unpacked += [
            (doc_id, ids[4 * start : 4 * end])
            for doc_id, start, end in zip(doc_ids, offsets, ends, strict=True)
        ]
    assert sort_nulls_first(unpacked) == sort_nulls_first(
        (doc_id, ids) for doc_id, _, _, ids in expected
    )


def test_packs_skewed_lengths_without_overlap(spark):
    chunks_df = spark.range(6000).selectExpr(
        "id % 5000 AS size", "IF(id % 6 = 0, 5, 1) AS length", "'old' AS offset"
    )
    packed_df = packing.pack(chunks_df, capacity=10)
    assert packed_df.columns == ["size", "length", "offset", "sequence_id"]
    occupied_positions = [
        10 * sequence + offset + n
        for _, length, offset, sequence in rows(packed_df)
        for n in range(length)
    ]
    assert sorted(occupied_positions) == list(range(10_000))


def test_rejects_invalid_chunk_lengths(spark):
    with pytest.raises(ValueError, match="3 pieces"):
        packing.pack(
            spark.sql("SELECT explode(array(NULL, 0, 10, 11)) AS length"), capacity=10
        )
