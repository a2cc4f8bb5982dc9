"""Tests that the pruned scan returns the same hard negatives as brute-force scoring. All vectors are synthetic."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from footfall.llm import hard_negatives
from footfall.llm.hard_negatives import mine_hard_negatives
from footfall.llm.vertical_scan import ColumnBlock
from footfall.session import materialize_and_reset_stats
from tests.compare import rows
from tests.llm.corpus import measure_peak_memory

SCHEMA = "vec_id long, label int, embedding array<double>"


def reference_hard_negatives(records: list[tuple], anchor_stride: int) -> list[tuple]:
    quantized = {
        vec_id: (label, [math.floor(256 * x) for x in vector])
        for vec_id, label, vector in records
    }
    results = []
    for anchor_id, (label, anchor) in quantized.items():
        scores = {
            n: sum(a * x for a, x in zip(anchor, vector, strict=False))
            for n, (_, vector) in quantized.items()
        }
        ranked = (
            sorted(scores.keys() - {anchor_id}, key=lambda n: (-scores[n], n))
            if anchor_id % anchor_stride == 0
            else []
        )
        for pos_id in [n for n in ranked if quantized[n][0] == label][:5]:
            pos_score = scores[pos_id]
            neg_ids = [
                n
                for n in ranked
                if quantized[n][0] != label
                and 50 * pos_score <= 100 * scores[n] <= 95 * pos_score
            ]
            results += [
                (anchor_id, pos_id, rank, n, pos_score, scores[n])
                for rank, n in enumerate(neg_ids[:3], 1)
            ]
    return sorted(results)


@pytest.mark.parametrize("size", [2, 300, 3 * 10**5, 4 * 10**8])
def test_block_search_is_exact_at_any_magnitude(size):
    rng = np.random.default_rng(size)
    vectors = np.rint(
        size * rng.uniform(-1, 1, (600, 40)) * 0.85 ** rng.permutation(40)
    ).astype(np.int64)
    block = ColumnBlock(vectors, vectors[:60])
    for anchor in vectors[:60]:
        scores, eligible = (vectors @ anchor).tolist(), rng.random(600) < rng.choice(
            [0, 0.01, 0.9]
        )
        windows = [
            (-(2**63), 2**63 - 1),
            (1, 0),
            *(sorted(rng.choice(scores, 2).tolist()) for _ in range(4)),
        ]
        ranked = sorted(np.flatnonzero(eligible).tolist(), key=lambda row: -scores[row])
        for query_windows in (windows, windows[1:], windows[2:3]):
            expected = [
                [(n, scores[n]) for n in ranked if low <= scores[n] <= high][:3]
                for low, high in query_windows
            ]
            assert block.search(anchor, eligible, query_windows, 3) == expected


def test_search_prunes_most_cells_when_few_dimensions_dominate():
    rng = np.random.default_rng(1)
    vectors = (
        np.rint(rng.normal(0, 900, (5000, 64)) * 0.9 ** rng.permutation(64)).astype(
            np.int64
        )
        | 1
    )
    block = ColumnBlock(vectors, vectors[:1])
    assert (
        len(block.search(vectors[0], np.ones(5000, bool), [(10**5, 10**6)], 3)[0]) == 3
    )
    assert block.cells_read < vectors.size / 3


@pytest.mark.parametrize("tile_rows", [40, 10_000])
def test_matches_brute_force_for_any_tile_size(spark, tile_rows):
    rng = np.random.default_rng(2)
    records = [(n, n % 4, rng.normal(0, 0.2, 20).tolist()) for n in range(-20, 130)]
    records += [(n, n % 3, records[0][2]) for n in range(130, 200)]
    records += [
        (300, 1, [0.0] * 20),
        (303, 2, []),
        (306, 0, [0.5, -0.5]),
        (309, 9, records[1][2]),
        (312, 1, [1e6] * 25),
    ]
    invalid = [
        (3000, None, [1.0]),
        (3003, 1, None),
        (None, 1, [1.0]),
        (3006, 1, [1.0, None]),
    ]
    invalid += [(3009, 1, [math.nan]), (3012, 1, [-math.inf]), (3015, 1, [1e30])]
    df = spark.createDataFrame(records + records[:9] + invalid, SCHEMA)
    colliding_df = df.withColumns(
        dict.fromkeys(("vector", "is_anchor", "score", "rank", "tile"), F.lit("extra"))
    )
    assert rows(
        mine_hard_negatives(colliding_df, F.expr("vec_id % 3 = 0"), tile_rows=tile_rows)
    ) == reference_hard_negatives(records, 3)


def test_later_scan_rounds_return_fewer_candidates_without_losing_results(
    spark, monkeypatch
):
    rng = np.random.default_rng(3)
    original_scan = hard_negatives._TileGrid._scan
    hits_per_block = []
    records = [(n, n % 2, rng.normal(0, 0.2, 12).tolist()) for n in range(2400)]

    def scan_spy(grid, blocks, *args):
        hits_df = materialize_and_reset_stats(original_scan(grid, blocks, *args))
        hits_per_block.append(hits_df.count() / len(blocks))
        return hits_df

    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 1)
    monkeypatch.setattr(hard_negatives._TileGrid, "_scan", scan_spy)
    result_df = mine_hard_negatives(
        spark.createDataFrame(records, SCHEMA), F.expr("vec_id % 75 = 0"), tile_rows=200
    )
    assert rows(result_df) == reference_hard_negatives(records, 75)
    first_round_hits, _, last_round_hits = hits_per_block[3:]
    assert last_round_hits < first_round_hits / 4


def test_ranks_vectors_of_different_lengths_together(spark):
    rng = np.random.default_rng(4)
    records = [
        (n, n % 3, rng.normal(0.1, 0.2, [0, 1, 3, 20, 31, 500, 9][n % 7]).tolist())
        for n in range(150)
    ]
    assert rows(
        mine_hard_negatives(
            spark.createDataFrame(records, SCHEMA), F.expr("vec_id % 5 = 0")
        )
    ) == reference_hard_negatives(records, 5)


def test_single_long_vector_does_not_inflate_tile_memory():
    block = pa.table(
        dict(
            vec_id=range(501),
            label=[0] * 501,
            vector=[[1] * 20_000, *([n, 1] for n in range(500))],
        )
    )
    anchors = block.slice(0, 1).rename_columns(["anchor_id", "own_label", "own_vector"])
    anchors, hits = (
        anchors.append_column(
            "windows", pa.array([[dict(place=0, low=0, high=10**6)]])
        ),
        [],
    )
    assert (
        measure_peak_memory(
            lambda: hits.extend(
                hard_negatives._scan_tile(block, anchors, 1, True).to_pylist()
            )
        )
        < 8_000_000
    )
    assert hits == [dict(anchor_id=0, place=0, vec_id=500, score=500)]


def test_score_window_bounds_are_inclusive(spark):
    records = [
        (n, int(n > 1), [x / 256]) for n, x in enumerate([1, 100, 96, 95, 50, 49])
    ]
    result_df = mine_hard_negatives(
        spark.createDataFrame(records, SCHEMA), F.expr("vec_id = 0")
    )
    assert rows(result_df) == [(0, 1, 1, 3, 100, 95), (0, 1, 2, 4, 100, 50)]


def test_empty_input_returns_no_rows(spark):
    assert (
        mine_hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).collect()
        == []
    )
