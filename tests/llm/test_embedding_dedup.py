"""Tests that the similarity join over pivot cells gives the same link counts as a brute-force comparison."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest

from footfall.llm.embedding_dedup import find_near_duplicates, assign_cells
from tests.compare import sort_nulls_first, rows
from tests.llm.corpus import groups, get_group_min_ids

SCHEMA = pa.schema(
    dict(
        vec_id=pa.int64(),
        embedding=pa.list_(pa.float32()),
        label=pa.int32(),
        node=pa.int32(),
    )
)


def make_synthetic_vectors() -> pa.Table:
    """Generate vectors that include a dense cluster, duplicates and invalid values.

    Dimensionality is low so that many links cross cell boundaries.
    """
    rng = np.random.default_rng(1)
    points = np.vstack(
        [rng.normal(size=(500, 5)), 1 + rng.normal(size=(200, 5)) / 20]
    ).tolist()
    invalid = [
        None,
        [],
        [0] * 5,
        [1, 1, 1, 1, None],
        [1, 1, 1, 1, math.nan],
        [1, 1, 1, 1, -math.inf],
    ] * 2
    points += (
        [points[0]] * 4
        + [[1] * 5, [3e38] * 5, [1e-40] * 5, [1] * 6, [2] * 6, [2] * 6]
        + invalid
    )
    ids = rng.permutation(len(points)).tolist()
    records = [
        (vec_id - 50, point, (1, 1, 1, 2, None)[vec_id % 5])
        for vec_id, point in zip(ids, points, strict=True)
    ]
    records += [
        (None, points[0], 1),
        (None, None, 1),
        (None, [1, 2], 1),
        (7, points[1], 1),
        (7, points[1], 1),
    ]
    return pa.Table.from_pylist(
        [dict(zip(SCHEMA.names, row, strict=False)) for row in records], SCHEMA
    )


def is_linked(a: dict, b: dict) -> bool:
    u, v = a["embedding"] or [], b["embedding"] or []
    if (
        a["label"] is None
        or a["label"] != b["label"]
        or len(u) != len(v)
        or None in u + v
        or not (any(u) and any(v))
    ):
        return False
    return math.sumprod(u, v) / (math.hypot(*u) * math.hypot(*v)) >= 0.93


@pytest.mark.parametrize("tile_rows", [8192, 40])
def test_link_counts_and_components_match_brute_force(spark, tile_rows):
    vectors = make_synthetic_vectors().to_pylist()
    ids = [row["vec_id"] for row in vectors]
    link_counts = [
        sum(is_linked(row, other) for other in vectors if other is not row)
        for row in vectors
    ]
    expected = zip(
        ids,
        link_counts,
        get_group_min_ids(ids, groups(vectors, is_linked)),
        strict=True,
    )
    result_df = find_near_duplicates(
        spark.createDataFrame(make_synthetic_vectors()), tile_rows=tile_rows
    )
    assert rows(result_df) == sort_nulls_first(
        (*row, row[0] == row[2]) for row in expected
    )


def test_vectors_probe_only_nearby_cells():
    points = np.random.default_rng(2).normal(size=(3000, 6))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    home_cells, probe_mask = assign_cells(points, points[:100], math.sqrt(2 - 2 * 0.93))
    assert probe_mask.sum(axis=1).mean() < 8
    a, b = np.nonzero(points @ points.T >= 0.93)
    assert (probe_mask[a, home_cells[b]] | probe_mask[b, home_cells[a]]).all()


def test_empty_input_returns_no_rows(spark):
    assert (
        find_near_duplicates(spark.createDataFrame(SCHEMA.empty_table())).collect()
        == []
    )
