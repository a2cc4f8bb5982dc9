"""Tests for chains and connected components that span far more data than a single task processes."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from footfall.operators import gatherings, graphs, heatmaps
from footfall.sources.tables import TRACKS
from tests.compare import rows
from tests.made_up import at, box, make_dataframe


def test_chain_positions_across_time_slices_and_arrow_batches(spark, settings):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": 7})
    rng = random.Random(5)
    nodes, expected, tails = [], [], [None] * 3
    for us in range(0, 2_700_000_000, 9_000_000):
        for chain_index, node_no in enumerate(rng.sample([0, 1, 2**62, 2**62 + 1], 3)):
            extends_chain = tails[chain_index] and rng.random() < 0.99
            previous, head, position = (
                tails[chain_index]
                if extends_chain
                else ((None, None), (us, node_no), 0)
            )
            tails[chain_index] = (us, node_no), head, position + 1
            nodes.append((1, us, node_no, *previous))
            expected.append((1, us, node_no, *head, position + 1))
    schema = (
        "camera_id long, us long, number long, previous_us long, previous_number long"
    )
    assert max(row[-1] for row in expected) > 100
    assert rows(graphs.chain_positions(spark.createDataFrame(nodes, schema))) == sorted(
        expected
    )


@pytest.mark.parametrize("links_per_task", [10, 1000])
def test_connected_components_across_blocks(spark, links_per_task):
    rng = random.Random(6)
    path = rng.sample(range(150), 150)
    edges = [(1, a, b) for a, b in zip(path, path[1:], strict=False)]
    edges += [(2, rng.randrange(150), rng.randrange(150)) for _ in range(80)]
    expected = []
    for key, a, b in edges:
        to_merge = [group for group in expected if {(key, a), (key, b)} & group]
        expected = [group for group in expected if group not in to_merge] + [
            {(key, a), (key, b)}.union(*to_merge)
        ]

    endpoint_exprs = (
        f"struct({col} AS n, {col} div 8 AS block, {col} % 8 AS slot) AS {col}"
        for col in "ab"
    )
    edges_df = spark.createDataFrame(edges, "k int, a int, b int").selectExpr(
        "k", *endpoint_exprs
    )
    components_df = graphs.connected_components(edges_df, ["k"], links_per_task)
    actual = defaultdict(list)
    for key, node, component in rows(components_df, "k", "node.n", "string(component)"):
        actual[key, component].append((key, node))
    assert sorted(actual.values()) == sorted(map(sorted, expected))


def test_long_line_of_people_forms_single_crowd(spark):
    box_numbers = random.Random(7).sample(range(1000), 1000)
    crowd = [
        box(at(), 40 * index, 0, None, box_no)
        for index, box_no in enumerate(box_numbers)
    ]
    outliers = [box(at(), 40 * index, 40.25, None, 1000 + index) for index in range(2)]
    assert rows(
        gatherings.find_crowds(make_dataframe(spark, TRACKS, crowd + outliers))
    ) == [(1, at(), 0, 1000, 19980.0, 0.0)]


def test_regions_connect_orthogonally_but_not_diagonally(spark):
    ring = {
        (x, y) for x in range(-40, 41) for y in range(-40, 41) if 40 in (abs(x), abs(y))
    }
    df = spark.createDataFrame(
        [(1, *cell) for cell in ring | {(41, 41), (0, 0)}],
        "k int, cell_x long, cell_y long",
    )
    regions_df = heatmaps.connected_regions(
        df, ["k"], "count(*) AS cells", "min(cell_x) AS x"
    )
    assert rows(regions_df) == [(1, 1, 0), (1, 1, 41), (1, len(ring), -40)]
