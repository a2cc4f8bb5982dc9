"""Bounding boxes are linked with a single shuffle, regardless of time slice and Arrow batch boundaries."""

from __future__ import annotations

import random

from footfall.operators import tracking
from footfall.operators.ordered import FOOTAGE_SLICE_SECONDS
from footfall.plans.walks import BOX_RETRACKING_SQL, box_retracking
from tests import made_up
from tests.compare import assert_results_equal, run_sql
from tests.made_up import at, box, frame


def test_links_dense_frames_with_ties_using_single_shuffle(
    spark, settings, tmp_path, monkeypatch, capsys
):
    settings(
        {FOOTAGE_SLICE_SECONDS: 2, "spark.sql.execution.arrow.maxRecordsPerBatch": 17}
    )
    rng = random.Random(1)
    original_chain_positions = tracking.chain_positions
    boxes = [
        box(
            at(seconds),
            5 * rng.randrange(12),
            10 * rng.randrange(4),
            box_no=box_no,
            camera_id=camera_id,
        )
        for camera_id in (1, 2)
        for seconds in (0, 1, 2, 3, 4.5, 9.5, 10, 15, 20.000001, 21)
        for box_no in range(rng.choice([2, 30]))
    ]
    edge_cases = [
        *boxes[::7],
        *(row | dict(box_no=-1, x2=row["x1"]) for row in boxes[::31]),
    ]
    export_dir = made_up.export(
        tmp_path, tracks=boxes + edge_cases, frames=[frame(at(2.5)), frame(at(1))]
    )

    def chain_positions_with_explain(links):
        links.explain()
        return original_chain_positions(links)

    monkeypatch.setattr(tracking, "chain_positions", chain_positions_with_explain)
    assert_results_equal(
        box_retracking(spark, export_dir), run_sql(export_dir, BOX_RETRACKING_SQL)
    )
    assert capsys.readouterr().out.count("Exchange") == 1
