"""Tests for deriving zone enter and exit messages from bounding boxes."""

from __future__ import annotations

import json

from footfall.jobs import footage as jobs
from footfall.operators import footage
from footfall.sources.tables import (
    DETECTION_MESSAGES,
    FOOTAGE_EVENTS,
    FOOTAGE_HOURLY_METRICS,
    FRAMES,
    TRACKS,
    ZONES,
)
from tests.compare import rows
from tests.made_up import at, box, frame, make_dataframe, zone


def transitions(spark, boxes, frames=(), **zone_fields):
    inputs = ((FRAMES, list(frames)), (TRACKS, boxes), (ZONES, [zone(**zone_fields)]))
    events_df = footage.zone_transitions(
        *(make_dataframe(spark, *table_and_rows) for table_and_rows in inputs)
    )
    return rows(events_df, "ts", "event", "dwell_seconds")


def test_empty_frame_ends_visit(spark):
    actual = transitions(
        spark,
        [box(at(0), 50, 50), box(at(1), 50, 50), box(at(3), 50, 50)],
        [frame(at(2))],
    )
    assert actual == [
        (at(0), "enter", None),
        (at(2), "exit", 2.0),
        (at(3), "enter", None),
    ]


def test_gap_between_frames_does_not_end_visit(spark):
    actual = transitions(
        spark, [box(at(0), 50, 50), box(at(hours=2), 50, 50), box(at(hours=5), 150, 50)]
    )
    assert actual == [(at(0), "enter", None), (at(hours=5), "exit", 18000.0)]


def test_boundary_points_are_outside_zone(spark):
    boundary_points = [(0, 50), (100, 50), (50, 0), (50, 100), (0, 0), (100, 100)]
    assert (
        transitions(
            spark, [box(at(n), *point) for n, point in enumerate(boundary_points)]
        )
        == []
    )


def test_uses_last_box_per_track_and_frame_and_dwell_metric_is_case_sensitive(spark):
    boxes = [
        box(at(0), 50, 50),
        box(at(1), 50, 50, box_no=0),
        box(at(1), 150, 50, box_no=1),
    ]
    assert transitions(spark, boxes, metrics=["Dwell"]) == [
        (at(0), "enter", None),
        (at(1), "exit", None),
    ]


def test_single_camera_run_overwrites_only_its_messages(spark, stocked):
    boxes = [box(at(), 50, 50, camera_id=camera_id) for camera_id in (1, 2)]
    warehouse = stocked(tracks=boxes, zones=[zone(1), zone(2, camera_id=2)])
    jobs.emit_transitions(warehouse)
    warehouse.overwrite(
        FRAMES, make_dataframe(spark, FRAMES, [frame(at(1), 1), frame(at(1), 2)])
    )
    jobs.emit_transitions(warehouse, camera_id=2)
    messages = [
        json.loads(payload)
        for (payload,) in rows(warehouse.read(DETECTION_MESSAGES), "value")
    ]
    assert [(m["camera_id"], m["event"], m.get("dwell")) for m in messages] == [
        (1, "enter", None),
        (2, "enter", None),
        (2, "exit", 1.0),
    ]


def test_rerun_without_events_clears_messages(spark, stocked):
    warehouse = stocked(tracks=[box(at(), 50, 50)], zones=[zone()])
    jobs.emit_transitions(warehouse)
    assert warehouse.read(DETECTION_MESSAGES).count() == 1
    jobs.track_detections(
        warehouse,
        make_dataframe(spark, FRAMES, [frame(at())]),
        make_dataframe(spark, TRACKS, []),
    )
    jobs.emit_transitions(warehouse)
    assert warehouse.read(DETECTION_MESSAGES).count() == 0


def test_reprocessing_is_idempotent(stocked):
    warehouse = stocked(
        tracks=[box(at(), 50, 50)], frames=[frame(at(minutes=90))], zones=[zone()]
    )
    for _ in range(2):
        jobs.reprocess_footage(warehouse)
    assert rows(warehouse.read(FOOTAGE_EVENTS), "event") == [("enter",), ("exit",)]
    assert rows(warehouse.read(FOOTAGE_HOURLY_METRICS)) == [
        (at(), 1, 1.0, 1, 3600.0, 1),
        (at(hours=1), 1, 0.0, 0, 1800.0, 0),
    ]
