"""Tests for tracking detected bounding boxes and annotating the latest frames."""

from __future__ import annotations

import base64
from xml.etree import ElementTree

from footfall.jobs import footage as jobs
from footfall.operators import tracking
from footfall.plans.pictures import annotated_frames
from footfall.sources.tables import (
    ANNOTATED_FRAMES,
    CAPTURES,
    FOOTAGE_EVENTS,
    FRAMES,
    TRACKS,
)
from tests import by_hand
from tests.compare import rows
from tests.made_up import at, box, frame, make_dataframe, zone


def test_moving_and_stationary_detections_produce_tracks_and_zone_events(
    spark, stocked
):
    boxes = [
        box(at(n / 5), x, y, None, box_no)
        for n in range(20)
        for box_no, (x, y) in enumerate([(52 + 4 * n, 20), (50, 80)])
    ]
    warehouse = stocked(zones=[zone()])
    for _ in range(2):
        jobs.track_detections(
            warehouse,
            make_dataframe(spark, FRAMES, [frame(at(4))]),
            make_dataframe(spark, TRACKS, boxes),
        )
    assert rows(warehouse.read(TRACKS).groupBy("track_id").count(), "count") == [
        (20,),
        (20,),
    ]
    jobs.reprocess_footage(warehouse)
    exits = [("exit", at(2.4)), ("exit", at(4))]
    assert (
        rows(warehouse.read(FOOTAGE_EVENTS), "event", "ts")
        == [("enter", at(0))] * 2 + exits
    )


def test_box_detected_in_only_two_frames_gets_no_track_id(spark):
    boxes = [
        box(at(step), x, 50, box_no=box_no)
        for box_no, x in enumerate((50, 300))
        for step in range(2 + box_no)
    ]
    boxes_df = make_dataframe(spark, TRACKS, boxes).drop("track_id")
    tracked_df = tracking.track_boxes(boxes_df, boxes_df)
    assert (
        rows(tracked_df, "box_no", "track_id IS NULL")
        == [(0, True)] * 2 + [(1, False)] * 3
    )


def test_overlay_shows_latest_frame_with_boxes_and_zones(spark, stocked):
    boxes = [
        box(at(1), 200, 200),
        box(at(2), 50, 50),
        box(at(2), 50, 50),
        box(at(2), 80, 60, None, box_no=1),
    ]
    warehouse = stocked(
        zones=[zone(2, name="<Till> & co"), zone(3, None), zone(700)], tracks=boxes
    )
    # Dummy bytes are sufficient because the images are never decoded.
    captures = [
        frame(at(second)) | dict(seq=seq, image=bytes([seq]) * 90)
        for seq, second in enumerate((1, 2, 2, 0))
    ]
    jobs.annotate_latest_images(warehouse, make_dataframe(spark, CAPTURES, captures))
    jobs.annotate_latest_images(
        warehouse, make_dataframe(spark, CAPTURES, captures[:1])
    )
    ((seq, svg),) = rows(warehouse.read(ANNOTATED_FRAMES), "seq", "svg")
    svg_root = ElementTree.fromstring(svg)
    assert seq == 1
    assert (
        base64.b64decode(
            svg_root.find("{*}image").get("href").split(",")[1], validate=True
        )
        == captures[1]["image"]
    )
    corners = [
        (float(rect.get("x")), float(rect.get("y")))
        for rect in svg_root.iterfind("{*}rect")
    ]
    assert corners == [(40, 30), (70, 40)]
    assert [polygon.get("stroke") for polygon in svg_root.iterfind("{*}polygon")] == [
        "springgreen",
        "gold",
    ]
    assert (svg_root.find("{*}text").get("x"), svg_root.find("{*}text").text) == (
        "50",
        "Zone 2: <Till> & co",
    )


def test_latest_frame_is_annotated_for_each_sample_camera(spark, tiny_dir):
    camera_ids = {row["id"] for row in by_hand.table(tiny_dir, "cameras")}
    decoded = (
        by_hand.parse_captured_frame(row["value"], camera_ids)
        for row in by_hand.table(tiny_dir, "frames_raw")
    )
    frame_keys = {result[:2] for result in decoded if not isinstance(result, str)}
    latest_ts = dict(rows(annotated_frames(spark, tiny_dir), "camera_id", "frame_ts"))
    assert {
        camera_id: ts for camera_id, ts in latest_ts.items() if camera_id in camera_ids
    } == dict(sorted(frame_keys))
