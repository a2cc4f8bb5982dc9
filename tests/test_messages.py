"""Tests for parsing and ingesting the detection and frame queues."""

from __future__ import annotations

import base64
import hashlib
import json
import re
from itertools import groupby

import pytest

from footfall.functions import clock
from footfall.jobs import events, footage
from footfall.plans.events import detections_ingest, detections_quarantine
from footfall.plans.pictures import frame_queue_decode, frozen_camera_runs
from footfall.plans.streams import stream_capture_queue, stream_detections_ingest
from footfall.sources.messages import format_detections, parse_detections, parse_frames
from footfall.sources.tables import (
    CAMERAS,
    DETECTION_QUARANTINE,
    DETECTIONS_RAW,
    EVENT_COLUMNS,
    FOOTAGE_EVENTS,
    FRAMES_RAW,
    ZONE_EVENTS,
)
from tests import by_hand
from tests.compare import assert_results_equal, sort_nulls_first, rows
from tests.made_up import at, camera, make_detection, event, make_dataframe, queue

# Synthetic detection messages, most deliberately invalid, mapped to their expected rejection reason (None if valid).
DETECTIONS = {
    make_detection(): None,
    f" \n{make_detection()}\t": None,
    make_detection(
        tenant_id=None,
        camera_id=None,
        zone_id=None,
        track_id=None,
        event=None,
        dwell=None,
    ): None,
    make_detection(event="Wave ", debug={"zone_id": "x"}, dwell=10**30): None,
    make_detection(track_id=2**63 - 1, zone_id=-(2**63), dwell=1e-9): None,
    make_detection(ts="2024-02-29T23:59:59.5+23:30"): None,
    make_detection(ts="1500-01-01T00:00:00-05:00"): None,
    make_detection(zone_id="x")[:-1]
    + ', "zone_id": 4, "more": {"a": 1, "a": 2}}': None,
    "": "malformed",
    "null": "malformed",
    f"[{make_detection()}]": "malformed",
    make_detection()[:-1]: "malformed",
    make_detection() + " x": "malformed",
    make_detection() + ",1": "malformed",
    make_detection() + ",1]": "malformed",
    make_detection() + make_detection(): "malformed",
    make_detection().replace('"', "'"): "malformed",
    make_detection(dwell=float("nan")): "malformed",
    make_detection().replace("enter", "en\tter"): "malformed",
    "{}": "missing_key",
    make_detection(ts=..., TS="2025-03-08T12:00:00Z"): "missing_key",
    make_detection(zone_id=..., debug={"zone_id": 1}, camera_id="x"): "missing_key",
    make_detection(track_id=2**63): "bad_value",
    make_detection(track_id=1.0): "bad_value",
    make_detection(track_id=1e30): "bad_value",
    make_detection(camera_id="1"): "bad_value",
    make_detection(tenant_id=True): "bad_value",
    make_detection(event=1, ts=None): "bad_value",
    make_detection(dwell="3"): "bad_value",
    make_detection(dwell=[3]): "bad_value",
    **{
        make_detection(ts=ts): "bad_ts"
        for ts in (
            None,
            1741435200,
            ["2025-03-08T12:00:00Z"],
            "2025-03-08T12:00:00",
            "2025-03-08 12:00:00Z",
            "2025-03-08T12:00:00Z\n",
            "2025-03-08T12:00:00.Z",
            "2025-03-08T12:00:00.1234567Z",
            "2025-02-29T12:00:00Z",
            "2025-03-08T12:00:60Z",
            "2025-03-08T25:00:00Z",
            "2025-03-08T12:00:00+24:00",
            "2025-03-08T12:00:00+05:60",
            "0000-01-01T00:00:00Z",
        )
    },
}


def make_capture_message(image: bytes = b"\xff\xd8ab\xff\xd9", **overrides) -> str:
    fields = (
        dict(camera_id=1, ts=1741435200.25, frame_b64=base64.b64encode(image).decode())
        | overrides
    )
    return json.dumps({key: value for key, value in fields.items() if value is not ...})


# Synthetic frame messages, most deliberately invalid, mapped to their expected status.
CAPTURE_CASES = {
    make_capture_message(): "ok",
    make_capture_message(ts=0): "ok",
    make_capture_message(ts=10**10): "ok",
    make_capture_message(ts=1741435200.0000007): "ok",
    make_capture_message().replace("1741435200.25", "1.7e9"): "ok",
    make_capture_message(b"\xff\xd8" + bytes(300_001) + b"\xff\xd9"): "ok",
    make_capture_message()[:-2]: "malformed",
    make_capture_message(camera_id=None): "bad_field",
    make_capture_message(camera_id=1.0): "bad_field",
    make_capture_message(ts=-0.5): "bad_field",
    make_capture_message(ts=1e300, camera_id=9): "bad_field",
    make_capture_message(ts="1741435200"): "bad_field",
    make_capture_message(frame_b64=...): "bad_field",
    make_capture_message(frame_b64=1234): "bad_field",
    make_capture_message(camera_id=9, frame_b64="!"): "unknown_camera",
    make_capture_message(frame_b64=""): "bad_image",
    make_capture_message(frame_b64="/9j/2Q"): "bad_image",
    make_capture_message(frame_b64="/9j/2Q=\n"): "bad_image",
    make_capture_message(frame_b64="_9j_2Q=="): "bad_image",
    make_capture_message(frame_b64="/9j/2==="): "bad_image",
    make_capture_message(b"\xff\xd8ab"): "bad_image",
}


def test_parse_detections_returns_expected_reasons_and_values(spark):
    messages = queue(*DETECTIONS)
    parsed_df = parse_detections(make_dataframe(spark, DETECTIONS_RAW, messages))
    assert dict(rows(parsed_df, "value", "reason")) == DETECTIONS
    expected = [tuple(row.values()) for row in by_hand.parse_valid_detections(messages)]
    assert rows(parsed_df.filter("reason IS NULL"), "seq", *EVENT_COLUMNS) == expected


def test_tenant_id_defaults_when_missing_but_not_when_null(spark):
    messages = queue(make_detection(tenant_id=...), make_detection(tenant_id=None))
    parsed_df = parse_detections(make_dataframe(spark, DETECTIONS_RAW, messages))
    assert rows(parsed_df, "seq", "tenant_id") == [(1, 1), (2, None)]


def test_events_round_trip_through_format_and_parse(spark):
    events_df = make_dataframe(
        spark,
        FOOTAGE_EVENTS,
        [
            event("enter", at(0.000001), tenant_id=None),
            event('"x"', at(days=-30000), None, dwell_seconds=0.1 + 0.2),
        ],
    )
    messages_df = format_detections(events_df)
    assert ["dwell" in json.loads(payload) for (payload,) in rows(messages_df)] == [
        True,
        False,
    ]
    assert_results_equal(
        parse_detections(messages_df).selectExpr(*EVENT_COLUMNS), events_df
    )


@pytest.mark.parametrize("query", [detections_ingest, stream_detections_ingest])
def test_valid_sample_detections_are_ingested(spark, data_dir, query):
    expected = by_hand.parse_valid_detections(by_hand.table(data_dir, "detections_raw"))
    assert rows(query(spark, data_dir), "seq", *EVENT_COLUMNS) == sort_nulls_first(
        tuple(row.values()) for row in expected
    )


def test_invalid_sample_detections_are_quarantined(spark, data_dir):
    messages = by_hand.table(data_dir, "detections_raw")
    parsed_rows = [
        (row["seq"], by_hand.parse_detection(row["value"]), row["value"])
        for row in messages
    ]
    assert rows(detections_quarantine(spark, data_dir)) == sort_nulls_first(
        row for row in parsed_rows if isinstance(row[1], str)
    )


@pytest.mark.parametrize(
    "positions", [(7, 8, 9), (7, 2**33, 2**50), (-(2**60), 0, 2**60)]
)
def test_new_ids_exceed_existing_ids_and_increase_with_seq(spark, stocked, positions):
    warehouse = stocked(zone_events=[event("enter", at(), id=2**40)])
    messages = [dict(seq=seq, value=make_detection()) for seq in positions]
    stored_rows = rows(
        events.ingest_detections(
            warehouse, make_dataframe(spark, DETECTIONS_RAW, messages)
        ),
        "seq",
        "id",
    )
    assert [seq for seq, _ in stored_rows] == list(positions)
    assert 2**40 < stored_rows[0][1] < stored_rows[1][1] < stored_rows[2][1]


def test_out_of_range_seq_is_quarantined_without_blocking_other_messages(
    spark, stocked
):
    warehouse = stocked()
    messages = [
        dict(seq=seq, value=make_detection()) for seq in (-(2**63), 0, 2**63 - 1)
    ]
    assert rows(
        events.ingest_detections(
            warehouse, make_dataframe(spark, DETECTIONS_RAW, messages)
        ),
        "seq",
    ) == [(0,)]
    assert rows(warehouse.read(DETECTION_QUARANTINE), "reason") == [("bad_seq",)] * 2


def test_new_batch_stats_are_collected_during_write(spark, stocked, monkeypatch):
    warehouse = stocked()
    assert events.store_detections(
        warehouse, make_dataframe(spark, DETECTIONS_RAW, queue("{}"))
    )[:4] == (0, 1, 1, 1)
    new_batch_df = make_dataframe(
        spark,
        DETECTIONS_RAW,
        queue(make_detection(), "broken", make_detection(), first_seq=5),
    )
    for method_name in ("persist", "collect", "count", "checkpoint"):
        monkeypatch.setattr(type(new_batch_df), method_name, None)
    assert events.store_detections(warehouse, new_batch_df) == (
        2,
        1,
        5,
        7,
        clock.to_micros(at()),
        clock.to_micros(at()),
    )


def test_redelivery_ingests_only_new_messages(spark, stocked):
    warehouse = stocked(zone_events=[event("enter", at(), id=50)])
    messages = queue(
        make_detection(),
        "broken",
        make_detection(),
        make_detection(ts="2025-03-01T00:00:00Z"),
        "{}",
    )
    for batch in (messages[1:3], messages[1:3], messages):
        events.ingest_detections(
            warehouse, make_dataframe(spark, DETECTIONS_RAW, batch)
        )
    stored_rows = rows(warehouse.read(ZONE_EVENTS), "seq", "id")
    assert [seq for seq, _ in sorted(stored_rows, key=lambda row: row[1])] == [
        None,
        1,
        3,
        4,
    ]
    assert rows(warehouse.read(DETECTION_QUARANTINE)) == [
        (2, "malformed", "broken"),
        (5, "missing_key", "{}"),
    ]


def test_time_range_read_prunes_hour_partitions(stocked, tmp_path):
    warehouse = stocked(
        zone_events=[
            event("enter", at(minutes=30 * step), id=step) for step in range(-3, 8)
        ]
    )
    for _ in range(2):
        events.partition_events_by_hour(warehouse)
    assert warehouse.read(ZONE_EVENTS).count() == 11
    for path in (tmp_path / "warehouse").rglob("part-*"):
        if path.parent.name not in ("event_hour=12", "event_hour=13"):
            path.write_text(
                "Corrupted on purpose, so that opening this file fails the test."
            )
    assert rows(events.read_events(warehouse, at(minutes=30), at(hours=2)), "id") == [
        (1,),
        (2,),
        (3,),
    ]


def test_extreme_timestamps_do_not_break_ingest_or_reads(stocked):
    messages = [
        make_detection(ts="0001-01-01T00:00:00+05:00"),
        make_detection(),
        make_detection(ts="9999-12-31T23:00:00-05:00"),
    ]
    warehouse = stocked(detections_raw=queue(*messages))
    for _ in range(2):
        events.ingest_detections(warehouse, warehouse.read(DETECTIONS_RAW))
    assert rows(warehouse.read(ZONE_EVENTS), "seq") == [(1,), (2,), (3,)]
    assert rows(events.read_events(warehouse, at(), at(1)), "seq") == [(2,)]


def reference_decoded_frames(messages: list[dict], camera_ids: set[int]) -> list[tuple]:
    def to_decoded_fields(result: tuple | str) -> tuple:
        if isinstance(result, str):
            return result, None, None, None, None
        return "ok", *result[:2], len(result[2]), hashlib.sha256(result[2]).hexdigest()

    return sort_nulls_first(
        (
            row["seq"],
            *to_decoded_fields(by_hand.parse_captured_frame(row["value"], camera_ids)),
        )
        for row in messages
    )


def test_parse_frames_returns_expected_statuses(spark):
    parsed_df = parse_frames(
        make_dataframe(spark, FRAMES_RAW, queue(*CAPTURE_CASES)),
        make_dataframe(spark, CAMERAS, [camera()]),
    )
    assert [status for _, status in rows(parsed_df, "seq", "status")] == list(
        CAPTURE_CASES.values()
    )


def test_decode_frames_is_idempotent(stocked):
    warehouse = stocked(cameras=[camera()], frames_raw=queue(*CAPTURE_CASES))
    for _ in range(2):
        footage.decode_frames(warehouse, warehouse.read(FRAMES_RAW))
    assert rows(footage.read_decoded_messages(warehouse)) == reference_decoded_frames(
        queue(*CAPTURE_CASES), {1}
    )


def test_read_images_by_camera_and_date_uses_partition_pruning(
    stocked, settings, capsys
):
    settings({"spark.sql.maxMetadataStringLength": 1000, footage.CAMERAS_PER_GROUP: 1})
    messages = [
        make_capture_message(camera_id=camera_id, ts=ts)
        for camera_id in (-1, 2, 15)
        for ts in (0, at().timestamp())
    ]
    warehouse = stocked(
        cameras=[camera(-1), camera(2), camera(15)], frames_raw=queue(*messages)
    )
    footage.decode_frames(warehouse, warehouse.read(FRAMES_RAW))
    images_df = footage.read_images(warehouse, at().date(), camera_id=-1)
    assert rows(images_df, "camera_id", "frame_ts") == [(-1, at())]
    images_df.explain()
    assert re.search(
        r"PartitionFilters: \[[^]]*camera_group#\d+ = 2", capsys.readouterr().out
    )


def test_decoded_sample_frames_match_reference(spark, data_dir):
    camera_ids = {row["id"] for row in by_hand.table(data_dir, "cameras")}
    expected = reference_decoded_frames(
        by_hand.table(data_dir, "frames_raw"), camera_ids
    )
    assert rows(frame_queue_decode(spark, data_dir)) == expected


def test_frozen_camera_runs_match_reference(spark, data_dir):
    camera_ids = {row["id"] for row in by_hand.table(data_dir, "cameras")}
    images_by_frame = {}
    for row in sorted(
        by_hand.table(data_dir, "frames_raw"), key=lambda row: row["seq"]
    ):
        if not isinstance(
            result := by_hand.parse_captured_frame(row["value"], camera_ids), str
        ):
            images_by_frame.setdefault(result[:2], result[2])
    runs = [
        list(run)
        for _, run in groupby(
            sorted(images_by_frame), lambda key: (key[0], images_by_frame[key])
        )
    ]
    expected = [(*run[0], run[-1][1], len(run)) for run in runs if len(run) >= 3]
    assert expected
    assert rows(frozen_camera_runs(spark, data_dir)) == expected


def test_capture_stream_deduplicates_frames_and_tracks_latest_per_camera(
    spark, data_dir
):
    camera_ids = {row["id"] for row in by_hand.table(data_dir, "cameras")}
    decoded = reference_decoded_frames(
        by_hand.table(data_dir, "frames_raw"), camera_ids
    )
    expected = []
    for camera_id in {row[2] for row in decoded} - {None}:
        camera_rows = [row for row in decoded if row[2] == camera_id]
        frames = {
            ts: (seq, size, digest)
            for seq, _, _, ts, size, digest in reversed(camera_rows)
        }
        seq, _, digest = frames[max(frames)]
        total_bytes = sum(size for _, size, _ in frames.values())
        expected.append(
            (
                camera_id,
                len(frames),
                len(camera_rows) - len(frames),
                total_bytes,
                max(frames),
                seq,
                digest,
            )
        )
    assert any(row[2] for row in expected)
    assert rows(stream_capture_queue(spark, data_dir)) == sort_nulls_first(expected)
