"""Derive zone membership and enter/exit events from tracked bounding boxes."""

from __future__ import annotations

from pyspark.sql import DataFrame

from footfall.functions import clock, to_columns, geometry
from footfall.functions.geometry import CENTRE_X, CENTRE_Y
from footfall.operators.hourly import hour_number
from footfall.operators.ordered import (
    footage_slice,
    merge_runs,
    with_preceding_max,
    with_lag_lead,
)
from footfall.operators.sites import zone_cameras

FRAME_KEY = ("frame_ts", "camera_id")
STAY_KEY = ("track_id", "zone_id", "camera_id")


def distinct_boxes(tracks: DataFrame) -> DataFrame:
    """Deduplicate boxes, tracked or not, by frame and ``box_no``, returning their corners and centre ``cx, cy``."""
    coords = {
        "x1": "x1",
        "y1": "y1",
        "x2": "x2",
        "y2": "y2",
        "cx": CENTRE_X,
        "cy": CENTRE_Y,
    }
    return tracks.groupBy(*FRAME_KEY, "box_no").agg(
        *to_columns(*(f"first({expr}) AS {name}" for name, expr in coords.items()))
    )


def sightings(tracks: DataFrame, *frame_columns: str) -> DataFrame:
    """Return each track's position (``cx, cy``) per frame, using its last box if it has several.

    ``frame_columns`` are passed through and must have the same value for all boxes in a frame.
    """
    return (
        tracks.filter("track_id IS NOT NULL")
        .groupBy(*FRAME_KEY, "track_id", *frame_columns)
        .agg(
            *to_columns(
                f"max_by({CENTRE_X}, box_no) AS cx", f"max_by({CENTRE_Y}, box_no) AS cy"
            )
        )
    )


def frame_times(frames: DataFrame, tracks: DataFrame) -> DataFrame:
    """Union the frame keys of both tables without deduplicating. Empty frames are needed because they end visits."""
    return frames.selectExpr(*FRAME_KEY).union(tracks.selectExpr(*FRAME_KEY))


def explode_messages(messages: DataFrame) -> DataFrame:
    """Explode tracker messages into one row per complete box, or one null-box row for a frame that has none.

    Only the first message per frame is kept. It is flagged ``late`` if its ``frame_ts`` is older than that of
    an earlier message from the same camera, or than the camera's ``newest_ts`` from before this batch.
    """
    first_messages = messages.groupBy(*FRAME_KEY).agg(*to_columns("min(seq) AS seq"))
    high_water_marks = with_preceding_max(
        first_messages, ["camera_id"], "seq", "frame_ts", "sent_ts"
    ).select("seq", "sent_ts")
    is_complete = " AND ".join(
        f"box.{name} IS NOT NULL" for name in ("track_id", "x1", "y1", "x2", "y2")
    )
    return (
        messages.join(high_water_marks, "seq")
        .selectExpr(
            "*",
            f"posexplode_outer(filter(boxes, box -> {is_complete})) AS (box_no, box)",
        )
        .selectExpr(
            *FRAME_KEY,
            "box_no",
            "box.*",
            "newest_ts",
            "(frame_ts < greatest(sent_ts, newest_ts)) IS TRUE AS late",
        )
    )


def frame_intervals(frames: DataFrame) -> DataFrame:
    """Return each camera's distinct frames with the next frame's timestamp as ``next_ts``."""
    distinct_frames = frames.selectExpr(*FRAME_KEY).distinct()
    return with_lag_lead(
        distinct_frames,
        ["camera_id"],
        ["frame_ts"],
        footage_slice(frames),
        following={"next_ts": "frame_ts"},
    )


def zone_polygons(zones: DataFrame) -> DataFrame:
    """Return ``zone_id, camera_id, outline`` for zones that have a camera and a non-null polygon."""
    return zones.filter(
        f"camera_id IS NOT NULL AND {geometry.is_non_null_polygon('polygon')}"
    ).selectExpr(
        "id AS zone_id", "camera_id", f"{geometry.outline('polygon')} AS outline"
    )


def zone_membership(
    tracks: DataFrame, zones: DataFrame, *frame_columns: str
) -> DataFrame:
    """Return one row per frame, track and zone of the same camera that strictly contains the track's centre."""
    return (
        sightings(tracks, *frame_columns)
        .join(zone_polygons(zones), "camera_id")
        .filter(geometry.contains("outline", "cx", "cy"))
        .selectExpr(
            "camera_id", "frame_ts", "track_id", "zone_id", "cx", "cy", *frame_columns
        )
    )


def zone_stays(frames: DataFrame, tracks: DataFrame, zones: DataFrame) -> DataFrame:
    """Return each continuous stay of a track in a zone, with ``enter_ts`` and ``exit_ts`` (null while open).

    ``frames`` must contain every frame timestamp. A sighting lasts until the camera's next frame, and
    contiguous sightings are merged into one stay.
    """
    intervals = (
        zone_membership(tracks, zones)
        .join(frame_intervals(frames), list(FRAME_KEY))
        .selectExpr(*STAY_KEY, "frame_ts AS enter_ts", "next_ts AS exit_ts")
    )
    return merge_runs(
        intervals,
        STAY_KEY,
        ["enter_ts"],
        footage_slice(tracks, "unix_micros(enter_ts)"),
        remember=["exit_ts"],
        continues="previous_exit_ts = enter_ts",
        totals={"enter_ts": "min(enter_ts)", "exit_ts": "max_by(exit_ts, enter_ts)"},
    )


def stays_to_events(stays: DataFrame, zones: DataFrame) -> DataFrame:
    """Emit an enter event per stay and an exit event per closed stay, with dwell time if the zone measures it."""
    zone_settings = zones.selectExpr(
        "id AS zone_id",
        "tenant_id",
        "array_contains(metrics, 'dwell') AS measures_dwell",
    )
    dwell = f"IF(measures_dwell, {clock.seconds_between('enter_ts', 'exit_ts')}, NULL)"
    return (
        stays.join(zone_settings, "zone_id", "left")
        .selectExpr(
            "tenant_id",
            "camera_id",
            "zone_id",
            "track_id",
            f"stack(2, 'enter', enter_ts, double(NULL), 'exit', exit_ts, {dwell}) AS (event, ts, dwell_seconds)",
        )
        .filter("ts IS NOT NULL")
    )


def zone_transitions(
    frames: DataFrame, tracks: DataFrame, zones: DataFrame
) -> DataFrame:
    """Derive enter and exit events from recorded footage.

    A track enters at its first frame inside a zone and exits at the camera's next frame that does not
    show it there, regardless of the time gap. If there is no such frame, no exit is emitted.
    """
    return stays_to_events(
        zone_stays(frame_times(frames, tracks), tracks, zones), zones
    )


def headcounts(frames: DataFrame, tracks: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute headcounts per zone and minute directly from frames, so that lost events cannot distort them."""
    minute_bucket = f"{clock.floor_to('frame_ts', clock.MINUTE)} AS bucket"
    occupancy = (
        zone_membership(tracks, zones)
        .groupBy("zone_id", "frame_ts")
        .agg(*to_columns("count(*) AS people"))
        .groupBy(*to_columns("zone_id", minute_bucket))
        .agg(
            *to_columns(
                "count(*) AS occupied", "sum(people) AS people", "max(people) AS most"
            )
        )
    )
    return (
        frame_times(frames, tracks)
        .distinct()
        .groupBy(*to_columns("camera_id", minute_bucket))
        .agg(*to_columns("count(*) AS frame_count"))
        .join(zone_cameras(zones), "camera_id")
        .join(occupancy, ["zone_id", "bucket"], "left")
        .selectExpr(
            "zone_id",
            "bucket",
            "frame_count",
            "coalesce(occupied, 0) AS occupied_frames",
            "coalesce(people, 0) / frame_count AS avg_headcount",
            "coalesce(most, 0) AS max_headcount",
        )
    )


def footage_hour_spans(
    frames: DataFrame, tracks: DataFrame, zones: DataFrame
) -> DataFrame:
    """Return a span table with each zone's hour range, from its camera's first frame through its last."""
    return (
        frame_times(frames, tracks)
        .groupBy("camera_id")
        .agg(
            *to_columns(
                f"{hour_number('min(frame_ts)')} AS first_hour",
                f"{hour_number('max(frame_ts)')} AS last_hour",
            )
        )
        .join(zone_cameras(zones), "camera_id")
    )
