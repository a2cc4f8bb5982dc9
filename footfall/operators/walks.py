"""Sessionize detections into runs: continuous periods in which a camera observes one track id."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame

from footfall.functions import clock, geometry
from footfall.operators.footage import sightings
from footfall.operators.ordered import footage_slice, merge_runs

# Trackers reuse ids, so detections further apart than this belong to different runs.
RUN_GAP = timedelta(seconds=5)
NEAR_PIXELS = 40.0

CAMERA_TRACK_KEY = ("track_id", "camera_id")


def runs(tracks: DataFrame, max_gap: timedelta = RUN_GAP) -> DataFrame:
    """Return one row per run: first and last timestamp and position, detection count, path length and maximum speed."""
    step_distance = geometry.distance(
        "previous_last_x", "previous_last_y", "first_x", "first_y"
    )
    speed = f"{step_distance} / {clock.seconds_between('previous_last_ts', 'first_ts')}"
    endpoint_columns = {"ts": "frame_ts", "x": "cx", "y": "cy"}
    segments = sightings(tracks).selectExpr(
        *CAMERA_TRACK_KEY,
        *(
            f"{column} AS {prefix}_{name}"
            for prefix in ("first", "last")
            for name, column in endpoint_columns.items()
        ),
        "1L AS sightings",
        "0D AS path_px",
        "double(NULL) AS max_speed",
    )
    return merge_into_runs(
        segments,
        max_gap,
        remember=["last_x", "last_y"],
        first_x="min_by(first_x, first_ts)",
        first_y="min_by(first_y, first_ts)",
        last_x="max_by(last_x, last_ts)",
        last_y="max_by(last_y, last_ts)",
        sightings="sum(sightings)",
        path_px=f"sum(path_px + IF(continued, {step_distance}, 0D))",
        max_speed=f"max(greatest(max_speed, IF(continued, {speed}, NULL)))",
    )


def merge_into_runs(
    segments: DataFrame,
    max_gap: timedelta,
    remember: Sequence[str] = (),
    **aggregations: str,
) -> DataFrame:
    """Merge a track's segments (``first_ts, last_ts``) that are at most ``max_gap`` apart; see :func:`merge_runs`."""
    return merge_runs(
        segments,
        CAMERA_TRACK_KEY,
        ["first_ts"],
        footage_slice(segments, "unix_micros(first_ts)"),
        remember=["last_ts", *remember],
        continues=f"{clock.micros_between('previous_last_ts', 'first_ts')} <= {clock.to_micros(max_gap)}",
        totals={"first_ts": "min(first_ts)", "last_ts": "max(last_ts)", **aggregations},
    )


def track_paths(tracks: DataFrame, max_gap: timedelta = RUN_GAP) -> DataFrame:
    """Return each run's time range, path length, displacement and maximum speed, in pixels and seconds."""
    return runs(tracks, max_gap).selectExpr(
        "camera_id",
        "track_id",
        "first_ts",
        "last_ts",
        "sightings",
        "path_px",
        f"{geometry.distance('first_x', 'first_y', 'last_x', 'last_y')} AS displacement_px",
        "max_speed",
    )
