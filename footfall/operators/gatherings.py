"""Detect groups of people by proximity: companions over time, and crowds within a frame."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame

from footfall.functions import clock, to_columns
from footfall.operators import graphs
from footfall.operators.footage import FRAME_KEY, distinct_boxes, sightings
from footfall.operators.proximity import find_close_pairs
from footfall.operators.walks import (
    NEAR_PIXELS,
    RUN_GAP,
    CAMERA_TRACK_KEY,
    merge_into_runs,
)
from footfall.session import materialize

BOXES_PER_BLOCK = 256


def find_companions(
    tracks: DataFrame,
    radius: float = NEAR_PIXELS,
    min_close_frames: int = 10,
    min_close_share: float = 0.8,
    gap: timedelta = RUN_GAP,
) -> DataFrame:
    """Find pairs of track runs that are close together in most of the frames they share.

    Close frames come from a grid join. Shared frames are counted per time bucket, and only for pairs with
    enough close frames. Buckets are ``gap`` wide, so a track belongs to at most one run per bucket.
    """
    bucketed_runs = _runs_by_time_bucket(tracks, gap)

    def join_run_columns(pairs: DataFrame, *columns: str) -> DataFrame:
        for side in "ab":
            aliased_cols = (f"{name} AS {name}_{side}" for name in columns)
            side_runs = bucketed_runs.selectExpr(
                "moment", f"track_id AS track_{side}", "camera_id", *aliased_cols
            )
            pairs = pairs.join(side_runs, ["moment", f"track_{side}", "camera_id"])
        return pairs

    pair_key = ["camera_id", "track_a", "first_ts_a", "track_b", "first_ts_b"]
    close_counts = (
        find_close_pairs(sightings(tracks), FRAME_KEY, "track_id", radius)
        .selectExpr(
            "*",
            f"{_time_bucket('frame_ts', gap)} AS moment",
            "least(a, b) AS track_a",
            "greatest(a, b) AS track_b",
        )
        .groupBy("moment", "camera_id", "track_a", "track_b")
        .agg(*to_columns("count(*) AS close_frames"))
    )
    overlap_buckets = f"sequence({_time_bucket('greatest(first_ts_a, first_ts_b)', gap)}, {_time_bucket('parted_ts', gap)})"
    candidate_pairs = (
        join_run_columns(close_counts, "first_ts", "last_ts")
        .groupBy(*pair_key)
        .agg(
            *to_columns(
                "sum(close_frames) AS close_frames",
                "min(least(last_ts_a, last_ts_b)) AS parted_ts",
            )
        )
        .filter(f"close_frames >= {min_close_frames}")
        .selectExpr(*pair_key, "close_frames", f"explode({overlap_buckets}) AS moment")
    )
    return (
        join_run_columns(candidate_pairs, "times")
        .groupBy(*pair_key, "close_frames")
        .agg(
            *to_columns("sum(size(array_intersect(times_a, times_b))) AS shared_frames")
        )
        .filter(f"close_frames >= shared_frames * {min_close_share}BD")
        .selectExpr(*pair_key, "shared_frames", "close_frames")
    )


def _runs_by_time_bucket(tracks: DataFrame, gap: timedelta) -> DataFrame:
    """Return each track's frame ``times`` per time bucket, with the ``first_ts`` and ``last_ts`` of its run."""
    track_buckets = materialize(
        tracks.filter("track_id IS NOT NULL")
        .groupBy(
            *to_columns(f"{_time_bucket('frame_ts', gap)} AS moment", *CAMERA_TRACK_KEY)
        )
        .agg(*to_columns("collect_set(frame_ts) AS times"))
    )
    intervals = track_buckets.selectExpr(
        *CAMERA_TRACK_KEY, "array_min(times) AS first_ts", "array_max(times) AS last_ts"
    )
    run_buckets = merge_into_runs(intervals, gap).selectExpr(
        "*",
        f"explode(sequence({_time_bucket('first_ts', gap)}, {_time_bucket('last_ts', gap)})) AS moment",
    )
    return materialize(track_buckets.join(run_buckets, ["moment", *CAMERA_TRACK_KEY]))


def _time_bucket(ts: str, width: timedelta) -> str:
    return clock.floor_div(f"unix_micros({ts})", clock.to_micros(width))


def find_crowds(
    tracks: DataFrame, radius: float = NEAR_PIXELS, min_people: int = 3
) -> DataFrame:
    """Find crowds, such as queues, as the connected components of nearby boxes in each frame."""
    node_exprs = (
        f"struct({side} AS slot, {clock.floor_div(side, BOXES_PER_BLOCK)} AS block, {side}_x AS x, {side}_y AS y) AS {side}"
        for side in "ab"
    )
    links = find_close_pairs(
        distinct_boxes(tracks), FRAME_KEY, "box_no", radius
    ).selectExpr(*FRAME_KEY, *node_exprs)
    # This check is answered from file statistics. Typical frames fit in one block and need no checkpoint or iteration.
    fits_one_block = tracks.filter(
        f"box_no < 0 OR box_no >= {BOXES_PER_BLOCK}"
    ).isEmpty()
    find_components = (
        graphs.components_within_blocks
        if fits_one_block
        else graphs.connected_components
    )
    agg_exprs = ("min(node.slot) AS first_box_no", "count(*) AS people")
    return (
        find_components(links, FRAME_KEY)
        .groupBy("camera_id", "frame_ts", "component")
        .agg(
            *to_columns(
                *agg_exprs, "avg(node.x) AS centre_x", "avg(node.y) AS centre_y"
            )
        )
        .filter(f"people >= {min_people}")
        .drop("component")
    )
