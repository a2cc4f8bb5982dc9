"""Incremental stay updates from in-order or late-arriving frames, without rereading earlier boxes.

A frame determines zone membership from its timestamp until the camera's next frame. A new frame therefore overwrites
only that interval, and only stays that extend to the next frame can be split, extended or merged. Those stays, the
overwritten intervals and the new detections are all encoded as deltas: +1 where a presence starts and -1 where it ends.
The non-zero sums are the new enter and exit events. In-order frames use the same logic but can only affect open stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from footfall.functions import clock, to_columns, intervals
from footfall.operators.footage import FRAME_KEY, STAY_KEY, zone_membership
from footfall.operators.ordered import (
    footage_slice,
    hash_prefixed_keys,
    over,
    with_lag_lead,
)

# A stay stores every field of its enter and exit events, so they can be retracted exactly as written.
STAY_COLUMNS = dict(
    track_id="bigint",
    zone_id="bigint",
    camera_id="bigint",
    tenant_id="bigint",
    enter_id="bigint",
    enter_ts="timestamp",
    enter_late="boolean",
    exit_id="bigint",
    exit_ts="timestamp",
    exit_late="boolean",
    dwell_seconds="double",
)


def place_frames(new: DataFrame, known: DataFrame) -> DataFrame:
    """Return the ``new`` frames with ``previous_ts``, ``next_ts`` and ``next_late`` from their adjacent frames.

    All frames have a ``late`` flag, and new ones have ``newest_ts``, their camera's latest timestamp before this batch.
    ``known`` must contain the first previously ingested frame after each new one. ``previous_ts`` is a lower bound:
    it may be earlier than the actual previous frame, but never later.
    """
    frames = new.selectExpr(
        *FRAME_KEY, "late", "newest_ts", "true AS is_new"
    ).unionByName(
        known.selectExpr(
            *FRAME_KEY, "late", "previous_ts AS gap_start_ts", "false AS is_new"
        ),
        allowMissingColumns=True,
    )
    with_neighbours = with_lag_lead(
        frames,
        ["camera_id"],
        ["frame_ts"],
        footage_slice(new),
        previous={"before_ts": "frame_ts"},
        following={
            "next_ts": "frame_ts",
            "next_late": "late",
            "next_gap_start_ts": "gap_start_ts",
        },
    )
    previous_ts = "greatest(before_ts, next_gap_start_ts, IF(newest_ts < frame_ts, newest_ts, NULL)) AS previous_ts"
    return with_neighbours.filter("is_new").selectExpr(
        *FRAME_KEY, "late", "newest_ts", previous_ts, "next_ts", "next_late"
    )


def recompute_stays(
    frames: DataFrame, boxes: DataFrame, zones: DataFrame, stays: DataFrame
) -> DataFrame:
    """Return the ``old`` and ``new`` stay per track, zone and ``enter_ts``. Either may be null.

    ``boxes`` has a ``late`` flag and a row for every new frame, including empty frames. ``frames`` comes from
    :func:`place_frames`; for frames after a camera's ``newest_ts``, only the first and last per time slice are needed.
    ``stays`` must contain all open stays and at least the closed stays that extend to a late frame's ``next_ts``.
    Other closed stays are excluded from the result.
    """
    # All frames after a camera's newest_ts overwrite a single open-ended interval.
    overwritten_intervals = frames.filter(
        "frame_ts < newest_ts OR previous_ts = newest_ts"
    ).selectExpr(
        *FRAME_KEY,
        "late",
        "IF(frame_ts < newest_ts, next_ts, NULL) AS next_ts",
        "next_late",
    )
    bins = intervals.candidate_bins("next_ts", clock.MINUTE)
    affected_stays = (
        stays.selectExpr(
            "*", f"{intervals.interval_bin('enter_ts', 'exit_ts', clock.MINUTE)} AS bin"
        )
        .join(
            overwritten_intervals.selectExpr("*", f"explode({bins}) AS bin"),
            ["camera_id", "bin"],
        )
        .filter(
            "(exit_ts IS NULL OR exit_ts > frame_ts) AND (next_ts IS NULL OR enter_ts <= next_ts)"
        )
    )
    old_stays = (
        affected_stays.filter("exit_ts IS NOT NULL")
        .select(*stays.columns)
        .distinct()
        .union(stays.filter("exit_ts IS NULL"))
    )
    boundaries = (
        _unpivot_boundaries(old_stays, "enter_ts, enter_late", "exit_ts, exit_late")
        .union(
            _unpivot_boundaries(
                affected_stays.filter("enter_ts < frame_ts"),
                "next_ts, next_late",
                "frame_ts, late",
            )
        )
        .union(_presence_boundaries(frames, boxes, zones))
        .groupBy(*STAY_KEY, "ts", "late")
        .agg(*to_columns("sum(net) AS net"))
        .filter("net != 0")
    )
    time_slice = footage_slice(frames, "unix_micros(ts)")
    paired_boundaries = with_lag_lead(
        boundaries,
        STAY_KEY,
        ["ts"],
        time_slice,
        following={"exit_ts": "ts", "exit_late": "late"},
    )
    zone_settings = zones.selectExpr(
        "id AS zone_id",
        "tenant_id",
        "array_contains(metrics, 'dwell') AS measures_dwell",
    )
    dwell = f"IF(measures_dwell, {clock.seconds_between('ts', 'exit_ts')}, NULL) AS dwell_seconds"
    stay_struct = f"struct(tenant_id, late AS enter_late, exit_ts, exit_late, {dwell})"
    return (
        paired_boundaries.filter("net > 0")
        .join(zone_settings, "zone_id", "left")
        .selectExpr(*STAY_KEY, "ts AS enter_ts", f"{stay_struct} AS new")
        .join(
            old_stays.selectExpr(*STAY_KEY, "enter_ts", "struct(*) AS old"),
            [*STAY_KEY, "enter_ts"],
            "full",
        )
    )


def assign_event_ids(recomputed_stays: DataFrame, next_id: str) -> DataFrame:
    """Return full ``old`` and ``new`` stays. Changed events get the row's ``next_id`` (enter) or ``next_id + 1`` (exit)."""
    is_unchanged = "old IS NOT NULL AND new IS NOT NULL AND old.exit_ts <=> new.exit_ts"
    field_exprs = dict(
        {name: name for name in (*STAY_KEY, "enter_ts")},
        tenant_id="IF(old IS NULL, new.tenant_id, old.tenant_id)",
        enter_id=f"coalesce(old.enter_id, {next_id})",
        exit_id=f"IF(new.exit_ts IS NULL, NULL, {next_id} + 1)",
    )
    stay_fields = ", ".join(
        f"{field_exprs.get(name, f'new.{name}')} AS {name}" for name in STAY_COLUMNS
    )
    return recomputed_stays.selectExpr(
        "old",
        f"CASE WHEN {is_unchanged} THEN old WHEN new IS NOT NULL THEN struct({stay_fields}) END AS new",
    )


def stay_changes(stays: DataFrame) -> DataFrame:
    """Convert the output of :func:`assign_event_ids` into inserted (``weight`` 1) and retracted (-1) stays.

    ``with_enter`` indicates whether the stay's enter event is also inserted or retracted.
    """
    stack_expr = "stack(2, new, 1L, old IS NULL, old, -1L, new IS NULL) AS (stay, weight, with_enter)"
    changes = (
        stays.filter("NOT old <=> new")
        .selectExpr(stack_expr)
        .filter("stay IS NOT NULL")
    )
    return changes.selectExpr("stay.*", "weight", "with_enter")


def event_changes(changes: DataFrame) -> DataFrame:
    """Convert the output of :func:`stay_changes` into inserted and retracted events."""
    enter_fields = (
        "enter_id, 'enter', IF(with_enter, enter_ts, NULL), enter_late, double(NULL)"
    )
    exit_fields = "exit_id, 'exit', exit_ts, exit_late, dwell_seconds"
    stack_expr = f"stack(2, {enter_fields}, {exit_fields}) AS (id, event, ts, late, dwell_seconds)"
    return changes.selectExpr(*STAY_KEY, "tenant_id", "weight", stack_expr).filter(
        "ts IS NOT NULL"
    )


def _presence_boundaries(
    frames: DataFrame, boxes: DataFrame, zones: DataFrame
) -> DataFrame:
    """Return the start and end boundaries of zone presence intervals in the new frames.

    A single shuffle partitions by camera and time slice. Within a partition, each box is matched to the next frame and
    the boundaries between consecutive detections cancel out, so only the endpoints of each interval are emitted.
    """

    def encode_stamp(ts: str, late: str) -> str:
        return f"2 * unix_micros({ts}) + int({late}) AS stamp"

    box_cols = ("track_id", "box_no", "x1", "y1", "x2", "y2")
    partition_keys = ("camera_id", "time_slice")
    time_slice = f"{footage_slice(boxes)} AS time_slice"
    detections = boxes.selectExpr(
        "camera_id",
        time_slice,
        "unix_micros(frame_ts) AS us",
        encode_stamp("frame_ts", "late"),
        *box_cols,
    )
    # The next frame may be in another slice or an earlier batch, so add a marker for it 1 microsecond after each frame.
    next_frame_markers = frames.selectExpr(
        "camera_id",
        time_slice,
        "unix_micros(frame_ts) + 1 AS us",
        encode_stamp("next_ts", "next_late"),
    )
    lookahead_window = over(
        hash_prefixed_keys(*partition_keys),
        ["us DESC"],
        "RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING",
    )
    with_next_frame = (
        detections.unionByName(next_frame_markers, allowMissingColumns=True)
        .repartition(*partition_keys)
        .selectExpr(
            "*",
            "timestamp_micros(us) AS frame_ts",
            f"min(stamp) {lookahead_window} AS next_stamp",
        )
    )
    stay_window = over(hash_prefixed_keys(*STAY_KEY, "time_slice"), ["stamp"])
    endpoints = zone_membership(
        with_next_frame, zones, "time_slice", "stamp", "next_stamp"
    ).selectExpr(
        *STAY_KEY,
        f"IF(lag(next_stamp) {stay_window} = stamp, NULL, stamp) AS begins",
        f"IF(lead(stamp) {stay_window} = next_stamp, NULL, next_stamp) AS ends",
    )
    return _unpivot_boundaries(
        endpoints,
        *(
            f"timestamp_micros({column} >> 1), ({column} & 1) = 1"
            for column in ("begins", "ends")
        ),
    )


def _unpivot_boundaries(df: DataFrame, start_fields: str, end_fields: str) -> DataFrame:
    return df.selectExpr(
        *STAY_KEY, f"stack(2, {start_fields}, 1, {end_fields}, -1) AS (ts, late, net)"
    ).filter("ts IS NOT NULL")
