"""Camera health and data quality checks that detect and quantify issues affecting the metrics."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from footfall.functions import clock, to_columns
from footfall.operators.alerts import ALERT_TIMEOUT
from footfall.operators.footage import FRAME_KEY, frame_intervals
from footfall.operators.hourly import hour_number
from footfall.operators.ordered import (
    footage_slice,
    merge_runs,
    over,
    with_preceding_max,
    with_lag_lead,
)
from footfall.operators.visits import EVENT_SIGN, TRACK_KEY, ghost_timeouts

OUTAGE_GAP = timedelta(seconds=5)

# Events that match on these columns are duplicate deliveries of the same event.
EVENT_DEDUP_KEY = ("ts", "camera_id", "zone_id", "track_id", "event")


def camera_outages(frames: DataFrame, gap: timedelta = OUTAGE_GAP) -> DataFrame:
    """Return the intervals between a camera's consecutive frames that are longer than ``gap``."""
    return (
        frame_intervals(frames)
        .filter(
            f"{clock.micros_between('frame_ts', 'next_ts')} > {clock.to_micros(gap)}"
        )
        .selectExpr(
            "camera_id",
            "frame_ts AS last_frame_ts",
            "next_ts AS resumed_ts",
            f"{clock.seconds_between('frame_ts', 'next_ts')} AS outage_seconds",
        )
    )


def frame_health(
    frames: DataFrame, cameras: DataFrame, gap: timedelta = OUTAGE_GAP
) -> DataFrame:
    """Count each camera's frames, duplicates and outages, and compare its effective and configured frame rates.

    The effective frame rate excludes outages.
    """
    distinct_frames = frames.groupBy(*FRAME_KEY).agg(
        *to_columns("count(*) - 1 AS repeats")
    )
    interval_us = clock.micros_between("frame_ts", "next_ts")
    is_within_gap = f"{interval_us} <= {clock.to_micros(gap)}"
    counts = {
        "frame_count": "count(*)",
        "repeated_rows": "sum(repeats)",
        "outages": f"count_if(NOT {is_within_gap})",
    }
    camera_stats = (
        with_lag_lead(
            distinct_frames,
            ["camera_id"],
            ["frame_ts"],
            footage_slice(frames),
            following={"next_ts": "frame_ts"},
        )
        .groupBy("camera_id")
        .agg(
            *to_columns(
                *(f"{expr} AS {name}" for name, expr in counts.items()),
                f"count_if({is_within_gap}) / (sum(IF({is_within_gap}, {interval_us}, NULL)) / 1e6D) AS effective_fps",
            )
        )
    )
    return (
        cameras.selectExpr("id AS camera_id", "fps")
        .join(camera_stats, "camera_id", "left")
        .selectExpr(
            "camera_id",
            *(f"coalesce({name}, 0) AS {name}" for name in counts),
            "effective_fps",
            "IF(fps > 0, effective_fps / fps, NULL) AS delivered_share",
        )
    )


def find_frozen_runs(images: DataFrame, min_frames: int = 3) -> DataFrame:
    """Find runs of consecutive frames in which a camera sends the same image. Only image digests are shuffled."""
    frame_digests = (
        images.groupBy(*FRAME_KEY)
        .agg(*to_columns("min_by(image_sha256, seq) AS digest"))
        .selectExpr(
            "camera_id",
            "frame_ts AS first_ts",
            "frame_ts AS last_ts",
            "1L AS frame_count",
            "digest",
        )
    )
    runs = merge_runs(
        frame_digests,
        ["camera_id"],
        ["first_ts"],
        footage_slice(images, "unix_micros(first_ts)"),
        remember=["digest"],
        continues="previous_digest = digest",
        totals={
            "first_ts": "min(first_ts)",
            "last_ts": "max(last_ts)",
            "frame_count": "sum(frame_count)",
            "digest": "min(digest)",
        },
    )
    return runs.filter(f"frame_count >= {min_frames}").drop("digest")


def event_quality(events: DataFrame, zones: DataFrame) -> DataFrame:
    """Count the stored events that fail each data quality check, per camera and local date."""
    zone_lookup = zones.selectExpr(
        "id AS zone_id",
        "true AS is_known",
        "camera_id AS zone_camera_id",
        "tenant_id AS zone_tenant_id",
        "array_contains(metrics, 'dwell') AS measures_dwell",
    )
    checks = {
        "events": "true",
        "null_ids": "tenant_id IS NULL OR camera_id IS NULL OR zone_id IS NULL OR track_id IS NULL",
        "odd_words": "event IS NULL OR event NOT IN ('enter', 'exit')",
        "unknown_zone": "zone_id IS NOT NULL AND is_known IS NULL",
        "wrong_owner": "camera_id != zone_camera_id OR tenant_id != zone_tenant_id",
        "missing_dwell": "event = 'exit' AND dwell_seconds IS NULL AND measures_dwell",
        "negative_dwell": "dwell_seconds < 0",
    }
    date_expr = f"{clock.local_date('ts')} AS local_date"
    flagged = events.join(zone_lookup, "zone_id", "left").selectExpr(
        "camera_id",
        date_expr,
        *(f"{condition} AS {name}" for name, condition in checks.items()),
    )
    distinct_events = (
        events.selectExpr(*EVENT_DEDUP_KEY)
        .distinct()
        .selectExpr("camera_id", date_expr, "true AS originals")
    )
    return (
        flagged.unionByName(distinct_events, allowMissingColumns=True)
        .groupBy("camera_id", "local_date")
        .agg(
            *to_columns(
                *(f"count_if({name}) AS {name}" for name in checks),
                "count(events) - count(originals) AS repeats",
            )
        )
    )


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Deduplicate events on ``EVENT_DEDUP_KEY``, keeping the first to arrive (lowest ``id``)."""
    non_key_cols = [name for name in events.columns if name not in EVENT_DEDUP_KEY]
    return (
        events.groupBy(*EVENT_DEDUP_KEY)
        .agg(*to_columns(*(f"min_by({name}, id) AS {name}" for name in non_key_cols)))
        .selectExpr(*events.columns)
    )


def find_late_events(
    events: DataFrame, allowed_lateness: timedelta = timedelta(minutes=10)
) -> DataFrame:
    """Find events that arrived (by ``id``) after a same-camera event more than ``allowed_lateness`` newer."""
    arrivals = events.filter("camera_id IS NOT NULL").selectExpr(
        "id", "camera_id", "zone_id", "ts"
    )
    return (
        with_preceding_max(arrivals, ["camera_id"], "id", "ts", "newest_seen_ts")
        .filter(
            f"{clock.micros_between('ts', 'newest_seen_ts')} > {clock.to_micros(allowed_lateness)}"
        )
        .selectExpr(
            "*",
            f"{clock.seconds_between('ts', 'newest_seen_ts')} AS late_seconds",
            f"{hour_number('newest_seen_ts')} > {hour_number('ts')} AS hour_closed",
        )
    )


def occupancy_drift(events: DataFrame, zones: DataFrame, now: datetime) -> DataFrame:
    """Compare each zone's occupancy at ``now`` as computed by the rollup, the dashboard and the alert check."""
    age_us = f"{clock.to_micros(now)}L - unix_micros(last.ts)"
    metrics = {
        "running_level": "sum(net)",
        "open_tracks": "count_if(last.inside)",
        "live_occupancy": f"count_if(last.inside AND {age_us} < timeout_us)",
        "alert_occupancy": f"count_if(last.inside AND {age_us} < {clock.to_micros(ALERT_TIMEOUT)}L)",
    }
    zone_stats = (
        events.filter(f"ts <= {clock.timestamp_literal(now)}")
        .groupBy(*TRACK_KEY)
        .agg(
            *to_columns(
                f"sum({EVENT_SIGN}) AS net",
                "max(struct(ts, id, event = 'enter' AS inside)) AS last",
            )
        )
        .join(ghost_timeouts(zones), "zone_id")
        .groupBy("zone_id")
        .agg(*to_columns(*(f"{expr} AS {name}" for name, expr in metrics.items())))
    )
    return (
        zones.selectExpr("id AS zone_id")
        .join(zone_stats, "zone_id", "left")
        .selectExpr("zone_id", *(f"coalesce({name}, 0) AS {name}" for name in metrics))
        .selectExpr(
            "*",
            "open_tracks - live_occupancy AS ghosts",
            "running_level - live_occupancy AS drift",
        )
    )


def find_missing_hours(hourly: DataFrame, zones: DataFrame) -> DataFrame:
    """Find each zone's ranges of missing hours, within the table's time range and since the zone was created."""
    stored_hours = hourly.selectExpr("zone_id", f"{hour_number('hour_utc')} AS hour")
    first_hour, last_hour = stored_hours.selectExpr(
        "coalesce(min(hour), 1)", "coalesce(max(hour), 0)"
    ).first()
    # One sentinel row per zone, just past the range, closes any trailing gap and carries the first expected hour.
    sentinels = zones.selectExpr(
        "id AS zone_id",
        f"{last_hour + 1}L AS hour",
        f"greatest({first_hour}L, {clock.ceil_div('unix_micros(created_at)', clock.HOUR)}) AS due_from",
    )
    desc_window = over(["zone_id"], ["hour DESC"])
    return (
        stored_hours.unionByName(sentinels, allowMissingColumns=True)
        .selectExpr(
            "zone_id",
            "hour",
            f"max(due_from) {desc_window} AS due_from",
            f"lead(hour) {desc_window} AS earlier",
        )
        .selectExpr("*", "greatest(due_from, earlier + 1) AS gap_start")
        .filter("due_from IS NOT NULL AND gap_start < hour")
        .selectExpr(
            "zone_id",
            f"timestamp_micros(gap_start * {clock.HOUR}L) AS first_hour_utc",
            f"timestamp_micros((hour - 1) * {clock.HOUR}L) AS last_hour_utc",
            "hour - gap_start AS hours",
        )
    )
