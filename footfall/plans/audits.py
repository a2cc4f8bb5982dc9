"""Data quality audits of cameras, events and rollups."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from footfall.functions.clock import HOUR, MINUTE, to_micros
from footfall.operators import health
from footfall.plans import fragments as sql
from footfall.plans.defaults import NOW
from footfall.sources.tables import (
    CAMERAS,
    FRAMES,
    HOURLY_METRICS,
    ZONE_EVENTS,
    ZONES,
    read_exports,
)


def occupancy_drift_audit(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Measure per-zone occupancy drift between the rollup, the dashboard and the alert check."""
    return health.occupancy_drift(
        *read_exports(spark, data_dir, ZONE_EVENTS, ZONES), now
    )


OCCUPANCY_DRIFT_AUDIT_SQL = f"""
WITH seen AS (
    SELECT zone_id, {sql.SIGN} AS net, ({to_micros(NOW)} - epoch_us(ts)) / {MINUTE} AS age,
           event = 'enter' AND row_number() OVER (PARTITION BY zone_id, track_id ORDER BY ts DESC, id DESC) = 1 AS open
    FROM zone_events WHERE ts <= {sql.at(NOW)})
SELECT *, open_tracks - live_occupancy AS ghosts, running_level - live_occupancy AS drift
FROM (SELECT id AS zone_id, coalesce(sum(net), 0)::BIGINT AS running_level, count(*) FILTER (open) AS open_tracks,
             count(*) FILTER (open AND age < ghost_timeout_minutes) AS live_occupancy,
             count(*) FILTER (open AND age < 20) AS alert_occupancy
      FROM zones LEFT JOIN seen ON seen.zone_id = id GROUP BY id)"""


def event_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored events that passed ingestion but distort the metrics, per camera and day."""
    return health.event_quality(*read_exports(spark, data_dir, ZONE_EVENTS, ZONES))


EVENT_QUALITY_AUDIT_SQL = f"""
SELECT e.camera_id, {sql.local("ts")}::DATE AS local_date, count(*) AS events,
       count(*) FILTER (e.tenant_id IS NULL OR e.camera_id IS NULL OR zone_id IS NULL OR track_id IS NULL) AS null_ids,
       count(*) FILTER (coalesce(event, '') NOT IN ('enter', 'exit')) AS odd_words,
       count(*) FILTER (zone_id IS NOT NULL AND z.id IS NULL) AS unknown_zone,
       count(*) FILTER (e.camera_id != z.camera_id OR e.tenant_id != z.tenant_id) AS wrong_owner,
       count(*) FILTER (event = 'exit' AND dwell_seconds IS NULL AND list_contains(metrics, 'dwell')) AS missing_dwell,
       count(*) FILTER (dwell_seconds < 0) AS negative_dwell, count(*) FILTER (delivery > 1) AS repeats
FROM (SELECT *, row_number() OVER (PARTITION BY camera_id, zone_id, track_id, event, ts ORDER BY id) AS delivery
      FROM zone_events) e
LEFT JOIN zones z ON z.id = zone_id GROUP BY ALL"""


def late_event_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return late-arriving events: those over ten minutes older than the latest already received from their camera."""
    return health.find_late_events(ZONE_EVENTS.read_export(spark, data_dir))


LATE_EVENT_AUDIT_SQL = f"""
SELECT *, {sql.seconds("ts", "newest_seen_ts")} AS late_seconds,
       {sql.floor_to("newest_seen_ts", HOUR)} > ts AS hour_closed
FROM (SELECT id, camera_id, zone_id, ts, max(ts) OVER (
          PARTITION BY camera_id ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_seen_ts
      FROM zone_events WHERE camera_id IS NOT NULL)
WHERE late_seconds > 600"""


def missing_rollup_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranges of hours that the hourly job skipped and that need a backfill."""
    return health.find_missing_hours(
        *read_exports(spark, data_dir, HOURLY_METRICS, ZONES)
    )


MISSING_ROLLUP_HOURS_SQL = f"""
WITH due AS (
    SELECT id AS zone_id, created_at, make_timestamptz(unnest(
        (SELECT generate_series(epoch_us(min(hour_utc)), epoch_us(max(hour_utc)), {HOUR}) FROM hourly_metrics)
    )) AS hour_utc FROM zones)
SELECT zone_id, min(hour_utc) AS first_hour_utc, max(hour_utc) AS last_hour_utc, count(*) AS hours
FROM (SELECT *, epoch_us(hour_utc) // {HOUR} - row_number() OVER (PARTITION BY zone_id ORDER BY hour_utc) AS stretch
      FROM due ANTI JOIN hourly_metrics USING (zone_id, hour_utc) WHERE created_at IS NULL OR hour_utc >= created_at)
GROUP BY zone_id, stretch"""


FRAME_GAPS_SQL = f"""
SELECT camera_id, frame_ts AS last_frame_ts,
       lead(frame_ts) OVER (PARTITION BY camera_id ORDER BY frame_ts) AS resumed_ts,
       {sql.seconds("frame_ts", "resumed_ts")} AS gap
FROM (SELECT DISTINCT camera_id, frame_ts FROM frames)"""


def camera_frame_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each camera's effective frame rate with its configured rate to detect dropped frames."""
    return health.frame_health(*read_exports(spark, data_dir, FRAMES, CAMERAS))


CAMERA_FRAME_HEALTH_SQL = f"""
SELECT id AS camera_id, count(last_frame_ts) AS frame_count,
       (SELECT count(*) FROM frames f WHERE f.camera_id = id) - frame_count AS repeated_rows,
       count(*) FILTER (gap > 5) AS outages, 1 / avg(gap) FILTER (gap <= 5) AS effective_fps,
       CASE WHEN fps > 0 THEN effective_fps / fps END AS delivered_share
FROM cameras LEFT JOIN ({FRAME_GAPS_SQL}) g ON g.camera_id = id GROUP BY id, fps"""
