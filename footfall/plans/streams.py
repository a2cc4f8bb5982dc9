"""Streaming job plans. Each replays an exported table and restarts the job between batches."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from footfall.functions import clock, to_columns
from footfall.functions.clock import HOUR, MINUTE, SECOND
from footfall.operators.live import SNAPSHOT_METRICS, parse_snapshot_lines
from footfall.plans import fragments as sql
from footfall.plans.audits import FRAME_GAPS_SQL
from footfall.plans.defaults import FOOTAGE_END, NOW, QUEUE_END
from footfall.plans.footage import ZONE_TRANSITIONS_SQL
from footfall.session import run_concurrently
from footfall.sources.messages import parse_detections
from footfall.sources.tables import (
    ALERT_LOG,
    CAPTURES,
    CONFIG_DOCS,
    DETECTIONS_RAW,
    EVENT_COLUMNS,
    FOOTAGE_QUEUE,
    FRAMES,
    FRAMES_RAW,
    SNAPSHOT,
    TRACKS,
    ZONE_EVENTS,
    read_exports,
)
from footfall.sources.warehouse import Warehouse
from footfall.streaming import (
    aggregates,
    alerts,
    events,
    feeds,
    footage,
    ghosts,
    live,
    rules,
)

_OCCUPANCY_COLUMNS = (
    "hour_utc",
    "zone_id",
    "avg_occupancy",
    "max_occupancy",
    "end_occupancy",
    "total_entries",
)


def _read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return ZONE_EVENTS.read_export(spark, data_dir)


def _create_warehouse_without_events(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a scratch warehouse with the exported tables and an empty event table."""
    return Warehouse.scratch(spark, data_dir, without=[ZONE_EVENTS])


def _count_events_by_origin(warehouse: Warehouse, *keys: str) -> DataFrame:
    """Count exported events (``stored_events``) and newly written events (``new_events``) per key."""
    exported_df = warehouse.read_exported(ZONE_EVENTS)
    written_df = warehouse.read_written(ZONE_EVENTS)
    return (
        exported_df.selectExpr("*", "false AS is_new")
        .union(written_df.selectExpr("*", "true"))
        .groupBy(*to_columns(*keys))
        .agg(
            *to_columns(
                "count_if(NOT is_new) AS stored_events",
                "count_if(is_new) AS new_events",
            )
        )
    )


def _read_footage(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.footage(*read_exports(spark, data_dir, FRAMES, TRACKS))


def stream_detections_ingest(
    spark: SparkSession, data_dir: str, batches: int = 3
) -> DataFrame:
    """Replay the detection queue into an empty event table and return the ingested events."""
    warehouse = Warehouse.scratch(spark)
    feeds.replay(
        events.DetectionIngest(warehouse),
        DETECTIONS_RAW.read_export(spark, data_dir),
        "seq",
        batches,
    )
    return warehouse.read(ZONE_EVENTS).selectExpr("seq", *EVENT_COLUMNS)


def stream_event_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the events and return the clean event table, with redelivered events deduplicated."""
    warehouse = Warehouse.scratch(spark)
    feeds.replay(events.EventDedup(warehouse), _read_events(spark, data_dir), "id")
    return warehouse.read(events.CLEAN_EVENTS)


FIRST_DELIVERIES_SQL = """
SELECT * FROM zone_events
QUALIFY row_number() OVER (PARTITION BY camera_id, zone_id, track_id, event, ts ORDER BY id) = 1"""


def stream_minute_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the events and return the per-minute aggregates, including late events."""
    warehouse = Warehouse.scratch(spark)
    feeds.replay(
        events.EventFeed(aggregates.MinuteStats(warehouse)),
        _read_events(spark, data_dir),
        "id",
    )
    return warehouse.read(aggregates.MINUTE_STATS).select(
        *aggregates.MINUTE_STATS.key, "avg_ts", "events"
    )


def stream_minute_dwell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the events and return the per-minute dwell metrics, including late exit events."""
    warehouse = Warehouse.scratch(spark)
    feeds.replay(
        events.EventFeed(aggregates.MinuteDwell(warehouse)),
        _read_events(spark, data_dir),
        "id",
    )
    metric_columns = ("exits", "avg_dwell_seconds", "max_dwell_seconds")
    return warehouse.read(aggregates.MINUTE_DWELL).select(
        *aggregates.MINUTE_DWELL.key, *metric_columns
    )


def stream_trailing_dwell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the events and return each zone's mean dwell over a five-minute window sliding every 30 seconds."""
    warehouse = Warehouse.scratch(spark)
    feeds.replay(
        events.EventFeed(aggregates.TrailingDwell(warehouse)),
        _read_events(spark, data_dir),
        "id",
    )
    return warehouse.read(aggregates.TRAILING_DWELL).drop("dwell_total")


TRAILING_DWELL_SERIES_SQL = f"""
SELECT zone_id, make_timestamptz(tick * {30 * SECOND}) AS tick_ts, count(*) AS exits,
       avg(dwell_seconds) AS avg_dwell_seconds
FROM (SELECT *, (epoch_us(ts) - 1) // {30 * SECOND} + unnest(generate_series(1, 10)) AS tick
      FROM zone_events WHERE event = 'exit' AND zone_id IS NOT NULL AND dwell_seconds IS NOT NULL)
GROUP BY ALL"""


def stream_hourly_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the events and return hourly occupancy and entries, corrected for late events."""
    warehouse = Warehouse.scratch(spark, data_dir)
    feeds.replay(
        events.EventFeed(aggregates.HourlyOccupancy(warehouse)),
        _read_events(spark, data_dir),
        "id",
    )
    return warehouse.read(aggregates.HOURLY_OCCUPANCY).select(*_OCCUPANCY_COLUMNS)


ACTIVE_HOURS_SQL = f"""
SELECT hour_utc, zone_id,
       sum(level * (least(next_us, epoch_us(hour_utc) + {HOUR}) - epoch_us(ts))) / {HOUR} AS avg_occupancy,
       max(level) AS max_occupancy, arg_max(level, ts) AS end_occupancy,
       count(*) FILTER (event = 'enter') AS total_entries
FROM (SELECT *, {sql.floor_to("ts", HOUR)} AS hour_utc, (sum({sql.SIGN}) OVER w)::BIGINT AS level,
             epoch_us(lead(ts) OVER w) AS next_us
      FROM zone_events WHERE zone_id IN (SELECT id FROM zones) WINDOW w AS (PARTITION BY zone_id ORDER BY ts))
GROUP BY ALL"""


def stream_queue_onto_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly occupancy for stored and queued events, updated alongside the minute stats and snapshot."""
    warehouse = Warehouse.scratch(spark, data_dir)
    consumers = [
        job(warehouse)
        for job in (
            aggregates.HourlyOccupancy,
            aggregates.MinuteStats,
            live.LiveSnapshot,
        )
    ]
    feeds.replay(
        events.DetectionIngest(warehouse, consumers),
        DETECTIONS_RAW.read_export(spark, data_dir),
        "seq",
    )
    counts_df = _count_events_by_origin(
        warehouse, f"{clock.floor_to('ts', HOUR)} AS hour_utc", "zone_id"
    )
    return (
        warehouse.read(aggregates.HOURLY_OCCUPANCY)
        .select(*_OCCUPANCY_COLUMNS)
        .join(counts_df, ["hour_utc", "zone_id"])
    )


def stream_separate_services(
    spark: SparkSession,
    data_dir: str,
    since: datetime = NOW,
    until: datetime = QUEUE_END,
    batch_size: int = 10_000,
) -> DataFrame:
    """Run ingest, dashboard and alerter on independent schedules and return the alert log and latest snapshot."""
    root = Warehouse.scratch(spark, data_dir).folder.root
    ingest = events.DetectionIngest(Warehouse(spark, root), batch_size=batch_size)
    dashboard = live.LiveSnapshot(Warehouse(spark, root))
    alerter = alerts.ThresholdAlerts(
        Warehouse(spark, root), since=since, until=until, in_id_order=True
    )
    arrivals = feeds.simulate_batch_arrivals(
        DETECTIONS_RAW.read_export(spark, data_dir), "seq"
    )
    for stream, active_services in zip(
        arrivals, ([alerter], [dashboard], [alerter, dashboard]), strict=True
    ):
        ingest.catch_up(stream)
        run_concurrently(spark, [service.catch_up for service in active_services])
    alerter.finish()

    unpivot_expr = "stack(2, 'occupancy', double(occupancy), 'dwell', avg_dwell_seconds_5m) AS (metric, value)"
    snapshot_df = parse_snapshot_lines(dashboard.warehouse.read(SNAPSHOT))
    snapshot_df = snapshot_df.selectExpr(
        "'snapshot' AS kind", "zone_id", "snapshot_ts AS ts", unpivot_expr
    ).filter("value IS NOT NULL")
    alerts_df = alerter.warehouse.read(ALERT_LOG).selectExpr(
        "state AS kind", "zone_id", "metric", "check_ts AS ts", "value"
    )
    return alerts_df.unionByName(snapshot_df)


def stream_live_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the events and return the latest published dashboard snapshot."""
    warehouse = _create_warehouse_without_events(spark, data_dir)
    job = events.EventMirror(warehouse, [live.LiveSnapshot(warehouse)])
    feeds.replay(job, _read_events(spark, data_dir), "id")
    return parse_snapshot_lines(warehouse.read(SNAPSHOT))


def stream_threshold_alerts(
    spark: SparkSession, data_dir: str, until: datetime = NOW
) -> DataFrame:
    """Replay the events in event-time order and return the alert log."""
    warehouse = _create_warehouse_without_events(spark, data_dir)
    job = events.EventMirror(
        warehouse, [alerts.ThresholdAlerts(warehouse, until=until)]
    )
    feeds.replay(job, _read_events(spark, data_dir), "ts")
    return warehouse.read(ALERT_LOG)


def stream_ghost_expiries(
    spark: SparkSession, data_dir: str, until: datetime = NOW
) -> DataFrame:
    """Return expiry records for tracks that entered a zone and had no further event within its ghost timeout."""
    warehouse = _create_warehouse_without_events(spark, data_dir)
    job = events.EventMirror(warehouse, [ghosts.GhostExpiries(warehouse, until=until)])
    feeds.replay(job, _read_events(spark, data_dir), "ts")
    return warehouse.read(ghosts.GHOST_EXPIRIES)


GHOST_EXPIRIES_SQL = f"""
SELECT e.id AS enter_id, zone_id, track_id, ts AS enter_ts,
       make_timestamptz(us + ghost_timeout_minutes::BIGINT * {MINUTE}) AS expired_ts
FROM ({sql.ENTERS}) e JOIN zones z ON z.id = zone_id
WHERE ghost_timeout_minutes > 0 AND expired_ts <= {sql.at(NOW)}
  AND (next_us IS NULL OR next_us > epoch_us(expired_ts))"""


def stream_alerts_changing_rules(
    spark: SparkSession,
    data_dir: str,
    since: datetime = NOW,
    until: datetime = QUEUE_END,
) -> DataFrame:
    """Return the alert log for stored and queued events, applying rule updates from streamed config documents."""
    warehouse = Warehouse.scratch(spark, data_dir)
    queue_df, documents_df = read_exports(spark, data_dir, DETECTIONS_RAW, CONFIG_DOCS)
    messages_df = parse_detections(queue_df).selectExpr(
        *queue_df.columns, f"coalesce(ts, {clock.timestamp_literal(since)}) AS sent"
    )
    job = rules.ConfiguredIngest(
        warehouse, [rules.ChangingRuleAlerts(warehouse, since=since, until=until)]
    )
    feeds.replay(
        job,
        feeds.messages_and_documents(
            messages_df, documents_df.selectExpr("*", "loaded_at AS sent")
        ),
        "sent",
    )
    return warehouse.read(ALERT_LOG)


def stream_zone_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay frames and bounding boxes and return the emitted enter and exit events."""
    job = footage.ZoneTransitions(_create_warehouse_without_events(spark, data_dir))
    feeds.replay(job, _read_footage(spark, data_dir), "frame_ts")
    return job.events().drop("late")


def stream_late_footage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the tracker queue and return the enter and exit events, corrected for late frames."""
    job = footage.QueuedTransitions(_create_warehouse_without_events(spark, data_dir))
    feeds.replay(job, FOOTAGE_QUEUE.read_export(spark, data_dir), "seq")
    return job.events()


QUEUED_TRANSITIONS_SQL = f"""
WITH frames AS (
    SELECT *, frame_ts < max(frame_ts) OVER (PARTITION BY camera_id ORDER BY seq) AS late
    FROM footage_queue QUALIFY seq = min(seq) OVER (PARTITION BY camera_id, frame_ts)),
tracks AS (
    SELECT camera_id, frame_ts, box_no, b.track_id, b.x1, b.y1, b.x2, b.y2
    FROM (SELECT *, unnest(boxes) AS b, generate_subscripts(boxes, 1) AS box_no FROM frames)
    WHERE b.x1 + b.y1 + b.x2 + b.y2 IS NOT NULL)
SELECT e.*, late FROM ({ZONE_TRANSITIONS_SQL}) e JOIN frames f ON f.camera_id = e.camera_id AND frame_ts = ts"""


def stream_footage_to_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the tracker queue and return each zone's event counts and latest snapshot metrics."""
    warehouse = Warehouse.scratch(spark, data_dir)
    job = footage.QueuedTransitions(warehouse, [live.LiveSnapshot(warehouse)])
    feeds.replay(job, FOOTAGE_QUEUE.read_export(spark, data_dir), "seq")
    published_ts = warehouse.read(SNAPSHOT).selectExpr("max(`timestamp`)").first()[0]
    snapshot_df = parse_snapshot_lines(warehouse.read(SNAPSHOT)).selectExpr(
        "zone_id AS shown_id", *SNAPSHOT_METRICS
    )
    zones_df = _count_events_by_origin(warehouse, "zone_id").join(
        snapshot_df, to_columns("zone_id <=> shown_id"), "left"
    )
    snapshot_ts_expr = f"try_cast('{published_ts}' AS timestamp) AS snapshot_ts"
    return zones_df.selectExpr(
        "zone_id", snapshot_ts_expr, *SNAPSHOT_METRICS, "stored_events", "new_events"
    )


def stream_frames_to_alerts(
    spark: SparkSession, data_dir: str, until: datetime = FOOTAGE_END
) -> DataFrame:
    """Run the live pipeline end to end from frames and bounding boxes as one job and return the alert log."""
    warehouse = _create_warehouse_without_events(spark, data_dir)
    job = footage.ZoneTransitions(
        warehouse, [alerts.ThresholdAlerts(warehouse, until=until)]
    )
    feeds.replay(job, _read_footage(spark, data_dir), "frame_ts")
    return warehouse.read(ALERT_LOG)


def stream_capture_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the capture queue and return each camera's frame totals, duplicate count and latest image metadata."""
    warehouse = Warehouse.scratch(spark, data_dir)
    feeds.replay(
        footage.CaptureIngest(warehouse), FRAMES_RAW.read_export(spark, data_dir), "seq"
    )
    agg_exprs = to_columns(
        "count_if(status = 'ok') AS frame_count",
        "count_if(status = 'repeat') AS repeats",
        "sum(IF(status = 'ok', image_bytes, 0)) AS total_bytes",
    )
    latest_df = warehouse.read(footage.LATEST_PICTURES).selectExpr(
        "camera_id",
        "frame_ts AS latest_ts",
        "seq AS latest_seq",
        "image_sha256 AS latest_sha256",
    )
    return (
        warehouse.read(CAPTURES)
        .groupBy("camera_id")
        .agg(*agg_exprs)
        .join(latest_df, "camera_id")
    )


def stream_camera_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the frames and return camera outages, defined as frame gaps longer than five seconds."""
    warehouse = Warehouse.scratch(spark)
    feeds.replay(
        footage.CameraOutages(warehouse),
        FRAMES.read_export(spark, data_dir),
        "frame_ts",
    )
    return warehouse.read(footage.CAMERA_OUTAGES)


CAMERA_OUTAGES_SQL = f"""
SELECT camera_id, last_frame_ts, resumed_ts, gap AS outage_seconds FROM ({FRAME_GAPS_SQL}) WHERE gap > 5"""
