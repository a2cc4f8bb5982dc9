"""Queries for event history maintenance: imputing missing events and archiving old ones."""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from footfall.functions import to_columns
from footfall.functions.clock import MINUTE, to_micros
from footfall.jobs.events import repair_history
from footfall.jobs.live import compute_snapshot_metrics
from footfall.jobs.retention import archive_events
from footfall.jobs.rollups import compute_hourly_metrics
from footfall.operators import hourly
from footfall.operators.visits import EVENT_SIGN
from footfall.plans import fragments as sql
from footfall.plans.defaults import LAST_HOUR, NOW
from footfall.plans.live import LIVE_OCCUPANCY_SQL
from footfall.plans.rollups import HOURLY_METRICS_BACKFILL_SQL
from footfall.sources.tables import ARCHIVED_EVENTS, REPAIRED_EVENTS, ZONE_EVENTS, ZONES
from footfall.sources.warehouse import Warehouse


def event_history_repair(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Return valid, deduplicated events plus a synthetic enter or exit for each event whose counterpart was lost."""
    warehouse = Warehouse.scratch(spark, data_dir)
    repair_history(warehouse, now)
    return warehouse.read(REPAIRED_EVENTS).select(
        "source_id", "added", "zone_id", "track_id", "event", "ts"
    )


EVENT_HISTORY_REPAIR_SQL = f"""
WITH kept AS (
    SELECT e.*, epoch_us(ts) AS us, greatest(coalesce(ghost_timeout_minutes, 60), 0)::BIGINT * {MINUTE} AS timeout
    FROM zone_events e JOIN zones z ON z.id = zone_id WHERE event IN ('enter', 'exit') AND track_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY zone_id, track_id, event, ts ORDER BY e.id) = 1),
in_order AS (
    SELECT *, lag(event) OVER w AS word_before, lag(us) OVER w AS us_before, lead(event) OVER w AS word_after,
           lead(us) OVER w AS us_after, IF(dwell_seconds BETWEEN 0 AND 86400, dwell_seconds, 0) AS dwell
    FROM kept WINDOW w AS (PARTITION BY zone_id, track_id ORDER BY ts, id))
SELECT id AS source_id, false AS added, zone_id, track_id, event, ts FROM kept
UNION ALL
SELECT id, true, zone_id, track_id, 'enter', make_timestamptz(greatest(us - round(dwell * 1e6)::BIGINT, us_before))
FROM in_order WHERE event = 'exit' AND word_before IS DISTINCT FROM 'enter'
UNION ALL
SELECT id, true, zone_id, track_id, 'exit', make_timestamptz(least(us + timeout, us_after))
FROM in_order
WHERE event = 'enter' AND (word_after = 'enter' OR word_after IS NULL AND us + timeout <= {to_micros(NOW)})"""


def event_history_retention(
    spark: SparkSession, data_dir: str, now: datetime = NOW, keep_hours: int = 24
) -> DataFrame:
    """Archive old events and return archived and retained event counts per zone.

    Also includes the last hour's metrics and current occupancy, computed without reading the archive.
    """
    warehouse = Warehouse.scratch(spark, data_dir)
    archive_events(warehouse, now - timedelta(hours=keep_hours))
    hours = hourly.hours_between(now - timedelta(hours=1), now - timedelta(hours=1))
    input_dfs = (
        warehouse.read(ARCHIVED_EVENTS).selectExpr(
            "zone_id", f"{EVENT_SIGN} AS carried"
        ),
        warehouse.read(ZONE_EVENTS).selectExpr("zone_id", "true AS is_kept"),
        compute_hourly_metrics(
            warehouse, hourly.uniform_spans(warehouse.read(ZONES), hours), hours
        ),
        compute_snapshot_metrics(warehouse, now),
    )
    count_exprs = "count(carried) AS archived_events", "count(is_kept) AS kept_events"
    metric_columns = (
        "avg_occupancy",
        "max_occupancy",
        "avg_dwell_seconds",
        "occupancy",
    )
    metric_exprs = (f"max({name}) AS {name}" for name in metric_columns)
    by_zone = reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), input_dfs
    ).groupBy("zone_id")
    return by_zone.agg(
        *to_columns(
            *count_exprs, "coalesce(sum(carried), 0) AS carried_level", *metric_exprs
        )
    )


_RETENTION_CUTOFF = sql.at(NOW - timedelta(hours=24))
EVENT_HISTORY_RETENTION_SQL = f"""
SELECT * EXCLUDE (hour_utc, total_entries)
FROM (SELECT zone_id, count(*) FILTER (ts < {_RETENTION_CUTOFF}) AS archived_events,
             count(*) FILTER (ts >= {_RETENTION_CUTOFF}) AS kept_events,
             coalesce(sum({sql.SIGN}) FILTER (ts < {_RETENTION_CUTOFF}), 0)::BIGINT AS carried_level
      FROM (FROM zone_events UNION ALL BY NAME SELECT id AS zone_id FROM zones) GROUP BY zone_id)
LEFT JOIN (FROM ({HOURLY_METRICS_BACKFILL_SQL}) WHERE hour_utc = {sql.at(LAST_HOUR)}) USING (zone_id)
LEFT JOIN ({LIVE_OCCUPANCY_SQL}) USING (zone_id)"""
