"""Queries for hourly event rollups."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from footfall.functions.clock import HOUR, MINUTE, local_midnight, to_micros
from footfall.jobs import rollups
from footfall.jobs.footage import reprocess_footage
from footfall.operators import hourly
from footfall.operators.visits import complete_visits
from footfall.plans import fragments as sql
from footfall.plans.defaults import (
    FIRST_HOUR,
    LAST_BACKLOG_HOUR,
    LAST_HOUR,
    NOW,
    ROLLUP_HOUR,
    CURRENT_WEEK_START,
)
from footfall.plans.footage import ZONE_TRANSITIONS_SQL
from footfall.sources.tables import (
    BUSINESS_DAYS,
    DETECTIONS_RAW,
    FOOTAGE_HOURLY_METRICS,
    HOURLY_METRICS,
    ZONE_EVENTS,
    ZONES,
    read_exports,
)
from footfall.sources.warehouse import Warehouse


def _occupancy_levels_sql(changes: str) -> str:
    return f"""
SELECT zone_id, us, (sum(net) OVER w)::BIGINT AS level, lead(us, 1, {2**62}) OVER w AS next_us
FROM (SELECT zone_id, us, sum(net) AS net FROM ({changes}) GROUP BY ALL)
WINDOW w AS (PARTITION BY zone_id ORDER BY us)"""


def _standard_rollup_sql(events: str, zone_hours: str) -> str:
    return f"""
WITH history AS (SELECT zone_id, track_id, event, epoch_us(ts) AS us, {sql.SIGN} AS net FROM {events}),
wanted AS ({zone_hours}),
counted AS (
    SELECT zone_id, h, coalesce(sum(net) FILTER (us < h), 0)::BIGINT AS start,
           count(*) FILTER (event = 'enter' AND us >= h AND us < h + {HOUR}) AS entries
    FROM wanted LEFT JOIN history USING (zone_id) GROUP BY ALL),
timed AS (
    SELECT zone_id, us // {HOUR} * {HOUR} AS h, max(level) AS peak,
           sum(level * (least(next_us, us // {HOUR} * {HOUR} + {HOUR}) - us)) / {HOUR} AS mean
    FROM ({_occupancy_levels_sql("FROM history")}) GROUP BY ALL),
paired AS (
    SELECT zone_id, h, avg(least(x.us, h + {HOUR}) - greatest(e.us, h)) / 1e6 AS dwell
    FROM history e JOIN history x USING (zone_id, track_id) JOIN wanted USING (zone_id)
    WHERE e.event = 'enter' AND x.event = 'exit' AND e.us < h + {HOUR} AND x.us >= h GROUP BY ALL)
SELECT make_timestamptz(h) AS hour_utc, zone_id, coalesce(mean, start) AS avg_occupancy,
       coalesce(peak, start) AS max_occupancy, coalesce(dwell, 0) AS avg_dwell_seconds, entries AS total_entries
FROM counted LEFT JOIN timed USING (zone_id, h) LEFT JOIN paired USING (zone_id, h)"""


def _full_hour_occupancy_sql(changes: str) -> str:
    return f"""
SELECT make_timestamptz(h) AS hour_utc, zone_id, max(level) FILTER (us < h) AS start_occupancy,
       sum(level * (least(next_us, h + {HOUR}) - greatest(us, h))) / {HOUR} AS avg_occupancy,
       max(level) FILTER (next_us > h) AS max_occupancy, arg_max(level, us) AS end_occupancy
FROM ({sql.zone_hours(FIRST_HOUR, LAST_HOUR)})
JOIN ({_occupancy_levels_sql(f"{changes} UNION ALL SELECT id, {-(2**62)}, 0 FROM zones")}) USING (zone_id)
WHERE us < h + {HOUR} AND next_us >= h GROUP BY zone_id, h"""


def starting_occupancy(
    spark: SparkSession, data_dir: str, hour: datetime = ROLLUP_HOUR
) -> DataFrame:
    """Compute each zone's occupancy at the start of an hour from all earlier events."""
    return hourly.starting_occupancy(ZONE_EVENTS.read_export(spark, data_dir), hour)


STARTING_OCCUPANCY_SQL = f"""
SELECT zone_id, sum({sql.SIGN})::BIGINT AS occupancy
FROM zone_events WHERE ts < {sql.at(ROLLUP_HOUR)} GROUP BY zone_id"""


def hourly_rollup_upsert(
    spark: SparkSession, data_dir: str, hour: datetime = ROLLUP_HOUR
) -> DataFrame:
    """Upsert one hour's rollup into the hourly metrics table and return the full table."""
    warehouse = Warehouse.scratch(spark, data_dir)
    rollups.roll_up_hour(warehouse, hour)
    return warehouse.read(HOURLY_METRICS)


HOURLY_ROLLUP_UPSERT_SQL = f"""
SELECT * FROM hourly_metrics WHERE hour_utc != {sql.at(ROLLUP_HOUR)} OR zone_id NOT IN (SELECT id FROM zones)
UNION ALL BY NAME
SELECT * FROM ({_standard_rollup_sql("zone_events", sql.zone_hours(ROLLUP_HOUR, ROLLUP_HOUR))})"""


def hourly_metrics_backfill(
    spark: SparkSession,
    data_dir: str,
    first_hour: datetime = FIRST_HOUR,
    last_hour: datetime = LAST_HOUR,
) -> DataFrame:
    """Backfill a range of hours in one run and return their rows from the hourly metrics table."""
    warehouse = Warehouse.scratch(spark, data_dir)
    rollups.backfill(warehouse, first_hour, last_hour)
    return rollups.read_hourly_metrics(warehouse, first_hour, last_hour)


HOURLY_METRICS_BACKFILL_SQL = _standard_rollup_sql(
    "zone_events", sql.zone_hours(FIRST_HOUR, LAST_HOUR)
)


def hourly_occupancy_full_hour(
    spark: SparkSession,
    data_dir: str,
    first_hour: datetime = FIRST_HOUR,
    last_hour: datetime = LAST_HOUR,
) -> DataFrame:
    """Compute occupancy over each full hour, including the interval before its first event."""
    return hourly.full_hour_occupancy(
        *read_exports(spark, data_dir, ZONE_EVENTS, ZONES), first_hour, last_hour
    )


HOURLY_OCCUPANCY_FULL_HOUR_SQL = _full_hour_occupancy_sql(
    f"SELECT zone_id, epoch_us(ts) AS us, {sql.SIGN} AS net FROM zone_events"
)


def hourly_occupancy_without_ghosts(
    spark: SparkSession,
    data_dir: str,
    first_hour: datetime = FIRST_HOUR,
    last_hour: datetime = LAST_HOUR,
) -> DataFrame:
    """Compute hourly occupancy consistent with the dashboard, expiring tracks with missing exits to prevent drift."""
    return hourly.occupancy_with_timeout(
        *read_exports(spark, data_dir, ZONE_EVENTS, ZONES), first_hour, last_hour
    )


_PRESENCE_CHANGES = f"""
SELECT zone_id, unnest([e.us, least(next_us, e.us + ghost_timeout_minutes::BIGINT * {MINUTE})]) AS us,
       unnest([1, -1]) AS net
FROM ({sql.ENTERS}) e JOIN zones z ON z.id = zone_id WHERE ghost_timeout_minutes > 0"""

HOURLY_OCCUPANCY_WITHOUT_GHOSTS_SQL = f"""
SELECT hour_utc, zone_id, avg_occupancy, max_occupancy FROM ({_full_hour_occupancy_sql(_PRESENCE_CHANGES)})"""


def hourly_dwell_paired(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly dwell time from matched enter/exit pairs, avoiding join fan-out and negative durations."""
    return hourly.paired_dwell(
        complete_visits(ZONE_EVENTS.read_export(spark, data_dir))
    )


HOURLY_DWELL_PAIRED_SQL = f"""
SELECT make_timestamptz(h) AS hour_utc, zone_id, count(*) AS visits,
       avg(least(epoch_us(exit_ts), h + {HOUR}) - greatest(epoch_us(enter_ts), h)) / 1e6 AS avg_dwell_seconds
FROM (SELECT *, unnest(generate_series(epoch_us(enter_ts) // {HOUR} * {HOUR}, epoch_us(exit_ts), {HOUR})) AS h
      FROM ({sql.VISITS}))
GROUP BY ALL"""


def frames_to_hourly_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reprocess recorded footage end to end and return the hourly zone metrics."""
    warehouse = Warehouse.scratch(spark, data_dir)
    reprocess_footage(warehouse)
    return warehouse.read(FOOTAGE_HOURLY_METRICS)


_FOOTAGE_HOURS = f"""
SELECT id AS zone_id,
       unnest(generate_series(epoch_us(min(frame_ts)) // {HOUR} * {HOUR}, epoch_us(max(frame_ts)), {HOUR})) AS h
FROM zones JOIN ({sql.FRAMES}) USING (camera_id) GROUP BY id"""

FRAMES_TO_HOURLY_METRICS_SQL = _standard_rollup_sql(
    f"({ZONE_TRANSITIONS_SQL})", _FOOTAGE_HOURS
)


def queue_to_hourly_refresh(
    spark: SparkSession, data_dir: str, last_hour: datetime = LAST_BACKLOG_HOUR
) -> DataFrame:
    """Ingest the queue backlog after an outage, then recompute the affected hours."""
    return rollups.catch_up(
        Warehouse.scratch(spark, data_dir),
        DETECTIONS_RAW.read_export(spark, data_dir),
        last_hour,
    )


_BACKLOG_HOURS = f"""
SELECT zone_id, unnest(generate_series(epoch_us(min(ts)) // {HOUR} * {HOUR}, {to_micros(LAST_BACKLOG_HOUR)}, {HOUR})) AS h
FROM accepted_events WHERE zone_id IN (SELECT id FROM zones) GROUP BY zone_id"""

# Requires an ``accepted_events`` table containing the valid queue messages.
REFRESHED_HOURS_SQL = f"""
SELECT *, (hour_utc, zone_id) IN (SELECT (hour_utc, zone_id) FROM hourly_metrics) AS replaced
FROM ({_standard_rollup_sql("(FROM zone_events UNION ALL BY NAME FROM accepted_events)", _BACKLOG_HOURS)})"""


def events_to_weekly_summary(
    spark: SparkSession,
    data_dir: str,
    monday: date = CURRENT_WEEK_START,
    first_hour: datetime = FIRST_HOUR,
    last_hour: datetime = LAST_HOUR,
) -> DataFrame:
    """Compute a week-to-date summary per site, combining stored rollups with new ones computed from events."""
    return rollups.compute_week_to_date(
        Warehouse.scratch(spark, data_dir), monday, first_hour, last_hour
    )


EVENTS_TO_WEEKLY_SUMMARY_SQL = f"""
SELECT tenant_id, location, count(*) AS zone_hours, sum(total_entries)::BIGINT AS entries,
       avg(avg_occupancy) AS mean_occupancy, max(max_occupancy) AS peak_occupancy,
       first(hour_utc ORDER BY max_occupancy DESC, hour_utc, zone_id) AS peak_hour_utc,
       first(zone_id ORDER BY max_occupancy DESC, hour_utc, zone_id) AS peak_zone_id
FROM (SELECT * FROM hourly_metrics
      WHERE hour_utc >= {sql.at(local_midnight(CURRENT_WEEK_START))} AND hour_utc < {sql.at(FIRST_HOUR)}
      UNION ALL BY NAME SELECT * FROM ({HOURLY_METRICS_BACKFILL_SQL}))
JOIN ({sql.ZONE_METADATA}) USING (zone_id) GROUP BY ALL"""


def business_days_by_time_zone(
    spark: SparkSession,
    data_dir: str,
    start: datetime = FIRST_HOUR,
    end: datetime = NOW,
    time_zones: str = "America/Guayaquil,America/St_Johns",
) -> DataFrame:
    """Compute entries, mean occupancy and peak hour per zone and local date, for each comma-separated time zone."""
    warehouse = Warehouse.scratch(spark, data_dir)
    for time_zone in time_zones.split(","):
        rollups.roll_up_business_days(warehouse, start, end, time_zone)
    return warehouse.read(BUSINESS_DAYS)
