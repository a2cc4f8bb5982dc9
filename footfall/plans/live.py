"""Queries for the live dashboard's current and historical metrics."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from footfall.functions.clock import MINUTE, to_micros
from footfall.jobs.live import publish_snapshot
from footfall.operators import live
from footfall.plans import fragments as sql
from footfall.plans.defaults import NOW
from footfall.plans.events import LAST_EVENT_PER_TRACK_SQL
from footfall.sources.tables import SNAPSHOT, ZONE_EVENTS, ZONES, read_exports
from footfall.sources.warehouse import Warehouse


def _occupancy_sql(now_us: int | str) -> str:
    return f"""
SELECT zone_id, count(*) AS occupancy FROM ({LAST_EVENT_PER_TRACK_SQL}) JOIN zones z ON z.id = zone_id
WHERE inside AND epoch_us(ts) > {now_us} - ghost_timeout_minutes::BIGINT * {MINUTE} GROUP BY zone_id"""


def _dwell_sql(now_us: int | str) -> str:
    return f"""
SELECT zone_id, count(*) AS exits, avg(dwell_seconds) AS avg_dwell_seconds FROM zone_events
WHERE event = 'exit' AND dwell_seconds IS NOT NULL AND epoch_us(ts) > {now_us} - {5 * MINUTE} GROUP BY zone_id"""


def _snapshot_sql(now_us: int | str) -> str:
    return f"""
SELECT zone_id, make_timestamptz({now_us}) AS snapshot_ts, occupancy, avg_dwell_seconds AS avg_dwell_seconds_5m
FROM ({_occupancy_sql(now_us)}) FULL JOIN ({_dwell_sql(now_us)}) USING (zone_id)"""


def live_occupancy(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Compute current occupancy per zone: tracks whose latest event is an enter within the zone's ghost timeout."""
    return live.occupancy(*read_exports(spark, data_dir, ZONE_EVENTS, ZONES), now)


LIVE_OCCUPANCY_SQL = _occupancy_sql(to_micros(NOW))


def trailing_dwell(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Compute the exit count and mean dwell time per zone over a trailing five-minute window."""
    return live.trailing_dwell(ZONE_EVENTS.read_export(spark, data_dir), now)


TRAILING_DWELL_SQL = _dwell_sql(to_micros(NOW))


def live_snapshot(spark: SparkSession, data_dir: str, now: datetime = NOW) -> DataFrame:
    """Publish the dashboard's JSON snapshot of occupancy and recent dwell time, and return it as rows."""
    warehouse = Warehouse.scratch(spark, data_dir)
    publish_snapshot(warehouse, now)
    return live.parse_snapshot_lines(warehouse.read(SNAPSHOT)).drop("snapshot_ts")


LIVE_SNAPSHOT_SQL = (
    f"SELECT * EXCLUDE (snapshot_ts) FROM ({_snapshot_sql(to_micros(NOW))})"
)
NEWEST_SNAPSHOT_SQL = _snapshot_sql("(SELECT epoch_us(max(ts)) FROM zone_events)")


def occupancy_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running occupancy per zone after each event timestamp, with the duration until the next one."""
    return live.occupancy_timeline(ZONE_EVENTS.read_export(spark, data_dir))


OCCUPANCY_TIMELINE_SQL = f"""
SELECT *, (sum(net_change) OVER w)::BIGINT AS occupancy, epoch_us(lead(ts) OVER w) - epoch_us(ts) AS held_us
FROM (SELECT zone_id, ts, sum({sql.SIGN})::BIGINT AS net_change FROM zone_events WHERE zone_id IS NOT NULL GROUP BY ALL)
WINDOW w AS (PARTITION BY zone_id ORDER BY ts)"""


def snapshot_change_feed(
    spark: SparkSession, data_dir: str, until: datetime = NOW
) -> DataFrame:
    """Return occupancy changes over the full history, sampled at the dashboard's two-second interval."""
    return live.change_feed(*read_exports(spark, data_dir, ZONE_EVENTS, ZONES), until)


SNAPSHOT_CHANGE_FEED_SQL = f"""
WITH present AS (
    SELECT zone_id, us, least(next_us, us + ghost_timeout_minutes::BIGINT * {MINUTE}) AS end_us
    FROM ({sql.ENTERS}) JOIN zones z ON z.id = zone_id WHERE ghost_timeout_minutes IS NOT NULL),
ticks AS (SELECT DISTINCT zone_id, (unnest([us, end_us]) + 1999999) // 2000000 * 2000000 AS tick FROM present)
SELECT zone_id, make_timestamptz(tick) AS tick_ts, count(*) FILTER (us <= tick AND tick < end_us) AS occupancy,
       count(*) FILTER (us <= tick - 2000000 AND tick - 2000000 < end_us) AS previous_occupancy
FROM ticks JOIN present USING (zone_id)
WHERE tick <= {to_micros(NOW)} AND us <= tick AND end_us > tick - 2000000
GROUP BY ALL HAVING occupancy != previous_occupancy"""
