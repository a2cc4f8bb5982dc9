"""Threshold alerts."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from footfall.functions.clock import MINUTE, SECOND, to_micros
from footfall.jobs.live import check_alerts_once, replay_alerts
from footfall.operators import alerts, live
from footfall.operators.sites import zone_metadata
from footfall.plans import fragments as sql
from footfall.plans.defaults import FOOTAGE_END, NOW
from footfall.plans.events import LAST_EVENT_PER_TRACK_SQL
from footfall.plans.footage import ZONE_TRANSITIONS_SQL
from footfall.plans.live import TRAILING_DWELL_SQL
from footfall.sources.tables import (
    ALERT_OUTBOX,
    CAMERAS,
    REPLAYED_ALERTS,
    ZONE_EVENTS,
    ZONE_THRESHOLDS,
    ZONES,
    read_exports,
)
from footfall.sources.warehouse import Warehouse

_CHECK_PERIOD_US = 30 * SECOND


def _check_times_sql(start_us: str, end_us: str) -> str:
    return f"unnest(range(({start_us} + {_CHECK_PERIOD_US - 1}) // {_CHECK_PERIOD_US} * {_CHECK_PERIOD_US}, {end_us}, {_CHECK_PERIOD_US})) AS check_us"


def _readings_sql(until: datetime) -> str:
    return f"""
SELECT * FROM (
    SELECT zone_id, 'occupancy' AS metric, check_us, count(*)::DOUBLE AS value
    FROM (SELECT zone_id, {_check_times_sql("us", f"least(next_us, us + {20 * MINUTE})")} FROM ({sql.ENTERS})) GROUP BY ALL
    UNION ALL
    SELECT zone_id, 'dwell', check_us, avg(dwell_seconds)
    FROM (SELECT zone_id, dwell_seconds, {_check_times_sql("epoch_us(ts)", f"epoch_us(ts) + {5 * MINUTE}")}
          FROM zone_events WHERE event = 'exit' AND dwell_seconds IS NOT NULL) GROUP BY ALL)
WHERE check_us <= {to_micros(until)}"""


def _alert_log_sql(until: datetime) -> str:
    return f"""
SELECT zone_id, metric, make_timestamptz(check_us) AS check_ts,
       CASE WHEN value > threshold THEN 'triggered' ELSE 'resolved' END AS state,
       value, threshold, level, zone_name, camera_name
FROM ({_readings_sql(until)}) JOIN ({ALERT_RULES_SQL}) USING (zone_id, metric)
QUALIFY (value > threshold) != lag(value > threshold, 1, false) OVER (PARTITION BY zone_id, metric ORDER BY check_us)"""


def _load_thresholds_and_metadata(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    thresholds, zones, cameras = read_exports(
        spark, data_dir, ZONE_THRESHOLDS, ZONES, CAMERAS
    )
    return thresholds, zone_metadata(zones, cameras)


def alert_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the thresholds that can trigger an alert, with their zone and camera names."""
    return alerts.alert_rules(*_load_thresholds_and_metadata(spark, data_dir))


ALERT_RULES_SQL = f"""
SELECT zone_id, metric, threshold, level, zone_name, camera_name
FROM zone_thresholds JOIN ({sql.ZONE_METADATA}) USING (zone_id)
WHERE metric IN ('occupancy', 'dwell') AND threshold IS NOT NULL"""


def alert_occupancy(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Return current occupancy per zone as the alert check computes it, with a fixed 20-minute timeout."""
    return live.occupancy(
        ZONE_EVENTS.read_export(spark, data_dir), alerts.ALERT_TIMEOUT, now
    )


ALERT_OCCUPANCY_SQL = f"""
SELECT zone_id, count(*) AS occupancy FROM ({LAST_EVENT_PER_TRACK_SQL})
WHERE inside AND epoch_us(ts) > {to_micros(NOW) - 20 * MINUTE} GROUP BY zone_id"""


def alert_messages(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Run one alert check and return the notifications it writes to the outbox."""
    warehouse = Warehouse.scratch(spark, data_dir)
    check_alerts_once(warehouse, now)
    return warehouse.read(ALERT_OUTBOX).drop("check_ts", "html")


EXCEEDED_RULES_SQL = f"""
SELECT * FROM ({ALERT_RULES_SQL}) JOIN (
    SELECT zone_id, 'occupancy' AS metric, occupancy::DOUBLE AS value FROM ({ALERT_OCCUPANCY_SQL})
    UNION ALL SELECT zone_id, 'dwell', avg_dwell_seconds FROM ({TRAILING_DWELL_SQL})) USING (zone_id, metric)
WHERE value > threshold"""


def threshold_alerts_replay(
    spark: SparkSession, data_dir: str, until: datetime = NOW
) -> DataFrame:
    """Replay 30-second checks over the full history and return the alert log. Alerts are also written to the outbox."""
    warehouse = Warehouse.scratch(spark, data_dir)
    replay_alerts(warehouse, until)
    return warehouse.read(REPLAYED_ALERTS)


ALERT_LOG_SQL = _alert_log_sql(NOW)
FOOTAGE_ALERT_LOG_SQL = f"""
WITH zone_events AS (SELECT *, 0 AS id FROM ({ZONE_TRANSITIONS_SQL})) {_alert_log_sql(FOOTAGE_END)}"""


def alert_episodes(
    spark: SparkSession, data_dir: str, until: datetime = NOW
) -> DataFrame:
    """Return each alert's active period, peak value and number of checks it stayed active due to missing data."""
    return alerts.episodes(
        ZONE_EVENTS.read_export(spark, data_dir),
        *_load_thresholds_and_metadata(spark, data_dir),
        until,
    )


ALERT_EPISODES_SQL = f"""
WITH raised AS (
    SELECT zone_id, metric, check_ts AS triggered_ts,
           lead(check_ts) OVER (PARTITION BY zone_id, metric ORDER BY check_ts) AS resolved_ts,
           coalesce(epoch_us(resolved_ts), {to_micros(NOW) + _CHECK_PERIOD_US}) AS end_us
    FROM ({ALERT_LOG_SQL}) QUALIFY state = 'triggered')
SELECT zone_id, metric, triggered_ts, resolved_ts, count(*) AS checks_above,
       (end_us - epoch_us(triggered_ts)) // {_CHECK_PERIOD_US} - count(*) AS checks_held, max(value) AS peak_value
FROM raised JOIN ({_readings_sql(NOW)}) USING (zone_id, metric)
WHERE check_us >= epoch_us(triggered_ts) AND check_us < end_us
GROUP BY zone_id, metric, triggered_ts, resolved_ts, end_us"""


def occupancy_threshold_sweep(
    spark: SparkSession, data_dir: str, until: datetime = NOW
) -> DataFrame:
    """Count the alerts that each occupancy threshold from 1 to 12 would have triggered in each zone."""
    return alerts.threshold_sweep(
        *read_exports(spark, data_dir, ZONE_EVENTS, ZONES), until
    )


OCCUPANCY_THRESHOLD_SWEEP_SQL = f"""
SELECT zone_id, threshold::INT AS threshold, count(*) FILTER (value > threshold) AS checks_above,
       count(*) FILTER (value > threshold AND earlier <= threshold) AS alerts
FROM (SELECT id AS zone_id, unnest(generate_series(1, 12)) AS threshold FROM zones)
LEFT JOIN (SELECT *, lag(value, 1, 0) OVER (PARTITION BY zone_id ORDER BY check_us) AS earlier
           FROM ({_readings_sql(NOW)}) WHERE metric = 'occupancy') USING (zone_id)
GROUP BY ALL"""
