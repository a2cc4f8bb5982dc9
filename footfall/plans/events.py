"""Queries for event ingestion, partitioning and basic aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from footfall.functions.clock import MINUTE
from footfall.jobs import events
from footfall.operators import minutes, visits
from footfall.plans import fragments as sql
from footfall.sources.tables import DETECTION_QUARANTINE, DETECTIONS_RAW, ZONE_EVENTS
from footfall.sources.warehouse import Warehouse


def detections_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append valid queue messages to the event table and return the new rows."""
    return events.ingest_detections(
        Warehouse.scratch(spark, data_dir), DETECTIONS_RAW.read_export(spark, data_dir)
    )


def detections_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid queue messages and return them with their rejection reasons."""
    warehouse = Warehouse.scratch(spark)
    events.quarantine_detections(warehouse, DETECTIONS_RAW.read_export(spark, data_dir))
    return warehouse.read(DETECTION_QUARANTINE)


def events_hourly_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write events partitioned by UTC hour and return summary statistics for each partition."""
    warehouse = Warehouse.scratch(spark, data_dir)
    events.partition_events_by_hour(warehouse)
    return events.summarize_hourly_partitions(warehouse.read(ZONE_EVENTS))


EVENTS_HOURLY_PARTITIONS_SQL = """
SELECT utc::DATE AS event_date, hour(utc)::INT AS event_hour, count(*) AS events, count(DISTINCT zone_id) AS zones,
       min(ts) AS first_ts, max(ts) AS last_ts, min(id) AS min_id, max(id) AS max_id
FROM (SELECT *, make_timestamp(epoch_us(ts)) AS utc FROM zone_events) GROUP BY ALL"""


def last_event_per_track(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest event for each zone and track."""
    return visits.latest_events(ZONE_EVENTS.read_export(spark, data_dir))


LAST_EVENT_PER_TRACK_SQL = """
SELECT zone_id, track_id, id, event, ts, event IS NOT DISTINCT FROM 'enter' AS inside
FROM zone_events QUALIFY row_number() OVER (PARTITION BY zone_id, track_id ORDER BY ts DESC, id DESC) = 1"""


def minute_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the event count and mean timestamp per tenant, camera, zone and minute."""
    return minutes.minute_stats(ZONE_EVENTS.read_export(spark, data_dir))


MINUTE_STATS_SQL = f"""
SELECT tenant_id, camera_id, zone_id, {sql.floor_to("ts", MINUTE)} AS bucket,
       avg(epoch_us(ts)) / 1e6 AS avg_ts, count(*) AS events
FROM zone_events GROUP BY ALL"""


def minute_dwell_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean and maximum of reported dwell times per tenant, camera, zone and minute."""
    return minutes.minute_dwell(ZONE_EVENTS.read_export(spark, data_dir))


MINUTE_DWELL_STATS_SQL = f"""
SELECT tenant_id, camera_id, zone_id, {sql.floor_to("ts", MINUTE)} AS bucket, count(*) AS exits,
       avg(dwell_seconds) AS avg_dwell_seconds, max(dwell_seconds) AS max_dwell_seconds
FROM zone_events WHERE event = 'exit' AND dwell_seconds IS NOT NULL GROUP BY ALL"""
