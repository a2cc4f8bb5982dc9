"""Zone visits and the site usage metrics derived from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from footfall.operators import journeys, visits
from footfall.plans import fragments as sql
from footfall.sources.tables import CAMERAS, ZONE_EVENTS, ZONES, read_exports


def zone_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair enter and exit events into visits, keeping unmatched events."""
    return visits.pair_events(ZONE_EVENTS.read_export(spark, data_dir))


ZONE_VISITS_SQL = f"""
WITH ordered AS (
    SELECT *, lag(event) OVER w AS earlier, lead(event) OVER w AS later,
           lead(ts) OVER w AS later_ts, lead(dwell_seconds) OVER w AS later_dwell
    FROM zone_events WHERE event IN ('enter', 'exit') AND zone_id IS NOT NULL AND track_id IS NOT NULL
    WINDOW w AS (PARTITION BY zone_id, track_id ORDER BY ts, id))
SELECT id AS event_id, zone_id, track_id, 'complete' AS status, ts AS enter_ts, later_ts AS exit_ts,
       {sql.seconds("ts", "later_ts")} AS stay_seconds, later_dwell AS reported_dwell_seconds
FROM ordered WHERE event = 'enter' AND later = 'exit'
UNION ALL
SELECT id, zone_id, track_id, 'no_exit', ts, NULL, NULL, NULL
FROM ordered WHERE event = 'enter' AND later IS DISTINCT FROM 'exit'
UNION ALL
SELECT id, zone_id, track_id, 'no_enter', NULL, ts, NULL, dwell_seconds
FROM ordered WHERE event = 'exit' AND earlier IS DISTINCT FROM 'enter'"""


def debounced_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge visits separated by gaps of up to two seconds, so that one stay counts as one entry."""
    return visits.debounce(
        visits.complete_visits(ZONE_EVENTS.read_export(spark, data_dir))
    )


DEBOUNCED_VISITS_SQL = f"""
WITH paused AS (
    SELECT *, {sql.seconds("lag(exit_ts) OVER w", "enter_ts")} AS pause FROM ({sql.VISITS})
    WINDOW w AS (PARTITION BY zone_id, track_id ORDER BY enter_ts, enter_id))
SELECT first(enter_id ORDER BY enter_ts, enter_id) AS first_event_id, zone_id, track_id, min(enter_ts) AS enter_ts,
       max(exit_ts) AS exit_ts, count(*) AS visits, sum({sql.seconds("enter_ts", "exit_ts")}) AS inside_seconds
FROM (SELECT *, count(*) FILTER (pause > 2) OVER (PARTITION BY zone_id, track_id ORDER BY enter_ts, enter_id) AS stay
      FROM paused)
GROUP BY zone_id, track_id, stay"""


ONWARD_VISITS_SQL = f"""
SELECT zone_id, {sql.seconds("enter_ts", "exit_ts")} AS stay_seconds,
       {sql.seconds("exit_ts", "lead(enter_ts) OVER w")} AS pause,
       CASE WHEN pause <= 60 THEN lead(zone_id) OVER w END AS next_zone_id
FROM ({sql.VISITS}) JOIN zones ON id = zone_id WHERE camera_id IS NOT NULL
WINDOW w AS (PARTITION BY camera_id, track_id ORDER BY enter_ts, enter_id)"""


def zone_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate zone-to-zone transitions within each camera's view."""
    events_df, zones_df = read_exports(spark, data_dir, ZONE_EVENTS, ZONES)
    return journeys.zone_flows(visits.complete_visits(events_df), zones_df)


ZONE_FLOWS_SQL = f"""
SELECT zone_id AS from_zone_id, next_zone_id AS to_zone_id, count(*) AS moves,
       count(*) / sum(count(*)) OVER (PARTITION BY zone_id) AS share, avg(greatest(pause, 0)) AS avg_gap_seconds
FROM ({ONWARD_VISITS_SQL}) WHERE next_zone_id != zone_id GROUP BY zone_id, next_zone_id"""


def expected_remaining_stay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the remaining dwell time across a camera's zones for a person entering each zone."""
    events_df, zones_df = read_exports(spark, data_dir, ZONE_EVENTS, ZONES)
    return journeys.expected_stay(visits.complete_visits(events_df), zones_df)


def site_peak_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's daily peak concurrent occupancy, which cannot be derived by summing zone peaks."""
    events_df, zones_df, cameras_df = read_exports(
        spark, data_dir, ZONE_EVENTS, ZONES, CAMERAS
    )
    return journeys.site_peaks(visits.complete_visits(events_df), zones_df, cameras_df)


SITE_PEAK_OCCUPANCY_SQL = f"""
WITH placed AS (SELECT * FROM ({sql.VISITS}) JOIN ({sql.ZONE_METADATA}) USING (zone_id) WHERE exit_ts > enter_ts),
starts AS (
    SELECT s.tenant_id, s.location, s.enter_id, s.enter_ts, count(DISTINCT (o.camera_id, o.track_id)) AS people
    FROM placed s JOIN placed o
      ON s.tenant_id IS NOT DISTINCT FROM o.tenant_id AND s.location IS NOT DISTINCT FROM o.location
     AND o.enter_ts <= s.enter_ts AND s.enter_ts < o.exit_ts
    GROUP BY ALL)
SELECT tenant_id, location, {sql.local("enter_ts")}::DATE AS local_date, count(*) AS visits,
       max(people) AS peak_people, first(enter_ts ORDER BY people DESC, enter_ts) AS peak_ts
FROM starts GROUP BY ALL"""
