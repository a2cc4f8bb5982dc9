"""Queries on tracked bounding boxes: zone membership, enter and exit events, headcounts and heatmaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from footfall.functions.clock import MINUTE
from footfall.jobs.footage import emit_transitions
from footfall.operators import footage, heatmaps
from footfall.plans import fragments as sql
from footfall.sources.messages import parse_detections
from footfall.sources.tables import (
    DETECTION_MESSAGES,
    EVENT_COLUMNS,
    FRAMES,
    TRACKS,
    ZONES,
    read_exports,
)
from footfall.sources.warehouse import Warehouse


def zone_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the zones containing each tracked person in each frame."""
    return footage.zone_membership(*read_exports(spark, data_dir, TRACKS, ZONES))


ZONE_MEMBERSHIP_SQL = f"""
SELECT camera_id, frame_ts, track_id, zone_id, cx, cy FROM ({sql.points_in_zones(sql.SIGHTINGS)})"""


def zone_transitions(
    spark: SparkSession, data_dir: str, camera_id: int | None = None
) -> DataFrame:
    """Write enter and exit events from footage as detection messages and read them back with the ingest parser."""
    warehouse = Warehouse.scratch(spark, data_dir)
    emit_transitions(warehouse, camera_id)
    return parse_detections(warehouse.read(DETECTION_MESSAGES)).selectExpr(
        *EVENT_COLUMNS
    )


ZONE_TRANSITIONS_SQL = f"""
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY camera_id ORDER BY frame_ts) AS n FROM ({sql.FRAMES})),
stays AS (
    SELECT camera_id, zone_id, track_id, min(frame_ts) AS enter_ts, max(n) + 1 AS n
    FROM (SELECT *, n - row_number() OVER (PARTITION BY zone_id, track_id ORDER BY n) AS stay
          FROM ({ZONE_MEMBERSHIP_SQL}) JOIN numbered USING (camera_id, frame_ts))
    GROUP BY camera_id, zone_id, track_id, stay)
SELECT tenant_id, s.camera_id, zone_id, track_id, 'enter' AS event, enter_ts AS ts, NULL::DOUBLE AS dwell_seconds
FROM stays s JOIN zones ON id = zone_id
UNION ALL
SELECT tenant_id, s.camera_id, zone_id, track_id, 'exit', frame_ts,
       CASE WHEN list_contains(metrics, 'dwell') THEN {sql.seconds("enter_ts", "frame_ts")} END
FROM stays s JOIN numbered USING (camera_id, n) JOIN zones ON id = zone_id"""


def frame_headcounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute headcounts per zone and minute directly from frames, so missing events cannot distort them."""
    return footage.headcounts(*read_exports(spark, data_dir, FRAMES, TRACKS, ZONES))


FRAME_HEADCOUNTS_SQL = f"""
SELECT zone_id, {sql.floor_to("frame_ts", MINUTE)} AS bucket, count(*) AS frame_count,
       count(*) FILTER (people > 0) AS occupied_frames, avg(people) AS avg_headcount, max(people) AS max_headcount
FROM (SELECT z.id AS zone_id, f.frame_ts, count(m.track_id) AS people
      FROM zones z JOIN ({sql.FRAMES}) f USING (camera_id)
      LEFT JOIN ({ZONE_MEMBERSHIP_SQL}) m ON m.zone_id = z.id AND m.frame_ts = f.frame_ts
      GROUP BY ALL)
GROUP BY ALL"""


def position_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a position heatmap per camera, including counts of detections outside all zones."""
    return heatmaps.position_heatmap(*read_exports(spark, data_dir, TRACKS, ZONES))


_CELL_COLUMNS = (
    "camera_id, floor(cx / 20)::BIGINT AS cell_x, floor(cy / 20)::BIGINT AS cell_y"
)

POSITION_HEATMAP_SQL = f"""
SELECT camera_id, cell_x, cell_y, boxes, boxes / sum(boxes) OVER (PARTITION BY camera_id) AS share, uncovered
FROM (SELECT {_CELL_COLUMNS}, count(*) AS boxes, count(*) FILTER (covered IS NULL) AS uncovered
      FROM ({sql.BOXES})
      LEFT JOIN (SELECT DISTINCT camera_id, frame_ts, box_no, true AS covered FROM ({sql.points_in_zones(sql.BOXES)}))
      USING (camera_id, frame_ts, box_no)
      GROUP BY ALL)"""


def hotspot_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected high-density regions per camera as candidate zones."""
    return heatmaps.find_hotspots(TRACKS.read_export(spark, data_dir))


HOTSPOT_REGIONS_SQL = f"""
WITH RECURSIVE dense AS (
    SELECT *, row_number() OVER (ORDER BY camera_id, cell_x, cell_y) AS cell
    FROM (SELECT {_CELL_COLUMNS}, count(*) AS boxes FROM ({sql.BOXES}) GROUP BY ALL)
    QUALIFY boxes >= 2 * avg(boxes) OVER (PARTITION BY camera_id)),
sides AS (
    SELECT a.cell, b.cell AS other FROM dense a JOIN dense b USING (camera_id)
    WHERE abs(a.cell_x - b.cell_x) + abs(a.cell_y - b.cell_y) = 1),
reach(origin, cell) AS (
    SELECT cell, cell FROM dense UNION SELECT origin, other FROM reach JOIN sides USING (cell))
SELECT camera_id, arg_min(cell_x, cell) AS cell_x, arg_min(cell_y, cell) AS cell_y,
       count(*) AS cells, sum(boxes)::BIGINT AS boxes, min(cell_x) * 20 AS x_min, min(cell_y) * 20 AS y_min,
       max(cell_x) * 20 + 20 AS x_max, max(cell_y) * 20 + 20 AS y_max
FROM dense JOIN (SELECT cell, min(origin) AS region FROM reach GROUP BY cell) USING (cell)
GROUP BY camera_id, region"""
