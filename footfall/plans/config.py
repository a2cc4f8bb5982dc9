"""Configuration documents and zone polygons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from footfall.jobs.config import read_configured_zones, sync_config
from footfall.operators import config, outlines
from footfall.plans.fragments import HAS_COMPLETE_VERTICES, points_in_zones, ring_edges
from footfall.sources.tables import (
    CAMERAS,
    CONFIG_DOCS,
    REFUSED_CONFIG_DOCS,
    TRACKS,
    ZONE_HISTORY,
    ZONE_THRESHOLDS,
    ZONES,
)
from footfall.sources.warehouse import Warehouse


def config_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each configuration document and count its entries by type."""
    return config.entry_counts(
        config.parse_documents(CONFIG_DOCS.read_export(spark, data_dir))
    )


def config_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the documents to tenants, cameras, zones and thresholds, and return the resulting zones."""
    warehouse = Warehouse.scratch(spark, data_dir)
    sync_config(warehouse, CONFIG_DOCS.read_export(spark, data_dir))
    return read_configured_zones(warehouse)


def config_cameras_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the documents' cameras into the camera table, and report which were inserted or updated."""
    warehouse = Warehouse.scratch(spark, data_dir)
    cameras_before = warehouse.read(CAMERAS)
    sync_config(warehouse, CONFIG_DOCS.read_export(spark, data_dir), [CAMERAS])
    return config.classify_camera_changes(cameras_before, warehouse.read(CAMERAS))


def config_thresholds_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the thresholds of every zone that a document lists, and return the resulting table."""
    warehouse = Warehouse.scratch(spark, data_dir)
    sync_config(warehouse, CONFIG_DOCS.read_export(spark, data_dir), [ZONE_THRESHOLDS])
    return warehouse.read(ZONE_THRESHOLDS)


def zone_config_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each zone and its thresholds, with its validity period and changed fields."""
    warehouse = Warehouse.scratch(spark, data_dir)
    sync_config(
        warehouse,
        CONFIG_DOCS.read_export(spark, data_dir),
        [ZONE_HISTORY, REFUSED_CONFIG_DOCS],
    )
    return warehouse.read(ZONE_HISTORY)


def zone_redraw_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the recorded boxes each zone would gain or lose if the documents' polygons were applied."""
    proposed_zones = config.extract_zones(
        config.parse_documents(CONFIG_DOCS.read_export(spark, data_dir))
    )
    return outlines.redraw_impact(
        ZONES.read_export(spark, data_dir),
        proposed_zones,
        TRACKS.read_export(spark, data_dir),
    )


def zone_label_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zone's area and centroid, and the text and position of its overlay label."""
    return outlines.label_positions(ZONES.read_export(spark, data_dir))


ZONE_LABEL_POSITIONS_SQL = f"""
WITH measured AS (
    SELECT zone_id, abs(sum(c)) / 2 AS area,
           sum((a.x + b.x) * c) / nullif(3 * sum(c), 0) AS centroid_x,
           sum((a.y + b.y) * c) / nullif(3 * sum(c), 0) AS centroid_y
    FROM (SELECT *, a.x * b.y - b.x * a.y AS c FROM ({ring_edges()}) WHERE n >= 3) GROUP BY zone_id)
SELECT id AS zone_id, area, centroid_x, centroid_y,
       trunc(centroid_x)::BIGINT AS label_x, trunc(centroid_y)::BIGINT AS label_y,
       'Zone ' || id || ': ' || coalesce(name, 'None') AS label
FROM zones LEFT JOIN measured ON measured.zone_id = id"""


def polygon_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag missing, degenerate and self-intersecting polygons, and count how many others each valid one intersects."""
    return outlines.audit_polygons(ZONES.read_export(spark, data_dir))


def _orientation(p: str, q: str, r: str) -> str:
    return (
        f"sign(({q}.x - {p}.x) * ({r}.y - {p}.y) - ({q}.y - {p}.y) * ({r}.x - {p}.x))"
    )


def _is_on_segment(p: str, q: str, r: str) -> str:
    return f"({_orientation(p, q, r)} = 0 AND ({r}.x - {p}.x) * ({r}.x - {q}.x) + ({r}.y - {p}.y) * ({r}.y - {q}.y) <= 0)"


_EDGES_INTERSECT = f"""(
    {_orientation("e.a", "e.b", "f.a")} * {_orientation("e.a", "e.b", "f.b")} < 0
    AND {_orientation("f.a", "f.b", "e.a")} * {_orientation("f.a", "f.b", "e.b")} < 0
    OR {_is_on_segment("e.a", "e.b", "f.a")} OR {_is_on_segment("e.a", "e.b", "f.b")}
    OR {_is_on_segment("f.a", "f.b", "e.a")} OR {_is_on_segment("f.a", "f.b", "e.b")})"""

POLYGON_AUDIT_SQL = f"""
WITH sides AS (
    SELECT zone_id, camera_id, a, b, row_number() OVER (PARTITION BY zone_id ORDER BY i) AS k,
           count(*) OVER (PARTITION BY zone_id) AS m
    FROM ({ring_edges()}) WHERE a != b),
shapes AS (
    SELECT zone_id, bool_and({_orientation("e.a", "e.b", "f.a")} = 0) AS flat,
           bool_or(abs(e.k - f.k) NOT IN (0, 1, e.m - 1) AND {_EDGES_INTERSECT}) AS crossing
    FROM sides e JOIN sides f USING (zone_id) GROUP BY zone_id),
judged AS (
    SELECT id AS zone_id,
           CASE WHEN NOT coalesce({HAS_COMPLETE_VERTICES}, false) THEN 'missing'
                WHEN len(list_distinct(polygon)) < 3 THEN 'too_few'
                WHEN flat THEN 'flat' WHEN crossing THEN 'self_crossing' ELSE 'ok' END AS status
    FROM zones LEFT JOIN shapes ON shapes.zone_id = id),
contacts AS (
    SELECT e.zone_id AS one, f.zone_id AS other FROM sides e JOIN sides f USING (camera_id) WHERE {_EDGES_INTERSECT}
    UNION
    SELECT owner, zone_id
    FROM ({points_in_zones("SELECT DISTINCT zone_id AS owner, camera_id, a.x AS cx, a.y AS cy FROM sides")}))
SELECT zone_id, status,
       CASE WHEN status = 'ok' THEN (
           SELECT count(*) FROM (SELECT one, other FROM contacts UNION SELECT other, one FROM contacts)
           WHERE one = judged.zone_id AND other != one
             AND other IN (SELECT zone_id FROM judged WHERE status = 'ok')) END AS touching_zones
FROM judged"""
