"""Lookups from zones to their cameras and sites."""

from __future__ import annotations

from pyspark.sql import DataFrame

# A site is identified by a camera's tenant and location, compared with exact, null-safe equality.
SITE_KEY = ("tenant_id", "location")


def zone_metadata(zones: DataFrame, cameras: DataFrame) -> DataFrame:
    """Return ``zone_id, zone_name, camera_id, camera_name`` and the site key for zones with a matching camera."""
    return zones.selectExpr("id AS zone_id", "name AS zone_name", "camera_id").join(
        cameras.selectExpr("id AS camera_id", "name AS camera_name", *SITE_KEY),
        "camera_id",
    )


def zone_cameras(zones: DataFrame) -> DataFrame:
    """Return ``zone_id, camera_id`` for zones with a non-null camera id."""
    return zones.filter("camera_id IS NOT NULL").selectExpr(
        "id AS zone_id", "camera_id"
    )
