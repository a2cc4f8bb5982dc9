"""Apply configuration documents to the stored tenants, cameras, zones and thresholds."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame

from footfall.functions import to_columns
from footfall.operators import config, zone_history
from footfall.operators.sites import zone_metadata
from footfall.session import cached
from footfall.sources.tables import (
    CAMERAS,
    REFUSED_CONFIG_DOCS,
    TENANTS,
    ZONE_HISTORY,
    ZONE_THRESHOLDS,
    ZONES,
    Table,
)
from footfall.sources.warehouse import Warehouse, upsert_by_key

CONFIG_TABLES = (TENANTS, CAMERAS, ZONES, ZONE_THRESHOLDS, REFUSED_CONFIG_DOCS)


def sync_config(
    warehouse: Warehouse,
    documents: DataFrame,
    tables: Collection[Table] = CONFIG_TABLES,
) -> None:
    """Apply valid documents in ``doc_id`` order and record rejected ones with a reason, as a single new version.

    If ``tables`` includes the zone history, the zone versions from the documents are added to it.
    """
    read = warehouse.read
    with cached(config.parse_documents(documents)) as parsed:
        updates = (
            init_config_version(warehouse, parsed)
            if REFUSED_CONFIG_DOCS in tables
            else {}
        )
        if TENANTS in tables:
            updates[TENANTS] = config.upsert_by_id(
                read(TENANTS), config.extract_tenants(parsed)
            )
        if CAMERAS in tables:
            updates[CAMERAS] = config.upsert_by_id(
                read(CAMERAS), config.extract_cameras(parsed)
            )
        if ZONES in tables:
            updates[ZONES] = config.upsert_by_id(
                read(ZONES), config.extract_zones(parsed)
            )
        if ZONE_THRESHOLDS in tables:
            updates[ZONE_THRESHOLDS] = config.replace_thresholds(
                read(ZONE_THRESHOLDS), config.extract_zones(parsed)
            )
        if ZONE_HISTORY in tables:
            initial_versions = zone_history.initial_versions(
                read(ZONES), read(ZONE_THRESHOLDS)
            )
            zone_changes = config.extract_zones(parsed, by_document=True)
            updates[ZONE_HISTORY] = zone_history.extend(
                read(ZONE_HISTORY), initial_versions, zone_changes
            )
        warehouse.replace(updates)


def init_config_version(
    warehouse: Warehouse, parsed: DataFrame
) -> dict[Table, DataFrame]:
    """Start a new config version by upserting the rejected documents in ``parsed`` into those already stored."""
    rejected = parsed.filter("status != 'ok'").withColumnRenamed("status", "reason")
    return {
        REFUSED_CONFIG_DOCS: upsert_by_key(
            REFUSED_CONFIG_DOCS, warehouse.read(REFUSED_CONFIG_DOCS), rejected
        )
    }


def read_zone_locations(warehouse: Warehouse) -> DataFrame:
    """Return the name and site of each stored zone whose camera exists."""
    return zone_metadata(warehouse.read(ZONES), warehouse.read(CAMERAS))


def read_configured_zones(warehouse: Warehouse) -> DataFrame:
    """Return every stored zone with its tenant name, camera name and threshold count."""
    threshold_counts = (
        warehouse.read(ZONE_THRESHOLDS)
        .groupBy("zone_id")
        .agg(*to_columns("count(*) AS threshold_count"))
    )
    return (
        warehouse.read(ZONES)
        .withColumnsRenamed({"id": "zone_id", "name": "zone_name"})
        .join(threshold_counts, "zone_id", "left")
        .join(
            warehouse.read(CAMERAS).selectExpr(
                "id AS camera_id", "name AS camera_name"
            ),
            "camera_id",
            "left",
        )
        .join(
            warehouse.read(TENANTS).selectExpr(
                "id AS tenant_id", "name AS tenant_name"
            ),
            "tenant_id",
            "left",
        )
        .selectExpr(
            "zone_id",
            "tenant_id",
            "tenant_name",
            "camera_id",
            "camera_name",
            "zone_name",
            "metrics",
            "polygon",
            "ghost_timeout_minutes",
            "created_at",
            "coalesce(threshold_count, 0) AS threshold_count",
        )
    )
