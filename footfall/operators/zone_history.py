"""SCD Type 2 history of zones and their thresholds. Applying a config document otherwise keeps only the latest."""

from __future__ import annotations

from pyspark.sql import DataFrame

from footfall.functions import to_columns
from footfall.operators.ordered import over

VERSIONED_FIELDS = (
    "tenant_id",
    "camera_id",
    "name",
    "metrics",
    "polygon",
    "ghost_timeout_minutes",
    "thresholds",
)

_VERSION_COLUMNS = ("zone_id", "doc_id", "valid_from", *VERSIONED_FIELDS)


def initial_versions(zones: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Return the stored zones as initial versions, valid from their creation time and with a null ``doc_id``."""
    thresholds_by_zone = thresholds.groupBy("zone_id").agg(
        *to_columns("collect_set(struct(metric, threshold, level)) AS listed")
    )
    return (
        zones.withColumnsRenamed({"id": "zone_id", "created_at": "valid_from"})
        .join(thresholds_by_zone, "zone_id", "left")
        .selectExpr(
            "*",
            "bigint(NULL) AS doc_id",
            "sort_array(coalesce(listed, array())) AS thresholds",
        )
        .select(*_VERSION_COLUMNS)
    )


def extend(
    history: DataFrame, stored_versions: DataFrame, updates: DataFrame
) -> DataFrame:
    """Apply per-document zone ``updates`` to the history, seeding zones not yet in it from ``stored_versions``.

    An update creates a version if it differs from the previous one, and ``changed`` lists the fields that differ.
    Updates at or before the ``doc_id`` of a zone's latest version are skipped, so reapplying them is idempotent.
    """
    existing_versions = history.select(*_VERSION_COLUMNS).union(
        stored_versions.join(history, "zone_id", "left_anti")
    )
    latest_doc_ids = history.groupBy("zone_id").agg(
        *to_columns("max(doc_id) AS latest_doc_id")
    )
    new_updates = (
        updates.withColumnsRenamed({"id": "zone_id", "created_at": "valid_from"})
        .withColumn("thresholds", *to_columns("sort_array(thresholds)"))
        .join(latest_doc_ids, "zone_id", "left")
        .filter("latest_doc_id IS NULL OR doc_id > latest_doc_id")
    )
    window = over(["zone_id"], ["doc_id NULLS FIRST"])
    row_number = f"row_number() {window}"
    diff_exprs = ", ".join(
        f"IF({name} <=> lag({name}) {window}, NULL, '{name}')"
        for name in VERSIONED_FIELDS
    )
    return (
        existing_versions.union(new_updates.select(*_VERSION_COLUMNS))
        .selectExpr(
            "*", f"{row_number} = 1 AS is_first", f"array({diff_exprs}) AS differing"
        )
        .selectExpr("*", "IF(is_first, array(), array_compact(differing)) AS changed")
        .filter("is_first OR size(changed) > 0")
        .selectExpr(
            *_VERSION_COLUMNS,
            "changed",
            f"bigint({row_number}) AS version",
            f"lead(valid_from) {window} AS valid_to",
        )
    )
