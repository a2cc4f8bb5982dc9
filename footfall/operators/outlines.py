"""Zone polygon labelling, validation and change impact analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame

from footfall.functions import to_columns, geometry, once
from footfall.functions.text import format_template, shown
from footfall.operators.footage import distinct_boxes
from footfall.operators.proximity import cell, explode_grid_cells, join_on_grid
from footfall.session import materialize, spread

LABEL_TEMPLATE = "Zone {}: {}"


def with_labels(zones: DataFrame) -> DataFrame:
    """Add each zone's ``area``, area centroid, and overlay ``label`` with its integer pixel position."""
    sums = f"IF({geometry.is_non_null_polygon('polygon')} AND size(polygon) >= 3, {geometry.shoelace_sums('polygon')}, NULL)"
    centroid = {axis: f"try_divide(sums.{axis}, 3 * sums.area2)" for axis in "xy"}
    return zones.selectExpr("*", once(sums=sums)).selectExpr(
        *zones.columns,
        "abs(sums.area2) / 2 AS area",
        *(f"{value} AS centroid_{axis}" for axis, value in centroid.items()),
        *(
            f"try_cast({value} AS bigint) AS label_{axis}"
            for axis, value in centroid.items()
        ),
        f"{format_template(LABEL_TEMPLATE, 'id', shown('name'))} AS label",
    )


def label_positions(zones: DataFrame) -> DataFrame:
    """Return one row per zone with its id and the columns added by :func:`with_labels`."""
    return with_labels(zones).selectExpr(
        "id AS zone_id",
        "area",
        "centroid_x",
        "centroid_y",
        "label_x",
        "label_y",
        "label",
    )


def audit_polygons(zones: DataFrame, cell_pixels: float = 160.0) -> DataFrame:
    """Validate each zone's polygon and, if valid, count the valid zones it intersects on the same camera.

    ``status`` is ``missing``, ``too_few`` (vertices), ``flat``, ``self_crossing`` or ``ok``. Two zones are
    compared only if their bounding boxes overlap, and only in the grid cell containing the overlap's minimum corner.
    """
    status = f"""CASE WHEN NOT {geometry.is_non_null_polygon("polygon")} THEN 'missing'
        WHEN size(array_distinct(polygon)) < 3 THEN 'too_few'
        WHEN {geometry.is_collinear("outline")} THEN 'flat'
        WHEN {geometry.is_self_intersecting("outline")} THEN 'self_crossing' ELSE 'ok' END"""
    zone_statuses = materialize(
        spread(zones)
        .selectExpr(
            "id AS zone_id",
            "camera_id",
            "polygon",
            once(ring=geometry.remove_repeated_vertices("polygon")),
        )
        .selectExpr("*", once(outline=geometry.outline("ring")))
        .selectExpr("zone_id", "camera_id", "outline", once(status=status))
    )
    valid_zone_cells = explode_grid_cells(
        zone_statuses.filter("status = 'ok'"),
        ("outline.x1", "outline.x2"),
        ("outline.y1", "outline.y2"),
        cell_pixels,
    )
    a, b = (
        valid_zone_cells.selectExpr(
            "camera_id",
            "grid_x",
            "grid_y",
            f"zone_id AS zone_{side}",
            f"outline AS {side}",
        )
        for side in "ab"
    )
    overlap_starts_in_cell = " AND ".join(
        f"greatest(a.{axis}1, b.{axis}1) <= least(a.{axis}2, b.{axis}2)"
        f" AND grid_{axis} = {cell(f'greatest(a.{axis}1, b.{axis}1)', cell_pixels)}"
        for axis in "xy"
    )
    intersection_counts = (
        join_on_grid(a, b, ["camera_id"])
        .filter(
            f"zone_a < zone_b AND {overlap_starts_in_cell} AND {geometry.polygons_intersect('a', 'b')}"
        )
        .selectExpr("explode(array(zone_a, zone_b)) AS zone_id")
        .groupBy("zone_id")
        .agg(*to_columns("count(*) AS touching"))
    )
    return zone_statuses.join(intersection_counts, "zone_id", "left").selectExpr(
        "zone_id",
        "status",
        "IF(status = 'ok', coalesce(touching, 0), NULL) AS touching_zones",
    )


def redraw_impact(
    zones: DataFrame, updated_zones: DataFrame, tracks: DataFrame
) -> DataFrame:
    """Count recorded boxes gained and lost by each stored zone whose camera or polygon differs in ``updated_zones``."""
    changed_zones = (
        zones.selectExpr("id AS zone_id", "camera_id AS old_camera", "polygon AS old")
        .join(
            updated_zones.selectExpr(
                "id AS zone_id", "camera_id AS new_camera", "polygon AS new"
            ),
            "zone_id",
        )
        .filter("NOT (old_camera <=> new_camera AND old <=> new)")
    )
    changed_zones = materialize(changed_zones)
    outlines = changed_zones.selectExpr(
        "*", "explode(array_distinct(array(old_camera, new_camera))) AS camera_id"
    ).selectExpr(
        "zone_id",
        "camera_id",
        *(
            f"IF(camera_id = {version}_camera, {geometry.outline(version)}, NULL) AS {version}"
            for version in ("old", "new")
        ),
    )
    count_conditions = {
        "boxes_before": "was_in",
        "boxes_after": "is_in",
        "gained": "is_in AND NOT was_in",
        "lost": "was_in AND NOT is_in",
    }
    box_counts = (
        distinct_boxes(tracks)
        .join(outlines, "camera_id")
        .selectExpr(
            "zone_id",
            f"{geometry.contains('old', 'cx', 'cy')} AS was_in",
            f"{geometry.contains('new', 'cx', 'cy')} AS is_in",
        )
        .groupBy("zone_id")
        .agg(
            *to_columns(
                *(
                    f"count_if({condition}) AS {name}"
                    for name, condition in count_conditions.items()
                )
            )
        )
    )
    return changed_zones.join(box_counts, "zone_id", "left").selectExpr(
        "zone_id", *(f"coalesce({name}, 0) AS {name}" for name in count_conditions)
    )
