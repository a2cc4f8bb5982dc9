"""Camera images annotated with bounding boxes, zone outlines and labels.

An overlay is an SVG document that embeds the camera's JPEG unchanged, so the image is never decoded or re-encoded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from footfall.functions import to_columns, geometry
from footfall.functions.text import (
    format_template,
    concat_ordered,
    escape_markup,
    choice_at,
)
from footfall.operators.footage import FRAME_KEY, distinct_boxes
from footfall.operators.ordered import top_n_per_key
from footfall.operators.outlines import with_labels

# Zones cycle through these colours, which contrast with grey images and the red boxes.
ZONE_COLOURS = (
    "gold",
    "deepskyblue",
    "springgreen",
    "violet",
    "darkorange",
    "aquamarine",
    "hotpink",
)

OVERLAY_TEMPLATE = (
    '<svg xmlns="http://www.w3.org/2000/svg" viewBox="0 0 {} {}">'
    '<image width="100%" height="100%" preserveAspectRatio="none" href="data:image/jpeg;base64,{}"/>'
    "{}{}</svg>"
)
POLYGON_TEMPLATE = (
    '<polygon points="{}" fill="{}" fill-opacity="0.2" stroke="{}" stroke-width="2"/>'
)
LABEL_TEMPLATE = '<text x="{}" y="{}" fill="{}" font-size="12">{}</text>'
BOX_TEMPLATE = '<rect x="{}" y="{}" width="{}" height="{}" fill="none" stroke="red"/>'


def latest_pictures(images: DataFrame) -> DataFrame:
    """Return the first image of each camera's latest frame. Each task emits at most one image per camera."""
    return top_n_per_key(
        images.select(*FRAME_KEY, "seq", "image"),
        ["camera_id"],
        ["frame_ts DESC", "seq"],
        1,
    ).drop("position")


def annotate(
    images: DataFrame,
    tracks: DataFrame,
    zones: DataFrame,
    width: int = 640,
    height: int = 360,
) -> DataFrame:
    """Render one image per camera as an SVG with its frame's bounding boxes, zone outlines and zone labels.

    Box and zone coordinates are pixels in a ``width`` by ``height`` view box. The image is scaled to fill it.
    """
    box_shapes = _render_boxes(
        distinct_boxes(
            tracks.join(images.select(*FRAME_KEY), list(FRAME_KEY), "left_semi")
        )
    )
    svg = format_template(
        OVERLAY_TEMPLATE,
        str(width),
        str(height),
        r"replace(base64(image), '\r\n', '')",
        "coalesce(zone_shapes, '')",
        "coalesce(box_shapes, '')",
    )
    counts = ("coalesce(boxes, 0) AS boxes", "coalesce(zones, 0) AS zones")
    return (
        images.join(box_shapes, "camera_id", "left")
        .join(_render_zones(zones), "camera_id", "left")
        .selectExpr("camera_id", "frame_ts", "seq", *counts, f"{svg} AS svg")
    )


def _render_boxes(boxes: DataFrame) -> DataFrame:
    return (
        boxes.selectExpr(
            "*",
            f"{format_template(BOX_TEMPLATE, 'x1', 'y1', 'x2 - x1', 'y2 - y1')} AS shape",
        )
        .groupBy("camera_id")
        .agg(
            *to_columns(
                "count(*) AS boxes",
                f"{concat_ordered('shape', 'box_no', '')} AS box_shapes",
            )
        )
    )


def _render_zones(zones: DataFrame) -> DataFrame:
    colour = choice_at(ZONE_COLOURS, f"int(pmod(id, {len(ZONE_COLOURS)})) + 1")
    points = "array_join(transform(polygon, v -> concat(v.x, ',', v.y)), ' ')"
    label = format_template(
        LABEL_TEMPLATE, "label_x", "label_y", colour, escape_markup("label")
    )
    return (
        with_labels(zones.filter(geometry.is_non_null_polygon("polygon")))
        .selectExpr(
            "*",
            f"concat_ws('', {format_template(POLYGON_TEMPLATE, points, colour, colour)}, {label}) AS shape",
        )
        .groupBy("camera_id")
        .agg(
            *to_columns(
                "count(*) AS zones",
                f"{concat_ordered('shape', 'id', '')} AS zone_shapes",
            )
        )
    )
