"""Jobs that process camera images and tracked bounding boxes."""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import DataFrame

from footfall.functions import clock, to_columns
from footfall.operators import footage, hourly, overlays, tracking
from footfall.session import cached, materialize
from footfall.sources.messages import format_detections, parse_frames
from footfall.sources.tables import (
    ANNOTATED_FRAMES,
    CAMERAS,
    CAPTURES,
    DETECTION_MESSAGES,
    FOOTAGE_EVENTS,
    FOOTAGE_HOURLY_METRICS,
    FRAMES,
    TRACKS,
    ZONES,
    Table,
)
from footfall.sources.warehouse import (
    Warehouse,
    null_safe_anti_join,
    get_partitions,
    get_covering_periods,
)

CAMERAS_PER_GROUP = "spark.footfall.camerasPerGroup"


def decode_frames(warehouse: Warehouse, queue: DataFrame) -> None:
    """Store the capture queue's images and frame timestamps by date and camera, and quarantine invalid messages.

    Each message is decoded once, as it is written to its status partition.
    """
    messages = parse_frames(
        get_unprocessed_captures(warehouse, queue)[0], warehouse.read(CAMERAS)
    )
    warehouse.append(CAPTURES, add_camera_group(warehouse, messages))


def get_unprocessed_captures(
    warehouse: Warehouse, queue: DataFrame, high_watermark: int | None = None
) -> tuple[DataFrame, int | None]:
    """Return the messages not yet stored and the ``seq`` high watermark after storing them.

    If ``high_watermark`` is given, stored messages are read only when the queue starts at or below it.
    """
    min_seq, max_seq = queue.selectExpr("min(seq)", "max(seq)").first()
    if high_watermark is None and warehouse.location(CAPTURES):
        high_watermark = (
            warehouse.read(CAPTURES)
            .filter(f"seq >= {min_seq or 0}L")
            .selectExpr("max(seq)")
            .first()[0]
        )
    if min_seq is None:
        return queue, high_watermark
    if high_watermark is None or min_seq > high_watermark:
        return queue, max_seq
    return queue.join(
        warehouse.read(CAPTURES).filter(f"seq >= {min_seq}L"), "seq", "left_anti"
    ), max(high_watermark, max_seq)


def add_camera_group(warehouse: Warehouse, df: DataFrame) -> DataFrame:
    """Add the ``camera_group`` partition column of the captures table."""
    return df.selectExpr(
        "*",
        f"coalesce(pmod(camera_id, {_camera_groups(warehouse, CAPTURES)}), 0) AS camera_group",
    )


def read_images_for_frames(warehouse: Warehouse, frames: DataFrame) -> DataFrame:
    """Read the images in the camera groups of ``frames``, limited to the time range the frames span in each hour."""
    if not (
        periods := get_covering_periods(
            frames, "unix_micros(frame_ts)", "unix_micros(frame_ts)"
        )
    ):
        return CAPTURES.empty(warehouse.spark)
    partition_exprs = (
        "collect_set(camera_group)",
        f"collect_set({CAPTURES.partitions['frame_date']})",
    )
    groups, dates = (
        add_camera_group(warehouse, frames).selectExpr(*partition_exprs).first()
    )
    images = warehouse.read_written(
        CAPTURES, [f"status=ok/frame_date={day}" for day in dates]
    )
    return images.filter(images.camera_group.isin(groups)).filter(
        clock.in_periods("frame_ts", periods)
    )


def read_images(
    warehouse: Warehouse, day: date | None = None, camera_id: int | None = None
) -> DataFrame:
    """Read the stored images, optionally filtered by UTC date or camera. Only matching partitions are scanned."""
    images = warehouse.read_written(
        CAPTURES, day and [f"status=ok/frame_date={day}"]
    ).filter("status = 'ok'")
    if camera_id is None:
        return images
    group = camera_id % (warehouse.setting(f"{CAPTURES.name}_camera_groups") or 1)
    return images.filter(f"camera_group = {group} AND camera_id = {camera_id:d}L")


def read_decoded_messages(warehouse: Warehouse) -> DataFrame:
    """Return the decode status and image metadata of each stored capture message."""
    return warehouse.read(CAPTURES).select(
        "seq", "status", "camera_id", "frame_ts", "image_bytes", "image_sha256"
    )


def track_detections(warehouse: Warehouse, frames: DataFrame, boxes: DataFrame) -> None:
    """Track detected boxes across frames, then store frames and tracks, replacing existing rows for those frames."""
    frames = materialize(
        footage.frame_times(frames, boxes).distinct().select(*FRAMES.columns)
    )
    tracks = tracking.track_boxes(frames, boxes.drop("track_id")).selectExpr(
        *TRACKS.columns
    )
    partitions = get_partitions(FRAMES, frames)
    placeholders = frames.groupBy(*to_columns(clock.utc_date("frame_ts"))).agg(
        *to_columns("min(frame_ts) AS frame_ts")
    )
    tracks = tracks.unionByName(
        placeholders.select("frame_ts"), allowMissingColumns=True
    )
    for table, df in ((TRACKS, tracks), (FRAMES, frames)):
        warehouse.overwrite(
            table,
            null_safe_anti_join(
                warehouse.read(table, partitions), frames, footage.FRAME_KEY
            ).union(df),
        )


def annotate_latest_images(warehouse: Warehouse, images: DataFrame) -> None:
    """Draw the stored boxes and zones on each camera's latest image, keeping the existing overlay if it is newer."""
    with cached(overlays.latest_pictures(images)) as latest_images:
        boxes = warehouse.read_during(
            TRACKS,
            get_covering_periods(
                latest_images, "unix_micros(frame_ts)", "unix_micros(frame_ts)"
            ),
        )
        existing = warehouse.read(ANNOTATED_FRAMES).selectExpr(
            "struct(*) AS drawing", "false AS is_fresh"
        )
        updates = overlays.annotate(
            latest_images, boxes, warehouse.read(ZONES)
        ).selectExpr("struct(*)", "true")
        latest_agg = to_columns(
            "max_by(drawing, struct(drawing.frame_ts, is_fresh)) AS drawing"
        )
        latest_overlays = (
            existing.union(updates).groupBy("drawing.camera_id").agg(*latest_agg)
        )
        warehouse.replace({ANNOTATED_FRAMES: latest_overlays.selectExpr("drawing.*")})


def emit_transitions(warehouse: Warehouse, camera_id: int | None = None) -> None:
    """Write the enter and exit events of the stored footage as detection messages, replacing existing ones.

    With ``camera_id``, only that camera's footage is read and only its camera group partition is rewritten.
    """
    camera_filter = "true" if camera_id is None else f"camera_id = {camera_id:d}L"
    frames, tracks, zones = (
        warehouse.read(table).filter(camera_filter) for table in (FRAMES, TRACKS, ZONES)
    )
    num_groups = _camera_groups(warehouse, DETECTION_MESSAGES)
    events = footage.zone_transitions(frames, tracks, zones)
    messages = format_detections(
        events, f"pmod(camera_id, {num_groups}) AS camera_group"
    )
    blank_lines = warehouse.spark.range(num_groups, numPartitions=1).selectExpr(
        "'' AS value", "id AS camera_group"
    )
    if camera_id is not None:
        blank_lines = blank_lines.filter(f"camera_group = {camera_id % num_groups}")
        existing = warehouse.read_written(
            DETECTION_MESSAGES, [f"camera_group={camera_id % num_groups}"]
        )
        messages = messages.union(
            existing.filter(f"get_json_object(value, '$.camera_id') != '{camera_id:d}'")
        )
    warehouse.overwrite(DETECTION_MESSAGES, messages.union(blank_lines))


def reprocess_footage(warehouse: Warehouse) -> None:
    """Derive events from the stored footage and roll them up by hour, replacing both outputs together."""
    frames, tracks, zones = map(warehouse.read, (FRAMES, TRACKS, ZONES))
    events = materialize(footage.zone_transitions(frames, tracks, zones))
    hourly_metrics = hourly.span_metrics(
        events, footage.footage_hour_spans(frames, tracks, zones)
    )
    warehouse.replace({FOOTAGE_EVENTS: events, FOOTAGE_HOURLY_METRICS: hourly_metrics})


def _camera_groups(warehouse: Warehouse, table: Table) -> int:
    """Return a table's number of camera group partitions, which is fixed on first write from the camera count."""

    def compute_num_groups() -> int:
        cameras_per_group = int(warehouse.spark.conf.get(CAMERAS_PER_GROUP, "32"))
        return max(math.ceil(warehouse.read(CAMERAS).count() / cameras_per_group), 1)

    return warehouse.setting(f"{table.name}_camera_groups", compute_num_groups)
