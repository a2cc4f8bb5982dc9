"""Queries on the frame capture queue and its images."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from footfall.jobs import footage
from footfall.operators.health import find_frozen_runs
from footfall.sources.messages import parse_frames
from footfall.sources.tables import ANNOTATED_FRAMES, CAMERAS, FRAMES_RAW
from footfall.sources.warehouse import Warehouse


def frame_queue_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write queued images partitioned by date and camera, and return each message's decode status."""
    warehouse = Warehouse.scratch(spark, data_dir)
    footage.decode_frames(warehouse, FRAMES_RAW.read_export(spark, data_dir))
    return footage.read_decoded_messages(warehouse)


def frozen_camera_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of three or more consecutive identical frames per camera."""
    return find_frozen_runs(_load_valid_pictures(spark, data_dir))


def annotated_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each camera's latest image as an SVG with its stored bounding boxes, zone outlines and zone labels."""
    warehouse = Warehouse.scratch(spark, data_dir)
    footage.annotate_latest_images(
        warehouse,
        parse_frames(FRAMES_RAW.read_export(spark, data_dir)).filter("status = 'ok'"),
    )
    return warehouse.read(ANNOTATED_FRAMES)


def _load_valid_pictures(spark: SparkSession, data_dir: str) -> DataFrame:
    messages = parse_frames(
        FRAMES_RAW.read_export(spark, data_dir), CAMERAS.read_export(spark, data_dir)
    )
    return messages.filter("status = 'ok'")
