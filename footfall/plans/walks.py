"""Trajectory analysis for people moving through a camera's view."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from footfall.operators import gatherings, tracking, walks
from footfall.plans import fragments as sql
from footfall.sources.tables import FRAMES, TRACKS, read_exports

_RUN_DETECTIONS_SQL = f"""
SELECT *, max(CASE WHEN pause IS NULL OR pause > 5 THEN frame_ts END)
          OVER (PARTITION BY camera_id, track_id ORDER BY frame_ts) AS first_ts
FROM (SELECT *, {sql.seconds("lag(frame_ts) OVER w", "frame_ts")} AS pause,
             sqrt((cx - lag(cx) OVER w) ^ 2 + (cy - lag(cy) OVER w) ^ 2) AS step
      FROM ({sql.SIGHTINGS}) WINDOW w AS (PARTITION BY camera_id, track_id ORDER BY frame_ts))"""

_TRACK_RUNS_SQL = f"""
SELECT camera_id, track_id, first_ts, max(frame_ts) AS last_ts, count(*) AS sightings,
       coalesce(sum(step) FILTER (pause <= 5), 0) AS path_px, max(step / pause) FILTER (pause <= 5) AS max_speed,
       arg_min(cx, frame_ts) AS first_x, arg_min(cy, frame_ts) AS first_y,
       arg_max(cx, frame_ts) AS last_x, arg_max(cy, frame_ts) AS last_y
FROM ({_RUN_DETECTIONS_SQL}) GROUP BY ALL"""


def track_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each track run's duration, distance and maximum speed, treating reused track IDs as separate runs."""
    return walks.track_paths(TRACKS.read_export(spark, data_dir))


TRACK_PATHS_SQL = f"""
SELECT camera_id, track_id, first_ts, last_ts, sightings, path_px,
       sqrt((last_x - first_x) ^ 2 + (last_y - first_y) ^ 2) AS displacement_px, max_speed
FROM ({_TRACK_RUNS_SQL})"""


def track_stitching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stitch track fragments into one trajectory per person."""
    return tracking.stitch_tracks(TRACKS.read_export(spark, data_dir))


TRACK_STITCHING_SQL = f"""
WITH RECURSIVE runs AS (SELECT *, row_number() OVER (ORDER BY camera_id, first_ts, track_id) AS run FROM ({_TRACK_RUNS_SQL})),
links AS (
    SELECT a.run, b.run AS follower, (a.last_x - b.first_x) ^ 2 + (a.last_y - b.first_y) ^ 2 AS jump
    FROM runs a JOIN runs b USING (camera_id)
    WHERE b.first_ts > a.last_ts AND {sql.seconds("a.last_ts", "b.first_ts")} <= 2 AND jump <= 1600
    QUALIFY row_number() OVER (PARTITION BY a.run ORDER BY jump, b.run) = 1
        AND row_number() OVER (PARTITION BY b.run ORDER BY jump, a.run) = 1),
chains(run, person_track_id, person_first_ts, position) AS (
    SELECT run, track_id, first_ts, 1::BIGINT FROM runs WHERE run NOT IN (SELECT follower FROM links)
    UNION ALL
    SELECT follower, person_track_id, person_first_ts, position + 1 FROM chains JOIN links USING (run))
SELECT camera_id, track_id, first_ts, person_track_id, person_first_ts, position FROM runs JOIN chains USING (run)"""


def box_retracking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild tracks from bounding box overlap (IoU) between consecutive frames, ignoring the stored track IDs."""
    return tracking.retrack_boxes(*read_exports(spark, data_dir, FRAMES, TRACKS))


BOX_RETRACKING_SQL = f"""
WITH RECURSIVE boxes AS (
    SELECT *, (x2 - x1) * (y2 - y1) AS area, row_number() OVER (ORDER BY camera_id, frame_ts, box_no) AS box
    FROM ({sql.BOXES})),
steps AS (
    SELECT *, lead(frame_ts) OVER (PARTITION BY camera_id ORDER BY frame_ts) AS next_ts FROM ({sql.FRAMES})
    QUALIFY {sql.seconds("frame_ts", "next_ts")} <= 5),
overlapping AS (
    SELECT a.box, b.box AS follower, a.area + b.area AS areas,
           greatest(least(a.x2, b.x2) - greatest(a.x1, b.x1), 0)
           * greatest(least(a.y2, b.y2) - greatest(a.y1, b.y1), 0) AS common
    FROM boxes a JOIN steps USING (camera_id, frame_ts)
    JOIN boxes b ON b.camera_id = a.camera_id AND b.frame_ts = next_ts),
links AS (
    SELECT box, follower, common / (areas - common) AS ratio FROM overlapping WHERE common > 0 AND ratio >= 0.3
    QUALIFY row_number() OVER (PARTITION BY box ORDER BY ratio DESC, follower) = 1
        AND row_number() OVER (PARTITION BY follower ORDER BY ratio DESC, box) = 1),
chains(box, start_ts, start_box_no, position) AS (
    SELECT box, frame_ts, box_no, 1::BIGINT FROM boxes WHERE box NOT IN (SELECT follower FROM links)
    UNION ALL
    SELECT follower, start_ts, start_box_no, position + 1 FROM chains JOIN links USING (box))
SELECT camera_id, frame_ts, box_no, start_ts, start_box_no, position FROM boxes JOIN chains USING (box)"""


def companion_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of tracks that move together, to distinguish groups from individual visitors."""
    return gatherings.find_companions(TRACKS.read_export(spark, data_dir))


COMPANION_TRACKS_SQL = f"""
WITH seen AS ({_RUN_DETECTIONS_SQL})
SELECT camera_id, a.track_id AS track_a, a.first_ts AS first_ts_a, b.track_id AS track_b, b.first_ts AS first_ts_b,
       count(*) AS shared_frames, count(*) FILTER ((a.cx - b.cx) ^ 2 + (a.cy - b.cy) ^ 2 <= 1600) AS close_frames
FROM seen a JOIN seen b USING (camera_id, frame_ts)
WHERE a.track_id < b.track_id
GROUP BY ALL HAVING close_frames >= 10 AND 5 * close_frames >= 4 * shared_frames"""


def crowd_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clusters of three or more people close together in a frame, such as queues or groups."""
    return gatherings.find_crowds(TRACKS.read_export(spark, data_dir))


CROWD_CLUSTERS_SQL = f"""
WITH RECURSIVE boxes AS (SELECT *, row_number() OVER (ORDER BY camera_id, frame_ts, box_no) AS box FROM ({sql.BOXES})),
neighbours AS (
    SELECT a.box, b.box AS other FROM boxes a JOIN boxes b USING (camera_id, frame_ts)
    WHERE (a.cx - b.cx) ^ 2 + (a.cy - b.cy) ^ 2 <= 1600),
reach(origin, box) AS (SELECT box, box FROM boxes UNION SELECT origin, other FROM reach JOIN neighbours USING (box))
SELECT camera_id, frame_ts, min(box_no) AS first_box_no, count(*) AS people, avg(cx) AS centre_x, avg(cy) AS centre_y
FROM boxes JOIN (SELECT box, min(origin) AS crowd FROM reach GROUP BY box) USING (box)
GROUP BY camera_id, frame_ts, crowd HAVING people >= 3"""
