"""Streaming jobs for images, frames and tracked bounding boxes."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from footfall.functions import clock, to_columns, intervals
from footfall.jobs.events import get_available_id_range
from footfall.jobs.footage import (
    add_camera_group,
    read_images_for_frames,
    get_unprocessed_captures,
)
from footfall.operators import footage, health, stay_updates
from footfall.operators.footage import FRAME_KEY
from footfall.operators.ordered import footage_slice
from footfall.session import materialize
from footfall.sources.messages import parse_frames
from footfall.sources.tables import (
    CAMERAS,
    CAPTURES,
    EVENT_COLUMNS,
    FRAMES,
    TRACKS,
    ZONE_EVENTS,
    ZONES,
    Table,
    partition_by_date,
    standing,
)
from footfall.streaming.job import Batch, StreamJob
from footfall.streaming.live import RETAINED_VERSIONS

# State that event-producing jobs keep between batches: open stays and each camera's latest frame.
OPEN_STAYS = Table("open_stays", stay_updates.STAY_COLUMNS)
PROGRESS = Table("progress", dict(camera_id="bigint", newest_ts="timestamp"))
UNFINISHED_FRAMES = Table("unfinished_frames", TRACKS.columns)

# Out-of-order rows that the job requiring ordered input saves for reprocessing.
LATE_FOOTAGE = Table(
    "late_footage", TRACKS.columns, **partition_by_date("frame", "frame_ts")
)

# Frame timestamps and closed stays from the queue. Both are partitioned by interval bin, so finding a late frame's
# successor and the stays around it reads only nine partitions, however late the frame is.
QUEUED_FRAMES = Table(
    "queued_frames",
    dict(**FRAMES.columns, previous_ts="timestamp", late="boolean"),
    partitions={"bin": intervals.interval_bin("previous_ts", "frame_ts", clock.HOUR)},
    sorted_by=("camera_id", "frame_ts"),
)
ENDED_STAYS = Table(
    "ended_stays",
    dict(**OPEN_STAYS.columns, weight="bigint"),
    partitions={"bin": intervals.interval_bin("enter_ts", "exit_ts", clock.HOUR)},
    sorted_by=("camera_id",),
    merge=lambda df: standing(df, "exit_id"),
)

CAMERA_OUTAGES = Table(
    "camera_outages",
    dict(
        camera_id="bigint",
        last_frame_ts="timestamp",
        resumed_ts="timestamp",
        outage_seconds="double",
    ),
    **partition_by_date("resumed", "resumed_ts"),
)
LATEST_PICTURES = Table(
    "latest_pictures",
    dict(**FRAMES.columns, seq="bigint", image="binary", image_sha256="string"),
    editions="latest_pictures",
)

# monotonically_increasing_id stores the row number in this many low bits, below the partition ID.
_ROW_BITS = 33


class _Transitions(StreamJob):
    """Base class for jobs that append enter and exit events. A track's state is evicted as soon as it exits."""

    def advance(
        self,
        batch: Batch,
        frames_df: DataFrame,
        boxes_df: DataFrame,
        stays_df: DataFrame,
    ) -> DataFrame:
        """Recompute the stays affected by sequenced frames and their boxes, then write and return the changes."""
        recomputed_df = stay_updates.recompute_stays(
            frames_df, boxes_df, self.warehouse.read(ZONES), stays_df
        )
        recomputed_df = materialize(
            recomputed_df.selectExpr("*", "monotonically_increasing_id() AS serial")
        )
        # Interleave the per-partition row numbers to generate unique IDs without a sort.
        partition_expr = f"shiftright(serial, {_ROW_BITS})"
        row_expr = f"serial % {1 << _ROW_BITS}L"
        num_partitions, max_rows = recomputed_df.selectExpr(
            f"coalesce(max({partition_expr}), 0) + 1",
            f"coalesce(max({row_expr}), -1) + 1",
        ).first()
        first_id = (
            batch.notes.get("next_id")
            or get_available_id_range(self.warehouse, self.name).start
        )
        with_ids_df = stay_updates.assign_event_ids(
            recomputed_df,
            f"{first_id}L + 2 * ({row_expr} * {num_partitions}L + {partition_expr})",
        )
        changes_df = stay_updates.stay_changes(with_ids_df)
        batch.write(
            ZONE_EVENTS,
            stay_updates.event_changes(changes_df).selectExpr("*", "NULL AS seq"),
        )
        batch.write(
            OPEN_STAYS,
            with_ids_df.filter("new IS NOT NULL AND new.exit_ts IS NULL").select(
                "new.*"
            ),
        )
        batch.write(PROGRESS, _advance_progress(self.recall(PROGRESS), frames_df))
        batch.notes["next_id"] = first_id + 2 * num_partitions * max_rows
        return changes_df

    def reached(self) -> datetime | None:
        latest_us = (
            self.recall(PROGRESS).selectExpr("unix_micros(max(newest_ts))").first()[0]
        )
        return None if latest_us is None else clock.from_micros(latest_us)

    def events(self) -> DataFrame:
        """Return this job's unretracted events, with a ``late`` flag for those from late frames."""
        id_range = get_available_id_range(self.warehouse, self.name)
        events_df = self.warehouse.read_written(ZONE_EVENTS).filter(
            f"id BETWEEN {id_range[0]}L AND {id_range[-1]}L"
        )
        return events_df.select(*EVENT_COLUMNS, "late")


class ZoneTransitions(_Transitions):
    """Append enter and exit events to the event table from frames and boxes that arrive in time order per camera.

    Both arrive in one stream; see :func:`footfall.streaming.feeds.footage`. A batch may end mid-frame, so rows at its
    latest timestamp are buffered until the next batch. Rows at or before their camera's last processed frame go to
    ``late_footage``. Use :class:`QueuedTransitions` if frames arrive out of order.
    """

    name = "zone_transitions"
    outputs = (ZONE_EVENTS, LATE_FOOTAGE)
    is_timed = True

    def step(self, batch: Batch, df: DataFrame) -> None:
        buffered_df = self.recall(UNFINISHED_FRAMES).selectExpr(
            "*", "true AS has_waited"
        )
        combined_df = buffered_df.union(df.selectExpr(*TRACKS.columns, "false"))
        flagged_df = combined_df.join(
            self.recall(PROGRESS), "camera_id", "left"
        ).selectExpr(
            "*",
            f"{footage_slice(combined_df)} AS time_slice",
            "(frame_ts <= newest_ts) IS TRUE AS late",
        )
        by_slice = flagged_df.groupBy(
            "camera_id", "newest_ts", "time_slice", "late", "has_waited"
        )
        spans_df = batch.cache(
            by_slice.agg(
                *to_columns("min(frame_ts) AS first_ts", "max(frame_ts) AS last_ts")
            )
        )
        has_new, has_buffered, has_late, latest_us, last_slice = spans_df.selectExpr(
            "any(NOT has_waited)",
            "any(has_waited)",
            "any(late)",
            "unix_micros(max(last_ts))",
            "max(time_slice)",
        ).first()
        if not has_new and not (has_buffered and (self.is_live or self.has_ended)):
            return
        on_time_df = flagged_df.filter("NOT late")
        buffer_filter = (
            f"frame_ts = timestamp_micros({latest_us}L)"
            if has_new and not self.has_ended
            else "false"
        )
        # Only each slice's boundary frames need sequencing. The last slice's end depends on which rows are buffered.
        last_slice_df = batch.cache(on_time_df.filter(f"time_slice = {last_slice}L"))
        bounds_df = spans_df.filter(
            f"NOT late AND time_slice < {last_slice}L"
        ).selectExpr(
            "explode(array(first_ts, last_ts)) AS frame_ts",
            "camera_id",
            "newest_ts",
            "late",
        )
        frames_df = bounds_df.union(
            last_slice_df.filter(f"NOT {buffer_filter}").select(*bounds_df.columns)
        ).distinct()
        sequenced_df = stay_updates.place_frames(
            frames_df, QUEUED_FRAMES.empty(self.warehouse.spark)
        )
        self.advance(
            batch,
            batch.cache(sequenced_df),
            on_time_df.filter(f"NOT {buffer_filter}"),
            self.recall(OPEN_STAYS),
        )
        batch.write(UNFINISHED_FRAMES, last_slice_df.filter(buffer_filter))
        if has_late:
            batch.write(LATE_FOOTAGE, flagged_df.filter("late"))


class QueuedTransitions(_Transitions):
    """Append enter and exit events to the event table from the tracker's queue, which has one message per frame.

    Cameras progress independently, and frames may be arbitrarily late. An out-of-order frame recomputes only the stays
    that overlap the next frame, and retracts any events it invalidates.
    """

    name = "queued_transitions"
    outputs = (QUEUED_FRAMES, ENDED_STAYS, ZONE_EVENTS)

    def step(self, batch: Batch, df: DataFrame) -> None:
        messages_df = df.join(self.recall(PROGRESS), "camera_id", "left")
        existing_df = batch.cache(
            self._holding(
                QUEUED_FRAMES, messages_df.filter("frame_ts <= newest_ts"), "frame_ts"
            )
        )
        boxes_df = batch.cache(
            footage.explode_messages(
                messages_df.join(existing_df, list(FRAME_KEY), "left_anti")
            )
        )
        frames_df = materialize(
            stay_updates.place_frames(
                boxes_df.select(*FRAME_KEY, "newest_ts", "late").distinct(), existing_df
            )
        )
        closed_stays_df = self._holding(
            ENDED_STAYS, frames_df.filter("frame_ts < newest_ts"), "next_ts"
        )
        changes_df = self.advance(
            batch,
            frames_df,
            boxes_df,
            self.recall(OPEN_STAYS).union(closed_stays_df.select(*OPEN_STAYS.columns)),
        )
        batch.write(QUEUED_FRAMES, frames_df)
        batch.write(ENDED_STAYS, changes_df.filter("exit_ts IS NOT NULL"))

    def _holding(self, table: Table, lookup_df: DataFrame, ts_col: str) -> DataFrame:
        """Read a superset of the intervals in a binned table that contain the given per-camera timestamps."""
        bins_df = lookup_df.selectExpr(
            "camera_id",
            f"explode({intervals.candidate_bins(ts_col, clock.HOUR)}) AS bin",
        )
        bins, min_id, max_id = bins_df.selectExpr(
            "collect_set(bin)", "min(camera_id)", "max(camera_id)"
        ).first()
        stored_df = self.warehouse.read_written(
            table, [f"bin={bin_id}" for bin_id in bins]
        )
        cameras_df = lookup_df.select("camera_id").distinct()
        return stored_df.filter(stored_df.camera_id.between(min_id, max_id)).join(
            cameras_df, "camera_id", "left_semi"
        )


class CameraOutages(StreamJob):
    """Append an outage when a camera resumes after a gap in its frames. The state holds one frame per camera.

    Gaps are detected as frames arrive, so an outage is not retracted if late frames fill the gap.
    """

    name = "camera_outages"
    outputs = (CAMERA_OUTAGES,)

    def step(self, batch: Batch, df: DataFrame) -> None:
        progress_df = self.recall(PROGRESS)
        # A frame older than the camera's latest cannot start an unreported outage.
        outages_df = (
            health.camera_outages(df.selectExpr(*FRAMES.columns).union(progress_df))
            .join(progress_df, "camera_id", "left")
            .filter("newest_ts IS NULL OR last_frame_ts >= newest_ts")
        )
        batch.write(CAMERA_OUTAGES, outages_df)
        batch.write(PROGRESS, _advance_progress(progress_df, df))


class CaptureIngest(StreamJob):
    """Ingest images from the capture queue and maintain each camera's latest image for the live view.

    A duplicate message for a frame is stored with status ``repeat`` and no image. Only frames no newer than their
    camera's latest can duplicate a stored frame, so only those are looked up by timestamp and camera. A late frame is
    stored, but never replaces a newer one as the latest image.
    """

    name = "capture_ingest"
    outputs = (CAPTURES,)

    def step(self, batch: Batch, df: DataFrame) -> None:
        warehouse = self.warehouse
        cameras_df = self.warehouse.read(CAMERAS)
        progress_df = self.recall(PROGRESS)
        if not batch.notes:
            progress_df = batch.cache(
                _advance_progress(
                    progress_df, warehouse.read(CAPTURES).filter("status = 'ok'")
                )
            )
        queue_df, batch.notes["highest_seq"] = get_unprocessed_captures(
            warehouse, df, batch.notes.get("highest_seq")
        )
        messages_df = parse_frames(queue_df, cameras_df)

        frames_df = (
            messages_df.filter("status = 'ok'")
            .groupBy(*FRAME_KEY)
            .agg(*to_columns("min(seq) AS seq"))
        )
        frames_df = batch.cache(frames_df.join(progress_df, "camera_id", "left"))
        unseen_df = frames_df.join(
            read_images_for_frames(
                warehouse, frames_df.filter("frame_ts <= newest_ts")
            ),
            list(FRAME_KEY),
            "left_anti",
        )
        flagged_df = messages_df.join(
            unseen_df.selectExpr("seq", "true AS is_first"), "seq", "left"
        )
        status, image = to_columns(
            "IF(status = 'ok' AND is_first IS NULL, 'repeat', status)",
            "IF(is_first, image, NULL)",
        )
        batch.write(
            CAPTURES,
            add_camera_group(
                warehouse, flagged_df.withColumns({"status": status, "image": image})
            ),
        )
        batch.write(PROGRESS, _advance_progress(progress_df, frames_df))

        newer_by_camera = frames_df.filter(
            "newest_ts IS NULL OR frame_ts > newest_ts"
        ).groupBy("camera_id")
        latest_df = newer_by_camera.agg(*to_columns("max_by(seq, frame_ts) AS seq"))
        images_df = parse_frames(queue_df.join(latest_df, "seq", "left_semi")).select(
            *LATEST_PICTURES.columns
        )
        unchanged_df = warehouse.read(LATEST_PICTURES).join(
            latest_df, "camera_id", "left_anti"
        )
        warehouse.replace(
            {LATEST_PICTURES: unchanged_df.unionByName(images_df)}, RETAINED_VERSIONS
        )


def _advance_progress(progress_df: DataFrame, frames_df: DataFrame) -> DataFrame:
    agg_cols = to_columns("max(newest_ts) AS newest_ts")
    return (
        progress_df.union(frames_df.select(*FRAMES.columns))
        .groupBy("camera_id")
        .agg(*agg_cols)
    )
