"""Table definitions: names, schemas, keys and partition layouts."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass, field, replace

import numpy as np
from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession

from footfall.functions import clock
from footfall.session import prepare


@dataclass(frozen=True, eq=False)
class Table:
    """Definition of a stored table.

    ``partitions`` maps each partition column to the SQL expression that derives it. Jobs look up and overwrite whole
    partitions, so their count grows with the time range, never with data volume. An appended batch gets a directory
    in each partition, subpartitioned by ``subfolders``. ``time`` is the source timestamp column for date and hour
    partitioning. For tables that are only ever fully replaced, ``editions`` names the directory of their versions.

    ``merge`` is a merge-on-read function that turns stored rows into logical rows, e.g. by summing partial aggregates.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    partitions: Mapping[str, str] = field(default_factory=dict)
    subfolders: Mapping[str, str] = field(default_factory=dict)
    sorted_by: tuple[str, ...] = ()
    format: str = "parquet"
    time: str | None = None
    editions: str | None = None
    merge: Callable[[DataFrame], DataFrame] = field(default=lambda rows: rows)

    @property
    def schema(self) -> str:
        """The schema as a Spark DDL string."""
        return ", ".join(
            f"`{name}` {sql_type}" for name, sql_type in self.columns.items()
        )

    @property
    def levels(self) -> dict[str, str]:
        """All partition and subpartition columns, mapped to their SQL expressions."""
        return {**self.partitions, **self.subfolders}

    @property
    def stored_schema(self) -> str:
        """The DDL schema including any date and hour partition columns."""
        partition_fields = (
            zip(self.levels, ("date", "int"), strict=False) if self.time else ()
        )
        return ", ".join([self.schema, *map(" ".join, partition_fields)])

    def period(self, partition: str) -> clock.Period:
        """Return the time range covered by a date or hour partition."""
        day, *hour = (segment.split("=")[1] for segment in partition.split("/"))
        # Unlike Python dates, datetime64 supports the years 0 and 10000, which applying a UTC offset can produce.
        start = (
            int(np.datetime64(day, "D").astype(np.int64)) * clock.DAY
            + sum(map(int, hour)) * clock.HOUR
        )
        return start, start + (clock.HOUR if hour else clock.DAY)

    def is_in(self, partitions: Collection[str]) -> str:
        """Return a SQL predicate matching exported rows that belong to any of the given partitions."""
        if self.time or not partitions:
            return clock.in_periods(self.time, map(self.period, partitions))
        path_segments = ", ".join(
            f"concat('{name}=', string({expr}))"
            for name, expr in self.partitions.items()
        )
        return (
            f"(concat_ws('/', {path_segments}) IN ({', '.join(map(repr, partitions))}))"
        )

    def folders_during(self, periods: Collection[clock.Period]) -> str:
        """Return a partition pruning predicate on the date and hour columns for the given periods."""
        day, *hour = self.levels
        span_us = clock.HOUR if hour else clock.DAY
        start = " + ".join(
            [
                f"unix_date({day}) * {clock.DAY}L",
                *(f"{name} * {clock.HOUR}L" for name in hour),
            ]
        )
        return clock.in_periods(
            f"timestamp_micros({start})",
            [(first - span_us + 1, end) for first, end in periods],
        )

    def writer(
        self, rows: DataFrame, *observe_args: Observation | Column
    ) -> DataFrameWriter:
        """Return a writer using the table's schema and layout. ``observe_args`` go to ``DataFrame.observe``."""
        rows = rows.selectExpr(
            *(
                f"CAST(`{name}` AS {sql_type}) AS `{name}`"
                for name, sql_type in self.columns.items()
            ),
            *(
                f"{expr} AS {name}"
                for name, expr in self.levels.items()
                if name not in self.columns
            ),
        )
        if self.levels:
            # Rebalance so that small partitions get one file each and large ones are split across tasks.
            rows = rows.hint("rebalance", *self.levels)
        if observe_args:
            rows = rows.observe(*observe_args)
        if self.levels:
            rows = rows.sortWithinPartitions(*self.levels, *self.sorted_by)
        return rows.write.format(self.format).partitionBy(*self.levels)

    def named(self, name: str, **overrides) -> Table:
        """Return a copy of this definition with a new name and optional field overrides."""
        return replace(self, name=name, **overrides)

    def unmerged(self) -> Table:
        """Return a copy of this definition with merge-on-read disabled."""
        return replace(self, merge=lambda rows: rows)

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """Read a file or directory using this table's schema and format."""
        return prepare(spark).read.schema(self.schema).format(self.format).load(path)

    def read_export(self, spark: SparkSession, export_dir: str) -> DataFrame:
        """Read this table from ``<table>.parquet`` in an export directory."""
        return self.read(spark, f"{export_dir}/{self.name}.parquet")

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame with this schema. The optimizer prunes it and any redundant joins and unions."""
        null_columns = ", ".join(
            f"CAST(NULL AS {sql_type}) AS `{name}`"
            for name, sql_type in self.columns.items()
        )
        return spark.sql(f"SELECT {null_columns} WHERE false")


def read_exports(
    spark: SparkSession, export_dir: str, *tables: Table
) -> list[DataFrame]:
    """Read several tables from an export directory."""
    return [table.read_export(spark, export_dir) for table in tables]


def partition_by_date(prefix: str, ts_col: str) -> dict:
    """Return ``Table`` arguments for partitioning by the UTC date of a timestamp column."""
    return dict(time=ts_col, partitions={f"{prefix}_date": clock.utc_date(ts_col)})


def partition_by_hour(prefix: str, ts_col: str) -> dict:
    """Return ``Table`` arguments for partitioning by the UTC date and hour of a timestamp column."""
    return dict(
        time=ts_col,
        partitions={
            f"{prefix}_date": clock.utc_date(ts_col),
            f"{prefix}_hour": clock.utc_hour(ts_col),
        },
    )


def standing(rows: DataFrame, key: str = "id") -> DataFrame:
    """Apply retractions: drop each row with ``weight`` -1 along with the earlier row that shares its ``key``."""
    return rows.join(rows.filter("weight < 0").select(key), key, "left_anti").select(
        *rows.columns
    )


POLYGON = "array<struct<x: double, y: double>>"
BOXES = (
    "array<struct<track_id: bigint, x1: double, y1: double, x2: double, y2: double>>"
)
THRESHOLD_LIST = "array<struct<metric: string, threshold: double, level: string>>"
QUEUE_COLUMNS = dict(seq="bigint", value="string")
EVENT_COLUMNS = dict(
    tenant_id="bigint",
    camera_id="bigint",
    zone_id="bigint",
    track_id="bigint",
    event="string",
    ts="timestamp",
    dwell_seconds="double",
)

# Configuration

CONFIG_DOCS = Table(
    "config_docs", dict(doc_id="bigint", loaded_at="timestamp", body="string")
)
REFUSED_CONFIG_DOCS = Table(
    "refused_config_docs",
    dict(**CONFIG_DOCS.columns, reason="string"),
    key=("doc_id",),
    editions="config",
)
TENANTS = Table(
    "tenants", dict(id="bigint", name="string"), key=("id",), editions="config"
)
CAMERAS = Table(
    "cameras",
    dict(
        id="bigint",
        tenant_id="bigint",
        name="string",
        location="string",
        fps="int",
        created_at="timestamp",
    ),
    key=("id",),
    editions="config",
)
ZONES = Table(
    "zones",
    dict(
        id="bigint",
        tenant_id="bigint",
        camera_id="bigint",
        name="string",
        metrics="array<string>",
        polygon=POLYGON,
        ghost_timeout_minutes="int",
        created_at="timestamp",
    ),
    key=("id",),
    editions="config",
)
ZONE_THRESHOLDS = Table(
    "zone_thresholds",
    dict(
        zone_id="bigint",
        metric="string",
        threshold="double",
        level="string",
        doc_id="bigint",
    ),
    key=("zone_id", "metric"),
    editions="config",
)
ZONE_HISTORY = Table(
    "zone_history",
    dict(
        zone_id="bigint",
        version="bigint",
        doc_id="bigint",
        valid_from="timestamp",
        valid_to="timestamp",
        changed="array<string>",
        **{
            name: sql_type
            for name, sql_type in ZONES.columns.items()
            if name not in ("id", "created_at")
        },
        thresholds=THRESHOLD_LIST,
    ),
    key=("zone_id", "version"),
    editions="config",
)

# Footage

FRAMES_RAW = Table("frames_raw", QUEUE_COLUMNS)
# All capture queue messages: the decoded image for "ok" rows, and the raw payload for rejected rows.
CAPTURES = Table(
    "captures",
    dict(
        **QUEUE_COLUMNS,
        status="string",
        camera_id="bigint",
        frame_ts="timestamp",
        image="binary",
        image_bytes="bigint",
        image_sha256="string",
        camera_group="int",
    ),
    partitions={
        "status": "status",
        "frame_date": f"coalesce(string({clock.utc_date('frame_ts')}), 'none')",
    },
    # Partitioning by camera would create millions of small files. Partition by camera group instead,
    # and sort by camera within each file so that readers can skip other cameras using Parquet statistics.
    subfolders={"camera_group": "camera_group"},
    sorted_by=("camera_id", "frame_ts"),
)
FRAMES = Table(
    "frames",
    dict(camera_id="bigint", frame_ts="timestamp"),
    **partition_by_date("frame", "frame_ts"),
)
TRACKS = FRAMES.named(
    "tracks",
    columns=dict(
        **FRAMES.columns,
        box_no="int",
        track_id="bigint",
        x1="double",
        y1="double",
        x2="double",
        y2="double",
    ),
    sorted_by=("camera_id", "frame_ts"),
    # Dynamic overwrite only replaces partitions that receive rows, so each written date has a placeholder with no box.
    merge=lambda rows: rows.filter("box_no IS NOT NULL"),
)
FOOTAGE_QUEUE = Table(
    "footage_queue", dict(seq="bigint", **FRAMES.columns, boxes=BOXES)
)
ANNOTATED_FRAMES = Table(
    "annotated_frames",
    dict(**FRAMES.columns, seq="bigint", boxes="bigint", zones="bigint", svg="string"),
    key=("camera_id",),
    editions="annotated_frames",
)

# Events

DETECTIONS_RAW = Table("detections_raw", QUEUE_COLUMNS)
DETECTION_MESSAGES = Table(
    "detection_messages",
    dict(value="string", camera_group="int"),
    partitions={"camera_group": "camera_group"},
    format="text",
    # As with TRACKS, each written camera group has a placeholder, here a blank line.
    merge=lambda rows: rows.filter("value != ''"),
)
DETECTION_QUARANTINE = Table(
    "detection_quarantine",
    dict(seq="bigint", reason="string", value="string"),
    key=("seq",),
    partitions={"reason": "reason"},
)
_EVENT_HOUR_PARTITIONING = partition_by_hour("event", "ts")
# Queue events keep their offset (seq) to deduplicate redeliveries. Events derived from footage record
# whether their frame arrived late, and are retracted by a copy with weight -1 if a later frame invalidates them.
# Hour partitions are nested under the batch directory, so each batch becomes visible to consumers atomically.
ZONE_EVENTS = Table(
    "zone_events",
    dict(id="bigint", **EVENT_COLUMNS, seq="bigint", late="boolean", weight="bigint"),
    key=("seq",),
    subfolders=_EVENT_HOUR_PARTITIONING["partitions"],
    time="ts",
    merge=standing,
)
ARCHIVED_EVENTS = ZONE_EVENTS.named(
    "archived_events", subfolders={}, **_EVENT_HOUR_PARTITIONING
)
# Events from the last archived minutes that the live metrics still depend on.
CARRIED_EVENTS = Table(
    "carried_events",
    dict(
        id="bigint",
        zone_id="bigint",
        track_id="bigint",
        event="string",
        ts="timestamp",
        dwell_seconds="double",
    ),
    editions="carried_events",
)
FOOTAGE_EVENTS = Table(
    "footage_events", EVENT_COLUMNS, editions="reprocessed", **_EVENT_HOUR_PARTITIONING
)
REPAIRED_EVENTS = Table(
    "repaired_events",
    dict(id="bigint", **EVENT_COLUMNS, source_id="bigint", added="boolean"),
    editions="repaired",
    **_EVENT_HOUR_PARTITIONING,
)
UNREPAIRABLE_EVENTS = Table(
    "unrepairable_events",
    dict(id="bigint", **EVENT_COLUMNS, reason="string"),
    partitions={"reason": "reason"},
    editions="repaired",
)

# Live metrics and alerts

SNAPSHOT = Table(
    "snapshot",
    dict(
        timestamp="string",
        zone="string",
        occupancy="bigint",
        avg_dwell_seconds_5m="double",
    ),
    format="json",
    editions="snapshot",
)
ALERT_LOG = Table(
    "alert_log",
    dict(
        zone_id="bigint",
        metric="string",
        check_ts="timestamp",
        state="string",
        value="double",
        threshold="double",
        level="string",
        zone_name="string",
        camera_name="string",
    ),
    key=("zone_id", "metric", "check_ts"),
    **partition_by_date("check", "check_ts"),
)
# The alert log is an append-only record of what the streaming job saw. Replays recompute alerts from the full history.
REPLAYED_ALERTS = ALERT_LOG.named("replayed_alerts", editions="replayed_alerts")
ALERT_OUTBOX = ALERT_LOG.named(
    "alert_outbox",
    columns=dict(
        zone_id="bigint",
        metric="string",
        check_ts="timestamp",
        value="double",
        colour="string",
        subject="string",
        title="string",
        message="string",
        recommendation="string",
        html="string",
    ),
)

# Rollups and reports

HOURLY_METRICS = Table(
    "hourly_metrics",
    dict(
        hour_utc="timestamp",
        zone_id="bigint",
        avg_occupancy="double",
        max_occupancy="bigint",
        avg_dwell_seconds="double",
        total_entries="bigint",
    ),
    key=("hour_utc", "zone_id"),
    **partition_by_date("hour", "hour_utc"),
)
FOOTAGE_HOURLY_METRICS = HOURLY_METRICS.named(
    "footage_hourly_metrics", editions="reprocessed"
)
_BY_LOCAL_DATE = {"clock": "translate(time_zone, '/', '.')", "local_date": "local_date"}
LOCAL_HOURLY_METRICS = Table(
    "local_hourly_metrics",
    dict(
        time_zone="string",
        local_date="date",
        hour_local="timestamp_ntz",
        **HOURLY_METRICS.columns,
    ),
    key=("time_zone", *HOURLY_METRICS.key),
    partitions=_BY_LOCAL_DATE,
)
BUSINESS_DAYS = Table(
    "business_days",
    dict(
        time_zone="string",
        zone_id="bigint",
        local_date="date",
        day_start="timestamp",
        day_end="timestamp",
        hours="bigint",
        entries="bigint",
        mean_occupancy="double",
        peak_occupancy="bigint",
        peak_dwell_seconds="double",
        peak_hour_local="string",
    ),
    key=("time_zone", "zone_id", "local_date"),
    partitions=_BY_LOCAL_DATE,
)
# A generated report is stored as its week's ordered rows in the table named by parts_table. Imported reports have none.
WEEKLY_REPORTS = Table(
    "weekly_reports",
    dict(
        start_date="date",
        end_date="date",
        report_text="string",
        status="string",
        generated_at="timestamp",
        parts_table="string",
    ),
    key=("start_date", "end_date"),
    partitions={"start_date": "start_date"},
)
REPORT_SECTIONS = Table(
    "report_sections",
    dict(
        zone_id="bigint",
        start_date="date",
        end_date="date",
        position="bigint",
        report_text="string",
        hour_lines="bigint",
    ),
    partitions={"start_date": "start_date"},
    sorted_by=("position",),
)
SITE_SUMMARIES = REPORT_SECTIONS.named(
    "site_summaries",
    columns=dict(
        tenant_id="bigint",
        location="string",
        start_date="date",
        end_date="date",
        position="bigint",
        report_text="string",
    ),
)
