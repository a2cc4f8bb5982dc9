"""Synthetic test data builders, including deliberately malformed messages and config documents."""

from __future__ import annotations

import json
import random
from datetime import UTC, date, datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from footfall.plans import defaults
from footfall.sources import tables
from footfall.sources.tables import Table

NOON = datetime(2025, 3, 8, 12, tzinfo=UTC)
SQUARE = ((0, 0), (100, 0), (100, 100), (0, 100))

EXPORTED_TABLES = (
    tables.TENANTS,
    tables.CAMERAS,
    tables.ZONES,
    tables.ZONE_THRESHOLDS,
    tables.CONFIG_DOCS,
    tables.FRAMES_RAW,
    tables.FRAMES,
    tables.TRACKS,
    tables.FOOTAGE_QUEUE,
    tables.DETECTIONS_RAW,
    tables.ZONE_EVENTS,
    tables.HOURLY_METRICS,
    tables.WEEKLY_REPORTS,
)
UNEXPORTED_COLUMNS = {
    *(("zone_events", name) for name in ("seq", "late", "weight")),
    ("zone_thresholds", "doc_id"),
    ("weekly_reports", "parts_table"),
}
ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
    tables.POLYGON: pa.list_(pa.struct({"x": pa.float64(), "y": pa.float64()})),
    tables.BOXES: pa.list_(
        pa.struct(
            {
                "track_id": pa.int64(),
                **dict.fromkeys(("x1", "y1", "x2", "y2"), pa.float64()),
            }
        )
    ),
}

_event_ids = count(1)


def at(seconds: float = 0, **timedelta_kwargs: float) -> datetime:
    """Return a timestamp offset from :data:`NOON`."""
    return NOON + timedelta(seconds=seconds, **timedelta_kwargs)


def event(
    event_type: str | None,
    ts: datetime,
    track_id: int | None = 1,
    zone_id: int | None = 1,
    **overrides,
) -> dict:
    row = dict(
        id=next(_event_ids),
        tenant_id=1,
        camera_id=1,
        zone_id=zone_id,
        track_id=track_id,
        event=event_type,
        ts=ts,
    )
    return row | overrides


def polygon(vertices) -> list | None:
    return vertices and [
        vertex and {"x": vertex[0], "y": vertex[1]} for vertex in vertices
    ]


def zone(zone_id: int = 1, vertices=SQUARE, **overrides) -> dict:
    row = dict(
        id=zone_id, tenant_id=1, camera_id=1, name=f"Zone {zone_id}", metrics=["dwell"]
    )
    return row | dict(polygon=polygon(vertices), ghost_timeout_minutes=60) | overrides


def camera(camera_id: int = 1, **overrides) -> dict:
    return (
        dict(
            id=camera_id,
            tenant_id=1,
            name=f"Camera {camera_id}",
            location="Harbour",
            fps=10,
        )
        | overrides
    )


def box(
    ts: datetime,
    x: float,
    y: float,
    track_id: int | None = 1,
    box_no: int = 0,
    camera_id: int = 1,
) -> dict:
    """Build a 20x40 bounding box centred on (x, y)."""
    corners = dict(x1=x - 10, y1=y - 20, x2=x + 10, y2=y + 20)
    return dict(
        camera_id=camera_id, frame_ts=ts, box_no=box_no, track_id=track_id, **corners
    )


def frame(ts: datetime, camera_id: int = 1) -> dict:
    return dict(camera_id=camera_id, frame_ts=ts)


def make_hourly_row(hour: datetime, zone_id: int = 1, **overrides) -> dict:
    metrics = dict(
        avg_occupancy=1.0, max_occupancy=2, avg_dwell_seconds=90.0, total_entries=3
    )
    return dict(hour_utc=hour, zone_id=zone_id, **metrics) | overrides


def make_detection(**overrides) -> str:
    """Build a JSON detection message. Pass ``...`` as a value to omit that key."""
    fields = (
        dict(
            tenant_id=2,
            camera_id=1,
            zone_id=1,
            track_id=5,
            event="enter",
            ts="2025-03-08T12:00:00Z",
        )
        | overrides
    )
    return json.dumps({key: value for key, value in fields.items() if value is not ...})


def queue(*messages: str, first_seq: int = 1) -> list[dict]:
    return [
        dict(seq=seq, value=message) for seq, message in enumerate(messages, first_seq)
    ]


def config_docs(*bodies) -> list[dict]:
    texts = (body if isinstance(body, str) else json.dumps(body) for body in bodies)
    return [
        dict(doc_id=doc_id, loaded_at=at(minutes=doc_id), body=text)
        for doc_id, text in enumerate(texts, 1)
    ]


def arrow(table: Table, rows: list[dict], exclude=()) -> pa.Table:
    columns = {
        name: ARROW_TYPES[dtype]
        for name, dtype in table.columns.items()
        if (table.name, name) not in exclude
    }
    return pa.Table.from_pylist(rows, pa.schema(columns))


def make_dataframe(spark: SparkSession, table: Table, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(arrow(table, rows))


def export(folder: Path, **data: list[dict]) -> str:
    """Write one Parquet file per exported table to ``folder``. Tables not provided are written empty."""
    folder.mkdir(exist_ok=True)
    for table in EXPORTED_TABLES:
        pq.write_table(
            arrow(table, data.pop(table.name, []), UNEXPORTED_COLUMNS),
            folder / f"{table.name}.parquet",
        )
    assert not data, f"unknown tables: {list(data)}"
    return str(folder)


HUGE_ID = 2**62 + 1


def make_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate small tables with frequent ties, nulls, duplicates and boundary values."""
    rng = random.Random(seed)
    cameras = [
        camera(1),
        camera(2, name=None, fps=0),
        camera(-3, tenant_id=None, location=None, fps=None),
        camera(HUGE_ID, location="harbour "),
    ]
    polygons = [
        SQUARE,
        ((40, 40), (40, 160), (100, 80), (160, 160), (160, 40), (40, 40)),
        ((0, 0), (120, 120), (120, 0), (0, 120)),
        ((20, 20), (60, 20), (60, 20), (40, 60)),
        ((100, 100), (200, 100), (200, 200)),
        ((-20000, -20000), (20000, -20000), (0, 20000)),
        ((0, 0), (50, 50), (100, 100)),
        ((0, 0), (9, 9)),
        ((0, 0), None, (9, 9), (9, 0)),
        ((0, 0), (None, 90), (90, 90), (90, 0)),
        (),
        None,
    ]
    zones = [
        zone(
            zone_id,
            polygons[index % len(polygons)],
            camera_id=1 if index < 6 else rng.choice([2, -3, -3, HUGE_ID, 99, None]),
            tenant_id=rng.choice([1, 1, 2, None]),
            name=rng.choice(["Till", "till", "Ñandú", "𝔘", "ｚ", "", None]),
            metrics=rng.choice(
                [["dwell"], ["dwell"], [None, "dwell"], ["Dwell", None], [], None]
            ),
            ghost_timeout_minutes=[1, 20, 90, None, 0, -1, 1_000_000][index % 7],
            created_at=rng.choice(
                [None, at(days=-40), at(days=-9, minutes=1), at(days=-8), at(days=9)]
            ),
        )
        for index, zone_id in enumerate([1, 2, -3, HUGE_ID, *range(5, 19)])
    ]
    thresholds = [
        dict(
            zone_id=zone_id,
            metric=metric,
            threshold=rng.choice(values),
            level=rng.choice(["critical", None]),
        )
        for zone_id in [99, *(row["id"] for row in zones)]
        for metric, values in (
            ("occupancy", [0, 1, 1, 1.5, 2, None]),
            ("dwell", [-1, 0, 1, 30]),
            ("Dwell", [0]),
        )
    ]
    frames, tracks = _make_edge_case_footage(rng)
    return dict(
        tenants=[dict(id=1, name="One"), dict(id=2, name=None)],
        cameras=cameras,
        zones=zones,
        zone_thresholds=thresholds,
        frames=frames,
        tracks=tracks,
        zone_events=_make_edge_case_events(rng),
        hourly_metrics=_make_edge_case_hourly_rows(rng),
        weekly_reports=[
            dict(
                start_date=date(2025, 2, 24), end_date=date(2025, 3, 3), status="draft"
            ),
            dict(
                start_date=date(2025, 2, 24),
                end_date=date(2025, 2, 27),
                report_text="kept",
                generated_at=at(),
            ),
        ],
        footage_queue=_make_edge_case_queue(rng, frames, tracks),
    )


def _make_edge_case_events(rng: random.Random) -> list[dict]:
    base_times = [
        defaults.FIRST_HOUR,
        defaults.ROLLUP_HOUR,
        defaults.PREDICTION_START,
        defaults.NOW,
        defaults.NOW,
    ]
    offsets = [
        -5400,
        -3600,
        -1200,
        -600,
        -300,
        -62,
        -60,
        -30,
        -4,
        -2,
        -1,
        0,
        0,
        1,
        2,
        30,
        60,
        600,
        3600,
    ]
    event_ids = {
        rng.randint(-(2**bits), 2**bits)
        for bits in (12, 30, 50, 61)
        for _ in range(400)
    }
    return [
        event(
            rng.choice(["enter"] * 7 + ["exit"] * 6 + ["ENTER", "exit ", None]),
            rng.choice(base_times)
            + timedelta(0, rng.choice(offsets), rng.choice([0, 0, 0, 1, -1])),
            rng.choice([1, 1, 2, 3, 4, -5, HUGE_ID, HUGE_ID + 1, None]),
            rng.choice([1, 1, 1, 1, 2, 2, -3, HUGE_ID, 5, 6, 7, 8, 9, 99, None]),
            id=event_id,
            tenant_id=rng.choice([1, 1, 2, None]),
            camera_id=rng.choice([1, 1, 1, HUGE_ID, None]),
            dwell_seconds=rng.choice([None, -4.0, 0.0, 0.25, 30.0, 30.0, 4000.5]),
        )
        for event_id in sorted(event_ids)
    ]


def _make_edge_case_footage(rng: random.Random) -> tuple[list[dict], list[dict]]:
    frames, tracks = [], []
    for camera_id, num_frames in ((1, 260), (-3, 60), (HUGE_ID, 40), (77, 20)):
        ts = defaults.FOOTAGE_END - timedelta(hours=3, seconds=20)
        positions = {track_id: (40, 60) for track_id in (1, 2, 3, HUGE_ID, HUGE_ID + 1)}
        for _ in range(num_frames):
            ts += timedelta(
                seconds=rng.choice(
                    [0.25] * 12 + [0.5] * 20 + [1, 2, 2, 5, 5.000001, 30, 1500]
                )
            )
            frames += [frame(ts, camera_id)] * rng.choice([0, 1, 1, 1, 2])
            if rng.random() < 0.15:
                positions[rng.randint(4, 12)] = positions.pop(
                    rng.choice(list(positions))
                )
            positions.setdefault(1, (40, 60))
            visible_ids = (
                [track_id for track_id in positions if rng.random() < 0.9]
                if rng.random() < 0.95
                else []
            )
            box_numbers = rng.sample(
                [-300, -1, 0, 1, 2, 3, 4, 255, 256, 700, 2**31 - 1],
                len(visible_ids) + 2,
            )
            for track_id, box_no in zip(
                visible_ids + visible_ids[:2], box_numbers, strict=False
            ):
                x, y = (
                    min(max(v + rng.choice([-20, -4, 0, 0, 0, 0, 4, 20]), -20), 120)
                    for v in positions[track_id]
                )
                positions[track_id] = x, y
                row = box(
                    ts, x, y, rng.choice([track_id] * 9 + [None]), box_no, camera_id
                )
                row |= rng.choice(
                    [{}] * 20
                    + [{"x2": row["x1"]}, {"y1": row["y2"] + 8}, dict(x1=-3e4, x2=3e4)]
                )
                tracks += [row] * rng.choice([1, 1, 1, 2])
    for step in range(60):
        # Track 2 is exactly 40 pixels from track 1 in 80% of frames; track 3 in only 75%.
        ts = at(step / 2 + 6 * (step >= 40))
        offsets = [(0, 0), (24, 32 + (step % 5 == 0)), (-40 - (step % 4 == 0), 0)]
        tracks += [
            box(ts, 5 * step + x, y, index + 1, index, 78)
            for index, (x, y) in enumerate(offsets)
        ]
    return frames, tracks


def _make_edge_case_queue(
    rng: random.Random, frames: list[dict], tracks: list[dict]
) -> list[dict]:
    """Build one queue message per frame, about 20% of them out of order. Duplicate frames may have different boxes."""
    messages = []
    for index, frame_row in enumerate(frames):
        boxes = [
            row
            for row in tracks
            if frame_row.items() <= row.items() and rng.random() < 0.95
        ]
        invalid_boxes = rng.choice(
            [[]] * 8 + [[None], [row | {"y2": None} for row in boxes[:1]]]
        )
        arrival_order = index if rng.random() < 0.8 else rng.uniform(0, len(frames))
        messages.append(
            (
                arrival_order,
                frame_row
                | dict(boxes=rng.choice([boxes + invalid_boxes] * 30 + [None])),
            )
        )
    return [
        row | dict(seq=3 * seq + 2**40)
        for seq, (_, row) in enumerate(sorted(messages, key=lambda m: m[0]))
    ]


def _make_edge_case_hourly_rows(rng: random.Random) -> list[dict]:
    monday = datetime(2025, 2, 17, 5, tzinfo=UTC)
    return [
        make_hourly_row(
            monday + timedelta(days=day, hours=hour),
            zone_id,
            avg_occupancy=rng.choice(
                [0.0, -0.0, -0.03125, 0.03125, 0.0625, 0.25, 0.75, 1.0, -2.5, 9.96875]
            ),
            max_occupancy=rng.choice([-1, 0, 2, 2, 7]),
            avg_dwell_seconds=rng.choice(
                [0.0, -1.0, 3.0, 9.0, 15.0, 147.0, 153.0, 1e9]
            ),
            total_entries=0 if zone_id == 5 else rng.choice([0, 0, 1, 2, 3, 7, 40]),
        )
        for zone_id in (1, 2, -3, HUGE_ID, 5, 7, 8, 9, 10, 99)
        for day in range(-1, 23)
        for hour in (0, 1, 12, 23)
        if rng.random() < (0.85 if zone_id != 2 else 0.25)
    ]
