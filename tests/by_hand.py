"""Row-by-row Python reference implementation of the message and document rules, used to verify the jobs."""

from __future__ import annotations

import base64
import binascii
import json
import re
from collections import Counter, defaultdict
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from statistics import fmean

import pyarrow.parquet as pq


def table(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def parse_strict_json_object(text: str) -> dict | None:
    try:
        value = json.loads(text, parse_constant=int, parse_float=Decimal)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def is_integer(value, bits: int = 64) -> bool:
    return type(value) is int and -(2 ** (bits - 1)) <= value < 2 ** (bits - 1)


def is_number(value) -> bool:
    return type(value) in (int, Decimal)


def is_text(value) -> bool:
    return type(value) is str


def is_list_of(value, predicate) -> bool:
    return type(value) is list and all(map(predicate, value))


def has_valid_fields(entry: dict, **validators) -> bool:
    return all(
        entry.get(key) is None or validator(entry[key])
        for key, validator in validators.items()
    )


def number(value) -> float | None:
    return None if value is None else float(value)


def parse_detection(text: str) -> dict | str:
    """Parse a detection message into an event, or return its rejection reason."""
    message = parse_strict_json_object(text)
    if message is None:
        return "malformed"
    if not {"camera_id", "zone_id", "track_id", "event", "ts"} <= message.keys():
        return "missing_key"
    id_fields = ["tenant_id", "camera_id", "zone_id", "track_id"]
    if not has_valid_fields(
        message, **dict.fromkeys(id_fields, is_integer), event=is_text, dwell=is_number
    ):
        return "bad_value"
    if not re.fullmatch(
        r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:[0-5]\d)",
        str(message["ts"]),
        re.A,
    ):
        return "bad_ts"
    try:
        ts = datetime.fromisoformat(message["ts"]).astimezone(UTC)
    except ValueError:
        return "bad_ts"
    fields = {key: message.get(key, 1) for key in (*id_fields, "event")}
    return fields | dict(ts=ts, dwell_seconds=number(message.get("dwell")))


def parse_valid_detections(raw_rows: list[dict]) -> list[dict]:
    parsed = ((row["seq"], parse_detection(row["value"])) for row in raw_rows)
    return [
        dict(seq=seq) | result for seq, result in parsed if isinstance(result, dict)
    ]


def parse_captured_frame(text: str, camera_ids: set[int]) -> tuple | str:
    """Parse a frame message into ``(camera_id, timestamp, image)``, or return its error status."""
    message = parse_strict_json_object(text)
    if message is None:
        return "malformed"
    camera_id, ts, frame_b64 = (
        message.get(key) for key in ("camera_id", "ts", "frame_b64")
    )
    if not (
        is_integer(camera_id)
        and is_number(ts)
        and 0 <= ts <= 10**10
        and is_text(frame_b64)
    ):
        return "bad_field"
    if camera_id not in camera_ids:
        return "unknown_camera"
    try:
        image = base64.b64decode(frame_b64.encode(), validate=True)
    except binascii.Error:
        return "bad_image"
    if not (image.startswith(b"\xff\xd8") and image.endswith(b"\xff\xd9")):
        return "bad_image"
    return (
        camera_id,
        datetime(1970, 1, 1, tzinfo=UTC)
        + timedelta(microseconds=int(ts * 10**6 + Decimal(0.5))),
        image,
    )


def get_document_status(body: str) -> str:
    def has_valid_list(entry: dict, key: str, validator) -> bool:
        return is_list_of(
            entry.get(key, []), lambda item: type(item) is dict and validator(item)
        )

    def is_int32(value) -> bool:
        return is_integer(value, 32)

    def has_valid_id_and_name(entry: dict) -> bool:
        return is_integer(entry.get("id")) and has_valid_fields(entry, name=is_text)

    def is_valid_threshold(entry: dict) -> bool:
        return is_text(entry.get("metric")) and has_valid_fields(
            entry, threshold=is_number, level=is_text
        )

    def is_valid_zone(entry: dict) -> bool:
        has_valid_types = has_valid_fields(
            entry,
            ghost_timeout_minutes=is_int32,
            metrics=lambda metric_names: is_list_of(metric_names, is_text),
            polygon=lambda vertices: is_list_of(
                vertices,
                lambda vertex: is_list_of(vertex, is_number) and len(vertex) == 2,
            ),
        )
        if not (
            has_valid_id_and_name(entry)
            and has_valid_types
            and has_valid_list(entry, "thresholds", is_valid_threshold)
        ):
            return False
        metrics = [rule["metric"] for rule in entry.get("thresholds", [])]
        return len(set(metrics)) == len(metrics)

    def is_valid_camera(entry: dict) -> bool:
        return (
            has_valid_id_and_name(entry)
            and has_valid_fields(entry, location=is_text, fps=is_int32)
            and has_valid_list(entry, "zones", is_valid_zone)
        )

    document = parse_strict_json_object(body)
    if document is None:
        return "malformed"
    if document.get("tenants") in (None, []):
        return "empty"
    is_valid = has_valid_list(
        document,
        "tenants",
        lambda entry: has_valid_id_and_name(entry)
        and has_valid_list(entry, "cameras", is_valid_camera),
    )
    return "ok" if is_valid else "invalid"


def apply_config_documents(
    data_dir: str, as_of: datetime | None = None
) -> dict[str, list[dict]]:
    """Apply config documents in order and return the four configuration tables.

    If ``as_of`` is given, only documents loaded at or before that time are applied.
    """
    tables = {
        table_name: {row["id"]: row for row in table(data_dir, table_name)}
        for table_name in ("tenants", "cameras", "zones")
    }
    rules = [row | {"doc_id": None} for row in table(data_dir, "zone_thresholds")]

    def put(table_name: str, entry: dict, loaded_at: datetime, **values) -> None:
        row = tables[table_name].setdefault(
            entry["id"], {"id": entry["id"], "created_at": loaded_at}
        )
        row.update(values, name=entry.get("name"))

    documents = [
        row
        for row in table(data_dir, "config_docs")
        if not as_of or row["loaded_at"] <= as_of
    ]
    for row in sorted(documents, key=lambda row: row["doc_id"]):
        for tenant in (
            parse_strict_json_object(row["body"])["tenants"]
            if get_document_status(row["body"]) == "ok"
            else []
        ):
            put("tenants", tenant, row["loaded_at"])
            for camera in tenant.get("cameras", []):
                common_fields = dict(loaded_at=row["loaded_at"], tenant_id=tenant["id"])
                put(
                    "cameras",
                    camera,
                    **common_fields,
                    location=camera.get("location"),
                    fps=camera.get("fps", 30),
                )
                for zone in camera.get("zones", []):
                    put(
                        "zones",
                        zone,
                        **common_fields,
                        camera_id=camera["id"],
                        metrics=zone.get("metrics", []),
                        polygon=zone.get("polygon")
                        and [dict(x=float(x), y=float(y)) for x, y in zone["polygon"]],
                        ghost_timeout_minutes=zone.get("ghost_timeout_minutes", 60),
                    )
                    rules = [rule for rule in rules if rule["zone_id"] != zone["id"]]
                    for rule in zone.get("thresholds", []):
                        lineage = dict(zone_id=zone["id"], doc_id=row["doc_id"])
                        rules.append(
                            rule
                            | lineage
                            | dict(threshold=number(rule.get("threshold")))
                        )
    return {table_name: list(rows.values()) for table_name, rows in tables.items()} | {
        "zone_thresholds": rules
    }


def replay_alerts_with_changing_rules(
    data_dir: str, first_check: datetime, last_check: datetime
) -> list[tuple]:
    """Build the alert log from stored and queued events, using the rules in effect at each check."""
    queued_events = parse_valid_detections(table(data_dir, "detections_raw"))
    events = [
        row
        for row in table(data_dir, "zone_events") + queued_events
        if row["ts"] > first_check - timedelta(minutes=20)
    ]
    events.sort(
        key=lambda row: (row["ts"], "seq" in row, row.get("seq", row.get("id")))
    )
    load_times = [row["loaded_at"] for row in table(data_dir, "config_docs")]
    interval = timedelta(seconds=30)
    active_alerts = set()
    alert_log = []
    for check_ts in (
        first_check + interval * i
        for i in range((last_check - first_check) // interval + 1)
    ):
        if check_ts == first_check or any(
            check_ts - interval < loaded_at <= check_ts for loaded_at in load_times
        ):
            config = apply_config_documents(data_dir, check_ts)
            zones, cameras = (
                {row["id"]: row for row in config[table_name]}
                for table_name in ("zones", "cameras")
            )
        metrics = _compute_alert_metrics(
            [row for row in events if check_ts - 40 * interval < row["ts"] <= check_ts],
            check_ts,
        )
        for rule in config["zone_thresholds"]:
            key = (rule["zone_id"], rule["metric"])
            zone = zones.get(rule["zone_id"])
            can_fire = (
                key in metrics
                and rule["threshold"] is not None
                and zone
                and zone["camera_id"] in cameras
            )
            if can_fire and (metrics[key] > rule["threshold"]) != (
                key in active_alerts
            ):
                active_alerts ^= {key}
                transition = (
                    check_ts,
                    "triggered" if key in active_alerts else "resolved",
                    metrics[key],
                    rule["threshold"],
                )
                alert_log.append(
                    (
                        *key,
                        *transition,
                        rule.get("level"),
                        zone["name"],
                        cameras[zone["camera_id"]]["name"],
                    )
                )
    return alert_log


def replay_alerts_in_arrival_order(
    data_dir: str, first_check: datetime, last_check: datetime
) -> list[tuple]:
    """Replay messages in arrival order and return alerts as ``(state, zone_id, metric, ts, value)``.

    Each check is finalized when the first message with a later timestamp arrives.
    """
    stored_events = [
        row
        for row in table(data_dir, "zone_events")
        if row["ts"] > first_check - timedelta(minutes=20)
    ]
    received_events = sorted(stored_events, key=lambda row: row["id"])
    pending_events = sorted(
        parse_valid_detections(table(data_dir, "detections_raw")),
        key=lambda row: -row["seq"],
    )
    camera_ids = {row["id"] for row in table(data_dir, "cameras")}
    zone_ids = {
        row["id"] for row in table(data_dir, "zones") if row["camera_id"] in camera_ids
    }
    thresholds = {
        (row["zone_id"], row["metric"]): row["threshold"]
        for row in table(data_dir, "zone_thresholds")
    }
    interval = timedelta(seconds=30)
    active_alerts = set()
    alert_log = []
    for check_ts in (
        first_check + interval * i
        for i in range((last_check - first_check) // interval + 1)
    ):
        while pending_events and not check_ts < pending_events[-1]["ts"] <= last_check:
            received_events.append(pending_events.pop())
        window_events = sorted(
            (
                row
                for row in received_events
                if check_ts - 40 * interval < row["ts"] <= check_ts
            ),
            key=lambda row: row["ts"],
        )
        for key, value in _compute_alert_metrics(window_events, check_ts).items():
            if (
                key[0] in zone_ids
                and thresholds.get(key) is not None
                and (value > thresholds[key]) != (key in active_alerts)
            ):
                active_alerts ^= {key}
                alert_log.append(
                    (
                        "triggered" if key in active_alerts else "resolved",
                        *key,
                        check_ts,
                        value,
                    )
                )
    return alert_log


def _compute_alert_metrics(
    events: list[dict], check_ts: datetime
) -> dict[tuple, float]:
    latest_events = {(row["zone_id"], row["track_id"]): row["event"] for row in events}
    occupancy = Counter(
        (zone_id, "occupancy")
        for (zone_id, _), event_type in latest_events.items()
        if event_type == "enter"
    )
    dwell_times = defaultdict(list)
    for row in events:
        if (
            row["event"] == "exit"
            and row["dwell_seconds"] is not None
            and row["ts"] > check_ts - timedelta(minutes=5)
        ):
            dwell_times[row["zone_id"], "dwell"].append(row["dwell_seconds"])
    return dict(occupancy) | {
        key: fmean(seconds) for key, seconds in dwell_times.items()
    }


def is_inside(polygon: list | None, x: float, y: float) -> bool:
    """Return whether the point is strictly inside the polygon, using the even-odd rule with an upward ray."""
    if not polygon or any(
        vertex is None or None in vertex.values() for vertex in polygon
    ):
        return False
    inside = False
    for a, b in zip(polygon, polygon[1:] + polygon[:1], strict=True):
        (ax, ay), (bx, by) = sorted(
            [(a["x"] - x, a["y"] - y), (b["x"] - x, b["y"] - y)]
        )
        if ax * by == ay * bx and ax * bx + ay * by <= 0:
            return False
        inside ^= ax <= 0 < bx and ay * bx > ax * by
    return inside
