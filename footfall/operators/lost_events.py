"""Impute lost enters and exits so that occupancy aggregated from the events neither drifts nor goes negative."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from footfall.functions import clock, to_columns
from footfall.operators.config import DEFAULT_GHOST_TIMEOUT_MINUTES
from footfall.operators.ordered import event_slice, with_lag_lead
from footfall.operators.visits import EVENT_ORDER, TRACK_KEY

# Longer dwell times are treated as tracker errors and are not used to infer the enter time.
MAX_DWELL_SECONDS = 86_400


def validate_events(events: DataFrame, zones: DataFrame) -> DataFrame:
    """Add the zone's ``timeout_us`` and a rejection ``reason``, which is null for valid events.

    Reasons, in order of precedence: ``bad_word`` (invalid event type), ``unknown_zone``, ``no_track``, and ``repeat``
    for all but the lowest id among duplicates with the same zone, track, event type and timestamp.
    """
    timeout_minutes = (
        f"greatest(coalesce(ghost_timeout_minutes, {DEFAULT_GHOST_TIMEOUT_MINUTES}), 0)"
    )
    deduplicated_ids = (
        events.groupBy(*TRACK_KEY, "event", "ts")
        .agg(*to_columns("min(id) AS id"))
        .selectExpr("id", "true AS is_first")
    )
    rejection_reason = """CASE WHEN event IS NULL OR event NOT IN ('enter', 'exit') THEN 'bad_word'
        WHEN timeout_us IS NULL THEN 'unknown_zone' WHEN track_id IS NULL THEN 'no_track'
        WHEN is_first IS NULL THEN 'repeat' END"""
    return (
        events.join(
            zones.selectExpr(
                "id AS zone_id", f"{timeout_minutes} * {clock.MINUTE}L AS timeout_us"
            ),
            "zone_id",
            "left",
        )
        .join(deduplicated_ids, "id", "left")
        .selectExpr(*events.columns, "timeout_us", f"{rejection_reason} AS reason")
    )


def impute_missing_events(valid_events: DataFrame, now: datetime) -> DataFrame:
    """Return the events that passed :func:`validate_events`, plus an imputed counterpart for each unmatched one.

    A missing enter is imputed at the exit time minus the dwell time, and a missing exit at the end of the enter's
    timeout, both clamped to the track's adjacent event. A track's last enter stays unmatched if it has not timed out by
    ``now``. Imputed events are flagged ``added``, have no id or dwell time, and reference the original in ``source_id``.
    """
    with_adjacent_events = with_lag_lead(
        valid_events.selectExpr("*", "unix_micros(ts) AS us"),
        TRACK_KEY,
        EVENT_ORDER,
        event_slice(valid_events),
        previous={"previous_event": "event", "previous_us": "us"},
        following={"next_event": "event", "next_us": "us"},
    )
    dwell_seconds = f"CAST(IF(dwell_seconds BETWEEN 0 AND {MAX_DWELL_SECONDS}, dwell_seconds, 0) AS decimal(11, 6))"
    imputed_us = f"""CASE
        WHEN event != IF(event = 'exit', previous_event, next_event) THEN NULL
        WHEN event = 'exit' THEN greatest(us - bigint({dwell_seconds} * {clock.SECOND}), previous_us)
        WHEN next_us IS NOT NULL OR us + timeout_us <= {clock.to_micros(now)}L THEN least(us + timeout_us, next_us) END"""
    imputed_row = f"true, NULL, IF(event = 'exit', 'enter', 'exit'), timestamp_micros({imputed_us}), NULL"
    return with_adjacent_events.selectExpr(
        "id AS source_id",
        "tenant_id",
        "camera_id",
        *TRACK_KEY,
        f"stack(2, false, id, event, ts, dwell_seconds, {imputed_row}) AS (added, id, event, ts, dwell_seconds)",
    ).filter("ts IS NOT NULL")
