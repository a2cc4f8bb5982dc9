"""Derive each track's visits and zone presence from enter and exit events."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame

from footfall.functions import clock, to_columns
from footfall.operators.ordered import (
    event_slice,
    event_subpartition,
    merge_runs,
    with_lag_lead,
)

TRACK_KEY = ("track_id", "zone_id")
EVENT_ORDER = ("ts", "id")

# Only an exact 'enter' increments a zone's occupancy; any other event type, including null, decrements it.
EVENT_SIGN = "IF(event = 'enter', 1L, -1L)"
IS_TIMED_EXIT = "event = 'exit' AND dwell_seconds IS NOT NULL"
STAY_SECONDS = clock.seconds_between("enter_ts", "exit_ts")


def pair_events(events: DataFrame) -> DataFrame:
    """Pair each enter with the exit that directly follows it for the same zone and track.

    Returns one row per visit (``complete``) and per unmatched event (``no_exit``, ``no_enter``).
    Events of any other type, or with a null zone or track, are ignored.
    """
    return (
        _with_adjacent_events(events)
        .filter("is_enter OR follows_enter IS NOT TRUE")
        .selectExpr(
            "id AS event_id",
            "zone_id",
            "track_id",
            "CASE WHEN NOT is_enter THEN 'no_enter' WHEN next_exit_ts IS NULL THEN 'no_exit' ELSE 'complete' END"
            " AS status",
            "IF(is_enter, ts, NULL) AS enter_ts",
            "IF(is_enter, next_exit_ts, ts) AS exit_ts",
            f"IF(is_enter, {clock.seconds_between('ts', 'next_exit_ts')}, NULL) AS stay_seconds",
            "IF(is_enter, next_exit_dwell, dwell_seconds) AS reported_dwell_seconds",
        )
    )


def complete_visits(events: DataFrame, *enter_columns: str) -> DataFrame:
    """Return ``enter_id, zone_id, track_id, enter_ts, exit_ts`` per visit, plus ``enter_columns`` from its enter."""
    return (
        _with_adjacent_events(events, *enter_columns)
        .filter("is_enter AND next_exit_ts IS NOT NULL")
        .selectExpr(
            "id AS enter_id",
            *TRACK_KEY,
            "ts AS enter_ts",
            "next_exit_ts AS exit_ts",
            *enter_columns,
        )
    )


def _with_adjacent_events(events: DataFrame, *columns: str) -> DataFrame:
    valid_events = events.filter(
        "event IN ('enter', 'exit') AND zone_id IS NOT NULL AND track_id IS NOT NULL"
    ).selectExpr(
        *TRACK_KEY,
        *EVENT_ORDER,
        "event = 'enter' AS is_enter",
        "dwell_seconds",
        *columns,
    )
    return with_lag_lead(
        valid_events,
        TRACK_KEY,
        EVENT_ORDER,
        event_slice(events),
        previous={"follows_enter": "is_enter"},
        following={
            "next_exit_ts": "IF(is_enter, NULL, ts)",
            "next_exit_dwell": "IF(is_enter, NULL, dwell_seconds)",
        },
        part=event_subpartition(events),
    )


def debounce(visits: DataFrame, max_gap: timedelta = timedelta(seconds=2)) -> DataFrame:
    """Merge visits at most ``max_gap`` apart, so that one split by a missed detection or a brief exit counts once."""
    segments = visits.selectExpr(
        "*",
        "1L AS visits",
        f"{clock.micros_between('enter_ts', 'exit_ts')} AS inside_us",
    )
    merged_visits = merge_runs(
        segments,
        TRACK_KEY,
        ("enter_ts", "enter_id"),
        event_slice(visits, "unix_micros(enter_ts)"),
        remember=["exit_ts"],
        continues=f"{clock.micros_between('previous_exit_ts', 'enter_ts')} <= {clock.to_micros(max_gap)}",
        totals={
            "enter_id": "min(IF(continued, NULL, enter_id))",
            "enter_ts": "min(enter_ts)",
            "exit_ts": "max(exit_ts)",
            "visits": "sum(visits)",
            "inside_us": "sum(inside_us)",
        },
    )
    return merged_visits.selectExpr(
        "enter_id AS first_event_id",
        "zone_id",
        "track_id",
        "enter_ts",
        "exit_ts",
        "visits",
        "inside_us / 1e6D AS inside_seconds",
    )


def latest_events(events: DataFrame) -> DataFrame:
    """Return the latest event (by ``ts``, then ``id``) per track and zone, and whether the track is ``inside``.

    Null zone and track ids form their own groups. Each input partition is partially aggregated before the shuffle.
    """
    return (
        events.groupBy(*TRACK_KEY)
        .agg(*to_columns("max(struct(ts, id, event)) AS last"))
        .selectExpr(
            "zone_id",
            "track_id",
            "last.id",
            "last.event",
            "last.ts",
            "last.event <=> 'enter' AS inside",
        )
    )


def enters_with_next_event(events: DataFrame) -> DataFrame:
    """Return each enter's ``id, zone_id, track_id, us`` and ``next_us``, the time of its next event of any type."""
    timestamped = events.selectExpr(
        *TRACK_KEY, "id", "unix_micros(ts) AS us", "event <=> 'enter' AS is_enter"
    )
    time_slice = event_slice(events, "us")
    subpartition = event_subpartition(events, "us")
    with_next = with_lag_lead(
        timestamped,
        TRACK_KEY,
        ("us", "id"),
        time_slice,
        following={"next_us": "us"},
        part=subpartition,
    )
    return with_next.filter("is_enter").drop("is_enter")


def ghost_timeouts(zones: DataFrame) -> DataFrame:
    """Return ``zone_id, timeout_us``: how long an enter with no exit counts as present. Null if not configured."""
    return zones.selectExpr(
        "id AS zone_id", f"ghost_timeout_minutes * {clock.MINUTE}L AS timeout_us"
    )


def with_timeout(df: DataFrame, timeout: DataFrame | timedelta) -> DataFrame:
    """Add ``timeout_us``, either as a constant or by joining the zones table, which drops rows of unknown zones."""
    if isinstance(timeout, timedelta):
        return df.selectExpr("*", f"{clock.to_micros(timeout)}L AS timeout_us")
    return df.join(ghost_timeouts(timeout), "zone_id")


def presence_changes(
    events: DataFrame,
    timeout: DataFrame | timedelta,
    sample_interval: timedelta | None = None,
) -> DataFrame:
    """Return occupancy deltas as ``zone_id, us, net``: +1 when a track enters, -1 at its next event or timeout.

    ``timeout`` is a fixed duration or the zones table. With ``sample_interval``, timestamps are rounded up to a
    multiple of that interval, and any presence that falls entirely between two samples is dropped.
    """

    def align_to_interval(us: str) -> str:
        return (
            us
            if sample_interval is None
            else clock.ceil_to(us, clock.to_micros(sample_interval))
        )

    return (
        with_timeout(
            enters_with_next_event(events.filter("zone_id IS NOT NULL")), timeout
        )
        .filter("timeout_us > 0")
        .selectExpr(
            "zone_id",
            f"{align_to_interval('us')} AS from_us",
            f"{align_to_interval('least(next_us, us + timeout_us)')} AS to_us",
        )
        .filter("from_us < to_us")
        .selectExpr("zone_id", "stack(2, from_us, 1L, to_us, -1L) AS (us, net)")
    )
