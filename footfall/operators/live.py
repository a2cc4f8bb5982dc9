"""Dashboard metrics: current occupancy and recent dwell per zone, as snapshots or time series."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from footfall.functions import clock, to_columns
from footfall.operators.ordered import running_level
from footfall.operators.visits import (
    EVENT_SIGN,
    IS_TIMED_EXIT,
    enters_with_next_event,
    latest_events,
    presence_changes,
    with_timeout,
)

DWELL_WINDOW = timedelta(minutes=5)
SNAPSHOT_PERIOD = timedelta(seconds=2)
SNAPSHOT_METRICS = ("occupancy", "avg_dwell_seconds_5m")


def longest_timeout(timeout: DataFrame | timedelta) -> timedelta:
    """Return the occupancy lookback. Throughout this module, ``timeout`` is a fixed duration or the zones table."""
    if isinstance(timeout, timedelta):
        return timeout
    return timedelta(
        minutes=timeout.selectExpr("greatest(max(ghost_timeout_minutes), 0)").first()[0]
    )


def latest_recent_events(
    events: DataFrame, timeout: DataFrame | timedelta, now: datetime
) -> DataFrame:
    """Return the latest event of each track that could still be present.

    An event older than the longest timeout can neither count towards occupancy nor supersede one that does,
    so only events within that lookback are read.
    """
    return latest_events(
        events.filter(
            f"ts > {clock.timestamp_literal(clock.before(now, longest_timeout(timeout)))}"
        )
    )


def present_tracks(
    latest_per_track: DataFrame, timeout: DataFrame | timedelta, now: datetime
) -> DataFrame:
    """Filter the tracks' latest events to the enters that have not timed out."""
    return with_timeout(latest_per_track.filter("inside"), timeout).filter(
        f"unix_micros(ts) > {clock.to_micros(now)}L - timeout_us"
    )


def occupancy(
    events: DataFrame, timeout: DataFrame | timedelta, now: datetime
) -> DataFrame:
    """Return ``zone_id, occupancy`` for occupied zones. Events after ``now`` are included."""
    active_tracks = present_tracks(
        latest_recent_events(events, timeout, now), timeout, now
    )
    return active_tracks.groupBy("zone_id").agg(*to_columns("count(*) AS occupancy"))


def recent_exits(
    events: DataFrame, now: datetime, window: timedelta = DWELL_WINDOW
) -> DataFrame:
    """Return the exits after ``now - window`` that report a dwell time."""
    return events.filter(
        f"{IS_TIMED_EXIT} AND ts > {clock.timestamp_literal(now - window)}"
    )


def trailing_dwell(
    events: DataFrame, now: datetime, window: timedelta = DWELL_WINDOW
) -> DataFrame:
    """Aggregate recent exits into ``zone_id, exits, avg_dwell_seconds``."""
    return (
        recent_exits(events, now, window)
        .groupBy("zone_id")
        .agg(
            *to_columns("count(*) AS exits", "avg(dwell_seconds) AS avg_dwell_seconds")
        )
    )


def snapshot(active_tracks: DataFrame, exits: DataFrame) -> DataFrame:
    """``zone_id, occupancy, avg_dwell_seconds_5m`` from present tracks and recent exits; null where none."""
    return (
        active_tracks.selectExpr(
            "zone_id", "1L AS people", "double(NULL) AS dwell_seconds"
        )
        .union(exits.selectExpr("zone_id", "NULL", "dwell_seconds"))
        .groupBy("zone_id")
        .agg(
            *to_columns(
                "sum(people) AS occupancy", "avg(dwell_seconds) AS avg_dwell_seconds_5m"
            )
        )
    )


def snapshot_from_events(
    events: DataFrame, zones: DataFrame, now: datetime
) -> DataFrame:
    """Compute the :func:`snapshot` at ``now`` from ``events``."""
    return snapshot(
        present_tracks(latest_events(events), zones, now), recent_exits(events, now)
    )


def compact_snapshot_state(
    events: DataFrame, max_timeout: timedelta, now: datetime
) -> DataFrame:
    """Compact events to those needed for snapshots from ``now`` on, assuming no timeout exceeds ``max_timeout``.

    Events in the dwell window are retained and flagged ``is_recent``. Older ones are reduced to the latest per track.
    """
    is_recent = f"ts > {clock.timestamp_literal(clock.before(now, DWELL_WINDOW))}"
    columns = ("id", "zone_id", "track_id", "event", "ts")
    older_events = latest_recent_events(
        events.filter(f"NOT {is_recent}"), max_timeout, now
    ).selectExpr(*columns, "NULL", "false")
    return (
        events.filter(is_recent)
        .selectExpr(*columns, "dwell_seconds", "true AS is_recent")
        .distinct()
        .union(older_events)
    )


def serialize_snapshot(metrics: DataFrame, now: datetime) -> DataFrame:
    """Format a snapshot as the dashboard's JSON lines: ``{"timestamp": "...Z", "zone": "<id>", <metrics>}`` per zone.

    An extra timestamp-only line records the snapshot time even when every zone is empty.
    """
    iso_timestamp = (
        clock.from_micros(clock.to_micros(now)).isoformat().replace("+00:00", "Z")
    )
    timestamp_expr = f"'{iso_timestamp}' AS timestamp"
    zone_rows = metrics.selectExpr(
        timestamp_expr, "coalesce(string(zone_id), 'null') AS zone", *SNAPSHOT_METRICS
    )
    return metrics.sparkSession.sql(f"SELECT {timestamp_expr}").unionByName(
        zone_rows, allowMissingColumns=True
    )


def parse_snapshot_lines(lines: DataFrame) -> DataFrame:
    """Parse the output of :func:`serialize_snapshot`, returning the snapshot time as ``snapshot_ts``."""
    return lines.filter("zone IS NOT NULL").selectExpr(
        "try_cast(zone AS bigint) AS zone_id",
        "timestamp(`timestamp`) AS snapshot_ts",
        *SNAPSHOT_METRICS,
    )


def occupancy_timeline(events: DataFrame) -> DataFrame:
    """Compute each zone's running occupancy after every event timestamp, and the time until the next one."""
    deltas = events.filter("zone_id IS NOT NULL").selectExpr(
        "zone_id", "unix_micros(ts) AS us", f"{EVENT_SIGN} AS net"
    )
    return running_level(deltas, ["zone_id"]).selectExpr(
        "zone_id",
        "timestamp_micros(us) AS ts",
        "net AS net_change",
        "level AS occupancy",
        "next_us - us AS held_us",
    )


def change_feed(
    events: DataFrame,
    zones: DataFrame,
    until: datetime,
    interval: timedelta = SNAPSHOT_PERIOD,
) -> DataFrame:
    """Return the dashboard's historical occupancy at each tick where it differs from the previous tick.

    Ticks are never enumerated, so the cost scales with the number of events, not the length of the history.
    """
    deltas = presence_changes(
        events.filter(f"ts <= {clock.timestamp_literal(until)}"), zones, interval
    )
    return (
        running_level(deltas.filter(f"us <= {clock.to_micros(until)}L"), ["zone_id"])
        .filter("net != 0")
        .selectExpr(
            "zone_id",
            "timestamp_micros(us) AS tick_ts",
            "level AS occupancy",
            "level - net AS previous_occupancy",
        )
    )


def exit_groups(
    events: DataFrame,
    interval: timedelta,
    window: timedelta = DWELL_WINDOW,
    weight: str = "1L",
) -> DataFrame:
    """Group exits by the ticks whose window includes them: the multiples of ``interval`` in ``[from_us, to_us)``.

    Each zone's group has its count of ``exits``, their ``dwell_total``, and the latest exit time, ``us``.
    Exits are weighted by ``weight``.
    """
    interval_us = clock.to_micros(interval)
    return (
        events.filter(f"{IS_TIMED_EXIT} AND zone_id IS NOT NULL")
        .selectExpr(
            "zone_id", "dwell_seconds", "unix_micros(ts) AS us", f"{weight} AS weight"
        )
        .groupBy(
            *to_columns(
                "zone_id",
                f"{clock.ceil_to('us', interval_us)} AS from_us",
                f"{clock.ceil_to(f'us + {clock.to_micros(window)}L', interval_us)} AS to_us",
            )
        )
        .agg(
            *to_columns(
                "max(us) AS us",
                "sum(weight) AS exits",
                "sum(weight * dwell_seconds) AS dwell_total",
            )
        )
        .filter("from_us < to_us")
    )


def dwell_series(groups: DataFrame, interval: timedelta) -> DataFrame:
    """Explode :func:`exit_groups` into one row per group and ``tick_ts``. The caller must aggregate the result."""
    interval_us = clock.to_micros(interval)
    return groups.selectExpr(
        "*",
        f"explode(sequence(from_us, to_us - {interval_us}L, {interval_us}L)) AS tick",
    ).selectExpr("zone_id", "timestamp_micros(tick) AS tick_ts", "exits", "dwell_total")


def expired_enters(events: DataFrame, zones: DataFrame) -> DataFrame:
    """Return enters whose track has no further event within the zone's ghost timeout, which ends at ``expired_ts``."""
    return (
        with_timeout(enters_with_next_event(events), zones)
        .filter("timeout_us > 0 AND (next_us IS NULL OR next_us > us + timeout_us)")
        .selectExpr(
            "id AS enter_id",
            "zone_id",
            "track_id",
            "timestamp_micros(us) AS enter_ts",
            "timestamp_micros(us + timeout_us) AS expired_ts",
        )
    )
